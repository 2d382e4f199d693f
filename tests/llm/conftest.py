"""Python workers import the library too, so its folder goes on their path before the session starts."""

from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, row_id string, spans int"
LINE = "the quick brown fox jumps over the lazy dog near the old mill by the river while nine grey geese fly south over quiet fields today"


@pytest.fixture()
def odd_docs(spark):
    """Documents made up for the tests: null ids and texts, blanks, copies, near copies, a long text; two columns have names that operators use."""
    words = LINE.split()
    near = " ".join([*words[:-1], "tonight"])
    rows = [(1, LINE), (2, LINE.upper()), (3, near), (4, None), (5, ""), (6, " \n "), (7, "short text"), (7, "short text"), (None, "no id"), (None, None),
            (8, " ".join(f"w{k}" for k in range(9000))), (9, f"É {LINE} É"), (10, "Short Text"), (11, "one two three four five six")]
    return spark.createDataFrame([(i, t, "en", None if k % 5 == 4 else f"s{k % 3}", "x", k) for k, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
