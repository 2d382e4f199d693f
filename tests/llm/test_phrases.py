"""Collocations, fixed expressions and phrase counts against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tickflow.llm import phrases


def brute_force(rows, max_words=3, min_count=10, top=2000):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    dropped = set()
    for (lang, words), a in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, words[i:i + size])
                if 100 * a >= 50 * counts[inner]:
                    dropped.add(inner)
    ranked = defaultdict(list)
    for (lang, words), a in candidates.items():
        if (lang, words) in dropped:
            continue
        score, _, l, r = min((1_000_000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        ranked[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, k + 1, p.decode(), -a, l, r, total[lang], -s) for lang, found in ranked.items() for k, (s, a, p, l, r) in enumerate(sorted(found)[:top])}


def made_up_texts():
    """Made-up texts over few words, with every kind of gap, piece end, a null text and a null language."""
    random = np.random.default_rng(5)
    words = ["New", "york", "the", "of", "é", "Éa", "a-b", " ", "x" * 50]
    gaps = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b", " ? "]
    rows = [("".join(random.choice(words, p=[.2, .2, .2, .1, .1, .05, .05, .05, .05]) + random.choice(gaps) for _ in range(random.integers(1, 90))), random.choice(["en", "de"])) for _ in range(150)]
    rows += [("once upon a time there was a king", "en")] * 12 + [(None, "en"), ("", "fr"), (" . ", None), ("a b a b a b a b", None)] + [("la la la la la la", None)] * 5
    return [(t if t is None else str(t), lang if lang is None else str(lang)) for t, lang in rows]


def test_collocations_match_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, phrase int")
    for longest, top in ((3, 2000), (4, 7)):
        found = phrases.collocations(docs, longest, top=top).drop("path", "path_words").collect()
        assert len({(r.lang, r["rank"]) for r in found}) == len(found) > 10
        assert {tuple(r) for r in found} == brute_force(rows, longest, top=top)


def test_paths_write_out_fixed_expressions(spark):
    rows = [("Once upon a time there was a king", "en")] * 12 + [("there was a queen", "en")] * 10
    counts = phrases.phrase_counts(spark.createDataFrame(rows, "text string, lang string"))
    found = {(r.expression, r.words, r["count"]) for r in phrases.fixed_expressions(counts).collect()}
    assert found == {("once upon a time there was", 6, 12), ("there was a", 3, 22), ("was a king", 3, 12), ("was a queen", 3, 10)}


def test_counts_do_not_depend_on_how_much_a_task_holds():
    rows = made_up_texts()
    batch = pa.RecordBatch.from_pydict({"lang": [lang or "und" for _, lang in rows], "text": [(t or "").encode() for t, _ in rows]})

    def counts(held):
        total = Counter()
        for part in phrases._count_phrases(iter([batch]), 3, held):
            placed = part.append_column("place", pa.array([0] * len(part)))
            for r in phrases._unfold(placed).to_pylist():
                total[r["lang"], r["words"], r["phrase"]] += r["count"]
        return total

    assert counts(40) == counts(1000) == counts(1 << 20)


def test_no_texts_give_no_collocations(spark, no_docs, odd_docs):
    assert phrases.collocations(no_docs).count() == 0
    assert phrases.collocations(odd_docs).count() == 0
