"""DuckDB statements of what several jobs return, kept beside the jobs.

Each ``sql/<name>.sql`` file states one job's result over the stored tables
registered as views under their table names (``tick_envelopes``,
``quote_polls``, ``stock_metrics``, ``symbol_universe``, ``dag_runs``). They
serve as independent checks of the Spark plans on small data.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The statement in ``sql/<name>.sql``."""
    return (_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
