"""Reference SQL of the queries, for checking them against another engine.

Each ``<query>.sql`` file beside this module states in plain SQL over the input
tables (``song_records``, ``listen_events``, ``song_json``, ``log_json``) what the
query of the same name returns.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
