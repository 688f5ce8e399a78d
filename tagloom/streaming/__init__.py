"""Structured Streaming jobs: profiles, dedup, topics, index and file loads as data lands.

Beside the modules lie ``.sql`` files stating what some jobs hold once all
input is taken; the tests compare the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """The SQL statement kept in ``<name>.sql`` beside the streaming modules."""
    return (_HERE / f"{name}.sql").read_text()
