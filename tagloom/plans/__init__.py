"""Jobs: each takes a Spark session and the folder of source tables.

Beside some job modules lie ``.sql`` files stating, in plain SQL over the
source tables, what a job returns for its sample parameters; the tests
compare the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """The SQL statement kept in ``<name>.sql`` beside the job modules."""
    return (_HERE / f"{name}.sql").read_text()
