"""Opening the stores a job writes into.

A job that is given a ``store``, a folder on shared storage, opens the tables that
earlier runs left there and keeps its streaming progress beside them. The catalog must
outlive the session for that. Without one it gets a new database under the session's work
folder, filled from the source tables where the job changes stored data, and leaves the
source untouched.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tagloom.session import new_work_dir
from tagloom.sinks.catalog import create_database
from tagloom.sinks.cells import CellTable
from tagloom.sources.tables import read_table


def job_database(spark: SparkSession, label: str, store: str | None = None) -> tuple[str, str]:
    """The catalog database a job writes to and its folder: that of ``store``, or a fresh one."""
    root = store.rstrip("/") if store else new_work_dir(spark, label)
    return create_database(spark, f"{root}/catalog"), root


def profile_store(
    spark: SparkSession, tables_dir: str, label: str, name: str = "profile_cells", store: str | None = None
) -> CellTable:
    """The cell table of ``store``, or a new one filled with the stored profile cells."""
    db, root = job_database(spark, label, store)
    if store:
        return CellTable.create(spark, f"{db}.{name}", f"{root}/{name}")
    cells = read_table(spark, tables_dir, "profile_cells")
    return CellTable.from_cells(spark, f"{db}.{name}", f"{root}/{name}", cells)
