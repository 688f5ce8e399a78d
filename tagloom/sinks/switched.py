"""Partitioned catalog tables whose partitions are replaced by switching location.

A write never touches stored files. The new content of each partition it
changes is written to a fresh staging folder (one sub-folder per
partition), and only then are those partitions pointed at their staged
folders, one catalog step each. A failure before the switch leaves the
table as it was. The switch itself is first noted in a table property; if it
is cut short, the next time the table is opened or read it is carried through,
so no job works on a table that is half old and half new.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sinks.catalog import ROOT_PROPERTY, quote_name

SWITCH_PROPERTY = "tagloom.switch"
SWITCH_SCHEMA = "part array<string>, filled boolean"

# Characters that Spark percent-encodes in partition folder names (Hive's rule).
PATH_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(1, 32)}


def escape_path_value(value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return "".join(f"%{ord(ch):02X}" if ch in PATH_ESCAPED else ch for ch in value)


def unescape_path_value(text: str) -> str:
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), text)


@dataclass
class Staged:
    """Rows written under ``path`` (one folder per partition) and the partitions they fill."""

    path: str
    partitions: list[tuple[str, ...]]


class SwitchedTable:
    """A partitioned Parquet catalog table updated by staging and switching partitions."""

    def __init__(self, spark: SparkSession, name: str, root: str, partition_cols: list[str], schema_ddl: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.partition_cols = partition_cols
        self.schema_ddl = schema_ddl

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        root: str,
        schema_ddl: str,
        partition_cols: list[str],
        properties: dict[str, str] | None = None,
    ) -> "SwitchedTable":
        """Open the table, creating it empty when missing.

        ``schema_ddl`` lists every column with the partition columns last.
        """
        if not spark.catalog.tableExists(name):
            props = {ROOT_PROPERTY: root, **(properties or {})}
            prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
            spark.sql(
                f"CREATE TABLE {quote_name(name)} ({schema_ddl}) USING parquet "
                f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{root.rstrip('/')}/base' "
                f"TBLPROPERTIES ({prop_sql})"
            )
        return cls(spark, name, root, partition_cols, schema_ddl)

    def _note(self, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {quote_name(self.name)} SET TBLPROPERTIES ('{SWITCH_PROPERTY}' = '{folder}')")

    def _finish_switch(self) -> None:
        """Carry through a switch that was noted but not completed."""
        noted = self.spark.sql(f"SHOW TBLPROPERTIES {quote_name(self.name)}").where(F.col("key") == SWITCH_PROPERTY).first()
        if not noted or not noted["value"]:
            return
        steps = self.spark.read.schema(SWITCH_SCHEMA).json(f"{noted['value']}-switch").collect()
        filled, replaced = ([tuple(r["part"]) for r in steps if r["filled"] == kind] for kind in (True, False))
        self._switch(Staged(noted["value"], filled), replaced)
        self._note("")

    def read(self) -> DataFrame:
        self._finish_switch()
        return self.spark.table(quote_name(self.name))

    def _spec(self, values: tuple[str, ...]) -> str:
        def q(v: str) -> str:
            return str(v).replace("\\", "\\\\").replace("'", "\\'")

        return ", ".join(f"{c} = '{q(v)}'" for c, v in zip(self.partition_cols, values))

    def partitions(self) -> list[tuple[str, ...]]:
        self._finish_switch()
        return self._listed()

    def _listed(self) -> list[tuple[str, ...]]:
        rows = self.spark.sql(f"SHOW PARTITIONS {quote_name(self.name)}").collect()
        out = []
        for r in rows:
            parts = dict(p.split("=", 1) for p in r["partition"].split("/"))
            out.append(tuple(unescape_path_value(parts[c]) for c in self.partition_cols))
        return out

    def partition_filter(self, partitions: list[tuple[str, ...]]) -> Column:
        cond = F.lit(False)
        for values in partitions:
            match = F.lit(True)
            for c, v in zip(self.partition_cols, values):
                match = match & (F.col(c).cast("string") == F.lit(str(v)))
            cond = cond | match
        return cond

    def stage(self, rows: DataFrame, arrange=None) -> Staged:
        """Write the complete new content of the partitions present in ``rows`` to a new folder.

        ``arrange`` may reorder rows before the write (for example a range
        partitioning and sort by key). ``rows`` may read this very table.
        """
        path = f"{self.root}/stage-{uuid.uuid4().hex[:12]}"
        ordered = arrange(rows) if arrange else rows
        ordered.write.partitionBy(*self.partition_cols).parquet(path)
        written = self.spark.read.schema(self.schema_ddl).parquet(path).select(*self.partition_cols).distinct()
        parts = [tuple(str(r[c]) for c in self.partition_cols) for r in written.collect()]
        return Staged(path, parts)

    def load(self, staged: Staged, replaced: list[tuple[str, ...]] | None = None) -> None:
        """Point each staged partition at its folder; drop ``replaced`` partitions left without rows."""
        self._finish_switch()
        steps = [(list(map(str, p)), True) for p in staged.partitions] + [(list(map(str, p)), False) for p in replaced or []]
        self.spark.createDataFrame(steps, SWITCH_SCHEMA).coalesce(1).write.json(f"{staged.path}-switch")
        self._note(staged.path)
        self._finish_switch()

    def _switch(self, staged: Staged, replaced: list[tuple[str, ...]]) -> None:
        """The catalog steps of a switch; doing them again changes nothing."""
        existing = set(self._listed())
        table = quote_name(self.name)
        for values in staged.partitions:
            folder = staged.path + "".join(
                f"/{c}={escape_path_value(str(v))}" for c, v in zip(self.partition_cols, values)
            )
            if values in existing:
                self.spark.sql(f"ALTER TABLE {table} PARTITION ({self._spec(values)}) SET LOCATION '{folder}'")
            else:
                self.spark.sql(f"ALTER TABLE {table} ADD PARTITION ({self._spec(values)}) LOCATION '{folder}'")
        filled = set(staged.partitions)
        emptied = [p for p in replaced if p in existing and p not in filled]
        if emptied:
            specs = ", ".join(f"PARTITION ({self._spec(p)})" for p in emptied)
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
        self.spark.sql(f"REFRESH TABLE {table}")

    def touched(self, rows: DataFrame) -> list[tuple[str, ...]]:
        """The partitions ``rows`` fall in (a short list: partitions are days, fields or buckets)."""
        return [tuple(str(r[c]) for c in self.partition_cols) for r in rows.select(*self.partition_cols).distinct().collect()]
