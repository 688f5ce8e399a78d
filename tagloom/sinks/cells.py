"""The cell table: a wide-column store kept as key-sorted Parquet.

The table is partitioned by ``(family, qualifier)``: a daily profile lives
in one partition (``cf``, ``day<date>``), a device field in another. Writes
touch only the partitions they change. For each of them the new content is
staged in a fresh folder, range-partitioned and sorted by ``row_key`` (each
file holds a disjoint key range), and the partition is then pointed at the
staged folder in one catalog step. A table being read is never overwritten
in place, a failed write leaves the old partitions in use, and a key-range
scan skips files and row groups by their min/max statistics.

Delivery to an external wide-column store goes through the store's own
Spark connector; the merges here produce exactly the cells such puts or
bulk loads leave behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import cells as ops
from tagloom.sinks.catalog import quote_name
from tagloom.sinks.switched import Staged, SwitchedTable

PARTITION_COLS = ["family", "qualifier"]
STORED_SCHEMA = "row_key string, value string, family string, qualifier string"


#: Stands before a partition value that is empty, which a folder name can't be, or begins with this character.
MARK = "\x01"


def _folder_value(name: str) -> Column:
    value = F.col(name)
    return F.when((value == "") | value.startswith(MARK), F.concat(F.lit(MARK), value)).otherwise(value).alias(name)


def _stored_value(name: str) -> Column:
    value = F.col(name)
    return F.when(value.startswith(MARK), F.substring(value, 2, 1 << 30)).otherwise(value).alias(name)


def _marked(partition: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(MARK + v if not v or v.startswith(MARK) else v for v in partition)


def _sorted(cells: DataFrame) -> DataFrame:
    """Range-partitioned by row key and sorted: every written file holds a disjoint key range."""
    return cells.repartitionByRange("row_key").sortWithinPartitions("family", "qualifier", "row_key")


class CellTable:
    """A catalog table of cells partitioned by family and qualifier."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.table = SwitchedTable(spark, name, self.root, PARTITION_COLS, STORED_SCHEMA)

    @classmethod
    def create(cls, spark: SparkSession, name: str, root: str, family: str = "cf") -> "CellTable":
        """Create the table with one column family unless it already exists."""
        SwitchedTable.open(spark, name, root, STORED_SCHEMA, PARTITION_COLS, {"tagloom.families": family})
        return cls(spark, name, root)

    @classmethod
    def from_cells(cls, spark: SparkSession, name: str, root: str, cells: DataFrame) -> "CellTable":
        """Register existing cells as a new table: one sorted, partitioned write, then one catalog step."""
        table = cls.create(spark, name, root)
        in_folders = ops.as_cells(cells).select("row_key", "value", *map(_folder_value, PARTITION_COLS))
        _sorted(in_folders).write.mode("append").partitionBy(*PARTITION_COLS).parquet(f"{table.root}/base")
        spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")
        return table

    def read(self) -> DataFrame:
        """All cells, in the canonical column order."""
        return self.table.read().withColumns({c: _stored_value(c) for c in PARTITION_COLS}).select(*ops.CELL_COLUMNS)

    def partitions(self) -> list[tuple[str, str]]:
        return [tuple(v.removeprefix(MARK) for v in partition) for partition in self.table.partitions()]

    def stage_content(self, cells: DataFrame) -> Staged:
        """Write the complete new content of the partitions present in ``cells`` to a staging folder.

        Within each partition the files are sorted by row key and hold
        disjoint key ranges. ``cells`` may read this very table: the staged
        files go to a new folder and no stored file is changed or removed.
        """
        return self.table.stage(ops.as_cells(cells).select("row_key", "value", *map(_folder_value, PARTITION_COLS)), _sorted)

    def load(self, staged: Staged, replaced: list[tuple[str, str]] | None = None) -> None:
        """Point each staged partition at its staged folder; drop ``replaced`` partitions left empty."""
        self.table.load(staged, [_marked(p) for p in replaced or []])

    def read_staged(self, staged: Staged) -> DataFrame:
        """The staged cells themselves, in the canonical column order."""
        staged_cells = self.spark.read.schema(STORED_SCHEMA).parquet(staged.path)
        return staged_cells.withColumns({c: _stored_value(c) for c in PARTITION_COLS}).select(*ops.CELL_COLUMNS)

    def stage(self, incoming: DataFrame) -> Staged:
        """Stage a batch of puts (one cell per key) merged with the partitions it touches."""
        touched = self.table.touched(incoming)
        stored = self.read().where(self.table.partition_filter(touched))
        return self.stage_content(ops.apply_puts(stored, incoming))

    def bulk_load(self, staged: Staged) -> None:
        """Load staged cells in one step: their partitions switch to the staged files."""
        self.load(staged)

    def put(self, incoming: DataFrame) -> None:
        """Apply a batch of puts with one cell per key; other cells stay."""
        self.bulk_load(self.stage(incoming))

    def delete_rows(self, keys: DataFrame, key_col: str = "row_key") -> None:
        """Remove every cell of the named row keys, rewriting only partitions holding them."""
        touched = self.table.touched(ops.get_rows(self.read(), keys, key_col))
        if not touched:
            return
        kept = ops.delete_rows(self.read().where(self.table.partition_filter(touched)), keys, key_col)
        self.load(self.stage_content(kept), replaced=touched)

    def replace_qualifiers(self, family: str, qualifiers: list[str], cells: DataFrame) -> None:
        """Make ``cells`` the whole content of ``family`` for the listed qualifiers.

        Qualifiers without new cells end with no cells. Each partition
        switches only after all staged files are written.
        """
        self.load(self.stage_content(cells), replaced=[(family, q) for q in qualifiers])
