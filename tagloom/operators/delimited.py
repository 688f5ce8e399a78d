"""Parsing landed delimited files kept as lines: ``(file_path, line_no, line)``.

Records are rebuilt from lines with the quoting rules of Python's ``csv`` module:
fields are separated by a delimiter, and a field that begins with a double quote
runs to the closing one, over delimiters and lines, with doubled quotes inside.
Text between the closing quote and the next delimiter belongs to the field, and
quotes within a field that doesn't begin with one are plain characters.

Whether a line ends within a quoted field depends on whether it began in one. So each
line is read both ways, and running over the answers tells which one holds. No task
reads a whole file: files are cut into chunks of lines, each chunk is summed up
in one row, also for both ways, and running over these few rows tells every chunk
how it begins.

Per file, the first line is the header and is skipped, blank lines are
ignored and a trailing carriage return on a line is dropped. Each record
keeps the line where it starts, so rejects can be traced to their place.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1_000_000


def _quoted_text(quote: str) -> str:
    """A pattern for a quoted field up to its closing quote, without going back over what it has read."""
    return f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"


def _ends_quoted(begins_quoted: int, delimiter: str, quote: str) -> Column:
    """Whether a line (``text``) ends within a quoted field, 1 or 0, if it begins in one or if it begins a field."""
    d, q = re.escape(delimiter), re.escape(quote)
    fields = f"(?:(?:{_quoted_text(q)}{q}[^{d}]*+|[^{q}{d}][^{d}]*+|){d})*+"
    # A quote put before a line makes it begin within a quoted field.
    line = F.concat(F.lit(quote * begins_quoted), F.col("text"))
    open_at_end = line.rlike(rf"\A{fields}{_quoted_text(q)}\z").cast("int")
    return F.when(F.contains("text", F.lit(quote)), open_at_end).otherwise(begins_quoted)


def _with_quoted(rows: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Add whether each row begins within a quoted field: ``quoted_if_out`` and ``quoted_if_in``, by how the first row begins.

    Rows tell how they end in ``from_out`` and ``from_in``. Where both agree, the row alone decides how the
    next one begins; after that, only rows that end the other way than they began change it.
    """
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.coalesce(F.count_if(F.col("from_out") > F.col("from_in")).over(before), F.lit(0))
    decided = F.when(F.col("from_out") == F.col("from_in"), F.col("from_out") + F.col("swaps"))
    known = rows.withColumn("swaps", swaps).withColumn("known", F.last(decided, ignorenulls=True).over(before))
    states = {n: (F.coalesce("known", F.lit(i)) + F.col("swaps")) % 2 for i, n in enumerate(("quoted_if_out", "quoted_if_in"))}
    return known.withColumns(states).drop("swaps", "known")


def assemble_records(
    lines: DataFrame,
    file_col: str = "file_path",
    line_no_col: str = "line_no",
    line_col: str = "line",
    delimiter: str = ",",
    quote: str = '"',
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    with_header: bool = False,
    keep_returns: bool = False,
) -> DataFrame:
    """Rebuild records from lines: ``(file_path, line_no, record)`` for every data record.

    ``line_no`` is the line where the record starts and ``record`` its
    lines joined with newlines. Header lines and blank lines are left out, headers unless asked for.
    ``keep_returns`` keeps carriage returns at the ends of lines, for files that end lines without one.
    """
    text = F.col(line_col) if keep_returns else F.regexp_replace(F.col(line_col), r"\r\z", "")
    base = lines.select(
        F.col(file_col).alias("file_path"), F.col(line_no_col).cast("long").alias("line_no"), text.alias("text")
    )
    chunk = F.floor(F.col("line_no") / F.lit(chunk_rows)).cast("long")
    in_order = Window.partitionBy("file_path", "chunk").orderBy("line_no")
    ends = {name: _ends_quoted(i, delimiter, quote) for i, name in enumerate(("from_out", "from_in"))}
    counted = _with_quoted(base.withColumns({"chunk": chunk, **ends}).repartition("file_path", "chunk"), in_order)

    def summary(quoted: str) -> list[Column]:
        """How a chunk ends, and the line where its last record starts."""
        after = F.when(F.col(quoted) == 0, F.col("from_out")).otherwise(F.col("from_in"))
        return [F.max_by(after, "line_no"), F.max(F.when(F.col(quoted) == 0, F.col("line_no")))]

    columns = ["file_path", "chunk", "from_out", "start_if_out", "from_in", "start_if_in"]
    chunks = counted.groupBy("file_path", "chunk").agg(*summary("quoted_if_out"), *summary("quoted_if_in")).toDF(*columns)
    by_chunk = Window.partitionBy("file_path").orderBy("chunk")
    last_start = F.when(F.col("quoted") == 0, F.col("start_if_out")).otherwise(F.col("start_if_in"))
    begins = (
        _with_quoted(chunks, by_chunk)
        .withColumnRenamed("quoted_if_out", "quoted")
        .withColumn("open_since", F.max(last_start).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)))
        .select("file_path", "chunk", "quoted", "open_since")
    )
    quoted = F.when(F.col("quoted") == 0, F.col("quoted_if_out")).otherwise(F.col("quoted_if_in"))
    placed = counted.join(begins, ["file_path", "chunk"]).withColumn("starts", F.when(quoted == 0, F.col("line_no")))
    owner = F.coalesce(F.max("starts").over(in_order), F.col("open_since"))
    tagged = placed.select("file_path", owner.alias("start_line"), "line_no", "text")
    records = tagged.groupBy("file_path", "start_line").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "text"))).getField("text"), "\n").alias("record"),
        F.count(F.lit(1)).alias("_lines"),
    )
    header = (F.col("start_line") == F.lit(1)) & F.lit(not with_header)
    blank = (F.col("_lines") == 1) & (F.col("record") == F.lit(""))
    return records.where(~header & ~blank).select("file_path", F.col("start_line").alias("line_no"), "record")


def split_fields(record: str | Column, delimiter: str = ",", quote: str = '"') -> Column:
    """The raw fields of a record, quotes kept; an empty record gives one empty field.

    A delimiter put before the record makes every field start with one. The pattern never
    goes back within a quoted field, so the length of a field doesn't matter. A quoted field that is
    never closed runs to the end.
    """
    d, q = re.escape(delimiter), re.escape(quote)
    pattern = rf"{d}({_quoted_text(q)}(?:{q}[^{d}]*+|\z)|[^{d}]*+)"
    rec = F.col(record) if isinstance(record, str) else record
    return F.regexp_extract_all(F.concat(F.lit(delimiter), rec), F.lit(pattern), 1)


def unquote(field: Column, quote: str = '"') -> Column:
    """A field's text: its outer quotes removed and doubled quotes between them undone; empty gives null."""
    q = re.escape(quote)
    part = f"(?s)\\A{q}([^{q}]*+(?:{q}{q}[^{q}]*+)*+)(?:{q}(.*))?\\z"
    inner = F.replace(F.regexp_extract(field, part, 1), F.lit(quote * 2), F.lit(quote))
    text = F.when(field.startswith(quote), F.concat(inner, F.regexp_extract(field, part, 2))).otherwise(field)
    return F.when(text != F.lit(""), text)


def by_header(lines: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Records of files that each name their own columns, and what each file lacks or adds.

    The first frame has the ``columns`` as text, from whichever place a file has them in, and null where it has none. An
    unquoted empty field is null and a quoted one is empty text. The second has a row for each file: ``file_path, missing, added``.
    """
    records = assemble_records(lines, with_header=True, keep_returns=True).select("file_path", "line_no", split_fields("record").alias("fields"))
    names = F.transform("fields", lambda f: unquote(F.regexp_replace(f, r"\A\ufeff", "")))
    headers = records.where("line_no = 1").select("file_path", names.alias("names"))
    known = F.array(*map(F.lit, columns))
    report = headers.select("file_path", F.array_except(known, "names").alias("missing"), F.array_except("names", known).alias("added"))
    rows = records.where("line_no > 1").join(headers, "file_path")

    def field(name: str) -> Column:
        raw = F.get("fields", F.array_position("names", name).cast("int") - 1)
        return F.when(raw != "", F.coalesce(unquote(raw), F.lit(""))).alias(name)

    return rows.select(*map(field, columns)), report


def path_value(path: str | Column, key: str) -> Column:
    """The value of a ``key=value`` folder in a file path, such as the day partition."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, f"(?:^|/){re.escape(key)}=([^/]+)/", 1)


def integer_text(text: Column) -> Column:
    """True for plain integer text (optional sign, digits only)."""
    return text.rlike(r"\A[+-]?[0-9]+\z")


def field_at(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i + 1))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failing check, or null when all pass."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(list(checks)):
        out = F.when(failed, F.lit(name)).otherwise(out)
    return out
