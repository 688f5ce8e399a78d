"""Web archives of captured pages, and the merged history of their captures.

Pages are written as WARC 1.1 records: one ``response`` for each distinct payload, and for its repeats a
``revisit`` that refers to it and leaves the payload out. Spark's text writer makes the files, as a
record ends with a line break. A file is one gzip stream of limited size; offsets count decompressed bytes.

Reading an archive back gives its captures as a sorted run. To find a URL's captures, all runs are
merged into one history ordered by URL key and time: the key space is cut into ranges, and within a
range a loser tree picks the next capture from the runs' heads with one comparison a level.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.session import ensure_checkpoint_dir, new_work_dir
from tagloom.sources.tables import read_table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CAPTURE = (
    "page_id long, url string, url_key string, captured_at string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string's bytes in upper-case base32: 8 times 20 bits, 4 characters each."""
    hexadecimal = F.sha1(payload)
    letters = []
    for part in range(8):
        bits = F.conv(F.substring(hexadecimal, 5 * part + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            letters.append(F.lit(BASE32).substr(F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)))
    return F.concat(*letters)


def _utc_text(time: str) -> Column:
    """An instant in UTC to the second, whatever the session's time zone; null is the start of 1970."""
    seconds = F.coalesce(F.unix_seconds(time), F.lit(0).cast("long"))
    clock = F.pmod(seconds, F.lit(86_400))
    parts = [F.lpad(F.floor(clock / size % base).cast("string"), 2, "0") for size, base in ((3600, 24), (60, 60), (1, 60))]
    date = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")).cast("string")
    return F.concat(date, F.lit("T"), F.concat_ws(":", *parts), F.lit("Z"))


def _records(captures: DataFrame) -> Column:
    """The text of a record but for its last line break, which the writer adds."""
    line = F.lit("\r\n")
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"),
    )
    body = F.when(revisit, head).otherwise(F.concat(head, F.coalesce("html", F.lit(""))))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), _utc_text("captured_at"), line,
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, line), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest"), line,
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            F.col("refers_to").cast("string"), F.lit(">\r\n"),
        )).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r"),
    )


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, archive_bytes: int = 16 << 20) -> None:
    """Write ``pages(page_id, url, html, captured_at)`` as archives of about ``archive_bytes`` into a new folder.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with the smallest page_id is
    the response. A null html is an empty payload, a null url leaves out the target. Times are UTC. Rows may share
    a page_id; of equal ones each is a response.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    content = {"payload_digest": base32_sha1(payload), "payload_bytes": F.octet_length(payload).cast("long")}
    same_payload = F.concat_ws(":", *content)
    digests = pages.select("page_id", *[value.alias(name) for name, value in content.items()]).checkpoint()
    originals = (
        digests.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    revisits = (
        digests.join(originals, ["payload_digest", "payload_bytes"])
        .where("page_id != refers_to")
        .groupBy("page_id")
        .agg(F.map_from_entries(F.collect_set(F.struct(same_payload.alias("payload"), "refers_to"))).alias("originals"))
    )
    total = digests.agg(F.coalesce(F.sum("payload_bytes"), F.lit(0))).first()[0]
    captures = (
        pages.select("page_id", "url", "html", "captured_at")
        .repartition(math.ceil(total / archive_bytes) + 1, "page_id")
        .join(revisits, "page_id", "left")
        .withColumns(content)
        .withColumn("refers_to", F.try_element_at("originals", same_payload))
    )
    captures.select(_records(captures).alias("value")).write.text(folder, compression="gzip")


def url_key(url: str) -> str:
    """A key that sorts a host's pages together: ``http://www.a.com/b`` gives ``com,a,www)/b``."""
    rest = url.partition("://")[2]
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def parse_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each record's offset, header fields and block."""
    at = 0
    while at < len(content):
        head_end = content.index(b"\r\n\r\n", at)
        lines = content[at:head_end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        length = int(fields["Content-Length"])
        yield at, fields, content[head_end + 4 : head_end + 4 + length]
        at = head_end + 4 + length + 4


def _capture(archive: str, offset: int, fields: dict[str, str], block: bytes) -> dict[str, object]:
    http_head, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the record at byte {offset} of {archive} is damaged")
    page, original = (fields.get(f, "").removeprefix("<urn:page:").rstrip(">") for f in ("WARC-Record-ID", "WARC-Refers-To"))
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": int(page) if page else None, "url": url, "url_key": url_key(url or ""), "captured_at": fields["WARC-Date"],
        "payload_bytes": int(http_head.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": int(original) if original else None,
        "archive": archive, "offset": offset,
    }


def _order(capture: dict[str, object]) -> tuple[object, ...]:
    page = capture["page_id"]
    return capture["url_key"], capture["captured_at"], page is not None, page or 0, capture["archive"], capture["offset"]


class LoserTree:
    """Merges sorted runs. Each inner node keeps the loser of the match between its two sides."""

    def __init__(self, runs: Sequence[Sequence[dict[str, object]]]) -> None:
        self._rest = [iter(run) for run in runs]
        self._heads = [next(rest, None) for rest in self._rest]
        self._losers: list[int | None] = [None] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _play(self, run: int) -> None:
        """Carry a run's head upwards; a node that nobody has reached yet lets it wait there."""
        winner, node = run, (run + len(self._heads)) // 2
        while node:
            other = self._losers[node]
            if other is None:
                self._losers[node] = winner
                return
            if self._comes_first(other, winner):
                self._losers[node], winner = winner, other
            node //= 2
        self._losers[0] = winner

    def _comes_first(self, a: int, b: int) -> bool:
        x, y = self._heads[a], self._heads[b]
        return x is not None and (y is None or _order(x) < _order(y))

    def __iter__(self) -> Iterator[dict[str, object]]:
        while self._losers and self._heads[self._losers[0]] is not None:
            winner = self._losers[0]
            yield self._heads[winner]
            self._heads[winner] = next(self._rest[winner], None)
            self._play(winner)


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in CAPTURE.split(", "))])


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sorted run of captures for each archive."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            name = path.as_py().rpartition("/")[2]
            run = sorted((_capture(name, *record) for record in parse_records(gzip.decompress(content.as_py()))), key=_order)
            yield pa.RecordBatch.from_pylist(run, _arrow_schema())


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of one range of keys, from all runs, in one order."""
    runs: dict[str, list[dict[str, object]]] = {}
    for batch in batches:
        for capture in batch.to_pylist():
            runs.setdefault(capture["archive"], []).append(capture)
    for run in runs.values():
        run.sort(key=_order)  # a shuffle may deliver the pieces of a run in any order; sorted ones cost no comparisons
    merged = list(LoserTree(list(runs.values())))
    for start in range(0, len(merged), 10_000):
        yield pa.RecordBatch.from_pylist(merged[start : start + 10_000], _arrow_schema())


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives in a folder, ordered by URL key, time and page_id."""
    ensure_checkpoint_dir(spark)
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = archives.mapInArrow(_read_runs, CAPTURE).checkpoint()
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge_runs, CAPTURE)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return the capture history.

    Pages have no capture time, so they are taken as captured in the order of their ids, one a second.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    start = F.lit(1_767_225_600)  # 2026-01-01 UTC
    folder = new_work_dir(spark, "archives")
    write_archives(pages.withColumn("captured_at", F.timestamp_seconds(start + F.coalesce("page_id", F.lit(0)))), folder)
    return capture_history(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset"
    )
