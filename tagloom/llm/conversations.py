"""Repairing the structure of conversations with the fewest changes.

A conversation is in order if an optional system turn is followed by pairs of a user's and an
assistant's turn. ``plans`` finds, for each conversation, the cheapest edits that bring it in order: keep a
turn, give it another role, delete it, or insert an empty one. ``repaired`` carries them out.

Rows read and edits made so far, with the role that spoke last, are the nodes of a lattice. It is searched by
Dijkstra's method from both ends at once. The two searches go on until no crossing as cheap as the best can be
left; among those, the edits whose letters come first win. The result is the same however rows are stored.

One task reads a conversation, in order and a few rows at a time; it never holds the texts of more than one
batch. What it gathers is a letter a turn, as the list of edits has one too. Long conversations are cut into blocks: each is searched from
every role it can begin with to every one it can end with, and the cheapest chain of blocks is taken.

Null roles and texts count as one space. Turns are ordered by their number, nulls first, and then by role
and text. Rows without a ``conv_id`` belong to no conversation and are left out. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = " \t\n\x0b\x0c\r"
BLOCK_TURNS = 256

#: What an edit costs. An unfinished turn that stays costs one more.
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1

#: The role (by its initial) that may follow each; nothing has been said at "". A system turn may only open.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

Edit = tuple[str, str, int]


def row_edits(turn: str, last: str) -> list[Edit]:
    """The edits open to a turn after the role ``last``: letter, role that has then spoken last, cost.

    A turn is the initial of its role ("o" for other roles), upper case if it is unfinished, or "x" if it must go.
    """
    edits = [("D", last, DELETE)]
    if turn != "x":
        role, extra = turn.lower(), UNFINISHED * turn.isupper()
        edits.append(("R", NEXT[last], REROLE + extra))
        if role == NEXT[last] or (role == "s" and last == ""):
            edits.append(("K", role, extra))
    return edits


FORWARD = {turn: {last: row_edits(turn, last) for last in NEXT} for turn in "xsuaoSUAO"}
BACKWARD = {
    turn: {role: [(e, last, cost) for last in NEXT for e, to, cost in edits[last] if to == role] for role in NEXT}
    for turn, edits in FORWARD.items()
}
INSERT_AFTER = {last: [("I", role, INSERT)] for last, role in NEXT.items()}
INSERT_BEFORE = {role: [("I", last, INSERT) for last, to in NEXT.items() if to == role] for role in NEXT}


@lru_cache(1 << 16)
def cheapest_edits(turns: str, first: str, last: str, is_end: bool) -> tuple[float, str]:
    """Cost and letters of the cheapest edits of some turns that lead from role ``first`` to role ``last``.

    Turns can be inserted before each turn, and after the last one only if the conversation ends there.
    Letters from one node always differ, so of two equally cheap ways to a node neither begins with the other, and
    the first in order stays first whatever follows. Nodes of equal cost are taken in the order of rows,
    as only edits that lead to another row are free.
    """
    n = len(turns)
    starts = ((0, first), (n, last))
    labels = ({starts[0]: (0, "")}, {starts[1]: (0, "")})
    heaps = ([(0, 0, first)], [(0, -n, last)])
    settled: tuple[set, set] = (set(), set())
    best = 0 if starts[0] == starts[1] else inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, order, role = heappop(heaps[side])
        at = abs(order)
        if (at, role) in settled[side]:
            continue
        settled[side].add((at, role))
        letters = labels[side][at, role][1]
        if side == 0:
            steps = [(at + 1, e) for e in FORWARD[turns[at]][role]] if at < n else []
        else:
            steps = [(at - 1, e) for e in BACKWARD[turns[at - 1]][role]] if at else []
        if at < n or is_end:
            steps += [(at, e) for e in (INSERT_BEFORE if side else INSERT_AFTER)[role]]
        for to, (letter, next_role, price) in steps:
            label = (cost + price, letter + letters if side else letters + letter)
            if label < labels[side].get((to, next_role), (inf, "")):
                labels[side][to, next_role] = label
                heappush(heaps[side], (label[0], -to if side else to, next_role))
                best = min(best, label[0] + labels[1 - side].get((to, next_role), (inf, ""))[0])
    crossings = (
        there[1] + back[1]
        for node, there in labels[0].items()
        if (back := labels[1].get(node)) and there[0] + back[0] == best
    )
    return best, min(crossings, default="")


def repair_plan(blocks: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given as blocks of turns.

    Blocks are chained from the last to the first; for each role before a block, the best way on is kept.
    """
    ahead: dict[str, tuple] = {role: (0, None) for role in ENDS}
    for number in reversed(range(len(blocks))):
        is_end = number == len(blocks) - 1
        ways = {}
        for first in NEXT if number else [""]:
            found = [(cheapest_edits(blocks[number], first, last, is_end), last) for last in ahead]
            ranked = [(cost + ahead[last][0], letters, last) for (cost, letters), last in found if cost < inf]
            if ranked:
                total, letters, last = min(ranked)
                ways[first] = (total, (letters, ahead[last][1]))
        ahead = ways
    cost, chain = ahead[""]
    letters = []
    while chain:
        letters.append(chain[0])
        chain = chain[1]
    return cost, "".join(letters)


def numbered(turns: DataFrame) -> DataFrame:
    """The turns with their place in the conversation (from 1), first fault and code for ``row_edits``."""
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    said = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(said == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNull(), known).otherwise(F.upper(known))
    return (
        rows.withColumn("place", F.row_number().over(in_order))
        .withColumns({"fault": fault, "initial": initial})
        .withColumns({"code": code, "pair": F.concat(F.lag("initial").over(Window.partitionBy("conv_id").orderBy("place")), "initial")})
    )


def plans(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, and the cost and letters (K, R, D, I) of the cheapest edits that mend it.

    ``gaps`` counts turn numbers that are missing between the least and the greatest, and ``illegal`` turns whose role may not
    follow the one before.
    """
    faults = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    # One row for each distinct turn number counts it; equal numbers lie side by side.
    blocks = (
        numbered(turns)
        .withColumn("new_turn", ~F.col("turn").eqNullSafe(F.lag("turn").over(Window.partitionBy("conv_id").orderBy("place"))))
        .groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("block"))
        .agg(
            F.min("turn").alias("least"),
            F.max("turn").alias("greatest"),
            F.count_if(F.col("new_turn") & F.col("turn").isNotNull()).alias("turns"),
            *[count.alias(name) for name, count in faults.items()],
            F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
            F.array_join(F.array_sort(F.collect_list(F.struct("place", "code")))["code"], "").alias("codes"),
        )
    )
    gaps = F.coalesce(F.max("greatest") - F.min("least") + 1 - F.sum("turns"), F.lit(0))
    sums = [F.sum(name).alias(name) for name in [*faults, "illegal"]]
    codes = F.array_sort(F.collect_list(F.struct("block", "codes")))["codes"]
    found = blocks.groupBy("conv_id").agg(gaps.alias("gaps"), *sums, codes.alias("codes"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, letters = zip(*map(repair_plan, batch.column("codes").to_pylist())) if batch.num_rows else ((), ())
            kept = batch.drop_columns(["codes"])
            yield kept.append_column("cost", pa.array(costs, pa.int64())).append_column("audit", pa.array(letters, pa.string()))

    kept = [field for field in found.schema if field.name != "codes"]
    return found.mapInArrow(solve, StructType(kept).add("cost", "long").add("audit", "string"))


def repaired(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after the edits of ``plans``: ``conv_id, place, role, text``, with places from 0.

    Each conversation's rows lie together and in order. A repaired conversation opens with a system turn if it has an odd number of turns, so
    places tell the roles of inserted turns and of those that get another role.
    """
    by_turn = edits.select(
        "conv_id",
        F.regexp_extract_all("audit", F.lit("I*[KRD](?:I+$)?"), F.lit(0)).alias("steps"),
        (F.length(F.translate("audit", "D", "")) % 2).alias("opening"),
    )
    joined = numbered(turns).join(by_turn, "conv_id").select(
        "conv_id", F.col("place").alias("row"), "role", "text", "opening", F.element_at("steps", F.col("place")).alias("steps")
    )
    steps = F.translate("steps", "D", "")
    earlier = Window.partitionBy("conv_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = joined.withColumns({"steps": steps, "before": F.coalesce(F.sum(F.length(steps)).over(earlier), F.lit(0))})
    written = placed.where("steps != ''").select("*", F.posexplode(F.split("steps", "")).alias("nth", "step"))
    place = F.col("before") + F.col("nth")
    new_role = F.when((place - F.col("opening")) % 2 == 0, "user").otherwise("assistant")
    return written.select(
        "conv_id",
        place.alias("place"),
        F.when(F.col("step") == "K", F.col("role")).otherwise(new_role).alias("role"),
        F.when(F.col("step") == "I", "").otherwise(F.col("text")).alias("text"),
    )


def digests(rows: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, from rows that lie together and in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conversation != current:
                    done.append((current, digest))
                    current, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield finished(done)
        yield finished([(current, digest)])

    def finished(done: list) -> pa.RecordBatch:
        ended = [(conversation, digest.hexdigest()) for conversation, digest in done if digest]
        ids, texts = zip(*ended) if ended else ((), ())
        return pa.record_batch([pa.array(ids, id_type), pa.array(texts, pa.string())], ["conv_id", "repaired_sha256"])

    conv_id = rows.schema["conv_id"]
    id_type = pa.string() if conv_id.dataType.typeName() == "string" else pa.int64()
    return rows.select("conv_id", "role", "text").mapInArrow(run, StructType([conv_id]).add("repaired_sha256", "string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every ``conv_id`` of ``conversations``, also if no turn of it is left, with its faults, edits and digest."""
    found = plans(turns)
    mended = digests(repaired(turns, found))
    counts = [c for c in found.columns if c not in ("conv_id", "audit")]
    wanted = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    nothing = hashlib.sha256().hexdigest()
    return (
        wanted.join(found, "conv_id", "left")
        .join(mended, "conv_id", "left")
        .select(
            "conv_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
        )
    )
