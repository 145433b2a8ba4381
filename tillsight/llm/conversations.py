"""Faults in the structure of conversations, and the cheapest edits that repair them.

A repaired conversation is empty, or is pairs of a user and an assistant turn after at most one system
turn. Turns may be kept, deleted, given another role or inserted; an iterative-deepening A* search
finds the cheapest edits. Conversations are read in order, a stretch of turns at a time, so a very long
one needs no more memory than its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import materialize

BLANK, DUPLICATE, TRUNCATED, FINE = "b", "d", "t", ""
DELETE, INSERT, KEEP, REROLE = "DIKR"  # their order decides between equally cheap repairs
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: What was said last: nothing, or a turn of the system, user or assistant. Each allows certain roles next.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: Turns that are searched at once.
STRETCH = 64
WHITE = " \t\n\x0b\x0c\r"


def number_turns(rows: DataFrame) -> DataFrame:
    """Add `place`, the turn's place in its conversation from 1, and its first `fault`, '' if it has none.

    Turns go by `turn`, NULLs first; turns of equal number go by role and text. A NULL role or text
    counts as a space. Rows without a conv_id are left out.
    """
    rows = rows.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = F.col("turn").asc_nulls_first()
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order))
    said = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(said == "", BLANK).when(F.col("again") > 1, DUPLICATE)
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(order, "role", "text", "again"))
    return rows.withColumn("again", again).withColumns({"place": place, "fault": fault}).drop("again")


def count_faults(turns: DataFrame) -> DataFrame:
    """Missing turn numbers, faulty turns and adjacent roles that may not follow each other, by conversation."""
    before = Window.partitionBy("conv_id").orderBy("place")
    turns = turns.select("conv_id", "turn", "fault", F.left("role", F.lit(1)).alias("initial"), "place")
    turns = turns.withColumns({"last": F.lag("initial").over(before), "new": ~F.col("turn").eqNullSafe(F.lag("turn").over(before))})
    span = F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new") & F.col("turn").isNotNull())
    faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return turns.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"), *[F.count_if(F.col("fault") == f).alias(name) for name, f in faults.items()],
        F.count_if(~F.concat("last", "initial").isin("su", "ua", "au")).alias("illegal"))


def steps(turn: tuple[str, str] | None, said: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits that are possible before or at a turn: edit, cost, turns done and what was said last then.

    `turn` is its role's initial and its fault, or None after the last one.
    """
    wanted = NEXT[said]["a" if said == USER else "u"]
    if turn:
        yield DELETE, DELETE_COST, 1, said
    yield INSERT, INSERT_COST, 0, wanted
    if turn and turn[1] not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if turn[1] == TRUNCATED else 0
        if turn[0] in NEXT[said]:
            yield KEEP, extra, 1, NEXT[said][turn[0]]
        yield REROLE, REROLE_COST + extra, 1, wanted


def cheapest_edits(turns: list[tuple[str, str]], said: int, ends: Collection[int], failed: dict) -> tuple[float, str]:
    """Cost and edits of the cheapest repair that ends with one of `ends`; of equals, the first by ASCII.

    The search goes depth first through the edits in their order and gives up a path whose cost, with
    the least that the remaining turns need, exceeds the bound. If all paths fail, the bound rises to
    the lowest cost that was turned down. `failed` remembers what each failed state needs at least;
    searches over the same turns with the same `ends` can share it.
    """
    forced = {BLANK: DELETE_COST, DUPLICATE: DELETE_COST, TRUNCATED: min(TRUNCATED_COST, DELETE_COST), FINE: 0}
    least = [0]
    for _, fault in reversed(turns):
        least.append(least[-1] + forced[fault])
    least.reverse()
    # A system turn comes first or never, so some ends cannot be reached any more.
    open_ends = {s: USER in ends or ASSISTANT in ends or s in ends or (s == NOTHING and SYSTEM in ends) for s in NEXT}
    needs = lambda at, said: failed.get((at, said), least[at] if open_ends[said] else inf)

    def search(at: int, said: int, budget: float) -> str | None:
        if at == len(turns) and said in ends:
            return ""
        needed = inf
        for edit, cost, done, after in steps(turns[at] if at < len(turns) else None, said):
            if cost + needs(at + done, after) <= budget and (rest := search(at + done, after, budget - cost)) is not None:
                return edit + rest
            needed = min(needed, cost + needs(at + done, after))
        failed[at, said] = needed
        return None

    bound = needs(0, said)
    while bound < inf:
        if (found := search(0, said, bound)) is not None:
            return bound, found
        bound = failed[0, said]
    return inf, ""


def repair(turns: Iterator[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, given initial and fault of its turns.

    Long conversations are searched in stretches. What is cheapest up to a stretch's end, for each role
    that may be said last there, is all that the next stretch needs to know.
    """
    best, stretch = {NOTHING: (0, "")}, []

    def advance(ends: list[Collection[int]]) -> dict[int, tuple[float, str]]:
        found = {}
        for end in ends:
            failed: dict = {}
            options = [(cost + more, edits + new) for said, (cost, edits) in best.items()
                       for more, new in [cheapest_edits(stretch, said, end, failed)]]
            found[min(end)] = min(options)
        return {end: option for end, option in found.items() if option[0] < inf}

    for turn in turns:
        if len(stretch) == STRETCH:
            best, stretch = advance([{s} for s in NEXT]), []
        stretch.append(turn)
    return advance([{NOTHING, ASSISTANT}])[NOTHING]


def in_order(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of each conversation one after the other in one task, which can read them as a stream."""
    return rows.select("conv_id", "place", *columns).repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and rows, from rows in order."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def find_edits(turns: DataFrame) -> DataFrame:
    """`conv_id`, `cost` and `audit`, the initials of the cheapest edits, of every conversation."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in streamed(batches):
            cost, audit = repair(row[1:] for row in rows)
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "cost": int(cost), "audit": audit}])

    light = in_order(turns.withColumn("initial", F.left("role", F.lit(1))), ["initial", "fault"])
    return light.mapInArrow(search, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, cost long, audit string")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """`conv_id`, `place`, `role` and `text` of the turns that the edits leave. Inserted turns are empty.

    Users and assistants take turns, so a turn's place tells the role that it was given.
    """
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    each = edits.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit <> ''")
    each = each.withColumns({"place": F.sum(F.when(F.col("edit") != INSERT, 1).otherwise(0)).over(so_far),
                             "new": F.sum(F.when(F.col("edit") != DELETE, 1).otherwise(0)).over(so_far)}).where(F.col("edit") != DELETE)
    length = F.length(F.replace("audit", F.lit(DELETE), F.lit("")))
    each = each.join(edits.select("conv_id", (length % 2).alias("led")), "conv_id")  # an odd number is led by a system turn
    joined = each.join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    given = F.when((F.col("new") - F.col("led")) % 2 == 1, "user").otherwise("assistant")
    return joined.select("conv_id", F.col("new").alias("place"), F.when(F.col("edit") == KEEP, F.col("role")).otherwise(given).alias("role"),
                         F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """`conv_id` and `sha256` of all `role:text` of a conversation in order, joined by line feeds."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in streamed(batches):
            code, gap = hashlib.sha256(), b""
            for _, role, text in rows:
                code.update(b"%s%s:%s" % (gap, role, text))
                gap = b"\n"
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "sha256": code.hexdigest()}])

    plain = turns.withColumns({c: F.col(c).cast("binary") for c in ("role", "text")})
    return in_order(plain, ["role", "text"]).mapInArrow(
        digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(rows: DataFrame) -> DataFrame:
    """Faults, cost and edits of the cheapest repair and a digest of the repaired turns, by conversation.

    `rows` has `conv_id`, `turn`, `role` and `text`. A conversation of which nothing is left has the
    digest of an empty text. `number_turns` says how NULLs, ties and repeated rows are read. An empty
    table gives an empty report.
    """
    turns = materialize(number_turns(rows))
    edits = materialize(find_edits(turns))
    digests = conversation_digests(repaired_turns(turns, edits))
    nothing = F.lit(hashlib.sha256().hexdigest())
    report = count_faults(turns).join(edits, "conv_id").join(digests, "conv_id", "left")
    return report.withColumn("repaired_sha256", F.coalesce("sha256", nothing)).drop("sha256")
