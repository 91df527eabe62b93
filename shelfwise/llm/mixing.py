"""An order of all documents in which every stretch holds the sources in their
target weights.

Each source is cut into blocks.  In proportionate-fair scheduling, block k of a
source of weight w may start at floor(k / w) and is due at ceil((k + 1) / w);
always running the released block that is due first keeps every source within
less than one block of its share at any time.  Weights are rounded to whole
quotas of a period, so the schedule of one period, made on the driver, repeats
for a corpus of any size.  A source that has run out leaves its slots unused, and
those of the others keep their proportions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import checkpointed
from shelfwise.llm.positions import numbered

PERIOD = 4096
BLOCK_ROWS = 64
#: Up to so many sources, their slots (16 numbers each) are broadcast.
MOST_BROADCAST = 100_000
# Exponent applied to the sources' own shares when no target weights are given:
# below 1, small sources weigh more than their size.
SMOOTHING = 0.7


def whole_quotas(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """``weights`` as whole numbers that add up to ``period``, at least 1 each."""
    total = sum(weights.values())
    exact = {s: max(1.0, w * period / total) for s, w in weights.items()}
    scale = (period - len(exact)) / max(sum(exact.values()) - len(exact), 1e-9)
    exact = {s: 1 + (x - 1) * scale for s, x in exact.items()}
    quotas = {s: int(x) for s, x in exact.items()}
    short = period - sum(quotas.values())
    for s in sorted(exact, key=lambda s: (quotas[s] - exact[s], s))[:short]:
        quotas[s] += 1
    return quotas


def fair_slots(quotas: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks in one period of sum(quotas) slots."""
    period = sum(quotas.values())
    waiting = [(0, source) for source in sorted(quotas)]  # release and source of each next block
    ready: list[tuple[int, str]] = []
    slots: dict[str, list[int]] = {source: [] for source in quotas}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            source = heappop(waiting)[1]
            heappush(ready, (-(-(len(slots[source]) + 1) * period // quotas[source]), source))
        source = heappop(ready)[1]
        own = slots[source]
        own.append(slot)
        if len(own) < quotas[source]:
            heappush(waiting, (len(own) * period // quotas[source], source))
    return slots


def mixing_plan(blocks: Mapping[str, int], weights: Mapping[str, float]) -> list[tuple[str, int, int, int, list[int]]]:
    """(source, first slot, period, end of the target phase, slots) of each source.

    Block n of a source has the (n modulo their number)th of its slots, one
    period later for each time it has used them all.  The target phase ends where
    the first source runs out.  Sources without a weight follow after the others,
    by their size, and have no target phase."""
    plan, begin = [], 0
    named = {s: w for s, w in weights.items() if w > 0 and blocks.get(s)}
    for shares in (named, {s: float(n) for s, n in blocks.items() if n and s not in named}):
        if not shares:
            continue
        quotas = whole_quotas(shares, max(PERIOD, 16 * len(shares)))
        slots, period, start = fair_slots(quotas), sum(quotas.values()), begin

        def slot(source: str, block: int) -> int:
            return start + block // quotas[source] * period + slots[source][block % quotas[source]]

        until = min(slot(s, blocks[s]) for s in shares) if shares is named else -1
        plan += [(s, start, period, until, slots[s]) for s in shares]
        begin = max(slot(s, blocks[s] - 1) for s in shares) + 1
    return plan


def _placed(rows: DataFrame, weights: Mapping[str, float] | None, block_rows: int, key: Sequence[str]) -> DataFrame:
    """``rows`` with block, slot, place and phase by their column ``_source``;
    ``key`` tells rows apart."""
    counts = {r["_source"]: r["n"] for r in rows.groupBy("_source").agg(F.count(F.lit(1)).alias("n")).collect()}
    if weights is None:
        weights = {s: n ** SMOOTHING for s, n in counts.items()}
    schedule = rows.sparkSession.createDataFrame(
        mixing_plan({s: -(-n // block_rows) for s, n in counts.items()}, weights),
        "_source string, _begin long, _period long, _until long, _slots array<int>")
    if len(counts) <= MOST_BROADCAST:
        schedule = F.broadcast(schedule)

    placed = (numbered(rows, ["_source"], key, sum(counts.values()), "_position")
              .withColumn("block", F.floor(F.col("_position") / block_rows))
              .withColumn("place", (F.col("_position") % block_rows).cast("int")))
    quota = F.size("_slots")
    slot = F.col("_begin") + F.floor(F.col("block") / quota) * F.col("_period") + F.get("_slots", (F.col("block") % quota).cast("int"))
    phase = F.when(F.col("_until") < 0, "rest").when(F.col("slot") < F.col("_until"), "target").otherwise("remaining")
    return placed.join(schedule, "_source").withColumn("slot", slot).withColumn("phase", phase)


def _source(source_col: str) -> Column:
    return F.coalesce(F.col(f"`{source_col}`").cast("string"), F.lit("")).alias("_source")


def mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, block_rows: int = BLOCK_ROWS,
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: doc_id, source, block, slot, place and phase.

    Sorting by (slot, place) gives the mix.  ``weights`` maps sources to
    positive target weights.  ``phase`` is "target" while all of them have
    documents.  When one runs out, the others go on by their weights, as
    "remaining", so that no document is dropped or repeated; slots then have gaps.  Sources that
    ``weights`` does not name follow at the end, as "rest", by size.  Without
    ``weights`` the sources' shares of the rows, raised to ``SMOOTHING``, are
    the target.  A null source is the source "".  The driver holds one row
    per source and the slots of one period.  An empty table gives an empty result.
    """
    rows = checkpointed(docs.select(F.col(id_col).alias("doc_id"), _source(source_col)))
    return _placed(rows, weights, block_rows, ["doc_id"]).select(
        "doc_id", F.col("_source").alias("source"), "block", "slot", "place", "phase")


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, block_rows: int = BLOCK_ROWS,
        id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """All rows of ``docs`` with all their columns, in mixed order: written as
    files, reading them one after the other gives the mix.  Rows may share an
    id or have none."""
    values = [F.to_json(F.struct(F.col(f"`{f.name}`"))) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`")
              for f in docs.schema.fields]
    rows = docs.select(F.struct("*").alias("_values"), _source(source_col), F.col(f"`{id_col}`").alias("_id"), F.xxhash64(*values).alias("_content"))
    return (_placed(rows, weights, block_rows, ["_id", "_content"])
            .repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select("_values.*"))
