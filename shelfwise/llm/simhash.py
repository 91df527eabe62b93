"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in few bits are found by covering locality-sensitive
hashing: 2^(r+1) - 1 structured masks, each keeping about half of the 64 bits,
such that for any r differing bits at least one mask keeps none of them.  Every
pair within the radius therefore shares a masked value in some table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import checkpointed
from shelfwise.llm.components import connected_components
from shelfwise.llm.exact_dedup import with_row_key

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 15


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """Masks of which, for any ``radius`` bit positions, at least one has all
    of them clear.

    Position i gets the non-zero vector 1 + i mod (2^(r+1) - 1) of r + 1 bits;
    mask v has the positions whose vector has an odd product with v.  For any r
    vectors some v is orthogonal to all of them."""
    vectors = (1 << radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if (v & 1 + i % vectors).bit_count() % 2) for v in range(1, vectors + 1)]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text, as an unsigned number.

    ASCII letters are lower-cased and words split at ASCII white space.  A bit
    is set if more than half of the hashes of the word shingles, repeats
    included, have it.  A text with fewer words is one shingle; one without
    words gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(shingle, len(words)):]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[s:e - 1], SEED) for s, e in zip(starts[part], ends[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > len(ends)))


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a signed 64-bit number."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_signed(fingerprint(text.as_py(), shingle)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _flips(mask: int, most: int) -> list[int]:
    """All changes of up to ``most`` bits outside ``mask``."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    return [_signed(sum(c)) for n in range(most + 1) for c in combinations(free, n)]


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits.

    Values that share a masked key differ only outside the mask.  Two of them
    are within the radius exactly if some value lies within half the radius
    (rounded down) of one and half (rounded up) of the other, so each emits the
    values around it, and all that meet at a value are linked to the least of
    those nearest to it.  No pairs are enumerated, however full a key is."""
    masks = covering_masks(radius)
    keys = F.explode(F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
                               for t, m in enumerate(masks)]))
    keyed = distinct.select("fingerprint", keys.alias("k")).select("fingerprint", "k.table", "k.key")
    shared = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = checkpointed(keyed.join(shared, ["table", "key"]).select("fingerprint", "table"))

    spark = distinct.sparkSession
    near, far = radius // 2, radius - radius // 2
    around = spark.createDataFrame(
        [(t, [(flip, flip.bit_count() <= near if flip >= 0 else (flip + (1 << BITS)).bit_count() <= near)
              for flip in _flips(m, far)]) for t, m in enumerate(masks)],
        "table int, flips array<struct<bits: long, near: boolean>>")
    values = (met.join(F.broadcast(around), "table").select("fingerprint", F.explode("flips").alias("f"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("f.bits")).alias("value"), "f.near"))
    hubs = (values.groupBy("value").agg(F.collect_set("fingerprint").alias("members"),
                                        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("b"))
            .where(F.col("b").isNotNull() & (F.size("members") > 1)))
    return hubs.select(F.explode("members").alias("a"), "b").where("a != b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest id that can be reached over fingerprints
    differing in at most ``radius`` bits.

    Texts without words, null ones included, have fingerprint zero and link
    like any other.  An empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = checkpointed(connected_components(close_links(distinct, radius)))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = checkpointed(rooted.join(firsts, "root").select("fingerprint", "component_id"))
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Rows that share an id, or have none, are still told apart by their texts."""
    keyed = with_row_key(docs, id_col, text_col)
    groups = near_duplicate_groups(keyed, shingle, radius, "_row", "_text")
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(dropped, "_row", "left_anti").dropDuplicates(["_row"]).select("_values.*")
