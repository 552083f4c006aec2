"""Near-duplicate texts by SimHash fingerprints in a vantage-point tree.

A fingerprint bit is set where more than half of a text's shingle hashes set
it, so similar texts differ in few bits. Distinct fingerprints are split by
their Hamming distance from vantage points. Each lives in one shard and visits
every other shard that its search radius reaches; by the triangle inequality
no pair within the radius is missed. Shards are searched the same way, down to
small leaves that are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected, stars
from shelfwise.llm.shared import stored

SAMPLE = 20_000           # fingerprints from which vantage points and radii are taken
PER_SHARD = 16_384
LEAF = 512


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a whole text over its word shingles, repeats included,
    with A-Z in lower case. A text shorter than a shingle is one shingle; a
    text without words has fingerprint 0."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()   # bytes: only A-Z and ASCII spaces count
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(b" ".join(r), seed) for r in runs]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, bits): the fingerprint as a signed 64-bit integer."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["id", "bits"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bits bigint")


def _split(sample: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point and the radius that halves the sample best."""
    point = sample[len(sample) // 2]
    return point, int(np.median(np.bitwise_count(sample ^ point)))


def grow_tree(sample: np.ndarray, levels: int):
    """A tree of (vantage point, radius, inside, outside); leaves are numbered
    None and get their number from ``route``."""
    if levels == 0 or len(sample) < 4:
        return None
    point, radius = _split(sample)
    inside = np.bitwise_count(sample ^ point) < radius
    return point, radius, grow_tree(sample[inside], levels - 1), grow_tree(sample[~inside], levels - 1)


def route(tree, bits: np.ndarray, rows: np.ndarray, reach: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves (by path number) with the rows that belong there (reach 0) or
    whose search ball of radius ``reach`` touches them."""
    if not len(rows):
        return
    if tree is None:
        yield path, rows
        return
    point, radius, inner, outer = tree
    distance = np.bitwise_count(bits[rows] ^ point).astype(np.int64)
    yield from route(inner, bits, rows[distance - reach < radius], reach, 2 * path)
    yield from route(outer, bits, rows[distance + reach >= radius], reach, 2 * path + 1)


def near_links(residents: np.ndarray, visitors: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join everything within ``reach`` bits, as pairs of arrays."""
    if len(residents) > LEAF and len(visitors):
        point, radius = _split(residents)
        d, v = (np.bitwise_count(x ^ point).astype(np.int64) for x in (residents, visitors))
        inside = d < radius
        if 0.05 < inside.mean() < 0.95:
            yield from near_links(residents[inside], visitors[v - reach < radius], reach)
            yield from near_links(residents[~inside], visitors[v + reach >= radius], reach)
            return
    for i in range(0, len(residents), LEAF):
        home = residents[i:i + LEAF]
        for j in range(0, len(visitors), 4 * LEAF):
            guests = visitors[j:j + 4 * LEAF]
            distance = np.bitwise_count(guests[:, None] ^ home[None, :])
            close = (distance <= reach) & (distance > 0)
            rows, cols = close.any(axis=1), close.any(axis=0)
            if rows.any():
                guests, at_home = guests[rows], home[cols]
                to, by = stars(close[rows][:, cols])
                yield guests, at_home[to]
                yield at_home, at_home[by]


def link_fingerprints(distinct: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``bits``) that join
    all pairs which differ in at most ``reach`` bits."""
    n = distinct.count()
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64("bits")).limit(SAMPLE).collect()], np.int64).view(np.uint64)
    tree = grow_tree(sample, max(0, math.ceil(math.log2(max(1, n / PER_SHARD)))) + 2)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for visits, r in ((False, 0), (True, reach)):
                for leaf, rows in route(tree, bits, np.arange(len(bits)), r):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), leaf)), pa.array(np.full(len(rows), visits)),
                         pa.array(bits[rows].view(np.int64))], names=["leaf", "visits", "bits"])

    def search(key: tuple, group: pa.Table) -> pa.Table:
        bits, visits = group["bits"].to_numpy().view(np.uint64), group["visits"].to_numpy()
        found = list(near_links(bits[~visits], bits[visits], reach))
        a, b = (np.concatenate([f[i] for f in found] or [np.empty(0, np.uint64)]).view(np.int64) for i in (0, 1))
        return pa.table({"a": a, "b": b}).filter(pa.array(a != b))

    return (distinct.select("bits").mapInArrow(send, "leaf bigint, visits boolean, bits bigint")
            .groupBy("leaf").applyInArrow(search, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, reach: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: the id, its fingerprint (16 hex digits) and component_id, the
    smallest id reachable by links of at most ``reach`` differing bits.

    Null, empty and blank texts have fingerprint 0 and link like any other.
    Repeated rows share one component. An empty table stays empty.
    """
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = stored(connected(link_fingerprints(distinct, reach)), "fingerprint-groups")
    rooted = distinct.join(groups, distinct["bits"] == groups["id"], "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
