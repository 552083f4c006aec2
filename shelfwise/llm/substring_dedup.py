"""Removing word runs that repeat earlier text, with a count-min prefilter.

A window is ``width`` consecutive words of one document. Most windows occur
once, so only those that a sketch estimates as repeated are grouped exactly.

1. Every task hashes its windows into cells of one wide count-min row and
   hands on the cells it touched. The sketches are merged slice by slice; a
   cell counts as repeated when two windows fell into it. Collisions can only
   raise a count, so no repeated window is lost.
2. Windows in repeated cells are grouped exactly by a 96-bit hash, which finds
   the first occurrence of each.
3. A candidate window that is not the first of its kind repeats earlier text;
   the words it covers go.

The width of the row and the number of slices follow the size of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored

BASE = 0x9E3779B97F4A7C15          # odd, so it has an inverse modulo 2**64
CELLS_PER_BYTE = 8                 # about fifty cells for every window
BYTES_PER_SLICE = 1 << 24
BITS_PER_CELL = 32                 # of the table in which tasks look up repeated cells
CELLS_PER_PASS = 1 << 25           # repeated cells held by a task at once: 128 MB
WINDOWS_AT_ONCE = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_RANDOM = np.random.default_rng(5).integers(1, 1 << 63, (2, 512), np.uint64)


class Powers:
    """Powers of BASE and of its inverse, as long as the longest text so far."""

    up = down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 1 << 16, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, x, np.uint64)]))
                                  for x in (np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))))
        return self.up, self.down


def window_hashes(text: str, width: int, powers: Powers, which: int = 0) -> np.ndarray:
    """One 64-bit hash per window. Each byte of a word has a random value,
    another one at the start of a word, and the hash is their polynomial, so
    white space between words does not count."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    solid = ~_SPACE[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    starts = np.flatnonzero(first[solid])
    if len(starts) < width:
        return np.empty(0, np.uint64)
    values = _RANDOM[which][raw[solid] + 256 * first[solid].astype(np.int64)]
    up, down = powers.upto(len(values) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[:len(values)])])
    ends = np.append(starts[width:], len(values))
    h = (sums[ends] - sums[starts[:len(ends)]]) * down[starts[:len(ends)]]
    return (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def squeeze(values: np.ndarray) -> bytes:
    """Compress 64-bit integers byte plane by byte plane."""
    import zstandard

    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def expand(data: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _by_slice(cells: np.ndarray, slice_bits: int, cell_bits: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted cells: the slice number and its range of positions."""
    edges = np.searchsorted(cells, np.arange(1, 1 << slice_bits, dtype=np.uint64) << np.uint64(cell_bits - slice_bits))
    edges = [0, *edges.tolist(), len(cells)]
    for i in range(1 << slice_bits):
        if edges[i] < edges[i + 1]:
            yield i, slice(edges[i], edges[i + 1])


def _windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Documents with their window hashes, gathered to about a million windows."""
    powers, rows, hashes, n = Powers(), [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            if text and len(h := window_hashes(text, width, powers)):
                rows.append((key, text))
                hashes.append(h)
                n += len(h)
                if n >= WINDOWS_AT_ONCE:
                    yield rows, hashes
                    rows, hashes, n = [], [], 0
    if rows:
        yield rows, hashes


def repeated_cells(texts: DataFrame, width: int, slice_bits: int, cell_bits: int) -> DataFrame:
    """Rows (slice, cells, n): the cells that at least two windows fell into."""
    drop = np.uint64(64 - cell_bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes in _windows(batches, width):
            cells, counts = np.unique(np.concatenate(hashes) >> drop, return_counts=True)
            many = (counts > 1).astype(np.uint64)
            out = [(i, squeeze(np.diff(cells[at], prepend=np.uint64(0)) << np.uint64(1) | many[at]))
                   for i, at in _by_slice(cells, slice_bits, cell_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int32()), pa.array([x[1] for x in out])],
                                             names=["slice", "cells"])

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        parts = [expand(x.as_py()) for x in group["cells"]]
        cells = np.concatenate([np.cumsum(p >> np.uint64(1)) for p in parts])
        many = np.concatenate([p & np.uint64(1) for p in parts])
        order = np.argsort(cells, kind="stable")
        cells, many = cells[order], many[order] == 1
        same = cells[1:] == cells[:-1]
        many[1:] |= same
        found = np.unique(cells[many])
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()),
                         "cells": [squeeze(np.diff(found, prepend=np.uint64(0)))], "n": [len(found)]})

    return (texts.mapInArrow(sketch, "slice int, cells binary").groupBy("slice")
            .applyInArrow(merge, "slice int, cells binary, n bigint"))


def _bit_table(parts: list[bytes]) -> np.ndarray:
    """One bit for each repeated cell, by the lower bits of its number. Other
    cells may share a bit; their windows are told apart by the exact grouping."""
    cells = [np.cumsum(expand(x)) for x in parts]
    size = max(64, BITS_PER_CELL * sum(map(len, cells)))
    table = np.zeros((1 << (size - 1).bit_length()) // 8, np.uint8)
    for c in cells:
        slot = c & np.uint64(8 * len(table) - 1)
        np.bitwise_or.at(table, slot >> np.uint64(3), np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8))
    return table


def _candidates(batches: Iterator[pa.RecordBatch], width: int, cell_bits: int, repeated) -> Iterator[tuple]:
    """Documents with the hashes and positions of windows in repeated cells."""
    parts, drop = repeated.value, np.uint64(64 - cell_bits)
    table = None
    for rows, hashes in _windows(batches, width):
        table = _bit_table(parts) if table is None else table
        slot = (np.concatenate(hashes) >> drop) & np.uint64(8 * len(table) - 1)
        hit = (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
        end = 0
        for (key, text), h in zip(rows, hashes, strict=True):
            end += len(h)
            positions = np.flatnonzero(hit[end - len(h):end])
            if len(positions):
                yield key, text, h, positions


def first_occurrences(texts: DataFrame, width: int, slice_bits: int, cell_bits: int, repeated) -> DataFrame:
    """Rows (id, at): the first window of every kind among the candidates.

    Each task hands on only its own first window of a kind, so a passage that
    a third of all documents share is a few rows for every task."""
    kind = texts.schema["id"].dataType.simpleString()
    powers = Powers()

    def emit(ids: list, h1: np.ndarray, h2: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        keep = _firsts(np.array(ids), h1, h2, at)
        h1, h2, at, ids = h1[keep], h2[keep], at[keep], [ids[i] for i in keep]
        out = list(_by_slice(h1 >> np.uint64(64 - cell_bits), slice_bits, cell_bits))
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in out], pa.int32()), pa.array([squeeze(np.diff(h1[s], prepend=np.uint64(0))) for _, s in out]),
             pa.array([h2[s].tobytes() for _, s in out]), pa.array([ids[s] for _, s in out]),
             pa.array([at[s].tolist() for _, s in out], pa.list_(pa.int32()))], names=["slice", "h1", "h2", "ids", "at"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, n = [], [], 0
        for key, text, h, positions in _candidates(batches, width, cell_bits, repeated):
            second = window_hashes(text, width, powers, 1)[positions] >> np.uint64(32)
            parts.append((h[positions], second.astype("<u4"), positions.astype(np.int32)))
            ids += [key] * len(positions)
            if len(ids) >= WINDOWS_AT_ONCE:
                yield emit(ids, *(np.concatenate(x) for x in zip(*parts)))
                ids, parts = [], []
        if ids:
            yield emit(ids, *(np.concatenate(x) for x in zip(*parts)))

    def least(key: tuple, group: pa.Table) -> pa.Table:
        h1 = np.concatenate([np.cumsum(expand(x.as_py())) for x in group["h1"]])
        h2 = np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in group["h2"]])
        ids, at = (pa.concat_arrays([x.flatten() for x in group[c].chunks]) for c in ("ids", "at"))
        keep = _firsts(ids.to_numpy(zero_copy_only=False), h1, h2, at.to_numpy())
        return pa.table({"id": ids.take(pa.array(keep)), "at": at.take(pa.array(keep))})

    rows = texts.mapInArrow(send, f"slice int, h1 binary, h2 binary, ids array<{kind}>, at array<int>")
    return rows.groupBy("slice").applyInArrow(least, f"id {kind}, at int")


def _firsts(ids: np.ndarray, h1: np.ndarray, h2: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows that are the first of their hash by (id, at), in order of hash."""
    rank = np.unique(ids, return_inverse=True)[1] if ids.dtype == object or ids.dtype.kind == "U" else ids
    order = np.lexsort((at, rank, h2, h1))
    a, b = h1[order], h2[order]
    return order[np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])]


def remove_repeats(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, n_words, n_removed and text (kept words, one space apart).

    A word goes when a window over it has the words of a window that starts
    earlier: in a document with a smaller id, or before it in the same one.
    A null text has no words. Rows without an id are never removed from, nor
    do they remove from others. Rows repeating an id count as one document: the
    same text under the same id stays whole in each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    named = texts.where("id is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slice_bits = max(4, (size // BYTES_PER_SLICE).bit_length())
    cell_bits = min(62, max(24, (CELLS_PER_BYTE * size).bit_length()))
    cells = stored(repeated_cells(named, width, slice_bits, cell_bits), "repeated-cells")
    passes = max(1, -(-(cells.agg(F.sum("n")).first()[0] or 0) // CELLS_PER_PASS))
    kind = texts.schema["id"].dataType.simpleString()
    covered = []
    for i in range(passes):            # each pass holds a bounded part of the repeated cells
        repeated = spark.sparkContext.broadcast(
            [r[0] for r in cells.where(F.col("slice") % passes == i).orderBy("slice").select("cells").collect()])

        def positions(batches: Iterator[pa.RecordBatch], repeated=repeated) -> Iterator[pa.RecordBatch]:
            found = ((key, at.tolist()) for key, _, _, at in _candidates(batches, width, cell_bits, repeated))
            while some := list(islice(found, 1000)):
                ids, at = zip(*some)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(at, pa.list_(pa.int32()))], names=["id", "at"])

        firsts = (first_occurrences(named, width, slice_bits, cell_bits, repeated)
                  .groupBy("id").agg(F.collect_list("at").alias("own")))
        found = named.mapInArrow(positions, f"id {kind}, at array<int>").join(firsts, "id", "left")
        covered.append(stored(found.select("id", F.array_except("at", F.coalesce("own", F.array().cast("array<int>"))).alias("at"))
                              .where(F.size("at") > 0), "repeated-windows"))
        repeated.unpersist()
    every = covered[0]
    for more in covered[1:]:
        every = every.unionByName(more)
    every = every.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept = [], [], []
            for text, at in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                total.append(len(words))
                if at.is_valid:
                    edge = np.zeros(len(words) + width + 1, np.int64)
                    starts = at.values.to_numpy()
                    starts = starts[starts < len(words)]
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + width, -1)
                    stays = np.cumsum(edge)[:len(words)] == 0
                    words = [w for w, s in zip(words, stays.tolist(), strict=True) if s]
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                names=[id_col, "n_words", "n_removed", "text"])

    return texts.join(every, "id", "left").select("id", "text", "at").mapInArrow(
        cut, f"`{id_col}` {kind}, n_words bigint, n_removed bigint, text string")
