"""Packing token pieces into sequences of a fixed capacity.

Texts are encoded and cut into pieces no longer than a sequence. Packing then
needs only the histogram of piece lengths (at most ``capacity`` entries): it
places lengths longest first, each into the emptiest open pack that has room,
and keeps counts of packing patterns instead of single packs. The patterns
meet the pieces again by rank: the r-th piece of a length takes the r-th place
that the patterns hold for that length.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored
from shelfwise.llm.tokens import ID_BYTES, text_encoder

PLACES = "length int, first bigint, last bigint, sequence bigint, offset bigint"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, add ``end_id`` and cut it every ``capacity`` ids.

    Returns per piece: the id column, start, length, ids (little-endian 32-bit
    integers), doc_tokens and nth (how many pieces of its length the same task cut
    before it). A null or empty text is the end id alone.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema[id_col].dataType.simpleString()
    step = capacity * ID_BYTES
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, cut_before = text_encoder(tokenizer_file), Counter()
        for batch in batches:
            owner, start, ids, total, nth = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                whole = encoder.encode(text.as_py()) + end
                for at in range(0, len(whole), step):
                    owner.append(row)
                    start.append(at // ID_BYTES)
                    ids.append(whole[at:at + step])
                    total.append(len(whole) // ID_BYTES)
                    nth.append(cut_before[len(ids[-1])])
                    cut_before[len(ids[-1])] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()),
                 pa.array([len(x) // ID_BYTES for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(total, pa.int64()), pa.array(nth, pa.int64())],
                names=[id_col, "start", "length", "ids", "doc_tokens", "nth"])

    return rows.mapInArrow(
        cut, f"`{id_col}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, nth bigint")


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; see ``PLACES`` for the rows.

    Every row says: pieces ``first`` to ``last`` (exclusive) of that length go
    to consecutive sequences from ``sequence`` on, at ``offset``.
    """
    free: list[int] = []                     # open room sizes, ascending
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    closed: list[tuple[int, tuple[int, ...]]] = []

    def put(room: int, count: int, pattern: tuple[int, ...]) -> None:
        if room == 0:
            closed.append((count, pattern))
        else:
            if room not in open_packs:
                bisect.insort(free, room)
                open_packs[room] = []
            open_packs[room].append((count, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not free or free[-1] < length:
                put(capacity - length, left, (length,))
                break
            room = free[-1]                  # the shortest pack has the most room
            count, pattern = open_packs[room].pop()
            if not open_packs[room]:
                del open_packs[room]
                free.pop()
            used = min(count, left)
            if count > used:
                put(room, count - used, pattern)
            put(room - length, used, (*pattern, length))
            left -= used
    rows, sequence, taken = [], 0, dict.fromkeys(counts, 0)
    for count, pattern in closed + [x for packs in open_packs.values() for x in packs]:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], taken[length] + count, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return rows


def pack(pieces: DataFrame, capacity: int = 1024, nth: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (any rows with a
    ``length`` from 1 to ``capacity``). Repeated rows are packed like others;
    an empty table stays empty.

    ``nth`` names a column that numbers the pieces of each length in every task
    from 0, without gaps, as ``token_pieces`` does; it is not returned. The pieces
    then stay where they are. Without it they are shuffled once to be numbered.
    """
    # Row numbers are fixed once written. Their upper bits name the slice that
    # wrote the row; ranks are counted slice by slice, so that no length,
    # however common, is ranked in one task.
    rows = (stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
            .withColumn("_slice", F.shiftright("_row", 33)))
    per_slice = stored(rows.groupBy("length", "_slice").agg(F.count("*").alias("_n")), "piece-counts")
    counts = {r[0]: r[1] for r in per_slice.groupBy("length").agg(F.sum("_n")).collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    # Bounded by the capacity, whatever the number of pieces.
    places = rows.sparkSession.createDataFrame(pack_histogram(counts, capacity), PLACES)
    before = per_slice.select(
        "length", "_slice",
        (F.sum("_n").over(W.partitionBy("length").orderBy("_slice")) - F.col("_n")).alias("_before"))
    within = F.row_number().over(W.partitionBy("length", "_slice").orderBy("_row")) - 1 if nth is None else F.col(nth)
    # Three numbers for each length in a slice: far smaller than the pieces, which need not move.
    ranked = (rows.withColumn("_rank", within).join(F.broadcast(before), ["length", "_slice"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    p = F.broadcast(places.withColumnsRenamed({c: f"_p_{c}" for c in places.columns}))
    placed = ranked.join(p, (F.col("length") == F.col("_p_length")) & (F.col("_rank") >= F.col("_p_first"))
                         & (F.col("_rank") < F.col("_p_last")))
    return placed.select(
        *[F.col(c) for c in pieces.columns if c != nth],
        (F.col("_p_sequence") + F.col("_rank") - F.col("_p_first")).alias("sequence_id"),
        F.col("_p_offset").alias("offset"))
