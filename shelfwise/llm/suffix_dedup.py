"""Removing byte strings that repeat an earlier document, in suffix order.

A suffix whose longest previous factor (the longest start it shares with any
suffix of an earlier document) reaches ``width`` bytes is a later copy. Of all
suffixes in order, the nearest ones above and below from an earlier document
share the longest starts, so two looks decide.

Suffixes are ordered bucket by bucket. The bucket of a suffix is the smallest
hash among the short strings in its first ``width`` bytes: equal suffixes share
it, and so do most neighbours, which travel together as one piece of text.

1. Texts are packed into blocks. Each block names its buckets once, and learns
   which of them another document also uses. All others hold no copies.
2. For shared buckets each block sends every distinct piece once, in the name
   of the first document that has it. The suffixes of a bucket are put in
   order, and the block learns for each of its pieces which suffixes are copies.
3. Every block removes the bytes that copies cover.

Blocks and slices of buckets have a bounded size, so a passage that a third of
all documents share is one short piece for every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored
from shelfwise.llm.substring_dedup import expand, squeeze

BLOCK_BYTES = 1 << 22              # text of a block; a longer document is a block of its own
SLICE_BYTES = 1 << 22              # text for each slice of the buckets
LONGEST_PIECE = 4096               # suffixes in one piece, for texts such as one letter repeated
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
_NO_ID = np.iinfo(np.int64).max


def pack_blocks(texts: DataFrame) -> DataFrame:
    """Rows (block, docs): compressed Arrow streams of (id, text as bytes), by id."""
    kind = pa.schema([("id", pa.int64()), ("text", pa.binary())])

    def packed(rows: list) -> bytes:
        rows.sort(key=lambda r: _NO_ID if r[0] is None else r[0])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, kind, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind))
        return sink.getvalue().to_pybytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if rows and size + len(row[1]) > BLOCK_BYTES:
                    yield pa.record_batch([pa.array([number]), pa.array([packed(rows)])], ["block", "docs"])
                    number, rows, size = number + 1, [], 0
                rows.append(row)
                size += len(row[1])
        if rows:
            yield pa.record_batch([pa.array([number]), pa.array([packed(rows)])], ["block", "docs"])

    return texts.mapInArrow(pack, "block bigint, docs binary")


class Block:
    """The documents of a block, end to end, cut into pieces: runs of suffixes
    of one document that share a bucket."""

    def __init__(self, docs: bytes, width: int):
        table = pa.ipc.open_stream(docs).read_all().combine_chunks()
        self.ids = table["id"].to_pylist()
        self.keys = np.array([_NO_ID if i is None else i for i in self.ids], np.int64)
        texts = table["text"].to_pylist()
        self.raw = b"".join(texts)
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = self.ends - [len(t) for t in texts]
        self.width = width
        n = len(self.raw) - width + 1
        if n <= 0:
            self.at = self.size = self.doc = np.empty(0, np.int64)
            self.bucket = np.empty(0, np.uint64)
            return
        text, words = np.frombuffer(self.raw, np.uint8), width // 16
        eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).astype(np.uint64)
        count = len(text) - 8 * words + 1
        least = np.zeros(count, np.uint64)
        for i in range(words):
            least = (least ^ eight[8 * i:8 * i + count]) * _ODD[i % 3]
            least ^= least >> np.uint64(29)
        del eight
        span, reach = 1, width - 8 * words + 1
        while span < reach:                       # smallest hash of ever longer stretches
            step = min(span, reach - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        # A piece ends where the bucket changes or the document has no further suffix.
        cut = np.zeros(n + 1, bool)
        cut[1:n] = least[1:] != least[:-1]
        cut[::LONGEST_PIECE] = True
        last = np.maximum(self.ends - width + 1, self.starts)
        cut[self.starts[self.starts < n]] = cut[last[last < n]] = True
        cut[n] = True
        at = np.flatnonzero(cut)
        doc = np.searchsorted(self.ends, at[:-1], "right")
        whole = at[:-1] + width <= self.ends[doc]
        self.at, self.size, self.doc = at[:-1][whole], np.diff(at)[whole], doc[whole]
        self.bucket = least[self.at] * _ODD[3]

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct buckets in order, and whether several documents use them."""
        order = np.argsort(self.bucket, kind="stable")
        bucket, owner = self.bucket[order], self.keys[self.doc[order]]
        first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else order
        return bucket[first], (np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
                               if len(first) else np.empty(0, bool))

    def shared(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces in shared buckets: their numbers, which distinct text each has,
        and the first piece of every distinct text, in order of buckets."""
        rows = np.flatnonzero(shared[np.searchsorted(self.buckets()[0], self.bucket)])
        rows = rows[np.argsort(self.bucket[rows], kind="stable")]
        known: dict[bytes, int] = {}
        ends = self.at + self.size + self.width - 1
        texts = [self.raw[a:b] for a, b in zip(self.at[rows].tolist(), ends[rows].tolist())]
        which = np.array([known.setdefault(t, len(known)) for t in texts], np.int64)
        return rows, which, rows[np.unique(which, return_index=True)[1]]


def slices_of(buckets: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(slice, from, to) for ordered buckets, by their upper bits."""
    number = (buckets >> np.uint64(64 - bits)).astype(np.int64)
    edge = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]])) if len(number) else []
    return [(int(number[a]), int(a), int(b)) for a, b in zip(edge, [*edge[1:], len(number)])]


def _flags(parts: list | None, count: int) -> np.ndarray:
    """The answers of all slices to one block, in the order it asked."""
    parts = sorted(parts or [], key=lambda p: p["slice"])
    bits = [np.unpackbits(np.frombuffer(p["flags"], np.uint8), count=p["n"]) for p in parts]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(count, bool)


def _answers(asked: DataFrame, answer: Callable) -> DataFrame:
    """Group what the blocks ask by slice, and every slice's answers by block."""
    answers = asked.groupBy("slice").applyInArrow(answer, "block bigint, slice int, n int, flags binary")
    return answers.groupBy("block").agg(F.collect_list(F.struct("slice", "n", "flags")).alias("flags"))


def _answer(slice_: pa.Scalar, blocks: list[int], flags: list[np.ndarray]) -> pa.Table:
    return pa.table({"block": pa.array(blocks, pa.int64()), "slice": pa.array([slice_.as_py()] * len(blocks), pa.int32()),
                     "n": pa.array([len(f) for f in flags], pa.int32()), "flags": [np.packbits(f).tobytes() for f in flags]})


def shared_buckets(blocks: DataFrame, width: int, bits: int) -> DataFrame:
    """Per block, one flag for each of its buckets: does another document use it?"""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                buckets, many = Block(docs, width).buckets()
                out = slices_of(buckets, bits)
                yield pa.record_batch(
                    [pa.array([s for s, _, _ in out], pa.int32()), pa.array([number] * len(out), pa.int64()),
                     pa.array([squeeze(np.diff(buckets[a:b], prepend=np.uint64(0))) for _, a, b in out], pa.binary()),
                     pa.array([np.packbits(many[a:b]).tobytes() for _, a, b in out], pa.binary())],
                    ["slice", "block", "buckets", "many"])

    def answer(key: tuple, group: pa.Table) -> pa.Table:
        asked = [np.cumsum(expand(x)) for x in group["buckets"].to_pylist()]
        every = np.concatenate(asked)
        many = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=len(a))
                               for m, a in zip(group["many"].to_pylist(), asked)]).astype(bool)
        _, which, count = np.unique(every, return_inverse=True, return_counts=True)
        shared = count > 1
        shared[which[many]] = True
        return _answer(key[0], group["block"].to_pylist(), np.split(shared[which], np.cumsum([len(a) for a in asked])[:-1]))

    return _answers(blocks.mapInArrow(ask, "slice int, block bigint, buckets binary, many binary"), answer)


def nearest_earlier(docs: np.ndarray) -> np.ndarray:
    """For each place in suffix order, the nearest place above it whose document
    comes earlier; -1 if there is none."""
    near = np.arange(-1, len(docs) - 1)
    open_ = np.arange(len(docs))
    while len(open_ := open_[(near[open_] >= 0) & (docs[near[open_]] >= docs[open_])]):
        near[open_] = near[near[open_]]           # whatever lies between is no earlier either
    return near


def later_copies(suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which suffixes, cut to the width that counts, an earlier document also has."""
    order = np.argsort(suffixes, kind="stable")
    ordered, docs = suffixes[order], docs[order]
    text = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
    above, below = nearest_earlier(docs), len(docs) - 1 - nearest_earlier(docs[::-1])[::-1]
    out = np.empty(len(docs), bool)
    out[order] = (((above >= 0) & (text[above] == text))
                  | ((below < len(docs)) & (text[np.minimum(below, len(docs) - 1)] == text)))
    return out


def copied_suffixes(blocks: DataFrame, width: int, bits: int) -> DataFrame:
    """Per block, one flag for each suffix of its distinct pieces in shared
    buckets: does a document before the piece's first one hold it too?"""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs, flags in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block = Block(docs, width)
                first = block.shared(_flags(flags, len(block.buckets()[0])))[2]
                size, at = block.size[first], block.at[first]
                text = [block.raw[a:b] for a, b in zip(at.tolist(), (at + size + width - 1).tolist())]
                owner, out = block.keys[block.doc[first]], slices_of(block.bucket[first], bits)
                yield pa.record_batch(
                    [pa.array([s for s, _, _ in out], pa.int32()), pa.array([number] * len(out), pa.int64()),
                     pa.array([size[a:b].astype("<u2").tobytes() for _, a, b in out], pa.binary()),
                     pa.array([squeeze(owner[a:b]) for _, a, b in out], pa.binary()),
                     pa.array([b"".join(text[a:b]) for _, a, b in out], pa.binary())],
                    ["slice", "block", "sizes", "owners", "text"])

    def answer(key: tuple, group: pa.Table) -> pa.Table:
        sizes = [np.frombuffer(x, "<u2").astype(np.int64) for x in group["sizes"].to_pylist()]
        size = np.concatenate(sizes)
        owner = np.concatenate([expand(x) for x in group["owners"].to_pylist()]).astype(np.int64)
        raw = b"".join(group["text"].to_pylist())
        end = np.cumsum(size + width - 1)
        start = end - size - width + 1
        # Equal pieces of several blocks: only that of the first document is put in order.
        known: dict[bytes, int] = {}
        which = np.array([known.setdefault(raw[a:b], len(known)) for a, b in zip(start.tolist(), end.tolist())])
        order = np.lexsort((owner, which))
        first = order[np.searchsorted(which[order], np.arange(len(known)))]
        at = np.repeat(start[first] - np.cumsum(size[first]) + size[first], size[first]) + np.arange(size[first].sum())
        suffixes = np.ndarray(len(raw) - width + 1, f"S{width}", raw, strides=(1,))[at]
        copy = later_copies(suffixes, np.repeat(owner[first], size[first]))
        # The others take over its flags, or are copies throughout if their document is later.
        from_ = (np.cumsum(size[first]) - size[first])[which]
        at = np.repeat(from_ - np.cumsum(size) + size, size) + np.arange(size.sum())
        flags = copy[at] | np.repeat(owner > owner[first][which], size)
        return _answer(key[0], group["block"].to_pylist(), np.split(flags, np.cumsum([s.sum() for s in sizes])[:-1]))

    return _answers(blocks.mapInArrow(ask, "slice int, block bigint, sizes binary, owners binary, text binary"), answer)


def _covered(block: Block, shared: np.ndarray, flags: list | None) -> np.ndarray:
    """Which bytes of a block lie in a later copy."""
    rows, which, first = block.shared(shared)
    size = block.size[rows]
    copy = _flags(flags, int(block.size[first].sum()))
    from_ = (np.cumsum(block.size[first]) - block.size[first])[which]
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    later = block.keys[block.doc[rows]] > block.keys[block.doc[first]][which]
    gone = copy[np.repeat(from_, size) + step] | np.repeat(later, size)
    at = (np.repeat(block.at[rows], size) + step)[gone]
    edge = np.bincount(at, minlength=len(block.raw) + 1) - np.bincount(at + block.width, minlength=len(block.raw) + 1)
    return np.cumsum(edge[:len(block.raw)]) > 0


def remove_copied_bytes(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, n_bytes, n_removed, n_spans and kept (the bytes that stay).

    Texts are taken as UTF-8 bytes. A byte goes when ``width`` bytes (16 or
    more) over it also start in a document with a smaller id; ids are whole
    numbers. A null text is empty. Rows repeating an id count as one document
    and remove nothing from each other. Rows without an id count as the last
    document. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, (size // SLICE_BYTES).bit_length())
    blocks = stored(pack_blocks(texts), "text-blocks")
    shared = stored(shared_buckets(blocks, width, bits), "shared-buckets")
    asking = blocks.join(shared, "block", "left").withColumnRenamed("flags", "shared")
    copied = stored(copied_suffixes(asking, width, bits), "copied-suffixes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, shared, flags in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block = Block(packed, width)
                gone = _covered(block, _flags(shared, len(block.buckets()[0])), flags)
                text, n_removed, n_spans, kept = np.frombuffer(block.raw, np.uint8), [], [], []
                for a, b in zip(block.starts.tolist(), block.ends.tolist()):
                    here = gone[a:b]
                    n_removed.append(int(np.count_nonzero(here)))
                    n_spans.append(int(np.count_nonzero(here[1:] & ~here[:-1]) + here[0]) if n_removed[-1] else 0)
                    kept.append(text[a:b][~here].tobytes() if n_removed[-1] else block.raw[a:b])
                yield pa.record_batch(
                    [pa.array(block.ids, pa.int64()), pa.array(block.ends - block.starts, pa.int64()),
                     pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                    [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return (asking.join(copied, "block", "left").select("docs", "shared", "flags")
            .mapInArrow(cut, f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
