"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes. Where ends of both coincide, the text falls
into groups; tokens of one group are linked. How many documents link a pair of
ids tells which token of one vocabulary stands for which of the other.

Groups are found by skipping along a diagonal: while both tokenizers cut alike,
their lists of ends stay equal at one shift between the indices. Doubling steps
jump such stretches; where they differ, a group is closed step by step and the
shift moves. Words repeat, so a block of documents aligns each distinct one once.

Every block then asks slices of the first vocabulary for the counts of its
pairs over all documents. A pair travels once for each block, however common.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored
from shelfwise.llm.substring_dedup import expand, squeeze
from shelfwise.llm.suffix_dedup import slices_of
from shelfwise.llm.tokens import BYTE_CHARS, text_encoder

BLOCK_BYTES = 1 << 23
_ID_BITS = 24
_WHOLE = re.compile(r"(?:\A| )(?:\s|\Z)")      # texts that are not cut at single spaces
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def diagonal_groups(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Where groups end, as token counts of both sides, from ascending lists of
    byte ends with the same last entry."""
    ends_a, ends_b, i, j, n = [], [], 0, 0, len(a)
    while i < n:
        step = 1
        while i < n and a[i:i + step] == b[j:j + step]:
            step = min(step, n - i)
            ends_a.extend(range(i + 1, i + step + 1))
            ends_b.extend(range(j + 1, j + step + 1))
            i, j, step = i + step, j + step, 2 * step
        if step > 2:                     # the last jump was too wide; try again from here
            continue
        if i < n:
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            ends_a.append(i)
            ends_b.append(j)
    return ends_a, ends_b


class Aligner:
    """Two tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = text_encoder(byte_level_file, plain=True), SentencePieceProcessor(model_file=piece_file)
        to_byte = {chr(c): chr(b) for b, c in BYTE_CHARS.items()}
        shown = self.a.tokenizer.get_vocab()
        self.bytes_a = [b""] * (max(shown.values()) + 1)
        for token, i in shown.items():
            self.bytes_a[i] = "".join(to_byte.get(c, c) for c in token).encode("latin-1", "replace")
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode()
                        for p in pieces]
        self.size_a, self.size_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))
        self.text_a, self.text_b = ([str(i) for i in range(len(t))] for t in (self.bytes_a, self.bytes_b))

    def align(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Align texts that each follow a space. Per text: (tokens of both sides,
        groups, links), whether the tokens give back its bytes, and its groups as
        text. Then all links as pairs of ids, and how many links come before each text."""
        ids_a = [np.frombuffer(self.a.encode(f" {c}"), "<u4") for c in chunks]
        ids_b = self.b.encode(chunks, num_threads=1)
        right = np.ones(len(chunks), bool)
        for i, (x, y, chunk) in enumerate(zip(ids_a, ids_b, chunks, strict=True)):
            raw = f" {chunk}".encode()
            if b"".join([self.bytes_b[t] for t in y]) != raw or b"".join([self.bytes_a[t] for t in x.tolist()]) != raw:
                right[i] = False
                ids_a[i], ids_b[i] = x[:0], []
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
        a = np.concatenate([*ids_a, np.empty(0, "<u4")]).astype(np.int64)
        b = np.array([t for y in ids_b for t in y], np.int64)
        ends_a, ends_b = diagonal_groups(np.cumsum(self.size_a[a]).tolist(), np.cumsum(self.size_b[b]).tolist())
        text_a, text_b = ([text[t] for t in ids.tolist()] for text, ids in ((self.text_a, a), (self.text_b, b)))
        groups = [f"{text_a[i]}|{text_b[j]}" if k - i == 1 == m - j else f"{','.join(text_a[i:k])}|{','.join(text_b[j:m])}"
                  for i, k, j, m in zip([0, *ends_a], ends_a, [0, *ends_b], ends_b)]
        ends_a, ends_b = np.array(ends_a, np.int64), np.array(ends_b, np.int64)
        in_a, in_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        # Every token of the first side meets all of the second side's tokens in its group.
        group = np.repeat(np.arange(len(in_a)), in_a * in_b)
        at = np.arange(len(group)) - np.repeat(np.cumsum(in_a * in_b) - in_a * in_b, in_a * in_b)
        pairs = (a[(ends_a - in_a)[group] + at // in_b[group]] << _ID_BITS) | b[(ends_b - in_b)[group] + at % in_b[group]]
        upto = np.searchsorted(ends_a, np.cumsum(n_a), "right")
        n_groups, links = np.diff(upto, prepend=0), np.concatenate([[0], np.cumsum(in_a * in_b)])[upto]
        shown = [";".join(groups[i:k]) for i, k in zip([0, *upto.tolist()], upto.tolist())]
        return np.stack([n_a, n_b, n_groups, np.diff(links, prepend=0)]), right, shown, pairs, np.concatenate([[0], links])


@cache
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level_file, piece_file)


def _spans(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of several stretches, one after another."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _sliced(pairs: np.ndarray) -> np.ndarray:
    """Pairs with a hash of the first id in the upper 16 bits, which choose the slice."""
    first = (pairs >> _ID_BITS).astype(np.uint64)
    return (first * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48) << np.uint64(48)) | pairs.astype(np.uint64)


def align_blocks(texts: DataFrame, files: tuple[str, str], bits: int, digest: bool) -> DataFrame:
    """Rows (block, docs, words, links, asks): the counts and groups of every
    document, its words as numbers, the links of each word, and for every slice
    the pairs of the block with the documents that hold them."""
    kind = texts.schema["id"].dataType.simpleString()

    ask_type = pa.struct([("slice", pa.int32()), ("pairs", pa.binary()), ("holders", pa.binary())])

    def pack(number: int, ids: list, texts: list[str], id_type: pa.DataType) -> pa.RecordBatch:
        known: dict[str, int] = {}
        words = [np.array([known.setdefault(w, len(known)) for w in ([t] if _WHOLE.search(t) else t.split(" "))] if t else [], np.int64)
                 for t in texts]
        counts, right, shown, pairs, links = aligner(*files).align(list(known))
        distinct, which = np.unique(_sliced(pairs), return_inverse=True)
        holders, docs = np.zeros(len(distinct), np.int64), []
        for i, own in enumerate(words):
            if not right[own].all():
                own = words[i] = own[:0]
            once = np.unique(own)
            holders[np.unique(which[_spans(links[once], links[once + 1] - links[once])])] += 1
            groups = ";".join([shown[w] for w in own.tolist()])
            if digest:
                groups = hashlib.sha256(groups.encode()).hexdigest() if len(own) else ""
            docs.append((ids[i], *counts[:, own].sum(axis=1).tolist(), groups, len(own)))
        asks = [{"slice": s, "pairs": squeeze(np.diff(distinct[i:k], prepend=np.uint64(0))), "holders": squeeze(holders[i:k])}
                for s, i, k in slices_of(distinct, bits)]
        names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "words"]
        doc_type = pa.struct(list(zip(names, [id_type, *[pa.int64()] * 4, pa.string(), pa.int64()], strict=True)))
        return pa.record_batch(
            [pa.array([number], pa.int64()), pa.array([[dict(zip(names, d, strict=True)) for d in docs]], pa.list_(doc_type)),
             pa.array([squeeze(np.concatenate(words))]), pa.array([[squeeze(which), squeeze(np.diff(links))]]), pa.array([asks], pa.list_(ask_type))],
            ["block", "docs", "words", "links", "asks"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(key)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield pack(number, ids, texts, batch.column(0).type)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield pack(number, ids, texts, batch.column(0).type)

    doc = f"struct<id: {kind}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, words: bigint>"
    return texts.mapInArrow(align, f"block bigint, docs array<{doc}>, words binary, links array<binary>, "
                                   "asks array<struct<slice: int, pairs: binary, holders: binary>>")


def count_pairs(asks: DataFrame) -> DataFrame:
    """Per block, what each slice answers: in how many documents every pair is
    linked, and whether no other partner of its first id is linked in more."""

    def answer(key: tuple, group: pa.Table) -> pa.Table:
        asked = [np.cumsum(expand(x)) for x in group["pairs"].to_pylist()]
        every, which = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.zeros(len(every), np.int64)
        np.add.at(total, which, np.concatenate([expand(x) for x in group["holders"].to_pylist()]).astype(np.int64))
        first = every >> np.uint64(_ID_BITS)
        edge = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        best = total == np.repeat(np.maximum.reduceat(total, edge), np.diff([*edge, len(every)]))
        parts = np.split(total[which] << 1 | best[which], np.cumsum([len(x) for x in asked])[:-1])
        return pa.table({"block": group["block"], "slice": group["slice"], "counts": [squeeze(p) for p in parts]})

    answers = asks.groupBy("slice").applyInArrow(answer, "block bigint, slice int, counts binary")
    return answers.groupBy("block").agg(F.collect_list(F.struct("slice", "counts")).alias("counts"))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, digest: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level vocabulary (a tokenizers file) with a SentencePiece model.

    Every text is encoded after one space, special tokens as ordinary text. Per
    row: the id, n_a and n_b (tokens), n_groups, n_links, n_best (links to the
    partner that most documents link to the first id, ties included), count_sum
    (over links, the documents that link their pair) and groups, such as
    ``11,12|7;13|8,9``; with ``digest`` their SHA-256 in its place.

    A null or empty text, or one whose bytes either tokenizer does not give
    back, has no tokens: zeros and empty groups. Rows count as documents of
    their own, also with a missing or repeated id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(15, max(4, (size // BLOCK_BYTES).bit_length()))
    blocks = stored(align_blocks(texts, (byte_level_file, piece_file), bits, digest), "aligned-blocks")
    counts = stored(count_pairs(blocks.select("block", F.inline("asks"))), "pair-counts")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, words, links, counts in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:]), strict=True):
                docs = pa.RecordBatch.from_struct_array(docs.values)
                answers = [expand(c["counts"]).astype(np.int64) for c in sorted(counts or [], key=lambda c: c["slice"])]
                pair = np.concatenate([*answers, np.empty(0, np.int64)])[expand(links[0]).astype(np.int64)]
                ends = np.concatenate([[0], np.cumsum(expand(links[1]).astype(np.int64))])
                words = expand(words).astype(np.int64)
                last = np.cumsum(docs["words"].to_numpy())
                sums = []
                for values in (pair & 1, pair >> 1):      # per link, then per word, then per document
                    upto = np.concatenate([[0], np.cumsum(values)])[ends]
                    upto = np.concatenate([[0], np.cumsum(np.diff(upto)[words])])[last]
                    sums.append(pa.array(np.diff(upto, prepend=0), pa.int64()))
                yield pa.record_batch([*(docs[c] for c in ("id", "n_a", "n_b", "n_groups", "n_links")), *sums, docs["groups"]],
                                      [id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return blocks.join(counts, "block", "left").select("docs", "words", "links", "counts").mapInArrow(
        score, f"`{id_col}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
               "count_sum bigint, groups string")
