"""Token ids in binary shard files with constant-time access by document key.

A shard file holds, in this order:

* the ids of its documents, end to end, as little-endian unsigned integers of
  2 bytes (vocabularies up to 65,536 ids) or 4 bytes;
* an index: numpy arrays (see ``_ARRAYS``) that map a document key to the place
  of its ids through a minimal perfect hash, plus the keys in file order;
* 24 bytes: length of the index, bytes per id, and the mark ``TOKIDS01``.

The hash places every key of the shard on a slot of its own among exactly as
many slots as keys. Foreign keys also land on some slot, so each slot stores a
32-bit fingerprint of its key to turn them away.
"""

from __future__ import annotations

import bisect
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored
from shelfwise.llm.tokens import text_encoder

MARK = b"TOKIDS01"
SHARDS = "shard int, file string, documents bigint, ids bigint"
_ARRAYS = ("bits", "levels", "fingerprints", "starts", "lengths", "slots")


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """An independent hash of 64-bit keys for each level (multiply and shift)."""
    x = keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(29))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def key_hashes(keys: list) -> np.ndarray:
    """64-bit hashes of (key, how often it came before in this list)."""
    import xxhash

    seen: dict = {}
    out = np.empty(len(keys), np.uint64)
    for i, key in enumerate(keys):
        n = seen[key] = seen.get(key, -1) + 1
        out[i] = xxhash.xxh3_64_intdigest(f"{n}:{type(key).__name__}:{key}")
    return out


class PerfectHash:
    """Level by level, keys that are alone on their bit keep it; the others
    move on to the next level. The slot of a key is the number of set bits
    before its own."""

    def __init__(self, bits: np.ndarray, levels: np.ndarray):
        self.bits, self.levels = bits, levels
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        maps, sizes = [], []
        while len(keys):
            if len(sizes) == 200:
                raise ValueError("two document keys share one 64-bit hash")
            size = -(-2 * len(keys) // 64) * 64
            at = _mixed(keys, len(sizes)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            maps.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at.astype(np.int64)]]
        return cls(np.concatenate(maps) if maps else np.empty(0, "<u8"), np.array(sizes, "<i8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some of the keys that are not held."""
        out, open_rows, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            bit = (_mixed(keys[open_rows], level) % np.uint64(size)).astype(np.int64) + base
            word, shift = self.bits[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            out[open_rows[hit]] = (self.before[bit >> 6] + below)[hit]
            open_rows, base = open_rows[~hit], base + int(size)
        return out


def _file_system(path: str):
    from pyarrow import fs

    found, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")
    return found, inner


class ShardWriter:
    """Writes one shard file: documents in order, then the index."""

    def __init__(self, path: str, id_bytes: int):
        store, inner = _file_system(path)
        store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.out, self.id_bytes, self.keys, self.lengths = store.open_output_stream(inner), id_bytes, [], []

    def add(self, key, ids: bytes) -> None:
        """Append a document: its ids as little-endian integers of ``id_bytes``."""
        self.out.write(ids)
        self.keys.append(key)
        self.lengths.append(len(ids) // self.id_bytes)

    def close(self, key_type: pa.DataType) -> None:
        hashes = key_hashes(self.keys)
        index = PerfectHash.build(hashes)
        slots = index.slots(hashes)
        lengths = np.array(self.lengths, "<i8")
        by_slot = np.argsort(slots)
        arrays = {"bits": index.bits, "levels": index.levels, "slots": slots.astype("<i8"),
                  "fingerprints": (hashes >> np.uint64(32)).astype("<u4")[by_slot],
                  "starts": (np.cumsum(lengths) - lengths)[by_slot], "lengths": lengths[by_slot]}
        body = io.BytesIO()
        np.savez(body, **{k: arrays[k] for k in _ARRAYS})
        keys = pa.record_batch([pa.array(self.keys, key_type)], names=["key"])
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, keys.schema) as writer:
            writer.write_batch(keys)
        index_bytes = len(body.getvalue()).to_bytes(8, "little") + body.getvalue() + sink.getvalue()
        self.out.write(index_bytes + len(index_bytes).to_bytes(8, "little")
                       + self.id_bytes.to_bytes(8, "little") + MARK)
        self.out.close()


class Shard:
    """Reads a shard file. ``get(key)`` finds one document's ids by its key."""

    def __init__(self, path: str):
        store, inner = _file_system(path)
        self.file = store.open_input_file(inner)
        end = self.file.size() - 24
        tail = self.file.read_at(24, end)
        if tail[16:] != MARK:
            raise ValueError(f"{path} is no token file")
        size, self.id_bytes = (int.from_bytes(tail[i:i + 8], "little") for i in (0, 8))
        index = self.file.read_at(size, end - size)
        arrays = int.from_bytes(index[:8], "little")
        loaded = np.load(io.BytesIO(index[8:8 + arrays]))
        self.hash = PerfectHash(loaded["bits"], loaded["levels"])
        self.fingerprints, self.starts, self.lengths, self.slots = (
            loaded[k] for k in ("fingerprints", "starts", "lengths", "slots"))
        self._keys = index[8 + arrays:]

    def keys(self) -> pa.Array:
        """All keys in file order."""
        return pa.ipc.open_stream(self._keys).read_all().column(0).combine_chunks()

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The slots of hashed keys; -1 for keys the shard does not hold."""
        slots = self.hash.slots(hashes)
        held = slots >= 0
        held[held] = self.fingerprints[slots[held]] == (hashes[held] >> np.uint64(32)).astype("<u4")
        return np.where(held, slots, -1)

    def ids(self, slot: int) -> np.ndarray:
        at, n = int(self.starts[slot]) * self.id_bytes, int(self.lengths[slot]) * self.id_bytes
        return np.frombuffer(self.file.read_at(n, at), f"<u{self.id_bytes}")

    def get(self, key) -> np.ndarray | None:
        slot = int(self.find(key_hashes([key]))[0])
        return None if slot < 0 else self.ids(slot)


def squeezed(ids: bytes, id_bytes: int) -> bytes:
    """Ids compressed for the way to their shard: first all lower bytes, then
    the upper ones, which vary less."""
    import zstandard

    return zstandard.compress(np.frombuffer(ids, np.uint8).reshape(-1, id_bytes).T.tobytes(), 1)


def expanded(data: bytes, id_bytes: int) -> bytes:
    import zstandard

    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(id_bytes, -1).T.tobytes()


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1,
                      documents_per_shard: int = 32_768, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text plus ``end_id`` into shard files in ascending key
    order. Returns the shard list: number, file, documents, ids.

    A null or empty text is the end id alone; a repeated key is stored each
    time. Each attempt at a task writes a file of its own, and only files of
    finished tasks are in the list, so a lost executor leaves no half file in
    use. An empty table gives an empty list.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    id_bytes = 2 if text_encoder(tokenizer_file).tokenizer.get_vocab_size() <= 1 << 16 else 4
    end = np.array([end_id], f"<u{id_bytes}").tobytes()

    # The keys alone say where shards begin (one key for each), so the ids go straight
    # from the task that encodes a text to their shard.
    keys = docs.select(F.col(id_col).alias("key"))
    n = -(-keys.count() // documents_per_shard) or 1
    firsts = keys.repartitionByRange(n, "key").groupBy(F.spark_partition_id()).agg(F.min("key")).collect() if n > 1 else []
    borders = sorted(r[1] for r in firsts if r[1] is not None)[1:]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            shards = [0 if key is None else bisect.bisect_right(borders, key) for key in batch.column(0).to_pylist()]
            ids = (np.frombuffer(encoder.encode(text.as_py()), "<u4") for text in batch.column(1))
            ids = pa.array([squeezed(i.astype(f"<u{id_bytes}").tobytes() + end, id_bytes) for i in ids], pa.binary())
            yield pa.record_batch([pa.array(shards, pa.int32()), batch.column(0), ids], ["shard", "key", "ids"])

    encoded = docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(encode, f"shard int, key {kind}, ids binary")
    rows = encoded.repartitionById(n, "shard").sortWithinPartitions("key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                shard = batch.column(0)[0].as_py()
                path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex[:8]}.ids"
                writer = ShardWriter(path, id_bytes)
            for key, ids in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                writer.add(key, expanded(ids.as_py(), id_bytes))
            kind = batch.column(1).type
        if writer:
            writer.close(kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([path]), pa.array([len(writer.keys)], pa.int64()),
                 pa.array([sum(writer.lengths)], pa.int64())], names=["shard", "file", "documents", "ids"])

    return stored(rows.mapInArrow(write, SHARDS), "token-shards")


def read_token_files(shards: DataFrame, key_type: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the shard files, found through the index: its key,
    start (ids of all documents before it), n_tokens and ids_crc32 (of the ids
    as little-endian unsigned 32-bit integers)."""
    before = F.sum("ids").over(W.orderBy("shard")) - F.col("ids")      # one row per shard
    files = shards.select("file", before.alias("before"))
    files = files.repartition(max(1, shards.count()), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shard = Shard(path)
                keys = shard.keys()
                slots = shard.find(key_hashes(keys.to_pylist()))
                crc = [zlib.crc32(shard.ids(s).astype("<u4").tobytes()) for s in slots]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(shard.starts[slots] + first, pa.int64()), pa.array(shard.lengths[slots], pa.int64()),
                     pa.array(crc, pa.int64())], names=[id_col, "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(read, f"`{id_col}` {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
