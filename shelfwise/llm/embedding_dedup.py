"""Near-duplicate vectors through randomly rotated one-bit codes.

A vector is rotated at random and kept as the signs of its coordinates plus one
correction factor: the inner product of the vector with its own code. Divided
by that factor, the inner product of another vector with the code estimates
their cosine without bias, and the factor also bounds the error. Only pairs
whose bound reaches the threshold are computed again, in double precision.

Vectors meet in cells around pivots. A vector lives in the cell of its nearest
pivot and visits each cell that a vector within the threshold could live in, so
the cells only save work and lose no pair. Large cells are compared in blocks.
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

BLOCK = 4096              # resident vectors of a group
VISITORS = 32_768         # visiting vectors of a group
PIVOTS = 65_536           # most pivots taken, whatever the number of vectors


def rotation(dims: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, packed to bits, and correction factors."""
    turned = unit @ rotation(unit.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(unit.shape[1])


def estimates(codes: np.ndarray, factors: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the cosines of ``unit`` with the encoded vectors."""
    dims = unit.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    return (unit @ rotation(dims)).astype(np.float32) @ signs.T / (math.sqrt(dims) * factors).astype(np.float32)


def lowest_estimate(factors: np.ndarray, threshold: float, dims: int, deviations: float) -> np.ndarray:
    """The smallest estimate that a pair at the threshold can have, within
    ``deviations`` standard deviations of the error or its hard limit."""
    spread = min(1.0, deviations / math.sqrt(max(1, dims - 1)))
    error = np.sqrt(np.maximum(0, 1 - factors**2)) / factors
    return threshold - math.sqrt(max(0.0, 1 - threshold**2)) * spread * error - 1e-5


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _unit(m: np.ndarray) -> np.ndarray:
    m = m / np.abs(m).max(axis=1, keepdims=True)          # no overflow, no underflow
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, threshold: float = 0.98, deviations: float = 8.0, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per row: the id, n_links (other rows linked directly), component_id (the
    smallest id reachable by links, itself included) and kept (it is that id).

    Two rows are linked when their labels are equal and not null and the cosine
    is at least ``threshold``. Vectors that are null, empty, zero or hold null,
    NaN or infinite components, and vectors of different length, are not linked.
    Equal vectors are compared once and counted with their number.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.col(label_col).alias("label"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    classes = stored(good.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("n"))
                     .withColumn("part", F.concat_ws(":", F.col("label").cast("string"), F.size("v"))), "vector-classes")
    reach = math.acos(min(1.0, threshold)) + 1e-6
    wanted = min(PIVOTS, classes.count() // BLOCK + 1)
    pivots: dict[str, np.ndarray] = {}
    for r in classes.orderBy(F.xxhash64("id")).limit(wanted).select("part", "v").collect():
        pivots.setdefault(r["part"], []).append(r["v"])
    pivots = {k: _unit(np.array(v)) for k, v in pivots.items()}

    def cells(part: str, m: np.ndarray) -> Iterator[tuple[int, bool, np.ndarray]]:
        """(cell, visits, rows): where vectors live, and all that they visit."""
        if part not in pivots:
            yield 0, False, np.arange(len(m))
            yield 0, True, np.arange(len(m))
            return
        angle = np.arccos(np.clip(_unit(m) @ pivots[part].T, -1, 1))
        home = angle.argmin(axis=1)
        near = angle <= angle.min(axis=1, keepdims=True) + 2 * reach
        for c in range(angle.shape[1]):
            yield c, False, np.flatnonzero(home == c)
            yield c, True, np.flatnonzero(near[:, c])

    def placed(batch: pa.RecordBatch) -> Iterator[tuple[str, int, bool, np.ndarray]]:
        parts = np.array(batch.column("part").to_pylist())
        for part in np.unique(parts):
            mine = np.flatnonzero(parts == part)
            for cell, visits, found in cells(part, _matrix(batch.column("v").take(pa.array(mine)))):
                if len(found):
                    yield str(part), cell, visits, mine[found]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(p, c, v, len(x)) for p, c, v, x in placed(batch)]
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "cell", "visits", "n"), x)) for x in found],
                                             pa.schema([("part", pa.string()), ("cell", pa.int32()), ("visits", pa.bool_()), ("n", pa.int64())]))

    # At most two counts for each pivot and label.
    sizes = {(r[0], r[1], r[2]): r[3] for r in classes.select("part", "v").mapInArrow(
        count, "part string, cell int, visits boolean, n bigint").groupBy("part", "cell", "visits").agg(F.sum("n")).collect()}
    kind = classes.schema["id"].dataType.simpleString()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for batch in batches:
            for part, cell, visits, at in placed(batch):
                homes = -(-sizes.get((part, cell, False), 0) // BLOCK)
                guests = -(-sizes[part, cell, True] // VISITORS)
                own = rng.integers(0, guests if visits else max(1, homes), len(at))
                for other in range(homes if visits else guests):
                    block = own * homes + other if visits else other * homes + own
                    some = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * len(at)), pa.array(np.full(len(at), cell, np.int32)), pa.array(block.astype(np.int32)),
                         pa.array(np.full(len(at), visits)), some.column("id"), some.column("v"), some.column("n")],
                        names=["part", "cell", "block", "visits", "id", "v", "n"])

    def search(key: tuple, group: pa.Table) -> pa.Table:
        visits = group["visits"].to_numpy()
        home, guests = group.filter(pa.array(~visits)), group.filter(pa.array(visits))
        out = []
        if len(home) and len(guests):
            h = _unit(_matrix(home["v"]))
            codes, factors = encode(h)
            lowest = lowest_estimate(factors, threshold, h.shape[1], deviations)
            weight, home_ids = home["n"].to_numpy(), home["id"].combine_chunks()
            for i in range(0, len(guests), 512):
                some = guests.slice(i, 512)
                g, guest_ids = _unit(_matrix(some["v"])), some["id"].combine_chunks()
                a, b = np.nonzero(estimates(codes, factors, g) >= lowest)
                exact = np.concatenate([np.einsum("ij,ij->i", g[a[j:j + 65536]], h[b[j:j + 65536]])
                                        for j in range(0, len(a), 65536)] or [np.empty(0)])
                close = np.zeros((len(g), len(h)), bool)
                close[a, b] = exact >= threshold
                close &= np.array(guest_ids.to_pylist(), object)[:, None] != np.array(home_ids.to_pylist(), object)[None, :]
                rows, cols = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
                if len(rows):
                    to, by = stars(close[rows][:, cols])
                    out.append(pa.table({"a": guest_ids.take(pa.array(rows)), "b": home_ids.take(pa.array(cols[to])),
                                         "n": close[rows] @ weight}))
                    out.append(pa.table({"a": home_ids.take(pa.array(cols)), "b": home_ids.take(pa.array(cols[by])),
                                         "n": np.zeros(len(cols), np.int64)}))
        empty = pa.table({"a": home["id"].slice(0, 0), "b": home["id"].slice(0, 0), "n": pa.array([], pa.int64())})
        return pa.concat_tables(out) if out else empty

    links = stored(classes.select("part", "id", "v", "n").mapInArrow(
        send, f"part string, cell int, block int, visits boolean, id {kind}, v array<double>, n bigint")
        .groupBy("part", "cell", "block").applyInArrow(search, f"a {kind}, b {kind}, n bigint"), "vector-links")
    groups = connected(links.select("a", "b")).select(F.col("id").alias("_a"), "root")
    counts = links.groupBy(F.col("a").alias("_b")).agg(F.sum("n").alias("others"))
    known = (classes.join(groups, F.col("id") == F.col("_a"), "left").join(counts, F.col("id") == F.col("_b"), "left")
             .select(F.col("label").alias("_label"), F.col("v").alias("_v"), F.coalesce("root", "id").alias("root"),
                     (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links")))
    joined = rows.join(known, usable & (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v")), "left")
    component = F.coalesce("root", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
