"""Finding passages that repeat themselves back to back.

A run is a longest stretch of words with a smallest period: words one period
apart are the same. Runs are read off a dictionary of basic factors, which
names every stretch of 1, 2, 4, 8, ... words so that equal ones share a name:

* Inside a run whose period is above half of such a length and not above the
  length itself, each stretch occurs again exactly one period later. These
  successors lie within twice the length, at equal distances from neighbouring
  places: an arithmetic progression that gives the period and both ends.
* Each period belongs to one length, and multiples of a period never show as
  the distance to the next occurrence, so no run is found twice.
* When too few places have a successor to hold a run with a longer period, the
  search ends; for most texts after a few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(names: np.ndarray, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of equal ``names`` that is ``least``
    long and holds its period ``times`` (3 or more), by start and period."""
    found, width = [], 1
    while len(names):
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        gap = np.zeros(len(names), np.int64)
        gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
        here = (gap > width // 2) & (gap <= width)
        if here.any():
            edge = np.flatnonzero(np.concatenate([[True], gap[1:] != gap[:-1], [True]]))
            first, count = edge[:-1][here[edge[:-1]]], np.diff(edge)[here[edge[:-1]]]
            length = count + gap[first] + width - 1
            long = length >= np.maximum(least, times * gap[first])
            found += zip(first[long].tolist(), length[long].tolist(), gap[first][long].tolist(), strict=True)
        # A run with a longer period has a successor at more than this many places.
        if np.count_nonzero(gap) < width + 3 or len(names) <= width:
            break
        pairs = names[:-width] * (names.max() + 1) + names[width:]
        names = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    return sorted(found, key=lambda r: (r[0], r[2]))


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run that holds its period most often; of equal ones the first, then
    the one with the shortest period."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, n_words, runs (start and length in words, period), the
    strongest run (null if there is none) and text: the words, one space apart,
    with every run cut down to its first period.

    Rows stand alone: missing and repeated ids change nothing. A null or empty
    text has no words and no runs. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, every, best, kept = [], [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                known: dict[bytes, int] = {}
                names = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
                runs = find_runs(names, least, times)
                if runs:
                    stays = np.ones(len(words), bool)
                    for start, length, period in runs:
                        stays[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                total.append(len(names))
                every.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs])
                top = strongest(runs)
                best.append(top and dict(zip(("start", "length", "period"), top, strict=True)))
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.record_batch([batch.column(0), pa.array(total, pa.int64()), pa.array(every, pa.list_(RUN)),
                                   pa.array(best, RUN), pa.array(kept, pa.string())],
                                  [id_col, "n_words", "runs", "strongest", "text"])

    run = "struct<start: bigint, length: bigint, period: bigint>"
    return rows.mapInArrow(search, f"`{id_col}` {kind}, n_words bigint, runs array<{run}>, strongest {run}, text string")
