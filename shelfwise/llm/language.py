"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are
bound into one vector: each letter's vector is rotated by its place and the
three are multiplied. A text is the sum of its letter triples, a language the
sum of its texts, and a text belongs to the language with the nearest vector
by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 1024              # length of the vectors
SLOTS = 4096              # letters share a vector when equal modulo this number
UNDETERMINED = "und"


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Slot of every code point (0: no letter), and the vectors by place."""
    slot = np.zeros(0x110000, np.int64)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    slot[letters] = letters % (SLOTS - 1) + 1
    vectors = np.random.default_rng(1).integers(0, 2, (SLOTS, WIDTH), np.int8) * 2 - 1
    return slot, np.stack([np.roll(vectors, place, axis=1) for place in (2, 1, 0)])


def letter_triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the letter triples of a whole text, lower-cased;
    everything between two words is one gap. Empty if the text has no letter."""
    slot, _ = _letters()
    s = slot[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    s = np.concatenate([[0], s[(s > 0) | (np.append(s[1:], 0) > 0)], [0]])
    if not s.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.unique((s[:-2] * SLOTS + s[1:-1]) * SLOTS + s[2:], return_counts=True)


def triple_vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vector of each triple."""
    _, v = _letters()
    return v[0][codes // SLOTS**2] * v[1][codes // SLOTS % SLOTS] * v[2][codes % SLOTS]


def bundle(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The weighted sum of triple vectors, in slices that bound the memory."""
    out = np.zeros(WIDTH)
    for i in range(0, len(codes), 4096):
        out += counts[i:i + 4096].astype(np.float32) @ triple_vectors(codes[i:i + 4096]).astype(np.float32)
    return out


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Learn one vector per language from all rows with a text and a language.

    Texts are summed where they lie; one vector per language and task travels.
    Each text weighs the same, whatever its length. No rows, no profiles.
    """
    rows = docs.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).dropna()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                v = bundle(*letter_triples(text.as_py()))
                if norm := np.linalg.norm(v):
                    found[lang] = found.get(lang, 0) + v / norm
        for lang, v in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * WIDTH), pa.array(range(WIDTH), pa.int32()), pa.array(v)], names=["lang", "i", "v"])

    total = rows.mapInArrow(sums, "lang string, i int, v double").groupBy("lang", "i").agg(F.sum("v").alias("v"))
    by_lang = total.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("p"))
    return {r["lang"]: np.array([x["v"] for x in r["p"]]) for r in by_lang.collect()}


def identify_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """struct(lang_pred, score): the nearest language of a text and the cosine,
    cut to 0..1. A null text, a text without letters, or no profiles at all
    give ``und`` and 0. Ties go to the first language by name."""
    names = sorted(profiles)
    matrix = np.array([profiles[k] / (np.linalg.norm(profiles[k]) or 1) for k in names]) if names else None

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for t in batch:
                v = bundle(*letter_triples(t)) if isinstance(t, str) and names else np.zeros(1)
                if not (norm := np.linalg.norm(v)):
                    out.append((UNDETERMINED, 0.0))
                    continue
                cosines = matrix @ v / norm
                best = int(np.argmax(cosines))
                out.append((names[best], float(min(1, max(0, cosines[best])))))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return nearest(text.cast("string"))
