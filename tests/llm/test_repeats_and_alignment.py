"""Copied bytes, periodic runs and token alignment against brute force.

All texts are made up for the tests.
"""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import alignment, jobs, periodic, suffix_dedup, tokens

SCHEMA = "doc_id bigint, text string, block bigint, docs string, flags string, id string"


def _frame(spark, rows):
    """Extra columns carry names that the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x", "y", "z") for i, t in rows], SCHEMA).repartition(4)


def _copied(rows, width):
    last = 1 << 63
    raw = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in raw:
        for p in range(len(text) - width + 1):
            first[text[p:p + width]] = min(i, first.get(text[p:p + width], last))
    out = []
    for (shown, _), (i, text) in zip(rows, raw, strict=True):
        gone = [any(first[text[p:p + width]] < i for p in range(max(0, q - width + 1), min(q, len(text) - width) + 1))
                for q in range(len(text))]
        spans = sum(g and not (q and gone[q - 1]) for q, g in enumerate(gone))
        out.append((shown, len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("width", [50, 20])
def test_copied_bytes(spark, monkeypatch, width):
    """Many small blocks and slices, repeated and missing ids, one letter repeated."""
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(suffix_dedup, "SLICE_BYTES", 3000)
    rng = random.Random(1)
    words = ["ab", "the", "quick", "brón", "x", "fox"]
    passages = [" ".join(rng.choices(words, k=40)) for _ in range(5)]
    rows = []
    for i in range(70):
        parts = [rng.choice([rng.choice(passages), rng.choice(passages)[rng.randrange(50):][:rng.randrange(20, 150)],
                             " ".join(w + str(rng.randrange(99)) for w in rng.choices(words, k=9))])
                 for _ in range(rng.randrange(4))]
        rows.append((rng.choice([i, i // 2, None]) if i % 7 == 0 else i, " ".join(parts)))
    rows += [(900, None), (901, ""), (902, "a" * 5000), (903, "a" * 900 + "b"), (904, "a" * (width - 1)), (905, "a" * width)]
    got = suffix_dedup.remove_copied_bytes(_frame(spark, rows), width).collect()
    assert sorted([(*r[:4], bytes(r[4])) for r in got], key=str) == _copied(rows, width)


def test_nearest_earlier_documents():
    docs = np.random.default_rng(2).integers(0, 9, 300)
    expected = [max((j for j in range(i) if docs[j] < docs[i]), default=-1) for i in range(len(docs))]
    assert suffix_dedup.nearest_earlier(docs).tolist() == expected


def _runs(words, least, times):
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, times * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted([(s, n, q) for (s, n), q in found.items()], key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [24, 6, 1])
def test_periodic_runs(least):
    rng = random.Random(least)
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(1, 120):
            words += [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 14))] * rng.choice([1, 1, 2, 3, 5])
        assert periodic.find_runs(np.array(words), least) == _runs(words, least, 3)


def test_runs_are_cut_to_one_period(spark):
    rows = [(1, "go " + "a b\tc " * 10 + "stop"), (1, None), (None, ""), (4, "x " * 24), (5, "x " * 23), (6, "no run here")]
    got = {(r["doc_id"], r["n_words"]): r for r in periodic.collapse_runs(_frame(spark, rows)).collect()}
    assert got[1, 32]["text"] == "go a b c stop" and tuple(got[1, 32]["strongest"]) == (1, 30, 3)
    assert got[4, 24]["text"] == "x" and got[5, 23]["text"] == " ".join("x" * 23)
    assert got[1, 0]["runs"] == got[None, 0]["runs"] == [] and got[6, 3]["strongest"] is None
    row = next(r for r in jobs.periodic_passages(_frame(spark, rows)).collect() if r["start"] == 0)
    assert (row["n_runs"], row["length"], row["period"], row["exponent_milli"]) == (1, 24, 1, 24000)


def _aligned(texts, pair):
    """Groups by intersecting the sets of token ends of whole texts."""
    out, holders, best = [], Counter(), defaultdict(int)
    for text in texts:
        raw = f" {text}".encode()
        a = pair.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        if b"".join(pair.bytes_a[i] for i in a) != raw or b"".join(pair.bytes_b[i] for i in b) != raw:
            a = b = []
        groups = defaultdict(lambda: ([], []))
        ends = [np.cumsum([len(size[i]) for i in ids]) for ids, size in ((a, pair.bytes_a), (b, pair.bytes_b))]
        both = np.array(sorted(set(ends[0].tolist()) & set(ends[1].tolist())))
        for side, ids in enumerate((a, b)):
            for i, end in zip(ids, ends[side], strict=True):
                groups[int(np.searchsorted(both, end))][side].append(i)
        links = [(i, j) for x, y in groups.values() for i in x for j in y]
        holders.update(set(links))
        out.append((a, b, [groups[k] for k in sorted(groups)], links))
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    return [(len(a), len(b), len(groups), len(links), sum(holders[k] == best[k[0]] for k in links), sum(holders[k] for k in links),
             ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)) for a, b, groups, links in out]


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_token_alignment(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2000)
    rng = random.Random(5)
    texts = [None, "", " ", "a", "a  b", "a b ", " a", "x\ny", "\n", "\x00 a", "▁ a", "a▁ b", "</s> <0x41>", "<|endoftext|> hi",
             "日本語 é 🙂", "foo);\r\nbar {\r x", "a" * 3000, "word " * 300, "I'm don't"]
    texts += [" ".join(rng.choices(["internationalisation", "Foo", "Bar,", "naïve", "12345", "x=y;", "éclair\nnext", "  "], k=rng.randrange(40)))
              for _ in range(80)]
    texts += ["".join(rng.choices(["a", "B", " ", "\n", ".", "é", "1", "\t", "<s>", "\r", "▁", "　"], k=rng.randrange(12)))
              for _ in range(200)]
    got = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(_frame(spark, enumerate(texts)), *_files()).collect()}
    assert [got[i] for i in range(len(texts))] == _aligned(texts, alignment.aligner(*_files()))


def test_diagonal_groups_jump_and_recover():
    a, b = [1, 2, 3, 4, 5, 8, 9, 10, 11, 12], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]
    assert diagonal(a, b) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 8), (7, 9), (8, 10), (9, 11), (10, 12)]
    assert diagonal([2, 5], [1, 3, 4, 5]) == [(2, 4)] and diagonal([], []) == []


def diagonal(a, b):
    return list(zip(*alignment.diagonal_groups(a, b), strict=True))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    """Also for odd white space and the strings of special tokens."""
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)
    parts = ["a", "Bird", " ", " ", "\n", ".", ",", "é", "É", "1", "'s", "\t", "　", "!", "\x1c", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    own, library = tokens.TextEncoder(file), Tokenizer.from_file(file)
    for table in (own.first, own.spaced):
        table.most = 50                       # tables that overflow all the time
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(own.encode(t), "<u4").tolist() for t in texts] == [e.ids for e in expected]
    library.encode_special_tokens = True
    plain = tokens.TextEncoder(file, plain=True)
    assert [np.frombuffer(plain.encode(t), "<u4").tolist() for t in texts] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_copied_bytes(none).count() == periodic.collapse_runs(none).count() == 0
    assert alignment.align_tokens(none, *_files()).count() == 0
