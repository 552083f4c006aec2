"""Stages of the corpus pipeline. All texts are made up for the tests."""

import os

import numpy as np

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, source string"


def test_packed_sequences_hold_the_token_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["A short text.", "many words " * 900, None]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], SCHEMA)
    pieces = sorted(pipeline.packed(spark, docs, "").collect(), key=lambda p: (p["doc_id"], p["start"]))
    for i, t in enumerate(texts):
        ids = np.frombuffer(b"".join(p["ids"] for p in pieces if p["doc_id"] == i), "<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]


def test_stages_with_missing_and_repeated_ids(spark):
    same, near = "one two three four five six", "ONE two three four five six"
    other, last = "quite another text of eight words in all", "and a last one that nobody has written before"
    rows = [(None, same), (5, same), (5, same), (5, near), (None, other), (None, other), (5, last)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], SCHEMA)
    read = lambda df: sorted((str(r["doc_id"]), r["text"]) for r in df.collect())
    once = pipeline.without_copies(spark, docs, "")
    assert read(once) == sorted([("5", same), ("5", near), ("None", other), ("5", last)])
    apart = read(pipeline.without_near_copies(spark, docs, ""))
    assert len(apart) == 3 and {(i, t.lower()) for i, t in apart} == {("5", same), ("None", other), ("5", last)}
    equal = spark.createDataFrame([(i, other, "a") for i in (5, 5, None, None)], SCHEMA)
    mixed = read(pipeline.mixed_sources(spark, equal, ""))
    assert sum(len(t.split()) for _, t in mixed) == 1.5 * 4 * len(other.split())


def test_mix_takes_part_of_a_document(spark):
    long, small = " ".join(f"word{i}\n" for i in range(1000)), "a few more words"
    docs = spark.createDataFrame([(1, long, "b"), (2, small, "a"), (3, None, "a")], SCHEMA)
    got = [(r["doc_id"], r["text"]) for r in pipeline.mixed_sources(spark, docs, "").collect()]
    texts = sorted((t for i, t in got if i == 1), key=len)
    n_words = 1506 - 2 * 4                                   # of 1.5 * 1004 words; source a is full at twice its 4
    assert [len(t.split()) for t in texts] == [n_words - 1000, 1000]
    assert texts[1] == long and long.startswith(texts[0]) and [x for x in got if x[0] != 1] == [(2, small)] * 2


def test_all_stages_on_made_up_documents(spark, tmp_path):
    """Copies, texts without letters and extra columns; and a table without rows."""
    words = "the old mill stood by a quiet river and nobody had painted its door in years".split()
    texts = [" ".join(words[(i * j) % len(words)] for j in range(3, 60)) for i in range(1, 12)]
    rows = [(i, t, "en", "a" if i % 2 else None, 1, "x") for i, t in enumerate([*texts, *texts, None, "123 456"])]
    schema = "doc_id bigint, text string, lang string, source string, _row bigint, id string"
    docs = spark.createDataFrame(rows, schema)
    for table, name in ((docs, "full"), (docs.limit(0), "empty")):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    packed = pipeline.run(spark, f"{tmp_path}/full").collect()
    assert {r["doc_id"] for r in packed} <= set(range(len(texts))) and packed
    assert pipeline.run(spark, f"{tmp_path}/empty").count() == 0
