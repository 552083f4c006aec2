"""Text operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (components, embedding_dedup, exact_dedup, html_text, jobs, language, mixing, packing,
                           simhash, substring_dedup, token_files, toxicity)

SCHEMA = "doc_id bigint, text string, source string, id string, size string, slot string"
ODD = [None, "", " \n ", "word", "a  b", "a\tb", " a b", "é ü 漢字 word", "x" * 30_000, "one two three\n" * 900]


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(1, 7))) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=rng.choice([3, 30, 120]))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    made += [f"{t} {passage} {t[:40]}" for t in made[:8]] + made[:5] + [made[20] + " end"]
    return ODD + made


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use inside."""
    rows = [(i, t, [None, "a", "b", "a"][i % 4], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def _roots(ids, pairs):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_exact_duplicates(docs, texts, empty):
    same = [re.sub(r"[ \t-\r]+", " ", t or "") for t in texts]
    got = _by_id(exact_dedup.duplicate_groups(docs))
    for i, t in enumerate(same):
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (same.index(t), same.count(t), same.index(t) == i)
    assert exact_dedup.duplicate_groups(empty).count() == 0
    twice = exact_dedup.duplicate_groups(docs.unionByName(docs)).collect()
    assert len(twice) == 2 * len(texts) and all(r["group_size"] >= 2 for r in twice)
    assert sum(r["kept"] for r in twice) == len(set(same))


def test_exact_duplicates_with_missing_and_repeated_ids(spark, tmp_path):
    long = "the same long beginning " * 9
    rows = [(None, "one"), (None, "one"), (None, "two"), (7, "one"), (7, long + "a"), (7, long + "b"), (7, long + "b"), (8, "alone")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.duplicate_documents(spark, str(tmp_path)).collect()
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for _, t in rows}
    assert sorted((r["text_sha256"], str(r["doc_id"])) for r in got) == sorted((digest[t], str(i)) for i, t in rows)
    kept = {r["text_sha256"]: (r["doc_id"], r["keep_id"], r["group_size"]) for r in got if r["kept"]}
    assert kept == {digest[t]: x for t, x in {"one": (7, 7, 3), "two": (None, None, 1), long + "a": (7, 7, 1),
                                              long + "b": (7, 7, 2), "alone": (8, 8, 1)}.items()}
    assert sum(r["kept"] for r in got) == len(digest)


def test_near_duplicate_fingerprints(docs, texts, empty):
    import xxhash
    bits = []
    for t in texts:
        w = [x.lower() for x in (t or "").encode().split()]
        runs = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        bits.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    close = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 2]
    want = _roots(range(len(bits)), close)
    got = _by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{b:016x}", want[i]) for i, b in enumerate(bits)}
    assert simhash.near_duplicates(empty).count() == 0


def test_vantage_tree_loses_no_pair():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2**63, 3000, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 700)).astype(np.uint64)
    bits = np.unique(np.concatenate([bits, bits[:700] ^ flips[0] ^ flips[1]]))
    pairs = [(a, b) for f in simhash.near_links(bits, bits, 2) for a, b in zip(*(x.tolist() for x in f))]
    distance = np.bitwise_count(bits[:, None] ^ bits[None, :])
    close = [(int(bits[i]), int(bits[j])) for i, j in np.argwhere(distance <= 2)]
    assert _roots(bits.tolist(), pairs) == _roots(bits.tolist(), close)


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)]
    got = {r["id"]: r["root"] for r in components.connected(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_passages(docs, texts, empty):
    seen, want = set(), []
    for t in texts:
        w = re.findall(r"[^ \t-\r]+", t or "")
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            window = tuple(w[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want.append((len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = _by_id(substring_dedup.remove_repeats(docs))
    assert [(got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) for i in range(len(texts))] == want
    assert sum(x[1] for x in want) > 300 and substring_dedup.remove_repeats(empty).count() == 0


def test_repeated_passages_in_several_passes(docs, monkeypatch):
    want = _by_id(substring_dedup.remove_repeats(docs))
    monkeypatch.setattr(substring_dedup, "CELLS_PER_PASS", 50)
    assert _by_id(substring_dedup.remove_repeats(docs)) == want


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    v = [x.tolist() for x in np.concatenate([base, base[:30] + 0.03 * rng.standard_normal((30, 16)), base[:5]])]
    v += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e300] * 16, [1.0] * 16, [1.0] * 8]
    rows = [(i, x, None if i == 3 else i % 2 if i > 90 else 0) for i, x in enumerate(v)]
    ok = {i: np.array(x) / max(map(abs, x)) for i, x, label in rows if label is not None and x and None not in x and x[0] == x[0] and any(x)}
    close = [(i, j) for i in ok for j in ok if i != j and rows[i][2] == rows[j][2] and len(ok[i]) == len(ok[j])
             and ok[i] @ ok[j] / np.linalg.norm(ok[i]) / np.linalg.norm(ok[j]) >= 0.98]
    want = _roots(range(len(v)), close)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = _by_id(embedding_dedup.near_vectors(table), "vec_id")
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (sum(a == i for a, _ in close), want[i], want[i] == i) for i in range(len(v))}
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def test_code_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(2)
    a = rng.standard_normal((400, 64))
    b = a + 0.15 * rng.standard_normal(a.shape)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    codes, factors = embedding_dedup.encode(a)
    guess, true = np.diag(embedding_dedup.estimates(codes, factors, b)), np.einsum("ij,ij->i", a, b)
    assert abs((guess - true).mean()) < 0.01
    lowest = embedding_dedup.lowest_estimate(factors, 0.98, 64, 8.0)
    assert (guess[true >= 0.98] >= lowest[true >= 0.98]).all() and (true >= 0.98).any()


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack(packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), 256), 256).collect()
    for i, t in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    end = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == end.get(p["sequence_id"], 0)
        end[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(end.values()) <= 256 and sum(end.values()) > 0.93 * 256 * len(end)
    assert packing.pack(packing.token_pieces(empty, _tokenizer("byte_bpe_50k.json"))).count() == 0


def test_numbered_pieces_are_packed_where_they_are(docs):
    pieces = packing.token_pieces(docs.repartition(3), _tokenizer("byte_bpe_50k.json"), 64)
    packed = packing.pack(pieces, 64, nth="nth")
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(length#\d+L?, _slice", plan) and "SortMergeJoin" not in plan
    rows = packed.collect()
    assert "nth" not in packed.columns and len(rows) == pieces.count()
    filled = {}
    for r in rows:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in filled.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert set(filled) == set(range(len(filled)))


def test_token_files_round_trip(docs, texts, empty, tmp_path):
    from tokenizers import Tokenizer
    path = _tokenizer("word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    shards = token_files.write_token_files(docs.unionByName(docs.where("doc_id = 9")), path, str(tmp_path), documents_per_shard=30)
    got = token_files.read_token_files(shards, "bigint").orderBy("start").collect()
    order = sorted([*range(len(texts)), 9])
    assert [r["doc_id"] for r in got] == order and shards.count() == 3
    for i, r in zip(order, got):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    shard = token_files.Shard(shards.orderBy("shard").first()["file"])
    assert shard.get(3)[-1] == 1 and shard.get(10**6) is None
    assert token_files.write_token_files(empty, path, str(tmp_path)).count() == 0


def test_token_ids_go_straight_to_their_shard(spark, tmp_path, monkeypatch):
    kept, stored = [], token_files.stored
    monkeypatch.setattr(token_files, "stored", lambda df, name: kept.append(name) or stored(df, name))
    keys = [None, *[f"k{i % 17:02d}" for i in range(40)], "\u00e9", "Z"]
    docs = spark.createDataFrame([(k, "some words") for k in reversed(keys)], "doc_id string, text string")
    shards = token_files.write_token_files(docs, _tokenizer("word_bpe_49k.json"), str(tmp_path), documents_per_shard=10)
    got = token_files.read_token_files(shards, "string").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, *sorted(keys[1:])] and shards.count() > 1
    assert kept == ["token-shards"]


def test_perfect_hash_is_minimal():
    keys = token_files.key_hashes(list(range(5000)))
    index = token_files.PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(5000))


def _fill(sizes, weights, total, most):
    """Targets by repeated sharing of what full sources leave over."""
    target, full = {}, set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        w = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weights[s] / w for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_source_mix(docs, texts, empty):
    names = [[None, "a", "b", "a"][i % 4] for i in range(len(texts))]
    size = [len(re.findall(r"[^ \t-\r]+", t or "")) for t in texts]
    sizes = {s: sum(n for n, m in zip(size, names) if m == s) for s in ("a", "b", None)}
    want = _fill(sizes, {"a": 3, "b": 1, None: 2}, 1.5 * sum(size), 2)
    mix, taken = mixing.mix_sources(docs, block=32)
    got = _by_id(taken)
    for i, r in got.items():
        assert (r["size"], r["source_size"]) == (size[i], sizes[names[i]]) and r["target"] == pytest.approx(want[names[i]])
        assert r["taken"] <= 2 * size[i]
    for s in sizes:
        assert abs(sum(got[i]["taken"] for i in got if names[i] == s) - want[s]) <= 1
    assert _by_id(mixing.mix_sources(docs, block=32)[1]) == got
    slots = mix.groupBy("slot").agg(F.sum("n_words").alias("n"), F.countDistinct("source").alias("s")).collect()
    assert all(r["n"] <= 32 and r["s"] <= 1 for r in slots)
    assert mixing.mix_sources(empty)[1].count() == 0


def test_language_on_held_out_texts(spark, empty):
    rng = random.Random(5)
    parts = {"aa": ["the", "ing", "and", "wh"], "bb": ["sch", "ung", "der", "keit"]}
    made = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(12)), k) for i in range(80) for k in parts]
    table = spark.createDataFrame([*made, (999, None, "aa"), (998, "12 !", None)], "doc_id int, text string, lang string")
    profiles = language.language_profiles(table.where("doc_id < 60"))
    found = table.where("doc_id >= 60").select("text", "lang", language.identify_language(F.col("text"), profiles).alias("r")).collect()
    assert all(r["r"]["lang_pred"] == (r["lang"] if r["text"] and r["lang"] else "und") and 0 <= r["r"]["score"] <= 1 for r in found)
    assert language.language_profiles(empty.withColumn("lang", F.lit("x"))) == {}
    assert table.select(language.identify_language(F.col("text"), {})["lang_pred"]).distinct().collect() == [("und",)]


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(6)
    calm = ["".join(rng.choices("abdeilnorst", k=5)) for _ in range(300)]
    rows = []
    for i in range(400):
        w = rng.choices(calm, k=30)
        if i % 4 == 0:
            w[rng.randrange(30)] = "zuwek" + rng.choice(["a", "en", "ist", "or"])       # an invented insult, inflected
        rows.append((i, " ".join(w), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id int, text string, toxic int")
    model = toxicity.learn_toxicity(table, table.select("doc_id", "toxic").where("doc_id < 300"))
    scored = table.where("doc_id >= 300").select("toxic", model.score(F.col("text")).alias("s")).collect()
    assert sum((r["s"] >= 0.5) == bool(r["toxic"]) for r in scored) >= 0.97 * len(scored)
    none = toxicity.learn_toxicity(empty, table.select("doc_id", "toxic").limit(0))
    assert table.where(none.score(F.col("text")) >= 0.5).count() == 0


def test_clause_patterns():
    lexicon = toxicity.Lexicon({"fool": 2.0})
    found = lambda t: {p for p, w in zip(toxicity.PATTERNS, toxicity.match_patterns(t, lexicon)) if w}
    assert found("What a fool.") == {"insult"}
    assert found("You fool!") == {"insult target"}
    assert found("He is not a fool.") == {"insult negated"}
    assert found("She said he was some fool. Fool!") == {"insult reported", "insult"}
    assert found("I will hurt you") == {"threat target"} and found("") == set()


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body><nav><a href=/x>Menu</a></nav>
<div class="box">Follow our letter</div><article><h1>Title &amp; more</h1><p><b>First
  line<br>goes on<p>Second&nbsp;one {n}.</p><div class="comments"><p>Reader says</p></div><script>"</p>"</script></article>
<div class="ad">Buy</div><form><p>Name</p></form><footer>&copy; x</footer></body>"""


def test_main_text():
    assert html_text.main_text(PAGE.format(n=1)) == "Title & more\n\nFirst line goes on\n\nSecond one 1."
    for broken in (None, "", "<", "<p", "plain  text", "</div></div>", "<!--", "<a b='"):
        assert html_text.main_text(broken) == ("plain text" if broken == "plain  text" else html_text.main_text(broken))


def test_names_that_only_contain_a_listed_word_are_text():
    assert html_text.main_text(
        """<div class="layout with-sidebar"><article><h2 id="social-history">Social history</h2><section id="search">
        <p>How search works</p></section><div class="share-buttons">Share</div><p class="notice-of-death">He died.</p>
        </article></div>""") == "Social history\n\nHow search works\n\nHe died."


def test_comments_and_notices_with_compound_names_are_dropped():
    gone = "".join(f"<{tag} class='{name}'>Gone</{tag}>" for tag in ("div", "ul", "p") for name in (
        "post-comments", "comment-body x", "article_comments", "cookie-message", "site-notice", "eu-cookie-law"))
    kept = "".join(f"<{tag}>Stays</{tag.split()[0]}>" for tag in (
        "div class=cookie-recipe", "div class='no-comments'", "h2 id=comments-on-law", "section class=post-comments", "p class=commentary-text"))
    assert html_text.main_text(f"<article>{gone}{kept}</article>") == "\n\n".join(["Stays"] * 5)
    assert html_text.main_text(f"<div class=page-comments><article>Text</article>{gone}</div>") == "Text"


def test_what_holds_the_article_is_never_dropped():
    for outer in ('div class="social"', 'div id=search', "form", "div hidden"):
        page = f"<{outer}><p>Before</p><main><p>Text</p><div class=comments><article>Reader</article></div></main></{outer.split()[0]}>"
        assert html_text.main_text(page) == "Text"
    assert html_text.main_text("<main>Text</main><aside><article>Teaser</article></aside>") == "Text"


def test_templates_are_removed_by_host(spark):
    page = "<body><div class=x1>Same words everywhere</div><div class=x2><p>Text number {n}</p></div></body>"
    rows = [(i, f"https://h.example/{i}", page.format(n=i)) for i in range(8)] + [
        (20, "https://other.example/", page.format(n=20)), (21, None, None), (22, "https://h.example/9", ""),
        *[(None, "https://h.example/none", page.format(n="without an id"))] * 2]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(table).collect()}
    assert got == {i: f"Text number {i}" for i in range(8)} | {
        20: "Same words everywhere\n\nText number 20", 21: "", 22: "", None: "Text number without an id"}
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_article_text_that_recurs_is_no_template(spark):
    """One report under five headlines, a list that five of many articles share, and a box on all pages."""
    box = "<div class=x1>Read our letter</div>"
    report = f"<div><p>A long report that was printed more than once.</p><section>Its second part.</section>{box}</div>"
    parts = "<section>The first half of a report.</section><section>The second half of a report.</section>"
    listed = "<ul><li>Flour<li>Salt</ul>"

    def page(i, host):
        body = {"small": report if i < 5 else box, "parts": (parts if i < 5 else "") + box,
                "large": (listed if i < 5 else "") + box}[host]
        return f"<body><article><h1>Headline {i}</h1><p>Some words on matter {i}.</p>{body}</article></body>"
    rows = [(f"{host} {i}", f"https://{host}.example/{i}", page(i, host)) for host, n in (("small", 12), ("parts", 12), ("large", 60)) for i in range(n)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    more = {"small": "\n\nA long report that was printed more than once.\n\nIts second part.",
            "parts": "\n\nThe first half of a report.\n\nThe second half of a report.", "large": "\n\nFlour\n\nSalt"}
    for key, text in got.items():
        host, i = key.split()
        assert text == f"Headline {i}\n\nSome words on matter {i}." + (more[host] if int(i) < 5 else "")


def test_kept_text_digest_is_stable(docs):
    one = substring_dedup.remove_repeats(docs.where("doc_id = 4")).first()
    assert hashlib.sha256(one["text"].encode()).hexdigest() == hashlib.sha256(b"a b").hexdigest()
