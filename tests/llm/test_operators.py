"""Corpus operators on small rows made up for the tests, against plain versions."""

from __future__ import annotations

import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import (
    block_topk,
    byte_bpe,
    graph_sharding,
    katz_backoff,
    language_filters,
    lattice_dedup,
    license_scan,
    order_minhash,
    source_mixing,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, extra int"
ODD_TEXTS = [None, "", "  \n ", "!!! ...", "é", "Word", "a" * 300_000, "long text " * 50_000]


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "src", 1) for i, t in enumerate(texts)], DOCS)


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def test_bpe_round_trip_equals_the_library(spark, ranks):
    texts = [*ODD_TEXTS, "don't  split 123abc\t\n <|endoftext|>", "世界 \U0001f600"]
    coded = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), ranks), ranks).orderBy("doc_id").collect()
    encoding = byte_bpe.load_encoding(ranks)
    for text, row in zip(texts, coded):
        assert row.token_ids == encoding.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_bpe_decodes_without_an_encoder(spark, ranks, monkeypatch):
    ids = spark.createDataFrame([([15496, 995],), (None,), ([],)], "token_ids array<int>")
    encoding = byte_bpe.load_encoding(ranks)
    monkeypatch.delattr(byte_bpe, "load_encoding")
    found = [row.decoded for row in byte_bpe.decode(ids.coalesce(1), ranks).collect()]
    assert found == [encoding.decode_bytes([15496, 995]), None, b""]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    near = base[:20].repeat(5, 0) + 0.05 * rng.normal(size=(100, 16))
    x = np.concatenate((base, near, near[:10])).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16)]
    got = {r.vec_id: r for r in lattice_dedup.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(len(x))] == (close.sum(1) - 1).tolist()
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.array([root[c].min() for c in close])
    assert [got[i].component_id for i in range(len(x))] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_best_partners_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1050, [float("inf")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, block_topk.top_k(df, F.col("vec_id") % 50 == 0).collect()))
    whole = np.floor(256 * x).astype(int)
    want = []
    for q in range(0, 700, 50):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert got == want


def test_near_copies_are_grouped_and_others_left_alone(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(400)]
    texts = [sentence(rng, words, 120) for _ in range(12)]
    edited = texts[0].split()
    edited[40] = "changed"
    del edited[90]
    moved = " ".join(texts[2].split()[60:] + texts[2].split()[:60])
    texts += [" ".join(edited), texts[1].upper() + "!", moved, *ODD_TEXTS, "a few words here", "a few words here"]
    got = {r.doc_id: r.component_id for r in order_minhash.near_copies(documents(spark, texts)).collect()}
    assert got[12] == 0 and got[13] == 1 and got[14] == 14
    assert got[len(texts) - 1] == len(texts) - 2
    assert sum(k != v for k, v in got.items()) == 3 and len(got) == len(texts)


def test_many_edited_copies_of_one_text_are_one_group(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefg") for _ in range(6)) for _ in range(5000)]
    first = sentence(rng, words, 200).split()
    texts = [" ".join(first)]
    for i in range(60):
        at = rng.randrange(200)
        own = [f"own{i}x{k}" for k in range(38)]
        texts.append(" ".join(first[:at] + own + first[at:]))
    # Each of these is near the one before it, but the last is far from the first.
    chain = sentence(rng, words, 200).split()
    for i in range(8):
        chain[i * 25 : i * 25 + 25] = [f"step{i}x{k}" for k in range(25)]
        texts.append(" ".join(chain))
    got = [r.component_id for r in order_minhash.near_copies(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [0] * 61 + [61] * 8


@pytest.mark.parametrize("size", [10, 200])
def test_copies_with_scattered_edits_are_found(spark, size):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefg") for _ in range(6)) for _ in range(5000)]
    texts = [sentence(rng, words, size) for _ in range(40)]
    for i in range(40):
        edited = texts[i].split()
        for at in range(4, size, 5):
            edited[at] = f"own{i}x{at}"
        texts.append(" ".join(edited))
    got = [r.component_id for r in order_minhash.near_copies(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [*range(40)] * 2


def test_licence_labels(spark):
    texts = [
        "Some text.\nReleased under the MIT License. All rights reserved.",
        "CC-BY or cc by; GENERAL public, license",
        "license mit the under released",
        "an mit student released a paper",
        *ODD_TEXTS,
    ]
    got = {r.doc_id: r for r in license_scan.scan(documents(spark, texts)).collect()}
    assert {f.label for f in got[0].found} == {f.label for f in got[2].found} == {"mit"}
    assert got[0].places.reserved == [7] and got[1].places["cc-by"] == [0, 3] and got[1].places.gpl == [5]
    assert not got[3].found and all(not got[i].found for i in range(4, len(texts)))
    assert got[4].words == 0 and len(got) == len(texts)


def test_long_notices_are_found_at_any_place(spark):
    notice = " ".join(f"term{i}" for i in range(90))
    filler = [f"word{i}" for i in range(400)]
    texts = [" ".join([*filler[:at], notice, *filler[at:]]) for at in range(0, 400, 25)] + [notice[: len(notice) // 2]]
    got = license_scan.scan(documents(spark, texts), notices={"long": [notice], "short": ["term1 term2 word9"]})
    labels = [{f.label for f in r.found} for r in got.orderBy("doc_id").collect()]
    assert all("long" in found for found in labels[:-1]) and "long" not in labels[-1]


def test_backoff_scores_equal_a_plain_model_that_sums_to_one(spark):
    rng = random.Random(4)
    texts = [sentence(rng, "a b c d e f g h".split(), rng.randint(0, 30)) for _ in range(90)]
    texts += ["A b unseen c", "unseen", None]
    df, total = katz_backoff.score_texts(documents(spark, texts), F.col("doc_id") < 60)
    got = {r.doc_id: r for r in df.collect()}
    tokens = [[*(t or "").lower().split(), "</end>"] for t in texts]
    pairs = [list(zip(["</end>", *t[:-1]], t)) for t in tokens]
    one = Counter(w for t in tokens[:60] for w in t)
    two = Counter(p for t in pairs[:60] for p in t)
    few = [[sum(n == r for n in c.values()) for r in range(1, 7)] for c in (one, two)]
    alone = katz_backoff.Words([*few[0], len(one), sum(one.values())])
    factors = katz_backoff.discounts(few[1])

    def single(w):
        return float(alone.probability(np.array([one[w]]))[0])

    def kept(n):
        return n * float(katz_backoff.kept_share(np.array([n]), factors)[0])

    def probability(x, y):
        after = {w: n for (c, w), n in two.items() if c == x}
        if not after:
            return single(y)
        spare = sum(n - kept(n) for n in after.values())
        whole = one[x] + (spare <= 0)
        if y in after:
            return kept(after[y]) / whole
        return (spare if spare > 0 else 1) / whole * single(y) / (1 - sum(map(single, after)))

    for x in [*one, "unseen"]:
        assert abs(sum(probability(x, y) for y in [*one, "unseen"]) - 1) < 1e-9
    assert total == sum(one.values())
    for i, t in enumerate(pairs):
        assert abs(got[i].score - sum(np.log10(probability(*p)) for p in t)) < 1e-4
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(one[w] > 0 for w in tokens[i]))


def test_backoff_asks_all_parts_of_the_model_in_one_batch():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    counts = np.arange(5000)
    asked = katz_backoff.questions(SimpleNamespace(number=7), keys, 300, {"counts": (counts, pa.int32())})
    part, order = katz_backoff.part_order(keys, 300)
    assert asked.column("part").to_pylist() == sorted(set(part.tolist()))
    assert asked.column("counts").flatten().to_pylist() == counts[order].tolist()
    assert [len(k) // katz_backoff.KEY_BYTES for k in asked.column("keys").to_pylist()] == np.bincount(part)[np.unique(part)].tolist()


def test_backoff_discounts_lie_between_zero_and_one():
    for few in ([10, 5, 3, 2, 1, 1], [0] * 6, [1, 9, 1, 9, 1, 9]):
        factors = katz_backoff.discounts(few)[1:]
        assert ((factors > 0) & (factors < 1)).all()
    model = katz_backoff.Words([3, 2, 0, 0, 0, 0, 5, 7])
    assert abs(model.probability(np.array([1, 1, 1, 2, 2])).sum() + model.unknown - 1) < 1e-12


def test_toxic_texts_score_high(spark):
    # The insults and the other words are made up.
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(300)]
    texts = [sentence(rng, words, 40) + (" zzinsult zzrude" if i % 5 == 0 else "") for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 500, 2)], "doc_id long, toxic int")
    docs = documents(spark, texts + ODD_TEXTS)
    model = toxicity.fit(docs, labels)
    score = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert min(score[i] for i in range(0, 500, 5)) >= 0.7
    assert max(score[i] for i in range(508) if i >= 500 or i % 5) < 0.7


def test_languages(spark):
    rng = random.Random(6)
    known = {"xx": ["lorem", "ipsum", "dolor"], "yy": ["quick", "brown", "foxes"]}
    rows = [(i, sentence(rng, known[k], 8), k, "s", 1) for i, k in enumerate(["xx", "yy"] * 30)]
    model = language_filters.fit(spark.createDataFrame(rows, DOCS))
    texts = ["ipsum dolor", "brown foxes", *ODD_TEXTS, "12 34"]
    found = [r.lang_pred for r in language_filters.identify(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert found[:2] == ["xx", "yy"] and found[2:6] == ["und"] * 4 and found[-1] == "und"
    assert set(found[6:-1]) <= {"xx", "yy"}


def test_shards_have_equal_counts_and_keep_groups(spark):
    rows = [(i, f"g{i // 4}" if i < 400 else None if i < 900 else "large") for i in range(1003)]
    got = graph_sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, group string"), 8).toPandas()
    sizes = got.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert set(sizes["count"]) == {125, 126} and (sizes["max"] + 1 == sizes["count"]).all()
    assert (sizes["nunique"] == sizes["count"]).all() and sorted(got.doc_id) == list(range(1003))
    small = got[got.doc_id < 400].groupby("group").shard.nunique()
    assert (small == 1).mean() > 0.9


def test_mixture_meets_weights_and_passes_shortages_to_siblings(spark):
    rows = [(i, "one two three four", lang, src, 1) for i, (lang, src) in enumerate([("a", "s1")] * 300 + [("a", "s2")] * 10 + [("b", "s1")] * 290)]
    taken = source_mixing.mix(spark.createDataFrame(rows, DOCS), ["lang", "source"], {"lang": {"a": 1.0, "b": 1.0}}, share=0.5, epochs=2)
    n = {tuple(r[:2]): r[2] for r in taken.groupBy("lang", "source").count().collect()}
    assert n[("a", "s2")] == 20 and n[("a", "s1")] == 130 and n[("b", "s1")] == 150


def test_text_under_a_weight_of_zero_is_no_capacity(spark):
    sources = [("a", "closed")] * 400 + [("a", "open")] * 100 + [("b", "open")] * 500
    rows = [(i, "one two", lang, src, 1, 2) for i, (lang, src) in enumerate(sources)]
    docs = spark.createDataFrame(rows, DOCS.replace("extra int", "whole int, cut int"))
    taken = source_mixing.mix(docs, ["lang", "source"], {"source": {"closed": 0.0}}, share=0.5, epochs=1)
    assert {tuple(r) for r in taken.groupBy("lang", "source").count().collect()} == {("a", "open", 100), ("b", "open", 400)}


def test_empty_tables(spark, ranks):
    docs = documents(spark, []).select("doc_id", "text", "lang", "source")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    for result in (
        byte_bpe.encode(docs, ranks),
        lattice_dedup.near_copies(vectors),
        block_topk.top_k(vectors, F.lit(True)),
        order_minhash.near_copies(docs),
        license_scan.scan(docs),
        katz_backoff.score_texts(docs, F.lit(True))[0],
        toxicity.score(docs, model),
        language_filters.identify(docs, language_filters.fit(docs)),
        graph_sharding.balanced_shards(docs.withColumn("group", F.col("text")), 3),
        source_mixing.mix(docs, ["lang", "source"], {}),
    ):
        assert result.count() == 0
