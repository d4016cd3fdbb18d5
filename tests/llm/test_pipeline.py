"""The corpus pipeline's stages on odd rows made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the quick brown foxes jump over lazy dogs while nobody watches them closely".split(),
    "de": "der schnelle braune fuchs springt weit hinter den faulen hunden herum".split(),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = []
    for i in range(120):
        lang = "en" if i % 4 else "de"
        text = " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "ly"]) for _ in range(60))
        rows.append((i, text, lang, f"s{i % 3}", len(text)))
    copy = rows[5][1].replace("the", "a", 1)
    rows += [(500, copy, "en", "s0", 9), rows[7], (None, rows[9][1] + " and more words of its own", None, None, None)]
    rows += [(None, "nobody jumps closely over the brown dogs while lazy foxes watch them", "en", "s1", None)]
    rows += [(600, None, "en", "s0", 0), (601, "", None, "s0", 0), (602, "foxes jump over " * 20_000, "en", "s2", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted(r.doc_id if r.doc_id is not None else -1 for r in df.select("doc_id").collect())


def test_near_copies_leave_one_row_each(spark, docs):
    kept = cp.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = ids(kept)
    assert found.count(7) == 1 and (5 in found) != (500 in found)
    assert kept.where("text like 'nobody jumps closely%'").count() == 1
    assert len(found) == docs.count() - 3 and {600, 601, 602} <= set(found)


def test_other_stages_keep_columns_and_clean_rows(spark, docs, tmp_path):
    labels = spark.createDataFrame([(i, int(i == 1)) for i in range(40)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    known = cp.keep_known_languages(spark, docs, str(tmp_path))
    assert known.columns == docs.columns and not {600, 601} & set(ids(known)) and known.where("lang is null").isEmpty()
    assert known.count() == docs.count() - 2
    assert cp.drop_toxic(spark, docs, str(tmp_path)).count() >= docs.count() - 3
    mixed = cp.mix_sources(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    coded = cp.encode_texts(spark, docs, str(tmp_path))
    assert coded.count() == docs.count() and coded.where("not decodes_exactly").isEmpty()
