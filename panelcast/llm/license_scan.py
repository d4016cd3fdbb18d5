"""Finds licence notices in whole texts with an exact set-similarity join.

A text is cut into overlapping blocks of words, for each notice at least twice as
long as the notice, so that one block holds it wherever it stands.  A notice is found
in a block that holds at least a stated share of the notice's different words (the
containment threshold), in any order.  Three filters spare nearly all blocks
the comparison and lose none that qualifies:

* prefix: with words ordered from rare to frequent over the whole corpus, a
  block that qualifies holds one of the notice's first, rarest words;
* length: it holds at least as many of the notices' words as are needed;
* position: from the place of a common word in both orders, enough words follow.

Besides, three fixed phrases are looked for word by word.  Everything is made
of Spark's built-in functions.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
Defined results: a null text has no words and no labels; without any finding
labels are empty text, first_word and last_word null, and score 0.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.workspace import cut_lineage

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose words must stand next to each other, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Usual wordings of public licence notices, by licence.
NOTICES = {
    "apache-2.0": ["licensed under the apache license version 2 0"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification"
        " are permitted provided that the following conditions are met"
    ],
    "cc-by-nc": ["licensed under cc by nc 4 0"],
    "cc-by-sa": ["licensed under cc by sa 4 0"],
    "gpl-3.0": ["this work is licensed under the gnu general public license version 3"],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}
CONTAINMENT = 0.9
SHORTEST_STEP = 32


def words_of(text: str) -> Column:
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def block_step(notice: str) -> int:
    """Blocks start every so many words, at least as many as the notice has, and are twice as long."""
    return max(SHORTEST_STEP, 1 << (len(notice.split()) - 1).bit_length())


def word_ranks(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, int]:
    """Places of the notices' words from the rarest to the most frequent in `docs`."""
    counts = (
        docs.select(F.explode(words_of(text)).alias("word"))
        .where(F.col("word").isin(vocabulary))
        .groupBy("word")
        .count()
    )
    found = {r[0]: r[1] for r in counts.collect()}
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (found.get(w, 0), w)))}


def scan(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    notices: dict[str, list[str]] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document: `key`, words, places (phrase, word), and notices found.

    `found` lists label, block start and containment of every block in which a
    notice reaches the threshold.
    """
    spark = docs.sparkSession
    templates = [
        (label, set(notice.split()), block_step(notice)) for label, wordings in notices.items() for notice in wordings
    ]
    vocabulary = sorted(set().union(*(words for _, words, _ in templates)))
    rank = word_ranks(docs, text, vocabulary)
    prefixes = []
    for number, (label, words, step) in enumerate(templates):
        ordered = sorted(rank[w] for w in words)
        needed = math.ceil(containment * len(ordered) - 1e-9)
        for place, word in enumerate(ordered[: len(ordered) - needed + 1]):
            prefixes.append((word, number, label, ordered, needed, place, step))
    rare = sorted(w for w in vocabulary if any(rank[w] == p[0] for p in prefixes))

    telling = [*rare, *(p.split()[0] for p in PHRASES)]
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])

    def word_at(i: Column) -> Column:
        return F.get(F.col("all_words"), i)

    def stands_at(phrase: str):
        return lambda i: _all([word_at(i + n) == word for n, word in enumerate(phrase.split())])

    def blocks(step: int) -> Column:
        """The blocks that hold a telling word."""

        def block(start: Column) -> Column:
            words = F.array_intersect(F.slice("all_words", start + 1, 2 * step), F.lit(vocabulary))
            in_order = F.array_sort(F.transform(words, lambda w: ranks[w]))
            return F.struct(start.alias("start"), F.lit(step).alias("step"), in_order.alias("ranks"))

        near = F.transform("telling", lambda i: F.floor(i / step).cast("int") * step)
        before = F.filter(F.transform(near, lambda s: s - step), lambda s: s >= 0)
        return F.transform(F.array_distinct(F.concat(near, before)), block)

    indices = F.when(F.size("all_words") > 0, F.sequence(F.lit(0), F.size("all_words") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    described = cut_lineage(
        docs.select(F.col(key).alias("id"), words_of(text).alias("all_words"))
        .withColumn("telling", F.filter(indices, lambda i: word_at(i).isin(telling)))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            F.size("all_words").cast("long").alias("words"),
            F.struct(*[F.filter("telling", stands_at(p)).alias(label) for p, label in PHRASES.items()]).alias("places"),
            F.concat(*map(blocks, sorted({step for *_, step in templates}))).alias("blocks"),
        ),
        "blocks",
    )

    schema = "word int, template int, label string, ordered array<int>, needed int, place int, step int"
    prefix = F.broadcast(spark.createDataFrame(prefixes, schema))  # as many rows as the notices have words
    block_words = described.select("row", F.explode("blocks").alias("block")).select(
        "row", "block", "block.step", F.posexplode("block.ranks").alias("at", "word")
    )
    shared = F.size(F.array_intersect("block.ranks", "ordered"))
    follow = 1 + F.least(F.size("ordered") - F.col("place") - 1, F.size("block.ranks") - F.col("at") - 1)
    found = (
        block_words.join(prefix, ["word", "step"])
        .where(F.size("block.ranks") >= F.col("needed"))
        .where(follow + F.least("place", "at") >= F.col("needed"))
        .where(shared >= F.col("needed"))
        .groupBy("row")
        .agg(
            F.collect_set(
                F.struct("label", F.col("block.start").alias("start"), (shared / F.size("ordered")).alias("share"))
            ).alias("found")
        )
    )
    return described.join(found, "row", "left").select(
        F.col("id").alias(key), "words", "places", F.coalesce("found", F.array()).alias("found")
    )


def _all(conditions: list[Column]) -> Column:
    whole = conditions[0]
    for condition in conditions[1:]:
        whole = whole & condition
    return F.coalesce(whole, F.lit(False))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document.

    Columns: doc_id, n_words, n_base (places of the fixed phrases), first_word,
    last_word (their first and last start), base_labels, labels (with those of
    the notices found), score (1 with a phrase, else the highest containment).
    """
    scanned = scan(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    labels = list(PHRASES.values())
    places = F.concat(*[F.col("places")[x] for x in labels])
    base = F.filter(
        F.array(*[F.when(F.size(F.col("places")[x]) > 0, F.lit(x)) for x in labels]), lambda x: x.isNotNull()
    )
    every = F.array_distinct(F.concat(base, F.transform("found", lambda f: f["label"])))
    best = F.array_max(F.transform("found", lambda f: f["share"]))
    return scanned.select(
        "doc_id",
        F.col("words").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
    )
