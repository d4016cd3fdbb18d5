"""A training corpus from raw documents, as five stages.

Languages that nobody can tell and toxic texts go, near-copies are reduced to
one document, sources are mixed to target weights, and the rest is encoded as
token ids.  Every stage reads all documents the stage before it kept.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "s3a://bucket/tables")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, language_filters, order_minhash, source_mixing, toxicity
from panelcast.workspace import cut_lineage

MIN_KNOWN_SHARE = 0.1
MAX_TOXICITY = 0.7


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts without letters and texts whose n-grams hardly any language knows.

    Documents without a language get the one found.
    """
    model = language_filters.fit(docs)
    found = language_filters.identify(docs, model, to="found_lang", score="known_share")
    kept = found.where((F.col("found_lang") != language_filters.UNKNOWN) & (F.col("known_share") >= MIN_KNOWN_SHARE))
    return kept.withColumn("lang", F.coalesce("lang", "found_lang")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts whose toxicity, learned from the table `labels`, reaches MAX_TOXICITY.

    Null and empty texts are scored like texts without any known word.
    """
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = toxicity.score(docs, model, to="toxicity")
    return scored.where(F.col("toxicity") < MAX_TOXICITY).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-copies, and one of equal rows.

    Rows are told apart by id and text, so rows without an id count too.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = order_minhash.near_copies(keyed, key="__row")
    kept = cut_lineage(groups.where("kept").groupBy("__row").agg(F.count("*").alias("n")), "kept")
    single = keyed.join(kept.where("n = 1"), "__row", "left_semi")
    repeated = keyed.join(kept.where("n > 1"), "__row", "left_semi").dropDuplicates(["__row"])
    return single.unionByName(repeated).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes as many tokens as there are, by target weights; scarce texts come up to four times."""
    taken = source_mixing.mix(
        source_mixing.with_domain(docs), ["domain", "lang", "source"], {"lang": source_mixing.LANGUAGE_WEIGHTS}
    )
    return taken.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, lang, source, token_ids, and whether the ids decode to the very same text.

    The ids are written before they are decoded, so that each task needs one
    Python worker at a time.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    coded = byte_bpe.decode(cut_lineage(byte_bpe.encode(docs, ranks), "token-ids"), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "token_ids", same.alias("decodes_exactly"))


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop toxic documents", drop_toxic),
    ("drop near-copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over `documents`, writing each result and reading it back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
