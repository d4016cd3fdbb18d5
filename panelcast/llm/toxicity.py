"""Toxicity scores learned from confirmed toxic examples and unlabelled text only.

Non-negative positive-unlabelled learning: nobody has to certify that a text is
clean.  With the share of toxic text (the class prior) known, the risk on clean
text is the risk on unlabelled text less the prior's part of toxic text, and it
is kept from falling below zero, where the model would only fit noise.

A text is described by the set of its words and of its words' first bytes
(inflected insults share them), as hashes.  Only features found mostly in toxic
text carry weight, so that long clean texts do not add up to a high score.

Defined results: null and empty texts have no features and get the lowest
score; without toxic examples every score is 0; repeated words count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.hashing import (
    WordHasher,
    ascii_alphanumeric_or_other,
    mixed,
    pass_few_texts_at_once,
    row_ranges,
    text_buffer,
)
from panelcast.llm.sampling import drawn, fold

HEAD_BYTES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, a weight for each, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def text_features(hasher: WordHasher, column) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature hashes of some texts after others, and their rows; repeats are kept."""
    data, bounds = text_buffer(column)
    for a, b in row_ranges(bounds):
        words, rows = hasher.words(data, bounds[a : b + 1])
        heads, _ = hasher.words(data, bounds[a : b + 1], HEAD_BYTES)
        yield np.concatenate((words, mixed(heads + np.uint64(1)))), np.concatenate((rows, rows)) + a


def distinct(features: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (feature, row) once, by row."""
    order = np.lexsort((features, rows))
    f, r = features[order], rows[order]
    new = np.ones(len(f), bool)
    new[1:] = (f[1:] != f[:-1]) | (r[1:] != r[:-1])
    return f[new], r[new]


def known(hasher: WordHasher, column, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the sorted vocabulary of a batch's features, once per row, and the rows."""
    found, of = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(vocabulary):
        for features, rows in text_features(hasher, column):
            at = np.minimum(np.searchsorted(vocabulary, features), len(vocabulary) - 1)
            hit = vocabulary[at] == features
            at, rows = distinct(at[hit], rows[hit])
            found.append(at)
            of.append(rows)
    return np.concatenate(found), np.concatenate(of)


def minimise_risk(
    features: np.ndarray,
    rows: np.ndarray,
    toxic: np.ndarray,
    size: int,
    prior: float,
    steps: int = 2000,
    rate: float = 0.05,
    decay: float = 1e-6,
    most: float = 4.0,
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear model with the least non-negative risk.

    Row r of the sample holds the features whose `rows` entry is r; `toxic`
    marks confirmed rows, all others are unlabelled.  Logistic loss, Adam steps
    over the whole sample, no randomness.  The loss of calling a text clean
    stops growing at logit `most`; otherwise a small error in `prior`, times
    the loss on plainly toxic texts, would outweigh the risk on clean ones.
    Weights stay at zero or above: every feature was chosen as a sign of toxicity.
    """
    w = np.zeros(size + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    n_toxic, n_open = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    for step in range(1, steps + 1):
        z = np.bincount(rows, weights=w[features], minlength=len(toxic)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, np.minimum(z, most))
        clean_risk = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        on_toxic = np.where(toxic, prior / n_toxic, 0.0)
        clean_slope = np.where(toxic, -on_toxic, 1 / n_open) * p * (z < most)
        slope = on_toxic * (p - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(
            np.bincount(features, weights=slope[rows], minlength=size) + decay * w[:-1], slope.sum()
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        np.maximum(w[:-1], 0, out=w[:-1])
    return w[:-1], float(w[-1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_toxic: int = 5000,
    max_unlabelled: int = 20000,
    max_features: int = 50000,
    min_toxic_share: float = 0.5,
    prior: float | None = None,
) -> ToxicityModel:
    """Trains on about `max_toxic` confirmed toxic documents and `max_unlabelled` others.

    Both samples are drawn by a hash of `key`, the second from all of `docs`
    whatever their label.  `prior` is the share of toxic documents; by default
    the share among labelled ones.  A feature is used if at least three sampled
    toxic texts hold it and, by the prior, a share of `min_toxic_share` of all
    texts that hold it is toxic.
    """
    pass_few_texts_at_once(docs.sparkSession)
    marks = labels.select(F.col(key), F.col(label).alias("mark")).where("mark is not null")
    judged = docs.select(key).join(marks, key)
    n_toxic, share = judged.agg(F.count_if(F.col("mark") == 1), F.avg((F.col("mark") == 1).cast("int"))).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    prior = prior if prior is not None else share
    confirmed = (
        marks.where((F.col("mark") == 1) & (drawn(key) < max_toxic / n_toxic)).select(key).distinct()
    )
    sample = (
        docs.select(key, text)
        .join(F.broadcast(confirmed), key, "left_semi")  # about max_toxic keys
        .select(F.col(text).alias("text"), F.lit(True).alias("toxic"))
        .union(
            docs.where(drawn(key, 1) < max_unlabelled / docs.count()).select(text, F.lit(False))
        )
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ascii_alphanumeric_or_other())
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for features in text_features(hasher, batch.column("text")):
                found, rows = distinct(*features)
                names, at = np.unique(found, return_inverse=True)
                in_toxic = np.bincount(at, weights=toxic[rows], minlength=len(names)).astype(np.int64)
                every = np.bincount(at, minlength=len(names))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array(in_toxic), pa.array(every - in_toxic)],
                    ["feature", "in_toxic", "in_open"],
                )

    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    ratio = (F.col("in_toxic") / sizes.get(True, 1)) / ((F.col("in_open") + 1) / sizes.get(False, 1))
    chosen = (
        sample.mapInArrow(count_features, "feature long, in_toxic long, in_open long")
        .groupBy("feature")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_open").alias("in_open"))
        .where((F.col("in_toxic") >= 3) & (float(prior) * ratio >= min_toxic_share))
        .orderBy(F.desc("in_toxic"), "feature")
        .limit(max_features)
        .select("feature")
        .toPandas()
    )
    vocabulary = np.sort(chosen["feature"].to_numpy(np.int64).view(np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ascii_alphanumeric_or_other())
        for batch in batches:
            at, rows = known(hasher, batch.column("text"), vocabulary)
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(at.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], ["toxic", "features"])

    rows = sample.mapInArrow(describe, "toxic boolean, features array<int>").toPandas()
    lengths = rows["features"].map(len).to_numpy()
    weights, intercept = minimise_risk(
        np.concatenate([np.zeros(0, np.int64), *rows["features"]]).astype(np.int64),
        np.repeat(np.arange(len(rows)), lengths),
        rows["toxic"].to_numpy(bool),
        len(vocabulary),
        float(prior),
    )
    return ToxicityModel(vocabulary, weights, intercept)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Adds column `to`: how likely the text is toxic, from 0 to 1."""

    pass_few_texts_at_once(docs.sparkSession)

    @F.arrow_udf("double")
    def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(ascii_alphanumeric_or_other())
        for column in columns:
            at, rows = known(hasher, column, model.features)
            z = np.bincount(rows, weights=model.weights[at], minlength=len(column)) + model.intercept
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.withColumn(to, toxicity(F.col(text)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of them.

    Columns: doc_id, held_out (not learned from), score, predicted (1 if the
    score is at least 0.7).
    """
    held_out = fold("doc_id", 3) == 1
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit(docs.where(~held_out), labels.where(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
