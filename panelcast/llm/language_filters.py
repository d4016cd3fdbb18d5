"""Language identification with n-gram filters that answer for all languages at once.

Every slot of the filter holds one bit per language.  An n-gram (a piece of a
word, four bytes long) sets its language's bit in two slots; the AND of those
slots is the set of all languages that contain it, as a bit mask.  A text's
n-grams are looked up together, the bits are counted per language, the counts
are corrected for the filter's known rate of false positives, and the language
with the highest corrected count wins (ties: the first in sorted order).

Defined results: a text that is null or has no letter is `und` with score 0; a
text whose n-grams no language contains gets the first language with score 0;
documents without a language teach nothing.  Without any labelled document
every text is `und`.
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
    pass_few_texts_at_once,
    text_buffer,
)
from panelcast.llm.sampling import drawn, fold

PIECE = 4
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageFilter:
    """`tables[t][slot]` holds the bits of languages 8t to 8t + 7."""

    languages: list[str]
    tables: list[np.ndarray]

    def false_positive_rates(self) -> np.ndarray:
        filled = [np.mean((self.tables[i // 8] >> (i % 8)) & 1) for i in range(len(self.languages))]
        return np.array(filled) ** 2


def slots_of(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram; `size` is a power of two."""
    low = np.uint64(size - 1)
    return (hashes & low).astype(np.int64), ((hashes >> np.uint64(32)) & low).astype(np.int64)


def _letters() -> np.ndarray:
    member = ascii_alphanumeric_or_other()
    member[0x30:0x3A] = False
    return member


def fit(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    docs_per_language: int = 3000,
    min_share: float = 0.005,
    min_relative: float = 0.1,
    slots: int = 1 << 21,
) -> LanguageFilter:
    """Learns which n-grams each language contains.

    Learns from about `docs_per_language` documents of each language, chosen by
    a hash of `key`.  An n-gram belongs to a language if at least two of those
    documents, and a share of `min_share`, contain it; and if that share is at
    least `min_relative` of the largest share in any language, so that quotes
    from one language do not count as another's.
    """
    pass_few_texts_at_once(docs.sparkSession)
    labelled = docs.where(F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], [])
    number = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    share = F.create_map(
        *[F.lit(x) for name in languages for x in (name, docs_per_language / sizes[name])]
    )
    sample = labelled.where(drawn(key) < share[F.col(language)]).select(
        number[F.col(language)].alias("number"), F.col(text).alias("text")
    )

    def pieces_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_letters())
        for batch in batches:
            numbers = batch.column("number").to_numpy(zero_copy_only=False)
            data, bounds = text_buffer(batch.column("text"))
            found = {int(n): [] for n in np.unique(numbers)}
            for hashes, rows in hasher.pieces(data, bounds, PIECE):
                order = np.lexsort((hashes, rows))
                h, r = hashes[order], rows[order]
                new = np.ones(len(h), bool)
                new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
                of = numbers[r[new]]
                for n in np.unique(of):
                    found[int(n)].append(h[new][of == n])
            for n, parts in found.items():
                if parts:
                    grams, count = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(grams), n, np.int32)),
                            pa.array(grams.view(np.int64)),
                            pa.array(count.astype(np.int64)),
                        ],
                        ["number", "gram", "docs"],
                    )

    learned = {r[0]: r[1] for r in sample.groupBy("number").count().collect()}
    if not learned:
        return LanguageFilter([], [])
    least = F.create_map(
        *[F.lit(x) for n, size in learned.items() for x in (n, max(2.0, min_share * size))]
    )
    grams = (
        sample.mapInArrow(pieces_by_language, "number int, gram long, docs long")
        .groupBy("number", "gram")
        .agg(F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least[F.col("number")])
        .toPandas()
    )
    part = grams["docs"] / grams["number"].map(learned)
    grams = grams[part >= min_relative * part.groupby(grams["gram"]).transform("max")]
    tables = [np.zeros(slots, np.uint8) for _ in range(0, len(languages), 8)]
    for n, own in grams.groupby("number")["gram"]:
        for slot in slots_of(own.to_numpy().view(np.uint64), slots):
            tables[n // 8][slot] |= np.uint8(1 << (n % 8))
    return LanguageFilter(languages, tables)


def identify(
    docs: DataFrame,
    model: LanguageFilter,
    text: str = "text",
    to: str = "lang_pred",
    score: str = "score",
) -> DataFrame:
    """Adds the language of `text` and the share (0 to 1) of its n-grams that it contains.

    Columns `to` and `score` replace input columns of the same name.
    """
    pass_few_texts_at_once(docs.sparkSession)
    if not model.languages:
        return docs.withColumns({to: F.lit(UNKNOWN), score: F.lit(0.0)})

    @F.arrow_udf("struct<number:int,score:double>")
    def best(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(_letters())
        false = model.false_positive_rates()[:, None]
        for column in columns:
            data, bounds = text_buffer(column)
            total = np.zeros(len(column))
            hits = np.zeros((len(model.languages), len(column)))
            for hashes, rows in hasher.pieces(data, bounds, PIECE):
                total += np.bincount(rows, minlength=len(column))
                a, b = slots_of(hashes, len(model.tables[0]))
                for t, table in enumerate(model.tables):
                    mask = table[a] & table[b]
                    for i in range(8 * t, min(8 * t + 8, len(model.languages))):
                        has = (mask >> (i % 8)) & 1
                        hits[i] += np.bincount(rows, weights=has, minlength=len(column))
            true = np.clip((hits - total * false) / np.maximum(1 - false, 1e-9), 0, None)
            chosen = true.argmax(0)
            share = true[chosen, np.arange(len(column))] / np.maximum(total, 1)
            yield pa.StructArray.from_arrays(
                [pa.array(chosen.astype(np.int32)), pa.array(np.minimum(share, 1.0))],
                ["number", "score"],
            )

    names = F.array(*[F.lit(x) for x in model.languages])
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumns({"__has_letter": has_letter, "__best": best(F.col(text))})
        .withColumns(
            {
                to: F.when(F.col("__has_letter"), names[F.col("__best.number")]).otherwise(UNKNOWN),
                score: F.when(F.col("__has_letter"), F.col("__best.score")).otherwise(0.0),
            }
        )
        .drop("__has_letter", "__best")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Columns: doc_id, held_out (not learned from), lang_pred, score.
    """
    held_out = fold("doc_id", 3) == 1
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs.where(~held_out))
    scored = identify(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
