"""Scores texts with a Katz backoff model of word pairs, at any corpus size.

The probability of a word after another is the pair's Good-Turing discounted
share if the pair occurs in training text; else the probability of the word
alone, times a backoff weight that makes each context sum to exactly one.  A
word alone backs off to one unknown word in the same way.

No task ever holds the model.  Documents are cut into blocks of about one
million words.  A block asks for each of its different words and pairs once:
the questions go to the part of the model their hash names, are added up there
with those of all other blocks, and the totals return in the order asked.

Tokens are runs of anything but white space, with A-Z folded, then one end mark
per text, which is also the context of the first word.  Defined results: null
and empty texts are one end mark; without training text nothing is known and
every token has probability one in the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.hashing import (
    WordHasher,
    mixed,
    not_ascii_space,
    pass_few_texts_at_once,
    row_ranges,
    text_buffer,
)
from panelcast.llm.sampling import fold
from panelcast.workspace import cut_lineage

BLOCK_TOKENS = 1_000_000
PART_KEYS = 1_000_000
KEY_BYTES = 6
END = np.uint64(0x51ED270B2A6E9C35)
DISCOUNTED = 5


def entries(column: pa.ChunkedArray) -> np.ndarray:
    """All entries of a column of lists, one list after the other."""
    return pc.list_flatten(column).to_numpy()


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The values cut into lists at `bounds`, which start with 0."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))


def one_list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return lists(values, np.array([0, len(values)]), kind)


def byte_planes(places: np.ndarray) -> bytes:
    """Small whole numbers as their first bytes, then their second bytes and so on.

    The later bytes are nearly all zero, which Spark's compression then removes.
    """
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_byte_planes(planes: bytes) -> np.ndarray:
    by_plane = np.frombuffer(planes, np.uint8).reshape(4, -1)
    return by_plane.T.copy().view("<i4").ravel()


def token_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents as places in the block's own list of different words.

    Columns: block, ids, learns and ends (one entry per document), vocabulary
    (word hashes, frequent ones first; the end mark is among them), tokens.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(not_ascii_space())
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            ids, learns, sizes, words = (np.concatenate(x) for x in zip(*held))
            vocabulary, tokens, count = np.unique(words, return_inverse=True, return_counts=True)
            order = np.argsort(-count, kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            columns = {
                "block": pa.array([number]),
                "ids": one_list(ids, pa.int64()),
                "learns": one_list(learns, pa.bool_()),
                "ends": one_list(np.cumsum(sizes), pa.int32()),
                "vocabulary": one_list(vocabulary[order].view(np.int64), pa.int64()),
                "tokens": pa.array([byte_planes(place[tokens])], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            data, bounds = text_buffer(batch.column("text"))
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            learns = batch.column("learns").to_numpy(zero_copy_only=False)
            for a, b in row_ranges(bounds):
                words, rows = hasher.words(data, bounds[a : b + 1])
                ends = np.searchsorted(rows, np.arange(b - a), side="right")
                sizes = np.diff(ends, prepend=0) + 1
                held.append((ids[a:b], learns[a:b], sizes, np.insert(words, ends, END)))
                if sum(len(h[3]) for h in held) >= BLOCK_TOKENS:
                    yield block()
                    held, number = [], number + 1
        if held:
            yield block()

    return docs.mapInArrow(
        cut,
        "block long, ids array<long>, learns array<boolean>, ends array<int>, vocabulary array<long>, tokens binary",
    )


class Block:
    """One row of `token_blocks`, with its different pairs worked out on demand."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.ids, self.learns, self.ends, words = (
            row[c].values.to_numpy(zero_copy_only=False) for c in ("ids", "learns", "ends", "vocabulary")
        )
        self.tokens = from_byte_planes(row["tokens"].as_py())
        self.vocabulary = words.view(np.uint64)
        self.sizes = np.diff(self.ends, prepend=0)
        self.learned = np.repeat(self.learns, self.sizes)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and second word of each different pair, and the pair of each token."""
        end = np.flatnonzero(self.vocabulary == END)[0]
        context = np.concatenate(([end], self.tokens[:-1])).astype(np.int64)
        codes, pair = np.unique(context * len(self.vocabulary) + self.tokens, return_inverse=True)
        return *np.divmod(codes, len(self.vocabulary)), pair

    def pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        odd = np.uint64(0x9E3779B97F4A7C15)
        return mixed(self.vocabulary[first] * odd + self.vocabulary[second])


def part_order(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of the model that each key belongs to, and the keys' order by part."""
    part = ((keys >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
    return part, np.argsort(part, kind="stable")


def questions(block: Block, keys: np.ndarray, parts: int, values: dict[str, tuple]) -> pa.RecordBatch:
    """One row per part of the model: the keys asked there and what this block adds.

    A block's rows travel together, because their number grows with the corpus.
    """
    part, order = part_order(keys, parts)
    asked, starts = np.unique(part[order], return_index=True)
    bounds = np.append(starts, len(keys))
    short = keys[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    offsets = pa.py_buffer((bounds * KEY_BYTES).astype(np.int32).tobytes())
    columns = {
        "block": pa.array(np.full(len(asked), block.number), pa.int64()),
        "part": pa.array(asked, pa.int32()),
        "keys": pa.Array.from_buffers(pa.binary(), len(asked), [None, offsets, pa.py_buffer(short.tobytes())]),
    }
    columns |= {c: lists(v[order], bounds, kind) for c, (v, kind) in values.items()}
    return pa.RecordBatch.from_pydict(columns)


def asked_keys(group: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    """For all questions of one part: row bounds, key number of each entry, key count."""
    column = group.column("keys")
    short = np.concatenate([np.frombuffer(b"".join(chunk.to_pylist()), np.uint8) for chunk in column.chunks])
    whole = np.zeros((len(short) // KEY_BYTES, 8), np.uint8)
    whole[:, :KEY_BYTES] = short.reshape(-1, KEY_BYTES)
    keys, at = np.unique(whole.view("<u8").ravel(), return_inverse=True)
    sizes = pc.binary_length(column).to_numpy() // KEY_BYTES
    return np.concatenate(([0], np.cumsum(sizes))), at, len(keys)


def total_counts(group: pa.Table) -> pa.Table:
    """Answers 2 * total for every key, plus 1 for the first block that adds to it.

    The first row also carries the part's totals: how many keys have count 1 to
    DISCOUNTED + 1, how many have any, and the sum of counts.
    """
    group = group.sort_by("block")
    bounds, at, n = asked_keys(group)
    counts = entries(group.column("counts"))
    totals = np.bincount(at, weights=counts, minlength=n).astype(np.int64)
    adds = np.flatnonzero(counts)
    _, first = np.unique(at[adds], return_index=True)
    answer = 2 * totals[at]
    answer[adds[first]] += 1
    few = [int((totals == r).sum()) for r in range(1, DISCOUNTED + 2)]
    sums = [[*few, int((totals > 0).sum()), int(totals.sum())]] + [None] * (group.num_rows - 1)
    return pa.table(
        {
            "block": group.column("block"),
            "part": group.column("part"),
            "answer": lists(answer, bounds, pa.int64()),
            "sums": pa.array(sums, pa.list_(pa.int64())),
        }
    )


def backoff_masses(group: pa.Table) -> pa.Table:
    """Answers, per context word, discounted count / probability of words not seen after it.

    A context without discounted counts answers minus one over that probability.
    """
    bounds, at, n = asked_keys(group)
    spare, seen = (
        np.bincount(at, weights=entries(group.column(c)), minlength=n) for c in ("spare", "seen")
    )
    answer = (np.where(spare > 0, spare, -1) / np.maximum(1 - seen, 1e-12))[at]
    return pa.table(
        {
            "block": group.column("block"),
            "part": group.column("part"),
            "answer": lists(answer, bounds, pa.float32()),
        }
    )


def discounts(few: list[int]) -> np.ndarray:
    """Katz's discount factor for counts 0 to DISCOUNTED, from how many keys have each count.

    Where those numbers allow no factor between 0 and 1, half a count is taken.
    """
    out = np.ones(DISCOUNTED + 1)
    common = (DISCOUNTED + 1) * few[DISCOUNTED] / max(few[0], 1)
    for r in range(1, DISCOUNTED + 1):
        good = (r + 1) * few[r] / max(few[r - 1], 1) / r
        d = (good - common) / (1 - common) if common < 1 else 0
        out[r] = d if 0 < d < 1 else 1 - 0.5 / r
    return out


def kept_share(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The discount factor of each count; large counts are kept whole."""
    return np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


class Words:
    """Probabilities of words alone, which sum to one with one unknown word."""

    def __init__(self, sums: list[int]):
        *few, self.different, self.total = sums
        self.factors = discounts(few)
        spare = sum(r * few[r - 1] * (1 - self.factors[r]) for r in range(1, DISCOUNTED + 1))
        self.whole = self.total if spare else self.total + 1
        self.unknown = (spare or 1) / self.whole

    def probability(self, counts: np.ndarray) -> np.ndarray:
        known = counts * kept_share(counts, self.factors) / self.whole
        return np.where(counts > 0, known, self.unknown)


def score_texts(
    docs: DataFrame, learns: Column, key: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, int]:
    """Scores every text with the model of those where `learns` holds, and that text's tokens.

    Columns: `key`, n_tokens, n_known, base_score (log10 probability by single
    words, with one added to every count), score (log10 probability by the model).
    """
    pass_few_texts_at_once(docs.sparkSession)
    chosen = docs.select(
        F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns")
    )
    blocks = cut_lineage(token_blocks(chosen), "blocks")
    tokens = blocks.agg(F.sum(F.octet_length("tokens")) / 4).first()[0] or 0
    parts = int(tokens // PART_KEYS) + 1

    def each_block(source: DataFrame, make: Callable[[Block, dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i] for c in batch.schema.names}
                    row["block"] = row["block"].as_py()
                    yield from make(Block(row), row)

        return source.mapInArrow(run, schema)

    def answered(asked: DataFrame, merge: Callable[[pa.Table], pa.Table], kind: str, name: str) -> tuple[DataFrame, DataFrame]:
        sums = ", sums array<long>" if merge is total_counts else ""
        merged = cut_lineage(
            asked.groupBy("part").applyInArrow(merge, f"block long, part int, answer array<{kind}>{sums}"), name
        )
        by_part = F.array_sort(F.collect_list(F.struct("part", "answer")))
        answers = merged.groupBy("block").agg(F.flatten(F.transform(by_part, lambda x: x["answer"])).alias(name))
        return merged, answers

    def totals(merged: DataFrame) -> list[int]:
        places = merged.select(F.posexplode("sums").alias("place", "n")).groupBy("place").agg(F.sum("n"))
        found = dict(map(tuple, places.collect()))
        return [found.get(i, 0) for i in range(DISCOUNTED + 3)]

    def in_order(keys: np.ndarray, answer) -> np.ndarray:
        out = np.empty(len(keys), answer.type.value_type.to_pandas_dtype())
        out[part_order(keys, parts)[1]] = answer.values.to_numpy(zero_copy_only=False)
        return out

    def ask_words(block: Block, _: dict) -> Iterator[pa.RecordBatch]:
        counts = np.bincount(block.tokens[block.learned], minlength=len(block.vocabulary))
        yield questions(block, block.vocabulary, parts, {"counts": (counts, pa.int32())})

    def ask_pairs(block: Block, _: dict) -> Iterator[pa.RecordBatch]:
        first, second, pair = block.pairs()
        counts = np.bincount(pair[block.learned], minlength=len(first))
        yield questions(block, block.pair_keys(first, second), parts, {"counts": (counts, pa.int32())})

    asking = "block long, part int, keys binary, counts array<int>"
    merged, word_counts = answered(each_block(blocks, ask_words, asking), total_counts, "long", "word_counts")
    words = Words(totals(merged))
    merged, pair_counts = answered(each_block(blocks, ask_pairs, asking), total_counts, "long", "pair_counts")
    factors = discounts(totals(merged)[: DISCOUNTED + 1])

    def ask_backoff(block: Block, row: dict) -> Iterator[pa.RecordBatch]:
        first, second, _ = block.pairs()
        answer = in_order(block.pair_keys(first, second), row["pair_counts"])
        own = np.flatnonzero(answer & 1)
        counts, first, second = answer[own] >> 1, first[own], second[own]
        alone = words.probability(in_order(block.vocabulary, row["word_counts"]) >> 1)
        n = len(block.vocabulary)
        spare = np.bincount(first, weights=counts * (1 - kept_share(counts, factors)), minlength=n)
        seen = np.bincount(first, weights=alone[second], minlength=n)
        values = {"spare": (spare, pa.float32()), "seen": (seen, pa.float32())}
        yield questions(block, block.vocabulary, parts, values)

    known = blocks.join(word_counts, "block").join(pair_counts, "block")
    asking = "block long, part int, keys binary, spare array<float>, seen array<float>"
    _, backoff = answered(each_block(known, ask_backoff, asking), backoff_masses, "float", "backoff")

    def score(block: Block, row: dict) -> Iterator[pa.RecordBatch]:
        first, second, pair = block.pairs()
        counts = in_order(block.vocabulary, row["word_counts"]) >> 1
        pairs = in_order(block.pair_keys(first, second), row["pair_counts"]) >> 1
        masses = in_order(block.vocabulary, row["backoff"]).astype(np.float64)
        alone = np.log10(words.probability(counts)) if words.total else np.zeros(len(counts))
        whole = np.maximum(counts + (masses < 0), 1)
        weight = np.where(counts > 0, np.log10(np.abs(masses) / whole), 0.0)
        together = np.log10(np.maximum(pairs * kept_share(pairs, factors), 1e-300) / whole[first])
        by_pair = np.where(pairs > 0, together, weight[first] + alone[second])
        base = np.log10((counts + 1) / (words.total + words.different + 1))
        starts = block.ends - block.sizes
        columns = {
            "id": pa.array(block.ids),
            "n_tokens": pa.array(block.sizes.astype(np.int64)),
            "n_known": pa.array(np.add.reduceat((counts > 0)[block.tokens].astype(np.int64), starts)),
            "base_score": pa.array(np.add.reduceat(base[block.tokens], starts)),
            "score": pa.array(np.add.reduceat(by_pair[pair], starts)),
        }
        yield pa.RecordBatch.from_pydict(columns)

    scored = each_block(
        known.join(backoff, "block"), score, "id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", key), words.total


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all documents, learned from six sevenths of them.

    Columns: doc_id, held_out (not learned from), n_tokens, n_known (tokens that
    occur in training text), train_tokens, base_score, score.
    """
    held_out = fold("doc_id", 7) == 2
    scored, total = score_texts(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), ~held_out)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
