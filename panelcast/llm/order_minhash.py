"""Near-copies of documents by edit similarity, with Order MinHash.

Each document's runs of two words are labelled with their occurrence number.
Longer runs would miss near-copies whose edits are scattered: if every fifth word
is another, no run of five is left.
A sketch takes the two labelled runs with the smallest hashes and keeps them in
text order, so that texts meet in a sketch if they share runs in the same
order.  Several sketches with different hashes are taken.  Documents that meet
are compared by a banded word alignment, and are near-copies if their edit
similarity (1 - edits / words of the longer text) reaches the threshold.

Each group that shares a sketch has a leader, the document that meets the most
others.  Documents are first compared with the leader of most of their sketches,
which joins most copies of one text in as many comparisons as there are copies.  Then documents that are not joined yet
are compared with the one whose words are most like theirs, and at last with all
they share a sketch with.  No two documents that share a sketch stay apart
unless their edit similarity is too low: it was computed, or their word counts
alone need too many edits.

Words are runs of digits, letters and non-ASCII characters, with A-Z folded.
Defined results: documents with the same word sequence are copies whatever
their case and punctuation; a text without words is a near-copy of nothing;
repeated ids are one document; short texts also use single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.hashing import (
    WordHasher,
    ascii_alphanumeric_or_other,
    mixed,
    pass_few_texts_at_once,
    row_ranges,
    text_buffer,
)
from panelcast.workspace import cut_lineage

SHORT_WORDS = 20
SHORT_RUN = 1
POSITION_BITS = np.uint64(24)
TALLY_LEVELS = (5, 14)
PAIRS_AT_ONCE = 4096
MARK_SHIFT = 33
BLOCK_ROWS = 4096


def sequence_digests(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each word sequence, where `starts` bounds the texts."""
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    both = []
    for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mixed(words + place.astype(np.uint64) * np.uint64(odd)), out=sums[1:])
        both.append(sums[starts[1:]] - sums[starts[:-1]])
    return both[0], both[1]


def labelled_runs(words: np.ndarray, starts: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `run` words with their occurrence number, and new bounds.

    A text of fewer words is one run.
    """
    size = np.diff(starts)
    count = np.where(size > 0, np.maximum(size - run + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(count)))
    first = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - starts[:-1], count)
    end = np.repeat(starts[1:], count)
    runs = np.zeros(len(first), np.uint64)
    for i in range(run):
        at = np.minimum(first + i, len(words) - 1)
        word = np.where(first + i < end, words[at], np.uint64(0)) if i else words[at]
        runs = mixed(runs + word) if i else word.copy()
    text = np.repeat(np.arange(len(size)), count)
    order = np.lexsort((runs, text))
    same = np.zeros(len(runs), bool)
    same[1:] = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    if same.any():
        index = np.arange(len(runs))
        occurrence = index - np.maximum.accumulate(np.where(same, 0, index))
        runs[order] += occurrence.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    return runs, bounds


def order_sketches(runs: np.ndarray, bounds: np.ndarray, sketches: int) -> np.ndarray:
    """One row of sketches per text; texts without runs get zeros."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, sketches), np.uint64)
    if not len(full):
        return out
    starts, count = bounds[:-1][full], np.diff(bounds)[full]
    place = (np.arange(len(runs)) - np.repeat(starts, count)).astype(np.uint64)
    place &= (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    for s in range(sketches):
        seed = mixed(np.array([s + 1], np.uint64))[0] | np.uint64(1)
        value = (runs ^ (runs >> np.uint64(31))) * seed
        value = (value >> POSITION_BITS << POSITION_BITS) | place
        low = np.minimum.reduceat(value, starts)
        one = starts + (low & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
        value[one] = np.uint64(2**64 - 1)
        low = np.minimum.reduceat(value, starts)
        two = starts + (low & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
        two = np.where(count > 1, two, one)
        earlier, later = np.minimum(one, two), np.maximum(one, two)
        out[full, s] = mixed(mixed(runs[earlier] + np.uint64(s)) + runs[later])
    return out


def word_tallies(words: np.ndarray, rows: np.ndarray, texts: int) -> pa.Array:
    """How many words of each text fall in each of its bins, one byte a bin, at most 255.

    The number of bins is a power of two that grows with the text, so that a bin
    holds one or two words, and the words of two long texts differ in their
    tallies as clearly as those of short ones.
    """
    size = np.maximum(np.bincount(rows, minlength=texts), 1)
    bins = np.left_shift(1, np.clip(np.log2(size).astype(np.int64), *TALLY_LEVELS))
    ends = np.concatenate(([0], np.cumsum(bins)))
    place = ends[:-1][rows] + (words % bins[rows].astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(place, minlength=ends[-1]), 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(counts)])


class Tallies:
    """Tallies of many texts, of which any two can be compared.

    Bins are the words' hashes modulo their number, so the halves of a longer
    tally add up to the tally with half the bins.
    """

    def __init__(self, tallies: pa.ChunkedArray | pa.Array):
        whole = [np.frombuffer(x, np.uint8) for x in tallies.to_pylist()]
        self.level = np.array([len(x).bit_length() - 1 for x in whole], np.int64)
        self.rows: dict[int, np.ndarray] = {}
        self.place: dict[int, np.ndarray] = {}
        for level in np.unique(self.level):
            here = np.flatnonzero((self.level == level) | (self.level == level + 1))
            self.place[level] = np.zeros(len(whole), np.int64)
            self.place[level][here] = np.arange(len(here))
            self.rows[level] = np.stack([
                whole[i] if len(whole[i]) == 1 << level
                else np.minimum(whole[i].reshape(2, -1).sum(0, dtype=np.int64), 255).astype(np.uint8)
                for i in here
            ])

    def least_edits(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Edits that texts x[i] and y[i] need at least, whatever the order of their words.

        Zero where one text has over twice the bins of the other.
        """
        out = np.zeros(len(x), np.int64)
        level = np.minimum(self.level[x], self.level[y])
        near = np.abs(self.level[x] - self.level[y]) <= 1
        for one in np.unique(level[near]):
            pairs = np.flatnonzero(near & (level == one))
            for at in range(0, len(pairs), PAIRS_AT_ONCE):
                some = pairs[at : at + PAIRS_AT_ONCE]
                a, b = (self.rows[one][self.place[one][side[some]]] for side in (x, y))
                fewer = np.minimum(a.sum(1, dtype=np.int64), b.sum(1, dtype=np.int64))
                out[some] = np.maximum(a, b).sum(1, dtype=np.int64) - fewer
        return out


def text_sketches(docs: DataFrame, key: str, text: str, run: int, sketches: int) -> DataFrame:
    """Columns id, words, digest_1, digest_2, tally, sketches (array<long>) per document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ascii_alphanumeric_or_other())
        for whole in batches:
            data, bounds = text_buffer(whole.column("text"))
            for a, b in row_ranges(bounds):
                batch = whole.slice(a, b - a)
                words, rows = hasher.words(data, bounds[a : b + 1])
                starts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                one, two = sequence_digests(words, starts)
                size = np.diff(starts)
                found = [order_sketches(*labelled_runs(words, starts, run), sketches)]
                short = (size > 0) & (size < SHORT_WORDS)
                picked = np.repeat(short, size)
                few = np.concatenate(([0], np.cumsum(np.where(short, size, 0))))
                found.append(order_sketches(*labelled_runs(words[picked], few, SHORT_RUN), sketches))
                lists = np.concatenate(found, axis=1)
                length = np.where(short, 2 * sketches, np.where(size > 0, sketches, 0))
                used = np.arange(2 * sketches) < length[:, None]
                ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array(size.astype(np.int32)),
                        pa.array(one.view(np.int64)),
                        pa.array(two.view(np.int64)),
                        word_tallies(words, rows, batch.num_rows),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(lists[used].view(np.int64))),
                    ],
                    ["id", "words", "digest_1", "digest_2", "tally", "sketches"],
                )

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        describe, "id long, words int, digest_1 long, digest_2 long, tally binary, sketches array<long>"
    )


def word_symbols(docs: DataFrame) -> DataFrame:
    """Columns id and symbols: each word of the text as one character.

    Two different words are the same character once in a million.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ascii_alphanumeric_or_other())
        for batch in batches:
            words, rows = hasher.words(*text_buffer(batch.column("text")))
            starts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            codes = (words % np.uint64(1_000_000)).astype("<u4") + np.uint32(0x10000)
            symbols = [
                codes[a:b].tobytes().decode("utf-32-le") for a, b in zip(starts[:-1], starts[1:])
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(symbols, pa.string())], ["id", "symbols"])

    return docs.mapInArrow(spell, "id long, symbols string")


def led_pairs(shared: DataFrame, similarity: float) -> DataFrame:
    """Each document with one leader: a, b and the edits allowed.

    Of the leaders of its sketches that have a fitting number of words, a document
    takes the one that leads most of them.
    """
    meetings = shared.groupBy("id").agg(F.sum("n").alias("meetings"))
    first = F.max(F.struct("meetings", F.xxhash64("id").alias("rank"), "id", "words"))
    leaders = shared.join(meetings, "id").groupBy("sketch").agg(first.alias("leader"))
    longer, shorter = F.greatest("words", "leader.words"), F.least("words", "leader.words")
    led = (
        shared.join(leaders, "sketch")
        .withColumn("allowed", F.floor((1 - similarity) * longer + 1e-9).cast("int"))
        .where((F.col("id") != F.col("leader.id")) & (longer - shorter <= F.col("allowed")))
        .groupBy("id", "leader", "allowed")
        .agg(F.count("*").alias("sketches"))
    )
    best = F.max(F.struct("sketches", "leader", "allowed")).alias("best")
    return (
        led.groupBy("id")
        .agg(best)
        .select(
            F.least("id", "best.leader.id").alias("a"),
            F.greatest("id", "best.leader.id").alias("b"),
            F.col("best.allowed").alias("allowed"),
        )
        .distinct()
    )


def with_similar_words(pairs: DataFrame, tallies: DataFrame) -> DataFrame:
    """The pairs whose tallies don't rule out that `allowed` edits suffice."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = Tallies(pa.concat_arrays([batch.column("a_tally"), batch.column("b_tally")]))
            here = np.arange(batch.num_rows)
            edits = both.least_edits(here, here + batch.num_rows)
            close = edits <= batch.column("allowed").to_numpy()
            yield batch.filter(pa.array(close)).select(["a", "b", "allowed"])

    return (
        pairs.join(tallies.select(F.col("id").alias("a"), F.col("tally").alias("a_tally")), "a")
        .join(tallies.select(F.col("id").alias("b"), F.col("tally").alias("b_tally")), "b")
        .select("a", "b", "allowed", "a_tally", "b_tally")
        .mapInArrow(compare, "a long, b long, allowed int")
    )


def unjoined_pairs(
    shared: DataFrame, tallies: DataFrame, links: DataFrame, similarity: float, nearest: bool
) -> DataFrame:
    """Pairs that share a sketch but no chain of `links`: a, b and the edits allowed.

    Pairs whose word counts need more edits than allowed are left out.  With
    `nearest`, each document comes with only the one that needs the fewest.
    """
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    placed = shared.drop("n").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts")
    several = (
        placed.groupBy("sketch")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), parts)
        .where("low < high")
        .select("sketch", "parts")
    )
    open_places = cut_lineage(placed.join(several, "sketch"), "open")
    shares = max(1, open_places.count() // 2048)
    # A sketch of many documents is compared in blocks, each pair of parts by a task of its own.
    dealt = (
        open_places.join(tallies.drop("marks") if nearest else tallies, "id")
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .withColumn("share", F.when(F.col("parts") == 1, F.pmod("sketch", F.lit(shares))).otherwise(F.col("sketch")))
        .drop("parts", "other")
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sketch", "ascending"), ("words", "ascending")])
        ids, sketch, words, component, part = (
            group.column(c).to_numpy() for c in ("id", "sketch", "words", "component", "part")
        )
        split = group.column("low")[0].as_py() != group.column("high")[0].as_py()
        known = Tallies(group.column("tally"))
        if not nearest:
            lists = group.column("marks").combine_chunks()
            size = lists.value_lengths().to_numpy()
            marks = np.zeros((len(ids), size.max()), np.int32)
            marks[np.arange(marks.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
        allowed = np.floor((1 - similarity) * words + 1e-9).astype(np.int32)
        fewest, partner = np.full(len(ids), np.iinfo(np.int64).max), np.full(len(ids), -1)
        found = [np.zeros((2, 0), np.int64)]
        # Rows are in order of length: a row too long for another ends the search for that one.
        one, step = np.arange(len(ids)), 0
        while len(one):
            step += 1
            one = one[one + step < len(ids)]
            one = one[(sketch[one] == sketch[one + step]) & (words[one + step] - words[one] <= allowed[one + step])]
            apart = component[one] != component[one + step]
            if split:
                apart &= part[one] != part[one + step]
            x = one[apart]
            y = x + step
            edits = known.least_edits(x, y)
            close = edits <= allowed[y]
            x, y, edits = x[close], y[close], edits[close]
            if not nearest:
                # Equal sketches have equal places in both lists; a pair is named in the first it shares.
                first = np.argmax(marks[x] == marks[y], axis=1)
                once = marks[x, first] == sketch[x] >> MARK_SHIFT
                found.append(np.stack((x[once], y[once])))
                continue
            for here, there in ((x, y), (y, x)):
                better = edits < fewest[here]
                fewest[here[better]], partner[here[better]] = edits[better], there[better]
        if nearest:
            met = np.flatnonzero(partner >= 0)
            found.append(np.stack((met, partner[met])))
        x, y = np.concatenate(found, axis=1)
        return pa.table(
            {
                "a": np.minimum(ids[x], ids[y]),
                "b": np.maximum(ids[x], ids[y]),
                "allowed": np.maximum(allowed[x], allowed[y]),
            }
        )

    return dealt.groupBy("share", "low", "high").applyInArrow(compare, "a long, b long, allowed int").distinct()


def aligned_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs a, b whose texts (columns id and text) are at most `allowed` edits apart."""
    # The ids are written first, so that their size is known before the texts would be shuffled to meet them.
    needed = cut_lineage(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "needed")
    symbols = cut_lineage(word_symbols(texts.join(needed, "id", "left_semi").dropDuplicates(["id"])), "symbols")
    # A narrow band settles most near-copies; only the rest are aligned in the full band.
    aligned = """case when levenshtein(a_symbols, b_symbols, allowed div 6) >= 0 then true
                 else levenshtein(a_symbols, b_symbols, allowed) >= 0 end"""
    # Aligning takes long for the size of the rows, so tasks are dealt by the number of pairs.
    dealt = pairs.repartition(max(1, pairs.count() // 256), "a", "b")
    return (
        dealt.join(symbols.select(F.col("id").alias("a"), F.col("symbols").alias("a_symbols")), "a")
        .join(symbols.select(F.col("id").alias("b"), F.col("symbols").alias("b_symbols")), "b")
        .where(F.expr(aligned))
        .select("a", "b")
    )


def near_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: float = 0.8,
    run: int = 2,
    sketches: int = 32,
) -> DataFrame:
    """One row per document: `key`, component_id and kept.

    Documents joined by a chain of near-copies have the same component_id, the
    smallest of their keys; `kept` marks that one document.
    """
    pass_few_texts_at_once(docs.sparkSession)
    described = cut_lineage(text_sketches(docs, key, text, run, sketches), "sketches")
    same_words = ["words", "digest_1", "digest_2"]
    firsts = (
        described.where("words > 0").groupBy(*same_words).agg(F.min("id").alias("first"))
    )
    different = cut_lineage(
        described.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
        .dropDuplicates(["id"])
        .select("id", "words", "tally", "sketches"),
        "different",
    )
    # Sketches differ by number already.
    places = different.select("id", "words", F.explode("sketches").alias("sketch"))
    meeting = places.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(places.join(meeting, "sketch"), "shared")
    marks = F.transform("sketches", lambda s: F.shiftright(s, MARK_SHIFT).cast("int"))
    tallies = different.select("id", "tally", marks.alias("marks"))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    compared = cut_lineage(with_similar_words(led_pairs(shared, similarity), tallies), "pairs")
    links = cut_lineage(aligned_pairs(texts, compared), "near")
    for nearest in (True, False):
        pairs = unjoined_pairs(shared, tallies, links, similarity, nearest)
        pairs = cut_lineage(pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        compared = compared.union(pairs)
        links = links.union(cut_lineage(aligned_pairs(texts, pairs), "near"))
    groups = connected_components(links, "a", "b")
    first_of = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        *same_words, F.coalesce("component", "first").alias("component_id")
    )
    return (
        described.drop("tally", "sketches")
        .join(first_of, same_words, "left")
        .select(F.col("id").alias(key), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies among all documents: doc_id, component_id, kept."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
