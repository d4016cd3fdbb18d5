"""Which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level BPE (a `tokenizers` JSON file), tokenizer B a
SentencePiece model.  Both read a space and the text.  Where a token of A and
a token of B end at the same byte, the tokens up to there form a group; two
tokens are linked if they share a byte.  Links say how knowledge tied to one
vocabulary, such as embeddings, carries over to the other, so an id pair's
count is the number of documents that link it.

Very long texts are cut into byte ranges.  A range knows its groups except at
its ends: tokens up to its first common end are its open head, tokens after its
last one its open tail.  Such fragments compose associatively: the tail of one
and the head of the next close one more group.  Spark reduces a document's
fragments as a tree, some at a time, so no task tokenizes a whole long text.

Defined results: null and empty texts have no tokens, nor have texts that the
tokens of A or B don't spell exactly (B writes spaces as U+2581, so a text that
holds this character has none).  Rows with null or repeated keys count as
documents of their own.  Special tokens' strings in a text are plain text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.hashing import pass_few_texts_at_once, row_ranges, text_buffer
from panelcast.workspace import cut_lineage

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
RANGE_CHARS = 1 << 16
FAN_IN = 8
KNOWN_PIECES = 300_000
BLOCK_BYTES = 4 << 20
AT_ONCE_BYTES = 1 << 19

# No token of either kind spans a place between other text and a space.
PIECE = re.compile(r"\s*\S*(?:[^\S ]\s*\S*)*")
PIECE_START = re.compile(r"(?<=\S)(?= )")


@dataclass(frozen=True)
class Tokenizers:
    """The two tokenizer files' contents, which travel with the tasks."""

    a: str
    b: bytes

    @staticmethod
    def read(a_path: str, b_path: str) -> Tokenizers:
        with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
            return Tokenizers(a.read(), b.read())


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class Vocabularies:
    """Token ids of both tokenizers for texts, remembering pieces seen before."""

    def __init__(self, tokenizers: Tokenizers):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizers.a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=tokenizers.b)
        alphabet = byte_level_alphabet()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in entry) if set(entry) <= alphabet.keys() else entry.encode()
        self.b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            one = bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            self.b_bytes.append(one)
            if re.search(b"[^ ] ", one):
                raise ValueError("a token of the second tokenizer spans a space between words")
        self.sizes = [np.array([len(x) for x in side], np.int64) for side in (self.a_bytes, self.b_bytes)]
        a_names, b_names = (
            [f"{i}{end}" for end in ends for i in range(len(side))]
            for side, ends in ((self.a_bytes, ",|"), (self.b_bytes, (",", ";", "")))
        )
        self.names = pa.array(a_names + b_names, pa.large_string())
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.exact = np.zeros(0, bool)
        self.counts = [np.zeros(0, np.int64)] * 2
        self.ids = [np.zeros(0, np.int64)] * 2

    def _learn(self, pieces: list[str]) -> None:
        a = [x.ids for x in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        b = self.b.encode([x[1:] for x in pieces], num_threads=1)
        if " " in pieces:  # nothing is put before an empty text, but this space ends a longer one
            b[pieces.index(" ")] = [self.b.piece_to_id("▁")]
        exact = []
        for piece, a_ids, b_ids in zip(pieces, a, b):
            spelled = piece.encode()
            exact.append(
                b"".join([self.a_bytes[i] for i in a_ids]) == spelled
                and b"".join([self.b_bytes[i] for i in b_ids]) == spelled
            )
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.exact = np.concatenate((self.exact, np.array(exact, bool)))
        for side, found in enumerate((a, b)):
            self.counts[side] = np.concatenate((self.counts[side], np.array([len(x) for x in found], np.int64)))
            flat = np.fromiter((i for x in found for i in x), np.int64)
            self.ids[side] = np.concatenate((self.ids[side], flat))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of A and B for all texts on end, their numbers per text, and whether they spell it.

        Each text must begin with the space that both tokenizers read first.
        """
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        pieces: list[str] = []
        ends = [0]
        for text in texts:
            pieces += PIECE.findall(text)
            if pieces and not pieces[-1]:
                pieces.pop()
            ends.append(len(pieces))
        new = [x for x in dict.fromkeys(pieces) if x not in self.known]
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        bounds = np.array(ends)
        wrong = np.concatenate(([0], np.cumsum(~self.exact[at])))
        exact = np.diff(wrong[bounds]) == 0
        ids, numbers = [], []
        for counts, flat in zip(self.counts, self.ids):
            starts = np.cumsum(counts) - counts
            ids.append(flat[ragged(starts[at], counts[at])])
            numbers.append(np.diff(np.concatenate(([0], np.cumsum(counts[at])))[bounds]))
        return ids, numbers, exact

    def groups(self, a: np.ndarray, b: np.ndarray, last: np.ndarray | None = None):
        """Groups and links of token streams that start and end together.

        Returns the group of each A token, the two tokens of each link, and
        the groups' text as one string per token.  `last` marks groups that no
        other follows in their text.
        """
        a_end, b_end = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        a_start, b_start = a_end - self.sizes[0][a], b_end - self.sizes[1][b]
        a_closes, b_closes = np.isin(a_end, b_end), np.isin(b_end, a_end)
        a_group = np.cumsum(a_closes) - a_closes
        b_group = np.cumsum(b_closes) - b_closes
        first = np.searchsorted(b_end, a_start, side="right")
        linked = np.searchsorted(b_start, a_end, side="left") - first
        links = np.repeat(np.arange(len(a)), linked), ragged(first, linked)
        # A group's text is its A tokens, then its B tokens, each with the character after it.
        n = len(a) + len(b)
        number = int(a_group[-1]) + 1 if len(a) else 0
        place_a = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        place_b = np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")
        ending = np.ones(number, np.int64) if last is None else np.where(last, 2, 1)
        name = np.zeros(n, np.int64)
        name[place_a] = a + a_closes * len(self.a_bytes)
        name[place_b] = 2 * len(self.a_bytes) + b + np.where(b_closes, ending[b_group] if number else 0, 0) * len(self.b_bytes)
        return a_group, links, self.names.take(pa.array(name))


@dataclass
class Fragment:
    """The groups of one byte range, and the tokens at its ends that may belong to larger groups.

    Without a common end (`met` false) all tokens are in the head.
    """

    head: list[np.ndarray]
    tail: list[np.ndarray]
    met: bool = False
    exact: bool = True
    groups: str = ""
    n_groups: int = 0
    n: list[int] = field(default_factory=lambda: [0, 0])
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    COLUMNS = (
        "head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>, met boolean, exact boolean, "
        "groups string, n_groups long, n_a long, n_b long, links array<long>"
    )

    def row(self) -> dict:
        sides = zip(("head_a", "head_b", "tail_a", "tail_b"), (*self.head, *self.tail))
        return {k: x.tolist() for k, x in sides} | {
            "met": self.met, "exact": self.exact, "groups": self.groups, "n_groups": self.n_groups,
            "n_a": self.n[0], "n_b": self.n[1], "links": self.links.tolist(),
        }

    @staticmethod
    def of(row: dict) -> Fragment:
        side = {k: np.array(row[k], np.int64) for k in ("head_a", "head_b", "tail_a", "tail_b", "links")}
        return Fragment(
            [side["head_a"], side["head_b"]], [side["tail_a"], side["tail_b"]], row["met"], row["exact"],
            row["groups"], row["n_groups"], [row["n_a"], row["n_b"]], side["links"],
        )


def closed(vocabularies: Vocabularies, a: np.ndarray, b: np.ndarray) -> tuple[str, int, np.ndarray]:
    """Text, number and linked id pairs of the groups of two streams that start and end together."""
    if not len(a):
        return "", 0, np.zeros(0, np.int64)
    group, (x, y), written = vocabularies.groups(a, b)
    text = "".join(written.to_pylist()).removesuffix(";")
    return text, int(group[-1]) + 1, a[x] * len(vocabularies.b_bytes) + b[y]


def fragment(vocabularies: Vocabularies, window: str, start: int, stop: int) -> Fragment:
    """The fragment of the tokens that end in the bytes after `start`, up to `stop`, of a window."""
    ids, _, exact = vocabularies.encode([window])
    ends = [np.cumsum(size[x]) for size, x in zip(vocabularies.sizes, ids)]
    inside = [(e > start) & (e <= stop) for e in ends]
    ids = [x[i] for x, i in zip(ids, inside)]
    ends = [x[i] for x, i in zip(ends, inside)]
    none = np.zeros(0, np.int64)
    common = np.intersect1d(*ends, assume_unique=True)
    n = [len(x) for x in ids]
    if not exact[0] or not len(common):
        return Fragment(ids, [none, none], exact=bool(exact[0]), n=n)
    first, last = common[0], common[-1]
    text, n_groups, links = closed(
        vocabularies, *(x[(e > first) & (e <= last)] for x, e in zip(ids, ends))
    )
    head = [x[e <= first] for x, e in zip(ids, ends)]
    tail = [x[e > last] for x, e in zip(ids, ends)]
    return Fragment(head, tail, True, True, text, n_groups, n, links)


def composed(vocabularies: Vocabularies, x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; associative."""
    n, exact = [i + j for i, j in zip(x.n, y.n)], x.exact and y.exact
    between = [np.concatenate(p) for p in zip(x.tail if x.met else x.head, y.head)]
    if not x.met:
        return Fragment(between, y.tail, y.met, exact, y.groups, y.n_groups, n, y.links)
    if not y.met:
        return Fragment(x.head, between, True, exact, x.groups, x.n_groups, n, x.links)
    text, n_groups, links = closed(vocabularies, *between) if exact else ("", 0, x.links[:0])
    return Fragment(
        x.head, y.tail, True, exact, ";".join(t for t in (x.groups, text, y.groups) if t),
        x.n_groups + n_groups + y.n_groups, n, np.concatenate((x.links, links, y.links)),
    )


def windows(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of about `size` characters, each in a window that tokenizes like the whole text.

    Yields the window and the range's first and last + 1 byte in it.  A cut
    that has no place between words within `size` characters before it is
    left out, so a text is tokenized at most about twice.
    """
    starts = [0, *(m.start() for m in PIECE_START.finditer(text)), len(text)]
    cuts = [0]
    for at in range(size, len(text), size):
        if starts[bisect_right(starts, at) - 1] > at - size:
            cuts.append(at)
    for at, stop in zip(cuts, [*cuts[1:], len(text)]):
        low, high = starts[bisect_right(starts, at) - 1], starts[bisect_left(starts, stop)]
        before = len(text[low:at].encode())
        yield text[low:high], before, before + len(text[at:stop].encode())


DOCUMENT = "key long, n_a long, n_b long, n_groups long, n_links long, groups string, block long"
BLOCK = "links binary, block_pairs array<long>, block_docs array<int>"


def block_rows(keys, n, n_groups, groups, owner: np.ndarray, pairs: np.ndarray, block: int) -> pa.RecordBatch:
    """One row per document; their links are places in the block's sorted list of distinct id pairs.

    `owner` is the document of each link.  The list, with the number of documents that
    link each pair, is in the first row.
    """
    import zstandard

    distinct, place = np.unique(pairs, return_inverse=True)
    order = np.lexsort((place, owner))
    owner, place = owner[order], place[order].astype(np.int64)
    again = np.zeros(len(place), bool)
    again[1:] = (place[1:] == place[:-1]) & (owner[1:] == owner[:-1])
    documents = np.bincount(place[~again], minlength=len(distinct)).astype(np.int32)
    bounds = np.searchsorted(owner, np.arange(len(keys) + 1))
    pack = zstandard.ZstdCompressor(level=1).compress
    links = [
        pack(np.diff(place[a:b], prepend=0).astype("<i4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])
    ]
    first = [None] * (len(keys) - 1)
    return pa.RecordBatch.from_arrays(
        [
            keys, *(pa.array(np.asarray(x)) for x in n), pa.array(np.asarray(n_groups)),
            pa.array(np.diff(bounds)), groups, pa.array(np.full(len(keys), block)), pa.array(links, pa.binary()),
            pa.array([distinct, *first], pa.list_(pa.int64())), pa.array([documents, *first], pa.list_(pa.int32())),
        ],
        [c.split()[0] for c in f"{DOCUMENT}, {BLOCK}".split(", ")],
    )


def align_texts(vocabularies: Vocabularies, texts: list[str]) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """n_a, n_b, n_groups and groups of each text; the text and the id pair of each link."""
    (a, b), numbers, exact = vocabularies.encode(texts)
    a, b = (x[np.repeat(exact, k)] for x, k in zip((a, b), numbers))
    numbers = [np.where(exact, k, 0) for k in numbers]
    a_bound, b_bound = (np.concatenate(([0], np.cumsum(k))) for k in numbers)
    full = numbers[0] > 0
    ends = [np.cumsum(size[x]) for size, x in zip(vocabularies.sizes, (a, b))]
    common = np.intersect1d(*ends, assume_unique=True)
    last_group = np.searchsorted(common, ends[0][a_bound[1:][full] - 1])
    last = np.zeros(len(common), bool)
    last[last_group] = True
    _, (x, y), written = vocabularies.groups(a, b, last)
    n_groups = np.zeros(len(texts), np.int64)
    n_groups[full] = np.diff(last_group, prepend=-1)
    _, offsets, data = written.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(written) + 1][a_bound + b_bound]
    groups = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), data])
    described = pa.RecordBatch.from_arrays(
        [*map(pa.array, numbers), pa.array(n_groups), groups.cast(pa.string())], ["n_a", "n_b", "n_groups", "groups"]
    )
    return described, np.repeat(np.arange(len(texts)), numbers[0])[x], a[x] * len(vocabularies.b_bytes) + b[y]


def aligned_short(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        vocabularies, block = Vocabularies(tokenizers), TaskContext.get().partitionId() << 32
        for batch in batches:
            _, bounds = text_buffer(batch.column("text"))
            for start, stop in row_ranges(bounds, BLOCK_BYTES):
                described, owners, pairs = [], [], []
                # Tokens take far more memory than their text, so few texts are compared at once.
                for low, high in row_ranges(bounds[start : stop + 1], AT_ONCE_BYTES):
                    values = batch.column("text").slice(start + low, high - low).to_pylist()
                    found, owner, linked = align_texts(vocabularies, [" " + x if x else "" for x in values])
                    described.append(found)
                    owners.append(owner + low)
                    pairs.append(linked)
                found = pa.Table.from_batches(described).combine_chunks()
                yield block_rows(
                    batch.column("key").slice(start, stop - start),
                    [found["n_a"], found["n_b"]], found["n_groups"], found["groups"].combine_chunks(),
                    np.concatenate(owners), np.concatenate(pairs), block,
                )
                block += 1

    return docs.mapInArrow(align, f"{DOCUMENT}, {BLOCK}")


def aligned_long(docs: DataFrame, tokenizers: Tokenizers, range_chars: int) -> DataFrame:
    """As `aligned_short`, with the fragments of each text made and composed by many tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                row += 1
                for part, (window, start, stop) in enumerate(windows(" " + text, range_chars)):
                    found = {"row": row, "key": key, "part": part, "window": window, "start": start, "stop": stop}
                    yield pa.RecordBatch.from_pylist([found])

    place = "row long, key long, part long"
    ranges = cut_lineage(docs.mapInArrow(cut, f"{place}, window string, start long, stop long"), "ranges")

    def placed(row: dict, part: int, found: Fragment) -> dict:
        return {"row": row["row"], "key": row["key"], "part": part} | found.row()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(tokenizers)
        for batch in batches:
            for r in batch.to_pylist():
                found = fragment(vocabularies, r["window"], r["start"], r["stop"])
                yield pa.RecordBatch.from_pylist([placed(r, r["part"], found)], schema)

    int_list, long_list = pa.list_(pa.int32()), pa.list_(pa.int64())
    types = {"array<int>": int_list, "array<long>": long_list, "long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    columns = f"{place}, {Fragment.COLUMNS}"
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in columns.split(", ")])

    def compose(group: pa.Table) -> pa.Table:
        vocabularies = Vocabularies(tokenizers)
        rows = sorted(group.to_pylist(), key=lambda r: r["part"])
        whole = Fragment.of(rows[0])
        for r in rows[1:]:
            whole = composed(vocabularies, whole, Fragment.of(r))
        return pa.Table.from_pylist([placed(rows[0], rows[0]["part"] // FAN_IN, whole)], schema)

    fragments = ranges.repartition("row", "part").mapInArrow(describe, columns)
    parts = (ranges.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        fragments = fragments.groupBy("row", F.expr(f"part div {FAN_IN}")).applyInArrow(compose, columns)
        parts = -(-parts // FAN_IN)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(tokenizers)
        none = np.zeros(0, np.int64)
        for batch in batches:
            for r in batch.to_pylist():
                # The start of a text is a common end, which closes the open head.
                start = Fragment([none, none], [none, none], True)
                whole = composed(vocabularies, start, Fragment.of(r))
                if not whole.exact:
                    whole = start
                yield block_rows(
                    pa.array([r["key"]], pa.int64()), [[k] for k in whole.n], [whole.n_groups],
                    pa.array([whole.groups]), np.zeros(len(whole.links), np.int64), whole.links, -r["row"] - 1,
                )

    return fragments.mapInArrow(finish, f"{DOCUMENT}, {BLOCK}")


def align(
    docs: DataFrame, tokenizers: Tokenizers, key: str = "doc_id", text: str = "text", range_chars: int = RANGE_CHARS
) -> DataFrame:
    """One row per document: key, n_a, n_b, n_groups, n_links and groups, and links in blocks.

    `groups` lists ids of A and B as `a1,a2|b1;a3|b2,b3`.  `link_counts` reads the other columns.
    """
    pass_few_texts_at_once(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") > range_chars, F.lit(False))
    short = aligned_short(texts.where(~is_long), tokenizers)
    return short.unionByName(aligned_long(texts.where(is_long), tokenizers, range_chars))


def link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Adds n_best and count_sum to documents from `align`, read from a written table.

    An id pair's count is the number of documents that link it.  n_best is a
    document's number of links whose count is the highest of their A id;
    count_sum is the sum of the counts over its links.  Pairs are counted per
    block of documents first, and each block gets back the counts of its own
    pairs only.
    """
    listed = F.posexplode(F.arrays_zip("block_pairs", "block_docs")).alias("place", "one")
    by_block = cut_lineage(
        aligned.where("block_pairs is not null").select("block", listed).select("block", "place", "one.*"), "pairs"
    )
    total = by_block.groupBy("block_pairs").agg(F.sum("block_docs").alias("count"))
    total = cut_lineage(total.withColumn("a", F.expr(f"block_pairs div {b_size}")), "totals")
    highest = total.groupBy("a").agg(F.max("count").alias("highest"))
    known = total.join(highest, "a").select("block_pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    wanted = by_block.join(known, "block_pairs").select("block", "place", "count", "best")
    kept = [c for c in aligned.columns if c not in ("links", "block_pairs", "block_docs")]
    documents = aligned.select(*kept, "links")
    schema = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in kept)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        import zstandard

        order = np.argsort(right.column("place").to_numpy())
        count = right.column("count").to_numpy()[order]
        best = right.column("best").to_numpy()[order].astype(np.int64)
        n_best, count_sum = [], []
        unpack = zstandard.ZstdDecompressor().decompress
        for links in left.column("links").to_pylist():
            at = np.cumsum(np.frombuffer(unpack(links), "<i4"))
            n_best.append(int(best[at].sum()))
            count_sum.append(int(count[at].sum()))
        left = left.drop_columns(["links"])
        return left.append_column("n_best", pa.array(n_best, pa.int64())).append_column(
            "count_sum", pa.array(count_sum, pa.int64())
        )

    return documents.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        score, f"{schema}, n_best long, count_sum long"
    )


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Aligns all documents' tokens of the two tokenizers in the folder TOKENIZER_DIR.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and
    groups_sha256, a digest of the groups (empty without tokens).
    """
    import os

    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers.read(os.path.join(folder, A_FILE), os.path.join(folder, B_FILE))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align(docs, tokenizers)
    aligned = cut_lineage(aligned.select(*(digest if c == "groups" else c for c in aligned.columns)), "aligned")
    counted = link_counts(aligned, len(Vocabularies(tokenizers).b_bytes))
    return counted.select(
        F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
