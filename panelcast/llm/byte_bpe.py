"""Byte-level BPE: texts to token ids and ids back to the very same bytes.

Encoding uses the tiktoken library with a local rank file; decoding looks the
ids up in a table of the same file, which takes less memory.  The
file (about one megabyte) is read once where the job is submitted and travels
with the tasks, so executors need no copy of it.

Null texts encode to an empty list, null id lists decode to null, and an
output column replaces an input column of the same name.  Special tokens have
no meaning here: their text is encoded like any other.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.hashing import pass_few_texts_at_once

# The split pattern published with the rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 1 << 16


def read_ranks(path: str) -> bytes:
    """The rank file's lines: a token's bytes in base64, a space, its id."""
    with open(path, "rb") as f:
        return f.read()


def tokens_with_ranks(ranks: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def load_encoding(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding(
        "local", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens_with_ranks(ranks), special_tokens={}
    )


def token_table(ranks: bytes) -> pa.Array:
    """The bytes of every id, at the place that the id names; null where no token has it."""
    tokens = {rank: token for token, rank in tokens_with_ranks(ranks).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


def joined_tokens(ids: pa.ListArray, table: pa.Array) -> pa.Array:
    """The bytes of each list's tokens, one after the other; null for a null list."""
    found = table.take(ids.flatten())
    if found.null_count:
        raise KeyError("token ids that the rank file does not hold")
    at = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy())])
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())])
    bounds = pa.py_buffer(at[ends].astype(np.int64))
    joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, bounds, found.buffers()[2]])
    return pc.if_else(ids.is_valid(), joined, None).cast(pa.binary())


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Pieces of a text, `size` characters or more, that encode independently.

    A match of the split pattern holds white space only at its start, so a
    letter or digit followed by a space or line feed always ends a match.
    """
    boundary = re.compile(r"(?<=\w)(?=[ \n])")
    at = 0
    while len(text) - at > size and (cut := boundary.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(df: DataFrame, ranks: bytes, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Adds column `to`: the token ids (array<int>) of column `text`."""

    pass_few_texts_at_once(df.sparkSession)

    @F.arrow_udf("array<int>")
    def token_ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks)
        for column in columns:
            ends, parts = [0], [np.zeros(0, np.int32)]
            for value in column:
                n = 0
                for piece in safe_pieces(value.as_py() or ""):
                    ids = encoding.encode_to_numpy(piece).astype(np.int32)
                    parts.append(ids)
                    n += len(ids)
                ends.append(ends[-1] + n)
            yield pa.ListArray.from_arrays(
                pa.array(np.array(ends, np.int32)), pa.array(np.concatenate(parts))
            )

    return df.withColumn(to, token_ids(F.col(text)))


def decode(df: DataFrame, ranks: bytes, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Adds column `to`: the bytes (binary) that the ids in column `ids` stand for."""

    pass_few_texts_at_once(df.sparkSession)

    @F.arrow_udf("binary")
    def text_bytes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_table(ranks)
        for column in columns:
            yield joined_tokens(column, table)

    return df.withColumn(to, text_bytes(F.col(ids)))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document, decodes it again and gives digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space), decoded_sha256 (of the decoded bytes, equal to the text's own).
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
