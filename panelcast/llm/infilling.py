"""Fill-in-the-middle training texts, made on compressed texts.

A text is stored as independent zstandard frames, each with the number of code
points up to its end.  Cutting a range keeps the frames inside it as they are
and decompresses only the ones that the cuts go through; joining texts joins
their frames.  Digests and searches decompress one frame after the other, so no
long text is ever held whole.

A text is cut into prefix, middle and suffix at two places that its key and a
seed decide, and becomes `<P>prefix<S>suffix<M>middle` (psm) or
`<S>suffix<P>prefix<M>middle` (spm).  Some texts stay plain.

Defined results: null and empty texts and texts that hold a marker stay plain;
a null key counts as an empty one; equal keys are cut alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.hashing import pass_few_texts_at_once

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME_CHARS = 1 << 15
PLAIN_PERCENT = 10
SPM_PERCENT = 20
FRAMES = "array<struct<units: long, data: binary>>"


class Frame(NamedTuple):
    """Compressed text, and the code points of the whole text up to its end."""

    units: int
    data: bytes


def unpacked(frame: Frame) -> str:
    import zstandard

    return zstandard.ZstdDecompressor().decompress(frame.data).decode()


def packed(text: str, size: int = FRAME_CHARS) -> list[Frame]:
    """The frames of a text; an empty text has none."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=1).compress
    starts = range(0, len(text), size)
    return [Frame(min(at + size, len(text)), compress(text[at : at + size].encode())) for at in starts]


def length(frames: list[Frame]) -> int:
    return frames[-1].units if frames else 0


def joined(*texts: list[Frame]) -> list[Frame]:
    out: list[Frame] = []
    for frames in texts:
        before = length(out)
        out += [Frame(before + f.units, f.data) for f in frames]
    return out


def cut(frames: list[Frame], start: int, stop: int) -> list[Frame]:
    """The frames of code points `start` to `stop`; only frames with a cut inside are decompressed."""
    out, low = [], 0
    for frame in frames:
        a, b = max(start, low), min(stop, frame.units)
        if a < b:
            whole = (a, b) == (low, frame.units)
            data = frame.data if whole else packed(unpacked(frame)[a - low : b - low], b - a)[0].data
            out.append(Frame(b - start, data))
        low = frame.units
    return out


def find(frames: list[Frame], word: str, start: int = 0) -> int:
    """The first place of `word` from code point `start` on, or -1; also across frames."""
    kept, low = "", 0
    for frame in frames:
        if frame.units > start:
            text = kept + unpacked(frame)
            at = text.find(word, max(start - low + len(kept), 0))
            if at >= 0:
                return low - len(kept) + at
            kept = text[len(text) - len(word) + 1 :] if len(text) >= len(word) else text
            kept = kept[max(start - (frame.units - len(kept)), 0) :]
        low = frame.units
    return -1


def infilled(frames: list[Frame], form: str, prefix: int, middle: int) -> list[Frame]:
    """The training text of a text whose prefix and middle have so many code points."""
    if form == "plain":
        return frames
    end = prefix + middle
    parts = {PREFIX: cut(frames, 0, prefix), SUFFIX: cut(frames, end, length(frames)), MIDDLE: cut(frames, prefix, end)}
    order = (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE)
    return joined(*(x for marker in order for x in (packed(marker), parts[marker])))


def restored(frames: list[Frame], form: str) -> list[Frame]:
    """The text that `infilled` was given, from its result and form alone."""
    if form == "plain":
        return frames
    second = find(frames, SUFFIX if form == "psm" else PREFIX)
    third = find(frames, MIDDLE, second)
    one = cut(frames, len(PREFIX), second)
    two = cut(frames, second + len(SUFFIX), third)
    middle = cut(frames, third + len(MIDDLE), length(frames))
    return joined(one, middle, two) if form == "psm" else joined(two, middle, one)


def digest(frames: list[Frame]) -> str:
    """Hexadecimal SHA-256 of the text in UTF-8."""
    import zstandard

    sha, unpack = hashlib.sha256(), zstandard.ZstdDecompressor()
    for frame in frames:
        sha.update(unpack.decompress(frame.data))
    return sha.hexdigest()


def frame_column(texts: list[list[Frame]]) -> pa.Array:
    ends = [0]
    for frames in texts:
        ends.append(ends[-1] + len(frames))
    units = pa.array([f.units for frames in texts for f in frames], pa.int64())
    data = pa.array([f.data for frames in texts for f in frames], pa.binary())
    items = pa.StructArray.from_arrays([units, data], ["units", "data"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)


def frames_of(column: pa.Array) -> Iterator[list[Frame]]:
    for value in column:
        yield [Frame(f["units"], f["data"]) for f in value.as_py() or ()]


def by_frames(work: Callable, returns: str) -> Callable[..., Column]:
    """A column function that calls `work` with a row's frames and its other values."""
    to_frames = returns == FRAMES

    @F.arrow_udf(returns)
    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            first, *others = columns if isinstance(columns, tuple) else (columns,)
            values = zip(frames_of(first), *(c.to_pylist() for c in others))
            found = [work(*row) for row in values]
            yield frame_column(found) if to_frames else pa.array(found)

    return apply


def store(docs: DataFrame, text: str = "text", to: str = "frames") -> DataFrame:
    """Adds column `to`: the text as frames (array of units and data)."""
    pass_few_texts_at_once(docs.sparkSession)

    @F.arrow_udf(FRAMES)
    def pack(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield frame_column([packed(value.as_py() or "") for value in column])

    return docs.withColumn(to, pack(F.col(text)))


def fill_in_middle(
    stored: DataFrame, key: str = "doc_id", seed: int = 1, frames: str = "frames", to: str = "infilled"
) -> DataFrame:
    """Adds column `to` with a struct: n, form, prefix_chars, middle_chars and the new text's frames.

    n is the text's number of code points.  The other numbers are null for plain texts.
    """
    n = F.coalesce(F.element_at(F.col(frames)["units"], F.when(F.size(frames) > 0, -1)), F.lit(0))
    sha = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(sha, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    marked = by_frames(lambda text: any(find(text, m) >= 0 for m in (PREFIX, SUFFIX, MIDDLE)), "boolean")
    plain = (n == 0) | (h3 % 100 >= 100 - PLAIN_PERCENT) | marked(F.col(frames))
    form = F.when(plain, "plain").when(h4 % 100 < SPM_PERCENT, "spm").otherwise("psm")
    one, two = h1 % (n + 1), h2 % (n + 1)
    prefix, middle = F.least(one, two), F.abs(one - two)
    places = stored.withColumn(to, F.struct(n.alias("n"), form.alias("form"), prefix.alias("p"), middle.alias("m")))
    new_text = by_frames(infilled, FRAMES)(F.col(frames), *(F.col(f"{to}.{c}") for c in ("form", "p", "m")))
    changed = F.col(f"{to}.form") != "plain"
    return places.withColumn(
        to,
        F.struct(
            F.col(f"{to}.n").alias("n"),
            F.col(f"{to}.form").alias("form"),
            F.when(changed, F.col(f"{to}.p")).alias("prefix_chars"),
            F.when(changed, F.col(f"{to}.m")).alias("middle_chars"),
            new_text.alias("frames"),
        ),
    )


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Turns every document into its fill-in-the-middle text and back, and gives digests of both.

    Columns: doc_id, n, form, prefix_chars, middle_chars, output_sha256 and restored_sha256.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(store(docs).drop("text"), "doc_id")
    return made.select(
        "doc_id",
        *(f"infilled.{c}" for c in ("n", "form", "prefix_chars", "middle_chars")),
        by_frames(digest, "string")("infilled.frames").alias("output_sha256"),
        by_frames(lambda frames, form: digest(restored(frames, form)), "string")(
            "infilled.frames", "infilled.form"
        ).alias("restored_sha256"),
    )
