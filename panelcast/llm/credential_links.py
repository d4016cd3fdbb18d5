"""Secrets in texts, and weak candidates that only count next to their other parts.

Some strings are reported wherever they stand: values assigned to a name like
`password` (assign), cloud access keys (access) and long hexadecimal strings
(hex).  Others are common in harmless text: a user or client name (identifier), a
random-looking string (key), a network address (endpoint).  They are parts of
one credential only if the parts that complete it stand in the same scope, so
parts are joined to scopes by their positions, and a weak part is reported when
its scope holds what `NEEDS` names.

Scopes are paragraphs (text between empty lines) and bracket blocks
(`{...}` without inner brackets), which may hold several paragraphs.  Scopes of a
text may overlap.  The join goes by stretches of `STRETCH` code points, so a text
with very many parts is spread over many tasks.

Defined results: null and empty texts have no spans; rows with null or repeated
keys are documents of their own; a weak part inside a reported one is left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.hashing import pass_few_texts_at_once
from panelcast.workspace import cut_lineage

STRETCH = 4096

# Kinds in the order in which spans with the same start are listed.
STRONG = ("assign", "access", "hex")
WEAK = ("identifier", "key", "endpoint")
KINDS = (*STRONG, *WEAK)

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(
    r"""(?:user|username|login|account|client|tenant|access)[_-]?(?:id|name|key)?["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    re.I | re.A,
)
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(
    r"""(?:\b[a-z][a-z0-9+.-]{0,15}://[\w.@:%-]+|(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[\w.-]{3,})(?::\d+)?""",
    re.I | re.A,
)
PARAGRAPH = re.compile(r"(?:[^\n]|\n(?![^\S\n]*\n))+")
BLOCK = re.compile(r"\{[^{}]*\}")
KEY_BITS = 3.5

# What a kind contributes to a credential, and what must stand beside a weak part.
ROLE = {
    "assign": "secret", "hex": "secret", "key": "secret",
    "access": "identifier", "identifier": "identifier", "endpoint": "endpoint",
}
NEEDS = {"identifier": ["secret"], "key": ["identifier"], "endpoint": ["identifier", "secret"]}

SPANS = "array<struct<kind: string, start: long, end: long>>"
SCOPES = "array<struct<start: long, end: long>>"


def bits_per_character(text: str) -> float:
    """Shannon entropy of the characters of a text."""
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def strong_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every string that is reported wherever it stands."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def weak_spans(text: str, strong: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates outside of the strong spans; none if no secret could complete them."""
    found = []
    for m in KEY.finditer(text):
        mixed = re.search("[A-Za-z]", m[0]) and re.search("[0-9]", m[0])
        if mixed and bits_per_character(m[0]) >= KEY_BITS:
            found.append(("key", *m.span()))
    if not found and all(ROLE[kind] != "secret" for kind, *_ in strong):
        return found
    found += [("identifier", *m.span()) for m in IDENTIFIER.finditer(text)]
    found += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    taken = sorted(span[1:] for span in strong)
    ends, furthest = [], 0
    for _, end in taken:
        furthest = max(furthest, end)
        ends.append(furthest)
    starts = [start for start, _ in taken]
    return [w for w in found if not overlaps(starts, ends, w[1], w[2])]


def overlaps(starts: list[int], ends: list[int], start: int, end: int) -> bool:
    """Whether a range meets one of the ranges, sorted by start, with the furthest end so far."""
    from bisect import bisect_left

    before = bisect_left(starts, end)
    return before > 0 and ends[before - 1] > start


def parts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: row, key, strong and weak spans, and the scopes if there are weak ones."""
    pass_few_texts_at_once(docs.sparkSession)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    scope = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            strong, weak, scopes = [], [], []
            for value in batch.column("text"):
                value = value.as_py() or ""
                strong.append(strong_spans(value))
                weak.append(weak_spans(value, strong[-1]))
                where = (m.span() for kind in (PARAGRAPH, BLOCK) for m in kind.finditer(value)) if weak[-1] else ()
                scopes.append(list(where))
            rows = pa.array(range(row, row + batch.num_rows), pa.int64())
            row += batch.num_rows
            named = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in side] for side in (strong, weak)]
            ranges = [[dict(zip(("start", "end"), s)) for s in spans] for spans in scopes]
            columns = [rows, batch.column("key"), *(pa.array(x, pa.list_(kind)) for x in named)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(ranges, pa.list_(scope))], ["row", "key", "strong", "weak", "scopes"]
            )

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        search, f"row long, key long, strong {SPANS}, weak {SPANS}, scopes {SCOPES}"
    )


def completed(found: DataFrame) -> DataFrame:
    """The weak spans that stand in a scope with the parts they need: row, kind, start, end.

    `found` is a written table of `parts`.
    """
    weak = found.where(F.size("weak") > 0)
    spans = weak.select("row", F.inline(F.concat("strong", "weak")))
    spans = spans.withColumn("stretch", F.expr(f"start div {STRETCH}"))
    scopes = weak.select("row", F.inline("scopes")).select(
        "row",
        F.col("start").alias("from"),
        F.col("end").alias("to"),
        F.explode(F.expr(f"sequence(start div {STRETCH}, end div {STRETCH})")).alias("stretch"),
    )
    inside = spans.join(scopes, ["row", "stretch"]).where((F.col("start") >= F.col("from")) & (F.col("end") <= F.col("to")))
    role = F.create_map(*(F.lit(x) for pair in ROLE.items() for x in pair))[F.col("kind")]
    # Roles are counted per scope, so that a scope's parts need not be gathered.
    roles = inside.groupBy("row", "from", "to").agg(F.collect_set(role).alias("roles"))
    needs = F.create_map(
        *(x for kind, others in NEEDS.items() for x in (F.lit(kind), F.array(*map(F.lit, others))))
    )[F.col("kind")]
    candidates = inside.where(F.col("kind").isin(*WEAK)).join(roles, ["row", "from", "to"])
    complete = F.size(F.array_except(needs, "roles")) == 0
    return candidates.where(complete).select("row", "kind", "start", "end").distinct()


def in_order(spans: Column) -> Column:
    """Spans by start, and by kind where starts are equal."""
    number = F.create_map(*(x for i, kind in enumerate(KINDS) for x in (F.lit(kind), F.lit(i))))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], number[s["kind"]].alias("n"), s["end"], s["kind"]))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, strong spans and all spans (kind, start, end in code points), in order."""
    found = cut_lineage(parts(docs, key, text), "parts")
    linked = completed(found).groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    spans = found.drop("weak", "scopes").join(linked, "row", "left")
    every = F.concat("strong", F.coalesce("linked", F.array().cast(SPANS)))
    return spans.select(F.col("key").alias(key), in_order(F.col("strong")).alias("strong"), in_order(every).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents.

    Columns: doc_id; n_assign, n_access and n_hex, the numbers of strings reported
    wherever they stand; base_sha256, a digest of those; spans, all spans as text.
    """
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, STRONG),
        F.sha2(written(F.col("strong")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
