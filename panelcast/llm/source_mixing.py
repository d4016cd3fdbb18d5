"""Mixes sources to target weights along a tree, such as domain, language, source.

A token budget is shared out from the root down, by weight among the children
of a node.  A child that holds too few tokens (all its text, repeated for the
permitted epochs) gives what it lacks to its siblings first; only if the whole
branch falls short does the rest pass to the branches beside it.

Each leaf then takes its documents in a seeded order, whole epochs first and
then the prefix of the next epoch that fits its budget.  The prefix ends at a
cut-off in the drawn order, found per leaf; selecting is then a filter, so texts
are never shuffled however large a leaf is.

Defined results: null values in the tree's columns count as empty text; a value
without a stated weight has weight 1, a weight of 0 leaves a branch out; rows
with the same key are drawn together; empty texts hold no tokens and come with
the documents around them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.workspace import cut_lineage

BINS = 1024


def whitespace_tokens(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def draw_order(key: str, seed: int, epoch: Column) -> Column:
    """A document's place in an epoch's order, from 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.lit(seed), epoch.cast("long")), 2)


def share_out(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Adds `budget`: each node's part of `parent_budget`, by weight, up to `capacity`.

    Siblings are taken in order of capacity per weight.  As long as a sibling
    cannot use its part of what is left, it gets its capacity; from the first
    that can, all get the same amount per weight.
    """
    siblings = Window.partitionBy(*[F.col(p) for p in parents] or [F.lit(0)])
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    filled = nodes.where("weight > 0").withColumns(
        {"rate": (F.col("parent_budget") - before) / weights, "turn": F.row_number().over(order)}
    )
    open_from = F.when(F.col("capacity") > F.col("rate") * F.col("weight"), F.struct("turn", "rate"))
    return (
        filled.withColumn("level", F.min(open_from).over(siblings))
        .withColumn(
            "budget",
            F.when(F.col("turn") < F.col("level.turn"), F.col("capacity"))
            .when(F.col("level").isNotNull(), F.col("level.rate") * F.col("weight"))
            .otherwise(F.col("capacity")),
        )
        .drop("rate", "turn", "level")
    )


def leaf_budgets(
    sizes: DataFrame, levels: Sequence[str], weights: dict[str, dict[str, float]], total: float, epochs: int
) -> DataFrame:
    """Columns of `levels`, tokens and budget, one row per leaf of `sizes` that has a budget."""

    def weight(level: str) -> Column:
        stated = [F.lit(x) for value, w in weights.get(level, {}).items() for x in (value, float(w))]
        return F.coalesce(F.create_map(*stated)[F.col(level)], F.lit(1.0)) if stated else F.lit(1.0)

    # Text under a weight of 0 at any level is no capacity of the branches above it.
    usable = F.when(F.least(F.lit(1.0), *map(weight, levels)) > 0, F.col("tokens")).otherwise(0)
    budgets = None
    for depth, level in enumerate(levels):
        path, parents = list(levels[: depth + 1]), list(levels[:depth])
        nodes = sizes.groupBy(*path).agg(
            F.sum("tokens").alias("tokens"), (F.sum(usable) * float(epochs)).alias("capacity")
        )
        nodes = nodes.withColumns({"weight": weight(level), "node": F.col(level)})
        nodes = (
            nodes.withColumn("parent_budget", F.lit(float(total)))
            if budgets is None
            else nodes.join(budgets.select(*parents, F.col("budget").alias("parent_budget")), parents)
        )
        budgets = share_out(nodes, parents).select(*path, "tokens", "budget")
    return budgets


def mix(
    docs: DataFrame,
    levels: Sequence[str],
    weights: dict[str, dict[str, float]],
    share: float = 1.0,
    epochs: int = 4,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows of `docs` that the mixture takes, with their `epoch` from 0.

    The budget is `share` of all tokens in `docs`.  A row comes once for each
    epoch that takes it, at most `epochs` times.
    """
    marks = [f"__level_{i}" for i in range(len(levels))]
    branch = {m: F.coalesce(F.col(c).cast("string"), F.lit("")) for m, c in zip(marks, levels)}
    own = {m: weights.get(c, {}) for m, c in zip(marks, levels)}
    counted = cut_lineage(
        docs.select(F.col(key).alias("key"), *[c.alias(m) for m, c in branch.items()], whitespace_tokens(text).alias("tokens")),
        "tokens",
    )
    sizes = cut_lineage(counted.groupBy(*marks).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = share * (sizes.agg(F.sum("tokens")).first()[0] or 0)
    leaves = cut_lineage(
        leaf_budgets(sizes, marks, own, total, epochs)
        .where("tokens > 0")
        .withColumn("whole", F.floor((F.col("budget") + 0.5) / F.col("tokens")))
        .withColumn("rest", F.floor(F.col("budget") + 0.5) - F.col("whole") * F.col("tokens"))
        .select(*marks, "whole", "rest"),
        "budgets",
    )

    # Where the last epoch's prefix ends: first the bin of drawn places, then the place in it.
    placed = counted.join(leaves.where("rest > 0"), marks).withColumn("place", draw_order("key", seed, F.col("whole")))
    placed = placed.withColumn("bin", F.shiftright("place", 62 - BINS.bit_length() + 1))
    in_leaf = Window.partitionBy(*marks).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = (
        placed.groupBy(*marks, "rest", "bin")
        .agg(F.sum("tokens").alias("in_bin"))
        .withColumn("before", F.sum("in_bin").over(in_leaf) - F.col("in_bin"))
        .where("before <= rest and before + in_bin > rest")
        .select(*marks, "bin", "before")
    )
    in_bin = Window.partitionBy(*marks, "bin").orderBy("place")
    cuts = (
        placed.join(bins, [*marks, "bin"])
        .withColumn("until", F.col("before") + F.sum("tokens").over(in_bin))
        .where("until > rest")
        .groupBy(*marks)
        .agg(F.min("place").alias("cut"))
    )
    plan = leaves.join(cuts, marks, "left").select(*marks, F.col("whole").alias("__whole"), F.col("cut").alias("__cut"))
    plan = cut_lineage(plan, "cuts")
    taken = F.expr("filter(sequence(0L, __whole), e -> e < __whole or __place < __cut)")
    return (
        docs.withColumns(branch)
        .join(plan, marks)
        .withColumn("__place", draw_order(key, seed, F.col("__whole")))
        .withColumn("epoch", F.explode(taken))
        .select(*[F.col(c) for c in docs.columns if c != "epoch"], F.col("epoch").cast("int"))
    )


# Target weights of the mixture by language; domains and sources weigh the same.
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}


def with_domain(docs: DataFrame, domains: int = 4) -> DataFrame:
    """Adds `domain`: sources are dealt to a fixed number of domains by a hash."""
    return docs.withColumn(
        "domain", F.concat(F.lit("domain-"), F.crc32(F.coalesce("source", F.lit(""))) % domains)
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a training mixture as large as the corpus itself.

    Columns: doc_id, domain, lang, source, epoch (a document may come in up to
    four epochs).
    """
    docs = with_domain(spark.read.parquet(f"{root}/documents.parquet"))
    taken = mix(docs, ["domain", "lang", "source"], {"lang": LANGUAGE_WEIGHTS})
    return taken.select("doc_id", "domain", "lang", "source", "epoch")
