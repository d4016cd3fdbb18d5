"""Splits documents into shards of equal count that keep linked documents together.

Balanced label propagation: linked documents start on shards by a hash.  In each
round every group of linked documents is counted per shard, and members on
shards with fewer of their own move to the fullest shard that has room, which
removes cut links.  Where more want to move than fit, a drawn share moves.
Documents without links never take a place from linked ones: they are dealt out
last and bring every shard to its exact count.

A group larger than a shard fills as many shards as it needs.  Groups are only
counted, never gathered, whatever their size.

Defined results: shard counts differ by at most one; slots number the documents
of a shard from 0 without gaps; rows without a group are linked to nothing;
repeated rows are rows of their own; with fewer rows than shards, some are empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.sampling import drawn
from panelcast.workspace import cut_lineage

BIN_ROWS = 50_000


def numbered(rows: DataFrame, within: Sequence[str], key: str, total: int) -> DataFrame:
    """Adds `number`: from 0 without gaps in each combination of `within`.

    Rows are spread over bins by a hash and numbered per bin, after the counts
    of the bins before it, so no task holds a whole combination.
    """
    bins = max(1024, total // BIN_ROWS)
    binned = rows.withColumn("__bin", F.pmod(F.xxhash64(F.col(key), F.lit(5)), F.lit(bins)))
    before = Window.partitionBy(*within).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        binned.groupBy(*within, "__bin")
        .count()
        .select(*within, "__bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    )
    in_bin = Window.partitionBy(*within, "__bin").orderBy(key)
    return (
        binned.join(offsets, [*within, "__bin"])
        .withColumn("number", F.row_number().over(in_bin) - 1 + F.col("__before"))
        .drop("__bin", "__before")
    )


def propagate(linked: DataFrame, quotas: list[int], key: str, group: str, rounds: int) -> DataFrame:
    """Moves linked documents between shards; adds and returns column `shard`."""
    shards = len(quotas)
    placed = cut_lineage(
        linked.withColumn("shard", F.pmod(F.xxhash64(F.col(key), F.lit(3)), F.lit(shards)).cast("int")), "shards"
    )
    for turn in range(rounds):
        sizes = {r[0]: r[1] for r in placed.groupBy("shard").count().collect()}
        room = [quotas[s] - sizes.get(s, 0) for s in range(shards)]
        spread = cut_lineage(placed.groupBy(group, "shard").agg(F.count("*").alias("own")), "spread")
        fullest = (
            spread.where(F.lit(room)[F.col("shard")] > 0)
            .groupBy(group)
            .agg(F.max(F.struct("own", F.xxhash64("shard", group).alias("tie"), "shard")).alias("best"))
        )
        wishes = cut_lineage(
            spread.join(fullest, group)
            .where("own < best.own or (own = best.own and shard <> best.shard and xxhash64(shard, %s) < best.tie)" % group)
            .select(group, "shard", "own", F.col("best.shard").alias("to")),
            "wishes",
        )
        wanted = {r[0]: r[1] for r in wishes.groupBy("to").agg(F.sum("own")).collect()}
        if not wanted:
            break
        fits = F.lit([float(room[s]) / max(wanted.get(s, 0), 1) for s in range(shards)])[F.col("to")]
        # A small group moves as one; members of a group that does not fit move one by one.
        asking = wishes.groupBy(group).agg(F.sum("own").alias("asking"))
        moving = wishes.drop("own").join(asking, group)
        together = F.col("asking") <= F.lit(room)[F.col("to")]
        draw = F.when(together, drawn(group, turn)).otherwise(drawn(key, turn))
        placed = cut_lineage(
            placed.join(moving, [group, "shard"], "left")
            .withColumn("shard", F.when(F.col("to").isNotNull() & (draw < fits), F.col("to")).otherwise(F.col("shard")))
            .drop("to", "asking"),
            "shards",
        )
    return placed


def balanced_shards(docs: DataFrame, shards: int, key: str = "doc_id", group: str = "group", rounds: int = 10) -> DataFrame:
    """Adds `shard` and `slot`; documents with an equal, non-null `group` are linked."""
    docs = cut_lineage(docs, "documents")
    total = docs.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    several = docs.where(F.col(group).isNotNull()).groupBy(group).count().where("count > 1").select(group)
    marked = cut_lineage(
        docs.join(several.withColumn("linked", F.lit(True)), group, "left").withColumn(
            "linked", F.coalesce("linked", F.lit(False))
        ),
        "marked",
    )
    placed = numbered(propagate(marked.where("linked"), quotas, key, group, rounds), ["shard"], key, total)
    placed = cut_lineage(placed, "numbered")
    stays = F.col("number") < F.lit(quotas)[F.col("shard")]
    sizes = {r[0]: r[1] for r in placed.where(stays).groupBy("shard").count().collect()}
    kept = [sizes.get(s, 0) for s in range(shards)]
    starts = [sum(quotas[:s]) - sum(kept[:s]) for s in range(shards)]
    rest = marked.where("not linked").unionByName(placed.where(~stays).drop("shard", "number"))
    dealt = numbered(rest, [], key, total).withColumn(
        "shard", F.size(F.filter(F.lit(starts), lambda start: start <= F.col("number"))) - 1
    )
    dealt = dealt.withColumn("number", F.col("number") + F.lit([k - s for k, s in zip(kept, starts)])[F.col("shard")])
    together = placed.where(stays).unionByName(dealt)
    return together.select(*docs.columns, F.col("shard").cast("int"), F.col("number").cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents on 24 shards of equal count, with equal texts kept together.

    Columns: doc_id, size (bytes of the text plus 8), text_crc32, law (`rows`:
    counts differ by at most one), shard, slot, grown_shard (null under this law).
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.concat_ws("-", F.xxhash64(text), F.crc32(text)).alias("group"),
    )
    return balanced_shards(docs, 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
