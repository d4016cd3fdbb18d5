"""Exact top-k search by inner product, block by block.

Vectors are scaled to whole numbers and stored in blocks of neighbouring keys.
A block knows the largest and smallest value of each component, which bounds
the score any of its rows can reach with a query.  A query goes through the
blocks in order of that bound and stops at the first block whose bound lies
below its k-th best score so far; nothing after it can change the result.

Blocks are grouped into ranges and queries into groups; each pair of the two is
one task of bounded size.  A first pass over one range gives every query a k-th
score to start from, so that later ranges skip what cannot reach it.

Defined results: vectors that are null or hold null or non-finite components
take no part, neither as query nor as candidate; shorter vectors count as
padded with zeros; ties go to the smaller key; a query has fewer than k rows if
there are fewer candidates; scores beyond a long's range are cut off there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.workspace import cut_lineage

RANGE_ROWS = 8192
BLOCK_ROWS = 256
QUERY_ROWS = 2048


def whole_numbers(column, scale: float, dimensions: int) -> np.ndarray:
    """floor(scale * x) of an Arrow list column's vectors, as doubles."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), dimensions))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(out * scale)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of rows of whole numbers, as 64-bit integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -(2**63), 2**63 - 1).astype(np.int64)


def best_in_range(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries, ids and scores of each query's k best rows.

    `least` is a score that k rows elsewhere are known to reach.
    """
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    bounds += np.abs(bounds) * 1e-12  # rounding must not make a bound too low
    turn = np.argsort(-bounds, axis=1, kind="stable")
    kth = least.astype(np.float64)
    who, whom, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for step in range(len(starts)):
        block = turn[:, step]
        active = np.flatnonzero(bounds[np.arange(len(queries)), block] >= kth)
        if not len(active):
            break
        parts = [(who, whom, score)]
        for b in np.unique(block[active]):
            asked = active[block[active] == b]
            part = slice(starts[b], starts[b] + BLOCK_ROWS)
            found = inner_products(queries[asked], rows[part])
            useful = (found >= kth[asked][:, None]) & (query_ids[asked][:, None] != ids[part])
            q, r = np.nonzero(useful)
            parts.append((asked[q], ids[part][r], found[q, r]))
        who, whom, score = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((whom, -score, who))
        who, whom, score = who[order], whom[order], score[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        who, whom, score, rank = (x[rank < k] for x in (who, whom, score, rank))
        full = rank == k - 1
        kth[who[full]] = np.maximum(kth[who[full]], score[full])
    return who, whom, score


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k rows with the highest inner product for each row where `is_query` holds.

    Columns: query_id, rank (from 1), `key` and score.  A row is no candidate
    for its own key.
    """
    sound = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    rows = vectors.select(
        F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where(sound)
    n, asked, dimensions = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    ranges, groups = max(1, -(-n // RANGE_ROWS)), max(1, -(-asked // QUERY_ROWS))
    dimensions = max(dimensions or 0, 1)
    stored = cut_lineage(
        rows.repartitionByRange(ranges, "id").withColumn("range", F.spark_partition_id()), "ranges"
    )
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    numbers = [r[0] for r in stored.groupBy("range").count().orderBy(F.desc("count"), "range").collect()]
    queries = stored.where("asks").select("id", "vector", group.alias("group"), F.lit(-(2**63)).alias("least"))
    result = "query_id long, id long, score long"

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
        own = left.column("id").to_numpy()
        who, whom, score = best_in_range(
            whole_numbers(left.column("vector"), scale, dimensions),
            own,
            left.column("least").to_numpy(),
            whole_numbers(right.column("values"), scale, dimensions),
            right.column("row").to_numpy(),
            k,
        )
        return pa.table({"query_id": own[who], "id": whom, "score": score})

    def against(queries: DataFrame, chosen: list[int]) -> DataFrame:
        """Each query group meets each chosen range in a task of its own."""
        asks = queries.withColumn("range", F.explode(F.lit(chosen)))
        holds = stored.where(F.col("range").isin(chosen)).select(
            F.col("id").alias("row"),
            F.col("vector").alias("values"),
            F.col("range").alias("of_range"),
            F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("for_group"),
        )
        cells = holds.groupBy("of_range", "for_group")
        return asks.groupBy("range", "group").cogroup(cells).applyInArrow(search, result)

    if not numbers or not asked:
        found = stored.sparkSession.createDataFrame([], result)
    else:
        found = cut_lineage(against(queries, numbers[:1]), "first")
        if len(numbers) > 1:
            kth = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(F.col("n") == k)
            started = queries.join(kth.withColumnRenamed("query_id", "id"), "id", "left").select(
                "id", "vector", "group", F.coalesce("kth", "least").alias("least")
            )
            found = found.union(against(started, numbers[1:]))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
