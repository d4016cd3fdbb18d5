"""Near-copies among embeddings, found through cells of the E8 lattice.

In each of several tables a vector is projected at random to eight dimensions
and decoded to the nearest point of the E8 lattice, its home cell.  It also
visits the neighbouring cells nearest to it.  Vectors that meet in a cell which
is home to one of them are compared by cosine in double precision, and linked
from the threshold up.

Equal vectors are compared once and counted with their copies.  Links are
counted where they are found, never listed: a pair that meets in several cells
counts only in the first of them.  A cell with many vectors is compared in
blocks by several tasks.

Defined results: vectors that are null, empty, zero, or hold null or non-finite
components link with nothing; shorter vectors count as padded with zeros;
repeated ids with different vectors are one row for each vector.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.hashing import mixed
from panelcast.workspace import cut_lineage

CELL_WIDTH = 2.0
BLOCK = 1024
CELL_ROWS = 8192


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight numbers."""

    def even_sum(y: np.ndarray) -> np.ndarray:
        whole = np.rint(y)
        off = y - whole
        odd = np.flatnonzero(whole.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        whole[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return whole

    a, b = even_sum(x), even_sum(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)


def lattice_neighbours() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest others."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            steps.append(np.zeros(8))
            steps[-1][[i, j]] = a, b
    steps += [np.array(s) for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0]
    return np.array(steps)


class LatticeTables:
    """Cells of vectors in every table: column 0 is home, the rest are visits."""

    def __init__(self, dimensions: int, tables: int, points: int, visits: int):
        self.visits = visits
        self.steps = lattice_neighbours()
        rng = np.random.default_rng(8)
        shape = (tables, points, dimensions, 8)
        self.projections = rng.normal(size=shape) / CELL_WIDTH
        self.odd = rng.integers(1, 2**62, 8) | 1

    def cells(self, unit: np.ndarray, table: int) -> np.ndarray:
        found = np.zeros((len(unit), 1), np.int64)
        for projection in self.projections[table]:
            x = unit @ projection
            home = nearest_lattice_points(x)
            near = np.argsort(-((x - home) @ self.steps.T), axis=1, kind="stable")[:, : self.visits]
            points = np.concatenate((home[:, None], home[:, None] + self.steps[near]), axis=1)
            codes = np.rint(2 * points).astype(np.int64) @ self.odd
            both = found[:, :, None] * np.int64(1000003) + codes[:, None, :]
            found = mixed(both.reshape(len(unit), -1).view(np.uint64)).view(np.int64)
        return found


def unit_rows(column, dimensions: int) -> np.ndarray:
    """Vectors of an Arrow list column, padded with zeros and scaled to length one."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = np.zeros((len(sizes), dimensions))
    row = np.repeat(np.arange(len(sizes)), sizes)
    x[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def met_before(a: list[np.ndarray], b: list[np.ndarray], table: int, cell: np.ndarray) -> np.ndarray:
    """Whether pairs already met in an earlier table, or in this one's lower cell.

    `a` and `b` hold each side's cells by table, up to this one.
    """
    before = np.zeros(len(cell), bool)
    for t in range(table + 1):
        for one, other in ((a[t], b[t]), (b[t], a[t])):
            meets = (one[:, :1] == other).any(1)
            before |= meets & (one[:, 0] < cell) if t == table else meets
    return before


def near_copies(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    tables: int | None = None,
    visits: int = 4,
) -> DataFrame:
    """One row per vector: `key`, n_links, component_id and kept.

    n_links counts the other vectors with a cosine of at least `threshold`;
    component_id is the smallest key reachable by links; `kept` marks it.
    From a million different vectors on, a cell is a pair of lattice points in
    twice as many tables, so that cells stay small.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    sound = F.expr(
        """size(vector) > 0 and exists(vector, x -> x <> 0)
        and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"""
    )
    different = cut_lineage(
        rows.where(sound)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "vectors",
    )
    n, dimensions = different.agg(F.count("*"), F.max(F.size("vector"))).first()
    points = 1 if n < 1 << 20 else 2
    tables = tables or 6 * points
    dimensions = dimensions or 1

    def enter_cells(batches):
        lattice = LatticeTables(dimensions, tables, points, visits)
        for batch in batches:
            unit = unit_rows(batch.column("vector"), dimensions)
            for t in range(tables):
                cells = lattice.cells(unit, t)
                row = np.repeat(np.arange(len(unit)), cells.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(row), t, np.int32)),
                        pa.array(cells.ravel()),
                        batch.column("id").take(pa.array(row)),
                        batch.column("copies").take(pa.array(row)),
                        batch.column("vector").take(pa.array(row)),
                    ],
                    ["table", "cell", "id", "copies", "vector"],
                )

    kind = different.schema["vector"].dataType.simpleString()
    entered = different.select("id", "copies", "vector").mapInArrow(
        enter_cells, f"table int, cell long, id long, copies long, vector {kind}"
    )
    crowded = cut_lineage(
        entered.groupBy("table", "cell").count().where(F.col("count") > CELL_ROWS), "crowded"
    ).withColumn("parts", F.ceil(F.col("count") / CELL_ROWS).cast("int"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int")
    groups = max(1, int(n) * tables // 2048)
    dealt = (
        entered.join(crowded.drop("count"), ["table", "cell"], "left")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .withColumn("share", F.when(F.col("parts").isNull(), F.pmod("cell", F.lit(groups))).otherwise(F.col("cell")))
        .drop("parts", "other")
    )

    def compare(group: pa.Table) -> pa.Table:
        lattice = LatticeTables(dimensions, tables, points, visits)
        group = group.sort_by("cell")
        table = group.column("table")[0].as_py()
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        cell, side = group.column("cell").to_numpy(), group.column("part").to_numpy()
        split = group.column("low")[0].as_py() != group.column("high")[0].as_py()
        unit = unit_rows(group.column("vector"), dimensions)
        at_home = lattice.cells(unit, table)[:, 0] == cell
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        edges = np.flatnonzero(np.diff(cell)) + 1
        for start, end in zip(np.append(0, edges), np.append(edges, len(cell))):
            if end - start < 2 or not at_home[start:end].any():
                continue
            for i in range(start, end, BLOCK):
                for j in range(i, end, BLOCK):
                    a, b = np.arange(i, min(i + BLOCK, end)), np.arange(j, min(j + BLOCK, end))
                    close = (unit[a] @ unit[b].T >= threshold) & (at_home[a][:, None] | at_home[b])
                    if i == j:
                        close = np.triu(close, 1)
                    if split:
                        close &= side[a][:, None] != side[b]
                    x, y = np.nonzero(close)
                    if not len(x):
                        continue
                    near_a, near_b = np.unique(x), np.unique(y)
                    cells_a = [lattice.cells(unit[a[near_a]], t) for t in range(table + 1)]
                    cells_b = [lattice.cells(unit[b[near_b]], t) for t in range(table + 1)]
                    in_a, in_b = np.searchsorted(near_a, x), np.searchsorted(near_b, y)
                    x, y = a[x], b[y]
                    new = ~met_before([c[in_a] for c in cells_a], [c[in_b] for c in cells_b], table, cell[x])
                    np.add.at(links, x[new], copies[y[new]])
                    np.add.at(links, y[new], copies[x[new]])
                    while (root[x] != root[y]).any():
                        lower = np.minimum(root[x], root[y])
                        np.minimum.at(root, x, lower)
                        np.minimum.at(root, y, lower)
        seen = (links > 0) | (root != ids)
        return pa.table({"id": ids[seen], "links": links[seen], "root": root[seen]})

    found = cut_lineage(
        dealt.groupBy("table", "share", "low", "high").applyInArrow(compare, "id long, links long, root long"),
        "links",
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups_of = connected_components(found.select("id", "root"), "id", "root")
    firsts = (
        different.join(counts, "id", "left")
        .join(groups_of.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = rows.where(sound).join(firsts, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).select(
        F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def near_copy_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-copies among all embeddings, whatever their labels."""
    return near_copies(spark.read.parquet(f"{root}/embeddings.parquet"))
