"""Examples worked out of series histories, and fits that write none of them."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from panelcast.models.baselines import naive_last_value, seasonal_naive
from panelcast.models.windows import scaled_pairs, series_histories, training_examples
from panelcast.operators.quantiles import order_statistics

CUTOFF = dt.date(2017, 12, 1)


def test_pairs_from_histories_are_the_training_examples(spark):
    """Gaps, nulls, a month that comes twice, months after the cutoff and a series without values."""
    rng = np.random.default_rng(2)
    rows = [
        (f"s{s}", dt.date(2010 + m // 12, m % 12 + 1, 1), None if rng.random() < 0.2 else float(rng.integers(0, 90)))
        for s in range(9) for m in range(100) if rng.random() < 0.8
    ]
    rows += [("s1", dt.date(2012, 5, 1), 7.0), ("s1", dt.date(2012, 5, 1), 8.0), ("empty", dt.date(2012, 5, 1), None)]
    panel = spark.createDataFrame(rows, "series_id string, period date, target double")
    expected = sorted((r.step, r.x, r.y) for r in training_examples(panel, CUTOFF, 11, 5).collect())
    last = CUTOFF.year * 12 + CUTOFF.month - 1
    # Histories that reach further than the cutoff give the same.
    for upto in (CUTOFF, dt.date(2018, 4, 1)):
        table = series_histories(panel, upto).toArrow().combine_chunks()
        found = [scaled_pairs(batch, last, 11, 5) for batch in table.to_batches()]
        got = sorted((step, *pair) for pairs in found for step, x, y in pairs for pair in zip(x.tolist(), y.tolist()))
        assert len(got) == len(expected) > 1000
        assert np.allclose(got, expected, rtol=1e-12)


@pytest.mark.parametrize("target_slice", (1, 50, 20000))
def test_order_statistics_equal_sorting(spark, target_slice):
    """Also with many equal values, one far away, and a group of one value."""
    rng = np.random.default_rng(3)
    groups = {1: np.append(rng.normal(size=4000), 1e9), 2: np.repeat([0.1, 0.3, 0.7], 900), 3: np.array([5.0])}
    rows = [(g, part.tolist()) for g, v in groups.items() for part in np.array_split(rng.permutation(v), 7)]
    source = spark.createDataFrame(rows, "g int, v array<double>").repartition(3)

    def values(batch: pa.RecordBatch):
        for g, v in zip(batch.column("g").to_pylist(), batch.column("v").to_pylist()):
            yield g, np.array(v, dtype=float)

    ranks = {g: {0, len(v) // 10, len(v) // 2, len(v) - 1} for g, v in groups.items()}
    ranges = {g: (v.min(), v.max()) for g, v in groups.items()}
    found = order_statistics(source, values, ranges, ranks, target_slice)
    assert found == {(g, r): np.sort(groups[g])[r] for g in groups for r in ranks[g]}


def written_bytes(spark) -> int:
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())


# A table of the examples of one fit alone takes more than this here.
MOST_BYTES = 1_200_000
