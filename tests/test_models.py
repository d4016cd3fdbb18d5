"""Forecasting jobs against brute-force SQL, plus the laws they promise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.jobs import models as jobs
from panelcast.jobs import models_sql as sql
from panelcast.plans.prepare import load_long_panel
from tests.compare import assert_same_rows


def test_training_windows(spark, root, duck_root):
    assert_same_rows(jobs.training_windows(spark, root), duck_root, sql.TRAINING_WINDOWS_SQL)


def test_fit_global_linear(spark, root, duck_root):
    assert_same_rows(
        jobs.fit_global_linear(spark, root), duck_root, sql.FIT_GLOBAL_LINEAR_SQL, rel=1e-7
    )


def test_forecast_quantiles(spark, root, duck_root):
    got = jobs.forecast_quantiles(spark, root)
    assert_same_rows(got, duck_root, sql.FORECAST_QUANTILES_SQL, rel=1e-6)
    assert got.where(~((F.col("q10") <= F.col("q50")) & (F.col("q50") <= F.col("q90")))).count() == 0


def test_baselines(spark, root, duck_root):
    assert_same_rows(
        jobs.naive_last_value_forecast(spark, root), duck_root, sql.NAIVE_LAST_VALUE_FORECAST_SQL
    )
    assert_same_rows(
        jobs.seasonal_naive_forecast(spark, root), duck_root, sql.SEASONAL_NAIVE_FORECAST_SQL
    )


def test_model_roundtrip_is_exact(spark, small_root):
    rows = jobs.model_roundtrip(spark, small_root).collect()
    assert rows
    assert all(r["q50_before"] == r["q50_after"] for r in rows)


def test_backtest_predicts_only_forecast_months(spark, small_root):
    out = jobs.backtest_linear(spark, small_root)
    bad = out.where(
        F.col("predicted").isNotNull()
        & ((F.col("period") < F.lit(dt.date(2018, 1, 1))) | (F.col("period") > F.lit(dt.date(2020, 12, 1))))
    )
    assert bad.count() == 0
    assert out.where(F.col("predicted").isNotNull()).count() > 0


def test_recurrent_forecaster_runs(spark, small_root):
    fixed = {"learning_rate": (0.003, 0.003), "batch_size": (200, 200), "cells": (8, 8), "epochs": (2, 2)}
    out = jobs.train_recurrent_forecaster(spark, small_root, ranges=fixed)
    rows = out.collect()
    assert rows and {r["step"] for r in rows} == set(range(1, 37))
    assert all(r["q10"] <= r["q50"] <= r["q90"] for r in rows)
