"""Reference SQL for the forecast-record jobs (DuckDB, tables as views)."""

from panelcast.jobs.panel_sql import LONG_PANEL_CTE

EXPLODE_FORECASTS_SQL = r"""
WITH r AS (
  SELECT zip, source_file, output.quantiles['0.5'] AS arr FROM scored_forecasts
  WHERE output IS NOT NULL AND output.quantiles['0.5'] IS NOT NULL
)
SELECT zip, source_file, (DATE '2018-01-01' + to_months(i - 1))::DATE AS month_of,
       CASE WHEN isnan(arr[i]) THEN NULL ELSE arr[i] END AS value
FROM r, range(1, least(len(arr), 36) + 1) AS t(i)
"""

QUANTILE_CROSSINGS_SQL = r"""
WITH r AS (
  SELECT zip, source_file, output.quantiles['0.1'] AS a, output.quantiles['0.5'] AS b,
         output.quantiles['0.9'] AS c
  FROM scored_forecasts
  WHERE output.quantiles['0.1'] IS NOT NULL AND output.quantiles['0.5'] IS NOT NULL
    AND output.quantiles['0.9'] IS NOT NULL
), e AS (
  SELECT zip, source_file, i, a[i] AS q10, b[i] AS q50, c[i] AS q90
  FROM r, range(1, greatest(len(a), len(b), len(c)) + 1) AS t(i)
)
SELECT zip, source_file, i::INT AS step, (DATE '2018-01-01' + to_months(i - 1))::DATE AS month_of,
       q10, q50, q90
FROM e
WHERE q10 IS NOT NULL AND q50 IS NOT NULL AND q90 IS NOT NULL
  AND NOT isnan(q10) AND NOT isnan(q50) AND NOT isnan(q90)
  AND (q10 > q50 OR q50 > q90 OR q10 > q90)
"""

# Latest record per zip (ties: greatest source_file), dated median and the
# 0.1 / 0.9 values for the 36 forecast months, attached to the long panel.
CELLS_CTE = LONG_PANEL_CTE.rstrip() + r""",
latest AS (
  SELECT zip, arg_max(output, (landed_at, source_file)) AS output
  FROM scored_forecasts GROUP BY zip
),
preds AS (
  SELECT zip, (DATE '2018-01-01' + to_months(i - 1))::DATE AS period, i AS step,
         output.quantiles['0.5'][i] AS p5, output.quantiles['0.1'][i] AS p1,
         output.quantiles['0.9'][i] AS p9
  FROM latest, range(1, 37) AS t(i)
),
compared AS (
  SELECT p.*, CASE WHEN NOT isnan(f.p5) THEN f.p5 END AS predicted,
         CASE WHEN NOT isnan(f.p1) THEN f.p1 END AS q1,
         CASE WHEN NOT isnan(f.p9) THEN f.p9 END AS q9, f.step
  FROM long_panel p LEFT JOIN preds f ON f.zip = p.series_id AND f.period = p.period
),
scored_cells AS (SELECT * FROM compared WHERE target IS NOT NULL AND predicted IS NOT NULL)
"""

POSTPROCESS_FORECASTS_SQL = "WITH " + CELLS_CTE + r"""
SELECT series_id, state, city, period, target, cnt_holidays, predicted FROM compared
"""

HOLDOUT_RMSE_SQL = "WITH " + CELLS_CTE + r"""
SELECT count(*) AS n, sqrt(avg((predicted - target) ^ 2)) AS rmse FROM scored_cells
"""

RMSE_BY_STATE_SQL = "WITH " + CELLS_CTE + r"""
SELECT state, count(*) AS n, sqrt(avg((predicted - target) ^ 2)) AS rmse,
       avg(abs(predicted - target)) AS mae
FROM scored_cells GROUP BY state
"""

RMSE_BY_HORIZON_STEP_SQL = "WITH " + CELLS_CTE + r"""
SELECT step::INT AS step, count(*) AS n, sqrt(avg((predicted - target) ^ 2)) AS rmse,
       avg(abs(predicted - target)) AS mae
FROM scored_cells GROUP BY step
"""

ERROR_BY_SERIES_SQL = "WITH " + CELLS_CTE + r"""
SELECT series_id, count(*) AS n, avg(abs(predicted - target)) AS mae,
       avg(CASE WHEN target <> 0 THEN abs(predicted - target) / abs(target) END) AS mape,
       avg(predicted - target) AS bias
FROM scored_cells GROUP BY series_id
"""

INTERVAL_COVERAGE_SQL = "WITH " + CELLS_CTE + r"""
SELECT step::INT AS step, count(*) AS n,
       count(*) FILTER (WHERE q1 <= target AND target <= q9) AS covered,
       count(*) FILTER (WHERE q1 <= target AND target <= q9) / count(*) AS coverage,
       avg(q9 - q1) AS mean_width
FROM compared WHERE target IS NOT NULL AND q1 IS NOT NULL AND q9 IS NOT NULL
GROUP BY step
"""

PINBALL_LOSS_BY_LEVEL_SQL = "WITH " + CELLS_CTE + r"""
, l AS (
  SELECT '0.1' AS level, 0.1 AS q, target AS a, q1 AS p FROM compared
  UNION ALL SELECT '0.5', 0.5, target, predicted FROM compared
  UNION ALL SELECT '0.9', 0.9, target, q9 FROM compared
)
SELECT level, count(*) AS n,
       avg(CASE WHEN a >= p THEN q * (a - p) ELSE (1 - q) * (p - a) END) AS mean_loss
FROM l WHERE a IS NOT NULL AND p IS NOT NULL GROUP BY level
"""

FORECAST_RECORD_AUDIT_SQL = r"""
WITH r AS (
  SELECT zip, source_file, landed_at, output,
         output.quantiles['0.1'] AS a, output.quantiles['0.5'] AS b, output.quantiles['0.9'] AS c,
         max((landed_at, source_file)) OVER (PARTITION BY zip) AS newest
  FROM scored_forecasts
), m AS (
  SELECT *, len(b)::INT AS median_length,
         CASE WHEN b IS NULL THEN 0
              ELSE len(list_filter(b, lambda x: x IS NULL OR isnan(x))) END::INT AS bad_values,
         CASE WHEN a IS NULL OR b IS NULL OR c IS NULL THEN 0
              ELSE (SELECT count(*) FROM range(1, greatest(len(a), len(b), len(c)) + 1) t(i)
                    WHERE a[i] IS NOT NULL AND b[i] IS NOT NULL AND c[i] IS NOT NULL
                      AND NOT isnan(a[i]) AND NOT isnan(b[i]) AND NOT isnan(c[i])
                      AND (a[i] > b[i] OR b[i] > c[i])) END::INT AS crossings
  FROM r
)
SELECT zip, source_file, landed_at, median_length, bad_values, crossings,
       (landed_at, source_file) < newest AS superseded,
       CASE WHEN output IS NULL THEN 'no_output' WHEN b IS NULL THEN 'no_median'
            WHEN median_length < 36 THEN 'short' WHEN bad_values > 0 THEN 'bad_value'
            WHEN crossings > 0 THEN 'crossing' ELSE 'ok' END AS issue
FROM m
"""

FORECAST_COVERAGE_SQL = "WITH " + LONG_PANEL_CTE.rstrip() + r""",
e AS (
  SELECT series_id, bool_or(target IS NOT NULL AND period <= DATE '2017-12-01') AS expected
  FROM long_panel GROUP BY 1
),
c AS (SELECT zip AS series_id, count(*) AS records FROM scored_forecasts GROUP BY 1),
j AS (
  SELECT coalesce(e.series_id, c.series_id) AS series_id, e.series_id IS NOT NULL AS in_panel,
         coalesce(e.expected, false) AS expected, coalesce(c.records, 0) AS records
  FROM e FULL JOIN c ON e.series_id = c.series_id
)
SELECT series_id, in_panel, expected, records,
       CASE WHEN NOT in_panel THEN 'orphan' WHEN expected AND records = 0 THEN 'missing'
            WHEN NOT expected AND records > 0 THEN 'unexpected' WHEN records > 1 THEN 'repeated'
            WHEN NOT expected AND records = 0 THEN 'none' ELSE 'ok' END AS status
FROM j
"""
