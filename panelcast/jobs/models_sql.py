"""Reference SQL for the forecasting jobs (DuckDB, tables as views).

Examples are stated by brute force: every pair of non-null months of a
series at most 36 months apart, up to the cutoff, with the scale averaged
over a 145-month range frame.
"""

from panelcast.jobs.panel_sql import LONG_PANEL_CTE

EXAMPLES_CTE = LONG_PANEL_CTE.rstrip() + r""",
ctx AS (
  SELECT series_id, period, target,
         1 + avg(target) OVER (PARTITION BY series_id ORDER BY period
                               RANGE BETWEEN INTERVAL 144 MONTH PRECEDING AND CURRENT ROW) AS scale
  FROM long_panel WHERE period <= DATE '2017-12-01'
),
examples AS (
  SELECT o.series_id, o.period AS origin,
         ((year(l.period) - year(o.period)) * 12 + month(l.period) - month(o.period))::INT AS step,
         o.scale, o.target / o.scale AS x, l.target / o.scale AS y
  FROM ctx o JOIN ctx l
    ON o.series_id = l.series_id AND l.period > o.period
   AND l.period <= o.period + INTERVAL 36 MONTH
  WHERE o.target IS NOT NULL AND l.target IS NOT NULL
),
coefficients AS (
  SELECT step, count(*) AS n_examples,
         coalesce(regr_slope(y, x), 0.0) AS slope,
         CASE WHEN regr_slope(y, x) IS NULL THEN avg(y) ELSE regr_intercept(y, x) END AS intercept
  FROM examples GROUP BY step
)
"""

TRAINING_WINDOWS_SQL = "WITH " + EXAMPLES_CTE + "SELECT * FROM examples"

FIT_GLOBAL_LINEAR_SQL = "WITH " + EXAMPLES_CTE + "SELECT * FROM coefficients"

FORECAST_QUANTILES_SQL = "WITH " + EXAMPLES_CTE + r""",
resid AS (
  SELECT e.step, e.y - (c.intercept + c.slope * e.x) AS r
  FROM examples e JOIN coefficients c USING (step)
),
rq AS (
  SELECT step, quantile_cont(r, 0.1) AS r10, quantile_cont(r, 0.5) AS r50,
         quantile_cont(r, 0.9) AS r90
  FROM resid GROUP BY step
),
state AS (
  SELECT series_id,
         1 + avg(target) FILTER (WHERE period >= DATE '2005-12-01') AS s,
         arg_max(target, period) AS last
  FROM long_panel WHERE period <= DATE '2017-12-01' AND target IS NOT NULL
  GROUP BY series_id
  HAVING count(*) FILTER (WHERE period >= DATE '2005-12-01') > 0
)
SELECT st.series_id, c.step,
       (DATE '2018-01-01' + to_months(c.step - 1))::DATE AS period,
       st.s * (c.intercept + c.slope * st.last / st.s + q.r10) AS q10,
       st.s * (c.intercept + c.slope * st.last / st.s + q.r50) AS q50,
       st.s * (c.intercept + c.slope * st.last / st.s + q.r90) AS q90
FROM state st, coefficients c JOIN rq q USING (step)
"""

NAIVE_LAST_VALUE_FORECAST_SQL = "WITH " + LONG_PANEL_CTE + r"""
, last AS (
  SELECT series_id, arg_max(target, period) AS predicted FROM long_panel
  WHERE period <= DATE '2017-12-01' AND target IS NOT NULL GROUP BY 1
)
SELECT series_id, (DATE '2018-01-01' + to_months(i))::DATE AS period, predicted
FROM last, range(0, 36) AS t(i)
"""

SEASONAL_NAIVE_FORECAST_SQL = "WITH " + LONG_PANEL_CTE + r"""
, kept AS (
  SELECT DISTINCT series_id FROM long_panel
  WHERE period <= DATE '2017-12-01' AND target IS NOT NULL
), months AS (
  SELECT (DATE '2018-01-01' + to_months(i))::DATE AS period FROM range(0, 36) AS t(i)
)
SELECT k.series_id, m.period, p.target AS predicted
FROM kept k CROSS JOIN months m
LEFT JOIN long_panel p ON p.series_id = k.series_id
 AND p.period = make_date(2017, month(m.period), 1)
"""

