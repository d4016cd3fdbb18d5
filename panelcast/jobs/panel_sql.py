"""Reference SQL for the panel jobs, written for DuckDB over the input
tables registered as views under their table names.

Each constant states what its job returns in plain SQL, independently of the
Spark plan; the tests compare the two.
"""

# The long panel: keys trimmed and zero-padded to at least five characters,
# malformed keys and conflicting duplicate rows left out, one row per series
# and month column, NaN read as null, plus the month's named event count.
LONG_PANEL_CTE = r"""
keyed AS (
  SELECT * EXCLUDE (region_name),
         CASE WHEN length(trim(region_name, ' ')) >= 5 THEN trim(region_name, ' ')
              ELSE lpad(trim(region_name, ' '), 5, '0') END AS series_id
  FROM home_values_wide
  WHERE regexp_full_match(trim(region_name, ' '), '[0-9]+')
),
distinct_rows AS (SELECT DISTINCT * FROM keyed),
clean AS (
  SELECT * FROM distinct_rows
  QUALIFY count(*) OVER (PARTITION BY series_id) = 1
),
cells AS (
  SELECT * FROM clean
  UNPIVOT INCLUDE NULLS (target FOR month_label IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$')))
),
calendar AS (
  SELECT holiday_name,
         coalesce(try_strptime(trim(date, ' '), '%Y-%m-%d'),
                  try_strptime(trim(date, ' '), '%m/%d/%Y'),
                  try_strptime(trim(date, ' '), '%Y-%m-%d %H:%M:%S'))::DATE AS event_date
  FROM holiday_calendar
),
holidays AS (
  SELECT date_trunc('month', event_date)::DATE AS period, count(holiday_name) AS cnt_holidays
  FROM calendar WHERE event_date IS NOT NULL GROUP BY 1
),
long_panel AS (
  SELECT c.series_id, c.state, c.city,
         make_date(substr(c.month_label, 2, 4)::INT, substr(c.month_label, 7, 2)::INT, 1) AS period,
         CASE WHEN isnan(c.target) THEN NULL ELSE c.target END AS target,
         coalesce(h.cnt_holidays, 0)::BIGINT AS cnt_holidays
  FROM cells c
  LEFT JOIN holidays h
    ON h.period = make_date(substr(c.month_label, 2, 4)::INT, substr(c.month_label, 7, 2)::INT, 1)
)
"""



def _with_panel(select: str) -> str:
    return "WITH " + LONG_PANEL_CTE + select


PREPARE_PANEL_SQL = _with_panel("SELECT * FROM long_panel")

UNPIVOT_WIDE_SQL = r"""
WITH cells AS (
  SELECT * FROM (SELECT region_name, state, city, COLUMNS('^m[0-9]{4}_[0-9]{2}$') FROM home_values_wide)
  UNPIVOT INCLUDE NULLS (target FOR month_label IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$')))
)
SELECT region_name, state, city,
       make_date(substr(month_label, 2, 4)::INT, substr(month_label, 7, 2)::INT, 1) AS period,
       CASE WHEN isnan(target) THEN NULL ELSE target END AS target
FROM cells
"""

UNPIVOT_DROP_NULLS_SQL = r"""
WITH cells AS (
  UNPIVOT (SELECT region_name, COLUMNS('^m[0-9]{4}_[0-9]{2}$') FROM home_values_wide)
  ON COLUMNS('^m[0-9]{4}_[0-9]{2}$') INTO NAME month_label VALUE target
)
SELECT region_name, month_label, target FROM cells WHERE NOT isnan(target)
"""

HOLIDAY_COUNTS_SQL = _with_panel("SELECT period, cnt_holidays FROM holidays")

DENSIFY_PANEL_SQL = _with_panel(
    r"""
, bounds AS (
  SELECT series_id, min(period) AS lo, max(period) AS hi
  FROM long_panel WHERE target IS NOT NULL GROUP BY 1
)
SELECT p.series_id, p.period, p.target
FROM long_panel p JOIN bounds b USING (series_id)
WHERE p.period BETWEEN b.lo AND b.hi
"""
)

TEMPORAL_SPLIT_SQL = _with_panel(
    r"""
SELECT CASE WHEN period <= DATE '2017-12-01' THEN 'train' ELSE 'validation' END AS split,
       series_id, period, target FROM long_panel
UNION ALL
SELECT 'test', series_id, period, target FROM long_panel
"""
)

SPLIT_PROFILE_SQL = _with_panel(
    r"""
, s AS (
  SELECT CASE WHEN period <= DATE '2017-12-01' THEN 'train' ELSE 'validation' END AS split,
         series_id, period, target FROM long_panel
  UNION ALL
  SELECT 'test', series_id, period, target FROM long_panel
)
SELECT split, count(DISTINCT series_id) AS series, count(DISTINCT period) AS periods,
       min(period) AS first_period, max(period) AS last_period, avg(target) AS mean_target
FROM s GROUP BY split
"""
)

SERIES_START_SQL = _with_panel(
    r"""
SELECT series_id, min(period) AS first_period,
       min(period) FILTER (WHERE target IS NOT NULL) AS first_observed
FROM long_panel GROUP BY series_id
"""
)

HISTORY_LENGTH_PROFILE_SQL = _with_panel(
    r"""
, lengths AS (
  SELECT series_id, count(*) AS length FROM long_panel
  WHERE period <= DATE '2017-12-01' AND target IS NOT NULL GROUP BY 1
)
SELECT count(*) AS series, avg(length) AS mean_length, min(length) AS min_length,
       max(length) AS max_length, (floor(avg(length)) - 36)::BIGINT AS max_context
FROM lengths
"""
)

CATEGORY_FIT_SQL = _with_panel(
    r"""
, counts AS (
  SELECT 'state' AS field, state AS label, count(*) AS rows FROM long_panel
  WHERE period <= DATE '2017-12-01' AND state IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'city', city, count(*) FROM long_panel
  WHERE period <= DATE '2017-12-01' AND city IS NOT NULL GROUP BY 2
)
SELECT field, label, rows,
       (row_number() OVER (PARTITION BY field ORDER BY rows DESC, label COLLATE "binary") - 1)::INT AS code
FROM counts
"""
)

CATEGORY_ENCODE_SQL = CATEGORY_FIT_SQL.replace(
    "\nSELECT field, label, rows,",
    "\n, dict AS (SELECT field, label, rows,",
).replace(
    "\nFROM counts\n",
    r"""
FROM counts)
SELECT p.series_id, p.period,
       coalesce(s.code, (SELECT count(*) FROM dict WHERE field = 'state'))::INT AS state_code,
       coalesce(c.code, (SELECT count(*) FROM dict WHERE field = 'city'))::INT AS city_code
FROM long_panel p
LEFT JOIN dict s ON s.field = 'state' AND s.label = p.state
LEFT JOIN dict c ON c.field = 'city' AND c.label = p.city
""",
)

STATE_MONTH_MEDIAN_SQL = _with_panel(
    r"""
SELECT state, period, count(target) AS n, median(target) AS median
FROM long_panel WHERE target IS NOT NULL GROUP BY 1, 2
"""
)

YOY_CHANGE_SQL = _with_panel(
    r"""
SELECT a.series_id, a.period, b.target AS prior, a.target / b.target - 1 AS yoy
FROM long_panel a JOIN long_panel b
  ON a.series_id = b.series_id AND b.period = a.period - INTERVAL 12 MONTH
WHERE a.target IS NOT NULL AND b.target IS NOT NULL AND b.target <> 0
"""
)

TOP_GROWTH_BY_STATE_SQL = _with_panel(
    r"""
, g AS (
  SELECT a.state, a.series_id, b.target / a.target - 1 AS growth
  FROM long_panel a JOIN long_panel b ON a.series_id = b.series_id
  WHERE a.period = DATE '2012-12-01' AND b.period = DATE '2017-12-01'
    AND a.target IS NOT NULL AND b.target IS NOT NULL AND a.target <> 0
)
SELECT state, rank::INT AS rank, series_id, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY growth DESC, series_id) AS rank FROM g
) WHERE rank <= 10
"""
)

SERIES_VOLATILITY_SQL = _with_panel(
    r"""
, r AS (
  SELECT a.series_id, ln(a.target / b.target) AS r
  FROM long_panel a JOIN long_panel b
    ON a.series_id = b.series_id AND b.period = a.period - INTERVAL 1 MONTH
  WHERE a.target > 0 AND b.target > 0
)
SELECT series_id, count(*) AS n_returns, avg(r) AS mean_return, stddev_samp(r) AS stdev_return
FROM r GROUP BY 1
"""
)

CALENDAR_DATE_AUDIT_SQL = r"""
WITH g AS (
  SELECT date AS date_text, holiday_name, count(*) AS rows FROM holiday_calendar GROUP BY 1, 2
), p AS (
  SELECT *, coalesce(try_strptime(trim(date_text, ' '), '%Y-%m-%d'),
                     try_strptime(trim(date_text, ' '), '%m/%d/%Y'),
                     try_strptime(trim(date_text, ' '), '%Y-%m-%d %H:%M:%S'))::DATE AS parsed_date
  FROM g
)
SELECT date_text, holiday_name, rows, parsed_date,
       CASE WHEN parsed_date IS NULL THEN 'unparseable' WHEN holiday_name IS NULL THEN 'no_name'
            WHEN rows > 1 THEN 'repeated' ELSE 'ok' END AS issue
FROM p
"""

CITY_STATE_COLLISIONS_SQL = r"""
WITH r AS (
  SELECT city, state,
         CASE WHEN length(trim(region_name, ' ')) >= 5 THEN trim(region_name, ' ')
              ELSE lpad(trim(region_name, ' '), 5, '0') END AS series_id
  FROM home_values_wide WHERE city IS NOT NULL
)
SELECT city, count(DISTINCT state) AS states, count(DISTINCT series_id) AS series
FROM r GROUP BY city HAVING count(DISTINCT state) >= 2
"""

PANEL_GAP_REPORT_SQL = _with_panel(
    r"""
, obs AS (
  SELECT series_id, period,
         (year(period) * 12 + month(period) - 1) AS idx,
         (year(period) * 12 + month(period) - 1)
           - lag(year(period) * 12 + month(period) - 1) OVER (PARTITION BY series_id ORDER BY period) AS step
  FROM long_panel WHERE target IS NOT NULL
), agg AS (
  SELECT series_id, min(period) AS first_observed, max(period) AS last_observed,
         count(*) AS observed, max(idx) - min(idx) + 1 - count(*) AS interior_missing,
         count(*) FILTER (WHERE step > 1) AS gap_runs
  FROM obs GROUP BY 1
), s AS (SELECT DISTINCT series_id FROM long_panel)
SELECT s.series_id, a.first_observed, a.last_observed, coalesce(a.observed, 0) AS observed,
       coalesce(a.interior_missing, 0)::BIGINT AS interior_missing,
       coalesce(a.gap_runs, 0) AS gap_runs,
       coalesce(a.first_observed > DATE '1996-01-01', false) AS late_start,
       CASE WHEN a.last_observed IS NULL THEN 300
            ELSE (2020 * 12 + 11) - (year(a.last_observed) * 12 + month(a.last_observed) - 1) END::BIGINT
         AS trailing_missing
FROM s LEFT JOIN agg a USING (series_id)
"""
)

WIDE_KEY_AUDIT_SQL = r"""
WITH k AS (
  SELECT *, trim(region_name, ' ') AS t,
         CASE WHEN length(trim(region_name, ' ')) >= 5 THEN trim(region_name, ' ')
              ELSE lpad(trim(region_name, ' '), 5, '0') END AS pk,
         regexp_full_match(trim(region_name, ' '), '[0-9]+') AS ok
  FROM home_values_wide
), per_key AS (
  SELECT pk, count(*) AS n FROM k GROUP BY 1
), versions AS (
  SELECT pk, count(*) AS v FROM (SELECT DISTINCT * EXCLUDE (region_name, t, ok) FROM k) GROUP BY 1
), names AS (
  SELECT region_name, any_value(pk) AS pk, bool_and(ok) AS ok, count(*) AS rows FROM k GROUP BY 1
)
SELECT n.region_name, CASE WHEN n.ok THEN n.pk END AS series_id, n.rows,
       CASE WHEN NOT n.ok THEN 'malformed' WHEN v.v > 1 THEN 'conflict' WHEN p.n > 1 THEN 'repeated'
            WHEN n.region_name <> n.pk THEN 'padded' ELSE 'ok' END AS issue
FROM names n JOIN per_key p USING (pk) JOIN versions v USING (pk)
"""

DUPLICATE_SERIES_PERIODS_SQL = r"""
WITH k AS (
  SELECT * EXCLUDE (region_name),
         CASE WHEN NOT regexp_full_match(trim(region_name, ' '), '[0-9]+') THEN trim(region_name, ' ')
              WHEN length(trim(region_name, ' ')) >= 5 THEN trim(region_name, ' ')
              ELSE lpad(trim(region_name, ' '), 5, '0') END AS series_id
  FROM home_values_wide
), cells AS (
  SELECT * FROM (SELECT series_id, COLUMNS('^m[0-9]{4}_[0-9]{2}$') FROM k)
  UNPIVOT INCLUDE NULLS (target FOR month_label IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$')))
)
SELECT series_id,
       make_date(substr(month_label, 2, 4)::INT, substr(month_label, 7, 2)::INT, 1) AS period,
       count(*) AS rows,
       count(DISTINCT CASE WHEN isnan(target) THEN NULL ELSE target END) AS distinct_values
FROM cells GROUP BY 1, 2 HAVING count(*) > 1
"""

# Upsert of the newest valid released value of each (series, month) into the
# long panel; released values win, other panel rows keep their target.
MERGE_RELEASES_INTO_PANEL_SQL = "WITH " + LONG_PANEL_CTE.rstrip() + ",\n" + """
norm AS (
  SELECT *,
         CASE WHEN length(trim(zip, ' ')) >= 5 THEN trim(zip, ' ')
              ELSE lpad(trim(zip, ' '), 5, '0') END AS series_id,
         coalesce(try_strptime(period, '%Y-%m'),
                  date_trunc('month', try_strptime(period, '%Y-%m-%d')))::DATE AS period_start,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS clean_value
  FROM value_releases
),
latest AS (
  SELECT series_id, period_start AS period,
         arg_max(clean_value, (published_at, posting_id)) AS value
  FROM norm WHERE period_start IS NOT NULL AND clean_value IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(l.series_id, p.series_id) AS series_id, coalesce(l.period, p.period) AS period,
       CASE WHEN l.series_id IS NOT NULL THEN l.value ELSE p.target END AS target,
       CASE WHEN l.series_id IS NOT NULL THEN 'release' ELSE 'snapshot' END AS source
FROM long_panel p FULL JOIN latest l ON p.series_id = l.series_id AND p.period = l.period
"""

# Test records read back: panel rows of series with a training value, from
# their first observed month on, with the event count as a double.
UNPACK_SERIES_RECORDS_SQL = _with_panel(
    r"""
, starts AS (
  SELECT series_id, min(period) AS start FROM long_panel
  WHERE target IS NOT NULL AND period <= DATE '2017-12-01' GROUP BY 1
)
SELECT p.series_id, p.period, p.target, p.cnt_holidays::DOUBLE AS cnt_holidays
FROM long_panel p JOIN starts s USING (series_id) WHERE p.period >= s.start
"""
)

# Compact train records against aligned ones: compact arrays hold the
# non-null training values, aligned ones every month from the first value.
PACKING_MODE_DIFF_SQL = _with_panel(
    r"""
, s AS (
  SELECT series_id, min(period) AS first_period,
         min(period) FILTER (WHERE target IS NOT NULL AND period <= DATE '2017-12-01') AS first_obs,
         count(target) FILTER (WHERE period <= DATE '2017-12-01') AS n_obs
  FROM long_panel GROUP BY 1
)
SELECT series_id, first_period AS compact_start, n_obs::INT AS compact_length,
       first_obs AS aligned_start,
       CASE WHEN first_obs IS NOT NULL THEN
         ((2017 - year(first_obs)) * 12 + 12 - month(first_obs) + 1) END::INT AS aligned_length,
       CASE WHEN first_obs IS NOT NULL THEN
         ((2017 - year(first_obs)) * 12 + 12 - month(first_obs) + 1) - n_obs END::INT AS aligned_nulls,
       coalesce(first_obs IS NOT NULL AND first_obs = first_period
                AND ((2017 - year(first_obs)) * 12 + 12 - month(first_obs) + 1) = n_obs, false) AS same
FROM s
"""
)

# Stored snapshot rows that the long panel leaves out: keys that are not all
# digits, and every row of a padded key whose stored rows differ.
SNAPSHOT_QUARANTINE_SQL = r"""
WITH k AS (
  SELECT *, CASE WHEN length(trim(region_name, ' ')) >= 5 THEN trim(region_name, ' ')
                 ELSE lpad(trim(region_name, ' '), 5, '0') END AS series_id,
         regexp_full_match(trim(region_name, ' '), '[0-9]+') AS ok
  FROM home_values_wide
), versions AS (
  SELECT series_id, count(*) AS v
  FROM (SELECT DISTINCT * EXCLUDE (region_name, ok) FROM k WHERE ok) GROUP BY 1
)
SELECT k.region_id, k.region_name, k.series_id, k.state, k.city,
       CASE WHEN NOT k.ok THEN 'malformed_key' ELSE 'conflict' END AS reason
FROM k LEFT JOIN versions v USING (series_id)
WHERE NOT k.ok OR v.v > 1
"""

STATE_VALUE_INDEX_SQL = _with_panel(
    """, pairs AS (
  SELECT a.state, a.period, a.target, b.target AS earlier
  FROM long_panel a
  LEFT JOIN long_panel b
    ON b.series_id = a.series_id AND b.period = a.period - INTERVAL 1 MONTH
  WHERE a.target IS NOT NULL
),
monthly AS (
  SELECT state, period, count(earlier) AS matched,
         sum(target) FILTER (WHERE earlier IS NOT NULL) / nullif(sum(earlier), 0) - 1 AS change,
         min(period) OVER (PARTITION BY state) AS first
  FROM pairs GROUP BY state, period
)
SELECT state, period, matched, change,
       100 * product(1 + coalesce(change, 0)) OVER (PARTITION BY state ORDER BY period) AS value_index
FROM monthly WHERE change IS NOT NULL OR period = first
"""
)
