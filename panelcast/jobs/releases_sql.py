"""Reference SQL for the release-feed jobs (DuckDB, tables as views)."""

from panelcast.jobs.panel_sql import LONG_PANEL_CTE

# Valid postings: padded key, month start of a yyyy-MM or real yyyy-MM-dd
# period, NaN read as null; a posting is valid with a period and a value.
VALID_POSTINGS_CTE = r"""
norm AS (
  SELECT *,
         CASE WHEN length(trim(zip, ' ')) >= 5 THEN trim(zip, ' ')
              ELSE lpad(trim(zip, ' '), 5, '0') END AS series_id,
         coalesce(try_strptime(period, '%Y-%m'),
                  date_trunc('month', try_strptime(period, '%Y-%m-%d')))::DATE AS period_start,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS clean_value
  FROM value_releases
),
valid AS (
  SELECT * FROM norm WHERE period_start IS NOT NULL AND clean_value IS NOT NULL
)
"""

RELEASE_DEDUP_SQL = r"""
SELECT posting_id, any_value(region_id) AS region_id, any_value(zip) AS zip,
       any_value(state) AS state, any_value(city) AS city, any_value(period) AS period,
       any_value(value) AS value, any_value(revision) AS revision,
       any_value(published_at) AS published_at, min(received_at) AS received_at
FROM value_releases GROUP BY posting_id
"""

RELEASE_QUARANTINE_SQL = r"""
SELECT posting_id, received_at, zip, period, value,
       CASE WHEN NOT coalesce(regexp_full_match(trim(zip, ' '), '[0-9]{1,5}'), false) THEN 'bad_zip'
            WHEN coalesce(try_strptime(period, '%Y-%m'), try_strptime(period, '%Y-%m-%d')) IS NULL
              THEN 'bad_period'
            WHEN value IS NULL OR isnan(value) THEN 'no_value' END AS reason
FROM value_releases
WHERE NOT coalesce(regexp_full_match(trim(zip, ' '), '[0-9]{1,5}'), false)
   OR coalesce(try_strptime(period, '%Y-%m'), try_strptime(period, '%Y-%m-%d')) IS NULL
   OR value IS NULL OR isnan(value)
"""

RELEASE_LATEST_VALUES_SQL = "WITH " + VALID_POSTINGS_CTE + r"""
SELECT series_id, period_start AS period,
       arg_max(clean_value, (published_at, posting_id)) AS value,
       arg_max(posting_id, (published_at, posting_id)) AS posting_id,
       max(published_at) AS published_at,
       arg_max(revision, (published_at, posting_id)) AS revision,
       count(DISTINCT posting_id) AS postings
FROM valid GROUP BY 1, 2
"""

RELEASE_REVISION_STATS_SQL = "WITH " + VALID_POSTINGS_CTE + r"""
, pairs AS (
  SELECT series_id, period_start AS period,
         arg_min(clean_value, (published_at, posting_id)) AS first,
         arg_max(clean_value, (published_at, posting_id)) AS last
  FROM valid GROUP BY 1, 2
)
SELECT period, count(*) AS pairs, count(*) FILTER (WHERE last <> first) AS revised,
       avg(CASE WHEN first <> 0 THEN abs(last - first) / abs(first) END) AS mean_rel_change,
       max(CASE WHEN first <> 0 THEN abs(last - first) / abs(first) END) AS max_rel_change
FROM pairs GROUP BY period
"""

LATE_RELEASE_ROWS_SQL = r"""
WITH p AS (
  SELECT posting_id, any_value(zip) AS zip, any_value(period) AS period,
         any_value(published_at) AS published_at, min(received_at) AS arrival
  FROM value_releases GROUP BY posting_id
)
SELECT posting_id, zip, period, published_at, arrival,
       (epoch_us(arrival) - epoch_us(published_at)) / 3600000000.0 AS delay_hours
FROM p WHERE epoch_us(arrival) - epoch_us(published_at) > 86400000000
"""

RELEASE_COMPLETENESS_SQL = r"""
WITH p AS (
  SELECT posting_id, any_value(published_at) AS published_at, any_value(zip) AS zip,
         any_value(revision) AS revision
  FROM value_releases GROUP BY posting_id
)
SELECT date_trunc('month', timezone('UTC', published_at))::DATE AS release_month,
       count(*) AS postings,
       count(DISTINCT CASE WHEN length(trim(zip, ' ')) >= 5 THEN trim(zip, ' ')
                           ELSE lpad(trim(zip, ' '), 5, '0') END) AS series,
       count(*) FILTER (WHERE revision = 0) AS first_postings,
       count(*) FILTER (WHERE revision > 0) AS revisions
FROM p GROUP BY 1
"""

NEW_REGIONS_SQL = "WITH " + VALID_POSTINGS_CTE + r"""
, snap AS (
  SELECT DISTINCT CASE WHEN length(trim(region_name, ' ')) >= 5 THEN trim(region_name, ' ')
                       ELSE lpad(trim(region_name, ' '), 5, '0') END AS series_id
  FROM home_values_wide
)
SELECT series_id, min(period_start) AS first_period, min(published_at) AS first_published,
       count(DISTINCT posting_id) AS postings
FROM valid WHERE series_id NOT IN (SELECT series_id FROM snap) GROUP BY 1
"""

# The newest valid posting of each (series, month), as the streaming upsert keeps it.
STREAM_RELEASE_UPSERT_SQL = "WITH " + VALID_POSTINGS_CTE + r"""
SELECT series_id, period_start AS period,
       arg_max(clean_value, (published_at, posting_id)) AS value,
       arg_max(posting_id, (published_at, posting_id)) AS posting_id,
       max(published_at) AS published_at,
       arg_max(revision, (published_at, posting_id)) AS revision
FROM valid GROUP BY 1, 2
"""

# Postings counted once, when their first arrival is within 7 days of publication.
STREAM_RELEASE_COUNTS_BY_STATE_SQL = r"""
WITH p AS (
  SELECT posting_id, any_value(state) AS state, any_value(zip) AS zip,
         any_value(published_at) AS published_at, min(received_at) AS arrival
  FROM value_releases GROUP BY posting_id
)
SELECT upper(trim(state, ' ')) AS state, timezone('UTC', published_at)::DATE AS day,
       count(*) AS postings,
       count(DISTINCT CASE WHEN length(trim(zip, ' ')) >= 5 THEN trim(zip, ' ')
                           ELSE lpad(trim(zip, ' '), 5, '0') END) AS series
FROM p WHERE epoch_us(arrival) - epoch_us(published_at) <= 7 * 86400000000
GROUP BY 1, 2
"""

# First valid posting (by arrival, then posting id) of series absent from the snapshot.
STREAM_NEW_REGIONS_SQL = "WITH " + VALID_POSTINGS_CTE + r"""
, snap AS (
  SELECT DISTINCT CASE WHEN length(trim(region_name, ' ')) >= 5 THEN trim(region_name, ' ')
                       ELSE lpad(trim(region_name, ' '), 5, '0') END AS series_id
  FROM home_values_wide
)
SELECT series_id, min(received_at) AS first_received,
       arg_min(posting_id, (received_at, posting_id)) AS posting_id
FROM valid WHERE series_id NOT IN (SELECT series_id FROM snap) GROUP BY 1
"""

# For each instant at which postings of a month arrived, the newest posting by then.
PANEL_VERSIONS_SQL = "WITH " + LONG_PANEL_CTE.rstrip() + ",\n" + VALID_POSTINGS_CTE + """
, postings AS (
  SELECT series_id, period_start AS period, posting_id, any_value(clean_value) AS value,
         any_value(published_at) AS published_at, min(received_at) AS arrival
  FROM valid GROUP BY ALL
),
moments AS (
  SELECT t.series_id, t.period, t.arrival,
         arg_max(p.value, (p.published_at, p.posting_id)) AS value,
         arg_max(p.posting_id, (p.published_at, p.posting_id)) AS posting_id
  FROM (SELECT DISTINCT series_id, period, arrival FROM postings) t
  JOIN postings p ON p.series_id = t.series_id AND p.period = t.period AND p.arrival <= t.arrival
  GROUP BY ALL
  UNION ALL
  SELECT series_id, period, NULL, target, NULL FROM long_panel WHERE target IS NOT NULL
),
changes AS (
  SELECT * FROM moments
  WINDOW w AS (PARTITION BY series_id, period ORDER BY arrival NULLS FIRST)
  QUALIFY lag(value) OVER w IS DISTINCT FROM value
)
SELECT series_id, period, row_number() OVER w AS version, value, arrival AS valid_from,
       lead(arrival) OVER w AS valid_to, posting_id
FROM changes WINDOW w AS (PARTITION BY series_id, period ORDER BY arrival NULLS FIRST)
"""
