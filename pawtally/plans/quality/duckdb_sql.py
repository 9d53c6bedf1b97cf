"""DuckDB reference queries for the data quality checks."""

from pawtally.feeds.duckdb_sql import (
    VALIDATED_SEARCH_RECORDS,
    LISTING_RECORDS,
    SEARCH_RECORDS,
)
from pawtally.plans.ingest.duckdb_sql import STAGED_WITHIN_QUOTA
from pawtally.plans.reports.duckdb_sql import VOLUME_TREND_AND_SPIKES

GIF_FAILED_PAGES = f"""
WITH {SEARCH_RECORDS}
FROM (SELECT 'search' AS feed, page_id, run_id, page_offset, fetched_at,
             CASE WHEN body IS NULL THEN 'request_failed' WHEN NOT is_object THEN 'unreadable'
                  WHEN data IS NULL THEN 'no_data' WHEN len(data) = 0 THEN 'empty' END AS reason
      FROM search_pages
      UNION
      SELECT 'trending', page_id, run_id, page_offset, fetched_at,
             CASE WHEN error_text IS NOT NULL THEN 'request_failed'
                  WHEN records IS NULL THEN 'no_data' WHEN len(records) = 0 THEN 'empty' END
      FROM gif_trending_pages)
WHERE reason IS NOT NULL"""

GIF_REFETCH_PLAN = f"""
WITH {SEARCH_RECORDS}
SELECT topic, rating, lang, page_limit, page_offset,
       max(fetched_at) FILTER (data IS NULL) AS last_tried_at,
       max(fetched_at) FILTER (data IS NOT NULL) AS last_answered_at
FROM search_pages GROUP BY topic, rating, lang, page_limit, page_offset
HAVING last(data IS NULL ORDER BY fetched_at, page_id)"""

GIF_REJECTS = f"""
WITH {VALIDATED_SEARCH_RECORDS}
SELECT page_id, pos, topic, gif_id, reasons FROM checked WHERE reasons <> ''"""

GIF_REPEATED_TIME_LOSS = f"""
WITH {SEARCH_RECORDS}
SELECT topic, fetched_at::DATE AS fetch_day, count(*) AS record_count,
       count(*) FILTER (dropped AND zero) AS dropped_zero,
       count(*) FILTER (dropped AND NOT zero) AS dropped_other,
       count(*) FILTER (NOT dropped AND zero) AS kept_zero,
       count(*) FILTER (NOT dropped AND NOT zero) AS kept_other
FROM (SELECT *, count(*) OVER (PARTITION BY page_id, raw_time) > 1 AS dropped,
             raw_time IS NOT DISTINCT FROM '0000-00-00 00:00:00' AS zero
      FROM search_records)
GROUP BY ALL"""

GIF_PAGE_OVERLAP = f"""
WITH {SEARCH_RECORDS},
numbered AS (
    SELECT page_id, gif_id,
           rank() OVER (PARTITION BY gif_id, topic, run_id ORDER BY fetched_at, page_id) AS in_run,
           rank() OVER (PARTITION BY gif_id, topic ORDER BY fetched_at, page_id) AS in_topic
    FROM search_records
)
SELECT page_id, run_id, topic, count(DISTINCT gif_id) AS gif_count,
       count(DISTINCT gif_id) FILTER (in_run = 1) AS new_in_run,
       count(DISTINCT gif_id) FILTER (in_topic = 1) AS new_in_topic
FROM search_pages LEFT JOIN numbered USING (page_id) GROUP BY ALL"""

LISTING_REJECTS = f"""
WITH {LISTING_RECORDS}
SELECT record_id, topic, id, reasons FROM listings WHERE reasons <> ''"""

LISTING_FEED_PROFILE = f"""
WITH {LISTING_RECORDS}
SELECT topic, date_trunc('month', fetched_at)::DATE AS fetch_month, field,
       count(*) AS record_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length
FROM listings
UNPIVOT INCLUDE NULLS (value FOR field IN (species, age, gender, city, published_at))
GROUP BY ALL"""

LISTING_LATE_PULLS = f"""
WITH {LISTING_RECORDS}
SELECT pull_id, count(*) AS record_count, count(*) FILTER (behind > 3600e6) AS late_count,
       max(behind) // 1000000 AS max_late_seconds
FROM (SELECT pull_id, date_diff('microsecond', fetched_at, max(fetched_at) OVER earlier) AS behind
      FROM listings
      WINDOW earlier AS (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY pull_id HAVING late_count > 0"""

REPORT_GAPS = f"""
SELECT series, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count
FROM (SELECT *, sum(volume) OVER (PARTITION BY series ORDER BY day) AS so_far
      FROM ({VOLUME_TREND_AND_SPIKES}))
WHERE volume = 0 GROUP BY series, so_far"""

STALE_LISTINGS = """
SELECT id, topic, date_published, status, fetched_at AS last_fetched_at
FROM listing_store JOIN listing_feed USING (id, topic) WHERE status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, topic ORDER BY fetched_at DESC, record_id DESC) = 1
    AND status <> 'adoptable'
"""

CITY_SPELLINGS = r"""
SELECT city, first(city) OVER (PARTITION BY plain ORDER BY listings DESC, city) AS usual_city,
       listings
FROM (SELECT city, lower(trim(regexp_replace(city, '\s+', ' ', 'g'))) AS plain, count(*) AS listings
      FROM listing_store GROUP BY ALL)
WHERE plain <> '' QUALIFY city <> usual_city"""

LOAD_RECONCILIATION = f"""
WITH {STAGED_WITHIN_QUOTA}, {LISTING_RECORDS},
sightings(source, topic, record_key, place, fetched_at) AS (
    SELECT 'listing', topic, id::VARCHAR, 'feed', fetched_at FROM listings
    WHERE status = 'adoptable' AND reasons = ''
      AND date_published::DATE BETWEEN '2021-01-01' AND '2021-08-23'
    UNION ALL SELECT 'listing', topic, id::VARCHAR, 'stage', NULL FROM listing_stage
    UNION ALL SELECT 'listing', topic, id::VARCHAR, 'store', NULL FROM listing_store
    UNION ALL SELECT 'gif', topic, gif_id, 'feed', fetched_at FROM staged
    UNION ALL SELECT 'gif', topic, gif_id, 'stage', NULL FROM gif_stage
    UNION ALL SELECT 'gif', lower(species), gif_id, 'store', NULL FROM gif_store
              WHERE species IN ('Cat', 'Dog')
)
SELECT source, topic, record_key, bool_or(place = 'feed') AS due,
       bool_or(place = 'stage') AS staged, bool_or(place = 'store') AS stored,
       max(fetched_at) AS last_due_at
FROM sightings WHERE topic IN ('cat', 'dog') AND record_key IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT place) < 3"""
