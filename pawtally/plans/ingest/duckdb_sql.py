"""DuckDB reference queries for the expected output of the ingest jobs."""

from pawtally.feeds.duckdb_sql import (
    VALIDATED_SEARCH_RECORDS,
    VALIDATED_TRENDING_RECORDS,
    LISTING_RECORDS,
    SEARCH_RECORDS,
    TRENDING_RECORDS,
    TRENDING_TIME,
)
from pawtally.plans.reports.duckdb_sql import activity, report_sql
from pawtally.plans.searches.duckdb_sql import ASCII_CASES, SEARCH_MATCHES
from pawtally.plans.staging.duckdb_sql import (
    EXCLUDE_RULE,
    UPSERT_GIF_STORE,
    UPSERT_LISTING_STORE,
    UPSERT_TRENDING_STORE,
    SEARCHED_SPECIES,
)

STAGED_WITHIN_QUOTA = f"""
{VALIDATED_SEARCH_RECORDS},
accepted AS (FROM checked WHERE reasons = ''),
requested AS (
    SELECT page_id, page.run_id, page.topic, page.fetched_at, count(pos) AS size
    FROM search_pages page LEFT JOIN accepted USING (page_id)
    WHERE page.topic IN ('cat', 'dog') AND page.rating = 'g' AND page.lang = 'en'
      AND page.page_offset < 5000
    GROUP BY ALL
),
used AS (
    FROM requested
    QUALIFY sum(size) OVER (PARTITION BY run_id, topic ORDER BY fetched_at, page_id) - size < 200
),
staged AS (SELECT *, {SEARCHED_SPECIES} AS species FROM accepted SEMI JOIN used USING (page_id))"""

GIF_SEARCH_INGEST = f"""
WITH {STAGED_WITHIN_QUOTA},
winners AS (
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY gif_id, species
                               ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
) {UPSERT_GIF_STORE}"""

GIF_RUN_AUDIT = f"""
WITH {STAGED_WITHIN_QUOTA},
added AS (
    FROM staged ANTI JOIN gif_store USING (gif_id, species)
    QUALIFY row_number() OVER (PARTITION BY gif_id, species ORDER BY fetched_at, page_id) = 1
)
SELECT run_id, topic, count(*) AS pages_used, sum(size)::BIGINT AS stage_added,
       (SELECT count(*) FROM added WHERE added.run_id = used.run_id AND added.topic = used.topic)
           AS final_added
FROM used GROUP BY run_id, topic"""

GIF_QUOTA_WASTE = f"""
WITH {STAGED_WITHIN_QUOTA}
SELECT topic, fetched_at::DATE AS fetch_day, count(*) AS pages,
       count(*) FILTER (unused) AS unused_pages, sum(if(unused, size, 0))::BIGINT AS unused_records
FROM (SELECT *, page_id NOT IN (SELECT page_id FROM used) AS unused FROM requested)
GROUP BY ALL"""

TRENDING_GIF_INGEST = f"""
WITH {VALIDATED_TRENDING_RECORDS},
winners AS (
    SELECT *, NULL::VARCHAR AS species FROM checked WHERE reasons = '' AND {EXCLUDE_RULE}
    QUALIFY row_number() OVER (PARTITION BY gif_id
                               ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
) {UPSERT_TRENDING_STORE}"""

LISTING_INGEST = f"""
WITH {LISTING_RECORDS},
winners AS (
    FROM listings
    WHERE topic IN ('cat', 'dog') AND status = 'adoptable' AND reasons = ''
      AND date_published::DATE BETWEEN '2021-01-01' AND '2021-08-23'
    QUALIFY row_number() OVER (PARTITION BY id, topic ORDER BY fetched_at DESC, record_id DESC) = 1
) {UPSERT_LISTING_STORE}"""

LISTING_STAGE_APPEND = f"""
WITH {LISTING_RECORDS}
SELECT 'stage' AS origin, stage_id AS row_id, batch_id,
       topic, id, species, age, gender, animal_id, city, date_published
FROM listing_stage
UNION ALL
SELECT 'feed', record_id, pull_id, topic, id, species, age, gender, animal_id, city, date_published
FROM listings WHERE reasons = ''"""

REFRESHED_REPORT = f"""
WITH merged_listings AS ({LISTING_INGEST}), merged_gifs AS ({GIF_SEARCH_INGEST}),
{activity("merged_listings", "merged_gifs")}
{report_sql("2021-04-01", "2021-04-08")}"""

FLAT_LISTINGS = f"""
WITH {LISTING_RECORDS}
SELECT id, species, age, gender, animal_id, city, date_published, topic, record_id
FROM (SELECT record_id FROM listing_feed) JOIN listings USING (record_id)"""

GIF_RECORDS_ARCHIVE = f"""
WITH {SEARCH_RECORDS}, {TRENDING_RECORDS}
SELECT feed, page_id, pos, topic, gif_id, slug, gif_url, raw_time,
       {TRENDING_TIME} AS trending_datetime
FROM (SELECT 'search' AS feed, * FROM search_records
      UNION ALL BY NAME
      SELECT 'trending' AS feed, * FROM trending_records)"""

SAVED_SEARCH_INGEST = f"""
WITH {SEARCH_MATCHES},
winners AS (
    FROM (SELECT * REPLACE (translate(animal_type, {ASCII_CASES}) AS topic)
          FROM listings SEMI JOIN matches USING (record_id) WHERE reasons = '')
    QUALIFY row_number() OVER (PARTITION BY id, topic ORDER BY fetched_at DESC, record_id DESC) = 1
) {UPSERT_LISTING_STORE}"""

PAGED_LISTING_COLLECTION = f"""
WITH {SEARCH_MATCHES},
weekly AS (
    SELECT record_id, date_trunc('week', fetched_at)::DATE AS week_start, reasons,
           translate(animal_type, {ASCII_CASES}) AS kind
    FROM listings
    QUALIFY row_number() OVER (PARTITION BY id, week_start
                               ORDER BY fetched_at DESC, record_id DESC) = 1
),
answers AS MATERIALIZED (
    SELECT *, page_size > 0 AND page_size::BIGINT * page_count >= row_number() OVER (
                  PARTITION BY search_id, week_start ORDER BY date_published DESC, id) AS on_page
    FROM matches JOIN weekly USING (record_id)
),
winners AS (
    FROM answers WHERE on_page AND reasons = ''
    QUALIFY row_number() OVER (PARTITION BY id, kind ORDER BY fetched_at DESC, record_id DESC) = 1
),
stored AS (SELECT id FROM winners UNION SELECT id FROM listing_store)
SELECT search_id, week_start, count(*) AS matched, count(*) FILTER (on_page) AS returned,
       count(*) FILTER (on_page AND reasons = '') AS staged_rows,
       count(*) FILTER (on_page AND record_id IN (SELECT record_id FROM winners)) AS winning_rows,
       count(*) FILTER (NOT on_page AND id NOT IN (FROM stored)) AS missed
FROM answers GROUP BY search_id, week_start"""
