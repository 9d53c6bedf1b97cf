"""DuckDB reference queries for the results of the streaming jobs once all input is processed."""

from pawtally.feeds.duckdb_sql import (
    VALIDATED_SEARCH_RECORDS,
    LISTING_RECORDS,
    SEARCH_RECORDS,
    TRENDING_RECORDS,
)
from pawtally.plans.reports.duckdb_sql import activity, report_sql
from pawtally.plans.searches.duckdb_sql import SEARCH_MATCHES
from pawtally.plans.staging.duckdb_sql import (
    GIF_STAGE_MERGE,
    UPSERT_GIF_STORE,
    UPSERT_LISTING_STORE,
    LISTING_STAGE_MERGE,
    SEARCHED_SPECIES,
    WEEKLY_ARCHIVE_FIGURES,
)

GIF_STORE_WITH_ALL_PAGES = f"""
WITH {VALIDATED_SEARCH_RECORDS},
winners AS (
    SELECT *, {SEARCHED_SPECIES} AS species FROM checked
    WHERE topic IN ('cat', 'dog') AND rating = 'g' AND lang = 'en' AND reasons = ''
    QUALIFY row_number() OVER (PARTITION BY gif_id, topic
                               ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
) {UPSERT_GIF_STORE}"""

LISTING_STORE_WITH_ALL_RECORDS = f"""
WITH {LISTING_RECORDS},
winners AS (
    FROM listings WHERE topic IN ('cat', 'dog') AND status = 'adoptable' AND reasons = ''
    QUALIFY row_number() OVER (PARTITION BY id, topic ORDER BY fetched_at DESC, record_id DESC) = 1
) {UPSERT_LISTING_STORE}"""

REPORT_WITH_ALL_STAGED_ROWS = f"""
WITH merged_listings AS ({LISTING_STAGE_MERGE}), merged_gifs AS ({GIF_STAGE_MERGE}),
{activity("merged_listings", "merged_gifs")}
{report_sql("2021-01-01", "2021-04-18")}"""

SEARCH_ALERTS = f"""
WITH {SEARCH_MATCHES}
SELECT search_id, id, min(fetched_at) AS first_matched_at FROM matches GROUP BY ALL"""

FETCH_HEALTH = f"""
WITH {SEARCH_RECORDS}
SELECT topic, time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(hours_back) AS period_start,
       count(*) AS page_count, count(*) - count(data) AS failed_count,
       coalesce(sum(len(data)), 0)::BIGINT AS record_count
FROM (SELECT topic, fetched_at, data, unnest([0, 6, 12, 18]) AS hours_back FROM search_pages)
GROUP BY ALL"""

TRENDING_SESSIONS = f"""
WITH {TRENDING_RECORDS},
sightings AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY gif_id ORDER BY fetched_at)
                           + INTERVAL 24 HOUR AS after_absence
    FROM (SELECT DISTINCT page_id, gif_id, fetched_at FROM trending_records
          WHERE gif_id IS NOT NULL)
)
SELECT gif_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (after_absence) OVER (PARTITION BY gif_id ORDER BY fetched_at)
                    AS spell_no
      FROM sightings)
GROUP BY gif_id, spell_no"""

SEARCH_TRENDING_MATCHES = f"""
WITH {SEARCH_RECORDS}, {TRENDING_RECORDS}
SELECT hit.page_id, gif_id, topic, count(DISTINCT trend.page_id) AS trending_pages,
       min(trend.fetched_at) AS first_trending_at
FROM search_records hit JOIN trending_records trend USING (gif_id)
WHERE trend.fetched_at BETWEEN hit.fetched_at - INTERVAL 24 HOUR
                           AND hit.fetched_at + INTERVAL 24 HOUR
GROUP BY ALL"""

WEEKLY_ARCHIVE_VOLUMES = f"""
SELECT source, week_start, rows_after AS row_count, cat_count, dog_count
FROM ({WEEKLY_ARCHIVE_FIGURES}) WHERE rows_after > 0"""
