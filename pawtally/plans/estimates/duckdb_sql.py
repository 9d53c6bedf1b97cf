"""DuckDB reference queries for the exact values that the sketches estimate."""

from pawtally.feeds.duckdb_sql import LISTING_RECORDS, SLUG_TERMS, TRENDING_RECORDS
from pawtally.plans.reports.duckdb_sql import activity

EXACT_DAILY_STATS = f"""
WITH {activity()}
SELECT day, source, species, count(*) AS row_count, count(DISTINCT moment) AS time_count
FROM activity WHERE species IN ('Cat', 'Dog') GROUP BY ALL"""

EXACT_LISTING_REACH = """
WITH seen AS (
    SELECT DISTINCT topic, fetched_at::DATE AS day, id FROM listing_feed WHERE id IS NOT NULL
)
SELECT topic, own.day,
       count(DISTINCT id) FILTER (own.day - seen.day < 1) AS seen_1,
       count(DISTINCT id) FILTER (own.day - seen.day < 7) AS seen_7,
       count(DISTINCT id) AS seen_28
FROM (SELECT DISTINCT topic, day FROM seen) own JOIN seen USING (topic)
WHERE own.day - seen.day BETWEEN 0 AND 27 GROUP BY ALL"""

SORTED_LISTING_AGES = f"""
WITH {LISTING_RECORDS}
SELECT topic, date_trunc('month', fetched_at)::DATE AS fetch_month,
       list_sort(list(date_diff('microsecond', date_published, fetched_at) / 3600e6)) AS hours
FROM listings WHERE status = 'adoptable' AND date_published IS NOT NULL GROUP BY ALL"""

EXACT_SLUG_TERM_COUNTS = f"""
WITH {TRENDING_RECORDS}
SELECT term, count(*) AS uses
FROM (SELECT unnest({SLUG_TERMS}) AS term FROM trending_records) GROUP BY term"""
