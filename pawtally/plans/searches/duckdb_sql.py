"""DuckDB SQL equivalents of the search jobs."""

from pawtally.feeds.duckdb_sql import (
    LISTING_RECORDS,
    SEARCH_RECORDS,
    SLUG_TERMS,
    TRENDING_TIME,
)

ASCII_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

GIF_SEARCH_RESULTS = f"""
WITH {SEARCH_RECORDS},
latest AS (
    SELECT *, {TRENDING_TIME} AS trending_datetime
    FROM search_records WHERE rating = 'g' AND lang = 'en' AND gif_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gif_id
                               ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY term
                                 ORDER BY trending_datetime DESC NULLS LAST, gif_id) - 1 AS number
    FROM (SELECT *, unnest(['cat', 'dog']) AS term FROM latest)
    WHERE contains(translate(slug, {ASCII_CASES}), term)
)
SELECT term, (number // 100 * 100)::INT AS page_offset, (number % 100)::INT AS pos,
       gif_id, slug, trending_datetime
FROM numbered WHERE number < 5000"""

# matches: every pair of a feed record and a saved search that it satisfies.
SEARCH_MATCHES = f"""
{LISTING_RECORDS},
placed AS MATERIALIZED (
    FROM listings WHERE id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
),
areas AS MATERIALIZED (FROM listing_searches WHERE abs(lat) <= 90 AND abs(lon) <= 180),
matches AS (
    SELECT search_id, page_size, page_count, id, fetched_at, record_id, date_published,
           2 * 3958.8 * asin(sqrt(least(1,
               sin(radians(placed.lat - areas.lat) / 2) ^ 2
               + cos(radians(areas.lat)) * cos(radians(placed.lat))
                 * sin(radians(placed.lon - areas.lon) / 2) ^ 2))) AS distance_miles
    FROM placed JOIN areas
      ON translate(placed.animal_type, {ASCII_CASES})
         = translate(areas.animal_type, {ASCII_CASES})
     AND placed.status = areas.status
    WHERE date_published >= after_date AND date_published < before_date AND distance_miles <= miles
)"""

LISTING_SEARCH_RESULTS = f"""
WITH {SEARCH_MATCHES},
latest AS (
    FROM listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY date_published DESC, id) - 1
                  AS number
    FROM matches SEMI JOIN latest USING (record_id) WHERE page_size > 0
)
SELECT search_id, (number // page_size + 1)::INT AS page_no, (number % page_size + 1)::INT AS pos,
       id, distance_miles
FROM numbered WHERE page_no <= page_count"""

SEARCH_AREA_DAILY_VOLUME = f"""
WITH {SEARCH_MATCHES}
SELECT search_id, day, count(*) AS listings,
       (sum(count(*)) OVER (PARTITION BY search_id ORDER BY day))::BIGINT AS running_total
FROM (SELECT *, date_published::DATE AS day FROM matches
      QUALIFY row_number() OVER (PARTITION BY search_id, id
                                 ORDER BY fetched_at DESC, record_id DESC) = 1)
GROUP BY search_id, day"""

SEARCH_COVER_PLAN = f"""
WITH RECURSIVE {SEARCH_MATCHES},
covers AS MATERIALIZED (SELECT id, list(DISTINCT search_id) AS searches FROM matches GROUP BY id),
plan (round_no, chosen, new_listings, covered_listings) AS (
    SELECT 0, []::BIGINT[], 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT round_no + 1, list_append(chosen, search_id), count(*), covered_listings + count(*)
    FROM (SELECT plan.*, unnest(searches) AS search_id
          FROM plan JOIN covers ON NOT list_has_any(searches, chosen) WHERE round_no < 10)
    GROUP BY round_no, chosen, covered_listings, search_id
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, search_id) = 1
)
SELECT round_no, chosen[-1] AS search_id, new_listings, covered_listings
FROM plan WHERE round_no > 0"""

CATALOG_TERM_PAGES = f"""
WITH terms AS (
    SELECT DISTINCT translate(word, {ASCII_CASES}) AS term
    FROM (SELECT unnest({SLUG_TERMS}) AS word FROM gif_store)
),
gifs AS MATERIALIZED (
    SELECT *, translate(slug, {ASCII_CASES}) AS lowered FROM gif_catalog WHERE gif_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gif_id ORDER BY entry_id DESC) = 1
),
numbered AS (
    SELECT term, gif_id, count(*) OVER (PARTITION BY term) AS total,
           row_number() OVER (PARTITION BY term
                              ORDER BY trending_datetime DESC NULLS LAST, gif_id) - 1 AS number
    FROM terms JOIN gifs ON contains(lowered, term)
)
SELECT term, coalesce(number // 100 * 100, 0) AS page_offset, count(gif_id) AS gif_count,
       coalesce(total, 0) AS total_count,
       arg_min(gif_id, number) AS first_gif_id, arg_max(gif_id, number) AS last_gif_id
FROM terms LEFT JOIN numbered USING (term) GROUP BY ALL"""

SEARCH_RADIUS_PLAN = f"""
WITH kept AS MATERIALIZED (
    FROM listing_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
        AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
),
sites AS (
    SELECT min(id) AS site_id, unnest(['cat', 'dog']) AS animal_type, lat, lon
    FROM kept GROUP BY lat, lon
),
offered AS (
    SELECT translate(animal_type, {ASCII_CASES}) AS animal_type, lat AS to_lat, lon AS to_lon
    FROM kept WHERE status = 'adoptable'
),
pairs AS (
    SELECT sites.*,
           CASE WHEN to_lat IS NOT NULL THEN 2 * 3958.8 * asin(sqrt(least(1,
               sin(radians(to_lat - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(to_lat)) * sin(radians(to_lon - lon) / 2) ^ 2)))
           END AS miles
    FROM sites LEFT JOIN offered USING (animal_type)
)
SELECT site_id, animal_type, lat, lon, count(*) FILTER (miles <= 10) AS within_10,
       count(*) FILTER (miles <= 50) AS within_50, min(miles, 20)[20] AS miles_needed
FROM pairs GROUP BY ALL"""
