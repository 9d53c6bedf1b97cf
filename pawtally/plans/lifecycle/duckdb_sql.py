"""DuckDB SQL equivalents of the lifecycle jobs."""

from pawtally.feeds.duckdb_sql import LISTING_RECORDS, SEARCH_RECORDS
from pawtally.plans.reports.duckdb_sql import days

LISTING_HISTORY = f"""
WITH {LISTING_RECORDS},
compared AS (
    SELECT *, [species, age, gender, city, status, published_at] AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetched_at, record_id)
               AS changed
    FROM listings WHERE id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY id ORDER BY fetched_at, record_id)
                  AS version_no
    FROM compared
)
SELECT id, version_no, species, age, gender, city, status, published_at,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY id, version_no, species, age, gender, city, status, published_at"""

ADOPTABLE_STOCK_DAILY = f"""
WITH stays AS (
    SELECT topic, min(fetched_at)::DATE AS first_day, max(fetched_at)::DATE AS last_day
    FROM listing_feed WHERE id IS NOT NULL AND status = 'adoptable' GROUP BY topic, id
),
grid AS (SELECT unnest(['cat', 'dog']) AS topic, day FROM {days("2021-01-01", "2021-08-23")})
SELECT grid.topic, day, count(first_day) AS on_offer,
       count(*) FILTER (day = first_day) AS arrived, count(*) FILTER (day = last_day) AS departed
FROM grid LEFT JOIN stays ON stays.topic = grid.topic AND day BETWEEN first_day AND last_day
GROUP BY ALL"""

REPORT_COMPLETENESS = f"""
WITH {LISTING_RECORDS}
SELECT topic, day, count(*) AS listings, count(*) FILTER (delay <= 1) AS within_1,
       count(*) FILTER (delay <= 3) AS within_3, count(*) FILTER (delay <= 7) AS within_7
FROM (SELECT topic, date_published::DATE AS day, fetched_at::DATE - day AS delay
      FROM listings WHERE id IS NOT NULL AND date_published IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY fetched_at, record_id) = 1)
GROUP BY ALL"""

# Each listing's first adoptable record, with the earliest subsequent fetch with adopted status.
FIRST_ADOPTABLE_RECORDS = """
SELECT offer.id, offer.topic, offer.age, offer.fetched_at, min(later.fetched_at) AS adopted_at
FROM (FROM listing_feed WHERE id IS NOT NULL AND status = 'adoptable'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, record_id) = 1) offer
LEFT JOIN listing_feed later
  ON later.id = offer.id AND later.status = 'adopted' AND later.fetched_at > offer.fetched_at
GROUP BY ALL"""

LISTING_DAYS_TO_ADOPTION = f"""
SELECT topic, age, count(*) AS listings, count(wait) AS adopted,
       avg(wait) AS mean_days, median(wait) AS median_days
FROM (SELECT *, adopted_at::DATE - fetched_at::DATE AS wait FROM ({FIRST_ADOPTABLE_RECORDS})) GROUP BY ALL"""

ADOPTION_SURVIVAL = f"""
WITH waits AS (
    SELECT topic, adopted_at IS NOT NULL AS was_adopted,
           (coalesce(adopted_at, (SELECT max(fetched_at) FROM listing_feed WHERE id = offer.id))
                ::DATE - fetched_at::DATE)::INT AS wait
    FROM ({FIRST_ADOPTABLE_RECORDS}) offer
)
SELECT *, product(1 - adopted / at_risk) OVER (PARTITION BY topic ORDER BY days) AS still_waiting
FROM (SELECT topic, days, count(*) AS at_risk,
             count(*) FILTER (was_adopted AND wait = days) AS adopted
      FROM (SELECT DISTINCT topic, wait AS days FROM waits WHERE was_adopted)
      JOIN waits USING (topic) WHERE wait >= days GROUP BY ALL)"""

# Map each ID to its smallest reachable ID. Expects ``ids`` and bidirectional ``links`` CTEs.
_CONNECTED_COMPONENTS = """
reach (origin, node) AS (
    SELECT node, node FROM ids
    UNION
    SELECT origin, b FROM reach JOIN links ON a = node
),
groups AS (
    SELECT origin, min(node) AS group_id, count(*) AS group_size
    FROM reach SEMI JOIN ids USING (node) GROUP BY origin
)"""

RELISTING_GROUPS = f"""
WITH RECURSIVE pairs AS (
    SELECT id, animal_id FROM listing_feed WHERE id IS NOT NULL
    UNION SELECT id, animal_id FROM listing_store
),
ids AS (SELECT DISTINCT id AS node FROM pairs),
links AS (SELECT id AS a, animal_id AS b FROM pairs UNION SELECT animal_id, id FROM pairs),
{_CONNECTED_COMPONENTS}
SELECT origin AS id, group_id, group_size FROM groups"""

ANIMAL_DAILY_VOLUME = f"""
SELECT topic, day, count(*) AS listings, count(*) FILTER (is_first) AS new_animals
FROM (SELECT topic, date_published::DATE AS day,
             row_number() OVER (PARTITION BY group_id, topic ORDER BY date_published) = 1
                 AS is_first
      FROM listing_store JOIN ({RELISTING_GROUPS}) USING (id) WHERE date_published IS NOT NULL)
GROUP BY ALL"""

GIF_ALIAS_GROUPS = f"""
WITH RECURSIVE {SEARCH_RECORDS},
uses AS (
    FROM (SELECT gif_id, gif_url FROM search_records
          UNION SELECT gif_id, gif_url FROM gif_stage
          UNION SELECT gif_id, gif_url FROM gif_store)
    WHERE gif_id IS NOT NULL
),
ids AS (SELECT DISTINCT gif_id AS node FROM uses),
links AS (
    SELECT one.gif_id AS a, other.gif_id AS b
    FROM uses one JOIN uses other USING (gif_url) WHERE gif_url <> ''
),
{_CONNECTED_COMPONENTS}
SELECT origin AS gif_id, group_id, group_size FROM groups"""
