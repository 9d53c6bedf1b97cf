"""DuckDB reference queries for the models' expected rows and ground truth."""

from pawtally.plans.lifecycle.duckdb_sql import FIRST_ADOPTABLE_RECORDS
from pawtally.plans.reports.duckdb_sql import SPECIES_DAYS

HELD_OUT_GIF_SPECIES = """
SELECT gif_id, min(species) AS species FROM gif_store WHERE species IN ('Cat', 'Dog')
GROUP BY gif_id HAVING count(*) = 1 AND min(trending_datetime) >= '2021-06-01'
"""

HELD_OUT_ADOPTIONS = f"""
SELECT id, (adopted_at <= fetched_at + INTERVAL 14 DAY) IS TRUE AS adopted_soon
FROM ({FIRST_ADOPTABLE_RECORDS}) WHERE fetched_at >= '2021-06-01' AND fetched_at < '2021-08-01'
"""

HELD_OUT_DAILY_LISTINGS = """
SELECT species, date_published::DATE AS day, count(*) AS actual FROM listing_store
WHERE species IN ('Cat', 'Dog') AND day BETWEEN '2021-07-27' AND '2021-08-23' GROUP BY ALL"""

MEAN_DAILY_LISTINGS_BEFORE_FORECAST = """
SELECT species, count(*) / 28 AS mean FROM listing_store
WHERE species IN ('Cat', 'Dog') AND date_published::DATE BETWEEN '2021-06-29' AND '2021-07-26'
GROUP BY species"""

DAILY_LISTINGS_AND_GIFS = f"WITH {SPECIES_DAYS} FROM species_days"

LISTING_POSITIONS = """
SELECT id, lat, lon FROM listing_feed WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
    AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)"""
