"""DuckDB SQL equivalents of the report jobs."""

from pawtally.feeds.duckdb_sql import SLUG_TERMS
from pawtally.plans.staging.duckdb_sql import GIF_STAGE_MERGE, LISTING_STAGE_MERGE


def days(first: str, last: str) -> str:
    """Return a subquery with one row per ``day`` from ``first`` to ``last``, inclusive."""
    return f"""(SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))::DATE
                AS day)"""


def activity(listings: str = "listing_store", gifs: str = "gif_store") -> str:
    """Return the CTEs ``activity`` (timestamped rows) and ``daily`` (the four report series)."""
    return f"""
activity AS (
    SELECT *, moment::DATE AS day
    FROM (SELECT 'listing' AS source, species, date_published AS moment FROM {listings}
          UNION ALL
          SELECT 'gif', species, trending_datetime FROM {gifs})
    WHERE moment IS NOT NULL
),
daily AS (
    SELECT day,
           count(DISTINCT moment) FILTER (source = 'listing' AND species = 'Cat') AS cat_adoption,
           count(DISTINCT moment) FILTER (source = 'listing' AND species = 'Dog') AS dog_adoption,
           count(DISTINCT moment) FILTER (source = 'gif' AND species = 'Cat') AS cat_post,
           count(DISTINCT moment) FILTER (source = 'gif' AND species = 'Dog') AS dog_post
    FROM activity WHERE species IN ('Cat', 'Dog') GROUP BY day
)"""


def report_sql(start: str, end: str) -> str:
    """Return the zero-filled report query over ``daily``; the end day's row is always zeros."""
    return f"""
SELECT day::VARCHAR AS date,
       coalesce(cat_adoption, 0) AS cat_adoption, coalesce(dog_adoption, 0) AS dog_adoption,
       coalesce(cat_post, 0) AS cat_post, coalesce(dog_post, 0) AS dog_post
FROM {days(start, end)} LEFT JOIN (FROM daily WHERE day < '{end}') USING (day)
ORDER BY day"""


DAILY_REPORT = f"WITH {activity()} {report_sql('2021-04-01', '2021-04-08')}"

DAILY_STATS_LONG = f"""
WITH {activity()}
SELECT day::VARCHAR AS trending_post_date,
       count(DISTINCT moment) FILTER (species IS NOT NULL) AS count,
       species,
       if(source = 'listing', 'adoption', 'giphy') AS search_type
FROM activity WHERE day BETWEEN '2021-01-01' AND '2021-04-17'
GROUP BY day, species, source ORDER BY day"""

CITY_DAILY_REPORT = f"""
WITH counts AS (
    SELECT city, date_published::DATE AS day,
           count(DISTINCT date_published) FILTER (species = 'Cat') AS cats,
           count(DISTINCT date_published) FILTER (species = 'Dog') AS dogs
    FROM listing_store
    WHERE species IN ('Cat', 'Dog') AND day BETWEEN '2021-01-01' AND '2021-04-17'
    GROUP BY ALL
),
grid AS (
    SELECT city, DATE '2021-01-01' + unnest(range(108))::INT AS day
    FROM (SELECT DISTINCT city FROM counts)
)
SELECT grid.city, grid.day, coalesce(cats, 0) AS cat_adoption, coalesce(dogs, 0) AS dog_adoption
FROM grid
LEFT JOIN counts ON grid.city IS NOT DISTINCT FROM counts.city AND grid.day = counts.day"""

REPORT_UNDERCOUNT = f"""
WITH {activity()}
SELECT day, source, species, count(*) AS row_count, count(DISTINCT moment) AS time_count,
       row_count - time_count AS hidden, max(tie) AS largest_tie
FROM (SELECT *, count(*) OVER (PARTITION BY source, species, moment) AS tie FROM activity)
WHERE species IS NOT NULL GROUP BY day, source, species"""

_DATA_LINES = r"""
data_lines AS (
    SELECT file_id, line_no, fields[1] AS label,
           fields[2]::BIGINT AS cat_adoption, fields[3]::BIGINT AS dog_adoption,
           fields[4]::BIGINT AS cat_post, fields[5]::BIGINT AS dog_post
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM report_lines)
    WHERE len(fields) = 5 AND fields[1] <> ''
      AND list_bool_and([regexp_full_match(field, '[0-9]{1,9}') FOR field IN fields[2:]])
)"""

CHART_SERIES = f"""
WITH {_DATA_LINES}
SELECT file_id, line_no, label AS date, series, if(series LIKE '%post', 'bar', 'line') AS kind,
       value, if(series = 'cat_post', dog_bar, 0) AS bottom, bottom + value AS top
FROM (SELECT *, dog_post AS dog_bar FROM data_lines)
UNPIVOT (value FOR series IN (cat_adoption, dog_adoption, cat_post, dog_post))"""

REPORT_CSV_IMPORT = rf"""
WITH {_DATA_LINES},
dated AS (
    SELECT *, string_split(label, '/') AS parts,
           try_cast(CASE
               WHEN label LIKE '0000%' THEN NULL
               WHEN regexp_full_match(label, '\d\d\d\d(-\d\d-|/\d\d/)\d\d') THEN label
               WHEN regexp_full_match(label, '\d\d?/\d\d?/\d\d')
                   THEN concat('20', parts[3], '-', parts[1], '-', parts[2])
           END AS DATE) AS date
    FROM data_lines
)
SELECT file_id, date, line_no, cat_adoption, dog_adoption, cat_post, dog_post
FROM dated WHERE date IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, date)"""

REPORT_DAY_GROUPS = f"""
WITH {activity()}
SELECT cat_adoption, dog_adoption, count(*) AS day_count,
       string_agg(date, ',' ORDER BY date) AS dates,
       string_agg(cat_post::VARCHAR, ',' ORDER BY date) AS cat_posts,
       string_agg(dog_post::VARCHAR, ',' ORDER BY date) AS dog_posts
FROM ({report_sql("2021-01-01", "2021-04-18")}) GROUP BY cat_adoption, dog_adoption"""

LISTING_DAILY_VOLUME = """
SELECT topic, strftime(date_published, '%Y-%m-%d') AS date, count(species) AS daily_vol
FROM listing_store GROUP BY ALL"""

GIF_DAILY_VOLUME = """
SELECT strftime(trending_datetime, '%Y-%m-%d') AS date, count(*) AS daily_vol
FROM trending_store GROUP BY ALL"""

_TOPIC_DAYS = f"""
topic_days AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY date)::INT AS pair_no
    FROM ({LISTING_DAILY_VOLUME}) WHERE date BETWEEN '2021-01-01' AND '2021-04-17'
),
cats AS (FROM topic_days WHERE topic = 'cat'),
dogs AS (FROM topic_days WHERE topic = 'dog')"""

SPECIES_COMPARISON = f"""
WITH {_TOPIC_DAYS}
SELECT date, cats.daily_vol AS cat_adoption, dogs.daily_vol AS dog_adoption
FROM cats JOIN dogs USING (date)"""

SPECIES_POSITIONAL_PAIRS = f"""
WITH {_TOPIC_DAYS}
SELECT pair_no, cats.date AS cat_date, cats.daily_vol AS cat_adoption,
       dogs.date AS dog_date, dogs.daily_vol AS dog_adoption
FROM cats JOIN dogs USING (pair_no)"""

GIF_SPECIES_OVERLAP = """
SELECT trend_day, count(*) FILTER (found = ['Cat']) AS cat_only,
       count(*) FILTER (found = ['Dog']) AS dog_only,
       count(*) FILTER (len(found) = 2) AS both_species
FROM (SELECT min(trending_datetime)::DATE AS trend_day, list(species) AS found
      FROM gif_store WHERE species IN ('Cat', 'Dog') GROUP BY gif_id)
GROUP BY trend_day"""

VOLUME_ROLLUP = f"""
WITH {activity()}
SELECT CASE grouping(week, month) WHEN 1 THEN 'week' WHEN 2 THEN 'month' ELSE 'all' END AS grain,
       coalesce(week, month)::DATE AS period_start,
       coalesce(sum(cat_adoption), 0)::BIGINT AS cat_adoption,
       coalesce(sum(dog_adoption), 0)::BIGINT AS dog_adoption,
       coalesce(sum(cat_post), 0)::BIGINT AS cat_post,
       coalesce(sum(dog_post), 0)::BIGINT AS dog_post
FROM (SELECT *, date_trunc('week', day) AS week, date_trunc('month', day) AS month FROM daily)
GROUP BY GROUPING SETS (week, month, ())"""

VOLUME_TREND_AND_SPIKES = f"""
WITH {activity()}
SELECT series, date::DATE AS day, volume,
       avg(volume) OVER (days ROWS 6 PRECEDING) AS mean_7,
       avg(volume) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline,
       baseline > 0 AND volume > 2 * baseline AS is_spike
FROM ({report_sql("2020-11-01", "2021-08-24")})
UNPIVOT (volume FOR series IN (cat_adoption, dog_adoption, cat_post, dog_post))
WINDOW days AS (PARTITION BY series ORDER BY date)
QUALIFY date BETWEEN '2021-01-01' AND '2021-08-23'"""

# The species_days CTE holds zero-filled daily listing and GIF counts per species from late 2020.
SPECIES_DAYS = f"""
{activity()},
filled AS ({report_sql("2020-11-01", "2021-08-24")}),
species_days AS (
    SELECT 'Cat' AS species, date::DATE AS day, cat_adoption AS listings, cat_post AS gifs
    FROM filled
    UNION ALL
    SELECT 'Dog', date::DATE, dog_adoption, dog_post FROM filled
)"""

GIF_LISTING_LAG_CORRELATION = f"""
WITH {SPECIES_DAYS},
in_range AS (FROM species_days WHERE day BETWEEN '2021-01-01' AND '2021-08-23')
SELECT species, (later.day - own.day)::INT AS lag_days, count(*) AS pair_count,
       CASE WHEN count(DISTINCT own.gifs) > 1 AND count(DISTINCT later.listings) > 1
            THEN corr(own.gifs, later.listings) END AS correlation
FROM in_range own JOIN in_range later USING (species)
WHERE abs(later.day - own.day) <= 14 GROUP BY species, lag_days"""

LISTING_MIX = """
SELECT *, listings / sum(listings) OVER (PARTITION BY topic, month_start, breakdown) AS share
FROM (SELECT topic, date_trunc('month', date_published)::DATE AS month_start,
             ['age_gender', 'age', 'gender', 'total'][grouping(age, gender) + 1] AS breakdown,
             age, gender, count(*) AS listings
      FROM listing_store WHERE date_published IS NOT NULL
      GROUP BY topic, month_start, CUBE (age, gender))"""

TOP_CITIES_MONTHLY = """
WITH monthly AS (
    SELECT topic, date_trunc('month', date_published)::DATE AS month_start, city,
           count(*) AS listings
    FROM listing_store WHERE date_published IS NOT NULL AND city <> '' GROUP BY ALL
)
SELECT own.topic, own.month_start,
       row_number() OVER (PARTITION BY own.topic, own.month_start
                          ORDER BY own.listings DESC, own.city)::INT AS city_rank,
       own.city, own.listings, coalesce(earlier.listings, 0) AS previous_listings
FROM monthly own LEFT JOIN monthly earlier
  ON (earlier.topic, earlier.city) = (own.topic, own.city)
 AND earlier.month_start = own.month_start - INTERVAL 1 MONTH
QUALIFY city_rank <= 10"""

TOP_SLUG_TERMS_WEEKLY = f"""
SELECT species, week_start,
       row_number() OVER (PARTITION BY species, week_start ORDER BY count(*) DESC, term)::INT
           AS term_rank,
       term, count(*) AS gif_count
FROM (SELECT species, date_trunc('week', trending_datetime)::DATE AS week_start,
             unnest({SLUG_TERMS}) AS term
      FROM gif_store WHERE trending_datetime IS NOT NULL)
GROUP BY species, week_start, term QUALIFY term_rank <= 10"""

GIF_LISTING_RESPONSE = """
WITH gifs AS (FROM gif_store WHERE trending_datetime IS NOT NULL),
counted AS (
    SELECT gif_id, gifs.species, trending_datetime,
           count(*) FILTER (date_published < trending_datetime) AS listings_before,
           count(*) FILTER (date_published >= trending_datetime) AS listings_after
    FROM gifs LEFT JOIN listing_store listing
      ON listing.species = gifs.species
     AND date_published >= trending_datetime - INTERVAL 72 HOUR
     AND date_published < trending_datetime + INTERVAL 72 HOUR
    GROUP BY ALL
)
SELECT counted.*, date_published AS next_published
FROM counted ASOF LEFT JOIN (FROM listing_store WHERE date_published IS NOT NULL) listing
  ON listing.species = counted.species AND trending_datetime <= date_published"""

REPORT_RESTATEMENT = f"""
WITH merged_listings AS ({LISTING_STAGE_MERGE}), merged_gifs AS ({GIF_STAGE_MERGE})
SELECT day, source, species,
       count(DISTINCT moment) FILTER (NOT merged) AS old_count,
       count(DISTINCT moment) FILTER (merged) AS new_count
FROM ((WITH {activity()} SELECT *, false AS merged FROM activity)
      UNION ALL
      (WITH {activity("merged_listings", "merged_gifs")} SELECT *, true FROM activity))
WHERE species IN ('Cat', 'Dog') GROUP BY day, source, species HAVING old_count <> new_count"""

DASHBOARD_EXTRACT = """
WITH latest AS (
    SELECT id, status, lat, lon FROM listing_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
),
stored AS (
    SELECT *, 'listing' AS source, id::VARCHAR AS record_key, date_published AS event_time
    FROM listing_store LEFT JOIN latest USING (id)
    UNION ALL BY NAME
    SELECT *, 'gif' AS source, gif_id AS record_key, trending_datetime AS event_time FROM gif_store
)
SELECT source, record_key, topic, species, event_time, event_time::DATE AS day,
       age, gender, city, status, lat, lon, slug, gif_url,
       if(species IN ('Cat', 'Dog') AND event_time IS NOT NULL AND row_number() OVER (
              PARTITION BY source, species, event_time ORDER BY record_key, topic) = 1, 1, 0)
           AS report_weight
FROM stored"""
