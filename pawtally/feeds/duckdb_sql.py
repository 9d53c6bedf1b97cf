"""The feeds' rules in DuckDB's SQL, as common table expressions for the jobs' own statements.

Each job package has a module like this one. Its statements say in the plainest way what the jobs
return, with no regard for scale, and the tests compare the jobs with them.
"""

# search_pages: distinct pages with is_object and data. search_records: their records.
SEARCH_RECORDS = r"""
search_pages AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
           CASE WHEN is_object THEN
               CASE WHEN json_type(body, '$.data') = 'ARRAY'
                    THEN json_extract(body, '$.data[*]') END
           END AS data
    FROM (SELECT DISTINCT * FROM gif_search_pages)
),
search_records AS (
    SELECT * EXCLUDE (record),
           record ->> '$.id' AS gif_id,
           record ->> '$.slug' AS slug,
           record ->> '$.bitly_gif_url' AS gif_url,
           record ->> '$.trending_datetime' AS raw_time
    FROM (SELECT page_id, run_id, topic, rating, lang, page_offset, fetched_at,
                 unnest(range(len(data)))::INT AS pos, unnest(data) AS record
          FROM search_pages)
)"""

TRENDING_RECORDS = """
trending_records AS (
    SELECT page_id, fetched_at, pos, record.id AS gif_id, record.slug AS slug,
           record.bitly_gif_url AS gif_url, record.trending_datetime AS raw_time
    FROM (SELECT page_id, fetched_at,
                 unnest(range(len(records)))::INT AS pos, unnest(records) AS record
          FROM (SELECT DISTINCT * FROM gif_trending_pages WHERE error_text IS NULL))
)"""

TRENDING_TIME = r"""
CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
          AND raw_time NOT LIKE '0000%'
     THEN try_cast(raw_time AS TIMESTAMP) END"""

# checked: the records that survive the repeated-time rule, with their time and their faults.
_VALIDATION_CTE = f"""
checked AS (
    SELECT *, {TRENDING_TIME} AS trending_datetime,
           concat_ws(',',
               CASE WHEN gif_id IS NULL THEN 'null_id' END,
               CASE WHEN length(gif_id) > 255 THEN 'long_id' END,
               CASE WHEN length(slug) > 255 THEN 'long_slug' END,
               CASE WHEN length(gif_url) > 255 THEN 'long_url' END,
               CASE WHEN raw_time IS NOT NULL AND trending_datetime IS NULL THEN 'bad_time' END
           ) AS reasons
    FROM unchecked
    QUALIFY count(*) OVER (PARTITION BY page_id, raw_time) = 1
)"""
VALIDATED_SEARCH_RECORDS = (
    f"{SEARCH_RECORDS}, unchecked AS (FROM search_records), {_VALIDATION_CTE}"
)
VALIDATED_TRENDING_RECORDS = (
    f"{TRENDING_RECORDS}, unchecked AS (FROM trending_records), {_VALIDATION_CTE}"
)

SLUG_TERMS = """
list_distinct(list_filter(string_split(slug, '-'),
                          lambda piece: piece <> '' AND piece IS DISTINCT FROM gif_id))"""

# listings: distinct feed records with their city, their publication time and their faults.
LISTING_RECORDS = r"""
listings AS (
    SELECT *, contact.address.city AS city,
           CASE WHEN published_at NOT LIKE '0000%' AND regexp_full_match(published_at,
                         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:?\d\d)?')
                THEN try_cast(published_at[:19] AS TIMESTAMP) END AS date_published,
           concat_ws(',',
               CASE WHEN id IS NULL THEN 'null_id' END,
               CASE WHEN length(species) > 4 THEN 'long_species' END,
               CASE WHEN length(age) > 10 THEN 'long_age' END,
               CASE WHEN length(gender) > 6 THEN 'long_gender' END,
               CASE WHEN published_at IS NOT NULL AND date_published IS NULL THEN 'bad_time' END
           ) AS reasons
    FROM (SELECT DISTINCT * FROM listing_feed)
)"""
