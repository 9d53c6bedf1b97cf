"""DuckDB SQL equivalents of the staging jobs."""

SEARCHED_SPECIES = "CASE topic WHEN 'cat' THEN 'Cat' WHEN 'dog' THEN 'Dog' END"
_SUFFIX_RULE = "(contains(slug, 'cat') OR ends_with(slug, 'dog'))"
EXCLUDE_RULE = (
    "(contains(slug, 'cat') OR (contains(slug, 'dog') AND NOT contains(slug, 'dogg')))"
)

# The next three queries each upsert the ``winners`` CTE (one row per key) into a final table.
UPSERT_LISTING_STORE = """
SELECT id, topic, species, age, gender, animal_id, city, date_published FROM winners
UNION ALL BY NAME
FROM listing_store ANTI JOIN winners USING (id, topic)"""

UPSERT_GIF_STORE = """
SELECT gif_id, slug, gif_url, species, trending_datetime FROM winners
UNION ALL BY NAME
FROM gif_store ANTI JOIN winners USING (gif_id, species)"""

UPSERT_TRENDING_STORE = """
SELECT winners.gif_id, winners.slug, winners.gif_url,
       if(held.gif_id IS NULL, winners.species, held.species) AS species, winners.trending_datetime
FROM winners LEFT JOIN trending_store held ON held.gif_id = winners.gif_id
UNION ALL BY NAME
FROM trending_store ANTI JOIN winners USING (gif_id)"""

LISTING_STAGE_MERGE = f"""
WITH winners AS (
    FROM listing_stage WHERE id IS NOT NULL
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY id, topic)
) {UPSERT_LISTING_STORE}"""

GIF_STAGE_MERGE = f"""
WITH winners AS (
    SELECT *, {SEARCHED_SPECIES} AS species
    FROM gif_stage WHERE gif_id IS NOT NULL AND topic IN ('cat', 'dog')
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY gif_id, topic)
) {UPSERT_GIF_STORE}"""

GIF_SHARED_MERGE = f"""
WITH winners AS (
    SELECT *, first({SEARCHED_SPECIES}) OVER (PARTITION BY gif_id ORDER BY stage_id) AS species
    FROM gif_stage WHERE gif_id IS NOT NULL AND topic IN ('cat', 'dog')
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY gif_id)
) {UPSERT_TRENDING_STORE}"""

TRENDING_STAGE_MERGE = f"""
WITH winners AS (
    SELECT *, NULL::VARCHAR AS species
    FROM gif_stage WHERE gif_id IS NOT NULL AND topic = 'trending' AND {_SUFFIX_RULE}
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY gif_id)
) {UPSERT_TRENDING_STORE}"""

LISTING_MERGE_CHANGES = """
WITH staged AS (
    FROM listing_stage WHERE id IS NOT NULL
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY id, topic)
),
compared AS (
    SELECT topic, id, staged.id IS NOT NULL AS is_staged, held.id IS NOT NULL AS is_held,
           concat_ws(',',
               if(staged.species IS DISTINCT FROM held.species, 'species', NULL),
               if(staged.age IS DISTINCT FROM held.age, 'age', NULL),
               if(staged.gender IS DISTINCT FROM held.gender, 'gender', NULL),
               if(staged.animal_id IS DISTINCT FROM held.animal_id, 'animal_id', NULL),
               if(staged.city IS DISTINCT FROM held.city, 'city', NULL),
               if(staged.date_published IS DISTINCT FROM held.date_published,
                  'date_published', NULL)
           ) AS differences
    FROM staged FULL JOIN listing_store held USING (topic, id)
)
SELECT topic, id,
       CASE WHEN NOT is_held THEN 'insert' WHEN NOT is_staged THEN 'untouched'
            WHEN differences = '' THEN 'unchanged' ELSE 'update' END AS action,
       if(action = 'update', differences, NULL) AS changed_columns
FROM compared"""

STAGE_CONFLICTS = """
SELECT source, topic, record_key, count(DISTINCT content) AS versions, count(*) AS staged_rows,
       max(stage_id) AS last_stage_id
FROM (SELECT 'listing' AS source, topic, id::VARCHAR AS record_key, stage_id,
             json_array(species, age, gender, animal_id, city, date_published) AS content
      FROM listing_stage
      UNION ALL
      SELECT 'gif', topic, gif_id, stage_id, json_array(gif_url, slug, trending_datetime)
      FROM gif_stage)
WHERE record_key IS NOT NULL GROUP BY source, topic, record_key HAVING versions > 1"""

LISTING_STAGE_COMPACTION = """
SELECT max(stage_id) AS last_stage_id, topic, id, species, age, gender, animal_id, city,
       date_published, count(*) AS copies
FROM listing_stage GROUP BY ALL"""

GIF_KEYWORD_FILTER = f"""
SELECT gif_id, gif_url, slug, trending_datetime
FROM gif_stage WHERE topic = 'trending' AND {_SUFFIX_RULE} GROUP BY ALL"""

KEYWORD_RULE_AUDIT = f"""
SELECT topic, {_SUFFIX_RULE} IS TRUE AS suffix_rule, {EXCLUDE_RULE} IS TRUE AS exclude_rule,
       regexp_matches(slug, '(^|-)(cat|dog)(-|$)') IS TRUE AS whole_word, count(*) AS gif_count
FROM (FROM gif_stage WHERE gif_id IS NOT NULL
      QUALIFY stage_id = max(stage_id) OVER (PARTITION BY gif_id, topic))
GROUP BY ALL"""

TYPED_TABLE_SIZES = """
WITH loaded AS (
    SELECT 'listing' AS source, 'stage' AS tier, topic, id::VARCHAR AS id FROM listing_stage
    UNION ALL SELECT 'listing', 'final', topic, id::VARCHAR FROM listing_store
    UNION ALL SELECT 'gif', 'stage', topic, gif_id FROM gif_stage
    UNION ALL SELECT 'gif', 'final', lower(species), gif_id FROM gif_store
              WHERE species IN ('Cat', 'Dog')
),
wanted AS (
    SELECT *, unnest(['cat', 'dog']) AS topic
    FROM (SELECT *, unnest(['stage', 'final']) AS tier
          FROM (SELECT unnest(['listing', 'gif']) AS source))
)
SELECT source, tier, topic, count(loaded.topic) AS row_count, count(DISTINCT id) AS key_count
FROM wanted LEFT JOIN loaded USING (source, tier, topic) GROUP BY ALL"""

STAGED_LISTINGS = """
SELECT stage_id, batch_id, topic, id, species, age, gender, animal_id, city, date_published
FROM listing_stage"""

TRENDING_STORE_MIGRATION = """
WITH offered AS (
    SELECT * REPLACE (unnest(['Cat', 'Dog']) AS species), species AS tag,
           if(species IN ('Cat', 'Dog'), 'tag', 'slug') AS origin
    FROM trending_store
)
SELECT gif_id, slug, gif_url, species, trending_datetime, 'stored' AS origin FROM gif_store
UNION ALL BY NAME
SELECT * EXCLUDE (tag) FROM offered ANTI JOIN gif_store USING (gif_id, species)
WHERE CASE WHEN origin = 'tag' THEN tag = species
           WHEN species = 'Cat' THEN contains(slug, 'cat')
           ELSE contains(slug, 'dog') AND NOT contains(slug, 'dogg') END"""


def _archive_metrics_sql(
    source: str, merge_sql: str, key: str, time_column: str
) -> str:
    week = f"{time_column}::DATE - ((isodow({time_column}) + 3) % 7)::INT"
    return f"""
    (WITH earlier AS (SELECT *, t AS whole, {week} AS week_start FROM {source}_store t),
    later AS (SELECT *, t AS whole, {week} AS week_start FROM ({merge_sql}) t),
    pairs AS (
        SELECT later.species, later.{time_column} AS moment, later.week_start,
               earlier.week_start AS left_week,
               CASE WHEN earlier.whole IS NULL THEN 'inserted'
                    WHEN earlier.week_start IS DISTINCT FROM later.week_start THEN 'moved_in'
                    WHEN earlier.whole IS DISTINCT FROM later.whole THEN 'updated'
                    ELSE 'unchanged' END AS event
        FROM later LEFT JOIN earlier USING ({key})
    )
    SELECT '{source}' AS source, week_start,
           count(*) FILTER (event = 'before') AS rows_before,
           count(*) FILTER (event = 'inserted') AS inserted,
           count(*) FILTER (event = 'moved_in') AS moved_in,
           count(*) FILTER (event = 'moved_out') AS moved_out,
           count(*) FILTER (event = 'updated') AS updated,
           count(*) FILTER (event NOT IN ('before', 'moved_out')) AS rows_after,
           count(DISTINCT moment) FILTER (species = 'Cat') AS cat_count,
           count(DISTINCT moment) FILTER (species = 'Dog') AS dog_count
    FROM (FROM pairs
          UNION ALL BY NAME SELECT week_start, 'before' AS event FROM earlier
          UNION ALL BY NAME
          SELECT left_week AS week_start, 'moved_out' AS event
          FROM pairs WHERE pairs.event = 'moved_in')
    GROUP BY week_start)"""


WEEKLY_ARCHIVE_FIGURES = f"""
{_archive_metrics_sql("listing", LISTING_STAGE_MERGE, "id, topic", "date_published")}
UNION ALL
{_archive_metrics_sql("gif", GIF_STAGE_MERGE, "gif_id, species", "trending_datetime")}"""
