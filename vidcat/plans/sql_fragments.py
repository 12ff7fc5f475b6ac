"""Reference SQL shared by several queries (DuckDB dialect).

These fragments restate, in plain SQL over the stored tables, what the
cleaning and flattening steps compute.  They exist to check the Spark
plans; the Spark code does not use them.
"""

# Seven-field lines of video_lines, typed by position (counters NULL when not integers).
PARSED_SEVEN_FIELD_LINES_CTE = r"""
split_lines AS (
  SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS fl
  FROM video_lines
),
parsed_seven AS (
  SELECT fl[1] AS video_id,
         CASE WHEN regexp_full_match(fl[2], '-?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END AS views,
         CASE WHEN regexp_full_match(fl[3], '-?[0-9]+') THEN TRY_CAST(fl[3] AS BIGINT) END AS likes,
         CASE WHEN regexp_full_match(fl[4], '-?[0-9]+') THEN TRY_CAST(fl[4] AS BIGINT) END AS dislikes,
         CASE WHEN regexp_full_match(fl[5], '-?[0-9]+') THEN TRY_CAST(fl[5] AS BIGINT) END AS comments,
         fl[6] AS category,
         CASE WHEN regexp_full_match(fl[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?(Z|[+-][0-9]{2}:[0-9]{2})')
                   AND substr(fl[7], 12, 2) < '24'
              THEN TRY_CAST(regexp_extract(fl[7], '^[0-9-]+T[0-9:]+(\.[0-9]{3})?') AS TIMESTAMP) END AS published_at
  FROM split_lines
  WHERE len(fl) = 7
)
"""

# The clean video table: seven-field lines, counters filled with 0, best line per id.
CLEAN_VIDEOS_CTE = PARSED_SEVEN_FIELD_LINES_CTE + r""",
filled AS (
  SELECT video_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
         coalesce(dislikes, 0) AS dislikes, coalesce(comments, 0) AS comments,
         category, published_at
  FROM parsed_seven
),
videos AS (
  SELECT video_id, views, likes, dislikes, comments, category, published_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id
      ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST,
               comments DESC NULLS LAST, category DESC NULLS LAST, published_at DESC NULLS LAST) AS rn
    FROM filled
  ) WHERE rn = 1
)
"""


def with_clean_videos(select: str) -> str:
    """`select` run over a CTE named `videos` holding the clean video table."""
    return "WITH " + CLEAN_VIDEOS_CTE + select
