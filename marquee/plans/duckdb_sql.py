"""SQL in the DuckDB dialect for results that plain SQL can state.

Each constant computes one query's result over the raw tables registered as
views under their own names (``lake_movies``, ``lake_users``,
``lake_ratings``). The test suite runs them in DuckDB and compares with the
Spark jobs. DuckDB rounds when casting a double to an integer, so readings
truncate explicitly, and its white space set is spelled out character by
character.
"""

from marquee.functions.text import NULL_TOKENS, NUMBER_PATTERN, WHITESPACE
from marquee.plans import mart_views

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nt(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _int(c: str) -> str:
    t = _strip(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END)"
    )


def _blank(c: str) -> str:
    return f"coalesce({_strip(c)}, '')"


# Cleaned and loaded warehouse tables as common table expressions (without
# the leading WITH), over the raw lake views.
WAREHOUSE_CTES = f"""
m_read AS (
  SELECT {_int(_nt('id'))} AS id, {_strip(_nt('title'))} AS title,
         {_strip(f"coalesce({_nt('genre')}, 'Unknown')")} AS genre,
         {_int(_nt('year'))} AS year_num, {_nt('year')} IS NOT NULL AS year_present, line_no
  FROM lake_movies
), clean_movies AS (
  SELECT id, title, genre, year, line_no FROM (
    SELECT id, title, genre, coalesce(year_num, 0) AS year, line_no,
           row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
    FROM m_read WHERE id IS NOT NULL AND (year_num IS NOT NULL OR NOT year_present)
  ) WHERE rn = 1
), u_read AS (
  SELECT {_int(_nt('id'))} AS id, {_strip(_nt('name'))} AS name,
         {_int(_nt('age'))} AS age_num, {_nt('age')} IS NOT NULL AS age_present,
         {_strip(f"coalesce({_nt('country')}, 'Unknown')")} AS country, line_no
  FROM lake_users
), clean_users AS (
  SELECT id, name, age, country, line_no FROM (
    SELECT id, name, coalesce(age_num, 0) AS age, country, line_no,
           row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
    FROM u_read WHERE id IS NOT NULL AND (age_num IS NOT NULL OR NOT age_present)
  ) WHERE rn = 1
), r_read AS (
  SELECT {_int(_nt('id'))} AS id, {_int(_nt('user_id'))} AS user_id,
         {_int(_nt('movie_id'))} AS movie_id, {_int(_nt('score'))} AS score, line_no
  FROM lake_ratings
), clean_ratings AS (
  SELECT id, user_id, movie_id, score, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
    FROM r_read
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND movie_id IS NOT NULL AND score IS NOT NULL
      AND score BETWEEN 1 AND 5
  ) WHERE rn = 1
), loaded_movies AS (
  SELECT * FROM clean_movies WHERE title IS NOT NULL
), loaded_users AS (
  SELECT * FROM clean_users WHERE name IS NOT NULL
), loaded_ratings AS (
  SELECT * FROM clean_ratings
  WHERE user_id <> 0
    AND user_id IN (SELECT id FROM loaded_users)
    AND movie_id IN (SELECT id FROM loaded_movies)
)
"""

_LOADED = {"movies": "loaded_movies", "users": "loaded_users", "ratings": "loaded_ratings", "div": "//"}


def _over_warehouse(select_sql: str) -> str:
    body = select_sql.strip()
    if body.upper().startswith("WITH"):
        return "WITH " + WAREHOUSE_CTES + ", " + body[4:]
    return "WITH " + WAREHOUSE_CTES + " " + body


CLEAN_MOVIES_SQL = _over_warehouse("SELECT * FROM clean_movies")
CLEAN_USERS_SQL = _over_warehouse("SELECT * FROM clean_users")
CLEAN_RATINGS_SQL = _over_warehouse("SELECT * FROM clean_ratings")

TOP_MOVIES_SQL = _over_warehouse(mart_views.TOP_MOVIES_SQL.format(**_LOADED))
AVG_RATING_BY_COUNTRY_SQL = _over_warehouse(mart_views.AVG_RATING_BY_COUNTRY_SQL.format(**_LOADED))
AVG_RATING_BY_AGE_GROUP_SQL = _over_warehouse(mart_views.AVG_RATING_BY_AGE_GROUP_SQL.format(**_LOADED))
BEST_GENRE_SQL = _over_warehouse(mart_views.BEST_GENRE_SQL.format(**_LOADED))

_MEAN = mart_views.ROUNDED_MEAN_SQL.format(div="//")

MOST_RATED_MOVIES_SQL = _over_warehouse("""
SELECT CAST(row_number() OVER (ORDER BY total_ratings DESC, title) AS INT) AS position, title, total_ratings
FROM (
  SELECT m.title, COUNT(*) AS total_ratings
  FROM loaded_ratings r JOIN loaded_movies m ON r.movie_id = m.id
  GROUP BY m.title ORDER BY total_ratings DESC, m.title LIMIT 5
)
""")

TOP_COUNTRY_SQL = _over_warehouse("""
SELECT u.country, COUNT(*) AS total_ratings
FROM loaded_ratings r JOIN loaded_users u ON r.user_id = u.id
GROUP BY u.country ORDER BY total_ratings DESC, u.country LIMIT 1
""")

GENRE_BY_COUNTRY_SQL = _over_warehouse(f"""
SELECT country, genre, {_MEAN} AS avg_score, n AS total_ratings FROM (
  SELECT u.country, m.genre, CAST(SUM(r.score) AS BIGINT) AS s, COUNT(*) AS n
  FROM loaded_ratings r JOIN loaded_users u ON r.user_id = u.id JOIN loaded_movies m ON r.movie_id = m.id
  GROUP BY u.country, m.genre
)
""")

MOVIE_SCORE_HISTOGRAM_SQL = _over_warehouse("""
SELECT m.id AS movie_id, m.title,
       COUNT(*) FILTER (WHERE r.score = 1) AS score_1, COUNT(*) FILTER (WHERE r.score = 2) AS score_2,
       COUNT(*) FILTER (WHERE r.score = 3) AS score_3, COUNT(*) FILTER (WHERE r.score = 4) AS score_4,
       COUNT(*) FILTER (WHERE r.score = 5) AS score_5, COUNT(r.id) AS total
FROM loaded_movies m LEFT JOIN loaded_ratings r ON r.movie_id = m.id
GROUP BY m.id, m.title
""")

USER_ACTIVITY_SQL = _over_warehouse(f"""
SELECT user_id, name, country, n AS total_ratings, d AS distinct_movies, n - d AS repeat_ratings,
       {_MEAN} AS avg_score
FROM (
  SELECT u.id AS user_id, u.name, u.country, COUNT(*) AS n, COUNT(DISTINCT r.movie_id) AS d,
         CAST(SUM(r.score) AS BIGINT) AS s
  FROM loaded_ratings r JOIN loaded_users u ON r.user_id = u.id
  GROUP BY u.id, u.name, u.country
)
""")

UNRATED_MOVIES_SQL = _over_warehouse("""
SELECT id, title, genre, year FROM loaded_movies
WHERE id NOT IN (SELECT movie_id FROM loaded_ratings)
""")

REPEAT_RATINGS_SQL = _over_warehouse("""
SELECT user_id, movie_id, COUNT(*) AS ratings, MIN(score) AS min_score, MAX(score) AS max_score,
       MIN(line_no) AS first_line, MAX(line_no) AS last_line
FROM clean_ratings GROUP BY user_id, movie_id HAVING COUNT(*) > 1
""")

MOVIE_POPULARITY_RANK_SQL = _over_warehouse("""
SELECT movie_id, title, total_ratings,
       CAST(rank() OVER (ORDER BY total_ratings DESC) AS BIGINT) AS popularity_rank,
       total_ratings / SUM(total_ratings) OVER () AS share
FROM (
  SELECT r.movie_id, m.title, COUNT(*) AS total_ratings
  FROM loaded_ratings r JOIN loaded_movies m ON r.movie_id = m.id
  GROUP BY r.movie_id, m.title
)
""")

LIST_USERS_SQL = f"""
SELECT line_no, {_blank('id')} AS id, {_blank('name')} AS name, {_blank('age')} AS age,
       {_blank('country')} AS country
FROM lake_users
"""

_CATALOG_VALUE = (
    f"(CASE WHEN {_blank('score')} = '' THEN 0::DECIMAL(38,12) "
    f"WHEN regexp_full_match({_blank('score')}, '{NUMBER_PATTERN}') "
    f"THEN TRY_CAST({_blank('score')} AS DECIMAL(38,12)) END)"
)

MOVIE_CATALOG_SQL = f"""
WITH stats AS (
  SELECT {_blank('movie_id')} AS movie_id, COUNT(*) AS ratings_count, COUNT(v) AS numeric_scores, SUM(v) AS total
  FROM (SELECT movie_id, {_CATALOG_VALUE} AS v FROM lake_ratings)
  GROUP BY 1
), movies AS (
  SELECT line_no, {_blank('id')} AS id, {_blank('title')} AS title, {_blank('genre')} AS genre,
         {_blank('year')} AS year
  FROM lake_movies
), joined AS (
  SELECT m.*, s.ratings_count, s.numeric_scores,
         CASE WHEN s.numeric_scores > 0 THEN CAST(floor(s.total / s.numeric_scores) AS BIGINT) END AS avg_rating
  FROM movies m LEFT JOIN stats s ON m.id = s.movie_id
)
SELECT line_no, id, title, genre, CASE WHEN year = '' THEN 's/ano' ELSE year END AS year,
       avg_rating, coalesce(CAST(avg_rating AS VARCHAR), '—') AS avg_rating_label,
       coalesce(ratings_count, 0) AS ratings_count
FROM joined
"""

NEXT_IDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", CAST(coalesce(floor(max(
      CASE WHEN id IS NULL OR {_strip('id')} = '' THEN 0
           WHEN regexp_full_match({_strip('id')}, '{NUMBER_PATTERN}') THEN TRY_CAST({_strip('id')} AS DOUBLE) END
    )), 0) + 1 AS BIGINT) AS next_id FROM lake_{t}"""
    for t in ("movies", "users", "ratings")
)

CHECK_SCORE_RANGE_SQL = """
SELECT line_no, id, TRY_CAST(score AS INTEGER) AS score FROM lake_ratings
WHERE regexp_full_match(score, '[+-]?[0-9]+') AND TRY_CAST(score AS INTEGER) IS NOT NULL
  AND TRY_CAST(score AS INTEGER) NOT BETWEEN 1 AND 5
"""

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", id, COUNT(*) AS lines FROM (SELECT {_int(_nt('id'))} AS id FROM lake_{t})
    GROUP BY id HAVING id IS NULL OR COUNT(*) > 1"""
    for t in ("movies", "users", "ratings")
)

_AGE_GROUP = (
    "CASE WHEN age < 20 THEN 'under 20' WHEN age < 30 THEN '20s' WHEN age < 40 THEN '30s' "
    "WHEN age < 50 THEN '40s' ELSE '50+' END"
)

GENRE_BY_AGE_GROUP_SQL = _over_warehouse(f"""
SELECT age_group, genre, {_MEAN} AS avg_score, n AS total_ratings FROM (
  SELECT {_AGE_GROUP.replace('age', 'u.age')} AS age_group, m.genre, CAST(SUM(r.score) AS BIGINT) AS s, COUNT(*) AS n
  FROM loaded_ratings r JOIN loaded_users u ON r.user_id = u.id JOIN loaded_movies m ON r.movie_id = m.id
  GROUP BY 1, 2
)
""")

GENRE_BY_DECADE_SQL = _over_warehouse(f"""
SELECT genre, decade, COUNT(*) AS movies, CAST(coalesce(SUM(n), 0) AS BIGINT) AS total_ratings,
       CASE WHEN coalesce(SUM(n), 0) > 0 THEN
         CAST(CAST(((200 * CAST(SUM(s) AS BIGINT) + SUM(n)) // (2 * SUM(n))) AS DECIMAL(20,0)) / 100 AS DECIMAL(3,2))
       END AS avg_score
FROM (
  SELECT m.genre, CAST(floor(m.year / 10) * 10 AS INT) AS decade, r.s, r.n
  FROM loaded_movies m
  LEFT JOIN (SELECT movie_id, SUM(score) AS s, COUNT(*) AS n FROM loaded_ratings GROUP BY movie_id) r
    ON r.movie_id = m.id
)
GROUP BY genre, decade
""")

TOP_MOVIES_PER_GENRE_SQL = _over_warehouse(f"""
SELECT genre, position, title, avg_score, total_ratings FROM (
  SELECT genre, title, avg_score, total_ratings,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_score DESC, total_ratings DESC, title) AS INT)
           AS position
  FROM (
    SELECT m.title, m.genre, {_MEAN} AS avg_score, n AS total_ratings FROM (
      SELECT m.title, m.genre, CAST(SUM(r.score) AS BIGINT) AS s, COUNT(*) AS n
      FROM loaded_ratings r JOIN loaded_movies m ON r.movie_id = m.id GROUP BY m.title, m.genre
    ) m
  )
) WHERE position <= 10
""")

INACTIVE_USERS_SQL = _over_warehouse("""
SELECT id, name, age, country FROM loaded_users
WHERE id NOT IN (SELECT user_id FROM loaded_ratings)
""")


def _fails(field: str, required: bool) -> str:
    value = _nt(field)
    if required:
        return f"({_int(value)} IS NULL)"
    return f"({value} IS NOT NULL AND {_int(value)} IS NULL)"


_NUMERIC_FIELDS = {
    "movies": (("id", True), ("year", False)),
    "users": (("id", True), ("age", False)),
    "ratings": (("id", True), ("user_id", True), ("movie_id", True), ("score", True)),
}

CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", line_no, '{f}' AS field, {f} AS value FROM lake_{t} WHERE {_fails(f, req)}"""
    for t, fields in _NUMERIC_FIELDS.items()
    for f, req in fields
)

_CAST_LINES = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", line_no FROM lake_{t} WHERE {' OR '.join(_fails(f, r) for f, r in fields)}"""
    for t, fields in _NUMERIC_FIELDS.items()
)

CHECK_REQUIRED_TEXT_SQL = _over_warehouse("""
SELECT 'movies' AS "table", id, line_no FROM clean_movies WHERE title IS NULL
UNION ALL
SELECT 'users' AS "table", id, line_no FROM clean_users WHERE name IS NULL
""")

CHECK_RATING_REFERENCES_SQL = _over_warehouse("""
SELECT id, user_id, movie_id,
       CASE WHEN um AND mm THEN 'both' WHEN um THEN 'user' ELSE 'movie' END AS missing, line_no
FROM (
  SELECT r.*, (r.user_id = 0 OR r.user_id NOT IN (SELECT id FROM clean_users)) AS um,
         (r.movie_id NOT IN (SELECT id FROM clean_movies)) AS mm
  FROM clean_ratings r
) WHERE um OR mm
""")

STRICT_REFRESH_VIOLATIONS_SQL = _over_warehouse(f"""
SELECT "table", line_no, 'cast' AS rule FROM ({_CAST_LINES})
UNION ALL
SELECT 'movies', line_no, 'not_null' FROM clean_movies WHERE title IS NULL
UNION ALL
SELECT 'users', line_no, 'not_null' FROM clean_users WHERE name IS NULL
UNION ALL
SELECT 'ratings', line_no, 'foreign_key' FROM clean_ratings
WHERE user_id = 0 OR user_id NOT IN (SELECT id FROM clean_users) OR movie_id NOT IN (SELECT id FROM clean_movies)
""")

_CONTENT = {
    "movies": "title, genre, year",
    "users": "name, age, country",
    "ratings": "user_id, movie_id, score, comment",
}

DUPLICATE_ID_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", id, COUNT(*) AS lines, COUNT(DISTINCT ROW({cols})) AS contents,
           MIN(line_no) AS kept_line
    FROM (SELECT {_int(_nt('id'))} AS id, {cols}, line_no FROM lake_{t}) WHERE id IS NOT NULL
    GROUP BY id HAVING COUNT(*) > 1"""
    for t, cols in _CONTENT.items()
)

NAMESAKE_MOVIES_SQL = _over_warehouse("""
SELECT title, COUNT(*) AS movie_count, list(id ORDER BY id) AS movie_ids, COUNT(DISTINCT genre) AS genres
FROM clean_movies WHERE title IS NOT NULL GROUP BY title HAVING COUNT(*) > 1
""")

_LOADED_COUNTS = """
  SELECT 'movies' AS "table", (SELECT COUNT(*) FROM lake_movies) AS extracted,
         (SELECT COUNT(*) FROM clean_movies) AS cleaned, (SELECT COUNT(*) FROM loaded_movies) AS loaded
  UNION ALL
  SELECT 'users', (SELECT COUNT(*) FROM lake_users), (SELECT COUNT(*) FROM clean_users),
         (SELECT COUNT(*) FROM loaded_users)
  UNION ALL
  SELECT 'ratings', (SELECT COUNT(*) FROM lake_ratings), (SELECT COUNT(*) FROM clean_ratings),
         (SELECT COUNT(*) FROM loaded_ratings)
"""

LOAD_COUNTS_SQL = _over_warehouse(f"SELECT * FROM ({_LOADED_COUNTS})")

FULL_REFRESH_QUARANTINE_SQL = _over_warehouse(f"""
SELECT c."table", extracted, coalesce(f.n, 0) AS cast_failed, cleaned, cleaned - loaded AS quarantined, loaded
FROM ({_LOADED_COUNTS}) c
LEFT JOIN (SELECT "table", COUNT(*) AS n FROM ({_CAST_LINES}) GROUP BY 1) f ON c."table" = f."table"
""")

REFRESH_QUARANTINE_ROWS_SQL = _over_warehouse(f"""
SELECT "table", line_no, 'cast' AS reason FROM ({_CAST_LINES})
UNION ALL
SELECT 'movies', line_no, 'not_null' FROM clean_movies WHERE title IS NULL
UNION ALL
SELECT 'users', line_no, 'not_null' FROM clean_users WHERE name IS NULL
UNION ALL
SELECT 'ratings', line_no, 'foreign_key' FROM clean_ratings WHERE id NOT IN (SELECT id FROM loaded_ratings)
""")

APPROX_DISTINCT_USERS_BY_COUNTRY_SQL = _over_warehouse("""
SELECT u.country, CAST(COUNT(DISTINCT r.user_id) AS DOUBLE) AS users_estimate, COUNT(*) AS ratings
FROM loaded_ratings r JOIN loaded_users u ON r.user_id = u.id GROUP BY u.country
""")

APPROX_HEAVY_HITTER_MOVIES_SQL = _over_warehouse("""
SELECT movie_id, CAST(COUNT(*) AS DOUBLE) AS est_ratings FROM loaded_ratings GROUP BY movie_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM loaded_ratings)
""")

VALIDATE_RATING_REQUESTS_SQL = f"""
WITH known AS (SELECT DISTINCT {_strip('id')} AS id FROM lake_movies WHERE id IS NOT NULL),
scored AS (
  SELECT _seq, movie_id, score,
         CASE WHEN {_strip('score')} = '' THEN 0.0
              WHEN regexp_full_match({_strip('score')}, '{NUMBER_PATTERN}') THEN TRY_CAST({_strip('score')} AS DOUBLE)
         END AS v
  FROM rating_requests
)
SELECT _seq,
       CASE WHEN movie_id IS NULL OR movie_id = '' OR score IS NULL THEN 'missing_field'
            WHEN v IS NULL OR v < 1 OR v > 5 THEN 'score_out_of_range'
            WHEN movie_id NOT IN (SELECT id FROM known) THEN 'unknown_movie'
            ELSE 'ok' END AS status
FROM scored
"""

INGEST_MOVIE_REQUESTS_SQL = f"""
WITH next AS (
  SELECT CAST(coalesce(floor(max(
      CASE WHEN id IS NULL OR {_strip('id')} = '' THEN 0
           WHEN regexp_full_match({_strip('id')}, '{NUMBER_PATTERN}') THEN TRY_CAST({_strip('id')} AS DOUBLE) END
  )), 0) + 1 AS BIGINT) AS n FROM lake_movies
), judged AS (
  SELECT _seq, CASE WHEN title IS NULL OR title = '' OR genre IS NULL OR genre = '' THEN 'missing_field'
                    ELSE 'created' END AS status
  FROM movie_requests
)
SELECT _seq, status,
       CASE WHEN status = 'created' THEN
         (SELECT n FROM next) - 1 + row_number() OVER (PARTITION BY status ORDER BY _seq) END AS movie_id
FROM judged
"""

_TOP_MOVIES_BODY = mart_views.TOP_MOVIES_SQL.format(**_LOADED).strip()[4:]
_BY_AGE_BODY = mart_views.AVG_RATING_BY_AGE_GROUP_SQL.format(**_LOADED).strip()[4:]
_BY_COUNTRY_BODY = mart_views.AVG_RATING_BY_COUNTRY_SQL.format(**_LOADED).strip()[4:]
_BEST_GENRE_BODY = mart_views.BEST_GENRE_SQL.format(**_LOADED).strip()[4:]


def _as_cte(name: str, body: str) -> str:
    """A mart query (its CTE list plus final SELECT) wrapped as one CTE."""
    return f"{name} AS (WITH {body})"


_REPORT_CTES = ", ".join(
    [
        _as_cte("r_top", _TOP_MOVIES_BODY),
        _as_cte("r_age", _BY_AGE_BODY),
        _as_cte("r_country", _BY_COUNTRY_BODY),
        _as_cte("r_genre", _BEST_GENRE_BODY),
        """r_most AS (
  SELECT CAST(row_number() OVER (ORDER BY total_ratings DESC, title) AS INT) AS position, title, total_ratings
  FROM (SELECT m.title, COUNT(*) AS total_ratings FROM loaded_ratings r JOIN loaded_movies m ON r.movie_id = m.id
        GROUP BY m.title ORDER BY total_ratings DESC, m.title LIMIT 5))""",
        """r_top_country AS (
  SELECT u.country, COUNT(*) AS total_ratings FROM loaded_ratings r JOIN loaded_users u ON r.user_id = u.id
  GROUP BY u.country ORDER BY total_ratings DESC, u.country LIMIT 1)""",
    ]
)

RUN_ETL_REPORTS_SQL = f"""WITH {WAREHOUSE_CTES}, {_REPORT_CTES}
SELECT 'top_movies' AS report, position, concat_ws(' / ', title, genre) AS label, avg_score, total_ratings FROM r_top
UNION ALL SELECT 'best_genre', 1, genre, avg_score, total_ratings FROM r_genre
UNION ALL SELECT 'top_country', 1, country, NULL, total_ratings FROM r_top_country
UNION ALL SELECT 'avg_rating_by_age_group', position, age_group, avg_score, total_ratings FROM r_age
"""

RUN_SCRIPT_REPORTS_SQL = f"""WITH {WAREHOUSE_CTES}, {_REPORT_CTES}
SELECT 'best_genre' AS report, 1 AS position, genre AS label, avg_score, total_ratings FROM r_genre
UNION ALL SELECT 'most_rated_movies', position, title, NULL, total_ratings FROM r_most
UNION ALL SELECT 'top_country', 1, country, NULL, total_ratings FROM r_top_country
"""

PUBLISH_MARTS_SQL = f"""WITH {WAREHOUSE_CTES}, {_REPORT_CTES}
SELECT 'top_movies' AS view, position, concat_ws(' / ', title, genre) AS label, avg_score, total_ratings FROM r_top
UNION ALL SELECT 'avg_rating_by_country', position, country, avg_score, total_ratings FROM r_country
UNION ALL SELECT 'avg_rating_by_age_group', position, age_group, avg_score, total_ratings FROM r_age
UNION ALL SELECT 'best_genre', 1, genre, avg_score, total_ratings FROM r_genre
"""

_CATALOG_STATS = f"""
  SELECT {_blank('movie_id')} AS movie_id, COUNT(*) AS ratings_count, COUNT(v) AS numeric_scores, SUM(v) AS total
  FROM (SELECT movie_id, {_CATALOG_VALUE} AS v FROM lake_ratings)
  GROUP BY 1
"""

CATALOG_VS_MART_GAP_SQL = _over_warehouse(f"""
SELECT movie_id, mart_avg, mart_count, catalog_avg, catalog_count,
       (catalog_count IS DISTINCT FROM mart_count)
         OR (catalog_avg IS DISTINCT FROM CAST(floor(mart_avg) AS BIGINT)) AS differs
FROM (
  SELECT m.id AS movie_id,
         CASE WHEN coalesce(r.n, 0) > 0 THEN
           CAST(CAST(((200 * r.s + r.n) // (2 * r.n)) AS DECIMAL(20,0)) / 100 AS DECIMAL(3,2)) END AS mart_avg,
         coalesce(r.n, 0) AS mart_count,
         CASE WHEN c.numeric_scores > 0 THEN CAST(floor(c.total / c.numeric_scores) AS BIGINT) END AS catalog_avg,
         coalesce(c.ratings_count, 0) AS catalog_count
  FROM loaded_movies m
  LEFT JOIN (SELECT movie_id, CAST(SUM(score) AS BIGINT) AS s, COUNT(*) AS n FROM loaded_ratings GROUP BY 1) r
    ON r.movie_id = m.id
  JOIN lake_movies lm ON lm.line_no = m.line_no
  LEFT JOIN ({_CATALOG_STATS}) c ON c.movie_id = {_blank('lm.id')}
)
""")

_NEXT_ID = """(SELECT CAST(coalesce(floor(max(
      CASE WHEN id IS NULL OR {strip} = '' THEN 0
           WHEN regexp_full_match({strip}, '{pattern}') THEN TRY_CAST({strip} AS DOUBLE) END
  )), 0) + 1 AS BIGINT) FROM {table})"""


def _next_id(table: str) -> str:
    return _NEXT_ID.format(strip=_strip("id"), pattern=NUMBER_PATTERN, table=table)


_SCORE_VALUE = (
    f"CASE WHEN {_strip('score')} = '' THEN 0.0 "
    f"WHEN regexp_full_match({_strip('score')}, '{NUMBER_PATTERN}') THEN TRY_CAST({_strip('score')} AS DOUBLE) END"
)

# Every rating request with its numeric score ``v``, trimmed rater ``name``
# and validation ``status`` (first failing rule, else 'ok').
_RATING_STATUS = f"""
  known AS (SELECT DISTINCT {_strip('id')} AS id FROM lake_movies WHERE id IS NOT NULL),
  scored AS (
    SELECT _seq, sent_at, movie_id, score, {_strip('user_name')} AS name, {_SCORE_VALUE} AS v FROM rating_requests
  ),
  validated AS (
    SELECT _seq, sent_at, movie_id, name, v,
           CASE WHEN movie_id IS NULL OR movie_id = '' OR score IS NULL THEN 'missing_field'
                WHEN v IS NULL OR v < 1 OR v > 5 THEN 'score_out_of_range'
                WHEN movie_id NOT IN (SELECT id FROM known) THEN 'unknown_movie'
                ELSE 'ok' END AS status
    FROM scored
  )
"""

_RESOLVED = f"""
  lake_names AS (
    SELECT name, arg_min_null(uid, line_no) AS user_id FROM (
      SELECT {_strip('name')} AS name, {_int('id')} AS uid, line_no FROM lake_users
    ) WHERE name IS NOT NULL AND name <> '' GROUP BY name
  ), firsts AS (
    SELECT name, MIN(_seq) AS first_seq FROM validated WHERE status = 'ok' AND name IS NOT NULL AND name <> ''
    GROUP BY name
  ), resolved AS (
    SELECT f.name AS user_name, CAST(l.user_id AS BIGINT) AS user_id, false AS created, f.first_seq
    FROM firsts f JOIN lake_names l ON f.name = l.name
    UNION ALL
    SELECT f.name, {_next_id('lake_users')} - 1 + row_number() OVER (ORDER BY f.first_seq), true, f.first_seq
    FROM firsts f WHERE f.name NOT IN (SELECT name FROM lake_names)
  )
"""

RESOLVE_RATING_USERS_SQL = f"WITH {_RATING_STATUS}, {_RESOLVED} SELECT * FROM resolved"

INGEST_RATING_REQUESTS_SQL = f"""WITH {_RATING_STATUS}, {_RESOLVED}
SELECT v._seq,
       CASE WHEN v.status = 'ok' THEN 'created' ELSE v.status END AS status,
       CASE WHEN v.status = 'ok' THEN
         {_next_id('lake_ratings')} - 1 + row_number() OVER (PARTITION BY v.status = 'ok' ORDER BY v._seq) END
         AS rating_id,
       CASE WHEN v.status <> 'ok' THEN NULL WHEN v.name IS NULL OR v.name = '' THEN 0 ELSE r.user_id END AS user_id,
       CASE WHEN v.status = 'ok' THEN coalesce(r.created AND r.first_seq = v._seq, false) END AS new_user,
       CASE WHEN v.status = 'ok' THEN v.v END AS score
FROM validated v LEFT JOIN resolved r ON v.status = 'ok' AND r.user_name = v.name
"""

REQUEST_OUTCOMES_DAILY_SQL = f"""WITH {_RATING_STATUS}
SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN status = 'ok' THEN 'created' ELSE status END AS status, COUNT(*) AS requests
FROM validated GROUP BY 1, 2
"""

STREAM_RATING_STATS_BY_MOVIE_SQL = f"""WITH {_RATING_STATUS}
SELECT movie_id, COUNT(*) AS requests, AVG(v) AS avg_score, MAX(sent_at AT TIME ZONE 'UTC') AS last_sent_at
FROM validated WHERE status = 'ok' GROUP BY movie_id
"""

STREAM_HOURLY_REQUEST_COUNTS_SQL = f"""WITH {_RATING_STATUS}
SELECT time_bucket(INTERVAL 1 HOUR, sent_at AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 HOUR, sent_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS requests, COUNT(*) FILTER (WHERE status = 'ok') AS accepted
FROM validated GROUP BY 1, 2
"""

STREAM_RETRY_DEDUP_SQL = """
SELECT _seq, sent_at AT TIME ZONE 'UTC' AS sent_at, movie_id, user_name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY sent_at, movie_id, user_name, score ORDER BY _seq) AS rn
  FROM rating_requests
) WHERE rn = 1
"""

STREAM_LATE_REQUESTS_SQL = """
SELECT _seq, sent_at AT TIME ZONE 'UTC' AS sent_at, high AT TIME ZONE 'UTC' AS high,
       CAST(floor(epoch_us(high) / 1000000 - epoch_us(sent_at) / 1000000) AS BIGINT) AS lag_seconds
FROM (
  SELECT _seq, sent_at,
         MAX(sent_at) OVER (ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM rating_requests
) WHERE sent_at < high - INTERVAL 1 HOUR
"""

STREAM_CATALOG_COUNTS_SQL = f"""
SELECT movie_id, ratings_count, numeric_scores,
       CASE WHEN numeric_scores > 0 THEN CAST(floor(total / numeric_scores) AS BIGINT) END AS avg_rating
FROM ({_CATALOG_STATS})
"""


def _strict(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {_strict(c)} IS NULL)"


BULK_LOAD_STRICT_SQL = f"""
WITH m AS (
  SELECT {_strict('id')} AS id, NULLIF(title, '') AS title, {_bad('id')} OR {_bad('year')} AS bad FROM lake_movies
), m_ok AS (
  SELECT COUNT(*) FILTER (WHERE bad) + COUNT(*) FILTER (WHERE id IS NULL) + (COUNT(id) - COUNT(DISTINCT id))
         + COUNT(*) FILTER (WHERE title IS NULL) = 0 AS ok, COUNT(*) AS n FROM m
), u AS (
  SELECT {_strict('id')} AS id, NULLIF(name, '') AS name, {_bad('id')} OR {_bad('age')} AS bad FROM lake_users
), u_ok AS (
  SELECT COUNT(*) FILTER (WHERE bad) + COUNT(*) FILTER (WHERE id IS NULL) + (COUNT(id) - COUNT(DISTINCT id))
         + COUNT(*) FILTER (WHERE name IS NULL) = 0 AS ok, COUNT(*) AS n FROM u
), r AS (
  SELECT {_strict('id')} AS id, {_strict('user_id')} AS user_id, {_strict('movie_id')} AS movie_id,
         {_strict('score')} AS score,
         {_bad('id')} OR {_bad('user_id')} OR {_bad('movie_id')} OR {_bad('score')} AS bad
  FROM lake_ratings
), r_ok AS (
  SELECT COUNT(*) FILTER (WHERE bad) + COUNT(*) FILTER (WHERE id IS NULL) + (COUNT(id) - COUNT(DISTINCT id))
         + COUNT(*) FILTER (WHERE score NOT BETWEEN 1 AND 5)
         + COUNT(*) FILTER (WHERE user_id IS NOT NULL AND (NOT (SELECT ok FROM u_ok)
                                                          OR user_id NOT IN (SELECT id FROM u WHERE id IS NOT NULL)))
         + COUNT(*) FILTER (WHERE movie_id IS NOT NULL AND (NOT (SELECT ok FROM m_ok)
                                                            OR movie_id NOT IN (SELECT id FROM m WHERE id IS NOT NULL)))
         = 0 AS ok, COUNT(*) AS n FROM r
)
SELECT 'movies' AS "table", ok AS loaded, CASE WHEN ok THEN n ELSE 0 END AS rows FROM m_ok
UNION ALL SELECT 'users', ok, CASE WHEN ok THEN n ELSE 0 END FROM u_ok
UNION ALL SELECT 'ratings', ok, CASE WHEN ok THEN n ELSE 0 END FROM r_ok
"""

INGEST_USER_REQUESTS_SQL = f"""
WITH lake_ids AS (
  SELECT DISTINCT CASE WHEN id IS NULL OR {_strip('id')} = '' THEN 0
                       WHEN regexp_full_match({_strip('id')}, '{NUMBER_PATTERN}') THEN TRY_CAST({_strip('id')} AS DOUBLE)
                  END AS v
  FROM lake_users
), base AS (
  SELECT CAST(coalesce(floor(max(v)), 0) AS BIGINT) AS b FROM lake_ids
), judged AS (
  SELECT _seq, {_strip('name')} AS name, {_strip('id')} AS t,
         CASE WHEN {_strip('name')} IS NULL OR {_strip('name')} = '' THEN 'missing_field'
              WHEN id IS NOT NULL AND id <> ''
                   AND NOT (regexp_full_match({_strip('id')}, '[0-9]+')
                            AND TRY_CAST({_strip('id')} AS BIGINT) BETWEEN 1 AND 2147483647) THEN 'invalid_id'
         END AS rejected,
         CASE WHEN id IS NOT NULL AND id <> '' AND regexp_full_match({_strip('id')}, '[0-9]+')
              THEN TRY_CAST({_strip('id')} AS BIGINT) END AS e
  FROM user_requests
), valid AS (
  SELECT _seq, e, SUM(CASE WHEN e IS NULL THEN 1 ELSE 0 END) OVER w AS c
  FROM judged WHERE rejected IS NULL
  WINDOW w AS (ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), running AS (
  SELECT _seq, e, c,
         greatest((SELECT b FROM base), coalesce(MAX(e - c) OVER incl, (SELECT b FROM base))) AS k_incl,
         greatest((SELECT b FROM base), coalesce(MAX(e - c) OVER excl, (SELECT b FROM base))) AS k_excl,
         MIN(_seq) OVER (PARTITION BY e) AS first_seq
  FROM valid
  WINDOW incl AS (ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         excl AS (ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), autos AS (
  SELECT _seq, c + k_incl AS auto_id FROM running WHERE e IS NULL
), decided AS (
  SELECT r._seq,
         CASE WHEN r.e IS NULL THEN 'created'
              WHEN r.e <= r.c + r.k_excl AND (
                     r.e IN (SELECT v FROM lake_ids WHERE v IS NOT NULL) OR r._seq > r.first_seq
                     OR EXISTS (SELECT 1 FROM autos a WHERE a.auto_id = r.e AND a._seq < r._seq))
              THEN 'id_conflict' ELSE 'created' END AS status,
         CASE WHEN r.e IS NULL THEN r.c + r.k_incl ELSE r.e END AS candidate
  FROM running r
)
SELECT j._seq, coalesce(j.rejected, d.status) AS status,
       CASE WHEN d.status = 'created' THEN CAST(d.candidate AS BIGINT) END AS user_id
FROM judged j LEFT JOIN decided d ON j._seq = d._seq
"""
