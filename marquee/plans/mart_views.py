"""SQL text of the four published mart views.

Views are stored as SQL over the warehouse tables, so a query of a view always
reads the tables as they are at that moment. Placeholders: ``{movies}``,
``{users}`` and ``{ratings}`` name the warehouse tables, and ``{div}`` is the
dialect's integer division operator ('div' in Spark SQL, '//' in DuckDB).

Means are computed exactly from integer sums: the rounded mean in hundredths
is (200 * sum + n) div (2 * n). Ratings are first reduced per movie or per
user, then joined to the dimension table and re-aggregated.
"""

ROUNDED_MEAN_SQL = "CAST(CAST(((200 * s + n) {div} (2 * n)) AS DECIMAL(20,0)) / 100 AS DECIMAL(3,2))"

TOP_MOVIES_SQL = """
WITH by_movie AS (
  SELECT movie_id, CAST(SUM(score) AS BIGINT) AS s, COUNT(*) AS n FROM {ratings} GROUP BY movie_id
), grouped AS (
  SELECT m.title, m.genre, CAST(SUM(b.s) AS BIGINT) AS s, CAST(SUM(b.n) AS BIGINT) AS n
  FROM by_movie b JOIN {movies} m ON b.movie_id = m.id
  GROUP BY m.title, m.genre
), scored AS (
  SELECT title, genre, """ + ROUNDED_MEAN_SQL + """ AS avg_score, n AS total_ratings FROM grouped
), best AS (
  SELECT * FROM scored
  ORDER BY avg_score DESC NULLS FIRST, total_ratings DESC, title ASC NULLS LAST, genre ASC NULLS LAST
  LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC NULLS FIRST, total_ratings DESC,
                               title ASC NULLS LAST, genre ASC NULLS LAST) AS INT) AS position,
       title, genre, avg_score, total_ratings
FROM best
"""

AVG_RATING_BY_COUNTRY_SQL = """
WITH by_user AS (
  SELECT user_id, CAST(SUM(score) AS BIGINT) AS s, COUNT(*) AS n FROM {ratings} GROUP BY user_id
), grouped AS (
  SELECT u.country, CAST(SUM(b.s) AS BIGINT) AS s, CAST(SUM(b.n) AS BIGINT) AS n
  FROM by_user b JOIN {users} u ON b.user_id = u.id
  GROUP BY u.country
), scored AS (
  SELECT country, """ + ROUNDED_MEAN_SQL + """ AS avg_score, n AS total_ratings FROM grouped
)
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC NULLS FIRST, country ASC NULLS LAST) AS INT) AS position,
       country, avg_score, total_ratings
FROM scored
"""

AVG_RATING_BY_AGE_GROUP_SQL = """
WITH by_user AS (
  SELECT user_id, CAST(SUM(score) AS BIGINT) AS s, COUNT(*) AS n FROM {ratings} GROUP BY user_id
), bucketed AS (
  SELECT CASE WHEN u.age < 20 THEN 'under 20' WHEN u.age < 30 THEN '20s'
              WHEN u.age < 40 THEN '30s' WHEN u.age < 50 THEN '40s' ELSE '50+' END AS age_group,
         b.s, b.n
  FROM by_user b JOIN {users} u ON b.user_id = u.id
), grouped AS (
  SELECT age_group, CAST(SUM(s) AS BIGINT) AS s, CAST(SUM(n) AS BIGINT) AS n FROM bucketed GROUP BY age_group
), scored AS (
  SELECT age_group, """ + ROUNDED_MEAN_SQL + """ AS avg_score, n AS total_ratings FROM grouped
)
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC NULLS FIRST, age_group ASC NULLS LAST) AS INT) AS position,
       age_group, avg_score, total_ratings
FROM scored
"""

BEST_GENRE_SQL = """
WITH by_movie AS (
  SELECT movie_id, CAST(SUM(score) AS BIGINT) AS s, COUNT(*) AS n FROM {ratings} GROUP BY movie_id
), grouped AS (
  SELECT m.genre, CAST(SUM(b.s) AS BIGINT) AS s, CAST(SUM(b.n) AS BIGINT) AS n
  FROM by_movie b JOIN {movies} m ON b.movie_id = m.id
  GROUP BY m.genre
)
SELECT genre, """ + ROUNDED_MEAN_SQL + """ AS avg_score, n AS total_ratings
FROM grouped
ORDER BY avg_score DESC NULLS FIRST, total_ratings DESC, genre ASC NULLS LAST
LIMIT 1
"""

MART_SQL = {
    "top_movies": TOP_MOVIES_SQL,
    "avg_rating_by_country": AVG_RATING_BY_COUNTRY_SQL,
    "avg_rating_by_age_group": AVG_RATING_BY_AGE_GROUP_SQL,
    "best_genre": BEST_GENRE_SQL,
}

# The columns that name a row's group in each view.
VIEW_COLUMNS = {
    "top_movies": ("position", "title", "genre"),
    "avg_rating_by_country": ("position", "country"),
    "avg_rating_by_age_group": ("position", "age_group"),
    "best_genre": ("genre",),
}
COMMON_VIEW = "marts"


def common_sql(tables: dict[str, str]) -> str:
    """All marts over the named tables as one query. Its column ``mart`` is a
    constant in each part, so a view that selects one mart runs only that."""
    every = list(dict.fromkeys(c for columns in VIEW_COLUMNS.values() for c in columns))
    parts = []
    for mart, columns in VIEW_COLUMNS.items():
        chosen = ", ".join(c if c in columns else f"NULL AS {c}" for c in every)
        query = MART_SQL[mart].format(div="div", **tables)
        parts.append(f"SELECT '{mart}' AS mart, {chosen}, avg_score, total_ratings FROM ({query})")
    return " UNION ALL ".join(parts)


# How each view's rows map onto the common (position, label) layout.
VIEW_LABELS = {
    "top_movies": "concat_ws(' / ', title, genre)",
    "avg_rating_by_country": "country",
    "avg_rating_by_age_group": "age_group",
    "best_genre": "genre",
}
