"""Golden answers on a small hand-made lake with edge cases.

The CSV files below are made up for the test: messy headers, padding, a
quoted comma, blanks, a null token, namesakes, duplicate ids, fractional and
out-of-range scores.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.operators.cleaning import clean_movies, clean_ratings, clean_users
from marquee.plans import catalog, ingest, marts
from marquee.plans.warehouse import loaded_warehouse
from marquee.sources.csv import scan_csv
from marquee.sources.lake import MOVIE_FIELDS, RATING_FIELDS, USER_FIELDS, Lake

MOVIES = ' ID ,Títle,GENRE,Year\n1, Harbor Lights ,Drama,2001\n2,"Salt, Sand",,\n3,Harbor Lights,Drama,2015\n4,Night Bus,Comedy,1999.0\n4,Night Bus II,Comedy,2003\n5,Unseen,Western,1960\n'
USERS = "id,name,age,country\n1,Ana,19,Chile\n2,Ben,20,Chile\n3,Caio,39, Peru\n4,Dora,49,Peru\n5,Eli,50,NA\n6,Fay,,\n6,Gus,30,Chile\n"
RATINGS = "id,User ID,movie-id,score\n1,1,1,5\n2,2,3,4\n3,3,1,4.9\n4,4,2,9\n4,4,2,3\n5,5,4,2\n5,5,4,5\n6,6,4,5.5\n7,1,2,0.9\n8,2,4,1\n"


@pytest.fixture(scope="module")
def lake(spark):
    root = tempfile.mkdtemp(prefix="fixture-lake-")
    for name, text in (("movies", MOVIES), ("users", USERS), ("ratings", RATINGS)):
        os.makedirs(f"{root}/{name}")
        with open(f"{root}/{name}/part-0.csv", "w", encoding="utf-8") as f:
            f.write(text)
    return Lake(
        scan_csv(spark, f"{root}/movies", MOVIE_FIELDS),
        scan_csv(spark, f"{root}/users", USER_FIELDS),
        scan_csv(spark, f"{root}/ratings", RATING_FIELDS),
    )


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_clean_tables(lake):
    assert sorted(rows(clean_movies(lake.movies), "id", "title", "genre", "year")) == [
        (1, "Harbor Lights", "Drama", 2001),
        (2, "Salt, Sand", "Unknown", 0),
        (3, "Harbor Lights", "Drama", 2015),
        (4, "Night Bus", "Comedy", 1999),
        (5, "Unseen", "Western", 1960),
    ]
    assert sorted(rows(clean_users(lake.users), "id", "name", "age", "country")) == [
        (1, "Ana", 19, "Chile"),
        (2, "Ben", 20, "Chile"),
        (3, "Caio", 39, "Peru"),
        (4, "Dora", 49, "Peru"),
        (5, "Eli", 50, "Unknown"),
        (6, "Fay", 0, "Unknown"),
    ]
    assert sorted(rows(clean_ratings(lake.ratings), "id", "user_id", "movie_id", "score")) == [
        (1, 1, 1, 5), (2, 2, 3, 4), (3, 3, 1, 4), (4, 4, 2, 3), (5, 5, 4, 2), (6, 6, 4, 5), (8, 2, 4, 1),
    ]


def test_marts(lake):
    w = loaded_warehouse(lake)
    top = rows(marts.top_movies(w), "position", "title", "genre", "avg_score", "total_ratings")
    assert [(p, t, g, float(a), n) for p, t, g, a, n in top] == [
        (1, "Harbor Lights", "Drama", 4.33, 3),
        (2, "Salt, Sand", "Unknown", 3.0, 1),
        (3, "Night Bus", "Comedy", 2.67, 3),
    ]
    by_country = rows(marts.avg_rating_by_country(w), "position", "country", "avg_score", "total_ratings")
    assert [(p, c, float(a), n) for p, c, a, n in by_country] == [
        (1, "Peru", 3.5, 2), (2, "Unknown", 3.5, 2), (3, "Chile", 3.33, 3),
    ]
    by_age = rows(marts.avg_rating_by_age_group(w).orderBy("position"), "age_group", "avg_score", "total_ratings")
    assert [(g, float(a), n) for g, a, n in by_age] == [
        ("under 20", 5.0, 2), ("30s", 4.0, 1), ("40s", 3.0, 1), ("20s", 2.5, 2), ("50+", 2.0, 1),
    ]
    assert [(g, float(a), n) for g, a, n in rows(marts.best_genre(w), "genre", "avg_score", "total_ratings")] == [
        ("Drama", 4.33, 3)
    ]
    assert rows(marts.most_rated_movies(w), "title", "total_ratings") == [
        ("Harbor Lights", 3), ("Night Bus", 3), ("Salt, Sand", 1),
    ]
    assert rows(marts.top_country(w), "country", "total_ratings") == [("Chile", 3)]


def test_movie_catalog_in_file_order(lake):
    listing = catalog.movie_catalog(lake.movies, lake.ratings).orderBy("line_no")
    assert rows(listing, "id", "year", "avg_rating_label", "ratings_count") == [
        ("1", "2001", "4", 2),
        ("2", "s/ano", "4", 3),
        ("3", "2015", "4", 1),
        ("4", "1999.0", "3", 4),
        ("4", "2003", "3", 4),
        ("5", "1960", "—", 0),
    ]


def test_next_ids(lake):
    assert dict(rows(catalog.next_ids(lake), "table", "next_id")) == {"movies": 6, "users": 7, "ratings": 9}


def test_rating_requests(spark, lake):
    requests = spark.createDataFrame(
        [
            (1, "1", "Ana", "4"),
            (2, "99", "Hal", "3"),
            (3, "2", "Ivy", "4.5"),
            (4, "99", "Ivy", "6"),
            (5, "3", "Ivy", "1"),
            (6, "3", None, "5"),
            (7, None, "Ana", "5"),
        ],
        "_seq BIGINT, movie_id STRING, user_name STRING, score STRING",
    ).withColumn("sent_at", F.current_timestamp())
    got = rows(ingest.rating_outcomes(requests, lake).orderBy("_seq"), "status", "rating_id", "user_id", "new_user")
    assert got == [
        ("created", 9, 1, False),
        ("unknown_movie", None, None, None),
        ("created", 10, 7, True),
        ("score_out_of_range", None, None, None),
        ("created", 11, 7, False),
        ("created", 12, 0, False),
        ("missing_field", None, None, None),
    ]


def test_user_requests(spark, lake):
    requests = spark.createDataFrame(
        [(1, None, "Jo"), (2, "20", "Kim"), (3, None, "Lu"), (4, "21", "Max"), (5, "3", "Ned")],
        "_seq BIGINT, id STRING, name STRING",
    ).withColumn("age", F.lit(None).cast("string")).withColumn("country", F.lit(None).cast("string"))
    got = rows(ingest.user_outcomes(requests, lake).orderBy("_seq"), "status", "user_id")
    assert got == [("created", 7), ("created", 20), ("created", 21), ("id_conflict", None), ("id_conflict", None)]


def test_bulk_load_loads_clean_tables_and_rejects_a_bad_score(spark):
    from marquee.plans.refresh import WarehouseStore, bulk_load_strict

    # Made-up lake lines that bind cleanly, except one rating with score 512.
    movies = spark.createDataFrame(
        [("1", "Harbor Lights", "Drama", "2001", 0), ("2", "Night Bus", "", "", 1)],
        "id STRING, title STRING, genre STRING, year STRING, line_no BIGINT",
    )
    users = spark.createDataFrame(
        [("1", "Ana", "19", "Chile", 0), ("2", "Ben", None, "", 1)],
        "id STRING, name STRING, age STRING, country STRING, line_no BIGINT",
    )
    ratings = spark.createDataFrame(
        [("1", "1", "1", "5", None, 0), ("2", "2", "2", "512", None, 1), ("3", None, "2", "3", None, 2)],
        "id STRING, user_id STRING, movie_id STRING, score STRING, comment STRING, line_no BIGINT",
    )
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="bulk-"), "bulk_test")
    result = rows(bulk_load_strict(spark, Lake(movies, users, ratings), store), "table", "loaded", "rows")
    assert result == [("movies", True, 2), ("users", True, 2), ("ratings", False, 0)]
    assert store.table("ratings").count() == 0
    assert sorted(rows(store.table("movies"), "id", "genre", "year")) == [(1, "Drama", 2001), (2, None, None)]
    fixed = ratings.where("score != '512'")
    result = rows(bulk_load_strict(spark, Lake(movies, users, fixed), store), "table", "loaded", "rows")
    assert result == [("movies", True, 2), ("users", True, 2), ("ratings", True, 2)]


def test_strict_refresh_succeeds_then_rejects_without_changing_the_warehouse(spark):
    from marquee.plans.refresh import RefreshRejected, WarehouseStore, full_refresh

    # Made-up clean lake: every id reads, every rating has a user and a movie.
    movies = spark.createDataFrame(
        [("1", "Harbor Lights", "Drama", "2001", 0), ("1", "Dup", "Drama", "2002", 1), ("2", "Night Bus", "Comedy", "", 2)],
        "id STRING, title STRING, genre STRING, year STRING, line_no BIGINT",
    )
    users = spark.createDataFrame(
        [("1", "Ana", "19", "Chile", 0), ("2", "Ben", "44", "Peru", 1)],
        "id STRING, name STRING, age STRING, country STRING, line_no BIGINT",
    )
    ratings = spark.createDataFrame(
        [("1", "1", "1", "5", None, 0), ("2", "2", "2", "4.5", None, 1), ("3", "2", "1", "9", None, 2)],
        "id STRING, user_id STRING, movie_id STRING, score STRING, comment STRING, line_no BIGINT",
    )
    root = tempfile.mkdtemp(prefix="strict-")
    store = WarehouseStore(spark, f"{root}/warehouse", "strict_test")
    counts = rows(full_refresh(spark, Lake(movies, users, ratings), store, f"{root}/stage-1"), "table", "extracted", "cleaned", "loaded")
    assert counts == [("movies", 3, 2, 2), ("users", 2, 2, 2), ("ratings", 3, 2, 2)]
    assert sorted(rows(store.table("ratings"), "id", "score")) == [(1, 5), (2, 4)]
    assert rows(spark.table("strict_test.best_genre"), "genre") == [("Drama",)]
    anonymous = ratings.union(spark.createDataFrame([("4", "0", "1", "3", None, 3)], ratings.schema))
    with pytest.raises(RefreshRejected):
        full_refresh(spark, Lake(movies, users, anonymous), store, f"{root}/stage-2")
    assert store.table("ratings").count() == 2
