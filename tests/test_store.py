"""The lasting warehouse: declared tables, checked appends, reopening."""

import tempfile

import pytest

from marquee.plans.refresh import publish_marts
from marquee.plans.store import WarehouseStore


@pytest.fixture(scope="module")
def frames(spark):
    """Made-up warehouse rows."""

    def make(movies=(), users=(), ratings=()):
        found = {
            "movies": [(i, title, "Drama", 2001) for i, title in movies],
            "users": [(i, name, 30, "Chile") for i, name in users],
            "ratings": list(ratings),
        }
        columns = {
            "movies": "id INT, title STRING, genre STRING, year INT",
            "users": "id INT, name STRING, age INT, country STRING",
            "ratings": "id INT, user_id INT, movie_id INT, score INT",
        }
        return {t: spark.createDataFrame(rows, columns[t]) for t, rows in found.items() if rows}

    return make


def counts(store):
    return [store.table(t).count() for t in ("movies", "users", "ratings")]


def test_appends_are_whole_or_refused(spark, frames):
    root = tempfile.mkdtemp(prefix="store-")
    store = WarehouseStore(spark, f"{root}/warehouse", "appends_test")
    store.create_tables()
    assert counts(store) == [0, 0, 0]
    assert [f"{c} {t}" for c, t in store.table("users").dtypes] == ["id int", "name string", "age int", "country string"]
    first = frames([(1, "Harbor"), (2, "Bus")], [(1, "Ana")], [(10, 1, 1, 5)])
    # Columns are matched by name, whatever their order.
    first["movies"] = first["movies"].select("year", "genre", "title", "id")
    assert store.append(first, f"{root}/1") == []
    assert store.table("movies").where("id = 1").first()["title"] == "Harbor"
    refused = {
        "ratings: id already loaded": frames([(3, "New")], [], [(10, 1, 1, 4)]),
        "movies: id already loaded": frames([(2, "Again"), (4, "New")], [(2, "Ben")]),
        "movies: title missing": frames([(5, None)], [(3, "Caio")]),
        "users: name missing": frames([(5, "New")], [(3, None)]),
        "movies: id repeated": frames([(6, "Twice"), (6, "Twice")]),
        "users: id missing": frames([(7, "New")], [(None, "Dora")]),
        "ratings: score out of range": frames([], [], [(11, 1, 1, 5), (12, 1, 1, 6)]),
        "ratings: user or movie not loaded": frames([], [], [(11, 1, 1, 5), (12, 9, 1, 3)]),
    }
    for n, (rule, delivery) in enumerate(refused.items()):
        assert store.append(delivery, f"{root}/refused-{n}") == [rule]
        assert counts(store) == [2, 1, 1]
    assert store.append(frames([(3, "New")], [], [(11, 1, 3, 2)]), f"{root}/2") == []
    store.create_tables()
    assert counts(store) == [3, 1, 2]


def test_a_later_session_finds_the_last_complete_version(spark, frames, monkeypatch):
    root = tempfile.mkdtemp(prefix="later-")
    store = WarehouseStore(spark, root, "later_test")
    store.replace(frames([(1, "Old")], [(1, "Ana")], [(1, 1, 1, 5)]))
    publish_marts(spark, "later_test")
    new = frames([(1, "New")], [(1, "Ana")], [(1, 1, 1, 3)])

    def stop(*_):
        raise KeyboardInterrupt

    # Stopped after the new version was recorded, before any table moved.
    with monkeypatch.context() as patched:
        patched.setattr(WarehouseStore, "point", stop)
        with pytest.raises(KeyboardInterrupt):
            store.replace(new)
    assert store.table("movies").first()["title"] == "Old"
    WarehouseStore(spark, root, "later_test")
    assert [(r["title"], r["total_ratings"]) for r in spark.table("later_test.top_movies").collect()] == [("New", 1)]
    # A session whose catalog is empty.
    spark.sql("DROP DATABASE later_test CASCADE")
    again = WarehouseStore(spark, root, "later_test")
    assert again.table("movies").first()["title"] == "New" and again.table("ratings").first()["score"] == 3


def test_each_mart_view_runs_its_own_mart_only(spark, frames):
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="views-"), "views_test")
    store.replace(frames([(1, "Harbor")], [(1, "Ana")], [(1, 1, 1, 5)]))
    publish_marts(spark, "views_test")
    assert spark.table("views_test.best_genre").columns == ["genre", "avg_score", "total_ratings"]
    for view, table, other in (("best_genre", "movies", "users"), ("avg_rating_by_country", "users", "movies")):
        plan = spark.table(f"views_test.{view}")._jdf.queryExecution().optimizedPlan().toString()
        assert f"{table}[" in plan and f"{other}[" not in plan
    # Replacing the common view alone changes all four.
    spark.sql("CREATE OR REPLACE VIEW views_test.marts AS SELECT * FROM (SELECT 'best_genre' AS mart, 1 AS position, 'x' AS title, 'x' AS genre, 'x' AS country, 'x' AS age_group, 1 AS avg_score, 1 AS total_ratings) WHERE mart = 'none'")
    assert spark.table("views_test.top_movies").count() == spark.table("views_test.best_genre").count() == 0
