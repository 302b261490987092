import numpy as np
import pytest

from marquee.operators import best_items
from marquee.plans import models
from marquee.plans.warehouse import Warehouse


@pytest.mark.parametrize("movies", [5, 700])
def test_each_user_gets_the_best_of_all_unseen_items(spark, monkeypatch, movies):
    monkeypatch.setattr(best_items, "GROUP_ITEMS", 100)
    monkeypatch.setattr(best_items, "BATCH_USERS", 30)
    rng = np.random.default_rng(5)
    users, items = (rng.random((n, 4)).astype(np.float32) ** 3 for n in (80, movies))
    seen = [rng.choice(movies, u % movies, replace=False) for u in range(80)]
    wanted = {}
    for u, gone in enumerate(seen):
        scores = users[u].astype(float) @ items.T.astype(float)
        left = sorted((-scores[i], i) for i in range(movies) if i not in gone)[:7]
        wanted |= {(u, place): -score for place, (score, _) in enumerate(left, 1)}
    found = best_items.best_unseen_items(
        spark.createDataFrame([(u, users[u].tolist(), seen[u].tolist()) for u in range(80)], "user_id INT, features ARRAY<FLOAT>, seen ARRAY<INT>"),
        spark.createDataFrame([(i, items[i].tolist()) for i in range(movies)], "id INT, features ARRAY<FLOAT>"),
        7,
    ).collect()
    assert {(r["user_id"], r["position"]): r["score"] for r in found} == pytest.approx(wanted, rel=1e-5)
    assert not any(r["item_id"] in seen[r["user_id"]] for r in found)


def test_recommendations_do_not_pair_all_users_with_all_movies(spark):
    rows = [(u, m, 1 + (u * m) % 5) for u in range(1, 41) for m in range(1, 31) if (u * 7 + m * m) % 3 == 0]
    ratings = spark.createDataFrame(rows, "user_id INT, movie_id INT, score INT")
    found = models.movie_recommendations(Warehouse(movies=None, users=None, ratings=ratings), k=4)
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()
    assert found.groupBy("user_id").count().where("count = 4").count() == ratings.select("user_id").distinct().count()
