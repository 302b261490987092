"""How much work the model jobs do on their way to a result."""

from marquee.plans import models
from marquee.plans.warehouse import Warehouse


def rated(spark):
    """Made-up ratings: 60 users with about a third of 40 movies each."""
    rows = [(u, m, 1 + (u * m) % 5) for u in range(1, 61) for m in range(1, 41) if (u * 7 + m * m) % 3 == 0]
    return spark.createDataFrame(rows, "user_id INT, movie_id INT, score INT")


def test_baseline_scores_need_few_passes(spark, monkeypatch):
    names, real = [], models.saved
    monkeypatch.setattr(models, "saved", lambda df, name: names.append(name) or real(df, name))
    scores = models.movie_baseline_scores(Warehouse(movies=None, users=None, ratings=rated(spark)))
    assert scores.count() == 40 and names.count("offsets") <= 12
