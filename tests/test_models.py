"""Model jobs: held-out accuracy and the shape of their answers."""

import math

import pytest
from pyspark.sql import functions as F

from tables import tables_dir
from marquee import jobs


@pytest.fixture(scope="module")
def folder():
    return tables_dir("odd")


def test_score_prediction_beats_the_global_mean(spark, folder):
    predictions = jobs.score_prediction(spark, folder)
    w = jobs.warehouse(spark, folder)
    mu = w.ratings.select(F.avg("score")).first()[0]
    stats = predictions.agg(
        F.avg((F.col("score") - F.col("predicted_score")) ** 2).alias("model"),
        F.avg((F.col("score") - F.lit(mu)) ** 2).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert stats["n"] > 0
    assert math.sqrt(stats["model"]) < math.sqrt(stats["baseline"])


def test_recommendations_are_unseen_and_ten_per_user(spark, folder):
    recs = jobs.movie_recommendations(spark, folder)
    seen = jobs.warehouse(spark, folder).ratings.select("user_id", "movie_id")
    assert recs.join(seen, ["user_id", "movie_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("last"))
    assert per_user.where("n != 10 OR last != 10").count() == 0


def test_every_rating_user_has_one_cluster(spark, folder):
    clusters = jobs.user_taste_clusters(spark, folder)
    raters = jobs.warehouse(spark, folder).ratings.select("user_id").distinct()
    assert clusters.count() == raters.count() == clusters.select("user_id").distinct().count()
