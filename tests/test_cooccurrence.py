"""Counting movies rated by the same users."""

from marquee.operators.cooccurrence import co_rated_counts


def test_movie_pairs_are_shuffled_once(spark):
    rows = [(user, movie) for user in range(20) for movie in range(user % 5, 12)]
    counts = co_rated_counts(spark.createDataFrame(rows, "user_id INT, movie_id INT"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(movie_id#") == 1
    assert {tuple(r) for r in counts.where("movie_id = 0").collect()} == {(0, m, 4) for m in range(1, 12)}
