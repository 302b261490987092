"""Reports on how the service is used, from its accepted rating requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import strip
from marquee.plans.ingest import OK, is_blank, validate_rating_requests

CHART_LENGTH = 10


def sent_on(sent_at: str = "sent_at") -> Column:
    """The UTC day of a timestamp, as the number of days since 1970-01-01."""
    return F.floor(F.unix_seconds(sent_at) / 86400).cast("int")


def rater_retention(requests: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """(cohort_month, months_later, raters, cohort_size, share): of the raters
    who sent their first accepted request in a month, how many sent one in each
    month since. Raters are told apart by their trimmed names.

    Requests are reduced to the months of each rater in one shuffle; a rater
    who sends thousands of requests counts as much as one who sends one."""
    accepted = validate_rating_requests(requests, raw_movies).where(F.col("status") == OK)
    month = F.trunc(F.date_from_unix_date(sent_on()), "month")
    named = accepted.select(strip("user_name").alias("rater"), month.alias("month")).where(~is_blank(F.col("rater")))
    months = named.groupBy("rater").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = months.select("cohort_month", F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("raters"))
    size = F.first("raters").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("raters") / F.col("cohort_size"))


def weekly_movie_chart(requests: DataFrame, raw_movies: DataFrame, length: int = CHART_LENGTH) -> DataFrame:
    """(week_start, position, movie_id, title, requests, previous_position):
    each week's movies with the most accepted requests, and their place in the
    week before among all of its movies. Weeks start on Monday, UTC.

    Ranking a whole week would put it into one task. Instead the few movies on
    the chart are sent to the counts of the week before, where every task counts
    the movies ahead of them."""
    accepted = validate_rating_requests(requests, raw_movies).where(F.col("status") == OK)
    week = sent_on() - F.pmod(sent_on() + 3, F.lit(7))  # day 0 was a Thursday
    counts = accepted.groupBy(week.alias("week"), "movie_id").agg(F.count(F.lit(1)).alias("requests"))
    best = Window.partitionBy("week").orderBy(F.desc("requests"), "movie_id")
    chart = counts.withColumn("position", F.row_number().over(best)).where(F.col("position") <= length)
    before = counts.select((F.col("week") + 7).alias("week"), F.col("movie_id").alias("other"), F.col("requests").alias("others"))
    placed = before.join(F.broadcast(chart.select("week", "movie_id")), "week")  # ``length`` rows a week
    own = before.join(F.broadcast(chart.select("week", F.col("movie_id").alias("other"))), ["week", "other"])
    own = own.select("week", F.col("other").alias("movie_id"), F.col("others").alias("own"))
    ahead = (F.col("others") > F.col("own")) | ((F.col("others") == F.col("own")) & (F.col("other") <= F.col("movie_id")))
    previous = placed.join(F.broadcast(own), ["week", "movie_id"]).where(ahead).groupBy("week", "movie_id").agg(
        F.count(F.lit(1)).cast("int").alias("previous_position")
    )
    lines = raw_movies.select(strip("id").alias("movie_id"), "line_no", strip("title").alias("title"))
    titles = lines.join(F.broadcast(chart.select("movie_id").distinct()), "movie_id", "left_semi").groupBy("movie_id").agg(
        F.min(F.struct("line_no", "title"))["title"].alias("title")
    )
    return chart.join(previous, ["week", "movie_id"], "left").join(titles, "movie_id", "left").select(
        F.date_from_unix_date("week").alias("week_start"),
        "position",
        "movie_id",
        F.coalesce("title", F.lit("")).alias("title"),
        "requests",
        "previous_position",
    )
