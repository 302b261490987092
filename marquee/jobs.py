"""Runnable jobs: each takes a session and the folder holding the service's
tables (``lake_movies.parquet`` ... ``rating_requests.parquet``) and returns
its result as a DataFrame.

Jobs over "the warehouse" derive the loaded tables of the quarantining
refresh lazily from the lake, so one plan covers cleaning, integrity rules
and the report; :mod:`marquee.plans.refresh` writes the same tables when a
materialised warehouse is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import checks, cleaning
from marquee.plans import audits, catalog, estimates, films, incremental, ingest, lake_files, marts, models, profile, refresh, request_reports
from marquee.plans.store import WarehouseStore
from marquee.plans.warehouse import Warehouse, loaded_warehouse
from marquee.sources import exports
from marquee.sources.appendable import AppendableLake
from marquee.sources.lake import Lake, read_table
from marquee.streaming import aggregates
from marquee.streaming import requests as request_checks
from marquee.streaming.ingest import request_stream, run_ingest_stream
from marquee.workspace import checkpoint_root, run_folder

#: Session settings that name a lasting warehouse for the refresh jobs.
WAREHOUSE_FOLDER, WAREHOUSE_DATABASE = "spark.marquee.warehouse.folder", "spark.marquee.warehouse.database"


def lake(spark: SparkSession, tables_dir: str) -> Lake:
    return Lake.read(spark, tables_dir)


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return loaded_warehouse(lake(spark, tables_dir))


# -- cleaning -----------------------------------------------------------------


def clean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_movies(lake(spark, tables_dir).movies)


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_users(lake(spark, tables_dir).users)


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_ratings(lake(spark, tables_dir).ratings)


# -- marts and reports --------------------------------------------------------


def top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.top_movies(warehouse(spark, tables_dir))


def avg_rating_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.avg_rating_by_country(warehouse(spark, tables_dir))


def avg_rating_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.avg_rating_by_age_group(warehouse(spark, tables_dir))


def best_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.best_genre(warehouse(spark, tables_dir))


def most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.most_rated_movies(warehouse(spark, tables_dir))


def top_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.top_country(warehouse(spark, tables_dir))


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.top_movies_per_genre(warehouse(spark, tables_dir))


def genre_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.genre_by_country(warehouse(spark, tables_dir))


def genre_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.genre_by_age_group(warehouse(spark, tables_dir))


def genre_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.genre_by_decade(warehouse(spark, tables_dir))


def movie_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.movie_score_histogram(warehouse(spark, tables_dir))


def movie_popularity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.movie_popularity_rank(warehouse(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.user_activity(warehouse(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.unrated_movies(warehouse(spark, tables_dir))


def inactive_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.inactive_users(warehouse(spark, tables_dir))


def run_etl_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.run_etl_reports(warehouse(spark, tables_dir))


def run_script_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.run_script_reports(warehouse(spark, tables_dir))


# -- the service's listings ----------------------------------------------------


def movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk = lake(spark, tables_dir)
    return catalog.movie_catalog(lk.movies, lk.ratings)


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.list_users(lake(spark, tables_dir).users)


def next_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.next_ids(lake(spark, tables_dir))


def export_movie_catalog_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "movie_catalog_json")
    listing = movie_catalog(spark, tables_dir)
    exports.write_json_lines(exports.catalog_json(listing), folder)
    return exports.read_json_lines(spark, folder, listing)


def export_users_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "users_json")
    listing = list_users(spark, tables_dir)
    exports.write_json_lines(exports.users_json(listing), folder)
    return exports.read_json_lines(spark, folder, listing)


# -- checks and audits ---------------------------------------------------------


def cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.cast_failures(lake(spark, tables_dir))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.check_primary_keys(lake(spark, tables_dir))


def check_required_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.check_required_text(lake(spark, tables_dir))


def check_rating_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.check_rating_references(lake(spark, tables_dir))


def check_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_score_range(lake(spark, tables_dir).ratings)


def strict_refresh_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.strict_refresh_violations(lake(spark, tables_dir))


def duplicate_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_id_audit(lake(spark, tables_dir))


def repeat_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.repeat_ratings(lake(spark, tables_dir))


def namesake_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.namesake_movies(lake(spark, tables_dir))


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.country_spelling_variants(lake(spark, tables_dir))


def catalog_vs_mart_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk = lake(spark, tables_dir)
    return audits.catalog_vs_mart_gap(lk, loaded_warehouse(lk))


def lake_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.lake_profile(lake(spark, tables_dir))


# -- refreshes -------------------------------------------------------------------


def _store(spark: SparkSession, name: str) -> tuple[WarehouseStore, str]:
    """The warehouse that the session names, and a new staging folder. Without
    these settings every run has a warehouse of its own."""
    root = run_folder(spark, name)
    folder = spark.conf.get(WAREHOUSE_FOLDER, f"{root}/warehouse")
    database = spark.conf.get(WAREHOUSE_DATABASE, "marquee_" + root.rsplit("-", 1)[-1])
    return WarehouseStore(spark, folder, database), f"{root}/staging"


def full_refresh_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, staging = _store(spark, "refresh")
    return refresh.full_refresh_quarantine(spark, lake(spark, tables_dir), store, staging)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict refresh from the lake that is kept tidy (``tidy_movies``,
    ``tidy_users``, ``tidy_ratings``); raises
    :class:`marquee.plans.refresh.RefreshRejected` when it breaks a warehouse
    rule."""
    store, staging = _store(spark, "strict_refresh")
    return refresh.full_refresh(spark, Lake.read(spark, tables_dir, "tidy"), store, staging)


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh_quarantine(spark, tables_dir).select("table", "extracted", "cleaned", "loaded")


def refresh_quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, staging = _store(spark, "refresh")
    refresh.full_refresh_quarantine(spark, lake(spark, tables_dir), store, staging)
    return store.table("quarantine")


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, staging = _store(spark, "refresh")
    refresh.full_refresh_quarantine(spark, lake(spark, tables_dir), store, staging)
    return refresh.published_mart_rows(spark, store.database)


def bulk_load_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, _ = _store(spark, "bulk_load")
    return refresh.bulk_load_strict(spark, lake(spark, tables_dir), store)


# -- ingestion -------------------------------------------------------------------


def requests_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _appendable(spark: SparkSession, tables_dir: str, name: str) -> tuple[AppendableLake, str]:
    root = run_folder(spark, name)
    return AppendableLake(spark, tables_dir, f"{root}/lake"), f"{root}/stage"


def validate_rating_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = requests_table(spark, tables_dir, "rating_requests")
    return ingest.validate_rating_requests(requests, lake(spark, tables_dir).movies).select("_seq", "status")


def ingest_movie_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, stage = _appendable(spark, tables_dir, "ingest_movies")
    requests = requests_table(spark, tables_dir, "movie_requests")
    return ingest.ingest_movie_requests(spark, requests, store, stage, "all")


def ingest_user_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, stage = _appendable(spark, tables_dir, "ingest_users")
    requests = requests_table(spark, tables_dir, "user_requests")
    return ingest.ingest_user_requests(spark, requests, store, stage, "all")


def ingest_rating_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, stage = _appendable(spark, tables_dir, "ingest_ratings")
    requests = requests_table(spark, tables_dir, "rating_requests")
    return ingest.ingest_rating_requests(spark, requests, store, stage, "all")


def resolve_rating_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk = lake(spark, tables_dir)
    requests = requests_table(spark, tables_dir, "rating_requests")
    accepted = ingest.validate_rating_requests(requests, lk.movies).where("status = 'ok'")
    next_user = ingest.next_id_values(lk, ("users",))["users"]
    return ingest.resolve_rating_users(accepted, lk.users, next_user, requests.select("_seq"))


def request_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = requests_table(spark, tables_dir, "rating_requests")
    return ingest.request_outcomes_daily(ingest.rating_outcomes(requests, lake(spark, tables_dir)))


def rater_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = requests_table(spark, tables_dir, "rating_requests")
    return request_reports.rater_retention(requests, lake(spark, tables_dir).movies)


def weekly_movie_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = requests_table(spark, tables_dir, "rating_requests")
    return request_reports.weekly_movie_chart(requests, lake(spark, tables_dir).movies)


def merge_duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the movie requests, load the warehouse, and keep one movie of
    each film in it."""
    appendable, stage = _appendable(spark, tables_dir, "merge_movies")
    ingest.ingest_movie_requests(spark, requests_table(spark, tables_dir, "movie_requests"), appendable, stage, "all")
    store, staging = _store(spark, "merge_movies")
    refresh.full_refresh_quarantine(spark, appendable.lake(), store, staging)
    return films.merge_duplicate_movies(store, staging)


# -- estimates and models ----------------------------------------------------------


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return estimates.approx_distinct_raters_per_movie(warehouse(spark, tables_dir))


def approx_distinct_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_users_by_country(warehouse(spark, tables_dir))


def approx_median_score_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_median_score_by_genre(warehouse(spark, tables_dir))


def approx_heavy_hitter_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_heavy_hitter_movies(warehouse(spark, tables_dir))


def rating_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return models.rating_graph_components(warehouse(spark, tables_dir))


def movie_baseline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return models.movie_baseline_scores(warehouse(spark, tables_dir))


# -- streams -----------------------------------------------------------------------


def _stream_ingest(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    root = run_folder(spark, f"stream_{table}")
    store = AppendableLake(spark, tables_dir, f"{root}/lake")
    requests = request_stream(spark, tables_dir, table)
    return run_ingest_stream(spark, requests, table, store, f"{root}/stage", f"{root}/checkpoint")


def stream_ingest_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_ingest(spark, tables_dir, "movie_requests")


def stream_ingest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_ingest(spark, tables_dir, "user_requests")


def stream_ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_ingest(spark, tables_dir, "rating_requests")


def stream_rating_stats_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_rating_stats")
    requests = request_stream(spark, tables_dir, "rating_requests")
    movies = lake(spark, tables_dir).movies
    return aggregates.stream_rating_stats_by_movie(spark, requests, movies, f"{root}/stats", f"{root}/checkpoint")


def stream_hourly_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_hourly")
    last_sent = requests_table(spark, tables_dir, "rating_requests").agg(F.max("sent_at")).first()[0]
    requests = request_stream(spark, tables_dir, "rating_requests")
    movies = lake(spark, tables_dir).movies
    return aggregates.stream_hourly_request_counts(spark, requests, movies, root, last_sent)


def stream_retry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_retry_dedup")
    return request_checks.stream_retry_dedup(spark, request_stream(spark, tables_dir, "rating_requests"), root)


def stream_late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_late")
    return request_checks.stream_late_requests(spark, request_stream(spark, tables_dir, "rating_requests"), root)


def stream_catalog_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_catalog")
    lines = request_stream(spark, tables_dir, "lake_ratings")
    return aggregates.stream_catalog_counts(spark, lines, f"{root}/counts", f"{root}/checkpoint")


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the lake's new lines into the warehouse that the session names;
    returns the progress of all runs so far."""
    store, _ = _store(spark, "incremental")
    job = incremental.IncrementalRefresh(spark, store, f"{store.root}/_progress")
    job.refresh(lake(spark, tables_dir))
    return job.progress()


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return models.movie_recommendations(warehouse(spark, tables_dir))


def score_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.score_prediction(warehouse(spark, tables_dir))


def user_taste_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.user_taste_clusters(warehouse(spark, tables_dir))


def rewrite_lake_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the ratings lake dataset as CSV (id, user_id, movie_id,
    score) and read it back."""
    folder = run_folder(spark, "lake_ratings_csv")
    return lake_files.rewrite_lake_dataset(spark, lake(spark, tables_dir).ratings, folder)


def co_rated_movie_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return models.co_rated_movie_pairs(warehouse(spark, tables_dir))
