"""Set-based ingestion equals applying the requests one at a time."""

import pytest

import sequential_model as model
from tables import tables_dir
from marquee.plans import ingest
from marquee.sources.lake import Lake, read_table

# Small buckets so that running counts cross many bucket boundaries.
BUCKET = 97


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return tables_dir(request.param)


def test_movie_requests_match_sequential_model(spark, folder):
    requests = read_table(spark, folder, "movie_requests")
    got = ingest.movie_outcomes(requests, Lake.read(spark, folder), BUCKET).collect()
    assert {r["_seq"]: (r["status"], r["movie_id"]) for r in got} == model.movie_outcomes(folder)


def test_user_requests_match_sequential_model(spark, folder):
    requests = read_table(spark, folder, "user_requests")
    got = ingest.user_outcomes(requests, Lake.read(spark, folder), BUCKET).collect()
    assert {r["_seq"]: (r["status"], r["user_id"]) for r in got} == model.user_outcomes(folder)


def test_rating_requests_match_sequential_model(spark, folder):
    requests = read_table(spark, folder, "rating_requests")
    got = ingest.rating_outcomes(requests, Lake.read(spark, folder), BUCKET).collect()
    actual = {r["_seq"]: (r["status"], r["rating_id"], r["user_id"], r["new_user"], r["score"]) for r in got}
    assert actual == model.rating_outcomes(folder)
