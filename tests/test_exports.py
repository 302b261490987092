"""JSON listings parse back to exactly the listing rows."""

import json

from tables import tables_dir
from marquee import jobs


def test_catalog_json_round_trip(spark):
    folder = tables_dir("odd")
    listing = {r["line_no"]: r for r in jobs.movie_catalog(spark, folder).collect()}
    exported = jobs.export_movie_catalog_json(spark, folder).collect()
    assert len(exported) == len(listing)
    for row in exported:
        obj = json.loads(row["json"])
        want = listing[row["line_no"]]
        assert set(obj) == {"id", "title", "genre", "year", "avg_rating", "ratings_count"}
        assert (obj["id"], obj["title"], obj["genre"], obj["year"]) == (want["id"], want["title"], want["genre"], want["year"])
        assert obj["ratings_count"] == want["ratings_count"]
        assert obj["avg_rating"] == (want["avg_rating"] if want["avg_rating"] is not None else "—")


def test_users_json_round_trip(spark):
    folder = tables_dir("odd")
    listing = {r["line_no"]: r for r in jobs.list_users(spark, folder).collect()}
    exported = jobs.export_users_json(spark, folder).collect()
    assert len(exported) == len(listing)
    for row in exported:
        want = listing[row["line_no"]]
        assert json.loads(row["json"]) == {k: want[k] for k in ("id", "name", "age", "country")}
