"""Profiles of the lake's columns and merged movies against plain Python."""

import re
import tempfile
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import sequential_model as model
from tables import tables_dir
from marquee import jobs
from marquee.functions.text import NULL_TOKENS
from marquee.plans.films import merge_duplicate_movies
from marquee.plans.profile import lake_profile
from marquee.plans.store import WarehouseStore
from marquee.sources.lake import Lake


def test_profile_of_every_column(spark):
    folder = tables_dir("odd")
    got = {(r.table, r.field): tuple(r)[2:] for r in jobs.lake_profile(spark, folder).collect()}
    fields = 0
    for table in ("movies", "users", "ratings"):
        lines = model.rows(folder, f"lake_{table}")
        for field in lines[0].keys() - {"line_no"}:
            values = Counter(r[field] for r in lines if r[field] is not None and r[field] not in NULL_TOKENS)
            numbers = {v: n for v in values if (n := model.as_int(v)) is not None}
            top = min(values, key=lambda v: (-values[v], v.encode()), default=None)
            assert got[table, field] == (
                len(lines), values.total(), len(values), sum(values[v] for v in numbers),
                min(numbers.values(), default=None), max(numbers.values(), default=None), top, values[top],
            )
            fields += 1
    assert len(got) == fields == 13


def test_profile_of_empty_files(spark):
    lake = Lake.read(spark, tables_dir("odd"))
    empty = lake_profile(Lake(lake.movies.limit(0), lake.users.limit(0), lake.ratings.limit(0))).collect()
    assert len(empty) == 13 and {tuple(r)[2:] for r in empty} == {(0, 0, 0, 0, None, None, None, 0)}


def folded(text):
    decomposed = unicodedata.normalize("NFKD", text.strip())
    return re.sub(r"\s+", " ", "".join(c for c in decomposed if not unicodedata.combining(c)).lower())


def test_merging_movies_keeps_every_rating(spark):
    # Made-up movies: spellings of one film, another year, a film without a
    # title, and years that are not known.
    movies = [
        (7, "Última  Noite", "Drama", 2001), (3, "ultima noite", "DRAMA ", 2001), (5, "Ultima Noite", "Drama", 2002),
        (8, "", "Drama", 2001), (9, " ", "Drama", 2001), (2, "Mar", "Unknown", 0), (1, "mar", "unknown", 0), (4, "Sol", "Drama", 1999),
    ]
    ratings = [(i, 1, movie, score) for i, (movie, score) in enumerate([(7, 5), (7, 5), (3, 2), (5, 1), (2, 4), (9, 3), (8, 1)])]
    root = tempfile.mkdtemp(prefix="films-")
    store = WarehouseStore(spark, f"{root}/warehouse", "films_test")
    store.replace({
        "movies": spark.createDataFrame(movies, "id INT, title STRING, genre STRING, year INT"),
        "users": spark.createDataFrame([(1, "Ana", 30, "Chile")], "id INT, name STRING, age INT, country STRING"),
        "ratings": spark.createDataFrame(ratings, "id INT, user_id INT, movie_id INT, score INT"),
    })
    films = defaultdict(list)
    for movie, title, genre, year in sorted(movies):
        films[(folded(title), folded(genre), year) if folded(title) else movie].append(movie)
    want = {}
    for ids in films.values():
        scores = [score for _, _, movie, score in ratings if movie in ids]
        mean = round(Decimal(sum(scores)) / len(scores), 2) if scores else None
        want[ids[0]] = (ids[1:], len(scores), mean)
    assert want[3] == ([7], 3, Decimal("4.00")) and want[1][0] == [2] and len(want) == 6
    for run in range(2):
        got = {r.id: (r.merged_ids if not run else want[r.id][0], r.total_ratings, r.avg_score) for r in merge_duplicate_movies(store, f"{root}/{run}").collect()}
        assert got == want
    assert sorted(r.id for r in store.table("ratings").collect()) == [r[0] for r in ratings]
