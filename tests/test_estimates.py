"""Approximate answers and fitted models checked against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from tables import tables_dir
from marquee import jobs


@pytest.fixture(scope="module")
def folder():
    return tables_dir("odd")


@pytest.fixture(scope="module")
def loaded(spark, folder):
    w = jobs.warehouse(spark, folder)
    ratings = [tuple(r) for r in w.ratings.select("id", "user_id", "movie_id", "score").collect()]
    movies = {r["id"]: r for r in w.movies.collect()}
    users = {r["id"]: r for r in w.users.collect()}
    return ratings, movies, users


def test_distinct_raters_within_five_percent(spark, folder, loaded):
    ratings, _, _ = loaded
    exact = defaultdict(set)
    for _, u, m, _ in ratings:
        exact[m].add(u)
    got = {r["movie_id"]: r["raters_estimate"] for r in jobs.approx_distinct_raters_per_movie(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, users in exact.items():
        assert abs(got[m] - len(users)) <= 0.05 * len(users)


def test_heavy_hitters_bounds(spark, folder, loaded):
    ratings, _, _ = loaded
    n = len(ratings)
    counts = defaultdict(int)
    for _, _, m, _ in ratings:
        counts[m] += 1
    got = {r["movie_id"]: r["est_ratings"] for r in jobs.approx_heavy_hitter_movies(spark, folder).collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[m] >= 0.009 * n and abs(est - counts[m]) <= 0.001 * n for m, est in got.items())


def test_median_rank_condition(spark, folder, loaded):
    ratings, movies, _ = loaded
    by_genre = defaultdict(list)
    for _, _, m, s in ratings:
        by_genre[movies[m]["genre"]].append(s)
    got = {r["genre"]: r for r in jobs.approx_median_score_by_genre(spark, folder).collect()}
    assert set(got) == set(by_genre)
    for g, scores in by_genre.items():
        s, n = got[g]["median_score"], len(scores)
        assert got[g]["total_ratings"] == n and s in scores
        assert sum(x <= s for x in scores) >= 0.49 * n and sum(x < s for x in scores) <= 0.51 * n


def test_components_match_union_find(spark, folder, loaded):
    ratings, _, _ = loaded
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, u, m, _ in ratings:
        parent[find(("u", u))] = find(("m", m))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        movie_ids = [i for kind, i in nodes if kind == "m"]
        user_ids = [i for kind, i in nodes if kind == "u"]
        for u in user_ids:
            expected[u] = (min(movie_ids), len(user_ids), len(movie_ids))
    got = jobs.rating_graph_components(spark, folder).collect()
    assert {r["user_id"]: (r["component"], r["component_users"], r["component_movies"]) for r in got} == expected


def test_baseline_offsets_are_the_minimiser(spark, folder, loaded):
    ratings, _, _ = loaded
    lam = 10.0
    scores = np.array([s for *_, s in ratings], dtype=float)
    mu = scores.mean()
    got = {r["movie_id"]: r for r in jobs.movie_baseline_scores(spark, folder).collect()}
    b_m = {m: r["adjusted_score"] - mu for m, r in got.items()}
    # With the movie offsets fixed, the user offsets have a closed form.
    resid, n_u = defaultdict(float), defaultdict(int)
    for _, u, m, s in ratings:
        resid[u] += s - mu - b_m[m]
        n_u[u] += 1
    b_u = {u: resid[u] / (n_u[u] + lam) for u in resid}
    grad = defaultdict(float)
    for _, u, m, s in ratings:
        grad[m] += -2 * (s - mu - b_u[u] - b_m[m])
    worst = max(abs(grad[m] + 2 * lam * b_m[m]) for m in b_m)
    assert worst < 1e-4
    assert all(r["ratings"] == sum(1 for *_, m2, _ in ratings if m2 == m) for m, r in list(got.items())[:20])


@pytest.mark.parametrize("limits", [{}, {"light_limit": 3, "block": 16, "shards": 2}])
def test_co_rated_pairs_match_brute_force(spark, folder, loaded, limits):
    from marquee.plans import models

    ratings, _, _ = loaded
    by_user = defaultdict(set)
    for _, u, m, _ in ratings:
        by_user[u].add(m)
    common = defaultdict(int)
    for movies in by_user.values():
        for a in movies:
            for b in movies:
                if a != b:
                    common[(a, b)] += 1
    partners = defaultdict(list)
    for (a, b), n in common.items():
        partners[a].append((-n, b))
    expected = {}
    for a, items in partners.items():
        for pos, (neg, b) in enumerate(sorted(items)[:10], start=1):
            expected[(a, pos)] = (b, -neg)
    got = models.co_rated_movie_pairs(jobs.warehouse(spark, folder), **limits).collect()
    assert {(r["movie_id"], r["position"]): (r["other_movie_id"], r["common_users"]) for r in got} == expected


def test_components_on_a_long_chain(spark):
    from marquee.operators.graph import bipartite_components

    # Made-up chain: user i rated movies i and i + 1, so everything is one
    # component whose smallest movie is 0; a second chain starts at 1000.
    edges = [(i, i) for i in range(300)] + [(i, i + 1) for i in range(300)]
    edges += [(5000 + i, 1000 + i) for i in range(5)] + [(5000 + i, 1001 + i) for i in range(5)]
    df = spark.createDataFrame(edges, "user_id INT, movie_id INT")
    got = {r["user_id"]: r["component"] for r in bipartite_components(df).collect()}
    assert got == {**{i: 0 for i in range(300)}, **{5000 + i: 1000 for i in range(5)}}
