"""Retention and weekly charts against requests applied one at a time."""

import datetime
from collections import Counter, defaultdict

import pytest

import sequential_model as model
from tables import tables_dir
from marquee import jobs


@pytest.fixture(scope="module")
def folder():
    return tables_dir("odd")


@pytest.fixture(scope="module")
def accepted(folder):
    created = {seq for seq, outcome in model.rating_outcomes(folder).items() if outcome[0] == "created"}
    return [r for r in model.rows(folder, "rating_requests") if r["_seq"] in created]


def test_rater_retention(spark, folder, accepted):
    months = defaultdict(set)
    for r in accepted:
        if name := model.strip(r["user_name"]):
            months[name].add((r["sent_at"].year, r["sent_at"].month))
    counts = Counter()
    for seen in months.values():
        year, month = min(seen)
        for y, m in seen:
            counts[datetime.date(year, month, 1), 12 * (y - year) + m - month] += 1
    got = jobs.rater_retention(spark, folder).collect()
    assert {(r.cohort_month, r.months_later): r.raters for r in got} == counts
    for r in got:
        assert r.cohort_size == counts[r.cohort_month, 0] and r.share == r.raters / r.cohort_size


def test_weekly_movie_chart(spark, folder, accepted):
    weeks = defaultdict(Counter)
    for r in accepted:
        day = r["sent_at"].date()
        weeks[day - datetime.timedelta(days=day.weekday())][r["movie_id"]] += 1
    places = {w: {m: i for i, m in enumerate(sorted(c, key=lambda m: (-c[m], m.encode())), 1)} for w, c in weeks.items()}
    titles = {}
    for r in sorted(model.rows(folder, "lake_movies"), key=lambda r: r["line_no"]):
        titles.setdefault(model.strip(r["id"]), model.strip(r["title"]) or "")
    want = {
        (week, place, movie, titles[movie], weeks[week][movie], places.get(week - datetime.timedelta(days=7), {}).get(movie))
        for week, ranked in places.items()
        for movie, place in ranked.items()
        if place <= 10
    }
    assert {tuple(r) for r in jobs.weekly_movie_chart(spark, folder).collect()} == want
