"""Apply write requests one at a time, as the service does, in plain Python."""

import math
import re

import pyarrow.parquet as pq

from marquee.functions.text import NUMBER_PATTERN

NUMBER = re.compile(NUMBER_PATTERN)
DIGITS = re.compile(r"[0-9]+")


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def strip(value):
    return None if value is None else value.strip()


def number(text):
    return float(text) if text is not None and NUMBER.match(text) else None


def lake_id(value):
    t = strip(value)
    if value is None or t == "":
        return 0.0
    return number(t)


def next_id(lines):
    values = [v for v in (lake_id(r["id"]) for r in lines) if v is not None]
    return int(math.floor(max(values))) + 1 if values else 1


def as_int(text):
    v = number(strip(text))
    if v is None or math.isinf(v):
        return None
    v = int(v)
    return v if -(2**31) <= v < 2**31 else None


def movie_outcomes(folder):
    next_movie = next_id(rows(folder, "lake_movies"))
    out = {}
    for r in sorted(rows(folder, "movie_requests"), key=lambda r: r["_seq"]):
        if not r["title"] or not r["genre"]:
            out[r["_seq"]] = ("missing_field", None)
        else:
            out[r["_seq"]] = ("created", next_movie)
            next_movie += 1
    return out


def user_outcomes(folder):
    lake = rows(folder, "lake_users")
    taken = {v for v in (lake_id(r["id"]) for r in lake) if v is not None}
    top = next_id(lake) - 1
    out = {}
    for r in sorted(rows(folder, "user_requests"), key=lambda r: r["_seq"]):
        if not strip(r["name"]):
            out[r["_seq"]] = ("missing_field", None)
            continue
        if r["id"] is not None and r["id"] != "":
            t = strip(r["id"])
            if not DIGITS.fullmatch(t) or not 1 <= int(t) <= 2**31 - 1:
                out[r["_seq"]] = ("invalid_id", None)
            elif int(t) in taken:
                out[r["_seq"]] = ("id_conflict", None)
            else:
                taken.add(int(t))
                top = max(top, int(t))
                out[r["_seq"]] = ("created", int(t))
        else:
            top += 1
            taken.add(top)
            out[r["_seq"]] = ("created", top)
    return out


def rating_outcomes(folder):
    movies = {strip(r["id"]) for r in rows(folder, "lake_movies") if r["id"] is not None}
    users = rows(folder, "lake_users")
    by_name = {}
    for r in sorted(users, key=lambda r: r["line_no"]):
        name = strip(r["name"])
        if name and name not in by_name:
            by_name[name] = as_int(r["id"])
    next_user = next_id(users)
    next_rating = next_id(rows(folder, "lake_ratings"))
    out = {}
    for r in sorted(rows(folder, "rating_requests"), key=lambda r: r["_seq"]):
        if not r["movie_id"] or r["score"] is None:
            out[r["_seq"]] = ("missing_field", None, None, None, None)
            continue
        t = strip(r["score"])
        value = 0.0 if t == "" else number(t)
        if value is None or not 1 <= value <= 5:
            out[r["_seq"]] = ("score_out_of_range", None, None, None, None)
            continue
        if r["movie_id"] not in movies:
            out[r["_seq"]] = ("unknown_movie", None, None, None, None)
            continue
        name = strip(r["user_name"])
        new_user = False
        if not name:
            user = 0
        elif name in by_name:
            user = by_name[name]
        else:
            user = next_user
            next_user += 1
            by_name[name] = user
            new_user = True
        out[r["_seq"]] = ("created", next_rating, user, new_user, value)
        next_rating += 1
    return out
