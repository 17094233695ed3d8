"""Colour preference counts on a small made-up vote sequence."""

from __future__ import annotations

from logrows import log_rows, make_log
from keyflow.plans import preferences as P

# Made up for the test: "kim" returns to a colour, "lee" leaves green empty, "max" only has refused colours.
VOTES = [
    "kim,green", "lee,green", "kim,blue", "max,GREEN", "kim,green", "max,pink", "lee,red", "kim,blue", "lee,red,again", "max",
]


def test_counts_keep_emptied_colour_and_filter_first(spark):
    log = make_log(spark, log_rows(VOTES))
    got = {r.colour: r["count"] for r in P.preference_counts(log).collect()}
    assert got == {"green": "0", "blue": "1", "red": "1"}
    no_zero = {r.colour: r["count"] for r in P.preference_counts(log, keep_zero=False).collect()}
    assert no_zero == {"blue": "1", "red": "1"}


def test_a_colour_never_chosen_has_no_row(spark):
    log = make_log(spark, log_rows(VOTES[:5]))
    assert {r.colour: r["count"] for r in P.preference_counts(log).collect()} == {"green": "2", "blue": "0"}


def test_bad_lines(spark):
    log = make_log(spark, log_rows(["john", "john,", None, ",", "", "u,,red", "a,red"]))
    bad = {r.offset: r.reason for r in P.vote_quarantine(log).collect()}
    assert bad == {0: "missing colour", 1: "missing colour", 2: "null value", 3: "missing colour", 4: "missing colour"}
    decoded = {r.offset: (r.user, r.colour, r.accepted) for r in P.decode_votes(log).collect()}
    assert decoded[5] == ("u", "", False)
    assert decoded[6] == ("a", "red", True)


def test_updates_follow_each_vote(spark):
    log = make_log(spark, log_rows(VOTES[:5] + ["kim,green"]))
    got = sorted((r.offset, r.colour, r["count"]) for r in P.preference_count_updates(log).collect())
    assert got == [(0, "green", 1), (1, "green", 2), (2, "blue", 1), (2, "green", 1), (4, "blue", 0), (4, "green", 2), (5, "green", 2)]


def test_counts_never_negative_and_sum_to_users(spark):
    log = make_log(spark, log_rows(VOTES))
    counts = [int(r["count"]) for r in P.preference_counts(log).collect()]
    users = P.current_colour_by_user(log).count()
    assert min(counts) >= 0 and sum(counts) == users
