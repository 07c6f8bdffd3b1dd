"""Jobs on large tables move each row once, and no further than their result needs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from cinelake.operators import affinity, audience
from cinelake.operators.quality import same_rows_report
from tests.test_skew import final_plan


def test_films_without_profile_add_no_blocks(spark, monkeypatch):
    monkeypatch.setattr(affinity, "FILMS_PER_BLOCK", 4)
    # Relevances made up for the test: nine of a thousand films have one.
    scores = spark.createDataFrame([(film, 1, 0.5) for film in range(9)], "movie_id long, tag_id long, relevance float")
    tags, films = spark.createDataFrame([(1, "a")], "tag_id long, tag string"), spark.range(1000).withColumnRenamed("id", "movie_id")
    found = affinity.similar_films(scores, tags, films)
    assert set(re.findall(r"pmod\(xxhash64\(movie_id#\d+L?, 42\), (\d+)", final_plan(found))) == {"3"}
    pairs = Counter((r.movie_id, r.similar_movie_id) for r in found.collect())
    assert pairs == Counter((a, b) for a in range(9) for b in range(9) if a != b)


@pytest.mark.parametrize("bulk", [0, 4, 10_000])
def test_sessions_are_the_same_for_bulk_raters_and_others(spark, monkeypatch, bulk):
    monkeypatch.setattr(audience, "BULK", bulk)
    # Ratings made up for the test: users 1 and 2 with a session over the end of a week, and rows without a user or a time.
    edge = audience.STRETCH * 100
    rows = [(1, 1, 4.0, edge - 900), (1, 1, 2.0, edge + 900), (1, 2, None, edge + 901), (1, 3, 5.0, edge + 2702), (1, 3, 5.0, edge + 2702),
            (2, 7, None, edge - 1), (2, 7, None, edge + 1799), (None, 1, 1.0, 5), (2, 1, 1.0, None)]
    found = audience.rating_sessions(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long"))
    assert Counter(map(tuple, found.collect())) == Counter([
        (1, edge - 900, edge + 901, 3, 2, 3.0), (1, edge + 2702, edge + 2702, 2, 1, 5.0), (2, edge - 1, edge + 1799, 2, 1, None),
    ])


def test_tables_are_compared_in_one_shuffle(spark):
    # Rows made up for the test.
    one, same, other = (spark.createDataFrame(rows, "a long, b string") for rows in ([(1, "x"), (1, "x"), (2, None)], [(2, None), (1, "x"), (1, "x")], [(1, "x"), (2, None), (2, None)]))
    report = same_rows_report("t", one, same)
    assert tuple(report.first()) == ("t", 3, True) and tuple(same_rows_report("t", one, other).first()) == ("t", 3, False)
    assert tuple(same_rows_report("t", one, one.limit(0)).first()) == ("t", 0, False)
    assert final_plan(report).count("Exchange hashpartitioning") == 1
