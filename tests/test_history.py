"""The film history against the snapshots it was made from."""

from __future__ import annotations

import datetime

import pytest

from cinelake.plans.history import FilmHistory
from tests.conftest import assert_same_rows

SCHEMA = "imdb_id string, title string, release_year string, length_minutes string, is_adult string, average_rating double"
DAYS = [datetime.date(2026, 12, d) for d in (7, 14, 21, 28)]


def film(imdb_id, title, rating=None):
    return (imdb_id, title, None, "90", "0", rating)


def test_every_date_gives_its_snapshot(spark, scratch):
    # Films made up for the test: one comes back, one changes, one repeats, and the last snapshot is empty.
    snapshots = [
        [film("1", "a"), film("2", None, 5.0), film("2", None, 5.0)],
        [film("2", None, 5.0), film("3", "c", 1.0)],
        [film("1", "a"), film("2", None, 5.5), film("3", "c", 1.0), film("3", "c", 2.0)],
        [],
    ]
    history = FilmHistory(spark, scratch)
    assert history.read().count() == 0
    for day, rows in zip(DAYS, snapshots, strict=True):
        for _ in range(2):  # merged again, it changes nothing
            history.merge(spark.createDataFrame(rows, SCHEMA), day)
            for earlier, held in zip(DAYS[: DAYS.index(day) + 1], snapshots, strict=False):
                assert_same_rows(history.as_of(earlier).collect(), set(held), f"{earlier} after {day}")
    spans = {(r.imdb_id, r.average_rating, r.valid_from, r.valid_to) for r in history.read().collect()}
    assert {("1", None, DAYS[0], DAYS[1]), ("1", None, DAYS[2], DAYS[3]), ("2", 5.0, DAYS[0], DAYS[2])} <= spans and len(spans) == 6
    assert history.as_of(datetime.date(2026, 1, 1)).count() == 0
    with pytest.raises(ValueError):
        history.merge(spark.createDataFrame([], SCHEMA), DAYS[0])


def test_stopped_merge_is_repeated(spark, scratch):
    history = FilmHistory(spark, scratch)
    history.merge(spark.createDataFrame([film("1", "a")], SCHEMA), DAYS[0])
    # A stopped run has left rows without a marker.
    history.versions.write(history.read(), "ended", 1)
    history.merge(spark.createDataFrame([film("1", "b")], SCHEMA), DAYS[1])
    assert sorted((r.title, r.valid_to) for r in history.read().where("valid_to is not null").collect()) == [("a", DAYS[1])]
