"""Rating intake and tag pairs over files that land one by one, with stops between."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from cinelake.streaming.intake import read_rating_intake, start_rating_intake, start_tag_rating_pairs
from cinelake.streaming.ratings import RATING_SCHEMA, TAG_SCHEMA, read_table_stream

DAY = 86400


def test_repeats_are_dropped_in_later_batches_and_after_a_stop(spark, scratch):
    # Ratings made up for the test; each file repeats rows of earlier ones.
    films = spark.createDataFrame([(1,), (1,), (2,)], "movie_id long")
    files = [
        [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (2, 1, None, 10), (3, 9, 5.0, 900 * DAY)],
        [(1, 1, 4.0, 10), (1, 1, 4.5, 10), (2, 1, None, 10), (4, 2, 0.7, 1), (5, 2, float("nan"), 1)],
        [(3, 9, 5.0, 900 * DAY), (1, 1, 4.0, 11), (6, 9, 5.5, 5)],
    ]
    for rows in files:
        spark.createDataFrame(rows, RATING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = read_table_stream(spark, f"{scratch}/landing", RATING_SCHEMA, max_files_per_trigger=1)
        start_rating_intake(stream, films, scratch, f"{scratch}/checkpoint").awaitTermination()
    found = read_rating_intake(spark, scratch).withColumn("rating", F.nanvl("rating", F.lit(-1.0))).collect()
    assert Counter(map(tuple, found)) == Counter([
        (1, 1, 4.0, 10, None), (1, 1, 4.5, 10, None), (1, 1, 4.0, 11, None), (2, 1, None, 10, "no rating"), (3, 9, 5.0, 900 * DAY, "unknown film"),
        (4, 2, 0.7, 1, "off scale"), (5, 2, -1.0, 1, "off scale"), (6, 9, 5.5, 5, "off scale"),
    ])
    assert os.path.isdir(f"{scratch}/admitted") and os.path.isdir(f"{scratch}/quarantined")


def test_pairs_meet_over_batches_and_stops(spark, scratch):
    # Ratings and tags made up for the test: within 30 days of each other, whichever came first.
    ratings = [[(1, 1, 4.0, 0), (1, 1, 4.0, 0), (2, 1, None, 5)], [(1, 1, 3.0, 29 * DAY), (3, 1, 1.0, 29 * DAY)], [(1, 2, 2.0, 50 * DAY)]]
    tags = [[(1, 1, "early", 10)], [(1, 1, None, 30 * DAY), (2, 1, "far", 30 * DAY + 6)], [(1, 1, "late", 30 * DAY + 1), (3, 2, "x", 40 * DAY)]]
    ratings = [[(u, m, r, at + 10_000 * DAY) for u, m, r, at in part] for part in ratings]
    tags = [[(u, m, tag, at + 10_000 * DAY) for u, m, tag, at in part] for part in tags]
    for given, marked in zip(ratings, tags, strict=True):
        spark.createDataFrame(given, RATING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/ratings")
        spark.createDataFrame(marked, TAG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/tags")
        streams = (read_table_stream(spark, f"{scratch}/{t}", s) for t, s in (("ratings", RATING_SCHEMA), ("tags", TAG_SCHEMA)))
        start_tag_rating_pairs(*streams, f"{scratch}/pairs", f"{scratch}/checkpoint").awaitTermination()
    expected = Counter(
        (u, m, r, a, tag, b) for part in ratings for u, m, r, a in part for other in tags for v, n, tag, b in other if (u, m) == (v, n) and abs(a - b) <= 30 * DAY
    )
    assert Counter(map(tuple, spark.read.parquet(f"{scratch}/pairs").collect())) == expected and len(expected) == 5


def test_intake_keeps_no_rating_in_the_state_of_the_stream(spark, scratch):
    # Ratings made up for the test. State in memory would grow with every rating ever given.
    spark.createDataFrame([(1, 1, 4.0, 10), (1, 1, 4.0, 10)], RATING_SCHEMA).write.parquet(f"{scratch}/landing")
    stream = read_table_stream(spark, f"{scratch}/landing", RATING_SCHEMA)
    query = start_rating_intake(stream, spark.createDataFrame([(1,)], "movie_id long"), scratch, f"{scratch}/checkpoint")
    query.awaitTermination()
    assert read_rating_intake(spark, scratch).count() == 1
    assert query.lastProgress is not None and not query.lastProgress.stateOperators


def test_rows_that_can_no_longer_pair_are_let_go(spark, scratch):
    # Ratings and tags made up for the test; those of day 0 are too old for anything after day 100.
    for day in (0, 100, 101):
        spark.createDataFrame([(1, day, 4.0, day * DAY)], RATING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/ratings")
        spark.createDataFrame([(1, day, "x", day * DAY + 5)], TAG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/tags")
        streams = (read_table_stream(spark, f"{scratch}/{t}", s) for t, s in (("ratings", RATING_SCHEMA), ("tags", TAG_SCHEMA)))
        query = start_tag_rating_pairs(*streams, f"{scratch}/pairs", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert sorted(r.movie_id for r in spark.read.parquet(f"{scratch}/pairs").collect()) == [0, 100, 101]
    assert sorted(r.movie_id for r in spark.read.parquet(f"{scratch}/checkpoint/waiting/2").collect()) == [100, 100, 101, 101]
