"""Compaction of the streaming rollup, on ratings made up for the tests."""

from __future__ import annotations

from cinelake.operators.ratings import rating_rollup
from cinelake.streaming.compaction import compact_rating_rollup, compacted_rating_rollup_job, read_compacted_rollup
from cinelake.streaming.ratings import RATING_SCHEMA
from tests.conftest import assert_same_rows


def test_later_batches_and_repeated_compaction(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    rows = [(user, user % 3, None if user % 7 == 0 else 0.5 * (user % 10 + 1), user) for user in range(40)] + [(1, 9, None, 5)]
    for part in (rows[:20], rows[20:], rows[:1]):
        spark.createDataFrame(part, RATING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = compacted_rating_rollup_job(spark, landing, work)
        assert_same_rows(found.collect(), rating_rollup(spark.read.parquet(landing)).collect())
    paths = f"{work}/rollup", f"{work}/compacted"
    # A compaction that stopped before its marker was written leaves a folder that does not count.
    spark.createDataFrame([(1, 99)], "movie_id long, ratings long").write.parquet(f"{paths[1]}/through-99")
    compact_rating_rollup(spark, *paths)
    assert_same_rows(read_compacted_rollup(spark, *paths).collect(), rating_rollup(spark.read.parquet(landing)).collect())
