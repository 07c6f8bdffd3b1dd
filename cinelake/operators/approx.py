"""Approximate per-group statistics that stay cheap for every group.

Both use Spark's mergeable sketches, so a hot group (a film holding a tenth
of all ratings, a tag on many films) is summarised partially on each input
partition and only small sketches are shuffled: a quantile summary of
bounded size for medians, a HyperLogLog sketch for distinct counts that stays a
short list while a group is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rank accuracy of the median sketch: the returned value's rank is within
#: ``rated / MEDIAN_ACCURACY`` of the true median rank.
MEDIAN_ACCURACY = 1000

#: The distinct-count sketch has 2^14 registers: a standard error below 1 %.
DISTINCT_LG_REGISTERS = 14


def rating_median_per_film(ml_ratings: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per film with a non-null rating: exact count and approximate lower median.

    The median is always one of the film's ratings; with few ratings it is
    the exact lower median (position ceil(rated / 2) in ascending order).
    """
    rated = ml_ratings.where(F.col("rating").isNotNull())
    return rated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
    )


def distinct_films_per_tag(usertag: DataFrame, lg_registers: int = DISTINCT_LG_REGISTERS) -> DataFrame:
    """Per tag value (exact, null a group): approximate distinct catalogue ids."""
    return usertag.groupBy("tag").agg(F.hll_sketch_estimate(F.hll_sketch_agg("imdb_id", lg_registers)).alias("films"))
