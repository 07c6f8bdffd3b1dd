"""Properties of the rating blend over generated rating pairs."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.operators.ratings import MICROS, blended_rating

PAIRS = st.lists(
    st.tuples(
        st.integers(min_value=10, max_value=100),      # catalogue mean in tenths
        st.integers(min_value=1, max_value=3_000_000),  # catalogue votes
        st.integers(min_value=1, max_value=10),         # site ratings in half stars
        st.integers(min_value=1, max_value=500),        # site rows
    ),
    min_size=1, max_size=40,
)


def half_up(value: Fraction, places: int) -> Fraction:
    scale = 10**places
    return Fraction(int(value * scale * 2 + 1) // 2, scale)


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_blend_is_exact_and_between_rescaled_inputs(spark, pairs):
    rows = []
    for a10, v, half_stars, n in pairs:
        rating_sum = Fraction(half_stars * n, 2)
        rows.append((a10 / 10, v, float(rating_sum / n), n, n, n, a10 * MICROS // 10,
                     int(rating_sum * MICROS), a10, half_stars))
    df = spark.createDataFrame(
        rows, "imdb_avg_rating double, imdb_num_ratings int, ml_avg_rating double, ml_num_ratings int, "
              "ml_rows bigint, ml_rated bigint, imdb_rating_micros bigint, ml_rating_micros bigint, a10 int, half_stars int")
    got = df.select("a10", "imdb_num_ratings", "half_stars", "ml_rows",
                    blended_rating().alias("r")).collect()
    for row in got:
        a = Fraction(row.a10, 10)
        site = Fraction(row.half_stars, 2) * 2
        exact = (a * row.imdb_num_ratings + site * row.ml_rows) / (row.imdb_num_ratings + row.ml_rows)
        assert Fraction(str(row.r)) == half_up(exact, 1)
        low, high = min(a, site), max(a, site)
        assert low - Fraction(1, 20) <= Fraction(str(row.r)) <= high + Fraction(1, 20)
    assert df.where(F.col("ml_rows") <= 0).count() == 0
