"""Bucketed model tables join without a shuffle; lookups and previews."""

from __future__ import annotations

import contextlib
import io
import os

from cinelake.operators import analytics
from cinelake.operators.model import build_film_model
from cinelake.plans.build import write_model_bucketed
from cinelake.sources import Sources
from tests.conftest import data_root


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_bucketed_tables_join_without_exchange(spark):
    model = build_film_model(Sources(spark, os.path.join(data_root(), "sf0.001")))
    write_model_bucketed(model, "cinelake_test_model", 4, tables=["movie", "castcrew"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        movie = spark.table("cinelake_test_model.movie")
        credits = spark.table("cinelake_test_model.castcrew")
        joined = movie.join(credits, "imdb_id")
        assert "Exchange" not in plan_text(joined)
        assert joined.count() == model.movie.join(model.castcrew, "imdb_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP DATABASE IF EXISTS cinelake_test_model CASCADE")


def test_point_lookup_and_preview(spark):
    basics = Sources(spark, os.path.join(data_root(), "sf0.001"))["title_basics"]
    hit = analytics.point_lookup(basics, tconst="tt0000001").collect()
    assert len(hit) == 1 and hit[0].tconst == "tt0000001"
    assert analytics.point_lookup(basics, tconst="no such id").count() == 0
    first = [r.tconst for r in analytics.preview(basics, 3, "tconst").collect()]
    assert first == sorted(first) and len(first) == 3
    domain = {r.title_type: r.rows for r in analytics.value_domain(basics, "title_type").collect()}
    assert sum(domain.values()) == basics.count()
