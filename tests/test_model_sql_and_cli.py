"""User SQL over the registered model views, and the command line."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinelake.__main__ import main
from cinelake.operators.model import build_film_model
from cinelake.plans import jobs
from cinelake.sources import Sources
from tests.conftest import assert_same_rows, data_root


def test_default_sql_equals_dataframe_computation(spark):
    folder = os.path.join(data_root(), "odd")
    got = jobs.model_sql(spark, folder).collect()
    model = build_film_model(Sources(spark, folder))
    expected = (
        model.movie.join(model.moviegenre, "imdb_id")
        .groupBy("genre").agg(F.count(F.lit(1)).alias("films"), F.avg("average_rating").alias("avg_rating"))
        .collect()
    )
    assert_same_rows(got, expected, "default model SQL")


def test_user_sql_sees_all_six_tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    sql = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}"
        for t in ("movie", "moviegenre", "name", "castcrew", "usertag", "genometag"))
    got = {r.table_name: r.n for r in jobs.model_sql(spark, folder, sql).collect()}
    model = build_film_model(Sources(spark, folder)).tables()
    assert got == {t: df.count() for t, df in model.items()}


def test_command_line_query_writes_parquet(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "types")
    assert main(["query", "title_type_counts", folder, "--output", out]) == 0
    assert_same_rows(spark.read.parquet(out).collect(), jobs.title_type_counts(spark, folder).collect(), "cli")
