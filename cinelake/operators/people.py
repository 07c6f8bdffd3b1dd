"""People of the catalogue: what they are known for, and how they are linked by shared films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import SENTINEL, digits_only, split_literal
from cinelake.operators.clean import filter_films
from cinelake.session import new_work_dir


def known_for_titles(name_basics: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Every title in a person's known-for list with its catalogue row; nulls for a dead reference."""
    listed = name_basics.where((F.col("known_for_titles") != SENTINEL) & (F.col("known_for_titles") != ""))
    items = listed.select(digits_only("nconst").alias("name_id"), F.posexplode(split_literal("known_for_titles", ",")).alias("at", "item"))
    titles = title_basics.select("tconst", F.col("primary_title").alias("title"), "title_type", "start_year")
    found = items.join(titles, F.col("item") == F.col("tconst"), "left")
    return found.select("name_id", (F.col("at") + 1).alias("position"), F.col("item").alias("tconst"), "title", "title_type", "start_year")


def _written(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = new_work_dir(spark, "people")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def collaboration_distance(castcrew: DataFrame, title_basics: DataFrame, start: str | None = None) -> DataFrame:
    """How many shared films separate each person from ``start``, and one step back on a shortest chain.

    By default ``start`` is the person with the most films (ties: the smallest id). The
    search goes from people to their films and from films to their people, so a large
    cast never forms pairs. Each step is written, and films once passed are left out of
    the next one. People out of reach have nulls.
    """
    spark = castcrew.sparkSession
    films = filter_films(title_basics).select(digits_only("tconst").alias("imdb_id"))
    credits = _written(spark, castcrew.join(films, "imdb_id", "left_semi").select("name_id", "imdb_id").distinct())
    if start is None:
        first = credits.groupBy("name_id").count().orderBy(F.desc("count"), "name_id").first()
        start = first.name_id if first else ""
    reached = credits.where(F.col("name_id") == start).select("name_id").distinct().select(
        "name_id", F.lit(0).alias("distance"), F.lit(None).cast("string").alias("via_imdb_id"), F.lit(None).cast("string").alias("via_name_id"))
    step = reached = _written(spark, reached)
    left, distance = credits, 0
    while not step.isEmpty():
        distance += 1
        passed = _written(spark, left.join(step.select("name_id"), "name_id", "left_semi").groupBy("imdb_id").agg(F.min("name_id").alias("via")))
        people = left.join(passed, "imdb_id").groupBy("name_id").agg(F.min(F.struct("imdb_id", "via")).alias("link"))
        fresh = people.join(reached.select("name_id"), "name_id", "left_anti")
        step = _written(spark, fresh.select(
            "name_id", F.lit(distance).alias("distance"), F.col("link.imdb_id").alias("via_imdb_id"), F.col("link.via").alias("via_name_id")))
        reached = reached.unionByName(step)
        left = _written(spark, left.join(passed, "imdb_id", "left_anti"))
    return credits.select("name_id").distinct().join(reached, "name_id", "left")
