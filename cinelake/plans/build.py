"""The batch build: read the sources, build the six model tables, check
them, and write them as Parquet.

Order matters. Source schemas are validated first (footers and headers
only), then the quality gate runs over the built ``movie`` and ``name``
tables, and only when every check passes is anything written. Each table is
then range-partitioned on its key and written with ``mode("overwrite")`` to
``<output_root>/<table>.parquet``.

Restarting after a stop is safe by construction: every run rewrites all six
tables in overwrite mode, which replaces whatever a stopped run left in a
table folder (finished files, partial files and uncommitted task output
alike), and a run whose checks fail writes nothing.

``movie`` is persisted during a build because the gate and the write both
read it; the persisted copy is released at the end of the run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.model import LAYOUT_KEYS, MODEL_TABLES, FilmModel, build_film_model, movie_table
from cinelake.operators.quality import enforce_gate, quality_gate
from cinelake.session import new_work_dir
from cinelake.sources import Sources, require_source_columns

#: Range partitions per written table.
DEFAULT_PARTITIONS = 3


def table_path(output_root: str, table: str) -> str:
    return f"{output_root.rstrip('/')}/{table}.parquet"


def lay_out(df: DataFrame, keys: list[str], partitions: int) -> DataFrame:
    """Range-partition a table on its key so files hold contiguous key ranges.

    Spark samples the keys to pick range bounds, so partitions stay balanced
    even when a few keys are hot; readers that filter on the key skip whole
    files through Parquet min/max statistics.
    """
    return df.repartitionByRange(partitions, *[F.col(k) for k in keys])


def write_model(film_model: FilmModel, output_root: str, partitions: int = DEFAULT_PARTITIONS,
                tables: list[str] | None = None) -> None:
    """Overwrite each model table at ``<output_root>/<table>.parquet``."""
    for table in tables or MODEL_TABLES:
        df = lay_out(getattr(film_model, table), LAYOUT_KEYS[table], partitions)
        df.write.mode("overwrite").parquet(table_path(output_root, table))


def read_model_table(spark: SparkSession, output_root: str, table: str) -> DataFrame:
    """Read one written model table back from ``<output_root>/<table>.parquet``."""
    return spark.read.parquet(table_path(output_root, table))


def write_model_bucketed(film_model: FilmModel, database: str, buckets: int,
                         tables: list[str] | None = None) -> None:
    """Save the model as bucketed catalog tables for shuffle-free key joins.

    Plain Parquet forgets how rows were partitioned, so joining two tables
    read back shuffles both. Tables bucketed and sorted on the same key
    with the same bucket count join bucket by bucket with no exchange.
    ``castcrew`` is bucketed on ``imdb_id`` so it meets ``movie`` directly.
    """
    spark = film_model.movie.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in tables or MODEL_TABLES:
        key = LAYOUT_KEYS[table][0]
        (getattr(film_model, table).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
         .saveAsTable(f"{database}.{table}"))


def written_counts(spark: SparkSession, output_root: str, tables: list[str] | None = None) -> DataFrame:
    """Row counts of the written tables, read back from their Parquet files."""
    parts = [
        spark.read.parquet(table_path(output_root, t)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables or MODEL_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_build(sources: Sources, output_root: str, partitions: int = DEFAULT_PARTITIONS,
              rescale_single_source: bool = False) -> DataFrame:
    """Build, check and write the model; return (table_name, row_count).

    Raises :class:`~cinelake.sources.MissingColumnsError` before reading any
    row if a source lacks a required column, and
    :class:`~cinelake.operators.quality.QualityGateError` naming the first
    failed check before writing anything.
    """
    require_source_columns(sources)
    built = build_film_model(sources, rescale_single_source)
    movie = built.movie.persist(StorageLevel.MEMORY_AND_DISK)
    name = built.name
    film_model = FilmModel(movie, built.moviegenre, name, built.castcrew, built.usertag, built.genometag)
    try:
        enforce_gate(quality_gate(sources["title_basics"], movie, sources["name_basics"], name))
        write_model(film_model, output_root, partitions)
    finally:
        movie.unpersist()
    return written_counts(sources.spark, output_root)


def build_film_model_job(spark: SparkSession, source_dir: str, output_root: str | None = None,
                         partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The whole batch job over ``<source_dir>/<table>.parquet`` sources.

    Without ``output_root``, a new folder under the session's shared
    checkpoint folder receives the tables.
    """
    root = output_root or new_work_dir(spark, "film-model")
    return run_build(Sources(spark, source_dir), root, partitions)


def write_movie_by_year(movie: DataFrame, output_path: str) -> None:
    """Write movie as Parquet partitioned by ``release_year``, overwriting.

    Rows are rebalanced by year: adaptive execution sizes the tasks by data, merging
    small years and splitting large ones. Spark names the partition of an empty year
    and that of a null year alike, so ``empty_year`` keeps them apart.
    """
    laid = movie.withColumn("empty_year", F.col("release_year") == "").hint("rebalance", "release_year")
    laid.write.mode("overwrite").partitionBy("release_year").parquet(output_path)


def read_movie_by_year(spark: SparkSession, output_path: str, year: str | None = None) -> DataFrame:
    """Read the year-partitioned movie table, or one (non-empty) year of it, with the year as text."""
    schema = ("imdb_id string, title string, length_minutes string, is_adult string, "
              "average_rating double, empty_year boolean, release_year string")
    df = spark.read.schema(schema).parquet(output_path)
    if year is not None:  # before the year is restored, so that only its partition is read
        df = df.where(F.col("release_year") == year)
    df = df.withColumn("release_year", F.when(F.col("empty_year"), F.lit("")).otherwise(F.col("release_year")))
    return df.select("imdb_id", "title", "release_year", "length_minutes", "is_adult", "average_rating")


def write_movie_by_year_job(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the movie table by release year; return rows per partition."""
    path = output_path or new_work_dir(spark, "movie-by-year")
    write_movie_by_year(movie_table(Sources(spark, source_dir)), path)
    return read_movie_by_year(spark, path).groupBy("release_year").agg(F.count(F.lit(1)).alias("rows"))
