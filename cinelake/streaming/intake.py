"""Site ratings admitted once each, and ratings paired with tags, while both arrive."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.session import new_work_dir
from cinelake.sources import Sources
from cinelake.sources.tables import read_or_empty
from cinelake.streaming.ratings import RATING_SCHEMA, TAG_SCHEMA, read_table_stream, table_pattern

SCALE = [k / 2 for k in range(1, 11)]
PAIR_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint, tag string, tagged_at bigint"


def fault(is_film: Column) -> Column:
    """Why a rating cannot be used, or null."""
    off_scale = ~F.coalesce(F.col("rating").isin(SCALE), F.lit(False))
    return F.when(F.col("rating").isNull(), "no rating").when(off_scale, "off scale").when(~is_film, "unknown film")


def _new_ratings(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each distinct rating of the batch that is not among the earlier ones; nulls are equal."""
    first, last = batch.agg(F.min("rated_at"), F.max("rated_at")).first()
    near = F.col("rated_at").isNull() if first is None else F.col("rated_at").isNull() | F.col("rated_at").between(first, last)
    known = earlier.where(near).select(*(F.col(c).alias(f"_{c}") for c in batch.columns))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in batch.columns))
    return batch.distinct().join(known, same, "left_anti")


def start_rating_intake(ratings: DataFrame, ml_movies: DataFrame, output_path: str, checkpoint_path: str) -> StreamingQuery:
    """Write each distinct rating once, to ``admitted`` or with its reason to ``quarantined``.

    The two tables are the memory of what has come, however long ago. A batch is compared
    with their rows of the same span of time, so new ratings do not read old ones. Each
    batch writes a partition of its own, which a batch run again after a stop replaces.
    """
    films = ml_movies.select(F.col("movie_id").alias("film")).distinct()

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _new_ratings(batch, _written(batch.sparkSession, output_path).where(F.col("batch_id") < batch_id).select(*batch.columns)) if batch_id else batch.distinct()
        judged = rows.join(films, F.col("movie_id") == F.col("film"), "left").withColumn("reason", fault(F.col("film").isNotNull())).drop("film")
        judged = judged.withColumn("batch_id", F.lit(batch_id)).persist()
        for table, rows in (("admitted", judged.where("reason is null").drop("reason")), ("quarantined", judged.where("reason is not null"))):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{output_path}/{table}")
        judged.unpersist()

    once = ratings.select("user_id", "movie_id", "rating", "rated_at")
    writer = once.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path).foreachBatch(write)
    return writer.trigger(availableNow=True).start()


def _written(spark: SparkSession, output_path: str) -> DataFrame:
    admitted = read_or_empty(spark, f"{output_path}/admitted", f"{RATING_SCHEMA}, batch_id int").withColumn("reason", F.lit(None).cast("string"))
    return admitted.unionByName(read_or_empty(spark, f"{output_path}/quarantined", f"{RATING_SCHEMA}, reason string, batch_id int"))


def read_rating_intake(spark: SparkSession, output_path: str) -> DataFrame:
    """All ratings so far, with the reason of those set aside."""
    return _written(spark, output_path).select("user_id", "movie_id", "rating", "rated_at", "reason")


def streaming_rating_intake_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the ratings table through the intake and return what was admitted and set aside."""
    root = work_dir or new_work_dir(spark, "rating-intake")
    ratings = read_table_stream(spark, table_pattern(source_dir, "ml_ratings"), RATING_SCHEMA)
    start_rating_intake(ratings, Sources(spark, source_dir)["ml_movies"], root, f"{root}/checkpoint").awaitTermination()
    return read_rating_intake(spark, root)


def _still_pairing(rows: DataFrame, seconds: int) -> DataFrame:
    """Rows that a row to come may still pair with, if it is late by no more than ``seconds``."""
    latest = rows.agg(F.max("rated_at"), F.max("tagged_at")).first()
    if None in latest:
        return rows
    return rows.where(F.coalesce("rated_at", "tagged_at") >= min(latest) - 2 * seconds)


def start_tag_rating_pairs(ratings: DataFrame, tags: DataFrame, output_path: str, checkpoint_path: str, days: int = 30) -> StreamingQuery:
    """Append each pair of a user's rating and tag of one film that are at most ``days`` apart.

    Both streams may be late by as many days. Each batch is joined with the rows that were
    still waiting for a partner, and leaves those that wait on in a table under
    ``checkpoint_path``; rows that can no longer pair are let go. Batches replace their own
    pairs when run again after a stop. Once all are done, the returned query appends
    the new pairs to ``output_path``, each exactly once.
    """
    spark, seconds = ratings.sparkSession, days * 86400
    waiting, found = f"{checkpoint_path}/waiting", f"{checkpoint_path}/found"
    rows = ratings.select("user_id", "movie_id", "rating", "rated_at").unionByName(tags.select("user_id", "movie_id", "tag", "tagged_at"), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.withColumn("fresh", F.lit(True))
        if batch_id:
            before = batch.sparkSession.read.schema(PAIR_SCHEMA).parquet(f"{waiting}/{batch_id - 1}")
            known = known.unionByName(before.withColumn("fresh", F.lit(False)))
        rated = known.where("rated_at is not null").select("user_id", "movie_id", "rating", "rated_at", F.col("fresh").alias("new_rating"))
        tagged = known.where("tagged_at is not null").select(F.col("user_id").alias("tagger"), F.col("movie_id").alias("tagged_film"), "tag", "tagged_at", F.col("fresh").alias("new_tag"))
        near = F.abs(F.col("rated_at") - F.col("tagged_at")) <= seconds
        pairs = rated.join(tagged, (F.col("user_id") == F.col("tagger")) & (F.col("movie_id") == F.col("tagged_film")) & near & (F.col("new_rating") | F.col("new_tag")))
        pairs.select("user_id", "movie_id", "rating", "rated_at", "tag", "tagged_at").write.mode("overwrite").parquet(f"{found}/{batch_id}")
        _still_pairing(known.drop("fresh"), seconds).write.mode("overwrite").parquet(f"{waiting}/{batch_id}")

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint_path}/batches").foreachBatch(write)
    writer.trigger(availableNow=True).start().awaitTermination()
    # Without an age limit, pairs left behind by a stop are appended however much later.
    new = spark.readStream.schema(PAIR_SCHEMA).option("maxFileAge", "36500d").parquet(f"{found}/*")
    writer = new.writeStream.outputMode("append").format("parquet").option("path", output_path)
    return writer.option("checkpointLocation", f"{checkpoint_path}/pairs").trigger(availableNow=True).start()


def streaming_tag_rating_pairs_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream both tables and return the pairs."""
    root = work_dir or new_work_dir(spark, "tag-rating-pairs")
    ratings = read_table_stream(spark, table_pattern(source_dir, "ml_ratings"), RATING_SCHEMA)
    tags = read_table_stream(spark, table_pattern(source_dir, "ml_tags"), TAG_SCHEMA)
    start_tag_rating_pairs(ratings, tags, f"{root}/pairs", f"{root}/checkpoint").awaitTermination()
    return read_or_empty(spark, f"{root}/pairs", PAIR_SCHEMA)
