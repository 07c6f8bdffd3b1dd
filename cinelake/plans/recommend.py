"""Rating predictions and recommendations from matrix factorisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.session import new_work_dir
from cinelake.sources import Sources

LOWEST, HIGHEST = 0.5, 5.0
#: How many films every user is compared with, and how many films and users meet in one product of matrices.
LEADING_FILMS, FILMS_AT_ONCE, USERS_AT_ONCE = 1 << 16, 2048, 1024
#: Bounds are raised by more than a product of single precision can be off.
ROUNDING = 1 + 1e-5
#: Scores in one block of the factorisation, so that a task's share does not grow with the table.
SCORES_PER_BLOCK = 4_000_000


def user_scores(ml_ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, held_out): a user's mean rating of each film.

    The score with the latest rating time of each user with several is held out (ties:
    the larger film id).
    """
    scores = ml_ratings.where("rating is not null").groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"), F.max("rated_at").alias("at"))
    latest = scores.groupBy("user_id").agg(F.max(F.struct("at", "movie_id")).alias("latest"), F.count("*").alias("films"))
    held = (F.col("films") > 1) & (F.col("movie_id") == F.col("latest.movie_id"))
    return scores.join(latest, "user_id").select("user_id", "movie_id", "rating", held.alias("held_out"))


def _in_range(offset: Column, mean: float) -> Column:
    """A rating from a predicted distance to the mean; the mean itself where nothing is known."""
    known = F.when(F.isnan(offset), 0.0).otherwise(F.coalesce(offset, F.lit(0.0)))
    return F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.lit(mean) + known.cast("double")))


def best_unseen(users: pd.DataFrame, ids: np.ndarray, vectors: np.ndarray, films: int) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, film ids), a row per user: the best of the given films that the user has not seen, in no order.

    Films come by falling length of their vectors. No product is larger than that of both
    lengths, so a user is done once that cannot beat the worst film on the list. An
    offset of minus infinity stands for a missing film.
    """
    tastes = np.array(users["features"].tolist(), dtype=np.float32)
    reach = np.linalg.norm(tastes, axis=1) * ROUNDING
    lengths, order = np.linalg.norm(vectors, axis=1), np.argsort(ids)
    seen, rows = np.concatenate(users["seen"].tolist()), np.arange(len(users)).repeat(users["seen"].map(len))
    at = order[np.minimum(np.searchsorted(ids, seen, sorter=order), len(ids) - 1)]
    rows, at = rows[ids[at] == seen], at[ids[at] == seen]
    best, named = np.full((len(users), films), -np.inf, dtype=np.float32), np.zeros((len(users), films), dtype=np.int64)
    for first in range(0, len(ids), FILMS_AT_ONCE):
        going = np.flatnonzero(reach * lengths[first] > best.min(axis=1))
        if not len(going):
            break
        offsets = tastes[going] @ vectors[first : first + FILMS_AT_ONCE].T
        place = np.full(len(users), -1)
        place[going] = np.arange(len(going))
        here = (at >= first) & (at < first + FILMS_AT_ONCE) & (place[rows] >= 0)
        offsets[place[rows[here]], at[here] - first] = -np.inf
        both = np.hstack([best[going], offsets])
        top = np.argpartition(-both, films - 1, axis=1)[:, :films]
        kept = np.take_along_axis(named[going], np.minimum(top, films - 1), 1)
        named[going] = np.where(top < films, kept, ids[np.maximum(first + top - films, 0)])
        best[going] = np.take_along_axis(both, top, 1)
    return best, named


def recommend_unseen(model: ALSModel, ml_ratings: DataFrame, mean: float, work_dir: str, films: int = 10) -> DataFrame:
    """(user_id, rank, movie_id, predicted_rating): the best films that a user has no rating row for.

    Every user is compared with the films whose vectors are longest. That settles nearly
    all lists, since no shorter vector can give a higher product. Users that it leaves
    open are compared with all other films too, in blocks. ``work_dir`` takes the first lists.
    """
    spark = ml_ratings.sparkSession
    seen = ml_ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    users = model.userFactors.join(seen, F.col("id") == F.col("user_id")).select("user_id", "features", "seen")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    items = model.itemFactors.select(F.col("id").cast("long").alias("movie_id"), "features", length.alias("length"))
    leading = items.orderBy(F.desc("length"), "movie_id").limit(LEADING_FILMS + 1).toPandas()
    following = leading["length"].iloc[LEADING_FILMS] if len(leading) > LEADING_FILMS else None
    leading = leading[:LEADING_FILMS]
    ids, vectors = leading["movie_id"].to_numpy(), np.array(leading["features"].tolist(), dtype=np.float32)

    def lists(frame: pd.DataFrame, ids: np.ndarray, vectors: np.ndarray, following: float | None) -> Iterator[pd.DataFrame]:
        for at in range(0, len(frame), USERS_AT_ONCE):
            some = frame.iloc[at : at + USERS_AT_ONCE]
            offsets, named = best_unseen(some, ids, vectors, films)
            reach = np.linalg.norm(np.array(some["features"].tolist()), axis=1) * ROUNDING
            unsettled = reach * following > offsets.min(axis=1) if following is not None else np.zeros(len(some), dtype=bool)
            found = {"user_id": some["user_id"].to_numpy().repeat(films), "movie_id": named.ravel(), "offset": offsets.ravel(), "unsettled": unsettled.repeat(films)}
            yield pd.DataFrame(found)

    def first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from lists(frame, ids, vectors, following)

    def others(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"user_id": [], "movie_id": [], "offset": [], "unsettled": []})
        held = held.sort_values("length", ascending=False)
        return pd.concat(lists(asking, held["movie_id"].to_numpy(), np.array(held["features"].tolist(), dtype=np.float32), None))

    schema = "user_id long, movie_id long, offset float, unsettled boolean"
    users.mapInPandas(first, schema).write.mode("overwrite").parquet(work_dir)
    found = spark.read.schema(schema).parquet(work_dir)
    unsettled = found.where("unsettled").select("user_id").distinct()
    count = unsettled.count()
    if count:
        last = leading.iloc[-1]
        shorter = (F.col("length") < float(last["length"])) | ((F.col("length") == float(last["length"])) & (F.col("movie_id") > int(last["movie_id"])))
        blocks, shares = model.itemFactors.count() // LEADING_FILMS + 1, count // LEADING_FILMS + 1
        asking = users.join(unsettled, "user_id", "left_semi").withColumn("share", F.pmod(F.xxhash64("user_id"), F.lit(shares)).cast("int"))
        asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        held = items.where(shorter).withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"))
        held = held.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        found = found.unionByName(asking.groupBy("share", "block").cogroup(held.groupBy("share", "block")).applyInPandas(others, schema))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("offset"), "movie_id"))
    ranked = found.where(F.col("offset") > float("-inf")).withColumn("rank", rank).where(F.col("rank") <= films)
    return ranked.select("user_id", "rank", "movie_id", _in_range(F.col("offset"), mean).alias("predicted_rating"))


def predict_user_ratings(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Learn tastes, write ten recommended films per user, and return the predictions for held-out scores.

    Under ``output_root`` (default: a new shared work folder) lie ``recommendations``,
    ``held_out`` and ``errors``, the root mean square error of the model beside that of
    always predicting the mean. Ids must fit 32 bits, as the factorisation needs.
    """
    root = output_root or new_work_dir(spark, "recommendations")
    ratings = Sources(spark, source_dir)["ml_ratings"]
    user_scores(ratings).write.mode("overwrite").parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    learned = scores.where("not held_out")
    mean, count = learned.agg(F.avg("rating"), F.count("*")).first()
    schema = "user_id bigint, movie_id bigint, rating double, predicted_rating double"
    if mean is None:
        return spark.createDataFrame([], schema)
    als = ALS(userCol="user_id", itemCol="movie_id", ratingCol="offset", rank=4, regParam=0.1, maxIter=8, seed=1).setNumBlocks(max(10, count // SCORES_PER_BLOCK))
    model = als.fit(learned.select("user_id", "movie_id", (F.col("rating") - mean).alias("offset")))
    recommend_unseen(model, ratings, mean, f"{root}/leading").write.mode("overwrite").parquet(f"{root}/recommendations")
    predicted = model.transform(scores.where("held_out")).select("user_id", "movie_id", "rating", _in_range(F.col("prediction"), mean).alias("predicted_rating"))
    predicted.write.mode("overwrite").parquet(f"{root}/held_out")
    held = spark.read.schema(schema).parquet(f"{root}/held_out")
    held.agg(*(
        F.sqrt(F.avg((F.col("rating") - guess) ** 2)).alias(name) for name, guess in {"model_error": F.col("predicted_rating"), "mean_error": F.lit(mean)}.items()
    )).write.mode("overwrite").parquet(f"{root}/errors")
    return held
