"""What site users do: rating sessions, opinions behind tags, and shared audiences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A bulk rater's ratings are put in order within stretches of so many seconds, so that no task gets them whole.
STRETCH = 7 * 86400
#: Users with more ratings than this are bulk raters.
BULK = 10_000


def _by_session(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "started_at").agg(
        F.max("rated_at").alias("ended_at"), F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("movie_id").alias("films"), F.avg("rating").alias("average_rating"))


def rating_sessions(ml_ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per user and session; a pause of more than ``gap`` seconds starts a new one.

    Most users' ratings move once and are put in order as a whole. Those of the few bulk
    raters are split over tasks.
    """
    bulk = ml_ratings.groupBy("user_id").count().where(F.col("count") > BULK).select(F.col("user_id").alias("bulk_rater"))
    same = F.col("user_id") == F.col("bulk_rater")
    rows = ml_ratings.select("user_id", "movie_id", "rating", "rated_at").dropna(subset=["user_id", "rated_at"])
    by_user = Window.partitionBy("user_id").orderBy("rated_at")
    others = rows.join(F.broadcast(bulk), same, "left_anti").withColumn("previous", F.lag("rated_at").over(by_user))
    begins = F.when(F.col("previous").isNull() | (F.col("rated_at") - F.col("previous") > gap), F.col("rated_at"))
    others = others.withColumn("begins", begins).withColumn("started_at", F.max("begins").over(by_user))
    return _by_session(others).unionByName(_bulk_sessions(rows.join(F.broadcast(bulk), same, "left_semi"), gap))


def _bulk_sessions(ml_ratings: DataFrame, gap: int) -> DataFrame:
    """The sessions of users with very many ratings.

    Sessions are found within weekly stretches of a user's ratings. What crosses from one
    stretch to the next, the last rating time and the session still open, is passed on
    through one row per user and week.
    """
    rows = ml_ratings.select("user_id", "movie_id", "rating", "rated_at", F.floor(F.col("rated_at") / STRETCH).alias("stretch"))
    by_user = Window.partitionBy("user_id").orderBy("stretch")
    earlier = rows.groupBy("user_id", "stretch").agg(F.max("rated_at").alias("last")).select(
        "user_id", "stretch", F.lag("last").over(by_user).alias("before"))
    within = Window.partitionBy("user_id", "stretch").orderBy("rated_at")
    previous = F.coalesce(F.lag("rated_at").over(within), F.col("before"))
    begins = F.when(previous.isNull() | (F.col("rated_at") - previous > gap), F.col("rated_at"))
    marked = rows.join(earlier, ["user_id", "stretch"]).withColumn("begins", begins)
    marked = marked.withColumn("started_at", F.max("begins").over(within))

    so_far = by_user.rowsBetween(Window.unboundedPreceding, -1)
    still_open = marked.groupBy("user_id", "stretch").agg(F.max("begins").alias("latest")).select(
        "user_id", "stretch", F.max("latest").over(so_far).alias("still_open"))
    placed = marked.join(still_open, ["user_id", "stretch"]).withColumn("started_at", F.coalesce("started_at", "still_open"))
    return _by_session(placed)


def tags_with_last_rating(ml_tags: DataFrame, ml_ratings: DataFrame) -> DataFrame:
    """Each tag row with the user's latest earlier rating of the film, or nulls.

    Tags and ratings of a user and film are put in one order of time and passed over
    once, so many ratings of many tagged films never form pairs.
    """
    pairs = ml_tags.select("user_id", "movie_id").distinct()
    rated = ml_ratings.where("rating is not null").join(pairs, ["user_id", "movie_id"], "left_semi")
    ratings = rated.select("user_id", "movie_id", F.col("rated_at").alias("at"), F.struct("rating", "rated_at").alias("rated"), F.lit(None).cast("string").alias("tag"), F.lit(False).alias("is_tag"))
    tags = ml_tags.select("user_id", "movie_id", F.col("tagged_at").alias("at"), F.lit(None).cast(ratings.schema["rated"].dataType).alias("rated"), "tag", F.lit(True).alias("is_tag"))
    # At one time ratings come before tags, the highest of them last.
    order = Window.partitionBy("user_id", "movie_id").orderBy("at", "is_tag", "rated").rowsBetween(Window.unboundedPreceding, 0)
    known = ratings.unionByName(tags).withColumn("rated", F.last("rated", ignorenulls=True).over(order)).where("is_tag")
    return known.select("user_id", "movie_id", "tag", F.col("at").alias("tagged_at"), "rated.rating", "rated.rated_at")


def shared_audience(ml_ratings: DataFrame, min_share: float = 0.05) -> DataFrame:
    """How many users each two films share, for films that at least ``min_share`` of all users rated.

    No more than (films per user) / ``min_share`` films can be that widely rated, so a
    table of all pairs stays small for any number of users. Each task adds up its users'
    share of that table as products of matrices; users never form pairs of films as rows.
    """
    seen = ml_ratings.select("user_id", "movie_id").distinct()
    users = seen.select("user_id").distinct().count()
    sizes = seen.groupBy("movie_id").count().where(F.col("count") >= F.lit(min_share) * users).orderBy("movie_id").collect()
    films = np.array([r["movie_id"] for r in sizes], dtype=np.int64)
    audience = np.array([r["count"] for r in sizes], dtype=np.int64)
    schema = "movie_id bigint, other_movie_id bigint, shared_users bigint, overlap double"
    if len(films) < 2:
        return ml_ratings.sparkSession.createDataFrame([], schema)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(films), len(films)), dtype=np.int64)
        for frame in frames:
            for at in range(0, len(frame), 1024):
                lists = frame["films"].iloc[at : at + 1024]
                table = np.zeros((len(lists), len(films)), dtype=np.float32)
                table[np.repeat(np.arange(len(lists)), lists.map(len)), np.searchsorted(films, np.concatenate(lists.tolist()))] = 1
                total += (table.T @ table).astype(np.int64)
        if total.any():
            yield pd.DataFrame({"row": np.arange(len(films)), "counts": [row.tobytes() for row in total]})

    def pairs(frame: pd.DataFrame) -> pd.DataFrame:
        row = int(frame["row"].iloc[0])
        shared = sum(np.frombuffer(c, dtype=np.int64) for c in frame["counts"])[row + 1 :]
        either = audience[row] + audience[row + 1 :] - shared
        return pd.DataFrame({"movie_id": films[row], "other_movie_id": films[row + 1 :], "shared_users": shared, "overlap": shared / either})

    wide = seen.where(F.col("movie_id").isin(films.tolist())).groupBy("user_id").agg(F.collect_list("movie_id").alias("films"))
    return wide.select("films").mapInPandas(count, "row int, counts binary").groupBy("row").applyInPandas(pairs, schema)
