"""Films and tags that belong together: similar films and tags that are used together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Films whose profiles one task compares with as many others.
FILMS_PER_BLOCK = 8192
#: Films of a block that are compared at a time.
FILMS_AT_ONCE = 512


def similar_films(genome_scores: DataFrame, genome_tags: DataFrame, ml_movies: DataFrame, k: int = 10) -> DataFrame:
    """For each site film, the ``k`` others with the highest cosine of their tag relevances.

    Profiles are dealt in blocks of bounded size, and each two blocks meet once, in one task,
    as a product of matrices that serves the films of both. Ties go to the smaller id; a film without relevance has no row.
    """
    films = ml_movies.select("movie_id").distinct()
    scores = genome_scores.where("relevance > 0").join(genome_tags.select("tag_id").distinct(), "tag_id", "left_semi").join(films, "movie_id", "left_semi")
    profiles = scores.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("tag_id", "relevance"))).alias("scores"))
    profiles = profiles.select("movie_id", F.col("scores.tag_id").alias("tags"), F.col("scores.relevance").alias("relevance"))
    blocks = genome_scores.select("movie_id").distinct().count() // FILMS_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int")
    left = profiles.withColumn("a", block).withColumn("b", F.explode(F.sequence("a", F.lit(blocks - 1))))
    right = profiles.toDF(*profiles.columns).withColumn("b", block).withColumn("a", F.explode(F.sequence(F.lit(0), "b")))
    right = right.where("a < b")
    tag_ids = np.array(sorted(r.tag_id for r in genome_tags.select("tag_id").distinct().collect()))  # a fixed dictionary

    def table(frame: pd.DataFrame) -> np.ndarray:
        rows = np.zeros((len(frame), len(tag_ids)))
        for row, tags, relevance in zip(rows, frame["tags"], frame["relevance"], strict=True):
            row[np.searchsorted(tag_ids, tags)] = relevance
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def nearest(ids: np.ndarray, rows: np.ndarray, others: np.ndarray, held: np.ndarray) -> Iterator[pd.DataFrame]:
        for at in range(0, len(ids), FILMS_AT_ONCE):
            some = ids[at : at + FILMS_AT_ONCE]
            cosine = rows[at : at + FILMS_AT_ONCE] @ held.T
            cosine[some[:, None] == others] = -1
            best = np.argsort(-cosine, axis=1, kind="stable")[:, :k]
            found = pd.DataFrame({"movie_id": some.repeat(best.shape[1]), "similar_movie_id": others[best].ravel(), "similarity": np.take_along_axis(cosine, best, 1).ravel()})
            yield found[found["similarity"] >= 0]

    def compare(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        sides = [(f["movie_id"].to_numpy(), table(f)) for f in (x.sort_values("movie_id") for x in (one, other) if len(x))]
        if len(sides) == 2:
            found = [*nearest(*sides[0], *sides[1]), *nearest(*sides[1], *sides[0])]
        else:  # a block and itself, or a block beside an empty one
            found = [*nearest(*sides[0], *sides[0])] if len(one) and one["a"].iloc[0] == one["b"].iloc[0] else []
        return pd.concat(found) if found else pd.DataFrame({"movie_id": [], "similar_movie_id": [], "similarity": []})

    near = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(compare, "movie_id long, similar_movie_id long, similarity double")
    rank = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id"))
    return near.withColumn("similar_rank", rank).where(F.col("similar_rank") <= k).select("movie_id", "similar_rank", "similar_movie_id", "similarity")


def tag_combinations(usertag: DataFrame, movie: DataFrame, min_share: float = 0.02, min_films: int = 3) -> DataFrame:
    """Sets of tags that at least ``min_share`` of the tagged films carry together, with the films' mean rating.

    The sets come from Spark's parallel FP-growth. To rate a set, only films with its
    rarest tag are looked at.
    """
    carried = usertag.where("tag is not null").groupBy("imdb_id").agg(F.collect_set("tag").alias("items"))
    tagged = carried.count()
    schema = "tags array<string>, films bigint, average_rating double"
    if not tagged:
        return usertag.sparkSession.createDataFrame([], schema)
    share = max(min_share, min_films / tagged)
    model = FPGrowth(itemsCol="items", minSupport=min(share * (1 - 1e-9), 1.0)).fit(carried)
    frequent = model.freqItemsets.where((F.col("freq") >= F.lit(min_share) * tagged * (1 - 1e-12)) & (F.col("freq") >= min_films))
    sizes = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("tag"), F.col("freq").alias("tag_films"))
    sets = frequent.where(F.size("items") > 1).select(F.sort_array("items").alias("tags"), F.col("freq").alias("films"))
    rarest = sets.select("*", F.explode("tags").alias("tag")).join(sizes, "tag").groupBy("tags", "films").agg(F.min_by("tag", F.struct("tag_films", "tag")).alias("tag"))

    rated = movie.where("average_rating is not null").groupBy("imdb_id").agg(F.sum("average_rating").alias("total"), F.count("*").alias("rows"))
    holding = carried.join(rated, "imdb_id").select("items", "total", "rows", F.explode("items").alias("held"))
    means = rarest.join(holding, (F.col("tag") == F.col("held")) & (F.size(F.array_except("tags", "items")) == 0))
    means = means.groupBy(F.col("tags").alias("of")).agg((F.sum("total") / F.sum("rows")).alias("average_rating"))
    return sets.join(means, F.col("tags") == F.col("of"), "left").select("tags", "films", "average_rating")
