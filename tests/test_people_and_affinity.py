"""Similar films, tag sets, chains of people and predictions against plain Python."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.operators.affinity import similar_films, tag_combinations
from cinelake.operators.people import collaboration_distance
from cinelake.plans import jobs
from cinelake.plans.recommend import user_scores
from tests.conftest import data_root


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_similar_films_have_the_highest_cosines(spark, copy, monkeypatch):
    monkeypatch.setattr("cinelake.operators.affinity.FILMS_PER_BLOCK", 7)
    folder = os.path.join(data_root(), copy)
    scores, tags, films = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("genome_scores", "genome_tags", "ml_movies"))
    listed, known = {r.movie_id for r in films.collect()}, sorted({r.tag_id for r in tags.collect()})
    vectors = defaultdict(lambda: np.zeros(len(known)))
    for r in scores.collect():
        if r.movie_id in listed and r.tag_id in known and r.relevance:
            vectors[r.movie_id][known.index(r.tag_id)] = r.relevance
    ids = sorted(vectors)
    table = np.stack([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    cosine = table @ table.T
    found = defaultdict(list)
    for r in similar_films(scores, tags, films).orderBy("movie_id", "similar_rank").collect():
        found[r.movie_id].append((r.similar_movie_id, r.similarity))
    assert sorted(found) == ids and len(ids) > 7
    for row, film in enumerate(ids):
        best = sorted((c for k, c in enumerate(cosine[row]) if k != row), reverse=True)[:10]
        assert np.allclose([s for _, s in found[film]], best, atol=1e-9)
        assert all(abs(cosine[row, ids.index(other)] - s) < 1e-9 and other != film for other, s in found[film])


def test_films_without_relevance_or_company(spark):
    # Relevances made up for the test.
    scores = spark.createDataFrame([(1, 1, 0.5), (2, 1, 0.0), (9, 1, 0.5)], "movie_id long, tag_id long, relevance float")
    tags, films = spark.createDataFrame([(1, "a")], "tag_id long, tag string"), spark.createDataFrame([(1,), (2,)], "movie_id long")
    assert similar_films(scores, tags, films).collect() == []


def test_tag_sets_equal_a_plain_search(spark):
    # Tags made up for the test; film 8 has no rating and film 9 two movie rows.
    carried = {1: "abc", 2: "abc", 3: "abd", 4: "bc", 5: "a", 6: "cd", 7: "cd", 8: "cd", 9: "abc"}
    usertag = [(str(k), t, 0) for k, tags in carried.items() for t in tags] + [("1", "a", 5), ("5", None, 1)]
    movie = [(str(k), float(k)) for k in range(1, 8)] + [("8", None), ("9", 9.0), ("9", 1.0)]
    ratings = defaultdict(list)
    for k, r in movie:
        if r is not None:
            ratings[k].append(r)
    expected = {}
    for size in (2, 3, 4):
        for tags in itertools.combinations("abcd", size):
            films = [str(k) for k, held in carried.items() if set(tags) <= set(held)]
            if len(films) >= 3:
                rated = [r for k in films for r in ratings[k]]
                expected[tags] = (len(films), sum(rated) / len(rated) if rated else None)
    found = tag_combinations(spark.createDataFrame(usertag, "imdb_id string, tag string, timestamp long"), spark.createDataFrame(movie, "imdb_id string, average_rating double"))
    assert {tuple(r.tags): (r.films, r.average_rating) for r in found.collect()} == expected


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_chains_of_people_are_shortest(spark, copy):
    folder = os.path.join(data_root(), copy)
    titles = {r.tconst[2:] for r in spark.read.parquet(f"{folder}/title_basics.parquet").where("title_type = 'movie'").collect()}
    people, films = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{folder}/title_principals.parquet").collect():
        if r.tconst[2:] in titles:
            people[r.tconst[2:]].add(r.nconst[2:])
            films[r.nconst[2:]].add(r.tconst[2:])
    start = min(films, key=lambda p: (-len(films[p]), p))
    distance, step = {start: 0}, [start]
    while step:
        step = sorted({q for p in step for f in films[p] for q in people[f]} - set(distance))
        distance.update(dict.fromkeys(step, max(distance.values()) + 1))
    found = jobs.collaboration_distance(spark, folder).collect()
    assert {r.name_id: r.distance for r in found} == {p: distance.get(p) for p in films} and len(found) == len(films)
    for r in found:
        if r.distance:
            assert r.via_imdb_id in films[r.name_id] & films[r.via_name_id] and distance[r.via_name_id] == r.distance - 1
        else:
            assert r.via_imdb_id is None is r.via_name_id


def test_unknown_start_reaches_nobody(spark):
    credits = spark.createDataFrame([("1", "7", "actor")], "name_id string, imdb_id string, category string")
    titles = spark.createDataFrame([("tt7", "movie")], "tconst string, title_type string")
    assert [tuple(r) for r in collaboration_distance(credits, titles, "2").collect()] == [("1", None, None, None)]
    assert collaboration_distance(credits.limit(0), titles).collect() == []


def test_predictions_beat_the_mean_without_seeing_held_out_rows(spark, scratch):
    folder = os.path.join(data_root(), "sf0.01")
    found = jobs.predict_user_ratings(spark, folder, scratch).collect()
    ratings = spark.read.parquet(f"{folder}/ml_ratings.parquet")
    held = user_scores(ratings).where("held_out")
    assert {(r.user_id, r.movie_id) for r in found} == {(r.user_id, r.movie_id) for r in held.collect()}
    assert len({r.user_id for r in found}) == len(found) and all(0.5 <= r.predicted_rating <= 5 for r in found)
    errors = spark.read.parquet(f"{scratch}/errors").first()
    assert errors.model_error < 0.9 * errors.mean_error
    # Other values in the held-out rows leave the predictions as they are.
    changed = ratings.join(held.select("user_id", "movie_id", "held_out"), ["user_id", "movie_id"], "left")
    changed = changed.select("user_id", "movie_id", F.when(F.col("held_out") & F.col("rating").isNotNull(), 0.5).otherwise(F.col("rating")).alias("rating"), "rated_at")
    changed.write.parquet(f"{scratch}/other/ml_ratings.parquet")
    again = {(r.user_id, r.movie_id): r.predicted_rating for r in jobs.predict_user_ratings(spark, f"{scratch}/other", f"{scratch}/again").collect()}
    assert all(abs(again[r.user_id, r.movie_id] - r.predicted_rating) < 0.05 for r in found)

    recommended = spark.read.parquet(f"{scratch}/recommendations")
    assert recommended.join(ratings, ["user_id", "movie_id"], "left_semi").count() == 0
    lists = recommended.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"), F.collect_list(F.struct("rank", "predicted_rating")).alias("r")).collect()
    unseen = ratings.select("movie_id").distinct().count() - max(r["count"] for r in ratings.select("user_id", "movie_id").distinct().groupBy("user_id").count().collect())
    assert all(r.n == r["last"] <= 10 and r.n >= min(10, unseen - 5) for r in lists) and len(lists) > 500
    for r in lists:
        values = [p for _, p in sorted(r.r)]
        assert values == sorted(values, reverse=True)
