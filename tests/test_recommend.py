"""Recommended films against a plain search over all users and films."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest

from cinelake.plans import recommend


@pytest.mark.parametrize("leading", [8, 64, 1000])
def test_lists_are_the_best_unseen_films_however_few_lead(spark, scratch, monkeypatch, leading):
    for name, size in {"LEADING_FILMS": leading, "FILMS_AT_ONCE": 16, "USERS_AT_ONCE": 7}.items():
        monkeypatch.setattr(recommend, name, size)
    # Tastes, films and ratings made up for the test; user 0 likes nothing, user 1 has seen nearly everything.
    random = np.random.default_rng(5)
    tastes, films = random.normal(size=(40, 4)).astype("f4"), random.normal(size=(150, 4)).astype("f4")
    tastes[0] = 0
    seen = {(u, int(f)) for u in range(40) for f in random.choice(150, 147 if u == 1 else 1 + u, replace=False)}
    factors = [spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(table)], "id int, features array<float>") for table in (tastes, films)]
    ratings = spark.createDataFrame([(u, f, 4.0, 0) for u, f in seen] * 2, "user_id long, movie_id long, rating double, rated_at long")
    model = SimpleNamespace(userFactors=factors[0], itemFactors=factors[1])
    found = {u: [] for u in range(40)}
    for row in recommend.recommend_unseen(model, ratings, 3.0, f"{scratch}/leading").orderBy("user_id", "rank").collect():
        assert (row.user_id, row.movie_id) not in seen
        found[row.user_id].append(row.predicted_rating)
    for user, values in found.items():
        best = sorted((float(tastes[user] @ films[f]) for f in range(150) if (user, f) not in seen), reverse=True)[:10]
        assert np.allclose(values, np.clip(3 + np.array(best), 0.5, 5), atol=1e-5) and len(values) == len(best)
