"""Near copies and fingerprints against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.fingerprints import compare_with_next, fingerprints
from cinelake.llm.jaccard import MEMBER_BITS, RARITY_BUCKETS, one_per_group, similar_groups, slots

DOCS = "doc_id long, text string, lang string"


def grams(text, size):
    words = (text or "").lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = {i: grams(t, size) for i, t, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_copies():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for family in range(4):
        base = [rng.choice(vocabulary) for _ in range(60)]
        for _ in range(9):
            words = base.copy()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(60)] = rng.choice(vocabulary)
            rows.append((len(rows) + 1, " ".join(words), "en"))
    return rows + [(90, None, None), (91, "", "en"), (92, "  \n", "en"), (93, "Two words", "en"), (94, "two  WORDS", "en"), (95, "x" * 100_000, "en")]


def test_groups_equal_brute_force(spark):
    rows = edited_copies()
    for size, percent in ((4, 85), (5, 80)):
        found = {r.id: (r.n_shingles, r.component_id) for r in similar_groups(spark.createDataFrame(rows, DOCS), size=size, percent=percent).collect()}
        assert found == brute_force(rows, size, percent)


def test_frequent_and_rare_sets_get_the_smallest_id(spark, monkeypatch):
    monkeypatch.setattr("cinelake.llm.jaccard.FREQUENT", 4)
    rows = edited_copies()
    rows += [(200 + k, rows[3][1], "en") for k in range(30)] + [(300, rows[12][1], "en"), (-5, rows[12][1], "en")]
    found = {r.id: (r.n_shingles, r.component_id) for r in similar_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == brute_force(rows, 5, 80)
    # A null id is larger than any other, and texts that share an id are separate.
    odd = [(None, "a b c d e f", "en"), (7, "a b c d e f", "en"), (7, "g h i j k l", "en"), (None, "m n", "en"), (None, None, "en")]
    groups = similar_groups(spark.createDataFrame(odd, DOCS)).collect()
    assert sorted((r.id or 0, r.n_shingles, r.component_id or 0) for r in groups) == [(0, 0, 0), (0, 1, 0), (0, 2, 7), (7, 2, 7), (7, 2, 7)]


def test_tables_grow_with_the_corpus():
    assert [slots(4 * texts, RARITY_BUCKETS) for texts in (0, 1_000, 10**6, 10**12)] == [1 << 20, 1 << 20, 1 << 22, 1 << 24]
    assert [slots(16 * texts, MEMBER_BITS) for texts in (0, 10**6, 10**12)] == [1 << 22, 1 << 24, 1 << 28]


def test_one_row_of_each_group_stays(spark):
    rows = edited_copies()
    kept = one_per_group(spark.createDataFrame(rows + rows[:3], DOCS))
    groups = {group for _, group in brute_force(rows, 5, 80).values()}
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert one_per_group(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_fingerprints_add_up():
    whole, first, second, swapped = fingerprints([b"one two three\nfour five", b"one two three", b"four five", b"four five\none two three"])
    assert (whole == first + second).all() and (whole == swapped).all() and (first != second).any()


def test_edited_text_is_closer_than_the_next(spark):
    rows = [(k, " ".join(f"w{k}x{j}" for j in range(80)), "en") for k in range(1, 6)] + [(6, None, "en"), (7, "é", None)]
    found = {r.id: r for r in compare_with_next(spark.createDataFrame(rows, DOCS)).collect()}
    texts = {i: t or "" for i, t, _ in rows}
    for i, text in texts.items():
        following, half = texts[i - 1 if i > 1 else 7], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
    assert all(found[i].near_edited > 0.3 > found[i].near_next for i in range(2, 6))
    assert compare_with_next(spark.createDataFrame([], DOCS)).count() == 0


def test_documents_spread_over_tasks_however_their_ids_lie(spark, monkeypatch):
    monkeypatch.setattr("cinelake.llm.fingerprints.IDS_PER_RANGE", 50)
    ids = [-(10**15), *range(400), *range(10**12, 10**12 + 100), 10**17]
    texts = {i: f"text {i}" for i in [*ids, None]}
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        found = compare_with_next(spark.createDataFrame([(i, t, "en") for i, t in texts.items()], DOCS)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(coalesce)
    order = [*sorted(ids, reverse=True), None]
    edited = {i: texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[j][: len(texts[i]) // 2] for i, j in zip(order, [*order[1:], order[0]], strict=True)}
    assert {r.id: r.edited_sha256 for r in found} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited.items()}
    assert len(found) == len(order) and max(Counter(r.task for r in found).values()) < len(order) / 2
