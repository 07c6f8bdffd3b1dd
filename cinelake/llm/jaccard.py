"""Groups of near-identical texts: an exact set-similarity join on word n-grams.

Two texts link when the Jaccard similarity of their sets of word n-grams
reaches a threshold. Comparing all pairs is out of the question, so:

1. Every text's n-grams are ordered rare first, by counts taken over the whole
   corpus. Two similar texts must then share one of their first few n-grams, the
   prefix, so only prefixes are indexed. Texts with equal sets count once.
2. Each indexed n-gram links its texts to one of them, the pivot, for which the
   n-gram comes earliest. In a group of edited copies that is the least edited
   one, so a few comparisons per text join nearly the whole group.
3. The join on prefix n-grams then looks only at pairs that are still in
   different groups. Length and position filters act inside the join. The suffix
   filter then bounds how much two sets differ from one or two bits per n-gram, so
   that whole sets move only for pairs that are almost surely similar, and each pair
   is compared once.

No link is lost: a pair that is never compared is already in one group. Work
grows with the texts and with the pairs *between* groups, not with the square of
a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cinelake.llm.components import connected_components
from cinelake.llm.frames import source, stored
from cinelake.llm.words import batches, combine, encode, hash_words

#: n-gram counts are kept by hash bucket, four buckets per text. Every task holds the table, so it stops growing at 16 MB.
RARITY_BUCKETS = 1 << 20, 1 << 24
#: Size in bits of the map that marks the texts whose whole sets are compared, 16 per such text, up to 32 MB.
MEMBER_BITS = 1 << 22, 1 << 28
#: A set that at least one in so many texts has is frequent. There can be no more frequent sets than this.
FREQUENT = 10_000


def slots(wanted: int, bounds: tuple[int, int]) -> int:
    """The smallest power of two that is at least ``wanted``, within bounds."""
    return min(max(bounds[0], 1 << max(wanted - 1, 0).bit_length()), bounds[1])


def shingle_sets(texts: pd.Series, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct word n-gram hashes of each text.

    A text with fewer words than ``size`` has its whole word sequence as its only
    n-gram; one without words, or null, has none.
    """
    data = [encode(t, lower=True) for t in texts]
    for first, last in batches(data):
        words, _, starts = hash_words(data[first:last])
        grams = combine([words[k : len(words) - size + 1 + k] for k in range(size)]) if len(words) >= size else words[:0]
        for at, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if end - at >= size:
                yield np.unique(grams[at : end - size + 1])
            elif end > at:
                yield combine([words[k : k + 1] for k in range(at, end)])
            else:
                yield words[:0]


def _set_key(grams: np.ndarray) -> bytes | None:
    """A 128-bit name for a set; null for the empty one."""
    if not len(grams):
        return None
    mask = np.uint64(0xFFFFFFFF)
    halves = combine([grams, grams & mask]), combine([grams >> np.uint64(7), grams])
    return b"".join(int(h.sum(dtype=np.uint64)).to_bytes(8, "big") for h in halves)


def _parities(grams: np.ndarray) -> bytes:
    """Whether an odd number of n-grams falls into each hash bucket, with a bucket or two per n-gram.

    Every n-gram that only one of two sets has changes one bit, so the bits that differ
    are at most as many as the n-grams that the sets do not share.
    """
    buckets = max(64, 1 << (len(grams) - 1).bit_length())
    counts = np.bincount((grams & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


@F.pandas_udf(LongType())
def _differing(a: pd.Series, b: pd.Series) -> pd.Series:
    """The number of differing parity bits; the longer row of bits is folded to the length of the shorter."""

    def count(x: bytes, y: bytes) -> int:
        width = min(len(x), len(y))
        rows = np.frombuffer(x + y, dtype=np.uint8).reshape(-1, width)
        return int(np.bitwise_count(np.bitwise_xor.reduce(rows, axis=0)).sum())

    return pd.Series([count(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")


def _rare_first(grams: np.ndarray, counts: np.ndarray, wanted: int) -> np.ndarray:
    """The first n-grams in the order of their counts, then of their hashes."""
    rare = counts <= np.partition(counts, wanted - 1)[wanted - 1]
    grams, counts = grams[rare], counts[rare]
    return grams[np.lexsort((grams, counts))[:wanted]]


def _bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    return (np.asarray(grams, dtype=np.uint64) & np.uint64(buckets - 1)).astype(np.int64)


def _rarity(texts: DataFrame, size: int, buckets: int) -> np.ndarray:
    """How often the n-grams of each hash bucket occur in the whole corpus, on a logarithmic scale of one byte."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.uint32)
        for frame in frames:
            for grams in shingle_sets(frame["text"], size):
                np.add.at(total, _bucket(grams, buckets), np.uint32(1))
        for block, part in enumerate(total.reshape(64, -1)):
            if part.any():
                kind = np.min_scalar_type(int(part.max()))
                yield pd.DataFrame({"block": [block], "kind": [kind.str], "counts": [part.astype(kind).tobytes()]})

    def merge(key: tuple[int], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets // 64, dtype=np.int64)
        for frame in frames:
            for kind, counts in zip(frame["kind"], frame["counts"], strict=True):
                total += np.frombuffer(counts, dtype=kind)
        scaled = np.minimum(np.round(6 * np.log2(total + 1)), 255).astype(np.uint8)
        yield pd.DataFrame({"block": key, "counts": [scaled.tobytes()]})

    parts = texts.mapInPandas(count, "block int, kind string, counts binary")
    table = np.zeros((64, buckets // 64), dtype=np.uint8)
    for row in parts.groupBy("block").applyInPandas(merge, "block int, counts binary").collect():
        table[row["block"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return table.ravel()


def _overlap(a: Column, b: Column, percent: int) -> Column:
    """Shared n-grams that sets of these sizes need: the smallest i with i / (a + b - i) >= percent / 100."""
    return F.ceil((a + b) * percent / F.lit(100 + percent))


def _prefix_length(count: int, percent: int) -> int:
    return count - -(-percent * count // 100) + 1


def _attached(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Pairs (a, b) with columns of both sides from a table that has one row per key."""
    for side in "ab":
        named = table.select(F.col("key").alias(f"{side}_key"), *(F.col(c).alias(f"{side}_{c}") for c in columns))
        pairs = pairs.join(named, F.col(side) == F.col(f"{side}_key")).drop(f"{side}_key")
    return pairs


def _keys(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()


def _members(texts: DataFrame, pairs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """(key, id, grams): the whole sets that some pair needs, with the smallest id of each.

    Texts stay where they are read. A bit map by hash of the id tells each task which
    of its texts can be meant; the few others that it lets through go in the join with
    the wanted sets.
    """
    wanted = stored(_keys(pairs).join(classes.select("key", "id"), "key"), "wanted")
    size_in_bits = slots(16 * wanted.count(), MEMBER_BITS)
    place = F.pmod(F.xxhash64("id"), F.lit(size_in_bits))
    bit = place + 1  # bit maps count from 1
    maps = wanted.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((size_in_bits // 32768, 4096), dtype=np.uint8)
    for row in maps.collect():
        bits[row["block"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bits.ravel())

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = frame["place"].to_numpy()
            meant = frame["text"][(shared.value[at >> 3] >> (at & 7) & 1).astype(bool)]
            rows = [(_set_key(grams), grams.view(np.int64)) for grams in shingle_sets(meant, size) if len(grams)]
            yield pd.DataFrame(rows, columns=["key", "grams"])

    found = texts.select(place.alias("place"), "text").mapInPandas(describe, "key binary, grams array<long>")
    return stored(found.join(wanted, "key").dropDuplicates(["key"]), "members")


def _verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough: first the suffix filter, then the whole sets.

    Both sides come back as (unnamed, id, key), which sorts by the smallest id of a set, null last.
    """
    # Copies drop out before rows move; a semi join would be planned below that step.
    sketches = sets.where("key is not null").select("key", "n", "parities").dropDuplicates(["key"]).join(_keys(pairs), "key")
    apart = F.col("a_n") + F.col("b_n") - 2 * _overlap(F.col("a_n"), F.col("b_n"), percent)
    near = _attached(pairs, sketches, "n", "parities").where(_differing("a_parities", "b_parities") <= apart)
    near = stored(near.select("a", "b"), "near")
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    whole = _attached(near, _members(texts, near, classes, size), "id", "grams")
    similar = whole.where(shared >= _overlap(F.size("a_grams"), F.size("b_grams"), percent))
    return similar.select(*(F.struct(F.col(f"{s}_id").isNull().alias("unnamed"), F.col(f"{s}_id").alias("id"), F.col(s).alias("key")).alias(s) for s in "ab"))


def _labelled(sets: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, n, component_id) for every text, from the groups of the distinct sets.

    Sets that very many texts have are few, so they are broadcast, and their texts stay
    where they are. Only the texts of the other sets move.
    """
    found = groups.select(F.col("node.key").alias("key"), F.col("component.id").alias("lowest"))
    labels = classes.join(found, "key", "left").select("key", "texts", F.coalesce("lowest", "id").alias("component_id"))
    labels = stored(labels.withColumn("frequent", F.col("texts") * FREQUENT >= sets.count()).drop("texts"), "labels")
    frequent, others = (F.broadcast(labels.where("frequent")), labels.where("not frequent"))
    rows = sets.select("id", "n", "key")
    columns = "id", "n", "component_id"
    common = rows.join(frequent, "key").select(*columns)
    rest = rows.where("key is not null").join(frequent, "key", "left_anti").join(others, "key").select(*columns)
    return common.union(rest).union(rows.where("key is null").select("id", "n", F.col("id").alias("component_id")))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    Words are runs of characters other than space and the control characters 9 to
    13, with A-Z folded to lower case. ``component_id`` is the smallest id that a
    document can reach over links of at least ``percent`` % similarity, itself
    included. Texts with equal sets always link. Documents without words, or with
    null text, have 0 n-grams and link with nothing. Rows that share an id are
    separate texts; a null id counts as larger than any other. Columns other than
    the two named are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    buckets = slots(4 * texts.count(), RARITY_BUCKETS)
    rarity = texts.sparkSession.sparkContext.broadcast(_rarity(texts.select("text"), size, buckets))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for grams in shingle_sets(frame["text"], size):
                first, parities = grams[:0], None
                if len(grams):
                    first = _rare_first(grams, rarity.value[_bucket(grams, buckets)], _prefix_length(len(grams), percent))
                    parities = _parities(grams)
                rows.append((len(grams), _set_key(grams), first.view(np.int64), parities))
            yield frame[["id"]].join(pd.DataFrame(rows, columns=["n", "key", "prefix", "parities"], index=frame.index))

    id_type = texts.schema["id"].dataType.simpleString()
    sets = stored(texts.mapInPandas(describe, f"id {id_type}, n int, key binary, prefix array<long>, parities binary"), "sets")
    classes = sets.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("texts"))
    chosen = sets.join(classes.hint("shuffle_hash"), (sets["key"] == classes["key"]) & sets["id"].eqNullSafe(classes["id"]), "left_semi")
    postings = chosen.select("key", "n", F.posexplode("prefix").alias("at", "gram"))

    # (at, n) and some bits of the key in one number: its minimum names the pivot, and is cheap to aggregate.
    rank = F.shiftleft(F.col("at").cast("long"), 40) + F.shiftleft(F.least(F.col("n"), F.lit(0xFFFFF)).cast("long"), 20) + F.pmod(F.xxhash64("key"), F.lit(1 << 20))
    postings = postings.withColumn("rank", rank)
    pivots = postings.groupBy("gram").agg(F.min("rank").alias("pivot"), F.count("*").alias("texts")).where("texts > 1").drop("texts")
    shared = stored(postings.join(pivots, "gram").distinct(), "postings")

    def pairs(left: DataFrame, right: DataFrame, *apart: Column) -> DataFrame:
        """Pairs that share a prefix n-gram and pass the length and position filters."""
        near = 100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n")
        rest = 1 + F.least(F.col("l.n") - F.col("l.at") - 1, F.col("r.n") - F.col("r.at") - 1)
        where = [F.col("l.gram") == F.col("r.gram"), near, rest >= _overlap(F.col("l.n"), F.col("r.n"), percent), *apart]
        joined = left.alias("l").join(right.alias("r"), where)
        return joined.select(F.least("l.key", "r.key").alias("a"), F.greatest("l.key", "r.key").alias("b"))

    stars = stored(pairs(shared, shared.where("rank = pivot"), F.col("l.key") != F.col("r.key")).distinct(), "pairs")
    links = stored(_verified(stars, texts, sets, classes, size, percent), "links")
    groups = connected_components(links)
    placed = shared.join(groups, shared["key"] == groups["node.key"], "left").select(shared["*"], F.coalesce("component.key", shared["key"]).alias("group"))
    placed = stored(placed, "placed")
    across = stored(pairs(placed, placed, F.col("l.group") < F.col("r.group")).distinct(), "pairs")
    more = _verified(across, texts, sets, classes, size, percent)
    labelled = _labelled(sets, classes, connected_components(links.union(more)))
    return labelled.select("id", F.col("n").cast("long").alias("n_shingles"), "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Rows that repeat an id and its text count as copies too. Documents without words stay.
    """
    groups = similar_groups(docs, id_col, text_col)
    kept = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).select("id").distinct()
    return docs.join(kept.hint("shuffle_hash"), docs[id_col].eqNullSafe(kept["id"]), "left_semi").dropDuplicates([id_col, text_col])


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-identical texts: 4-word n-grams, 85 % similarity."""
    groups = similar_groups(source(spark, folder, "documents"), size=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
