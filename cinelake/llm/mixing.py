"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it. Among all rates
that give each source its target number of words, entropy balancing picks those that
change the documents' natural rates of 1 the least. They are exponential in the
document's words, with one multiplier per constraint, found by Newton's method on
the convex dual problem. No rate exceeds ``MOST_REPEATS``.

A constraint covers one source and one range of document lengths, and each range
keeps its share of the source. The mix thus meets the targets without trading a
source's long documents for short ones. Rates depend only on source and length, so
the iterations run on counts of documents by source and length, not on documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import fresh_name, source, stored

MOST_REPEATS = 3
WEIGHTS = (5, 2, 1)
#: Documents of one source and length are dealt into at least so many groups to be numbered,
GROUPS = 64
#: and into more where the table has more rows than this for each of them.
ROWS_PER_GROUP = 1_000_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to a table of sources (source, source_size).

    Sources in code point order, null last, take the weights in turn and share all
    words by them. A target stops at ``MOST_REPEATS`` times its source's size, and the
    excess is shared again by weight among the others until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double"))
    # A source is capped if its size per weight is small. In that order, sources fill up one after the other: the
    # first that stays below its cap, given those before it are full, ends the filling.
    rising = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full = MOST_REPEATS * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    filled = weighted.withColumn("level", level).withColumn("below", F.col("level") * F.col("weight") <= MOST_REPEATS * F.col("source_size"))
    first_below = F.min(F.when(F.col("below"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least(first_below * F.col("weight"), MOST_REPEATS * F.col("source_size").cast("double"))
    return filled.withColumn("target", target).select("source", "source_size", "target")


def _rate(multiplier: Column, size: Column, band: Column) -> Column:
    return F.least(F.exp(multiplier * size / F.pow(F.lit(2.0), band)), F.lit(float(MOST_REPEATS)))


def balanced_rates(cells: DataFrame) -> DataFrame:
    """Solve for the multiplier of each source and length range.

    ``cells`` holds (source_key, band, size, documents, share), where ``share`` is the
    wanted number of words per word of the source. Returns (source_key, band,
    multiplier). Each step is one aggregation over the cells; a Newton step that leaves
    the interval known to hold the solution is replaced by the interval's middle.
    """
    keys = ["source_key", "band"]
    share = F.greatest(F.max("share"), F.lit(1e-9))
    low, high = F.least(F.log(share), F.lit(0.0)), F.lit(1.1)
    state = stored(cells.groupBy(*keys).agg(share.alias("wanted"), low.alias("low"), high.alias("high"), F.greatest(low, F.least(high, F.log(share) / 1.5)).alias("multiplier")), "rates")
    for _ in range(40):
        rated = cells.join(state, keys).withColumn("rate", _rate(F.col("multiplier"), F.col("size"), F.col("band")))
        words = F.col("documents") * F.col("size")
        scaled = F.col("size") / F.pow(F.lit(2.0), F.col("band"))
        sums = rated.groupBy(*keys, "wanted", "low", "high", "multiplier").agg(
            F.sum(words).alias("words"),
            F.sum(words * F.col("rate")).alias("taken"),
            F.sum(F.when(F.col("rate") < MOST_REPEATS, words * F.col("rate") * scaled).otherwise(0.0)).alias("slope"),
        )
        excess = F.col("taken") - F.col("wanted") * F.col("words")
        low, high = F.when(excess < 0, F.col("multiplier")).otherwise(F.col("low")), F.when(excess >= 0, F.col("multiplier")).otherwise(F.col("high"))
        step = F.col("multiplier") - excess / F.nullif(F.col("slope"), F.lit(0.0))
        inside = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        error = F.abs(excess) / (F.col("wanted") * F.col("words"))
        settled = error < 1e-6
        state = stored(sums.select(*keys, "wanted", low.alias("low"), high.alias("high"), F.when(settled, F.col("multiplier")).otherwise(inside).alias("multiplier"), settled.alias("settled")), "rates")
        if state.where("not settled").isEmpty():
            break
    return state.select(*keys, "multiplier")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(doc_id, source, size, source_size, target, rate, copies) for every document.

    ``copies`` is how often the mix takes a document, at most ``MOST_REPEATS``. Rates are
    rounded so that their running total over the source's documents, ordered by length,
    is met at every point: what one document loses, the next of about the same length
    gains. A document without words is taken once. The same input gives the same mix.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"))
    # A key without null, for joins; a source may itself be an empty text.
    rows = rows.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).withColumn("band", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
    rows = stored(rows, "sizes")
    groups = max(GROUPS, rows.count() // ROWS_PER_GROUP)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))

    counts = stored(rows.groupBy("source_key", "source", "band", "size", "part").agg(F.count("*").alias("documents")), "counts")
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = stored(source_targets(sizes, weights).withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"), "targets")
    worded = counts.where("size > 0").groupBy("source_key", "band", "size").agg(F.sum("documents").alias("documents"))
    cells = stored(worded.join(targets, "source_key").withColumn("share", F.col("target") / F.col("source_size")).drop("target", "source_size"), "cells")
    rates = balanced_rates(cells)

    rate = F.when(F.col("size") == 0, 1.0).otherwise(_rate(F.col("multiplier"), F.col("size"), F.col("band")))
    rated = counts.join(rates, ["source_key", "band"], "left").withColumn("rate", rate)
    # Running totals of the rates: over lengths within a source, then over the groups of one length.
    lengths = rated.groupBy("source_key", "size").agg(F.sum(F.col("rate") * F.col("documents")).alias("total"))
    before = Window.partitionBy("source_key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    lengths = lengths.select("source_key", "size", F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias("shorter"))
    within = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rated.withColumn("earlier", F.coalesce(F.sum(F.col("rate") * F.col("documents")).over(within), F.lit(0.0))).join(lengths, ["source_key", "size"])
    starts = starts.select("source_key", "size", "part", "rate", (F.col("earlier") + F.col("shorter") + 0.5).alias("start"))

    number = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy("doc_id"))
    placed = rows.withColumn("number", number).join(starts, ["source_key", "size", "part"])
    until = F.col("start") + F.col("rate") * F.col("number")
    copies = F.least(F.floor(until + 1e-7) - F.floor(until - F.col("rate") + 1e-7), F.lit(MOST_REPEATS))
    copies = F.when(F.col("size") == 0, 1).otherwise(copies).cast("int")
    rounded = stored(placed.select("doc_id", "source_key", "source", "size", "rate", copies.alias("copies")), "rounded")
    changes = _corrections(rounded, targets)
    changed = rounded.join(changes, ["source_key", "size"], "left")
    final = F.col("copies") + F.when(F.col("doc_id") == F.col("changed"), F.col("change")).otherwise(0)
    return changed.join(targets, "source_key").select("doc_id", "source", "size", "source_size", "target", "rate", final.alias("copies"))


def _corrections(rounded: DataFrame, targets: DataFrame) -> DataFrame:
    """(source_key, size, changed, change): documents to take once more or once less.

    Rounding a few very long documents can leave a small source off its target. Going
    from long to short, one document of each length makes up for what is still missing.
    """
    taken = rounded.groupBy("source_key").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    gaps = taken.join(targets, "source_key").select("source_key", (F.col("target") - F.col("taken")).alias("gap"))
    able = rounded.where("size > 0").groupBy("source_key", "size").agg(
        F.min(F.when(F.col("copies") < MOST_REPEATS, F.col("doc_id"))).alias("more"), F.min(F.when(F.col("copies") > 0, F.col("doc_id"))).alias("less")
    )
    able = able.join(gaps, "source_key").withColumn("changed", F.when(F.col("gap") > 0, F.col("more")).otherwise(F.col("less")))
    able = able.where(F.col("changed").isNotNull() & (F.col("size") <= F.abs("gap")))
    choice = F.struct("size", "changed")
    by_source = able.groupBy("source_key").agg(F.first("gap").alias("gap"), F.sort_array(F.collect_list(choice), asc=False).alias("able"))

    def step(state: Column, item: Column) -> Column:
        fits = item["size"] <= state["left"]
        return F.struct(
            F.when(fits, state["left"] - item["size"]).otherwise(state["left"]).alias("left"),
            F.when(fits, F.concat(state["chosen"], F.array(item))).otherwise(state["chosen"]).alias("chosen"),
        )

    start = F.struct(F.abs("gap").alias("left"), F.slice("able", 1, 0).alias("chosen"))
    chosen = by_source.select("source_key", F.signum("gap").cast("int").alias("change"), F.explode(F.aggregate("able", start, step)["chosen"]).alias("item"))
    return chosen.select("source_key", "item.size", "item.changed", "change")


def take(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mix itself: every document as often as it is taken. Rows that share an id are taken alike."""
    copies = mix(docs, id_col).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    mixed, taken, number = (fresh_name(docs, name) for name in ("mixed_id", "taken", "number"))
    copies = copies.select(F.col("doc_id").alias(mixed), F.col("copies").alias(taken))
    repeated = docs.join(copies, docs[id_col].eqNullSafe(F.col(mixed))).withColumn(number, F.explode(F.sequence(F.lit(1), F.col(taken))))
    return repeated.select(*(F.col(f"`{c}`") for c in docs.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix with source weights 5, 2 and 1 takes."""
    mixed = mix(source(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")
