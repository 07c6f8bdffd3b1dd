"""Run-time quality checks of the model and audits of the two sources.

Checks return small DataFrames (one row per check) so they can be shown,
stored or asserted; :func:`enforce_gate` turns the first failure into a
``ValueError`` before anything is written. The six gate checks are fused
into two aggregation passes (one over ``movie``, one over ``name``) and a
count of the film sources, rather than one Spark job per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import SENTINEL, digits_only, split_literal, trailing_year
from cinelake.operators.clean import FILM_TYPE, filter_films
from cinelake.operators.ratings import blend_branch, blended_rating, catalogue_ratings, movie_base


class QualityGateError(ValueError):
    """A model check failed; the build stops before writing."""


def _key_stats(df: DataFrame, key: str) -> DataFrame:
    """Rows, blank keys and repeated keys of one table in one pass.

    Repeated keys come from a per-key count (partially aggregated map-side),
    followed by a global sum, so a hot key costs nothing extra.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col(key) == ""), F.col("n"))), F.lit(0))
        .cast("bigint").alias("blank_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
    )


def check_blank_keys(movie: DataFrame, name: DataFrame) -> DataFrame:
    """Per table, rows whose key is null or ``''`` (spaces are not blank)."""
    parts = [
        _key_stats(df, key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "blank_rows",
            (F.col("blank_rows") == 0).alias("passed"),
        )
        for table, key, df in (("movie", "imdb_id", movie), ("name", "name_id", name))
    ]
    return parts[0].unionByName(parts[1])


def check_unique_keys(movie: DataFrame, name: DataFrame) -> DataFrame:
    """Per table, distinct non-null key values held by more than one row."""
    parts = [
        _key_stats(df, key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "repeated_keys",
            (F.col("repeated_keys") == 0).alias("passed"),
        )
        for table, key, df in (("movie", "imdb_id", movie), ("name", "name_id", name))
    ]
    return parts[0].unionByName(parts[1])


def duplicate_key_report(movie: DataFrame, name: DataFrame) -> DataFrame:
    """Every non-null key value held by more than one row, with its count."""
    parts = [
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "rows")
        for table, key, df in (("movie", "imdb_id", movie), ("name", "name_id", name))
    ]
    return parts[0].unionByName(parts[1])


def _counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each named DataFrame.

    Each count is a global aggregate (partial counts per partition); the
    single-row results are unioned as (name, value) pairs and folded into
    one row by a tiny aggregate, so no join between them is needed.
    """
    pairs = None
    for metric, df in named.items():
        part = df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(metric).alias("metric"), "value")
        pairs = part if pairs is None else pairs.unionByName(part)
    return _fold(pairs, list(named))


def _fold(pairs: DataFrame, metrics: list[str]) -> DataFrame:
    """Fold (metric, value) rows into one row with a column per metric."""
    return pairs.agg(*[
        F.coalesce(F.max(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("bigint").alias(m)
        for m in metrics
    ])


def _stack_metrics(df: DataFrame, prefix: str) -> DataFrame:
    """Turn the one-row key statistics into (metric, value) pairs."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(f"{prefix}_{c}").alias("metric"), F.col(c).cast("bigint").alias("value"))
        for c in ("rows", "blank_rows", "repeated_keys")
    ])))


def check_row_counts(title_basics: DataFrame, movie: DataFrame, name_basics: DataFrame,
                     name: DataFrame) -> DataFrame:
    """Model row counts against their sources; a mismatch means fan-out."""
    one = _counts({"film_rows": filter_films(title_basics), "movie_rows": movie,
                   "people_rows": name_basics, "name_rows": name})
    rows = F.array(
        F.struct(F.lit("movie").alias("table_name"), F.col("film_rows").alias("source_rows"),
                 F.col("movie_rows").alias("model_rows")),
        F.struct(F.lit("name").alias("table_name"), F.col("people_rows").alias("source_rows"),
                 F.col("name_rows").alias("model_rows")),
    )
    return one.select(F.inline(rows)).withColumn("passed", F.col("source_rows") == F.col("model_rows"))


GATE_ORDER = ["movie_null_key", "movie_unique_key", "name_null_key", "name_unique_key",
              "movie_count", "name_count"]


def quality_gate(title_basics: DataFrame, movie: DataFrame, name_basics: DataFrame,
                 name: DataFrame) -> DataFrame:
    """The six model checks in order, each with its violation count.

    The film and person sources are counted with one aggregate each, and
    each model table's blank, repeated and total counts come from one
    per-key aggregation; the single-row results are then combined.
    """
    counts = _counts({"film_rows": filter_films(title_basics), "people_rows": name_basics})
    pairs = (
        _stack_metrics(_key_stats(movie, "imdb_id"), "movie")
        .unionByName(_stack_metrics(_key_stats(name, "name_id"), "name"))
    )
    metrics = ["movie_rows", "movie_blank_rows", "movie_repeated_keys",
               "name_rows", "name_blank_rows", "name_repeated_keys"]
    one = _fold(pairs.unionByName(
        counts.select(F.inline(F.array(
            F.struct(F.lit("film_rows").alias("metric"), F.col("film_rows").alias("value")),
            F.struct(F.lit("people_rows").alias("metric"), F.col("people_rows").alias("value")))))),
        metrics + ["film_rows", "people_rows"])
    one = one.withColumnsRenamed({"movie_blank_rows": "movie_blank", "movie_repeated_keys": "movie_repeated",
                                  "name_blank_rows": "name_blank", "name_repeated_keys": "name_repeated"})
    def check(name: str, table: str, violations, pos: int):
        return F.struct(F.lit(name).alias("check"), F.lit(table).alias("table_name"),
                        violations.cast("bigint").alias("violations"), F.lit(pos).alias("pos"))

    checks = F.array(
        check("movie_null_key", "movie", F.col("movie_blank"), 1),
        check("movie_unique_key", "movie", F.col("movie_repeated"), 2),
        check("name_null_key", "name", F.col("name_blank"), 3),
        check("name_unique_key", "name", F.col("name_repeated"), 4),
        check("movie_count", "movie", F.abs(F.col("movie_rows") - F.col("film_rows")), 5),
        check("name_count", "name", F.abs(F.col("name_rows") - F.col("people_rows")), 6),
    )
    return (
        one.select(F.inline(checks))
        .select("check", "table_name", F.col("violations").cast("bigint").alias("violations"),
                (F.col("violations") == 0).alias("passed"), "pos")
        .orderBy("pos").drop("pos")
    )


def enforce_gate(gate: DataFrame) -> list[tuple[str, str, int, bool]]:
    """Run the gate (six rows to the driver) and raise on the first failure."""
    rows = [(r["check"], r["table_name"], int(r["violations"]), bool(r["passed"])) for r in gate.collect()]
    rows.sort(key=lambda r: GATE_ORDER.index(r[0]))
    for check, table, violations, passed in rows:
        if not passed:
            raise QualityGateError(f"quality check {check} failed on {table}: {violations} violations")
    return rows


def crosswalk_audit(ml_links: DataFrame, ml_movies: DataFrame, title_basics: DataFrame) -> DataFrame:
    """For every link, whether its two ids name the same film in both sources.

    Status is the first that applies: ``no_site_film``, ``no_catalogue_title``,
    ``not_a_film``, ``year_differs`` (no trailing site year, or it differs
    from the catalogue start year), else ``matched``. Titles are not
    compared. A catalogue title is matched when the digits of its tconst
    equal the link's id exactly.
    """
    site = ml_movies.select("movie_id", trailing_year("title").alias("site_year")).dropDuplicates(["movie_id"])
    titles = title_basics.select(
        digits_only("tconst").alias("imdb_id"),
        (F.col("title_type") == FILM_TYPE).alias("is_film"),
        F.col("start_year").try_cast("int").alias("start_year"),
    )
    # A digit id could be shared by several catalogue rows in malformed data;
    # prefer a film row, then any row, so each link gets one status.
    catalogue = titles.groupBy("imdb_id").agg(
        F.max_by(F.struct("is_film", "start_year"), F.col("is_film").cast("int")).alias("t")
    ).select("imdb_id", F.col("t.is_film").alias("is_film"), F.col("t.start_year").alias("start_year"))
    joined = (
        ml_links.select("movie_id", "imdb_id")
        .join(site.withColumn("has_site", F.lit(True)), "movie_id", "left")
        .join(catalogue.withColumn("has_title", F.lit(True)), "imdb_id", "left")
    )
    status = (
        F.when(F.col("has_site").isNull(), "no_site_film")
        .when(F.col("has_title").isNull(), "no_catalogue_title")
        .when(~F.coalesce(F.col("is_film"), F.lit(False)), "not_a_film")
        .when(F.col("site_year").isNull() | F.col("start_year").isNull()
              | (F.col("site_year") != F.col("start_year")), "year_differs")
        .otherwise("matched")
    )
    return joined.select("movie_id", "imdb_id", status.alias("status"))


def crew_director_overlap(title_crew: DataFrame, title_principals: DataFrame) -> DataFrame:
    """How many crew-listed directors are also principal director credits."""
    pairs = (
        title_crew.select("tconst", F.explode(split_literal("directors", ",")).alias("nconst"))
        .where((F.col("nconst") != SENTINEL) & (F.col("nconst") != ""))
        .distinct()
    )
    credited = (
        title_principals.where(F.col("category") == "director").select("tconst", "nconst").distinct()
        .withColumn("covered", F.lit(True))
    )
    marked = pairs.join(credited, ["tconst", "nconst"], "left")
    return marked.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("covered").alias("covered"),
        (F.count(F.lit(1)) - F.count("covered")).alias("uncovered"),
    )


def orphan_report(movie: DataFrame, name: DataFrame, moviegenre: DataFrame, castcrew: DataFrame,
                  usertag: DataFrame, genometag: DataFrame) -> DataFrame:
    """Rows of the link tables whose id has no row in movie or name.

    Each link table is first counted per id (combined map-side, so a film
    holding a large share of the rows becomes one row per partition), and
    only those per-id counts are joined with the known ids; the count and
    the join share one partitioning on the id, so no extra shuffle is added.
    """
    film_keys = movie.select("imdb_id").distinct().withColumn("known", F.lit(True))
    person_keys = name.select("name_id").distinct().withColumn("known", F.lit(True))

    def orphans(table: str, df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
        per_id = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        marked = per_id.join(keys, column, "left")
        return marked.agg(
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
            .alias("orphan_rows"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("id_column"),
                 "orphan_rows", "total_rows")

    parts = [
        orphans("moviegenre", moviegenre, "imdb_id", film_keys),
        orphans("castcrew", castcrew, "imdb_id", film_keys),
        orphans("castcrew", castcrew, "name_id", person_keys),
        orphans("usertag", usertag, "imdb_id", film_keys),
        orphans("genometag", genometag, "imdb_id", film_keys),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def link_fanout_report(ml_links: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Catalogue ids named by more than one link, and whether each is a film."""
    repeated = (
        ml_links.where(F.col("imdb_id").isNotNull()).groupBy("imdb_id")
        .agg(F.count(F.lit(1)).alias("links")).where(F.col("links") > 1)
    )
    films = filter_films(title_basics).select(digits_only("tconst").alias("imdb_id")).distinct()
    return repeated.join(films.withColumn("is_film", F.lit(True)), "imdb_id", "left").select(
        "imdb_id", "links", F.coalesce(F.col("is_film"), F.lit(False)).alias("is_film")
    )


def rating_blend_branches(attached: DataFrame) -> DataFrame:
    """Rows per blend branch, all four branches listed (0 when none)."""
    branch = blend_branch()
    names = ["both", "catalogue_only", "site_only", "neither"]
    counts = attached.agg(*[F.count_if(branch == b).alias(b) for b in names])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(b).alias("branch"), F.col(b).cast("bigint").alias("rows")) for b in names
    ])))


def source_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, nulls, sentinels, empties, distinct values.

    One aggregation pass per table computes every column's counts; distinct
    counts are exact (Spark expands them into a grouped aggregation).
    """
    parts = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in df.columns:
            ref = F.col(f"`{c}`")
            aggs += [
                F.count_if(ref.isNull()).alias(f"{c}__null"),
                F.count_if(ref == SENTINEL).alias(f"{c}__sentinel"),
                F.count_if(ref == "").alias(f"{c}__empty"),
                F.countDistinct(ref).alias(f"{c}__distinct"),
            ]
        wide = df.agg(*aggs)
        structs = [
            F.struct(
                F.lit(c).alias("column_name"), F.col("__rows").alias("rows"),
                F.col(f"`{c}__null`").alias("null_rows"), F.col(f"`{c}__sentinel`").alias("sentinel_rows"),
                F.col(f"`{c}__empty`").alias("empty_rows"), F.col(f"`{c}__distinct`").alias("distinct_values"),
            )
            for c in df.columns
        ]
        parts.append(wide.select(F.inline(F.array(*structs))).select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def films_without_link(title_basics: DataFrame, title_ratings: DataFrame, ml_links: DataFrame) -> DataFrame:
    """Movie rows whose id no link names exactly; they never get site data.

    Their rating can only be the catalogue's, so site ratings are not read.
    """
    movie = movie_base(title_basics).join(catalogue_ratings(title_ratings), "imdb_id", "left")
    linked = ml_links.select("imdb_id").where(F.col("imdb_id").isNotNull())
    return movie.join(linked, "imdb_id", "left_anti").select(
        "imdb_id", "title", "release_year",
        (F.col("imdb_avg_rating").isNotNull() & F.col("imdb_num_ratings").isNotNull()).alias("has_catalogue_rating"),
    )


def duplicate_rating_rows(ml_ratings: DataFrame) -> DataFrame:
    """Rating rows repeated with every value equal (nulls equal), with copies."""
    keys = ["user_id", "movie_id", "rating", "rated_at"]
    return (
        ml_ratings.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def crosswalk_dropped_rows(ml_tags: DataFrame, genome_scores: DataFrame, genome_tags: DataFrame,
                           ml_movies: DataFrame, ml_links: DataFrame) -> DataFrame:
    """Site rows that the crosswalk joins drop, by table and reason.

    Rows are counted per ``movie_id`` (and per known or unknown tag) before
    being matched against the linked ids, so the join sees one row per site
    film, however many rows a popular film has.
    """
    linked = ml_links.select("movie_id").distinct().withColumn("linked", F.lit(True))
    known_tags = genome_tags.select("tag_id").distinct().withColumn("known", F.lit(True))

    def dropped(count_column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("linked").isNull(), F.col(count_column))), F.lit(0)).cast("bigint")

    tag_rows = ml_tags.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).join(linked, "movie_id", "left")
    tags = tag_rows.agg(dropped("n").alias("rows")).select(
        F.lit("ml_tags").alias("source_table"), F.lit("no_link").alias("reason"), "rows")
    score_rows = (
        genome_scores.select("movie_id", "tag_id").join(known_tags, "tag_id", "left")
        .groupBy("movie_id").agg(F.count_if(F.col("known").isNull()).alias("unknown"),
                                 F.count_if(F.col("known").isNotNull()).alias("known_rows"))
        .join(linked, "movie_id", "left")
    )
    scores = score_rows.agg(
        F.coalesce(F.sum("unknown"), F.lit(0)).cast("bigint").alias("unknown_tag"),
        dropped("known_rows").alias("no_link"),
    )
    unknown = scores.select(F.lit("genome_scores").alias("source_table"), F.lit("unknown_tag").alias("reason"),
                            F.col("unknown_tag").alias("rows"))
    score_links = scores.select(F.lit("genome_scores").alias("source_table"), F.lit("no_link").alias("reason"),
                                F.col("no_link").alias("rows"))
    movie_rows = ml_movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).join(linked, "movie_id", "left")
    movies = movie_rows.agg(dropped("n").alias("rows")).select(
        F.lit("ml_movies").alias("source_table"), F.lit("no_link").alias("reason"), "rows")
    return tags.unionByName(unknown).unionByName(score_links).unionByName(movies)


def unrated_films(attached: DataFrame) -> DataFrame:
    """Films whose blended rating is null, with the reason the blend gave none.

    ``attached`` is the full rating detail (``attach_ratings_detail``),
    which carries the exact blend inputs as well as the rating pairs.
    """
    a, v = F.col("imdb_avg_rating"), F.col("imdb_num_ratings")
    m, n = F.col("ml_avg_rating"), F.col("ml_rows")
    reason = (
        F.when(a.isNull() & v.isNull() & m.isNull() & n.isNull(), "no_rating")
        .when(n.isNotNull() & m.isNull(), "site_ratings_null")
        .otherwise("incomplete_catalogue")
    )
    return attached.where(blended_rating().isNull()).select("imdb_id", "title", reason.alias("reason"))


def same_rows_report(table_name: str, original: DataFrame, read_back: DataFrame) -> DataFrame:
    """One row: rows read back and whether both sides hold the same multiset.

    Equal rows of both sides are counted against each other (nulls are equal), so each
    side is shuffled once at most; nothing is collected.
    """
    both = read_back.withColumn("_side", F.lit(1)).union(original.withColumn("_side", F.lit(-1)))
    rows = both.groupBy(*read_back.columns).agg(F.count_if(F.col("_side") > 0).alias("_read"), F.sum("_side").alias("_surplus"))
    return rows.agg(F.coalesce(F.sum("_read"), F.lit(0)).alias("rows"), F.count_if(F.col("_surplus") != 0).alias("differing")).select(
        F.lit(table_name).alias("table_name"), "rows", (F.col("differing") == 0).alias("identical"))


def genre_case_variants(moviegenre: DataFrame) -> DataFrame:
    """Genre values that collide once case and edge spaces are ignored.

    The model keeps genres exactly as each source writes them, so ``Drama``,
    `` Drama`` and ``drama`` are three genres. This report lists every group
    of such variants (more than one exact spelling per folded form), with
    the number of distinct films each spelling is attached to, to review
    before any folding is introduced.
    """
    folded = moviegenre.where(F.col("genre").isNotNull()).withColumn(
        "folded_genre", F.lower(F.trim(F.col("genre"))))
    spellings = folded.groupBy("folded_genre", "genre").agg(F.countDistinct("imdb_id").alias("films"))
    groups = spellings.groupBy("folded_genre").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return spellings.join(groups.select("folded_genre"), "folded_genre", "left_semi").select(
        "folded_genre", "genre", "films")


def tag_case_variants(usertag: DataFrame) -> DataFrame:
    """User tags that differ only in letter case or spacing.

    The folded form lower-cases the tag, collapses runs of spaces and trims
    the ends. One row per folded form with more than one exact spelling:
    how many spellings, tag rows and distinct catalogue ids it covers.
    """
    folded = usertag.where(F.col("tag").isNotNull()).withColumn(
        "folded_tag", F.lower(F.trim(F.regexp_replace(F.col("tag"), " +", " "))))
    return (
        folded.groupBy("folded_tag").agg(
            F.countDistinct("tag").alias("variants"),
            F.count(F.lit(1)).alias("tag_rows"),
            F.countDistinct("imdb_id").alias("films"),
        ).where(F.col("variants") > 1)
    )
