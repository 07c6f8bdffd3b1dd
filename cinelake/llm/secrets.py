"""Secret scanning that reads every distinct text once per rule version.

Files are copied and revisited far more often than they change. Each version of a
path is therefore addressed by the digest of its content. A ledger records which
content was scanned with which version of which rule and what was found; a scan
reads only what the ledger lacks, and findings are joined back to all paths.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.frames import fresh_name, source
from cinelake.session import new_work_dir

_ASSIGNED = r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind of secret, pattern of the whole span, and the least length of its first group (of the span if it has none).
RULES = [
    ("assign", _ASSIGNED, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 16),
    ("hex", r"[0-9a-f]{32,}", 32),
    ("pem", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 1),
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 1),
]
LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start:int,kind_at:int,kind:string,end:int>>"


def _version(rule: tuple[str, str, int]) -> str:
    """Names a rule as it is now; a changed pattern is a new version."""
    return f"{rule[0]}@{hashlib.sha256(repr(rule).encode()).hexdigest()[:12]}"


def _spans(text: Column, at: int, rule: tuple[str, str, int]) -> Column:
    """Where a rule matches, in code points: leftmost matches that do not overlap.

    The text between matches and the matches themselves alternate, so running
    totals of their lengths give the positions.
    """
    kind, pattern, least = rule
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind_at:int,kind:string,end:int>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        value = F.regexp_extract(pair["match"], pattern, 1) if "([" in pattern else pair["match"]
        span = F.struct(begin.alias("start"), F.lit(at).alias("kind_at"), F.lit(kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(value) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    none = start["spans"]
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step)["spans"]).otherwise(none)


def scan(versions: DataFrame, ledger: str, rules: list[tuple[str, str, int]] = RULES) -> DataFrame:
    """Add the missing scans of ``versions`` (path, text) to the ledger folder; return findings by path.

    Returns (path, blob, spans): the spans of all given rules by start, then in the
    order of the rules. A null text counts as empty, repeated rows give repeated
    results, and a path may have any number of versions, or be null.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    named = {_version(r): (k, r) for k, r in enumerate(rules)}
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rule").isin(*named))

    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    done = known.groupBy("blob").agg(F.collect_set("rule").alias("done"))
    first = texts.groupBy("blob").agg(F.min("path").alias("path"))  # one version to read each content from
    needed = first.join(done, "blob", "left").withColumn("missing", F.array_except(F.array(*map(F.lit, named)), F.coalesce("done", F.array().cast("array<string>")))).where(F.size("missing") > 0)
    needed = needed.select(F.col("blob").alias("wanted"), F.col("path").alias("at"), "missing")
    unseen = texts.join(needed.hint("shuffle_hash"), (F.col("blob") == F.col("wanted")) & F.col("path").eqNullSafe(F.col("at")))
    scans = [
        F.when(F.array_contains("missing", version), F.struct(F.lit(version).alias("rule"), _spans(F.col("text"), k, rule).alias("spans")))
        for version, (k, rule) in named.items()
    ]
    fresh = unseen.select("blob", F.explode(F.array_compact(F.array(*scans))).alias("scan")).select("blob", "scan.rule", "scan.spans")
    fresh.write.mode("append").parquet(ledger)

    found = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rule").isin(*named) & (F.size("spans") > 0))
    found = found.select("blob", F.explode("spans").alias("span")).groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    return texts.select("path", "blob").join(found, "blob", "left").select("path", "blob", F.coalesce("spans", F.array().cast("array<struct<start:int,kind_at:int,kind:string,end:int>>")).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document."""
    docs = source(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan(docs, new_work_dir(spark, "ledger"))
    basic = F.filter("spans", lambda s: s["kind_at"] < 3)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda found: found == kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the documents' texts by a mark; all else stays as it is."""
    found = scan(docs.select(F.col(id_col).alias("path"), F.col(text_col).alias("text")), ledger)
    blob, spans = fresh_name(docs, "blob"), fresh_name(docs, "spans")
    hits = found.where(F.size("spans") > 0).select("blob", "spans").dropDuplicates(["blob"]).toDF(blob, spans)
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        begin, end = F.greatest(span["start"], state["at"]), F.greatest(span["end"], state["at"])
        piece = F.when(span["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, begin - state["at"]), F.lit(mark))).otherwise(F.lit(""))
        return F.struct(end.alias("at"), F.concat(state["text"], piece).alias("text"))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = docs.join(hits, F.sha2(F.coalesce(text, F.lit("")), 256) == F.col(blob), "left")
    changed = F.when(F.col(spans).isNull(), text).otherwise(clean)
    return joined.select(*(changed.alias(c) if c.lower() == text_col.lower() else F.col(f"`{c}`") for c in docs.columns))
