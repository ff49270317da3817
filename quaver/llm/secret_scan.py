"""Secrets in documents, through a ledger of scanned contents.

Every text is addressed by the hash of its content.  The ledger remembers which
content was scanned with which version of which rule, and what was found.  A
scan reads only contents and rules that the ledger has not seen together, and
joins the findings back to all documents that hold the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.llm.stored import store
from quaver.session import work_dir


class Rule(NamedTuple):
    """A regular expression; matches count if ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


#: Spans of the same start are listed in this order.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("pem", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
_SPANS = "array<struct<first:int,end:int>>"
_FINDINGS = f"blob string, kind string, version int, spans {_SPANS}"


def match_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive), in characters, of the leftmost matches that do not overlap.

    The text between the matches and the matches themselves, laid end to end,
    give the positions.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        first = done["at"] + F.length(x["between"])
        end = first + F.length(x["whole"])
        spans = F.when(F.length(x["value"]) >= rule.least, F.concat(done["spans"], F.array(F.struct(first.alias("first"), end.alias("end"))))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    parts = F.arrays_zip(between.alias("between"), whole.alias("whole"), value.alias("value"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, step)["spans"]).otherwise(F.array().cast(_SPANS))


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at the path, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_documents(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``blob`` and ``findings`` (kind, first, end; by position) for every row of ``docs``.

    ``ledger`` is a folder that all executors share; it is created by the first
    scan and extended by later ones.  Null texts count as empty.  Rows may repeat
    ids and texts.  Findings are written before the contents are marked as
    scanned, so an interrupted scan is repeated, not skipped.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    paths = store(spark, texts.select("id", "blob"), "paths")

    scanned = _table(spark, f"{ledger}/scanned", "blob string, rules array<string>")
    names = [f"{r.kind}/{r.version}" for r in rules]
    done = scanned.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("rules"))
    blobs = paths.groupBy("blob").agg(F.min("id").alias("id"))
    left = F.array_except(F.lit(names), F.coalesce("rules", F.array().cast("array<string>")))
    unseen = blobs.join(done, "blob", "left").select("blob", "id", left.alias("pending")).where("size(pending) > 0")
    unseen = store(spark, unseen, "unseen")

    both = texts.join(unseen.withColumnRenamed("blob", "wanted"), texts["id"].eqNullSafe(unseen["id"])).where("blob = wanted")
    spans = [
        F.struct(
            F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
            F.when(F.array_contains("pending", name), match_spans(F.col("text"), r)).alias("spans"),
        )
        for r, name in zip(rules, names, strict=True)
    ]
    found = both.select("blob", F.explode(F.filter(F.array(*spans), lambda s: F.size(s["spans"]) > 0)).alias("s"))
    found.select("blob", "s.kind", "s.version", "s.spans").write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", F.col("pending").alias("rules")).write.mode("append").parquet(f"{ledger}/scanned")

    known = _table(spark, f"{ledger}/findings", _FINDINGS).where(F.concat_ws("/", "kind", "version").isin(names)).distinct()
    rank = F.array_position(F.lit([r.kind for r in rules]), F.col("kind"))
    flat = known.select("blob", F.transform("spans", lambda s: F.struct(s["first"].alias("first"), rank.alias("rank"), s["end"].alias("end"), F.col("kind").alias("kind"))).alias("spans"))
    flat = flat.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("findings"))
    flat = store(spark, flat, "findings")
    none = F.array().cast("array<struct<first:int,rank:bigint,end:int,kind:string>>")
    joined = paths.join(flat, "blob", "left").select("id", "blob", F.coalesce("findings", none).alias("findings"))
    return joined.withColumn("findings", F.transform("findings", lambda s: F.struct(s["kind"].alias("kind"), s["first"].alias("first"), s["end"].alias("end"))))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds and all spans."""
    found = scan_documents(spark.read.parquet(f"{root}/documents.parquet"), work_dir(spark, "secret-ledger"))
    base = F.filter("findings", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")

    return found.select(
        F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"), "blob",
    )
