"""Finding secrets in documents through a ledger of scanned contents.

A document is a path to some content, and content is known by its SHA-256. The
ledger lists which versions of which rules have seen which content, and what
they found. A scan reads only contents with a rule version that has not seen
them yet; findings are then joined back to every document with that content.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.texts import whole_text
from menuscope.session import checkpoint_root, cut_lineage
from menuscope.sources.tables import read_table


class Rule(NamedTuple):
    """A match counts if its ``group`` has at least ``least`` characters. A changed pattern needs a new version."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)
LEDGER = "blob string, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"


def matches(text: Column, rule: Rule) -> Column:
    """Spans of the rule's matches in code points, from left to right, without overlaps."""
    pattern = F.lit(rule.pattern)
    # The text between matches and the matches themselves add up to their places.
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.lit(None).cast("array<struct<rule:string,start:int,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.array(F.struct(F.lit(rule.name).alias("rule"), start.alias("start"), end.alias("end")))
        counts = F.char_length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array()).cast(
        "array<struct<rule:string,start:int,end:int>>").alias("found"))
    return F.when(F.rlike(text, pattern), F.aggregate(parts, begin, add, lambda state: state["found"]))


def new_ledger(spark: SparkSession) -> str:
    """A new folder for a ledger, on the file system that all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/secret-ledger-{uuid.uuid4().hex}"


def scan_new_contents(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger in ``ledger_dir`` lacks, add it there and return the whole ledger."""
    spark, names = docs.sparkSession, F.array(*(F.lit(r.name) for r in rules))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_dir)  # the first scan finds it empty
    seen = (spark.read.schema(LEDGER).parquet(ledger_dir).groupBy("blob")
            .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
    # Copies of a content meet where they are read; one of each is scanned.
    blobs = docs.select(F.sha2(whole_text(), 256).alias("blob"), whole_text().alias("text")).dropDuplicates(["blob"])
    due = (blobs.join(seen, "blob", "left")
           .withColumn("rules", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
           .where(F.size("rules") > 0))
    found = F.array_compact(F.array(*(
        F.when(F.array_contains("rules", r.name), matches(F.col("text"), r)) for r in rules)))
    due.select("blob", "rules", F.flatten(found).alias("findings")).write.mode("append").parquet(ledger_dir)
    return spark.read.schema(LEDGER).parquet(ledger_dir)


def find_secrets(docs: DataFrame, ledger_dir: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in each row of ``docs`` (doc_id, text; further columns are ignored).

    Returns doc_id, blob and findings: an array of kind, start and end in code
    points (end exclusive), by start and then by the order of ``rules``. A NULL
    text counts as empty. Repeated rows and copies share one scan and all get
    its findings. An empty table gives no rows.
    """
    ledger = scan_new_contents(docs, ledger_dir or new_ledger(docs.sparkSession), rules)
    names = F.array(*(F.lit(r.name) for r in rules))
    # Stored, so that the join can split the documents that share a content.
    current = cut_lineage(ledger.where(F.size("findings") > 0).groupBy("blob")
                          .agg(F.flatten(F.collect_list("findings")).alias("found")))
    ordered = F.array_sort(F.transform(F.filter("found", lambda x: F.array_contains(names, x["rule"])), lambda x: F.struct(
        x["start"].alias("start"), F.array_position(names, x["rule"]).alias("order"), x["end"].alias("end"),
        F.substring_index(x["rule"], "@", 1).alias("kind"))))
    paths = docs.select("doc_id", F.sha2(whole_text(), 256).alias("blob"))
    return paths.join(current, "blob", "left").select(
        "doc_id", "blob", F.coalesce(F.transform(ordered, lambda x: F.struct(x["kind"], x["start"], x["end"])), F.array().cast(
            "array<struct<kind:string,start:int,end:int>>")).alias("findings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of passwords, access keys and long hexadecimal tokens in each document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in RULES),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
