"""Allowing or blocking pages by their address.

Rules decide the hosts and paths they cover; the longest rule wins. For the
rest, gradient-boosted trees judge the address by how it is written: its length
and depth, its share of digits, the entropy of its characters, its parameters,
and how often rules block addresses of the same top-level domain. The addresses
that rules decide are the labelled examples the trees learn from.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.selection import drawn
from menuscope.llm.texts import lower_ascii, whole_text
from menuscope.session import cut_lineage
from menuscope.sources.tables import read_table

# Verdict and rule; a rule is a host, with all its subdomains, and the start of a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "host_length", "host_labels", "suffix_blocked",
            "suffix_seen"]
MOST_EXAMPLES = 50_000


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def deciding_rule(rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of rule and verdict, or NULL."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):  # a longer rule is asked first
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    length = F.char_length(text)
    chars = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(.)"), F.lit(1)))
    share = F.transform(chars, lambda c: (length - F.char_length(F.replace(text, c, F.lit("")))) / length)
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def lexical_features(pages: DataFrame) -> DataFrame:
    """``pages`` (address, host, path) with the features of each address's spelling."""
    text, host = F.col("address"), F.col("host")
    return pages.withColumns({
        "length": F.char_length(text).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.char_length(text), F.lit(1)),
        "entropy": F.when(text == "", 0.0).otherwise(_entropy(text)),
        "parameters": F.regexp_count(text, F.lit("[?&][^=&#]+")).cast("double"),
        "host_length": F.char_length(host).cast("double"),
        "host_labels": F.regexp_count(host, F.lit(r"[^.]+")).cast("double"),
        "suffix": F.substring_index(host, ".", -1),
    })


def _with_suffix_statistics(pages: DataFrame, statistics: DataFrame, overall: float) -> DataFrame:
    known = pages.join(statistics, "suffix", "left")
    return known.withColumns({"suffix_blocked": F.coalesce("suffix_blocked", F.lit(overall)),
                              "suffix_seen": F.coalesce("suffix_seen", F.lit(0.0))})


def judge_addresses(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES,
                    most_examples: int = MOST_EXAMPLES, seed: int = 1) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url; further columns are ignored).

    Returns page_id, host, path, rule (NULL where none fits), verdict (allow or
    block) and block_score of the trees. They are fitted on about
    ``most_examples`` different addresses that rules decide, half of them of each
    verdict if there are enough, chosen by hash and weighted by how many each
    stands for. Suffix statistics cover all of those addresses and every suffix. Where
    the rules decide no address, or all alike, there is nothing to learn and the
    rest is allowed. A NULL
    address has an empty host and path.
    """
    address = pages.select("page_id", whole_text("url").alias("address"))
    host, path = address_parts(F.col("address"))
    ruled = address.withColumns({"host": host, "path": path}).withColumn("decided", deciding_rule(rules))
    spelled = cut_lineage(lexical_features(ruled))
    labelled = spelled.where("decided is not null").withColumn(
        "label", (F.col("decided.verdict") == "block").cast("double"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    found = labelled.groupBy("label").agg(F.count("*").alias("pages"), F.count_distinct(F.xxhash64("address")).alias("addresses")).collect()
    counts = {r["label"]: r["pages"] for r in found}
    result = ["page_id", "host", "path", F.col("decided.rule").alias("rule")]
    if len(counts) < 2:
        return spelled.select(*result, F.coalesce("decided.verdict", F.lit("allow")).alias("verdict"),
                              F.lit(0.0).alias("block_score"))
    overall = counts[1.0] / sum(counts.values())
    statistics = cut_lineage(labelled.groupBy("suffix").agg(
        ((F.sum("label") + overall) / (F.count("*") + 1)).alias("suffix_blocked"),
        F.log1p(F.count("*")).alias("suffix_seen")))
    shares = {r["label"]: min(1.0, most_examples / 2 / r["addresses"]) for r in found}
    share = F.when(F.col("label") == 1.0, shares[1.0]).otherwise(shares[0.0])
    examples = cut_lineage(_with_suffix_statistics(labelled.where(drawn(share, F.lit(seed), "address")).dropDuplicates(["address"]), statistics, overall)
                           .select("label", (1 / share).alias("weight"), *FEATURES).coalesce(4))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=seed, cacheNodeIds=False, weightCol="weight").fit(assemble.transform(examples))
    judged = trees.transform(assemble.transform(_with_suffix_statistics(spelled, statistics, overall)))
    by_trees = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select(*result, F.coalesce("decided.verdict", by_trees).alias("verdict"),
                         vector_to_array("probability")[1].alias("block_score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by its address."""
    return judge_addresses(read_table(spark, data_dir, "pages"))
