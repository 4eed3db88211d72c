"""Allowing or blocking web addresses: by rules where one fits, else by boosted trees on the address's letters.

The trees learn from labelled addresses.  They see lexical features only: lengths, depth, the share of digits,
the entropy of the letters, the number of parameters, and how often labelled addresses with the same host suffix
are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from encore.llm.tables import sized, staged
from encore.llm.text_columns import ascii_lower, unit_hash

# Labelled addresses that the trees learn from at most; they are drawn by a hash of the address.
TRAINING_URLS = 50_000
FEATURES = ("length", "host_length", "path_length", "labels", "depth", "digits", "hyphens", "entropy", "parameters",
            "suffix_length", "suffix_blocked")


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, in lower case; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.  A rule like ``example.com/en/`` fits its host and all subdomains if
    the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def filtered(pages: DataFrame, rules: dict[str, str], url_column: str = "url", name: str = "filter") -> DataFrame:
    """``pages`` with a struct ``name``: ``host``, ``path``, ``rule`` (or null), ``verdict`` and ``p_block``.

    ``rules`` maps rules to ``allow`` or ``block``.  The addresses that a rule decides are the labelled ones for
    the trees, which decide the others.  ``p_block`` is null where a rule decides.  If the rules decide none, or
    all alike, the others are allowed.  A null address or one without ``://`` has an empty host and path.
    """
    url = F.col(url_column)
    host, path = host_of(url), path_of(url)
    rule = rule_for(host, path, rules)
    verdict = F.lit(None).cast("string")
    for r, v in rules.items():
        verdict = F.when(F.col("rule_") == r, v).otherwise(verdict)
    rows = pages.withColumn("rule_", rule).withColumn("verdict_", verdict)
    labelled = rows.where("rule_ is not null").select(url.alias("url"), (F.col("verdict_") == "block").cast("double").alias("label"))
    scored = blocked(rows, labelled, url_column, "p_block_")
    p = F.when(F.col("rule_").isNull(), F.col("p_block_"))
    return scored.select(*[F.col(f"`{c}`") for c in pages.columns], F.struct(
        host.alias("host"), path.alias("path"), F.col("rule_").alias("rule"),
        F.coalesce("verdict_", F.when(p >= 0.5, "block").otherwise("allow")).alias("verdict"), p.alias("p_block")).alias(name))


def blocked(pages: DataFrame, labelled: DataFrame, url_column: str = "url", name: str = "p_block",
            limit: int = TRAINING_URLS, seed: int = 5) -> DataFrame:
    """``pages`` with the probability that each address is to be blocked, learnt from ``labelled`` (url, label 0 or 1).

    Half of the labelled hosts give the suffix statistics, the other half trains the trees, so the trees never
    see a statistic that their own label is part of.  Both labels weigh the same in total, and a suffix without
    labels counts as half blocked, so an address unlike the labelled ones is not blocked for their majority.
    """
    half = unit_hash(host_of(F.col("url")), F.lit(seed)) < 0.5
    suffixes = staged(labelled.where(half).groupBy(_suffix(host_of(F.col("url"))).alias("suffix_")).agg(
        F.count("*").alias("n_"), F.sum("label").alias("blocked_")), "suffixes")
    learners = labelled.where(~half)
    classes = {r.label: r["count"] for r in learners.groupBy("label").count().collect()}
    if len(classes) < 2:
        return pages.withColumn(name, F.lit(0.0))
    keep = min(1.0, limit / sum(classes.values()))
    learners = learners.where(unit_hash(F.col("url"), F.lit(seed + 1)) < keep) if keep < 1 else learners
    trees = GBTClassifier(featuresCol="features_", labelCol="label", predictionCol="class_",
                          weightCol="weight", maxIter=10, maxDepth=4, stepSize=0.3, seed=seed)
    trees.setRawPredictionCol("raw_").setProbabilityCol("p_")
    weight = F.when(F.col("label") == 1, 1 / classes[1.0]).otherwise(1 / classes[0.0]) * sum(classes.values())
    learners = _features(learners, "url", suffixes).select("features_", "label", weight.alias("weight"))
    model = trees.fit(staged(learners, "training"))
    rows = model.transform(_features(pages, url_column, suffixes))
    return rows.select(*[F.col(f"`{c}`") for c in pages.columns], vector_to_array("p_")[1].alias(name))


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _features(urls: DataFrame, url_column: str, suffixes: DataFrame) -> DataFrame:
    url = F.coalesce(F.col(url_column), F.lit(""))
    host, path = host_of(url), path_of(url)
    count = lambda text, signs: F.length(text) - F.length(F.translate(text, signs, ""))
    size = F.greatest(F.length(url), F.lit(1))
    part = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda s, c: s - F.when(part(c) > 0, part(c) * F.log(part(c))).otherwise(0.0))
    rows = urls.withColumn("suffix_", _suffix(host)).join(sized(suffixes), "suffix_", "left")
    values = dict(zip(FEATURES, (
        F.length(url), F.length(host), F.length(path), count(host, ".") + 1, count(path, "/"), count(url, "0123456789") / size,
        count(host, "-"), entropy, count(url, "&") + F.when(url.contains("?"), 1).otherwise(0),
        F.length(_suffix(host)), (F.coalesce("blocked_", F.lit(0.0)) + 5) / (F.coalesce("n_", F.lit(0)) + 10))))
    rows = rows.withColumns({f"{k}_": v.cast("double") for k, v in values.items()})
    rows = VectorAssembler(inputCols=[f"{k}_" for k in FEATURES], outputCol="features_").transform(rows)
    return rows.drop(*[f"{k}_" for k in FEATURES], "suffix_", "n_", "blocked_")
