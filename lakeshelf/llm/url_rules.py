"""Judge URLs by given host and path rules, and by token combinations mined from what these decide.

FP-growth finds combinations of URL tokens that mostly go with one verdict among the URLs that a
given rule decides.  Combinations with enough support and confidence then judge the
other URLs.  They are looked up by their rarest token, so a token that stands in every URL
never joins all URLs with all combinations.  Tokens that always occur together count as one, since
each of their subsets would otherwise be a combination of its own.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, start of the path, verdict).  A rule fits its host and all subdomains; the longest that fits wins.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
VERDICT = "verdict="
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host in lower case; empty for a null or a text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty for a null or a text without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def tokens_of(url: Column) -> Column:
    """The distinct words and numbers of a URL."""
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(url, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda t: t != ""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    fits = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for name, start, verdict in sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))]
    return F.coalesce(*fits)


def always_together(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> dict[str, str]:
    """Tokens that occur in exactly the same rows as others, each with the alphabetically last of these.

    Only tokens with enough support are looked at.  There are at most (mean tokens of a row) / ``min_support`` of them.
    """
    rows = labelled.select("tokens", *[F.xxhash64(F.lit(seed), "tokens").cast("decimal(20,0)").alias(f"row_{seed}") for seed in (1, 2)])
    # Rows are told apart by their tokens: two tokens are in the same rows if the sums over these agree.
    tokens = (rows.select(F.explode("tokens").alias("token"), "row_1", "row_2")
              .groupBy("token").agg(F.count("*").alias("n"), F.sum("row_1").alias("row_1"), F.sum("row_2").alias("row_2")))
    groups = (tokens.where(F.col("n") >= min_support * labelled.count()).groupBy("n", "row_1", "row_2")
              .agg(F.sort_array(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1))
    return {token: row.tokens[-1] for row in groups.select("tokens").collect() for token in row.tokens[:-1]}


def with_one_for_all(tokens: Column, together: dict[str, str]) -> Column:
    """The tokens with each replaced by the one that stands for it."""
    if not together:
        return tokens
    names = F.create_map(*[F.lit(text) for pair in together.items() for text in pair])
    return F.array_distinct(F.transform(tokens, lambda token: F.when(
        token.isin(*together), F.element_at(names, token)).otherwise(token)))


def mine_combinations(labelled: DataFrame, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that predict a verdict: rarest token, tokens, verdict, confidence, support.

    ``labelled`` has columns ``tokens`` (array of distinct strings) and ``verdict``.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    frequencies = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    predicting = (model.associationRules.where(F.col("consequent")[0].startswith(VERDICT))
                  .select(F.sort_array("antecedent").alias("combination"), "confidence", "support",
                          F.substring(F.col("consequent")[0], len(VERDICT) + 1, 100).alias("verdict")))
    rarest = (predicting.select("combination", F.explode("combination").alias("token")).distinct()
              .join(frequencies, "token").groupBy("combination").agg(F.min_by("token", F.struct("freq", "token")).alias("token")))
    return predicting.join(rarest, "combination")


def judge_urls(pages: DataFrame, rules=RULES, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, the given rule that decided (or null), and the verdict.

    A URL that no rule fits gets the verdict of the most confident mined combination
    that it contains (then of the best supported, then of the alphabetically last),
    or ``default``.  Tokens that always occur together where a given rule decides stand for one another.  Null URLs have an empty host and path and get ``default``.
    """
    url = F.col("url")
    judged = (pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
              .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    labelled = judged.where("fit is not null").select(tokens_of(url).alias("tokens"), F.col("fit.verdict").alias("verdict"))
    together = always_together(labelled)
    combinations = mine_combinations(labelled.withColumn("tokens", with_one_for_all(F.col("tokens"), together)))
    open_urls = (judged.where("fit is null and url is not null").select("url").distinct()
                 .withColumn("tokens", with_one_for_all(tokens_of(url), together)))
    found = (open_urls.select("url", "tokens", F.explode("tokens").alias("token")).join(combinations, "token")
             .where(F.size(F.array_except("combination", "tokens")) == 0)
             .groupBy("url").agg(F.max_by("verdict", F.struct("confidence", "support", "combination", "verdict")).alias("mined")))
    return judged.join(found, "url", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("fit").isNull(), F.col("mined")), F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
