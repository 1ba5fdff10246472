"""URL filtering by host and path rules, and by a character language model for the
URLs that no rule covers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.shared import ascii_lower, corpus_table, hot_join, saved

# Verdict and "host/path" of the site policy for crawled pages.
PAGE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))
# The model's alphabet: a-z, 0 for every digit, `. / -`, * for the rest and ^ for the
# start. Its 32 symbols make at most 32**4 (about a million) four-character rows.
SYMBOLS = 32
SMOOTHING = 4.0
STEPS = 50


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a URL and its verdict, or nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def _four_grams(urls: DataFrame) -> DataFrame:
    """Every character of each text with the three before it."""
    padded = F.concat(F.lit("^^^"), F.col("chars"))
    return urls.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("chars")),
                                                  lambda i: F.substring(padded, i, F.lit(4)))).alias("gram"))


def _log_ratios(grams: DataFrame) -> DataFrame:
    """Per four-character row, ``ln p(last | allowed) - ln p(last | blocked)``.

    Each probability is smoothed from no context over one and two characters to three:
    the longer context counts for more the more often it was seen."""
    counts = grams.groupBy("gram").agg(F.count(F.when(F.col("label") == "allow", 1)).alias("allow"),
                                       F.count(F.when(F.col("label") == "block", 1)).alias("block"))
    out = {}
    for side in ("allow", "block"):
        p = F.lit(1.0 / SYMBOLS)
        for order in (1, 2, 3):
            seen = F.sum(side).over(Window.partitionBy(F.substring("gram", 4 - order, order + 1)))
            context = F.sum(side).over(Window.partitionBy(F.substring("gram", 4 - order, order)))
            p = (seen + SMOOTHING * p) / (context + SMOOTHING)
        out[side] = p
    return counts.select("gram", (F.ln(out["allow"]) - F.ln(out["block"])).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score from which a URL is allowed: the one that separates held-back labelled
    URLs best, both labels weighing the same. Without both labels it is 0."""
    bins = scored.where("held_back").groupBy(
        F.greatest(F.least(F.round(F.col("score") * STEPS), F.lit(1000.0)), F.lit(-1000.0)).alias("bin")).agg(
        F.count(F.when(F.col("label") == "allow", 1)).alias("allow"),
        F.count(F.when(F.col("label") == "block", 1)).alias("block"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = (bins.select("bin", F.coalesce(F.sum("block").over(below), F.lit(0)).alias("rejected"),
                        F.coalesce(F.sum("allow").over(below), F.lit(0)).alias("lost"),
                        F.sum("allow").over(every).alias("a"), F.sum("block").over(every).alias("b"))
            .where("a > 0 and b > 0").orderBy((F.col("rejected") / F.col("b") - F.col("lost") / F.col("a")).desc(),
                                              F.abs("bin"), "bin").select("bin").limit(1).collect())
    return (best[0][0] - 0.5) / STEPS if best else 0.0


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Allow or block every URL: ``(id, host, path, rule, verdict, score)``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's;
    the longest one decides. The other URLs are judged by two character models, one
    of the URLs that rules allow and one of those that they block: the mean
    log-likelihood difference per character must reach a threshold that is calibrated
    on a fifth of the labelled URLs, which the models have not seen.

    ``rule`` is null where the model decided and ``score`` where the URL is empty or
    null; such URLs are allowed, as all are while no rule labels any. Rows with equal
    URLs get equal verdicts, and ids are only carried through. Other columns are not read.
    """
    host, path = url_parts(F.col("url"))
    chars = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_replace("url", r"(?s)^.*?://", "")), "[0-9]", "0"),
                             "[^a-z0./-]", "*")
    parsed = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url")).select(
        "id", host.alias("host"), path.alias("path"), F.coalesce(chars, F.lit("")).alias("chars"))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    parsed = saved(parsed.select("*", rule.alias("rule"), decision.alias("label")), "urls")
    urls = parsed.where("chars <> ''").select("chars", "label").distinct().withColumn(
        "held_back", F.col("label").isNotNull() & (F.pmod(F.xxhash64("chars"), F.lit(5)) == 0))
    grams = _four_grams(urls)
    ratios = _log_ratios(grams.withColumn("label", F.when(~F.col("held_back"), F.col("label"))))
    scored = saved(grams.join(F.broadcast(ratios), "gram").groupBy("chars", "label", "held_back")
                   .agg(F.avg("ratio").alias("score")), "scores")
    limit = _threshold(scored)
    scores = scored.groupBy("chars").agg(F.first("score").alias("score"))
    judged = F.when(F.col("score") < limit, "block").otherwise("allow")
    return hot_join(parsed, scores, "chars", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("label", judged).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site policy's verdict on every URL of ``pages``."""
    return filter_urls(corpus_table(spark, tables_dir, "pages"), PAGE_RULES)
