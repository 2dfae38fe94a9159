"""Accept or reject URLs by host rules and, for the rest, by character models.

The URLs that a rule judges are the examples.  Two smoothed variable-order
Markov models, one of accepted and one of rejected URLs, give each character
a probability from the up to three characters before it; a URL without a rule
is judged by the mean log-likelihood difference per character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxtrail.llm.text import read_table

# Verdict, host and path of each rule.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters per n-gram.  With the 40 symbols below there are at most
# 40 ** 4 = 2.56 million n-grams, whatever the input: the table of their
# scores is small enough to broadcast.
ORDER = 4
SYMBOLS = 40
# Weight of the next shorter context against the counts of a longer one.
BACKOFF = 4.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for judged, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(judged)).otherwise(verdict)
    return name, verdict


def symbols(host: Column, path: Column) -> Column:
    """A URL over 40 symbols: letters, one digit for any number, 12 marks and ``~`` for the rest."""
    plain = F.regexp_replace(F.lower(F.concat(host, path)), r"[0-9]+", "0")
    return F.concat(F.lit("^^^"), F.regexp_replace(plain, r"[^a-z0/._:=&%+@,-]", "~"), F.lit("$"))


def score_grams(urls: DataFrame) -> DataFrame:
    """Log-likelihood difference, accepted minus rejected, of the last character of each n-gram.

    ``urls`` holds ``form`` and ``verdict`` of distinct URLs.  N-grams of
    unjudged URLs are in the table too, so that every n-gram has a score from
    the longest of its contexts that the examples know.
    """
    grams = urls.select("verdict", F.explode(_grams("form")).alias("gram")).groupBy("gram").agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"),
        F.count_if(F.col("verdict") == "block").alias("block"),
    )
    chance = {"allow": F.lit(1.0 / SYMBOLS), "block": F.lit(1.0 / SYMBOLS)}
    for length in range(1, ORDER + 1):
        tail = F.substring("gram", ORDER - length + 1, length)
        context = F.substring("gram", ORDER - length + 1, length - 1)
        for kind, shorter in chance.items():
            grams = grams.withColumn(
                f"{kind}_{length}",
                (F.sum(kind).over(Window.partitionBy(tail)) + BACKOFF * shorter)
                / (F.sum(kind).over(Window.partitionBy(context)) + BACKOFF),
            )
        chance = {kind: F.col(f"{kind}_{length}") for kind in chance}
    return grams.select("gram", (F.log("allow_4") - F.log("block_4")).alias("difference"))


def _grams(form: str) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(form) - (ORDER - 1)), lambda i: F.col(form).substr(i, F.lit(ORDER)))


def judge_urls(pages: DataFrame, rules=RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every row's URL: ``key, host, path, rule, verdict, score``.

    The longest rule that fits decides.  Other URLs are judged by ``score``,
    the mean log-likelihood difference per character, against a threshold
    calibrated on the URLs that rules judge: the point between the two
    classes' means that lies equally many standard deviations from both.  A
    URL at the threshold is allowed, and so is every URL if the examples lack
    one of the classes.  Null URLs and those without ``://`` have empty host
    and path.  Repeated rows are kept; each distinct URL is scored once.
    """
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    forms = (
        rows.select(symbols(F.col("host"), F.col("path")).alias("form"), verdict.alias("verdict")).distinct()
    )
    scores = (
        forms.select("form", "verdict", F.explode(_grams("form")).alias("gram"))
        .join(F.broadcast(score_grams(forms)), "gram")
        .groupBy("form", "verdict")
        .agg(F.avg("difference").alias("score"))
    )
    classes = scores.agg(*[
        F.coalesce(f(F.when(F.col("verdict") == kind, F.col("score"))), F.lit(0.0)).alias(f"{kind}_{name}")
        for kind in ("allow", "block") for name, f in (("mean", F.avg), ("spread", F.stddev_pop), ("rows", F.count))
    ])
    threshold = classes.select(
        F.when((F.col("allow_rows") == 0) | (F.col("block_rows") == 0), F.lit(float("-inf")))
        .otherwise(
            (F.col("allow_mean") * (F.col("block_spread") + 1e-9) + F.col("block_mean") * (F.col("allow_spread") + 1e-9))
            / (F.col("allow_spread") + F.col("block_spread") + 2e-9)
        ).alias("threshold")
    )
    # One row: the join attaches a constant.
    judged = scores.crossJoin(F.broadcast(threshold)).select(
        "form", F.col("verdict").alias("ruled"), "score",
        F.when(F.col("score") >= F.col("threshold"), "allow").otherwise("block").alias("modelled"),
    )
    rows = rows.withColumns({"rule": rule, "ruled": verdict, "form": symbols(F.col("host"), F.col("path"))})
    same = (rows["form"] == judged["form"]) & rows["ruled"].eqNullSafe(judged["ruled"])
    return rows.join(judged, same, "left").select(
        F.col("key").alias(key), "host", "path", "rule",
        F.coalesce(rows["ruled"], "modelled").alias("verdict"), "score",
    )


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
