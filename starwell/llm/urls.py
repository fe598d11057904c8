"""URL filters: explicit host and path rules, and a character language model for every other URL.

The URLs that a rule accepts or rejects train two models of URL characters. Each predicts a character
from the two before it, falling back smoothly on one or none where it has seen too little. A URL without a
rule is judged by the difference of its log-likelihoods under both models, divided by its length, against a
threshold that held-out rule decisions calibrate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# (verdict, rule): a host with its subdomains, and how the path must start.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789-._~/?=&%#:+@"
# The characters of ALPHABET, one code for all others, and one for the start of a URL.
CODES = len(ALPHABET) + 2
PRIOR = 5.0
BINS_PER_UNIT = 200


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://``. Only A-Z are lower-cased."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict), or NULL."""
    fits = []
    for verdict, rule in rules:
        domain, _, start = rule.partition("/")
        here = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        fits.append(F.when(here, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _codes(url: Column) -> Column:
    """The characters of a URL as numbers below CODES, after two marks for its start."""
    chars = F.filter(F.split(F.lower(F.coalesce(url, F.lit(""))), ""), lambda c: c != "")
    return F.concat(F.array(F.lit(CODES - 1), F.lit(CODES - 1)), F.transform(chars, lambda c: F.coalesce(F.nullif(F.instr(F.lit(ALPHABET), c), F.lit(0)), F.lit(CODES - 1)) - 1))


def url_grams(urls: DataFrame) -> DataFrame:
    """``urls`` with a row for every three characters of url in a row, as ``gram``, a number below CODES ** 3."""
    ends = F.when(F.size("_codes") > 2, F.sequence(F.lit(2), F.size("_codes") - 1)).otherwise(F.array().cast("array<int>"))
    gram = F.transform(ends, lambda i: (F.get("_codes", i - 2) * CODES + F.get("_codes", i - 1)) * CODES + F.get("_codes", i))
    return urls.withColumn("_codes", _codes(F.col("url"))).withColumn("gram", F.explode(gram.cast("array<int>"))).drop("_codes")


def log_ratios(judged: DataFrame) -> DataFrame:
    """``(gram, ratio)``: for each three codes, how much likelier accepted URLs make the third than rejected ones.

    ``judged`` has the columns url and accepted. The table has CODES ** 3 entries however many URLs
    there are.
    """
    seen = url_grams(judged).groupBy("gram").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    every = judged.sparkSession.range(CODES**3).select(F.col("id").alias("gram"))
    table = every.join(seen, "gram", "left").fillna(0, ["yes", "no"])
    third, second = F.col("gram") % CODES, F.floor(F.col("gram") / CODES) % CODES
    total = lambda n, *by: F.sum(n).over(Window.partitionBy(*by))

    def likelihood(n: str) -> Column:
        none = (total(n, third) + 1) / (total(n) + CODES)
        one = (total(n, F.col("gram") % CODES**2) + PRIOR * none) / (total(n, second) + PRIOR)
        return (F.col(n) + PRIOR * one) / (total(n, F.floor(F.col("gram") / CODES)) + PRIOR)

    ratio = F.log(likelihood("yes") / likelihood("no"))
    return table.select(F.col("gram").cast("int").alias("gram"), ratio.alias("ratio"))


def url_scores(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``(url, score)`` per distinct URL: its log-likelihood difference per character, above zero for accepted looks.

    ``ratios`` is broadcast; its size is fixed by the alphabet.
    """
    return url_grams(urls.select("url").distinct()).join(F.broadcast(ratios), "gram").groupBy("url").agg(F.avg("ratio").alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The score that splits accepted from rejected URLs with the least error, both kinds counting alike."""
    bins = scored.groupBy(F.floor(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "score")) * BINS_PER_UNIT).alias("bin")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")).orderBy("bin").collect()
    all_yes, all_no = sum(b["yes"] for b in bins), sum(b["no"] for b in bins)
    if not all_yes or not all_no:
        return 0.0
    lost, caught, found = 0, 0, [(1.0, bins[0]["bin"])]
    for b, following in zip(bins, [*bins[1:], bins[-1]], strict=True):
        lost, caught = lost + b["yes"], caught + b["no"]
        # Between two bins lies a gap without URLs; its middle is as far from both kinds as can be.
        found.append((lost / all_yes + 1 - caught / all_no, (b["bin"] + 1 + following["bin"]) / 2))
    return min(found)[1] / BINS_PER_UNIT


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule, verdict (allow or block) and score.

    The longest rule that fits decides. Where none does, rule is NULL and the language model decides; it
    learns from four fifths of the URLs with a rule and is calibrated on the rest. NULL URLs and those
    without ``://`` have an empty host and path and are judged by the model like any other. If the rules
    accept nothing or reject nothing there is no model: score is NULL and such URLs are allowed. Repeated
    rows are judged alike. An empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "match", matching_rule(F.col("host"), F.col("path"), rules))
    decided = ruled.where("match is not null").select("url", (F.col("match.verdict") == "allow").alias("accepted"),
                                                      (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held_out"))
    yes, no = decided.agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).first()
    if yes and no:
        scores = url_scores(pages, log_ratios(decided.where("not held_out")).checkpoint()).checkpoint()
        threshold = _threshold(decided.where("held_out").join(scores, "url"))
        ruled = ruled.join(scores.withColumnRenamed("url", "scored"), F.col("url") == F.col("scored"), "left")
        ruled = ruled.withColumn("score", F.coalesce("score", F.lit(0.0)))
    else:
        threshold, ruled = 0.0, ruled.withColumn("score", F.lit(None).cast("double"))
    judged = F.when(F.coalesce(F.col("score") >= threshold, F.lit(True)), "allow").otherwise("block")
    return ruled.select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", judged).alias("verdict"), "score")
