"""URL filter: rules first, then the ratio of two character models learnt from the URLs that the rules decide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.storage import stored

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
ORDERS = (5, 4, 3, 2, 1)  # a character and up to four before it
LEAST_SEEN = 4
SMOOTHING = 0.5
ALPHABET = 96


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules) -> Column:
    """The longest fitting rule as ``struct(verdict, rule)``, or null; of equally long ones the first.

    A rule ``example.org/a`` fits ``example.org`` and its subdomains where the path starts with ``/a``.
    """
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    tried = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
                        for verdict, rule in tried])


def judge(urls: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every row of ``page_id, url``.

    URLs with a rule get its verdict and also train the models: one of allowed and one of blocked URLs.
    Each predicts a character from the longest of the contexts of four to no characters that the
    training URLs hold at least four times, with additive smoothing. The score is the mean difference
    of the log-likelihoods per character. The threshold lies between the scores where the two kinds of
    training URLs are told apart best. URLs at or above it are allowed, and so are empty ones and,
    without training URLs of both kinds, all without a rule.
    """
    host, path = url_parts(F.col("url"))
    parsed = (urls.select("page_id", "url").withColumn("host", host).withColumn("path", path)
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    # Equal addresses are scored once; the counts keep their weight.
    addresses = (parsed.select(F.concat("host", "path").alias("address"), F.col("found.verdict").alias("verdict"))
                 .groupBy("address", "verdict").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit("^" * (ORDERS[0] - 1)), F.lower("address"), F.lit("$"))
    grams = (addresses.filter("address != ''").withColumn("padded", padded)
             .withColumn("gram", F.explode(F.expr(
                 f"transform(sequence(1, length(padded) - {ORDERS[0] - 1}), i -> substring(padded, i, {ORDERS[0]}))"))))
    # From here on the work is on distinct strings of five characters.
    counts = stored(grams.groupBy("gram").agg(*[
        F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in ("allow", "block")]), "url-grams")

    scores = counts.select("gram")
    for order in ORDERS:
        last = counts.withColumn("key", F.expr(f"right(gram, {order})")).groupBy("key").agg(
            F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = Window.partitionBy(F.expr(f"left(key, {order - 1})"))
        share = lambda v: (F.col(v) + SMOOTHING) / (F.sum(v).over(context) + SMOOTHING * ALPHABET)
        seen = F.sum(F.col("allow") + F.col("block")).over(context)
        ratio = last.select("key", F.when(seen >= LEAST_SEEN, F.log(share("allow") / share("block"))).alias(f"r{order}"))
        scores = (scores.withColumn("key", F.expr(f"right(gram, {order})")).join(ratio, "key", "left").drop("key"))
    table = stored(scores.select("gram", F.coalesce(*[F.col(f"r{o}") for o in ORDERS], F.lit(0.0)).alias("ratio")), "url-model")
    judged = stored(grams.select("address", "verdict", "n", "gram").join(table, "gram")
                    .groupBy("address", "verdict", "n").agg(F.avg("ratio").alias("score")), "url-scores")

    # Errors at each of at most a few thousand thresholds.
    steps = (judged.filter("verdict is not null").groupBy(F.round(F.greatest(F.lit(-9), F.least(F.lit(9), "score")), 2).alias("at"))
             .agg(*[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in ("allow", "block")]))
    below = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    wrong = (F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.sum("allow").over(whole)
             + 1 - F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(whole))
    between = (F.col("at") + F.coalesce(F.lag("at").over(Window.orderBy("at")), F.col("at"))) / 2
    best = steps.select(between.alias("at"), wrong.alias("wrong")).agg(
        F.min_by("at", F.struct("wrong", F.abs("at"))).alias("at"), F.max("wrong").alias("known"))
    threshold = best.select(F.when(F.col("known").isNotNull(), F.col("at")).otherwise(F.lit(-1e9))).first()[0]

    address = F.concat("host", "path")
    ruled = parsed.withColumn("address", address).withColumn("verdict", F.col("found.verdict"))
    by_model = F.when(F.coalesce("score", F.lit(0.0)) >= F.lit(threshold), "allow").otherwise("block")
    same = [ruled.address == judged.address, ruled.verdict.eqNullSafe(judged.verdict)]
    return ruled.join(judged, same, "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(ruled.verdict, F.when(ruled.address == "", "allow").otherwise(by_model)).alias("verdict"), "score")


def run_url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"))
