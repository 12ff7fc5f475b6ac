"""URL verdicts: explicit rules first, and for the rest a classifier on character n-grams.

The classifier is a logistic regression on hashed 3-, 4- and 5-grams of host
and path, fitted from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4, 5)
HASHED_FEATURES = 1 << 16

# Hand-labelled examples of (unwanted, wanted) sites; every host is invented.
# Each topic appears under several endings, paths and prefixes once expanded.
UNWANTED_SITES = (
    "best-casino", "online-casino", "casino-royal", "sports-bets", "betting-tips", "free-spins", "lucky-slots", "poker-cash",
    "adult-cams", "adult-video", "xxx-tube", "sex-chat", "porn-hd", "spam-links", "link-farm", "seo-spam", "ads-server", "track-clicks",
    "popup-ads", "discount-pills", "buy-viagra", "replica-watches", "free-money", "crypto-doubler", "payday-loans", "warez-crack",
)
WANTED_SITES = (
    "city-library", "daily-news", "open-science", "river-museum", "weather", "gardening", "cooking-notes", "history", "physics",
    "university", "the-times", "townhall", "research", "travel-guide", "mathematics", "wiki", "health-advice", "python-docs",
    "farmers-market", "thornton", "hereford", "wharton", "anderson", "northern-rail", "theatre", "another-story", "lighthouse",
)


def site_examples(spark: SparkSession) -> DataFrame:
    """The built-in labelled URL table: (url, unwanted)."""
    rows = []
    for sites, unwanted in ((UNWANTED_SITES, 1.0), (WANTED_SITES, 0.0)):
        for i, site in enumerate(sites):
            for k, (start, end, path) in enumerate((("www.", "com", "/en/12"), ("", "org", "/"), ("blog.", "net", "/de/7.html"), ("m.", "com", "/fr/310/"))):
                rows.append((f"https://{start}{site}.example.{end}{path}{i + k}", unwanted))
    return spark.createDataFrame(rows, "url string, unwanted double")


def url_host(url: Column) -> Column:
    """What lies between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased; empty without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule `host/path` that covers the host or a parent domain and starts the path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_grams(df: DataFrame, host: Column, path: Column) -> DataFrame:
    """Add `features`: hashed n-grams of the host's and the path's characters, each with its end marked."""
    out = df.withColumn("_chars", F.split(F.concat(F.lit("."), host, F.lit("$"), path), ""))
    grams = []
    for n in GRAM_SIZES:
        out = NGram(n=n, inputCol="_chars", outputCol=f"_grams{n}").transform(out)
        grams.append(f"_grams{n}")
    out = out.withColumn("_grams", F.concat(*grams))
    return HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="_grams", outputCol="features").transform(out).drop("_chars", "_grams", *grams)


def fit_url_classifier(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on a small table of (url, unwanted); a URL that is null or has no host is left out."""
    rows = labelled.filter(url_host(F.col("url")) != "").dropna(subset=["unwanted"])
    grams = _with_grams(rows, url_host(F.col("url")), url_path(F.col("url"))).coalesce(1)
    return LogisticRegression(labelCol="unwanted", regParam=0.01, standardization=False, maxIter=50).fit(grams)


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: Mapping[str, str], threshold: float = 0.6) -> DataFrame:
    """One row per page: `page_id`, `host`, `path`, `rule`, `verdict` (allow or block) and `unwanted` (0 to 1).

    `rules` maps `host/path` to a verdict; the longest that fits decides, and
    the classifier where none does.  A URL without a host is allowed.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    scored = model.transform(_with_grams(parts, F.col("host"), F.col("path")))
    unwanted = F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("probability")[1])
    judged = scored.withColumn("unwanted", unwanted).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")
    for rule, given in rules.items():
        verdict = F.when(F.col("rule") == rule, given).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "unwanted")
