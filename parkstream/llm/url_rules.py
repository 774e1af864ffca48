"""URL verdicts from fixed host and path rules, extended by mined association rules."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.llm.tables import stored, table

# (verdict, host and path prefix): a rule holds for its host and all subdomains.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.6


def host_of(url: Column) -> Column:
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fixed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """struct(verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct parts of a URL: host endings, first host label, words of the path and query keys. Numbers are left out."""
    labels = F.split(host, r"\.")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    parts = F.concat(
        F.array(F.concat(F.lit("top:"), F.element_at(labels, -1)), F.concat(F.lit("site:"), F.substring_index(host, ".", -2)), F.concat(F.lit("host:"), host)),
        F.transform(F.regexp_extract_all(path, F.lit(r"([^/.]+)"), 1), lambda x: F.concat(F.lit("path:"), x)),
        F.transform(F.regexp_extract_all(query, F.lit(r"(?:^|&)([^=&]+)"), 1), lambda x: F.concat(F.lit("query:"), x)))
    return F.array_distinct(F.filter(parts, lambda x: ~x.rlike(r":[0-9]*$")))


def frequent_items(labelled: DataFrame, min_support: float) -> DataFrame:
    """`(token, item, says, support)` of the tokens that at least `min_support` of `labelled(tokens, verdict)` hold.

    Long paths would have exponentially many combinations. Two steps shorten them and lose no verdict:
    tokens that occur in exactly the same urls share one `item`, the first of them, as any of them
    stands for all. And a token seen under one verdict only `says` it: no combination that holds the token
    is more confident or more common, so it needs no mining."""
    same_urls = [F.sum(F.xxhash64(F.lit(salt), "tokens").cast("decimal(20,0)")).alias(f"urls_{salt}") for salt in (0, 1)]
    per_token = labelled.select("tokens", "verdict", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), F.min("verdict").alias("least"), F.max("verdict").alias("most"), *same_urls)
    support = F.col("n") / labelled.select(F.count("*")).scalar()
    frequent = per_token.withColumn("support", support).filter(F.col("support") >= min_support)
    alike = frequent.groupBy("n", "urls_0", "urls_1", "least", "most", "support").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    return alike.select(F.explode("tokens").alias("token"), "item", F.when(F.col("least") == F.col("most"), F.col("least")).alias("says"), "support")


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Allow or block every url of `pages(page_id, url)`.

    The longest fixed rule that fits decides. The urls it decides are the labels from which FP-growth
    mines combinations of url tokens that imply a verdict; a combination counts with at least
    `min_support` of all labelled urls and `min_confidence`. Other urls find the combinations they contain
    through an index by token, and follow the most confident one (then the more common, then any fixed one).
    A url that contains none is allowed. Returns per row page_id, host, path, rule (of the fixed ones, else
    null) and verdict. Null urls and urls without `://` have an empty host and path. Repeated rows stay.
    """
    url = F.col("url").cast("string")
    parsed = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url")).withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    parsed = parsed.withColumn("fixed", fixed_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
    parsed = stored(parsed.select("page_id", "host", "path", F.col("fixed.rule").alias("rule"), F.col("fixed.verdict").alias("verdict"), "tokens"), "url-tokens")

    labelled = parsed.filter("verdict IS NOT NULL").select("tokens", "verdict")
    items = stored(frequent_items(labelled, min_support), "url-items")
    # At most (mean tokens of a url) / min_support tokens are frequent, however many urls there are.
    mixed = [r["item"] for r in items.filter("says IS NULL").select("item").distinct().collect()]
    baskets = labelled.select(F.array_append(F.filter("tokens", lambda t: t.isin(mixed)), F.concat(F.lit("verdict:"), F.col("verdict"))).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    mined = mined.filter(F.element_at("consequent", 1).startswith("verdict:")).select(
        F.array_sort("antecedent").alias("needs"), F.substring_index(F.element_at("consequent", 1), ":", -1).alias("says"), "confidence", "support")
    certain = items.filter("says IS NOT NULL").select(F.array("item").alias("needs"), "says", F.lit(1.0).alias("confidence"), "support").distinct()
    mined = stored(mined.unionByName(certain).withColumn("rule_id", F.xxhash64("needs", "says")), "url-combinations")

    # Urls with equal tokens get equal verdicts, so each set of tokens is looked up once.
    open_sets = parsed.filter("verdict IS NULL").select("tokens").distinct().withColumn("set_id", F.xxhash64("tokens"))
    held = open_sets.select("set_id", F.explode("tokens").alias("token")).join(items.select("token", "item"), "token").select("set_id", "item").distinct()
    index = mined.select("rule_id", F.size("needs").alias("n"), "says", "confidence", "support", F.explode("needs").alias("item"))
    met = (held.join(index, "item")
           .groupBy("set_id", "rule_id").agg(F.count("*").alias("met"), F.first("n").alias("n"), F.first("says").alias("says"), F.first("confidence").alias("confidence"), F.first("support").alias("support"))
           .filter("met = n"))
    best = met.groupBy("set_id").agg(F.max_by("says", F.struct("confidence", "support", "rule_id")).alias("says"))
    return (parsed.withColumn("set_id", F.xxhash64("tokens")).join(best, "set_id", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "says", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page's url."""
    return url_verdicts(table(spark, base, "pages"))
