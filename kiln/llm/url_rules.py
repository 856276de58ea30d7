"""Allow and block verdicts for URLs: explicit host and path rules, then mined token rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.staging import corpus_table, staged

#: Verdicts for a host with all its subdomains and a path prefix; the longest fitting rule wins.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Words in host names that mark a known unwanted site: adverts, gambling, medicine sales, adult content, spam.
UNWANTED_HOST_WORDS = ["ads", "adult", "bets", "casino", "pills", "porn", "spam"]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = "label=block"


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` texts) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, _, prefix = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of the host, marked by ``h:``, and of the path, marked by ``p:``; numbers are left out."""
    words = lambda text, mark: F.transform(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit(mark), w))
    found = F.concat(words(host, "h:"), words(F.lower(path), "p:"))
    return F.array_distinct(F.filter(found, lambda w: ~w.rlike(r"^.:\d*$")))


def mine_block_rules(
    labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.8, max_terms: int = 3, min_pages: int = 10
) -> DataFrame:
    """Token combinations that mean "block": ``terms, rarest, confidence``.

    ``labelled`` has ``tokens`` and a boolean ``blocked``. FP-growth finds the combinations
    frequent together with the block label. A single token needs only ``min_pages`` blocked URLs,
    however large the table is. A rule stays if enough of the URLs with its tokens
    are blocked, and if no single one of its tokens is already a rule. ``rarest`` is the least
    frequent token, under which the rule is indexed. Without blocked rows there are no rules.
    """
    items = labelled.select(
        F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCK))).otherwise(F.col("tokens")).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = staged(
        model.associationRules.filter((F.col("consequent")[0] == BLOCK) & (F.size("antecedent") <= max_terms)).select(
            F.col("antecedent").alias("terms"), "confidence"
        ),
        "url-rules",
    )
    single = rules.filter(F.size("terms") == 1).select(F.col("terms")[0].alias("term"), F.lit(True).alias("single"))
    counts = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("term"), "freq")
    pages = labelled.select(F.explode("tokens").alias("rarest"), F.col("blocked").cast("int").alias("blocked"))
    rare = pages.groupBy("rarest").agg(F.sum("blocked").alias("n_blocked"), F.avg("blocked").alias("confidence"))
    rare = rare.filter((F.col("n_blocked") >= min_pages) & (F.col("confidence") >= min_confidence))
    combined = (
        rules.withColumn("term", F.explode("terms"))
        .join(counts, "term")
        .join(single, "term", "left")
        .groupBy("terms", "confidence")
        .agg(F.min_by("term", F.struct("freq", "term")).alias("rarest"), F.max("single").alias("covered"))
        .filter((F.size("terms") == 1) | F.col("covered").isNull())
        .drop("covered")
    )
    return combined.unionByName(rare.select(F.array("rarest").alias("terms"), "confidence", "rarest")).dropDuplicates(["terms"])


def judge_urls(urls: DataFrame, key: str = "page_id", url: str = "url", rules: Mapping[str, str] = SITE_RULES) -> DataFrame:
    """``key, host, path, rule, verdict`` for every row.

    The longest fitting site rule decides. Where none fits, the URL is blocked if it is labelled so
    or has all tokens of a mined rule, else allowed. Null URLs and those without ``://`` have empty host and
    path and are allowed. Rules are mined from all rows, labelled blocked if the host name has
    one of :data:`UNWANTED_HOST_WORDS`; mining extends those labels to what occurs with them.

    Mined rules are looked up by their rarest token, once per distinct set of tokens, so
    popular hosts cost one lookup however many pages they have.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    parsed = staged(
        urls.select(F.col(key).alias("row_id"), host.alias("host"), path.alias("path")).withColumn(
            "tokens", F.array_sort(url_tokens(F.col("host"), F.col("path")))
        ),
        "urls",
    )
    unwanted = F.arrays_overlap("tokens", F.array(*[F.lit(f"h:{w}") for w in UNWANTED_HOST_WORDS]))
    mined = mine_block_rules(parsed.select("tokens", unwanted.alias("blocked")))
    blocked = (
        parsed.select("tokens")
        .distinct()
        .withColumn("rarest", F.explode("tokens"))
        .join(mined, "rarest")
        .filter(F.size(F.array_except("terms", "tokens")) == 0)
        .select("tokens", F.lit("block").alias("mined"))
        .distinct()
    )
    rule = site_rule(F.col("host"), F.col("path"), rules)
    stated = F.lit(None).cast("string")
    for text, verdict in rules.items():
        stated = F.when(F.col("rule") == text, F.lit(verdict)).otherwise(stated)
    return (
        parsed.join(blocked, "tokens", "left")
        .withColumn("rule", rule)
        .select(
            F.col("row_id").alias(key),
            "host",
            "path",
            "rule",
            F.coalesce(stated, F.when(unwanted, F.lit("block")), "mined", F.lit("allow")).alias("verdict"),
        )
    )


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every stored page by its URL."""
    return judge_urls(corpus_table(spark, base, "pages"))
