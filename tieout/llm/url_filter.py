"""Allow or block pages by URL rules, falling back to a model trained on the rule verdicts."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tieout.llm.expressions import indices, let
from tieout.llm.url_model import UrlModel, address_key, fit_url_model
from tieout.operators.scaling import broadcast_if_small, join_on_hot_key
from tieout.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 2)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(verdict, host, path)`` rules. Read large lists from file."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``(page_id, url)`` row using ``(verdict, host, path)`` rules.

    Returns ``(page_id, host, path, rule, verdict, log_ratio, accept_probability)``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest match takes
    precedence, and block rules win ties. If no rule matches, a page is allowed when ``model`` gives
    its host and path an accept probability of at least ``threshold``. By default the model is
    trained on all pages matched by a rule, so it generalizes the rules to similar URLs.

    A null URL, or one without ``://``, has an empty host and path and is classified by the model.
    Rules with no host or an unknown verdict are ignored, and a rule with no path covers its entire
    host. Duplicate rows and rows with a null ID are preserved. Other columns are ignored.
    """
    url = col("url")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed = parsed.withColumn("address", concat("host", "path")).select(
        "*", address_key()
    )
    addresses = materialize(parsed.drop("page_id").distinct())
    matched = materialize(_match_longest_rules(addresses, rules))
    model = model or fit_url_model(
        matched.withColumn("accepted", col("verdict") == ALLOW)
    )

    scored = model.score(addresses).join(matched.drop("address"), "address_key", "left")
    model_verdict = when(col("accept_probability") >= threshold, ALLOW).otherwise(BLOCK)
    verdict = coalesce("verdict", model_verdict).alias("verdict")
    return join_on_hot_key(parsed, scored, "address_key").select(
        "page_id", "host", "path", "rule", verdict, "log_ratio", "accept_probability"
    )


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched address with its longest matching ``rule`` and its ``verdict``."""
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
            "domain"
        ),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 0

    def get_domain_suffixes(labels: Column) -> Column:
        depths = indices(least(size(labels), lit(max_labels)))
        return transform(
            depths, lambda n: array_join(F.slice(labels, -1 - n, n + 1), ".")
        )

    rule = concat("domain", "prefix").alias("rule")
    precedence = struct(length(rule), col("verdict") == BLOCK, rule, "verdict")
    return (
        addresses.withColumn(
            "domain", explode(let(split("host", r"\."), get_domain_suffixes))
        )
        .join(broadcast_if_small(rules), "domain")
        .filter(col("path").startswith(col("prefix")))
        .groupBy("address", "address_key")
        .agg(F.max(precedence).alias("best"))
        .select("address", "address_key", "best.rule", "best.verdict")
    )
