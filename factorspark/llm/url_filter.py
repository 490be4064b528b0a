"""Judge web addresses by written rules and, beyond them, by mined associations.

Written rules name a host and the start of a path.  The addresses they settle
serve as labels: frequent-pattern mining finds token combinations that go with
one verdict, and the combinations that pass the support and confidence bounds
judge the remaining addresses.  Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorspark.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
#: (verdict, host and start of path)
RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null.

    A rule fits its host and every subdomain if the path starts with the
    rule's path; of equally long rules the first given wins.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):  # the last that fits wins
        name, start = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _prefixed(start: str, values: Column) -> Column:
    return F.transform(values, lambda x: F.concat(F.lit(start), x))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Named tokens that together cover the whole address.

    Each folder, each query name and each value has a token of its own.  Mining
    combines only tokens that enough addresses have.
    """
    labels = F.split(host, r"\.")
    folders = F.regexp_extract(path, r"^(.*/)", 1)
    within = F.filter(F.split(folders, "/"), lambda x: x != "")
    query = F.filter(F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"), lambda x: x != "")
    named = {
        "scheme": F.regexp_extract(url, r"^([^:/?#]*)://", 1),
        "top": F.element_at(labels, -1),
        "site": F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), "."),
        "host": host,
        "folders": F.when(F.size(within) > 1, folders).otherwise(""),
        "page": F.regexp_replace(F.substring(path, F.length(folders) + 1, F.length(path)), r"[0-9]+", "0"),
        "fragment": F.regexp_extract(url, r"#(.*)", 1),
    }
    several = {
        "folder": within, "name": F.transform(query, lambda x: F.regexp_replace(x, r"=.*", "")),
        "value": F.filter(query, lambda x: x.contains("=")),
    }
    tokens = F.concat(
        F.array(*[F.when(value != "", F.concat(F.lit(f"{name}="), value)) for name, value in named.items()]),
        *[_prefixed(f"{name}=", values) for name, values in several.items()],
    )
    return F.array_distinct(F.filter(tokens, lambda token: token.isNotNull()))


def mine_verdict_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """(antecedent, verdict, confidence, support) learned from rows of tokens and verdict.

    Of rules with the same verdict, one that adds tokens to another without
    being surer is dropped.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = stored(
        model.associationRules.where(F.col("consequent")[0].startswith("verdict="))
        .select(
            F.array_sort("antecedent").alias("antecedent"),
            F.substring(F.col("consequent")[0], len("verdict=") + 1, 99).alias("verdict"),
            "confidence", "support",
        ),
        "url-rules",
    )
    wider = found.select(
        F.col("antecedent").alias("_all"), F.col("verdict").alias("_verdict"), F.col("confidence").alias("_sure")
    ).withColumn("_without", F.explode("_all"))
    shorter = wider.select("_all", "_verdict", "_sure", F.array_remove("_all", F.col("_without")).alias("_fewer"))
    redundant = shorter.join(
        found, (F.col("_fewer") == F.col("antecedent")) & (F.col("_verdict") == F.col("verdict"))
        & (F.col("confidence") >= F.col("_sure")),
    ).select(F.col("_all").alias("antecedent"), F.col("_verdict").alias("verdict")).distinct()
    return found.join(redundant, ["antecedent", "verdict"], "left_anti")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, verdict, confidence) of the surest mined rule for each address.

    Every rule is indexed under its token that fewest addresses hold, so an
    address meets few rules; the rest of the rule is then compared.
    """
    words = addresses.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    postings = (
        rules.withColumn("token", F.explode("antecedent"))
        .join(words, "token", "left")
        .groupBy("antecedent", "verdict", "confidence", "support")
        .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("_key"))
    )
    return (
        addresses.select("url", "tokens", F.explode("tokens").alias("_token"))
        .join(postings, F.col("_token") == F.col("_key"))
        .where(F.size(F.array_except("antecedent", "tokens")) == 0)
        .groupBy("url")
        .agg(F.max(F.struct("confidence", "support", F.size("antecedent"), "antecedent", "verdict")).alias("_best"))
        .select("url", F.col("_best.verdict").alias("verdict"), F.col("_best.confidence").alias("confidence"))
    )


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = RULES,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    default: str = ALLOW,
) -> DataFrame:
    """Give every page's address a verdict.

    ``pages`` needs page_id and url; other columns are ignored.  Returns one
    row per input row: page_id, host, path, rule (the written rule that
    decided, else null), verdict and confidence (of the mined rule that
    decided, else null).  A null address, or one without ``://``, has an empty
    host and path.  Where neither a written nor a mined rule fits, the verdict
    is ``default``.
    """
    rows = pages.select("page_id", "url").select(
        "page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    ).withColumn("_written", written_rule(F.col("host"), F.col("path"), rules))
    tokens = url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")
    labelled = rows.where("_written is not null").select(tokens, F.col("_written.verdict").alias("verdict"))
    mined = mine_verdict_rules(labelled, min_support, min_confidence)
    unsettled = stored(
        rows.where("_written is null and url is not null").select("url", "host", "path").distinct()
        .select("url", tokens),
        "unsettled-urls",
    )
    judged = match_rules(unsettled, stored(mined, "url-rules-kept")).select(
        F.col("url").alias("_url"), F.col("verdict").alias("_mined"), "confidence"
    )
    return rows.join(judged, F.col("url") == F.col("_url"), "left").select(
        "page_id", "host", "path", F.col("_written.rule").alias("rule"),
        F.coalesce("_written.verdict", "_mined", F.lit(default)).alias("verdict"), "confidence",
    )
