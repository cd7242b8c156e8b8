"""URL filtering by host and path allow/block rules, using only Bloom filter cascades and DataFrame functions.

A URL's candidate keys are the rules that could match it: each host suffix concatenated with each path prefix. The
cascades are exact over the candidate keys of all pages. Rules are then evaluated map-side, without a join or shuffle,
so even a host that accounts for a third of all pages causes no skew.
"""

import math
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.bloom_cascade import BloomCascade
from claimlake.llm.documents import columns_except, apply_passes, restore_columns
from claimlake.operators.projection import with_columns_once
from claimlake.sources.scratch import ScratchTables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = 10**6,
) -> DataFrame:
    """Assign each page a verdict from the longest of the ``rules`` (host, path, verdict) that matches its ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to the next ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path.

    Adds the columns host, path, rule (the matching rule's host and path concatenated, or null if none matches) and
    verdict (the rule's verdict, or ``default``). A null URL or one without ``://`` has an empty host and path. Among
    equally long or duplicate rules, ``block`` takes precedence, then the lexicographically greater key. A null rule
    path is treated as empty. Rules with no host, an unknown verdict, or a non-empty path that does not start with ``/``
    are ignored. Rows are evaluated independently and without truncation, so duplicates have no effect. Other columns
    pass through.

    The cascades are embedded in the query plan at under 10 bytes per rule. Rule sets larger than ``rules_per_pass``
    take multiple passes. ``pages`` is read more than once and must return the same URLs each time.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    url_parts = {
        "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }
    parsed = with_columns_once(
        pages.select(F.struct(*columns_except(pages)).alias("row"), "url"), url_parts
    ).drop("url")
    unevaluated = parsed.selectExpr(
        "*", "CAST(NULL AS struct<length: int, blocks: boolean, key: string>) AS best"
    )
    with ScratchTables() as scratch:
        rule_keys = scratch.add(_build_rule_keys(rules))
        n_passes = math.ceil(rule_keys.count() / rules_per_pass)
        rule_batches = (
            rule_keys.filter(F.pmod(F.hash("key"), F.lit(n_passes)) == pass_index)
            for pass_index in range(n_passes)
        )
        evaluated = apply_passes(
            unevaluated,
            (
                partial(_with_best_rule, listed=rule_batch)
                for rule_batch in rule_batches
            ),
        )
    verdict = (
        F.when(F.col("best").isNull(), default)
        .when(F.col("best.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    evaluated = evaluated.withColumns({"rule": F.col("best.key"), "verdict": verdict})
    return restore_columns(evaluated, pages, ["host", "path", "rule", "verdict"])


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one row per distinct valid rule key, with its block flag, host label count and path length."""
    path = F.coalesce("path", F.lit("")).alias("path")
    valid_rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"), path, "verdict"
    ).filter(rules.verdict.isin(ALLOW, BLOCK))
    valid_rules = valid_rules.filter(
        "host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    size_columns = [
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("characters"),
    ]
    grouped = valid_rules.groupBy(F.concat("host", "path").alias("key"), *size_columns)
    return grouped.agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))


def _with_best_rule(judged: DataFrame, listed: DataFrame) -> DataFrame:
    """Update ``best`` for rows that match a higher-precedence rule in ``listed``."""
    candidate_keys = _build_url_keys(
        *listed.agg(F.collect_set("labels"), F.collect_set("characters")).first()
    )
    rule_cascade = BloomCascade.build(
        listed, judged.select(F.explode(candidate_keys).alias("key"))
    )
    block_cascade = BloomCascade.build(listed.filter("blocks"), listed)

    def to_precedence_struct(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            block_cascade.contains(key).alias("blocks"),
            key.alias("key"),
        )

    best_match = F.greatest(
        "best",
        F.array_max(
            F.transform(
                F.filter(candidate_keys, rule_cascade.contains), to_precedence_struct
            )
        ),
    )
    return with_columns_once(judged, {"better": best_match}).selectExpr(
        "row", "host", "path", "better AS best"
    )


def _build_url_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a row's candidate keys, using only the host label counts and path lengths that occur in the rules."""
    host_suffixes = F.transform(
        F.lit(sorted(label_counts)).cast("array<int>"),
        lambda n_labels: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -n_labels
        ),
    )
    path_prefixes = F.transform(
        F.lit(sorted(path_lengths)).cast("array<int>"),
        lambda length: F.left("path", length),
    )
    host_suffixes, path_prefixes = F.array_distinct(host_suffixes), F.array_distinct(
        path_prefixes
    )
    return F.flatten(
        F.transform(
            host_suffixes,
            lambda host: F.transform(path_prefixes, lambda path: F.concat(host, path)),
        )
    )
