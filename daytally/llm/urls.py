"""URL filtering with curated rules, falling back to boosted trees on lexical features.

Parsing, features and trees are all SQL expressions, so classification takes one pass with no Python UDF or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    create_map,
    expr,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from daytally.llm.boosting import BoostedTrees, fit_trees
from daytally.llm.sampling import bounded_sample

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, pharmacy, adult, piracy, fraud and tracking sites.
SEED_KEYWORDS = (
    *("casino", "poker", "bets", "betting", "slots"),
    *("pills", "viagra"),
    *("adult", "porn", "xxx", "escort"),
    *("warez", "torrent"),
    *("spam", "scam", "phishing", "malware"),
    *("ads", "adserver", "tracker"),
)

# Minimum share of labelled URLs for a suffix to get its own statistics. This allows at most 500 such suffixes.
MIN_SUFFIX_SHARE = 0.002
# Pseudocount of URLs used to smooth a suffix's block rate toward the global rate.
SUFFIX_SMOOTHING = 20

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class SuffixStatistics(NamedTuple):
    """The share of labelled URLs and block rate for each common suffix (last host label), plus the global block rate."""

    by_suffix: dict[str, tuple[float, float]]
    block_rate: float


@dataclass(frozen=True)
class UrlModel:
    """The suffix statistics and boosted trees fitted by :func:`fit_url_model`."""

    suffixes: SuffixStatistics
    trees: BoostedTrees


def with_host_and_path(df: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``, parsed from the text after the first ``://`` in ``url``.

    A port or user name stays part of the host. Both columns are empty if the URL is null or has no ``://``.
    """
    host, path = (regexp_extract(_url(), _HOST_PATH_PATTERN, group) for group in (1, 2))
    return df.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def generate_seed_labels(
    df: DataFrame, keywords: Sequence[str] = SEED_KEYWORDS
) -> DataFrame:
    """Generate weak ``(url, blocked)`` labels for an unreviewed crawl, blocking URLs with a keyword as a host token.

    Keywords are not model features, so the model learns the lexical patterns of these URLs instead.
    """
    is_blocked = arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    return (
        with_host_and_path(df)
        .filter("host != ''")
        .select("url", is_blocked.alias("blocked"))
    )


def fit_url_model(
    labelled_df: DataFrame,
    sample_urls: int = 20_000,
    num_trees: int = 25,
    max_depth: int = 3,
) -> UrlModel:
    """Fit a model on ``(url, blocked)`` rows, ignoring null labels. With no rows, the model allows all URLs.

    Suffix statistics cover all labelled URLs. The trees are fitted on at most ``sample_urls`` distinct URLs.
    """
    labelled_df = labelled_df.filter("blocked IS NOT NULL").select(
        _url().alias("url"), col("blocked").cast("int")
    )
    suffix_stats, total_count = _compute_suffix_statistics(
        with_host_and_path(labelled_df)
    )
    sample_df = with_host_and_path(
        bounded_sample(labelled_df, "url", sample_urls, total_count)
    )
    features = _build_features(suffix_stats)
    training_data = np.array(
        sample_df.select("blocked", *features.values()).collect(), float
    ).reshape(-1, len(features) + 1)
    return UrlModel(
        suffix_stats,
        fit_trees(training_data[:, 1:], training_data[:, 0], num_trees, max_depth),
    )


def classify_urls(
    df: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to rows with a ``url``.

    ``rule`` is the longest matching rule (the first listed on a tie), or null if none matches. A matching rule
    overrides the model. Any other URL is blocked if ``block_score``, the model's probability, exceeds 0.5. A null URL
    is treated as an empty string.
    """
    features = _build_features(model.suffixes)
    feature_struct = struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )
    log_odds = model.trees.to_sql([f"block_score.{name}" for name in features])
    scored_df = with_host_and_path(df).withColumns(
        {"rule": _longest_matching_rule(rules), "block_score": feature_struct}
    )
    scored_df = scored_df.withColumn(
        "block_score", expr(f"1 / (1 + exp(-({log_odds})))")
    )
    verdict = coalesce(
        "rule.verdict", when(col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return scored_df.withColumns({"rule": col("rule.name"), "verdict": verdict})


def _url() -> Column:
    return coalesce(col("url").cast("string"), lit(""))


def _suffix() -> Column:
    return substring_index("host", ".", -1)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    path = col("path")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name string, verdict string>")
    )


def _compute_suffix_statistics(labelled_df: DataFrame) -> tuple[SuffixStatistics, int]:
    agg_exprs = count("*").alias("urls"), F.sum("blocked")
    total_count, total_blocked = labelled_df.agg(*agg_exprs).first()
    global_rate = total_blocked / total_count if total_count else 0.0
    common_suffixes = (
        labelled_df.groupBy(_suffix())
        .agg(*agg_exprs)
        .filter(col("urls") >= MIN_SUFFIX_SHARE * total_count)
        .collect()
    )
    by_suffix = {
        suffix: (
            url_count / total_count,
            (blocked_count + SUFFIX_SMOOTHING * global_rate)
            / (url_count + SUFFIX_SMOOTHING),
        )
        for suffix, url_count, blocked_count in sorted(
            common_suffixes, key=lambda row: (-row[1], row[0])
        )
    }
    return SuffixStatistics(by_suffix, global_rate), total_count


def _build_features(suffix_stats: SuffixStatistics) -> dict[str, Column]:
    url = _url()
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    map_literals = (
        lit(item)
        for suffix, stats in suffix_stats.by_suffix.items()
        for item in (suffix, list(stats))
    )
    suffix_features = create_map(*map_literals).cast("map<string, array<double>>")[
        _suffix()
    ]
    return {
        "length": length(url),
        "host_length": length(host),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": _count_chars(host, "-"),
        "digit_ratio": _count_chars(url, "0123456789") / greatest(length(url), lit(1)),
        "host_digit_ratio": _count_chars(host, "0123456789")
        / greatest(length(host), lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        "query_length": length(query),
        "extension_length": length(regexp_extract(path, r"\.(\w{1,8})$", 1)),
        "suffix_length": length(_suffix()),
        "suffix_share": coalesce(suffix_features[0], lit(0.0)),
        "suffix_block_rate": coalesce(suffix_features[1], lit(suffix_stats.block_rate)),
    }


def _count_chars(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's character distribution, in bits per character."""
    characters = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        characters,
        lambda character: 1 - length(replace(text, character)) / length(text),
    )
    return aggregate(
        probabilities, lit(0.0), lambda acc, p: acc - coalesce(p * log2(p), lit(0.0))
    )
