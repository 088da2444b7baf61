"""Test URL rules against hand-written cases, and boosted trees on held-out data. All URLs are synthetic."""

from random import Random

import numpy as np
import pytest

from daytally.llm import queries, urls
from daytally.llm.boosting import fit_trees
from tests.llm.corpus import prose, with_conflicting_columns
from tests.plans import get_plan

URL_RULE_CASES = {
    "https://a.Example.NET/en/x?y#z": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "x://net/": ("net", "/", "net/", "block"),
    "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
    "http://É.org/fr/\n1": ("É.org", "/fr/\n1", "org/fr/", "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/a": ("example.net:80", "/a", None, "allow"),
    "http://planet/a://b.net/": ("planet", "/a://b.net/", None, "allow"),
    "example.net/x": ("", "", None, "allow"),
    "://" + "a" * 50_000: ("a" * 50_000, "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_urls(spark, seed):
    """Generate benign URLs, plus blocked URLs identifiable by a random host, query parameters or suffix alone."""
    rng, rows = Random(seed), []
    for _ in range(200):
        site, page = prose(rng.getrandbits(30), 2).split()
        rows += [
            (
                f"https://www.{site}.{rng.choice(('com', 'org'))}/{page}/{rng.randrange(999)}",
                False,
            )
        ] * 2
        rows += [
            (f"https://{rng.randbytes(7).hex()}.com/{page}", True),
            (f"https://www.{site}.org/{page}?a=1&b=2&c=3&d=4", True),
            (f"https://www.{site}.top/{page}/{rng.randrange(999)}", True),
        ]
    return spark.createDataFrame(
        [*rows, (None, False), ("https://a.b/", None)], "url string, blocked boolean"
    )


def test_applies_longest_matching_rule_and_untrained_model_allows_unmatched_urls(spark):
    model = urls.fit_url_model(make_labelled_urls(spark, 0).limit(0))
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in URL_RULE_CASES] * 2, "url string"),
        "host",
        "rule",
        "length",
    )
    results = urls.classify_urls(pages_df, model, queries.URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == URL_RULE_CASES
    assert [row.length for row in results] == ["clash"] * 2 * len(URL_RULE_CASES)


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark):
    model = urls.fit_url_model(make_labelled_urls(spark, 1), sample_urls=400)
    assert model.suffixes.by_suffix["top"][0] == pytest.approx(200 / 1_001)
    held_out_df = make_labelled_urls(spark, 2)
    assert (
        urls.classify_urls(held_out_df, model)
        .where("(verdict = 'block') != blocked")
        .count()
        < 10
    )
    result_df = urls.classify_urls(
        held_out_df, model, [urls.UrlRule("allow", "top", "/")]
    )
    assert result_df.where("verdict = 'allow' AND block_score > 0.5").count() == 200
    assert urls.classify_urls(held_out_df.limit(0), model).isEmpty()


def test_trees_learn_feature_interaction_and_sql_scores_match_numpy(spark):
    features = np.random.default_rng(0).normal(size=(3_000, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.3)
    trees = fit_trees(features[:2_500], labels[:2_500], trees=20, depth=3)
    scores = trees.log_odds(features[2_500:])
    assert ((scores > 0) == labels[2_500:]).mean() > 0.96
    sql_scores_df = spark.createDataFrame(
        features[2_500:].tolist(), ["a", "b", "c"]
    ).selectExpr(trees.to_sql("abc"))
    assert [score for (score,) in sql_scores_df.collect()] == pytest.approx(scores)


def test_classifies_sample_pages_without_python_udfs_or_shuffle(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert not any(
        operator in get_plan(verdicts_df)
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
    seed_labels_df = urls.generate_seed_labels(
        queries.read_table(spark, medium_dir, "pages")
    )
    unmatched_rows = (
        verdicts_df.where("rule IS NULL")
        .join(urls.with_host_and_path(seed_labels_df).distinct(), ["host", "path"])
        .collect()
    )
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in unmatched_rows])
        > 0.98
    )
    assert any(row.blocked for row in unmatched_rows)
