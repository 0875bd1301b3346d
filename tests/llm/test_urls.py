"""Tests for URL rules and boosted trees. All URLs are synthetic."""

import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from ordermill.llm.boosting import BoostedTrees, BoostSettings
from ordermill.llm.queries import URL_RULES, url_verdicts
from ordermill.llm.urls import classify_urls
from tests.building import collect_sorted, table
from tests.llm.corpus import sorted_rows, random_text, with_colliding_columns

SMALL_BOOST_SETTINGS = BoostSettings(trees=2, depth=2)
LONG_PATH = "/en/" + "é9/" * 50_000
# Maps each URL to its expected host, path and matching rule.
CASES = {
    "https://A.Example.NET/en/x?y=/de/#z": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/"),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "https://example.net": ("example.net", "", None),
    "https://example.net?next=/en/": ("example.net", "", None),
    "x://net/": ("net", "/", "net/"),
    "http://internet/": ("internet", "/", None),
    "http://example.com/de/://a.org/fr/": (
        "example.com",
        "/de/://a.org/fr/",
        "example.com/de/",
    ),
    "http://É.org/fr/\n#top": ("É.org", "/fr/\n", "org/fr/"),
    "http://example.net:80/en/": ("example.net:80", "/en/", None),
    f"http://example.net{LONG_PATH}": ("example.net", LONG_PATH, "example.net/en/"),
    "example.net/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def create_pages_df(spark, rows):
    return with_colliding_columns(table(spark, "page_id long, url string", rows))


def test_longest_matching_rule_takes_precedence(spark, as_if_large):
    rows = [*enumerate(CASES), (None, "x://net/"), (None, "x://net/")]
    classified_rows = classify_urls(
        create_pages_df(spark, rows), URL_RULES, settings=SMALL_BOOST_SETTINGS
    ).collect()
    assert sorted_rows(row[:4] for row in classified_rows) == sorted_rows(
        (page_id, *CASES[url]) for page_id, url in rows
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    for row in classified_rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_chance > 0.5 else "allow"
        )


def test_stump_leaf_values_match_newton_step(spark):
    train_df = table(spark, "x int, y boolean", [(0, False)] * 6 + [(5, True)] * 4)
    settings = BoostSettings(trees=1, depth=1, learning_rate=1, l2=1)
    model = BoostedTrees.fit(train_df, ["x"], col("y"), settings)
    probabilities = collect_sorted(train_df.select("x", model.probability()).distinct())
    log_odds = [math.log(prob / (1 - prob)) for _, prob in probabilities]
    assert log_odds == pytest.approx([-3 / 2.5, 2 / 2])


def test_trees_learn_feature_interaction(spark):
    rows = [(a, b, (a > 2) != (b > 6)) for a, b in product(range(10), repeat=2)]
    train_df = table(spark, "a int, b int, y boolean", rows)
    model = BoostedTrees.fit(train_df, ["a", "b"], col("y"), SMALL_BOOST_SETTINGS)
    assert train_df.filter((model.probability() > 0.5) != col("y")).isEmpty()


def test_classifies_held_out_urls_by_lexical_features_without_python_udfs(spark):
    rng = random.Random(0)

    def generate_url(is_spam):
        if not is_spam:
            return f"https://{random_text(rng, 1)}.example.org/{random_text(rng, 1)}/{rng.randrange(99)}.html"
        if rng.random() < 0.5:
            return f"http://{rng.randbytes(8).hex()}.example.org/{random_text(rng, 1)}.html"
        return f"https://{random_text(rng, 1)}.example.org/go?a={rng.randrange(9999)}&b=1&c=2"

    train_rows = [
        (generate_url(i % 2), ["allow", "block"][i % 2]) for i in range(300)
    ] + [(None, None)]
    train_df = table(spark, "url string, verdict string", train_rows)
    test_df = create_pages_df(
        spark, ((page_id, generate_url(page_id % 2)) for page_id in range(200))
    )
    classified_df = classify_urls(test_df, [], train_df, SMALL_BOOST_SETTINGS)
    assert (
        classified_df.filter("(verdict = 'block') = (page_id % 2 = 1)").count() >= 194
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [[], [(1, "https://example.edu/")]])
def test_defaults_to_allow_without_training_data(spark, rows):
    classified_df = classify_urls(create_pages_df(spark, rows), URL_RULES)
    assert collect_sorted(classified_df, "verdict", "block_chance") == [
        ("allow", 0.5)
    ] * len(rows)


def test_query_model_agrees_with_rule_verdicts(spark, medium_data):
    matched_df = url_verdicts(spark, medium_data).filter("rule IS NOT NULL")
    (agreement,) = matched_df.selectExpr(
        "avg(int((block_chance > 0.5) = (verdict = 'block')))"
    ).first()
    assert agreement > 0.97
