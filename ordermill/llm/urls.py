"""URL filtering with allow/block rules, falling back to boosted trees when no rule matches.

The model uses only features derived from the URL. It is trained on the URLs that match a rule and
on any that the caller has labelled. No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    when,
)

from ordermill.llm.boosting import MAX_FEATURE_VALUE, BoostedTrees, BoostSettings
from ordermill.llm.frames import ascii_lower, store, materialize_with_cleanup
from ordermill.operators.joins import lookup

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SUFFIX = r"\.([^./]*)\z"
# URL components to compute statistics for, each mapped to its source column and extraction regex.
_AFFIXES = {
    "host_suffix": ("host", _SUFFIX),
    "path_suffix": ("path", _SUFFIX),
    "top_folder": ("path", r"\A/([^/]*)/"),
}
# With fewer labelled URLs, the block rate would leak each URL's own label.
_MIN_LABELS = 20


class UrlRule(NamedTuple):
    """Allows or blocks URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        """The host followed by the path, e.g. ``example.com/de/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labelled: DataFrame | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Classify each ``url`` in ``pages`` as allowed or blocked.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. The longest
    matching rule applies, with ties broken by rule order. The model blocks above a probability of
    0.5, so it allows everything when there is no training data. Duplicate rows get identical
    results, other columns are ignored, and empty input gives an empty result.

    Args:
        labelled: Extra training examples with ``url`` and ``verdict``. Null verdicts are ignored.

    Returns:
        One row per input row: ``page_id``, ``host``, ``path``, the name of the matched ``rule`` or
        null, the ``verdict``, and the predicted probability ``block_chance``.
    """
    parsed = _parse_urls(pages, "page_id")
    with_rules = parsed.withColumn("decision", _best_matching_rule(rules)).select(
        *parsed.columns, "decision.*"
    )
    urls = with_rules.withColumn("is_page", lit(True))
    if labelled is not None:
        urls = urls.unionByName(
            _parse_urls(labelled, "verdict"), allowMissingColumns=True
        )
    urls = materialize_with_cleanup(pages.sparkSession, partial(_with_features, urls))

    stat_cols = (
        f"{affix}_{stat}" for affix in _AFFIXES for stat in ("count", "blocked")
    )
    features = [*_lexical_features(), *stat_cols]
    examples = urls.filter(isnotnull("verdict"))
    model = BoostedTrees.fit(examples, features, col("verdict") == "block", settings)
    prediction = when(col("block_chance") > 0.5, "block").otherwise("allow")
    scored = urls.filter("is_page").withColumn("block_chance", model.probability())
    scored = scored.withColumn("verdict", coalesce("verdict", prediction))
    return scored.select("page_id", "host", "path", "rule", "verdict", "block_chance")


def _parse_urls(df: DataFrame, passthrough_col: str) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = df.select(
        passthrough_col, url.alias("url"), host.alias("host"), path.alias("path")
    )
    return parsed.withColumn("host", ascii_lower(col("host")))


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null."""
    host = concat(lit("."), "host")
    path = col("path")
    matches = (
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _with_features(parsed: DataFrame) -> DataFrame:
    """Replace the URL with its lexical features and affix statistics."""
    features = {
        name: least(floor(value), lit(MAX_FEATURE_VALUE)).cast("int")
        for name, value in _lexical_features().items()
    }
    affixes = {name: regexp_extract(*spec, 1) for name, spec in _AFFIXES.items()}
    enriched = urls = store(parsed.withColumns(features | affixes).drop("url"))
    for affix in _AFFIXES:
        statistics = _compute_affix_statistics(urls, affix)
        enriched = lookup(
            enriched, statistics, [affix], spread_by=["page_id", "host", "path"]
        )
    return enriched.drop(*_AFFIXES)


def _lexical_features() -> dict[str, Column]:
    """Return lexical features, scaled to keep enough resolution for tree splits once floored."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    return {
        "length": _log_scale(F.length(url)),
        "host_length": _log_scale(F.length(host)),
        "path_length": _log_scale(F.length(path)),
        "host_depth": _count_matches(host, "[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "digit_ratio": 100
        * _count_matches(url, "[0-9]")
        / greatest(F.length(url), lit(1)),
        "host_hyphens": _count_matches(host, "-"),
        "entropy": 16 * _entropy(url),
        "host_entropy": 16 * _entropy(host),
        "parameters": _count_matches(query, "[^&;]+"),
        "numeric_parameters": _count_matches(query, "=[0-9]++(?![^&;])"),
    }


def _compute_affix_statistics(urls: DataFrame, affix: str) -> DataFrame:
    """Compute each affix value's log frequency over all URLs and block rate over labelled ones."""
    blocked_count = count_if(col("verdict") == "block")
    label_count = F.count("verdict")
    block_rate = when(
        label_count >= _MIN_LABELS, blocked_count / label_count
    ).otherwise(0.5)
    return urls.groupBy(affix).agg(
        floor(2 * log2(F.count("*"))).cast("int").alias(f"{affix}_count"),
        floor(100 * block_rate).cast("int").alias(f"{affix}_blocked"),
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _log_scale(value: Column) -> Column:
    return 10 * log2(value + 1)


def _entropy(text: Column) -> Column:
    """Return Shannon entropy in bits per character. Sorting keeps it near linear for huge URLs."""

    def update_state(state: Column, character: Column) -> Column:
        count = when(character == state["last"], state["seen"]).otherwise(0.0)
        delta = (count + 1) * log2(count + 1) - count * log2(greatest(count, lit(1.0)))
        return _entropy_state(character, count + 1, state["total"] + delta)

    initial_state = _entropy_state(lit(None).cast("string"), lit(0.0), lit(0.0))
    state = aggregate(sort_array(split(text, "")), initial_state, update_state)
    length = greatest(F.length(text), lit(1))
    return greatest(log2(length) - state["total"] / length, lit(0.0))


def _entropy_state(last_char: Column, count: Column, total: Column) -> Column:
    """Build the accumulator: the last character, its count, and the running sum of n * log2(n)."""
    return struct(last_char.alias("last"), count.alias("seen"), total.alias("total"))
