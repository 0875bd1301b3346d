"""Tests that sketches and samples stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from math import sqrt
from statistics import mean

from ordermill.analytics.faults import sample_per_rule
from ordermill.analytics.sketches import (
    find_frequent_values,
    build_id_bloom_filter,
    probe_id_bloom_filter,
)
from ordermill.operators.rules import FIELD_RULES
from ordermill.operators.validate import check_fields
from ordermill.queries import estimates
from ordermill.queries.cross_checks import cross_check_sql
from ordermill.queries.quality import quarantine_review_sample
from tests.building import raw_orders, collect_sorted, table
from tests.comparing import run_sql


def query_exact_results(data_dir, query_name, statement="FROM stated"):
    return run_sql(
        data_dir, f"WITH stated AS ({cross_check_sql(query_name)}) {statement}"
    )[1]


def test_approx_unique_customers_within_error_bound(spark, small_data):
    exact_rows = query_exact_results(
        small_data,
        "revenue_cube",
        "SELECT order_month, category, order_count, unique_customers FROM stated "
        "WHERE country IS NULL ORDER BY ALL NULLS FIRST",
    )
    approx_rows = collect_sorted(estimates.approx_unique_customers(spark, small_data))
    for (*group, approx_count), (*exact_group, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert group == exact_group
        assert abs(approx_count - exact_count) <= max(0.03 * exact_count, 1)


def test_approx_order_value_quantiles_within_rank_error_bound(spark, small_data):
    values_by_category = dict(
        query_exact_results(
            small_data,
            "priced_history",
            "SELECT category, list(sales_revenue ORDER BY sales_revenue) FROM stated "
            "WHERE sales_revenue > 0 GROUP BY ROLLUP (category)",
        )
    )
    approx_rows = collect_sorted(
        estimates.approx_order_value_quantiles(spark, small_data)
    )
    assert {row[0]: row[1] for row in approx_rows} == {
        key: len(values) for key, values in values_by_category.items()
    }
    for category, count, *quantiles in approx_rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values_by_category[category], value) + 1
            max_rank = bisect_right(values_by_category[category], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_frequent_keys_within_error_bound(spark, small_data):
    exact_counts = query_exact_results(
        small_data,
        "normalize_orders",
        "SELECT name, value, count(*) FROM (UNPIVOT stated ON order_id, customer_id, product_id) "
        "GROUP BY ALL",
    )
    approx_rows = estimates.approx_frequent_keys(spark, small_data).collect()
    approx_counts = {
        (row.column_name, row.key_value): row.approx_rows for row in approx_rows
    }
    total_rows = approx_rows[0].total_rows
    for column, value, exact_count in exact_counts:
        if (column, value) in approx_counts:
            assert exact_count >= 0.002 * total_rows
            assert (
                abs(approx_counts.pop((column, value)) - exact_count)
                <= 0.001 * total_rows
            )
        else:
            assert exact_count < 0.003 * total_rows
    assert not approx_counts


def test_frequent_values_exclude_nulls(spark):
    df = table(spark, "id string", [(None,)] * 90 + [("a",)] * 9 + [("b",)])
    assert collect_sorted(find_frequent_values(df, ["id"], 0.05)) == [
        ("id", "a", 9, 100)
    ]


def test_approx_known_order_ids_has_no_false_negatives_and_few_false_positives(
    spark, small_data
):
    exact_rows = query_exact_results(
        small_data,
        "normalize_orders",
        "SELECT order_id, count(*), order_id IN (SELECT order_id FROM order_history) FROM stated "
        "WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY order_id",
    )
    approx_rows = collect_sorted(estimates.approx_known_order_ids(spark, small_data))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert all(approx[2] for approx, exact in zip(approx_rows, exact_rows) if exact[2])
    assert (
        mean(
            approx[2] for approx, exact in zip(approx_rows, exact_rows) if not exact[2]
        )
        < 0.01
    )


def test_empty_bloom_filter_matches_no_ids(spark):
    ids_df = table(spark, "order_id string", [("A",)])
    assert collect_sorted(
        probe_id_bloom_filter(ids_df, build_id_bloom_filter(ids_df.limit(0)))
    ) == [("A", False)]


def test_approx_issue_rates_within_sampling_error(spark, small_data):
    violation_counts = {
        rule: count
        for rule, _, count in query_exact_results(small_data, "issue_counts")
    }
    ((total_rows, _, _),) = query_exact_results(small_data, "validation_counts")
    approx_rows = estimates.approx_issue_rates(spark, small_data).collect()
    assert [row.rule_name for row in approx_rows] == list(FIELD_RULES)
    for rule, sample_size, sample_violations, rate in approx_rows:
        exact_rate = violation_counts.get(rule, 0) / total_rows
        assert abs(sample_size - total_rows / 10) <= 1.5 * sqrt(total_rows)
        assert rate == sample_violations / sample_size
        assert abs(rate - exact_rate) <= 5 * sqrt(
            exact_rate * (1 - exact_rate) / sample_size
        )


def test_quarantine_sample_covers_every_rule(spark, small_data):
    violation_counts = {
        rule: count
        for rule, _, count in query_exact_results(small_data, "issue_counts")
    }
    reasons_by_pos = {
        pos: reasons
        for pos, reasons, _ in query_exact_results(small_data, "order_reasons")
    }
    sample = collect_sorted(quarantine_review_sample(spark, small_data))
    assert [row[:3] for row in sample] == [
        (rule, index + 1, count)
        for rule, count in sorted(violation_counts.items())
        for index in range(min(count, 25))
    ]
    assert len({(rule, pos) for rule, _, _, pos, _, _ in sample}) == len(sample)
    for rule, _, _, pos, _, reasons in sample:
        assert reasons == reasons_by_pos[pos] and rule in reasons.split(";")


def test_sample_is_not_biased_by_row_position(spark):
    validated_df = check_fields(raw_orders(spark, *[{"country": None}] * 2000))
    sampled_positions = [
        row.row_pos for row in sample_per_rule(validated_df, size=400).collect()
    ]
    assert 900 < mean(sampled_positions) < 1100
