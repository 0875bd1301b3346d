"""Boundary tests for the order history queries, with hand-computed expected results.

Unless overridden, each order is two kettles at 7.50, completed by customer ann on 2024-03-14.
"""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ordermill.queries import history as queries
from tests.building import history, collect_sorted

DAY = date(2024, 3, 14)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, orders, *columns):
        history(spark, *orders).coalesce(1).write.parquet(
            str(tmp_path / "order_history.parquet")
        )
        return collect_sorted(query(spark, str(tmp_path)), *columns)

    return run_query


def worth(amount, quantity=1, **overrides):
    return {"quantity": quantity, "unit_price": Decimal(amount)} | overrides


def after(days, start=DAY, **overrides):
    return {"order_date": start + timedelta(days)} | overrides


def test_revenue_cube_counts_distinct_customers_per_subtotal(ask):
    orders = [worth("0.01"), worth("0.04", country="SE"), worth(0, customer_id="bob")]
    columns = ("country", "order_count", "unique_customers", "average_order_value")
    cent = Decimal("0.01")
    cells = [(None, 3, 2, 2 * cent), ("NL", 2, 2, cent), ("SE", 1, 1, 4 * cent)]
    assert ask(queries.revenue_cube, orders, *columns) == [
        cell for cell in cells for _ in range(4)
    ]


def test_revenue_growth_treats_missing_month_as_zero(ask):
    monthly_revenue = [(2023, 2, 10), (2023, 12, 20), (2024, 2, 15), (2024, 3, 30)]
    orders = [
        worth(amount, order_date=date(year, month, 1))
        for year, month, amount in monthly_revenue
    ]
    columns = ("order_month", "month_growth", "year_growth", "year_to_date_revenue")
    assert ask(queries.category_revenue_growth, orders, *columns) == [
        ("2023-02", None, None, 10),
        ("2023-12", None, None, 30),
        ("2024-02", None, 0.5, 15),
        ("2024-03", 1.0, None, 45),
    ]


def test_revenue_bridge_rounds_half_even_and_skips_month_after_gap(ask):
    april, june = after(30), after(90)
    orders = [worth("0.02"), worth("0.03"), worth("0.04", **april)]
    orders += [
        worth(7, product_id="old"),
        worth(9, product_id="new", **april),
        worth(1, **june),
    ]
    orders.append(worth(99, status="pending", **after(60)))
    expected_amounts = map(Decimal, ("7.05", "9", "7", "-0.02", "0.01", "9.04"))
    assert ask(queries.revenue_bridge, orders) == [
        ("2024-04", "Kitchen", *expected_amounts)
    ]


def test_rolling_windows_span_exactly_7_and_28_days(ask):
    daily_sales = [
        (0, "ann", 1),
        (6, "bob", 2),
        (7, "bob", 4),
        (27, "bob", 8),
        (28, "bob", 16),
    ]
    orders = [
        worth(amount, **after(day, customer_id=customer))
        for day, customer, amount in daily_sales
    ]
    columns = ("revenue", "revenue_7d", "revenue_28d", "customers_28d")
    expected = [
        (1, 1, 1, 1),
        (2, 3, 3, 2),
        (4, 6, 7, 2),
        (8, 8, 15, 2),
        (16, 24, 30, 1),
    ]
    assert ask(queries.rolling_country_revenue, orders, *columns) == expected


def test_age_band_upper_bounds_are_inclusive(ask):
    ages = (-1, 0, 30, 31, 90, 91, 365, 366)
    orders = [after(-age, queries.AS_OF_DATE, status="pending") for age in ages]
    expected = [("0-30", 2), ("31-90", 2), ("366+", 1), ("91-365", 2), ("future", 1)]
    assert (
        ask(queries.pending_order_aging, [*orders, {}], "age_band", "order_count")
        == expected
    )


def test_revenue_class_ends_at_exact_cumulative_share_threshold(ask):
    orders = [
        worth(amount, customer_id=customer)
        for customer, amount in zip("abcde", (60, 20, 14, 3, 3))
    ]
    expected = [
        (1, "a", "A"),
        (2, "b", "A"),
        (3, "c", "B"),
        (4, "e", "B"),
        (5, "d", "C"),
    ]
    columns = ("sort_pos", "customer_id", "revenue_class")
    assert ask(queries.customer_revenue_classes, orders, *columns) == expected


def test_cohorts_count_calendar_months_across_year_boundary(ask):
    year_end = date(2023, 12, 31)
    orders = [
        after(0, year_end),
        after(1, year_end),
        after(2, year_end),
        after(-30, year_end, customer_id="bob"),
    ]
    expected = [("2023-12", 0, 2, 2, 1.0, 2, 30), ("2023-12", 1, 2, 1, 0.5, 2, 30)]
    assert ask(queries.customer_cohorts, orders) == expected


def test_inactivity_equal_to_longest_order_gap_is_not_overdue(ask):
    days_ago = {"ann": (10, 20, 22), "bob": (11, 21), "cy": (500,)}
    as_of_date = queries.AS_OF_DATE
    orders = [
        after(-days, as_of_date, customer_id=customer)
        for customer in days_ago
        for days in days_ago[customer]
    ]
    expected = [("ann", 2, False), ("bob", 10, True), ("cy", None, False)]
    columns = ("customer_id", "median_gap_days", "overdue")
    assert ask(queries.customer_order_rhythm, orders, *columns) == expected


def test_top_products_break_ties_by_smallest_product_id(ask):
    orders = [{"product_id": product_id} for product_id in "fedcba"]
    columns = ("product_rank", "product_id", "revenue_share")
    actual = ask(queries.top_products_by_month, orders, *columns)
    assert actual == [
        (rank, product_id, 1 / 6) for rank, product_id in enumerate("abcde", 1)
    ]


def test_label_conflicts_break_frequency_ties_by_name(ask):
    orders = [worth(1, product_name="kettle"), {}, {"product_id": "p2"}]
    expected = [("p1", 2, 2, 1, "Kettle", "Kitchen", 1, 1)]
    assert ask(queries.product_label_conflicts, orders) == expected


def test_product_ids_are_linked_transitively_by_exact_name(ask):
    labels = [("c", "X"), ("b", "X"), ("b", "Y"), ("a", "Y"), ("d", "x")]
    orders = [
        {"product_id": product_id, "product_name": name} for product_id, name in labels
    ]
    expected = [
        *((product_id, "a", 3, 2, 60) for product_id in "abc"),
        ("d", "d", 1, 1, 15),
    ]
    assert ask(queries.product_identity_groups, orders) == expected


def test_product_pair_requires_three_baskets_excluding_cancelled_orders(ask):
    baskets = ["abc", "abbc", "ab", "a", "d"]
    orders = [
        after(day, product_id=item)
        for day, basket in enumerate(baskets)
        for item in basket
    ]
    orders.append(after(2, product_id="c", status="cancelled"))
    assert ask(queries.products_bought_together, orders) == [("a", "b", 3, 4, 3, 1.25)]


def test_probable_duplicate_is_within_one_day_of_previous_order(ask):
    orders = [after(0), after(0), after(1), after(3), after(2, status="cancelled")]
    columns = ("order_id", "previous_order_id", "days_apart")
    expected = [("O2", "O1", 0), ("O3", "O2", 1)]
    assert ask(queries.probable_double_orders, orders, *columns) == expected


def test_price_at_exactly_five_times_median_is_not_an_outlier(ask):
    prices = ["1.99", "2", "10", "10", "10", "11", "11", "11", "50", "50.01"]
    small_sample = [worth(price, product_id="p2") for price in prices[:9]]
    columns = ("unit_price", "median_price", "direction")
    expected = [(Decimal("1.99"), 10, "low"), (Decimal("50.01"), 10, "high")]
    assert (
        ask(queries.price_outliers, [*map(worth, prices), *small_sample], *columns)
        == expected
    )
