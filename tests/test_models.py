"""Tests for model accuracy on held-out data and behaviour with little training data."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from ordermill.functions.text import clean_text
from ordermill.models.anomalies import score_orders
from ordermill.models.cancellations import score_cancellation_risk
from ordermill.models.categories import suggest_categories
from ordermill.models.forecast import forecast_orders
from ordermill.models.repairs import suggest_repairs
from ordermill.models.segments import segment_customers
from ordermill.queries import predictions
from ordermill.queries.cross_checks import cross_check_sql
from ordermill.sources.warehouse import Warehouse
from tests.building import (
    at_hour,
    corrections,
    history,
    priced_orders,
    raw_orders,
    collect_sorted,
    table,
)
from tests.comparing import run_sql


def test_feed_category_predictions_meet_accuracy_thresholds(spark, medium_data):
    rows = predictions.suggest_missing_categories(spark, medium_data).collect()
    suggestions = {row.product_name: row for row in rows}
    labels_sql = (
        f"SELECT product_name, category FROM ({cross_check_sql('feed_orders')})"
    )
    _, orders = run_sql(medium_data, labels_sql)
    is_correct = np.array(
        [suggestions[name].suggested_category == category for name, category in orders]
    )
    is_unseen = np.array([not suggestions[name].seen_in_history for name, _ in orders])
    assert is_correct.mean() >= 0.9
    assert is_unseen.sum() >= 200 and is_correct[is_unseen].mean() >= 0.7


def test_suggests_category_for_every_name_unless_history_is_empty(spark):
    names_df = table(
        spark, "product_name string", [("big RAKE",), ("???",), ("Kettle",)]
    )
    history_df = history(
        spark, {}, {}, {"product_name": "Small Rake", "category": "Garden"}
    )
    assert collect_sorted(suggest_categories(names_df, history_df)) == [
        ("???", False, "Kitchen"),
        ("Kettle", True, "Kitchen"),
        ("big RAKE", False, "Garden"),
    ]
    assert (
        collect_sorted(
            suggest_categories(names_df, history(spark)), "suggested_category"
        )
        == [(None,)] * 3
    )


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, small_data):
    scored_pdf = predictions.cancellation_risk(spark, small_data).toPandas()
    assert scored_pdf.cancel_probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna(subset="cancelled")
    risk = labelled_pdf.cancel_probability
    cancelled = labelled_pdf.cancelled.astype(bool)
    auc = (risk.rank()[cancelled].mean() - (cancelled.sum() + 1) / 2) / (
        ~cancelled
    ).sum()
    assert auc >= 0.7
    assert abs(risk.mean() - cancelled.mean()) <= 0.03


@pytest.mark.parametrize(
    ("status", "risk"), [("pending", 0), ("completed", 0), ("cancelled", 1)]
)
def test_cancellation_risk_with_fewer_than_two_training_classes(spark, status, risk):
    orders_df = priced_orders(
        spark, {"status": status}, {"order_date": date(2025, 1, 1), "country": "new"}
    )
    assert collect_sorted(
        score_cancellation_risk(orders_df, date(2025, 1, 1)), "cancel_probability"
    ) == [(risk,)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, small_data):
    forecast_pdf = predictions.category_order_forecast(spark, small_data).toPandas()
    predicted_pdf = forecast_pdf[["forecast_orders", "baseline_orders"]]
    errors = predicted_pdf.sub(forecast_pdf.actual_orders, axis=0).abs().sum()
    assert len(forecast_pdf) == 28 * forecast_pdf.category.nunique()
    assert errors.forecast_orders <= 0.9 * errors.baseline_orders


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    monday = date(2024, 9, 30)
    past_orders = [
        {"order_date": monday - timedelta(weeks=week)} for week in range(30)
    ] * 3
    future_orders = [
        {"order_date": date(2024, 10, 1), "category": name}
        for name in ("Kitchen", "New")
    ]
    forecast_df = forecast_orders(
        priced_orders(spark, *past_orders, *future_orders), "category", monday, days=7
    )
    order_counts = [row[2:] for row in collect_sorted(forecast_df)]
    assert order_counts == [(0, 1, 0), *[(0, 0, 0)] * 5, (3, 0, 3)]


def test_segments_are_compact_and_numbered_by_revenue(spark, small_data):
    customers_pdf = predictions.customer_segments(spark, small_data).toPandas()
    features_pdf = customers_pdf[["order_count", "revenue", "days_since_last"]].astype(
        float
    )
    points = np.log1p(features_pdf)
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(customers_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = squared_distances[
        np.arange(len(points)), customers_pdf.segment - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        features_pdf.revenue.groupby(customers_pdf.segment)
        .mean()
        .is_monotonic_increasing
    )
    assert (assigned_distances == squared_distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 0.45 * (points**2).to_numpy().sum()


def test_identical_customers_form_one_segment(spark):
    orders_df = priced_orders(spark, {"customer_id": "ann"}, {"customer_id": "bob"})
    assert collect_sorted(
        segment_customers(orders_df, date(2024, 12, 31)), "segment"
    ) == [(1,), (1,)]
    assert segment_customers(orders_df, date(2000, 1, 1)).isEmpty()


def test_injected_anomalies_score_highest(spark):
    normal_orders = [
        {"quantity": 1 + n % 3, "unit_price": Decimal(700 + n) / 100}
        for n in range(100)
    ]
    anomalies = [
        {"order_id": "price", "unit_price": Decimal("750.00")},
        {"order_id": "quantity", "quantity": 500},
        {"order_id": "category", "category": "Garden"},
        {"order_id": "country", "country": "KE"},
    ]
    cold_start_order = {
        "order_id": "new",
        "customer_id": "bob",
        "product_id": "p2",
        "unit_price": 0,
    }
    orders_df = priced_orders(spark, *normal_orders, *anomalies, cold_start_order)
    ranked_df = score_orders(orders_df).orderBy(desc("suspicion_score"))
    scores = ranked_df.collect()
    assert all(row.main_signal == row.order_id for row in scores[:4])
    assert [row.suspicion_score for row in scores if row.order_id == "new"] == [0]


def test_repair_confidence_is_calibrated(spark, small_data):
    warehouse = Warehouse(spark, small_data)
    columns, correction_rows = run_sql(
        small_data, cross_check_sql("winning_corrections")
    )
    records = sorted(
        (dict(zip(columns, row)) for row in correction_rows),
        key=lambda record: record["order_id"],
    )
    held_out = {
        record["order_id"]: record for record in records[::2] if record["versions"] == 1
    }
    train_df = warehouse.corrections().where(
        ~clean_text(col("order_id")).isin(*held_out)
    )
    repairs_pdf = suggest_repairs(
        warehouse.feed(), train_df, warehouse.table("deliveries")
    ).toPandas()
    assert not repairs_pdf.duplicated(["row_pos", "field"]).any()

    eval_pdf = repairs_pdf[
        repairs_pdf.order_id.isin(held_out) & repairs_pdf.confidence.notna()
    ]
    expected_values = [
        str(held_out[row.order_id][row.field]) for row in eval_pdf.itertuples()
    ]
    is_correct = (eval_pdf.suggested_value == expected_values).to_numpy()
    is_confident = (eval_pdf.confidence >= 0.6).to_numpy()
    assert abs(is_correct.mean() - eval_pdf.confidence.mean()) <= 0.1
    assert is_confident.sum() >= 30 and is_correct[is_confident].mean() >= 0.75


def test_learns_repair_method_per_sender(spark):
    def make_order(index, delivery_id):
        raw_date = f"0{index % 9 + 1}/11/2024"
        order_id = f"{delivery_id}-{index}"
        return {
            "order_id": order_id,
            "delivery_id": delivery_id,
            "order_date": raw_date,
        }

    rows = [
        make_order(index, delivery_id) | {"sent_at": at_hour(0)}
        for delivery_id in (1, 2)
        for index in range(9)
    ]
    date_templates = {1: "2024-0{}-11", 2: "2025-03-01"}
    correction_rows = (
        (
            delivery_id * 10 + n,
            1,
            {
                "order_id": f"{delivery_id}-{n}",
                "order_date": date_templates[delivery_id].format(n + 1),
            },
        )
        for delivery_id in (1, 2)
        for n in range(8)
    )
    senders_df = table(
        spark, "delivery_id long, sender string", [(1, "shop"), (2, "kiosk")]
    )
    repairs_df = suggest_repairs(
        raw_orders(spark, *rows), corrections(spark, *correction_rows), senders_df
    )
    assert collect_sorted(
        repairs_df.where("order_id LIKE '%-8'"), "sender", "suggested_value", "method"
    ) == [
        ("kiosk", "2025-03-01", "day_sent"),
        ("shop", "2024-09-11", "month_first"),
    ]
