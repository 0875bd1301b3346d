"""Order cancellation prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, isnotnull, lit, log1p, lower, when

from ordermill.operators.joins import lookup

# Feature hashing bounds the model size regardless of category and country cardinality.
_NUM_FEATURES = 1 << 12
# Precision of the normal prior on each customer's log-odds offset.
_CUSTOMER_PRIOR = 3.0


def score_cancellation_risk(orders: DataFrame, split_date: date) -> DataFrame:
    """Train on non-pending orders before ``split_date`` and score all priced orders from then on.

    Returns:
        ``order_id``, the true label ``cancelled`` (null while pending), ``gross_revenue``,
        ``cancel_probability``, and ``expected_revenue``, assuming uncancelled orders complete.
    """
    status = col("status")
    labelled = orders.withColumn(
        "cancelled", when(status != "pending", status == "cancelled")
    )
    is_before_split = col("order_date") < split_date
    scored = predict_cancellations(
        labelled.filter(is_before_split & isnotnull("cancelled")),
        labelled.filter(~is_before_split),
    )
    expected_revenue = col("gross_revenue") * (1 - col("cancel_probability"))
    return scored.select(
        "order_id",
        "cancelled",
        "gross_revenue",
        "cancel_probability",
        expected_revenue.alias("expected_revenue"),
    )


def predict_cancellations(training: DataFrame, orders: DataFrame) -> DataFrame:
    """Fit on the ``cancelled`` label of ``training`` and add ``cancel_probability`` to ``orders``.

    A logistic regression covers category, country and amount. There are too many customers to give
    each a coefficient, so their effects are fitted afterwards as a lookup table: one Newton step
    from the regression's predictions, shrunk towards 0.
    """
    if training.isEmpty():
        return orders.withColumn("cancel_probability", lit(0.0))
    examples = _with_features(training).withColumn(
        "label", col("cancelled").cast("double")
    )
    model = LogisticRegression(regParam=0.002, maxIter=30, tol=1e-4).fit(examples)
    base_prob = vector_to_array(col("probability"))[1]

    gradient = F.sum(col("label") - base_prob)
    hessian = F.sum(base_prob * (1 - base_prob))
    customer_effects = (
        model.transform(examples)
        .groupBy("customer_id")
        .agg(exp(gradient / (hessian + _CUSTOMER_PRIOR)).alias("odds_factor"))
    )
    enriched = lookup(orders, customer_effects, ["customer_id"], spread_by=["order_id"])
    weighted = base_prob * coalesce("odds_factor", lit(1.0))
    return model.transform(_with_features(enriched)).select(
        *orders.columns,
        (weighted / (weighted + (1 - base_prob))).alias("cancel_probability"),
    )


def _with_features(orders: DataFrame) -> DataFrame:
    inputs = {
        "category_key": lower("category"),
        "country_key": lower("country"),
        "log_amount": log1p(col("gross_revenue_cents") / 100),
    }
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hasher.transform(orders.withColumns(inputs))
