"""Forecasts the risk that a healthy device becomes unhealthy within its next readings.

The features are based on *margins*: how close the rolling means of recent readings are to
violating the health rule. Margins are bucketed so that identical examples can be aggregated into
counts first, which makes the cost of the fit independent of the length of the history.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.models import UNBOUNDED_MAX_ITER
from routehealth.operators.health import (
    DEFAULT_RULE,
    FIXED_POINT_SCALE,
    HealthRule,
    order_by_device,
    lag_column_name,
    signal_totals,
    with_adjacent_readings,
)
from routehealth.scratch import materialize_with_metrics

# Rolling window size, in readings, for each margin column.
MARGIN_WINDOWS = {"margin_1": 1, "margin_2": 2, "margin_3": 3, "margin_8": 8}
# In signal points: a margin's bucket size and range, and the scales where its two features saturate.
MARGIN_STEP, MARGIN_RANGE = 4, 60
FEATURE_WIDTHS = (8, 40)


def build_forecast_examples(
    readings: DataFrame, rule: HealthRule = DEFAULT_RULE, horizon: int = 3
) -> DataFrame:
    """Build labelled examples from healthy readings followed by at least ``horizon`` more.

    ``label`` is 1 if any of the next ``horizon`` readings is unhealthy. The margins do not use
    future readings.
    """
    label_totals = {
        f"ahead_{n}": signal_totals(rule.last_n, back=-n) for n in range(horizon + 1)
    }
    margin_totals = {
        name: signal_totals(window_size) for name, window_size in MARGIN_WINDOWS.items()
    }
    current_status, *future_statuses = map(rule.status, label_totals)
    lookback = max(rule.last_n, *MARGIN_WINDOWS.values()) - 1
    return (
        with_adjacent_readings(
            order_by_device(readings), before=lookback, after=horizon
        )
        .withColumns(label_totals | margin_totals)
        .filter((current_status == 0) & F.isnotnull(lag_column_name("noise", -horizon)))
        .select(
            "seq",
            "ip",
            F.greatest(F.lit(0), *future_statuses).alias("label"),
            *[_margin(name, rule).alias(name) for name in MARGIN_WINDOWS],
        )
    )


def fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over the margins."""
    example_counts, label_range = materialize_with_metrics(
        train_df.groupBy("label", *MARGIN_WINDOWS).count(),
        low=F.min("label"),
        high=F.max("label"),
    )
    if label_range["low"] == label_range["high"]:
        return F.lit(float(label_range["low"] or 0))
    features = [
        F.tanh(F.col(name) / width)
        for name in MARGIN_WINDOWS
        for width in FEATURE_WIDTHS
    ]
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=UNBOUNDED_MAX_ITER
    )
    model = estimator.fit(
        example_counts.withColumn("features", array_to_vector(F.array(*features)))
    )
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_held_out_risk(examples: DataFrame, held_out: Column) -> DataFrame:
    """Predict ``risk`` for the ``held_out`` examples with a model trained on the rest."""
    risk = fit_risk_model(examples.filter(~held_out))
    return examples.filter(held_out).select("seq", "ip", "label", risk.alias("risk"))


def _margin(totals_col: str, rule: HealthRule) -> Column:
    strength_margin = F.expr(
        f"{rule.max_strength} - {totals_col}.strength / {totals_col}.readings / {FIXED_POINT_SCALE}"
    )
    noise_margin = F.expr(
        f"{totals_col}.noise / {totals_col}.readings / {FIXED_POINT_SCALE} - {rule.min_noise}"
    )
    clipped = F.greatest(
        F.lit(-MARGIN_RANGE),
        F.least(strength_margin, noise_margin, F.lit(MARGIN_RANGE)),
    )
    return F.ceil(clipped / MARGIN_STEP) * MARGIN_STEP
