"""Predicts the expected round-trip time at a trace hop.

The model is a lookup table of medians, which are robust to occasional very slow responses. Each
hop uses the median of its most specific context seen in training.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.operators.joins import skew_join

# Grouping keys, ordered from most specific to most general.
CONTEXT_KEYS = (
    ("collector_id", "host", "ip"),
    ("collector_id", "ip"),
    ("collector_id", "country"),
    ("level",),
    (),
)


def fit_latency_model(hops: DataFrame) -> DataFrame:
    """Return the median ``rtt_ms`` per context of geolocated trace hops."""
    median = F.percentile_approx("rtt_ms", 0.5, 200)
    return (
        _explode_contexts(hops)
        .groupBy("generality", "context")
        .agg(median.alias("median_ms"))
    )


def predict_latency(hops: DataFrame, model: DataFrame) -> DataFrame:
    """Return each hop with its ``expected_ms``, which defaults to 0 if the model is empty."""
    matched_generality = F.when(F.isnotnull("median_ms"), F.col("generality"))
    return (
        skew_join(_explode_contexts(hops), model, ["generality", "context"], "left")
        .groupBy("trace_id", "level", "ip", "rtt_ms")
        .agg(
            F.coalesce(F.min_by("median_ms", matched_generality), F.lit(0.0)).alias(
                "expected_ms"
            )
        )
    )


def _explode_contexts(hops: DataFrame) -> DataFrame:
    context_hashes = [F.xxhash64(F.lit(0), *columns) for columns in CONTEXT_KEYS]
    return hops.select(
        "*", F.posexplode(F.array(*context_hashes)).alias("generality", "context")
    )
