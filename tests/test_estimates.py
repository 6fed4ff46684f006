"""Validate approximate aggregates against exact results, and models against held-out data or NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from routehealth.models.forecast import (
    MARGIN_WINDOWS,
    build_forecast_examples,
    predict_held_out_risk,
)
from routehealth.models.latency import predict_latency, fit_latency_model
from routehealth.models.profiles import (
    PROFILE_COLUMNS,
    score_anomalies,
    cluster_profiles,
)
from routehealth.operators.modems import get_latest_polls
from routehealth.operators.telemetry import parse_telemetry
from routehealth.plans import inputs, plant, telemetry, traces
from routehealth.plans.definitions import expand_shared_terms
from tests.compare import assert_same_rows, run_duckdb_query
from tests.helpers import make_df, messages, make_payload, tuples

COMPLETE_PROFILE_PREDICATE = " AND ".join(
    f"{name} IS NOT NULL" for name in PROFILE_COLUMNS
)


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return run_duckdb_query(data_dir, expand_shared_terms(sql))


def test_approx_device_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """SELECT isp, date_trunc('minute', sent_at) AS minute_start, count(*) AS readings,
            count(DISTINCT ip) AS devices
        FROM readings WHERE sent_at IS NOT NULL GROUP BY isp, ROLLUP (minute_start)""",
    ).to_pylist()
    result = telemetry.approx_active_devices(spark, data_dir)
    estimates = {row[:3]: row[3] for row in tuples(result)}
    expected = {
        (row["isp"], row["minute_start"], row["readings"]): row["devices"]
        for row in exact_rows
    }
    assert estimates == pytest.approx(expected, rel=0.05)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """SELECT isp, list(rtt_ms ORDER BY rtt_ms) FROM logged_hops
        WHERE rtt_ms IS NOT NULL GROUP BY isp"""
    rtts_by_isp = dict(zip(*run_exact_query(data_dir, sql).to_pydict().values()))
    for isp, n, *estimates in tuples(
        traces.approx_latency_percentiles(spark, data_dir)
    ):
        values = rtts_by_isp.pop(isp)
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            low = math.floor((quantile - 0.005) * n)
            high = math.ceil((quantile + 0.005) * n)
            assert values[max(low - 1, 0)] <= estimate <= values[min(high, n - 1)]
    assert not rtts_by_isp


def test_forecast_outperforms_base_rate_on_held_out_devices(spark, data_dir):
    examples_sql = """SELECT seq, ip, max(flag) OVER later AS label FROM flagged
        WINDOW later AS (PARTITION BY ip ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
        QUALIFY flag = 0 AND count(*) OVER later = 3 AND ip[-1] {} ('0', '1', '2')"""
    forecast = telemetry.unhealthy_forecast(spark, data_dir).toArrow()
    assert_same_rows(
        forecast.drop_columns("risk"),
        run_exact_query(data_dir, examples_sql.format("IN")),
    )
    base_rate = (
        run_exact_query(data_dir, examples_sql.format("NOT IN"))["label"]
        .to_numpy()
        .mean()
    )
    labels = forecast["label"].to_numpy()
    risks = forecast["risk"].to_numpy()
    assert 0 <= risks.min() and risks.max() <= 1
    assert np.mean((risks - labels) ** 2) < 0.85 * np.mean((base_rate - labels) ** 2)


def test_forecast_features_do_not_leak_future_readings(spark):
    signals_by_ip = {
        "steady": [(50, 50)] * 4,
        "failing": [(50, 50), (0, 99), (0, 99), (0, 99)],
    }
    messages_df = messages(
        spark,
        [
            make_payload(ip, *signals)
            for ip in signals_by_ip
            for signals in signals_by_ip[ip]
        ],
    )
    examples_df = build_forecast_examples(parse_telemetry(messages_df, "drop"))
    failing, steady = tuples(examples_df, "ip", "label", *MARGIN_WINDOWS)
    assert (failing[1], steady[1]) == (1, 0) and failing[2:] == steady[2:]
    assert tuples(
        predict_held_out_risk(examples_df, F.col("ip") == "failing"), "risk"
    ) == [(0.0,)]


def test_latency_model_outperforms_median_on_held_out_traces(spark, sample_dir):
    examples_sql = """SELECT trace_id, level, ip, rtt_ms FROM trace_hops
        WHERE rtt_ms IS NOT NULL AND iteration % 5 IS {} DISTINCT FROM 0"""
    result = traces.hop_latency_model(spark, sample_dir).toArrow()
    assert_same_rows(
        result.drop_columns("expected_ms"),
        run_exact_query(sample_dir, examples_sql.format("NOT")),
    )
    median = np.median(
        run_exact_query(sample_dir, examples_sql.format(""))["rtt_ms"].to_numpy()
    )
    measured = result["rtt_ms"].to_numpy()
    predicted = result["expected_ms"].to_numpy()
    assert np.abs(measured - predicted).mean() < 0.5 * np.abs(measured - median).mean()


def test_latency_model_falls_back_to_coarser_groups(spark):
    def make_hops(*rows):
        schema = "trace_id int, level int, collector_id int, ip string, country string, rtt_ms int"
        return make_df(spark, rows, schema).withColumn(
            "host", F.col("trace_id").cast("string")
        )

    train_df = make_hops(
        (0, 1, 1, "a", "L", 5), (0, 2, 1, "b", "M", 9), (0, 3, 1, "c", "N", 50)
    )
    hops_df = make_hops(
        (1, 1, 1, "c", "", 0),
        (2, 3, 1, "x", "L", 0),
        (3, 3, 2, "x", "", 0),
        (4, 8, 2, "x", "", 0),
    )
    predictions_df = predict_latency(hops_df, fit_latency_model(train_df))
    assert tuples(predictions_df, "trace_id", "expected_ms") == [
        (1, 50),
        (2, 5),
        (3, 50),
        (4, 9),
    ]
    default_predictions_df = predict_latency(
        hops_df, fit_latency_model(train_df.limit(0))
    )
    assert tuples(default_predictions_df, "expected_ms") == [(0.0,)] * 4


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    polls = run_exact_query(data_dir, f"FROM polls WHERE {COMPLETE_PROFILE_PREDICATE}")
    features = np.column_stack([polls[name] for name in PROFILE_COLUMNS])
    centred = features - features.mean(axis=0)
    inverse_cov = np.linalg.inv(
        np.cov(features.T, bias=True) + 0.001 * np.eye(len(PROFILE_COLUMNS))
    )
    scores = np.einsum("ij,jk,ik->i", centred, inverse_cov, centred)
    expected = polls.select(["equip_addr", "polled_at"]).append_column(
        "score", [scores]
    )
    assert_same_rows(plant.modem_anomaly_scores(spark, data_dir).toArrow(), expected)


def test_clusters_converge_with_lower_inertia_than_snr_quartiles(spark, data_dir):
    modems = run_exact_query(
        data_dir, f"FROM latest_polls WHERE {COMPLETE_PROFILE_PREDICATE}"
    ).sort_by("equip_addr")
    result = (
        plant.modem_profile_clusters(spark, data_dir).toArrow().sort_by("equip_addr")
    )
    assert result["equip_addr"].equals(modems["equip_addr"])
    features = np.column_stack([modems[name] for name in PROFILE_COLUMNS])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result["cluster"].to_numpy()
    distances = result["distance"].to_numpy()

    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.99
    snr_quartiles = np.array_split(points[np.argsort(points[:, 0], kind="stable")], 4)
    baseline_inertia = sum(
        np.sum((quartile - quartile.mean(axis=0)) ** 2) for quartile in snr_quartiles
    )
    assert np.sum(distances**2) < 0.9 * baseline_inertia


@pytest.mark.parametrize("modems", [0, 1, 4, 5])
def test_cluster_count_is_capped_by_modem_count(spark, sample_dir, modems):
    polls_df = get_latest_polls(inputs.modem_readings(spark, sample_dir)).dropna()
    result = cluster_profiles(polls_df.orderBy("equip_addr").limit(modems))
    assert {cluster for cluster, in tuples(result, "cluster")} == set(
        range(min(modems, 4))
    )


def test_models_handle_zero_variance_features(spark, awkward_dir):
    constant_df = inputs.modem_readings(spark, awkward_dir).withColumns(
        dict.fromkeys(PROFILE_COLUMNS, F.lit(0.1))
    )
    assert tuples(cluster_profiles(constant_df).drop("equip_addr").distinct()) == [
        (0, 0.0)
    ]
    assert score_anomalies(constant_df).agg(F.max("score")).first()[0] == pytest.approx(
        0
    )
