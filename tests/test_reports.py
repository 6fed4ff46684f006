"""Every report that has an SQL definition returns what that definition does."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from routehealth.plans.catalog import discover_reports
from routehealth.plans.definitions import list_sql_definitions, load_sql_definition
from tests.compare import assert_same_rows, run_duckdb_query
from tests.helpers import everything_is_skewed


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """The outcome of each selected report. They run side by side, as each is mostly waiting."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_report_matches_its_definition.__name__
    ]

    def run(name):
        return discover_reports()[name](spark, awkward_dir).toArrow()

    with everything_is_skewed(), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, name) for name in names}


@pytest.mark.parametrize("name", list_sql_definitions())
def test_report_matches_its_definition(results, awkward_dir, name):
    expected = run_duckdb_query(awkward_dir, load_sql_definition(name))
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "name", ["low_snr_counts", "model_counts_for_port_type", "device_view_first_rows"]
)
def test_ordered_report_keeps_its_order(spark, data_root, name):
    data_dir = str(data_root / "sf0.1")
    expected = run_duckdb_query(data_dir, load_sql_definition(name))
    assert (
        discover_reports()[name](spark, data_dir).toArrow().to_pylist()
        == expected.to_pylist()
    )


def test_parameters_are_values_and_never_sql(spark, awkward_dir):
    assert discover_reports()["model_counts_for_port_type"](
        spark, awkward_dir, "' or ''='"
    ).isEmpty()
    counts = discover_reports()["low_snr_counts"](spark, awkward_dir, bound=25)
    assert max(row.snr_db for row in counts.collect()) == 24


def test_every_report_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "reports.md").read_text()
    for name, report in discover_reports().items():
        assert f"| `{name}` | {report.__doc__} |" in guide
