"""Tests that every deterministic query matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from farelens.queries import Query, all_queries
from tests import plain_forest
from tests.building import configured, trip, write_tables
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()

# These queries are randomized or approximate, so tests check their properties instead of exact results.
NONDETERMINISTIC_QUERIES = {
    "approx_active_taxis",
    "approx_anomaly_threshold",
    "approx_measure_quantiles",
    "company_anomaly_models",
    "detect_anomalies",
    "feature_importance",
    "fit_isolation_forest",
    "full_refresh",
    "monthly_retrain_backtest",
    "retrain_and_register",
    "sample_trips",
    "score_with_registered_model",
    "train_and_explain",
}
DETERMINISTIC_QUERIES = [
    name for name in QUERIES if name not in NONDETERMINISTIC_QUERIES
]


def statement(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def check(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(statement(QUERIES[name]), data_dir)
    )


def test_every_deterministic_query_has_reference_sql():
    assert {
        name for name, query in QUERIES.items() if statement(query) is None
    } == NONDETERMINISTIC_QUERIES


@pytest.fixture(scope="module")
def batch_checks(request, spark):
    """Run the selected batch query checks in a thread pool, since small queries leave most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_batch_query
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["name"], case["folder"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["city_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "name", [name for name in DETERMINISTIC_QUERIES if not name.startswith("stream_")]
)
def test_batch_query(batch_checks, name, folder):
    batch_checks[name, folder].result()


@pytest.mark.parametrize("folder", ["city_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "name", [name for name in DETERMINISTIC_QUERIES if name.startswith("stream_")]
)
def test_streaming_query(spark, request, name, folder):
    check(spark, name, request.getfixturevalue(folder))


@pytest.mark.parametrize(
    "name",
    ["anomaly_features", "label_anomalies", "load_batch_files", "stream_batch_files"],
)
def test_query_with_more_input_partitions(spark, awkward_dir, name):
    with configured(spark, "spark.sql.files.openCostInBytes", "1"):
        check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "stored",
    [
        [],
        [trip("a")],
        [
            trip(key, fare=0.1, trip_miles=miles)
            for key, miles in zip("abc", (1.0, 2.0, 4.0))
        ],
    ],
    ids=["no trips", "one trip", "constant fare"],
)
@pytest.mark.parametrize(
    "name",
    [
        "global_stats",
        "anomaly_features",
        "iterative_zscore_clipping",
        "anomaly_thresholds",
        "anomaly_rate",
        "planted_fraud_recall",
    ],
)
def test_query_with_no_scorable_trips(spark, tmp_path, stored, name):
    nodes = plain_forest.trees_to_rows(
        [{1: (0, 0.0, 256), 2: (-1, 0.0, 255), 3: (-1, 0.0, 1)}]
    )
    check(
        spark, name, write_tables(tmp_path, raw_taxi_trips=stored, forest_nodes=nodes)
    )
