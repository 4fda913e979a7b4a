"""Post-build warehouse checks for key integrity and source freshness."""

import logging
from datetime import datetime

from farelens.operators import quality
from farelens.operators.summary import SUMMARY_KEY
from farelens.plans.marts import FEATURE_TABLE, SUMMARY_TABLE
from farelens.schema import KEY_COLUMN
from farelens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

KEY_TESTS_TABLE = "key_tests"
FRESHNESS_TABLE = "source_freshness"


def check_keys(warehouse: Warehouse) -> list[str]:
    """Test that the raw table and both marts have unique, non-null keys. Save all results and return the failed tests.

    The summary is only tested for uniqueness, because a null company or payment type is a valid group there.
    """
    tables = {
        "raw_taxi_trips": (warehouse.raw_trips().read(), [KEY_COLUMN]),
        FEATURE_TABLE: (warehouse.table(FEATURE_TABLE).read(), [KEY_COLUMN]),
        SUMMARY_TABLE: (warehouse.table(SUMMARY_TABLE).read(), SUMMARY_KEY),
    }
    test_results = quality.key_tests(tables).filter(
        f"table_name <> '{SUMMARY_TABLE}' OR test_name = 'unique'"
    )
    failed_tests = (
        warehouse.table(KEY_TESTS_TABLE)
        .replace(test_results)
        .filter("NOT passed")
        .collect()
    )
    return sorted(
        f"{test.table_name} {test.test_name} ({test.failures})" for test in failed_tests
    )


def check_freshness(warehouse: Warehouse, as_of: datetime) -> str:
    """Save the age of the latest raw trip, overall and per company, and return the table-level verdict."""
    freshness = warehouse.table(FRESHNESS_TABLE).replace(
        quality.evaluate_freshness(warehouse.raw_trips().read(), as_of)
    )
    overall = freshness.filter("grain = 'table'").first()
    log.info("The newest trip started at %s: %s", overall.newest_start, overall.verdict)
    return overall.verdict
