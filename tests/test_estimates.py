"""Check that approximate query results are within tolerance of the exact results."""

import pytest

from sirenlake.operators.sketches import distinct_profile
from sirenlake.plans.geography.queries import (
    approx_frequent_locations,
    approx_location_rollup,
)
from sirenlake.plans.quality.queries import approx_distinct_profile
from sirenlake.plans.reports.queries import approx_response_percentiles
from sirenlake.schema import INCIDENT_COLUMNS


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_count_is_zero_for_empty_and_blank_columns(spark, empty_tables):
    assert sorted(approx_distinct_profile(spark, empty_tables).collect()) == sorted(
        (name, 0, 0) for name in INCIDENT_COLUMNS
    )
    df = spark.range(200_000).selectExpr("id", "' ' AS spaces")
    assert sorted(distinct_profile(df).collect()) == [
        ("id", 200_000, about(200_000)),
        ("spaces", 0, 0),
    ]
