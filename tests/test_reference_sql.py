"""Reports against their DuckDB twins over the sf0.01 tables."""

import pytest

from eventlake.plans import (
    zones,
)
from tests.oracle import duckdb_rows, reference_sql


def test_trusted_zone_matches_raw_zone(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    assert zones.trusted_accuracy_diff(spark, tables).count() == 0
    assert duckdb_rows(tables, reference_sql("trusted_accuracy_diff")) == []
