"""Campaign upload parsing and uplift evaluation against DuckDB statements on sf0.01."""

from __future__ import annotations

import pytest

from custlens.plans import campaign as c


def test_incremental_hand_case(spark):
    # made-up top set from the definition: (t, y, value) = (1,1,10), (1,1,30), (0,1,10), (0,0,50)
    rows = spark.createDataFrame(
        [("a", 1, 1, 10.0, 4.0), ("b", 1, 1, 30.0, 3.0), ("c", 0, 1, 10.0, 2.0), ("d", 0, 0, 50.0, 1.0)],
        "customer_ref string, treatment int, converted int, value double, uplift double")
    got = c.incremental_at_k(rows, [1.0]).collect()[0]
    assert got["size"] == 4 and abs(got["incr_conversions"] - 2.0) < 1e-12
    assert abs(got["incr_revenue"] - 60.0) < 1e-12
