"""Which written tables may be broadcast."""

from __future__ import annotations

import pytest

from marketpulse.llm import storage


@pytest.mark.parametrize("max_rows, broadcast", [(1000, True), (999, False)])
def test_only_short_tables_are_broadcast(spark, max_rows, broadcast):
    # A thousand ids take a few kilobytes, so their file's size alone would always let them be broadcast.
    dropped = storage.sized(storage.stored(spark.range(1000), "ids"), max_rows)
    left = spark.range(1500).join(dropped, "id", "left_anti")
    assert left.count() == 500
    assert ("BroadcastHashJoin" in left._jdf.queryExecution().executedPlan().toString()) == broadcast
