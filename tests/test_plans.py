"""Physical-plan properties that keep the jobs cheap at scale."""

import os

from dimforge.plans import history
from dimforge.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _docs(spark, data_dir):
    return tables.order_docs(spark, os.path.join(data_dir, "sf0.001"))


def test_customer_history_windows_are_split_by_time_bucket(spark, data_dir):
    plan = _plan(history.customer_scd2_history(_docs(spark, data_dir)))
    assert "_bucket" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
