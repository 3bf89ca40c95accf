"""Plan shape: the batch jobs stay in the JVM, never pair rows without a
key, partition every window, prune columns at the scan and combine map-side
before shuffling order lines."""

import re

import pytest

from channelmix.plans.attribution_job import AttributionJob
from channelmix.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def job(spark, sf_small):
    return AttributionJob(Inputs.load(spark, sf_small), reuse=False)


@pytest.mark.parametrize(
    "name",
    ["sales_summary", "sales_summary_positional", "total_daily_sales", "ppc_report", "data_quality_counts"],
)
def test_no_python_and_no_pairing(job, name):
    if name == "sales_summary_positional":
        plan = _plan(AttributionJob(job.inputs, positional=True, reuse=False).sales_summary)
    else:
        plan = _plan(getattr(job, name))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    for window in re.findall(r"Window \[.*", plan):
        assert "], [], [" not in window, window


def test_order_scan_is_pruned(job):
    plan = _plan(job.parsed_orders)
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "price#" in columns
    assert "product_name" not in columns and "order_id#" not in columns and "exported_at" not in columns


def test_order_lines_combined_before_shuffle(job):
    """Lines are mapped, then partly summed, then shuffled, in that order."""
    plan = _plan(job.daily_totals)
    partial, shuffle = re.search(r"HashAggregate\(.*partial_sum", plan), re.search(r"Exchange hashpartitioning\(sku", plan)
    assert shuffle and partial and shuffle.start() < partial.start()
    assert plan.count("FileScan parquet") == 3  # order lines, listing map, rules
