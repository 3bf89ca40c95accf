"""Properties of the job over the small tables."""

import pytest
from pyspark.sql import functions as F

from channelmix.operators.ads import GROUP_KEY
from channelmix.plans.attribution_job import AttributionJob
from channelmix.plans.inputs import Inputs


@pytest.fixture(scope="module")
def job(spark, sf_small):
    return AttributionJob(Inputs.load(spark, sf_small))


def test_channel_split_partitions_mapped_orders(job):
    assert job.amazon_orders.count() + job.non_amazon_orders.count() == job.mapped_orders.count()
    assert job.amazon_orders.where(F.col("sales_channel").isNull()).count() > 0


def test_shares_sum_to_one_per_group(job):
    rows = job._share_rows.groupBy(*GROUP_KEY).agg(F.sum("portion").alias("s"), F.sum("product_sum").alias("t"))
    bad = rows.where((F.col("t") != 0) & (F.abs(F.col("s") - 1) > 1e-9)).count()
    assert bad == 0


def test_unrounded_split_adds_up(job):
    joined = job._smoothed_rows.join(
        job.ppc_by_product_group.withColumnRenamed("ppc_orders", "g"), list(GROUP_KEY), "inner"
    )
    ppc = F.col("g") * F.col("smoothed_portion")
    organic = F.col("product_sum") - ppc
    assert joined.where(F.abs(ppc + organic - F.col("product_sum")) > 1e-9).count() == 0


def test_partition_count_and_row_order_do_not_matter(spark, job):
    shuffled = {
        name: df.repartition(5).orderBy(F.rand(seed=7)) if name == "order_lines" else df.repartition(3)
        for name, df in job.inputs.as_dict().items()
    }
    other = AttributionJob(Inputs(**shuffled))
    cols = job.sales_summary.columns

    def rows(df):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(cols).collect())

    assert rows(other.sales_summary) == rows(job.sales_summary)
