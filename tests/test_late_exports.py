"""Refreshing a summary after late order exports."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from channelmix.functions import order_date_to_date
from channelmix.plans.attribution_job import AttributionJob
from channelmix.plans.inputs import Inputs
from channelmix.plans.late_exports import SUMMARY_KEY, publish_first, recompute, refresh_with
from channelmix.plans.publish import read_summary_by_year
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_with_late_lines_equals_a_full_run(spark, folder):
    inputs = Inputs.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    # A few lines of one spring arrive late; all others are known.
    sold = order_date_to_date("order_date")
    late = (F.crc32(F.col("order_item_id").cast("string").cast("binary")) % 3 == 0) & (sold >= "2019-02-10") & (sold < "2019-04-20")
    table = f"{tempfile.mkdtemp(prefix='late-')}/summary"
    publish_first(AttributionJob(replace(inputs, order_lines=inputs.order_lines.where(~late))), table)
    job = AttributionJob(inputs)
    arrived = inputs.order_lines.where(late)
    assert refresh_with(job, arrived, table) == [2019]
    assert_same_rows(read_summary_by_year(spark, table), job.sales_summary.toPandas())
    assert refresh_with(job, arrived, table) == []
    assert refresh_with(job, arrived.limit(0), table) == []


def test_only_affected_months_are_recomputed(spark, sf_small):
    inputs = Inputs.load(spark, sf_small)
    job = AttributionJob(inputs)
    group = job.monthly_net_sales.where("year = 2019 and month = 'May'").orderBy("sku").first()
    listing = inputs.asin_sku_map.where(F.col("sku") == group.sku).first().asin
    late = inputs.order_lines.where((F.col("asin") == listing) & order_date_to_date("order_date").between("2019-05-01", "2019-05-31"))
    changes = recompute(job, late, job.monthly_net_sales)
    keys = {tuple(r) for r in changes.keys.collect()}
    brands = {r.sku: (r.brand, r.product_group) for r in job.product_lookup.collect()}
    skus = {r.sku for r in inputs.asin_sku_map.where(F.col("asin") == listing).collect()}
    assert {k[0] for k in keys if k[4] == "Liquidations"} == skus
    assert {brands[k[0]] for k in keys if k[4] == "PPC"} == {brands[s] for s in skus if None not in brands.get(s, (None,))}
    assert {(k[2], k[3]) for k in keys if k[4] == "Liquidations"} == {(2019, "May")}
    whole = job.sales_summary.join(changes.keys, list(SUMMARY_KEY), "left_semi")
    assert_same_rows(changes.rows.select(*whole.columns), whole.toPandas())
    assert 0 < len(keys) < job.sales_summary.count() / 10
