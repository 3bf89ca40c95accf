"""Publishing: runs become visible only when complete, and the summary stored
by year rewrites only changed years."""

import tempfile

import pytest
from pyspark.sql import functions as F

from channelmix.plans import publish
from channelmix.plans.publish import publish_tables, read_published, read_summary_by_year, refresh_summary_by_year
from channelmix.plans.queries import sales_summary
from channelmix.storage import job_folder
from tests.compare import assert_same_rows


def test_failed_run_keeps_previous_version(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    first = spark.range(3).withColumnRenamed("id", "v")
    counts = {r.table_name: r.row_count for r in publish_tables(spark, {"t": first}, out).collect()}
    assert counts == {"t": 3}
    broken = spark.range(5).select(F.raise_error(F.lit("made-up failure")).alias("v"))
    with pytest.raises(Exception):
        publish_tables(spark, {"t": spark.range(4).withColumnRenamed("id", "v"), "u": broken}, out)
    assert read_published(spark, out, "t").count() == 3


def test_refresh_rewrites_changed_years_only(spark, sf_small):
    table = f"{tempfile.mkdtemp(prefix='refresh-')}/summary"
    summary = sales_summary(spark, sf_small)
    years = refresh_summary_by_year(spark, summary, table)
    assert years == sorted(r.year for r in summary.select("year").distinct().collect())
    assert_same_rows(read_summary_by_year(spark, table), summary.toPandas())
    # Sums in another order differ in their last bits; that is no change.
    shifted = summary.repartition(7).withColumn("revenue", F.col("revenue") * (1 + 2e-16))
    assert refresh_summary_by_year(spark, shifted, table) == []
    more = F.when(F.col("year") == 2019, F.col("sales_qty") + 1).otherwise(F.col("sales_qty"))
    changed = summary.withColumn("sales_qty", more)
    assert refresh_summary_by_year(spark, changed, table) == [2019]
    assert_same_rows(read_summary_by_year(spark, table), changed.toPandas())


def test_refresh_drops_years_that_left_the_inputs(spark, sf_small):
    table = f"{tempfile.mkdtemp(prefix='refresh-')}/summary"
    summary = sales_summary(spark, sf_small)
    refresh_summary_by_year(spark, summary, table)
    assert refresh_summary_by_year(spark, summary.where("year < 2020"), table) == [2020]
    assert_same_rows(read_summary_by_year(spark, table), summary.where("year < 2020").toPandas())
    assert len(refresh_summary_by_year(spark, summary.limit(0), table)) == 3
    assert read_summary_by_year(spark, table).count() == 0


def test_stopped_refresh_changes_nothing(spark, sf_small, monkeypatch):
    table = f"{tempfile.mkdtemp(prefix='refresh-')}/summary"
    summary = sales_summary(spark, sf_small)
    refresh_summary_by_year(spark, summary, table)

    read_versions, calls = publish._year_versions, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:  # the new rows are written, the manifest is not
            raise RuntimeError("made-up stop")
        return read_versions(*args)

    with monkeypatch.context() as patched:
        patched.setattr(publish, "_year_versions", stop)
        with pytest.raises(RuntimeError):
            refresh_summary_by_year(spark, summary.where("year = 2018"), table)
    assert read_summary_by_year(spark, table).count() == summary.count()


def test_outputs_of_folders_with_one_name_are_apart(spark):
    assert job_folder(spark, "limits", "/a/exports") != job_folder(spark, "limits", "/b/exports")
    assert job_folder(spark, "limits", "/a/exports/") == job_folder(spark, "limits", "/a/exports")
