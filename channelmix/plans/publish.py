"""Publishing the attribution outputs.

``publish_tables`` writes each table of a run to its own versioned folder,
``<out>/runs/<run_id>/<table>``, and only after every table is written does
it add the run to the manifest at ``<out>/manifest``. Readers take the newest
run in the manifest, so a run that fails part-way is never seen and the
previous versions stay readable. Older runs are left in place for the
operator's retention policy.

``refresh_summary_by_year`` keeps a summary table stored by year and writes
only the years whose rows changed. Each refresh ends with one manifest that names
the version of every year, so readers see all of a refresh or nothing of it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from channelmix.operators import liquidation
from channelmix.operators.liquidation import generate_limits
from channelmix.plans.attribution_job import AttributionJob
from channelmix.plans.inputs import Inputs
from channelmix.schemas import SUMMARY_COLUMNS, SUMMARY_SCHEMA
from channelmix.sources.tables import load_table
from channelmix.storage import job_folder, new_run_id

#: Tables written at a time; their small last stages share the cluster.
WRITERS = 4

MANIFEST_SCHEMA = "table_name string, row_count bigint"


def _write_counted(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` (Parquet, or CSV with a header line) and return the rows
    written, counted by an observed metric of the same job (no second pass)."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return int(obs.get["rows"])


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], out: str, run_id: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write every table of one run, then record the run in the manifest.

    ``fmt`` is ``parquet`` or ``csv`` (with a header line, for spreadsheet
    users). Returns the run's manifest rows: ``table_name``, ``row_count``."""
    run_id = run_id or new_run_id()
    return spark.createDataFrame(_publish(spark, tables, out, run_id, fmt), MANIFEST_SCHEMA)


def _publish(spark: SparkSession, tables: dict[str, DataFrame], out: str, run_id: str, fmt: str = "parquet") -> list[tuple[str, int]]:
    def write(name: str) -> tuple[str, int]:
        return name, _write_counted(tables[name], f"{out}/runs/{run_id}/{name}", fmt)

    with ThreadPoolExecutor(WRITERS) as pool:
        counts = list(pool.map(write, tables))
    spark.createDataFrame(counts, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{out}/manifest/run_id={run_id}"
    )
    return counts


def publish_table(df: DataFrame, table: str, out: str) -> DataFrame:
    """Let ``df`` replace the published version of ``table``, and return it as
    written. The folder is known, so no manifest is read."""
    spark, run_id = df.sparkSession, new_run_id()
    _publish(spark, {table: df}, out, run_id)
    return spark.read.schema(df.schema).parquet(f"{out}/runs/{run_id}/{table}")


def latest_run(spark: SparkSession, out: str) -> str | None:
    """The newest complete run id, or None before the first run."""
    try:
        manifest = spark.read.parquet(f"{out}/manifest")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    row = manifest.agg(F.max(F.col("run_id").cast("string")).alias("run_id")).first()
    return row["run_id"] if row else None


def read_published(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table as of the newest complete run."""
    run_id = latest_run(spark, out)
    if run_id is None:
        raise FileNotFoundError(f"nothing published under {out}")
    return spark.read.parquet(f"{out}/runs/{run_id}/{table}")


def run_reports(spark: SparkSession, inputs: Inputs, out: str, positional: bool = False) -> DataFrame:
    """Run the whole attribution job and publish its nine tables.

    The job materializes the tables several outputs share (the reduced
    daily totals, monthly net sales, the reallocation, per-SKU stock-outs),
    so the order export is scanned once per run."""
    job = AttributionJob(inputs, positional=positional, reuse=True)
    return publish_tables(spark, job.published_tables(), out)


def report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Check all nine inputs, run the job over ``folder`` and publish the
    nine tables under the shared folder; one row per table written."""
    inputs = Inputs.load(spark, folder)
    return run_reports(spark, inputs, job_folder(spark, "reports", folder))


def _published(spark: SparkSession, folder: str, table: str, positional: bool = False) -> DataFrame:
    """Compute one table of :class:`AttributionJob` over ``folder``, let it
    replace its published version, and return it as published."""
    out = job_folder(spark, "positional" if positional else "tables", folder) + f"/{table}"
    job = AttributionJob(Inputs.load(spark, folder), positional=positional)
    return publish_table(getattr(job, table), table, out)


def daily_amazon_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "daily_amazon_report")


def daily_liquidation_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "daily_liquidation_report")


def daily_non_amazon_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "daily_non_amazon_report")


def total_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "total_daily_sales")


def ppc_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "ppc_report")


def organic_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "organic_report")


def sku_share_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "sku_share_report")


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "sales_summary")


def sales_summary_positional(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "sales_summary", positional=True)


def publish_limits(limits: DataFrame, out: str) -> DataFrame:
    """Replace the liquidation rule table published under ``out``. The
    previous rules stay in force until the new ones are complete."""
    return publish_table(limits, "price_rules", out)


def limit_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Regenerate the rule table from the product map for January 2017 to
    January 2020 and replace the published rule table with it."""
    limits = generate_limits(load_table(spark, folder, "sku_products"), "2017-01-01", "2020-01-31")
    return publish_limits(limits, job_folder(spark, "limits", folder))


def price_rules_from_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the rule table with rules from January 2017 to January 2020 that
    start from each SKU's own usual price."""
    inputs = Inputs.load(spark, folder)
    rules = generate_limits(inputs.sku_products, "2017-01-01", "2020-01-31")
    rules = liquidation.price_rules_from_sales(rules, AttributionJob(inputs).amazon_orders)
    return publish_limits(rules, job_folder(spark, "limits_from_sales", folder))


#: Columns that identify a summary row, and those compared with a tolerance.
SUMMARY_KEY = ("sku", "country", "year", "month", "sales_type")
SUMMARY_NUMBERS = ("sales_qty", "out_of_stock_days", "avg_sale_price", "revenue")


def _same(column: str):
    new, old = F.col(f"n.{column}"), F.col(f"o.{column}")
    if column not in SUMMARY_NUMBERS:
        return new.eqNullSafe(old)
    close = F.abs(new - old) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(new), F.abs(old))
    return F.coalesce(close, new.isNull() & old.isNull())


def changed_years(new: DataFrame, old: DataFrame) -> list[int]:
    """Years with summary rows that were added, removed or changed.

    Rows are matched by key, and numbers that differ only in their last bits
    count as equal, since sums depend on how the rows were partitioned."""
    marked = [df.withColumn("there", F.lit(True)).alias(name) for df, name in ((new, "n"), (old, "o"))]
    key = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in SUMMARY_KEY]
    same = F.coalesce(F.col("n.there") & F.col("o.there"), F.lit(False))
    for column in SUMMARY_COLUMNS:
        if column not in SUMMARY_KEY:
            same = same & _same(column)
    rows = marked[0].join(marked[1], key, "full_outer").where(~same)
    return sorted(r[0] for r in rows.select(F.coalesce("n.year", "o.year")).distinct().collect())


def _year_versions(spark: SparkSession, table: str) -> dict[int, str]:
    """The current version of each year of a stored summary."""
    run_id = latest_run(spark, table)
    if run_id is None:
        return {}
    rows = spark.read.parquet(f"{table}/manifest").where(F.col("run_id") == run_id).where("year is not null")
    return {r["year"]: r["version"] for r in rows.select("year", "version").collect()}


def read_summary_by_year(spark: SparkSession, table: str) -> DataFrame:
    """The summary as of the newest complete refresh; empty before the first."""
    found = spark.createDataFrame([], SUMMARY_SCHEMA)
    for year, version in sorted(_year_versions(spark, table).items()):
        rows = spark.read.parquet(f"{table}/versions/{version}/year={year}").withColumn("year", F.lit(year))
        found = found.unionByName(rows.select(*SUMMARY_COLUMNS))
    return found


def refresh_summary_by_year(spark: SparkSession, summary: DataFrame, table: str) -> list[int]:
    """Bring the summary stored by year at ``table`` up to ``summary``.
    Returns the years that changed, those that vanished included.

    The new rows go to folders of their own. A refresh that stops before its
    manifest is written changes nothing for readers."""
    run_id = new_run_id()
    staged_path = f"{table}/staged/{run_id}"
    summary.select(*SUMMARY_COLUMNS).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    years = changed_years(staged, read_summary_by_year(spark, table))
    if years:
        changed = staged.where(F.col("year").isin(years))
        changed.repartition("year").write.partitionBy("year").parquet(f"{table}/versions/{run_id}")
        present = {r["year"] for r in changed.select("year").distinct().collect()}
        versions = {y: v for y, v in _year_versions(spark, table).items() if y not in years}
        versions |= {y: run_id for y in present}
        rows = sorted(versions.items()) or [(None, None)]
        spark.createDataFrame(rows, "year int, version string").coalesce(1).write.parquet(f"{table}/manifest/run_id={run_id}")
    return years


def summary_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the published summary over ``folder``, stored by year, and
    return it as stored."""
    table = f"{job_folder(spark, 'summary_by_year', folder)}/summary"
    refresh_summary_by_year(spark, AttributionJob(Inputs.load(spark, folder)).sales_summary, table)
    return read_summary_by_year(spark, table)
