"""Command line: ``python -m channelmix <command> --inputs FOLDER --out FOLDER``.

Commands:
  report   run the attribution job and publish the nine tables under --out
  files    the same from delivered files: --orders, --inventory, --ads, --workbooks
  limits   regenerate the liquidation rule table (--start, --end) at --out
  refresh  refresh the summary table stored by year at --out
"""

from __future__ import annotations

import argparse

from channelmix.operators.liquidation import generate_limits
from channelmix.plans.attribution_job import AttributionJob
from channelmix.plans.file_run import inputs_from_files
from channelmix.plans.inputs import Inputs
from channelmix.plans.publish import publish_limits, refresh_summary_by_year, run_reports
from channelmix.session import build_session
from channelmix.sources.tables import load_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="channelmix", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["report", "files", "limits", "refresh"])
    parser.add_argument("--inputs", help="folder holding <table>.parquet for the nine inputs")
    parser.add_argument("--orders", help="path or pattern of the order exports (.csv)")
    parser.add_argument("--inventory", help="path or pattern of the inventory reports (.csv)")
    parser.add_argument("--ads", help="path or pattern of the daily ad-order workbooks (.xlsx)")
    parser.add_argument("--workbooks", help="path or pattern of the workbooks with the six input tabs (.xlsx)")
    parser.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--positional", action="store_true", help="smooth shares by row position across markets")
    parser.add_argument("--start", default="2017-01-01")
    parser.add_argument("--end", default="2020-01-31")
    args = parser.parse_args(argv)
    files = (args.orders, args.ads, args.inventory, args.workbooks)
    if not (all(files) if args.command == "files" else args.inputs):
        parser.error("files needs --orders, --inventory, --ads and --workbooks; the other commands need --inputs")

    spark = build_session(master=args.master)
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(f"{args.out.rstrip('/')}/_checkpoints")
    if args.command == "report":
        run_reports(spark, Inputs.load(spark, args.inputs), args.out, positional=args.positional).show(truncate=False)
    elif args.command == "files":
        run_reports(spark, inputs_from_files(spark, *files), args.out, positional=args.positional).show(truncate=False)
    elif args.command == "limits":
        limits = generate_limits(load_table(spark, args.inputs, "sku_products"), args.start, args.end)
        print(publish_limits(limits, args.out.rstrip("/")).count(), "rules written")
    else:
        job = AttributionJob(Inputs.load(spark, args.inputs), positional=args.positional)
        years = refresh_summary_by_year(spark, job.sales_summary, f"{args.out.rstrip('/')}/summary")
        print("years rewritten:", years)


if __name__ == "__main__":
    main()
