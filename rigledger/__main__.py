"""Command line: run one report over stored tables and write the result.

    python -m rigledger list
    python -m rigledger run daily_energy_cost --tables /data/tables --out /reports/cost --format csv
    spark-submit --py-files rigledger.zip rigledger/__main__.py run daily_mining_report \
        --tables /data/tables --out /reports/daily
    python -m rigledger mining-report --logs /landing/logs --payouts /landing/payouts.csv \
        --prices /landing/prices.csv --devices /landing/devices.csv --tz Europe/Berlin --out /reports/daily
    python -m rigledger add-epochs --ledger /landing/ledger.csv --out /ledger/with-epochs
    python -m rigledger normalize-fills --fills /landing/fills.csv --out /ledger/fills
    python -m rigledger merge-ledger --ledger /landing/ledger.csv --fills /landing/fills.csv --out /ledger/all

``run`` reads the tables named ``{name}.parquet`` under ``--tables`` and
writes the report to ``--out`` (Parquet by default, or headed CSV), replacing
what the folder held.  The other commands read exported files and write headed CSV.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rigledger.operators.tables import sort_by_day, transform_chain
from rigledger.plans import analytics_jobs, file_jobs, ledger_jobs, quality_jobs, reports
from rigledger.sources.files import read_csv_text, write_csv
from rigledger.sources.tables import device_lookup


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the form ``(spark, tables_dir) -> DataFrame``, by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (reports, ledger_jobs, quality_jobs, analytics_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def _id_and_name(text: str) -> tuple[str, str]:
    """The two sides of ``ID=NAME``; the name may hold further equals signs."""
    device_id, equals, name = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form ID=NAME")
    return device_id, name


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rigledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports that can be run")
    run = sub.add_parser("run", help="run one report and write it")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding the tables as {name}.parquet")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--drop", action="append", default=[], metavar="COLUMN", help="leave out a column (repeatable)")
    run.add_argument("--sort-by-day", action="store_true", help="write the rows in order of their column day")
    report = sub.add_parser("mining-report", help="daily mining report from log files and CSV exports, as one CSV file")
    report.add_argument("--logs", required=True, help="root of the tree of JSON power logs")
    report.add_argument("--payouts", required=True, help="wallet export (CSV)")
    report.add_argument("--prices", required=True, help="daily price export (CSV)")
    names = report.add_mutually_exclusive_group(required=True)
    names.add_argument("--devices", help="device names (CSV with the columns id and name)")
    names.add_argument("--device", action="append", type=_id_and_name, metavar="ID=NAME", help="name of one device (repeatable)")
    report.add_argument("--out", required=True, help="output folder (replaced)")
    report.add_argument("--tz", default="UTC", help="time zone of the readings' days, such as Europe/Berlin")
    epochs = sub.add_parser("add-epochs", help="set the epoch seconds of a ledger's entries from their dates")
    fills = sub.add_parser("normalize-fills", help="add the ledger's columns to an export of exchange fills")
    merge = sub.add_parser("merge-ledger", help="append exchange fills to a ledger")
    for command in (epochs, merge):
        command.add_argument("--ledger", required=True, help="hand-kept ledger (CSV)")
    for command in (fills, merge):
        command.add_argument("--fills", required=True, help="fill export of the exchange (CSV)")
    for command in (epochs, fills, merge):
        command.add_argument("--out", required=True, help="output folder (replaced)")
    epochs.add_argument("--tz", default="UTC", help="time zone of the ledger's dates")
    args = parser.parse_args(argv)

    if args.command == "mining-report":
        spark = SparkSession.builder.appName("rigledger mining-report").getOrCreate()
        devices = device_lookup(spark, args.device) if args.device else read_csv_text(spark, args.devices, ["id", "name"])
        file_jobs.daily_mining_report_job(spark, args.logs, args.payouts, args.prices, devices, args.out, tz=args.tz)
        return 0
    if args.command in ("add-epochs", "normalize-fills", "merge-ledger"):
        spark = SparkSession.builder.appName(f"rigledger {args.command}").getOrCreate()
        if args.command == "add-epochs":
            file_jobs.ledger_add_epoch_job(spark, args.ledger, args.out, args.tz)
        elif args.command == "normalize-fills":
            file_jobs.normalize_fills_job(spark, args.fills, args.out)
        else:
            file_jobs.merge_csv_files_job(spark, args.ledger, args.fills, args.out)
        return 0

    jobs = available_reports()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.report not in jobs:
        parser.error(f"unknown report {args.report!r}; see 'list'")
    spark = SparkSession.builder.appName(f"rigledger {args.report}").getOrCreate()
    steps = [sort_by_day] if args.sort_by_day else []
    result = transform_chain(jobs[args.report](spark, args.tables), steps, args.drop)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
