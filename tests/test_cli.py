"""The command line lists the reports and writes one."""

from __future__ import annotations

import os

from rigledger.__main__ import main
from rigledger.sources.files import read_csv_text, write_csv


def test_run_writes_parquet(spark, sf_tiny, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    assert main(["run", "daily_power_stats", "--tables", sf_tiny, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["day", "device_id"] and written.count() > 0


def test_run_drops_columns_and_sorts(spark, sf_tiny, scratch_dir):
    out = os.path.join(scratch_dir, "sorted")
    assert main(["run", "daily_payout_totals", "--tables", sf_tiny, "--out", out, "--format", "csv", "--sort-by-day", "--drop", "rig_id"]) == 0
    lines = []
    for part in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, part)) as fh:
            header, *rows = fh.read().splitlines()
            lines += rows
    assert "rig_id" not in header.split(",")
    days = [line.split(",")[header.split(",").index("day")] for line in lines]
    assert days == sorted(days) and len(set(days)) > 1


def test_ledger_files_by_path(spark, sf_tiny, scratch_dir):
    ledger, fills = os.path.join(scratch_dir, "ledger"), os.path.join(scratch_dir, "fills")
    rows = {}
    for name, path in (("ledger", ledger), ("fills", fills)):
        table = spark.read.parquet(os.path.join(sf_tiny, f"{name}.parquet"))
        rows[name] = table.count()
        write_csv(table, path)
    outs = {c: os.path.join(scratch_dir, c) for c in ("add-epochs", "normalize-fills", "merge-ledger")}
    assert main(["add-epochs", "--ledger", ledger, "--tz", "UTC", "--out", outs["add-epochs"]]) == 0
    assert main(["normalize-fills", "--fills", fills, "--out", outs["normalize-fills"]]) == 0
    assert main(["merge-ledger", "--ledger", ledger, "--fills", fills, "--out", outs["merge-ledger"]]) == 0
    found = {c: read_csv_text(spark, path).count() for c, path in outs.items()}
    assert found == {"add-epochs": rows["ledger"], "normalize-fills": rows["fills"], "merge-ledger": sum(rows.values())}


def test_mining_report_with_device_names_as_arguments(spark, scratch_dir):
    logs = os.path.join(scratch_dir, "logs", "A1")
    os.makedirs(logs)
    for number, ts in enumerate((1_640_995_200_000, 1_609_459_200_000)):
        with open(os.path.join(logs, f"A1-log-{number}.json"), "w") as fh:
            fh.write(f'[{{"ts": {ts}, "pw": "500"}}]')
    payouts, prices, out = (os.path.join(scratch_dir, name) for name in ("payouts.csv", "prices.csv", "report"))
    with open(payouts, "w") as fh:
        fh.write("Confirmed,Date,Type,Label,Address,Amount (QRV),Asset,ID,RIG_ID\n")
    with open(prices, "w") as fh:
        fh.write("snapped_at,price\n2021-01-01 00:00:00 UTC,2.5\n")
    files = ["--logs", os.path.dirname(logs), "--payouts", payouts, "--prices", prices, "--out", out]
    assert main(["mining-report", *files, "--device", "A1=Rig = one"]) == 0
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        rows = fh.read().splitlines()[1:]
    assert [r[:10] for r in rows] == ["2021-01-01", "2022-01-01"] and all("Rig = one" in r for r in rows)
