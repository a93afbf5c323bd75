"""Report jobs over the stored tables.

Each job takes a session and the folder that holds the tables as
``{name}.parquet`` and returns the report as a lazy DataFrame, so the caller
decides whether to show, write or stream it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rigledger.operators import accounts, energy, mining
from rigledger.plans.incremental import export_report_by_month as export_by_month
from rigledger.sources.storage import work_dir
from rigledger.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def daily_power_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.daily_power_stats(_t(spark, tables_dir, "power_readings"))


def daily_energy_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.daily_energy_cost(_t(spark, tables_dir, "power_readings"))


def fleet_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.fleet_daily_energy(_t(spark, tables_dir, "power_readings"))


def device_monthly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.device_monthly_energy(_t(spark, tables_dir, "power_readings"))


def monthly_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.monthly_cost_estimate(_t(spark, tables_dir, "power_readings"))


def daily_power_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.daily_power_report(_t(spark, tables_dir, "named_readings"))


def hourly_power_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.hourly_power_profile(_t(spark, tables_dir, "power_readings"))


def top_cost_devices_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.top_cost_devices_monthly(_t(spark, tables_dir, "power_readings"))


def latest_reading_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.latest_reading_per_device(_t(spark, tables_dir, "power_readings"))


def daily_payout_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.daily_payout_totals(_t(spark, tables_dir, "payouts"))


def priced_daily_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.priced_daily_payouts(
        _t(spark, tables_dir, "payouts"), _t(spark, tables_dir, "price_snapshots")
    )


def daily_mining_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.daily_mining_report(
        _t(spark, tables_dir, "power_readings"),
        _t(spark, tables_dir, "payouts"),
        _t(spark, tables_dir, "price_snapshots"),
        _t(spark, tables_dir, "devices"),
    )


def daily_mining_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.daily_mining_margin(
        _t(spark, tables_dir, "power_readings"),
        _t(spark, tables_dir, "payouts"),
        _t(spark, tables_dir, "price_snapshots"),
    )


def device_monthly_mining_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.device_monthly_mining_summary(
        _t(spark, tables_dir, "power_readings"),
        _t(spark, tables_dir, "payouts"),
        _t(spark, tables_dir, "price_snapshots"),
    )


def device_breakeven_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.device_breakeven_price(
        _t(spark, tables_dir, "power_readings"), _t(spark, tables_dir, "payouts")
    )


def carry_forward_daily_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.carry_forward_daily_price(_t(spark, tables_dir, "price_snapshots"))


def unknown_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.unknown_devices(
        _t(spark, tables_dir, "power_readings"),
        _t(spark, tables_dir, "payouts"),
        _t(spark, tables_dir, "devices"),
    )


def mining_report_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.mining_report_coverage(daily_mining_report(spark, tables_dir))


def export_report_by_month(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the daily mining report partitioned by year and month; return the folder read back."""
    target = root or work_dir(spark, f"exports/daily_mining_report/{uuid.uuid4().hex[:12]}")
    return export_by_month(daily_mining_report(spark, tables_dir), target)


def pool_monthly_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.pool_monthly_payouts(_t(spark, tables_dir, "payouts"), _t(spark, tables_dir, "price_snapshots"))


def device_energy_anomalies_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.device_energy_anomalies_daily(_t(spark, tables_dir, "power_readings"))


def site_monthly_electricity_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("power_readings", "device_sites", "site_tariffs")
    return accounts.site_monthly_electricity_bills(*(_t(spark, tables_dir, name) for name in names))


def recover_payout_rigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.recover_payout_rigs(_t(spark, tables_dir, "payouts"))
