"""Timeline, approximate, graph and model jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigledger.operators import approx, dispatch, graph, journeys, levels, models, neighbours, timeline
from rigledger.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "power_readings")


def power_offline_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.power_offline_gaps(_readings(spark, tables_dir))


def time_weighted_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.time_weighted_daily_energy(_readings(spark, tables_dir))


def approx_daily_watts_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_watts_quantiles(_readings(spark, tables_dir))


def approx_active_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_devices_daily(_readings(spark, tables_dir))


def sampled_monthly_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sampled_monthly_cost_estimate(_readings(spark, tables_dir))


def approx_top_payout_rigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_payout_rigs(read_table(spark, tables_dir, "payouts"))


def wallet_rig_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.wallet_rig_groups(read_table(spark, tables_dir, "payouts"))


def device_power_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.device_power_states(_readings(spark, tables_dir))


def monthly_energy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_energy_forecast(_readings(spark, tables_dir))


def payout_energy_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.payout_energy_regression(_readings(spark, tables_dir), read_table(spark, tables_dir, "payouts"))


def power_outlier_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.power_outlier_readings(_readings(spark, tables_dir))


def device_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.device_profile_clusters(_readings(spark, tables_dir))


def daily_payout_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.daily_payout_forecast(
        _readings(spark, tables_dir),
        read_table(spark, tables_dir, "payouts"),
        read_table(spark, tables_dir, "price_snapshots"),
    )


def device_daily_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.device_daily_uptime(_readings(spark, tables_dir))


def payout_last_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each payout's rig was doing when it was paid."""
    return timeline.payout_last_reading(read_table(spark, tables_dir, "payouts"), _readings(spark, tables_dir))


def device_energy_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of steady daily energy per device, to date hardware changes and slow failures."""
    return levels.device_energy_levels(_readings(spark, tables_dir))


def site_rigs_under_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rigs each site should run under its power limit."""
    payouts, sites = (read_table(spark, tables_dir, name) for name in ("payouts", "device_sites"))
    return dispatch.site_rigs_under_limit(_readings(spark, tables_dir), payouts, sites)


def view_to_purchase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each view event led: to a click, and from there to a purchase."""
    return journeys.view_to_purchase_paths(read_table(spark, tables_dir, "events"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar vectors of every vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"))
