"""Loading the inputs of a data folder and the shared first steps of the jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from routewatch.config import DEFAULT, RiskConfig
from routewatch.operators import stress as st
from routewatch.session import RunFolder
from routewatch.sources.payments import clean_payments
from routewatch.sources.tables import read_table

log = logging.getLogger("routewatch")


@dataclass
class ConfigTables:
    channel_routes: DataFrame
    route_providers: DataFrame
    routes: DataFrame
    label_noise: DataFrame


def config_tables(spark: SparkSession, data_dir: str) -> ConfigTables:
    return ConfigTables(
        read_table(spark, data_dir, "channel_routes"),
        read_table(spark, data_dir, "route_providers"),
        read_table(spark, data_dir, "routes"),
        read_table(spark, data_dir, "label_noise"),
    )


# Columns of the clean table the risk jobs use beyond the core ones.
RISK_COLUMNS = ("nameOrig", "nameDest")


def clean_transactions(spark: SparkSession, data_dir: str, columns: tuple | None = RISK_COLUMNS) -> DataFrame:
    """The clean transactions of a folder's payment feed, with the columns the risk jobs use.

    ``columns=None`` keeps every column of the feed.
    """
    return clean_payments(read_table(spark, data_dir, "payments"), columns)


def routed(spark: SparkSession, clean: DataFrame, cfg: ConfigTables,
           config: RiskConfig = DEFAULT, providers: bool = True) -> DataFrame:
    """Clean transactions with time features, a route and (optionally) a provider."""
    tx = st.with_time_features(clean, config.time)
    tx = st.assign_routes(tx, st.route_intervals(spark, cfg.channel_routes), config.draws)
    if providers:
        tx = st.assign_providers(tx, st.provider_intervals(spark, cfg.route_providers), config.draws)
    return tx


def routed_table(spark: SparkSession, data_dir: str, run: RunFolder,
                 config: RiskConfig = DEFAULT, providers: bool = True) -> tuple[DataFrame, ConfigTables]:
    """Routed clean transactions of a folder, stored in the run folder (read twice: fit, apply)."""
    cfg = config_tables(spark, data_dir)
    tx = routed(spark, clean_transactions(spark, data_dir, columns=()), cfg, config, providers)
    return run.materialize(tx, "routed"), cfg
