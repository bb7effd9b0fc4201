"""Locating and loading the three input tables of a tables folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.ledger import read_raw_ledger, type_ledger
from daybook.sources.payouts import load_posted_payouts
from daybook.sources.rates import read_raw_rates, type_rates
from daybook.sources.tables import read_declared

LEDGER_TABLE = "wallet_txns"
RATES_TABLE = "cdi_rates"
POSTED_TABLE = "posted_payouts"
CHANGES_TABLE = "wallet_changes"
CHANGES_SCHEMA = "change_id bigint, user_id string, changed_at timestamp_ntz, status string, tier string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@dataclass
class Inputs:
    """Raw and typed inputs of one tables folder; every frame is lazy."""

    spark: SparkSession
    tables_dir: str

    @property
    def raw_ledger(self) -> DataFrame:
        return read_raw_ledger(self.spark, table_path(self.tables_dir, LEDGER_TABLE))

    @property
    def stored_raw_ledger(self) -> DataFrame:
        """The raw ledger with the schema it was stored with (read from the files)."""
        return read_raw_ledger(self.spark, table_path(self.tables_dir, LEDGER_TABLE), declared=False)

    @property
    def stored_raw_rates(self) -> DataFrame:
        return read_raw_rates(self.spark, table_path(self.tables_dir, RATES_TABLE), declared=False)

    @property
    def ledger(self) -> DataFrame:
        return type_ledger(self.raw_ledger)

    @property
    def raw_rates(self) -> DataFrame:
        return read_raw_rates(self.spark, table_path(self.tables_dir, RATES_TABLE))

    @property
    def rates(self) -> DataFrame:
        return type_rates(self.raw_rates)

    @property
    def posted(self) -> DataFrame:
        return load_posted_payouts(self.spark, table_path(self.tables_dir, POSTED_TABLE))


def wallet_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of wallets' status and tier."""
    return read_declared(spark, table_path(tables_dir, CHANGES_TABLE), CHANGES_SCHEMA,
                         ["change_id", "user_id", "changed_at", "status", "tier"])


def inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    return Inputs(spark, tables_dir)
