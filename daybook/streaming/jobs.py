"""Structured Streaming jobs over landing folders of raw ledger and rate files.

Each job reads a landing folder with ``readStream`` (files are taken in arrival
order; ``max_files`` per micro-batch), processes every micro-batch with
``foreachBatch`` and keeps its progress in ``checkpoint``. A stopped job started
again with the same checkpoint resumes after the last committed batch; a batch that
was interrupted is re-run with the same id and replaces its own partial output
(see :mod:`daybook.streaming.store`). ``run`` processes what has landed and returns
(``availableNow`` trigger); scheduling it continuously is the caller's choice.

Results by key (balances and overviews per wallet, closings of a wallet, flows and rates
per day) are current tables (:mod:`daybook.sources.keyed`): a batch replaces the keys it
touched, readers always find one version of each key. Interest per wallet and day is the
exception. Most of it never changes again, so its revisions are kept beside it as a
log (:func:`current_in_regions`) instead of rewriting whole months for a late row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.balances import balance_spans, daily_movements, zero
from daybook.operators.timeseries import date_bounds, literal_bounds
from daybook.policy import DEFAULT_POLICY, InterestPolicy
from daybook.operators import interest as intr
from daybook.functions.money import is_debit, money, money_sum, signed_amount
from daybook.functions.parsing import parse_amount, parse_event_time
from daybook.sources.keyed import KeyedTable, hash_bucket
from daybook.sources.ledger import LEDGER_COLUMNS, dedup_ledger, ledger_rejects, select_raw_ledger, type_ledger
from daybook.sources.rates import latest_rates, type_rates
from daybook.sources.tables import read_written
from daybook.streaming.store import BATCH, append_batch, read_store

RAW_LEDGER_SCHEMA = ("txn_id bigint, user_id string, timestamp string, transaction_type string, amount string, "
                     "loaded_at timestamp_ntz")
RAW_RATES_SCHEMA = "date string, rate string, published_at timestamp_ntz"
TYPED_LEDGER_SCHEMA = ("txn_id bigint, user_id string, timestamp timestamp_ntz, transaction_type string, "
                       "amount decimal(18,4), transaction_date date, loaded_at timestamp_ntz")
TYPED_RATES_SCHEMA = "date date, rate decimal(10,8), published_at timestamp_ntz"


@dataclass
class StreamPaths:
    """Folders of one streaming job: its checkpoint and its output stores."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def _landed(spark: SparkSession, schema: str, landing: str, max_files: int | None) -> DataFrame:
    """Stream of the files of a folder; a micro-batch takes all new files, or ``max_files`` at most."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(landing)


def ledger_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    return _landed(spark, RAW_LEDGER_SCHEMA, landing, max_files)


def rates_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    return _landed(spark, RAW_RATES_SCHEMA, landing, max_files)


def run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything that has landed through ``handler(batch_df, batch_id)``, then return.

    With ``mode="update"`` the stream is a streaming aggregation and each batch hands
    the handler the keys whose totals changed, kept in Spark's state store.
    """
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's rows from the latest batch that wrote the key."""
    if BATCH not in log.columns:
        return log
    latest = F.max(BATCH).over(Window.partitionBy(*keys))
    return log.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")).drop(BATCH, "_latest")


# --------------------------------------------------------------------------- stateless

def ingest(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> None:
    """Type landed ledger rows: good rows to store ``ledger``, rejects to store ``quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        raw = select_raw_ledger(batch)
        append_batch(type_ledger(raw), paths.path("ledger"), batch_id)
        append_batch(ledger_rejects(raw), paths.path("quarantine"), batch_id)

    run(ledger_stream(spark, landing, max_files), handle, paths.checkpoint)


def late_rows(spark: SparkSession, landing: str, paths: StreamPaths, allowed_days: int = 2, max_files: int | None = None) -> None:
    """Route typed rows landing ``allowed_days`` or more days after their day ended to store ``late``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = type_ledger(select_raw_ledger(batch))
        limit = F.date_add(F.col("transaction_date"), allowed_days + 1).cast("timestamp_ntz")
        append_batch(typed.where(F.col("loaded_at") >= limit), paths.path("late"), batch_id)

    run(ledger_stream(spark, landing, max_files), handle, paths.checkpoint)


def dedup(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> None:
    """Pass each txn_id once, the earliest arrival, into store ``passed``.

    Within a batch the earliest copy per id wins; ids already passed by earlier
    batches are removed with an anti-join on the passed store's id column.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = dedup_ledger(select_raw_ledger(batch))
        seen = read_store(spark, paths.path("passed"), RAW_LEDGER_SCHEMA, before_batch=batch_id).select("txn_id")
        append_batch(first.join(seen, "txn_id", "left_anti"), paths.path("passed"), batch_id)

    run(ledger_stream(spark, landing, max_files), handle, paths.checkpoint)


# --------------------------------------------------------------------------- keyed results

def _typed_store(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_store(spark, paths.path("ledger"), TYPED_LEDGER_SCHEMA)


KEY_BUCKETS = 64
DAY_FLOWS_SCHEMA = ("transaction_date date, user_id string, rows bigint, net decimal(28,4), credits decimal(28,4), "
                    "debits decimal(28,4), month date")
DAY_CHANGES_SCHEMA = "user_id string, transaction_date date, net decimal(28,4), user_bucket int"


def _typed_stream(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    return type_ledger(select_raw_ledger(ledger_stream(spark, landing, max_files)))


def _user_bucket(col: str = "user_id"):
    """A stable hash bucket of the wallet, used as a partition column of per-wallet logs."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(KEY_BUCKETS)).cast("int")


def balance_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    return KeyedTable(spark, paths.path("balances"), "user_id string, balance decimal(18,4), transactions bigint, "
                      "last_timestamp timestamp_ntz", ("user_id",), hash_bucket("user_id"))


def net_flow_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    return KeyedTable(spark, paths.path("net_flow"), "transaction_date date, rows bigint, active_users bigint, "
                      "credits decimal(28,4), debits decimal(28,4), net decimal(28,4)", ("transaction_date",),
                      F.year("transaction_date"))


def closing_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    """All closings of a wallet change together, since a late row moves every later one."""
    return KeyedTable(spark, paths.path("closings"), "user_id string, date date, closing_balance decimal(18,4)",
                      ("user_id",), hash_bucket("user_id"))


def rate_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    return KeyedTable(spark, paths.path("latest"), TYPED_RATES_SCHEMA, ("date",), F.year("date"))


def wallet_balances(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> None:
    """Keep each wallet's current balance (table ``balances``) as rows land, late rows included.

    Balance, row count and latest time are all additive, so this is a plain streaming
    aggregation keyed on the wallet: Spark's state store keeps one row per wallet, and
    each batch replaces the rows of the wallets it changed.
    """
    typed = _typed_stream(spark, landing, max_files).where(F.col("user_id").isNotNull())
    totals = typed.groupBy("user_id").agg(
        F.sum(signed_amount("transaction_type", "amount")).alias("_sum"),
        F.count(F.lit(1)).alias("transactions"),
        F.max("timestamp").alias("last_timestamp"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", money(F.coalesce(F.col("_sum"), zero())).alias("balance"),
                            "transactions", "last_timestamp")
        balance_table(spark, paths).replace(rows, batch_id)

    run(totals, handle, paths.checkpoint, "update")


def _wallet_day_totals(typed: DataFrame) -> DataFrame:
    debit = is_debit("transaction_type")
    amount = F.coalesce(F.col("amount"), F.lit(0))
    return typed.groupBy("transaction_date", "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(signed_amount("transaction_type", "amount")).alias("net"),
        F.sum(F.when(~debit, amount).otherwise(F.lit(0))).alias("credits"),
        F.sum(F.when(debit, amount).otherwise(F.lit(0))).alias("debits"),
    )


def daily_net_flow(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> None:
    """Keep money in and out per day (table ``net_flow``); a late row revises its own day.

    Each batch leaves what it adds to each (day, wallet) in folders by month, and adds up
    only the days it touched, so it reads a few months of such sums, not the ledger.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = _wallet_day_totals(type_ledger(select_raw_ledger(batch))).withColumn("month", F.trunc("transaction_date", "month"))
        append_batch(added.hint("rebalance", "month"), paths.path("day_flows"), batch_id, ("month",))
        parts = _log(spark, paths.path("day_flows"), DAY_FLOWS_SCHEMA)
        touched = parts.where(F.col(BATCH) == batch_id).select("month", "transaction_date").distinct()
        pairs = parts.join(F.broadcast(touched), ["month", "transaction_date"], "left_semi").groupBy(
            "transaction_date", "user_id").agg(*[F.sum(c).alias(c) for c in ("rows", "credits", "debits")])
        days = pairs.groupBy("transaction_date").agg(
            F.sum("rows").alias("rows"),
            F.count("user_id").alias("active_users"),
            money_sum(F.sum("credits")).alias("credits"),
            money_sum(F.sum("debits")).alias("debits"),
        ).withColumn("net", money_sum(F.col("credits") - F.col("debits")))
        net_flow_table(spark, paths).replace(days, batch_id)

    run(ledger_stream(spark, landing, max_files), handle, paths.checkpoint)


def eod_closings(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> None:
    """Keep each wallet's closing balance on its active days (table ``closings``).

    A late row changes its day and every later active day of the wallet. So each batch
    leaves what it adds to each wallet and day in folders by wallet bucket, and computes the
    running balance of the wallets it touched from these sums, never from raw rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = _wallet_day_totals(type_ledger(select_raw_ledger(batch))).select(
            "user_id", "transaction_date", "net", _user_bucket().alias("user_bucket"))
        append_batch(added.hint("rebalance", "user_bucket"), paths.path("day_changes"), batch_id, ("user_bucket",))
        parts = _log(spark, paths.path("day_changes"), DAY_CHANGES_SCHEMA).withColumn("_key", F.struct("user_id"))
        touched = parts.where(F.col(BATCH) == batch_id).select("_key").distinct()
        current = parts.join(touched, "_key", "left_semi").groupBy("user_id", "transaction_date").agg(F.sum("net").alias("net"))
        upto = Window.partitionBy("user_id").orderBy("transaction_date").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        closings = current.select("user_id", F.col("transaction_date").alias("date"),
                                  money(F.sum("net").over(upto)).alias("closing_balance"))
        closing_table(spark, paths).replace(closings, batch_id)

    run(ledger_stream(spark, landing, max_files), handle, paths.checkpoint)


def current_wallet_balances(spark, paths: StreamPaths) -> DataFrame:
    return balance_table(spark, paths).read()


def current_net_flow(spark, paths: StreamPaths) -> DataFrame:
    return net_flow_table(spark, paths).read()


def current_closings(spark, paths: StreamPaths) -> DataFrame:
    return closing_table(spark, paths).read()


def latest_rates_stream(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> None:
    """Keep one rate per day (table ``latest``) as rates and restatements are published."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(type_rates(batch), paths.path("rates"), batch_id)
        touched = _batch_rows(spark, paths.path("rates"), TYPED_RATES_SCHEMA, batch_id).where(F.col("date").isNotNull() & F.col("rate").isNotNull()).select("date").distinct()
        store = read_store(spark, paths.path("rates"), TYPED_RATES_SCHEMA)
        rate_table(spark, paths).replace(latest_rates(store.join(touched, "date", "left_semi")), batch_id)

    run(rates_stream(spark, landing, max_files), handle, paths.checkpoint)


def current_latest_rates(spark, paths: StreamPaths) -> DataFrame:
    return rate_table(spark, paths).read()


# --------------------------------------------------------------------------- interest

BOUNDS_SCHEMA = "first_day date, last_day date"
#: Eligible days lie in the store as periods with one principal, of which a quiet wallet has one, not one a day.
ELIGIBLE_SCHEMA = "user_id string, first date, last date, eligible_principal decimal(18,4)"
WALLET_STATE_SCHEMA = "user_id string, closing decimal(38,4), last_day date, moved_last boolean"
#: Wallets for which late rows revised days of an earlier batch, and the first such day.
REVISED_SCHEMA = "user_id string, revised_from date"
DAYS_SCHEMA = "interest_date date"
#: Each payout lies beside what it was computed from. Its amount is the interest earned.
PAYOUT_SCHEMA = ("user_id string, timestamp timestamp_ntz, transaction_type string, amount decimal(18,4), "
                 "interest_date date, eligible_principal decimal(18,4), rate decimal(10,8)")


def _both_streams(spark: SparkSession, ledger_landing: str, rates_landing: str, max_files: int | None) -> DataFrame:
    """Raw ledger and rate rows as one stream, told apart by ``kind``, so that a batch can hold both."""
    ledger = ledger_stream(spark, ledger_landing, max_files).select(
        F.lit("ledger").alias("kind"), "txn_id", "user_id", "timestamp", "transaction_type", "amount", "loaded_at",
        F.lit(None).cast("string").alias("date"), F.lit(None).cast("string").alias("rate"),
        F.lit(None).cast("timestamp_ntz").alias("published_at"),
    )
    rates = rates_stream(spark, rates_landing, max_files).select(
        F.lit("rates").alias("kind"), F.lit(None).cast("bigint").alias("txn_id"),
        *[F.lit(None).cast("string").alias(c) for c in ("user_id", "timestamp", "transaction_type", "amount")],
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"), "date", "rate", "published_at",
    )
    return ledger.unionByName(rates)


def _batch_rows(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """The rows micro-batch ``batch_id`` wrote to a store (partition-pruned), or none."""
    df = read_written(spark, folder)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.where(F.col(BATCH) == F.lit(int(batch_id))).drop(BATCH)


def _log(spark: SparkSession, folder: str, schema: str, before_batch: int | None = None) -> DataFrame:
    """A batch store with its ``batch_id`` column (optionally only earlier batches); empty if never written."""
    df = read_written(spark, folder)
    if df is None:
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")
    return df if before_batch is None else df.where(F.col(BATCH) < F.lit(int(before_batch)))


def current_in_regions(rows: DataFrame, revised: DataFrame, day_log: DataFrame) -> DataFrame:
    """Rows of a region log that are current: no later batch recomputed their wallet and day.

    A batch recomputes whole days (``day_log`` has each day that it computed for every wallet)
    and the later days of some wallets (``revised`` has those with late rows, and the first
    such day). A row that a later recompute no longer produces is dropped too, so
    revisions that remove interest are kept. ``day_log`` is calendar-sized, so it is broadcast.
    Nothing was recomputed after the last batch in them, so its rows are taken as they are.
    """
    last = revised.select(BATCH).union(day_log.select(BATCH)).agg(F.max(BATCH)).first()[0]
    if last is None:
        return rows.drop(BATCH)
    days = day_log.groupBy(F.col("interest_date").alias("_day")).agg(F.max(BATCH).alias("_later"))
    wallets = revised.select(F.col("user_id").alias("_user"), "revised_from", F.col(BATCH).alias("_later"))
    later = F.col("_later") > F.col(BATCH)
    earlier = rows.where(F.col(BATCH) < last).join(
        F.broadcast(days), (F.col("interest_date") == F.col("_day")) & later, "left_anti").join(
        wallets, (F.col("user_id") == F.col("_user")) & (F.col("interest_date") >= F.col("revised_from")) & later, "left_anti")
    return rows.where(F.col(BATCH) >= last).unionByName(earlier).drop(BATCH)


def _wallet_states(moves: DataFrame) -> DataFrame:
    """Per wallet: balance after all its daily movements, its last active day, and whether it moved that day."""
    last = F.max(F.struct(F.col("date"), F.col("moved")))
    return moves.groupBy("user_id").agg(
        F.coalesce(F.sum("net"), zero()).cast("decimal(38,4)").alias("closing"), last.alias("_last")
    ).select("user_id", "closing", F.col("_last.date").alias("last_day"), F.col("_last.moved").alias("moved_last"))


def _eligible_after_last_activity(states: DataFrame, lo, hi, policy: InterestPolicy) -> DataFrame:
    """Eligible periods within days [lo, hi], all after each wallet's last active day.

    On such a day the start-of-day balance is the wallet's closing balance, and the
    day before is a movement day only when it is the last active day itself.
    """
    thr = F.lit(Decimal(str(policy.threshold))).cast("decimal(20,4)")
    free = F.date_add("last_day", F.when(F.col("moved_last"), 2).otherwise(1))
    return states.where(F.col("closing") > thr).select(
        "user_id", F.greatest(F.lit(lo), free).alias("first"), F.lit(hi).alias("last"),
        money("closing").alias("eligible_principal")).where("first <= last")


def _days_of_log(log: DataFrame, first=None, last=None) -> DataFrame:
    """The days of logged eligible periods, with their batch; only from ``first`` to ``last``, if given."""
    begin = F.col("first") if first is None else F.greatest("first", F.lit(first))
    end = F.col("last") if last is None else F.least("last", F.lit(last))
    return log.where(begin <= end).select(
        "user_id", F.explode(F.sequence(begin, end)).alias("interest_date"), "eligible_principal", BATCH)


def daily_interest(spark: SparkSession, ledger_landing: str, rates_landing: str, paths: StreamPaths,
                   max_files: int | None = None, policy: InterestPolicy = DEFAULT_POLICY) -> None:
    """Daily interest and payouts kept current as ledger rows and rates land.

    Both landing folders feed one query (a union of the two streams), so one batch
    sees both kinds of rows. A batch recomputes only the region its rows can change:

    * wallets with new ledger rows: the days after the first new row, from their own rows (the
      typed ledger store is partitioned by a wallet hash bucket, so only their buckets are read);
    * days the calendar gained: every other wallet, from a one-row-per-wallet state
      (closing balance, last active day, movement on it), never from the ledger;
    * days whose rates were published or restated: all other wallets and earlier days, repriced
      from the stored eligible principal.

    Eligibility and payouts are logs of those regions; :func:`current_in_regions` keeps
    each (wallet, day) from the latest batch that recomputed it. Interest has no store of its
    own, as each payout is kept with its day, principal and rate. Per batch the work grows
    with the batch, the number of wallets and the days touched, not with the accumulated ledger.
    """
    led_path, rat_path = paths.path("ledger"), paths.path("rates")

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = type_ledger(select_raw_ledger(batch.where(F.col("kind") == "ledger")))
        append_batch(typed.withColumn("user_bucket", _user_bucket()), led_path, batch_id, ("user_bucket",))
        append_batch(type_rates(batch.where(F.col("kind") == "rates")), rat_path, batch_id)
        new_led = _batch_rows(spark, led_path, TYPED_LEDGER_SCHEMA + ", user_bucket int", batch_id)
        new_rat = _batch_rows(spark, rat_path, TYPED_RATES_SCHEMA, batch_id)

        earlier = _log(spark, paths.path("bounds"), BOUNDS_SCHEMA, batch_id)
        old = earlier.agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).first()
        new = date_bounds(earlier.select("first_day"), earlier.select("last_day"),
                          new_led.select("transaction_date"), new_rat.select("date")).first()
        append_batch(literal_bounds(spark, new.first_day, new.last_day), paths.path("bounds"), batch_id)
        if new.first_day is None:
            return
        all_rates = read_store(spark, rat_path, TYPED_RATES_SCHEMA)

        if old.last_day is not None:
            late = new_led.where(F.col("user_id").isNotNull() & (F.col("transaction_date") < F.lit(old.last_day)))
            append_batch(late.groupBy("user_id").agg(F.date_add(F.min("transaction_date"), 1).alias("revised_from")),
                         paths.path("revised"), batch_id)

        # wallets with new rows: the days that these can change, from their own rows
        touched = new_led.where(F.col("user_id").isNotNull()).select("user_bucket", "user_id").distinct()
        buckets = [r.user_bucket for r in touched.select("user_bucket").distinct().collect()]
        wallets = touched.select("user_id")
        stored = spark.read.parquet(led_path).where(F.col("user_bucket").isin(buckets))
        moves = daily_movements(stored, policy, F.max(F.col(BATCH) == batch_id).alias("is_new")).join(wallets, "user_id", "left_semi")
        # A row counts from the next day on. Days that the calendar gained are new for every wallet.
        first_new = F.min(F.when(F.col("is_new"), F.col("date"))).over(Window.partitionBy("user_id"))
        gained = None if old.last_day is None else old.last_day + dt.timedelta(days=1)
        revised_from = F.least(F.date_add(first_new, 1), F.lit(gained).cast("date")).alias("revised_from")
        # Kept for this batch, as both the wallets' states and their eligible periods come from it.
        moves = moves.select("user_id", "date", "net", "moved", revised_from).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bounds = literal_bounds(spark, new.first_day, new.last_day)
            periods = intr.eligible_periods(balance_spans(moves, carry=("revised_from",)), bounds, policy, carry=("revised_from",))
            eligible = periods.withColumn("first", F.greatest("first", "revised_from")).where("first <= last").drop("revised_from")
            append_batch(_wallet_states(moves), paths.path("wallets"), batch_id)

            # days the calendar gained: every other wallet, from its state
            added = []
            if old.first_day is None:
                added.append((new.first_day, new.last_day))
            else:
                if new.first_day < old.first_day:
                    added.append((new.first_day, old.first_day - dt.timedelta(days=1)))
                if new.last_day > old.last_day:
                    tail = (old.last_day + dt.timedelta(days=1), new.last_day)
                    added.append(tail)
                    states = latest_rows(_log(spark, paths.path("wallets"), WALLET_STATE_SCHEMA, batch_id), ["user_id"])
                    others = states.join(wallets, "user_id", "left_anti")
                    eligible = eligible.unionByName(_eligible_after_last_activity(others, *tail, policy))
            added_days = _day_ranges(spark, added)
            append_batch(eligible, paths.path("eligible"), batch_id)
        finally:
            moves.unpersist()
        append_batch(added_days, paths.path("eligible_days"), batch_id)

        # days with new or restated rates inside the old calendar: all that was not computed above, repriced
        repriced = []
        if old.first_day is not None:
            repriced = [r.interest_date for r in new_rat.where(F.col("date").between(old.first_day, old.last_day))
                        .select(F.col("date").alias("interest_date")).distinct().collect()]
        region = intr.days_of_periods(_batch_rows(spark, paths.path("eligible"), ELIGIBLE_SCHEMA, batch_id))
        if repriced:
            stored = current_in_regions(
                _days_of_log(_log(spark, paths.path("eligible"), ELIGIBLE_SCHEMA, batch_id), min(repriced),
                             max(repriced)).where(F.col("interest_date").isin(repriced)),
                _log(spark, paths.path("revised"), REVISED_SCHEMA),
                _log(spark, paths.path("eligible_days"), DAYS_SCHEMA, batch_id),
            )
            region = region.unionByName(stored)
        payouts = intr.interest_payouts(intr.price_interest(region, all_rates), policy,
                                        keep=("interest_date", "eligible_principal", "rate"))
        append_batch(payouts, paths.path("payouts"), batch_id)
        interest_days = added_days.unionByName(spark.createDataFrame([(d,) for d in repriced], DAYS_SCHEMA))
        append_batch(interest_days.distinct(), paths.path("interest_days"), batch_id)

    run(_both_streams(spark, ledger_landing, rates_landing, max_files), handle, paths.checkpoint)


def _day_ranges(spark: SparkSession, ranges: list) -> DataFrame:
    """One row per day of each (first, last) range."""
    if not ranges:
        return spark.createDataFrame([], DAYS_SCHEMA)
    frame = spark.createDataFrame(ranges, "lo date, hi date")
    return frame.select(F.explode(F.sequence("lo", "hi")).alias("interest_date"))


def _current(spark, paths: StreamPaths, rows: DataFrame, day_log: str) -> DataFrame:
    return current_in_regions(
        rows,
        _log(spark, paths.path("revised"), REVISED_SCHEMA),
        _log(spark, paths.path(day_log), DAYS_SCHEMA),
    )


def current_eligible(spark, paths: StreamPaths) -> DataFrame:
    return _current(spark, paths, _days_of_log(_log(spark, paths.path("eligible"), ELIGIBLE_SCHEMA)), "eligible_days")


def _current_paid(spark, paths: StreamPaths) -> DataFrame:
    return _current(spark, paths, _log(spark, paths.path("payouts"), PAYOUT_SCHEMA), "interest_days")


def current_interest(spark, paths: StreamPaths) -> DataFrame:
    return _current_paid(spark, paths).withColumnRenamed("amount", "interest_earned").select(*intr.INTEREST_COLUMNS)


def current_payouts(spark, paths: StreamPaths) -> DataFrame:
    return _current_paid(spark, paths).select(*intr.PAYOUT_COLUMNS)


# --------------------------------------------------------------------------- one row per wallet

DAY_PARTS_SCHEMA = ("user_id string, date date, net decimal(38,4), moved boolean, last_timestamp timestamp_ntz, "
                    "user_bucket int")


def overview_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    return KeyedTable(spark, paths.path("overview"), "user_id string, balance decimal(18,4), "
                      "last_timestamp timestamp_ntz, total_interest decimal(28,4), days_paid bigint, "
                      "last_paid_date date", ("user_id",), hash_bucket("user_id"))


def _wallet_days(parts: DataFrame) -> DataFrame:
    """Movements of each wallet and day, put together from what the batches brought, with the last of these batches.

    A batch brings one row at most for each, so rows are moved to their wallet once, for this sum and for all that follows.
    """
    return parts.repartition("user_id").groupBy("user_id", "date").agg(
        F.sum("net").alias("net"), F.max("moved").alias("moved"), F.max(BATCH).alias("last_batch"))


def _interest_gained(spans: DataFrame, rates: DataFrame, policy: InterestPolicy) -> DataFrame:
    """What wallets earn by the rates marked ``is_new``: gained, days_gained and last_gained.

    A day counts as gained if none of its other rates has paid anything yet. The days of a month are
    bits of one number, so that a wallet has one group for each month, not for each day.
    """
    dates = rates.where("is_new").select("date").distinct()
    eligible = intr.eligible_in_spans(spans, date_bounds(dates), policy)
    paid = intr.price_interest(eligible, rates.join(dates, "date", "left_semi"), keep=("is_new",))
    is_new, day = F.col("is_new"), F.call_function("shiftleft", F.lit(1), F.day("interest_date") - 1)
    by_month = paid.groupBy("user_id", F.trunc("interest_date", "month").alias("month")).agg(
        F.sum(F.when(is_new, F.col("interest_earned"))).alias("gained"),
        F.bit_or(F.when(is_new, day)).alias("days"),
        F.coalesce(F.bit_or(F.when(~is_new, day)), F.lit(0)).alias("paid_before"),
        F.max(F.when(is_new, F.col("interest_date"))).alias("last_gained")).where("gained IS NOT NULL")
    return by_month.groupBy("user_id").agg(
        F.sum("gained").alias("gained"), F.sum(F.expr("bit_count(days & ~paid_before)")).alias("days_gained"),
        F.max("last_gained").alias("last_gained"))


def _overview_changes(parts: DataFrame, rates: DataFrame, stored: DataFrame | None, batch_id: int,
                      policy: InterestPolicy) -> DataFrame:
    """Overview rows that a batch changes: wallets with new rows in ``parts`` anew, others with what new rates add to ``stored``.

    Both come from the same daily movements, which are moved to their wallets once. Without new rates, ``stored`` is None.
    """
    balances = parts.groupBy("user_id").agg(
        money(F.coalesce(F.sum("net"), zero())).alias("balance"), F.max("last_timestamp").alias("last_timestamp"),
        F.max(BATCH).alias("last_batch")).where(F.col("last_batch") == batch_id)
    last_batch = F.max("last_batch").over(Window.partitionBy("user_id"))
    spans = balance_spans(_wallet_days(parts), carry=("last_batch",)).withColumn("has_new_rows", last_batch == batch_id)
    earned = _interest_gained(spans.where("has_new_rows"), rates.withColumn("is_new", F.lit(True)), policy)
    anew = balances.join(earned, "user_id", "left").select(
        "user_id", "balance", "last_timestamp", money_sum(F.coalesce("gained", zero())).alias("total_interest"),
        F.coalesce("days_gained", F.lit(0)).alias("days_paid"), F.col("last_gained").alias("last_paid_date"))
    if stored is None:
        return anew
    gained = _interest_gained(spans.where("NOT has_new_rows"), rates.withColumn("is_new", F.col(BATCH) == batch_id), policy)
    return anew.unionByName(stored.join(gained, "user_id").select(
        "user_id", "balance", "last_timestamp",
        money_sum(F.col("total_interest") + F.col("gained")).alias("total_interest"),
        (F.col("days_paid") + F.col("days_gained")).alias("days_paid"),
        F.greatest("last_paid_date", "last_gained").alias("last_paid_date")))


def wallet_overview(spark: SparkSession, ledger_landing: str, rates_landing: str, paths: StreamPaths,
                    max_files: int | None = None, policy: InterestPolicy = DEFAULT_POLICY) -> None:
    """Keep one row per wallet with its balance and the interest it has earned, as ledger rows and rates land.

    Interest of a day needs only the day's rates and the wallet's movements up to it. So a
    wallet with new ledger rows is computed anew from its own daily movements, and all other
    wallets change by what the new rates add to them. Raw rows are never read again: each
    batch leaves one row per wallet and day, in folders by wallet bucket.
    """
    parts_path, rates_path = paths.path("wallet_days"), paths.path("rates")
    table = overview_table(spark, paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = type_ledger(select_raw_ledger(batch.where("kind = 'ledger'"))).where("user_id IS NOT NULL")
        moves = daily_movements(typed, policy, F.max("timestamp").alias("last_timestamp"))
        append_batch(moves.select("user_id", "date", F.col("net").cast("decimal(38,4)").alias("net"), "moved",
                                  "last_timestamp", _user_bucket().alias("user_bucket")).hint("rebalance", "user_bucket"),
                     parts_path, batch_id, ("user_bucket",))
        append_batch(type_rates(batch.where("kind = 'rates'")), rates_path, batch_id)

        parts = _log(spark, parts_path, DAY_PARTS_SCHEMA)
        rates = _log(spark, rates_path, TYPED_RATES_SCHEMA)
        is_new = F.col(BATCH) == batch_id
        new_rates = not rates.where(is_new & (F.col("rate") > 0) & F.col("date").isNotNull()).isEmpty()
        if not new_rates:  # only wallets with new rows change
            touched = parts.where(is_new).select("user_bucket", "user_id").distinct()
            buckets = [r[0] for r in touched.select("user_bucket").distinct().collect()]
            parts = parts.where(F.col("user_bucket").isin(buckets)).join(touched, ["user_bucket", "user_id"], "left_semi")
        table.replace(_overview_changes(
            parts, rates, table.read(before=batch_id) if new_rates else None, batch_id, policy), batch_id)

    run(_both_streams(spark, ledger_landing, rates_landing, max_files), handle, paths.checkpoint)


# --------------------------------------------------------------------------- closed periods

def _emit_closed(spark: SparkSession, paths: StreamPaths, key: str, partials_schema: str, measures: list[str],
                 closed, batch_id: int) -> None:
    """Append the periods that ``closed`` marks as final and that no earlier batch emitted."""
    partials = read_store(spark, paths.path("partials"), partials_schema)
    totals = partials.groupBy(key).agg(*[F.sum(m).alias(m) for m in measures])
    emitted = read_store(spark, paths.path("emitted"), partials_schema, before_batch=batch_id).select(key)
    append_batch(closed(totals).join(emitted, key, "left_anti"), paths.path("emitted"), batch_id)


QUALITY_SCHEMA = "load_date date, rows bigint, bad_timestamp bigint, bad_amount bigint, late bigint"


def _quality_partials(batch: DataFrame) -> DataFrame:
    raw = select_raw_ledger(batch)
    ts = parse_event_time("timestamp")
    amount_text = F.col("amount").cast("string")
    late = ts.isNotNull() & (F.col("loaded_at") >= F.date_add(ts.cast("date"), 3).cast("timestamp_ntz"))
    return raw.groupBy(F.col("loaded_at").cast("date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ts.isNull(), F.lit(1))).alias("bad_timestamp"),
        F.count(F.when(amount_text.isNotNull() & parse_amount(amount_text).isNull(), F.lit(1))).alias("bad_amount"),
        F.count(F.when(late, F.lit(1))).alias("late"),
    )


def quality_counts(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> None:
    """Per landing day: rows, bad times, bad amounts and late rows, each day emitted once it has passed.

    A day is closed once a row of a later landing day has arrived (rows land in
    order); :func:`finish_quality_counts` closes the last day when the stream ends.
    """
    measures = ["rows", "bad_timestamp", "bad_amount", "late"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(_quality_partials(batch), paths.path("partials"), batch_id)
        seen = read_store(spark, paths.path("partials"), QUALITY_SCHEMA).agg(F.max("load_date").alias("_max"))
        _emit_closed(spark, paths, "load_date", QUALITY_SCHEMA, measures,
                     lambda t: t.crossJoin(F.broadcast(seen)).where(F.col("load_date") < F.col("_max")).drop("_max"),
                     batch_id)

    run(ledger_stream(spark, landing, max_files), handle, paths.checkpoint)


def finish_quality_counts(spark: SparkSession, paths: StreamPaths) -> None:
    """Close every remaining day once the stream has ended."""
    _emit_closed(spark, paths, "load_date", QUALITY_SCHEMA, ["rows", "bad_timestamp", "bad_amount", "late"],
                 lambda t: t, _next_batch(spark, paths))


def _next_batch(spark: SparkSession, paths: StreamPaths) -> int:
    partials = read_written(spark, paths.path("partials"))
    last = None if partials is None else partials.agg(F.max(BATCH)).first()[0]
    return 0 if last is None else int(last) + 1


def current_quality_counts(spark, paths: StreamPaths) -> DataFrame:
    return read_store(spark, paths.path("emitted"), QUALITY_SCHEMA)


HOURLY_SCHEMA = "hour timestamp_ntz, rows bigint, credits decimal(28,4), debits decimal(28,4)"


def hourly_volume(spark: SparkSession, landing: str, paths: StreamPaths, allowed_days: int = 2,
                  max_files: int | None = None) -> None:
    """Hourly volume by event time, each hour emitted once it can no longer change.

    A row counts for its hour when it lands before the hour's end plus
    ``allowed_days``; an hour is final once the landed stream has passed that deadline.
    """

    def deadline_of(hour):
        return hour + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {allowed_days} DAYS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = type_ledger(select_raw_ledger(batch)).withColumn("hour", F.expr(
            "timestamp - make_dt_interval(0, 0, minute(timestamp), extract(SECOND FROM timestamp))"))
        on_time = typed.where(F.col("loaded_at") < deadline_of(F.col("hour")))
        debit = is_debit("transaction_type")
        amount = F.coalesce(F.col("amount"), F.lit(0))
        partial = on_time.groupBy("hour").agg(
            F.count(F.lit(1)).alias("rows"),
            money_sum(F.sum(F.when(~debit, amount).otherwise(F.lit(0)))).alias("credits"),
            money_sum(F.sum(F.when(debit, amount).otherwise(F.lit(0)))).alias("debits"),
        )
        append_batch(partial, paths.path("partials"), batch_id)
        append_batch(typed.agg(F.max("loaded_at").alias("max_loaded")), paths.path("seen"), batch_id)
        seen = read_store(spark, paths.path("seen"), "max_loaded timestamp_ntz").agg(F.max("max_loaded").alias("_m"))
        _emit_closed(spark, paths, "hour", HOURLY_SCHEMA, ["rows", "credits", "debits"],
                     lambda t: t.crossJoin(F.broadcast(seen)).where(deadline_of(F.col("hour")) <= F.col("_m"))
                     .drop("_m"), batch_id)

    run(ledger_stream(spark, landing, max_files), handle, paths.checkpoint)


def finish_hourly_volume(spark: SparkSession, paths: StreamPaths) -> None:
    """Emit every remaining hour once the stream has ended."""
    _emit_closed(spark, paths, "hour", HOURLY_SCHEMA, ["rows", "credits", "debits"], lambda t: t,
                 _next_batch(spark, paths))


def current_hourly_volume(spark, paths: StreamPaths) -> DataFrame:
    return read_store(spark, paths.path("emitted"), HOURLY_SCHEMA)


def typed_ledger_store(spark, paths: StreamPaths) -> DataFrame:
    return _typed_store(spark, paths).select(*LEDGER_COLUMNS)


def quarantine_store(spark, paths: StreamPaths) -> DataFrame:
    return read_store(spark, paths.path("quarantine"), "txn_id bigint, user_id string, timestamp string, "
                      "amount string, loaded_at timestamp_ntz, reason string")


def late_store(spark, paths: StreamPaths) -> DataFrame:
    return read_store(spark, paths.path("late"), TYPED_LEDGER_SCHEMA)


def passed_store(spark, paths: StreamPaths) -> DataFrame:
    return read_store(spark, paths.path("passed"), RAW_LEDGER_SCHEMA)
