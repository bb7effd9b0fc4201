"""How long money stays in wallets: money going out is matched with the money that came in, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import money, signed_amount
from daybook.operators.balances import running_sums
from daybook.policy import DEFAULT_POLICY, InterestPolicy

#: Money that one task lines up for a wallet. Wallets that moved more are split, so that no task gets a whole busy wallet.
MONEY_IN_ONE_TASK = 100_000_000


def _wall_seconds(time: str):
    """Seconds of a wall-clock time since 1970, whatever the session's time zone."""
    return F.datediff(time, F.lit("1970-01-01")).cast("bigint") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def holding_times(ledger: DataFrame, policy: InterestPolicy = DEFAULT_POLICY, slice_money: int = MONEY_IN_ONE_TASK) -> DataFrame:
    """One row for each row of money in and row of money out that share money, with the amount and the seconds between them.

    ``ledger`` has one row per txn_id. A wallet's money in stands in a line by time, and so does
    its money out. Each row takes up the place from the end of the row before it to its own
    end (``upto``). So the ends of both lines cut the money into pieces, and each piece belongs to the
    next row that ends at or after it, on either side. Money that only one side has yet gives rows
    without the other side. Rows without amount, or of 0, are left out, as is the NULL user.

    Any ``slice_money`` gives the same result. Pieces are found within slices of the line; what
    lies beyond a slice is known from one row per slice.
    """
    change = signed_amount("transaction_type", "amount", policy.debit_type).cast("decimal(38,4)")
    moves = ledger.where("user_id IS NOT NULL").select("user_id", "txn_id", "timestamp", change.alias("change")).where("change != 0")
    lines = running_sums(moves.select("user_id", "txn_id", "timestamp", F.when(F.col("change") > 0, F.col("change")).alias("got"),
                                      F.when(F.col("change") < 0, -F.col("change")).alias("spent")),
                         ["timestamp", "txn_id"], ["got", "spent"])
    came_in, row = F.col("got").isNotNull(), F.struct("txn_id", "timestamp")
    upto = F.when(came_in, F.col("run_got")).otherwise(F.col("run_spent")).cast("decimal(28,4)")
    ends = lines.select("user_id", upto.alias("upto"), F.when(came_in, row).alias("got"), F.when(~came_in, row).alias("spent")).withColumn(
        "slice", F.floor(F.col("upto") / slice_money))

    # From the far end back, the last row seen of a side is the next one in line.
    back = Window.partitionBy("user_id", "slice").orderBy(F.desc("upto"), F.desc_nulls_last("got"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select("user_id", "slice", "upto", F.lead("upto").over(back).alias("after"),
                         *[F.last(side, ignorenulls=True).over(seen).alias(side) for side in ("got", "spent")])
    slices = ends.groupBy("user_id", "slice").agg(F.max("upto").alias("top"), *[
        F.min_by(side, F.when(F.col(side).isNotNull(), F.col("upto"))).alias(side) for side in ("got", "spent")])
    slices_back = Window.partitionBy("user_id").orderBy(F.desc("slice"))
    beyond = slices_back.rowsBetween(Window.unboundedPreceding, -1)
    around = slices.select("user_id", "slice", F.lead("top").over(slices_back).alias("top_before"),
                           *[F.last(side, ignorenulls=True).over(beyond).alias(f"next_{side}") for side in ("got", "spent")])
    shared = pieces.join(around, ["user_id", "slice"]).select(
        "user_id", (F.col("upto") - F.coalesce("after", "top_before", F.lit(0))).alias("amount"),
        *[F.coalesce(side, f"next_{side}").alias(side) for side in ("got", "spent")]).where("amount > 0")
    named = shared.select("user_id", F.col("got.txn_id").alias("in_txn_id"), F.col("spent.txn_id").alias("out_txn_id"),
                          F.col("got.timestamp").alias("in_at"), F.col("spent.timestamp").alias("out_at"), money("amount").alias("amount"))
    return named.withColumn("held_seconds", _wall_seconds("out_at") - _wall_seconds("in_at"))
