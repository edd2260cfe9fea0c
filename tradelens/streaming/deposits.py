"""Streaming deposit activation: track whether each deposit is followed by a trade within a day."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelens.operators.cash import (
    ACTIVATION_WINDOW,
    select_deposits,
    first_trade_after_deposit,
)
from tradelens.operators.joins import lookup_join
from tradelens.sources.event_log import EventLog
from tradelens.sources.schema import FACT_CASH, FACT_TRADE
from tradelens.streaming.job import UpsertJob

_DEPOSIT = ("deposit_id", "user_id", "deposit_ts")
_TRADE = ("trade_id", "user_id", "ts")
_ZERO_DURATION = timedelta(0)


class DepositActivationStream(UpsertJob):
    """Maintains one row per deposit with the first trade that followed it.

    A stream-stream join would emit every deposit-trade pair, and could emit unmatched deposits only by dropping late
    rows. Instead, this job stores both inputs partitioned by date and recomputes only the deposits for the users and
    dates that each micro-batch affects.
    """

    inputs = {FACT_CASH: "id", FACT_TRADE: "trade_id"}
    output_name, output_key = "deposits", ("deposit_id",)

    def sinks(self) -> list[DataStreamWriter]:
        deposits = select_deposits(self._stream(FACT_CASH))
        trades = self._stream(FACT_TRADE).select(*_TRADE)
        events = deposits.unionByName(trades, allowMissingColumns=True)
        return [self._writer(events, self.output_name).foreachBatch(self._match)]

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        new_deposits, new_trades = (
            batch_df.select(*columns).dropna() for columns in (_DEPOSIT, _TRADE)
        )
        deposit_log = EventLog(f"{self.target}/deposit_log", new_deposits, "deposit_ts")
        trade_log = EventLog(f"{self.target}/trade_log", new_trades, "ts")
        deposit_log.add(new_deposits, batch_id)
        trade_log.add(new_trades, batch_id)

        prior_df = deposit_log.around(
            new_trades, "ts", ACTIVATION_WINDOW, _ZERO_DURATION
        ).where(F.col("batch") < batch_id)
        deposits_to_rematch = self._of_users_in(new_trades, prior_df, "traders").select(
            *_DEPOSIT
        )
        affected_deposits = self._working_copy(
            "deposits", new_deposits.union(deposits_to_rematch)
        )
        candidate_trades = trade_log.around(
            affected_deposits, "deposit_ts", _ZERO_DURATION, ACTIVATION_WINDOW
        )
        trades = self._working_copy(
            "trades",
            self._of_users_in(affected_deposits, candidate_trades, "depositors"),
        )
        self.output.upsert(first_trade_after_deposit(affected_deposits, trades))

    def _of_users_in(self, users_df: DataFrame, df: DataFrame, name: str) -> DataFrame:
        return lookup_join(
            df,
            self._working_copy(name, users_df.select("user_id").distinct()),
            "user_id",
        )
