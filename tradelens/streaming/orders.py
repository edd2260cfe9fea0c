"""Streaming order status tracking from the order event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelens.functions.codes import has_code
from tradelens.operators.feeds import latest_per_key, filter_by_batch_ids
from tradelens.operators.orders import status_shares
from tradelens.sources.schema import ORDER_FEED, ORDER_STATUSES
from tradelens.streaming.job import UpsertJob


class OrderStatusMixStream(UpsertJob):
    """Tracks each order's latest status, regardless of event arrival order, and republishes the status distribution.

    Each micro-batch looks up only the orders it contains, decrementing the count for their old status and incrementing
    the count for the new one.
    """

    inputs = {ORDER_FEED: "arrived_at"}
    output_name, output_key = "status_mix", ("status",)

    def sinks(self) -> list[DataStreamWriter]:
        events = self._stream(ORDER_FEED).dropna(subset=["order_id", "update_ts"])
        valid_events = events.where(has_code("status", *ORDER_STATUSES))
        states = valid_events.select(
            "order_id", "update_ts", "event_id", F.upper("status").alias("status")
        )
        return [self._writer(states, self.output_name).foreachBatch(self._publish)]

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_latest(states: DataFrame) -> DataFrame:
            return latest_per_key(
                states, ["order_id"], F.struct("update_ts", "event_id")
            )

        history = filter_by_batch_ids(
            self._earlier_batches("order_states", batch_df, batch_id),
            batch_df,
            "order_id",
        )
        old_states = self._working_copy("states_before", get_latest(history))
        new_states = self._add_batch(
            "order_states",
            get_latest(batch_df.union(old_states)).sortWithinPartitions("order_id"),
            batch_id,
        )
        deltas = new_states.selectExpr("status", "1L AS cnt").union(
            old_states.selectExpr("status", "-1L AS cnt")
        )
        counts = (
            deltas.union(self._carried("counts", deltas, batch_id))
            .groupBy("status")
            .agg(F.sum("cnt").alias("cnt"))
        )
        self.output.replace(
            status_shares(self._carry("counts", counts.where("cnt > 0"), batch_id))
        )
