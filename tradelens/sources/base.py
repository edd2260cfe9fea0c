"""Abstract interface for input data sources."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources import schema


class Source(ABC):
    """Base class exposing the exchange's tables as properties. Each DataFrame is created on first access and reused."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: schema.Table) -> DataFrame:
        """Read a table with exactly the columns and types declared in its schema."""

    @cached_property
    def users(self) -> DataFrame:
        return self.read(schema.DIM_USER)

    @cached_property
    def assets(self) -> DataFrame:
        return self.read(schema.DIM_ASSET)

    @cached_property
    def trades(self) -> DataFrame:
        return self.read(schema.FACT_TRADE)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(schema.FACT_ORDER)

    @cached_property
    def cash(self) -> DataFrame:
        return self.read(schema.FACT_CASH)

    @cached_property
    def logins(self) -> DataFrame:
        return self.read(schema.FACT_LOGIN)

    @cached_property
    def bars(self) -> DataFrame:
        return self.read(schema.FACT_KLINE)

    @cached_property
    def trade_feed(self) -> DataFrame:
        return self.read(schema.TRADE_FEED)

    @cached_property
    def order_feed(self) -> DataFrame:
        return self.read(schema.ORDER_FEED)

    @cached_property
    def user_feed(self) -> DataFrame:
        return self.read(schema.USER_FEED)

    @cached_property
    def fill_feed(self) -> DataFrame:
        return self.read(schema.FILL_FEED)

    @cached_property
    def exposures(self) -> DataFrame:
        return self.read(schema.EXPERIMENT_EXPOSURE)

    @cached_property
    def experiment_plans(self) -> DataFrame:
        return self.read(schema.EXPERIMENT_PLAN)
