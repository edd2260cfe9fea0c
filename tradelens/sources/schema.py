"""Table definitions for the star schema and its feeds.

Each definition is the single source of truth for reading and creating the table, running its data quality checks and
validating the feed that loads it.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(20, 8)
AMOUNT = DecimalType(24, 8)

SIDES = ("BUY", "SELL")
ORDER_STATUSES = ("FILLED", "PARTIAL", "CANCELED", "OPEN")
DIRECTIONS = ("DEPOSIT", "WITHDRAW")
DEVICES = ("WEB", "IOS", "ANDROID")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from stored data or has a different type."""


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `choices` are case-insensitive; `refers_to` names the referenced dimension."""

    name: str
    dtype: DataType
    required: bool = True
    default: int | None = None
    max_length: int | None = None
    choices: tuple[str, ...] = ()
    refers_to: str | None = None


@dataclass(frozen=True)
class Table:
    """A table's columns, primary key and optional natural key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def struct(self) -> StructType:
        """The Spark schema. Files cannot enforce NOT NULL, so all columns are nullable and quality checks enforce it."""
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    def verify(self, actual_schema: StructType) -> None:
        """Raise `SchemaMismatch` unless `actual_schema` contains every declared column with its declared type."""
        actual_types = {
            field.name.lower(): field.dataType.simpleString() for field in actual_schema
        }
        mismatches = [
            f"{field.name} should be {field.dtype.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.fields
            if actual_types.get(field.name) != field.dtype.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")


DIM_USER = Table(
    "dim_user",
    (
        Field("user_id", ID),
        Field("reg_time", TIME),
        Field("country", TEXT, max_length=4),
        Field("kyc_level", INT, default=0),
        Field("reg_channel", TEXT, max_length=20),
        Field("referrer_id", ID, required=False, refers_to="dim_user"),
        Field("vip_level", INT, default=0),
    ),
    key=("user_id",),
)

DIM_ASSET = Table(
    "dim_asset",
    (
        Field("asset_id", ID),
        Field("symbol", TEXT, max_length=16),
        Field("asset_name", TEXT, max_length=32),
        Field("category", TEXT, max_length=16),
        Field("start_price", PRICE),
    ),
    key=("asset_id",),
    natural_key=("symbol",),
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_id", DATE),
        Field("year", INT),
        Field("month", INT),
        Field("day", INT),
        Field("week", INT),
        Field("quarter", INT),
        Field("is_weekend", INT),
    ),
    key=("date_id",),
)

FACT_TRADE = Table(
    "fact_trade",
    (
        Field("trade_id", ID),
        Field("user_id", ID, refers_to="dim_user"),
        Field("base_asset_id", ID, refers_to="dim_asset"),
        Field("symbol", TEXT, max_length=20),
        Field("side", TEXT, choices=SIDES),
        Field("price", PRICE),
        Field("qty", AMOUNT),
        Field("amount", AMOUNT),
        Field("fee", PRICE),
        Field("ts", TIME),
    ),
    key=("trade_id",),
)

FACT_ORDER = Table(
    "fact_order",
    (
        Field("order_id", ID),
        Field("user_id", ID, refers_to="dim_user"),
        Field("base_asset_id", ID, refers_to="dim_asset"),
        Field("side", TEXT, choices=SIDES),
        Field("price", PRICE),
        Field("qty", AMOUNT),
        Field("status", TEXT, choices=ORDER_STATUSES),
        Field("create_ts", TIME),
        Field("update_ts", TIME),
    ),
    key=("order_id",),
)

FACT_CASH = Table(
    "fact_deposit_withdraw",
    (
        Field("id", ID),
        Field("user_id", ID, refers_to="dim_user"),
        Field("direction", TEXT, choices=DIRECTIONS),
        Field("asset_id", ID, refers_to="dim_asset"),
        Field("amount_usd", AMOUNT),
        Field("ts", TIME),
    ),
    key=("id",),
)

FACT_LOGIN = Table(
    "fact_login",
    (
        Field("id", ID),
        Field("user_id", ID, refers_to="dim_user"),
        Field("login_ts", TIME),
        Field("device", TEXT, max_length=10),
    ),
    key=("id",),
)

FACT_KLINE = Table(
    "fact_kline",
    (
        Field("id", ID),
        Field("asset_id", ID, refers_to="dim_asset"),
        Field("kline_date", DATE),
        Field("open_price", PRICE),
        Field("high_price", PRICE),
        Field("low_price", PRICE),
        Field("close_price", PRICE),
        Field("volume", AMOUNT),
    ),
    key=("id",),
    natural_key=("asset_id", "kline_date"),
)

STAR_SCHEMA = (
    DIM_USER,
    DIM_ASSET,
    DIM_DATE,
    FACT_TRADE,
    FACT_ORDER,
    FACT_CASH,
    FACT_LOGIN,
    FACT_KLINE,
)

# Feeds contain raw, unvalidated rows for their target table, plus a delivery id and a timestamp.
TRADE_FEED = Table(
    "trade_feed",
    (Field("seq", ID), *FACT_TRADE.fields, Field("arrived_at", TIME)),
    key=("seq",),
)
ORDER_FEED = Table(
    "order_feed", (Field("event_id", ID), *FACT_ORDER.fields, Field("arrived_at", TIME))
)
USER_FEED = Table(
    "user_feed", (Field("change_id", ID), *DIM_USER.fields, Field("changed_ts", TIME))
)

FILL_FEED = Table(
    "fill_feed",
    (
        Field("fill_id", ID),
        Field("user_id", ID),
        Field("base_asset_id", ID),
        Field("side", TEXT, choices=SIDES),
        Field("price", PRICE, required=False),
        Field("notional", AMOUNT),
        Field("ts", TIME),
        Field("arrived_at", TIME),
    ),
)

EXPERIMENT_EXPOSURE = Table(
    "experiment_exposure",
    (
        Field("experiment", TEXT),
        Field("user_id", ID),
        Field("arm", INT),
        Field("exposed_ts", TIME),
    ),
)

EXPERIMENT_PLAN = Table(
    "experiment_plan",
    (Field("plan_id", ID), Field("experiment", TEXT), Field("treatment_share", PRICE)),
    key=("plan_id",),
)

FEEDS = (
    TRADE_FEED,
    ORDER_FEED,
    USER_FEED,
    FILL_FEED,
    EXPERIMENT_EXPOSURE,
    EXPERIMENT_PLAN,
)
