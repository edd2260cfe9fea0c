"""Builders for small exchange test datasets. All users, assets and trades are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from tests.comparing import SOURCE_TABLES
from tradelens.sources import schema

Row = dict[str, object]

AS_OF = date(2026, 7, 1)


def parse_ts(text: str) -> datetime:
    """Parse an `MM-dd HH:mm` string as a timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def make_user(
    user_id: int | None, reg_time: str = "05-01 00:00", **overrides: object
) -> Row:
    row = {"country": "FR", "kyc_level": 1, "reg_channel": "organic", "vip_level": 0}
    return {"user_id": user_id, "reg_time": reg_time, **row, **overrides}


def make_asset(asset_id: int, symbol: str, **overrides: object) -> Row:
    row = {"asset_name": symbol, "category": "major", "start_price": 2}
    return {"asset_id": asset_id, "symbol": symbol, **row, **overrides}


def trade(
    trade_id: int | None,
    user_id: int | None = 1,
    ts: str | None = "06-01 12:00",
    **overrides: object,
) -> Row:
    row = {
        "base_asset_id": 1,
        "symbol": "AAA/USDT",
        "side": "BUY",
        "price": 1,
        "qty": 100,
        "amount": 100,
        "fee": "0.1",
    }
    return {"trade_id": trade_id, "user_id": user_id, "ts": ts, **row, **overrides}


def order(
    order_id: int | None,
    status: str | None = "OPEN",
    update_ts: str = "06-01 12:00",
    **overrides: object,
) -> Row:
    row = {
        "user_id": 1,
        "base_asset_id": 1,
        "side": "BUY",
        "price": 1,
        "qty": 1,
        "create_ts": "06-01 12:00",
    }
    return {
        "order_id": order_id,
        "status": status,
        "update_ts": update_ts,
        **row,
        **overrides,
    }


def make_cash_movement(
    movement_id: int, user_id: int = 1, ts: str = "06-01 12:00", **overrides: object
) -> Row:
    row = {"direction": "DEPOSIT", "asset_id": 1, "amount_usd": 100}
    return {"id": movement_id, "user_id": user_id, "ts": ts, **row, **overrides}


def make_fill(fill_id: int, ts: str | None = "06-01 12:00", **overrides: object) -> Row:
    row = {"user_id": 1, "base_asset_id": 1, "side": "BUY", "price": 1, "notional": 100}
    return {"fill_id": fill_id, "ts": ts, "arrived_at": ts, **row, **overrides}


def make_feed_row(row: Row, **delivery_id: int) -> Row:
    """Convert a trade or order to a feed record by adding its delivery id and arrival timestamp."""
    return {**row, **delivery_id, "arrived_at": "07-01 00:00"}


def _coerce_value(value: object, field: schema.Field) -> object:
    if value is not None and isinstance(field.dtype, DecimalType):
        return Decimal(str(value))
    return (
        parse_ts(value)
        if field.dtype == schema.TIME and isinstance(value, str)
        else value
    )


def write_source_tables(data_dir: Path, **tables: list[Row]) -> str:
    """Write one Parquet file per source table. Tables omitted from `tables` are written empty."""
    for table in SOURCE_TABLES:
        rows = [
            {f.name: _coerce_value(row.get(f.name), f) for f in table.fields}
            for row in tables.pop(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(table.struct)),
            data_dir / f"{table.name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate edge cases: ties, day boundaries, a DST gap, extreme decimals, orphaned keys and referral cycles.

    Data is skewed: one user owns a third of each fact table and feed. The misspelled and overlong codes are
    synthetic values that should be rejected.
    """
    rng = random.Random(seed)
    user_ids = [-7, 0, *rng.sample(range(2**33, 2**33 + 500), 44), 2**61]
    days = [
        "03-01",
        "03-07",
        "03-08",
        "03-31",
        "04-01",
        "04-02",
        "05-01",
        "05-02",
        "05-31",
        "06-01",
        "07-01",
        "07-02",
    ]
    offsets = [
        0,
        0,
        1e-6,
        59,
        60,
        60.000001,
        300,
        599.999999,
        1170,
        1200,
        1230,
        3600,
        9000,
        86_340,
        86_399.999999,
    ]
    amounts = [
        0,
        -5,
        "0.00000001",
        "1.005",
        100,
        100,
        5000,
        "4999.99999999",
        "123456789012345.67891234",
    ]
    fees = [
        0,
        "-0.005",
        "0.00000001",
        "0.005",
        "0.1",
        "0.1",
        "0.09999999",
        "0.10000002",
        "98765432109.87654321",
    ]
    prices = [
        0,
        -1,
        "0.00000001",
        "0.00000007",
        1,
        3,
        3,
        "2.99999999",
        "999999999999.99999999",
    ]
    sides = ["BUY", "BUY", "SELL", "SELL", "buy", "Sell", "BUY ", ""]
    statuses = [
        "FILLED",
        "FILLED",
        "filled",
        "PARTIAL",
        "CANCELED",
        "open",
        "OPEN ",
        "CANCELLED",
    ]

    def random_ts() -> datetime:
        return parse_ts(f"{rng.choice(days)} 00:00") + timedelta(
            seconds=rng.choice(offsets)
        )

    def random_user_id() -> int:
        return (
            user_ids[2]
            if rng.random() < 1 / 3
            else rng.choice([*user_ids[:36], user_ids[-1], 999])
        )

    def random_user(user_id: int) -> Row:
        return make_user(
            user_id,
            reg_time=min(random_ts(), random_ts()),
            country=rng.choice(["FR", "fr", "", "NA", "FR ", "四个字符", "LONGER"]),
            kyc_level=rng.randint(-1, 3),
            reg_channel=rng.choice(
                ["organic", "Organic", "organic ", "", "a.b`c", "街头", "*", "x" * 21]
            ),
            referrer_id=rng.choice(
                [None, None, 999, user_id, *rng.choices(user_ids, k=8)]
            ),
            vip_level=rng.choice([0, 0, 0, 0, 1, 5, 9]),
        )

    def random_trade_fields() -> Row:
        fields = {
            "side": rng.choice(sides),
            "price": rng.choice(prices),
            "qty": rng.choice(amounts),
        }
        return {
            "user_id": random_user_id(),
            "base_asset_id": rng.choice([1, 1, 1, 2, 3, 9]),
            **fields,
        }

    def random_trade(trade_id: int) -> Row:
        symbol = rng.choices(["AAA/USDT", "链" * 20, "A" * 20 + " "], [8, 1, 1])[0]
        return trade(
            trade_id,
            ts=random_ts(),
            symbol=symbol,
            amount=rng.choice(amounts),
            fee=rng.choice(fees),
            **random_trade_fields(),
        )

    def random_order(order_id: int) -> Row:
        return order(
            order_id,
            rng.choice(statuses),
            update_ts=random_ts(),
            create_ts=random_ts(),
            **random_trade_fields(),
        )

    def random_fill(fill_id: int) -> Row:
        ts = random_ts()
        arrived_at = ts + timedelta(
            seconds=rng.choice([0, 0, 1, 3600, 3600.000001, 864_000, -8_640_000])
        )
        row = inject_nulls(
            make_fill(
                fill_id, ts, notional=rng.choice(amounts), **random_trade_fields()
            )
        )
        return {**row, "fill_id": fill_id, "arrived_at": arrived_at}

    def random_kline(kline_id: int) -> Row:
        ohlc = {
            f"{name}_price": rng.choice(prices[:-1])
            for name in ("open", "high", "low", "close")
        }
        day = random_ts().date()
        return {
            "id": kline_id,
            "asset_id": rng.choice([1, 2, 9]),
            "kline_date": day,
            "volume": "0.00005",
            **ohlc,
        }

    def inject_nulls(row: Row) -> Row:
        return {
            name: None if rng.random() < 0.03 else value for name, value in row.items()
        }

    def inject_duplicates(rows: list[Row]) -> list[Row]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), len(rows) + len(rows) // 4
        )

    trades = [random_trade(trade_id) for trade_id in rng.sample(range(-50, 2000), 600)]
    experiments = {
        "starter_bonus": [0, 1, 0, 1, 2],
        "Starter_Bonus": [0, 1],
        "no_control": [1, -1],
    }
    directions = ["DEPOSIT", "DEPOSIT", "deposit", "DEPOSIT ", "WITHDRAW", "Withdraw"]
    return {
        "dim_user": [random_user(user_id) for user_id in user_ids],
        "dim_asset": [
            make_asset(1, "AAA"),
            make_asset(2, "b'b", category="Major", start_price="0.00000003"),
            make_asset(3, "USDX", category="StableCoin"),
            make_asset(4, "IDLE", category="altcoin", start_price=0),
        ],
        "fact_trade": trades
        + [
            {**row, "trade_id": -100 - i}
            for i, row in enumerate(rng.choices(trades[:20], k=15))
        ],
        "fact_order": [random_order(order_id) for order_id in range(-5, 200)],
        "fact_deposit_withdraw": [
            make_cash_movement(
                i,
                random_user_id(),
                random_ts(),
                direction=rng.choice(directions),
                amount_usd=rng.choice(amounts),
            )
            for i in range(150)
        ],
        "fact_login": [
            {
                "id": i,
                "user_id": random_user_id(),
                "login_ts": random_ts(),
                "device": rng.choice(["web", "WEB", "ios ", "", "é"]),
            }
            for i in range(250)
        ],
        "fact_kline": [random_kline(i) for i in range(40)],
        "trade_feed": [
            make_feed_row(
                inject_nulls(
                    random_trade(
                        rng.choice([3000, rng.randint(1900, 2100), 4000 + seq])
                    )
                ),
                seq=seq,
            )
            for seq in rng.sample(range(-10, 900), 200)
        ],
        "order_feed": inject_duplicates(
            [
                {
                    **inject_nulls(random_order(rng.randint(170, 230))),
                    "event_id": i,
                    "arrived_at": random_ts(),
                }
                for i in range(250)
            ]
        ),
        "user_feed": inject_duplicates(
            [
                {
                    **inject_nulls(random_user(random_user_id())),
                    "change_id": i,
                    "changed_ts": random_ts(),
                }
                for i in range(200)
            ]
        ),
        "fill_feed": inject_duplicates([random_fill(i) for i in range(300)]),
        "experiment_plan": [
            {"plan_id": i, "experiment": "starter_bonus", "treatment_share": share}
            for i, share in enumerate(["0.5", "0.25", 50, None, -1])
        ],
        "experiment_exposure": inject_duplicates(
            [
                inject_nulls(
                    {
                        "experiment": name,
                        "user_id": random_user_id(),
                        "arm": rng.choice(arms),
                        "exposed_ts": random_ts(),
                    }
                )
                for name, arms in experiments.items()
                for _ in range(50)
            ]
        ),
    }
