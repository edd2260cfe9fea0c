from pathlib import Path

import pytest

from tests.exchange import make_asset, make_feed_row, trade, make_user
from tradelens import cli
from tradelens.sources import jdbc
from tradelens.sources.scratch import unique_name

DIMENSIONS = {
    "dim_user": [make_user(1), make_user(2)],
    "dim_asset": [make_asset(1, "AAA")],
}
AS_OF = "--as-of 2026-07-01"


@pytest.fixture
def source(exchange):
    return exchange(
        **DIMENSIONS,
        fact_trade=[trade(1), trade(2, 2)],
        trade_feed=[make_feed_row(trade(3), seq=1)],
    )


@pytest.fixture
def run(spark):
    return lambda command, *extra_args: cli.run(
        spark, cli.parse_arguments([*command.split(), *extra_args])
    )


@pytest.mark.parametrize(
    ("command", "output"),
    [
        (
            f"load-star-schema --database cli_star --first-day 2026-01-01 {AS_OF}",
            "dim_date",
        ),
        ("audit-constraints", "constraint_violations"),
        ("load-trades", "quarantine/fact_trade"),
        ("merge-orders", "fact_order"),
        ("merge-users", "dim_user"),
        (f"build-warehouse --database cli_layers {AS_OF}", "ads/ads_user_rfm"),
        ("update-user-daily --batches 2", "dws_user_daily"),
        (
            f"nightly --database cli_nightly --stop-after detail {AS_OF}",
            "warehouse/dwd/dwd_trade_detail",
        ),
        (f"business-suite {AS_OF}", "gmv_outliers"),
        ("analyst-digest", "ab_test"),
        (f"growth-report {AS_OF}", "funnel_steps"),
        (f"churn-models {AS_OF}", "churn_metrics"),
        (f"winback {AS_OF}", "churn_winback_list"),
    ],
    ids=lambda text: text.split()[0],
)
def test_job_writes_output(run, source, tmp_path, command, output):
    assert run(f"{command} --source {source.location} --target {tmp_path}") == 0
    assert list(Path(tmp_path, output).rglob("*.parquet"))


def test_failed_quality_gate_returns_nonzero_exit_code(run, exchange, tmp_path):
    source = exchange(**DIMENSIONS, fact_trade=[trade(1), trade(1)])
    database = unique_name("cli")
    assert (
        run(
            f"build-warehouse --source {source.location} --target {tmp_path} --database {database} {AS_OF}"
        )
        == 1
    )


def test_rfm_job_reads_jdbc_and_writes_scores_to_lake_and_mart(
    spark, run, source, tmp_path, monkeypatch
):
    database = jdbc.embedded_database(spark)
    monkeypatch.setattr(
        jdbc, "session_database", lambda _spark, url: {database.url: database}[url]
    )
    jdbc.append_jdbc(source.trades, database, "fact_trade")
    jdbc.append_jdbc(source.assets, database, "dim_asset")
    for _ in range(2):
        assert (
            run(
                f"rfm-revenue --source {database.url} --target {tmp_path} --mart-url {database.url} {AS_OF}"
            )
            == 0
        )
    lake_rows = sorted(spark.read.parquet(f"{tmp_path}/rfm_scores").collect())
    assert [row.user_id for row in lake_rows] == [1, 2]
    assert (
        sorted(jdbc.read_jdbc_table(spark, database, "rfm_scores", "user_id").collect())
        == lake_rows
    )


@pytest.mark.parametrize(
    ("command", "trades"), [("build-warehouse", 2), ("nightly --stop-after test", 3)]
)
def test_builds_warehouse_from_jdbc_source(
    spark, run, source, tmp_path, monkeypatch, command, trades
):
    database = jdbc.embedded_database(spark)
    db_prefix = unique_name("cli")
    monkeypatch.setattr(
        jdbc, "session_database", lambda _spark, url: {database.url: database}[url]
    )
    for table in ("fact_trade", "dim_user", "dim_asset", "trade_feed"):
        jdbc.overwrite_jdbc(source.read(cli.TABLES[table]), database, table)
    assert (
        run(
            f"{command} --source {database.url} --target {tmp_path} --database {db_prefix} {AS_OF}"
        )
        == 0
    )
    assert spark.table(f"{db_prefix}_ads.ads_revenue_daily").first().trades == trades


def test_score_churn_loads_model_saved_by_train_churn(spark, run, exchange, tmp_path):
    source = exchange(**DIMENSIONS, fact_trade=[trade(1)])
    assert (
        run(f"train-churn --source {source.location} --model {tmp_path}/model {AS_OF}")
        == 0
    )
    assert (
        run(
            f"score-churn --source {source.location} --model {tmp_path}/model --target {tmp_path} {AS_OF}"
        )
        == 0
    )
    scores_df = spark.read.parquet(f"{tmp_path}/churn_batch_scores")
    assert dict(scores_df.select("user_id", "predicted").collect()) == {1: 0, 2: 1}


def test_stream_processes_available_data_and_stops(run, source, tmp_path):
    source.trades.write.parquet(f"{tmp_path}/landing/fact_trade")
    assert (
        run(
            f"stream rfm-metrics --source {source.location} --landing {tmp_path}/landing --target {tmp_path}"
        )
        == 0
    )
    assert list(Path(tmp_path, "rfm_metrics").rglob("*.parquet"))


def test_query_and_sql_commands_print_or_write_results(
    spark, run, source, tmp_path, capsys
):
    assert run(f"query platform_overview --source {source.location}") == 0
    assert "total_gmv_usdt" in capsys.readouterr().out
    step_args = ("--step", "payers", "SELECT DISTINCT user_id FROM fact_trade")
    command = (
        f"sql --source {source.location} --table fact_trade --output {tmp_path}/answer"
    )
    assert run(command, *step_args, "SELECT count(*) AS n FROM payers") == 0
    assert spark.read.parquet(f"{tmp_path}/answer").first().n == 2
