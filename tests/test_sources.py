"""Tests for Parquet I/O, versioned tables, scratch storage and JDBC."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.exchange import trade
from tradelens.sources import jdbc, scratch
from tradelens.sources.parquet import SUCCESS_MARKER, Folder, append_missing
from tradelens.sources.schema import FACT_TRADE, SchemaMismatch
from tradelens.sources.versioned import VersionedTable


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id int, value string")


@pytest.fixture
def configure_cluster(configure):
    """Like `configure`, for settings that are normally fixed when the application starts."""
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    return configure


@pytest.fixture
def named_derby(spark, configure):
    """Point the session's JDBC URL at an embedded Derby database, as a deployment would for its own database."""
    configure(jdbc.SETTINGS_PREFIX + "url", jdbc.embedded_database(spark).url)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.drop("fee"), "fee should be decimal.20,8. but is missing"),
        (
            lambda df: df.withColumn("ts", F.col("ts").cast("string")),
            "ts should be timestamp_ntz but is string",
        ),
    ],
)
def test_schema_validation_rejects_missing_or_mistyped_column(
    spark, exchange, tmp_path, damage, complaint
):
    damage(exchange(fact_trade=[trade(1)]).trades).write.parquet(
        f"{tmp_path}/fact_trade.parquet"
    )
    with pytest.raises(SchemaMismatch, match=complaint):
        Folder(spark, str(tmp_path), verify=True).read(FACT_TRADE)


def test_append_missing_skips_existing_keys(pairs, tmp_path):
    append_missing(pairs((1, "a")), f"{tmp_path}/table", "id")
    result = append_missing(pairs((1, "again"), (2, "b")), f"{tmp_path}/table", "id")
    assert sorted(result.collect()) == [(1, "a"), (2, "b")]


def test_upserts_keep_one_row_per_key_through_compaction(spark, pairs, tmp_path):
    expected = {}
    for step in range(5):
        updates = {step: "new", step // 2: f"changed in {step}"}
        VersionedTable(spark, str(tmp_path), ["id"], max_pending=2).upsert(
            pairs(*updates.items())
        )
        expected |= updates
        assert sorted(
            VersionedTable(spark, str(tmp_path), ["id"]).read().collect()
        ) == sorted(expected.items())
    assert len(VersionedTable(spark, str(tmp_path), ["id"]).superseded()) == 4


def test_small_upserts_avoid_full_rewrite_and_clean_up_superseded_deltas(
    spark, tmp_path
):
    def make_df(start, end, salt):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"xxhash64(id, {salt}) AS value"
        )

    VersionedTable(spark, str(tmp_path), ["id"]).replace(make_df(0, 1, 0))
    table = VersionedTable(spark, str(tmp_path), ["id"], max_pending=2)
    table.replace(make_df(0, 20_000, 0))
    for step in range(1, 10):
        table.upsert(make_df(step // 2, step // 2 + 1, step))
    updates = dict(make_df(key, key + 1, 2 * key + 1).first() for key in range(5))
    assert (
        dict(table.read().collect()) == dict(make_df(0, 20_000, 0).collect()) | updates
    )
    # The first snapshot is retained because a different run wrote it.
    assert sorted(path.name for path in tmp_path.glob("*-full")) == [
        "0000000001-full",
        "0000000002-full",
    ]
    assert len(list(tmp_path.iterdir())) <= 7


def test_uncommitted_write_is_not_visible_to_readers(spark, pairs, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.replace(pairs((1, "old")))
    writer = pairs((1, "half-written")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{tmp_path}/0000000002-full")
    assert not Path(tmp_path, "0000000002-full", SUCCESS_MARKER).exists()
    assert table.read().collect() == [(1, "old")]
    table.upsert(pairs((2, "later")))
    assert sorted(table.read().collect()) == [(1, "old"), (2, "later")]


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, configure_cluster, tmp_path
):
    (tmp_path / "someone_elses").touch()
    configure_cluster(scratch.CHECKPOINT_SETTING, str(tmp_path))
    materialized = scratch.materialize(spark.range(3))
    assert materialized.count() == 3 and all(
        str(tmp_path) in uri for uri in materialized.inputFiles()
    )
    scratch.discard_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["someone_elses"]


def test_local_fallbacks_are_rejected_on_cluster(spark, configure_cluster, monkeypatch):
    configure_cluster(scratch.CHECKPOINT_SETTING, "")
    configure_cluster("spark.master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_path(spark, "rows")
    with pytest.raises(RuntimeError, match="embedded"):
        jdbc.session_database(spark)


@pytest.mark.parametrize("times_as_text", [False, True])
def test_partitioned_jdbc_read_covers_sparse_and_extreme_ids(
    spark, exchange, times_as_text
):
    ids = [-(2**63), -1, 0, 1, 2, 3, 10**12, 2**63 - 1]
    trades = exchange(
        fact_trade=[trade(i, symbol=" 链 é ", ts="03-08 02:30:00.000001") for i in ids]
    ).trades
    database = replace(jdbc.embedded_database(spark), times_as_text=times_as_text)
    jdbc.append_jdbc(trades.where("trade_id < 2"), database, "fact_trade", batch_size=3)
    jdbc.append_jdbc(
        trades.where("trade_id >= 2"), database, "fact_trade", batch_size=3
    )
    result = jdbc.DatabaseSource(spark, database).trades
    assert result.rdd.getNumPartitions() > 1
    assert sorted(result.collect()) == sorted(trades.collect())


def test_jdbc_read_balances_partitions_for_skewed_ids(spark):
    ids = [
        -(2**63),
        *range(-20, 0),
        *range(2**33, 2**33 + 1900),
        *(2**power for power in range(34, 63)),
        None,
    ]
    database = jdbc.embedded_database(spark)
    jdbc.overwrite_jdbc(
        spark.createDataFrame([(row_id,) for row_id in ids], "id bigint"),
        database,
        "skewed",
    )
    result = jdbc.read_jdbc_table(spark, database, "skewed", "id")
    sizes = [
        row["count"] for row in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == len(ids) and max(sizes) < 2 * len(ids) / database.connections


def test_rerun_completes_jdbc_append_interrupted_between_key_ranges(
    spark, pairs, monkeypatch
):
    database = jdbc.embedded_database(spark)
    df = pairs(*enumerate("abcdefghij"))
    execute = jdbc._in_one_transaction

    def fail_first_key_range(spark, database, *statements):
        if "IS NULL" in statements[0]:
            raise OSError("connection lost")
        execute(spark, database, *statements)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(jdbc, "_in_one_transaction", fail_first_key_range)
        jdbc.append_jdbc(df, database, "log")
    assert 0 < jdbc.read_jdbc_table(spark, database, "log", "id").count() < 10
    jdbc.append_jdbc(df, database, "log")
    assert (
        sorted(jdbc.read_jdbc_table(spark, database, "log", "id").collect())
        == df.collect()
    )


def test_jdbc_overwrite_preserves_scale_of_high_precision_decimal(spark):
    database = jdbc.embedded_database(spark)
    for rows in (
        [(1, Decimal(5)), (2, Decimal(6))],
        [(3, Decimal("1234567890123456789012.00000001"))],
    ):
        jdbc.overwrite_jdbc(
            spark.createDataFrame(rows, "id int, total decimal(38,8)"), database, "mart"
        )
    assert jdbc.read_jdbc_table(spark, database, "mart", "id").collect() == rows


def simulate_task_retries(monkeypatch, times):
    """Make the next `times` JDBC staging writes insert their rows twice, as if a task were retried after committing."""
    original_write = jdbc._write
    retry_modes = ["append"] * times

    def write_with_duplicates(df, database, table, mode, batch_size):
        original_write(df, database, table, mode, batch_size)
        if retry_modes and mode == "overwrite":
            original_write(df, database, table, retry_modes.pop(), batch_size)

    monkeypatch.setattr(jdbc, "_write", write_with_duplicates)


@pytest.mark.parametrize("load", [jdbc.append_jdbc, jdbc.overwrite_jdbc])
def test_jdbc_load_has_no_duplicates_after_task_retry(spark, pairs, monkeypatch, load):
    database = jdbc.embedded_database(spark)
    simulate_task_retries(monkeypatch, times=1)
    load(pairs((1, "a")), database, "mart")
    assert jdbc.read_jdbc_table(spark, database, "mart", "id").collect() == [(1, "a")]


def test_failed_jdbc_load_preserves_target_and_drops_staging_tables(
    spark, pairs, monkeypatch
):
    database = jdbc.embedded_database(spark)
    jdbc.overwrite_jdbc(pairs((1, "old")), database, "mart")
    with pytest.raises(Exception, match="not a column"):
        jdbc.overwrite_jdbc(pairs((2, "new")).toDF("id", "other"), database, "mart")
    simulate_task_retries(monkeypatch, times=jdbc.STAGING_ATTEMPTS)
    with pytest.raises(jdbc.IncompleteWrite):
        jdbc.overwrite_jdbc(pairs((2, "new")), database, "mart")

    assert jdbc.read_jdbc_table(spark, database, "mart", "id").collect() == [(1, "old")]
    tables = jdbc.read_jdbc_query(
        spark, database, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert tables.collect() == [("MART",)]


def test_connection_uses_session_config_and_omits_password_from_repr(spark, configure):
    # The URL and password are dummy values; no connection is opened.
    for name, value in {
        "url": "jdbc:example://reports",
        "password": "made-up",
        "connections": "3",
    }.items():
        configure(jdbc.SETTINGS_PREFIX + name, value)
    database = jdbc.session_database(spark)
    assert database == jdbc.Database(
        "jdbc:example://reports", {"password": "made-up"}, connections=3
    )
    assert "made-up" not in repr(database)


def test_configured_derby_database_supports_null_and_long_strings(
    spark, pairs, named_derby
):
    database = jdbc.session_database(spark)
    rows = [(1, None), (2, "x" * 40_000)]
    jdbc.overwrite_jdbc(pairs(*rows), database, "notes")
    assert (
        sorted(jdbc.read_jdbc_table(spark, database, "notes", "id").collect()) == rows
    )
