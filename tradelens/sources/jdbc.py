"""Read and write relational databases over JDBC. The JDBC driver jar must be on Spark's classpath."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType, TimestampNTZType

from tradelens.concurrency import run_concurrently
from tradelens.sources.base import Source
from tradelens.sources.schema import SchemaMismatch, Table
from tradelens.sources.scratch import is_single_process, materialize, unique_name

SETTINGS_PREFIX = "spark.tradelens.jdbc."
STAGING_ATTEMPTS = 3

_CUTS_PER_QUERY = 48


class IncompleteWrite(RuntimeError):
    """Raised when a table's row count does not match the number of rows written to it."""


@dataclass(frozen=True)
class Database:
    """Connection settings and dialect limits for a JDBC database.

    `properties` holds credentials and any other JDBC options. `connections` limits the number of tasks that use the
    database concurrently. `rename` is the SQL template for renaming a table. The other fields control the column types
    of new tables.

    Spark passes TIMESTAMP_NTZ values to JDBC as UTC, so the connection must use UTC as well (for MySQL, add
    `connectionTimeZone=UTC` to the URL). If it cannot, `times_as_text` stores them as strings to avoid time zone shifts.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    max_precision: int = 38
    text_type: str | None = None
    times_as_text: bool = False
    rename: str = "ALTER TABLE {} RENAME TO {}"


def _dialect_overrides(url: str) -> dict[str, int | str]:
    """Return the dialect-specific overrides of the `Database` defaults for `url`."""
    return (
        {"max_precision": 31, "rename": "RENAME TABLE {} TO {}"}
        if url.startswith("jdbc:derby:")
        else {}
    )


def embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Apache Derby database in Spark's JVM for testing. It needs no server and opens no port."""
    if not is_single_process(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; on a cluster, set {SETTINGS_PREFIX}url"
        )
    system_properties = spark._jvm.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.file", f"{tempfile.gettempdir()}/{unique_name('derby')}.log"
    )
    url = f"jdbc:derby:memory:{unique_name('trial')};create=true"
    zone_id = spark._jvm.java.time.ZoneId.systemDefault().normalized().getId()
    return Database(
        url,
        text_type="VARCHAR(32672)",
        times_as_text=zone_id != "Z",
        **_dialect_overrides(url),
    )


def session_database(spark: SparkSession, url: str | None = None) -> Database:
    """Return the database at `url`, falling back to `spark.tradelens.jdbc.url` and then to an embedded database.

    `spark.tradelens.jdbc.connections` limits concurrent connections. Every other session setting under that prefix,
    such as `user` and `password`, is passed as a JDBC option.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    configured_url = settings.pop("url", None)
    connections = settings.pop("connections", Database.connections)
    url = url or configured_url
    if not url:
        return embedded_database(spark)
    return Database(url, settings, int(connections), **_dialect_overrides(url))


def quoted_column(spark: SparkSession, database: Database, name: str) -> str:
    """Quote a column name for the database's dialect, as Spark does when it creates columns."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier(name)


def _read_options(database: Database) -> dict[str, str]:
    return {"preferTimestampNTZ": "true", "fetchsize": "10000", **database.properties}


def read_jdbc_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Push `query` down to the database and fetch only the result. The query must use the database's dialect."""
    return (
        spark.read.format("jdbc")
        .options(url=database.url, query=query, **_read_options(database))
        .load()
    )


class _IdRange(NamedTuple):
    low: int
    high: int
    rows: int


def _id_ranges(
    spark: SparkSession, database: Database, table: str, column: str, cuts: list[int]
) -> list[_IdRange]:
    """Bucket ids in the database and return the min, max and row count of each non-empty bucket.

    `cuts` are inclusive upper bounds. Ids above the last one go into a final bucket.
    """
    cases = " ".join(
        f"WHEN {column} <= {bound} THEN {index}" for index, bound in enumerate(cuts)
    )
    bucket_query = f"SELECT {column} AS v, CASE {cases} ELSE -1 END AS part FROM {table} WHERE {column} IS NOT NULL"
    query = f"SELECT MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n FROM ({bucket_query}) ids GROUP BY part"
    return sorted(
        _IdRange(*map(int, row))
        for row in read_jdbc_query(spark, database, query).collect()
    )


def _slices(
    spark: SparkSession, database: Database, table: str, split_by: str
) -> list[str]:
    """Build up to one partition predicate per connection, balancing row counts even when ids are skewed.

    Ranges larger than half the target partition size are split until they fit that limit or contain a single id.
    """
    column = quoted_column(spark, database, split_by)
    ranges = _id_ranges(spark, database, table, column, [0])
    target_size = sum(r.rows for r in ranges) / database.connections
    while oversized := [
        r for r in ranges if r.rows > target_size / 2 and r.low < r.high
    ]:
        fanout = max(2, _CUTS_PER_QUERY // len(oversized))
        bounds = {
            low + (high - low) * step // fanout
            for low, high, _ in oversized
            for step in range(1, fanout + 1)
        }
        range_filter = " OR ".join(
            f"{column} BETWEEN {low} AND {high}" for low, high, _ in oversized
        )
        subquery = f"(SELECT {column} FROM {table} WHERE {range_filter}) crowded"
        ranges = sorted(
            {*ranges} - {*oversized}
            | {*_id_ranges(spark, database, subquery, column, sorted(bounds))}
        )

    row_offsets = accumulate((r.rows for r in ranges), initial=0)
    upper_bounds = list(
        {
            offset // target_size: r.high for r, offset in zip(ranges, row_offsets)
        }.values()
    )[:-1]
    if not upper_bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} > {low} AND {column} <= {high}"
        for low, high in pairwise(upper_bounds)
    ]
    return [
        f"({column} <= {upper_bounds[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} > {upper_bounds[-1]}",
    ]


def read_jdbc_table(
    spark: SparkSession, database: Database, table: str, split_by: str
) -> DataFrame:
    """Read a whole table in parallel, one range of the integer column `split_by` per connection.

    The outer ranges are open-ended and the first also includes nulls, so every row is read exactly once.
    """
    predicates = _slices(spark, database, table, split_by)
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=_read_options(database)
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast and alias columns to match `schema`, since the database may have changed their types or name casing."""
    return rows.select(
        *[
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        ]
    )


def _row_count(spark: SparkSession, database: Database, table: str) -> int:
    return int(
        read_jdbc_query(spark, database, f"SELECT COUNT(*) AS n FROM {table}").first()[
            0
        ]
    )


def _to_jdbc_column(column: StructField, database: Database) -> Column:
    value, dtype = F.col(column.name), column.dataType
    # By default, the dialect fits a wide decimal by reducing its scale. Keep the scale and fail on overflow instead.
    if isinstance(dtype, DecimalType) and dtype.precision > database.max_precision:
        return value.cast(DecimalType(database.max_precision, dtype.scale))
    if isinstance(dtype, TimestampNTZType) and database.times_as_text:
        return value.cast("string")
    return value


def _write(
    rows: DataFrame, database: Database, table: str, mode: str, batch_size: int
) -> None:
    jdbc_df = rows.select(
        *[
            _to_jdbc_column(column, database).alias(column.name)
            for column in rows.schema
        ]
    )
    options = {
        "url": database.url,
        "dbtable": table,
        "batchsize": batch_size,
        "numPartitions": database.connections,
    }
    string_columns = [name for name, dtype in jdbc_df.dtypes if dtype == "string"]
    if database.text_type and string_columns:
        options["createTableColumnTypes"] = ", ".join(
            f"{name} {database.text_type}" for name in string_columns
        )
    jdbc_df.write.format("jdbc").options(**{**options, **database.properties}).mode(
        mode
    ).save()


def _in_one_transaction(
    spark: SparkSession, database: Database, *statements: str
) -> None:
    properties = spark._jvm.java.util.Properties()
    properties.putAll(dict(database.properties))
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise


@contextmanager
def _staging_table(
    rows: DataFrame, database: Database, table: str, batch_size: int
) -> Iterator[str]:
    """Load a staging table for `table` in parallel and yield its name. On exit, drop whichever table has that name.

    A task that is lost just after committing is retried and inserts duplicates. Staging makes it possible to detect
    this from the row count and retry the load.
    """
    spark = rows.sparkSession
    expected_count = rows.count()
    staging = unique_name("staging")
    _write(rows.limit(0), database, staging, "error", batch_size)
    try:
        for _ in range(STAGING_ATTEMPTS):
            _write(rows, database, staging, "overwrite", batch_size)
            if _row_count(spark, database, staging) == expected_count:
                break
        else:
            raise IncompleteWrite(
                f"could not stage exactly {expected_count} rows for {table}, which is unchanged"
            )
        yield staging
    finally:
        _in_one_transaction(spark, database, f"DROP TABLE {staging}")


def _ensure_table(
    rows: DataFrame, database: Database, table: str, batch_size: int
) -> None:
    """Create the table if it does not exist, and validate that it has all the columns of `rows`."""
    _write(rows.limit(0), database, table, "ignore", batch_size)
    existing_columns = read_jdbc_query(
        rows.sparkSession, database, f"SELECT * FROM {table}"
    ).columns
    for name in rows.columns:
        if name.lower() not in map(str.lower, existing_columns):
            raise SchemaMismatch(f"{name} is not a column of {table}")


def append_jdbc(
    rows: DataFrame, database: Database, table: str, batch_size: int = 5000
) -> None:
    """Append rows whose key is not yet in the table, creating the table if needed.

    The key is the first column and must be an integer. Staged rows are inserted in one transaction per key range, so
    rerunning after a partial failure inserts only the missing ranges.
    """
    spark, key = rows.sparkSession, rows.columns[0]
    _ensure_table(rows, database, table, batch_size)
    if rows.isEmpty():
        return
    in_key_range = F.col(key).between(*rows.agg(F.min(key), F.max(key)).first())
    existing_keys = materialize(
        read_jdbc_table(spark, database, table, key).select(key).where(in_key_range)
    )
    columns = ", ".join(quoted_column(spark, database, name) for name in rows.columns)
    with _staging_table(
        rows.join(existing_keys, key, "left_anti"), database, table, batch_size
    ) as staging:
        insert_sql = (
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} WHERE "
        )
        predicates = _slices(spark, database, staging, key)
        run_concurrently(
            spark,
            {
                p: partial(_in_one_transaction, spark, database, insert_sql + p)
                for p in predicates
            },
        )


def overwrite_jdbc(
    rows: DataFrame, database: Database, table: str, batch_size: int = 5000
) -> None:
    """Create or replace a table by swapping in a fully loaded staging table, which avoids copying rows twice.

    Indexes and table-level grants are not preserved, so grant access at the schema level.
    """
    _ensure_table(rows, database, table, batch_size)
    with _staging_table(rows, database, table, batch_size) as staging:
        temp_name = unique_name("swap")
        renames = [(table, temp_name), (staging, table), (temp_name, staging)]
        _in_one_transaction(
            rows.sparkSession,
            database,
            *(database.rename.format(*pair) for pair in renames),
        )


class DatabaseSource(Source):
    """Reads the exchange's tables over JDBC in parallel, partitioned by the first key column or else `user_id`.

    `prefix` is prepended to each table name in the database.
    """

    def __init__(self, spark: SparkSession, database: Database, prefix: str = ""):
        super().__init__(spark)
        self.database = database
        self.prefix = prefix

    def read(self, table: Table) -> DataFrame:
        split_by = table.key[0] if table.key else "user_id"
        return conform_to_schema(
            read_jdbc_table(
                self.spark, self.database, self.prefix + table.name, split_by
            ),
            table.struct,
        )
