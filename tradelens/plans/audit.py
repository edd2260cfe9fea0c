"""Audit the stored star schema against its declared constraints without modifying the audited tables."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.codes import has_code
from tradelens.functions.money import zero_if_null
from tradelens.operators.joins import lookup_join, union_all
from tradelens.sources import schema
from tradelens.sources.base import Source
from tradelens.sources.parquet import replace_parquet
from tradelens.sources.scratch import materialize

AUDITED = tuple(table for table in schema.STAR_SCHEMA if table is not schema.DIM_DATE)
# Foreign keys are not enforced, so references to deleted users or delisted assets are reported but pass the audit.
ORPHAN = "orphan"


class _Rule(NamedTuple):
    name: str
    columns: tuple[str, ...]
    violations: DataFrame


def _find_duplicates(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return all rows with a duplicate key. String comparison is case- and accent-insensitive."""
    key_exprs = [
        (
            F.collate(name, "UNICODE_CI_AI")
            if df.schema[name].dataType == schema.TEXT
            else name
        )
        for name in key
    ]
    key_aliases = [f"_part_{i}" for i in range(len(key))]
    keyed_df = df.select("*", *key_exprs).toDF(*df.columns, *key_aliases)
    return keyed_df.join(
        keyed_df.groupBy(key_aliases).count().where("count > 1"),
        key_aliases,
        "left_semi",
    )


def _find_orphan_ids(tables: dict[schema.Table, DataFrame]) -> DataFrame:
    """Return the distinct foreign key values missing from their `dimension`.

    The result is usually small, so joining it back does not shuffle the fact tables.
    """
    references = [
        (table, field) for table in tables for field in table.fields if field.refers_to
    ]
    dimensions = [
        table
        for table in tables
        if any(field.refers_to == table.name for _, field in references)
    ]
    fk_dfs = [
        tables[table].select(F.lit(field.refers_to), field.name, F.lit(False))
        for table, field in references
    ]
    pk_dfs = [
        tables[table].select(F.lit(table.name), *table.key, F.lit(True))
        for table in dimensions
    ]
    ids = union_all(df.toDF("dimension", "missing", "known") for df in fk_dfs + pk_dfs)
    return materialize(
        ids.groupBy("dimension", "missing")
        .agg(F.max("known").alias("known"))
        .where("NOT known")
    )


def _build_rules(
    table: schema.Table, df: DataFrame, orphan_ids: DataFrame
) -> Iterator[_Rule]:
    if table.natural_key:
        yield _Rule(
            "unique", table.natural_key, _find_duplicates(df, table.natural_key)
        )
    for field in table.fields:
        if field.choices:
            yield _Rule(
                "enum", (field.name,), df.where(~has_code(field.name, *field.choices))
            )
        if field.max_length is not None:
            yield _Rule(
                "length",
                (field.name,),
                df.where(F.length(field.name) > field.max_length),
            )
        if field.refers_to:
            ids = orphan_ids.where(F.col("dimension") == field.refers_to).select(
                F.col("missing").alias(field.name)
            )
            yield _Rule(ORPHAN, (field.name,), lookup_join(df, ids, field.name))


def audit_constraints(source: Source, target: str) -> DataFrame:
    """Write every violation of a natural key, enumeration, length or reference to `<target>/constraint_violations`.

    Returns one row per table, column and rule, with its `checked_rows` and `violating_rows` and whether it `passed`.
    """
    tables = {table: source.read(table) for table in AUDITED}
    orphan_ids = _find_orphan_ids(tables)
    rules = {
        table: list(_build_rules(table, df, orphan_ids)) for table, df in tables.items()
    }
    labels = ["table_name", "column_name", "rule"]

    def build_labels(table: schema.Table, rule: _Rule) -> list[Column]:
        return [
            F.lit(text).alias(name)
            for name, text in zip(
                labels, (table.name, ",".join(rule.columns), rule.name)
            )
        ]

    def select_violations(table: schema.Table, rule: _Rule) -> DataFrame:
        value = F.concat_ws(",", *rule.columns).alias("value")
        return rule.violations.select(
            *build_labels(table, rule), F.col(table.key[0]).alias("row_id"), value
        )

    def count_checked_rows(table: schema.Table) -> DataFrame:
        rule_labels = F.array(
            *[F.struct(*build_labels(table, rule)) for rule in rules[table]]
        )
        return (
            tables[table]
            .agg(F.count("*").alias("checked_rows"))
            .select(F.inline(rule_labels), "checked_rows")
        )

    violations = union_all(
        select_violations(table, rule) for table in tables for rule in rules[table]
    )
    violation_counts = (
        replace_parquet(violations, f"{target}/constraint_violations")
        .groupBy(labels)
        .count()
    )
    rule_counts = union_all(map(count_checked_rows, tables)).join(
        violation_counts, labels, "left"
    )
    report = rule_counts.select(
        *labels, "checked_rows", zero_if_null("count").alias("violating_rows")
    )
    return report.withColumn(
        "passed", (F.col("violating_rows") == 0) | (F.col("rule") == ORPHAN)
    )
