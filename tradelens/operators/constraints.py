"""Row-level validation of incoming feeds against the target table's declared constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.codes import has_code
from tradelens.sources.schema import Table


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Replace nulls with the table's column defaults."""
    defaults = {
        field.name: field.default for field in table.fields if field.default is not None
    }
    return df.fillna(defaults) if defaults else df


def with_canonical_codes(df: DataFrame, table: Table) -> DataFrame:
    """Normalize the table's enum columns to upper case."""
    codes = {field.name: F.upper(field.name) for field in table.fields if field.choices}
    return df.withColumns(codes) if codes else df


def constraint_violations(table: Table) -> dict[str, dict[str, Column]]:
    """Return the table's violation conditions, keyed by constraint type and then by rejection reason."""
    null_check = " OR ".join(f"{name} IS NULL" for name in table.required_columns)
    rules = {
        "required": {"missing_value": F.expr(null_check)} if null_check else {},
        "enum": {
            f"bad_{field.name}": ~has_code(field.name, *field.choices)
            for field in table.fields
            if field.choices
        },
        "length": {
            f"{field.name}_too_long": F.length(field.name) > field.max_length
            for field in table.fields
            if field.max_length is not None
        },
    }
    return {kind: conditions for kind, conditions in rules.items() if conditions}


def with_rejection_reason(feed: DataFrame, table: Table) -> DataFrame:
    """Fill defaults and add `reason`: the first constraint of `table` that the row violates, or null if it is valid."""
    reasons = [
        F.when(violation, reason)
        for rule in constraint_violations(table).values()
        for reason, violation in rule.items()
    ]
    return with_defaults(feed, table).withColumn("reason", F.coalesce(*reasons))


def split_valid(feed: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split a feed into valid rows, ready to load, and invalid rows with their rejection `reason`."""
    validated = with_rejection_reason(feed, table)
    valid = validated.where("reason IS NULL").drop("reason")
    return with_canonical_codes(valid, table), validated.where("reason IS NOT NULL")
