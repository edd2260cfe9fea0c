"""Text and array column expressions that use only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using `lower` as a fast path for all-ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def cumulative_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def prefix_sums(numbers: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(F.lit(0)),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def block_prefix_sums(numbers: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        starts = F.sequence(F.lit(1), F.size(numbers), block_size)
        return F.transform(
            starts, lambda start: prefix_sums(F.slice(numbers, start, block_size))
        )

    def add_offset(block: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(block, 2, F.size(block)), lambda total: total + offset
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = prefix_sums(
            F.transform(blocks, lambda block: F.element_at(block, -1))
        )
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), add_offset)
        )

    return bind_once(bind_once(values, block_prefix_sums), merge_blocks)
