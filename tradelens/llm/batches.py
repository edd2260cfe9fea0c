"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tradelens.functions import ColumnOrName
from tradelens.llm.expressions import text_or_empty
from tradelens.sources.scratch import unique_name

# Intermediate arrays are many times larger than the input text, so batches are processed in chunks of this size.
CHUNK_BYTES = 1 << 20


def split_into_chunks(sizes: Iterable[int]) -> list[slice]:
    """Return slices that group consecutive texts into chunks of about `CHUNK_BYTES`. A text is never split."""
    cumulative_sizes = np.cumsum(np.fromiter(sizes, np.int64))
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // CHUNK_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(cumulative_sizes)])
    ]


def decoded(text: bytes) -> str:
    """Decode UTF-8 text, replacing invalid bytes with U+FFFD."""
    return text.decode(errors="replace")


def map_text_chunks(
    func: Callable[..., Iterable], result_type: str, *extra_cols: ColumnOrName
) -> Column:
    """Apply `func` to chunks of the `text` column using an Arrow UDF.

    `func` receives a list of UTF-8 encoded texts, with nulls replaced by empty text, and one list per column in
    `extra_cols`. It must return one value per text.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in split_into_chunks(pc.binary_length(columns[0]).to_numpy()):
                yield pa.array(
                    list(func(*(column[chunk].to_pylist() for column in columns))),
                    arrow_type,
                )

    return F.arrow_udf(process_batches, spark_type)(
        text_or_empty().cast("binary"), *extra_cols
    )


def map_texts(
    func: Callable[..., object], result_type: str, *extra_cols: ColumnOrName
) -> Column:
    """Like `map_text_chunks`, but call `func` once per text."""
    return map_text_chunks(
        lambda *columns: map(func, *columns), result_type, *extra_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    temp_col = unique_name("fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
