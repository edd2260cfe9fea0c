"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in Spark functions.

Each window of a benchmark item is a set of short shingles, ordered by ascending corpus frequency. A matching passage
must contain one of the first few shingles (the prefix); for an exact match the first alone is sufficient. Only prefix
shingles are joined with the documents. A shingle match determines the window's start position, so length and position
filters prune most candidates, and the rest are verified word by word.

The benchmark is broadcast in size-limited blocks. The corpus is never shuffled, so no passage can become a hot key.
"""

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.expressions import ascii_lower, doc_id, text_hash, text_or_empty
from tradelens.llm.rows import join_findings
from tradelens.operators.joins import union_all
from tradelens.sources.scratch import materialize

# Digits, a-z and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3

# Delimiters are listed individually: Java regex uses a lookup table for single characters but tests ranges in sequence.
_DELIMITER_PATTERN = (
    "["
    + "".join(
        rf"\x{code:02X}" for code in range(128) if not re.match(WORD_PATTERN, chr(code))
    )
    + "]+"
)


def _split_words(lower: Callable[[Column], Column] = ascii_lower) -> Column:
    return F.array_remove(
        F.split(lower(text_or_empty()), _DELIMITER_PATTERN), ""
    ).alias("words")


def _shingle_hash(words_col: str, position_col: str, width: Column) -> Column:
    """Hash the `width` words starting at the given position."""
    parts = [
        F.when(width > offset, F.get(words_col, F.col(position_col) + offset))
        for offset in range(SHINGLE_WORDS)
    ]
    return F.xxhash64(width, *parts)


def _shingle_width() -> Column:
    return F.least(F.size("window"), F.lit(SHINGLE_WORDS))


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), _split_words()
    ).where(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.withColumn("start", F.explode(starts))
    return windows.select(
        "item_id", F.slice("words", "start", window_words).alias("window")
    ).distinct()


def _split_broadcast_blocks(df: DataFrame, n_blocks: int) -> list[DataFrame]:
    return [
        F.broadcast(df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n_blocks)) == block))
        for block in range(n_blocks)
    ]


def _document_shingles(
    docs: DataFrame, widths: Sequence[int], lower: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per word and shingle width. Documents without words are kept with a null position."""
    tokenized = docs.select(doc_id(), text_hash(), _split_words(lower))
    exploded = tokenized.select("*", F.posexplode_outer("words").alias("position", "_"))
    width = (
        F.explode(F.array(*map(F.lit, widths))) if len(widths) > 1 else F.lit(widths[0])
    )
    with_width = exploded.withColumn("width", width)
    return with_width.withColumn(
        "shingle", _shingle_hash("words", "position", F.col("width"))
    ).drop("_", "width")


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, n_blocks: int, max_mismatches: int
) -> DataFrame:
    """Select enough of each window's rarest shingles that at least one matches despite the allowed mismatches.

    Frequencies are fully case-insensitive, so `corpus` is built with Spark's `lower`, which is far cheaper than
    `ascii_lower` on non-ASCII text. The ranking does not affect which matches are found, and the selected shingles
    are rehashed from the original window.
    """
    width = _shingle_width()
    max_offset = F.size("window") - width
    allowed = F.least(F.lit(max_mismatches), F.floor(max_offset / width))
    exploded = windows.select(
        "window",
        allowed.alias("allowed"),
        F.explode(F.sequence(F.lit(0), max_offset)).alias("offset"),
    )
    lowercased = exploded.withColumn(
        "lowered", F.transform("window", lambda word: F.lower(word))
    )
    shingles = lowercased.withColumn(
        "shingle", _shingle_hash("lowered", "offset", width)
    ).drop("lowered")

    shingle_blocks = _split_broadcast_blocks(
        shingles.select("shingle").distinct(), n_blocks
    )
    occurrences = union_all(
        corpus.join(block, "shingle", "left_semi") for block in shingle_blocks
    )
    frequencies = shingles.join(
        occurrences.groupBy("shingle").count(), "shingle", "left"
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("count"), "offset")
    )
    prefixes = (
        frequencies.withColumn("rarity", rank)
        .where(F.col("rarity") <= allowed * width + 1)
        .drop("count", "rarity")
    )
    return prefixes.withColumn("shingle", _shingle_hash("window", "offset", width))


def _find_window_matches(
    corpus: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return verified window matches and their starts, plus each document's first row to preserve its word count."""
    start = F.col("position") - F.col("offset")
    long_enough = F.size("words") >= F.size("window")
    in_bounds = (start >= 0) & (start + F.size("window") <= F.size("words"))
    mismatches = [
        F.when(F.get("words", start + k) != F.get("window", k), 1).otherwise(0)
        for k in range(window_words)
    ]
    within_tolerance = reduce(operator.add, mismatches) <= F.col("allowed")
    join_condition = (
        (F.col("shingle") == F.col("prefix"))
        & long_enough
        & in_bounds
        & within_tolerance
    )
    joined = corpus.join(
        prefixes.withColumnRenamed("shingle", "prefix"), join_condition, "left"
    )
    filtered = joined.where(
        F.col("window").isNotNull() | (F.coalesce("position", F.lit(0)) == 0)
    )
    return filtered.select(
        "doc_id",
        "text_hash",
        F.size("words").alias("n_words"),
        start.alias("start"),
        "window",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_mismatches: int = 0,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Report which words of each document are covered by a window of a `benchmark` item (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Words are compared
    after ASCII lowercasing. Up to `max_mismatches` words may differ, capped so that at least one shingle stays intact.

    Returns one row per distinct id and text: `doc_id`, `text_hash`, `n_words`, `hit_words` (sorted zero-based
    positions) and `item_ids` (sorted as strings). A null text has no words. Items with a null id contribute to
    `hit_words` but are omitted from `item_ids`.
    """
    item_windows = materialize(_item_windows(benchmark, window_words))
    # Conservative estimate of in-memory row size: words, their offsets and padding, the id and a few numeric fields.
    row_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "window"))
        + 16 * F.size("window")
        + 96
    )
    total_bytes, widths = item_windows.agg(
        F.sum(row_bytes), F.collect_set(_shingle_width())
    ).first()
    n_blocks = (total_bytes or 0) * (
        max_mismatches * SHINGLE_WORDS + 1
    ) // max_broadcast_bytes + 1

    widths = sorted(widths) or [SHINGLE_WORDS]
    caseless = _document_shingles(docs, widths, F.lower)
    corpus = _document_shingles(docs, widths, ascii_lower)
    prefixes = materialize(
        _select_prefix_shingles(
            item_windows.select("window").distinct(), caseless, n_blocks, max_mismatches
        )
    )
    matches = union_all(
        _find_window_matches(corpus, block, window_words)
        for block in _split_broadcast_blocks(prefixes, n_blocks)
    )
    matches = materialize(matches) if n_blocks > 1 else matches
    item_matches = union_all(
        matches.join(block, "window", "left")
        for block in _split_broadcast_blocks(item_windows, n_blocks)
    )

    hit_positions = F.sequence("start", F.col("start") + F.size("window") - 1)
    return item_matches.groupBy(
        "doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words")
    ).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(hit_positions)))).alias(
            "hit_words"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows whose text contains a window of any benchmark item, preserving all columns."""
    report = find_contamination(docs, benchmark, window_words)
    return join_findings(
        docs,
        materialize(
            report.where(F.size("hit_words") > 0).select("doc_id", "text_hash")
        ),
        "left_anti",
    )
