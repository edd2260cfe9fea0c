"""Pack tokenized documents into training sequences with little padding.

Each document is split into full-window chunks and a remainder. A packing plan is built from the length histogram (see
`pack_plan`), and each chunk is assigned a slot by its rank among chunks of the same length.

Some remainders have no complementary lengths, for example when a third of the corpus is duplicates of one text. To
avoid padding, underfilled sequences are concatenated and split again at window boundaries.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.batches import map_text_chunks
from tradelens.llm.expressions import doc_id
from tradelens.llm.pack_plan import PackingStrategy, plan_sequences
from tradelens.llm.rows import join_findings
from tradelens.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tradelens.operators.joins import lookup_join
from tradelens.operators.ranking import with_running_totals
from tradelens.sources.scratch import materialize

CONTEXT_LENGTH = 1024
MAX_PADDING = 0.01

_PIECES_SCHEMA = (
    "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)
_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["slot_length", "first_rank", "last_rank", "first_position", "stride"],
        pa.int64(),
    )
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = CONTEXT_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split the result into chunks of at most `window` tokens.

    Returns `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids` (little-endian 32-bit
    integers). A null or empty text yields only the EOS token. Every row is processed, regardless of its `doc_id`.
    """
    encoder = Encoder(tokenizer_file)
    itemsize = TOKEN_ID_DTYPE.itemsize

    def tokenize_batch(
        texts: list[bytes],
    ) -> Iterator[list[tuple[int, int, int, bytes]]]:
        for encoded in encoder.encode(texts):
            ids = encoded + eos_token_id.to_bytes(itemsize, "little")
            n_tokens = len(ids) // itemsize
            starts = range(0, n_tokens, window)
            yield [
                (
                    i,
                    min(window, n_tokens - i),
                    n_tokens,
                    ids[i * itemsize : (i + window) * itemsize],
                )
                for i in starts
            ]

    return docs.select(
        doc_id(), F.inline(map_text_chunks(tokenize_batch, _PIECES_SCHEMA))
    )


def _build_slot_table(
    strategies: list[PackingStrategy], window: int, max_padding: float
) -> pa.Table:
    """Build a table mapping each strategy slot to a range of chunk ranks and their positions in the global token stream.

    Strategies within `max_padding` repeat with a stride of one window. Underfilled ones come last, without padding.
    """

    def get_stride(strategy: PackingStrategy) -> int:
        n_tokens = sum(strategy.lengths)
        return window if window - n_tokens <= max_padding * window else n_tokens

    rows, assigned_counts, position = [], Counter(), 0
    for strategy in sorted(strategies, key=get_stride, reverse=True):
        stride = get_stride(strategy)
        for length, start in zip(
            strategy.lengths, accumulate(strategy.lengths, initial=position)
        ):
            rows.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + strategy.repeats,
                    start,
                    stride,
                )
            )
            assigned_counts[length] += strategy.repeats
        position += stride * strategy.repeats
    return pa.Table.from_pylist(
        [dict(zip(_SLOTS_SCHEMA.names, row)) for row in rows], _SLOTS_SCHEMA
    )


def _slice_token_ids(ids: Column, offset: Column, length: Column) -> Column:
    return F.substring(
        ids,
        (offset * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )


def _split_at_sequence_boundaries(chunks: DataFrame, window: int) -> DataFrame:
    """Assign each `piece` to a sequence by its `position`, splitting it into two rows if it crosses a boundary."""
    head_length = F.least("length", window - F.col("position") % window)
    bounds = [
        (F.lit(0).cast("long"), head_length),
        (head_length, F.col("length") - head_length),
    ]
    slices = F.array(
        *(
            F.struct(offset.alias("skipped"), length.alias("taken"))
            for offset, length in bounds
        )
    )
    parts = chunks.select("piece", "position", F.inline(slices)).where("taken > 0")

    offset, length = F.col("skipped"), F.col("taken")
    fields = {
        "start": F.col("piece.start") + offset,
        "length": length,
        "sequence_id": F.expr(f"(position + skipped) div {window}"),
        "offset": (F.col("position") + offset) % window,
    }
    if "ids" in chunks.schema["piece"].dataType.names:
        fields["ids"] = _slice_token_ids(F.col("piece.ids"), offset, length)
    chunk = reduce(
        lambda struct, field: struct.withField(*field), fields.items(), F.col("piece")
    )
    return parts.select(chunk.alias("piece")).select("piece.*")


def with_placement(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Add `sequence_id` and the `offset` within that sequence to chunks with `doc_id`, `start` and `length` columns.

    Sequence ids and token positions are zero-based and contiguous. Every sequence but the last has a padding fraction
    of at most `max_padding`. A chunk that is split to meet this limit becomes two rows, each with its own `start`,
    `length` and, if present, `ids`; `max_padding=1` disables splitting. Chunks of equal length are placed in `doc_id`
    and `start` order. Raises `ValueError` if a length is null or outside the range 1 to `window`.
    """
    materialized = materialize(
        chunks.select("doc_id", "start", "length", F.struct("*").alias("piece"))
    )
    histogram = dict(materialized.groupBy("length").count().limit(window + 1).collect())
    # The number of slots depends on the window size, not on the number of chunks.
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, window), window, max_padding)
    )

    ranked = with_running_totals(
        materialized, ["doc_id", "start"], {"rank": F.lit(1)}, by=["length"]
    )
    join_condition = (F.col("length") == F.col("slot_length")) & F.col("rank").between(
        F.col("first_rank"), F.col("last_rank")
    )
    position = F.col("first_position") + (F.col("rank") - F.col("first_rank")) * F.col(
        "stride"
    )
    return _split_at_sequence_boundaries(
        ranked.join(F.broadcast(slots), join_condition).withColumn(
            "position", position
        ),
        window,
    )


def packing_manifest(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = CONTEXT_LENGTH,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Return the placement of every document chunk, with an `ids_crc32` checksum instead of its token ids.

    Token ids are larger than the source text, so they are not stored or sorted here. Only documents split during
    placement are tokenized again, and duplicates among them share one row of ids. Edge cases are handled as in
    `tokenize_and_split`.
    """
    checksum = F.crc32("ids").alias("ids_crc32")
    chunk_hash = F.xxhash64("ids").alias("origin")
    chunks = tokenize_and_split(docs, tokenizer_file, window)
    metadata = chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        chunk_hash,
        F.col("length").alias("uncut"),
    )
    placements = materialize(with_placement(metadata, window, max_padding))

    split_chunks = materialize(placements.where("length < uncut"))
    retokenized = tokenize_and_split(
        join_findings(docs, split_chunks.select("doc_id"), "left_semi"),
        tokenizer_file,
        window,
    )
    remainders = materialize(
        retokenized.where(F.col("length") < window)
        .select(checksum, chunk_hash, "ids")
        .distinct()
    )
    sliced_ids = _slice_token_ids(
        F.col("ids"), F.col("start") % window, F.col("length")
    )
    checksummed = lookup_join(
        split_chunks, remainders, ["ids_crc32", "origin"]
    ).withColumn("ids_crc32", F.crc32(sliced_ids))
    return (
        placements.where("length = uncut")
        .unionByName(checksummed.drop("ids"))
        .drop("origin", "uncut")
    )


def assemble_sequences(
    placements: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate placed chunks into one row per `sequence_id`, with `ids`, `doc_ids` and `lengths` in offset order.

    Token ids are zero-padded to the window size unless the token count is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = placements.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("tokens")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded = F.when(F.bit_count("tokens") == 1, ids).otherwise(
        F.rpad(ids, window * TOKEN_ID_DTYPE.itemsize, F.lit(b"\0"))
    )
    metadata_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias(
        "lengths"
    )
    return sequences.select("sequence_id", padded.alias("ids"), *metadata_cols)
