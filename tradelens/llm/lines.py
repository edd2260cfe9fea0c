"""Deduplicate boilerplate lines shared by many documents, such as menus, cookie notices and licence footers.

Document frequency is counted per line hash over the whole corpus, and frequent hashes are partitioned into shards.
Each shard is a minimal perfect hash with three arrays: a fingerprint to reject unindexed lines, the document count,
and the id of the document that retains the line. The index takes about 21 bytes per line and is probed by hash, so
line text is never shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tradelens.llm.batches import (
    decoded,
    map_text_chunks,
    map_texts,
    with_struct_fields,
)
from tradelens.llm.expressions import doc_id, text_hash
from tradelens.llm.perfect_hash import PerfectHash
from tradelens.llm.rows import join_findings
from tradelens.operators.joins import lookup_join
from tradelens.sources.scratch import materialize, unique_name

_RESULT_SCHEMA = "struct<text: string, n_lines: long, n_dropped: long>"
# Array dtypes of a serialized shard, in the field order of `PerfectHash` and `Shard`.
_SHARD_ARRAY_DTYPES = dict(
    level_words="<i8",
    bits="<u8",
    ranks="<u4",
    fingerprints="<u8",
    counts="<u4",
    keepers="<i8",
)
_MAX_COUNT = 2**32 - 1
_PROBES_PER_TASK = 2_000_000


def _hash_lines(text: bytes, min_chars: int) -> list[tuple[int, bytes]]:
    """Return the line number and 128-bit hash of each normalized line with at least `min_chars` code points."""
    keys = enumerate(line.strip() for line in text.lower().split(b"\n"))
    return [
        (line_no, xxh3_128_digest(key))
        for line_no, key in keys
        if len(decoded(key)) >= min_chars
    ]


def _to_uint64_pairs(hashes: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), ">u8").astype(np.uint64).reshape(-1, 2)


def _with_shard(lines: DataFrame, n_shards: int) -> DataFrame:
    """Assign each line to a shard based on the first four bytes of its hash."""
    return lines.withColumn(
        "shard",
        F.conv(F.hex(F.substring("line", 1, 4)), 16, 10).cast("long") % n_shards,
    )


class Shard(NamedTuple):
    """One partition of the line index: a perfect hash over frequent lines and the arrays it indexes."""

    numbering: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> "Shard":
        arrays = [
            np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        ]
        return cls(PerfectHash(*arrays[:3]), *arrays[3:])

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the lines to drop from their documents."""
        slots = self.numbering.slots(keys)
        is_frequent = (
            (slots >= 0)
            & (self.fingerprints[slots] == keys[:, 1])
            & (self.counts[slots] >= min_documents)
        )
        return is_frequent & (self.keepers[slots] != doc_ids)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _to_uint64_pairs(lines["line"].to_pylist())
    perfect_hash = PerfectHash.build(keys)
    order = np.argsort(perfect_hash.slots(keys))
    arrays = [
        *perfect_hash,
        keys[order, 1],
        lines["documents"].to_numpy()[order],
        lines["keeper"].to_numpy()[order],
    ]
    serialized = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_SHARD_ARRAY_DTYPES.items(), arrays)
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})


class LineIndex(NamedTuple):
    """A materialized table with one row per non-empty shard, and the settings used to build it."""

    table: DataFrame
    shards: int
    min_chars: int
    min_documents: int

    def at_least(self, min_documents: int) -> "LineIndex":
        """Return the index with a higher document count threshold, without rebuilding it."""
        if min_documents < self.min_documents:
            raise ValueError(
                f"lines of fewer than {self.min_documents} documents were not indexed"
            )
        return self._replace(min_documents=min_documents)

    def size_bytes(self) -> int:
        return (
            self.table.agg(
                F.sum(sum(map(F.octet_length, _SHARD_ARRAY_DTYPES)))
            ).first()[0]
            or 0
        )


def index_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    lines_per_shard: int = 500_000,
) -> LineIndex:
    """Index normalized lines of at least `min_chars` code points that occur in at least `min_documents` documents.

    Lines are split on \\n and normalized by trimming ASCII whitespace and lowercasing A-Z.
    Rows that share an id count as one document, and rows with a null id are ignored.
    """
    line_hashes = map_texts(
        lambda text: sorted({digest for _, digest in _hash_lines(text, min_chars)}),
        "array<binary>",
    )
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        doc_id(), F.explode(line_hashes).alias("line")
    )
    doc_count = F.least(F.count_distinct("doc_id"), F.lit(_MAX_COUNT))
    line_counts = lines.groupBy("line").agg(
        doc_count.alias("documents"), F.max("doc_id").alias("keeper")
    )
    frequent_lines = materialize(line_counts.where(F.col("documents") >= min_documents))

    n_shards = frequent_lines.count() // lines_per_shard + 1
    schema = ", ".join(
        ["shard long", *(f"{name} binary" for name in _SHARD_ARRAY_DTYPES)]
    )
    table = (
        _with_shard(frequent_lines, n_shards)
        .groupBy("shard")
        .applyInArrow(_build_shard, schema)
    )
    return LineIndex(materialize(table), n_shards, min_chars, min_documents)


def _remove_lines(text: bytes, dropped: Sequence[int] | None) -> tuple[str, int, int]:
    lines = text.split(b"\n")
    to_drop = set(dropped or ())
    return (
        decoded(
            b"\n".join(
                line for line_no, line in enumerate(lines) if line_no not in to_drop
            )
        ),
        len(lines),
        len(to_drop),
    )


def _probe_by_broadcast(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Deduplicate lines by broadcasting all shards and probing them locally."""
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        {row.shard: row.asDict() for row in index.table.collect()}
    )
    _, n_shards, min_chars, min_documents = index

    def deduplicate_chunk(
        texts: list[bytes], ids: list[int | None]
    ) -> Iterator[tuple[str, int, int]]:
        probes = [
            (row, *line)
            for row, text in enumerate(texts)
            for line in _hash_lines(text, min_chars)
        ]
        keys = _to_uint64_pairs([digest for _, _, digest in probes])
        doc_ids = np.array([ids[row] for row, _, _ in probes], object)
        shard_ids = (keys[:, 0] >> 32) % n_shards
        dropped = [[] for _ in texts]
        for shard_id, shard_row in broadcast_shards.value.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            for probe_index in indices[
                Shard.from_row(shard_row).drops(
                    keys[indices], doc_ids[indices], min_documents
                )
            ]:
                row, line_no, _ = probes[probe_index]
                dropped[row].append(line_no)
        return map(_remove_lines, texts, dropped)

    return with_struct_fields(
        docs,
        map_text_chunks(
            deduplicate_chunk, _RESULT_SCHEMA, F.col("doc_id").cast("long")
        ),
    )


def _probe_by_shard(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Deduplicate lines by shuffling their hashes by shard. Hot shards are salted and replicated to handle skew."""
    _, n_shards, min_chars, min_documents = index
    line_hashes = map_texts(
        lambda text: _hash_lines(text, min_chars),
        "array<struct<number: int, line: binary>>",
    )
    probes = materialize(
        _with_shard(docs.select(doc_id(), text_hash(), F.inline(line_hashes)), n_shards)
    )
    replica_counts = materialize(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / _PROBES_PER_TASK).alias("copies")
        )
    )
    salted = lookup_join(probes, replica_counts, "shard").withColumn(
        "copy", F.pmod(F.xxhash64(*probes.columns), "copies")
    )
    replicas = index.table.join(replica_counts, "shard").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )

    def find_duplicates(lines: pa.Table, shard_rows: pa.Table) -> pa.Table:
        keys = _to_uint64_pairs(lines["line"].to_pylist())
        doc_ids = np.array(lines["doc_id"].to_pylist(), object)
        drop_mask = np.zeros(len(keys), bool)
        for row in shard_rows.to_pylist():
            drop_mask |= Shard.from_row(row).drops(keys, doc_ids, min_documents)
        return lines.filter(drop_mask).select(["doc_id", "text_hash", "number"])

    cogrouped = salted.groupBy("shard", "copy").cogroup(
        replicas.drop("copies").groupBy("shard", "copy")
    )
    duplicates = cogrouped.applyInArrow(
        find_duplicates, "doc_id long, text_hash long, number int"
    )
    dropped_col = unique_name("dropped")
    dropped = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("number").alias(dropped_col)
    )
    return with_struct_fields(
        join_findings(docs, dropped),
        map_texts(_remove_lines, _RESULT_SCHEMA, dropped_col),
    ).drop(dropped_col)


def with_lines_deduplicated(
    docs: DataFrame, index: LineIndex, max_broadcast_bytes: int = 64 << 20
) -> DataFrame:
    """Deduplicate the indexed lines in `text` across documents, and add `n_lines` and `n_dropped`.

    Each indexed line is retained only in the document with the largest id that contains it, and never in rows with a
    null id. All input rows are returned. `n_lines` is the count before deduplication. A null text counts as one empty
    line and is returned as an empty string. `max_broadcast_bytes` affects only the execution plan.
    """
    probe = (
        _probe_by_broadcast
        if index.size_bytes() <= max_broadcast_bytes
        else _probe_by_shard
    )
    return probe(docs, index)
