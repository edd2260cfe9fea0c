"""Deduplicate long passages across documents using a sparse suffix array.

1. Select anchors by winnowing. A *seed* is an n-gram of half the minimum passage length, and the seed with the smallest
   hash in each passage-length window is an anchor. This depends only on content, so duplicate passages share anchors.
2. Keep only the suffixes at anchors whose seed occurs in multiple documents, along with the words around the seed.
3. Partition the suffixes by seed and sort them. Comparing adjacent suffixes finds matches to the right. Prepending a
   word and stable-sorting by it gives the suffix order one position earlier, which extends the matches to the left.

Hot seeds, which are too frequent for a single task, are not sorted. The passages around them are counted by hash
instead, which Spark partially aggregates before the shuffle. Both paths are equivalent to comparing every passage.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.batches import decoded, map_texts, with_struct_fields
from tradelens.llm.expressions import doc_id, text_hash
from tradelens.llm.hashing import (
    ngram_hashes,
    mix64,
    hash_coefficients,
    sorted_distinct,
    word_hashes,
)
from tradelens.llm.rows import join_findings
from tradelens.operators.joins import lookup_join
from tradelens.operators.sizing import shuffle_partitions
from tradelens.sources.scratch import materialize, unique_name

_WINDOWS_PER_STEP = 1 << 16
_SUFFIXES_PER_SORT = 50_000
# Number of 32-bit elements that the seed hash occupies in a suffix's sort key. Each context word occupies one.
_SEED_CELLS = 2
_SUFFIXES_SCHEMA = "array<struct<seed: long, first: int, last: int, context: binary>>"
_MATCHES_SCHEMA = "doc_id long, text_hash long, start int, end int, later boolean"
_PASSAGES_SCHEMA = "array<struct<start: int, end: int>>"
_RESULT_SCHEMA = f"struct<text: string, n_words: long, n_repeated: long, n_removed: long, repeats: {_PASSAGES_SCHEMA}>"
_WORD_RE = re.compile(rb"\S+")


class _SuffixSampler:
    """Samples suffixes at anchor positions and extracts their context words."""

    def __init__(self, min_words: int):
        self.min_words = min_words
        self.reach = min_words // 2
        self.passage_weights = hash_coefficients(min_words)
        self.seed_weights = self.passage_weights[self.reach :]

    def _choose(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word hashes, the anchor positions, and the seed hash at each anchor."""
        words = word_hashes(text.split())
        seeds = ngram_hashes(words, self.seed_weights)
        anchor_batches = [np.empty(0, np.int64)]
        for start in range(0, len(words) - self.min_words + 1, _WINDOWS_PER_STEP):
            windows = sliding_window_view(
                seeds[start : start + _WINDOWS_PER_STEP + self.reach], self.reach + 1
            )
            anchor_batches.append(
                start + np.arange(len(windows)) + windows.argmin(axis=1)
            )
        positions = sorted_distinct(np.concatenate(anchor_batches))
        return words, positions, seeds[positions]

    def seeds(self, text: bytes) -> np.ndarray:
        return sorted_distinct(self._choose(text)[2])

    def suffixes(
        self, text: bytes, document_id: int, target_seeds: Sequence[int]
    ) -> list[tuple[int, int, int, bytes]]:
        """Return the seed, first and last position, and context for each run of identical anchors in `target_seeds`.

        Repeated words or phrases produce long runs. The text is padded with a sentinel derived from its id, so matches
        with other ids cannot extend past either end.
        """
        words, positions, seeds = self._choose(text)
        padding = np.repeat(
            mix64(np.array([document_id], np.int64).view(np.uint64)), self.reach
        )
        padded_hashes = (np.concatenate([padding, words, padding]) >> 32).astype("<u4")
        mask = np.isin(seeds, target_seeds)
        context_offsets = np.concatenate(
            [np.arange(self.reach), self.min_words + np.arange(self.reach)]
        )
        contexts = padded_hashes[positions[mask, None] + context_offsets]
        runs = []
        for seed, pos, context in zip(
            seeds[mask].tolist(),
            positions[mask].tolist(),
            map(np.ndarray.tobytes, contexts),
        ):
            extends_run = (
                runs
                and runs[-1][::3] == (seed, context)
                and pos - runs[-1][2] <= self.min_words
            )
            runs.append((seed, runs.pop()[1] if extends_run else pos, pos, context))
        return runs

    def passages(
        self, text: bytes, target_seeds: Sequence[int]
    ) -> list[tuple[int, int]]:
        """Return the hash and start of each minimum-length passage that contains an anchor seed from `target_seeds`."""
        words, positions, seeds = self._choose(text)
        hashes = ngram_hashes(words, self.passage_weights)
        is_anchor = np.zeros(len(hashes) + self.reach, bool)
        is_anchor[positions[np.isin(seeds, target_seeds)]] = True
        starts = (
            np.flatnonzero(sliding_window_view(is_anchor, self.reach + 1).any(axis=1))
            if len(hashes)
            else positions
        )
        return list(zip(hashes[starts].tolist(), starts.tolist()))

    def matches(self, suffixes: pa.Table) -> pa.Table:
        """Sort a bucket of suffixes and return the word ranges each shares with any other id and with a smaller id."""
        n_suffixes, radius = len(suffixes), self.reach
        doc_ids, first, last = (
            suffixes[name].to_numpy() for name in ("doc_id", "first", "last")
        )
        contexts = np.frombuffer(
            b"".join(suffixes["context"].to_pylist()), "<u4"
        ).reshape(n_suffixes, 2 * radius)
        seeds = (
            suffixes["seed"].to_numpy().view(np.uint32).reshape(n_suffixes, _SEED_CELLS)
        )
        sort_keys = np.hstack([contexts[:, :radius], seeds, contexts[:, radius:]])

        # For each offset before the anchor, whether the passage starting there occurs in another id and in a smaller id.
        is_shared = np.zeros((2, n_suffixes, radius + 1), bool)
        order = np.lexsort(sort_keys[:, radius:].T[::-1])
        for offset in range(radius + 1):
            order = order[np.argsort(sort_keys[order, radius - offset], kind="stable")]
            passages = sort_keys[
                order, radius - offset : 2 * radius - offset + _SEED_CELLS
            ]
            sorted_ids = doc_ids[order]
            is_run_start = np.concatenate(
                [[True], (passages[1:] != passages[:-1]).any(axis=1)]
            )
            run_starts = np.flatnonzero(is_run_start)
            run_idx = np.cumsum(is_run_start) - 1
            min_ids = np.minimum.reduceat(sorted_ids, run_starts)[run_idx]
            max_ids = np.maximum.reduceat(sorted_ids, run_starts)[run_idx]
            is_shared[:, order, offset] = min_ids < max_ids, min_ids < sorted_ids

        is_later, row = np.nonzero(is_shared.any(axis=2))
        min_offset = is_shared[is_later, row].argmax(axis=1)
        max_offset = radius - is_shared[is_later, row, ::-1].argmax(axis=1)
        start = first[row] - max_offset
        end = last[row] - min_offset + self.min_words
        match_cols = {
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "later": is_later.astype(bool),
        }
        return pa.table(
            {
                "doc_id": doc_ids[row],
                "text_hash": suffixes["text_hash"].take(row),
                **match_cols,
            }
        )


def _merged(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_passages(
    text: bytes, own_hash: int, matches: list[dict] | None
) -> tuple[str, int, int, int, list]:
    text_matches = [match for match in matches or () if match["text_hash"] == own_hash]
    repeated_spans = _merged([(match["start"], match["end"]) for match in text_matches])
    removed_spans = _merged(
        [(match["start"], match["end"]) for match in text_matches if match["later"]]
    )
    deduplicated = text
    if removed_spans:
        offsets = [*(word.start() for word in _WORD_RE.finditer(text)), len(text)]
        bounds = [
            0,
            *(offsets[word] for span in removed_spans for word in span),
            len(text),
        ]
        deduplicated = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    n_repeated, n_removed = (
        sum(end - start for start, end in spans)
        for spans in (repeated_spans, removed_spans)
    )
    return (
        decoded(deduplicated),
        len(text.split()),
        n_repeated,
        n_removed,
        repeated_spans,
    )


def _find_matches_by_sorting(
    docs: DataFrame, sampler: _SuffixSampler, n_buckets: int
) -> DataFrame:
    suffix_expr = map_texts(sampler.suffixes, _SUFFIXES_SCHEMA, "doc_id", "sorted")
    suffixes = docs.where(F.size("sorted") > 0).select(
        doc_id(), text_hash(), F.inline(suffix_expr)
    )
    bucketed = suffixes.withColumn("sort", F.pmod(F.xxhash64("seed"), F.lit(n_buckets)))
    return bucketed.groupBy("sort").applyInArrow(
        lambda table: sampler.matches(table), _MATCHES_SCHEMA
    )


def _find_matches_by_counting(docs: DataFrame, sampler: _SuffixSampler) -> DataFrame:
    passage_expr = map_texts(
        sampler.passages, "array<struct<passage: long, start: int>>", "counted"
    )
    passages = materialize(
        docs.where(F.size("counted") > 0).select(
            "doc_id", text_hash(), F.inline(passage_expr)
        )
    )
    passage_stats = passages.groupBy("passage").agg(
        F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest")
    )
    duplicates = lookup_join(
        passages, materialize(passage_stats.where("smallest < largest")), "passage"
    )
    # Passages that start in the same block of `min_words` words overlap, so merge them into one span.
    is_later = F.col("smallest") < F.col("doc_id")
    block_idx = F.floor(F.col("start") / sampler.min_words)
    overlapping = duplicates.groupBy(
        "doc_id", "text_hash", is_later.alias("later"), block_idx.alias("stretch")
    )
    merged = overlapping.agg(
        F.min("start").alias("start"), (F.max("start") + sampler.min_words).alias("end")
    )
    return materialize(merged.drop("stretch"))


def with_passages_deduplicated(
    docs: DataFrame, min_words: int = 50, max_sorted_copies: int = 2_000
) -> DataFrame:
    """Remove from `text` every passage of at least `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and must match exactly. Whitespace after a removed passage is also removed.
    Adds `n_words`, `repeats` (end-exclusive word ranges that occur under any other id), `n_repeated` (the word count
    of those ranges) and `n_removed` (the number of words removed). Repeats within one id are ignored, and rows with a
    null id are excluded from matching. All rows are returned, with null text converted to an empty string.
    `max_sorted_copies` only affects the execution plan.
    """
    sampler = _SuffixSampler(min_words)
    texts = docs.select(doc_id(), "text").where(F.col("doc_id").isNotNull())
    seeds = materialize(
        texts.select(
            "doc_id", F.explode(map_texts(sampler.seeds, "array<long>")).alias("seed")
        )
    )
    is_shared = F.min("doc_id") < F.max("doc_id")
    seed_stats = seeds.groupBy("seed").agg(
        F.count("*").alias("copies"), is_shared.alias("shared")
    )
    shared_seeds = materialize(seed_stats.where("shared").drop("shared"))
    n_suffixes, max_copies = shared_seeds.agg(F.sum("copies"), F.max("copies")).first()

    is_hot = F.col("copies") > max_sorted_copies
    seeds_by_doc = (
        lookup_join(seeds, shared_seeds, "seed", fact_count="copies")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~is_hot, F.col("seed"))).alias("sorted"),
            F.collect_set(F.when(is_hot, F.col("seed"))).alias("counted"),
        )
    )
    seeds_by_doc = materialize(seeds_by_doc)
    n_buckets = max(
        (n_suffixes or 0) // _SUFFIXES_PER_SORT,
        4 * shuffle_partitions(docs.sparkSession),
    )
    # This join and the final one use the same join key, so Spark can reuse one shuffle of the texts for both.
    matches = _find_matches_by_sorting(
        join_findings(docs.select("doc_id", "text"), seeds_by_doc, "inner"),
        sampler,
        n_buckets,
    )
    if (max_copies or 0) > max_sorted_copies:
        hot_seeds_by_doc = materialize(
            seeds_by_doc.where(F.size("counted") > 0).drop("sorted")
        )
        matches = matches.unionByName(
            _find_matches_by_counting(texts.join(hot_seeds_by_doc, "doc_id"), sampler)
        )

    matches_col = unique_name("matches")
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.collect_set(F.struct("text_hash", "start", "end", "later")).alias(matches_col)
    )
    return with_struct_fields(
        join_findings(docs, matches_by_doc),
        map_texts(_remove_passages, _RESULT_SCHEMA, text_hash(), matches_col),
    ).drop(matches_col)
