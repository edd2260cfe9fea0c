"""Groups of near-duplicate documents, by circulant MinHash and exact Jaccard similarity.

1. Documents with the same set of shingles become one node, so copies cost nothing further.
2. Two permutations give a node all its signature coordinates (Li and Li, 2022), and bands of them give its buckets.
3. Each member of a bucket is compared with one hub, not with all others. That joins a large family of near copies
   with about as many comparisons as it has members.
4. Where a bucket still spans several groups, the links that the hub could not show are found by an exact prefix filter.
   Documents that merely share boilerplate drop out of it without being paired.

Every link is confirmed on the full sets, and no bucket is capped.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tradelens.llm.batches import map_texts
from tradelens.llm.components import find_connected_components, with_root
from tradelens.llm.expressions import doc_id, text_hash
from tradelens.llm.hashing import (
    ngram_hashes,
    hash_coefficients,
    sorted_distinct,
    word_hashes,
)
from tradelens.llm.rows import join_findings
from tradelens.operators.joins import lookup_join
from tradelens.sources.scratch import materialize, unique_name

_SHINGLES_PER_STEP = 2048
# How many outsiders a set meets per key at first, unless so few meetings in all would not be worth a pass.
_FIRST_PARTNERS = 16
_MEETINGS_WORTH_A_PASS = 5_000_000


class NearDuplicateSettings(NamedTuple):
    """What counts as near, and how it is searched for.

    A pair at exactly 75% shares none of 32 bands of 4 coordinates with probability 5e-6, and one at 80% with 5e-8.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 4
    universe_bits: int = 22
    seed: int = 0


class CirculantMinHash:
    """Turns texts into shingle sets, and those into signatures. Its permutations are drawn in the task."""

    def __init__(self, settings: NearDuplicateSettings):
        self.settings = settings
        self.word_weights = hash_coefficients(settings.shingle_words)
        self.band_weights = hash_coefficients(settings.bands * settings.band_width)
        self.scatter = self.shifts = None

    def shingles(self, text: bytes) -> np.ndarray:
        words = word_hashes(text.lower().split())
        return sorted_distinct(ngram_hashes(words, self.word_weights[: len(words)]))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Coordinate k is the least value of the second permutation, shifted by k, at the places given by the first."""
        if self.scatter is None:
            random = np.random.default_rng(self.settings.seed)
            size = len(self.band_weights)
            self.scatter = random.permutation(
                np.arange(1 << self.settings.universe_bits, dtype=np.int32)
            )
            self.shifts = sliding_window_view(
                np.pad(random.permutation(self.scatter), (0, size - 1), "wrap"), size
            )
        places = self.scatter[
            shingles.view(np.uint64) >> (64 - self.settings.universe_bits)
        ]
        steps = range(0, len(places), _SHINGLES_PER_STEP)
        return np.min(
            [
                self.shifts[places[at : at + _SHINGLES_PER_STEP]].min(axis=0)
                for at in steps
            ],
            axis=0,
        )

    def summary(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """The size of the text's set, a digest of it, and its bucket in each band."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None
        weighted = (self.signature(shingles) + 1).astype(np.uint64) * self.band_weights
        buckets = weighted.reshape(self.settings.bands, -1).sum(axis=1)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            buckets.view(np.int64),
        )


def _with_hubs(nodes: DataFrame) -> DataFrame:
    """Each `node` of a shared `bucket` with the bucket's `hub`: its most typical member, whose buckets are fullest."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = materialize(entries.groupBy("bucket").count().where("count > 1"))
    reach = F.sum("count").over(Window.partitionBy("node")).alias("reach")
    members = materialize(
        lookup_join(entries, shared, "bucket", fact_count="count").select(
            "bucket", "node", reach
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "node")).alias("hub"), F.count("*").alias("count")
    )
    return lookup_join(members, materialize(hubs), "bucket", fact_count="count").select(
        "bucket", "node", "hub"
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Whether an intersection of this size is at least `percent` of the union."""
    return (100 + percent) * overlap.cast("long") >= percent * (
        size.cast("long") + other_size
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs of `node` and `other` whose full sets are similar enough."""
    others = sets.select(
        F.col("node").alias("other"), F.col("shingles").alias("others")
    )
    both = lookup_join(pairs, others, "other").join(sets, "node")
    overlap = F.size(F.array_intersect("shingles", "others"))
    return both.where(
        _meets_jaccard_threshold(overlap, F.size("shingles"), F.size("others"), percent)
    ).select(pairs.columns)


def _select_prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles through which each set could first meet a similar set of another group, with how many are `left`.

    Shingles are ordered from rare to common, after those that never leave one group. Two similar sets must share a
    shingle so early in this order that `percent` of each is still to come.
    """
    held = sets.withColumns(
        {"size": F.size("shingles"), "key": F.explode("shingles")}
    ).drop("shingles")
    spread = held.groupBy("key").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("smallest"),
        (F.min("group") < F.max("group")).alias("crosses"),
    )
    crossing = lookup_join(
        held, materialize(spread.where("crosses")), "key", fact_count="holders"
    )
    commonest_first = Window.partitionBy("node", "text_hash").orderBy(
        F.desc("holders"), F.desc("key")
    )
    placed = crossing.withColumn(
        "left", F.row_number().over(commonest_first).cast("long")
    )
    early = 100 * F.col("left") >= percent * F.col("size").cast("long")
    hopeful = _meets_jaccard_threshold(
        F.col("left"), F.col("size"), F.col("smallest"), percent
    )
    return placed.where(early & hopeful).select("key", "node", "group", "size", "left")


def _generate_candidate_pairs(
    listed: DataFrame, partners: int, percent: int
) -> DataFrame:
    """Pairs of `node` and `other` from different groups. Under each key a set meets about `partners` outsiders."""
    cell = F.pmod(
        F.xxhash64("node", "key", F.lit(partners)),
        F.ceil(F.col("outsiders") / partners),
    )
    dealt = listed.withColumn("cell", cell)
    # Of two groups at least one is not the key's largest, so members of that one need never meet each other.
    outsiders = dealt.where("group != largest").selectExpr(
        "key", "cell", "struct(node, group, size, left) AS other"
    )
    possible = _meets_jaccard_threshold(
        F.least("left", "other.left"), F.col("size"), F.col("other.size"), percent
    )
    once = (F.col("group") == F.col("largest")) | (
        F.col("group") < F.col("other.group")
    )
    met = lookup_join(dealt, materialize(outsiders), ["key", "cell"]).where(
        once & possible
    )
    return met.select("node", F.col("other.node").alias("other")).distinct()


def _merge_similar_components(
    prefixes: DataFrame, sets: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """The root of each node, by the given links and all further ones between the groups in `prefixes`.

    Each pass lets a set meet more outsiders, and the last one all. A family that is linked only here and there has
    grown together by then, and members of one group are never compared.
    """
    prefixes = materialize(prefixes)
    partners = _FIRST_PARTNERS
    while True:
        lists = (
            prefixes.groupBy("key", "group")
            .count()
            .groupBy("key")
            .agg(
                F.max(F.struct("count", "group"))["group"].alias("largest"),
                F.sum("count").cast("double").alias("listed"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
            )
        )
        lists = materialize(lists.where("outsiders > 0"))
        most_outsiders, meetings = lists.agg(
            F.max("outsiders"), F.expr("sum(outsiders * listed)")
        ).first()
        if most_outsiders is None:
            return find_connected_components(links)
        partners = partners if meetings > _MEETINGS_WORTH_A_PASS else most_outsiders
        pairs = materialize(
            _generate_candidate_pairs(
                lookup_join(prefixes, lists, "key", fact_count="listed"),
                partners,
                percent,
            )
        )
        paired = sets.join(
            pairs.select("node").union(pairs.select("other")), "node", "left_semi"
        )
        links = links.union(_confirmed(pairs, paired, percent))
        roots = find_connected_components(links)
        if most_outsiders <= partners:
            return roots
        prefixes = materialize(with_root(prefixes, roots, "group"))
        links = roots
        partners = 4 * partners


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, hasher: CirculantMinHash
) -> DataFrame:
    """The smallest node reachable from each linked node."""
    percent = hasher.settings.percent
    members = materialize(_with_hubs(nodes))
    involved = materialize(
        members.groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    )
    texts = docs.select(doc_id().alias("node"), "text").join(
        involved.select("node"), "node", "left_semi"
    )
    shingles = map_texts(hasher.shingles, "array<long>").alias("shingles")
    sets = materialize(texts.distinct().select("node", text_hash(), shingles))

    spokes = involved.select("node", F.explode("hubs").alias("hub")).withColumn(
        "other", F.col("hub.node")
    )
    confirmed = _confirmed(spokes.where("node != other"), sets, percent).groupBy("node")
    linked = materialize(
        confirmed.agg(
            F.collect_set("other").alias("hubs"), F.max("hub")["node"].alias("root")
        )
    )

    # Nodes that are linked to the same hub are known to belong together.
    grouped = materialize(
        with_root(members.where("node != hub.node").drop("hub"), linked, "group")
    )
    mixed = (F.min("group") < F.max("group")).alias("mixed")
    mixing = grouped.groupBy("bucket").agg(mixed, F.count("*").alias("count"))
    unsettled = lookup_join(
        grouped, materialize(mixing.where("mixed")), "bucket", fact_count="count"
    )
    prefixes = _select_prefix_shingles(
        sets.join(materialize(unsettled.select("node", "group").distinct()), "node"),
        percent,
    )
    return _merge_similar_components(
        prefixes, sets, linked.select("node", F.explode("hubs")), percent
    )


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least `settings.percent` of their union, directly or in a chain.

    Words lie between ASCII white space and are compared with A-Z in lower case. A text shorter than a shingle is one
    shingle. Shingles are held as 64-bit hashes.

    Returns for every row `doc_id`, `text_hash`, `n_shingles` and `component_id`, the smallest id in its group.
    A text without words, or a null one, is linked with nothing. Rows that share an id are linked wherever that id is
    the smallest of its set. A row without an id takes no part and has no component.
    """
    hasher = CirculantMinHash(settings)
    summary = map_texts(
        hasher.summary, "struct<n_shingles: long, digest: binary, buckets: array<long>>"
    )
    signed = materialize(
        docs.select(doc_id(), text_hash(), summary.alias("s")).select(
            "doc_id", "text_hash", "s.*"
        )
    )
    usable = signed.dropna(subset=["doc_id", "digest"])
    distinct = usable.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize(distinct)

    groups = materialize(
        with_root(
            nodes.drop("buckets"), _find_component_roots(docs, nodes, hasher), "group"
        )
    )
    placed = lookup_join(
        signed.drop("buckets"), groups, "digest", "left", fact_count="copies"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return placed.select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep, with all its columns, one row of each group: one with the smallest id. Rows without an id all stay."""
    groups = find_near_duplicates(docs, settings).where(F.col("doc_id").isNotNull())
    first = unique_name("first")
    judged = groups.groupBy("doc_id", "text_hash").agg(
        F.every(F.col("doc_id") == F.col("component_id")).alias(first),
        F.count("*").alias("copies"),
    )
    exceptions = materialize(
        judged.where(~F.col(first) | (F.col("copies") > 1)).drop("copies")
    )
    single = join_findings(docs, exceptions, "left_anti")
    repeated = exceptions.where(F.col(first))
    if repeated.isEmpty():
        return single
    return single.unionByName(
        join_findings(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    )
