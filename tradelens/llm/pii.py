"""PII detection with weak supervision; no labelled data is required.

1. High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts vote patterns across the corpus. Expectation-maximisation uses the agreement between labelers to
   estimate each labeler's reliability for each PII kind (Dawid and Skene, 1979).
3. The resulting probabilistic labels train a logistic regression span classifier. It also uses shape, word and context
   features, so it can generalise beyond the gazetteers.

E-mail addresses, IP addresses, card numbers and international phone numbers that pass a fixed rule are always reported.
"""

import re
import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.batches import decoded, map_texts, with_struct_fields
from tradelens.llm.pii_labelers import CUES, LABELERS, Candidate, find_candidates, votes
from tradelens.llm.spans import SPANS_SCHEMA
from tradelens.llm.training import Adam, sigmoid, deterministic_uniform
from tradelens.sources.scratch import materialize

KINDS = tuple(CUES)
RULE_KINDS = KINDS[:4]
NUM_FEATURES = 1 << 16

# Prior probability that a candidate is PII.
_BASE_RATE = 0.3
# Prior on labeler reliability, and its strength as a pseudo-count of votes.
_PRESUMED_RELIABILITY, _PRESUMED_VOTES = 0.85, 20
_EM_PASSES = 50
_EPOCHS = 200
_DECAY = 0.2
_HIDDEN_VOTES = 0.3


def _extract_features(span: Candidate) -> list[int]:
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", span.value))
    words_by_position = {
        "first": span.words[:1],
        "later": span.words[1:],
        "before": span.before,
        "after": span.after,
    }
    word_features = (
        f"{position} {word}"
        for position, words in words_by_position.items()
        for word in words
    )
    return [
        zlib.crc32(f"{span.kind} {feature}".encode()) % NUM_FEATURES
        for feature in (shape, *word_features)
    ]


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their span counts.

    Patterns with a single vote carry no information about agreement and are ignored.
    """
    counts = counts * (np.count_nonzero(patterns, axis=1) > 1)
    reliability = np.full(patterns.shape[1], _PRESUMED_RELIABILITY)
    for _ in range(_EM_PASSES):
        posterior = sigmoid(_log_odds(_BASE_RATE) + patterns @ _log_odds(reliability))
        n_correct = (counts * posterior) @ (patterns > 0) + (
            counts * (1 - posterior)
        ) @ (patterns < 0)
        n_votes = counts @ (patterns != 0)
        reliability = np.clip(
            (n_correct + _PRESUMED_RELIABILITY * _PRESUMED_VOTES)
            / (n_votes + _PRESUMED_VOTES),
            0.5,
            0.99,
        )
    return reliability


class PiiModel(NamedTuple):
    """Labeler reliabilities (kinds x labelers) and the span classifier trained on the resulting soft labels."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray
    bias: np.ndarray

    def margin(self, span: Candidate) -> float:
        """Return the log odds that a candidate is PII."""
        kind_id = KINDS.index(span.kind)
        return (
            self.bias[kind_id]
            + self.vote_weights[kind_id] @ votes(span)
            + self.feature_weights[_extract_features(span)].sum()
        )

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return all rule-based spans, plus positive predictions that overlap no rule-based or higher-scoring result."""
        scored = (
            (np.inf if span.by_rule else self.margin(span), span[:4])
            for span in find_candidates(text)
        )
        ranked = sorted((item for item in scored if item[0] > 0), reverse=True)
        selected = []
        covered = bytearray(len(text) if ranked else 0)
        for _, (kind, start, end, by_rule) in ranked:
            if by_rule or not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                selected.append((kind, start, end, by_rule))
        return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))


def _train_classifier(reliabilities: np.ndarray, examples: list) -> PiiModel:
    """Fit the classifier to soft labels derived from the weighted votes.

    Each step applies dropout to the votes, so the model also learns from word and shape features. Vote weights are
    initialised to the labelers' log odds and regularised towards them; they stay unchanged for kinds with no examples.
    """
    prior_weights = _log_odds(reliabilities)
    prior_bias = np.full(len(KINDS), _log_odds(_BASE_RATE))
    model = PiiModel(
        reliabilities, prior_weights.copy(), np.zeros(NUM_FEATURES), prior_bias.copy()
    )
    if not examples:
        return model
    kind_ids = np.array([KINDS.index(example.kind) for example in examples])
    vote_matrix = np.array([example.votes for example in examples], float)
    feature_ids = np.concatenate([example.features for example in examples])
    example_ids = np.repeat(
        np.arange(len(examples)), [len(example.features) for example in examples]
    )
    soft_labels = sigmoid(
        prior_bias[kind_ids] + (prior_weights[kind_ids] * vote_matrix).sum(axis=1)
    )

    kind_one_hot = np.eye(len(KINDS))[:, kind_ids]
    rng = np.random.default_rng(0)
    optimiser = Adam([model.vote_weights, model.feature_weights, model.bias], rate=0.02)
    for _ in range(_EPOCHS):
        masked_votes = vote_matrix * (rng.random(vote_matrix.shape) > _HIDDEN_VOTES)
        lexical_scores = np.bincount(example_ids, model.feature_weights[feature_ids])
        error = (
            sigmoid(
                model.bias[kind_ids]
                + (model.vote_weights[kind_ids] * masked_votes).sum(axis=1)
                + lexical_scores
            )
            - soft_labels
        )
        optimiser.step(
            kind_one_hot @ (error[:, None] * masked_votes)
            + _DECAY * (model.vote_weights - prior_weights),
            np.bincount(feature_ids, error[example_ids], NUM_FEATURES)
            + _DECAY * model.feature_weights,
            kind_one_hot @ error + _DECAY * (model.bias - prior_bias),
        )
    return model


def fit_pii(docs: DataFrame, max_examples: int = 20_000) -> PiiModel:
    """Estimate labeler reliabilities from all candidates in `docs`, and train the classifier on up to `max_examples`.

    Sampling is stratified by vote pattern, with equal quotas. With no candidates, all labelers keep the prior reliability.
    """
    candidates = map_texts(
        lambda text: [
            (span.kind, votes(span), _extract_features(span))
            for span in find_candidates(decoded(text))
        ],
        "array<struct<kind: string, votes: array<tinyint>, features: array<int>>>",
    )
    distinct_examples = materialize(
        docs.select(F.inline(candidates)).groupBy("kind", "votes", "features").count()
    )
    # Safe to collect: there are at most 3 ** len(LABELERS) patterns per kind, regardless of corpus size.
    patterns = distinct_examples.groupBy("kind", "votes").agg(
        F.sum("count").alias("spans"), F.count("*").alias("examples")
    )
    pattern_rows = sorted(patterns.collect())

    def estimate_for_kind(kind: str) -> np.ndarray:
        rows = [row for row in pattern_rows if row.kind == kind]
        vote_matrix = np.array([row.votes for row in rows]).reshape(
            len(rows), len(LABELERS)
        )
        return estimate_reliabilities(
            vote_matrix, np.array([row.spans for row in rows])
        )

    sample_key = deterministic_uniform("kind", "votes", "features") * F.col("examples")
    sampled = distinct_examples.join(F.broadcast(patterns), ["kind", "votes"]).where(
        sample_key * len(pattern_rows) < max_examples
    )
    examples = (
        sampled.orderBy(sample_key)
        .limit(max_examples)
        .select("kind", "votes", "features")
        .collect()
    )
    return _train_classifier(
        np.stack([estimate_for_kind(kind) for kind in KINDS]), examples
    )


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def with_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `pii` column of spans sorted by start, then kind. Rule-based spans may overlap; null text yields no spans."""
    return docs.withColumn(
        "pii", map_texts(lambda text: model.spans(decoded(text)), SPANS_SCHEMA)
    )


def with_pii_redacted(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Like `with_pii`, but also replace each span in `text` with `[KIND]`. Null text becomes an empty string."""

    def redact(raw_text: bytes) -> tuple[str, list]:
        spans = model.spans(text := decoded(raw_text))
        return _redact_spans(text, spans), spans

    return with_struct_fields(
        docs, map_texts(redact, f"struct<text: string, pii: {SPANS_SCHEMA}>")
    )
