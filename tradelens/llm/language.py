"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its prefixes, suffixes, character n-grams and lexicon entry. Learned transition
scores smooth adjacent labels, and forward-backward gives per-word marginals, so a text may switch language.

Training needs only one label per document: code-switched examples are spliced from documents of different languages.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.batches import decoded, map_text_chunks, with_struct_fields
from tradelens.llm.chain import forward_backward
from tradelens.llm.hashing import mix64
from tradelens.llm.training import Adam, Sample, balanced_sample
from tradelens.llm.words import (
    FeatureLists,
    Features,
    Vocabulary,
    Words,
    concat_features,
    split_words,
)

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
AFFIX_LETTERS = (3, 4)
FEATURE_BITS = 17

_LEXICON_MIN_COUNT = 3
_STEPS = 120
_SEQUENCES_PER_STEP = 128
_SEQUENCE_WORDS = 32
_SPAN_SCHEMA = "struct<language: string, start: int, end: int>"
_RESULT_SCHEMA = f"struct<language: string, language_score: double, language_spans: array<{_SPAN_SCHEMA}>>"


def _extract_features(vocabulary: Vocabulary, lexicon: pd.Series) -> Features:
    """Return hashed feature indices. Words in the lexicon also get word identity and lexicon language features."""
    whole_words = vocabulary.whole()
    rows = lexicon.index.get_indexer(whole_words.value)
    known_words = whole_words.where(rows >= 0)
    language_features = Features(
        known_words.entry,
        mix64(lexicon.to_numpy(np.uint64)[rows[rows >= 0]] + np.uint64(1)),
    )
    subword_features = [
        *map(vocabulary.ngrams, NGRAM_SIZES),
        *map(vocabulary.affixes, AFFIX_LETTERS),
    ]
    entry, hashes = concat_features([*subword_features, known_words, language_features])
    return Features(entry, (hashes >> (64 - FEATURE_BITS)).view(np.int64))


def _emission_scores(
    weights: np.ndarray, word_ids: np.ndarray, feature_ids: np.ndarray, n_words: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(word_ids, row[feature_ids], n_words) for row in weights]
    )


class LanguageModel(NamedTuple):
    """A CRF model: languages, a lexicon mapping word hash to language index, and feature and transition weights."""

    languages: list[str]
    lexicon: pd.Series
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Return the probability of each language (rows) for each word (columns), conditioned on the full text."""
        scores = _emission_scores(
            self.weights,
            *_extract_features(words.vocabulary, self.lexicon),
            len(words.vocabulary),
        )
        is_start = np.diff(words.text, prepend=-1) > 0
        return forward_backward(
            scores.take(words.entry, axis=1), self.transitions, is_start
        ).labels

    def identify(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[str, float, list[tuple[str, int, int]]]]:
        """Yield each text's dominant language, the expected fraction of words in it, and the language spans."""
        words = split_words(texts)
        spans = [[] for _ in texts]
        if self.languages and len(words.entry):
            probabilities = self.word_probabilities(words)
            totals = np.stack(
                [np.bincount(words.text, row, len(texts)) for row in probabilities],
                axis=1,
            )
            labels = probabilities.argmax(axis=0)
            span_starts = np.flatnonzero(
                np.diff(words.text * len(self.languages) + labels, prepend=-1)
            )
            for first, last in zip(
                span_starts, np.append(span_starts[1:], len(labels)) - 1
            ):
                span = (
                    self.languages[labels[first]],
                    int(words.start[first]),
                    int(words.end[last]),
                )
                spans[words.text[first]].append(span)
        for index, text in enumerate(texts):
            if spans[index] and any(map(str.isalpha, text)):
                total = totals[index]
                yield self.languages[total.argmax()], float(
                    total.max() / total.sum()
                ), spans[index]
            else:
                yield UNDETERMINED, 0.0, []


def _build_lexicon(words: Words, labels: np.ndarray, n_languages: int) -> pd.Series:
    """Map each word seen at least `_LEXICON_MIN_COUNT` times to the language with its highest relative frequency."""
    n_entries = len(words.vocabulary)
    counts = np.bincount(
        labels * n_entries + words.entry, minlength=n_languages * n_entries
    ).reshape(n_languages, n_entries)
    is_frequent = counts.sum(axis=0) >= _LEXICON_MIN_COUNT
    frequencies = counts[:, is_frequent] / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    )
    return pd.Series(
        frequencies.argmax(axis=0), words.vocabulary.whole().value[is_frequent]
    )


def _sample_spliced_sequences(
    lengths: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample word positions for a batch of training sequences. About half switch to another text at a random word."""
    shape = (_SEQUENCES_PER_STEP, 1)
    positions = np.arange(_SEQUENCE_WORDS)
    first_text, second_text = rng.choice(np.flatnonzero(lengths), (2, *shape))
    text_ids = np.where(
        positions < rng.integers(1, 2 * _SEQUENCE_WORDS, shape), first_text, second_text
    )
    offsets = (rng.integers(1 << 40, size=shape) + positions) % lengths[text_ids]
    return ((np.cumsum(lengths) - lengths)[text_ids] + offsets).ravel()


def train(sample: Sample, seed: int = 0) -> LanguageModel:
    """Train the CRF by maximising the conditional likelihood of the word labels with mini-batch Adam."""
    words = split_words(sample.texts)
    languages = sorted(set(sample.labels)) if len(words.entry) else []
    n_languages = len(languages)
    weights = np.zeros((n_languages, 1 << FEATURE_BITS))
    transitions = np.zeros((n_languages, n_languages))
    if not languages:
        return LanguageModel([], pd.Series([], dtype=int), weights, transitions)

    labels = pd.Index(languages).get_indexer(sample.labels)[words.text]
    lexicon = _build_lexicon(words, labels, n_languages)
    features = FeatureLists(
        _extract_features(words.vocabulary, lexicon), len(words.vocabulary)
    )
    lengths = np.bincount(words.text)
    rng = np.random.default_rng(seed)
    is_start = np.arange(_SEQUENCES_PER_STEP * _SEQUENCE_WORDS) % _SEQUENCE_WORDS == 0
    # A word's score sums dozens of feature weights, so they use a lower learning rate than the transitions.
    weight_optimizer = Adam([weights], rate=0.01)
    transition_optimizer = Adam([transitions], rate=0.1)
    for _ in range(_STEPS):
        positions = _sample_spliced_sequences(lengths, rng)
        targets = np.eye(n_languages)[:, labels[positions]]
        word_ids, feature_ids = features.of(words.entry[positions])
        scores = _emission_scores(weights, word_ids, feature_ids, len(positions))
        posterior = forward_backward(scores, transitions, is_start, _SEQUENCE_WORDS)
        weight_optimizer.step(
            _emission_scores(
                posterior.labels - targets, feature_ids, word_ids, weights.shape[1]
            )
        )
        transition_optimizer.step(
            posterior.steps - (targets[:, :-1] * ~is_start[1:]) @ targets[:, 1:].T
        )
    return LanguageModel(languages, lexicon, weights, transitions)


def fit_languages(
    docs: DataFrame, max_rows: int = 2_000, max_bytes: int = 4 << 20
) -> LanguageModel:
    """Train on a language-balanced sample of `text` and `lang`, capped at `max_rows` rows and `max_bytes` in total.

    Rows with nulls are ignored. If there are no usable rows, the model labels every text as undetermined.
    """
    labelled = docs.select("text", F.col("lang").cast("string").alias("label"))
    return train(balanced_sample(labelled, max_rows, max_bytes))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `language`, `language_score` and `language_spans` (single-language spans in code points, end exclusive).

    The score is the expected fraction of words in the dominant language; ties are broken alphabetically.
    Texts that are null or contain no letters are labelled `und`, with score 0 and no spans.
    """
    return with_struct_fields(
        docs,
        map_text_chunks(
            lambda texts: model.identify(list(map(decoded, texts))), _RESULT_SCHEMA
        ),
    )
