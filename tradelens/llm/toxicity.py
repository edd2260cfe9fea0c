"""Toxicity scoring with a fastText-style bag-of-subwords classifier.

Each text is embedded as the mean of its word and character n-gram embeddings, then classified by a linear softmax
layer (Joulin et al., 2017). The embeddings and the softmax layer are trained jointly. An unseen misspelling shares
most of its n-grams with the original word, so it gets a similar embedding.

Abuse is often only a few words in a long text, so embeddings are learned only for subwords associated with the label,
with stronger regularisation for those that are common in clean texts. All other subwords count as zero vectors.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.batches import split_into_chunks, decoded, map_text_chunks
from tradelens.llm.expressions import doc_id
from tradelens.llm.hashing import sorted_distinct
from tradelens.llm.training import (
    Adam,
    Sample,
    balanced_sample,
    sigmoid,
    softmax,
    deterministic_uniform,
)
from tradelens.llm.words import (
    FeatureLists,
    Features,
    Vocabulary,
    concat_features,
    split_words,
)
from tradelens.operators.joins import union_all
from tradelens.sources.scratch import unique_name

NGRAM_SIZES = (3, 4, 5, 6)
THRESHOLD = 0.3

# Minimum G statistic for a subword to get an embedding (a p-value of about 0.0005).
_MIN_G_STATISTIC = 12
# Scales the mean embedding of a text with a few abusive words to about 1, which suits the optimiser's step size.
_GAIN = 100.0
_WEIGHT_DECAY = 0.003
_EPOCHS = 300


def _extract_subwords(vocabulary: Vocabulary) -> Features:
    return concat_features([vocabulary.whole(), *map(vocabulary.ngrams, NGRAM_SIZES)])


class _SubwordMatrix(NamedTuple):
    """Sparse (COO) matrix of each known subword's frequency in each text, relative to all subwords in that text."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray


def _build_subword_matrix(
    texts: Sequence[str], known_subwords: np.ndarray
) -> _SubwordMatrix:
    words = split_words(texts)
    subwords = _extract_subwords(words.vocabulary)
    subwords_per_word = np.bincount(subwords.entry, minlength=len(words.vocabulary))
    subwords_per_text = np.bincount(
        words.text, subwords_per_word[words.entry], len(texts)
    )
    known_idx = pd.Index(known_subwords).get_indexer(subwords.value)
    word_idx, subword_idx = FeatureLists(
        Features(subwords.entry, known_idx).where(known_idx >= 0),
        len(subwords_per_word),
    ).of(words.entry)
    flat_idx, counts = np.unique(
        words.text[word_idx] * len(known_subwords) + subword_idx, return_counts=True
    )
    text_idx, subword_idx = np.divmod(flat_idx, max(len(known_subwords), 1))
    return _SubwordMatrix(text_idx, subword_idx, counts / subwords_per_text[text_idx])


class ToxicityModel(NamedTuple):
    """Subword hashes, their embeddings, and a softmax layer in which class 1 is toxic."""

    subwords: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return the mean subword embedding of each text, or a zero vector for a text without words."""
        matrix = _build_subword_matrix(texts, self.subwords)
        means = [
            np.bincount(
                matrix.text, matrix.share * component[matrix.subword], len(texts)
            )
            for component in self.vectors.T
        ]
        return np.column_stack(means)

    def score(self, texts: Sequence[str]) -> np.ndarray:
        return softmax(self.embed(texts) @ self.output + self.bias)[:, 1]


def _count_subwords_by_class(texts: Sequence[str], labels: np.ndarray) -> pd.DataFrame:
    """Count the words containing each subword in `toxic` and `clean` texts. Each word counts once per text."""
    words = split_words(texts)
    subwords = _extract_subwords(words.vocabulary)
    text_idx, vocab_idx = np.divmod(
        sorted_distinct(words.text << 32 | words.entry), 1 << 32
    )
    class_masks = {"toxic": labels[text_idx], "clean": 1 - labels[text_idx]}
    counts = {
        name: np.bincount(vocab_idx, mask, len(words.vocabulary))[subwords.entry]
        for name, mask in class_masks.items()
    }
    return pd.DataFrame(counts).groupby(subwords.value, sort=False).sum()


def _select_toxic_subwords(counts: pd.DataFrame, limit: int) -> pd.Series:
    """Select subwords significantly overrepresented in toxic texts (G-test) and return their log frequency ratios."""
    class_share = counts.sum() / max(counts.to_numpy().sum(), 1)
    candidates = counts[
        counts.toxic * class_share.clean > counts.clean * class_share.toxic
    ]
    expected = np.outer(candidates.sum(axis=1), class_share)
    g_statistic = 2 * (
        candidates * np.log(np.maximum(candidates, 1e-9) / expected)
    ).sum(axis=1)
    rates = (
        candidates.loc[
            g_statistic[g_statistic >= _MIN_G_STATISTIC].nlargest(limit).index
        ]
        + 0.5
    ) / class_share
    return np.log(rates.toxic / rates.clean).clip(lower=0.01)


def _run_gradient_descent(
    model: ToxicityModel,
    matrix: _SubwordMatrix,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    weight_decay: np.ndarray,
) -> None:
    """Minimise weighted cross-entropy with joint full-batch updates to the embeddings and the softmax layer."""
    optimiser = Adam([model.vectors, model.output, model.bias], rate=0.05)
    class_signs = np.array([-1, 1])
    for _ in range(_EPOCHS):
        # A two-class softmax depends only on the difference of the logits, which is linear in the embeddings.
        output_diff = model.output @ class_signs
        margin = np.bincount(
            matrix.text,
            matrix.share * (model.vectors @ output_diff)[matrix.subword],
            len(labels),
        )
        error = sample_weight * (sigmoid(margin + model.bias @ class_signs) - labels)
        subword_gradient = np.bincount(
            matrix.subword, matrix.share * error[matrix.text], len(model.subwords)
        )
        optimiser.step(
            np.outer(subword_gradient, output_diff)
            + weight_decay[:, None] * model.vectors,
            np.outer(subword_gradient @ model.vectors, class_signs) + model.output,
            error.sum() * class_signs,
        )


def train(
    sample: Sample, dimensions: int = 8, max_subwords: int = 20_000, seed: int = 0
) -> ToxicityModel:
    """Fit a model to texts with boolean labels, reweighting each class to match its share of the population."""
    labels = np.array(sample.labels, int)
    rng = np.random.default_rng(seed)
    class_counts = np.array(
        [sample.population.get(label, 0) for label in (False, True)]
    )
    output = rng.normal(0, 0.3, (dimensions, 2))
    bias = np.log(class_counts + [0.9, 0.1])
    if len(set(sample.labels)) < 2:
        return ToxicityModel(
            np.empty(0, np.uint64), np.empty((0, dimensions)), output, bias
        )

    chunks = split_into_chunks(map(len, sample.texts))
    subword_counts = (
        pd.concat(
            _count_subwords_by_class(sample.texts[chunk], labels[chunk])
            for chunk in chunks
        )
        .groupby(level=0)
        .sum()
    )
    log_ratios = _select_toxic_subwords(subword_counts, max_subwords)
    subwords = log_ratios.index.to_numpy(np.uint64)
    chunk_matrices = [
        (chunk.start, _build_subword_matrix(sample.texts[chunk], subwords))
        for chunk in chunks
    ]
    matrix = _SubwordMatrix(
        *map(
            np.concatenate,
            zip(
                *(
                    (m.text + offset, m.subword, m.share * _GAIN)
                    for offset, m in chunk_matrices
                )
            ),
        )
    )

    model = ToxicityModel(
        subwords, rng.normal(0, 0.01, (len(subwords), dimensions)), output, bias
    )
    sample_weight = (
        class_counts / class_counts.sum() * len(labels) / np.bincount(labels)
    )[labels]
    _run_gradient_descent(
        model,
        matrix,
        labels,
        sample_weight,
        _WEIGHT_DECAY * (log_ratios.max() / log_ratios).to_numpy() ** 4,
    )
    return model._replace(vectors=model.vectors * _GAIN)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3_000, max_bytes: int = 10 << 20
) -> ToxicityModel:
    """Train on a sample of labelled documents capped at `max_rows` and `max_bytes`, with half the budget per class.

    `labels` has `doc_id` and `toxic`. Nulls are ignored, and a document with conflicting labels counts as toxic.
    Unless both classes are present, the model always predicts the toxic base rate, or 0.1 if there are no labels.
    """
    doc_labels = (
        labels.groupBy(doc_id())
        .agg(F.max(F.col("toxic").cast("boolean")).alias("label"))
        .dropna()
    )
    class_counts = dict(doc_labels.groupBy("label").count().collect())
    # Sample the ids first so they are small enough to broadcast, which avoids shuffling the texts.
    ids_by_class = [
        doc_labels.where(F.col("label") == label).orderBy(
            deterministic_uniform("doc_id")
        )
        for label in (False, True)
    ]
    sampled_ids = union_all(ids.limit(max_rows // 2) for ids in ids_by_class)
    labelled = docs.select(doc_id(), "text").join(F.broadcast(sampled_ids), "doc_id")
    return train(
        balanced_sample(labelled, max_rows, max_bytes)._replace(population=class_counts)
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add the probability that each text is toxic. A null text, or one without letters, gets the model's base rate."""
    return docs.withColumn(
        output_col,
        map_text_chunks(
            lambda texts: model.score(list(map(decoded, texts))).tolist(), "double"
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below `threshold`, preserving the input schema."""
    score_col = unique_name("toxicity")
    return (
        with_toxicity(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )
