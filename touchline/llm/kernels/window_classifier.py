"""A text classifier that scores each window with a GRU and aggregates the top-k window scores."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchline.llm.kernels.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    reduce_segments,
)
from touchline.llm.kernels.boosting import sigmoid
from touchline.llm.kernels.gru import Adam, ForwardPass, Weights, init_weights
from touchline.llm.kernels.lexicon import WordEntryPairs, Vocabulary, WindowedTexts

TOP_K_WINDOWS = 4
_WINDOW_BATCH_SIZE = 1024
# The log odds of a text whose windows contribute no evidence.
_BASELINE_LOGIT = -7.0
# Scale factors for the word embedding and the summed n-gram embeddings, applied before tanh.
_INPUT_SCALES = (0.5, 0.15)


@dataclass(frozen=True)
class WindowClassifier:
    """A GRU classifier whose inputs concatenate each word's embedding with its pooled character n-gram embeddings."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    weights: Weights

    def scores(self, column: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 for a text with no words."""
        texts = WindowedTexts(column)
        logits = self.window_logits(texts)
        top_windows, bounds = top_k_windows(logits, texts.window_bounds)
        return np.where(
            np.diff(bounds) > 0, _text_probabilities(logits[top_windows], bounds), 0
        )

    def window_logits(self, texts: WindowedTexts) -> np.ndarray:
        """Compute the logit of every window."""
        vectors = self.word_vectors(texts, self.vocabulary.spell(texts))
        windows = texts.windows()
        logits = np.empty(windows.shape[1])
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch] = ForwardPass(
                self.weights, _gather_sequences(vectors, windows[:, batch])
            ).logits
        return logits

    def window_evidence(self, texts: WindowedTexts) -> np.ndarray:
        """Score each window from the first embedding dimension, as a heuristic for use before training."""
        vectors = self.word_vectors(texts, self.vocabulary.spell(texts))
        return (vectors[:, :: len(self.embeddings)].sum(axis=1) ** 3)[
            texts.windows()
        ].sum(axis=0)

    def word_vectors(
        self, texts: WindowedTexts, vocab_matches: tuple[WordEntryPairs, WordEntryPairs]
    ) -> np.ndarray:
        """Return one input vector per distinct word, plus a zero vector for padding."""
        sums = [
            scale * np.bincount(word_ids, dimension[entries], len(texts.word_keys) + 1)
            for scale, (word_ids, entries) in zip(_INPUT_SCALES, vocab_matches)
            for dimension in self.embeddings
        ]
        return np.tanh(np.stack(sums, axis=1, dtype=np.float32))


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters."""

    vocabulary_size: int = 20_000
    embedding_size: int = 8
    hidden_size: int = 12
    steps: int = 120
    texts_per_step: int = 64
    learning_rate: float = 0.02
    embedding_rate: float = 0.2
    seed: int = 42

    def untrained(self, keys: np.ndarray, evidence: np.ndarray) -> WindowClassifier:
        """Initialize a random model, setting the first embedding dimension to each entry's ``evidence`` for label 1.

        A text-level label does not identify which of thousands of words are predictive. With fully random
        embeddings, the model would overfit to each text's rare words instead of learning the predictive ones.
        """
        rng = np.random.default_rng(self.seed)
        embeddings = rng.normal(0, 0.02, (self.embedding_size, len(keys))).astype(
            np.float32
        )
        embeddings[0] = evidence
        weights = init_weights(2 * self.embedding_size, self.hidden_size, rng)
        return WindowClassifier(Vocabulary(keys), embeddings, weights)

    def improved(
        self, initial_model: WindowClassifier, bags: pa.ListArray, labels: np.ndarray
    ) -> WindowClassifier:
        """Train a copy of the model by multiple-instance learning, with one bag of windows and one label per text."""
        weights = {
            name: values.copy() for name, values in initial_model.weights.items()
        }
        model = WindowClassifier(
            Vocabulary(initial_model.vocabulary.keys),
            initial_model.embeddings.copy(),
            weights,
        )
        rng = np.random.default_rng(self.seed)
        optimizer = Adam(weights)
        rows_by_class = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        # Sample class-balanced batches so that the model does not ignore the minority class.
        for step in range(self.steps):
            batch = np.concatenate(
                [
                    rng.choice(rows, self.texts_per_step // len(rows_by_class))
                    for rows in rows_by_class
                ]
            )
            lr_scale = 1 - step / self.steps
            gradients = self._descend(model, bags.take(batch), labels[batch], lr_scale)
            optimizer.step(gradients, self.learning_rate * lr_scale)
        return WindowClassifier(
            Vocabulary(initial_model.vocabulary.keys), model.embeddings, weights
        )

    def _descend(
        self,
        model: WindowClassifier,
        bags: pa.ListArray,
        labels: np.ndarray,
        lr_scale: float,
    ) -> Weights:
        """Update the embeddings with one SGD step on the logistic loss and return the gradients of the other weights."""
        texts = WindowedTexts(bags.flatten())
        vocab_matches = model.vocabulary.spell(texts)
        windows = texts.windows()
        vectors = model.word_vectors(texts, vocab_matches)
        bounds = bags.offsets.to_numpy()
        forward = ForwardPass(
            model.weights, _gather_sequences(vectors, windows), training=True
        )
        errors = (_text_probabilities(forward.logits, bounds) - labels) / len(labels)
        gradients, input_grads = forward.gradients(
            np.float32(errors[segment_ids(bounds)] * sigmoid(forward.logits))
        )
        size = self.embedding_size
        for feature in range(2 * size):
            word_grads = np.bincount(
                windows.ravel(), input_grads[:, feature].ravel(), len(vectors)
            )
            word_grads *= (1 - vectors[:, feature] ** 2) * _INPUT_SCALES[
                feature // size
            ]
            word_ids, entries = vocab_matches[feature // size]
            # Unlike Adam, plain SGD leaves the embeddings of rare entries almost unchanged.
            embedding_grads = np.bincount(
                entries, word_grads[word_ids], model.embeddings.shape[1]
            )
            model.embeddings[feature % size] -= (
                self.embedding_rate * lr_scale * embedding_grads
            )
        return gradients


def top_k_windows(
    scores: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each text's ``TOP_K_WINDOWS`` highest-scoring windows, and their per-text bounds."""
    counts = np.minimum(np.diff(bounds), TOP_K_WINDOWS)
    return np.lexsort((-scores, segment_ids(bounds)))[
        concat_ranges(bounds[:-1], counts)
    ], lengths_to_bounds(counts)


def _text_probabilities(logits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Aggregate window logits into one probability per text.

    Softplus ensures a window can only increase the odds, so both one strong signal (an explicit insult)
    and several weak ones (borderline words) raise the score.
    """
    return sigmoid(
        _BASELINE_LOGIT + reduce_segments(np.add, np.logaddexp(0, logits), bounds)
    )


def _gather_sequences(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return vectors.take(windows, axis=0).transpose(0, 2, 1)
