"""Toxicity scoring with a bidirectional attention GRU over sliding windows of text.

Each word is represented both as a whole and by its character n-grams, which generalize to
spellings not seen in training. Both have a learned embedding and an *evidence* feature, the
log-count ratio of toxic to non-toxic texts (Wang and Manning, 2012), so a few hundred labels
suffice. Labels are per document, so training and scoring use each document's highest-scoring window.
"""

import string
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dialmart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    to_ragged_bytes,
    hash_strings,
    mix64,
    sliding_uint64,
    concat_ranges,
    split_words,
)
from dialmart.llm.attention_gru import Adam, ForwardPass, init_weights
from dialmart.llm.corpus import sample_labelled_texts, text_or_empty
from dialmart.llm.dart_minhash import compute_signatures, weighted_shingles
from dialmart.llm.logistic import sigmoid
from dialmart.llm.workers import make_text_block_udf, iter_text_blocks

# Words and n-grams are hashed into a shared log-count ratio table and a smaller embedding table.
_SLOTS, _EMBEDDINGS = 1 << 22, 1 << 16
_GRAM_BYTES = 5
_PRIOR_TEXTS = 20
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Attributes:
        max_documents, max_bytes: limits on the labelled sample, which is held in a single process.
        window, stride: sliding window size and step, in words.
        hidden, embedding: hidden units per direction, and the embedding dimension.
        rounds: number of times each document's top window is selected, first by log-count ratio, then by the model.
        steps, batch, rate: optimizer steps per round, windows per batch, and the learning rate.
        embedding_rate: learning rate for the embeddings, kept low to avoid overfitting.
        label_noise: assumed fraction of incorrect labels, which the model then need not fit.
    """

    max_documents: int = 6000
    max_bytes: int = 24 << 20
    window: int = 64
    stride: int = 48
    hidden: int = 12
    embedding: int = 4
    rounds: int = 2
    steps: int = 150
    batch: int = 48
    rate: float = 0.01
    embedding_rate: float = 0.03
    label_noise: float = 0.01
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "windows must leave no word out: need 0 < stride <= window"
            )


class _Words(NamedTuple):
    """Hash slots of distinct words and of their n-grams."""

    slots: np.ndarray
    grams: Ragged

    def take(self, indices: np.ndarray) -> "_Words":
        return _Words(self.slots[indices], self.grams.take(indices))


class _Windows(NamedTuple):
    """Sliding windows of a text block: `words` has one row per window, and `bounds` holds each text's row offsets."""

    vocabulary: _Words
    words: np.ndarray
    bounds: np.ndarray


class ToxicityModel:
    """Classifier trained on `texts` and `labels`. With a single class, every score is that label; with no labels, 0."""

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ):
        self._training = config
        rng = np.random.default_rng(config.seed)
        self._constant = None if 0 < labels.sum() < len(labels) else float(labels.any())
        if self._constant is not None:
            return
        dedup_mask = _near_dedup_mask(texts, labels)
        blocks = [
            self._cut(block) for block in iter_text_blocks(texts.filter(dedup_mask))
        ]
        labels = np.split(
            labels[dedup_mask],
            lengths_to_offsets([len(block.bounds) - 1 for block in blocks])[1:-1],
        )
        *loo_tables, self._evidence = _evidence_tables(blocks, labels)
        self._embeddings = np.zeros((_EMBEDDINGS, config.embedding), np.float32)
        self._weights = init_weights(2 * config.embedding + 2, config.hidden, rng)
        self._fit(blocks, labels, loo_tables, rng)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum toxicity probability across its windows."""
        if self._constant is not None:
            return pa.array(np.full(len(texts), self._constant))
        block = self._cut(texts)
        logits = self._logits(
            self._embed(block.vocabulary, self._evidence), block.words
        )
        return pa.array(
            sigmoid(np.maximum.reduceat(logits, block.bounds[:-1]).astype(float))
        )

    def _cut(self, texts: pa.Array) -> _Windows:
        """Split texts into sliding windows, aligning the last window with the end of the text.

        Texts shorter than one window are padded with the empty word (ID 0).
        """
        window_size = self._training.window
        stride = self._training.stride
        words, distinct_words = split_words(texts)
        normalized = pc.ascii_trim(
            pc.utf8_lower(distinct_words), string.punctuation
        ).cast(pa.string())
        normalized = pa.concat_arrays([pa.array([""]), normalized]).dictionary_encode()
        padding = np.maximum(window_size - words.lengths, 0)
        word_ids = np.insert(
            normalized.indices.to_numpy()[1:].take(words.values),
            np.repeat(words.bounds[1:], padding),
            0,
        )
        last_starts = words.lengths + padding - window_size
        window_counts = -(-last_starts // stride) + 1
        starts = np.minimum(
            concat_ranges(0, window_counts) * stride,
            np.repeat(last_starts, window_counts),
        )
        starts += np.repeat(
            lengths_to_offsets(last_starts + window_size)[:-1], window_counts
        )
        return _Windows(
            _extract_byte_ngrams(normalized.dictionary),
            word_ids[starts[:, None] + np.arange(window_size)],
            lengths_to_offsets(window_counts),
        )

    def _embed(self, words: _Words, log_ratios: np.ndarray) -> np.ndarray:
        """Build per-word features: word embedding, mean n-gram embedding, word log-count ratio and max n-gram ratio."""
        ngram_slots = words.grams.values
        starts = words.grams.bounds[:-1]
        ngram_embeddings = np.add.reduceat(
            self._embeddings.take(ngram_slots % _EMBEDDINGS, axis=0), starts
        )
        ngram_embeddings /= words.grams.lengths[:, None]
        max_ngram_ratios = np.maximum.reduceat(log_ratios.take(ngram_slots), starts)
        return np.column_stack(
            [
                self._embeddings[words.slots % _EMBEDDINGS],
                ngram_embeddings,
                log_ratios[words.slots],
                max_ngram_ratios,
            ]
        )

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        return np.concatenate(
            [
                ForwardPass(self._weights, inputs.take(batch.T, axis=0)).logits
                for batch in batches
            ]
        )

    def _fit(
        self,
        blocks: list[_Windows],
        labels: list[np.ndarray],
        loo_tables: list[np.ndarray],
        rng: np.random.Generator,
    ) -> None:
        """Train the model, adding each document's highest-scoring window to the examples in every round."""
        optimizer, examples = Adam(self._weights, self._training.rate), []
        for round_number in range(self._training.rounds):
            examples += [
                self._worst_windows(*pair, loo_tables, round_number > 0)
                for pair in zip(blocks, labels)
            ]
            words = _Words(
                np.concatenate([example.slots for example in examples]),
                reduce(Ragged.append, [example.grams for example in examples]),
            )
            targets = np.tile(np.concatenate(labels), round_number + 1)
            for _ in range(self._training.steps):
                batch_indices = rng.integers(len(targets), size=self._training.batch)
                word_indices = (
                    np.arange(self._training.window)[:, None]
                    + batch_indices * self._training.window
                )
                self._learn(
                    words.take(word_indices.ravel()),
                    targets[batch_indices],
                    loo_tables,
                    optimizer,
                )

    def _worst_windows(
        self,
        block: _Windows,
        labels: np.ndarray,
        loo_tables: list[np.ndarray],
        use_model: bool,
    ) -> _Words:
        """Return the concatenated words of each text's highest-scoring window."""
        inputs = np.concatenate(
            [self._embed(block.vocabulary, table) for table in loo_tables]
        )
        text_indices = np.repeat(np.arange(len(labels)), np.diff(block.bounds))
        windows = block.words + labels[text_indices, None] * len(block.vocabulary.slots)
        scores = (
            self._logits(inputs, windows)
            if use_model
            else inputs[:, -2:].sum(axis=1)[windows].max(axis=1)
        )
        top_indices = np.lexsort((scores, text_indices))[block.bounds[1:] - 1]
        return block.vocabulary.take(block.words[top_indices].ravel())

    def _learn(
        self,
        words: _Words,
        labels: np.ndarray,
        loo_tables: list[np.ndarray],
        optimizer: Adam,
    ) -> None:
        """Run one training step on the cross-entropy loss. Embeddings use plain SGD, so rare words barely update."""
        clean_inputs, toxic_inputs = (
            self._embed(words, table).reshape(self._training.window, len(labels), -1)
            for table in loo_tables
        )
        forward = ForwardPass(
            self._weights, np.where(labels[:, None], toxic_inputs, clean_inputs)
        )
        noise = self._training.label_noise
        soft_labels = sigmoid(
            forward.logits + (2 * labels - 1) * np.log((1 - noise) / noise)
        )
        logit_grads = (sigmoid(forward.logits) - soft_labels) / len(labels)
        weight_grads, input_grads = forward.gradients(logit_grads.astype(np.float32))
        optimizer.step(weight_grads)
        word_grads, mean_ngram_grads = np.split(
            input_grads.reshape(len(words.slots), -1)[:, :-2], 2, axis=1
        )
        ngram_grads = np.repeat(
            mean_ngram_grads / words.grams.lengths[:, None], words.grams.lengths, axis=0
        )
        embedding_indices = np.append(words.slots, words.grams.values) % _EMBEDDINGS
        for column, gradient in zip(
            self._embeddings.T, np.concatenate([word_grads, ngram_grads]).T
        ):
            column -= self._training.embedding_rate * np.bincount(
                embedding_indices, gradient, _EMBEDDINGS
            )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of `docs` whose `doc_id` has `toxic` 0 or 1 in `labels`. Text is the only feature."""
    return ToxicityModel(
        *sample_labelled_texts(
            docs, labels, "toxic", config.max_documents, config.max_bytes
        ),
        config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the maximum toxicity probability (0 to 1) across the windows of `text`.

    The model has a fixed size of about 17 MB and is broadcast. Null or empty text is scored as a
    single empty window; long text is never truncated. Rows are scored independently, so duplicates and
    nulls elsewhere have no effect. Other columns pass through; an existing `score` is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_block_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return docs.withColumn("score", score_udf(text_or_empty()))


def _extract_byte_ngrams(words: pa.Array) -> _Words:
    """Hash each word and the byte n-grams of its space-padded form. Short words yield a single n-gram."""
    padded = to_ragged_bytes(
        pc.ascii_rpad(pc.binary_join_element_wise("", words, "", " "), _GRAM_BYTES)
    )
    counts = padded.lengths - _GRAM_BYTES + 1
    ngrams = sliding_uint64(padded.values)[
        concat_ranges(padded.bounds[:-1], counts)
    ] << (64 - 8 * _GRAM_BYTES)
    word_slots, ngram_slots = (
        (hashes & (_SLOTS - 1)).astype(np.int32)
        for hashes in (hash_strings(words), mix64(ngrams))
    )
    return _Words(word_slots, Ragged(ngram_slots, lengths_to_offsets(counts)))


def _near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that share no MinHash band with an earlier text of the same label.

    Near-duplicates would otherwise leak their labels into each other's features.
    """
    signatures = np.concatenate(
        [
            compute_signatures(weighted_shingles(block, 3, 0), 24)
            for block in iter_text_blocks(texts)
        ]
    )
    bands = signatures.reshape(len(texts), -1, 3).sum(axis=2).T + labels.astype(
        np.uint64
    )
    first_indices = np.concatenate(
        [np.unique(band, return_index=True)[1] for band in bands]
    )
    return np.bincount(first_indices, minlength=len(texts)) == len(bands)


def _evidence_tables(
    blocks: list[_Windows], labels: list[np.ndarray]
) -> list[np.ndarray]:
    """Return three log-count ratio tables: excluding one clean text, excluding one toxic text, and using all texts.

    The leave-one-out (LOO) tables prevent label leakage, so a training text's features look like unseen text's.
    """
    counts = np.zeros((2, _SLOTS), np.float32)
    for block, block_labels in zip(blocks, labels):
        for label, windows in zip(
            block_labels, np.split(block.words, block.bounds[1:-1])
        ):
            text_words = block.vocabulary.take(windows.ravel())
            counts[label, np.append(text_words.slots, text_words.grams.values)] += 1
    toxic_rate = float(np.concatenate(labels).mean())

    def compute_log_counts(label: int, held_out: int) -> np.ndarray:
        return np.log1p(
            np.maximum(counts[label] - held_out, 0)
            / (_PRIOR_TEXTS * (toxic_rate if label else 1 - toxic_rate))
        )

    return [
        compute_log_counts(1, toxic) - compute_log_counts(0, clean)
        for clean, toxic in ((1, 0), (0, 1), (0, 0))
    ]
