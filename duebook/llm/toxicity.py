"""Toxicity scoring with a fastText-style bag of subword embeddings.

A text is represented by the average embedding of its words' character n-grams and scored by a
linear softmax classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
The embeddings and classifier are trained jointly. The model generalizes to unseen spellings because
they share most of their n-grams with known ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from xxhash import xxh32_intdigest

from duebook.llm.documents import document_id, document_text
from duebook.llm.learning import Adam, SparseAdam, softmax
from duebook.operators.skew import skew_join
from duebook.sources.scratch import materialize

_MAX_NGRAM_LENGTH = 5
_BUCKET_BITS = 22
# Hash multipliers: the FNV prime, and 2**32 divided by the golden ratio.
_ROLL = np.uint32(16777619)
_SCATTER = np.uint32(2654435761)
# The last entry covers all characters outside the Basic Multilingual Plane, such as emoji.
_IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(2**16)] + [True])
# Pad every bag with zero vectors so that a single n-gram cannot dominate a very short text.
_PADDING_NGRAMS = 1000
# Lower bound on the feature scale, so n-grams equally common in both classes can still be learned.
_MIN_SCALE = 0.01
_ROWS_PER_BLOCK = 2048
_MINHASH_SEEDS = np.array([xxh32_intdigest(bytes([i])) for i in range(15)], np.uint32)

# Arrays are serialized as raw NumPy bytes to avoid converting every element twice.
_BAG_SCHEMA = "doc_id long, label int, buckets binary, shares binary, sketch binary"
_MODEL_SCHEMA = "buckets binary, vectors binary, weights binary, bias binary"

NgramBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    Training runs in a single task on the materialized n-gram bags of a sample of distinct,
    untruncated texts. Each class contributes at most ``max_per_class`` texts and
    ``max_bytes_per_class`` bytes of UTF-8. The task needs about 6x the sample size in memory, and
    25x in the worst case.
    """

    max_per_class: int = 6000
    max_bytes_per_class: int = 24 * 2**20
    dimensions: int = 8
    steps: int = 600
    batch_size: int = 256
    learning_rate: float = 0.05
    weight_decay: float = 1e-3
    seed: int = 0


def hash_subwords(text: str) -> np.ndarray:
    """Hash the character 3- to 5-grams of each lowercased word, including word boundary markers."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_word_char = _IS_WORD_CHAR.take(code_points, mode="clip")
    code_points = code_points * is_word_char
    hashes = code_points[:-1] * _ROLL + code_points[1:]
    ngrams = []
    is_within_word = np.ones(len(hashes), bool)
    for length in range(3, _MAX_NGRAM_LENGTH + 1):
        hashes = hashes[:-1] * _ROLL + code_points[length - 1 :] + np.uint32(length)
        is_within_word = is_within_word[:-1] & is_word_char[length - 2 : -1]
        ngrams.append(hashes[is_within_word])
    return (np.concatenate(ngrams) * _SCATTER) >> (32 - _BUCKET_BITS)


def _build_ngram_bag(ngrams: np.ndarray) -> NgramBag:
    """Return a text's distinct n-gram ids and their frequencies, normalized by padded length."""
    ngram_ids, counts = np.unique(ngrams, return_counts=True)
    return ngram_ids.astype(np.int32), (
        counts / (len(ngrams) + _PADDING_NGRAMS)
    ).astype(np.float32)


class Vocabulary:
    """Maps hash buckets seen in training to embedding rows.

    Embeddings of unseen buckets are zero and are not stored.
    """

    def __init__(self, buckets: np.ndarray):
        self._size = len(buckets)
        self._rows = np.full(
            2**_BUCKET_BITS, self._size, np.min_scalar_type(self._size)
        )
        self._rows[buckets] = np.arange(self._size)

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        return self._rows.take(buckets)

    def bag(self, text: bytes) -> NgramBag:
        """Return the embedding rows and normalized frequencies of a UTF-8 text's known n-grams."""
        rows, freqs = _build_ngram_bag(
            self.rows(hash_subwords(text.decode(errors="replace")))
        )
        n_known = np.searchsorted(rows, self._size)
        return rows[:n_known], freqs[:n_known]


@dataclass(frozen=True)
class SubwordModel:
    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample distinct texts for each label in hash order, up to the row and byte limits."""
    texts = docs.select(document_id(), document_text().cast("binary").alias("text"))
    texts = texts.withColumns({"digest": xxhash64("text"), "size": F.length("text")})
    labelled = skew_join(
        texts.drop("text"), labels.select(document_id(), "label"), ["doc_id"]
    )
    eligible = labelled.filter(col("size") <= training.max_bytes_per_class)
    distinct = eligible.groupBy("digest", "label", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct = materialize(distinct, "labelled_texts")
    sort_keys = [xxhash64("digest", lit(training.seed)), "digest"]
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy(sort_keys)
    )
    clean, toxic = (
        distinct.filter(col("label") == label)
        .orderBy(sort_keys)
        .limit(training.max_per_class)
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(col("bytes_so_far") <= training.max_bytes_per_class)
        for label in (0, 1)
    )
    sampled = texts.join(broadcast(clean.unionByName(toxic)), ["doc_id", "digest"])
    return sampled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _compute_minhash(text: bytes) -> np.ndarray:
    """Compute a MinHash signature over word trigrams. Near-duplicates match in most positions."""
    word_hashes = np.array(
        [0, *map(xxh32_intdigest, text.lower().split() or [b""]), 0], np.uint32
    )
    trigrams = (word_hashes[:-2] * _ROLL + word_hashes[1:-1]) * _ROLL + word_hashes[2:]
    return ((trigrams ^ _MINHASH_SEEDS[:, None]) * _SCATTER).min(axis=1)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the n-gram bag and MinHash signature of each training example."""
    for batch in batches:
        for i, value in enumerate(batch["text"]):
            text = value.as_py()
            arrays = (
                *_build_ngram_bag(hash_subwords(text.decode(errors="replace"))),
                _compute_minhash(text),
            )
            example = batch.slice(i, 1).select(["doc_id", "label"])
            for name, array in zip(
                ("buckets", "shares", "sketch"), arrays, strict=True
            ):
                example = example.append_column(name, pa.array([array.tobytes()]))
            yield example


def _compute_sample_weights(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weight examples so that near-duplicates within a class have a total weight of about 1."""
    collision_counts = []
    for hashes in signatures.astype(np.int64).T:
        _, group_ids, sizes = np.unique(
            2 * hashes + labels, return_inverse=True, return_counts=True
        )
        collision_counts.append(sizes[group_ids])
    return 1 / np.median(collision_counts, axis=0)


def _compute_ngram_purity(
    bags: list[NgramBag],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    vocab_size: int,
) -> np.ndarray:
    """Score each n-gram's over-representation in toxic texts, from ``_MIN_SCALE`` to 1."""
    counts = np.zeros((2, vocab_size))
    for (rows, _), label, weight in zip(bags, labels, sample_weights):
        counts[label, rows] += weight
    total = counts.sum(axis=0)
    purity = (counts[1] - total * counts[1].sum() / total.sum()) / (total + 8)
    return np.maximum(purity / purity.max(initial=1e-9), _MIN_SCALE).astype(np.float32)


def _get_active_row_blocks(bags: list[NgramBag], vocab_size: int) -> list[np.ndarray]:
    """Return the distinct embedding rows used by ``bags``, in blocks that fit the CPU cache."""
    is_active = np.zeros(vocab_size, bool)
    for rows, _ in bags:
        is_active[rows.astype(np.intp)] = True
    active_rows = np.flatnonzero(is_active)
    return np.array_split(active_rows, len(active_rows) // _ROWS_PER_BLOCK + 1)


def _run_sgd(
    bags: list[NgramBag],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    scale: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly train the embeddings, weights and bias with cross-entropy loss.

    Examples are drawn in proportion to ``sample_weights``. Embeddings are initialized to zero, and
    each step updates only the n-grams in its batch. Each embedding is multiplied by its ``scale``,
    so weight decay regularizes uninformative n-grams more strongly. A quarter of each batch is
    toxic; these examples are mixed with clean text and keep their toxic label.
    """
    rng = np.random.default_rng(training.seed)
    decay = training.weight_decay
    vocab_size = len(scale)
    embeddings = np.zeros((vocab_size, training.dimensions), np.float32)
    weights = rng.normal(0, 0.3, (training.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    embedding_optimiser = SparseAdam(embeddings)
    optimiser = Adam([weights, bias])
    n_toxic = training.batch_size // 4
    is_toxic = np.arange(training.batch_size) < n_toxic
    # A two-class softmax depends only on the logit difference, so one margin per n-gram is enough.
    class_signs = np.array([-1, 1], np.float32)
    ngram_margins = np.zeros(vocab_size, np.float32)

    def sample_bags(label: int, count: int) -> list[NgramBag]:
        masked_weights = sample_weights * (labels == label)
        return [
            bags[i]
            for i in rng.choice(
                len(bags), count, p=masked_weights / masked_weights.sum()
            )
        ]

    for step in range(training.steps):
        batch = sample_bags(0, training.batch_size) + sample_bags(1, n_toxic)
        blocks = _get_active_row_blocks(batch, vocab_size)
        weight_diff = weights @ class_signs
        for rows in blocks:
            ngram_margins[rows] = scale[rows] * (
                embeddings.take(rows, axis=0) @ weight_diff
            )
        bag_margins = np.array(
            [freqs @ ngram_margins.take(rows) for rows, freqs in batch]
        )
        margins, toxic_margins = np.split(bag_margins, [training.batch_size])
        mix_ratio = rng.uniform(0.4, 1, n_toxic)
        margins[:n_toxic] += mix_ratio * (toxic_margins - margins[:n_toxic])
        error = (
            softmax(np.outer(margins, [0, 1]) + bias)[:, 1] - is_toxic
        ) / training.batch_size

        bag_errors = np.concatenate(
            [error, mix_ratio * error[:n_toxic]], dtype=np.float32
        )
        bag_errors[:n_toxic] *= 1 - mix_ratio
        ngram_grads = np.zeros(vocab_size, np.float32)
        weight_grad = np.zeros(training.dimensions)
        for (rows, freqs), bag_error in zip(batch, bag_errors):
            np.add.at(ngram_grads, rows, bag_error * freqs)
        lr = training.learning_rate * (1 - step / training.steps)
        for rows in blocks:
            block_embeddings = embeddings.take(rows, axis=0)
            block_grads = ngram_grads[rows] * scale[rows]
            weight_grad += block_grads @ block_embeddings
            embedding_optimiser.step(
                rows, np.outer(block_grads, weight_diff) + decay * block_embeddings, lr
            )
        optimiser.step(
            [
                np.outer(weight_grad, class_signs) + decay * weights,
                error.sum() * class_signs,
            ],
            lr,
        )
    return embeddings * scale[:, None], weights, bias


def _fit_model(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Train on all examples and yield the serialized model arrays.

    Examples are sorted by ``doc_id`` so that a retried task produces the same model.
    """
    examples, is_seen = [], np.zeros(2**_BUCKET_BITS, bool)
    for batch in batches:
        examples += batch.to_pylist()
    examples.sort(key=lambda example: example["doc_id"])
    for example in examples:
        is_seen[np.frombuffer(example["buckets"], np.int32)] = True
    vocabulary = Vocabulary(buckets := np.flatnonzero(is_seen).astype(np.int32))
    rows = (
        vocabulary.rows(np.frombuffer(ex.pop("buckets"), np.int32)) for ex in examples
    )
    bags = list(zip(rows, (np.frombuffer(ex["shares"], np.float32) for ex in examples)))
    labels = np.array([ex["label"] for ex in examples])
    sample_weights = _compute_sample_weights(
        np.array([np.frombuffer(ex["sketch"], np.uint32) for ex in examples]), labels
    )
    scale = (
        _compute_ngram_purity(bags, labels, sample_weights, len(buckets))
        * _PADDING_NGRAMS
    )
    arrays = (buckets, *_run_sgd(bags, labels, sample_weights, scale, training))
    names = ["buckets", "vectors", "weights", "bias"]
    yield pa.record_batch([pa.array([array.tobytes()]) for array in arrays], names)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Fit a model to a bounded sample of the documents in ``labels`` (see ``get_training_labels``).

    Every n-gram in the sample gets an embedding. Exact duplicates are removed, and near-duplicates
    are down-weighted to count about once. Rows with a null id are ignored, and an id with several
    texts contributes only one. Texts are never truncated: very long ones reduce the sample size,
    and any that exceeds the per-class byte limit on its own is excluded. If a class is missing or
    no text contains a word, the model always predicts the smoothed fraction of toxic labels. Only
    the model is collected to the driver, not the training data.
    """
    bags = materialize(
        _sample_training_examples(docs, labels, training).mapInArrow(
            _extract_features, _BAG_SCHEMA
        ),
        "bags",
    )
    count_exprs = (
        "count_if(label = 0)",
        "count_if(label = 1)",
        "count_if(length(buckets) > 0)",
    )
    n_clean, n_toxic, n_nonempty = bags.selectExpr(*count_exprs).first()
    if not (n_clean and n_toxic and n_nonempty):
        bias = np.log([n_clean + 1, n_toxic + 1])
        return SubwordModel(
            np.zeros(0, np.int32), np.zeros((0, 1)), np.zeros((1, 2)), bias
        )
    model_df = bags.coalesce(1).mapInArrow(
        partial(_fit_model, training=training), _MODEL_SCHEMA
    )
    [(buckets, *param_buffers)] = model_df.collect()
    embeddings, weights, bias = (
        np.frombuffer(buffer, np.float32) for buffer in param_buffers
    )
    embeddings = embeddings.reshape(-1, training.dimensions)
    weights = weights.reshape(-1, 2)
    return SubwordModel(np.frombuffer(buckets, np.int32), embeddings, weights, bias)


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each input row.

    The score depends only on the full, untruncated text. Identical texts therefore get the same
    score, duplicate rows and null ids are scored normally, and other columns are ignored. Null and
    empty texts are scored from the model's bias alone. Empty input returns an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.buckets)
        for batch in batches:
            bags = (vocabulary.bag(text.as_py()) for text in batch["text"])
            doc_embeddings = np.array(
                [freqs @ model.vectors[rows] for rows, freqs in bags], float
            )
            scores = softmax(doc_embeddings @ model.weights + model.bias)[:, 1]
            yield batch.select(["doc_id"]).append_column("score", pa.array(scores))

    texts = docs.select(document_id(), document_text().cast("binary").alias("text"))
    return texts.mapInArrow(score_batches, "doc_id long, score double")
