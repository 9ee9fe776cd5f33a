"""Document quality scoring with ordinal (cumulative-link) regression on graded ratings.

A linear model over hashed text features gives each document a latent score, and ordered thresholds
map that score to grades: ``P(grade > grades[j]) = sigmoid(score - threshold[j])``. The model is
fitted on a bounded sample of rated documents and then scores every document without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    combine_hashes,
    flatten_bytes,
    hash_strings,
    sizes_to_offsets,
    segment_sums,
    segment_unique,
    to_lists,
)
from fundloom.llm.batches import Columns, broadcast, chunked_udf
from fundloom.llm.documents import (
    sample_rated_documents,
    sanitise_text,
    with_struct_fields,
)
from fundloom.llm.solvers import minimise
from fundloom.llm.staging import Workspace
from fundloom.llm.words import TokenizedTexts, in_repeated_ngram, split_words

TOXIC, POOR, GOOD = range(3)

FEATURE_BITS = 22
STEM_CHARACTERS = 4
# A word shape emits one feature for each threshold that its relative frequency in a text exceeds.
SHAPE_RATIO_THRESHOLDS = (0.1, 0.2, 0.4)
# Elastic net penalties. L1 keeps most weights at zero, so that noisy weights on the many rare
# words in a long text do not dominate its score.
L1_PENALTY = 0.3
L2_PENALTY = 0.1
# Maximum features added to the active set per pass. Fitting ends when the loss stops improving.
_FEATURES_PER_PASS = 150
_STEPS_PER_PASS = 60
_TOLERANCE = 1e-4

# Character class per byte: letters map to "a" or "A", digits to "0" and punctuation to itself.
_BYTE_CLASS = np.array(
    [
        ord("A" if c.isupper() else "0" if c.isdigit() else "a" if c.isalpha() else c)
        for c in map(chr, range(128))
    ]
    + [ord("a")] * 128
)
_SHAPE_BITS = 21
_REPEATED_SHAPE = (1 << _SHAPE_BITS) - 1


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model with ascending grades, thresholds between them and hashed feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        features, offsets = extract_text_features(texts)
        scores = segment_sums(self.weights[features], offsets)
        return np.diff(_sigmoid(_pad_thresholds(self.thresholds) - scores[:, None]))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Derive ``grade`` from the 0/1 columns ``quality`` and ``toxic``; null if undetermined."""
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = F.when(toxic == 1, TOXIC).when(quality == 0, POOR)
    return labels.select(
        "doc_id", grade.when((quality == 1) & (toxic == 0), GOOD).alias("grade")
    )


def fit_grade_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = 12_000
) -> GradeModel:
    """Fit on the full text of at most ``max_examples`` documents with an integer ``grade``.

    The sample is stratified evenly by grade, so rare grades are included in full, and each example
    is weighted by its inverse sampling rate. See ``sample_rated_documents`` for edge cases in the
    ratings. With a single grade the model always predicts it; with none it makes no predictions.
    """
    features_udf = chunked_udf(
        lambda texts: to_lists(*extract_text_features(texts)), "array<int>"
    )
    with Workspace(docs.sparkSession) as workspace:
        sampled_ratings, grade_weights = _stratified_sample(
            ratings, max_examples, workspace
        )
        sample = sample_rated_documents(docs, sampled_ratings, max_examples)
        featurised = workspace.stage(
            sample.withColumn("features", features_udf("text")).drop("text")
        )
        examples = featurised.toArrow().sort_by("doc_id")
    return fit_cumulative_link(
        pc.list_flatten(examples["features"]).to_numpy(),
        sizes_to_offsets(pc.list_value_length(examples["features"]).to_numpy()),
        examples["grade"].to_numpy(),
        np.array([grade_weights[grade] for grade in examples["grade"].to_pylist()]),
    )


def _stratified_sample(
    ratings: DataFrame, max_examples: int, workspace: Workspace
) -> tuple[DataFrame, dict[int, float]]:
    """Return up to ``max_examples`` ratings sampled by id hash, and each grade's sample weight."""
    valid_ratings = ratings.select("doc_id", "grade").dropna()
    min_grades = workspace.stage(
        valid_ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    )
    counts = sorted(
        (n, grade) for grade, n in min_grades.groupBy("grade").count().collect()
    )
    sample = min_grades.limit(0)
    grade_weights = {}
    remaining = max_examples
    for i, (n, grade) in enumerate(counts):
        quota = min(n, remaining // (len(counts) - i))
        stratum = min_grades.filter(F.col("grade") == grade)
        sample = sample.union(stratum.orderBy(F.xxhash64("doc_id")).limit(quota))
        grade_weights[grade], remaining = n / max(1, quota), remaining - quota
    return sample, grade_weights


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``.

    ``kept`` is true if that probability is at least ``min_probability``. The full text is scored,
    with null treated as empty. A model fitted on no ratings returns null scores and marks every
    document as kept. All rows are preserved, including duplicates. Existing columns with these
    names are overwritten, and empty input produces empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    grades = model.grades

    def score_batch(texts: pa.Array) -> Columns:
        if not len(grades):
            expected_grade = tail_probability = pa.nulls(len(texts), pa.float64())
        else:
            probabilities = broadcast_model.value.grade_probabilities(texts)
            expected_grade = probabilities @ grades
            tail_probability = np.minimum(probabilities @ (grades >= min_grade), 1)
        is_kept = pc.greater_equal(tail_probability, min_probability).fill_null(True)
        return {
            "expected_grade": expected_grade,
            "tail_probability": tail_probability,
            "kept": is_kept,
        }

    schema = "expected_grade double, tail_probability double, kept boolean"
    return with_struct_fields(docs, chunked_udf(score_batch, schema)(sanitise_text()))


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed features as a flat array with per-text offsets.

    Terms and stems are binary presence features, so a few bad words have the same effect regardless
    of text length. Word shape and repetition features are based on relative frequency.
    """
    words = split_words(texts)
    terms = words.terms()
    stems = pc.utf8_slice_codeunits(terms, 0, STEM_CHARACTERS).dictionary_encode()
    stem_hashes = combine_hashes(hash_strings(stems.dictionary), 1)[
        stems.indices.to_numpy()
    ]
    shape_row_idx, shape_hashes = _extract_shape_features(words)
    row_idx = np.concatenate([words.owners, words.owners, shape_row_idx])
    hashes = np.concatenate(
        [hash_strings(terms)[words.ids], stem_hashes[words.ids], shape_hashes]
    )
    features = (hashes >> (64 - FEATURE_BITS)).astype(np.int32)[
        np.argsort(row_idx, kind="stable")
    ]
    return segment_unique(
        features, sizes_to_offsets(np.bincount(row_idx, minlength=len(texts)))
    )


def _extract_shape_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each word shape feature.

    A shape encodes the character classes of a word's first, middle and last byte. Words in a
    repeated trigram also count towards a reserved shape.
    """
    data, offsets = flatten_bytes(words.vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.zeros(len(first), np.int64)
    for position in (first, (first + last + 1) // 2, last):
        shapes = shapes << 7 | _BYTE_CLASS[data[position]]
    row_bits = words.owners << _SHAPE_BITS
    repeat_keys = (
        row_bits[in_repeated_ngram(words.ids, words.owners, 3)] | _REPEATED_SHAPE
    )
    keys, counts = np.unique(
        np.append(row_bits | shapes[words.ids], repeat_keys), return_counts=True
    )
    row_idx = keys >> _SHAPE_BITS
    key_idx, level = np.nonzero(
        (counts / words.counts[row_idx])[:, None] > SHAPE_RATIO_THRESHOLDS
    )
    return row_idx[key_idx], combine_hashes(keys[key_idx] & _REPEATED_SHAPE, level)


def fit_cumulative_link(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
) -> GradeModel:
    """Maximise the penalised likelihood of the ordinal ``labels``, weighted by ``sample_weights``.

    Every binary feature is a candidate and can enter the active set once the magnitude of its
    log-likelihood gradient exceeds ``L1_PENALTY``. A single poorly fitted example can be enough.
    """
    grades, grade_idx = np.unique(labels, return_inverse=True)
    n_thresholds = len(grades) - 1
    if n_thresholds < 1:
        return GradeModel(grades, np.zeros(0), np.zeros(1 << FEATURE_BITS, np.float32))

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        # Parameterised as the first threshold followed by log gaps, which keeps them ordered.
        return np.cumsum(np.append(params[0], np.exp(params[1:n_thresholds])))

    def compute_nll(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        # Each weight is a fixed sign times a squared parameter, which makes the L1 penalty smooth.
        weights = signs * params[n_thresholds:] ** 2
        thresholds = _pad_thresholds(unpack_thresholds(params))
        scores = np.bincount(rows, weights[columns], len(grade_idx))
        upper = thresholds[grade_idx + 1] - scores
        lower = thresholds[grade_idx] - scores
        gap_factor = -np.expm1(lower - upper)
        nll = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        grad_upper = sample_weights * (_sigmoid(upper) - 1 / gap_factor)
        grad_lower = sample_weights * (1 / gap_factor - _sigmoid(-lower))
        grad_thresholds = (
            np.bincount(grade_idx, grad_upper)[:-1]
            + np.bincount(grade_idx, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(params[1:n_thresholds])
        )
        return np.sum(sample_weights * nll), grad_gaps, grad_upper + grad_lower

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, grad_gaps, residuals = compute_nll(params)
        magnitudes = params[n_thresholds:] ** 2
        grad_magnitudes = (
            L1_PENALTY
            + L2_PENALTY * magnitudes
            - signs * np.bincount(columns, residuals[rows], len(active_set))
        )
        penalty = np.sum(L1_PENALTY * magnitudes + L2_PENALTY / 2 * magnitudes**2)
        return nll + penalty, np.append(
            grad_gaps, 2 * params[n_thresholds:] * grad_magnitudes
        )

    active_set = signs = rows = columns = np.zeros(0, np.int64)
    best_params, loss = np.zeros(n_thresholds), np.inf
    candidates, doc_freqs = np.unique(features, return_counts=True)
    while True:
        # The solver rejects trial steps that overflow.
        with np.errstate(all="ignore"):
            best_params = minimise(compute_loss, best_params, _STEPS_PER_PASS)
        prev_loss = loss
        loss = compute_loss(best_params)[0]
        if prev_loss - loss <= _TOLERANCE * loss:
            break
        gradient = np.bincount(
            features, np.repeat(compute_nll(best_params)[2], np.diff(offsets))
        )
        is_active = best_params[n_thresholds:] ** 2 > _TOLERANCE
        gradient[active_set[is_active]] = 0
        gains = (np.abs(gradient[candidates]) - L1_PENALTY) / np.sqrt(doc_freqs)
        eligible = np.flatnonzero(gains > 0)
        eligible = eligible[np.argsort(-gains[eligible], kind="stable")]
        new_features = np.sort(candidates[eligible[:_FEATURES_PER_PASS]])
        new_entries = np.flatnonzero(np.isin(features, new_features, kind="table"))
        keep_mask = is_active[columns]
        rows = np.append(
            rows[keep_mask], np.searchsorted(offsets, new_entries, side="right") - 1
        )
        new_columns = is_active.sum() + np.searchsorted(
            new_features, features[new_entries]
        )
        columns = np.append((np.cumsum(is_active) - 1)[columns[keep_mask]], new_columns)
        active_set, signs = np.append(active_set[is_active], new_features), np.append(
            signs[is_active], np.sign(gradient[new_features])
        )
        # A squared parameter has zero gradient at zero, so initialise new ones slightly above it.
        best_params = np.concatenate(
            [
                best_params[:n_thresholds],
                best_params[n_thresholds:][is_active],
                np.full(len(new_features), 0.1),
            ]
        )
    weights = np.bincount(
        active_set, signs * best_params[n_thresholds:] ** 2, 1 << FEATURE_BITS
    )
    return GradeModel(
        grades, unpack_thresholds(best_params), weights.astype(np.float32)
    )


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
