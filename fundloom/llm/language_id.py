"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per partition in a single pass, then aggregates the partial counts.
The model is a matrix of log-probabilities whose size is independent of the corpus size. It is
broadcast, and each chunk of texts is scored by multiplying its sparse count matrix by the model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    changes,
    flatten_code_points,
    offsets_to_segment_ids,
    segment_sums,
)
from fundloom.llm.batches import Columns, broadcast, chunked_udf, map_partitions
from fundloom.llm.documents import sanitise_text, with_struct_fields

UNDETERMINED = "und"
LONGEST_NGRAM = 3
SMOOTHING = 0.1
MAX_MODEL_CELLS = 1 << 24
_CHARACTERS_PER_STEP = 1 << 16
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, their log-priors, and a row of n-gram log-probabilities for each."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    feature_bits: int

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most probable language of each text and its posterior probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for rows, features, counts in _count_ngrams(texts, self.feature_bits):
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            for total, weights in zip(log_likelihoods, self.log_probabilities):
                total += segment_sums(weights.take(features) * counts, offsets)
        # Each character is counted once per n-gram length, so rescale to avoid overconfidence.
        log_joint = log_likelihoods / LONGEST_NGRAM + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=0))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior, 0.0),
        }


def fit_language_model(docs: DataFrame, feature_bits: int = 16) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Duplicate rows each count, and null text is treated as empty. With no labelled rows, the model
    has no languages. Raises ``ValueError`` if languages times features exceeds
    ``MAX_MODEL_CELLS``, which limits the data collected to the driver and broadcast.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), sanitise_text().alias("text")
    ).dropna()
    max_languages = MAX_MODEL_CELLS >> feature_bits
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"More than {max_languages} languages need fewer feature_bits")
    languages = list(doc_counts)
    n_cells = len(languages) << feature_bits

    def count_features(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(n_cells, np.int64)
        for chunk in chunks:
            language_ids = pc.index_in(
                chunk["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            for rows, features, counts in _count_ngrams(chunk["text"], feature_bits):
                np.add.at(
                    totals, (language_ids[rows] << feature_bits) + features, counts
                )
        yield {"cell": np.flatnonzero(totals), "n": totals[totals > 0]}

    partial_counts = map_partitions(labelled, count_features, "cell long, n long")
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 1 << feature_bits), SMOOTHING)
    counts.ravel()[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    likelihoods = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(priors), np.log(likelihoods), feature_bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only.

    Text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties are broken by language sort order. All rows are preserved, including duplicates.
    Existing ``lang_pred`` and ``score`` columns are replaced, and empty input yields empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    predict_udf = chunked_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, predict_udf(sanitise_text()))


def _count_ngrams(
    texts: pa.Array, feature_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield partial text-by-feature counts as sparse (rows, columns, counts), sorted by row."""
    code_points, offsets = flatten_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    for start in range(0, len(code_points), _CHARACTERS_PER_STEP):
        window = code_points[start : start + _CHARACTERS_PER_STEP + LONGEST_NGRAM - 1]
        rows = (
            offsets_to_segment_ids(np.clip(offsets - start, 0, len(window)))
            << feature_bits
        )
        hashes = np.ones(_CHARACTERS_PER_STEP, np.uint32)
        cells = []
        for shift in range(min(LONGEST_NGRAM, len(window))):
            n = min(len(hashes), len(window) - shift)
            hashes = (hashes[:n] + window[shift : shift + n]) * _MULTIPLIER
            hashes ^= hashes >> 15
            features = (hashes * _MULTIPLIER) >> (32 - feature_bits)
            cells.append((rows[:n] + features)[rows[:n] == rows[shift : shift + n]])
        cells = np.sort(np.concatenate(cells))
        run_starts = np.flatnonzero(changes(cells))
        distinct_cells = cells[run_starts]
        counts = np.diff(run_starts, append=len(cells))
        yield distinct_cells >> feature_bits, distinct_cells & (
            (1 << feature_bits) - 1
        ), counts
