"""Document quality filtering based on heuristic thresholds and the fraction of content text.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate from its
surface features and its neighbours' labels. No line-level labels exist, so training uses weak
labels from document ratings: lines in good documents are content unless they recur across texts,
and all other lines are boilerplate. Inference requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    changes,
    flatten_bytes,
    hash_strings,
    sizes_to_offsets,
    offsets_to_segment_ids,
    rows_to_lists,
    segment_sums,
    segment_unique,
    to_lists,
)
from fundloom.llm.batches import Columns, chunked_udf, map_chunks
from fundloom.llm.chain_crf import ChainCrf, fit_chain_crf
from fundloom.llm.documents import (
    sample_rated_documents,
    sanitise_text,
    with_struct_fields,
)
from fundloom.llm.words import in_repeated_ngram, split_words

REPEAT_WINDOW = 3
# A line that appears in at least this many distinct training texts is labelled as boilerplate.
MIN_BOILERPLATE_TEXTS = 4
N_LINE_FEATURES = 16

# Character classes used to compute line features.
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_SENTENCE_TERMINATORS = b".?!\"'"

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class _Lines:
    """Non-blank lines from a chunk of texts; ``offsets`` marks the boundaries between texts."""

    offsets: np.ndarray
    texts: pa.Array
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 3_000
) -> ChainCrf:
    """Fit the CRF on all lines of at most ``max_examples`` documents with ``quality`` 0 or 1.

    See ``sample_rated_documents`` for label edge cases. With no training examples, the model
    labels every line as content.
    """

    def featurise_chunk(chunk: pa.RecordBatch) -> Columns:
        lines = _extract_line_features(chunk["text"])
        doc_indices = offsets_to_segment_ids(lines.offsets)
        return {
            "text": hash_strings(chunk["text"]).view(np.int64)[doc_indices],
            "grade": chunk["grade"].take(doc_indices),
            "number": lines.numbers,
            "line": hash_strings(lines.texts).view(np.int64),
            "features": rows_to_lists(lines.features),
        }

    ratings = labels.select("doc_id", F.col("quality").alias("grade"))
    sample = sample_rated_documents(docs, ratings, max_examples)
    texts = sample.groupBy("text").agg(F.min("grade").alias("grade"))
    schema = "text long, grade long, number long, line long, features array<double>"
    lines = map_chunks(texts, featurise_chunk, schema).toArrow()
    lines = lines.sort_by([("text", "ascending"), ("number", "ascending")])
    offsets = np.append(np.flatnonzero(changes(lines["text"].to_numpy())), len(lines))
    line_hashes = lines["line"].to_numpy()
    unique_hashes, n_texts = np.unique(
        segment_unique(line_hashes, offsets)[0], return_counts=True
    )
    is_boilerplate = (
        n_texts[np.searchsorted(unique_hashes, line_hashes)] >= MIN_BOILERPLATE_TEXTS
    )
    features = (
        pc.list_flatten(lines["features"]).to_numpy().reshape(-1, N_LINE_FEATURES)
    )
    return fit_chain_crf(
        features, offsets, (lines["grade"].to_numpy() > 0) & ~is_boilerplate
    )


def apply_quality_rules(
    docs: DataFrame,
    model: ChainCrf,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each row's full ``text``.

    - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that repeats within the text.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated.
    - ``boilerplate_lines``: zero-based numbers of the lines labelled as boilerplate.
    - ``content_share``: fraction of ``word_chars`` in content lines.
    - ``kept``: ``base_failed`` is false and ``content_share`` is at least ``min_content_share``.

    Null or empty texts have zero counts and content share. All rows are preserved, including
    duplicates. Existing columns with these names are overwritten. Empty input yields empty output.
    """

    def evaluate_quality(texts: pa.Array) -> Columns:
        lines = _extract_line_features(texts)
        is_content = model.decode(lines.features, lines.offsets)
        totals = {
            name: segment_sums(count, lines.offsets)
            for name, count in lines.counts.items()
        }
        content_chars = segment_sums(
            lines.counts["word_chars"] * is_content, lines.offsets
        )
        content_share = content_chars / np.maximum(totals["word_chars"], 1)
        n_words = totals["n_words"]
        n_repeats = totals["n_repeat_words"]
        failed = (n_words < min_words) | (
            100 * n_repeats > max_repeat_percent * n_words
        )
        n_rejected = segment_sums(~is_content, lines.offsets)
        return totals | {
            "base_failed": failed,
            "kept": ~failed & (content_share >= min_content_share),
            "content_share": content_share,
            "boilerplate_lines": to_lists(
                lines.numbers[~is_content], sizes_to_offsets(n_rejected)
            ),
        }

    return with_struct_fields(
        docs, chunked_udf(evaluate_quality, _RESULT_SCHEMA)(sanitise_text())
    )


def _extract_line_features(texts: pa.Array) -> _Lines:
    doc_lines = pc.split_pattern(texts, "\n")
    all_offsets = doc_lines.offsets.to_numpy()
    words = split_words(doc_lines.flatten())
    non_blank = np.flatnonzero(words.counts)
    lines = doc_lines.flatten().take(non_blank)
    n_words = words.counts[non_blank]
    offsets = np.searchsorted(non_blank, all_offsets)
    word_offsets = sizes_to_offsets(n_words)
    doc_indices = offsets_to_segment_ids(offsets)
    vocab_bytes, byte_offsets = flatten_bytes(words.vocabulary)

    def sum_per_line(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, word_offsets)

    def count_chars(charset: bytes) -> np.ndarray:
        return sum_per_line(
            segment_sums(_is_in_charset(vocab_bytes, charset), byte_offsets)[words.ids]
        )

    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(doc_indices * len(lines) + line_ids, return_index=True)[1]
    ] = False
    n_chars = sum_per_line(pc.utf8_length(words.vocabulary).to_numpy()[words.ids])
    n_symbols = count_chars(_SYMBOLS)
    n_repeats = sum_per_line(
        in_repeated_ngram(words.ids, np.repeat(doc_indices, n_words), REPEAT_WINDOW)
    )
    first_byte = vocab_bytes[byte_offsets[words.ids[word_offsets[:-1]]]]
    last_byte = vocab_bytes[byte_offsets[words.ids[word_offsets[1:] - 1] + 1] - 1]
    features = [
        np.ones(len(lines)),
        np.log(np.minimum(n_words, 64)) / 4,
        n_words < 4,
        n_words < 16,
        np.sqrt(n_symbols / n_chars),
        sum_per_line(
            _is_in_charset(vocab_bytes[byte_offsets[1:] - 1], _SYMBOLS)[words.ids]
        )
        / n_words,
        count_chars(_CAPITALS) / n_chars,
        count_chars(_DIGITS) / n_chars,
        np.sqrt(count_chars(b"!") / n_chars),
        n_repeats / n_words,
        sum_per_line(~changes(words.ids, words.owners)) / n_words,
        is_duplicate,
        _is_in_charset(first_byte, _CAPITALS.lower()),
        _is_in_charset(last_byte, _SENTENCE_TERMINATORS),
        changes(doc_indices),
        changes(doc_indices[::-1])[::-1],
    ]
    counts = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": is_duplicate,
        "n_repeat_words": n_repeats,
    }
    return _Lines(
        offsets,
        lines,
        non_blank - all_offsets[doc_indices],
        counts,
        np.column_stack(features),
    )


def _is_in_charset(data: np.ndarray, charset: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(charset)).take(data)
