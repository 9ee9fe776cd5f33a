"""Document scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of
every order (Jelinek-Mercer smoothing). Weights are bucketed by the longest context seen in training
and its frequency. They are learned by expectation-maximisation on leave-one-out counts, where each
training document in turn is removed from the counts and predicted from all the others.

The n-gram counts cover the whole training corpus and stay distributed (see ``tally``). Only a
bounded-size histogram of the held-out events is collected to the driver to fit the weights.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    combine_hashes,
    decode_varints,
    encode_varints,
    hash_strings,
    occurrence_counts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from fundloom.llm.batches import Columns, map_chunks, map_rows
from fundloom.llm.documents import sanitise_text
from fundloom.llm.staging import Workspace, stage
from fundloom.llm.tally import stage_blocks, lookup_global_counts, with_global_counts
from fundloom.llm.words import split_words
from fundloom.session import releasing_shuffles

MAX_ORDER = 4
# Context frequencies are bucketed by powers of two, and held-out estimates by powers of four.
FREQUENCY_BUCKETS = 24
ESTIMATE_LEVELS = 16
BLOCK_BYTES = 3 << 20
_N_PASSES = 3
# Sentinel keys for the end-of-document token and the start-of-document context.
_END, _START = 0, 1


@dataclass(frozen=True)
class _CorpusStats:
    """The n-gram order and the document and token counts of the training corpus."""

    order: int
    n_documents: int
    n_tokens: int


def score_documents(docs: DataFrame, is_training: Column, order: int = 3) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Tokens are the ASCII-lowercased words plus one end token. Returns per row: doc_id, is_training,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability under
    a unigram model with add-0.5 smoothing) and score (log10 probability under the interpolated
    model).

    A null or empty text yields only the end token. A null ``is_training`` is treated as false.
    Duplicate rows are each counted and returned, and doc_id may be null. With no training rows,
    both scores are 0 because every token maps to the unknown token. Other columns are dropped, and
    empty input yields empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_training.eqNullSafe(True).alias("is_training"),
        sanitise_text().alias("text"),
    )
    block_schema = (
        "doc_ids array<long>, is_training array<boolean>, lengths array<long>, "
        "vocabulary binary, tokens binary"
    )
    with Workspace(docs.sparkSession) as workspace:
        blocks = stage_blocks(
            map_chunks(texts, _pack_block, block_schema, BLOCK_BYTES), workspace
        )
        lengths = blocks.select(F.inline(F.arrays_zip("is_training", "lengths")))
        n_total_tokens, n_train_docs, n_train_tokens = lengths.selectExpr(
            "zeroifnull(sum(lengths))",
            "count_if(is_training)",
            "zeroifnull(sum(lengths) FILTER (WHERE is_training))",
        ).first()
        corpus = _CorpusStats(order, n_train_docs, n_train_tokens)
        counted_blocks = with_global_counts(
            blocks,
            partial(_training_ngram_keys, order),
            order * n_total_tokens,
            workspace,
            _N_PASSES,
        )
        n_types, weights = _learn_weights(counted_blocks, corpus)
        schema = (
            "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double"
        )
        return stage(
            map_rows(
                counted_blocks, partial(_score_block, corpus, n_types, weights), schema
            )
        )


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation.

    Each event has one row of component estimates and a count. Every component gets a pseudocount
    of one so that no weight becomes zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(500):
        expected = 1 + weights * ((counts / (estimates @ weights)) @ estimates)
        previous = weights
        weights = expected / expected.sum()
        if np.abs(weights - previous).max() < 1e-9:
            break
    return weights


def _pack_block(chunk: pa.RecordBatch) -> Columns:
    """Encode a chunk as one row: word hashes by descending frequency, and tokens as indices."""
    words = split_words(pc.ascii_lower(chunk["text"]))
    vocabulary = np.append(hash_strings(words.vocabulary), np.uint64(_END))
    tokens = np.insert(words.ids, words.offsets[1:], len(vocabulary) - 1)
    by_frequency = np.argsort(-np.bincount(tokens), kind="stable")
    return {
        "doc_ids": [chunk["doc_id"].to_pylist()],
        "is_training": [chunk["is_training"].to_pylist()],
        "lengths": [words.counts + 1],
        "vocabulary": [vocabulary[by_frequency].tobytes()],
        "tokens": [encode_varints(np.argsort(by_frequency)[tokens])[0].tobytes()],
    }


def _ngram_keys(order: int, block: dict) -> np.ndarray:
    """Return the hash of the n-gram ending at each token, for every order."""
    words = np.frombuffer(block["vocabulary"], np.uint64)[
        decode_varints(block["tokens"])
    ]
    starts = sizes_to_offsets(block["lengths"])[:-1]
    keys = [words]
    for order_index in range(order - 1):
        contexts = np.roll(keys[order_index], 1)
        contexts[starts] = _START + order_index
        keys.append(combine_hashes(contexts, words))
    return np.stack(keys)


def _training_ngram_keys(order: int, block: dict) -> tuple[np.ndarray, np.ndarray]:
    is_training = np.repeat(block["is_training"], block["lengths"])
    return _ngram_keys(order, block).ravel(), np.tile(is_training, order)


def _estimate_probabilities(
    counts: np.ndarray, starts: np.ndarray, n_documents: int, n_tokens: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's weight bucket and its maximum-likelihood estimate at every order."""
    context_counts = np.empty_like(counts)
    context_counts[0] = n_tokens
    context_counts[1:, 1:] = counts[:-1, :-1]
    context_counts[1:, starts] = n_documents
    seen_orders = (context_counts > 0).sum(axis=0)
    np.maximum(context_counts, 1, out=context_counts)
    frequency = context_counts[seen_orders - 1, np.arange(len(seen_orders))]
    magnitude = np.minimum(np.frexp(frequency)[1], FREQUENCY_BUCKETS) - 1
    return seen_orders * FREQUENCY_BUCKETS + magnitude, counts / context_counts


def _held_out_histogram(corpus: _CorpusStats, block: dict) -> Columns:
    """Build a histogram of leave-one-document-out estimates for the block's training tokens."""
    keys = _ngram_keys(corpus.order, block)
    train_indices = np.flatnonzero(np.repeat(block["is_training"], block["lengths"]))
    counts = (
        lookup_global_counts(keys.ravel(), block)
        .reshape(keys.shape)
        .take(train_indices, axis=1)
    )
    # Inverse counts sum to one per distinct word, so their total is the vocabulary size.
    inverse_counts = 1 / counts[0]
    lengths = np.compress(block["is_training"], block["lengths"])
    offsets = sizes_to_offsets(lengths)
    doc_indices = offsets_to_segment_ids(offsets)
    for order_counts, order_keys in zip(counts, keys):
        order_counts -= occurrence_counts(
            combine_hashes(doc_indices, order_keys[train_indices])
        )
    n_other_tokens = corpus.n_tokens - lengths[doc_indices]
    cells, estimates = _estimate_probabilities(
        counts, offsets[:-1], corpus.n_documents - 1, n_other_tokens
    )
    for estimate in estimates:
        level = np.minimum((3 - np.frexp(estimate)[1]) // 2, ESTIMATE_LEVELS - 1)
        cells = cells * ESTIMATE_LEVELS + level * (estimate > 0)
    events = np.bincount(cells)
    non_empty = np.flatnonzero(events)
    measures = {f"sum_{n}": estimate for n, estimate in enumerate(estimates)} | {
        "types": inverse_counts
    }
    cell_sums = {
        name: np.bincount(cells, values)[non_empty] for name, values in measures.items()
    }
    return {"cell": non_empty, "events": events[non_empty]} | cell_sums


def _learn_weights(
    counted_blocks: DataFrame, corpus: _CorpusStats
) -> tuple[int, np.ndarray]:
    """Return the vocabulary size and per-bucket mixture weights (uniform, then each order)."""
    measures = ["events", "types", *(f"sum_{n}" for n in range(corpus.order))]
    schema = ", ".join(["cell long", *(f"{name} double" for name in measures)])
    partial_cells = map_rows(
        counted_blocks, partial(_held_out_histogram, corpus), schema
    )
    with releasing_shuffles(counted_blocks.sparkSession):
        histogram = (
            partial_cells.groupBy("cell").sum(*measures).toArrow().sort_by("cell")
        )
    cells, events, types, *sums = (column.to_numpy() for column in histogram.columns)
    n_types = round(types.sum())
    estimates = np.column_stack([events / (n_types + 1), *sums]) / events[:, None]
    buckets = cells // ESTIMATE_LEVELS**corpus.order
    weights = np.zeros(((corpus.order + 1) * FREQUENCY_BUCKETS, corpus.order + 1))
    for bucket, bucket_weights in enumerate(weights):
        n_active = 1 + bucket // FREQUENCY_BUCKETS
        mask = buckets == bucket
        bucket_weights[:n_active] = fit_mixture_weights(
            estimates[mask, :n_active], events[mask]
        )
    return n_types, weights


def _score_block(
    corpus: _CorpusStats, n_types: int, weights: np.ndarray, block: dict
) -> Columns:
    counts = lookup_global_counts(
        _ngram_keys(corpus.order, block).ravel(), block
    ).reshape(corpus.order, -1)
    offsets = sizes_to_offsets(block["lengths"])
    buckets, estimates = _estimate_probabilities(
        counts, offsets[:-1], corpus.n_documents, corpus.n_tokens
    )
    components = zip(weights.T, [1 / (n_types + 1), *estimates])
    probabilities = sum(weight[buckets] * estimate for weight, estimate in components)
    unigram_probs = (counts[0] + 0.5) / (corpus.n_tokens + 0.5 * (n_types + 1))
    return {
        "doc_id": block["doc_ids"],
        "is_training": block["is_training"],
        "n_tokens": block["lengths"],
        "n_known": segment_sums(counts[0] > 0, offsets),
        "train_tokens": np.full(len(offsets) - 1, corpus.n_tokens),
        "base_score": segment_sums(np.log10(unigram_probs), offsets),
        "score": segment_sums(np.log10(probabilities), offsets),
    }
