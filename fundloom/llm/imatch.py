"""I-Match fingerprints with randomised lexicons.

Based on Chowdhury, Frieder, Grossman and McCabe, and Kołcz, Chowdhury and Alspector. The lexicon
contains the terms within an inverse document frequency (IDF) range, excluding stop words and typos.
A signature hashes a text's sorted distinct terms within one lexicon subset, so edits outside that
subset do not change it. Subsets range from the full lexicon, which matches only near-duplicates,
to very sparse ones, which occasionally match partially overlapping texts.
"""

import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fundloom.llm.arrays import (
    combine_hashes,
    hash_strings,
    sizes_to_offsets,
    rows_to_lists,
    segment_sums,
    segment_unique,
    to_lists,
)
from fundloom.llm.batches import (
    ARROW_BATCH_BYTES,
    Columns,
    broadcast,
    chunked_udf,
    map_chunks,
)
from fundloom.llm.documents import sanitise_text
from fundloom.llm.staging import Workspace, stage
from fundloom.llm.words import split_words
from fundloom.operators.frames import skewed_lookup

# Fraction of the lexicon sampled into each subset.
SUBSET_FRACTIONS = tuple(np.geomspace(1, 1 / 256, 48).tolist())
# Texts with fewer lexicon terms use all their terms, to avoid false matches between short texts.
MIN_TERMS = 5
EMPTY_SIGNATURE = 0
_SIGNATURE_CHUNK_BYTES = 4 << 20
_JOIN_REQUIRED_MESSAGE = (
    "A part of this lexicon is a table; sign with Fingerprinter.with_signatures"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes in the IDF range, plus an overflow table if they do not fit in memory."""

    terms: np.ndarray
    overflow: DataFrame | None = None

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Hash each text's terms in each subset, using ``EMPTY_SIGNATURE`` if there are none."""
        if self.overflow is not None:
            raise ValueError(_JOIN_REQUIRED_MESSAGE)
        vocabulary, term_ids, offsets = _distinct_terms(texts)
        in_lexicon = np.isin(vocabulary, self.terms, assume_unique=True)[term_ids]
        below_min_terms = segment_sums(in_lexicon, offsets) < MIN_TERMS
        is_used = in_lexicon | np.repeat(below_min_terms, np.diff(offsets))
        used_ids, term_ids = np.unique(term_ids[is_used], return_inverse=True)
        vocabulary, offsets = vocabulary[used_ids], sizes_to_offsets(
            segment_sums(is_used, offsets)
        )
        hashes = vocabulary[term_ids]
        signatures = np.empty((len(texts), len(SUBSET_FRACTIONS)), np.uint64)
        for subset, fraction in enumerate(SUBSET_FRACTIONS):
            in_subset = combine_hashes(vocabulary, subset) >> 32 < int(fraction * 2**32)
            subset_indices = np.flatnonzero(in_subset.take(term_ids))
            subset_hashes = memoryview(hashes.take(subset_indices))
            signatures[:, subset] = [
                (
                    xxh3_64_intdigest(subset_hashes[start:stop], subset)
                    if start < stop
                    else EMPTY_SIGNATURE
                )
                for start, stop in pairwise(
                    np.searchsorted(subset_indices, offsets).tolist()
                )
            ]
        return signatures.view(np.int64)


def fit_lexicon(
    docs: DataFrame,
    min_idf: float = 3.0,
    max_idf: float = 9.0,
    max_terms: int = 4_000_000,
) -> Lexicon:
    """Build a lexicon of terms that occur in at least two texts and fall within the IDF range.

    A term is a lowercased word without surrounding punctuation, and its IDF is
    ``ln(rows / rows with the term)``. Frequencies are exact and use the full text of every row;
    duplicate rows and null texts count as rows. The lexicon has at most ``exp(max_idf)`` times the
    average number of terms per text, regardless of corpus size. If it exceeds the broadcast limit
    ``max_terms``, the rarer terms go to an overflow table that is looked up with a join, so the
    limit does not affect fingerprints. Empty input yields an empty lexicon.
    """

    def count_doc_frequencies(chunk: pa.RecordBatch) -> Columns:
        vocabulary, term_ids, _ = _distinct_terms(chunk["text"])
        return {"term": vocabulary.view(np.int64), "n": np.bincount(term_ids)}

    texts = docs.select(sanitise_text().alias("text"))
    n_rows = texts.count()
    min_doc_freq = max(2, n_rows * math.exp(-max_idf))
    max_doc_freq = n_rows * math.exp(-min_idf)
    partial_counts = map_chunks(
        texts, count_doc_frequencies, "term long, n long", ARROW_BATCH_BYTES
    )
    frequencies = partial_counts.groupBy("term").agg(F.sum("n").alias("n"))
    with Workspace(docs.sparkSession) as workspace:
        lexicon_df = workspace.stage(
            frequencies.filter(F.col("n").between(min_doc_freq, max_doc_freq))
        )
        overflow = None
        if lexicon_df.count() > max_terms:
            top_terms = lexicon_df.orderBy(F.desc("n")).limit(max_terms + 1)
            fits_broadcast = F.col("n") > top_terms.agg(F.min("n")).first()[0]
            lexicon_df, overflow = lexicon_df.filter(fits_broadcast), stage(
                lexicon_df.filter(~fits_broadcast)
            )
        terms = lexicon_df.select("term").toArrow()["term"].to_numpy()
        return Lexicon(np.sort(terms.view(np.uint64)), overflow)


class Fingerprinter:
    """Computes signature columns using a single broadcast lexicon."""

    def __init__(self, spark: SparkSession, lexicon: Lexicon) -> None:
        self._shared = broadcast_lexicon = broadcast(spark, Lexicon(lexicon.terms))
        self._overflow = lexicon.overflow
        self._sign = chunked_udf(
            lambda texts: rows_to_lists(broadcast_lexicon.value.signatures(texts)),
            "array<long>",
            _SIGNATURE_CHUNK_BYTES,
        )

    def signatures(self, text: str | Column = "text") -> Column:
        """Return the fingerprint of the full text: one signature per subset, full lexicon first.

        It depends only on the set of terms, so identical texts and duplicate rows get the same
        fingerprint. Null or empty text yields ``EMPTY_SIGNATURE`` for every subset. No other
        column is read. Raises ``ValueError`` if the lexicon has an overflow table, since a column
        expression cannot perform a join; ``with_signatures`` supports any lexicon.
        """
        if self._overflow is not None:
            raise ValueError(_JOIN_REQUIRED_MESSAGE)
        return self._sign(sanitise_text(text))

    def with_signatures(
        self, df: DataFrame, text_cols: Mapping[str, str | Column]
    ) -> DataFrame:
        """Add a fingerprint column for each entry of ``text_cols``, named by its key.

        Supports lexicons of any size. All rows are preserved, and existing columns with the same
        names are replaced. See ``signatures`` for details.
        """
        if self._overflow is None:
            return df.withColumns(
                {name: self.signatures(text) for name, text in text_cols.items()}
            )
        broadcast_lexicon = self._shared

        def compute_signatures(chunk: pa.Array, overflow_terms: pa.Array) -> pa.Array:
            extra_terms = np.unique(overflow_terms.flatten().to_numpy().view(np.uint64))
            terms = broadcast_lexicon.value.terms
            lexicon = Lexicon(
                np.insert(terms, np.searchsorted(terms, extra_terms), extra_terms)
            )
            return rows_to_lists(lexicon.signatures(chunk))

        signature_udf = chunked_udf(
            compute_signatures, "array<long>", _SIGNATURE_CHUNK_BYTES
        )
        joined, signature_cols, temp_cols = df, {}, []
        for name, text in text_cols.items():
            digest_col, count_col, terms_col = lookup_cols = [
                f"lookup_{uuid.uuid4().hex}" for _ in range(3)
            ]
            lookup = self._overflow_terms(
                df.select(sanitise_text(text).alias("text"))
            ).toDF(*lookup_cols)
            keyed = joined.withColumn(digest_col, F.sha2(sanitise_text(text), 256))
            joined = skewed_lookup(keyed, lookup, [digest_col], count_col)
            signature_cols[name] = signature_udf(sanitise_text(text), terms_col)
            temp_cols += lookup_cols
        return joined.withColumns(signature_cols).drop(*temp_cols)

    def _overflow_terms(self, texts: DataFrame) -> DataFrame:
        """Return the digest, row count and overflow terms of each distinct text with such terms."""

        def extract_terms(chunk: pa.Array) -> pa.Array:
            vocabulary, term_ids, offsets = _distinct_terms(chunk)
            return to_lists(vocabulary[term_ids].view(np.int64), offsets)

        distinct_texts = texts.groupBy(F.sha2("text", 256).alias("digest")).agg(
            F.count("*").alias("copies"), F.first("text").alias("text")
        )
        with_terms = distinct_texts.withColumn(
            "terms", chunked_udf(extract_terms, "array<long>")("text")
        )
        exploded = with_terms.select(
            "digest", "copies", F.explode("terms").alias("term")
        )
        matched = skewed_lookup(exploded, self._overflow, ["term"], "n").filter(
            F.isnotnull("n")
        )
        return stage(
            matched.groupBy("digest", "copies").agg(
                F.collect_list("term").alias("terms")
            )
        )


def signature_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the signature match rate over subsets where either text has a term, or 1 if none."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(a.bitwiseOR(b) != EMPTY_SIGNATURE, a == b)
    )
    n_matches = F.size(F.filter(matches, lambda is_match: is_match))
    return F.coalesce(
        F.try_divide(n_matches, F.size(F.array_compact(matches))), F.lit(1.0)
    )


def signatures_to_hex(signatures: str | Column) -> Column:
    """Format a fingerprint as dash-separated hexadecimal signatures."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), "-"
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes, each text's sorted distinct indices into them, and offsets."""
    words = split_words(texts)
    vocabulary, word_to_term = np.unique(
        hash_strings(words.terms()), return_inverse=True
    )
    return vocabulary, *segment_unique(
        word_to_term.astype(np.int32)[words.ids], words.offsets
    )
