"""Split a batch of texts into words, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundloom.llm.arrays import combine_hashes, occurrence_counts, sizes_to_offsets

# Punctuation stripped from both ends of a word when normalising it to a term.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿‘’“”„…"


@dataclass(frozen=True)
class TokenizedTexts:
    """Each word's vocabulary index (``ids``) and text index (``owners``), plus per-text offsets."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def terms(self) -> pa.Array:
        """Return the vocabulary lowercased and stripped of surrounding punctuation."""
        return pc.utf8_trim(pc.utf8_lower(self.vocabulary), _PUNCTUATION)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace (space, and tab through carriage return)."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    offsets = sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_ids, offsets
    )


def in_repeated_ngram(ids: np.ndarray, text_ids: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    starts = np.flatnonzero(
        text_ids[n - 1 :] == text_ids[: max(0, len(text_ids) - n + 1)]
    )
    ngram_hashes = text_ids[starts]
    for offset in range(n):
        ngram_hashes = combine_hashes(ngram_hashes, ids[starts + offset])
    repeated_starts = starts[occurrence_counts(ngram_hashes) > 1]
    is_covered = np.zeros(len(ids), bool)
    for offset in range(n):
        is_covered[repeated_starts + offset] = True
    return is_covered
