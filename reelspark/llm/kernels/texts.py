"""Utilities for slicing and tokenizing Arrow text columns."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target number of text bytes expanded into per-word or per-character arrays at once.
SLICE_BYTES = 256 << 10

# A plain word is a run of ASCII letters, digits and non-ASCII characters.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CASE_FOLD_TABLE = bytes(
    byte if re.match(PLAIN_WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text i has ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts in slices of about ``SLICE_BYTES``, never splitting a text."""
    for texts in batches:
        end_offsets = np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64)
        split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *split_points, len(texts)]):
            yield texts.slice(start, stop - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so that each distinct word is processed only once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = np.asarray(pc.binary_length(tokens)) > 0
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        np.asarray(encoded.indices)[non_empty],
        lengths_to_bounds(non_empty)[np.asarray(token_lists.offsets)],
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` within each segment. Empty segments sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def extract_plain_words(text: str) -> list[bytes]:
    """Return the text's plain words as UTF-8 bytes, with ASCII letters lowercased."""
    return text.encode().translate(_CASE_FOLD_TABLE).split()


def find_plain_word_spans(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) character offsets in ``text`` of each word from :func:`extract_plain_words`."""
    return [word.span() for word in re.finditer(PLAIN_WORD_PATTERN, text)]


def join_space_padded(words: list[bytes]) -> bytes:
    """Join the words with spaces and pad both ends, so that substring searches match only whole words."""
    return b" " + b" ".join(words) + b" "
