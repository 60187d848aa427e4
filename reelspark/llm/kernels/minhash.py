"""Shingle sets, b-bit MinHash signatures (Li and König, 2010), and near-duplicate matchers for both."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelspark.llm.kernels.texts import lengths_to_bounds, split_words

# Number of a text's shingles passed through all hash functions at once.
SHINGLE_BATCH_SIZE = 1_024
# Size of the parity bitmap used to prefilter pairs of sets before exact verification.
BITMAP_BITS = 4_096


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    for start, stop in pairwise(words.bounds.tolist()):
        width = max(min(shingle_size, stop - start), 1)
        count = stop - start - width + 1
        shingles = hashes[start : start + count].copy()
        for offset in range(start + 1, start + width):
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles ^= shingles >> np.uint64(29)
            shingles += hashes[offset : offset + count]
        shingles.sort()
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def get_symbol_dtype(bits: int) -> np.dtype:
    """Return the smallest unsigned integer dtype that holds one signature symbol."""
    return np.min_scalar_type((1 << bits) - 1)


def compute_sketches(
    texts: pa.Array,
    shingle_size: int,
    n_symbols: int,
    bits: int,
    seed: int,
    with_sets: bool,
) -> pa.Array:
    """Return each text's shingle count, 128-bit shingle set digest, and signature (the low ``bits`` of each MinHash)."""
    multipliers, increments = np.random.default_rng(seed).integers(
        0, 1 << 32, (2, n_symbols, 1), np.uint32
    )
    multipliers |= np.uint32(1)
    shingle_sets = list(iter_shingle_sets(texts, shingle_size))
    signatures = []
    for shingles in shingle_sets:
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(n_symbols, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes32), SHINGLE_BATCH_SIZE):
            permuted = multipliers * hashes32[start : start + SHINGLE_BATCH_SIZE]
            permuted += increments
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        signatures.append(
            (min_hashes & np.uint32((1 << bits) - 1))
            .astype(get_symbol_dtype(bits))
            .tobytes()
        )
    sizes = [len(shingles) for shingles in shingle_sets]
    columns = {
        "n_shingles": pa.array(sizes, pa.int64()),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            pa.binary(),
        ),
        "signature": pa.array(signatures, pa.binary()),
    }
    if with_sets:
        offsets = lengths_to_bounds(sizes).astype(np.int32)
        columns["shingles"] = pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )
    return pa.StructArray.from_arrays(columns.values(), list(columns))


class SignatureMatcher:
    """Matches rows whose ``signature`` values are within a Hamming distance of ``radius`` symbols."""

    def __init__(self, rows: pa.Table, bits: int, radius: int) -> None:
        packed = b"".join(rows["signature"].to_numpy(zero_copy_only=False))
        self._signatures = np.frombuffer(packed, get_symbol_dtype(bits)).reshape(
            len(rows), -1
        )
        self._radius = radius

    def shortlist(self, row: int, candidates: np.ndarray) -> np.ndarray:
        distances = (
            self._signatures.take(candidates, axis=0) != self._signatures[row]
        ).sum(axis=1, dtype=np.uint16)
        return candidates[distances <= self._radius]

    def confirms(self, row: int, candidate: int) -> bool:
        return True


class JaccardMatcher(SignatureMatcher):
    """Also requires the rows' full ``shingles`` sets to meet a Jaccard similarity threshold.

    Pages generated from the same template have similar signatures without being near-duplicates. Two
    lower bounds prune most such pairs before the set intersection: the symmetric difference is at least
    the difference in set sizes, and at least the Hamming distance between the parity bitmaps.
    """

    def __init__(
        self, rows: pa.Table, bits: int, radius: int, similarity: Fraction
    ) -> None:
        super().__init__(rows, bits, radius)
        self._sets = [np.asarray(shingles.values) for shingles in rows["shingles"]]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._bitmaps = np.array([_parity_bitmap(shingles) for shingles in self._sets])
        self._part, self._whole = similarity.as_integer_ratio()

    def shortlist(self, row: int, candidates: np.ndarray) -> np.ndarray:
        shortlisted = super().shortlist(row, candidates)
        size = self._sizes[row]
        sizes = self._sizes[shortlisted]
        distances = np.bitwise_count(
            self._bitmaps[shortlisted] ^ self._bitmaps[row]
        ).sum(axis=1, dtype=np.int64)
        min_sym_diff = np.maximum(distances, np.abs(sizes - size))
        return shortlisted[
            min_sym_diff * (self._whole + self._part)
            <= (sizes + size) * (self._whole - self._part)
        ]

    def confirms(self, row: int, candidate: int) -> bool:
        left = self._sets[row]
        right = self._sets[candidate]
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return self._whole * intersection_size >= self._part * (
            len(left) + len(right) - intersection_size
        )


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap, packed into 64-bit words, of the buckets that contain an odd number of shingles."""
    return np.packbits(
        np.bincount(shingles % BITMAP_BITS, minlength=BITMAP_BITS).astype(np.uint8) & 1
    ).view(np.uint64)
