"""Template matching in text: winnowed fingerprints generate candidates, and sequence alignment scores them.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from reelspark.llm.kernels.alignment import BARRIER, Alignment, align
from reelspark.llm.kernels.texts import (
    find_plain_word_spans,
    extract_plain_words,
    join_space_padded,
)

# Bytes per k-gram and k-grams per window. Texts with a common substring of GUARANTEE_THRESHOLD_BYTES share a fingerprint.
GRAM_BYTES = 10
WINDOW_GRAMS = 6
GUARANTEE_THRESHOLD_BYTES = GRAM_BYTES + WINDOW_GRAMS - 1

# No-break spaces, the copyright sign, and typographic quotes and dashes, which also separate words.
_TYPOGRAPHY_PATTERN = re.compile("[ ©«» -⁯]")


class Template(NamedTuple):
    """A license text variant. A match must include every word in ``required``, to rule out similar licenses."""

    license: str
    text: str
    required: str = ""


def winnow(text_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and positions of the k-grams that have the minimum hash in at least one window."""
    n_grams = len(text_bytes) - GRAM_BYTES + 1
    n_windows = n_grams - WINDOW_GRAMS + 1
    if n_windows < 1:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    text_bytes = text_bytes.astype(np.uint32)
    hashes = np.zeros(n_grams, np.uint32)
    for offset in range(GRAM_BYTES):
        hashes ^= text_bytes[offset : offset + n_grams]
        hashes *= np.uint32(0x9E3779B1)
    window_mins = hashes[:n_windows].copy()
    selected = np.zeros(n_grams, bool)
    for offset in range(1, WINDOW_GRAMS):
        np.minimum(window_mins, hashes[offset : offset + n_windows], out=window_mins)
    for offset in range(WINDOW_GRAMS):
        selected[offset : offset + n_windows] |= (
            hashes[offset : offset + n_windows] == window_mins
        )
    positions = np.flatnonzero(selected)
    return hashes[positions], positions


class TemplateIndex:
    """An inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        min_shared: float,
        band: int,
    ) -> None:
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._band = band
        self._codes: dict[bytes, int] = {}
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._words = []
        self._required = []
        self._min_seeds = []
        for template_id, template in enumerate(templates):
            words = extract_plain_words(_TYPOGRAPHY_PATTERN.sub(" ", template.text))
            text_bytes = _to_byte_array(words)
            hashes, positions = winnow(text_bytes)
            if not len(hashes) or not set(
                extract_plain_words(template.required)
            ) <= set(words):
                raise ValueError(
                    f"a template needs {GUARANTEE_THRESHOLD_BYTES} bytes and its required words: {template}"
                )
            for fingerprint, word_idx in zip(
                hashes.tolist(), _to_word_indices(text_bytes, positions)
            ):
                self._postings[fingerprint].append((template_id, word_idx))
            self._words.append(
                np.array(
                    [self._codes.setdefault(word, len(self._codes)) for word in words]
                )
            )
            self._required.append(
                {self._codes[word] for word in extract_plain_words(template.required)}
            )
            self._min_seeds.append(max(int(min_shared * len(hashes)), 1))
        self._fingerprints = np.array(sorted(self._postings), np.uint32)

    def matches(self, text: str) -> list[dict]:
        """Return all template matches in the text, ordered by start offset.

        Alignments are accepted greedily by score and their words are masked. Each candidate is then
        realigned against the remaining words, which suppresses overlapping variants and finds nearby repeats.
        """
        text = text if text.isascii() else _TYPOGRAPHY_PATTERN.sub(" ", text)
        words = extract_plain_words(text)
        candidates = list(self._candidates(words))
        if not candidates:
            return []
        codes = np.array([self._codes.get(word, len(self._codes)) for word in words])
        word_spans = find_plain_word_spans(text)
        queue = []
        matches = []

        def align_and_enqueue(template_id: int, diagonal: int) -> None:
            alignment = align(
                self._words[template_id],
                codes,
                diagonal - self._band,
                diagonal + self._band,
            )
            if self._qualifies(template_id, alignment):
                heappush(
                    queue,
                    (
                        -alignment.score,
                        len(self._words[template_id]),
                        template_id,
                        diagonal,
                        alignment,
                    ),
                )

        for candidate in candidates:
            align_and_enqueue(*candidate)
        while queue:
            _, template_length, template_id, diagonal, alignment = heappop(queue)
            first = alignment.in_text[0]
            last = alignment.in_text[-1]
            if BARRIER not in codes[first : last + 1]:
                codes[first : last + 1] = BARRIER
                matches.append(
                    {
                        "license": self._templates[template_id].license,
                        "coverage": len(alignment.in_text) / template_length,
                        "n_matched": len(alignment.in_text),
                        "start": word_spans[first][0],
                        "end": word_spans[last][1],
                    }
                )
            align_and_enqueue(template_id, diagonal)
        return sorted(matches, key=lambda match: match["start"])

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield template ids and diagonals (text position minus template position) with enough nearby fingerprint hits."""
        text_bytes = _to_byte_array(words)
        hashes, positions = winnow(text_bytes)
        in_index = (
            self._fingerprints.take(
                np.searchsorted(self._fingerprints, hashes), mode="clip"
            )
            == hashes
        )
        if not in_index.any():
            return
        seeds = defaultdict(list)
        for fingerprint, word_idx in zip(
            hashes[in_index].tolist(), _to_word_indices(text_bytes, positions[in_index])
        ):
            for template_id, template_word_idx in self._postings[fingerprint]:
                seeds[template_id].append(word_idx - template_word_idx)
        for template_id, diagonals in seeds.items():
            diagonals.sort()
            start = 0
            while start < len(diagonals):
                stop = bisect_right(diagonals, diagonals[start] + self._band)
                if stop - start >= self._min_seeds[template_id]:
                    yield template_id, (diagonals[start] + diagonals[stop - 1]) // 2
                    start = stop
                else:
                    start += 1

    def _qualifies(self, template_id: int, alignment: Alignment) -> bool:
        matched = self._words[template_id][alignment.in_template].tolist()
        return len(matched) >= self._min_coverage * len(
            self._words[template_id]
        ) and self._required[template_id] <= set(matched)


def _to_byte_array(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(join_space_padded(words), np.uint8)


def _to_word_indices(text_bytes: np.ndarray, positions: np.ndarray) -> list[int]:
    """Map each byte position to the index of the word that contains or immediately follows it."""
    return (
        np.searchsorted(np.flatnonzero(text_bytes == ord(" ")), positions, side="right")
        - 1
    ).tolist()
