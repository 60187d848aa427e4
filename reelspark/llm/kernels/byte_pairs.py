"""Byte-pair encoding (BPE) token counting without materializing the tokens."""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelspark.llm.kernels.texts import segment_sums, split_words

# Limits for each task's count caches: maximum number of entries and maximum key length.
MEMO_ENTRIES = 400_000
MEMO_CHARS = 48


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Apply BPE merges, lowest rank then leftmost first, until none applies, and return the number of merges.

    Symbols are stored in a doubly linked list and candidate pairs in a min-heap. Stale heap entries
    are skipped when popped, so n symbols take O(n log n) time.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The empty string is both the sentinel at either end of the list and the tombstone for a merged symbol.
    symbols = [*symbols, ""]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        n_merges += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class CountCache(dict):
    """Memoizes ``count_fn`` for short strings. The cache is cleared when full."""

    def __init__(self, count_fn: Callable[[str], int]) -> None:
        super().__init__()
        self._count = count_fn

    def __missing__(self, key: str) -> int:
        count = self._count(key)
        if len(key) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = count
        return count


class TokenCounter:
    """Counts tokens using a tokenizer definition in the ``tokenizers`` JSON format.

    That library is used only for normalisation and pre-tokenisation, so that character classes follow
    its Unicode tables.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        drops_whitespace = [
            piece for piece, _ in self._split(self._normalise(" a b \t\n\v\f\rc "))
        ] == ["a", "b", "c"]
        self._by_word = drops_whitespace and not re.search(r"\s", "".join(added_tokens))

    def counts(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield each text's token count. If the tokenizer drops whitespace, each distinct word is processed once."""
        piece_cache = CountCache(self._count_piece)
        string_cache = CountCache(
            lambda string: self._count_string(string, piece_cache)
        )
        for texts in batches:
            words = split_words(texts) if self._by_word else None
            strings = (words.vocabulary if words else texts).to_numpy(
                zero_copy_only=False
            )
            counts = np.fromiter(
                map(string_cache.__getitem__, strings), np.int64, len(strings)
            )
            yield pa.array(
                segment_sums(counts[words.codes], words.bounds) if words else counts
            )

    def _count_string(self, string: str, piece_cache: CountCache) -> int:
        parts = self._added.split(string)
        count = len(parts) - 1
        for part in parts:
            for piece, _ in self._split(self._normalise(part)):
                count += piece_cache[piece]
        return count

    def _count_piece(self, piece: str) -> int:
        symbols = list(piece)
        symbols[-1] += self._word_end
        return len(symbols) - count_merges(symbols, self._ranks)
