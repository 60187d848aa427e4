"""Aho-Corasick matching of benchmark windows (word n-grams) in text."""

from collections import defaultdict
from collections.abc import Iterable

import ahocorasick

from reelspark.llm.kernels.texts import (
    find_plain_word_spans,
    extract_plain_words,
    join_space_padded,
)


def build_automaton(
    windows: Iterable[tuple[str, str | None]],
) -> ahocorasick.Automaton | None:
    """Build an automaton mapping each window to its word count and item ids. Return None if there are no windows."""
    items_by_pattern = defaultdict(set)
    for window, item in windows:
        items_by_pattern[_decode_latin1(extract_plain_words(window))].add(item)
    if not items_by_pattern:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, items in items_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, frozenset(items - {None})))
    automaton.make_automaton()
    return automaton


def find_overlap(
    text: str, automaton: ahocorasick.Automaton | None, previous: dict | None
) -> dict:
    """Scan ``text`` once and merge the matches with the ``previous`` result from another automaton, if any."""
    words = extract_plain_words(text)
    haystack = _decode_latin1(words)
    intervals, item_sets = [], set()
    if previous:
        intervals = [
            (span["first_word"], span["first_word"] + span["n_words"])
            for span in previous["spans"]
        ]
        item_sets = {frozenset(previous["items"])}
    word_offset = char_offset = 0
    for match_end, (n_words, items) in automaton.iter(haystack) if automaton else ():
        word_offset += haystack.count(" ", char_offset, match_end)
        char_offset = match_end
        intervals.append((word_offset - n_words, word_offset))
        item_sets.add(items)
    word_spans = find_plain_word_spans(text) if intervals else []
    spans = [
        {
            "start": word_spans[start][0],
            "end": word_spans[stop - 1][1],
            "first_word": start,
            "n_words": stop - start,
        }
        for start, stop in _merge_intervals(intervals)
    ]
    return {
        "n_words": len(words),
        "n_hit": sum(span["n_words"] for span in spans),
        "items": sorted(set().union(*item_sets)),
        "spans": spans,
    }


def _decode_latin1(words: list[bytes]) -> str:
    """Join ``words`` and decode as Latin-1 (one character per byte), because the automaton requires strings."""
    return join_space_padded(words).decode("latin-1")


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged
