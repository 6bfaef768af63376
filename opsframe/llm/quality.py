"""Quality rules on repetition, decided on a suffix array of each text's words.

All suffixes of a text are sorted by prefix doubling. Neighbours in that order with a common
prefix of enough words lie in one longest-common-prefix interval, that is, they begin the same
maximal repeated passage. The spans of these passages, first occurrences included, are united;
a text is rejected if they cover too much of it or if one passage is too long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opsframe.llm.words import Words, covered, slices, span_hashes, split_words, sums_by_row

SYMBOLS = "#*$%&|<>"

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, base_failed boolean, kept boolean"
)


def quality_rules(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 20,
    repeat_words: int = 8,
    max_repeat_percent: int = 30,
    max_longest_percent: int = 13,
) -> DataFrame:
    """Measure every row's text and judge it; all rows and columns stay.

    Adds ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that repeat an earlier line;
    ``n_repeat_words``, words in passages of ``repeat_words`` or more words that occur again in
    the text; ``longest_repeat``, the words of the longest such passage; ``base_failed``, true
    under ``min_words`` words or with more than ``max_repeat_percent`` percent repeated words;
    and ``kept``, false if ``base_failed`` or if the longest passage exceeds
    ``max_longest_percent`` percent of the text. Two copies of a passage count twice in
    ``n_repeat_words``, so that limit acts only below half of ``max_repeat_percent``. Input columns of these names are replaced. A
    null or empty text has no words and is not kept.
    """
    added = [field.split()[0] for field in RESULT.split(", ")]
    rest = docs.drop(*added)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema] + [RESULT])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = split_words(batch.column(text))
            longest = longest_repeats(words)
            again = np.flatnonzero(longest >= repeat_words)
            n_words = np.diff(words.offsets)
            n_repeat = sums_by_row(covered(len(words.hash), again, again + longest[again]), words.offsets)
            most = np.zeros(batch.num_rows, np.int64)
            np.maximum.at(most, words.row[again], longest[again])
            failed = (n_words < min_words) | (100 * n_repeat > max_repeat_percent * n_words)
            kept = ~failed & (100 * most <= max_longest_percent * n_words)
            numbers = [n_words, *_characters(words), _repeated_lines(words), n_repeat, most]
            columns = [pa.array(x, pa.int64()) for x in numbers] + [pa.array(failed), pa.array(kept)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return rest.mapInArrow(measure, schema)


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, the length of the longest passage from it that the same text holds again."""
    count = len(words.hash)
    longest = np.zeros(count, np.int64)
    if not count:
        return longest
    # Suffixes of different texts never match: the text's number is part of the first key.
    first = words.hash + words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(first, kind="stable")
    rank = np.empty(count, np.int64)
    rank[order] = _group_starts(first[order])
    ends = words.offsets[1:][words.row]
    levels, length = [rank], 1
    while True:
        open_ = order[_shared(rank[order])]
        if not len(open_):
            break
        ahead = np.where(open_ + length < ends[open_], rank[np.minimum(open_ + length, count - 1)] + 1, 0)
        by = np.lexsort((ahead, rank[open_]))
        open_, ahead = open_[by], ahead[by]
        old = rank[open_]
        # The place of a group's first suffix, plus how far into its group the new group begins.
        places = np.arange(len(open_))
        group = _group_starts(old)
        new = (old != np.roll(old, 1)) | (ahead != np.roll(ahead, 1))
        new[0] = True
        begin = np.maximum.accumulate(np.where(new, places, 0))
        rank = rank.copy()
        rank[open_] = old + begin - group
        levels.append(rank)
        order, length = open_, 2 * length
    # Suffixes stand in their final order; neighbours share the longest prefixes.
    order = np.empty(count, np.int64)
    order[rank] = np.arange(count)
    left, right = order[:-1].copy(), order[1:].copy()
    same = np.zeros(count - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        fits = (left < count) & (right < count)
        at = np.flatnonzero(fits)
        at = at[levels[level][left[at]] == levels[level][right[at]]]
        same[at] += 1 << level
        left[at] += 1 << level
        right[at] += 1 << level
    np.maximum.at(longest, order[:-1], same)
    np.maximum.at(longest, order[1:], same)
    return longest


def _group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """For sorted values, the place at which each value's run begins."""
    new = np.ones(len(sorted_values), bool)
    new[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(sorted_values)), 0))


def _shared(sorted_values: np.ndarray) -> np.ndarray:
    """For sorted values, which of them occur more than once."""
    same = np.zeros(len(sorted_values) + 1, bool)
    same[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return same[1:] | same[:-1]


def _characters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Code points in words, and symbol characters, of each text."""
    inside = covered(len(words.data), words.start, words.end)
    symbols = np.isin(words.data, np.frombuffer(SYMBOLS.encode(), np.uint8))
    points = inside & ((words.data & 0xC0) != 0x80)
    return sums_by_row(points, words.text_offsets), sums_by_row(symbols, words.text_offsets)


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, for each text."""
    rows = len(words.offsets) - 1
    breaks = np.flatnonzero(words.data == 10)
    start = np.concatenate([words.text_offsets[:-1], breaks + 1])
    end = np.concatenate([words.text_offsets[1:], breaks])
    start, end = np.sort(start), np.sort(end)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    row = np.searchsorted(words.text_offsets, start, side="right") - 1
    line = span_hashes(words.data, start, end) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first = np.unique(line, return_index=True)
    return np.bincount(row, minlength=rows) - np.bincount(row[first], minlength=rows)
