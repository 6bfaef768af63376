"""Benchmark text in documents, also with other numbers, names or units.

Words become a template: numbers, names (capitalised inside a sentence) and units turn into typed
placeholders, other words lose case and outer punctuation. Windows of template words are looked
up among those of the benchmark. A hit counts only if the slots are filled consistently, that is,
two slots hold equal values in the document just where they do in the benchmark item.

Templates of mostly slots say too little to be looked up. So windows are also looked up by their
plain words in lower case, which finds copies of any text, in any case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.words import _LOWER, Sequences, Words, covered, mixed, slices, span_hashes, split_words

UNITS = "mm cm m km in ft mi mg g kg lb oz t ml l s sec min h hr hours minutes seconds days km/h mph % $ € £ usd eur °c °f w kw kwh v hz".split()
BLOCK_BYTES = 16 << 20
NUMBER, UNIT, NAME = mixed(np.arange(1, 4, dtype=np.uint64))

_DIGIT, _OUTER, _STOP, _UPPER = (np.zeros(256, bool) for _ in range(4))
_DIGIT[48:58] = True
_OUTER[[ord(c) for c in "\"'()[]{}<>.,;:!?|*_#"]] = True
_STOP[[ord(c) for c in ".!?:|"]] = True
_UPPER[65:91] = True


class Template(NamedTuple):
    """``code`` is a word's part in the template, ``value`` its own hash, ``slot`` if it is one."""

    code: np.ndarray
    value: np.ndarray
    slot: np.ndarray


def template(words: Words) -> Template:
    """Turn words into literals and typed slots."""
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):
        start += (start < end - 1) & _OUTER[words.data[start]]
        end -= (end > start + 1) & _OUTER[words.data[end - 1]]
    lower = _LOWER[words.data]
    # Accented capitals of Latin-1 too; the byte in between is a multiplication sign.
    lower[1:] += np.uint8(32) * ((lower[:-1] == 0xC3) & (lower[1:] >= 0x80) & (lower[1:] <= 0x9E) & (lower[1:] != 0x97))
    value = span_hashes(lower, start, end)
    digits = np.append(0, np.cumsum(_DIGIT[words.data]))
    number = digits[end] > digits[start]
    units = pa.array([" ".join(UNITS)])
    unit = np.isin(value, split_words(units).hash)
    inside = np.zeros(len(start), bool)
    inside[1:] = (words.row[1:] == words.row[:-1]) & ~_STOP[words.data[words.end[:-1] - 1]]
    # A line break also ends a sentence.
    breaks = np.append(0, np.cumsum(words.data == 10))
    inside[1:] &= breaks[words.start[1:]] == breaks[words.end[:-1]]
    name = inside & _UPPER[words.data[start]] if len(start) else inside
    return Template(np.select([number, unit, name], [NUMBER, UNIT, NAME], value), value, number | unit | name)


class Index(NamedTuple):
    """Windows of benchmark items, sorted by hash: first those of templates, then those of plain words."""

    hash: np.ndarray
    size: np.ndarray
    begin: np.ndarray
    item: np.ndarray
    plain_hash: np.ndarray
    plain_size: np.ndarray
    plain_begin: np.ndarray
    value: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray


def windows(parts: Template, words: Words, size: int, least_literals: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all windows with enough literal words."""
    at = np.arange(len(words.hash))
    at = at[at + size <= words.offsets[1:][words.row]] if len(at) else at
    literals = np.append(0, np.cumsum(~parts.slot))
    at = at[literals[at + size] - literals[at] >= least_literals]
    return Sequences(words._replace(hash=parts.code)).hashes(at, at + size), at


def plain_windows(parts: Template, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all windows by their plain words."""
    return windows(parts._replace(code=parts.value), words, size, 0)


def build_index(ids: np.ndarray, texts: pa.Array, window: int) -> Index:
    """Index the items; one shorter than a window is a window of its own length."""
    words = split_words(texts)
    parts = template(words)
    lengths = np.diff(words.offsets)
    # An item's first word begins a sentence there, but may look like a name inside a document.
    opening = words.offsets[:-1][lengths > 0]
    opening = opening[_UPPER[words.data[words.start[opening]]]]
    named, slot = parts.code.copy(), parts.slot.copy()
    named[opening], slot[opening] = NAME, True
    found = []
    for size in np.unique(np.minimum(lengths[lengths >= 5], window)).tolist():
        for version, places in ((parts, None), (parts._replace(code=named, slot=slot), opening)):
            hashes, at = windows(version, words, size, (size + 1) // 2)
            own = np.minimum(lengths[words.row[at]], window) == size
            if places is not None:
                own &= np.isin(at, places)
            found.append((hashes[own], np.full(own.sum(), size), at[own], words.row[at[own]]))
    hashes, size, at, item = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    order = np.argsort(hashes, kind="stable")
    plain = [np.zeros((3, 0), np.uint64)]
    for own_size in np.unique(np.minimum(lengths[lengths > 0], window)).tolist():
        own_hashes, own_at = plain_windows(parts, words, own_size)
        own = np.minimum(lengths[words.row[own_at]], window) == own_size
        plain.append(np.stack([own_hashes[own], np.full(own.sum(), own_size, np.uint64), own_at[own].astype(np.uint64)]))
    plain = np.concatenate(plain, axis=1)
    plain = plain[:, np.argsort(plain[0], kind="stable")]
    return Index(hashes[order], size[order], at[order], item[order], plain[0], *plain[1:].astype(np.int64), parts.value, words.offsets, ids)


def consistent(one: np.ndarray, other: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Whether slots of two windows (rows) are equal to one another in the same places."""
    both = slot[:, :, None] & slot[:, None, :]
    same = [values[:, :, None] == values[:, None, :] for values in (one, other)]
    return ~(both & (same[0] != same[1])).any(axis=(1, 2))


def search(texts: pa.Array, index: Index) -> Iterator[tuple[int, int, int, int, bool]]:
    """Row, item, words of the item found, its length, and whether all values are the item's."""
    words = split_words(texts)
    parts = template(words)
    hits = []
    for size in np.unique(index.size).tolist():
        hashes, at = windows(parts, words, size, (size + 1) // 2)
        left, right = (np.searchsorted(index.hash, hashes, side=side) for side in ("left", "right"))
        counts = right - left
        which = np.repeat(left - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at, fits = np.repeat(at, counts), index.size[which] == size
        at, which, step = at[fits], which[fits], np.arange(size)
        for k in range(0, len(at), 10_000):
            a, w = at[k : k + 10_000], which[k : k + 10_000]
            own, theirs = parts.value[a[:, None] + step], index.value[index.begin[w][:, None] + step]
            right_slots = consistent(own, theirs, parts.slot[a[:, None] + step])
            same = (own == theirs).all(axis=1)
            hits.append(np.stack([words.row[a], index.item[w], index.begin[w], np.full(len(a), size), same], 1)[right_slots])
    items = np.repeat(np.arange(len(index.ids)), np.diff(index.offsets))
    for size in np.unique(index.plain_size).tolist():
        hashes, at = plain_windows(parts, words, size)
        left = np.searchsorted(index.plain_hash, hashes)
        known = np.flatnonzero(index.plain_hash[np.minimum(left, len(index.plain_hash) - 1)] == hashes)
        # A text that repeats a window holds the same words of the items by it.
        row, left = np.divmod(np.unique(words.row[at[known]] * len(index.plain_hash) + left[known]), len(index.plain_hash))
        counts = np.searchsorted(index.plain_hash, index.plain_hash[left], side="right") - left
        which = np.repeat(left - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        begin = index.plain_begin[which]
        hits.append(np.stack([np.repeat(row, counts), items[begin], begin, np.full(len(begin), size), np.ones(len(begin), np.int64)], 1))
    hits = np.concatenate(hits) if hits else np.zeros((0, 5), np.int64)
    pairs, which = np.unique(hits[:, :2], axis=0, return_inverse=True)
    for k, (row, item) in enumerate(pairs.tolist()):
        own, begin = hits[which.ravel() == k], index.offsets[item]
        length = int(index.offsets[item + 1] - begin)
        yield row, item, int(covered(length, own[:, 2] - begin, own[:, 2] - begin + own[:, 3]).sum()), length, bool(own[:, 4].all())


MATCH = "array<struct<item_id:long,found_words:int,item_words:int,same_values:boolean>>"
_MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("found_words", pa.int32()), ("item_words", pa.int32()), ("same_values", pa.bool_())]))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``benchmark_matches`` to every row: the items of which it holds ``window`` or more words.

    Shorter items must be held as a whole. Where numbers, names or units differ, half the words of a
    window must be literal, and the item must have five words; copies are found of any item, also in
    another case. Null texts match nothing. The benchmark is sent to the tasks in blocks of about 16 MB; documents are passed
    over once for each block.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = docs.withColumn("benchmark_matches", F.expr(f"cast(array() as {MATCH})"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)

    def matcher(index):
        def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                matches = batch.column("benchmark_matches").to_pylist()
                for row, item, words, length, same in search(batch.column(text), index.value):
                    id = index.value.ids[item]
                    matches[row].append({"item_id": id, "found_words": words, "item_words": length, "same_values": same})
                yield batch.set_column(batch.schema.get_field_index("benchmark_matches"), "benchmark_matches", pa.array(matches, _MATCH))

        return match

    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").toArrow().combine_chunks()
        texts = pa.concat_arrays([*own["text"].chunks, pa.array([], pa.string())]) if own.num_rows else pa.array([], pa.string())
        index = build_index(np.array(own["id"].to_pylist(), object), texts, window)
        found = found.mapInArrow(matcher(docs.sparkSession.sparkContext.broadcast(index)), schema)
    return found
