"""Removal of passages that an earlier document already holds.

A suffix here is the text from one word on. Suffixes are filed under prefixes of variable length,
and each group of a prefix is a small subtree that fits in memory:

1. Among the 16-word sequences of a window, the one with the smallest hash is its anchor. Equal
   windows have equal anchors, so the words up to the end of the anchor serve as their prefix.
   All neighbouring windows with one anchor form one branch, known by the hash of its words.
2. If all branches of an anchor hold the same words, the subtree is a single path, and every
   branch but that of the smallest document is a repeat. Most anchors have one branch only.
3. Elsewhere the prefix is lengthened to the full window. An internal node at that depth joins
   the suffixes that begin with the same window; all but those of the smallest document repeat.

Every task first settles its own rows in this way and passes on only the smallest document of
each path, so a passage held by very many documents never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.aside import named, put_back, set_aside
from opsframe.llm.sorted_runs import whole_keys
from opsframe.llm.words import Sequences, Words, covered, mixed, slices, split_words, sums_by_row, window_starts
from opsframe.session import ensure_checkpoint_dir

ANCHOR_WORDS = 16
PLACE_BITS = 28

OPEN, REPEATED, SPLIT = 0, 1, 2
PATHS = "state int, route long, prefix long, path long, id long, version int, begin int, windows int, branched boolean"
_NAMES = [field.split()[0] for field in PATHS.split(", ")]


def branches(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first word, number of windows, prefix and path."""
    sequences, starts = Sequences(words), window_starts(words, window)
    if not len(starts):
        return (starts,) * 3 + (np.zeros(0, np.uint64),) * 2
    places = np.arange(len(words.hash) - ANCHOR_WORDS + 1)
    hashes = sequences.hashes(places, places + ANCHOR_WORDS)
    # The place in the low bits makes the leftmost of equal sequences the smallest.
    least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | places.astype(np.uint64)
    width, wanted = 1, window - ANCHOR_WORDS + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (np.minimum(least[starts], least[starts + wanted - width]) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    begin, count = starts[first], np.diff(np.append(first, len(starts)))
    return words.row[begin], begin, count, hashes[anchor[first]], sequences.hashes(begin, begin + count - 1 + window)


def settle(prefix: np.ndarray, path: np.ndarray, id: np.ndarray, branched: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows repeat the path of a smaller document, and which prefixes have several paths."""
    order = np.lexsort((id, path, prefix))
    new_prefix, new_path = np.ones(len(order), bool), np.ones(len(order), bool)
    new_prefix[1:] = prefix[order][1:] != prefix[order][:-1]
    new_path[1:] = new_prefix[1:] | (path[order][1:] != path[order][:-1])
    smallest = id[order][np.maximum.accumulate(np.where(new_path, np.arange(len(order)), 0))]
    repeated, several = np.zeros(len(order), bool), np.zeros(len(order), bool)
    repeated[order] = id[order] > smallest
    groups = np.flatnonzero(new_prefix)
    many = (np.add.reduceat(new_path.astype(int), groups) > 1) | np.logical_or.reduceat(branched[order], groups)
    several[order] = np.repeat(many, np.diff(np.append(groups, len(order))))
    return repeated, several


def _batch(state, route, prefix, path, id, version, begin, windows, branched) -> pa.RecordBatch:
    int32 = [np.asarray(x, np.int32) for x in (state, version, begin, windows)]
    columns = [int32[0], *[np.asarray(x).view(np.int64) for x in (route, prefix, path, id)], *int32[1:], branched]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], _NAMES)


def _local(prefix, path, id, version, begin, windows) -> Iterator[pa.RecordBatch]:
    """Settle the rows of one slice; only open rows are routed by their prefix."""
    if not len(prefix):
        return
    repeated, several = settle(prefix, path, id, np.zeros(len(prefix), bool))
    state = np.where(repeated, REPEATED, np.where(several, SPLIT, OPEN))
    aside = mixed(path + begin.astype(np.uint64) + id.astype(np.uint64))
    yield _batch(state, np.where(state == OPEN, prefix, aside), prefix, path, id, version, begin, windows, np.zeros(len(prefix), bool))
    # One row tells the other tasks that this prefix has several paths.
    split = np.flatnonzero(state == SPLIT)
    if len(split):
        one = split[np.unique(prefix[split], return_index=True)[1]]
        yield _batch(np.full(len(one), OPEN), prefix[one], *[x[one] for x in (prefix, path, id, version, begin, windows)], np.ones(len(one), bool))


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle open rows of all tasks, sorted by prefix, and pass on repeated and split ones."""
    for table in whole_keys(batches, "prefix"):
        state, _, prefix, path, id, *_, branched = [table[name].to_numpy() for name in _NAMES]
        undecided = np.flatnonzero(state == OPEN)
        state = state.copy()
        if len(undecided):
            repeated, several = settle(prefix[undecided], path[undecided], id[undecided], branched[undecided])
            state[undecided] = np.where(repeated, REPEATED, np.where(several & ~branched[undecided], SPLIT, OPEN))
        table = table.set_column(0, "state", pa.array(state)).filter(pa.array(state != OPEN))
        yield from table.combine_chunks().to_batches()


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``id``, ``version``, ``begin`` and ``windows`` of all runs of windows that also begin in a
    document of smaller id. ``docs`` has ``id``, ``version`` (which tells rows of one id apart)
    and ``text``; rows without an id take no part."""
    docs = docs.where("id is not null")

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            row, begin, count, prefix, path = branches(words, window)
            id, version = batch.column("id").to_numpy()[row], batch.column("version").to_numpy()[row]
            yield from _local(prefix, path, id, version, begin - words.offsets[row], count)

    def longer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            runs = batch.column("runs")
            row = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
            begin, count = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            ends = np.cumsum(count)
            begin = np.repeat(begin - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)
            row = np.repeat(row, count)
            path = Sequences(words).hashes(words.offsets[row] + begin, words.offsets[row] + begin + window)
            id, version = batch.column("id").to_numpy()[row], batch.column("version").to_numpy()[row]
            yield from _local(path, path, id, version, begin, np.ones(len(row), np.int64))

    def gather(rows: DataFrame) -> DataFrame:
        return rows.repartition("route").sortWithinPartitions("prefix").mapInArrow(_gathered, PATHS)

    ensure_checkpoint_dir(docs.sparkSession)
    found = gather(docs.mapInArrow(first, PATHS)).select("state", "id", "version", "begin", "windows").checkpoint()
    split = found.where(F.col("state") == SPLIT).groupBy("id", "version").agg(F.collect_list(F.struct("begin", "windows")).alias("runs"))
    nodes = gather(docs.join(split, ["id", "version"]).select("id", "version", "text", "runs").mapInArrow(longer, PATHS))
    repeated = [rows.where(F.col("state") == REPEATED).select("id", "version", "begin", "windows") for rows in (found, nodes)]
    return repeated[0].unionAll(repeated[1])


def remove_repeated_passages(docs: DataFrame, window: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without each word covered by ``window`` consecutive words that also stand in a
    document of smaller id, with ``n_words`` (before) and ``n_removed``.

    The other words keep their spacing. Windows are judged on the texts as given. Rows without an
    id and null texts stay as they are. All other columns stay, but for those named like the two results.
    """
    # The version tells rows apart that share an id but not the text.
    rows = set_aside(docs, id, text).select(named(id).cast("long").alias("id"), F.hash(named(text)).alias("version"), named(text).alias("text"), "rest")
    passages = repeated_passages(rows.select("id", "version", "text"), window)
    spans = passages.groupBy("id", "version").agg(F.collect_list(F.struct("begin", "windows")).alias("runs"))
    joined = rows.join(spans, ["id", "version"], "left").select("id", "text", "rest", "runs")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            runs = batch.column("runs").fill_null([])
            row = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
            begin, count = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            begin = words.offsets[row] + begin
            gone = covered(len(words.hash), begin, begin + count - 1 + window)
            removed = sums_by_row(gone, words.offsets)
            texts = batch.column("text").to_pylist()
            # A removed word goes with the white space up to the next word of its text.
            following = np.minimum(np.append(words.start[1:], len(words.data)), words.text_offsets[1:][words.row])
            stay = ~covered(len(words.data), words.start[gone], following[gone])
            for r in np.flatnonzero(removed):
                a, b = words.text_offsets[r], words.text_offsets[r + 1]
                texts[r] = words.data[a:b][stay[a:b]].tobytes().decode()
            columns = [batch.column("id"), pa.array(texts, pa.string()), batch.column("rest"), pa.array(np.diff(words.offsets)), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "rest", "n_words", "n_removed"])

    kinds = dict(joined.dtypes)
    done = joined.mapInArrow(cut, f"id long, text string, rest {kinds['rest']}, n_words long, n_removed long")
    done = done.select(F.col("id").alias(id), F.col("text").alias(text), "rest", F.col("n_words").alias("words"), F.col("n_removed").alias("removed"))
    own = [column for column, name in zip(put_back(docs.columns, id, text), docs.columns) if name not in ("n_words", "n_removed")]
    return done.select(*own, F.col("words").alias("n_words"), F.col("removed").alias("n_removed"))
