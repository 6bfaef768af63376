"""Cross-entropy difference: how much more a text resembles chosen documents than the corpus.

Two matched n-gram models, one of target documents and one of all documents, share one vocabulary
and one smoothing. A text is read as its words and one boundary, and a token's loss is the weighted
mean of its losses under an add-a-little word model and word-pair model. A text's score is its mean
loss per token under the target model less that under the background model; lower means closer to
the target.

Both models hold every word and pair of the corpus, so they grow with it and are never gathered in
one place. A token's loss is a sum of terms that need the counts of one word or one pair only:

- The terms of the most frequent words and pairs (at most ``FREQUENT``) are sent to all tasks, which
  add them up for each text. None of these is shuffled, so no group of the shuffle is large.
- Most of the other words and pairs occur once in the corpus. Each text's sums take them all for such.
- They are then dealt by their hash into parts and counted. A slice of texts sends one or two rows to
  a part, not one for each word. Those that do occur more than once yield a row for each place, with
  what their terms differ by. The number of parts follows the corpus, so each part fits into memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.sorted_runs import whole_keys
from opsframe.llm.words import Words, mixed, slices, split_words
from opsframe.session import ensure_checkpoint_dir

FREQUENT = 1 << 18
OFTEN_IN_SLICE = 3
SLICE = 2 << 20
#: So many different words are held by a task at most before it hands them on.
HELD_WORDS = 1 << 20
ADDED = 0.1
NO_ID = -(1 << 63)
#: About so many words and pairs are counted at a time after the shuffle.
PART = 1 << 19
#: So many ids of target documents are sent to all tasks at most; more are joined in a shuffle.
SENT_IDS = 1 << 21


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and boundaries (even) and then of all pairs (odd), and the row of each."""
    sizes = np.diff(words.offsets)
    tokens = np.insert(words.hash, words.offsets[:-1], np.uint64(0))
    row = np.repeat(np.arange(len(sizes)), sizes + 1)
    # What follows the last word is the boundary, which is also what begins the next row.
    pairs = mixed(tokens * np.uint64(0x9FB21C651E98DF25) + np.append(tokens[1:], np.uint64(0)))
    return np.concatenate([tokens & ~np.uint64(1), pairs | np.uint64(1)]), np.concatenate([row, row])


def terms(codes: np.ndarray, counts: np.ndarray, total: float, vocabulary: int, pair_weight: float) -> np.ndarray:
    """What each word or pair adds to a text's loss under the model with these counts.

    A word counts once as the token itself and once as the word before the next token."""
    unseen = ADDED * vocabulary
    alone = np.log(total + unseen) - np.log(counts + ADDED)
    word = (1 - pair_weight) * alone + pair_weight * np.log(counts + unseen)
    return np.where(codes & np.uint64(1), -pair_weight * np.log(counts + ADDED), word)


def _parts(codes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges each code is in."""
    return ((codes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _packed(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The bytes of the values from each start, the first of which is 0, up to the next."""
    return [x.tobytes() for x in np.split(values, starts)[1:]]


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _places(frequent: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands among the frequent ones, and whether it does. This is much faster for codes in order."""
    place = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
    return place, frequent[place] == codes


def _count_vocabulary(docs: DataFrame) -> int:
    """How many different words there are, with the boundary."""

    def differing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64)
        for batch in slices(batches, "text", SLICE):
            # Sorting finds the different ones in less time than the hash table of np.unique.
            held = np.sort(np.append(held, split_words(batch.column("text")).hash & ~np.uint64(1)))
            held = held[np.append(True, held[1:] != held[:-1])[: len(held)]]
            if len(held) >= HELD_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64))], ["code"])
                held = held[:0]
        yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64))], ["code"])

    return docs.select("text").mapInArrow(differing, "code long").distinct().count() + 1


def _frequent_codes(docs: DataFrame) -> np.ndarray:
    """The most frequent words and pairs in order."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            codes, counts = np.unique(grams(split_words(batch.column("text")))[0], return_counts=True)
            shown = counts >= OFTEN_IN_SLICE
            yield pa.RecordBatch.from_arrays([pa.array(codes[shown].view(np.int64)), pa.array(counts[shown])], ["code", "n"])

    counted = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    most = counted.orderBy(F.desc("n"), "code").limit(FREQUENT).select("code").toArrow()["code"].to_numpy()
    return np.unique(np.append(most.view(np.uint64), np.uint64(0)))


def _marked(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``docs`` with the column ``target``, which says whether the first column of ``target`` has their id."""
    chosen = target.select(F.col(target.columns[0]).cast("long").alias("id")).where("id is not null").distinct().withColumn("chosen", F.lit(True))
    if chosen.count() <= SENT_IDS:
        chosen = F.broadcast(chosen)
    return docs.join(chosen, "id", "left").select("id", "text", F.col("chosen").isNotNull().alias("target"))


def _count_frequent(docs: DataFrame, frequent: Broadcast) -> np.ndarray:
    """Exact counts of the frequent codes in target documents and in all; last, those of all tokens."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(frequent.value)
        counts = np.zeros((2, size + 1), np.int64)
        for batch in slices(batches, "text", SLICE):
            codes, row = grams(split_words(batch.column("text")))
            target = batch.column("target").to_numpy(zero_copy_only=False)[row]
            for sums, chosen in zip(counts, (codes[target], codes)):
                different, often = np.unique(chosen, return_counts=True)
                place, known = _places(frequent.value, different)
                sums[place[known]] += often[known]
                sums[size] += len(chosen) // 2
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, counts[0, used], counts[1, used])], ["place", "target", "background"])

    rows = docs.mapInArrow(count, "place long, target long, background long")
    table = rows.groupBy("place").agg(F.sum("target").alias("target"), F.sum("background").alias("background")).toArrow()
    counts = np.zeros((2, len(frequent.value) + 1), np.int64)
    for sums, name in zip(counts, ("target", "background")):
        sums[table["place"].to_numpy()] = table[name].to_numpy()
    return counts


def score_texts(docs: DataFrame, target: DataFrame, pair_weight: float = 0.5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and ``score`` of each document.

    The target model counts all documents whose ids are in the first column of ``target``, the
    background model all documents. Texts without words have null losses. Rows that share an id are
    scored as one document, and so are rows without an id.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    codes, vocabulary = _frequent_codes(rows), _count_vocabulary(rows)
    frequent = spark.sparkContext.broadcast(codes)
    marked = _marked(rows, target)
    counts = _count_frequent(marked, frequent)
    totals = counts[:, -1].tolist()
    known_terms = spark.sparkContext.broadcast(np.stack([terms(codes, c[:-1], c[-1], vocabulary, pair_weight) for c in counts]))
    # Terms of a word and of a pair, by model and by whether the model has it never or once.
    single = np.array([[terms(np.arange(2, dtype=np.uint64), n, total, vocabulary, pair_weight) for n in (0, 1)] for total in totals])
    parts = 1 + int(2 * totals[1] - counts[1, :-1].sum()) // PART

    def add_frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of many other words or pairs each, and one of all texts with their sums, as if the others occurred nowhere else."""
        for batch in slices(batches, "text", SLICE):
            words = split_words(batch.column("text"))
            codes, row = grams(words)
            order = np.argsort(codes)
            place, known = np.empty(len(codes), np.int64), np.empty(len(codes), bool)
            place[order], known[order] = _places(frequent.value, codes[order])
            rare, at = codes[~known], row[~known]
            ids, target = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "target"))
            sums = [np.bincount(row[known], x[place[known]], batch.num_rows) for x in known_terms.value]
            pairs = np.bincount(at, rare & np.uint64(1), batch.num_rows)
            others = np.stack([np.bincount(at, minlength=batch.num_rows) - pairs, pairs], 1)
            sums = [x + (others * own).sum(axis=1) for x, own in zip(sums, (single[0, target.astype(int)], single[1, 1]))]
            sizes = np.diff(words.offsets)
            own = np.stack([*sums, sizes, sizes + 1], 1)
            # A row holds words and pairs of one part, all from target documents or all from others.
            key = (2 * _parts(rare, parts) + target[at]).astype(np.min_scalar_type(2 * parts))
            order = np.argsort(key, kind="stable")
            key = key[order]
            starts = np.flatnonzero(np.append(len(key) > 0, key[1:] != key[:-1]))
            # The texts go to any part, which their words choose, so that no part gets many of them.
            home = _parts(np.bitwise_xor.reduce(codes, keepdims=True), parts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(key[starts] // 2, home).astype(np.int64)),
                    pa.array(np.append(key[starts] % 2, 0).astype(bool)),
                    pa.array([*_packed(rare[order], starts), None], pa.binary()),
                    pa.array([*_packed(ids[at[order]], starts), ids.tobytes()], pa.binary()),
                    pa.array([*[None] * len(starts), own.tobytes()], pa.binary()),
                ],
                ["part", "target", "codes", "ids", "sums"],
            )

    def add_rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count each word or pair. Those that occur again correct the sums of their documents."""
        added = lambda ids, values: pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, *values.T)], ["id", "t", "b", "words", "tokens"])
        for table in whole_keys(batches, "part", 1):
            texts, lists = (table.filter(chosen(table["sums"])) for chosen in (pc.is_valid, pc.is_null))
            yield added(_unpacked(texts["ids"], np.int64), _unpacked(texts["sums"], np.float64).reshape(-1, 4))
            code = _unpacked(lists["codes"], np.uint64)
            order = np.argsort(code)
            code = code[order]
            target = np.repeat(lists["target"].to_numpy(), pc.binary_length(lists["codes"]).to_numpy() // 8)[order]
            starts = np.flatnonzero(np.append(len(code) > 0, code[1:] != code[:-1]))
            lengths = np.diff(np.append(starts, len(code)))
            again = lengths > 1
            place, lengths = np.repeat(again, lengths), lengths[again]
            kind = (code[place] & np.uint64(1)).astype(int)
            once = (single[0, target[place].astype(int), kind], single[1, 1, kind])
            values = np.zeros((len(kind), 4))
            for k, count in enumerate((np.add.reduceat(target, starts, dtype=np.int64)[again], lengths)):
                values[:, k] = np.repeat(terms(code[starts[again]], count, totals[k], vocabulary, pair_weight), lengths) - once[k]
            yield added(_unpacked(lists["ids"], np.int64)[order[place]], values)

    listed = marked.mapInArrow(add_frequent, "part long, target boolean, codes binary, ids binary, sums binary")
    dealt = listed.repartition("part").sortWithinPartitions("part")
    added = dealt.mapInArrow(add_rare, "id long, t double, b double, words double, tokens double")
    sums = added.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("t", "b", "words", "tokens")])
    # Sums of real numbers depend on their order in the last digits, which are rounded away.
    mean = lambda column: F.when(F.col("words") > 0, F.round(column / F.col("tokens"), 9))
    return sums.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.col("words").cast("long").alias("n_words"),
        mean(F.col("t")).alias("target_loss"), mean(F.col("b")).alias("background_loss"), mean(F.col("t") - F.col("b")).alias("score"),
    )
