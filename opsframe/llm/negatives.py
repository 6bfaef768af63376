"""Hard negatives: vectors that score high against an anchor although their label differs.

Scores are inner products of integer vectors and exact. The products run in float32, which is fast
but exact only up to 2**24, so each matrix is multiplied modulo several small primes, and the
Chinese remainder theorem puts the signed scores together again.

Anchors are searched against all rows in tiles: a block of anchors meets one part of the rows in
each. A task streams through the rows of its tile and holds only the first few finds of each
anchor. Which negatives are wanted depends on an anchor's positives, so these are found first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsframe.session import ensure_checkpoint_dir

#: The seven largest primes under 1024; their product is over 2**64.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
#: Sums of so many products of residues (up to 510 in size) stay under 2**24.
COLUMNS = 64
ANCHORS = 64
ROWS = 8192
QUERIES = 1 << 14
PARTS = 32
LEAST, MOST = -(1 << 63), (1 << 63) - 1

TILED = "tile int, is_row boolean, id long, label int, vector array<long>, positive long, low long, high long"


def _residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Residues around zero."""
    return ((matrix + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two 64-bit integer matrices; each must fit in 63 bits."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    bound = int(np.abs(left.astype(float)).sum(1).max() * np.abs(right.astype(float)).max() * 1.001) + 1
    if bound > MOST:
        raise OverflowError("vectors are too long for scores of 63 bits")
    # Scores are moved up by the bound, so that none is negative.
    moved, radix = np.zeros((len(left), len(right)), np.uint64), 1
    for prime in PRIMES:
        if radix > 2 * bound:
            break
        residue = np.full(moved.shape, bound % prime, np.int64)
        for k in range(0, left.shape[1], COLUMNS):
            residue += (_residues(left[:, k : k + COLUMNS], prime) @ _residues(right[:, k : k + COLUMNS], prime).T).astype(np.int64)
        digit = (residue - (moved % np.uint64(prime)).astype(np.int64)) * pow(radix, -1, prime) % prime
        moved += digit.astype(np.uint64) * np.uint64(radix)
        radix *= prime
    return (moved - np.uint64(bound)).view(np.int64)


def first_places(group: np.ndarray, score: np.ndarray, id: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first ``count`` rows of each group, by falling score and then by id, and their ranks."""
    order = np.lexsort((id, ~score, group))
    starts = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)[: len(order)])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < count], rank[rank < count]


def _matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Lists as rows of a matrix; missing numbers at their ends are zero."""
    sizes = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = max(sizes, default=0) if width is None else width
    matrix = np.zeros((len(sizes), width), np.int64)
    inside = column < width
    matrix[row[inside], column[inside]] = vectors.flatten().to_numpy()[inside]
    return matrix


class _Tile:
    """One tile's queries, and the first finds of each among the rows seen so far."""

    def __init__(self, same_label: bool, count: int):
        self.same_label, self.count = same_label, count
        self.queries: list[pa.RecordBatch] = []
        self.rows: list[pa.RecordBatch] = []
        self.found = [np.zeros(0, np.int64)] * 3
        self.anchors, self.last_id = None, LEAST - 1

    def add(self, batch: pa.RecordBatch) -> None:
        """Queries come before rows."""
        first_row = int(np.searchsorted(batch.column("is_row").to_numpy(zero_copy_only=False), True))
        if first_row:
            self.queries.append(batch.slice(0, first_row))
        self.rows.append(batch.slice(first_row))
        if sum(rows.num_rows for rows in self.rows) >= ROWS:
            self.search()

    def _prepare(self) -> None:
        """One row for each query, one vector for each anchor."""
        queries = pa.Table.from_batches(self.queries).combine_chunks()
        anchor, self.positive, self.low, self.high = (queries[c].fill_null(0).to_numpy().copy() for c in ("id", "positive", "low", "high"))
        self.anchors, first, self.of = np.unique(anchor, return_index=True, return_inverse=True)
        order = np.argsort(self.of, kind="stable")
        self.of, self.positive, self.low, self.high = (x[order] for x in (self.of, self.positive, self.low, self.high))
        self.labels = queries["label"].to_numpy()[first]
        self.vectors = _matrix(queries["vector"].combine_chunks().take(pa.array(first)))
        self.queries = []

    def search(self) -> None:
        """Compare the rows held with all anchors."""
        if self.queries:
            self._prepare()
        rows, self.rows = [batch for batch in self.rows if batch.num_rows], []
        if not rows or self.anchors is None:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        ids = table["id"].to_numpy()
        # Rows are sorted, so those that share an id stand together.
        new = np.append(ids[:1] != self.last_id, ids[1:] != ids[:-1])
        self.last_id = ids[-1]
        ids, labels = ids[new], table["label"].to_numpy()[new]
        vectors = _matrix(table["vector"].combine_chunks(), self.vectors.shape[1])[new]
        found = [self.found]
        for begin in range(0, len(self.anchors), ANCHORS):
            scores = exact_scores(self.vectors[begin : begin + ANCHORS], vectors)
            start, end = np.searchsorted(self.of, (begin, begin + ANCHORS))
            of = self.of[start:end]
            own = scores[of - begin]
            fits = (own >= self.low[start:end, None]) & (own <= self.high[start:end, None]) & (self.anchors[of][:, None] != ids)
            query, row = np.nonzero(fits & ((self.labels[of][:, None] == labels) == self.same_label))
            score = own[query, row]
            kept, _ = first_places(query, score, ids[row], self.count)
            found.append([query[kept] + start, score[kept], ids[row[kept]]])
        found = [np.concatenate(x) for x in zip(*found)]
        kept, rank = first_places(*found, self.count)
        self.found = [x[kept] for x in found]
        # Once a query has all its finds, lower scores are of no use.
        full = rank == self.count - 1
        self.low[self.found[0][full]] = self.found[1][full]

    def result(self) -> pa.RecordBatch:
        self.search()
        query, score, id = self.found
        columns = (self.anchors[self.of[query]], self.positive[query], id, score) if len(query) else [query] * 4
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "positive", "id", "score"])


def _search(queries: DataFrame, rows: DataFrame, same_label: bool, count: int) -> DataFrame:
    """``anchor``, ``positive``, ``id``, ``score`` and ``rank`` of each query's first rows."""
    blocks = max(1, -(-queries.count() // QUERIES))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, tile = None, None
        for batch in batches:
            tiles = batch.column("tile").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)]
            for begin, end in zip(edges[:-1], edges[1:]):
                if begin < end:
                    if tile is None or tiles[begin] != number:
                        if tile is not None:
                            yield tile.result()
                        number, tile = tiles[begin], _Tile(same_label, count)
                    tile.add(batch.slice(begin, end - begin))
        if tile is not None:
            yield tile.result()

    bucket = lambda column, size: F.pmod(F.xxhash64(column), F.lit(size)).cast("int")
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    names = [field.split()[0] for field in TILED.split(", ")]
    asked = queries.withColumns({"block": bucket("id", blocks), "part": every(PARTS), "is_row": F.lit(False)})
    there = rows.withColumns({"part": bucket("id", PARTS), "block": every(blocks), "is_row": F.lit(True)})
    both = asked.unionByName(there, allowMissingColumns=True).withColumn("tile", F.col("block") * PARTS + F.col("part")).select(*names)
    dealt = both.repartitionById(blocks * PARTS, F.col("tile")).sortWithinPartitions("tile", "is_row", "id", "label", "vector")
    found = dealt.mapInArrow(find, "anchor long, positive long, id long, score long")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _share(percent: int, up: bool) -> Column:
    """``percent`` of a ``positive_score`` of zero or more, rounded down or up, without leaving 64 bits."""
    return F.expr(f"positive_score div 100 * {percent} + (positive_score % 100 * {percent} + {99 if up else 0}) div 100")


def hard_negatives(
    vectors: DataFrame, scale: int = 256, anchor_every: int = 100, positives: int = 5, negatives: int = 10,
    from_percent: int = 30, to_percent: int = 90, id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components are multiplied by ``scale`` and rounded down; a row's score is its inner product with
    the anchor. Rows whose id is divisible by ``anchor_every`` are anchors. An anchor's positives are
    the first rows of its own label, and for each of them the first rows of other labels are returned
    that score ``from_percent`` to ``to_percent`` of it. Higher scores come first, then smaller ids.

    Rows with a null id, label, vector or component, or with one that is not finite, take no part.
    Of rows that share an id, the one with the smallest label and vector counts. Missing components
    of shorter vectors are zero. Scores beyond 63 bits are an error.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("int").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))

    anchors = rows.where(F.col("id") % anchor_every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = anchors.select("id", "own.*").checkpoint()
    every = anchors.withColumns({"positive": F.lit(None).cast("long"), "low": F.lit(LEAST), "high": F.lit(MOST)})
    near = _search(every, rows, True, positives).select(F.col("anchor").alias("id"), F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    near = near.checkpoint()

    # A negative score has no rows between these shares of it.
    window = near.where("positive_score >= 0").select(
        "id", "positive", _share(from_percent, True).alias("low"), _share(to_percent, False).alias("high"),
    )
    found = _search(window.join(anchors, "id"), rows, False, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    return found.join(near.withColumnRenamed("id", "anchor"), ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score",
    )
