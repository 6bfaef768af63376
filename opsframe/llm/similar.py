"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

Shingles are hashed into 64 groups, and a document is the point of its group counts. Two sets
share at most the sum of the smaller counts of each group, and a box of points at most that of
the largest counts in it. An R-tree of such boxes finds the pairs that may be similar enough,
and their texts are then compared exactly.

Counts alone cannot tell unrelated texts of one length far enough apart to search all documents
in one tree. Trees are therefore built over blocks. Sets of n shingles with a similarity of at
least t share one of their first n - ceil(t n) + 1 shingles in any fixed order, so the documents
with one such shingle form a block, and no pair is lost. With n / 50 more first shingles, a pair
must also meet in that many more blocks, which sets long texts apart. The order follows the shingles'
frequency in the whole corpus, as far as a table of fixed size can tell: those of passages found in
many texts come last, which keeps blocks small. The texts of a block often share a long passage and yet are
not similar enough; 64 counts cannot tell these apart, so the pairs a tree finds are also checked by the
sketches of their sets. A sketch has a bit for each of 1024 finer groups, which says whether the set has
an odd number of shingles there. Each bit in which two sketches differ stands for at least one shingle
that only one of the sets has, so this loses no pair either. Where very many copies of one text share their
shingles, each is first compared with the smallest id that shares one of its min-hashes; the trees
then only look for pairs of documents that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.components import connected_components
from opsframe.llm.sorted_runs import whole_keys
from opsframe.llm.words import Sequences, mixed, slices, split_words
from opsframe.session import ensure_checkpoint_dir, work_path

GROUPS = 64
SKETCH_BITS = 1024
NODE = 32
COUNTERS = 1 << 20
EXTRA = 50
ID_BUCKETS = 1 << 20
BLOCK_POINTS = 2000


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of all runs of ``size`` words; a shorter text is one run, an empty one none."""
    words = split_words(texts, lower=True)
    counts = np.diff(words.offsets)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), runs)
    begin = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + words.offsets[row]
    return Sequences(words).hashes(begin, np.minimum(begin + size, words.offsets[row + 1])), row


def distinct(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes in ascending order."""
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], row[new]


def least_shared(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles that two sets share at this similarity, given the sum of their sizes."""
    return -(-sizes * percent // (100 + percent))


def meet(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether points of these halves are compared."""
    return (left == 0) | (left != right)


def tree_pairs(points: np.ndarray, component: np.ndarray, half: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different components whose counts allow the similarity, by an R-tree joined with itself.

    Points of half 1 are compared with those of half 2 only, and points of half 0 with all."""
    sizes = points.sum(axis=1, dtype=np.int64)
    order = np.lexsort((points.argmax(axis=1), sizes))
    levels = [(points[order], sizes[order])]
    while len(levels[-1][1]) > NODE:
        boxes, least = levels[-1]
        starts = np.arange(0, len(least), NODE)
        levels.append((np.maximum.reduceat(boxes, starts, axis=0), np.minimum.reduceat(least, starts)))
    top = len(levels[-1][1])
    left, right = np.triu_indices(top)
    for depth in range(len(levels) - 1, -1, -1):
        boxes, least = levels[depth]
        fits = [
            np.minimum(boxes[left[k : k + 65536]], boxes[right[k : k + 65536]]).sum(axis=1, dtype=np.int64)
            >= least_shared(least[left[k : k + 65536]] + least[right[k : k + 65536]], percent)
            for k in range(0, len(left), 65536)
        ]
        fits = np.concatenate(fits) if fits else np.zeros(0, bool)
        left, right = left[fits], right[fits]
        if depth:
            below = len(levels[depth - 1][1])
            step = np.arange(NODE)
            left, right = (
                (left[:, None, None] * NODE + step[:, None] + 0 * step).ravel(),
                (right[:, None, None] * NODE + 0 * step[:, None] + step).ravel(),
            )
            inside = (left <= right) & (left < below) & (right < below)
            left, right = left[inside], right[inside]
    left, right = order[left], order[right]
    apart = (component[left] != component[right]) & meet(half[left], half[right])
    return left[apart], right[apart]


def block_pairs(points: np.ndarray, component: np.ndarray, half: np.ndarray, block: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``tree_pairs`` of each block of rows, which stand together. Blocks that fit in one node of a
    tree are compared all at once."""
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    ends = np.append(starts[1:], len(block))
    small = np.repeat(ends - starts <= NODE, ends - starts)
    sizes, found = points.sum(axis=1, dtype=np.int64), []
    for step in range(1, min(NODE, len(block))):
        left = np.flatnonzero(small[:-step] & (block[:-step] == block[step:]) & (component[:-step] != component[step:]) & meet(half[:-step], half[step:]))
        shared = np.minimum(points[left], points[left + step]).sum(axis=1, dtype=np.int64)
        left = left[shared >= least_shared(sizes[left] + sizes[left + step], percent)]
        found.append((left, left + step))
    for begin, end in zip(starts[~small[starts]], ends[~small[starts]]):
        left, right = tree_pairs(points[begin:end], component[begin:end], half[begin:end], percent)
        found.append((begin + left, begin + right))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (starts[:0], starts[:0])


def sketches(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each row, whether the number of its shingles in each of ``SKETCH_BITS`` groups is odd."""
    bits = mixed(hashes) >> np.uint64(32)
    odd = np.zeros(rows * SKETCH_BITS // 64, np.uint64)
    place = row * (SKETCH_BITS // 64) + (bits // np.uint64(64) % np.uint64(SKETCH_BITS // 64)).astype(np.int64)
    np.bitwise_xor.at(odd, place, np.uint64(1) << bits % np.uint64(64))
    return odd.reshape(rows, -1)


def sketches_allow(sketch: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets of these sizes can have the similarity, given the bits in which they differ."""
    differ = np.zeros(len(left), np.int64)
    for k in range(0, len(left), 65536):
        differ[k : k + 65536] = np.bitwise_count(sketch[left[k : k + 65536]] ^ sketch[right[k : k + 65536]]).sum(axis=1)
    both = sizes[left] + sizes[right]
    return both - differ >= 2 * least_shared(both, percent)


def _crowding(docs: DataFrame, size: int) -> np.ndarray:
    """How full each of ``COUNTERS`` counters is of the corpus' shingles, in eighths of the mean (63 at most)."""
    chunk = COUNTERS // 64

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(_counter(shingles(batch.column("text"), size)[0]), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(range(64)), pa.array([own.tobytes() for own in counts.reshape(64, chunk)])], ["part", "counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([own.tobytes() for own in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    table = docs.select("text").mapInArrow(tally, schema).repartition("part").mapInArrow(add, schema).toArrow().sort_by("part")
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64) if table.num_rows else np.zeros(COUNTERS, np.int64)
    return np.minimum(8 * counts / max(counts.mean(), 1e-9), 63).astype(np.uint8)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes) % np.uint64(COUNTERS)).astype(np.int64)


def _features(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's number of shingles, digest of the set, first shingles, group counts and sketch."""
    crowding = docs.sparkSession.sparkContext.broadcast(_crowding(docs, size))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, row = shingles(batch.column("text"), size)
            hashes, row = distinct(hashes >> np.uint64(6) | crowding.value[_counter(hashes)].astype(np.uint64) << np.uint64(58), row)
            counts = np.bincount(row, minlength=batch.num_rows)
            starts = np.cumsum(counts) - counts
            first = np.where(counts > 0, np.minimum(counts - -(-counts * percent // 100) + 1 + counts // EXTRA, counts), 0)
            keys = hashes[np.arange(len(row)) - starts[row] < first[row]] >> np.uint64(16)
            points = np.bincount(row * GROUPS + (mixed(hashes) % np.uint64(GROUPS)).astype(np.int64), minlength=batch.num_rows * GROUPS)
            # Min-hashes under three orders, in which common shingles do not come last.
            plain = hashes << np.uint64(6)
            least = np.zeros((batch.num_rows, 3), np.uint64)
            if len(row):
                orders = (plain, mixed(plain), mixed(plain ^ np.uint64(0x2545F4914F6CDD1D)))
                least[counts > 0] = np.stack([np.minimum.reduceat(x, starts[counts > 0]) for x in orders], 1)
            sums = [np.zeros(batch.num_rows, np.uint64) for _ in range(2)]
            np.add.at(sums[0], row, mixed(hashes))
            np.add.at(sums[1], row, mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(counts), *[pa.array(x.view(np.int64)) for x in sums],
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(first)), pa.int32()), pa.array(keys.view(np.int64))),
                    pa.array(list(least.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([p.tobytes() for p in points.astype("<u4").reshape(-1, GROUPS)], pa.binary()),
                    pa.array([s.tobytes() for s in sketches(hashes, row, batch.num_rows)], pa.binary()),
                ],
                ["id", "n_shingles", "digest", "digest2", "keys", "min_hashes", "point", "sketch"],
            )

    return docs.select("id", "text").mapInArrow(measure, "id long, n_shingles long, digest long, digest2 long, keys array<long>, min_hashes array<long>, point binary, sketch binary")


def both_sides(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` with the columns of ``rows`` for ``a`` and ``b``, marked ``_a`` and ``_b``."""
    # Rows of ids outside the pairs are left out before the joins, as far as a table of at most
    # ID_BUCKETS numbers can tell; the joins themselves decide.
    bucket = lambda column: F.pmod(F.xxhash64(column), F.lit(ID_BUCKETS)).cast("int")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(bucket("id").alias("bucket")).distinct()
    own = rows.withColumn("bucket", bucket("id")).join(F.broadcast(wanted), "bucket", "left_semi").select(*rows.columns)
    named = [own.toDF(*[side if c == "id" else f"{c}_{side}" for c in own.columns]) for side in ("a", "b")]
    return pairs.join(named[0], "a").join(named[1], "b")


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts have the similarity."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            sets = [distinct(*shingles(batch.column(name), size)) for name in ("text_a", "text_b")]
            sizes = sum(np.bincount(row, minlength=batch.num_rows) for _, row in sets)
            hashes, row = (np.concatenate(x) for x in zip(*sets))
            union = np.bincount(distinct(hashes, row)[1], minlength=batch.num_rows)
            linked = 100 * (sizes - union) >= percent * union
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return both_sides(pairs, docs).select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if ``percent`` of the distinct shingles of ``size`` words that either
    has are in both; A to Z count as lower case. ``component_id`` is the smallest id reachable by
    links. A text with fewer words is one shingle; one without words is linked with nothing. Rows
    that share an id are one document, so all their links count for it; rows without an id have no
    component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    path = work_path(spark, "shingles")
    _features(docs, size, percent).write.option("compression", "zstd").parquet(path)
    features = spark.read.parquet(path)
    filled = features.where("id is not null and n_shingles > 0")
    # Equal sets: the smallest id stands for all of them.
    classes = filled.groupBy("n_shingles", "digest", "digest2").agg(F.min("id").alias("leader")).checkpoint()
    leaders = classes.select(F.col("leader").alias("id")).distinct()
    texts = docs.where("id is not null")

    near = filled.select("id", "min_hashes").join(leaders, "id", "left_semi").select("id", F.explode("min_hashes").alias("key"))
    smallest = near.groupBy("key").agg(F.min("id").alias("a"))
    stars = near.join(smallest, "key").where("a < id").select("a", F.col("id").alias("b")).distinct()
    links = verified(stars.checkpoint(), texts, size, percent).checkpoint()

    known = connected_components(links)
    labelled = leaders.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    keyed = filled.select("id", "keys").join(labelled, "id").select("id", "component", F.explode("keys").alias("key"))
    blocks = keyed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("id").alias("n"))
    blocks = blocks.where("low < high").select("key", F.ceil(F.col("n") / BLOCK_POINTS).alias("parts"))
    # A large block is cut into parts. Each part has a tree of its own, and each two parts meet in another.
    part = F.pmod(F.xxhash64("id"), "parts")
    tiles = keyed.join(blocks, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.xxhash64("key", F.least(part, "other"), F.greatest(part, "other"))
    half = F.when(part == F.col("other"), 0).when(part < F.col("other"), 1).otherwise(2)
    points = tiles.select("id", "component", half.alias("half"), tile.alias("tile")).join(filled.select("id", "point", "sketch"), "id")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "tile"):
            ids, component, half, key = (table[name].to_numpy() for name in ("id", "component", "half", "tile"))
            counts = np.frombuffer(b"".join(table["point"].to_pylist()), "<u4").reshape(-1, GROUPS)
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
            sizes = counts.sum(axis=1, dtype=np.int64)
            left, right = block_pairs(counts, component, half, key, percent)
            allowed = sketches_allow(sketch, sizes, left, right, percent)
            left, right = left[allowed], right[allowed]
            one, other = ids[left], ids[right]
            meetings = 1 + np.minimum(sizes[left], sizes[right]) // EXTRA
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.minimum(one, other), np.maximum(one, other), meetings)], ["a", "b", "meetings"])

    met = points.repartition("tile").sortWithinPartitions("tile").mapInArrow(search, "a long, b long, meetings long")
    found = met.groupBy("a", "b", "meetings").agg(F.count("a").alias("n")).where("n >= meetings").select("a", "b").checkpoint()
    components = connected_components(links.unionAll(verified(found, texts, size, percent)).unionAll(
        filled.join(classes, ["n_shingles", "digest", "digest2"]).where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    ))
    return features.join(components, "id", "left").select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
