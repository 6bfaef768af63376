"""Token files with random access: directly addressable codes in Parquet blocks.

An id is cut into chunks of eight bits. The first level holds the lowest chunk of every id,
and a bitmap marks the ids that go on; the next level holds the second chunk of just those, and
so on. A rank directory counts the marks before each 512th bit, so the place of an id on the
next level, and with it any single token, is found without decoding the tokens before it.
Spark writes the blocks, so a lost executor costs only the tasks that ran there.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsframe.llm.pieces import PieceEncoder
from opsframe.llm.words import slices

RANK_BITS = 512

BLOCK = (
    "part int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<struct<chunks:binary, more:binary, ranks:binary>>"
)
#: A block is one row of about a megabyte. Parquet's own limits suit short rows: it would hold 100 such
#: rows before it first looks at their size, and Spark reads a row group's rows at once.
ROW_GROUPS = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "8"}
_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))


def pack_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of some ids, each with its chunks, continuation bitmap and rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        ranks = (np.cumsum(marks) - marks).astype("<u4")
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> 8


def unpack_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids, at = np.frombuffer(levels[0]["chunks"], np.uint8).astype(np.uint32), None
    for depth, level in enumerate(levels[1:], 1):
        above = np.unpackbits(np.frombuffer(levels[depth - 1]["more"], np.uint8), bitorder="little")
        marked = np.flatnonzero(above)
        at = marked if at is None else at[marked]
        ids[at] |= np.frombuffer(level["chunks"], np.uint8).astype(np.uint32) << np.uint32(8 * depth)
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id of a block, by its place, through the rank directories."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][place] << shift
        if not level["more"][place >> 3] >> (place & 7) & 1:
            return value
        sector = place // RANK_BITS
        before = int.from_bytes(level["more"][sector * RANK_BITS // 8 : (place >> 3) + 1], "little")
        before &= (1 << (place - sector * RANK_BITS)) - 1
        place = int.from_bytes(level["ranks"][4 * sector : 4 * sector + 4], "little") + before.bit_count()
        shift += 8
    raise ValueError("the last level must not go on")


def _free_arrays_at_once() -> None:
    """Let glibc give arrays of over 16 MB back to the system when they are freed.

    It would otherwise keep ever larger ones, and a worker that lives for many tasks grows by half.
    """
    libc = ctypes.CDLL(None)
    if hasattr(libc, "mallopt"):
        mmap_threshold = -3
        libc.mallopt(mmap_threshold, 16 << 20)


def json_encoder(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encoder for a tokenizer defined in JSON, without special tokens; their names are plain text."""
    # Spark runs a task on each core already; the library's own threads would only add memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    _free_arrays_at_once()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # A byte-level token is written with one character for each of its bytes.
    sizes = np.zeros(max(tokenizer.get_vocab().values(), default=0) + 1, np.int64)
    for token, id in tokenizer.get_vocab(with_added_tokens=False).items():
        sizes[id] = len(token)
    return PieceEncoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], sizes)


_ENCODERS: dict[str, Callable] = {}


def write_token_file(docs: DataFrame, tokenizer_path: str, target: str, end_id: int = 0, id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``id``.

    ``tokenizer_path`` is a byte-level BPE tokenizer in JSON, read where the job is started.
    A null text counts as empty; rows with a null ``id`` come first.
    """
    with open(tokenizer_path) as file:
        definition = file.read()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[definition] = json_encoder(definition)
        before = 0
        for batch in slices(batches, "text"):
            ids, offsets = _ENCODERS[definition](batch.column("text"))
            ids, counts = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("part").slice(0, 1), pa.array([before]), pa.array([len(ids)]), pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([counts]), pa.array([pack_levels(ids)], _LEVELS),
                ],
                ["part", "first_token", "n_tokens", "doc_ids", "doc_tokens", "levels"],
            )
            before += len(ids)

    ordered = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.select("id", "text", F.spark_partition_id().alias("part")).mapInArrow(blocks, BLOCK).write.options(**ROW_GROUPS).parquet(target)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """All blocks of a token file with ``start``, the number of tokens in the file before each."""
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote the file, however many tokens it holds.
    starts = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("first_token")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file: ``doc_id``, ``start``, ``n_tokens`` and its ``ids`` as
    little-endian unsigned 32-bit integers, the end id included."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                counts = np.array(block["doc_tokens"])
                ends = np.cumsum(counts)
                ids = unpack_levels(block["levels"]).astype("<u4")
                buffers = [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + ends - counts), pa.array(counts), pa.Array.from_buffers(pa.binary(), len(counts), buffers)],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return read_token_file(spark, path).drop("part").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
