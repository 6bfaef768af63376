"""Byte-level BPE encoding and decoding from a file of token ranks.

The ranks (one base64 token and its id in each line) become a model of the tokenizers library,
which works on characters: each byte is written as one visible character. Decoding looks the
bytes of every id up again, so tokens that end inside a character join without loss.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from opsframe.llm.pieces import PieceEncoder
from opsframe.llm.words import slices, sums_by_row, text_bytes

#: Splits a text into the parts inside which bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if visible in Latin-1, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 256)} - {173}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Tokens and their ids from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, lines))}


@lru_cache(maxsize=2)
def _codec(lines: tuple[str, ...]) -> tuple[PieceEncoder, np.ndarray, np.ndarray]:
    """An encoder, and for decoding the bytes of all tokens in a row with where each begins."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks, shown = read_ranks(lines), byte_characters()
    written = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [
        (written[token[:cut]], written[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    model = models.BPE(vocab={written[t]: i for t, i in ranks.items()}, merges=merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    lengths = np.zeros(max(ranks.values()) + 2, np.int64)
    for token, rank in ranks.items():
        lengths[rank + 1] = len(token)
    ordered = b"".join(sorted(ranks, key=ranks.get))
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return PieceEncoder(encode), np.frombuffer(ordered, np.uint8), np.cumsum(lengths)


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Bytes and the places where values begin and end, as an Arrow column."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _encoded(batches: Iterable[pa.RecordBatch], lines: tuple[str, ...], text: str) -> Iterator[pa.RecordBatch]:
    encoder, _, starts = _codec(lines)
    for batch in slices(batches, text):
        ids, offsets = encoder(batch.column(text))
        data, text_offsets = text_bytes(batch.column(text))
        lengths = (starts[1:] - starts[:-1])[ids]
        first_bytes = np.cumsum(lengths) - lengths
        inside = (data[first_bytes] & 0xC0) == 0x80 if len(ids) else np.zeros(0, bool)
        columns = [pa.array(np.diff(offsets)), _binary(ids.astype("<u4").view(np.uint8), 4 * offsets), pa.array(sums_by_row(inside, offsets))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "n_tokens", "ids", "n_split"])


def _decoded(batches: Iterable[pa.RecordBatch], lines: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    _, table, starts = _codec(lines)
    for batch in slices(batches, "ids", 4 << 20):
        data, offsets = text_bytes(batch.column("ids"))
        ids = np.frombuffer(data.tobytes(), "<u4")
        lengths = starts[ids + 1] - starts[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = table[np.repeat(starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])]
        yield pa.RecordBatch.from_arrays([*batch.columns, _binary(flat, ends[offsets // 4])], [*batch.schema.names, "decoded"])


def _schema(df: DataFrame, added: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + [added])


def _lines(df: DataFrame, ranks_path: str) -> tuple[str, ...]:
    with open(ranks_path) as file:
        return tuple(file)


ENCODED = "n_tokens long, ids binary, n_split long"


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add the text's token ids to every row, without special tokens; null counts as empty.

    ``ids`` holds them as little-endian unsigned 32-bit integers, ``n_tokens`` counts them and
    ``n_split`` counts the tokens that begin inside a character. Input columns of these names
    are replaced. ``ranks_path`` is read where the job is started.
    """
    rest, lines = docs.drop("n_tokens", "ids", "n_split", "decoded"), _lines(docs, ranks_path)
    return rest.mapInArrow(lambda batches: _encoded(batches, lines, text), _schema(rest, ENCODED))


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in column ``ids`` stand for; null counts as none."""
    rest, lines = tokens.drop("decoded"), _lines(tokens, ranks_path)
    return rest.mapInArrow(lambda batches: _decoded(batches, lines), _schema(rest, "decoded binary"))


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``encode`` followed by ``decode``, in one pass over the rows."""
    rest, lines = docs.drop("n_tokens", "ids", "n_split", "decoded"), _lines(docs, ranks_path)
    both = lambda batches: _decoded(_encoded(batches, lines, text), lines)
    return rest.mapInArrow(both, _schema(rest, f"{ENCODED}, decoded binary"))


def decoded_text(data: bytes) -> str:
    """Text of decoded bytes; bytes of a character cut off at an end become U+FFFD."""
    return data.decode("utf-8", errors="replace")
