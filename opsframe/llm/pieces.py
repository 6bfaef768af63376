"""Encode many texts by encoding each distinct piece once.

Byte-level BPE first splits a text into parts and merges bytes only inside them. Three places
always part them: before a space between two other characters, after such a line break, and
between an ASCII letter and ASCII punctuation. Texts are cut there; each distinct piece is
encoded once in a Python worker and remembered under a 64-bit hash of its bytes. Ids of whole
texts are put together from those of their pieces. Pieces that begin with such a space can also
be encoded many in a row, as one text, which saves most of the cost of a call for each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from opsframe.llm.words import span_hashes, text_bytes

REMEMBERED = 1_000_000
AT_ONCE = 2000
IN_A_ROW = 200

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14), *range(28, 32)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
#: White space beyond ASCII, as UTF-8.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_WIDE_LEAD = np.zeros(256, bool)
_WIDE_LEAD[[wide[0] for wide in _WIDE_SPACES]] = True


def white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space, also beyond ASCII."""
    space = _SPACE[data]
    leads = np.flatnonzero(_WIDE_LEAD[data])
    raw = data.tobytes() if len(leads) else b""
    for wide in _WIDE_SPACES:
        if wide in raw:
            own = leads[data[leads] == wide[0]]
            own = own[own + len(wide) <= len(data)]
            for k, byte in enumerate(wide):
                own = own[data[own + k] == byte]
            for k in range(len(wide)):
                space[own + k] = True
    return space


def cut_points(data: np.ndarray, space: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces begin, the beginnings of non-empty texts included."""
    begin = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        lone = ~space[:-2] & space[1:-1] & ~space[2:]
        begin[1:-2] |= lone & (data[1:-1] == 32)
        begin[2:-1] |= lone & (data[1:-1] == 10)
    begin[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    # A white-space character at the edge of a text has no neighbour there.
    edges = text_offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begin[edges - 1] &= data[edges - 1] != 32
    begin[np.minimum(edges + 1, len(data))] &= data[edges] != 10
    begin[text_offsets] = True
    begin[len(data)] = False
    return np.flatnonzero(begin)


class PieceEncoder:
    """Wraps ``encode``, which maps a list of strings to their lists of ids.

    ``sizes`` holds the number of bytes that each id stands for. With it, pieces are encoded many
    in a row, and their ids are told apart by these sizes.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], sizes: np.ndarray | None = None):
        self.encode, self.sizes = encode, sizes
        self._forget()

    def _forget(self) -> None:
        """Known hashes in order, and the place and length of each piece's ids in ``ids``."""
        self.hashes = np.zeros(0, np.uint64)
        self.place, self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin and end; null is empty."""
        data, text_offsets = text_bytes(texts)
        space = white_space(data)
        start = cut_points(data, space, text_offsets)
        end = np.append(start[1:], len(data)) if len(start) else start
        hashes, first, codes = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        self._learn(data, space, hashes, start[first], end[first])
        number = np.searchsorted(self.hashes, hashes)[codes]
        counts = self.length[number]
        total = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=total[1:])
        ids = self.ids[np.repeat(self.place[number] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, text_offsets)]

    def _learn(self, data: np.ndarray, space: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode the pieces whose hashes are new."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if not len(new):
            return
        ids, length = self._encode_pieces(data, space, start[new], end[new])
        place = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, ids])
        before = np.searchsorted(self.hashes, hashes[new])
        self.hashes = np.insert(self.hashes, before, hashes[new])
        self.place, self.length = np.insert(self.place, before, place), np.insert(self.length, before, length.astype(np.int32))

    def _encode_pieces(self, data: np.ndarray, space: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and how many each has."""
        if self.sizes is None:
            return self._encode_each(data, start, end)
        joins = (data[start] == 32) & (end - start > 1) & ~space[np.minimum(start + 1, len(data) - 1)] & ~space[end - 1]
        row = self._encode_row(data, start[joins], end[joins])
        if row is None:
            return self._encode_each(data, start, end)
        rest = self._encode_each(data, start[~joins], end[~joins])
        length = np.zeros(len(start), np.int64)
        length[joins], length[~joins] = row[1], rest[1]
        ids, joined = np.zeros(int(length.sum()), np.uint32), np.repeat(joins, length)
        ids[joined], ids[~joined] = row[0], rest[0]
        return ids, length

    def _encode_each(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        # The tokenizer's own results are far larger than the ids taken from them.
        lists = [ids for k in range(0, len(pieces), AT_ONCE) for ids in self.encode(pieces[k : k + AT_ONCE])]
        length = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter((i for ids in lists for i in ids), np.uint32, int(length.sum())), length

    def _encode_row(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """As ``_encode_each``, for pieces that stay apart in a row; None if the ids do not show where each ends."""
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        ends = np.cumsum(end - start)
        raw = data[np.repeat(end - ends, end - start) + np.arange(ends[-1])].tobytes()
        cuts = [0, *ends[IN_A_ROW - 1 : -1 : IN_A_ROW].tolist(), len(raw)]
        # One text at a time: the tokenizer's own results are far larger than the ids taken from them.
        ids = np.concatenate([np.array(self.encode([raw[a:b].decode()])[0], np.uint32) for a, b in zip(cuts, cuts[1:])])
        id_ends = np.cumsum(self.sizes[ids])
        last = np.searchsorted(id_ends, ends)
        if not len(ids) or id_ends[-1] != len(raw) or (id_ends[last] != ends).any():
            return None
        return ids, np.diff(last, prepend=-1)
