"""Words of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. ``blocks`` cuts a column of texts into pieces of about a megabyte and returns the word
hashes of each piece from a handful of numpy passes over its bytes, so that counting, shingling
and language modelling need no Python object per word. A text is never cut: one longer than a
piece forms a piece of its own.

Equal words always have equal hashes; different ones share a hash with a chance near 2^-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1


@dataclass
class Block:
    """Words of the texts ``first`` to ``first + n_texts - 1`` of a column, in reading order."""

    first: int
    data: np.ndarray  #: the texts' bytes, joined
    cuts: np.ndarray  #: where each text begins in ``data``, with the end appended
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: one past the last byte of each word
    hashes: np.ndarray  #: uint64 per word
    offsets: np.ndarray  #: index of each text's first word, with the number of words appended

    @property
    def n_texts(self) -> int:
        return len(self.cuts) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_codes(lower: bool) -> np.ndarray:
    """A random-looking 64-bit code per byte; 0 for white space. ``lower`` folds A-Z to a-z."""
    with np.errstate(over="ignore"):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


def powers(n: int, base: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(out)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a string column and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    cuts = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    joined = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return joined[cuts[0] : cuts[-1]], cuts - cuts[0]


def blocks(texts: pa.Array, lower: bool = True, piece_bytes: int = PIECE_BYTES) -> Iterator[Block]:
    """Cut ``texts`` into pieces of whole texts and hash the words of each."""
    joined, cuts = text_buffers(texts)
    codes = byte_codes(lower)
    up, down = powers(piece_bytes, BASE), powers(piece_bytes, pow(BASE, -1, 1 << 64))
    first = 0
    while first < len(cuts) - 1:
        last = max(first + 1, int(np.searchsorted(cuts, cuts[first] + piece_bytes, "right")) - 1)
        data, own = joined[cuts[first] : cuts[last]], cuts[first : last + 1] - cuts[first]
        if len(data) > len(up):
            up, down = powers(len(data), BASE), powers(len(data), pow(BASE, -1, 1 << 64))
        coded = codes[data]
        inside = np.zeros(len(data) + 2, np.bool_)
        inside[1:-1] = coded != 0
        edge = inside[1:] != inside[:-1]
        edge[own] |= inside[own] & inside[own + 1]  # a word ends where its text does
        begins, stops = edge & inside[1:], edge & inside[:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        with np.errstate(over="ignore"):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(coded * up[: len(data)], out=sums[1:])
            hashes = mix((sums[ends] - sums[starts]) * down[starts]) if len(starts) else np.zeros(0, np.uint64)
        yield Block(first, data, own, starts, ends, hashes, np.searchsorted(starts, own))
        first = last


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash per run of ``width`` successive words, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        out = np.zeros(n, np.uint64)
        for k in range(width):
            out = out * np.uint64(BASE) + hashes[k : k + n]
        return mix(out)


def line_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text index of every line of a block; lines are split at newlines only."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.concatenate([block.cuts[:-1], breaks + 1])
    texts = np.concatenate(
        [np.arange(block.n_texts), np.searchsorted(block.cuts, breaks, "right") - 1]
    )
    order = np.lexsort((starts, texts))
    starts, texts = starts[order], texts[order]
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    last = np.flatnonzero(np.diff(texts, append=-1))
    ends[last] = block.cuts[1:]
    return starts, ends, texts


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the exact bytes of each span, white space included."""
    codes = byte_codes(False)
    codes[[9, 10, 11, 12, 13, 32]] = np.arange(3, 15, 2, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
    up, down = powers(len(data) + 1, BASE), powers(len(data) + 1, pow(BASE, -1, 1 << 64))
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[:-1], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def per_text(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive ``cuts``, each sum independent of its neighbours."""
    out = np.zeros(len(cuts) - 1, values.dtype if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(cuts))
    if len(full):
        out[full] = np.add.reduceat(values, cuts[full], dtype=out.dtype)
    return out
