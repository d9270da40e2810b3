"""Token ids in a compact binary file: frequency ranks, 1 to 4 bytes each, with separate control bytes.

Ids are replaced by their rank in the file's own frequency table, so frequent ids take one byte.
A control byte holds the byte lengths of four successive ranks, two bits each; the ranks' bytes
follow in one run. Decoding looks the lengths up in a table of 256 entries and needs no loop over
tokens. Every file is complete in itself: it also holds its documents' ids and token counts.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"TOKRANK1"

#: Control byte -> byte lengths of its four ranks.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    most = int(extra.max(initial=0)) + 1
    data = ranks.view(np.uint8).reshape(-1, 4)[:, :most][np.arange(most) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    lengths = LENGTHS[control].reshape(-1)[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = data[starts].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        if not len(longer):
            break
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def pack_documents(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One file of documents: their ids, token counts and token ids, joined in order."""
    frequency = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    by_rank = np.lexsort((np.arange(len(frequency)), -frequency))[: np.count_nonzero(frequency)]
    rank = np.zeros(len(frequency), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    control, data = encode_ranks(rank[ids])
    known = np.array([d is not None for d in doc_ids], np.uint8)
    head = np.array([len(doc_ids), len(ids), len(by_rank), len(data)], "<i8")
    return b"".join(
        [
            MAGIC,
            head.tobytes(),
            np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
            np.asarray(counts, "<i8").tobytes(),
            by_rank.astype("<u4").tobytes(),
            known.tobytes(),
            control,
            data,
        ]
    )


def unpack_documents(body: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The document ids, token counts and joined token ids of one file."""
    if body[:8] != MAGIC:
        raise ValueError("Not a token file")
    n_docs, n_tokens, n_ranked, n_data = np.frombuffer(body, "<i8", 4, 8).tolist()
    at = 40
    parts = []
    for kind, n in (("<i8", n_docs), ("<i8", n_docs), ("<u4", n_ranked), ("u1", n_docs), ("u1", -(-n_tokens // 4)), ("u1", n_data)):
        parts.append(np.frombuffer(body, kind, n, at))
        at += parts[-1].nbytes
    doc_ids, counts, by_rank, known, control, data = parts
    ids = by_rank[decode_ranks(control, data, n_tokens)] if n_tokens else np.zeros(0, "<u4")
    return [d if k else None for d, k in zip(doc_ids.tolist(), known)], counts, ids
