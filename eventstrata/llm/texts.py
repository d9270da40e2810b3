"""Cut documents into portions of bounded size, and texts into words that tokenizers keep apart."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Spaces, then visible characters; other white space and what follows it stays in the same word, as
# does a single space at the end. So a text is only cut in front of a space that follows a visible
# character, which byte-level and sentence-piece tokenizers never reach across: the tokens of a text
# are those of its words.
WORD = re.compile(r"(?: +|\A)\S*(?:[^\S ]\s*\S*)*(?: \Z)?")
# One space, then only visible characters: such words can also be encoded as one text.
PLAIN = re.compile(r" \S+")
CHUNK_CHARS = 2_000_000
# So many texts are encoded at once, and so many plain words make one text.
ENCODED_AT_ONCE, WORDS_PER_TEXT = 2_000, 200


def chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK_CHARS) -> Iterator[tuple[list, list]]:
    """(doc_ids, texts) of about ``most`` characters at a time; a longer document is alone."""
    doc_ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py()
            if texts and held + len(text or "") > most:
                yield doc_ids, texts
                doc_ids, texts, held = [], [], 0
            doc_ids.append(doc_id)
            texts.append(text)
            held += len(text or "")
    if texts:
        yield doc_ids, texts


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible ones stand for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level tokenizer, given by its JSON definition, for many words at once.

    Without ``special``, the names of special tokens are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not special
        alphabet, vocabulary = byte_alphabet(), self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(alphabet[c] for c in token if c in alphabet)
        self.sizes = np.fromiter(map(len, self.bytes), np.int64, len(self.bytes))

    def each(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of every word, encoded by itself."""
        for start in range(0, len(words), ENCODED_AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(words[start : start + ENCODED_AT_ONCE], add_special_tokens=False):
                yield found.ids

    def joined(self, plain: list[str]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Groups of plain words, the ids of the whole group, and where each word's ids end.

        This is faster than word by word; the ids are cut again by the words' bytes.
        """
        groups = [plain[i : i + WORDS_PER_TEXT] for i in range(0, len(plain), WORDS_PER_TEXT)]
        for group, ids in zip(groups, self.each(["".join(group) for group in groups])):
            ends = np.cumsum(self.sizes[ids])
            cuts = np.searchsorted(ends, np.cumsum(list(map(len, map(str.encode, group))))) + 1
            yield group, ids, cuts.tolist()

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of every word."""
        plain = list(map(bool, map(PLAIN.fullmatch, words)))
        joined = (ids[s:e] for _, ids, cuts in self.joined(list(itertools.compress(words, plain))) for s, e in zip([0, *cuts], cuts))
        others = self.each([w for w, p in zip(words, plain) if not p])
        return [next(joined if p else others) for p in plain]
