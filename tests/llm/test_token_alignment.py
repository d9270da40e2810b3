"""Linked tokens of two tokenizers, against a walk over both in step. The texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest

from eventstrata.llm import token_alignment as alignment


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def groups(text, a, b):
    """The groups of a whole text, which is encoded at once."""
    if not text:
        return []
    ids = a.encode([f" {text}"])[0], b.encode([f" {text}"])[0]
    if any(b"".join(t.bytes[i] for i in x) != f" {text}".encode() for t, x in zip((a, b), ids)):
        return []
    ends = []
    for tokenizer, own in zip((a, b), ids):
        at, found = 0, []
        for i in own:
            at += len(tokenizer.bytes[i])
            found.append(at)
        ends.append(found)
    cuts, out = sorted(set(ends[0]) & set(ends[1])), []
    for start, end in zip([0, *cuts], cuts):
        out.append(tuple([i for i, e in zip(own, at) if start < e <= end] for own, at in zip(ids, ends)))
    return out


def made_up_texts():
    rng = random.Random(3)
    parts = [*"abAB19!?.,' \n\t\r 　᠎\x1c\x85é中😀▁<", "<s>", "<0x0A>", "'s", "<|endoftext|>", "  ", "\n\n", " the", " token"]
    return [None, "", " ", "one two one two", "one two one two", "x" * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(600)]


def test_alignment_equals_a_walk_over_whole_texts(spark, vocabularies):
    a, b = alignment.BytePairs(vocabularies[0], special=False), alignment.Pieces(vocabularies[1])
    texts = made_up_texts()
    found = [groups(t, a, b) for t in texts]
    links = [[(i, j) for x, y in g for i in x for j in y] for g in found]
    counts = Counter(pair for own in links for pair in set(own))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(n, best.get(i, 0))
    want = []
    for number, (g, own) in enumerate(zip(found, links)):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        sizes = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(own))
        sums = (sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own))
        want.append((number, *sizes, *sums, hashlib.sha256(written.encode()).hexdigest() if g else ""))
    frame = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, TEXT string").repartition(3)
    assert sorted(map(tuple, alignment.align_tokens(frame, *vocabularies, chunk_chars=2000).collect())) == want


def test_rows_without_ids_and_no_rows(spark, vocabularies):
    frame = spark.createDataFrame([(None, "same text"), (None, "same text")], "doc_id long, text string")
    rows = alignment.align_tokens(frame, *vocabularies).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links > 0
    assert alignment.align_tokens(frame.limit(0), *vocabularies).count() == 0
