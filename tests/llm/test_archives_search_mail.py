"""Archives, vector search, token files and quotations, on small rows made up for these tests."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventstrata.llm import quotations, tokens, vector_search, warc


def test_captures_come_back_in_order(spark, workdir):
    pages = [(3, "http://b.org/x", "same"), (1, "http://a.org/", "same"), (2, None, None), (7, "http://b.org/x", "é" * 5000), (9, "bad\r\nurl", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.capture_histories(warc.write_archives(frame, workdir), workdir).orderBy("merge_range", "merge_position").collect()
    assert [warc.order_of(r.asDict()) for r in rows] == sorted(warc.order_of(r.asDict()) for r in rows)
    found = {r.page_id: r for r in rows}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert found[page_id].payload_bytes == len(body)
        assert found[page_id].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1, 9: 2}


def test_loser_tree_merges_any_number_of_runs():
    capture = lambda key, i: {"url_key": key, "captured_at": "", "page_id": i}
    for n in range(7):
        runs = [[capture(k, i) for k in "acegz"[: i + 1]] for i in range(n)]
        merged = [warc.order_of(c) for c in warc.LoserTree(runs)]
        assert merged == sorted(warc.order_of(c) for run in runs for c in run)


def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8).round(1)]) for i in range(300)] + [(400 + i, [1.0] * 8) for i in range(30)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(frame, frame.where("vec_id % 100 = 0"), 10).collect()}
    values = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows}
    want = {}
    for q in (i for i in values if i % 100 == 0):
        best = sorted((-int(values[q] @ v), i) for i, v in values.items() if i != q)[:10]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def test_token_files_hold_the_tokenizers_ids(spark, workdir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {5: "a  b\n\n c  d's \t", 1: None, 3: "", 8: "x <|endoftext|>  y", 2: "one two one two"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    files = tokens.write_token_files(frame, workdir, tokenizer.to_str(), tokens_per_file=4)
    rows, start = sorted(tokens.read_token_files(files, workdir).collect()), 0
    for row, doc in zip(rows, sorted(texts), strict=True):
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [tokens.END_ID]
        n, crc32 = len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc, start, n, crc32)
        start += n


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return tokens.WordEncoder(f.read())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from([" ", " ", "  ", "\n", "\t", "\x1c", "\u3000", "\xa0", "a", "The", "it's", "12", ".", "é", "</s>"]), max_size=12).map("".join), max_size=6))
def test_words_give_the_ids_of_whole_texts(encoder, texts):
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert found == [encoder.tokenizer.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_across_lines_are_encoded_many_at_once(encoder, monkeypatch):
    each, encoded = encoder.tokenizer.each, []
    monkeypatch.setattr(encoder.tokenizer, "each", lambda texts: each(encoded.extend(texts) or texts))
    encoder.encode(["Begin" + "".join(f" a{i}.\nB{i}" for i in range(1000))])
    assert len(encoded) < 20


def test_quotes_lead_to_their_originals(spark):
    mail = [
        ("a", 1, "x", "Shall we meet?\n\nBring  the map."),
        ("b", 2, "y", "They wrote:\n> bring the MAP.\nWhich one?"),
        ("c", 3, "x", "> Which one?\n>> Bring the map.\nThe old one."),
        ("d", 4, "z", None),
        ("e", 5, "z", "> never said\nHello"),
    ]
    rows = {r.message_id: r for r in quotations.conversations(spark.createDataFrame(mail, "message_id string, sent int, role string, text string")).collect()}
    assert {i: r.reply_to for i, r in rows.items()} == {"a": None, "b": "a", "c": "b", "d": None, "e": None}
    assert [(rows[i].conversation_id, rows[i].depth, rows[i].text) for i in "bc"] == [("a", 1, "Which one?"), ("a", 2, "The old one.")]


def test_quotes_lead_to_the_latest_older_message(spark):
    # made-up mail in which several people say the same words
    mail = [("a", 1, "x", "Thanks!"), ("b", 2, "y", "Other news"), ("c", 3, "x", "Thanks!"), ("d", 4, "y", "> Thanks!\nThanks!"), ("e", 5, "z", "Thanks!")]
    rows = quotations.conversations(spark.createDataFrame(mail, "message_id string, sent int, role string, text string")).collect()
    assert {r.message_id: r.reply_to for r in rows} == {"a": None, "b": None, "c": None, "d": "c", "e": None}
