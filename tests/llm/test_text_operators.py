"""Document operators against plain Python versions, on small rows made up for these tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventstrata.llm import language_model, line_dedup, mixing, near_duplicates, packing, quality, token_codec

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, TEXT string"


def made_up_documents(spark):
    """Nulls, empty and very long texts, exact and near copies, repeated rows, a clashing column."""
    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice(list("abcdeéü"), 5)) for _ in range(400)]
    line = lambda n: " ".join(rng.choice(vocabulary, n))
    texts = ["\n".join(line(12) for _ in range(8)) for _ in range(30)]
    texts += [texts[0], texts[1].upper(), texts[2].replace(texts[2].split()[5], "changed", 1), texts[3] + "\n" + texts[4]]
    texts += [None, "", "  \n\t", "one", "one two", "One  two", "\n".join(line(30) for _ in range(300)), "a b " * 60]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], (None, texts[6], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    return made_up_documents(spark).cache()


def linked(documents, width, num, den):
    sets = defaultdict(set)
    for r in documents:
        words = (r[1] or "").encode().lower().split()
        own = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
        sets[r[0]] |= own
    ids, group = sorted(sets, key=lambda d: (d is not None, d)), {d: d for d in sets}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and sets[b] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                    low = min(group[a], group[b], key=lambda d: (d is not None, d))
                    group[a] = group[b] = low
    return group


@pytest.mark.parametrize("width,num,den,hubs", [(3, 9, 10, 4), (5, 4, 5, 1)])
def test_near_duplicates_equal_all_pairs(spark, documents, width, num, den, hubs):
    got = near_duplicates.near_duplicate_components(documents, width, num, den, hubs=hubs).collect()
    want = linked(documents.collect(), width, num, den)
    assert len(got) == documents.count()
    assert {(r.doc_id, r.component_id) for r in got} == set(want.items())


@pytest.mark.parametrize("num,den", [(1, 2), (4, 5), (9, 10)])
def test_linked_sets_share_a_segment(num, den):
    rng, segments = np.random.default_rng(5), near_duplicates.Segments(num, den)
    for size in [1, 2, 9, 10, 11, 40, 41, 61, 200, 314, 900] * 4:
        kept = -(-num * size // den)  # the smallest subset that still links
        whole = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        spread = np.concatenate([np.sort(whole), np.sort(rng.permutation(whole)[:kept])])
        keys, owner = segments.keys(np.repeat([0, 1], [size, kept]), spread, np.array([size, kept]))
        assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_frequent_phrases_alone_make_few_candidates(spark):
    """Made-up texts that share all their sentences with many others, but are not alike as a whole."""
    rng = np.random.default_rng(6)
    sentences = [" ".join(f"w{w}" for w in rng.integers(0, 5000, 12)) for _ in range(60)]
    rows = [(i, " ".join(rng.permutation(sentences)[:20])) for i in range(300)]
    join = near_duplicates.Join(spark.createDataFrame(rows, "doc_id long, text string"), 3, 9, 10)
    assert join.candidates(join.postings(join.texts, 16), join.hubs).count() < 60  # of 44,850 pairs, nearly all with a common phrase


@pytest.mark.parametrize("steps, hot", [(1, 100_000), (5000, 100_000), (1, 2), (5000, 2)])
def test_repeated_lines_equal_all_pairs(spark, documents, steps, hot):
    seen, want = [], set()
    rows = sorted({(r[0], r[1]) for r in documents.collect()}, key=lambda r: (r[0] is not None, r[0] or 0))
    for doc, text in rows:
        for number, line in enumerate((text or "").split("\n")):
            words = frozenset(line.encode().lower().split())
            if words:
                if any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                    want.add((doc, number))
                seen.append(words)
    got = {(None if r.doc == line_dedup.NO_ID else r.doc, r.line) for r in line_dedup.repeated_lines(documents, steps, hot).collect()}
    assert got == want
    kept = line_dedup.remove_repeated_lines(documents)
    assert kept.columns == documents.columns
    assert {r[0] for r in kept.collect()} >= {34, 35, 36}  # nothing to remove from texts without words


def test_repeated_lines_go_row_by_row(spark):
    """Rows without a doc_id, or with the same one, lose their own repeated lines only."""
    line = lambda name: " ".join(f"{name}{i}" for i in range(8))
    rows = [(None, f"{line('a')}\n{line('b')}"), (None, f"{line('c')}\n{line('b')}"), (None, f"{line('d')}\n{line('e')}")]
    rows += [(4, f"{line('f')}\n{line('a')}"), (4, f"{line('g')}\n{line('h')}")]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(x for r in kept for x in r.text.split("\n")) == [line(n) for n in "abcdefgh"]
    assert len(kept) == 5


def test_one_row_per_group_of_near_duplicates_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("a")), (None, text("a") + " more"), (None, text("b")), (2, text("c"))]
    rows += [(7, text("c") + " more"), (7, text("d")), (7, text("d")), (8, text("b")), (9, None), (9, None)]
    kept = near_duplicates.keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "-")[0] for r in kept) == ["-", "-", "a", "b", "c", "d"]
    assert {(r.doc_id, r.text[0]) for r in kept if r.text} == {(None, "a"), (None, "b"), (2, "c"), (7, "d")}


def test_quality_counts_equal_plain_python(spark, documents):
    for r in quality.quality_report(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), None).collect():
        text = {d[0]: d[1] for d in documents.collect()}[r.doc_id] or ""
        words = WORDS.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.kept == (len(words) >= 50 and 2 * len(again) <= len(words))


def test_quality_model_separates_held_out_rows(spark):
    good = [(i, f"the calm river {i} runs past old towns and quiet fields " * 6) for i in range(120)]
    bad = [(i + 1000, f"$$$ win### {i} now*** click%%% &&& free>>> cash|| " * 8) for i in range(120)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id < 1000 AS int) AS quality").where("doc_id % 2 = 0")
    model = quality.train_quality_model(docs, labels)
    found = quality.quality_report(docs, model).where("doc_id % 2 = 1").collect()
    assert np.mean([(r.probability >= 0.5) == (r.doc_id < 1000) for r in found]) > 0.95


def test_mix_meets_targets(spark, documents):
    rows = mixing.mix_report(documents).collect()
    assert len(rows) == documents.count()
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r.size for r in rows)) < 1e-3
    for r in rows:
        longest = max(x.size for x in rows if x.source == r.source)
        assert abs(taken[r.source] - r.target) <= longest / 2  # documents are taken whole
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(documents.repartition(5)).collect()))
    assert mixing.mix_documents(documents).columns == documents.columns


def test_mix_copies_each_row_by_its_own_number(spark):
    rows = [(None if i % 3 else i % 9, f"s{i % 4}", f"t{i} " * (5 + i % 11)) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken, reported = Counter(), Counter()
    for r in mixing.mix_documents(documents).collect():
        taken[r.source] += len(r.text.split())
    for r in mixing.mix_report(documents).collect():
        reported[r.source] += r.taken
    assert taken == reported


def test_packing_keeps_texts_and_conflicts_apart(spark, documents):
    rows = packing.pack_documents(documents, capacity=200, per_source=2).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc in (d for d in documents.collect() if d[0] not in (None, 5)):
        own = sorted(pieces[doc[0]], key=lambda r: r.piece)
        assert (None if own[0].text is None else "".join(r.text for r in own)) == doc[1]
    for held in sequences.values():
        assert sum(r.n_words for r in held) <= 200
        assert max(Counter(r.source for r in held).values()) <= 2
        texts = [" ".join((r.text or "").lower().split()) for r in held if r.n_words]
        assert len(texts) == len(set(texts))


def test_packing_keeps_near_copies_apart(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(i, f"s{i}", text + f" end{i}") for i in range(4)] + [(None, "s", text), (None, "t", "another text")]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len({r.sequence_id for r in found if r.n_words > 2}) == 5 and len(found) == 6


def test_language_model_prefers_seen_text(spark, documents):
    rows = language_model.score_documents(documents).collect()
    assert len(rows) == documents.count()
    long = [r for r in rows if r.n_tokens > 50]
    assert all(r.score < 0 and np.isfinite(r.score) for r in rows)
    assert np.mean([r.score > r.base_score for r in long if not r.held_out]) > 0.9


@pytest.mark.parametrize("bucket_tokens", [40, language_model.TOKENS_PER_BUCKET])
def test_language_model_knows_word_order(spark, bucket_tokens):
    """Each word is as frequent in both kinds of text; only what follows two words tells them apart."""
    rng = np.random.default_rng(5)
    follows = rng.permutation(40)
    rows = []
    for i in range(300):
        words = rng.integers(0, 40, 2).tolist()
        while len(words) < 60:
            words.append(int(follows[(words[-1] + 3 * words[-2]) % 40]))
        if i % 2 and language_model.held_out(i):
            rng.shuffle(words)
        rows.append((i, " ".join(f"w{w}" for w in words)))
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), bucket_tokens=bucket_tokens).collect()
    ordered, shuffled = ([r.perplexity for r in found if r.held_out and r.doc_id % 2 == k] for k in (0, 1))
    assert len(found) == 300 and np.median(ordered) < 3 and np.median(shuffled) > 20


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=40), max_size=5))
def test_rank_codec_round_trip(lists):
    ranks = np.array([x for part in lists for x in part], np.uint32)
    control, data = token_codec.encode_ranks(ranks)
    assert (token_codec.decode_ranks(np.frombuffer(control, "u1"), np.frombuffer(data, "u1"), len(ranks)) == ranks).all()
    small = [np.array(p, np.int64) % 50_000 for p in lists]
    ids = np.concatenate(small).astype(np.int64) if small else np.zeros(0, np.int64)
    body = token_codec.pack_documents([None, *range(1, len(lists))][: len(lists)], np.array([len(p) for p in small], np.int64), ids)
    names, counts, found = token_codec.unpack_documents(body)
    assert (found == ids).all() and counts.tolist() == [len(p) for p in small]


@pytest.mark.parametrize("run", [
    near_duplicates.near_duplicate_components, line_dedup.remove_repeated_lines, mixing.mix_report, mixing.mix_documents,
    packing.pack_documents, language_model.score_documents, lambda d: quality.quality_report(d, None),
])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
