"""Link documents whose sets of word n-grams have a Jaccard similarity of at least num/den.

Words are lower-cased (A-Z) and split at ASCII white space. A document's set holds its distinct
n-grams, or the whole word sequence when it has fewer than n words. A document without words has
an empty set and links with nothing.

The join is exact. A document's set is cut into segments by a hash of its n-grams, more of them than
the n-grams that two linked sets of its size can differ in. So linked documents have a segment in
common, while others hardly ever do, however frequent their n-grams are. Documents that share a segment
are compared exactly, unless sizes or signatures rule a link out. Documents with equal sets are linked
by a key of the set, and a batch lists only the first of them. A segment that more than ``HUBS``
documents list brings each together with the first ``HUBS``; where this leaves components apart, links
between them are then searched without that limit.

Segments need enough n-grams each to tell documents apart. Below a similarity of about two thirds many
are empty, and ever more documents meet.

``doc_id`` is an integer. In the components, null ids count as one document before all others, and
so do repeated ones: their sets are joined up by id. ``keep_one_per_component`` decides row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.columns import pick, position
from eventstrata.llm.components import smallest_reachable
from eventstrata.llm.row_keys import keyed, repeats
from eventstrata.llm.sets import NO_ID, SLOT_BITS, pack, slot_bitmap, unpack_all
from eventstrata.llm.words import BASE, Block, blocks, mix, windows

HUBS = 4
SIGNATURE_WORDS = 16
SEGMENTS_PER_BUCKET = 1_000_000
ROWS_COMPARED = 500
POSTING = ("<u4", "<i8", "<i4")  # segment, doc, set size
LABELS = ("<i8", "(4,)<i8")  # component so far, short signature


def grams(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block's texts and the text of each."""
    owner, n = block.text_of_word(), np.diff(block.offsets)
    full = windows(block.hashes, width)
    inside = owner[: len(full)] == owner[width - 1 :] if len(full) else np.zeros(0, np.bool_)
    short = np.flatnonzero((n > 0) & (n < width))
    with np.errstate(over="ignore"):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            longer = n[short] > k
            whole[longer] = whole[longer] * np.uint64(BASE) + block.hashes[block.offsets[short[longer]] + k]
        whole = mix(whole + n[short].astype(np.uint64))
    return np.concatenate([full[inside], whole]), np.concatenate([owner[: len(full)][inside], short])


def distinct_grams(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in the order of a hash, the text of each, and the hash."""
    tokens, owner = grams(block, width)
    with np.errstate(over="ignore"):
        spread = mix(tokens * np.uint64(BASE))
    bits = np.uint64(max(int(block.n_texts).bit_length(), 1))
    by = np.argsort(owner.astype(np.uint64) << (np.uint64(64) - bits) | spread >> bits)
    tokens, owner, spread = tokens[by], owner[by], spread[by]
    new = np.ones(len(by), np.bool_)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return tokens[new], owner[new], spread[new]


class Segments:
    """How many segments sets are cut into, by ranges of sizes.

    Linked sets fall into one range or into neighbouring ones. Each set is cut as its own range asks,
    and also as the one below if it can have a link there.
    """

    def __init__(self, num: int, den: int):
        first, self.num, self.den = [1], num, den
        while first[-1] < 1 << 31:
            first.append(max(first[-1] * 3 // 2 + 1, (first[-1] - 1) * den // num + 1))
        self.first = np.array(first)
        most = self.first[1:] - 1
        self.apart = (den - num) * (most + most * den // num) // (num + den)
        self.number = np.array([self.enough(size, apart) for size, apart in zip(first, self.apart.tolist())])

    @staticmethod
    def enough(size: int, apart: int) -> int:
        """The least number of which more than ``apart`` hold an n-gram in nearly all sets of the size."""
        number = np.unique(np.linspace(apart + 1, 2 * apart + 1, 100).astype(np.int64))
        empty = number * np.exp(-size / number)
        good = np.flatnonzero(empty + 3 * np.sqrt(empty) < number - apart)
        return int(number[good[0]]) if len(good) else apart + 1

    def keys(self, owner: np.ndarray, spread: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each segment's n-grams and its owner, from the result of ``distinct_grams``.

        Empty segments are left out, but not of sets with so few others that none may be shared.
        """
        own = np.searchsorted(self.first, size, "right") - 1
        out = []
        for scheme, fits in ((own, size > 0), (own - 1, (own > 0) & (self.den * (self.first[own] - 1) >= self.num * size))):
            inside = fits[owner]
            hashes, whose = spread[inside], owner[inside]
            number = self.number[scheme]
            segment = ((hashes >> np.uint64(32)) * number[whose].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            begin = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (whose[1:] != whose[:-1]))[: len(segment)])
            with np.errstate(over="ignore"):
                sums = np.add.reduceat(mix(hashes + np.uint64(1)), begin) if len(begin) else np.zeros(0, np.uint64)
            whose, segment = whose[begin], segment[begin]
            sparse = np.flatnonzero(fits & (np.bincount(whose, minlength=len(size)) <= self.apart[scheme]))
            if len(sparse):
                offset = np.full(len(size), -1)
                offset[sparse] = np.cumsum(number[sparse]) - number[sparse]
                empty = np.ones(number[sparse].sum(), np.bool_)
                known = offset[whose] >= 0
                empty[offset[whose[known]] + segment[known]] = False
                at = np.flatnonzero(empty)
                more = np.repeat(sparse, number[sparse])[at]
                whose, segment, sums = np.append(whose, more), np.append(segment, at - offset[more]), np.append(sums, np.zeros(len(at), np.uint64))
            with np.errstate(over="ignore"):
                out.append((mix(sums + mix(scheme[whose].astype(np.uint64) << np.uint64(32) | segment.astype(np.uint64))), whose))
        return np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])


def set_keys(tokens: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size of each owner's set and two independent hashes of it."""
    size = np.bincount(owner, minlength=n)
    full = np.flatnonzero(size)
    begin = (np.cumsum(size) - size)[full]
    one, two = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    if len(full):
        with np.errstate(over="ignore"):
            one[full] = np.add.reduceat(mix(tokens * np.uint64(BASE)), begin)
            two[full] = np.add.reduceat(mix(tokens + np.uint64(BASE)), begin)
    return size, one, two


def signatures(tokens: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """1024 bits per set, each the parity of the tokens that fall on it.

    Two sets differ in at least as many tokens as their signatures differ in bits.
    """
    bit = (tokens * np.uint64(BASE)) >> np.uint64(54)
    odd = np.bincount(owner * 1024 + bit.astype(np.int64), minlength=n * 1024).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view("<i8").reshape(n, SIGNATURE_WORDS)


def batch_ids(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch.column("doc_id").cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)


class Join:
    """One similarity join: documents with (doc_id, text), n-gram width and threshold."""

    def __init__(self, documents: DataFrame, width: int, num: int, den: int, hubs: int = HUBS):
        self.texts = pick(documents, "doc_id", "text")
        self.width, self.num, self.den, self.hubs = width, num, den, hubs
        self.share = documents.sparkSession.sparkContext.broadcast

    def summaries(self) -> DataFrame:
        """Per document its set's size, two keys of the set and its signature."""
        width = self.width

        def summarise(batches):
            for batch in batches:
                ids = batch_ids(batch)
                for block in blocks(batch.column("text")):
                    tokens, owner, _ = distinct_grams(block, width)
                    size, one, two = set_keys(tokens, owner, block.n_texts)
                    signs = signatures(tokens, owner, block.n_texts)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(signs) + 1, dtype=np.int32) * SIGNATURE_WORDS), pa.array(signs.reshape(-1)))
                    columns = [ids[block.first : block.first + block.n_texts], size, one.view(np.int64), two.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], names=["doc", "n_shingles", "one", "two", "signature"])

        return self.texts.mapInArrow(summarise, "doc long, n_shingles long, one long, two long, signature array<long>")

    def postings(self, texts: DataFrame, buckets: int) -> DataFrame:
        """Per batch and bucket of segments: the documents that list them, but only one of equal sets.

        ``texts`` may carry the ``component`` found so far, which then goes along with a short signature.
        """
        width, segments, labelled = self.width, Segments(self.num, self.den), "component" in texts.columns

        def post(batches):
            for batch in batches:
                ids, parts, keys, signs = batch_ids(batch), [], [], []
                for block in blocks(batch.column("text")):
                    tokens, owner, spread = distinct_grams(block, width)
                    key = np.stack(set_keys(tokens, owner, block.n_texts), 1).astype(np.uint64)
                    found, whose = segments.keys(owner, spread, key[:, 0].astype(np.int64))
                    parts.append((found, (whose + block.first).astype(np.int32)))
                    keys.append(key)
                    if labelled:
                        signs.append(np.bitwise_xor.reduce(signatures(tokens, owner, block.n_texts).reshape(-1, 4, 4), 1))
                if not keys:
                    continue
                key = np.concatenate(keys)
                by = np.lexsort((ids, *key.T))
                use = np.ones(len(ids), np.bool_)
                use[by[1:]] = (key[by[1:]] != key[by[:-1]]).any(1)
                found, item = (np.concatenate([p[i] for p in parts]) for i in range(2))
                found, item = found[use[item]], item[use[item]]
                columns = [ids, key[:, 0].astype("<i4")]
                if labelled:
                    columns += [batch.column("component").to_numpy(zero_copy_only=False), np.concatenate(signs)]
                bucket = ((found >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                by = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[by], np.arange(buckets + 1))
                rows = [(int(b), by[cuts[b] : cuts[b + 1]]) for b in np.flatnonzero(np.diff(cuts))]
                data = [pack(found[i].astype("<u4"), *[c[item[i]] for c in columns]) for _, i in rows]
                yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int32()), pa.array(data, pa.binary())], names=["bucket", "postings"])

        return texts.mapInArrow(post, "bucket int, postings binary")

    def candidates(self, postings: DataFrame, hubs: int | None) -> DataFrame:
        """Pairs that share a segment, as (doc, other_doc, crowded), ``doc`` the larger.

        With ``hubs``, a segment listed by more than ``hubs`` + 1 documents also gives each of them
        together with the first, as a row with ``crowded`` set.
        """
        num, den = self.num, self.den
        kinds = POSTING if hubs is not None else POSTING + LABELS

        def find(table: pa.Table) -> pa.Table:
            return shared_segments(unpack_all(table["postings"].to_pylist(), kinds), num, den, hubs)

        return postings.groupBy("bucket").applyInArrow(find, "doc long, other_doc long, crowded boolean").distinct()

    def likely(self, pairs: DataFrame, documents: DataFrame) -> DataFrame:
        """The pairs whose sizes and signatures leave a match possible."""
        for name in ("doc", "other_doc"):
            of = documents.selectExpr(f"doc AS {name}_id", f"n_shingles AS {name}_size", f"signature AS {name}_signature")
            pairs = pairs.join(of, pairs[name] == of[f"{name}_id"])
        both = "(doc_size + other_doc_size)"
        apart = "aggregate(zip_with(doc_signature, other_doc_signature, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)"
        need = f"ceil({self.num} * {both} / {self.num + self.den})"
        return pairs.where(f"{both} - {apart} >= 2 * {need}").select("doc", "other_doc").distinct()

    def connect(self, pairs: DataFrame, known: DataFrame, copies: DataFrame, documents: DataFrame, settled: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Components (node, component) after adding matching pairs to the ``known`` ones; all pairs settled.

        A document's copies are left to the first of them. Each document is compared with the
        smallest candidate first, and with others only where that leaves components apart. No
        pair is compared twice, nor any that an earlier search has ``settled``.
        """
        first = copies.selectExpr("a AS copy", "b AS original")
        pairs = pairs.where("doc <> other_doc")
        for name in ("doc", "other_doc"):
            pairs = pairs.join(first, pairs[name] == first.copy, "left").withColumn(name, F.coalesce("original", name)).drop("copy", "original")
        pairs = pairs.where("doc <> other_doc").selectExpr("greatest(doc, other_doc) AS doc", "least(doc, other_doc) AS other_doc").distinct()
        if settled is not None:
            pairs = pairs.join(settled, ["doc", "other_doc"], "left_anti")
        pairs = self.likely(pairs, documents).checkpoint()
        star = pairs.groupBy("doc").agg(F.min("other_doc").alias("other_doc"))
        labels = smallest_reachable(self.links(star).union(known))
        settled, pairs = pairs, pairs.join(star, ["doc", "other_doc"], "left_anti")
        for name in ("doc", "other_doc"):
            of = labels.selectExpr(f"node AS {name}_node", f"component AS {name}_component")
            pairs = pairs.join(of, pairs[name] == of[f"{name}_node"], "left")
        apart = pairs.where("coalesce(doc_component, doc) <> coalesce(other_doc_component, other_doc)").select("doc", "other_doc").checkpoint()
        return labels if apart.isEmpty() else smallest_reachable(self.links(apart).union(labels)), settled

    def links(self, pairs: DataFrame) -> DataFrame:
        """The candidate pairs that match exactly, as (a, b)."""
        width, num, den = self.width, self.num, self.den

        def sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            parts = [(tokens, owner + block.first) for block in blocks(texts) for tokens, owner, _ in [distinct_grams(block, width)]]
            return tuple(np.concatenate([p[i] for p in parts]) for i in range(2))

        def compare(batches):
            for batch in batches:
                for start in range(0, len(batch), ROWS_COMPARED):
                    part = batch.slice(start, ROWS_COMPARED)
                    (mine, owner), (others, other_owner) = sets(part.column("text")), sets(part.column("other_text"))
                    tokens, whose = np.append(mine, others), np.append(owner, other_owner)
                    by = np.lexsort((tokens, whose))
                    same = (tokens[by[1:]] == tokens[by[:-1]]) & (whose[by[1:]] == whose[by[:-1]])
                    shared = np.bincount(whose[by[1:]][same], minlength=len(part))
                    union = np.bincount(whose, minlength=len(part)) - shared
                    yield part.select(["a", "b"]).filter(pa.array((den * shared >= num * union) & (union > 0)))

        chosen = self.only(pairs.select(F.explode(F.array("doc", "other_doc")).alias("doc")))
        texts = chosen.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
        both = pairs.join(texts, pairs.doc == texts.id).select("doc", "other_doc", "text")
        others = texts.withColumnRenamed("text", "other_text")
        both = both.join(others, both.other_doc == others.id).selectExpr("doc AS a", "other_doc AS b", "text", "other_text")
        return both.mapInArrow(compare, "a long, b long")

    def only(self, docs: DataFrame) -> DataFrame:
        """The texts of the listed documents, and of few others."""
        wanted = self.share(slot_bitmap(docs.select((F.pmod("doc", F.lit(1 << SLOT_BITS)) + 1).alias("slot")), "slot"))

        def keep(batches):
            for batch in batches:
                yield batch.filter(pa.array(wanted.value[np.mod(batch_ids(batch), 1 << SLOT_BITS) + 1]))

        return self.texts.mapInArrow(keep, self.texts.schema)

    def components(self) -> DataFrame:
        """One row per document: doc, n_shingles, component."""
        documents = self.summaries().checkpoint()
        keys = ["n_shingles", "one", "two"]
        firsts = documents.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
        copies = documents.join(firsts, keys).selectExpr("doc AS a", "b").distinct().checkpoint()
        n_grams = documents.agg(F.sum("n_shingles")).first()[0] or 0
        buckets = max(16, 2 * n_grams * (self.den - self.num) // self.den // SEGMENTS_PER_BUCKET)
        found = self.candidates(self.postings(self.texts, buckets), self.hubs).checkpoint()
        labels, settled = self.connect(found.where("NOT crowded").drop("crowded"), copies, copies, documents)
        crowded = self.unlinked(found.where("crowded").drop("crowded"), labels).checkpoint()
        if not crowded.isEmpty():
            texts = self.only(crowded).withColumn("doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))).join(crowded, "doc")
            rest = self.candidates(self.postings(texts.select("doc_id", "text", "component"), buckets), None)
            labels, _ = self.connect(rest.drop("crowded"), labels, copies, documents, settled)
        return documents.join(labels, documents.doc == labels.node, "left").selectExpr("doc", "n_shingles", "coalesce(component, doc) AS component")

    def unlinked(self, crowded: DataFrame, labels: DataFrame) -> DataFrame:
        """The documents (doc, component) of crowded segments that hold more than one component."""
        for name in ("doc", "other_doc"):
            of = labels.selectExpr(f"node AS {name}_node", f"component AS {name}_component")
            crowded = crowded.join(of, crowded[name] == of[f"{name}_node"], "left").withColumn(f"{name}_component", F.coalesce(f"{name}_component", name))
        crowded = crowded.select("doc", "doc_component", "other_doc", "other_doc_component").checkpoint()
        open_ = crowded.where("doc_component <> other_doc_component").select("other_doc").distinct()
        members = crowded.join(open_, "other_doc", "left_semi")
        return members.selectExpr("inline(array(struct(doc, doc_component AS component), struct(other_doc AS doc, other_doc_component AS component)))").distinct()


def shared_segments(postings: list[np.ndarray], num: int, den: int, hubs: int | None) -> pa.Table:
    """Pairs of documents of different components that list the same segment and have fitting sizes.

    With ``hubs``, every document meets the first so many of a list, and those of longer lists also
    come as ``crowded`` with the first. Without, a list's largest component meets only the documents
    outside it, which leaves nothing to do where all are linked already.
    """
    gram, doc, size, *labels = postings
    component = labels[0] if labels else doc
    major = np.zeros(len(gram), np.bool_)
    if hubs is None and len(gram):
        by = np.lexsort((component, gram))
        edge = np.append(True, (gram[by[1:]] != gram[by[:-1]]) | (component[by[1:]] != component[by[:-1]]))
        run = np.cumsum(edge) - 1
        count = np.bincount(run)
        first_gram = gram[by[edge]]
        order = np.lexsort((count, first_gram))
        largest = np.zeros(len(count), np.bool_)
        largest[order[np.append(first_gram[order[1:]] != first_gram[order[:-1]], True)]] = True
        major[by] = largest[run]
    by = np.lexsort((doc, major, gram))
    again = np.append(gram[by[1:]] == gram[by[:-1]], False)[: len(by)]
    by = by[again | np.append(False, again[:-1])[: len(by)]]  # most segments are listed once
    gram, doc, size, component, major = gram[by], doc[by], size[by].astype(np.int64), component[by], major[by]
    new = np.append(True, gram[1:] != gram[:-1])[: len(gram)]
    which = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    rank = np.arange(len(gram)) - first[which]
    length = np.bincount(which)
    steps = np.bincount(which, ~major).astype(np.int64) if hubs is None else np.minimum(length, hubs)
    limit = np.minimum(rank, steps[which])
    y, step, pairs = np.flatnonzero(limit > 0), 0, []
    while len(y):
        x = first[which[y]] + step
        good = (component[x] != component[y]) & (doc[x] != doc[y]) & (den * np.minimum(size[x], size[y]) >= num * np.maximum(size[x], size[y]))
        x, near = x[good], y[good]
        if labels:
            both, sign = size[x] + size[near], labels[1]
            apart = np.bitwise_count(sign[by[x]] ^ sign[by[near]]).sum(1, dtype=np.int64)
            possible = both - apart >= 2 * -(-num * both // (num + den))
            x, near = x[possible], near[possible]
        pairs.append(np.stack([np.maximum(doc[near], doc[x]), np.minimum(doc[near], doc[x]), np.zeros(len(x), np.int64)], 1))
        step += 1
        y = y[limit[y] > step]
    if hubs is not None:
        y = np.flatnonzero((length > hubs + 1)[which] & (rank > 0))
        pairs.append(np.stack([doc[y], doc[first[which[y]]], np.ones(len(y), np.int64)], 1))
    rows = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 3), np.int64)
    return pa.table({"doc": rows[:, 0], "other_doc": rows[:, 1], "crowded": rows[:, 2] == 1})


def near_duplicate_components(documents: DataFrame, width: int = 5, num: int = 4, den: int = 5, hubs: int = HUBS) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest linked doc_id."""
    found = Join(documents, width, num, den, hubs).components()
    return found.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif("component", F.lit(NO_ID)).alias("component_id"))


def keep_one_per_component(documents: DataFrame, width: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest doc_id.

    Null ids are smallest, and rows that share an id are ordered by a hash of their texts. Of rows
    with equal doc_id and text one stays. Documents without words all stay.
    """
    plain, text = keyed(documents), F.col(f"_{position(documents, 'text')}")
    found = near_duplicate_components(plain.select(F.col("key").alias("doc_id"), text.alias("text")), width, num, den)
    extra = found.where("NOT doc_id <=> component_id").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("extra")).distinct()
    kept = plain.join(extra, F.col("key") == F.col("extra"), "left_anti")
    if repeats(plain, "key"):
        worded = F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        kept = kept.where(worded).dropDuplicates(["key"]).union(kept.where(~worded))
    return kept.drop("key").toDF(*documents.columns)
