"""Quality rules for documents: fixed thresholds on simple counts and on a trained classifier.

``text_statistics`` counts words, symbols, repeated lines and repeated phrases. The classifier is
a logistic regression over hashed words and hashed character 3-grams (windows of UTF-8 bytes),
trained on labelled documents and calibrated on a fifth of them that the training leaves out.
Both run over whole texts in Arrow batches; scoring needs no shuffle.

A null or empty text has no words and therefore fails the rules. Without labels of both kinds
there is no classifier, and the counts alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.llm.columns import numbered, pick, position
from eventstrata.llm.words import BASE, Block, blocks, line_spans, mix, per_text, span_hashes, windows

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
BITS = 17
TRAIN_ROWS = 6000

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


#: Weights of the hashed features, then slope and intercept that turn their sum into a logit.
QualityModel = tuple[np.ndarray, float, float]


def text_statistics(block: Block) -> dict[str, np.ndarray]:
    """The five counts of each text of a block."""
    n = block.n_texts
    data, n_words = block.data, np.diff(block.offsets)
    spaces = np.isin(data, np.frombuffer(b"\t\n\x0b\x0c\r ", np.uint8))
    begins_char = (data & 0xC0) != 0x80
    symbols = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))

    starts, ends, texts = line_spans(block)
    first = np.searchsorted(block.starts, starts)
    worded = np.searchsorted(block.starts, ends) > first
    starts, ends, texts = starts[worded], ends[worded], texts[worded]
    with np.errstate(over="ignore"):
        lines = mix(span_hashes(data, starts, ends) + texts.astype(np.uint64) * np.uint64(BASE))
        _, kept = np.unique(lines, return_index=True)
        repeated_lines = np.bincount(texts, minlength=n) - np.bincount(texts[kept], minlength=n)

        owner = block.text_of_word()
        phrases = windows(block.hashes, 3)
        phrases = phrases + owner[: len(phrases)].astype(np.uint64) * np.uint64(BASE)
    inside = np.flatnonzero(owner[: len(phrases)] == owner[2:])
    _, which, count = np.unique(phrases[inside], return_inverse=True, return_counts=True)
    again = inside[count[which] > 1]
    covered = np.zeros(len(owner), np.bool_)
    for k in range(3):
        covered[again + k] = True
    return {
        "n_words": n_words,
        "word_chars": per_text((begins_char & ~spaces).view(np.int8), block.cuts),
        "n_symbols": per_text(symbols.view(np.int8), block.cuts),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
    }


def feature_ids(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every word, and of every byte that begins a character 3-gram (-1 for the others)."""
    words = (block.hashes >> np.uint64(64 - BITS)).astype(np.int64)
    grams = np.full(len(block.data), -1, np.int64)
    if len(block.data) > 2:
        a, b, c = (block.data[k : len(block.data) - 2 + k].astype(np.uint32) for k in range(3))
        grams[:-2] = ((a << 16 | b << 8 | c) * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    for k in (1, 2):
        grams[np.maximum(block.cuts[1:] - k, 0)[block.cuts[1:] >= k]] = -1
    return words, grams


def raw_scores(block: Block, weights: np.ndarray) -> np.ndarray:
    """Mean weight of a text's words plus mean weight of its 3-grams."""
    words, grams = feature_ids(block)
    of_words = per_text(weights[words], block.offsets) / np.maximum(np.diff(block.offsets), 1)
    table = np.append(weights[1 << BITS :], 0.0)  # the last entry answers -1
    of_grams = per_text(table[grams], block.cuts) / np.maximum(np.diff(block.cuts) - 2, 1)
    return of_words + of_grams


def feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts as sparse feature shares: (good, fold, ids, values)."""
    for batch in batches:
        ids, values = [], []
        for block in blocks(batch.column("text"), lower=False):
            words, grams = feature_ids(block)
            for i in range(block.n_texts):
                w = words[block.offsets[i] : block.offsets[i + 1]]
                g = grams[block.cuts[i] : block.cuts[i + 1]]
                wi, wc = np.unique(w, return_counts=True)
                gi, gc = np.unique(g[g >= 0], return_counts=True)
                ids.append(np.concatenate([wi, gi + (1 << BITS)]).astype(np.int32).tobytes())
                values.append(np.concatenate([wc / max(len(w), 1), gc / max(len(g) - 2, 1)]).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), batch.column("fold"), pa.array(ids, pa.binary()), pa.array(values, pa.binary())],
            names=["good", "fold", "ids", "values"],
        )


def descend(rows: np.ndarray, ids: np.ndarray, values: np.ndarray, good: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; both classes weigh the same."""
    n = len(good)
    share = np.where(good > 0, 0.5 / max(good.sum(), 1), 0.5 / max(n - good.sum(), 1))
    weights = np.zeros(2 << BITS)
    ahead, bias, bias_ahead = weights.copy(), 0.0, 0.0
    largest = np.bincount(rows, values.astype(np.float64) ** 2, n).max(initial=1e-9)
    rate = 4 / (largest + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * ahead[ids], n) + bias_ahead
        slope = share * (1 / (1 + np.exp(-margin)) - good)
        new = ahead - rate * (np.bincount(ids, values * slope[rows], len(weights)) + 1e-5 * ahead)
        new_bias = bias_ahead - rate * slope.sum()
        push = (step - 1) / (step + 2)
        ahead, bias_ahead = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return weights


def calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities of ``good``, by Newton's method."""
    scale = scores.std() or 1.0
    x = np.stack([(scores - scores.mean()) / scale, np.ones(len(scores))], 1)
    want = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hess = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(hess, x.T @ (p - want) + 1e-3 * beta)
    return float(beta[0] / scale), float(beta[1] - beta[0] * scores.mean() / scale)


def train_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> QualityModel | None:
    """Train on the labelled documents: all of them up to ``max_rows``, beyond that a random choice.

    Labels need ``doc_id`` and ``quality`` (0 or 1; others are left out). Returns None when
    either kind is missing. Only the chosen rows' hashed features reach the driver.
    """
    known = pick(labels, "doc_id", "quality").where("quality IN (0, 1)").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = (
        pick(documents, "doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most max_rows rows of two numbers
        .select(F.col("quality").cast("int").alias("good"), F.expr("CAST(pmod(xxhash64(doc_id, 1), 5) AS INT)").alias("fold"), "text")
    )
    found = texts.mapInArrow(feature_rows, "good int, fold int, ids binary, values binary").collect()
    found.sort(key=lambda r: (r.fold, r.good, bytes(r.ids), bytes(r["values"])))  # the same model whatever the task order
    if len({r.good for r in found}) < 2:
        return None
    good, fold = np.array([r.good for r in found], float), np.array([r.fold for r in found])
    ids = [np.frombuffer(r.ids, np.int32) for r in found]
    values = [np.frombuffer(r["values"], np.float32) for r in found]
    train = np.flatnonzero(fold > 0)
    held = np.flatnonzero(fold == 0)
    if len(set(good[train])) < 2 or len(set(good[held])) < 2:
        train = held = np.arange(len(found))
    weights = descend(
        np.repeat(np.arange(len(train)), [len(ids[i]) for i in train]),
        np.concatenate([ids[i] for i in train]),
        np.concatenate([values[i] for i in train]),
        good[train],
    )
    scores = np.array([float(values[i] @ weights[ids[i]]) for i in held])
    return (weights, *calibrate(scores, good[held]))


def verdicts(texts: pa.Array, model: QualityModel | None, min_probability: float) -> dict[str, np.ndarray]:
    """Counts, probability and verdict of every text of a batch."""
    parts = []
    for block in blocks(texts, lower=False):
        out = text_statistics(block)
        out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
            100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"]
        )
        if model is None:
            out["probability"] = np.ones(block.n_texts)
        else:
            weights, slope, intercept = model
            out["probability"] = 1 / (1 + np.exp(-(raw_scores(block, weights) * slope + intercept)))
        out["kept"] = ~out["base_failed"] & (out["probability"] >= min_probability)
        parts.append(out)
    names = (*STATISTICS, "base_failed", "probability", "kept")
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in names}


def quality_report(documents: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, probability and kept."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def report(batches):
        for batch in batches:
            found = verdicts(batch.column("text"), shared.value, min_probability)
            arrays = [batch.column("doc_id")]
            arrays += [pa.array(found[k].astype(np.int64)) for k in STATISTICS]
            arrays += [pa.array(found["base_failed"].astype(bool)), pa.array(found["probability"].astype(float)), pa.array(found["kept"].astype(bool))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", *STATISTICS, "base_failed", "probability", "kept"])

    picked = pick(documents, "doc_id", "text")
    counts = ", ".join(f"{k} long" for k in STATISTICS)
    id_type = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(report, f"doc_id {id_type}, {counts}, base_failed boolean, probability double, kept boolean")


def keep_good_documents(documents: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = position(documents, "text")

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(verdicts(batch.column(at), shared.value, min_probability)["kept"].astype(bool)))

    plain = numbered(documents)
    return plain.mapInArrow(keep, plain.schema).toDF(*documents.columns)
