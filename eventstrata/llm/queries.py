"""The operators applied to whole tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventstrata.llm import (
    language_model,
    license_scan,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    quality,
    token_alignment,
    tokens,
    vector_search,
    warc,
)
from eventstrata.session import new_run_dir
from eventstrata.sources.tables import read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the quality rules, with a classifier trained on ``labels``."""
    documents = read_table(spark, tables_dir, "documents")
    model = quality.train_quality_model(documents, read_table(spark, tables_dir, "labels"))
    return quality.quality_report(documents, model)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files of a public byte-level tokenizer and read them back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    folder = new_run_dir(spark, "tokens")
    files = tokens.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer)
    return tokens.read_token_files(files, folder)


def line_dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def ngram_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of 3-word shingles are at least nine tenths alike."""
    return near_duplicates.near_duplicate_components(read_table(spark, tables_dir, "documents"), width=3, num=9, den=10)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def vector_top_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten closest vectors of every hundredth one, by exact inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def warc_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and merge their indexes into capture histories."""
    folder = new_run_dir(spark, "warc")
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.capture_histories(archives, folder)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of them."""
    return language_model.score_documents(read_table(spark, tables_dir, "documents"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens that a byte-level and a sentence-piece tokenizer make of every document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_pairs = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), byte_pairs, pieces)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
