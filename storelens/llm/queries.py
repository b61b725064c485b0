"""Queries that run each operator with its default parameters on a directory of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    expr,
    length,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from storelens.functions.expressions import evaluate_once
from storelens.llm.chat import format_windows, extract_targets, parse_turns
from storelens.llm.decontamination import flag_contaminated
from storelens.llm.divergence import audit_sources
from storelens.llm.jaccard import cluster_near_duplicates
from storelens.llm.language_id import fit_language_models, identify_languages
from storelens.llm.licenses import scan_licenses
from storelens.llm.line_templates import drop_boilerplate
from storelens.llm.lm_scoring import score_documents
from storelens.llm.manifest import Manifest
from storelens.llm.packing import pack_documents
from storelens.llm.quality import fit_log_ratios, evaluate_quality
from storelens.llm.quality_classifier import classify_quality
from storelens.llm.repeats import remove_repeated_substrings
from storelens.llm.tables import read_corpus_table, read_trusted_ids


def get_default_tokenizer_path() -> str:
    """Return the path of the vocabulary used for packing, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is similar enough to the trusted documents to keep."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    return evaluate_quality(
        documents, fit_log_ratios(documents, read_trusted_ids(spark, corpus_dir))
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, even with word substitutions."""
    return flag_contaminated(
        read_corpus_table(spark, corpus_dir, "documents"),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, corpus_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    return drop_boilerplate(
        read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    held_out = _in_test_fold(4)
    predicted = identify_languages(
        documents, fit_language_models(documents.filter(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(read_corpus_table(spark, corpus_dir, "documents"))


def removed_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return how much of each document lies in repeated 200-byte substrings, and a digest of the remaining bytes."""
    return remove_repeated_substrings(
        read_corpus_table(spark, corpus_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return pack_documents(
        read_corpus_table(spark, corpus_dir, "documents"), get_default_tokenizer_path()
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute digests of each conversation's turns and loss target text, parsed back from its formatted windows."""
    windows = format_windows(conversations)
    new_turns = F.filter(
        parse_turns(col("text")), lambda _, index: index >= col("n_repeated")
    )
    parsed = windows.select(
        "conv_id",
        "first_turn",
        expr("first_turn = 0 AND is_last").alias("whole"),
        length("text").alias("formatted_chars"),
        concat_ws("", extract_targets(col("text"), col("loss_spans"))).alias("learned"),
        evaluate_once(new_turns).alias("turns"),
    )
    transcript = expr(
        r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')))"
    )

    # A digest needs the full text. Hash single-window conversations first, so only multi-window text is shuffled.
    def aggregate_digest(text: Column) -> Column:
        part = when(col("whole"), sha2(text, 256)).otherwise(text)
        joined = concat_ws(
            "",
            sort_array(collect_list(struct("first_turn", part.alias("part"))))["part"],
        )
        return when(col("whole"), joined).otherwise(sha2(joined, 256))

    digests = parsed.groupBy("conv_id", "whole").agg(
        F.sum(size("turns")).alias("n_turns"),
        aggregate_digest(transcript).alias("turns_sha256"),
        F.sum(length("learned")).alias("loss_chars"),
        aggregate_digest(col("learned")).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        count("*").alias("n_windows"),
    )
    return digests.drop("whole")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's language model probability, with a seventh of the documents held out from training."""
    return score_documents(
        read_corpus_table(spark, corpus_dir, "documents"), _in_test_fold(7)
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a third of the labels held out from training."""
    held_out = _in_test_fold(3, fold=1)
    trusted = (
        read_corpus_table(spark, corpus_dir, "labels")
        .filter(~held_out)
        .filter("quality = 1")
    )
    scores, _ = classify_quality(
        read_corpus_table(spark, corpus_dir, "documents"), trusted
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_divergence(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each source's lexical divergence from other sources in its language, and its overrepresented terms."""
    return audit_sources(read_corpus_table(spark, corpus_dir, "documents"))


def audit_copy(documents: DataFrame, copy: DataFrame) -> DataFrame:
    """Build a manifest and return each document's entry, its proof digest and whether it is unchanged in ``copy``."""
    proof_digest = "sha2(concat_ws('', transform(proof, step -> step.before || step.after)), 256) AS proof_sha256"
    results = Manifest.build(documents).verify(copy)
    return results.selectExpr(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def _in_test_fold(num_folds: int, fold: int = 2) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold
