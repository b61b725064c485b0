"""Dense text embeddings trained on the chunk corpus with latent semantic analysis (LSA).

A token's vector is its row in the leading singular vectors of the TF-IDF matrix, computed by subspace
iteration (Halko, Martinsson and Tropp, 2011). Each iteration is one pass over the corpus. Feature hashing maps
tokens to a fixed number of buckets, which bounds the size of the model and partial sums without dropping tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    transform,
)

from storelens.functions.text import tokens
from storelens.functions.vectors import (
    SparseTermMatrix,
    to_list_array,
    to_matrix,
    normalize_rows,
    vector_sum,
)
from storelens.operators.frames import materialize
from storelens.operators.joins import balanced_join
from storelens.operators.matching import top_k_matches, vector_cosine
from storelens.plans.search.exact import DEFAULT_TOP_K, DISPLAY_COLUMNS
from storelens.plans.search.feed import get_live_chunks
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

MODEL = "embedding_model"
VECTORS = "learned_vectors"
SEARCH_MODEL = "search_model"
SEARCH_WORDS = "search_words"
SEARCH_VECTORS = "search_vectors"

LEARNED_EMBEDDING_DIM = 32
NUM_HASH_BUCKETS = 2**16

_SPARE_DIRECTIONS, _ITERATIONS = 8, 2
_TOKEN_CHAR_PATTERN = r"[\p{L}\p{N}]"


class EmbeddingModel(NamedTuple):
    """LSA model in which hash bucket ``vocabulary[i]`` has vector ``directions[i]`` and IDF weight ``rarity[i]``."""

    vocabulary: pa.Array
    rarity: np.ndarray
    directions: np.ndarray

    @classmethod
    def train(
        cls, df: DataFrame, text_col: str, dim: int = LEARNED_EMBEDDING_DIM
    ) -> EmbeddingModel:
        """Train on deduplicated texts, so boilerplate repeated across files counts only once."""
        corpus_df = materialize(
            df.select(text_col).distinct().select(_slots(text_col).alias("tokens"))
        )
        num_docs = corpus_df.count()
        doc_freqs = (
            corpus_df.select(explode(array_distinct("tokens")).alias("token"))
            .groupBy("token")
            .count()
            .toArrow()
            .sort_by("token")
        )
        idf = np.log((num_docs + 1) / doc_freqs["count"].to_numpy())
        initial_basis = np.random.default_rng(0).normal(
            size=(len(doc_freqs), dim + _SPARE_DIRECTIONS)
        )
        model = cls(doc_freqs["token"].combine_chunks(), idf, initial_basis)
        for _ in range(_ITERATIONS if len(doc_freqs) else 0):
            basis, _, _ = np.linalg.svd(
                model._through_corpus(corpus_df), full_matrices=False
            )
            model = model._replace(directions=basis)
        components = model.directions[:, :dim]
        return model._replace(
            directions=np.pad(components, ((0, 0), (0, dim - components.shape[1])))
        )

    @classmethod
    def load(cls, workspace: Workspace, table_name: str = MODEL) -> EmbeddingModel:
        table = workspace.read(table_name).toArrow().sort_by("token")
        directions = (
            to_matrix(table["direction"])
            if len(table)
            else np.empty((0, LEARNED_EMBEDDING_DIM))
        )
        return cls(
            table["token"].combine_chunks(), table["rarity"].to_numpy(), directions
        )

    def save(self, workspace: Workspace, table_name: str = MODEL) -> None:
        table = pa.table(
            {
                "token": self.vocabulary,
                "rarity": self.rarity,
                "direction": to_list_array(self.directions),
            }
        )
        workspace.replace(
            table_name,
            workspace.spark.createDataFrame(table).coalesce(1),
            "The learned vector of each slot.",
        )

    def embed(self, text_col: Column | str) -> Column:
        """Embed text as a unit vector. Texts with no known hash bucket all get the same fallback vector."""

        def project(token_lists: pa.Array) -> pa.Array:
            tfidf = self._weigh(token_lists)
            vectors = _sparse_dense_matmul(
                tfidf.row, tfidf.term, tfidf.weight, self.directions, tfidf.height
            )
            vectors[~vectors.any(axis=1), -1] = 1
            return to_list_array(normalize_rows(vectors).astype(np.float32))

        return arrow_udf(project, "array<float>")(_slots(text_col))

    def _weigh(self, token_lists: pa.Array) -> SparseTermMatrix:
        """Return a batch's TF-IDF matrix. Vocabulary order keeps a text's sums bit-identical across batches."""
        counts = SparseTermMatrix.of(token_lists).within(self.vocabulary)
        return counts._replace(
            weight=(1 + np.log(counts.weight)) * self.rarity[counts.term]
        ).unit()

    def _through_corpus(self, corpus_df: DataFrame) -> np.ndarray:
        """Compute ``A.T @ A @ directions`` without materializing the corpus TF-IDF matrix ``A``."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(self.directions)
            for batch in batches:
                tfidf = self._weigh(batch["tokens"])
                projected = _sparse_dense_matmul(
                    tfidf.row, tfidf.term, tfidf.weight, self.directions, tfidf.height
                )
                total += _sparse_dense_matmul(
                    tfidf.term, tfidf.row, tfidf.weight, projected, len(total)
                )
            yield pa.record_batch(
                [np.arange(len(total)), to_list_array(total)], ["term", "total"]
            ).filter(total.any(axis=1))

        term_sums = (
            corpus_df.mapInArrow(sum_partition, "term bigint, total array<double>")
            .groupBy("term")
            .agg(vector_sum("total", self.directions.shape[1]).alias("total"))
            .toArrow()
        )
        product = np.zeros_like(self.directions)
        product[term_sums["term"].to_numpy()] = to_matrix(term_sums["total"])
        return product


def learn_chunk_embeddings(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Train an embedding model on the current chunks, then save the model and each chunk's embedding."""
    workspace = workspace or Workspace.scratch(spark)
    chunks_df = get_live_chunks(
        read_table(spark, source, "chunk_changes"), "chunk_to_retrieve"
    )
    tokenizable_df = materialize(
        chunks_df.filter(col("chunk_to_retrieve").rlike(_TOKEN_CHAR_PATTERN))
    )
    EmbeddingModel.train(tokenizable_df, "chunk_to_retrieve").save(workspace)
    vectors_df = tokenizable_df.select(
        "chunk_id",
        EmbeddingModel.load(workspace).embed("chunk_to_retrieve").alias("vector"),
    )
    return workspace.replace(VECTORS, vectors_df, "The learned vector of each chunk.")


def search_learned_embeddings(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Train and save a model and embeddings for the current chunks, then run a semantic search for each question.

    Out-of-vocabulary query tokens are ignored, and a question with no known tokens returns no hits.
    """
    workspace = workspace or Workspace.scratch(spark)
    chunks_df = get_live_chunks(
        read_table(spark, source, "chunk_changes"), "chunk_to_embed", *DISPLAY_COLUMNS
    )
    tokenizable_df = materialize(
        chunks_df.filter(col("chunk_to_embed").rlike(_TOKEN_CHAR_PATTERN))
    )
    EmbeddingModel.train(tokenizable_df, "chunk_to_embed").save(workspace, SEARCH_MODEL)
    model = EmbeddingModel.load(workspace, SEARCH_MODEL)
    vectors_df = tokenizable_df.select(
        "chunk_id",
        *DISPLAY_COLUMNS,
        model.embed("chunk_to_embed").alias("chunk_vector"),
    )
    vectors_df = workspace.replace(
        SEARCH_VECTORS, vectors_df, "The learned vector of each chunk's text to embed."
    )
    vocabulary_df = tokenizable_df.select(
        explode(tokens("chunk_to_embed")).alias("word")
    ).distinct()
    vocabulary_df = workspace.replace(
        SEARCH_WORDS, vocabulary_df, "The words that the search model was learned from."
    )

    questions_df = read_table(spark, source, "eval_questions")
    query_tokens_df = questions_df.select(
        "question_id", explode(tokens("query_text")).alias("word")
    )
    known_tokens_df = (
        balanced_join(query_tokens_df, vocabulary_df, ["word"])
        .groupBy("question_id")
        .agg(collect_list("word").alias("words"))
    )
    queries_df = materialize(
        known_tokens_df.select(
            "question_id", model.embed(array_join("words", " ")).alias("features")
        )
    )
    hits_df = top_k_matches(
        queries_df,
        vectors_df.withColumn("features", col("chunk_vector")),
        vector_cosine,
        k,
    )
    return hits_df.join(queries_df, "question_id").selectExpr(
        "question_id",
        "hit_rank",
        "chunk_id",
        *DISPLAY_COLUMNS,
        "score",
        "features AS question_vector",
        "chunk_vector",
    )


def _slots(text_col: Column | str) -> Column:
    return transform(
        tokens(text_col), lambda token: pmod(F.hash(token), lit(NUM_HASH_BUCKETS))
    )


def _sparse_dense_matmul(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix by a dense matrix, one output column at a time to save memory."""
    sums = [
        np.bincount(row_indices, values * column[col_indices], num_rows)
        for column in np.ascontiguousarray(dense.T)
    ]
    return np.column_stack(sums).astype(np.float64, copy=False)
