"""Compute spectral embeddings in which documents with co-occurring words are close together.

The embeddings are the leading singular vectors of the degree-normalized document-term matrix
(Dhillon, "Co-clustering documents and words", 2001). No words are dropped: they are mapped to
columns by feature hashing and weighted by inverse square root frequency. The singular vectors
are computed by subspace iteration, where each pass multiplies the matrix by a few vectors.

Between passes those vectors are stored with one row per word, and each row is shuffled to the
document blocks that contain the word. Only the final components are collected and broadcast.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.snapshot import materialize

WORD_COLUMNS = 2**18
BLOCK_WORDS = 500_000

_PASSES = 10
# Iterating on extra vectors speeds up convergence of the leading ones.
_OVERSAMPLING = 3
# Maximum number of documents sharing a word that can be co-located without skewing a block.
_RARE_WORD_TEXTS = 1_000
_VECTOR_SCHEMA = "word long, vector array<double>"


def embed_texts(
    docs_df: DataFrame,
    dimensions: int,
    num_features: int = WORD_COLUMNS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add an L2-normalized ``features`` embedding. Every row must have non-empty ``words``.

    Each task processes one block of documents at a time, totaling about ``block_words`` words.
    """
    hashed = F.transform(
        "words", lambda word: F.pmod(F.xxhash64(word), F.lit(num_features))
    )
    docs_df = materialize(docs_df.withColumn("columns", hashed))
    counts_df = (
        docs_df.select(F.explode("columns").alias("column")).groupBy("column").count()
    )
    distinct_hashes, frequencies = _collect_sorted_arrays(counts_df)
    if not len(distinct_hashes):
        return docs_df.withColumn("features", array_to_vector("columns")).drop(
            "columns"
        )
    spark = docs_df.sparkSession
    broadcast = spark.sparkContext.broadcast
    vocabulary = broadcast((distinct_hashes, frequencies**-0.5))
    vocab_size = len(distinct_hashes)
    block_count = 1 + int(frequencies.sum()) // block_words

    # These functions are nested so they are pickled by value and executors need not import them.
    def to_sparse_entries(
        columns: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (document, word, weight) COO entries, with weights summing to 1 per document."""
        vocab_hashes, idf = vocabulary.value
        doc_idx = columns.value_parent_indices().to_numpy()
        encoded = columns.flatten().dictionary_encode()
        word_idx = np.searchsorted(vocab_hashes, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        return (
            doc_idx,
            word_idx,
            idf[word_idx] / np.bincount(doc_idx, idf[word_idx])[doc_idx],
        )

    @F.arrow_udf("long")
    def get_rarest_word_hash(columns: pa.Array) -> pa.Array:
        """Return the hash of each document's rarest word, or null if that word is too frequent."""
        vocab_hashes, idf = vocabulary.value
        doc_idx, word_idx, weights = to_sparse_entries(columns)
        rarest_idx = word_idx[
            np.lexsort((-weights, doc_idx))[np.diff(doc_idx, prepend=-1) > 0]
        ]
        return pa.array(
            vocab_hashes[rarest_idx], mask=idf[rarest_idx] < _RARE_WORD_TEXTS**-0.5
        )

    # Co-locate documents that share a rare word, so most word vectors are shuffled to few blocks.
    block_key = F.coalesce(get_rarest_word_hash("columns"), F.xxhash64("columns"))
    blocks_df = docs_df.select(
        F.pmod(F.xxhash64(block_key), F.lit(block_count)).alias("block"), "columns"
    )
    blocks_df = blocks_df.repartition(block_count, "block").sortWithinPartitions(
        "block"
    )
    empty_df = spark.createDataFrame([], f"{_VECTOR_SCHEMA}, blocks array<long>").limit(
        0
    )

    def multiply_gram_matrix(
        operand_fn: Callable[..., np.ndarray],
        width: int,
        previous_df: DataFrame = empty_df,
    ) -> DataFrame:
        """Compute ``A.T @ A @ X`` for document-term matrix A, where X has ``width`` columns.

        ``operand_fn`` builds rows of X from word ids and their vectors in ``previous_df``. The
        result has each ``word``, its new ``vector``, and the ``blocks`` that contain it.
        """

        def multiply_block(
            key: tuple[pa.Scalar, ...], block: pa.Table, word_vectors: pa.Table
        ) -> pa.Table:
            doc_idx, word_idx, weights = to_sparse_entries(
                block["columns"].combine_chunks()
            )
            in_block = np.bincount(word_idx) > 0
            word_ids, word_idx = (
                np.flatnonzero(in_block),
                (np.cumsum(in_block) - 1)[word_idx],
            )
            vectors = (
                word_vectors.sort_by("word")["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
            )
            sums = [
                np.bincount(
                    word_idx,
                    weights * np.bincount(doc_idx, weights * values[word_idx])[doc_idx],
                )
                for values in operand_fn(
                    word_ids, vectors.reshape(len(word_ids), -1)
                ).T.copy()
            ]
            offsets = np.arange(len(word_ids) + 1, dtype=np.int32) * width
            vector = pa.ListArray.from_arrays(offsets, np.transpose(sums).ravel())
            return pa.table(
                {
                    "word": word_ids,
                    "vector": vector,
                    "block": pa.repeat(*key, len(word_ids)),
                }
            )

        block_vectors = previous_df.select(
            F.explode("blocks").alias("block"), "word", "vector"
        )
        block_vectors = block_vectors.repartition(block_count, "block").groupBy("block")
        partials = blocks_df.groupBy("block").cogroup(block_vectors)
        partials = partials.applyInArrow(
            multiply_block, f"{_VECTOR_SCHEMA}, block long"
        ).groupBy("word")
        sum_exprs = ", ".join(f"sum(vector[{n}])" for n in range(width))
        vector_sum = F.expr(f"array({sum_exprs})").alias("vector")
        return materialize(
            partials.agg(vector_sum, F.collect_list("block").alias("blocks"))
        )

    try:
        # Cache the partitioned, sorted blocks to avoid reshuffling the documents on each pass.
        blocks_df.persist().count()
        degrees = multiply_gram_matrix(
            lambda word_ids, _: np.ones((len(word_ids), 1)), 1
        )
        _, degrees = _collect_sorted_arrays(degrees.select("word", F.col("vector")[0]))
        # Regularize by the mean degree so a few documents with unique words don't form a component.
        scale = broadcast((degrees + degrees.mean())[:, None] ** -0.5)

        def init_random_basis(word_ids: np.ndarray, _: np.ndarray) -> np.ndarray:
            basis = np.random.default_rng(0).normal(
                size=(vocab_size, _OVERSAMPLING * dimensions)
            )
            return scale.value[word_ids] * basis[word_ids]

        def scale_by_degree(word_ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
            return scale.value[word_ids] * vectors

        def apply_transform(
            transform: np.ndarray, word_ids: np.ndarray, vectors: np.ndarray
        ) -> np.ndarray:
            return scale_by_degree(
                word_ids, scale_by_degree(word_ids, vectors) @ transform
            )

        product_df = multiply_gram_matrix(init_random_basis, _OVERSAMPLING * dimensions)
        transform = _compute_svd_transform(product_df, scale_by_degree)
        for _ in range(_PASSES - 1):
            product_df = multiply_gram_matrix(
                partial(apply_transform, transform), transform.shape[1], product_df
            )
            transform = _compute_svd_transform(product_df, scale_by_degree)
    finally:
        blocks_df.unpersist()

    @F.arrow_udf("array<double>")
    def embed_words(word_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().reshape(len(word_ids), -1)
        return pa.array(
            list(apply_transform(transform[:, :dimensions], word_ids.to_numpy(), rows))
        )

    _, word_embeddings = _collect_sorted_arrays(
        product_df.select("word", embed_words("word", "vector"))
    )
    components = broadcast(np.stack(word_embeddings, axis=1))

    @F.arrow_udf("array<double>")
    def embed_docs(columns: pa.Array) -> pa.Array:
        doc_idx, word_idx, weights = to_sparse_entries(columns)
        embeddings = np.transpose(
            [np.bincount(doc_idx, weights * row[word_idx]) for row in components.value]
        )
        embeddings /= np.maximum(
            np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-300
        )
        # Round away floating-point differences caused by summation order across tasks.
        return pa.array(list(embeddings.round(3)))

    return docs_df.withColumn("features", array_to_vector(embed_docs("columns"))).drop(
        "columns"
    )


def _compute_svd_transform(
    vectors_df: DataFrame, scale_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Return the small matrix that maps rows scaled by ``scale_fn`` to left singular vectors.

    Each task reduces its rows to the R factor of their QR decomposition, which has the same
    singular values. The leading rows are passed through unreduced because they determine the
    signs of the result, making the signs independent of how the other rows are partitioned.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows, r_factors = [], []
        for batch in batches:
            word_ids = batch["word"].to_numpy()
            rows = scale_fn(
                word_ids,
                batch["vector"].flatten().to_numpy().reshape(len(word_ids), -1),
            )
            is_leading = word_ids < rows.shape[1]
            output_rows += zip(word_ids[is_leading], rows[is_leading])
            r_factors = [
                np.linalg.qr(np.vstack([*r_factors, rows[~is_leading]]), mode="r")
            ]
        output_rows += [(-1, row) for r_factor in r_factors for row in r_factor]
        if output_rows:
            yield pa.record_batch(
                [*map(list, zip(*output_rows))], names=["word", "vector"]
            )

    word_ids, rows = _collect_sorted_arrays(
        vectors_df.select("word", "vector").mapInArrow(reduce_partition, _VECTOR_SCHEMA)
    )
    rows = np.stack(rows)
    reduced = np.vstack(
        [rows[word_ids >= 0], np.linalg.qr(rows[word_ids < 0], mode="r")]
    )
    _, singular_values, vt = np.linalg.svd(reduced, full_matrices=False)
    # Zero out components whose singular values are only floating-point noise.
    return vt.T / np.where(
        singular_values > 1e-12 * singular_values[0], singular_values, np.inf
    )


def _collect_sorted_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect a two-column DataFrame as NumPy arrays, sorted by the first column."""
    return [column.to_numpy() for column in df.toArrow().sort_by(df.columns[0]).columns]
