"""Topic modelling by probabilistic latent semantic analysis (PLSA) of per-file word counts.

A topic is a distribution over words, and a file is a mixture of topics. Both are stored as tables and updated
alternately by expectation maximisation (EM), so the vocabulary may be of any size. Random initialisation tends
to merge subjects and leave topics empty, so the model is initialised from clusters of files that share words.

No words are filtered out. Counts are weighted by inverse document frequency (IDF), so that words common to all
files do not dominate the topics.

The counts are cached in blocks of files. Each iteration sends a word's parameters to the blocks that contain it,
then aggregates their partial sums.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    ln,
    posexplode,
)

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.models.embedding import (
    centred_unit_vectors,
    array_from_template,
    random_vectors,
)
from tallyweave.operators.blocks import Block, BlockMatrix, to_list_array, block_matrix
from tallyweave.operators.grouping import get_parallelism, top_k_per_group
from tallyweave.sources.scratch import LoopScratch, materialize, materialize_with_count
from tallyweave.sources.store import Store, Table

WORD_TOPICS = Table("word_topics", "word string, probabilities array<double>")
FILE_MIXTURES = Table("file_mixtures", "file_id bigint, mixture array<double>")
TOPIC_WORDS = Table(
    "topic_words", "topic int, place bigint, word string, probability double"
)

TOPICS = 8
# EM has converged when an iteration improves the mean log-likelihood per occurrence by less than this.
TOLERANCE = 0.005
DIMENSIONS = 32
EMBEDDING_STEPS = 2
# Additive smoothing applied to each expected word-topic count.
SMOOTHING = 0.1

_MESSAGE_SCHEMA = (
    "column string, block bigint, rarity double, weight double, said array<float>"
)
# A block's estimates for either a word (keyed by column) or a file (keyed by row).
_ESTIMATES_SCHEMA = "column string, block bigint, rarity double, expected array<double>, row bigint, length double, likelihood double"


def fit(
    store: Store,
    counts: DataFrame,
    topics: int = TOPICS,
    seed: int = 1,
    *,
    tolerance: float = TOLERANCE,
    smoothing: float = SMOOTHING,
    dimensions: int = DIMENSIONS,
    embedding_steps: int = EMBEDDING_STEPS,
) -> None:
    """Fit the model on ``(file_id, word, n)`` and store the topics, file mixtures and top words per topic.

    The number of iterations needed to reach ``tolerance`` is saved as ``steps`` in the store's progress.
    ``dimensions`` and ``embedding_steps`` only affect the file embeddings used for the initial clustering.
    """
    counts, n_counts = materialize_with_count(
        counts.select("file_id", "word", "n").filter("file_id is not null")
    )
    store.clear()
    steps = 0
    if n_counts:
        files, n_files = materialize_with_count(counts.select("file_id").distinct())
        with block_matrix(
            counts.withColumn("file_id", col("file_id").cast("bigint")), n_counts
        ) as matrix:
            # Normalised IDF: 1 for a word in a single file, close to 0 for a word in every file.
            idf = ln((n_files + 1) / col("n_rows")) / ln(lit(n_files + 1))
            words = materialize(matrix.routes().withColumn("rarity", idf))
            initial_mixtures = _init_mixtures_from_clusters(
                _embed_files(matrix, files, words, dimensions, embedding_steps),
                topics,
                seed,
            )
            mixtures, word_topics, steps = _run_em(
                matrix, initial_mixtures, words, topics, smoothing, tolerance
            )
        store.replace(FILE_MIXTURES, mixtures)
        store.replace(
            TOPIC_WORDS, _top_topic_words(store.replace(WORD_TOPICS, word_topics))
        )
    store.commit(topics=topics, steps=steps)


def get_topic_distributions(store: Store, files: DataFrame) -> DataFrame:
    """Return ``(file_id, topic, share)`` for every file and topic. Files without words get a uniform distribution."""
    topics = store.progress["topics"]
    mixture = coalesce("mixture", array_repeat(lit(1 / topics), topics))
    file_mixtures = files.join(store.read(FILE_MIXTURES), "file_id", "left")
    return file_mixtures.select("file_id", posexplode(mixture).alias("topic", "share"))


def _embed_files(
    matrix: BlockMatrix, files: DataFrame, words: DataFrame, dimensions: int, steps: int
) -> DataFrame:
    """Return ``(node, vector)`` embeddings by repeatedly averaging random vectors over files that share words."""
    shared_words = words.filter("n_rows > 1").selectExpr(
        "column", "blocks", "rarity", "rarity / (n_rows - 1) as weight"
    )
    word_aggs = [
        collect_list("block").alias("blocks"),
        *(F.max(name).alias(name) for name in ("rarity", "weight")),
        array_from_template("float(sum(said[{axis}]))", dimensions).alias("said"),
    ]
    vectors = random_vectors(files, dimensions)
    for _ in range(steps):
        file_vectors = vectors.selectExpr("bigint(node) as row", "vector")
        word_sums = matrix.apply(
            _aggregate_word_vectors, _MESSAGE_SCHEMA, file_vectors, shared_words
        )
        word_sums = materialize(
            _repartition_partial_sums(word_sums, matrix, "column")
            .groupBy("column")
            .agg(*word_aggs)
        )
        averaged = matrix.apply(
            _aggregate_file_vectors,
            "node bigint, vector array<double>",
            file_vectors,
            word_sums,
        )
        vectors = centred_unit_vectors(
            files.toDF("node").join(averaged, "node", "left"), dimensions
        )
    return vectors


def _aggregate_word_vectors(block: Block) -> pa.Table:
    """For each shared word, sum the vectors of the block's files that contain it."""
    sums = np.array(
        [
            block.column_sums(axis[block.row_at])
            for axis in _vectors_to_matrix(block.rows["vector"])
        ],
        np.float32,
    )
    words = block.columns
    word_data = {
        "column": words["column"],
        "block": np.full(len(words), block.number),
        "rarity": words["rarity"],
    }
    return pa.table(
        word_data | {"weight": words["weight"], "said": _matrix_to_vectors(sums)}
    ).filter(pc.is_valid(words["weight"]))


def _aggregate_file_vectors(block: Block) -> pa.Table:
    """For each file, compute the weighted mean vector of the other files that share its words."""
    file_vectors = _vectors_to_matrix(block.rows["vector"])
    weights = block.columns["weight"].fill_null(0).to_numpy()[block.column_at]
    word_sums = _vectors_to_matrix(block.columns["said"], len(file_vectors))
    file_sums = np.array(
        [block.row_sums(weights * axis[block.column_at]) for axis in word_sums]
    )
    n_words = 1 + block.row_sums(
        block.columns["rarity"].fill_null(0).to_numpy()[block.column_at]
    )
    # Subtract each file's own contribution, otherwise rare words would dominate.
    return pa.table(
        {
            "node": block.rows["row"],
            "vector": _matrix_to_vectors(
                (file_sums - block.row_sums(weights) * file_vectors) / n_words
            ),
        }
    )


def _init_mixtures_from_clusters(
    vectors: DataFrame, topics: int, seed: int
) -> DataFrame:
    """Return initial ``(row, mixture)`` rows with most of the weight on each file's k-means cluster."""
    points = vectors.select(
        expr("bigint(node) as row"), array_to_vector("vector").alias("features")
    )
    # The default solver fails when there are fewer points than clusters.
    clustered = (
        KMeans(k=topics, seed=seed, tol=0.01, solver="row")
        .fit(points)
        .transform(points)
    )
    mixture = array_from_template(
        f"if(prediction = {{axis}}, 0.9D, 0) + 0.1D / {topics}", topics
    )
    return materialize(clustered.select("row", mixture.alias("mixture")))


def _run_em(
    matrix: BlockMatrix,
    mixtures: DataFrame,
    words: DataFrame,
    topics: int,
    smoothing: float,
    tolerance: float,
) -> tuple[DataFrame, DataFrame, int]:
    """Run EM to convergence and return ``(file_id, mixture)``, ``(word, probabilities)`` and the iteration count."""
    agg_exprs = [
        collect_list("block").alias("blocks"),
        array_from_template("sum(expected[{axis}])", topics).alias("expected"),
        *(F.max(name).alias(name) for name in ("rarity", "length", "likelihood")),
    ]
    # The final mixtures correspond to the previous iteration's topics, so two iterations stay materialized.
    words = words.drop("n_rows")
    likelihood = -math.inf
    scratches = (LoopScratch(), LoopScratch())
    for step in count():
        estimates = _repartition_partial_sums(
            matrix.apply(_run_em_step, _ESTIMATES_SCHEMA, mixtures, words),
            matrix,
            "column",
            "row",
        )
        aggregated, metrics = scratches[step % 2].materialize(
            estimates.groupBy("column", "row").agg(*agg_exprs),
            sizes=array_from_template(
                f"sum(if(length is null, expected[{{axis}}] + {smoothing}D, 0))", topics
            ),
            likelihood=F.sum("likelihood") / F.sum("length"),
        )
        mixtures = aggregated.filter("length is not null").selectExpr(
            "row", "expected as mixture"
        )
        if step:
            if metrics["likelihood"] < likelihood + tolerance:
                return (
                    mixtures.toDF("file_id", "mixture"),
                    words.selectExpr("column as word", "probabilities"),
                    step,
                )
            likelihood = metrics["likelihood"]
        normalised = (
            (get("expected", topic) + smoothing) / size
            for topic, size in enumerate(metrics["sizes"])
        )
        probabilities = array(*normalised).alias("probabilities")
        words = aggregated.filter("length is null").select(
            "column", "blocks", "rarity", probabilities
        )


def _run_em_step(block: Block) -> pa.Table:
    """Update each file's mixture, then use the new mixtures to compute the block's ``expected`` word-topic counts.

    File rows also include the weighted ``length`` and the log ``likelihood`` under the previous mixture. Before any
    topics exist, mixtures are left unchanged and every word is allocated to topics by its file's mixture.
    """
    files, words, mixtures = (
        block.rows,
        block.columns,
        _vectors_to_matrix(block.rows["mixture"]),
    )
    weighted_counts = block.values * words["rarity"].to_numpy()[block.column_at]
    length = block.row_sums(weighted_counts)
    likelihood = np.zeros(len(files))
    if "probabilities" in words.column_names:
        probabilities = _vectors_to_matrix(words["probabilities"])
        word_probs = _word_probabilities(block, mixtures, probabilities)
        likelihood, scaled = (
            block.row_sums(weighted_counts * np.log(word_probs)),
            weighted_counts / word_probs,
        )
        mixtures = (
            mixtures
            * [
                block.row_sums(scaled * topic[block.column_at])
                for topic in probabilities
            ]
            / length
        )
        scaled = weighted_counts / _word_probabilities(block, mixtures, probabilities)
    else:
        probabilities, scaled = 1.0, weighted_counts
    expected = probabilities * np.array(
        [block.column_sums(scaled * topic[block.row_at]) for topic in mixtures]
    )
    word_data = {
        "column": words["column"],
        "block": np.full(len(words), block.number),
        "rarity": words["rarity"],
    }
    file_data = {"row": files["row"], "length": length, "likelihood": likelihood}
    tables = [
        word_data | {"expected": _matrix_to_vectors(expected)},
        file_data | {"expected": _matrix_to_vectors(mixtures)},
    ]
    return pa.concat_tables(map(pa.table, tables), promote_options="default")


def _word_probabilities(
    block: Block, mixtures: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Return P(word | file) for each entry in the block."""
    return sum(
        weight[block.row_at] * topic[block.column_at]
        for weight, topic in zip(mixtures, probabilities)
    )


def _repartition_partial_sums(
    df: DataFrame, matrix: BlockMatrix, *keys: str
) -> DataFrame:
    """Repartition per-block partial sums by ``keys``, into at least as many partitions as there are blocks."""
    return df.repartition(
        max(matrix.n_blocks, get_parallelism(df, 4 * matrix.n_blocks)), *keys
    )


def _vectors_to_matrix(
    vectors: pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """Convert vectors to a matrix with one row per dimension. Null vectors require ``dimensions`` and become zeros."""
    values = pc.list_flatten(vectors).to_numpy()
    dimensions = dimensions or len(vectors[0])
    matrix = np.zeros((dimensions, len(vectors)), values.dtype)
    matrix[:, pc.is_valid(vectors).to_numpy()] = values.reshape(-1, dimensions).T
    return matrix


def _matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.T.ravel(), len(matrix))


def _top_topic_words(word_topics: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per topic, favouring those that are likely in that topic and unlikely in others."""
    total = evaluate_once(expr("aggregate(probabilities, 0D, (total, p) -> total + p)"))
    with_total = word_topics.withColumn("total", total)
    entries = with_total.select(
        "*", posexplode("probabilities").alias("topic", "probability")
    )
    return top_k_per_group(
        entries,
        ["topic"],
        [expr("probability * probability / total").desc(), "word"],
        k,
    )
