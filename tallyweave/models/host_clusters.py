"""K-means segmentation of client hosts by request count and mean response size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, hypot

from tallyweave.operators.hosts import aggregate_size_states
from tallyweave.sources.store import Store, Table
from tallyweave.sources.tables import literal_table

CENTRES = Table("segment_centres", "segment int, log_lines double, log_bytes double")


def build_host_features(responses: DataFrame) -> DataFrame:
    """Return ``(host, log_lines, log_bytes)``. Both features are log-scaled because they span orders of magnitude."""
    states = aggregate_size_states(responses)
    return states.selectExpr(
        "host", "log1p(n) as log_lines", "log1p(greatest(total / n, 0)) as log_bytes"
    )


def fit(
    store: Store, host_features: DataFrame, num_segments: int = 4, seed: int = 1
) -> None:
    """Fit k-means and store the centres, numbered by ascending request count. Too few hosts yield fewer centres."""
    centres = []
    if not host_features.isEmpty():
        features = host_features.select(
            array_to_vector(array("log_lines", "log_bytes")).alias("features")
        )
        # The default solver fails when there are fewer points than clusters.
        model = KMeans(
            k=num_segments, maxIter=100, tol=1e-3, seed=seed, solver="row"
        ).fit(features)
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
    centre_rows = [(segment, *centre) for segment, centre in enumerate(centres)]
    store.publish(CENTRES, literal_table(store.spark, centre_rows, CENTRES.schema))


def assign_segments(store: Store, host_features: DataFrame) -> DataFrame:
    """Add a ``segment`` column with the index of the nearest stored cluster centre."""
    distances = [
        hypot(
            col("log_lines") - centre["log_lines"],
            col("log_bytes") - centre["log_bytes"],
        )
        for centre in sorted(store.read(CENTRES).collect())
    ]
    with_distances = host_features.withColumn(
        "distances", array(*distances).cast("array<double>")
    )
    nearest_segment = expr("int(array_position(distances, array_min(distances))) - 1")
    return with_distances.withColumn("segment", nearest_segment).drop("distances")
