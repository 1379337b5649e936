"""Clusters client behaviour into modes such as crawling, failing and idling using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import clock, record
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize, scratch_folder
from crawlsight.sources.stored_table import publish

SHARE_FEATURES = ("api_share", "failed_share", "repo_share", "debug_share")

_SEEDS = range(5)
# K-means converges when centres move less than this fraction of the data's standard deviation.
_CONVERGENCE_TOLERANCE = 0.003


def build_hourly_features(records: DataFrame) -> DataFrame:
    """Compute ``SHARE_FEATURES`` for each client and clock hour."""
    conditions = (
        record.in_stage(),
        record.is_api_failure(),
        record.repo() != "",
        record.has_level("DEBUG"),
    )
    hour = clock.period_start("logged_at", clock.HOUR).alias("hour_start")
    return records.groupBy("download_id", hour).agg(
        *(
            (F.count_if(condition) / F.count("*")).alias(name)
            for name, condition in zip(SHARE_FEATURES, conditions)
        )
    )


def fit_centres(hourly_features: DataFrame, k: int) -> list[list[float]]:
    """Fit k-means and return ``k`` cluster centres, or fewer if there are too few distinct points.

    The centres are sorted so that cluster labels are stable across runs.
    """
    (total_stddev,) = hourly_features.agg(
        F.sqrt(sum(map(F.var_pop, SHARE_FEATURES)))
    ).first()
    if total_stddev is None:
        return []
    feature_vectors = hourly_features.select(
        array_to_vector(F.array(*SHARE_FEATURES)).alias("features")
    )
    # Spark's block solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=k, solver="row", maxIter=100, tol=_CONVERGENCE_TOLERANCE * total_stddev
    )
    # An initialization can produce an empty cluster. If so, retry with the next seed.
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(feature_vectors)
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
        if all(model.summary.clusterSizes[: len(centres)]):
            break
    return centres


def label_modes(records: DataFrame, centres_dir: str, k: int) -> DataFrame:
    """Assign a ``cluster`` to each client-hour and write the centres to ``centres_dir``."""
    hourly_features = materialize(build_hourly_features(records))
    centres = fit_centres(hourly_features, k)
    schema = ", ".join(["cluster int", *(f"{name} double" for name in SHARE_FEATURES)])
    rows = [(label, *centre) for label, centre in enumerate(centres)]
    publish(records.sparkSession.createDataFrame(rows, schema), centres_dir)
    return hourly_features.withColumn("cluster", _nearest_centre(centres))


def cluster_client_hours(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Return the activity features and behaviour cluster for each client and hour."""
    return label_modes(
        tables.log_records(spark, data_dir), scratch_folder(spark, "centres"), k
    )


def _nearest_centre(centres: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(name) - coordinate) ** 2
                for name, coordinate in zip(SHARE_FEATURES, centre)
            )
            for centre in centres
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
