"""Usage profiles: clusters of Spark applications with similar executor utilization."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.session import truncate_lineage
from signalyard.sessions.resources import UTILIZATION_MEASURES, disk_percent
from signalyard.sources.raw import read_samples
from signalyard.storage.store import Store
from signalyard.storage.tables import Table

RESOURCES = ("cpu", "memory", "disk")
USAGE_PROFILES = Table(
    "usage_profiles",
    "cluster_id int, applications bigint, mean_cpu double, mean_memory double, mean_disk double",
    time_column=None,
)


def compute_application_utilization(samples: DataFrame) -> DataFrame:
    """Compute mean CPU, memory and disk percentages per application, over executor readings that have all three."""
    executors = samples.select("application_id", F.inline("executors")).select(
        "application_id",
        F.col("cpu_usage_percent").alias("cpu"),
        F.col("memory_usage_percent").alias("memory"),
        disk_percent().alias("disk"),
    )
    # Spark sorts NaN above infinity, so this filter excludes both.
    valid_readings = executors.where(
        " AND ".join(f"abs({name}) < double('inf')" for name in RESOURCES)
    )
    return valid_readings.groupBy("application_id").agg(
        *(F.avg(name).alias(f"avg_{name}") for name in RESOURCES)
    )


def usage_profile_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, profiles: int = 4
) -> DataFrame:
    """Cluster applications into usage profiles with k-means to guide pool sizing.

    Features are not scaled, since all are percentages. Each cluster's centroid and size are saved.
    """
    utilization = truncate_lineage(
        compute_application_utilization(
            read_samples(spark, data_dir, *UTILIZATION_MEASURES)
        )
    )
    features = utilization.withColumn(
        "features", array_to_vector(F.array(*(f"avg_{name}" for name in RESOURCES)))
    )
    # Spark's k-means fails unless there are at least two distinct points.
    if utilization.drop("application_id").distinct().limit(2).count() < 2:
        clustered = utilization.withColumn("cluster_id", F.lit(0))
    else:
        k_means = KMeans(
            k=profiles, seed=1, maxIter=50, tol=0.01, predictionCol="cluster_id"
        )
        clustered = k_means.fit(features).transform(features)

    mean_exprs = (F.avg(f"avg_{name}").alias(f"mean_{name}") for name in RESOURCES)
    clusters = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("applications"), *mean_exprs
    )
    saved_clusters = Store(spark, store_dir).replace(USAGE_PROFILES, clusters)
    squared_distance = " + ".join(
        f"pow(avg_{name} - mean_{name}, 2)" for name in RESOURCES
    )
    # Safe to broadcast: there is only one row per profile.
    return clustered.join(F.broadcast(saved_clusters), "cluster_id").selectExpr(
        *utilization.columns,
        "cluster_id",
        f"sqrt({squared_distance}) AS centre_distance",
    )
