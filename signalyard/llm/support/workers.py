"""Session setup for operators that run Python code on executors."""

from pyspark.sql import SparkSession

from signalyard.session import get_missing_conf, configure_session, ship_library

# A task's intermediate arrays take about 20 times the memory of the input text batch.
_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size unless it is already configured, and ship the library to the executors."""
    for key, value in get_missing_conf(configure_session(spark), _BATCH_CONF).items():
        spark.conf.set(key, value)
    ship_library(spark)
    return spark
