"""Build a Spark session with the settings the jobs are tuned for. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
CODEGEN_MAX_FIELDS_SETTING = "spark.sql.codegen.maxFields"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Wide plans regenerate their explain output at every AQE stage, and compile to hundreds of classes.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The per-card aggregation buffer exceeds Spark's default whole-stage codegen limit of 100 fields.
    CODEGEN_MAX_FIELDS_SETTING: "160",
    # Without this, a task buffers and sorts all its rows before writing them to a partitioned table.
    MAX_FILE_WRITERS_SETTING: "3",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_default_setting(spark: SparkSession, name: str) -> None:
    """Apply one of the ``DEFAULT_SPARK_SETTINGS`` for the rest of the session, unless it is already set."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, DEFAULT_SPARK_SETTINGS[name])


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("patronage").config(
        map={**DEFAULT_SPARK_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        _SHUFFLE_PARTITIONS_SETTING
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, sc.defaultParallelism)
    return spark
