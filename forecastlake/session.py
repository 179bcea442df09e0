"""SparkSession setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session for non-interactive jobs. The library also works with any other session."""
    defaults = {
        "spark.app.name": "forecastlake",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Capturing the Python call site costs several JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs run the same steps for every day or batch, so cache the generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Isolation gives each stream its own class loader, which prevents reusing compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="forecastlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory, grouped by Spark application ID."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_folder(spark)}/forecastlake/{app_id}/{label}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer over `checkpoint` for large, partially read results."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune downstream operators."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
