"""Result tables: versioned, atomically replaced Parquet tables in the session catalog.

Each write of a table goes to a new folder ``<root>/<name>/v=<version>``. Only after
Spark has committed every file there is the catalog entry switched to the new
folder, in one catalog operation. So:

* readers see either the old or the new table, never a half-written one;
* a run that stops part way leaves at most an orphan folder that no table points
  at, and a rerun simply writes a newer version;
* earlier versions stay readable by their folder, for audits of past runs.

The root must be a folder every executor can reach (the warehouse or the
checkpoint folder of the cluster); :func:`output_root` picks it from the session.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: How Spark reports a folder that is missing or holds no file yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def output_root(spark: SparkSession, sub: str = "daybook") -> str:
    """Shared folder for job outputs: the session's checkpoint folder, else its warehouse.

    On a cluster, one of the two must have been set: the default warehouse is a folder of the
    driver's own disk, which executors do not see.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        context = spark.sparkContext
        local = context.master == "local" or context.master.startswith("local[")
        if not local and context.getConf().get("spark.sql.warehouse.dir") is None:
            raise ValueError("set spark.checkpoint.dir or spark.sql.warehouse.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/" + sub


def read_written(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows of a folder with their partition columns, or None if nothing was ever written there.

    Any other failure to read is raised: taking it for an empty store would pass
    old rows again or forget earlier results.
    """
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Column names in the footer of a table's first Parquet file, or None if it has no file. Starts no Spark job."""
    parquet, settings = spark._jvm.org.apache.parquet.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(settings).listFiles(place, True)
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith(("_", ".")):
            reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(file, settings))
            try:
                return [field.getName() for field in reader.getFooter().getFileMetaData().getSchema().getFields()]
            finally:
                reader.close()
    return None


def read_declared(spark: SparkSession, path: str, schema: str, required: list[str]) -> DataFrame:
    """A Parquet table read with a declared schema. Raises if a required column is not stored, instead of reading NULLs."""
    stored = stored_columns(spark, path)
    missing = sorted(set(required) - set(required if stored is None else stored))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def new_version() -> str:
    """A version label that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                  version: str | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and point the catalog at it.

    Returns the folder of the new version.
    """
    spark = df.sparkSession
    version = version or new_version()
    location = f"{root.rstrip('/')}/{name}/v={version}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    table = _quote(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.catalog.createTable(name, path=location, source="parquet")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {table}")
    return location


def read_version(spark: SparkSession, location: str) -> DataFrame:
    """Read one table version by its folder."""
    return spark.read.parquet(location)
