"""Session-level helpers: shared scratch locations and table loading."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and lineage cuts go there, because it is the one
    location every executor can reach. Raises if the session names none.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/barwise/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``.

    With a schema, only the declared columns are read. A declared column or
    nested field that the files lack, or hold as another type, is an error;
    Spark itself would fill a missing one with NULL.
    """
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if schema is None:
        return table
    wrong = list(schema_differences(table.schema, schema))
    if wrong:
        raise ValueError(f"table {name} does not fit its declared schema: {'; '.join(wrong)}")
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def schema_differences(found: T.DataType, declared: T.DataType, at: str = "") -> Iterator[str]:
    """What ``found`` lacks of ``declared``, field by field; more fields are fine."""
    if isinstance(found, T.StructType) and isinstance(declared, T.StructType):
        fields = {f.name: f.dataType for f in found}
        for field in declared:
            name = f"{at}.{field.name}" if at else field.name
            if field.name in fields:
                yield from schema_differences(fields[field.name], field.dataType, name)
            else:
                yield f"{name} is missing"
    elif isinstance(found, T.ArrayType) and isinstance(declared, T.ArrayType):
        yield from schema_differences(found.elementType, declared.elementType, at)
    elif found != declared:
        yield f"{at} is {found.simpleString()}, not {declared.simpleString()}"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a directory, asked of the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
