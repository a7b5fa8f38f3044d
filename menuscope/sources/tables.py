"""Reading and writing the project's tables as Parquet.

A table named ``NAME`` lives at ``{root}/NAME.parquet``, either one file or a
folder. Reads always declare the schema, so a malformed file fails fast instead
of silently changing types, and Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    History tables may be folders of committed batches (``batch_id=...``
    sub-folders); only the declared columns are returned.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def overwrite_table(df: DataFrame, root: str, name: str) -> None:
    """Replace table ``name`` as a whole with ``df`` (a full mart rebuild)."""
    df.write.mode("overwrite").parquet(table_path(root, name))


def read_back(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table this package wrote, keeping the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))
