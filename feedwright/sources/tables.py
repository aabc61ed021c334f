"""Reading the raw tables of a data folder and publishing result tables.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reading goes through ``spark.read.parquet`` so that column pruning and filter
pushdown reach the scan; nothing here collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class SchemaConflict(ValueError):
    """A column would change its type between two versions of a table."""


def merged_columns(old: StructType | None, new: DataFrame) -> DataFrame:
    """Align ``new`` with an older schema: old-only columns are added as typed nulls.

    A column present in both with a different type is rejected, because
    readers of the table would see one column change meaning.
    """
    if old is None:
        return new
    new_types = {f.name: f.dataType for f in new.schema.fields}
    extra = []
    for f in old.fields:
        if f.name in new_types:
            if new_types[f.name] != f.dataType:
                raise SchemaConflict(
                    f"column {f.name!r} is {f.dataType.simpleString()} in the table "
                    f"but {new_types[f.name].simpleString()} in the new version"
                )
        else:
            extra.append(F.lit(None).cast(f.dataType).alias(f.name))
    return new.select("*", *extra)


def table_schema(spark: SparkSession, table: str) -> StructType | None:
    """Schema of a catalog table, or None when it does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.table(table).schema


def publish_table(df: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Overwrite a catalog table with ``df`` in one write, merging schemas.

    Creates the database if absent.  Columns only in the old version stay, as
    nulls; a type conflict raises :class:`SchemaConflict` before anything is
    written.  With ``location`` the table's files live there (an external table
    in a shared folder), otherwise in the warehouse.
    """
    spark = df.sparkSession
    if "." in table:
        database = table.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    aligned = merged_columns(table_schema(spark, table), df)
    writer = aligned.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return spark.table(table)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders ``v<12 digits>`` under ``root`` whose write completed."""
    from feedwright.session import list_children, path_exists

    names = [n for n in list_children(spark, root) if n.startswith("v") and n[1:].isdigit()]
    return sorted(n for n in names if path_exists(spark, f"{root}/{n}/_SUCCESS"))


def read_latest_version(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    """The newest complete version of a versioned table, or None."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{root}/{versions[-1]}")


def write_new_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version folder of ``root`` and return a scan of it.

    Readers keep seeing the previous version until the new folder's
    ``_SUCCESS`` marker exists, so a failed write leaves the table as it was.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    number = int(versions[-1][1:]) + 1 if versions else 1
    path = f"{root.rstrip('/')}/v{number:012d}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
