"""Strict Parquet reads.

A declared schema is an agreement with the producer: the reader takes the
schema from the file footers, fails on a missing column or a column of
another type, and never casts or infers. Extra columns are pruned, and the
projection lets Catalyst read only the declared columns.

Spark fills a column that one file of a table lacks with NULL. So the files of a
table are checked one by one, by Spark tasks: see ``check_files``.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from craftmart import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(df: DataFrame, declared: StructType, what: str) -> DataFrame:
    """Return ``df`` projected to ``declared``, or raise on any difference."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*declared.names)


def read_table(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet at ``path`` and hold each of its files to ``declared``."""
    df = check_schema(spark.read.parquet(path), declared, path)
    if len(df.inputFiles()) > 1:
        check_files(spark, path, declared)
    return df


def check_files(spark: SparkSession, path: str, declared: StructType) -> None:
    """Raise if a file at ``path`` lacks a declared column or has it in another type.

    Types are compared by merging the schemas of all files. A column that a file
    lacks reads as NULL in all its rows, so rows with a NULL are counted per file;
    row groups without any are skipped by their statistics. Only a file in which a
    column is NULL throughout is then opened by itself, to see whether it has the column.
    """
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path)
    except (PySparkException, Py4JJavaError) as err:
        # Spark may hand over this error as it comes from the JVM.
        if isinstance(err, Py4JJavaError) and "CANNOT_MERGE_SCHEMAS" not in str(err):
            raise
        raise SchemaMismatch(f"{path}: files differ in a column's type: {err}") from err
    check_schema(merged, declared, path)
    rows = merged.select(F.col("_metadata.file_path").alias("_file"), *declared.names)
    is_null = [F.col(c).isNull() for c in declared.names]
    nulls = (rows.where(reduce(lambda a, b: a | b, is_null)).groupBy("_file")
             .agg(*[F.count_if(n).alias(c) for n, c in zip(is_null, declared.names, strict=True)]))
    sizes = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    throughout = reduce(lambda a, b: a | b, [F.col(c) == F.col("_rows") for c in declared.names])
    for row in nulls.join(sizes, "_file").where(throughout).select("_file").toLocalIterator():
        check_schema(spark.read.parquet(row["_file"]), declared, row["_file"])


def read_source_orders(spark: SparkSession, location: str) -> DataFrame:
    """The raw order extract, every delivered row as stored."""
    return read_table(spark, location, schemas.SOURCE_ORDERS)


def read_source_customers(spark: SparkSession, location: str) -> DataFrame:
    """The raw customer extract, every delivered row as stored."""
    return read_table(spark, location, schemas.SOURCE_CUSTOMERS)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """The data files anywhere below ``folder``; none if there is no such folder."""
    if not _file_system(spark, folder)[0].exists(_file_system(spark, folder)[1]):
        return []
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return [r.path for r in files.select("path").toLocalIterator()]


def remove_folder(spark: SparkSession, folder: str) -> int:
    """Delete a folder and return how many files it held. Only for folders that the
    running process has made."""
    fs, path = _file_system(spark, folder)
    if not fs.exists(path):
        return 0
    count = fs.getContentSummary(path).getFileCount()
    fs.delete(path, True)
    return count


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def table_path(folder: str, name: str) -> str:
    """Where a table folder keeps table ``name`` (one Parquet file or directory)."""
    return f"{folder.rstrip('/')}/{name}.parquet"
