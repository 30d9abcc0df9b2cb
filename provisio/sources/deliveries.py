"""Loan and payment deliveries in text files with a header row, imported into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from provisio.sources import tables as T
from provisio.sources.sinks import CSV_FORMAT


def read_delivery(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The records of a delivery (a file, or a folder of files with one header) with the columns and types of ``schema``.

    The header names decide which field is which.  Text may hold line breaks, so one file is read by one task; large
    deliveries come in many files.  Empty fields are NULL.  A value that does not fit its type, or a file whose header
    differs from the others', stops the import instead of losing data.
    """
    columns = StructType.fromDDL(schema)
    fields = spark.read.options(**CSV_FORMAT, multiLine=True, enforceSchema=False).csv(path)
    T.require_columns(fields, columns.names, path)
    return fields.select(*(F.nullif(F.col(c.name), F.lit("")).cast(c.dataType).alias(c.name) for c in columns))


def import_portfolio(spark: SparkSession, loan_files: str, payment_files: str, target: str) -> DataFrame:
    """Both deliveries as Parquet tables in the new folder ``target``, ready for every job; returns the loans."""
    read_delivery(spark, loan_files, T.LOAN_SCHEMA).write.parquet(f"{target}/loan_book.parquet")
    read_delivery(spark, payment_files, T.PAYMENT_SCHEMA).write.parquet(f"{target}/payment_history.parquet")
    return T.loans(spark, target)
