"""Curate jobs: a landed raw feed becomes a Parquet table in the curated zone.

Each job reads with a declared schema and replaces the whole target table,
so a rerun gives the same table. Partitioned tables read back with partition
discovery, and a filter on the partition column reads only its folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from .. import schemas
from ..functions.time import utc_date
from .files import read_csv, read_json_array, read_table, write_parquet, write_partitioned


def _with_partition(schema: StructType, name: str, kind=StringType()) -> StructType:
    fields = [f for f in schema.fields if f.name != name]
    return StructType(fields + [StructField(name, kind, True)])


def curate_customers(spark: SparkSession, src: str, dst: str) -> DataFrame:
    write_parquet(read_json_array(spark, src, schemas.CUSTOMERS), dst)
    return read_table(spark, dst, schemas.CUSTOMERS)


def curate_merchants(spark: SparkSession, src: str, dst: str) -> DataFrame:
    write_parquet(read_csv(spark, src, schemas.MERCHANTS), dst)
    return read_table(spark, dst, schemas.MERCHANTS)


def curate_devices(spark: SparkSession, src: str, dst: str) -> DataFrame:
    write_partitioned(read_csv(spark, src, schemas.DEVICES), dst, ["device_type"])
    return read_table(spark, dst, _with_partition(schemas.DEVICES, "device_type"))


def curate_fraud_reports(spark: SparkSession, src: str, dst: str) -> DataFrame:
    write_partitioned(read_json_array(spark, src, schemas.REPORTS), dst, ["fraud_type"])
    return read_table(spark, dst, _with_partition(schemas.REPORTS, "fraud_type"))


def curate_transactions(spark: SparkSession, src: str, dst: str,
                        by: tuple[str, ...] = ("txn_date",)) -> DataFrame:
    """Transaction CSV to Parquet partitioned by the UTC date of the transaction.

    ``by`` may name other partition columns instead, such as ``channel``.
    """
    df = read_csv(spark, src, schemas.TRANSACTIONS).withColumn("txn_date", utc_date("timestamp"))
    write_partitioned(df, dst, list(by))
    schema = schemas.TRANSACTIONS
    for c in by:
        schema = _with_partition(schema, c, DateType() if c == "txn_date" else StringType())
    return read_table(spark, dst, schema)


def read_zone(spark: SparkSession, path: str, column: str | None = None,
              values: list[str] | None = None) -> DataFrame:
    """Read a curated table back, merging schemas of files written at different times.

    Rows from files that lack a later column get null there. Selecting
    ``values`` of the partition ``column`` prunes the other folders.
    """
    df = read_table(spark, path, merge_schema=True)
    if column is not None and values is not None:
        df = df.filter(F.col(column).isin(list(values)))
    return df
