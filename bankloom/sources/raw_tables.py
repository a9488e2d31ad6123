"""Read the raw input tables from a directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankloom.schema.raw import RAW_TABLES
from bankloom.schema.shapes import to_ddl
from bankloom.session import ALLOW_DUPLICATE_KEYS_CONF


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table. If it has JSON bodies, set the config allowing duplicate keys so they parse on any session."""
    if "body" in RAW_TABLES[name]:
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    return spark.read.schema(to_ddl(RAW_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
