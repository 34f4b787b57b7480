"""Load the shop tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartwise.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Shop:
    """Lazy handles on the shop tables of one folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def purchase_feed(self) -> DataFrame:
        return self.table("purchase_feed")

    @property
    def model_versions(self) -> DataFrame:
        return self.table("model_versions")

    @property
    def product_embeddings(self) -> DataFrame:
        return self.table("product_embeddings")

    @property
    def customer_embeddings(self) -> DataFrame:
        return self.table("customer_embeddings")
