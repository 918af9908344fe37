"""The retail source exports and the parameters shared by the retail jobs.

The sources are raw exports of an electronics retailer, one Parquet
dataset each under a folder: CRM and ERP snapshots, web-shop orders with
nested lines, monthly change batches and a landing feed of raw JSON lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.sources.files import read_parquet, with_lineage

CUSTOMER_ATTRS = ["customer_name", "city"]
PRODUCT_ATTRS = ["product_name", "category", "price"]
DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "city", "row_hash"]

# Load time of the first vault load and the first version of every
# dimension: chosen before every order so that as-of joins find a version.
FIRST_LOAD = "2024-12-31T00:00:00Z"
# Load time of the order feed's relationships in the order link.
FEED_LOAD = "2027-01-01T00:00:00Z"


def instant(text: str) -> Column:
    """A UTC instant literal; the 'Z' makes it independent of the session zone."""
    return F.lit(text).cast("timestamp")


def batch_micros(updates: DataFrame) -> dict[int, int]:
    """Load time of every batch (its greatest ``sent_at``) in epoch microseconds.

    One row per batch number reaches the driver; the data never does.
    """
    rows = (
        updates.groupBy("batch_no").agg(F.unix_micros(F.max("sent_at")).alias("m"))
        .filter(F.col("batch_no").isNotNull()).orderBy("batch_no").collect()
    )
    return {int(r["batch_no"]): int(r["m"]) for r in rows}


@dataclass(frozen=True)
class RetailSources:
    """Reads the retail exports from ``folder`` (``<folder>/<name>.parquet``)."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str, lineage: bool = False) -> DataFrame:
        df = read_parquet(self.spark, self.path(name))
        return with_lineage(df) if lineage else df

    def crm_customers(self, lineage: bool = False) -> DataFrame:
        return self.read("crm_customers", lineage)

    def erp_products(self, lineage: bool = False) -> DataFrame:
        return self.read("erp_products", lineage)

    def web_orders(self, lineage: bool = False) -> DataFrame:
        return self.read("web_orders", lineage)

    def customer_updates(self) -> DataFrame:
        return self.read("customer_updates")

    def product_updates(self) -> DataFrame:
        return self.read("product_updates")

    def order_feed(self) -> DataFrame:
        return self.read("order_feed")

    def load_time(self) -> Column:
        """When the first load of these sources takes place."""
        return instant(FIRST_LOAD)

    def batch_times(self) -> dict[int, int]:
        """When each CRM batch is loaded, in epoch microseconds."""
        return batch_micros(self.customer_updates())
