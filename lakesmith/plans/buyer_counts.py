"""Distinct buyers over moving windows, from one stored sketch for each day.

Counts of distinct customers cannot be added up, but sketches of them can be
united.  Each day's buyers are kept as one HyperLogLog sketch; a new day's
orders touch only the sketches of the days on which they were placed.  To unite
a year of days for every day of a report, days are first united in blocks of 1,
2, 4, 8 ... days, and a window takes the few blocks that fill it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators import medallion as m
from lakesmith.operators.serving import utc_date
from lakesmith.plans.retail import RetailSources
from lakesmith.session import Workspace
from lakesmith.sources.keyed import KeyedTable

DAILY = "daily_buyers"
WINDOWS = (7, 28, 365)
FIRST_DAY, LAST_DAY = "2025-01-01", "2026-12-31"
#: Sketches of 2 ** 14 registers are within 0.8% of the exact count, as a standard error.
PRECISION = 14


def window_blocks(last: int, days: int) -> list[tuple[int, int]]:
    """Blocks (level, number) that fill the ``days`` days up to day ``last`` exactly; block b of level l starts at day b * 2**l."""
    at, blocks = last - days + 1, []
    while at <= last:
        level = 0
        while at % 2 ** (level + 1) == 0 and at + 2 ** (level + 1) - 1 <= last:
            level += 1
        blocks.append((level, at >> level))
        at += 2 ** level
    return blocks


def add_buyers(ws: Workspace, orders: DataFrame) -> None:
    """Unite the buyers of new orders with the stored sketches of their days; an order that comes again changes nothing."""
    daily = KeyedTable(ws, DAILY, "day")
    new = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy(utc_date("order_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", PRECISION).alias("buyers"))
    if not ws.exists(DAILY):
        daily.create(new)
        return
    stored = daily.read(daily.buckets_of(new))
    daily.replace(stored.unionByName(new).groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers")))


def buyers_by_day(ws: Workspace, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Estimated distinct buyers in the 7, 28 and 365 days up to each day, from the stored sketches alone."""
    spark = ws.spark
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    numbers = [r[0] for r in days.select(F.unix_date("day")).collect()]  # one number for each day of the report
    parts = [(n, w, level, block) for n in numbers for w in WINDOWS for level, block in window_blocks(n, w)]
    wanted = spark.createDataFrame(parts, "n int, days int, level int, block int")
    levels = F.sequence(F.lit(0), F.lit(max(WINDOWS).bit_length()))
    blocks = (ws.table(DAILY).select(F.unix_date("day").alias("_n"), "buyers", F.explode(levels).alias("level"))
              .groupBy("level", F.floor(F.col("_n") / F.pow(F.lit(2), F.col("level"))).cast("int").alias("block"))
              .agg(F.hll_union_agg("buyers").alias("buyers")))
    counts = blocks.join(wanted, ["level", "block"]).groupBy("n", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"))
    by_day = counts.groupBy("n").pivot("days", list(WINDOWS)).agg(F.first("buyers"))
    return days.join(by_day, F.unix_date("day") == F.col("n"), "left").select(
        "day", *[F.coalesce(F.col(str(w)), F.lit(0.0)).alias(f"buyers_{w}") for w in WINDOWS])


def active_buyers_daily(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """Active buyers for each day of two years; orders already in ``ws`` need not be read again."""
    ws = ws or Workspace(spark, prefix="buyers")
    add_buyers(ws, m.clean_orders(RetailSources(spark, folder).web_orders()))
    return buyers_by_day(ws)
