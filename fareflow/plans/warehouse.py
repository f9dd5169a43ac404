"""Tables that are loaded and then kept: the trip warehouse and the current
trip records.

Both can be repeated after a failure. Loading the same lines again replaces the
warehouse table with an equal one; applying a delivery of messages again leaves
the current records as they are.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.dedup import distinct_rows
from fareflow.operators.joins import origin_destination_join
from fareflow.plans.conversion import YELLOW_LINES_TO_PARQUET_SQL
from fareflow.schemas import YELLOW_TRIP_COLUMNS, YELLOW_TRIP_SCHEMA
from fareflow.sources.csv_lines import YELLOW_LINES, parse_lines
from fareflow.sources.files import parquet_sink
from fareflow.storage import stored

WAREHOUSE_SCHEMA = T.StructType(
    [
        *YELLOW_TRIP_SCHEMA.fields,
        T.StructField("pickup_month", T.DateType()),
        *[T.StructField(f"{end}_{name}", T.StringType()) for end in ("pickup", "dropoff") for name in ("borough", "zone")],
    ]
)


def warehouse_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each distinct trip once, with the month of its pickup and the borough
    and zone name of both ends (NULL for an id not in the lookup)."""
    dated = distinct_rows(trips).withColumn("pickup_month", F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month"))
    named = origin_destination_join(dated, zones, attributes={"Borough": "borough", "Zone": "zone"}, how="left")
    return named.select(*WAREHOUSE_SCHEMA.names)


def load_trip_warehouse(lines: DataFrame, zones: DataFrame, folder: str) -> dict[str, int]:
    """Load raw trip lines into ``<folder>/trips``, divided by pickup month.

    Malformed lines go to ``<folder>/quarantine`` with their text and the
    reason, and the counts returned to ``<folder>/counts``: lines ``read`` are
    those ``skipped`` (headers and blank lines), ``quarantined``, ``repeated``
    and ``loaded``. A rerun replaces all three. Lines are parsed once, into a
    table in the checkpoint folder from which the rest is read.

    Rows are dealt to files by month, and adaptive execution splits large
    months, so a month gets files of even size instead of one from every task.
    """
    spark = lines.sparkSession
    parsed = stored(parse_lines(lines, YELLOW_LINES).withColumn("value", F.when(F.col("line_class") != "ok", F.col("value"))))
    trips = parsed.where("line_class = 'ok'").select(*YELLOW_TRIP_COLUMNS)
    parquet_sink(warehouse_trips(trips, zones).hint("rebalance", "pickup_month"), f"{folder}/trips", partition_by=["pickup_month"])

    malformed = parsed.where(~F.col("line_class").isin("ok", "header", "blank"))
    parquet_sink(malformed.select(F.col("value").alias("line"), F.col("line_class").alias("reason")), f"{folder}/quarantine")

    n = Counter({row["line_class"]: row["count"] for row in parsed.groupBy("line_class").count().collect()})
    loaded = read_trip_warehouse(spark, folder).count()
    skipped = n["header"] + n["blank"]
    counts = {
        "read": n.total(),
        "skipped": skipped,
        "quarantined": n.total() - skipped - n["ok"],
        "repeated": n["ok"] - loaded,
        "loaded": loaded,
    }
    parquet_sink(spark.createDataFrame(list(counts.items()), "outcome string, lines long"), f"{folder}/counts")
    return counts


def read_trip_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded trips; a filter on ``pickup_month`` reads only those months."""
    return spark.read.schema(WAREHOUSE_SCHEMA).parquet(f"{folder}/trips").select(*WAREHOUSE_SCHEMA.names)


def latest_messages(messages: DataFrame) -> DataFrame:
    """Per trip, the whole message that holds: the greatest delivery and, in
    it, the greatest message id. Columns of messages are never mixed."""
    rest = [c for c in messages.columns if c not in ("trip_id", "delivery", "message_id")]
    last = F.max(F.struct("delivery", "message_id", *rest)).alias("last")
    return messages.groupBy("trip_id").agg(last).select("trip_id", "last.message_id", "last.delivery", *[f"last.{c}" for c in rest])


def apply_messages(messages: DataFrame, table: str) -> None:
    """Add deliveries to the table of trip messages at the path ``table``.

    Only the new messages are written, so an hourly delivery costs as much as
    it holds. Which message of a trip holds doesn't depend on how often or in
    what order they were applied, so a delivery can be applied again after a
    failure.
    """
    latest_messages(messages).write.mode("append").parquet(table)


def current_records(spark: SparkSession, table: str) -> DataFrame:
    """The current record of every trip in the table at the path ``table``."""
    return latest_messages(spark.read.parquet(table))


def compact_records(spark: SparkSession, table: str, new_table: str) -> None:
    """Write the current records alone to ``new_table``, which takes further
    deliveries in place of ``table``. Keeps reads short after many deliveries."""
    current_records(spark, table).write.mode("errorifexists").parquet(new_table)


TRIP_WAREHOUSE_LOAD_SQL = f"""
SELECT t.*, CAST(date_trunc('month', t.tpep_pickup_datetime) AS DATE) AS pickup_month,
  pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM (SELECT DISTINCT {', '.join(YELLOW_TRIP_COLUMNS)} FROM ({YELLOW_LINES_TO_PARQUET_SQL})) t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""

CURRENT_TRIP_RECORDS_SQL = """
SELECT trip_id, message_id, delivery, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
FROM trip_messages
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY delivery DESC, message_id DESC) = 1
"""
