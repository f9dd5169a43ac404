"""Models trained with Spark ML on the trip tables.

Each job filters plausible trips, builds features with Spark expressions,
holds out a fixed share of rows by a seeded split, trains with Spark ML's
distributed estimators, and returns its held-out metrics (or, for
clustering and forecasting, its result table). Training reads the data in
passes over partitions; no table is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.geo import coords_in_range, haversine_km, nonzero_coords
from fareflow.functions.time import duration_minutes, duration_seconds, hour_start, ntz_literal
from fareflow.operators.periods import main_period
from fareflow.plans.zones import pickup_zone_join

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def _time_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "hour": F.hour(PICKUP).cast("double"),
            "weekday": F.weekday(PICKUP).cast("double"),
            "duration_min": duration_minutes(PICKUP, DROPOFF),
        }
    )


def _with_held_out(rows: DataFrame, test_share: float, seed: int) -> DataFrame:
    """Marks a share of the rows as held out, by a hash of their values: the
    choice doesn't depend on how files are laid out, and copies of one trip are
    all on the same side."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(10_000))
    return rows.withColumn("held_out", bucket < round(test_share * 10_000))


def _regression_metrics(predictions: DataFrame, model: str) -> DataFrame:
    """Rows on both sides and the held-out error, in one pass."""
    own = F.col("held_out")
    held = lambda c: F.when(own, c)
    error = F.col("prediction") - F.col("label")
    return predictions.agg(
        F.lit(model).alias("model"),
        F.count(F.when(~own, 1)).alias("train_rows"),
        F.count(held(F.lit(1))).alias("test_rows"),
        F.sqrt(F.avg(held(error * error))).alias("rmse"),
        F.avg(held(F.abs(error))).alias("mae"),
        (1 - F.avg(held(error * error)) / F.nullif(F.var_pop(held(F.col("label"))), F.lit(0.0))).alias("r2"),
    )


def fare_model(trips: DataFrame, zones: DataFrame, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Linear fare model on distance, duration, pickup and dropoff zone,
    hour, weekday and vendor; returns held-out RMSE, MAE and r²."""
    rows = _time_features(pickup_zone_join(trips, zones)).where(
        (F.col("fare_amount") > 0)
        & F.col("trip_distance").between(0.01, 100)
        & F.col("duration_min").between(1, 180)
        & F.col("VendorID").isNotNull()
        & F.col("DOLocationID").isNotNull()
    )
    rows = rows.select(
        F.col("fare_amount").alias("label"),
        "trip_distance",
        "duration_min",
        "hour",
        "weekday",
        F.col("VendorID").cast("double").alias("vendor"),
        F.col("PULocationID").cast("double").alias("pu"),
        F.col("DOLocationID").cast("double").alias("do"),
    )
    rows = _with_held_out(rows, test_share, seed)
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=["hour", "weekday", "vendor", "pu", "do"],
                outputCols=["hour_v", "weekday_v", "vendor_v", "pu_v", "do_v"],
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=["trip_distance", "duration_min", "hour_v", "weekday_v", "vendor_v", "pu_v", "do_v"],
                outputCol="features",
            ),
            LinearRegression(labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=50),
        ]
    )
    model = pipeline.fit(rows.where("NOT held_out"))
    return _regression_metrics(model.transform(rows), "linear_regression")


def _best_limit(scored: DataFrame, steps: int = 1000) -> float:
    """The probability ``p`` from which on ``hit`` is told best, by F1.

    Only a count for each thousandth comes to the driver."""
    counts = scored.groupBy(F.floor(F.col("p") * steps).alias("step")).agg(F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("hits")).collect()
    every, best, limit, n, hits = sum(r.hits for r in counts), 0.0, 2.0, 0, 0
    for r in sorted(counts, key=lambda r: -r.step):
        n, hits = n + r.n, hits + r.hits
        if 2 * hits / (n + every) > best:
            best, limit = 2 * hits / (n + every), r.step / steps
    return limit


def tip_classifier(trips: DataFrame, zones: DataFrame, test_share: float = 0.2, seed: int = 13) -> DataFrame:
    """Logistic model of whether a card-paid trip carries a tip.

    Nearly every such trip does, so that a model could be right by always
    saying yes. Trips of both kinds weigh the same in training. How sure the
    model must be to call a trip untipped is chosen on the training rows, where
    untipped trips are told best (by F1). The held-out result gives, besides
    accuracy and area under ROC, the accuracy of always saying yes or no, the
    share found of each kind, and how many trips called untipped are.
    """
    rows = _time_features(pickup_zone_join(trips, zones)).where(
        (F.col("payment_type") == 1)
        & (F.col("fare_amount") > 0)
        & F.col("trip_distance").between(0.01, 100)
        & F.col("duration_min").between(1, 180)
        & F.col("VendorID").isNotNull()
    )
    rows = rows.select(
        (F.col("tip_amount") > 0).cast("double").alias("label"),
        "fare_amount",
        "trip_distance",
        "duration_min",
        "hour",
        "weekday",
        F.col("VendorID").cast("double").alias("vendor"),
        F.col("PULocationID").cast("double").alias("pu"),
        F.coalesce(F.col("passenger_count"), F.lit(0)).cast("double").alias("passengers"),
    )
    rows = _with_held_out(rows, test_share, seed)
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=["hour", "weekday", "vendor", "pu"],
                outputCols=["hour_v", "weekday_v", "vendor_v", "pu_v"],
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=["fare_amount", "trip_distance", "duration_min", "passengers", "hour_v", "weekday_v", "vendor_v", "pu_v"],
                outputCol="features",
            ),
            LogisticRegression(labelCol="label", weightCol="weight", regParam=0.01, maxIter=50),
        ]
    )
    train = F.col("held_out") == F.lit(False)
    n = rows.agg(F.count(F.when(train, 1)).alias("all"), F.count(F.when(train & (F.col("label") == 1), 1)).alias("tipped")).first()
    weight = F.when(F.col("label") == 1, n["all"] / max(n.tipped, 1)).otherwise(n["all"] / max(n["all"] - n.tipped, 1))
    judged = pipeline.fit(rows.where(train).withColumn("weight", weight)).transform(rows)
    untipped = vector_to_array("probability")[0]
    limit = _best_limit(judged.where(train).select(untipped.alias("p"), (F.col("label") == 0).alias("hit")))
    predictions = judged.where("held_out").withColumn("prediction", (untipped < limit).cast("double"))
    right = (F.col("prediction") == F.col("label")).cast("double")
    tipped = F.col("label") == 1
    stats = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(right).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority"),
        F.avg(F.when(tipped, right)).alias("tipped_recall"),
        F.avg(F.when(~tipped, right)).alias("untipped_recall"),
        F.avg(F.when(F.col("prediction") == 0, right)).alias("untipped_precision"),
    ).first()
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(predictions)
    return predictions.sparkSession.createDataFrame(
        [("logistic_regression", n["all"], stats.n, stats.accuracy, auc, stats.majority, stats.tipped_recall, stats.untipped_recall, stats.untipped_precision)],
        "model string, train_rows long, test_rows long, accuracy double, auc double, majority_accuracy double, tipped_recall double, untipped_recall double, untipped_precision double",
    )


def trip_duration_model(gps_trips: DataFrame, test_share: float = 0.2, seed: int = 17) -> DataFrame:
    """Gradient-boosted trees predicting GPS trip duration (minutes) from
    pickup and dropoff coordinates, great-circle distance, hour and vendor;
    returns held-out RMSE, MAE and r²."""
    coords = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    rows = _time_features(gps_trips).where(
        nonzero_coords(*coords)
        & coords_in_range("pickup_longitude", "pickup_latitude")
        & coords_in_range("dropoff_longitude", "dropoff_latitude")
        & F.col("duration_min").between(1, 180)
    )
    rows = rows.select(
        F.col("duration_min").alias("label"),
        *coords,
        haversine_km(*coords).alias("km"),
        "hour",
        "weekday",
        F.col("VendorID").cast("double").alias("vendor"),
    ).where(F.col("km") < 100)
    rows = _with_held_out(rows, test_share, seed)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*coords, "km", "hour", "weekday", "vendor"], outputCol="features"),
            GBTRegressor(labelCol="label", maxIter=30, maxDepth=5, seed=seed),
        ]
    )
    model = pipeline.fit(rows.where("NOT held_out"))
    return _regression_metrics(model.transform(rows), "gradient_boosted_trees")


def pickup_hotspot_clusters(gps_trips: DataFrame, k: int = 8, seed: int = 5) -> DataFrame:
    """k-means clusters of located, in-range pickup points: each cluster's
    centre and number of pickups, largest first."""
    points = gps_trips.where(
        nonzero_coords("pickup_longitude", "pickup_latitude") & coords_in_range("pickup_longitude", "pickup_latitude")
    ).select("pickup_longitude", "pickup_latitude")
    features = VectorAssembler(inputCols=["pickup_longitude", "pickup_latitude"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=40).fit(features)
    centres = model.clusterCenters()
    spark = gps_trips.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster int, center_longitude double, center_latitude double",
    )
    sizes = model.transform(features).groupBy(F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("pickups"))
    return centre_df.join(sizes, "cluster").orderBy(F.col("pickups").desc(), "cluster")


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, fading: float = 0.85, horizon_days: int = 7) -> DataFrame:
    """Hourly pickups per borough for the ``horizon_days`` after the data ends.

    A seasonal profile over all whole weeks up to the latest pickup, stray dates
    aside: for each borough, weekday and hour, the weighted mean of
    that slot's pickups, each week counting ``fading`` times as much as the one
    after it and hours without pickups as zero. Every borough has a row for
    every hour. ``last_week_error`` is the mean absolute error per hour when the
    last week is forecast from the weeks before it (NULL if there are none).
    """
    joined = pickup_zone_join(trips, zones).where(F.col(PICKUP).isNotNull())
    period = main_period(joined, PICKUP)
    if period is None:
        return trips.sparkSession.createDataFrame([], "borough string, forecast_hour timestamp_ntz, expected_pickups double, last_week_error double")
    first, last = period
    hours = int((last - first).total_seconds() // 3600) + 1
    weeks = max(1, hours // 168)
    end = hour_start(ntz_literal(last)) + F.make_dt_interval(hours=F.lit(1))
    # 0 is the last week; slots are hours counted back from the end.
    back = F.floor(duration_seconds("hour_start", end) / 3600) - 1
    start = end - F.make_dt_interval(days=F.lit(7 * weeks))
    hourly = (
        joined.where((F.col(PICKUP) >= start) & (F.col(PICKUP) < end))
        .groupBy("borough", hour_start(PICKUP).alias("hour_start")).agg(F.count(F.lit(1)).alias("pickups"))
        .select("borough", (167 - back % 168).alias("slot"), F.floor(back / 168).alias("age"), "pickups")
    )
    weight = lambda age: F.pow(F.lit(float(fading)), age)
    of_all = sum(fading**age for age in range(weeks))
    earlier = F.sum(F.when(F.col("age") > 0, F.col("pickups") * weight(F.col("age"))).otherwise(0.0)) / max(of_all - 1, 1e-300)
    slots = hourly.groupBy("borough", "slot").agg(
        (F.sum(F.col("pickups") * weight(F.col("age"))) / of_all).alias("expected_pickups"),
        F.abs(earlier - F.sum(F.when(F.col("age") == 0, F.col("pickups")).otherwise(0))).alias("miss"),
    )
    errors = slots.groupBy("borough").agg((F.sum("miss") / 168 if weeks > 1 else F.lit(None).cast("double")).alias("last_week_error"))
    horizon = trips.sparkSession.range(horizon_days * 24).select(
        (end + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("forecast_hour"), (F.col("id") % 168).alias("slot")
    )
    grid = errors.select("*", F.explode(F.expr("sequence(0L, 167L)")).alias("slot"))
    forecast = grid.join(slots.select("borough", "slot", "expected_pickups"), ["borough", "slot"], "left").join(horizon, "slot")
    return forecast.select(
        "borough", "forecast_hour", F.coalesce("expected_pickups", F.lit(0.0)).alias("expected_pickups"), "last_week_error"
    ).orderBy("borough", "forecast_hour")
