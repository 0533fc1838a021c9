"""Learned trends over trip demand: a daily demand forecast and station profile clusters.

Features are built with DataFrame aggregations over the whole trip table and
the models are Spark ML estimators, so training is distributed like every
other job; the learned models themselves are small.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.calendar import DAY_PART_LABELS
from dockflow.functions.categories import CATEGORY_LABELS
from dockflow.operators.demand import daily_counts_filled
from dockflow.session import checkpoint_root


def _stored(df: DataFrame) -> DataFrame:
    """Checkpoint a small derived table that a model reads several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _calendar_features(days: DataFrame, origin) -> DataFrame:
    return days.select(
        "*",
        # Fixed columns, so a history that lacks a month or weekday can still be forecast from.
        *[(F.dayofweek("day") == day).cast("double").alias(f"weekday_{day}") for day in range(1, 7)],
        *[(F.month("day") == month).cast("double").alias(f"month_{month}") for month in range(1, 12)],
        F.datediff("day", F.lit(origin)).cast("double").alias("trend"),
    )


def _fit_daily_model(frame: DataFrame, reg_param: float):
    calendar = [c for c in frame.columns if c.startswith(("weekday_", "month_"))]
    assembler = VectorAssembler(inputCols=[*calendar, "trend"], outputCol="features")
    return Pipeline(stages=[
        assembler,
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0),
    ]).fit(frame.filter(F.col("n_trips").isNotNull()).withColumn("label", F.col("n_trips").cast("double")))


def forecast_backtest(trips: DataFrame, holdout_days: int = 56, reg_param: float = 0.1) -> DataFrame:
    """Held-out accuracy of the daily model: fit without the last ``holdout_days`` days, score them.

    One row: the days scored, the model's mean absolute error, and the error
    of the naive forecast that repeats the training mean.
    """
    history = _stored(daily_counts_filled(trips))
    span = history.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    cutoff = F.date_sub(F.lit(span["hi"]), holdout_days)
    frame = _calendar_features(history, span["lo"])
    train = frame.filter(F.col("day") <= cutoff)
    test = frame.filter(F.col("day") > cutoff)
    model = _fit_daily_model(train, reg_param)
    mean = train.agg(F.avg("n_trips")).first()[0]
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.abs(F.col("prediction") - F.col("n_trips"))).alias("mae_model"),
        F.avg(F.abs(F.lit(mean) - F.col("n_trips"))).alias("mae_naive_mean"),
    )


def daily_demand_forecast(trips: DataFrame, horizon_days: int = 28, reg_param: float = 0.1) -> DataFrame:
    """Fit daily trip counts on weekday, month and a linear trend; forecast the next days.

    Returns one row per day of the history and of the ``horizon_days`` after
    it: ``n_trips`` (NULL for future days), ``predicted`` and ``is_forecast``.
    """
    history = _stored(daily_counts_filled(trips))
    span = history.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    schema = "day date, n_trips bigint, predicted double, is_forecast boolean"
    if span is None or span["lo"] is None:
        return trips.sparkSession.createDataFrame([], schema)
    future = (history.agg(F.max("day").alias("hi"))
              .select(F.explode(F.sequence(F.date_add("hi", 1), F.date_add("hi", horizon_days))).alias("day"))
              .select("day", F.lit(None).cast("long").alias("n_trips")))
    frame = _calendar_features(history.unionByName(future), span["lo"])
    scored = _fit_daily_model(frame, reg_param).transform(frame)
    return scored.select("day", "n_trips", F.col("prediction").alias("predicted"),
                         F.col("n_trips").isNull().alias("is_forecast")).orderBy("day")


def station_profile_features(trips: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per origin station: shares of its departures by day-part and weekday, and its nearby POI mix.

    The trip side is one aggregation (conditional counts), so the trips are
    scanned once; the POI side aggregates the station-POI pairs.
    """
    counts = [F.count(F.lit(1)).alias("n_trips")]
    counts += [F.count_if(F.col("start_time_of_day") == p).alias(f"part_{p}") for p in DAY_PART_LABELS]
    counts += [F.count_if(F.col("start_day_of_week") == d).alias(f"day_{d.lower()}") for d in WEEKDAYS]
    demand = trips.groupBy(F.col("start_station_id").alias("station_id")).agg(*counts)
    poi_names = ["poi_" + c.replace(" ", "_").lower() for c in CATEGORY_LABELS]
    mix = pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_pois"),
        *[F.count_if(F.col("building_category") == c).alias(n) for c, n in zip(CATEGORY_LABELS, poi_names)])
    joined = demand.join(mix, demand["station_id"].cast("long") == mix["station_id"], "left").drop(mix["station_id"])
    shares = [(F.col(c) / F.col("n_trips")).alias(c) for c in demand.columns if c.startswith(("part_", "day_"))]
    shares += [F.coalesce(F.col(n) / F.col("n_pois"), F.lit(0.0)).alias(n) for n in poi_names]
    return joined.select("station_id", "n_trips", F.coalesce("n_pois", F.lit(0)).cast("long").alias("n_pois"),
                         *shares)


def station_profile_clusters(trips: DataFrame, pairs: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster origin stations by demand profile and POI mix with k-means on standardised shares."""
    features = _stored(station_profile_features(trips, pairs))
    share_cols = [c for c in features.columns if c.startswith(("part_", "day_", "poi_"))]
    n = features.count()
    if n == 0:
        return features.select("station_id", F.lit(0).alias("cluster"), "n_trips", "n_pois")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=share_cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(features)
    return model.transform(features).select("station_id", "cluster", "n_trips", "n_pois", *share_cols)
