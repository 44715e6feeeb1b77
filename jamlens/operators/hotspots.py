"""Geographic hotspots of congestion and a per-corridor impact forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamlens.operators.occurrences import score_impact
from jamlens.operators.quality import current_kept_occurrences
from jamlens.operators.trends import corridor_hourly_impact, iso_weekday
from jamlens.sinks.warehouse import materialize


def hotspot_clusters(occurrences: DataFrame, labels: DataFrame, k: int = 25, seed: int = 11) -> DataFrame:
    """Cluster current queue-head points with k-means (Spark ML) and summarise each hotspot.

    Points are scaled to roughly equal kilometres (longitude by cos(latitude))
    before clustering. Columns: hotspot, center_lat, center_lon, occurrences,
    impact, radius_km (mean distance of its points from the centre).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    base = current_kept_occurrences(occurrences, labels).transform(score_impact).where(
        F.col("ToPointLat").isNotNull() & F.col("ToPointLon").isNotNull())
    scale = F.cos(F.radians(F.lit(40.0)))
    pts = base.withColumns({"y": F.col("ToPointLat") * 111.0, "x": F.col("ToPointLon") * 111.0 * scale})
    features = materialize(VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="hotspot").fit(features)
    tagged = model.transform(features)
    per = tagged.groupBy("hotspot").agg(
        F.avg("ToPointLat").alias("center_lat"), F.avg("ToPointLon").alias("center_lon"),
        F.count(F.lit(1)).alias("occurrences"),
        F.sum(F.coalesce(F.col("TotalImpactFactor"), F.lit(0.0))).alias("impact"),
        F.avg("x").alias("cx"), F.avg("y").alias("cy"))
    radius = tagged.join(per.select("hotspot", "cx", "cy"), "hotspot").groupBy("hotspot").agg(
        F.avg(F.sqrt((F.col("x") - F.col("cx")) ** 2 + (F.col("y") - F.col("cy")) ** 2)).alias("radius_km"))
    return per.join(radius, "hotspot").select("hotspot", "center_lat", "center_lon", "occurrences", "impact",
                                              "radius_km")


def _seasonal_forecast(hist: DataFrame, last: DataFrame, weeks: int, horizon_days: int) -> DataFrame:
    """Median impact per (corridor, weekday, hour) over the ``weeks`` weeks up to each
    corridor's ``last_date`` (weeks without rows counting 0), laid out over the
    ``horizon_days`` days after it. The median is the forecast with the least
    absolute error; each group holds at most ``weeks`` values."""
    recent = hist.join(last, "corridor").where(
        (F.col("DateET") <= F.col("last_date")) & (F.col("DateET") > F.date_sub(F.col("last_date"), 7 * weeks))
    ).withColumn("weekday", iso_weekday(F.col("DateET")))
    values = recent.groupBy("corridor", "weekday", "Hour").agg(F.collect_list("ImpactFactor").alias("v"))
    padded = F.array_sort(F.concat(F.col("v"), F.array_repeat(F.lit(0.0), F.lit(weeks) - F.size("v"))))
    mid = F.lit(weeks // 2)
    median = (F.element_at(padded, mid + 1) if weeks % 2 else
              (F.element_at(padded, mid) + F.element_at(padded, mid + 1)) / 2)
    profile = values.select("corridor", "weekday", "Hour", median.alias("forecast_impact"))
    future = last.select("corridor", "last_date", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("k"))
    future = future.select("corridor", F.date_add("last_date", F.col("k")).alias("DateET"))
    future = future.withColumn("weekday", iso_weekday(F.col("DateET"))).select(
        "corridor", "DateET", "weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("Hour"))
    return future.join(profile, ["corridor", "weekday", "Hour"], "left").select(
        "corridor", "DateET", "Hour", F.coalesce(F.col("forecast_impact"), F.lit(0.0)).alias("forecast_impact"))


def _last_date(fact: DataFrame) -> DataFrame:
    """One row: the last local date in the fact, none in an empty fact."""
    return fact.agg(F.to_date(F.max("StartDateET")).alias("last_date")).where("last_date is not null")


def impact_forecast(fact: DataFrame, corridors: DataFrame, weeks: int = 8, horizon_days: int = 7) -> DataFrame:
    """Seasonal forecast of every corridor's date x hour impact for the days after the fact's last date.

    For each corridor the forecast for a future date and hour is the median
    impact of the same weekday and hour over the last ``weeks`` weeks, days
    without rows counting as 0.
    """
    hist = materialize(corridor_hourly_impact(fact, corridors).select("corridor", "DateET", "Hour", "ImpactFactor"))
    last = corridors.select("corridor").distinct().crossJoin(F.broadcast(_last_date(fact)))
    return _seasonal_forecast(hist, last, weeks, horizon_days)


def forecast_backtest(fact: DataFrame, corridors: DataFrame, weeks: int = 8, horizon_days: int = 7) -> DataFrame:
    """How well the seasonal forecast would have predicted the fact's last
    ``horizon_days`` days from the weeks before them.

    Per corridor: the hours compared, the actual mean hourly impact, the mean
    absolute error of the forecast and of a zero forecast (the actual mean of
    absolute impact), so the forecast's value shows at a glance.
    """
    hist = materialize(corridor_hourly_impact(fact, corridors).select("corridor", "DateET", "Hour", "ImpactFactor"))
    last = corridors.select("corridor").distinct().crossJoin(F.broadcast(
        _last_date(fact).select(F.date_sub("last_date", horizon_days).alias("last_date"))))
    predicted = _seasonal_forecast(hist, last, weeks, horizon_days)
    actual = hist.select("corridor", "DateET", "Hour", "ImpactFactor")
    both = predicted.join(actual, ["corridor", "DateET", "Hour"], "left").withColumn(
        "actual", F.coalesce(F.col("ImpactFactor"), F.lit(0.0)))
    return both.groupBy("corridor").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("actual").alias("actual_mean"),
        F.avg(F.abs(F.col("forecast_impact") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("actual"))).alias("zero_forecast_mae"),
    )
