"""Trend jobs over the emissions panel: gap filling, forecasts and trajectory clusters.

All three work per economy.  An economy has at most one panel row per
year, so windows and aggregates keyed by ISO3 stay small however many
records feed the panel, and no economy's rows leave its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.plans.indicators import INDICATOR_PANEL_SQL, build_panel
from panelkit.session import shared_folder


def gap_fill(panel: DataFrame, metric: str = "CO2_Total") -> DataFrame:
    """Every year between an economy's first and last known value, interior gaps interpolated.

    Each known point and the next one bound a segment; the segment's years
    are generated from the two points alone (no join back to the panel),
    with straight-line values between them.  Columns ``ISO3, Year, value,
    filled``.
    """
    known = panel.where(F.col(metric).isNotNull()).select("ISO3", "Year", F.col(metric).alias("v"))
    w = Window.partitionBy("ISO3").orderBy("Year")
    seg = known.select(
        "ISO3",
        F.col("Year").alias("y0"),
        "v",
        F.lead("Year").over(w).alias("y1"),
        F.lead("v").over(w).alias("v1"),
    )
    years = seg.select(
        "*", F.explode(F.sequence("y0", F.coalesce(F.col("y1") - 1, F.col("y0")))).alias("Year")
    )
    value = F.when(F.col("Year") == F.col("y0"), F.col("v")).otherwise(
        F.col("v") + (F.col("v1") - F.col("v")) * (F.col("Year") - F.col("y0")) / (F.col("y1") - F.col("y0"))
    )
    return years.select(
        "ISO3", F.col("Year").cast("int"), value.alias("value"), (F.col("Year") != F.col("y0")).alias("filled")
    )


HALF_LIFE = 4  # years after which an observation weighs half
_ORIGIN = 2000  # years count from here, which keeps the weights in range


def trend_fits(known: DataFrame) -> DataFrame:
    """Weighted least-squares line per economy, in which recent years count more.

    ``known`` has ``ISO3, Year`` and ``y`` (not null).  An observation's weight
    halves every ``HALF_LIFE`` years, and every year keeps some.  The weighted
    means and the sums around them share one shuffle.  Economies need two
    different years.
    """
    x = (F.col("Year") - _ORIGIN).cast("double")
    points = known.select("ISO3", "Year", "y", x.alias("x"), F.pow(F.lit(2.0), x / HALF_LIFE).alias("w"))
    economy = Window.partitionBy("ISO3")

    def mean(column: str) -> Column:
        return F.sum(F.col("w") * F.col(column)).over(economy) / F.sum("w").over(economy)

    centred = points.withColumns({"xbar": mean("x"), "ybar": mean("y")})
    dx, dy = F.col("x") - F.col("xbar"), F.col("y") - F.col("ybar")
    sums = centred.groupBy("ISO3").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("Year").alias("last_year"),
        F.max_by("y", "Year").alias("last"),
        F.max("xbar").alias("xbar"),
        F.max("ybar").alias("ybar"),
        (F.sum("w") ** 2 / F.sum(F.col("w") ** 2)).alias("points"),  # how many equal weights these are worth
        (F.sum(F.col("w") * dx * dx) / F.sum("w")).alias("sxx"),
        (F.sum(F.col("w") * dx * dy) / F.sum("w")).alias("sxy"),
        (F.sum(F.col("w") * dy * dy) / F.sum("w")).alias("syy"),
        (F.min("Year") < F.max("Year")).alias("sloped"),
    )
    unexplained = F.greatest(F.col("syy") - F.col("sxy") ** 2 / F.col("sxx"), F.lit(0.0))
    return sums.where("sloped").select(
        "ISO3",
        "n",
        "last_year",
        "last",
        "xbar",
        "ybar",
        "sxx",
        "points",
        (F.col("sxy") / F.col("sxx")).alias("slope"),
        F.when(F.col("points") > 2, F.sqrt(unexplained * F.col("points") / (F.col("points") - 2))).alias("resid_se"),
    )


def trend_at(year: Column) -> Column:
    """The fitted value in ``year``, never below 0."""
    return F.greatest(F.lit(0.0), F.col("ybar") + F.col("slope") * (year - _ORIGIN - F.col("xbar")))


def forecast(panel: DataFrame, horizon: int = 3, metric: str = "CO2_Total", z: float = 1.96) -> DataFrame:
    """Next ``horizon`` years per economy from its recent trend, with a prediction band.

    The band is ``forecast ± z * s * sqrt(1 + 1/n + (x - xbar)^2 / Sxx)``
    (normal approximation, weighted), null with too few points.  Neither the
    forecast nor the band goes below 0.
    """
    known = panel.where(F.col(metric).isNotNull()).select("ISO3", "Country", "Year", F.col(metric).alias("y"))
    names = known.groupBy("ISO3").agg(F.max("Country").alias("Country"))
    ahead = trend_fits(known).join(names, "ISO3").select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    year = F.col("last_year") + F.col("step")
    away = (year - _ORIGIN - F.col("xbar")) ** 2 / F.col("sxx")
    band = z * F.col("resid_se") * F.sqrt(1 + (1 + away) / F.col("points"))
    point = trend_at(year)
    return ahead.select(
        "ISO3",
        "Country",
        year.cast("int").alias("Year"),
        point.alias("forecast"),
        F.when(band.isNotNull(), F.greatest(F.lit(0.0), point - band)).alias("lower"),
        (point + band).alias("upper"),
        "n",
    )


def trajectory_features(panel: DataFrame, metric: str = "CO2_PerCapita", min_points: int = 5) -> DataFrame:
    """Scale-free shape of each economy's trajectory.

    One row per economy of the panel.  With ``min_points`` known values and a
    positive mean it has ``rel_slope`` (trend per year as a share of the mean), ``cv``
    (standard deviation over mean) and ``rel_change`` (last minus first
    value over the mean); otherwise these are null.
    """
    y, x = F.col(metric), F.col("Year").cast("double")
    reported = F.when(y.isNotNull(), F.col("Year"))
    per = panel.groupBy("ISO3").agg(
        F.max("Country").alias("Country"),
        F.count(y).alias("n_years"),
        F.avg(y).alias("mean"),
        F.stddev_pop(y).alias("sd"),
        F.regr_slope(y, x).alias("slope"),
        F.min_by(y, reported).alias("first"),
        F.max_by(y, reported).alias("last"),
    )
    mean = F.when((F.col("n_years") >= min_points) & (F.col("mean") > 0), F.col("mean"))
    return per.select(
        "ISO3",
        "Country",
        "n_years",
        F.col("mean").alias("mean_value"),
        (F.col("slope") / mean).alias("rel_slope"),
        (F.col("sd") / mean).alias("cv"),
        ((F.col("last") - F.col("first")) / mean).alias("rel_change"),
    )


FEATURES = ["rel_slope", "cv", "rel_change"]


def cluster_trajectories(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means (Spark MLlib, distributed) on standardised trajectory features.

    Adds ``cluster`` (0 .. k-1), null for economies without a shape.  Economies with the same shape, whatever
    their level, fall in the same cluster.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    shaped = features.dropna(subset=FEATURES)
    clustered = pipeline.fit(shaped).transform(shaped).drop("_raw", "_features")
    shapeless = features.where(" OR ".join(f"{name} IS NULL" for name in FEATURES))
    return clustered.unionByName(shapeless.withColumn("cluster", F.lit(None).cast("int")))


def backtest(panel: DataFrame, holdout: int = 3, metric: str = "CO2_Total") -> DataFrame:
    """Held-out accuracy of the forecast per economy, beside that of repeating the last value.

    Each economy's last ``holdout`` reported years are held out; the line is
    fitted on the earlier ones (two distinct years at least) and scored on
    the held-out ones.  ``mape`` skips actual values of 0 and is null if none
    remain; ``mae_last_value`` is the error of the last value before them.
    """
    known = panel.where(F.col(metric).isNotNull()).select("ISO3", "Year", F.col(metric).alias("y"))
    recent = F.row_number().over(Window.partitionBy("ISO3").orderBy(F.col("Year").desc()))
    split = known.withColumn("_recent", recent)
    fits = trend_fits(split.where(F.col("_recent") > holdout))
    scored = split.where(F.col("_recent") <= holdout).join(fits, "ISO3").select(
        "ISO3", "n", "y", "last", (trend_at(F.col("Year")) - F.col("y")).alias("err")
    )
    return scored.groupBy("ISO3").agg(
        F.max("n").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs("err")).alias("mae"),
        F.avg(F.when(F.col("y") != 0, F.abs(F.col("err") / F.col("y")))).alias("mape"),
        F.avg("err").alias("bias"),
        F.avg(F.abs(F.col("last") - F.col("y"))).alias("mae_last_value"),
    )


# ---------------------------------------------------------------- jobs


def panel_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Total emissions per economy for every year of its span, interior gaps interpolated."""
    return gap_fill(build_panel(spark, folder), "CO2_Total")


def emission_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Forecast of total emissions for the next years of each economy."""
    return forecast(build_panel(spark, folder), horizon, "CO2_Total")


def emission_forecast_backtest(spark: SparkSession, folder: str, holdout: int = 3) -> DataFrame:
    """Accuracy of the trend forecast on each economy's last reported years."""
    return backtest(build_panel(spark, folder), holdout, "CO2_Total")


def trajectory_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Economies grouped by the shape of their per-capita emission trajectories.

    The feature table (one row per economy) is checkpointed to the shared
    folder first, so the several passes of fitting read it instead of
    rebuilding the panel each time.
    """
    shared_folder(spark)
    features = trajectory_features(build_panel(spark, folder), "CO2_PerCapita").checkpoint(eager=True)
    clustered = cluster_trajectories(features, k)
    return clustered.select(
        "ISO3", "Country", F.col("cluster").cast("int"), "n_years", "mean_value", *FEATURES
    )


# ------------------------------------------------- reference SQL (DuckDB)

PANEL_GAP_FILL_SQL = f"""
WITH k AS (SELECT ISO3, Year, CO2_Total AS v FROM ({INDICATOR_PANEL_SQL}) WHERE CO2_Total IS NOT NULL),
b AS (SELECT ISO3, MIN(Year) AS lo, MAX(Year) AS hi FROM k GROUP BY 1),
g AS (SELECT ISO3, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS Year FROM b),
j AS (SELECT g.ISO3, g.Year, k.v, k.Year AS ky FROM g LEFT JOIN k ON k.ISO3 = g.ISO3 AND k.Year = g.Year),
w AS (
  SELECT *,
    last_value(v IGNORE NULLS) OVER (PARTITION BY ISO3 ORDER BY Year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(ky IGNORE NULLS) OVER (PARTITION BY ISO3 ORDER BY Year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS py,
    first_value(v IGNORE NULLS) OVER (PARTITION BY ISO3 ORDER BY Year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(ky IGNORE NULLS) OVER (PARTITION BY ISO3 ORDER BY Year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ny
  FROM j)
SELECT ISO3, Year,
       CASE WHEN v IS NOT NULL THEN v ELSE pv + (nv - pv) * (Year - py) / (ny - py) END AS value,
       v IS NULL AS filled
FROM w
"""

EMISSION_FORECAST_BACKTEST_SQL = f"""
WITH k AS (
  SELECT ISO3, Year, CO2_Total AS y,
         ROW_NUMBER() OVER (PARTITION BY ISO3 ORDER BY Year DESC) AS recent
  FROM ({INDICATOR_PANEL_SQL}) WHERE CO2_Total IS NOT NULL
), w AS (SELECT *, pow(2, (Year - 2000) / 4.0) AS w, Year - 2000.0::DOUBLE AS x FROM k WHERE recent > 3),
m AS (
  SELECT ISO3, COUNT(*) AS n_train, SUM(w * x) / SUM(w) AS xb, SUM(w * y) / SUM(w) AS yb, arg_max(y, Year) AS last
  FROM w GROUP BY ISO3 HAVING COUNT(DISTINCT Year) >= 2
), fits AS (
  SELECT m.*, s.slope FROM m JOIN (
    SELECT ISO3, SUM(w * (x - xb) * (y - yb)) / SUM(w * (x - xb) * (x - xb)) AS slope FROM w JOIN m USING (ISO3) GROUP BY ISO3
  ) s ON s.ISO3 = m.ISO3
), scored AS (
  SELECT k.ISO3, f.n_train, k.y, f.last, greatest(0, f.yb + f.slope * (k.Year - 2000 - f.xb)) - k.y AS err
  FROM k JOIN fits f ON f.ISO3 = k.ISO3 WHERE k.recent <= 3
)
SELECT ISO3, MAX(n_train) AS n_train, COUNT(*) AS n_test, AVG(abs(err)) AS mae,
       AVG(CASE WHEN y <> 0 THEN abs(err / y) END) AS mape, AVG(err) AS bias, AVG(abs(last - y)) AS mae_last_value
FROM scored GROUP BY ISO3
"""
