"""Sketch-based summaries, reproducible sampling and a price model for the car table.

These jobs scan the whole car table once and keep bounded state per group:
HyperLogLog++ for distinct buyers, Greenwald-Khanna sketches for price
quantiles, and partial (map-side) counts for the model shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.tables import read_table

# Relative standard deviation of the distinct-buyer sketch; the estimates stay
# well inside a 5% error at this setting.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000


def approx_distinct_buyers_by_make(cars: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct buyer ids among sold cars, per car make code."""
    return (cars.filter(F.col("is_sold") & F.col("buyer_id").isNotNull())
            .groupBy("make_code")
            .agg(F.approx_count_distinct("buyer_id", rsd).cast("double").alias("buyers_estimate")))


def approx_price_quantiles_by_model(cars: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of price per model code."""
    priced = cars.filter(F.col("price").isNotNull()).distinct()
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (priced.groupBy("model_code")
            .agg(F.count(F.lit(1)).alias("priced_cars"), q.alias("_q"))
            .select("model_code", "priced_cars",
                    F.col("_q").getItem(0).cast("double").alias("p50"),
                    F.col("_q").getItem(1).cast("double").alias("p90")))


def approx_hot_models(cars: DataFrame, share: float = 0.01) -> DataFrame:
    """Model codes holding at least ``share`` of all car rows, with their row counts.

    Counting per model is one scan with map-side combining, so only one
    partial count per model and partition crosses the network; the counts are
    exact, which the share rule allows.
    """
    counts = cars.groupBy("model_code").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = counts.agg(F.sum("count_estimate")).scalar()
    return (counts.filter(F.col("model_code").isNotNull()
                          & (F.col("count_estimate") >= F.lit(share) * total))
            .select("model_code", F.col("count_estimate").cast("bigint")))


APPROX_HOT_MODELS_SQL = """
WITH c AS (SELECT model_code, count(*) AS n FROM car_sales GROUP BY model_code)
SELECT model_code, n AS count_estimate FROM c
WHERE model_code IS NOT NULL AND n >= 0.01 * (SELECT count(*) FROM car_sales)
"""


def sample_cars_for_audit(cars: DataFrame, fraction: float = 0.001, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of the distinct car rows.

    Each row is kept when a seeded 64-bit hash of its whole content falls below
    ``fraction``; the decision depends only on the row and the seed, not on
    partitioning or task order, so a rerun (or a retried task) draws the same
    rows.  Exact copies share their decision, so de-duplication runs on the
    sample alone.
    """
    cols = [F.col(c) for c in cars.columns]
    h = F.xxhash64(F.lit(seed), F.struct(*cols)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    u = h.cast("double") / F.lit(float(1 << 63))
    return cars.filter(u < F.lit(fraction)).distinct()


#: The price model tells odometers apart up to this many kilometres, and built years from this one
#: on. Hardly any sold car lies beyond.
PRICED_KM = 300_000.0
PRICED_SINCE = 1990.0


def price_training_rows(cars: DataFrame) -> DataFrame:
    """Sold cars with a positive price and a plausible year and odometer."""
    return (cars.filter(F.col("is_sold") & (F.col("price") > 0)
                        & F.col("built_year").between(1950, 2025)
                        & F.col("odometer").between(0, 2_000_000)
                        & F.col("make_code").isNotNull() & F.col("model_code").isNotNull())
            .distinct())


def fit_price_model(train: DataFrame):
    """Log-linear price model: make and model effects, age and odometer slopes.

    Fitted with MLlib's distributed linear regression.  Codes unseen in
    training fall back to the shared intercept (and the make effect when the
    make is known).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    stages = [
        StringIndexer(inputCols=["make_code", "model_code"], outputCols=["_make_i", "_model_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_make_i", "_model_i"], outputCols=["_make_v", "_model_v"],
                      handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=["_make_v", "_model_v", "_year", "_km", "_km2"],
                        outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="_log_price", regParam=1e-3,
                         elasticNetParam=0.0, maxIter=200),
    ]
    from pyspark import StorageLevel

    rows = (_price_features(train).withColumn("_log_price", F.log(F.col("price").cast("double")))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        # The fit makes several passes; persisting spares each of them the de-duplication
        # shuffle.  Lost blocks are recomputed from lineage.
        return Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()


def _price_features(df: DataFrame) -> DataFrame:
    # values that hardly any sold car has count as the nearest usual one
    km = F.greatest(F.least(F.coalesce(F.col("odometer").cast("double"), F.lit(0.0)),
                            F.lit(PRICED_KM)), F.lit(0.0)) / 100000.0
    return (df.withColumn("_year", F.greatest(F.least(F.coalesce(
        F.col("built_year").cast("double"), F.lit(2015.0)), F.lit(2025.0)), F.lit(PRICED_SINCE)) - 2000.0)
            .withColumn("_km", km)
            .withColumn("_km2", km * km))


def price_estimate(cars: DataFrame) -> DataFrame:
    """An estimated price for every unsold car id, learned from sold cars."""
    model = fit_price_model(price_training_rows(cars))
    unsold = cars.filter(~F.col("is_sold")).distinct()
    scored = model.transform(_price_features(unsold))
    # An id held by several different rows gets one estimate (the largest).
    return (scored.groupBy("car_sale_id")
            .agg(F.max(F.exp("prediction")).alias("estimated_price")))


# ---------------------------------------------------------------------------

def approx_distinct_buyers_by_make_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_buyers_by_make(read_table(spark, folder, "car_sales"))


def approx_price_quantiles_by_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_by_model(read_table(spark, folder, "car_sales"))


def approx_hot_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_hot_models(read_table(spark, folder, "car_sales"))


def sample_cars_for_audit_job(spark: SparkSession, folder: str, fraction: float = 0.001,
                              seed: int = 7) -> DataFrame:
    return sample_cars_for_audit(read_table(spark, folder, "car_sales"), fraction, seed)


def price_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_estimate(read_table(spark, folder, "car_sales"))


def overpriced_stock(cars: DataFrame, models: DataFrame, q: float = 0.9,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Unsold cars asking more than their model's ``q`` quantile of sold prices.

    The quantile comes from a per-model Greenwald-Khanna sketch over distinct
    sold cars with a price, so a model holding a large share of the table
    keeps bounded state.  Models without priced sales flag nothing.
    ``car_sale_id, model_code, model_name, price, sold_quantile, sold_cars``.
    """
    sold = cars.filter(F.col("is_sold") & F.col("price").isNotNull()).distinct()
    ref = (sold.groupBy("model_code")
           .agg(F.percentile_approx("price", q, accuracy).cast("double").alias("sold_quantile"),
                F.count(F.lit(1)).alias("sold_cars")))
    stock = cars.filter(~F.col("is_sold") & F.col("price").isNotNull()).distinct()
    return (stock.join(ref, "model_code")
            .filter(F.col("price").cast("double") > F.col("sold_quantile"))
            .join(models.select("model_code", "model_name"), "model_code", "left")
            .select("car_sale_id", "model_code", "model_name", "price", "sold_quantile", "sold_cars"))


def overpriced_stock_job(spark: SparkSession, folder: str) -> DataFrame:
    return overpriced_stock(read_table(spark, folder, "car_sales"), read_table(spark, folder, "car_models"))
