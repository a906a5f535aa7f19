"""Models over the star, trained and applied with Spark ML.

* ``cluster_store_locations`` - k-means on physical stores' positions (as points on
  the unit sphere, so distances respect geography), for distribution planning.
* ``predict_product_removal`` - logistic regression of the catalogue's removal flag
  on price, weight, category, age in the catalogue and sales; every product is scored
  and the held-out part of the catalogue shows how well the score ranks.
* ``forecast_monthly_revenue`` - linear trend plus month-of-year seasonality fitted
  to monthly revenue, extended ``horizon`` months past the last month with sales.

Training data are aggregates (one row per store, product or month), so the models
are small even when the fact is not; the fact is only read through aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .star import revenue

EARTH_RADIUS_KM = 6371.0
WEB_PORTAL = "Web Portal"


def _unit_sphere(lat, lon):
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def cluster_store_locations(star, k: int = 8, seed: int = 7) -> DataFrame:
    """Physical stores grouped into ``k`` regional clusters, with each cluster's centre.

    Columns: store_code, country_code, latitude, longitude, cluster, center_latitude,
    center_longitude, distance_km (great-circle distance to the centre).
    """
    stores = (star.dim_store_details
              .filter(~F.col("store_type").eqNullSafe(WEB_PORTAL) & F.col("latitude").isNotNull()
                      & F.col("longitude").isNotNull())
              .select("store_code", "country_code", "latitude", "longitude"))
    x, y, z = _unit_sphere("latitude", "longitude")
    points = stores.withColumns({"x": x, "y": y, "z": z})
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
    centre_df = stores.sparkSession.createDataFrame(centres, "cluster int, cx double, cy double, cz double")
    norm = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2)
    centre_df = centre_df.select(
        "cluster",
        F.degrees(F.asin(F.col("cz") / norm)).alias("center_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("center_longitude"),
        (F.col("cx") / norm).alias("ux"), (F.col("cy") / norm).alias("uy"), (F.col("cz") / norm).alias("uz"))
    assigned = model.transform(features).withColumn("cluster", F.col("cluster").cast("int"))
    # The centre table has k rows (a parameter, not data): a broadcast lookup.
    joined = assigned.join(F.broadcast(centre_df), "cluster")
    cos_angle = F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                        F.col("x") * F.col("ux") + F.col("y") * F.col("uy") + F.col("z") * F.col("uz")))
    return joined.select("store_code", "country_code", "latitude", "longitude", "cluster",
                         "center_latitude", "center_longitude",
                         (F.acos(cos_angle) * EARTH_RADIUS_KM).alias("distance_km"))


def product_features(star, as_of=None) -> DataFrame:
    """One row per catalogue product: label, numeric features and category.

    ``age_days`` counts from ``date_added`` to ``as_of`` (default: the latest sale).
    """
    sales = (star.orders_table.filter(F.col("product_code").isNotNull()).groupBy("product_code")
             .agg(F.count(F.lit(1)).alias("sales"), F.sum("product_quantity").alias("units")))
    as_of = as_of or star.dim_date_times.agg(F.max(F.to_date("datetime"))).first()[0]
    as_of = F.lit(as_of).cast("date")
    products = star.dim_products.filter(F.col("product_code").isNotNull())
    return (products.join(sales, "product_code", "left")
            .select("product_code", "still_available",
                    (~F.col("still_available")).cast("double").alias("label"),
                    F.coalesce(F.col("product_price").cast("double"), F.lit(0.0)).alias("price"),
                    F.log1p(F.coalesce(F.col("weight"), F.lit(0.0))).alias("log_weight"),
                    F.coalesce(F.datediff(as_of, F.col("date_added")), F.lit(0)).cast("double").alias("age_days"),
                    F.log1p(F.coalesce(F.col("sales"), F.lit(0))).alias("log_sales"),
                    F.log1p(F.coalesce(F.col("units"), F.lit(0))).alias("log_units"),
                    F.coalesce(F.col("category"), F.lit("unknown")).alias("category")))


def held_out(key: str, fraction: float = 0.2):
    """Deterministic train/test split by a hash of the key (stable across runs and retries)."""
    return (F.abs(F.xxhash64(F.col(key))) % 1000) < int(fraction * 1000)


def predict_product_removal(star, test_fraction: float = 0.2) -> DataFrame:
    """Score every product by the estimated probability that it gets withdrawn.

    Columns: product_code, still_available, removal_score, split (``train``/``test``).
    The model is fitted on the products of the training split whose availability is known.
    """
    data = product_features(star).withColumn(
        "split", F.when(held_out("product_code", test_fraction), F.lit("test")).otherwise(F.lit("train")))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_ix"], outputCols=["category_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["price", "log_weight", "age_days", "log_sales", "log_units", "category_vec"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           standardization=True),
    ])
    model = pipeline.fit(data.filter((F.col("split") == "train") & F.col("label").isNotNull()))
    scored = model.transform(data.drop("label"))
    return scored.select("product_code", "still_available",
                         vector_to_array("probability")[1].alias("removal_score"), "split")


def monthly_revenue(star) -> DataFrame:
    """Exact revenue per calendar month with sales (year, month as whole numbers)."""
    sales = (star.orders_table.join(star.dim_date_times.select("date_uuid", "datetime"), "date_uuid")
             .join(star.dim_products.select("product_code", "product_price"), "product_code", "left")
             .filter(F.col("datetime").isNotNull()))
    return (sales.groupBy(F.year("datetime").alias("year"), F.month("datetime").alias("month"))
            .agg(F.coalesce(F.sum(revenue()), F.lit(0)).cast("decimal(38,2)").alias("total_sales")))


def forecast_monthly_revenue(star, horizon: int = 12) -> DataFrame:
    """Monthly revenue with a fitted trend-and-season model, extended ``horizon`` months.

    Columns: year, month, total_sales (NULL for future months), forecast, kind
    (``history`` or ``forecast``).
    """
    revenues = monthly_revenue(star)
    checkpoint_root(revenues.sparkSession)
    # One row per month, read several times below: the sales are joined only once.
    history = revenues.withColumn("kind", F.lit("history")).checkpoint()
    index = F.col("year") * 12 + F.col("month") - 1
    last = history.agg(F.max(index).alias("last"))
    future = (last.select(F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("i"))
              .select((F.floor(F.col("i") / 12)).cast("int").alias("year"), (F.col("i") % 12 + 1).cast("int").alias("month"),
                      F.lit(None).cast("decimal(38,2)").alias("total_sales"), F.lit("forecast").alias("kind")))
    frame = history.select(F.col("year").cast("int"), F.col("month").cast("int"), "total_sales", "kind") \
        .unionByName(future).withColumn("t", index.cast("double"))
    for m in range(1, 13):
        frame = frame.withColumn(f"m{m}", (F.col("month") == m).cast("double"))
    assembler = VectorAssembler(inputCols=["t"] + [f"m{m}" for m in range(2, 13)], outputCol="features")
    train = assembler.transform(frame.filter(F.col("kind") == "history")) \
        .withColumn("label", F.col("total_sales").cast("double"))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(train)
    return (model.transform(assembler.transform(frame))
            .select("year", "month", "total_sales", F.col("prediction").alias("forecast"), "kind")
            .orderBy("year", "month"))

