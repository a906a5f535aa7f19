"""How likely customers are to buy again within a year.

A customer is described as of a cutoff by the number of sales, how recent they are and how
long they go back. The model learns from the same customers as of the years before the
cutoff, where the year that followed is known, so nothing from the cutoff on enters it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .models import held_out
from .star import Star

EARLIER_YEARS = 5
FEATURES = ["log_sales", "log_recent", "log_rate", "log_age", "log_silence"]


def customer_sales(star: Star) -> DataFrame:
    """``(user_uuid, datetime)`` of every sale with a known customer and time."""
    times = star.dim_date_times.groupBy("date_uuid").agg(F.min("datetime").alias("datetime"))
    return (star.orders_table.filter("user_uuid is not null").select("user_uuid", "date_uuid")
            .join(times.filter("datetime is not null"), "date_uuid").select("user_uuid", "datetime"))


def customers_before(sales: DataFrame, cutoff: dt.datetime, earlier_years: int = 0) -> DataFrame:
    """Each customer with sales before ``cutoff``, and as of the same day in earlier years.

    ``years_back`` is 0 for the cutoff itself. ``returned`` tells whether a sale followed within
    a year. All years are counted in one pass over the sales.
    """
    time, states = F.col("datetime"), []
    for back in range(earlier_years + 1):
        at = F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz") - F.make_interval(F.lit(back))
        year, before = F.make_interval(F.lit(1)), time < at
        states.append(F.struct(
            F.lit(back).alias("years_back"), F.count_if(before).alias("sales"),
            F.count_if(before & (time >= at - year)).alias("recent"),
            (F.datediff(at, F.min(F.when(before, time))) / 365.25).alias("age"),
            (F.datediff(at, F.max(F.when(before, time))) / 365.25).alias("silence"),
            F.bool_or((time >= at) & (time < at + year)).alias("returned")))
    seen = sales.groupBy("user_uuid").agg(F.array(*states).alias("states")).select("user_uuid", F.inline("states"))
    return seen.filter("sales > 0").withColumns({
        "log_sales": F.log1p("sales"), "log_recent": F.log1p("recent"), "log_age": F.log1p("age"),
        "log_silence": F.log1p("silence"), "log_rate": F.log((F.col("sales") + 0.5) / (F.col("age") + 1))})


def _score(model: PipelineModel | None, customers: DataFrame) -> DataFrame:
    """Add ``probability``; without a model, that of a customer of whom nothing is known."""
    if model is None:
        return customers.withColumn("probability", F.lit(0.5))
    return model.transform(customers).withColumn("probability", vector_to_array("probability")[1])


def predict_customer_return(sales: DataFrame, cutoff: dt.datetime, root: str,
                            earlier_years: int = EARLIER_YEARS, test_fraction: float = 0.2) -> DataFrame:
    """``(user_uuid, sales, returned, probability)`` of each customer with a sale before ``cutoff``.

    The model is kept as ``<root>/model``, to be loaded with ``PipelineModel.load``. It is
    trained without a ``test_fraction`` of the customers; ``<root>/held_out_error`` tells its mean
    squared error on them in the year before the cutoff, beside that of giving all the same
    probability. Without any earlier customers there is no model and all get 0.5.
    """
    known = customers_before(sales, cutoff, earlier_years).checkpoint()
    earlier = known.filter("years_back > 0").withColumn("label", F.col("returned").cast("double"))
    training, model = earlier.filter(~held_out("user_uuid", test_fraction)), None
    if not training.isEmpty():
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                                 LogisticRegression(regParam=1e-4)]).fit(training)
        model.save(f"{root}/model")
    share = F.lit(training.filter("years_back = 1").agg(F.avg("label")).first()[0]).cast("double")
    (_score(model, earlier.filter((F.col("years_back") == 1) & held_out("user_uuid", test_fraction)))
     .agg(F.count("*").alias("customers"), F.avg((F.col("probability") - F.col("label")) ** 2).alias("error"),
          F.avg((share - F.col("label")) ** 2).alias("error_of_share"))
     .write.parquet(f"{root}/held_out_error"))
    return _score(model, known.filter("years_back = 0")).select("user_uuid", "sales", "returned", "probability")
