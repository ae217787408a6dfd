"""How likely each customer is to order again soon, learned from what customers did before.

Customers are described by their orders up to a day, and the model learns from
an earlier day whose outcome is already known: who ordered in the ``days`` days
after it.  The same description at the later day gives the forecast, and the
orders since then tell how good it was.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.operators.stage import in_even_parts, materialize

# Orders are counted over the last so many days, to tell fading customers from steady ones.
RECENT_DAYS = (30, 90, 180, 365)
_HABITS = ("_days_since", "_days_known", "_rate", "_failed_share", "_mean_value", *(f"_last_{n}" for n in RECENT_DAYS), "_all_days")
# What the chance is where the orders do not reach back far enough to learn from.
UNKNOWN_CHANCE = 0.5


def _habits(days_bought: DataFrame, until: Column, days: int) -> DataFrame:
    """One row per customer with an order up to ``until``: their habits, and whether they ordered in the ``days`` days after."""
    past = F.col("order_date") <= until
    age = F.datediff(until, "order_date")
    per_customer = days_bought.groupBy("customer_id").agg(
        F.max(F.when(past, F.col("order_date"))).alias("last_order_date"),
        F.max(F.when(past, age)).alias("_known"),
        F.min(F.when(past, age)).alias("_since"),
        F.count_if(past).alias("_n"),
        F.sum(F.when(past, F.col("_orders"))).alias("_o"),
        F.sum(F.when(past, F.col("_failed"))).alias("_f"),
        F.sum(F.when(past, F.col("_value"))).cast("double").alias("_v"),
        *[F.log1p(F.count_if(past & (age < n))).alias(f"_last_{n}") for n in RECENT_DAYS],
        F.coalesce(F.max((age < 0) & (age >= -days)), F.lit(False)).alias("reordered"),
    )
    return per_customer.where(F.col("_n") > 0).select(
        "customer_id",
        "last_order_date",
        "reordered",
        F.log1p("_since").alias("_days_since"),
        F.log1p("_known").alias("_days_known"),
        F.log(F.col("_n") / (F.col("_known") + 30)).alias("_rate"),
        (F.col("_f") / F.col("_o")).alias("_failed_share"),
        F.log1p(F.coalesce(F.col("_v"), F.lit(0.0)) / F.col("_o")).alias("_mean_value"),
        *[f"_last_{n}" for n in RECENT_DAYS],
        F.log1p("_n").alias("_all_days"),
    )


def customer_reorder_forecast(orders: DataFrame, days: int = 90) -> DataFrame:
    """Each customer's chance of ordering in the last ``days`` days of the table, forecast from the orders before.

    Copies of a row count once.  ``reordered`` says what happened.  Where no
    order is old enough to learn from, every chance is ``UNKNOWN_CHANCE``.
    """
    bought = materialize(
        in_even_parts(orders).distinct()
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("_orders"), F.count_if(F.col("delivered") == 0).alias("_failed"), F.sum("order_value").alias("_value"))
    )
    as_of = F.date_sub(bought.agg(F.max("order_date")).scalar(), days)
    known = materialize(_habits(bought, F.date_sub(as_of, days), days).withColumn("label", F.col("reordered").cast("double")))
    now = _habits(bought, as_of, days).withColumn("as_of", as_of)
    if known.isEmpty():
        chance = now.withColumn("reorder_chance", F.lit(UNKNOWN_CHANCE))
    else:
        steps = [VectorAssembler(inputCols=list(_HABITS), outputCol="features"), LogisticRegression(maxIter=50, regParam=0.001)]
        chance = Pipeline(stages=steps).fit(known).transform(now).withColumn("reorder_chance", vector_to_array("probability")[1])
    return chance.select("customer_id", "as_of", "last_order_date", "reordered", "reorder_chance")
