"""Which order traits predict a failed delivery, and each order's failure risk.

A logistic regression (Spark ML, distributed L-BFGS) over traits known when an
order is placed: category, payment method, order value (log scale), calendar
month and weekday.  Orders are split for training and evaluation by a hash of
the order id, so the split is the same on every run and every cluster size and
repeated rows of one order stay on one side.  Only rows whose flag is 0 or 1
are learned from; every stored row is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.stage import in_even_parts

# Share of orders (by hash of the order id) held out for evaluation, in tenths.
HELD_OUT_TENTHS = 2
# Training rows that a task reads in every iteration, some 75 bytes each once encoded.
ROWS_PER_PART = 1 << 19
MISSING = "(none)"
_CATEGORICAL = ("product_category", "payment_method", "order_month_of_year", "order_weekday")


def order_traits(orders: DataFrame) -> DataFrame:
    """The order rows with model inputs, the failure label and a stable split key."""
    return orders.select(
        "*",
        F.coalesce(F.col("payment_method"), F.lit(MISSING)).alias("_payment"),
        F.coalesce(F.col("product_category"), F.lit(MISSING)).alias("_category"),
        F.month("order_date").cast("string").alias("order_month_of_year"),
        F.dayofweek("order_date").cast("string").alias("order_weekday"),
        F.log1p(F.col("order_value").cast("double")).alias("log_order_value"),
        F.when(F.col("delivered") == 0, 1.0).when(F.col("delivered") == 1, 0.0).alias("label"),
        (F.pmod(F.xxhash64("order_id"), F.lit(10)) < HELD_OUT_TENTHS).alias("held_out"),
    )


def failure_pipeline() -> Pipeline:
    """Index and one-hot encode the categorical traits, assemble, and fit a logistic regression."""
    sources = {"product_category": "_category", "payment_method": "_payment"}
    # One indexer over all four traits: their labels are counted in a single pass.
    indexer = StringIndexer(
        inputCols=[sources.get(c, c) for c in _CATEGORICAL], outputCols=[f"{c}_idx" for c in _CATEGORICAL], handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in _CATEGORICAL], outputCols=[f"{c}_vec" for c in _CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in _CATEGORICAL] + ["log_order_value"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit_failure_model(orders: DataFrame) -> PipelineModel:
    """Fit on the training share of rows with a 0/1 flag."""
    traits = order_traits(orders).where(~F.col("held_out") & F.col("label").isNotNull())
    learned = traits.select("_category", "_payment", "order_month_of_year", "order_weekday", "log_order_value", "label")
    *encoders, regression = failure_pipeline().getStages()
    encoded = Pipeline(stages=encoders).fit(learned)
    # Every iteration reads each part's feature vectors as a whole.
    return PipelineModel([*encoded.stages, regression.fit(encoded.transform(in_even_parts(learned, ROWS_PER_PART)))])


def score_orders(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Every stored row with its predicted failure risk and whether it was held out."""
    scored = model.transform(order_traits(orders))
    return scored.select(
        *orders.columns,
        vector_to_array("probability")[1].alias("failure_risk"),
        "held_out",
    )


def held_out_auc(model: PipelineModel, orders: DataFrame) -> float:
    """Area under the ROC curve on the held-out rows (0.5 is no better than chance)."""
    scored = model.transform(order_traits(orders).where(F.col("held_out") & F.col("label").isNotNull()))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def failure_factors(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """The learned weight of each trait value, its odds ratio, and the orders and failures it rests on.

    A positive weight raises the odds of failure.

    Weights are named from the feature vector's attribute metadata, which the
    encoders write, so names always line up with vector positions.
    """
    spark = orders.sparkSession
    meta = model.transform(order_traits(orders).limit(0)).schema["features"].metadata["ml_attr"]["attrs"]
    names = {a["idx"]: a["name"] for group in meta.values() for a in group}
    weights = model.stages[-1].coefficients.toArray().tolist()
    rows = []
    for i, w in enumerate(weights):
        full = names.get(i, str(i))
        trait = next((c for c in (*_CATEGORICAL, "log_order_value") if full.startswith(c)), full)
        value = full[len(trait) + len("_vec_"):] if full.startswith(f"{trait}_vec_") else full
        if value != "__unknown":  # the encoders' place for values not seen in training
            rows.append((trait, value, float(w)))
    df = spark.createDataFrame(rows, "trait string, value string, weight double")
    columns = {"product_category": "_category", "payment_method": "_payment"}
    held = [F.struct(F.lit(c).alias("trait"), F.col(columns.get(c, c)).alias("value")) for c in _CATEGORICAL]
    held.append(F.struct(F.lit("log_order_value").alias("trait"), F.lit("log_order_value").alias("value")))
    combined = order_traits(orders).groupBy(*[columns.get(c, c) for c in _CATEGORICAL]).agg(
        F.count("label").alias("_orders"), F.sum("label").cast("long").alias("_failed")
    )
    evidence = (
        combined.select(F.inline(F.array(*held)), "_orders", "_failed")
        .groupBy("trait", "value")
        .agg(F.sum("_orders").alias("orders"), F.coalesce(F.sum("_failed"), F.lit(0)).alias("failed_deliveries"))
    )
    return (
        df.join(evidence, on=["trait", "value"], how="left")
        .select("trait", "value", "weight", F.exp("weight").alias("odds_ratio"), "orders", "failed_deliveries")
        .orderBy(F.desc("weight"))
    )


def delivery_failure_model(orders: DataFrame) -> DataFrame:
    """Fit the failure model and return every stored order with its failure risk."""
    return score_orders(fit_failure_model(orders), orders)
