"""Logistic regression model for the probability that a delivered order is returned."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.business_time import MICROS_PER_HOUR, micros_between
from varve.sources.workspace import materialize, create_work_dir

# Channels are free text, so they are hashed into this many features.
CHANNEL_HASH_FEATURES = 2**12
# The delivery time at which the slowness feature reaches half of its upper bound.
SLOW_DELIVERY_DAYS = 14
# L2 regularization strength, in units of training orders. It matters only for small training sets.
PRIOR_ORDERS = 5.0


def score_return_risk(orders: DataFrame, train_before: datetime) -> DataFrame:
    """Train on delivered or returned orders placed before ``train_before``, and score later ones.

    The features are the channel, order total, discount, free shipping flag and delivery time. If
    the training set has only one class, every order's risk is the training return rate.

    Returns:
        ``order_id``, whether it was ``returned``, and the predicted return probability ``risk``.
    """
    features = {
        name: F.zeroifnull(value).cast("double")
        for name, value in _numeric_features().items()
    }
    examples = materialize(
        orders.filter(
            "status IN ('delivered', 'returned') AND delivered_at IS NOT NULL"
        ).select(
            "order_id",
            F.to_json(F.array("channel")).alias("channel"),
            (F.col("status") == "returned").alias("returned"),
            (F.col("ordered_at") < train_before).alias("is_training"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    training_set = examples.filter("is_training")
    scoring_set = examples.filter("NOT is_training")
    label = F.col("returned").cast("double")
    training_count, return_rate = training_set.agg(
        F.count("*"), F.coalesce(F.avg(label), F.lit(0.0))
    ).first()
    if return_rate in (0, 1):
        return scoring_set.select(
            "order_id", "returned", F.lit(return_rate).alias("risk")
        )

    estimator = LogisticRegression(regParam=PRIOR_ORDERS / training_count)
    # Save and reload to detach the model from the session, which is not always serializable.
    path = f"{create_work_dir(orders.sparkSession, 'return-risk')}/model"
    estimator.fit(_with_features(training_set).withColumn("label", label)).save(path)
    model = LogisticRegressionModel.load(path)
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(_with_features(scoring_set)).select(
        "order_id", "returned", risk
    )


def _numeric_features() -> dict[str, Column]:
    days_to_deliver = micros_between("ordered_at", "delivered_at") / (
        24 * MICROS_PER_HOUR
    )
    return {
        "log_total": F.asinh("total_cents"),
        "discount_share": _squash(F.try_divide("discount_cents", "subtotal_cents")),
        "free_shipping": (F.col("shipping_cents") == 0).cast("int"),
        "slowness": _squash(days_to_deliver / SLOW_DELIVERY_DAYS),
    }


def _squash(value: Column) -> Column:
    """Map values monotonically into (-1, 1) with softsign, so a typo cannot dominate the fit."""
    return value / (1 + F.abs(value))


def _with_features(examples: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=["channel"], outputCol="channels", numFeatures=CHANNEL_HASH_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=[*_numeric_features(), "channels"], outputCol="features"
    )
    return assembler.transform(hasher.transform(examples))
