"""Each buyer's chance of ordering again soon."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    get,
    isnotnull,
    lit,
    log1p,
    when,
)

from ordermill.functions.times import utc_date
from ordermill.operators.customers import filter_valid_customer_numbers
from ordermill.plans.reuse import materialize


def predict_repeat_purchase(
    stored: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """For everyone who bought before `cutoff`, their `repeat_chance` and if they `ordered_again`.

    The model learns from the same question asked one horizon earlier, whose answers were all
    known at the cutoff. Later orders serve only to say what happened.
    """
    orders = filter_valid_customer_numbers(stored.filter(isnotnull("created_at")))
    earlier = cutoff - timedelta(days=horizon_days)
    examples = materialize(_buyer_features_as_of(orders, earlier, horizon_days))
    buyers = _buyer_features_as_of(orders, cutoff, horizon_days)
    chance = _fit_logistic_regression(examples).alias("repeat_chance")
    return buyers.select("customer_number", "recency_days", "ordered_again", chance)


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """A logistic regression of `ordered_again` on `features`, as a native expression."""
    count, repeats = examples.agg(F.count("*"), count_if("ordered_again")).first()
    if repeats in (0, count):
        # With one outcome or none there is nothing to separate, so use the smoothed rate.
        return lit((repeats + 1) / (count + 2))
    labelled = examples.select(
        array_to_vector("features").alias("features"),
        col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
    weights = model.coefficients.tolist()
    terms = (get("features", index) * weight for index, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _buyer_features_as_of(orders: DataFrame, day: date, horizon_days: int) -> DataFrame:
    """Everyone with an order before `day`: `features` of those orders, and what followed."""
    days_ago = datediff(lit(day), utc_date("created_at"))
    known = when(days_ago > 0, days_ago)
    history = {
        "recency_days": F.min(known),
        "tenure_days": F.max(known),
        "orders": F.count(known),
        "recent_orders": count_if(known <= horizon_days),
    }
    buyers = orders.groupBy("customer_number").agg(
        *(measure.alias(name) for name, measure in history.items()),
        bool_or(days_ago.between(1 - horizon_days, 0)).alias("ordered_again"),
    )
    features = array(*map(log1p, history))
    return buyers.filter(col("orders") > 0).withColumn("features", features)
