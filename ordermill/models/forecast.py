"""Forecast daily sales per source as a linear trend times a weekday seasonality factor.

The model is fitted on all days before the cutoff, with weights that decay exponentially by week.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from ordermill.plans.joins import join_null_safe
from ordermill.plans.reuse import materialize

# The baseline is the mean of the same weekday in this many weeks before the cutoff.
BASELINE_WEEKS = 4
# A slope over a few weeks is mostly noise, so shrink it until a source is this many days old.
_SLOPE_SHRINKAGE_DAYS = 182


def forecast_sales(
    daily_sales: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    half_life_weeks: float = 13,
) -> DataFrame:
    """Return forecast, actual and baseline sales for each source and day from `cutoff` on.

    `daily_sales` has `source`, `order_date` and `sales_amount`; missing days count as zero sales.
    Only days before the cutoff are used for training.
    """
    sales = materialize(
        daily_sales.select(
            "source", datediff("order_date", lit(cutoff)).alias("day"), "sales_amount"
        )
    ).withColumn("weekday", _weekday())
    history = sales.filter(col("day") < 0)
    baselines = (
        history.filter(col("day") >= -7 * BASELINE_WEEKS)
        .groupBy("source", "weekday")
        .agg((F.sum("sales_amount") / BASELINE_WEEKS).alias("baseline"))
    )
    future = (
        _fit_trends(history, half_life_weeks)
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("weekday", _weekday())
    )
    future = join_null_safe(future, baselines, ["source", "weekday"], "left")
    future = join_null_safe(future, sales.drop("weekday"), ["source", "day"], "left")

    trend = col("intercept") + col("slope") * col("day")
    factor = get(_fit_weekday_factors(history, half_life_weeks), "weekday")
    return future.select(
        "source",
        date_add(lit(cutoff), "day").alias("forecast_date"),
        zeroifnull("sales_amount").alias("actual_amount"),
        zeroifnull("baseline").alias("baseline_amount"),
        greatest(trend * factor, lit(0.0)).alias("forecast_amount"),
    )


def _weekday() -> Column:
    return pmod("day", lit(7))


def _decay_weight(day: Column, half_life_weeks: float) -> Column:
    return F.pow(2.0, floor(day / 7) / half_life_weeks)


def _fit_trends(history: DataFrame, half_life_weeks: float) -> DataFrame:
    """Fit a weighted least-squares line per source, over all days since its first sale.

    Days without sales count as 0, and every source is treated as at least a week old.
    """
    weighted_sales = col("sales_amount") * _decay_weight(col("day"), half_life_weeks)
    sums = history.groupBy("source").agg(
        least(F.min("day"), lit(-7)).alias("first_day"),
        F.sum(weighted_sales).alias("amount"),
        F.sum(weighted_sales * col("day")).alias("moment"),
    )

    def sum_weighted_days(power: int) -> Column:
        return aggregate(
            sequence("first_day", lit(-1)),
            lit(0.0),
            lambda acc, day: acc
            + _decay_weight(day, half_life_weeks) * F.pow(day, power),
        )

    sums = sums.withColumns(
        {f"days_{power}": sum_weighted_days(power) for power in range(3)}
    )
    slope = expr(
        "(days_0 * moment - days_1 * amount) / (days_0 * days_2 - days_1 * days_1)"
    )
    shrinkage_factor = least(-col("first_day") / _SLOPE_SHRINKAGE_DAYS, lit(1))
    return sums.withColumn("slope", slope * shrinkage_factor).selectExpr(
        "source", "slope", "(amount - slope * days_1) / days_0 AS intercept"
    )


def _fit_weekday_factors(history: DataFrame, half_life_weeks: float) -> Column:
    """Fit seven factors with mean 1, pooled across sources because small ones are too noisy."""
    amount = greatest("sales_amount", lit(0.0)) * _decay_weight(
        col("day"), half_life_weeks
    )

    def compute_coverage(weekday: int) -> Column:
        weeks = greatest(floor((weekday - F.min("day")) / 7), lit(1))
        return 1 - _decay_weight(-7 * weeks, half_life_weeks)

    def compute_level(weekday: int) -> Column:
        """Sum weighted sales, correcting for weekdays left a day short by a mid-week start."""
        total = F.sum(when(col("weekday") == weekday, amount).otherwise(0.0))
        return (total * compute_coverage(6) / compute_coverage(weekday)).alias(
            f"level_{weekday}"
        )

    per_source = (
        history.groupBy("source").agg(*map(compute_level, range(7))).drop("source")
    )
    levels = per_source.agg(array(*map(F.sum, per_source.columns)).alias("levels"))
    mean = aggregate("levels", lit(0.0), lambda acc, x: acc + x / 7)
    factors = transform("levels", lambda x: coalesce(try_divide(x, mean), lit(1.0)))
    return levels.select(factors).scalar()
