"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, greatest, lit, log1p

from ordermill.functions.numbers import is_finite
from ordermill.functions.times import utc_date
from ordermill.operators.customers import filter_valid_customer_numbers
from ordermill.plans.reuse import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "sales_amount")


def segment_customers(
    orders: DataFrame, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's RFM metrics before `as_of` and their 0-based k-means `segment`.

    The metrics are heavily skewed, so they are log-transformed and standardised before clustering.
    """
    order_date = utc_date("created_at")
    buyers = materialize(
        filter_valid_customer_numbers(
            orders.filter(is_finite("total") & (order_date < as_of))
        )
        .groupBy("customer_number")
        .agg(
            datediff(lit(as_of), F.max(order_date)).alias("recency_days"),
            count("*").alias("order_count"),
            F.sum("total").alias("sales_amount"),
        )
    )
    single_segment = buyers.withColumn("segment", lit(0))
    if buyers.isEmpty():
        return single_segment

    log_features = array(*(log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS))
    with_features = buyers.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features").fit(
        with_features
    )
    if scaler.std.numNonzeros() == 0:
        return single_segment

    scaled = scaler.transform(with_features)
    # Extra initialisation steps find small, distant clusters, such as a few house accounts.
    k_means = KMeans(k=num_segments, seed=seed, initSteps=4, maxIter=40, tol=0.01)
    segmented = k_means.fit(scaled).transform(scaled)
    return segmented.select(*buyers.columns, col("prediction").alias("segment"))
