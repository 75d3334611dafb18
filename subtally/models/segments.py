"""Segment paying subscribers by payment frequency, service count, spend and recency."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    log1p,
)

from subtally.functions.measures import sum_money
from subtally.functions.periods import is_on_or_before
from subtally.operators.events import event_day, is_payment, deduplicate_events
from subtally.storage.scratch import pin

_MEASURES = ("charge_count", "service_count", "spend", "idle_days")


def build_payment_profiles(events: DataFrame, report_date: date) -> DataFrame:
    """Return the payment count, paid service count, total spend and days since the last payment
    for each subscriber with a payment on or before `report_date`."""
    payments = events.filter(
        is_payment()
        & col("subscriber_id").isNotNull()
        & is_on_or_before("ts", report_date)
    )
    return (
        deduplicate_events(
            payments, "subscriber_id", "service_name", event_day(), "amount"
        )
        .groupBy("subscriber_id")
        .agg(
            count("*").alias("charge_count"),
            count_distinct("service_name").alias("service_count"),
            sum_money("amount").alias("spend"),
            datediff(lit(report_date), F.max("day")).alias("idle_days"),
        )
    )


def segment_subscribers(
    events: DataFrame, report_date: date, segment_count: int = 5
) -> DataFrame:
    """Add a zero-based k-means `segment` to the output of `build_payment_profiles`. Features are
    log-transformed and standardised so that neither resellers nor the currency scale dominate.
    """
    profiles = pin(build_payment_profiles(events, report_date))
    variation_checks = [F.min(name) < F.max(name) for name in _MEASURES]
    if not any(profiles.agg(*variation_checks).first()):
        return profiles.withColumn("segment", lit(0))
    log_features = profiles.withColumn(
        "logs", array_to_vector(array(*map(log1p, _MEASURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(log_features).transform(log_features)
    model = KMeans(k=segment_count, predictionCol="segment", seed=0, tol=0.01).fit(
        scaled
    )
    return model.transform(scaled).select(*profiles.columns, "segment")
