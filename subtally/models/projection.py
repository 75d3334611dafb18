"""Project how many services current subscribers will hold in future months using a Markov chain."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    to_date,
)

from subtally.functions.periods import (
    DayRange,
    first_of_month,
    month_number,
    is_on_or_before,
)
from subtally.operators.events import compute_period_state_deltas

SERVICE_COUNT_BUCKETS = ("0", "1", "2", "3+")


def project_subscriber_base(
    events: DataFrame, month: date, observed_months: int = 12, months_ahead: int = 12
) -> DataFrame:
    """Project existing `subscribers` per service-count bucket (`holding`) at the end of `month` and
    each of the `months_ahead`, using transition rates from the `observed_months` up to `month`.
    """
    bucket_count = len(SERVICE_COUNT_BUCKETS)
    transition_counts = np.zeros((bucket_count, bucket_count))
    initial_counts = np.zeros(bucket_count)
    for row in _count_transitions(events, month, observed_months).collect():
        transition_counts[row.holding, row.holding] += row.quiet_months
        if row.next_holding is None:
            initial_counts[row.holding] = row.subscribers
        else:
            transition_counts[row.holding, row.next_holding] += row.subscribers
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    steps = np.arange(months_ahead + 1, dtype=np.int32)
    projection = {
        "months_ahead": np.repeat(steps, bucket_count),
        "holding": SERVICE_COUNT_BUCKETS * len(steps),
        "subscribers": np.concatenate(
            [
                initial_counts @ np.linalg.matrix_power(transition_matrix, n)
                for n in steps
            ]
        ),
    }
    return events.sparkSession.createDataFrame(pa.table(projection))


def _count_transitions(
    events: DataFrame, month: date, observed_months: int
) -> DataFrame:
    """Count transitions from `holding` after a month with events to `next_holding` after the
    subscriber's next such month (null if none), and sum the `quiet_months` between them.
    Returns at most 20 rows."""
    first_period, last_period = (
        month_number(lit(first_of_month(month, n))) for n in (-observed_months, 0)
    )
    history = events.filter(is_on_or_before("ts", DayRange.month_of(month).last))
    subscriber_window = Window.partitionBy("subscriber_id").orderBy("period")
    next_period = coalesce(lead("period").over(subscriber_window), last_period + 1)
    return (
        compute_period_state_deltas(
            history, greatest(month_number(to_date("ts")), first_period)
        )
        .groupBy("subscriber_id", "period")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "holding",
            least(
                F.sum("step").over(subscriber_window),
                lit(len(SERVICE_COUNT_BUCKETS) - 1),
            ),
        )
        .withColumn("next_holding", lead("holding").over(subscriber_window))
        .withColumn("quiet_months", next_period - col("period") - 1)
        .groupBy("holding", "next_holding")
        .agg(
            count("*").alias("subscribers"), F.sum("quiet_months").alias("quiet_months")
        )
    )
