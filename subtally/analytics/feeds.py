"""Data quality checks on the posting feeds, for issues that zero-filled reports would hide."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    to_date,
    when,
)

from subtally.conventions import (
    LISTING_STATUS_ACTIVE,
    SERVICE_ALIASES,
    SUBSCRIBER_KINDS,
)
from subtally.functions.measures import sum_or_zero
from subtally.functions.names import canonical
from subtally.functions.periods import DayRange
from subtally.operators.pruning import filter_by_days


def find_unreported_postings(
    subscriber_counts: DataFrame,
    channel_postings: DataFrame,
    services: DataFrame,
    channels: DataFrame,
    aliases: Mapping[str, str] = SERVICE_ALIASES,
) -> DataFrame:
    """Summarize postings excluded from all reports by feed, name and `reason`: 'no_date',
    'no_name', 'unknown' (not in the dimension table) or 'inactive' (present but not active).
    """
    service = canonical("service_name", aliases)
    return _summarize_unreported(
        subscriber_counts, services, col("kind"), service
    ).union(
        _summarize_unreported(
            channel_postings, channels, lit("channel"), col("channel")
        )
    )


def find_feed_gaps(
    revenue_postings: DataFrame,
    subscriber_counts: DataFrame,
    channel_postings: DataFrame,
) -> DataFrame:
    """Return date ranges in which a feed has no postings for a service or channel. Only gaps
    between two days with postings are detected."""
    day = to_date("created_at")
    posting_days = (
        revenue_postings.select(lit("revenue"), lit(None).cast("string"), day)
        .union(
            subscriber_counts.select("kind", "service_name", day).dropna(
                subset="service_name"
            )
        )
        .union(
            channel_postings.dropna(subset="channel").select(
                lit("channel"), "channel", day
            )
        )
        .toDF("feed", "member_name", "day")
        .dropna(subset="day")
        .distinct()
    )
    next_posting_day = lead("day").over(
        Window.partitionBy("feed", "member_name").orderBy("day")
    )
    return posting_days.select(
        "feed",
        "member_name",
        date_add("day", 1).alias("gap_start"),
        date_sub(next_posting_day, 1).alias("gap_end"),
        (datediff(next_posting_day, "day") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def find_subscriber_imbalances(
    subscriber_counts: DataFrame, days: DayRange
) -> DataFrame:
    """Return the services and days where the posted subscriber total does not reconcile with the
    previous day's total plus new subscribers minus cancellations."""
    is_accumulated, is_new, is_cancelled = (
        col("kind") == kind for kind in SUBSCRIBER_KINDS
    )
    is_same_day = col("day") == col("posted_on")
    return (
        filter_by_days(subscriber_counts, "created_at", days.with_days_before(1))
        .dropna(subset="service_name")
        .groupBy("service_name", "kind", to_date("created_at").alias("posted_on"))
        .agg(F.sum("quantity").alias("quantity"))
        .withColumn("day", explode(array("posted_on", date_add("posted_on", 1))))
        .filter(days.contains("day"))
        .groupBy("service_name", "day")
        .agg(
            sum_or_zero("quantity", where=is_accumulated & ~is_same_day).alias(
                "opening"
            ),
            sum_or_zero("quantity", where=is_new & is_same_day).alias("gained"),
            sum_or_zero("quantity", where=is_cancelled & is_same_day).alias("lost"),
            sum_or_zero("quantity", where=is_accumulated & is_same_day).alias(
                "closing"
            ),
        )
        .withColumn("imbalance", expr("closing - (opening + gained - lost)"))
        .filter(col("imbalance") != 0)
    )


def _summarize_unreported(
    postings: DataFrame, dimension: DataFrame, feed: Column, member_name: Column
) -> DataFrame:
    member_status = dimension.groupBy(member_name.alias("member_name")).agg(
        bool_or(col("status").eqNullSafe(LISTING_STATUS_ACTIVE)).alias("active")
    )
    reason = (
        when(col("undated"), "no_date")
        .when(col("member_name").isNull(), "no_name")
        .when(col("active").isNull(), "unknown")
        .when(~col("active"), "inactive")
    )
    is_undated = col("created_at").isNull()
    return (
        postings.groupBy(
            feed.alias("feed"),
            member_name.alias("member_name"),
            is_undated.alias("undated"),
        )
        .agg(
            count("*").alias("posting_count"), sum_or_zero("quantity").alias("quantity")
        )
        .join(member_status, "member_name", "left")
        .select(
            "feed", "member_name", reason.alias("reason"), "posting_count", "quantity"
        )
        .dropna(subset="reason")
    )
