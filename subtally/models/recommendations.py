"""Recommend additional services to each subscriber."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)

from subtally.conventions import REGISTER
from subtally.functions.measures import safe_ratio
from subtally.operators.cooccurrence import count_cooccurrences
from subtally.operators.events import (
    SUBSCRIPTION_KEYS,
    filter_identified_events,
    is_action,
)
from subtally.operators.joins import lookup_join
from subtally.operators.listings import active_services
from subtally.storage.scratch import pin

# Weight of the popularity prior, as an equivalent number of observed registrations.
_POPULARITY_WEIGHT = 20


def recommend_services(
    events: DataFrame, services: DataFrame, cutoff: date, max_offers: int = 3
) -> DataFrame:
    """For each subscriber who registered before `cutoff`, recommend the top `max_offers` active
    services they had never subscribed to, ranked from 1.

    Candidates are ranked by co-occurrence with the subscriber's most recently registered service,
    then by popularity. Each service has one ranking containing only co-occurring services, which
    avoids cross joining candidates with subscribers or logged service names.
    """
    subscriptions = pin(
        filter_identified_events(events)
        .filter(is_action(REGISTER) & (col("ts") < lit(cutoff)))
        .groupBy(*SUBSCRIPTION_KEYS)
        .agg(F.max("ts").alias("ts"))
    )
    subscribers = subscriptions.groupBy("subscriber_id").agg(
        F.max(struct("ts", "service_name")).service_name.alias("item_a"),
        collect_list("service_name").alias("had"),
    )
    subscriber_counts = subscriptions.groupBy("service_name").agg(
        count("*").alias("takers")
    )
    candidates = pin(
        active_services(services)
        .dropna()
        .join(subscriber_counts, "service_name", "left")
        .fillna(0, "takers")
    )
    popularity_ranking = candidates.agg(
        _collect_by_score_desc("service_name", col("takers"))
    ).scalar()
    ranking = concat(coalesce("ranking", array()), popularity_ranking)
    top_offers = F.slice(array_except(ranking, "had"), 1, max_offers)
    return (
        lookup_join(
            subscribers, _rank_candidates(subscriptions, candidates), ["item_a"]
        )
        .select(
            "subscriber_id", posexplode(top_offers).alias("offer_no", "service_name")
        )
        .withColumn("offer_no", col("offer_no") + 1)
    )


def _rank_candidates(subscriptions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return a `ranking` of co-occurring candidates for each subscribed service (`item_a`)."""
    popularity = safe_ratio("takers", candidates.agg(F.sum("takers")).scalar())
    return (
        count_cooccurrences(subscriptions, *SUBSCRIPTION_KEYS, partners=candidates)
        .join(candidates.withColumnRenamed("service_name", "item_b"), "item_b")
        .withColumn("score", col("owners") + _POPULARITY_WEIGHT * popularity)
        .groupBy("item_a")
        .agg(_collect_by_score_desc("item_b", col("score")).alias("ranking"))
    )


def _collect_by_score_desc(column: str, score: Column) -> Column:
    return sort_array(collect_list(struct(-score, column)))[column]
