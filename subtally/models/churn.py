"""Predict the probability that an active subscription is cancelled within the next month."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    struct,
    to_date,
    when,
)

from subtally.conventions import CANCEL, CHARGE, REGISTER
from subtally.functions.measures import sum_or_zero
from subtally.functions.periods import DayRange, day_bit, first_of_month, month_start
from subtally.operators.events import (
    EVENT_ORDER,
    SUBSCRIPTION_KEYS,
    filter_identified_events,
    is_action,
    is_payment,
    filter_state_events,
)
from subtally.operators.joins import flag_matching_keys
from subtally.operators.pruning import filter_by_days
from subtally.operators.sizing import repartition_by_input_size
from subtally.storage.scratch import pin, create_scratch_folder

_FEATURES = [
    "service_name",
    "channel",
    "log_age",
    "log_idle",
    "never_paid",
    "log_paid_days",
    "log_unpaid_days",
    "log_cancel_days",
    "cancelled_before",
]


def predict_churn(
    events: DataFrame, month: date, training_months: int = 3
) -> DataFrame:
    """Return a `churn_score` for each subscription active at the start of `month`, with a
    `cancelled` flag showing whether the log records a cancellation during that month.

    A logistic regression is trained on snapshots taken at the start of each of the preceding
    `training_months`. No data from the scored month leaks into the scores.
    """
    cutoffs = [
        first_of_month(month, -months_back)
        for months_back in range(training_months + 1)
    ]
    snapshots = pin(_build_feature_snapshots(events, cutoffs))
    is_training = col("cutoff") < lit(cutoffs[0])
    scored = _fit_and_score(
        snapshots.filter(is_training), snapshots.filter(~is_training)
    )
    cancellations = filter_by_days(events, "ts", DayRange.month_of(month)).filter(
        is_action(CANCEL)
    )
    return flag_matching_keys(
        scored, cancellations, SUBSCRIPTION_KEYS, "cancelled"
    ).select(*SUBSCRIPTION_KEYS, "cancelled", "churn_score")


def _build_feature_snapshots(events: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build features for the subscriptions active at each cutoff. `label` marks a cancellation in
    the month starting at the cutoff. Features count days, so duplicate events do not affect them.
    """
    history = filter_identified_events(events).filter(col("ts") < lit(max(cutoffs)))
    month = greatest(month_start("ts"), lit(first_of_month(min(cutoffs), -2))).alias(
        "month"
    )
    day_conditions = {
        "paid_days": is_payment(),
        "unpaid_days": is_action(CHARGE) & ~is_payment().eqNullSafe(True),
        "cancel_days": is_action(CANCEL),
    }
    # Finding the latest state requires a sort, so aggregate the far more numerous charges separately.
    states = (
        filter_state_events(history)
        .groupBy(*SUBSCRIPTION_KEYS, month)
        .agg(F.max(struct(*EVENT_ORDER, "action", "channel")).alias("state"))
    )
    activity = history.groupBy(*SUBSCRIPTION_KEYS, month).agg(
        F.max(when(is_payment(), col("ts"))).alias("last_paid"),
        *(
            bit_count(bit_or(when(condition, day_bit("ts")))).alias(name)
            for name, condition in day_conditions.items()
        ),
    )
    monthly = states.unionByName(activity, allowMissingColumns=True)
    is_before_cutoff = col("month") < col("cutoff")
    is_prior_month = col("month") == add_months("cutoff", -1)
    is_label_month = col("month") == col("cutoff")
    last_activity_date = to_date(greatest("state.ts", "last_paid"))
    return (
        # Each subscription now has at most two rows per month. Shuffle before exploding by cutoff.
        repartition_by_input_size(monthly, *SUBSCRIPTION_KEYS)
        .withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy(*SUBSCRIPTION_KEYS, "cutoff")
        .agg(
            F.max(when(is_before_cutoff, col("state"))).alias("state"),
            F.max(when(is_before_cutoff, col("last_paid"))).alias("last_paid"),
            *(
                log1p(sum_or_zero(name, where=is_prior_month)).alias(f"log_{name}")
                for name in day_conditions
            ),
            (sum_or_zero("cancel_days", where=is_before_cutoff) > 0).alias(
                "cancelled_before"
            ),
            (sum_or_zero("cancel_days", where=is_label_month) > 0)
            .cast("double")
            .alias("label"),
        )
        .filter(col("state.action") == REGISTER)
        .withColumns(
            {
                "channel": col("state.channel"),
                "log_age": log1p(datediff("cutoff", to_date("state.ts"))),
                "log_idle": log1p(datediff("cutoff", last_activity_date)),
                "never_paid": col("last_paid").isNull(),
            }
        )
        .select("subscriber_id", "cutoff", "label", *_FEATURES)
    )


def _fit_and_score(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    example_count, churn_count = training_df.agg(
        count("*"), sum_or_zero("label")
    ).first()
    if churn_count in (0, example_count):
        return scoring_df.withColumn(
            "churn_score", lit((churn_count + 1) / (example_count + 2))
        )
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=4096)
    regression = LogisticRegression(regParam=0.01, maxIter=50, family="binomial")
    # Save and reload: a freshly fitted model references the session, which is not always serializable.
    model_path = f"{create_scratch_folder(training_df.sparkSession)}/churn_model"
    regression.fit(hasher.transform(training_df)).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(scoring_df)
    )
    return predictions.withColumn("churn_score", vector_to_array("probability")[1])
