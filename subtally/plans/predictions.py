"""Model queries. Predictions are made as of a past month so that they can be backtested."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.periods import DayRange, first_of_month
from subtally.models import churn, forecast, projection, recommendations, segments
from subtally.plans import DEFAULT_REPORT_DATE
from subtally.sources.inputs import Inputs


def churn_scores(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Predict each subscription's churn probability for last month, as of the start of that month."""
    return churn.predict_churn(
        Inputs(spark, data_dir).events(), first_of_month(report_date, -1)
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return last month's daily revenue per service: the start-of-month forecast and the actuals."""
    inputs = Inputs(spark, data_dir)
    last_month = DayRange.month_of(report_date, -1)
    return forecast.forecast_revenue(
        inputs.events(), inputs.read("services"), last_month
    )


def subscriber_segments(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Group paying subscribers into five segments by payment behavior."""
    return segments.segment_subscribers(Inputs(spark, data_dir).events(), report_date)


def service_recommendations(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Recommend three services per subscriber, as of three months before the report month."""
    inputs = Inputs(spark, data_dir)
    return recommendations.recommend_services(
        inputs.events(), inputs.read("services"), first_of_month(report_date, -3)
    )


def subscriber_base_projection(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Project subscribers by number of active services for a year from the end of last month."""
    events = Inputs(spark, data_dir).events()
    return projection.project_subscriber_base(events, first_of_month(report_date, -1))
