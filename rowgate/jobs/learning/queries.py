"""Jobs that train and apply models on the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from rowgate.jobs.learning.ages import predict_ages
from rowgate.jobs.learning.offices import predict_offices
from rowgate.jobs.learning.outliers import rank_outliers
from rowgate.operators.validation import accepted
from rowgate.person_feed import HISTORY_END, INTAKE_RULES
from rowgate.sources.tables import read_events, read_table


def suggest_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an office for each event rejected with an empty office."""
    offices = read_table(spark, data_dir, "offices")
    return predict_offices(read_events(spark, data_dir), offices, HISTORY_END)


def estimate_missing_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an age for each event rejected with a null age."""
    return predict_ages(read_events(spark, data_dir), HISTORY_END)


def unusual_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accepted events by outlier score to find issues that no validation rule covers."""
    return rank_outliers(accepted(read_events(spark, data_dir), INTAKE_RULES))
