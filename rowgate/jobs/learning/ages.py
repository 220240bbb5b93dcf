"""Age imputation based on the hire date and the person's previously reported ages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.jobs.learning.holdout import TRAIN, role
from rowgate.operators.skew import lookup
from rowgate.person_feed import OLDEST, YOUNGEST, distinct_events
from rowgate.workspace import Stored, store


def predict_ages(events: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Predict ages for events with a null age and for holdout events with an age in range.

    A linear regression on the hire date gives a baseline, which is shifted towards the person's
    mean age. The lower their variance relative to the residual variance, the larger the shift, so
    consistent ages get high weight and those of an account shared by many people get little.
    """
    age = F.col("age")
    examples = distinct_events(
        events,
        role(age.between(YOUNGEST, OLDEST), age.isNull(), train_cutoff),
        "person_id",
        F.unix_date("hired_on").alias("hired"),
        age,
    )
    training = _fit_linear_regression(examples.filter(F.col("role") == TRAIN))
    to_predict = examples.filter(F.col("role") != TRAIN).drop("age")
    if not training.rows:
        return to_predict.select(
            "event_id", "role", F.lit(0.0).alias("estimated_age")
        ).limit(0)

    person_stats = _fit_person_stats(training.frame)
    baseline, residual_variance = _predict_linear(training.metrics)
    weight = F.greatest(1 - F.try_divide("variance", residual_variance), F.lit(0.0))
    estimate = baseline + F.coalesce(
        weight * (F.col("mean_age") - baseline), F.lit(0.0)
    )
    clamped = F.least(F.greatest(estimate, F.lit(YOUNGEST)), F.lit(OLDEST))
    return lookup(
        to_predict, person_stats, ["person_id"], spread_by=["event_id"], like=events
    ).select("event_id", "role", clamped.alias("estimated_age"))


def _fit_linear_regression(training: DataFrame) -> Stored:
    return store(
        training,
        "ages",
        slope=F.regr_slope("age", "hired"),
        intercept=F.regr_intercept("age", "hired"),
        explained=F.regr_r2("age", "hired"),
        mean=F.avg("age"),
        variance=F.var_pop("age"),
    )


def _predict_linear(metrics: dict) -> tuple[Column, Column]:
    """Return the prediction and its residual variance, falling back to the mean if it is null."""
    prediction = F.col("hired") * F.lit(metrics["slope"]) + F.lit(metrics["intercept"])
    unexplained = F.when(
        prediction.isNotNull(), 1 - (metrics["explained"] or 0.0)
    ).otherwise(1.0)
    variance = F.greatest(unexplained * metrics["variance"], F.lit(0.0))
    return F.coalesce(prediction, F.lit(metrics["mean"])), variance


def _fit_person_stats(training: DataFrame) -> Stored:
    """Return each person's `mean_age` and the predictive `variance` of their next reported age."""
    sample_size = F.col("seen")
    stats = store(
        training.filter(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.avg("age").alias("mean_age"),
            F.count("*").alias("seen"),
            (F.var_pop("age") * F.count("*")).alias("squares"),
        ),
        "person-ages",
        typical=F.avg(F.try_divide("squares", sample_size - 1)),
    )
    # Smooth each person's variance, using the average variance as one pseudo-observation.
    smoothed_variance = (
        F.col("squares") + F.lit(stats.metrics["typical"])
    ) / sample_size
    variance = (smoothed_variance * (1 + 1 / sample_size)).alias("variance")
    return stats.viewed_as(stats.frame.select("person_id", "mean_age", variance))
