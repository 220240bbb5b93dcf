"""Time-based split of events into training and prediction sets."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.functions.times import time_literal

TRAIN, TEST, REPAIR = "train", "test", "repair"


def role(is_labelled: Column, needs_repair: Column, train_cutoff: datetime) -> Column:
    """Return the `role` column, which assigns each event to the train, test or repair set.

    `needs_repair` takes precedence. Labelled events go to the train set if received before
    `train_cutoff` and to the test set otherwise. The role is null for all other events.
    """
    is_before_cutoff = F.col("received_at") < time_literal(train_cutoff)
    split = F.when(is_before_cutoff, TRAIN).otherwise(TEST)
    return F.when(needs_repair, REPAIR).when(is_labelled, split).alias("role")
