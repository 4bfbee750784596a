"""Monthly rollup of agent activity that preserves the set of days worked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.columns import sum_columns
from dialtally.functions.dates import day_bitmask
from dialtally.operators.conform import FUNNEL_MEASURES, TIME_MEASURES
from dialtally.operators.working_time import shift_unit_aggs


def roll_up_activity(activity: DataFrame) -> DataFrame:
    """Aggregate conformed activity by work order, period, campaign, agent and calendar ``month``.

    Both period and month are grouping keys because one period can include days from several
    months. ``days`` is a bitmask of the days worked and ``rows`` is the input row count. Measures
    keep their column names, so the rollup can replace the activity in downstream sums. The result
    also includes the ``shift_unit_aggs`` columns.
    """
    month = F.trunc("day", "month").alias("month")
    return activity.groupBy("ot", "period", "campaign", "agent", month).agg(
        *sum_columns(*FUNNEL_MEASURES, *TIME_MEASURES),
        day_bitmask(F.col("day")).alias("days"),
        F.count("*").alias("rows"),
        *shift_unit_aggs(),
    )
