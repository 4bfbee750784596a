"""Streaming monthly quality scores per agent, updated as reviews arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtally.functions.columns import sum_columns
from dialtally.functions.dates import parse_day
from dialtally.functions.numbers import SCORE_TYPE
from dialtally.operators import conform, quality
from dialtally.storage.stored_table import VersionedTable
from dialtally.streaming.job import StreamJob, count_row_occurrences

KEYS = ("agent", "period", "campaign")
SCHEMA = (
    "agent string, period int, campaign string,"
    f" evaluations bigint, hundredths bigint, min_score {SCORE_TYPE}"
)


class ReviewScoresStream(StreamJob):
    """Deduplicates reviews, however late a duplicate arrives, and adds them to agent totals.

    The state is one row per distinct in-scope review.
    """

    @property
    def table(self) -> VersionedTable:
        """The score totals table, partitioned by month."""
        return VersionedTable(
            self.spark, f"{self.folder}/scores", SCHEMA, resolve=_merge_score_totals
        )

    def start(self, raw_reviews: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job on a stream of raw reviews."""
        day = parse_day(F.col("called_at"), self.settings.date_formats)
        checks = conform.review_checks(raw_reviews, day, self.settings)
        new_reviews = count_row_occurrences(
            raw_reviews.filter(conform.passes_checks(checks))
        ).filter("is_new")
        return [self._append_updates(new_reviews, self.table, self._totals)]

    def result(self) -> DataFrame:
        """Return count, mean and min score per agent, month and campaign as of the last batch."""
        return self.table.read().select(
            *KEYS, "evaluations", quality.mean_score().alias("avg_score"), "min_score"
        )

    def _totals(self, raw_reviews: DataFrame) -> DataFrame:
        return (
            quality.normalize_agent_keys(conform.reviews(raw_reviews, self.settings))
            .groupBy(*KEYS)
            .agg(*quality.score_total_aggs(), F.min("score").alias("min_score"))
        )


def _merge_score_totals(totals: DataFrame) -> DataFrame:
    min_score = F.min("min_score").alias("min_score")
    return totals.groupBy(*KEYS).agg(
        *sum_columns(*quality.SCORE_TOTAL_COLUMNS), min_score
    )
