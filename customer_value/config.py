"""Parameters of the scoring job, with the defaults of the weekly run."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringConfig:
    """How customers are scored.

    lookback_days: the window holds orders from run_date - lookback_days to
        run_date, both ends included (721 dates by default).
    recency_percents / monetary_percents: the lower and upper percentile cut
        points taken from the customers' recency and monetary values.
    frequency_cuts: fixed order counts for f_score 2 and 3.
    exact: exact percentile cut points (distributed selection) when True,
        one-pass approximate percentiles when False.
    approx_accuracy: accuracy of the approximate percentile sketch; the rank
        error is at most n / approx_accuracy.
    """

    lookback_days: int = 720
    recency_percents: tuple[int, int] = (33, 67)
    monetary_percents: tuple[int, int] = (33, 67)
    frequency_cuts: tuple[int, int] = (2, 5)
    exact: bool = True
    approx_accuracy: int = 10000

    def approximate(self) -> "ScoringConfig":
        return ScoringConfig(
            self.lookback_days,
            self.recency_percents,
            self.monetary_percents,
            self.frequency_cuts,
            False,
            self.approx_accuracy,
        )


# Column names of the order source and the snapshot history.
CUSTOMER = "id_customer"
ORDER_DATE = "order_date"
AMOUNT = "sales_ar"
RUN_DATE = "meta_created_at"

SNAPSHOT_COLUMNS = (
    "id_customer",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "meta_created_at",
)

SNAPSHOT_SCHEMA_DDL = (
    "id_customer STRING, recency BIGINT, frequency BIGINT, monetary DECIMAL(28,2), "
    "r_score BIGINT, f_score BIGINT, m_score BIGINT, meta_created_at DATE"
)

# The weekly schedule: Monday 08:00 in Sydney, eight days after the run date
# (the end of the weekly interval the run date starts).
SCHEDULE_TZ = "Australia/Sydney"
SCHEDULE_HOUR = 8
SCHEDULE_DELAY_DAYS = 8

# Message handling limits of the status topic.
COMPLETION_TIMEOUT_SECONDS = 600
MESSAGE_RETENTION_SECONDS = 1200
