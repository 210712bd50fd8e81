"""Turn per-customer metrics and cut points into snapshot rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.config import CUSTOMER, RUN_DATE, SNAPSHOT_COLUMNS, ScoringConfig
from customer_value.functions.scores import frequency_score, monetary_score, recency_score
from customer_value.operators.quantiles import cutpoints
from customer_value.session import fresh_folder


def attach_cutpoints(metrics: DataFrame, cuts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Give every metrics row its group's cut points.

    ``cuts`` holds one row per group (per run date), built from a bounded
    rank table, so it is broadcast; with no groups it is a single row.
    """
    by = list(by)
    if by:
        return metrics.join(F.broadcast(cuts), by, "inner")
    return metrics.crossJoin(F.broadcast(cuts))


def apply_scores(with_cuts: DataFrame, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Add r_score, f_score and m_score, then mask the NULL-key row.

    The NULL customer takes part in the cut points with its real total, but
    as in a key join it has no frequency or monetary value: both are NULL
    and its f_score and m_score are 1.
    """
    low, high = config.frequency_cuts
    null_key = F.col(CUSTOMER).isNull()
    scored = with_cuts.select(
        "*",
        recency_score(F.col("recency"), F.col("r_low"), F.col("r_high")).alias("r_score"),
        frequency_score(F.col("frequency"), low, high).alias("f_score"),
        monetary_score(F.col("monetary"), F.col("m_low"), F.col("m_high")).alias("m_score"),
    )
    one = F.lit(1).cast("long")
    return scored.withColumns(
        {
            "frequency": F.when(~null_key, F.col("frequency")),
            "monetary": F.when(~null_key, F.col("monetary")),
            "f_score": F.when(null_key, one).otherwise(F.col("f_score")),
            "m_score": F.when(null_key, one).otherwise(F.col("m_score")),
        }
    )


def stamp(scored: DataFrame, run_date=None) -> DataFrame:
    """Snapshot columns in their fixed order, with the run date as meta_created_at."""
    if run_date is not None:
        scored = scored.withColumn(RUN_DATE, F.lit(run_date))
    return scored.select(*SNAPSHOT_COLUMNS)


def materialize(df: DataFrame, name: str = "metrics") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    The per-customer metrics feed the cut points and the scores.  Keeping
    them on shared storage means the order scan runs once, every later pass
    reads only the columns it needs, and a lost executor costs a re-read,
    not a recompute from the orders.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def score_metrics(
    metrics: DataFrame,
    by: Sequence[str] = (),
    config: ScoringConfig = ScoringConfig(),
    run_date=None,
) -> DataFrame:
    """Snapshot rows from metrics: cut points per group, scores, stamp.

    ``metrics`` must read stored data: the cut points scan it several times.
    """
    cuts = cutpoints(metrics, by, config)
    scored = apply_scores(attach_cutpoints(metrics, cuts, by), config)
    return stamp(scored, run_date)
