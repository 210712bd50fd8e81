"""Groups of similar customers, found from the data by k-means.

Customers are compared by recency, the logarithm of their orders and the
signed logarithm of their amount, each scaled to the same spread.  The saved
model holds the scaling and the groups' centres, so a later run can assign
customers that it has never seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.config import CUSTOMER
from customer_value.operators.scoring import materialize

FEATURES = ("recency_days", "log_frequency", "log_monetary")
SEGMENT_COUNTS = range(3, 9)
SEGMENT_COLUMNS = (CUSTOMER, "recency", "frequency", "monetary", "segment")


def with_features(metrics: DataFrame) -> DataFrame:
    """Customers beside the figures by which they are compared; NULL keys are left out."""
    monetary = F.coalesce(F.col("monetary").cast("double"), F.lit(0.0))
    return metrics.where(F.col(CUSTOMER).isNotNull()).withColumns(
        {
            "recency_days": F.col("recency").cast("double"),
            "log_frequency": F.log(F.col("frequency").cast("double")),
            "log_monetary": F.signum(monetary) * F.log1p(F.abs(monetary)),
        }
    )


def _fit(scaled: DataFrame, k: int, seed: int) -> KMeansModel:
    return KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, featuresCol="scaled", predictionCol="nearest").fit(scaled)


def fit_segments(metrics: DataFrame, counts=SEGMENT_COUNTS, starts: int = 8) -> PipelineModel:
    """Group customers into the number of segments that sets them apart best.

    Each number in ``counts`` is tried once and judged by its silhouette, the
    distance to the next segment against that to the own one.  The chosen
    number is then tried from ``starts`` random starts, since one may end in
    a poor split; the tightest split stays.  Raises ValueError if there are
    fewer different customers than segments.
    """
    scaling = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        ]
    )
    examples = materialize(with_features(metrics).select(*FEATURES), "segment_examples")
    if examples.distinct().limit(max(counts)).count() < max(counts):
        raise ValueError(f"fewer than {max(counts)} different customers to group")
    scaler = scaling.fit(examples)
    scaled = materialize(scaler.transform(examples).select("scaled"), "segment_features")
    judge = ClusteringEvaluator(featuresCol="scaled", predictionCol="nearest")
    tried = {k: _fit(scaled, k, seed=1) for k in counts}
    chosen = max(counts, key=lambda k: judge.evaluate(tried[k].transform(scaled)))
    splits = [tried[chosen], *(_fit(scaled, chosen, seed) for seed in range(2, starts + 1))]
    tightest = min(splits, key=lambda model: model.summary.trainingCost)
    return PipelineModel([*scaler.stages, tightest])


def assign_segments(model: PipelineModel, metrics: DataFrame) -> DataFrame:
    """Each customer's metrics and the number, from 1, of the segment it is nearest to."""
    nearest = model.transform(with_features(metrics))
    return nearest.withColumn("segment", F.col("nearest").cast("long") + 1).select(*SEGMENT_COLUMNS)
