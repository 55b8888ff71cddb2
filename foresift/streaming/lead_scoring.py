"""Exactly-once scoring of streaming leads with a pretrained model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foresift.plans.leads.inputs import DAY, KEY, TARGET
from foresift.plans.leads.logistic import SuccessModel
from foresift.streaming.files import start


@dataclass(frozen=True)
class LeadScoringStream:
    """Streaming lead scoring job. The model, scores and checkpoint are stored under ``path``."""

    spark: SparkSession
    path: str

    def fit(self, leads: DataFrame) -> None:
        """Fit the logistic regression model on the labeled leads and save it."""
        SuccessModel.fit(leads).save(self.spark, f"{self.path}/model")

    def follow(self, leads: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume scoring the unlabeled leads in the stream.

        Scoring is stateless. The file sink's metadata log prevents duplicates when a batch is replayed.
        """
        model = SuccessModel.restore(self.spark, f"{self.path}/model")
        scores_df = model.score(leads.filter(F.col(TARGET).isNull()), KEY, DAY)
        writer = scores_df.writeStream.format("parquet").option(
            "path", f"{self.path}/scores"
        )
        return start(writer, f"{self.path}/progress", interval)

    def scores(self) -> DataFrame:
        """Read all lead scores written so far."""
        return self.spark.read.schema(
            f"{KEY} string, {DAY} date, probability double"
        ).parquet(f"{self.path}/scores")
