"""Score streaming applications using precomputed history features and a saved model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.learning.logistic import INTERCEPT, LogisticModel
from riskloom.learning.scaling import StandardizerModel
from riskloom.plans import scoring, screening
from riskloom.runtime import materialize, release
from riskloom.sources import files
from riskloom.sources.extracts import read_extracts
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.tables import Table
from riskloom.sources.upserts import UpsertTable
from riskloom.streaming.sink import Feed, start_upsert_stream


@dataclass(frozen=True)
class ModelStore:
    """A directory of scoring artifacts: a combined history summary table and a scorecard."""

    spark: SparkSession
    folder: str

    @property
    def scorecard(self) -> Table:
        return Table(self.spark, self.folder, "scorecard")

    @property
    def summaries(self) -> UpsertTable:
        return UpsertTable(
            self.spark, files.join(self.folder, "history_summaries"), [APPLICANT_ID]
        )

    def prepare(self, extract_dir: str) -> None:
        """Build the history summaries and fit the model, unless a previous run already completed."""
        if self.scorecard.is_complete():
            return
        extracts = read_extracts(
            self.spark, extract_dir, "application_train", *screening.HISTORY_PREFIXES
        )
        self.summaries.upsert(
            screening.join_summaries(screening.summarize_histories(extracts)),
            "histories",
        )
        train_df = materialize(
            screening.build_screening_matrix(
                extracts["application_train"], [self.summaries.read()]
            )
        )
        self.scorecard.write(
            scoring.scorecard(
                self.spark, *scoring.scaled_logistic().fit(train_df).stages
            )
        )
        release(train_df)

    def model(self) -> PipelineModel:
        rows_by_feature = {
            row.feature: row
            for row in sorted(self.scorecard.read(scoring.SCORECARD_SCHEMA).collect())
        }
        intercept = rows_by_feature.pop(INTERCEPT).coefficient
        means, stddevs, coefficients = (
            {name: row[column] for name, row in rows_by_feature.items()}
            for column in ("mean_value", "deviation", "coefficient")
        )
        return PipelineModel(
            [StandardizerModel(means, stddevs), LogisticModel(coefficients, intercept)]
        )


def score_applications(
    spark: SparkSession, feed: Feed, store: ModelStore
) -> StreamingQuery:
    """Upsert each incoming application's default probability into the score table, exactly once.

    Each batch only reads the summary buckets that contain its applicants.
    """
    model = store.model()

    def score_batch(applications_df: DataFrame) -> DataFrame:
        summaries_df = store.summaries.read(only=applications_df.select(APPLICANT_ID))
        return scoring.default_probabilities(
            model, screening.build_screening_matrix(applications_df, [summaries_df])
        )

    return start_upsert_stream(
        feed.read(spark, "application_test"),
        feed,
        _score_table(spark, feed.output_dir),
        enrich=score_batch,
    )


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    return _score_table(spark, output_dir).read()


def _score_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, files.join(output_dir, "scores"), [APPLICANT_ID])
