"""Versioning and deployment of the deviation model. One version is deployed at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stardelta.jobs.stages import content_addressed_name
from stardelta.jobs.upserts import INITIAL_BATCH, RecommendationStore
from stardelta.operators.catalogue import recommend
from stardelta.operators.deviation import DeviationModel
from stardelta.operators.evaluation.trials import compare_on_common_ratings
from stardelta.sources import files
from stardelta.sources.scratch import store
from stardelta.sources.versioned import VersionedTable

DEPLOYED, CANDIDATE = "deployed", "candidate"


class ModelRegistry:
    """Stores each version's model, metrics and recommendations, along with a deployment log.

    Switching versions is a single commit to that log, made once the model and its recommendations are
    fully written. Nothing is deleted, so rolling back to a previous version needs no retraining.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._service = VersionedTable(spark, f"{path}/service", "version string")

    def train(self, ratings: DataFrame) -> str:
        """Return the content-addressed version for these ratings, training its model only if it does not exist."""
        version = content_addressed_name("ratings", ratings)
        if not DeviationModel.is_stored(self._spark, self._folder(version)):
            DeviationModel.fit(ratings, self._folder(version))
        return version

    def model(self, version: str) -> DeviationModel:
        """Load a version's model. A partially written model is treated as missing."""
        return DeviationModel.load(self._spark, self._folder(version))

    def in_service(self) -> str | None:
        """Return the deployed version, or None if there is none."""
        return next((row.version for row in self._service.read().head(1)), None)

    def published_lists(self) -> DataFrame:
        """Return all users' recommendations from the deployed version."""
        return self._lists(self.in_service()).read()

    def serve(self, version: str) -> None:
        """Deploy a new version or roll back to a previous one."""
        if version != self.in_service():
            self._lists(version).replace_all(
                recommend(self.model(version)), INITIAL_BATCH
            )
            self._service.replace(
                self._spark.range(1, numPartitions=1).select(
                    lit(version).alias("version")
                )
            )

    def promote_if_better(
        self, deployed: str, candidate: str, test: DataFrame
    ) -> DataFrame:
        """Evaluate both versions on valid test ratings and promote the candidate only if its RMSE is strictly lower.

        Returns the ``compare_on_common_ratings`` report with an added ``serving`` column. Each version's
        row is also written to its ``measures.json``.
        """
        versions = {DEPLOYED: deployed, CANDIDATE: candidate}
        report = store(
            compare_on_common_ratings(
                {role: self.model(version) for role, version in versions.items()}, test
            )
        )
        metrics = {row.model: row.asDict() for row in report.head(len(versions))}
        for role, version in versions.items():
            files.write_json(
                self._spark, f"{self._folder(version)}/measures.json", metrics[role]
            )
        is_better = (
            metrics[CANDIDATE]["n_common"]
            and metrics[CANDIDATE]["rmse"] < metrics[DEPLOYED]["rmse"]
        )
        winner = CANDIDATE if is_better else DEPLOYED
        self.serve(versions[winner])
        return report.withColumn("serving", col("model") == winner)

    def _folder(self, version: str) -> str:
        return f"{self._path}/versions/{version}"

    def _lists(self, version: str) -> RecommendationStore:
        return RecommendationStore(self._spark, f"{self._folder(version)}/lists")
