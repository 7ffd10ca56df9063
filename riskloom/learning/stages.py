"""Base classes for using plain dataclasses as `pyspark.ml` pipeline stages."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import matrix
from riskloom.sources import files


class DataclassEstimator(Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class DataclassModel(Model, MLWritable, MLReadable):
    """A model whose state is stored in dataclass fields.

    `save` writes DataFrames as Parquet, pipeline models in their native format, and all other fields as JSON.
    """

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _DataclassModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _DataclassModelReader(cls)


@dataclass(eq=False)
class FeatureSelectorModel(DataclassModel):
    """Selects the named features from a feature matrix. Every feature selector produces this model."""

    names: list[str]

    @classmethod
    def from_report(
        cls, features: DataFrame, report: DataFrame
    ) -> FeatureSelectorModel:
        """Build a model from the features marked `selected` in a selector's report, preserving matrix order."""
        selected = {
            row.feature for row in report.filter("selected").select("feature").collect()
        }
        return cls(
            [name for name in matrix.get_feature_names(features) if name in selected]
        )

    def _transform(self, features: DataFrame) -> DataFrame:
        return matrix.select_features(features, self.names)


@dataclass(eq=False)
class FeaturePrefixer(DataclassModel):
    """Prepends `prefix` to every feature name in a feature matrix."""

    prefix: str

    def _transform(self, features: DataFrame) -> DataFrame:
        return matrix.prefix_features(features, self.prefix)


def to_mllib_input(features: DataFrame, label: str) -> DataFrame:
    """Convert a feature matrix to MLlib's `label` column and `features` vector. The matrix must not contain nulls."""
    return features.select(
        F.col(label).alias("label"),
        array_to_vector(F.col(matrix.FEATURES_COL)).alias("features"),
    )


class _DataclassModelWriter(MLWriter):
    def __init__(self, model: DataclassModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        state = {
            field.name: getattr(self.model, field.name) for field in fields(self.model)
        }
        tables = [name for name, value in state.items() if isinstance(value, DataFrame)]
        for name in tables:
            state.pop(name).write.parquet(files.join(path, name))
        pipelines = [
            name for name, value in state.items() if isinstance(value, PipelineModel)
        ]
        for name in pipelines:
            state.pop(name).save(files.join(path, name))
        metadata = {"state": state, "tables": tables, "pipelines": pipelines}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, metadata)


class _DataclassModelReader(MLReader):
    def __init__(self, model_class: type[DataclassModel]) -> None:
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> DataclassModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tables = {
            name: self.sparkSession.read.parquet(files.join(path, name))
            for name in metadata["tables"]
        }
        pipelines = {
            name: PipelineModel.load(files.join(path, name))
            for name in metadata.get("pipelines", [])
        }
        return self.model_class(**metadata["state"], **tables, **pipelines)
