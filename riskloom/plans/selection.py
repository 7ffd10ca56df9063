"""Final step of every feature job: encode candidates with supervised binning and select by information value (IV)."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.learning.binning import (
    ENCODED_SUFFIX,
    MIN_IV,
    BinningModel,
    OptimalBinning,
)
from riskloom.learning.scaling import NullImputerModel, MeanImputer
from riskloom.learning.stages import FeaturePrefixer
from riskloom.runtime import run_tasks_concurrently
from riskloom.sources.schemas import IS_TRAIN, LABEL, string_attribute_columns

APPLICATION_PREFIX = "app_"
APPLICATION_PREBINS = 30


class CandidateForms(Enum):
    """Whether a history's candidate features are scored and output as raw or encoded values."""

    RAW_AND_ENCODED = auto()
    ENCODED = auto()
    RAW_JUDGED_ENCODED = auto()


@dataclass(frozen=True)
class SelectionResult:
    """The fitted encoder, the IV of each selected feature, and the number of raw and encoded candidates evaluated."""

    encoder: PipelineModel
    iv: dict[str, float]
    candidates: int


def select_history_features(
    candidates: DataFrame, forms: CandidateForms, missing_woe: float
) -> SelectionResult:
    """Fit bins and select features by IV on labelled applicants only. The encoder applies to all applicants.

    With `RAW_AND_ENCODED`, candidates that are constant across labelled applicants are dropped first.
    """
    model = OptimalBinning(LABEL, missing_woe=missing_woe).fit(candidates)
    if forms is CandidateForms.RAW_AND_ENCODED:
        non_constant_features = list(filter(model.varies, model.numeric))
        raw_ivs = {name: model.iv(name) for name in non_constant_features}
        encoded_ivs = _get_encoded_ivs(model, non_constant_features)
    elif forms is CandidateForms.ENCODED:
        raw_ivs = {}
        encoded_ivs = _get_encoded_ivs(model, model.numeric)
    else:
        raw_ivs = _get_encoded_ivs(model, model.numeric)
        encoded_ivs = {}

    selected_raw = _filter_by_min_iv(raw_ivs)
    selected_encoded = _filter_by_min_iv(encoded_ivs)
    encoder = PipelineModel(
        [model.only(list(selected_encoded), keep_raw=list(selected_raw))]
    )
    return SelectionResult(
        encoder,
        selected_raw | _add_encoded_suffix(selected_encoded),
        len(raw_ivs) + len(encoded_ivs),
    )


def select_application_features(candidates: DataFrame) -> SelectionResult:
    """Select by IV from all encoded features and the raw numeric features imputed with the training mean."""
    train = candidates.filter(F.col(IS_TRAIN) == 1)
    model, (imputer, imputed_binning_model) = run_tasks_concurrently(
        candidates.sparkSession,
        lambda: OptimalBinning(
            LABEL, string_attribute_columns(candidates), max_prebins=APPLICATION_PREBINS
        ).fit(train),
        lambda: Pipeline(stages=[MeanImputer(), OptimalBinning(LABEL)])
        .fit(train)
        .stages,
    )
    raw_ivs = {name: imputed_binning_model.iv(name) for name in imputer.values}
    encoded_ivs = _get_encoded_ivs(model, list(model.bins))

    selected_raw = _filter_by_min_iv(raw_ivs)
    selected_encoded = _filter_by_min_iv(encoded_ivs)
    selected_ivs = selected_raw | _add_encoded_suffix(selected_encoded)
    stages = [
        model.only(list(selected_encoded), keep_raw=list(selected_raw)),
        NullImputerModel({name: imputer.values.get(name) for name in selected_ivs}),
        FeaturePrefixer(APPLICATION_PREFIX),
    ]
    prefixed_ivs = {APPLICATION_PREFIX + name: iv for name, iv in selected_ivs.items()}
    return SelectionResult(
        PipelineModel(stages), prefixed_ivs, len(raw_ivs) + len(encoded_ivs)
    )


def _get_encoded_ivs(model: BinningModel, feature_names: list[str]) -> dict[str, float]:
    return {name: model.encoded_iv(name) for name in feature_names}


def _filter_by_min_iv(ivs: dict[str, float]) -> dict[str, float]:
    return {name: iv for name, iv in ivs.items() if iv >= MIN_IV}


def _add_encoded_suffix(ivs: dict[str, float]) -> dict[str, float]:
    return {name + ENCODED_SUFFIX: iv for name, iv in ivs.items()}
