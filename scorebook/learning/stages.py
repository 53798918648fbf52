"""Base classes that let this package's estimators and models run in a ``Pipeline`` and be persisted with it."""

from types import SimpleNamespace
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import SparkSession

from scorebook.learning.shared_steps import SharedSteps

PREDICTION_COLUMN = "prediction"


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage configured by keyword arguments. Each subclass's ``defaults`` are merged with its parents'."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **settings: Any):
        super().__init__()
        for klass in reversed(type(self).__mro__):
            self._setDefault(**vars(klass).get("defaults", {}))
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        """All parameter values, accessible by name."""
        return SimpleNamespace(
            **{param.name: self.getOrDefault(param.name) for param in self.params}
        )

    def with_settings(self, **changes: Any) -> Self:
        """Return a new stage of the same type with the given parameters overridden."""
        return type(self)(**vars(self.settings) | changes)


class Regressor(Stage, Estimator):
    """Base estimator for data encoded by ``features.Preprocessor``. The fitted model adds a ``prediction`` column."""

    label_col = Param(
        Params._dummy(), "label_col", "the column to predict", TypeConverters.toString
    )
    cores = Param(
        Params._dummy(),
        "cores",
        "how many cores a small fit spreads over; 0 for all",
        TypeConverters.toInt,
    )
    defaults = {"label_col": "label", "cores": 0}

    shared_steps: SharedSteps | None = None

    def sharing(self, steps: SharedSteps) -> Self:
        """Return a copy that shares intermediate results via ``steps``. All regressors using it must fit the same data."""
        regressor = self.with_settings()
        regressor.shared_steps = steps
        return regressor

    @property
    def n_passes(self) -> int:
        """The approximate number of passes over the data per fit, used to schedule long fits first."""
        return 1


class FittedStage(Stage, Model):
    """Base model that stores small state as parameters and saves tables or trees in subdirectories."""

    def save_parts(self, spark: SparkSession, folder: str) -> None:
        """Save the model data that is not stored in parameters."""
        raise NotImplementedError

    def load_parts(self, spark: SparkSession, folder: str) -> None:
        """Load the model data written by :meth:`save_parts`."""
        raise NotImplementedError

    def write(self) -> DefaultParamsWriter:
        """Return the writer used by ``save``."""
        return _FittedStageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return the reader used by ``load``."""
        return _FittedStageReader(cls)


class _FittedStageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_parts(self.sparkSession, path)


class _FittedStageReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage.load_parts(self.sparkSession, path)
        return stage
