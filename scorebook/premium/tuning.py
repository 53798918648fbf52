"""Tune a premium model's hyperparameters with a resumable, cross-validated grid search."""

import json
import uuid
from collections.abc import Mapping, Sequence
from itertools import product
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from scorebook.learning.stages import Regressor
from scorebook.premium.export import save_with_manifest
from scorebook.premium.fits import Fit, Record, folds, holdout, run_fits
from scorebook.premium.model import PremiumModel


class TuningResult(NamedTuple):
    """Scores for one hyperparameter combination. Only the best has a ``validation_rmse`` and a model in ``folder``."""

    settings: Mapping[str, Any]
    n_train: int
    fold_rmse: list[float]
    rmse_cv: float
    validation_rmse: float | None = None
    folder: str | None = None


def build_param_grid(**choices: Sequence[Any]) -> list[dict[str, Any]]:
    """Return every combination of the given hyperparameter values."""
    return [dict(zip(choices, values)) for values in product(*choices.values())]


def tune(
    df: DataFrame,
    regressor: Regressor,
    param_grid: Sequence[Mapping[str, Any]],
    output_dir: str,
    n_folds: int = 5,
    **scheduling_options: Any,
) -> list[TuningResult]:
    """Cross-validate each entry of ``param_grid`` on the training split and return the results, best first.

    ``df`` must be cleaned and materialized. Ties go to the earlier grid entry. The best candidate is refit on the
    full training set, saved under ``<output_dir>/models``, and only then evaluated on the validation set. Returns
    an empty list if there are fewer training rows than folds. Completed fits are recorded in ``<output_dir>/fits``,
    and ``scheduling_options`` are passed to ``fits.run_fits``.
    """
    holdout_split = holdout(df)
    fits_dir = f"{output_dir}/fits"
    names = [json.dumps(settings, sort_keys=True) for settings in param_grid]
    regressors = {
        name: regressor.with_settings(**settings)
        for name, settings in zip(names, param_grid)
    }
    with folds(holdout_split.rows.filter(~holdout_split.is_test), n_folds) as cv_splits:
        cv_records = run_fits(regressors, cv_splits, fits_dir, **scheduling_options)
    if not cv_records:
        return []

    def summarize_candidate(name: str, settings: Mapping[str, Any]) -> TuningResult:
        fold_rmse = [record["rmse"] for record in cv_records if record["model"] == name]
        return TuningResult(
            settings,
            cv_records[0]["n_train"] + cv_records[0]["n_test"],
            fold_rmse,
            fmean(fold_rmse),
        )

    def save_model(fit: Fit, model: PremiumModel) -> Record:
        folder = f"{output_dir}/models/{uuid.uuid4().hex}"
        save_with_manifest(
            model,
            fit.regressor,
            holdout_split.rows.filter(holdout_split.is_test),
            folder,
        )
        return {"folder": folder}

    best, *others = sorted(
        map(summarize_candidate, names, param_grid),
        key=lambda candidate: candidate.rmse_cv,
    )
    best_name = names[param_grid.index(best.settings)]
    (refit,) = run_fits(
        {best_name: regressors[best_name]},
        [holdout_split],
        fits_dir,
        save_model,
        **scheduling_options,
    )
    return [
        best._replace(validation_rmse=refit["rmse"], folder=refit["folder"]),
        *others,
    ]
