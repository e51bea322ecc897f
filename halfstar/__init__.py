"""Rating analytics on Spark: loading, splitting, additive models, tuning and monitoring."""

from halfstar.models.additive import (
    DAY,
    MOVIE,
    USER,
    AdditiveModel,
    Term,
    fit_effects,
    shrunk,
)
from halfstar.models.grid import PENALTY_GRID, fit_grid
from halfstar.models.store import load_model, save_model
from halfstar.operators.splits import stratified_holdout, three_way_split
from halfstar.plans.study import StudySettings, run_study, write_report
from halfstar.session import build_session
from halfstar.storage.scratch import release_scratch
from halfstar.storage.tables import Table

__all__ = [
    "DAY",
    "MOVIE",
    "PENALTY_GRID",
    "USER",
    "AdditiveModel",
    "StudySettings",
    "Table",
    "Term",
    "build_session",
    "fit_effects",
    "fit_grid",
    "load_model",
    "release_scratch",
    "run_study",
    "save_model",
    "shrunk",
    "stratified_holdout",
    "three_way_split",
    "write_report",
]
