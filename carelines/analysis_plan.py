"""Declarative configuration of the effect estimation analyses to run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from carelines.layout import INTENT_TO_TREAT, ON_TREATMENT
from carelines.operators.matching import CALIPER, MAX_RATIO
from carelines.operators.propensity import (
    CANDIDATE_PENALTIES,
    FOLDS,
    MAX_ITERATIONS,
    PENALTY,
)
from carelines.operators.scores import EQUIPOISE_BOUNDS, NUM_STRATA


@dataclass(frozen=True)
class CrossValidation:
    """Settings for selecting the best of `penalties` by k-fold cross-validation."""

    penalties: tuple[float, ...] = CANDIDATE_PENALTIES
    folds: int = FOLDS

    def __post_init__(self) -> None:
        if self.folds < 2 or min(self.penalties, default=-1) < 0:
            raise ValueError(
                "cross-validation needs two folds or more, and penalties that are not negative"
            )


@dataclass(frozen=True)
class PropensityModel:
    """Propensity model settings. If `use_lists` is false, each pair's included and excluded concepts are ignored."""

    use_lists: bool = True
    penalty: float | CrossValidation = PENALTY
    max_iterations: int = MAX_ITERATIONS


@dataclass(frozen=True)
class Stratification:
    """Settings for stratifying into `count` strata at quantiles of the target arm's propensity scores."""

    count: int = NUM_STRATA

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError("at least two strata are needed")


@dataclass(frozen=True)
class Matching:
    """Settings for matching each target subject to up to `max_ratio` comparators."""

    max_ratio: int = 1
    caliper: float = CALIPER

    def __post_init__(self) -> None:
        if self.max_ratio < 1 or self.caliper < 0:
            raise ValueError(
                "matching needs a ratio from 1 and a caliper that is not negative"
            )


@dataclass(frozen=True)
class Design:
    """Adjustment settings for a population. `trim_to` is the inclusive range of preference scores to keep."""

    risk_window: int = ON_TREATMENT
    model: PropensityModel = PropensityModel()
    trim_to: tuple[float, float] = (0.0, 1.0)
    adjustment: Stratification | Matching = Stratification()

    def __post_init__(self) -> None:
        if self.risk_window not in (ON_TREATMENT, INTENT_TO_TREAT):
            raise ValueError("the risk window is ON_TREATMENT or INTENT_TO_TREAT")


@dataclass(frozen=True)
class Analysis:
    analysis_id: int
    description: str
    design: Design = Design()


@dataclass(frozen=True)
class AnalysisPlan:
    """The analyses to run.

    `controls` maps (target, comparator) pairs to their negative controls. Unlisted pairs use all negative controls.
    """

    analyses: Sequence[Analysis]
    controls: Mapping[tuple[int, int], Sequence[int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.analyses or len(
            {analysis.analysis_id for analysis in self.analyses}
        ) < len(self.analyses):
            raise ValueError(
                "a plan needs at least one analysis, and each an id of its own"
            )


_CV_SCORE_MODEL = PropensityModel(penalty=CrossValidation())
_CV_SCORE_MODEL_ALL_COVARIATES = PropensityModel(
    use_lists=False, penalty=CrossValidation()
)

# The study's sensitivity analyses. All are trimmed to equipoise and use a cross-validated penalty.
SENSITIVITY_PLAN = AnalysisPlan(
    [
        Analysis(
            11,
            "On treatment, trimmed and stratified",
            Design(ON_TREATMENT, _CV_SCORE_MODEL, EQUIPOISE_BOUNDS),
        ),
        Analysis(
            12,
            "Intent to treat, trimmed and matched at a variable ratio",
            Design(
                INTENT_TO_TREAT, _CV_SCORE_MODEL, EQUIPOISE_BOUNDS, Matching(MAX_RATIO)
            ),
        ),
        Analysis(
            13,
            "On treatment, trimmed and stratified, without limits on covariates",
            Design(ON_TREATMENT, _CV_SCORE_MODEL_ALL_COVARIATES, EQUIPOISE_BOUNDS),
        ),
    ]
)
