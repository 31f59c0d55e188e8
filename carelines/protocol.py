"""Per-run study configuration, separate from the study's settings tables."""

from dataclasses import dataclass
from datetime import date

from carelines.functions.privacy import MIN_CELL_COUNT
from carelines.operators.matching import CALIPER
from carelines.operators.propensity import PENALTY
from carelines.operators.scores import NUM_STRATA


@dataclass(frozen=True)
class Protocol:
    """Run parameters: the database, study period, minimum cell count and propensity score adjustment settings.

    `database_name` and `database_description` describe the database in the export, and default to its ID if empty.
    `penalty` is the regularisation strength of the propensity models, and `caliper` is in standard deviations of
    the logit of the propensity score.
    """

    database_id: str = "local"
    start: date = date(2012, 1, 1)
    end: date = date(2021, 12, 31)
    min_cell_count: int = MIN_CELL_COUNT
    penalty: float = PENALTY
    strata: int = NUM_STRATA
    caliper: float = CALIPER
    database_name: str = ""
    database_description: str = ""

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the study ends ({self.end}) before it starts ({self.start})"
            )
        if min(self.min_cell_count, self.penalty, self.caliper) < 0:
            raise ValueError("min_cell_count, penalty and caliper cannot be negative")
        if self.strata < 2:
            raise ValueError("at least two strata are needed")


DEFAULT_PROTOCOL = Protocol()
