"""Reading hand-edited lists and wording numbers and names for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelines.functions.privacy import MIN_CELL_COUNT, is_small_cell

# Eighteen digits always fit a bigint.
_IS_ID_SQL = r"piece RLIKE r'\A[0-9]{1,18}\z'"
_MAX_PLAUSIBLE_RATIO = 100
_INTERVAL = "%s (%s - %s)"
_INTERVAL_COLUMNS = ("rr", "ci95_lb", "ci95_ub")


def _pieces(text: str) -> str:
    return f"transform(split({text}, ';'), piece -> trim(piece))"


def parse_id_list(text: str) -> Column:
    """The ids in a list separated by semicolons. Pieces that are no id are passed over."""
    return F.expr(
        f"CAST(filter({_pieces(text)}, piece -> {_IS_ID_SQL}) AS array<bigint>)"
    )


def find_invalid_ids(text: str) -> Column:
    """The pieces of such a list that are neither an id nor empty."""
    return F.expr(f"filter({_pieces(text)}, piece -> piece != '' AND NOT {_IS_ID_SQL})")


def lower_first(text: str) -> Column:
    """A name as it is written inside a sentence."""
    return F.expr(f"lower(left({text}, 1)) || substr({text}, 2)")


def short_label(name: str) -> Column:
    """A name without its 'Chapter: ' prefixes, and in sentence case if it was all capitals."""
    label = f"substring_index({name}, ': ', -1)"
    return F.expr(
        f"IF({label} = upper({label}), left({label}, 1) || lower(substr({label}, 2)), {label})"
    )


def format_estimate(number: str) -> Column:
    """Two decimals, or 'NA' for a missing or runaway value. NaN sorts above every number."""
    return F.expr(
        f"IF({number} <= {_MAX_PLAUSIBLE_RATIO}, format_string('%.2f', {number}), 'NA')"
    )


def format_estimate_with_ci(prefix: str = "") -> Column:
    """'rr (lower - upper)' by `estimate_text`, from the columns that begin with `prefix`."""
    return F.format_string(
        _INTERVAL, *(format_estimate(prefix + name) for name in _INTERVAL_COLUMNS)
    )


def format_subgroup_ratio() -> Column:
    """'rr (lower - upper)' of a subgroup, whose bounds may be wide: one decimal above 10. Empty without a ratio."""
    numbers = (
        f"format_string(IF({name} > 10, '%.1f', '%.2f'), {name})"
        for name in _INTERVAL_COLUMNS
    )
    given = " AND ".join(f"{name} < double('inf')" for name in _INTERVAL_COLUMNS)
    return F.when(
        F.expr(given), F.format_string(_INTERVAL, *map(F.expr, numbers))
    ).otherwise("")


def format_count(count: str, minimum: int = MIN_CELL_COUNT) -> Column:
    """A count with commas between thousands, or '<5' where it is hidden."""
    return F.when(is_small_cell(count, minimum), f"<{minimum}").otherwise(
        F.format_number(count, 0)
    )


def format_summary_stats(prefix: str) -> dict[str, Column]:
    """The columns of `statistics.spread` as 'median[q1-q3]' and 'mean(sd)'."""
    q1, median, q3, mean, sd = (
        f"coalesce(format_number({prefix}_{part}, '0.##'), 'NA')"
        for part in ("q1", "median", "q3", "mean", "sd")
    )
    return {
        f"{prefix}_median_text": F.expr(f"concat({median}, '[', {q1}, '-', {q3}, ']')"),
        f"{prefix}_mean_text": F.expr(f"concat({mean}, '(', {sd}, ')')"),
    }
