"""Complementary cell suppression: suppress enough larger counts that no small count can be recovered by differencing.

Every count is a sum or difference of independent variables, called its *linear form*. A suppressed count can be derived
exactly if its form is a linear combination of the published ones. Counts are published greedily in priority order, and
one is suppressed only if it would disclose a small count. No count is therefore suppressed unnecessarily, and the
result depends only on the counts.

This protects against exact disclosure only. A reader can still infer bounds on a count, for example from its total.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.functions.privacy import MIN_CELL_COUNT, is_small_cell
from carelines.layout import ARMS, POPULATION_KEY
from carelines.operators.staging import materialise

_ATTRITION_STEP_KEY = (*POPULATION_KEY, "sequence_number", "description")
_ATTRITION_COUNT_COLUMNS = [
    f"{arm}_{count_type}" for count_type in ("persons", "dropped") for arm in ARMS
]


class DisclosureError(ValueError):
    """Raised when a small count is published or can be derived from published counts."""


def protect_cross_table(
    counts: DataFrame, row: str, column: str, minimum: int = MIN_CELL_COUNT
) -> DataFrame:
    """Cross-tabulate `persons` by `row` and `column`, adding a `published` count that is null for suppressed cells.

    All totals are included, with null in the aggregated dimension. Supports any number of rows but only a few columns.

    In a row with a single small count, the next smallest count is also suppressed. A row's suppressed cells link their
    columns, and once two rows share a link they protect each other and all further rows with that link. Only a core
    subset therefore has to be solved jointly: the totals, two rows per column pair, and the row with the most cells
    and no small count, whose cells can be suppressed instead of totals.
    """
    row_window = Window.partitionBy(row).orderBy("persons", column)
    cells = materialise(
        counts.cube(row, column)
        .agg(F.expr("sum(persons) AS persons"))
        .where("persons > 0")
        .withColumn("small", is_small_cell("persons", minimum))
        .withColumn(
            "hidden",
            F.col("small")
            | (
                F.first("small").over(row_window)
                & (F.row_number().over(row_window) == 2)
            ),
        )
    )
    row_priorities = (
        cells.dropna(subset=row)
        .groupBy(row)
        .agg(F.expr("struct(bool_or(small), -count(*), max(persons)) AS merit"))
    )
    fallback_row_keys = [
        candidate[row] for candidate in row_priorities.orderBy("merit", row).take(1)
    ]
    cells = materialise(
        _flag_core_cells(cells, row, column).withColumn(
            "in_core", F.col("in_core") | F.col(row).isin(fallback_row_keys)
        )
    )
    has_one_small_cell = F.count_if("small").over(Window.partitionBy(row)) == 1
    is_outside_shared_link = (
        F.col("link_is_shared") & has_one_small_cell & ~F.col("hidden")
    )
    priority_columns = [
        ~is_outside_shared_link,
        F.col(row).isNotNull(),
        F.col(column).isNotNull(),
        -F.col("persons"),
        row,
        column,
    ]
    core_cells = _with_linear_forms(cells.where("in_core"), row, column).withColumn(
        "turn", F.struct(*priority_columns)
    )
    protected_cells = apply_complementary_suppression(core_cells).unionByName(
        cells.where("NOT in_core"), allowMissingColumns=True
    )
    return protected_cells.select(row, column, "persons", _published_count())


def validate_cross_table(
    table: DataFrame, row: str, column: str, minimum: int = MIN_CELL_COUNT
) -> None:
    """Raise `DisclosureError` if `table` discloses a small count. Accepts any table in `protect_cross_table` format."""
    cells = materialise(
        _flag_core_cells(table.withColumns(_audit_columns(minimum)), row, column)
    )
    has_one_suppressed_cell = (
        F.count_if("hidden").over(Window.partitionBy(row)) == 1
    ).alias("alone")
    _raise_if_disclosed(
        cells.select("*", has_one_suppressed_cell)
        .where("small AND (alone OR NOT hidden)")
        .count()
    )
    validate_suppression(_with_linear_forms(cells.where("in_core"), row, column))


def protect_attrition(attrition: DataFrame, minimum: int = MIN_CELL_COUNT) -> DataFrame:
    """Replace suppressed counts with null in uncensored `build_attrition_table` output, and validate the result.

    Populations are solved jointly because they share counts: a cohort's size appears in all its pairs, the count of
    persons in both cohorts appears in both arms and all outcomes, and the count with a prior outcome appears in both
    analyses. Final sizes get the highest publication priority, since they also appear in the results. The size of this
    table is bounded by the study settings.
    """
    variables_expr = """array(
        concat_ws(' ', 'cohort', own),
        concat_ws(' ', 'both', least(own, other), greatest(own, other)),
        concat_ws(' ', 'prior', own, other, outcome_id),
        concat_ws(' ', 'brief', own, other, outcome_id, analysis_id))"""
    remaining_form_expr = "map_from_arrays(slice(unknowns, 1, sequence_number), slice(array(1, -1, -1, -1), 1, sequence_number))"
    cells = (
        attrition.unpivot(
            list(_ATTRITION_STEP_KEY), _ATTRITION_COUNT_COLUMNS, "cell", "persons"
        )
        .where("persons IS NOT NULL")
        .selectExpr(
            "*", "cell LIKE 'target%' AS of_target", "cell LIKE '%dropped' AS is_drop"
        )
        .selectExpr(
            "*",
            "IF(of_target, target_id, comparator_id) own",
            "IF(of_target, comparator_id, target_id) other",
        )
        .withColumn("unknowns", F.expr(variables_expr))
        .withColumn(
            "form",
            F.expr(
                f"IF(is_drop, map(unknowns[sequence_number - 1], 1), {remaining_form_expr})"
            ),
        )
        .withColumn("later", F.expr("is_drop OR sequence_number < size(unknowns)"))
        .withColumn(
            "turn",
            F.struct("later", "sequence_number", "is_drop", *POPULATION_KEY, "cell"),
        )
        .select(
            *_ATTRITION_STEP_KEY,
            "cell",
            "persons",
            "form",
            "turn",
            is_small_cell("persons", minimum).alias("small"),
        )
    )
    protected_cells = materialise(
        apply_complementary_suppression(cells).select("*", _published_count())
    )
    validate_suppression(protected_cells.withColumns(_audit_columns(minimum)))
    return (
        protected_cells.groupBy(*_ATTRITION_STEP_KEY)
        .pivot("cell", _ATTRITION_COUNT_COLUMNS)
        .max("published")
    )


def apply_complementary_suppression(cells: DataFrame) -> DataFrame:
    """Set `hidden` for `small` cells and for cells whose `form` would disclose one, processing cells in `turn` order.

    All cells are processed in a single task, so their number must be bounded.
    """

    def flag_suppressed(table: pa.Table) -> pa.Table:
        table = table.sort_by("turn")
        system = _LinearSystem(table["form"].to_pylist())
        small_flags = table["small"].to_pylist()
        suppressed_flags = []
        for cell, is_small in enumerate(small_flags):
            suppressed_flags.append(
                is_small
                or any(small_flags[other] for other in system.given_away_by(cell))
            )
            if not suppressed_flags[-1]:
                system.learn(cell)
        return pa.table({"number": table["number"], "hidden": suppressed_flags})

    indexed_cells = materialise(
        cells.drop("hidden").withColumn("number", F.monotonically_increasing_id())
    )
    single_group = indexed_cells.select("number", "form", "small", "turn").groupBy()
    return indexed_cells.join(
        single_group.applyInArrow(flag_suppressed, "number long, hidden boolean"),
        "number",
    ).drop("number")


def validate_suppression(cells: DataFrame) -> None:
    """Raise `DisclosureError` if any `small` cell can be derived from the cells that are not `hidden`."""

    def count_exposed(table: pa.Table) -> pa.Table:
        system = _LinearSystem(table["form"].to_pylist())
        for cell, is_suppressed in enumerate(table["hidden"].to_pylist()):
            if not is_suppressed:
                system.learn(cell)
        return pa.table(
            {
                "exposed": [
                    sum(
                        map(
                            system.holds, pc.indices_nonzero(table["small"]).to_pylist()
                        )
                    )
                ]
            }
        )

    exposed_counts = (
        cells.select("form", "small", "hidden")
        .groupBy()
        .applyInArrow(count_exposed, "exposed long")
    )
    _raise_if_disclosed(sum(row.exposed for row in exposed_counts.collect()))


def _raise_if_disclosed(exposed: int) -> None:
    if exposed:
        raise DisclosureError(
            f"{exposed} small counts can be read or worked out from the published ones"
        )


def _published_count() -> Column:
    return F.expr("IF(hidden, NULL, persons) AS published")


def _audit_columns(minimum: int) -> dict[str, Column]:
    return {
        "small": is_small_cell("persons", minimum),
        "hidden": F.col("published").isNull(),
    }


def _flag_core_cells(cells: DataFrame, row: str, column: str) -> DataFrame:
    """Flag the totals and the first two rows of each column link as `in_core`.

    `link_is_shared` is true for those rows if they have a link in common with another row.
    """
    link_window = Window.partitionBy(column, "next")
    core_rows = (
        cells.where(F.col("hidden") & F.col(row).isNotNull())
        .withColumn(
            "next",
            F.lead(F.struct(column)).over(Window.partitionBy(row).orderBy(column)),
        )
        .where("next IS NOT NULL")
        .withColumn("place", F.row_number().over(link_window.orderBy(row)))
        .where("place <= 2")
        .withColumn("rows", F.count("*").over(link_window))
        .groupBy(row)
        .agg(F.expr("max(rows) = 2 AS link_is_shared"))
    )
    in_core = F.col("link_is_shared").isNotNull() | F.col(row).isNull()
    return (
        cells.join(core_rows, row, "left")
        .withColumn("in_core", in_core)
        .fillna(False, "link_is_shared")
    )


def _with_linear_forms(core_cells: DataFrame, row: str, column: str) -> DataFrame:
    """Add each cell's linear `form`.

    Each interior cell is a variable that contributes to three totals. Cells in non-core rows are treated as known.
    """
    cell_key = F.to_json(F.struct(row, column))
    forms = (
        core_cells.dropna(subset=[row, column])
        .withColumn("unknown", cell_key)
        .cube(row, column)
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(unknown, 1)))) AS form"
            )
        )
        .select(cell_key.alias("place"), "form")
    )
    return core_cells.withColumn("place", cell_key).join(forms, "place", "left")


class _LinearSystem:
    """Incremental Gaussian elimination over the linear forms of all cells.

    Publishing a cell eliminates one variable. A cell can be derived once its form is empty.
    """

    def __init__(self, forms: Iterable[Sequence[tuple[Hashable, int]] | None]):
        self._forms = [
            {variable: Fraction(coefficient) for variable, coefficient in form or ()}
            for form in forms
        ]
        self._holders: Mapping[Hashable, set[int]] = defaultdict(set)
        for cell, form in enumerate(self._forms):
            for variable in form:
                self._holders[variable].add(cell)

    def holds(self, cell: int) -> bool:
        return not self._forms[cell]

    def given_away_by(self, cell: int) -> list[int]:
        """Return the cells that publishing `cell` would disclose: those whose forms are scalar multiples of its form."""
        form = self._forms[cell]
        candidates = (
            (other, ratio)
            for other, ratio in self._sharing(form)
            if self._forms[other].keys() == form.keys()
        )
        return [
            other
            for other, ratio in candidates
            if all(
                self._forms[other][variable] == ratio * form[variable]
                for variable in form
            )
        ]

    def learn(self, cell: int) -> None:
        pivot_form = dict(self._forms[cell])
        for other, ratio in self._sharing(pivot_form):
            form = self._forms[other]
            for variable, coefficient in pivot_form.items():
                if residual := form.pop(variable, 0) - ratio * coefficient:
                    form[variable] = residual
                    self._holders[variable].add(other)
                else:
                    self._holders[variable].discard(other)

    def _sharing(self, form: dict) -> list[tuple[int, Fraction]]:
        """Return the cells containing the least frequent variable of `form`, each with its coefficient relative to `form`."""
        if not form:
            return []
        pivot = min(form, key=lambda variable: len(self._holders[variable]))
        return [
            (other, self._forms[other][pivot] / form[pivot])
            for other in self._holders[pivot]
        ]
