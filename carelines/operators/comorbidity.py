"""The three comorbidity indices reported in the baseline table.

The diagnoses and points for each component depend on the vocabulary and are configured in the settings table
`comorbidity_item`. The indices follow Charlson et al. (1987), Young et al. (2008) and Lip et al. (2010).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.functions.persons import FEMALE
from carelines.operators import records
from carelines.operators.covariates import summarize_continuous_covariates
from carelines.operators.joins import materialise_lookup
from carelines.operators.membership import prefilter_by_cohort
from carelines.operators.vocabulary import expand_descendants
from carelines.sources.database import Database

# Maps each index name to its covariate id.
COMORBIDITY_INDICES = {"charlson": 1901, "dcsi": 1902, "chads2_vasc": 1904}

# CHA2DS2-VASc adds one point each for age >= 65, age >= 75 and female sex.
_DEMOGRAPHIC_POINTS = f"IF(age >= 65, 1, 0) + IF(age >= 75, 1, 0) + IF(gender_concept_id = {FEMALE}, 1, 0)"


def compute_comorbidity_indices(index_df: DataFrame, database: Database) -> DataFrame:
    """Add charlson, dcsi and chads2_vasc scores to distinct index rows, using all diagnoses through the index date.

    An item matches its concept and, optionally, its descendants. Each component counts once, at its highest severity.
    `<index>_components` reports how many components are configured, so that a low score caused by incomplete settings
    is not mistaken for good health. Each person's history is first aggregated to the onset date per component and
    severity. `index_df` should be materialised.
    """
    items = database.comorbidity_item.where(
        F.col("index_name").isin(*COMORBIDITY_INDICES)
    )
    component_counts = dict(
        items.groupBy("index_name").agg(F.count_distinct("component")).collect()
    )
    expanded_items = items.unionByName(
        expand_descendants(
            items.where("include_descendants"), database.concept_ancestor
        )
    )
    onsets = (
        prefilter_by_cohort(records.conditions(database.condition_occurrence), index_df)
        .join(
            materialise_lookup(
                expanded_items.select(
                    "concept_id", "index_name", "component", "points"
                ).distinct()
            ),
            "concept_id",
        )
        .groupBy(
            F.expr("subject_id AS patient_id"), "index_name", "component", "points"
        )
        .agg(F.expr("min(day) AS onset"))
    )
    return (
        index_df.join(
            onsets, F.expr("subject_id = patient_id AND onset <= index_date"), "left"
        )
        .groupBy(*index_df.columns, "index_name", "component")
        .agg(F.expr("max(points) AS points"))
        .groupBy(*index_df.columns)
        .agg(
            *(
                F.expr(f"sum(IF(index_name = '{name}', points, 0)) AS {name}")
                for name in COMORBIDITY_INDICES
            )
        )
        .join(records.persons(database.person), "subject_id", "left")
        .withColumn("age", F.expr("year(index_date) - year_of_birth"))
        .withColumn("chads2_vasc", F.expr(f"chads2_vasc + {_DEMOGRAPHIC_POINTS}"))
        .selectExpr(
            *index_df.columns,
            *COMORBIDITY_INDICES,
            *(
                f"{component_counts.get(name, 0)}L AS {name}_components"
                for name in COMORBIDITY_INDICES
            ),
        )
    )


def summarize_comorbidity(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact percentiles per group and index, including zeros."""
    summary = summarize_continuous_covariates(
        scores.unpivot(list(keys), list(COMORBIDITY_INDICES), "measure", "value"), keys
    )
    covariate_ids = F.create_map(
        *(F.lit(value) for entry in COMORBIDITY_INDICES.items() for value in entry)
    )
    return summary.select(
        *keys,
        covariate_ids[F.col("measure")].cast("long").alias("covariate_id"),
        F.col("measure").alias("index_name"),
        *summary.drop(*keys, "measure").columns,
    )
