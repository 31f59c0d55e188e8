"""Test that task count, not task size, grows with the input, regardless of spark.sql.shuffle.partitions."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators import drug_cohorts, joins, pathways, populations, staging
from carelines.operators.cohort_specs import CohortSpec, EraEnd, RecordSelector
from carelines.operators.definitions import DRUG_CLASS, NEW_USER
from carelines.operators.era_covariates import build_era_covariates
from carelines.operators.rules import CONDITIONS, CONFIRMED_CRITERIA, DRUGS
from carelines.plans.cohort_definitions import build_study_specs
from carelines.plans.study import Cohorts, Comparisons, Treatments
from tests.building import (
    DIAGNOSIS,
    DRUG_A,
    FRACTURE,
    ORIGIN,
    condition,
    override_conf,
    exposure,
    link,
    period,
    rows,
    small_database,
    table,
)
from tests.comparing import assert_same_rows, physical_plan

PERSONS, RECORDS_PER_TASK = 2000, 200


@pytest.fixture
def crowd(spark, monkeypatch) -> Cohorts:
    """Synthetic female patients, each with a diagnosis, a drug exposure and a fracture; enough for at least ten tasks."""
    monkeypatch.setattr(staging, "RECORDS_PER_TASK", RECORDS_PER_TASK, raising=False)
    conditions = [condition(DIAGNOSIS, -100), condition(FRACTURE, 20)]
    template_db = small_database(
        spark, drug_exposure=[exposure(DRUG_A, 0, 30)], condition_occurrence=conditions
    )

    def replicate_per_person(name: str) -> DataFrame:
        template_df = getattr(template_db, name)
        ids = {
            column: F.col("id")
            for column in ("person_id", f"{name}_id")
            if column in template_df.columns
        }
        return (
            spark.range(PERSONS, numPartitions=1)
            .crossJoin(F.broadcast(template_df))
            .withColumns(ids)
            .drop("id")
        )

    table_names = (
        "person",
        "observation_period",
        "drug_exposure",
        "condition_occurrence",
    )
    return Cohorts(
        template_db.replacing(
            **{name: replicate_per_person(name) for name in table_names}
        )
    )


@pytest.fixture
def scattered(crowd) -> Cohorts:
    """The `crowd` fixture with its diagnoses in multiple partitions, so that aggregating them requires a shuffle."""
    return Cohorts(
        crowd.database.replacing(
            condition_occurrence=crowd.database.condition_occurrence.repartition(2)
        )
    )


def assert_persons_per_task_bounded(df: DataFrame) -> None:
    assignments = df.select(
        "subject_id", F.spark_partition_id().alias("task")
    ).toPandas()
    assert assignments.subject_id.nunique() == PERSONS
    assert (
        assignments.groupby("task").subject_id.nunique().max() <= 1.2 * RECORDS_PER_TASK
    )


def assert_days_sufficiently_partitioned(df: DataFrame) -> None:
    partition_counts = re.findall(
        r"Exchange hashpartitioning\([^)]*\bday#[^)]* (\d+)\)", physical_plan(df)
    )
    assert (
        partition_counts
        and min(map(int, partition_counts)) >= PERSONS / RECORDS_PER_TASK
    )


def assert_person_shuffles_sufficiently_partitioned(df: DataFrame) -> None:
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*\bsubject_id#.* (\d+)\), [A-Z]",
        physical_plan(df),
    )
    assert (
        partition_counts
        and min(map(int, partition_counts)) >= PERSONS / RECORDS_PER_TASK
    )


def test_daily_aggregation_has_bounded_task_size(crowd):
    assert_days_sufficiently_partitioned(crowd.masks)


def test_timelines_have_bounded_task_size(crowd):
    assert_persons_per_task_bounded(
        crowd.from_specs(build_study_specs(crowd.database.cohort_definition))
    )


def test_entry_evaluation_has_bounded_task_size(crowd):
    assert_persons_per_task_bounded(crowd.masks)


def test_entry_evaluation_with_count_based_rules_has_bounded_task_size(crowd):
    assert_persons_per_task_bounded(crowd.entries(CONFIRMED_CRITERIA, NEW_USER))


@pytest.mark.parametrize("kind", ["treatment_spans", "new_users", "outcomes"])
def test_cohorts_have_bounded_task_size(crowd, kind):
    assert_persons_per_task_bounded(getattr(crowd, kind))


@pytest.mark.parametrize(
    "kind, span",
    [("treatment_spans", (0, 30)), ("new_users", (0, 30)), ("outcomes", (20, 385))],
)
def test_duplicate_and_nested_periods_are_dropped_without_hash_aggregate(
    spark, kind, span
):
    database = small_database(
        spark,
        observation_period=[
            period(),
            period(),
            period(-500, 25),
            period(-2500, None),
            period(-2500, None),
        ],
        drug_exposure=[exposure(DRUG_A, 0, 30)],
        condition_occurrence=[condition(DIAGNOSIS, -100), condition(FRACTURE, 20)],
    )
    cohort_df = getattr(Cohorts(database), kind)
    assert not re.search(
        r"Aggregate\(keys=\[subject_id#\w+, period_start#\w+, period_end#\w+]",
        physical_plan(cohort_df),
    )
    assert rows(cohort_df, "cohort_start_date", "cohort_end_date") == [span]


def test_same_day_entries_merge_into_treatment_spans_with_single_aggregate(spark):
    database = small_database(
        spark,
        observation_period=[period(-2000, 10), period(-1000, 20), period(-500, 3000)],
        drug_exposure=[
            exposure(DRUG_A, -90, -80),
            exposure(DRUG_A, 0, 30),
            exposure(DRUG_A, 40, 70),
        ],
    )
    spans_df = drug_cohorts.build_drug_class_cohorts(
        staging.materialise(Cohorts(database).qualified_spans(DRUG_CLASS))
    )
    assert physical_plan(spans_df).count("functions=[partial_") == 1
    assert rows(spans_df, "cohort_start_date", "cohort_end_date") == [
        (-90, -80),
        (0, 70),
    ]


def test_first_diagnoses_have_bounded_task_size(crowd):
    assert_persons_per_task_bounded(crowd.diagnosed)


def test_person_shuffles_upstream_of_segments_scale_with_input(scattered):
    assert_person_shuffles_sufficiently_partitioned(Treatments(scattered).segments)


def test_target_selection_has_bounded_task_size(crowd):
    assert_persons_per_task_bounded(crowd.targets)


def test_pathway_mining_has_bounded_task_size(crowd):
    assert_persons_per_task_bounded(Treatments(crowd).sequences)


def test_task_size_is_bounded_with_many_persons_and_few_records(crowd):
    filtered_tables = {
        name: getattr(crowd.database, name).where("person_id < 7")
        for name in (DRUGS, CONDITIONS)
    }
    sparse_study = Cohorts(crowd.database.replacing(**filtered_tables))
    top_df = pathways.get_top_pathways(
        pathways.clean_pathways(Treatments(sparse_study).paths),
        crowd.database.cohort_definition,
    )
    assert_person_shuffles_sufficiently_partitioned(top_df)
    assert_person_shuffles_sufficiently_partitioned(sparse_study.outcomes)
    assert rows(top_df, "step_1", "persons", "share") == [("A", 7, 1)]


def test_new_user_pair_join_has_bounded_task_size_without_auto_broadcast(spark, crowd):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        study = Comparisons(crowd)
        assert_persons_per_task_bounded(study.members)
        assert_person_shuffles_sufficiently_partitioned(study.followed_members)


def test_outcome_histories_have_bounded_task_size(crowd):
    assert_persons_per_task_bounded(Comparisons(crowd).followed_members)


def test_claim_deduplication_has_bounded_task_size(scattered):
    assert_person_shuffles_sufficiently_partitioned(scattered.outcomes)


def test_outcome_date_deduplication_has_bounded_task_size(crowd):
    assert_days_sufficiently_partitioned(
        populations.with_outcome_history(crowd.new_users, crowd.outcomes, PERSONS)
    )


def test_step_numbering_has_bounded_task_size(crowd):
    assert_persons_per_task_bounded(Treatments(crowd).events)


def test_span_segmentation_has_bounded_task_size(crowd):
    assert_persons_per_task_bounded(Treatments(crowd).segments)


def test_population_join_with_person_attributes_has_bounded_task_size(crowd):
    population_df = crowd.persons.selectExpr(
        "subject_id", "explode(sequence(1, 3)) AS outcome_id"
    )
    joined_df = joins.sort_merge_join(population_df, crowd.persons, ["subject_id"])
    assert_persons_per_task_bounded(joined_df)
    assert_same_rows(joined_df, population_df.join(crowd.persons, "subject_id"))


def test_timeline_supports_more_than_64_record_selectors(spark):
    study = Cohorts(
        small_database(spark, drug_exposure=[exposure(DRUG_A, 0, 30, supply=65)])
    )
    specs = [
        CohortSpec(supply, [RecordSelector(DRUGS, "a", supply)], exit=EraEnd("a", 0))
        for supply in range(70)
    ]
    assert rows(study.from_specs(specs), "cohort_id", "cohort_end_date") == [
        (supply, 30) for supply in range(66)
    ]


def test_each_era_merge_pass_uses_one_shuffle_with_bounded_task_size(spark, crowd):
    ancestor_links = [link(ancestor_id, DRUG_A) for ancestor_id in (5, 6, 7)]
    database = crowd.database.replacing(
        concept_ancestor=table(spark, "concept_ancestor", ancestor_links)
    )
    index_df = spark.range(PERSONS).select(
        F.col("id").alias("subject_id"), F.lit(ORIGIN).alias("index_date")
    )
    features_df = build_era_covariates(index_df, database)
    assert_person_shuffles_sufficiently_partitioned(features_df)
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(.*\bcode#.* (\d+)\), [A-Z]",
        physical_plan(features_df),
    )
    assert int(num_partitions) >= len(ancestor_links) * PERSONS / RECORDS_PER_TASK
