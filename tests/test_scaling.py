"""Scalability tests for inputs too large to broadcast and for data heavily skewed toward one person."""

import re

import pytest
from carelines.operators import covariates, records
from carelines.operators.look_back import join_prior_year_events
from carelines.operators.membership import apply_bloom_filter
from carelines.plans.study import Cohorts, Treatments
from tests.building import (
    CLASS_A,
    DIAGNOSIS,
    DRUG_A,
    ORIGIN,
    override_conf,
    period,
    rows,
    small_database,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_bloom_filter_keeps_all_cohort_members_with_few_false_positives(spark, size):
    events = spark.range(1_000_000).selectExpr("id AS subject_id")
    members = spark.range(size).selectExpr("int(50 * id) AS subject_id")
    with override_conf(spark, NO_BROADCAST_CONF):
        filtered_df = apply_bloom_filter(
            events, members.union(members), ["subject_id"], size
        )
        is_member = f"subject_id % 50 = 0 AND subject_id < 50 * {size}"
        member_count, total_count = filtered_df.selectExpr(
            f"count_if({is_member})", "count(*)"
        ).first()
    assert member_count == size and total_count <= size + 2000


def test_skewed_person_with_many_records_and_periods_does_not_cause_join_explosion(
    spark,
):
    database = small_database(
        spark, observation_period=[period(-2000 + n, 3000 - n) for n in range(1000)]
    )
    events = spark.range(1_000_000).selectExpr(
        "id", "1L AS person", f"DATE'{ORIGIN}' + int(id % 2000) AS day"
    )
    drugs = events.selectExpr(
        "id", "person", f"{DRUG_A}L", "0L", "day", "day", "1", "0L"
    )
    conditions = events.selectExpr("id", "person", f"{DIAGNOSIS}L", "day", "day", "0L")
    database = database.replacing(
        drug_exposure=drugs.toDF(*database.drug_exposure.columns),
        condition_occurrence=conditions.toDF(*database.condition_occurrence.columns),
    )
    treatment_ends = Treatments(Cohorts(database)).ends
    assert rows(treatment_ends, "class_id", "line_start", "last_exposure", "doses") == [
        (CLASS_A, 0, 1999, 1_000_000)
    ]
    index_df = events.selectExpr("person AS subject_id", "day AS index_date").distinct()
    assert (
        join_prior_year_events(index_df, records.drugs(database.drug_exposure)).count()
        == 2000
    )
    covariate_counts = covariates.count_subjects_by_covariate(
        index_df.selectExpr("*", "3 AS subjects"), [], database
    )
    assert (1000 * DRUG_A + covariates.DRUG_GROUP, 6000) in rows(covariate_counts)
