"""Tests that a study population is built for storage in bounded partitions, each with similar follow-up times."""

from pyspark.sql import functions as F

from carelines.layout import INTENT_TO_TREAT
from carelines.operators import populations, staging
from tests.comparing import assert_same_rows


def test_partitions_have_bounded_size_and_few_distinct_survival_times(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "RECORDS_PER_TASK", 400)
    pair_exprs = ("1L AS target_id", "2L AS comparator_id")
    questions = F.broadcast(spark.range(10).selectExpr(*pair_exprs, "id AS outcome_id"))
    members = spark.range(2000).selectExpr(
        *pair_exprs,
        "id AS subject_id",
        "int(id % 2) AS treatment",
        "id % 50 = 0 AS in_both",
        "DATE'2020-01-01' AS cohort_start_date",
        "DATE'2020-01-01' + int(id % 30) AS cohort_end_date",
        "DATE'2020-01-01' + int(id % 200) AS period_end",
        "map(id % 10, named_struct('prior', id % 7 = 0, 'first_day', 5, 'on_treatment', 1, 'observed', 1)) AS history",
    )
    partitioned_df = populations.build_study_population(
        populations.partition_by_risk_window(members, questions, [INTENT_TO_TREAT]),
        questions,
    )
    assert_same_rows(
        partitioned_df,
        populations.build_study_population(members, questions).where(
            f"analysis_id = {INTENT_TO_TREAT}"
        ),
    )
    partitions = (
        partitioned_df.select("survival_time", F.spark_partition_id().alias("task"))
        .toPandas()
        .groupby("task")
    )
    assert partitions.size().max() <= 1500
    assert partitions.survival_time.nunique().max() <= 20
