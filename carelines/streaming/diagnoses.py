"""Streaming jobs that process diagnoses."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators import records
from carelines.operators.cohorts import (
    COHORT_COLUMNS,
    get_first_diagnoses,
    get_outcome_concepts,
    build_target_cohorts,
)
from carelines.operators.definitions import OUTCOME, TARGET
from carelines.operators.joins import broadcast_if_small
from carelines.operators.staging import checkpoint_frame
from carelines.plans.study import Cohorts
from carelines.sources.keyed_table import KeyedTable
from carelines.sources.store import ParquetStore
from carelines.streaming.feeds import StreamingTableJob, cached_batch
from carelines.streaming.sightings import DeduplicatedTable


class TargetCohorts(StreamingTableJob):
    """Maintains first-diagnosis cohorts. State is one date per person; eligibility is re-evaluated on each update."""

    name = "target_cohorts"

    def __init__(self, store: ParquetStore, study: Cohorts):
        super().__init__(store)
        self.study = study
        self.table = KeyedTable(store, self.name, ["subject_id"])

    @cached_property
    def _persons_and_periods(self) -> list[KeyedTable]:
        return [
            KeyedTable.copy_of(df, ["subject_id"])
            for df in (self.study.persons, self.study.periods)
        ]

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_first_diagnoses(
            records.conditions(stream_df), self.study.concept_sets
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached_batch(batch_df):
            # Checkpoint the keys: if a plan references the batch twice, Spark misses the cache and updates state again.
            affected_keys_df = checkpoint_frame(batch_df.select("subject_id"))
            persons_df, periods_df = (
                lookup_table.read(only=affected_keys_df)
                for lookup_table in self._persons_and_periods
            )
            self.table.merge(
                build_target_cohorts(
                    batch_df, persons_df, periods_df, self.study.defined(TARGET)
                ),
                cleared=affected_keys_df,
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*COHORT_COLUMNS)


class OutcomeMonitor(StreamingTableJob):
    """Tracks the first on-treatment claim and the claim count per new-user cohort, outcome and person.

    Duplicate claims are combined map-side, and matching claims are stored once, in `claim_buckets` partitions by
    person. Each batch re-aggregates the stored claims of its persons, so no task collects all of a person's claims.
    """

    name = "outcome_hits"

    def __init__(self, store: ParquetStore, study: Cohorts, claim_buckets: int = 32):
        super().__init__(store)
        self.study = study
        self.table = KeyedTable(
            store, self.name, ["cohort_id", "outcome_id", "subject_id"]
        )
        dedup_key = ["cohort_id", "outcome_id", "claim_id"]
        bucket_expr = F.pmod(F.xxhash64("subject_id"), claim_buckets)
        self.claims = DeduplicatedTable(store, "outcome_claims", dedup_key, bucket_expr)

    @cached_property
    def _new_users(self) -> KeyedTable:
        return KeyedTable.copy_of(self.study.new_users, ["subject_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            records.conditions(stream_df, "condition_occurrence_id AS claim_id")
            .join(
                get_outcome_concepts(
                    self.study.defined(OUTCOME), self.study.concept_sets
                ),
                "concept_id",
            )
            .selectExpr("cohort_id AS outcome_id", "subject_id", "claim_id", "day")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        claims_df = checkpoint_frame(batch_df.distinct())
        new_users_df = broadcast_if_small(
            checkpoint_frame(self._new_users.read(only=claims_df))
        )
        on_treatment_claims_df = (
            claims_df.join(new_users_df, "subject_id")
            .where("day > cohort_start_date AND day <= cohort_end_date")
            .selectExpr(
                "cohort_id",
                *claims_df.columns,
                "datediff(day, cohort_start_date) AS days_treated"
            )
        )
        self.table.merge(
            self.claims.add(on_treatment_claims_df, batch_id)
            .join(new_users_df, "subject_id", "left_semi")
            .groupBy(*self.table.key)
            .agg(
                F.expr("min(day) AS first_date"),
                F.expr("min(days_treated) AS days_to_first"),
                F.expr("count(*) AS claims"),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()
