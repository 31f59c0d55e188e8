"""Streaming jobs that process prescriptions."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators.definitions import DRUG_CLASS
from carelines.operators.drug_cohorts import get_cohort_exposures
from carelines.operators.intervals import merge_spans
from carelines.operators.joins import broadcast_if_small
from carelines.operators.prescriptions import build_prescription_cohorts
from carelines.operators.staging import checkpoint_frame
from carelines.plans.study import Cohorts
from carelines.sources.keyed_table import KeyedTable
from carelines.sources.store import ParquetStore
from carelines.streaming.feeds import StreamingTableJob, cached_batch
from carelines.streaming.sightings import DeduplicatedTable

_VALIDATION_STATUS_SQL = """CASE WHEN stranger THEN 'unknown_person'
                  WHEN drug_exposure_end_date < drug_exposure_start_date THEN 'reversed_dates'
                  WHEN days_supply < 0 THEN 'negative_supply' ELSE 'accepted' END"""


class ExposureIngest(StreamingTableJob):
    """Deduplicates and validates prescriptions, accepting valid rows and quarantining the rest with a reason.

    The accepted and quarantined rows of a batch go to separate partitions in a single write.
    """

    name = "ingested_exposures"

    def __init__(self, store: ParquetStore, person: DataFrame):
        super().__init__(store)
        self.person = person
        start_month = F.trunc("drug_exposure_start_date", "month")
        self.table = DeduplicatedTable(
            store,
            self.name,
            ["drug_exposure_id"],
            start_month,
            split_by=["destination"],
        )

    @cached_property
    def _known_persons(self) -> KeyedTable:
        return KeyedTable.copy_of(self.person.select("person_id"), ["person_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_df, batch_id, self._judged)

    def _judged(self, batch_df: DataFrame) -> DataFrame:
        """Add the validation status and destination columns to a materialized batch."""
        person_ids_df = checkpoint_frame(batch_df.select("person_id").distinct())
        unknown_persons_df = checkpoint_frame(
            person_ids_df.join(
                self._known_persons.read(only=person_ids_df), "person_id", "left_anti"
            )
        )
        return (
            batch_df.join(
                broadcast_if_small(
                    unknown_persons_df.selectExpr("*", "true AS stranger")
                ),
                "person_id",
                "left",
            )
            .selectExpr(*batch_df.columns, f"{_VALIDATION_STATUS_SQL} AS status")
            .selectExpr(
                "*", "IF(status = 'accepted', status, 'quarantine') AS destination"
            )
        )

    def accepted(self) -> DataFrame:
        return self.table.read().where("destination = 'accepted'").drop("destination")

    def quarantine(self) -> DataFrame:
        return self.table.read().where("destination = 'quarantine'").drop("destination")

    def read(self) -> DataFrame:
        return self.accepted().unionByName(self.quarantine())


class MonthlyPrescriptions(StreamingTableJob):
    """Maintains exact distinct counts of prescriptions and persons per drug class and month.

    Distinct counts are not additive, so each prescription and person is stored once per class and month, and each
    batch recomputes the counts for the months it affects.
    """

    name = "monthly_prescription_counts"

    def __init__(self, store: ParquetStore, study: Cohorts):
        super().__init__(store)
        self.study = study
        dedup_key = ["month_start", "class_id", "is_person", "id"]
        self.sightings = DeduplicatedTable(
            store, "monthly_sightings", dedup_key, F.col("month_start")
        )
        self.table = KeyedTable(store, self.name, ["class_id", "month_start"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return build_prescription_cohorts(
            stream_df, self.study.defined(DRUG_CLASS), self.study.concept_sets
        ).selectExpr(
            "class_id",
            "trunc(start_date, 'month') AS month_start",
            "stack(2, false, drug_exposure_id, true, subject_id) AS (is_person, id)",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        monthly_groups = self.sightings.add(batch_df, batch_id).groupBy(*self.table.key)
        self.table.merge(
            monthly_groups.agg(
                F.expr("count_if(NOT is_person) AS prescriptions"),
                F.expr("count_if(is_person) AS persons"),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DrugEras(StreamingTableJob):
    """Maintains eras of continuous use per drug class and person.

    An era summarizes all of its prescriptions, so the stored eras are the only state needed. Each batch is merged
    with the existing eras of the affected persons, and the result is upserted.
    """

    name = "drug_eras"

    def __init__(self, store: ParquetStore, study: Cohorts):
        super().__init__(store)
        self.study = study
        self.table = KeyedTable(store, self.name, ["cohort_id", "subject_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        exposures_df = get_cohort_exposures(stream_df, self.study.drugs(DRUG_CLASS))
        return exposures_df.selectExpr(
            *self.table.key, "gap_days", "day AS era_start", "last_day AS era_end"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached_batch(batch_df):
            intervals_df = (
                self.table.read(only=batch_df).unionByName(batch_df)
                if self.table.exists()
                else batch_df
            )
            self.table.merge(
                merge_spans(
                    intervals_df,
                    [*self.table.key, "gap_days"],
                    "era_start",
                    "era_end",
                    "gap_days",
                )
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("gap_days")
