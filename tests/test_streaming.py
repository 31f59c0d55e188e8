"""Test that each streaming job produces the batch result, even after failing in the middle of a micro-batch."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from carelines.operators import joins
from carelines.operators.staging import get_shuffle_partitions
from carelines.plans.study import Cohorts
from carelines.sources.store import ParquetStore
from carelines.streaming import sightings
from carelines.streaming.diagnoses import OutcomeMonitor, TargetCohorts
from carelines.streaming.feeds import read_parquet_stream
from carelines.streaming.prescriptions import (
    DrugEras,
    ExposureIngest,
    MonthlyPrescriptions,
)
from carelines.streaming.sightings import BATCHES_PER_COMPACTION, DeduplicatedTable
from tests.building import (
    BREAK,
    CLASS_A,
    DIAGNOSIS,
    DRUG_A,
    FRACTURE,
    STARTS_A,
    TARGET,
    condition,
    exposure,
    period,
    person,
    rows,
    small_database,
    corrupt_parquet_files,
    table,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Add a file to the source and run the job twice; the first run fails between the batch write and its commit."""

    def run(make_job, table_name, *records):
        source_dir = tmp_path / "feed"
        store = ParquetStore(spark, str(tmp_path / "store"))
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            table(spark, table_name, records).toArrow(),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        failing_job = make_job(store)
        original_apply = failing_job.apply

        def apply_then_fail(batch, batch_id):
            original_apply(batch, batch_id)
            raise InterruptedError("stopped on purpose")

        failing_job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            failing_job.catch_up(
                read_parquet_stream(spark, str(source_dir), table_name)
            )
        return make_job(store).catch_up(
            read_parquet_stream(spark, str(source_dir), table_name)
        )

    return run


def test_ingest_deduplicates_prescriptions_and_assigns_status(spark, deliver, tmp_path):
    make_job = partial(ExposureIngest, person=small_database(spark).person)
    send = partial(deliver, make_job, "drug_exposure")
    valid = exposure(DRUG_A, 900, supply=None)
    reversed_dates = exposure(DRUG_A, 5, 4, supply=-1)
    send(valid, valid, reversed_dates, exposure(DRUG_A, 6, 2, person_id=9))
    stored_df = send(
        valid,
        reversed_dates,
        {**valid, "drug_exposure_id": 1},
        exposure(DRUG_A, -900, supply=-1),
    )
    assert rows(stored_df, "drug_exposure_start_date", "status") == [
        (-900, "negative_supply"),
        (5, "reversed_dates"),
        (6, "unknown_person"),
        *[(900, "accepted")] * 2,
    ]
    assert (
        make_job(ParquetStore(spark, str(tmp_path / "store"))).quarantine().count() == 3
    )


def test_ingest_reads_each_source_row_once(spark, tmp_path):
    (source_dir := tmp_path / "feed").mkdir()
    records = [
        exposure(DRUG_A, 0),
        exposure(DRUG_A, 0),
        exposure(DRUG_A, 40, person_id=9),
    ]
    pq.write_table(
        table(spark, "drug_exposure", records).toArrow(), source_dir / "0.parquet"
    )
    job = ExposureIngest(
        ParquetStore(spark, str(tmp_path / "store")), small_database(spark).person
    )
    query = job.start(read_parquet_stream(spark, str(source_dir), "drug_exposure"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        len(records)
    ]


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, -1])
def test_ingest_keeps_prescriptions_with_null_id_person_or_start_date(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    for module in (joins, sightings):
        monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast_rows, raising=False)
    job = ExposureIngest(
        ParquetStore(spark, str(tmp_path)), small_database(spark).person
    )
    valid = {**exposure(DRUG_A, 0), "drug_exposure_id": 1}
    null_person = {**valid, "drug_exposure_id": 2, "person_id": None}
    null_start_date = {**valid, "drug_exposure_id": 3, "drug_exposure_start_date": None}
    null_id = {**valid, "drug_exposure_id": None}
    first_batch = [
        valid,
        {**valid, "days_supply": -1},
        null_person,
        null_start_date,
        null_id,
    ] * 2
    for batch_id, records in enumerate(
        [first_batch, [], [valid, null_person, null_id]]
    ):
        job.apply(table(spark, "drug_exposure", records), batch_id)
    assert rows(job.read(), "drug_exposure_id", "status") == [
        *[(None, "accepted")] * 2,
        (1, "accepted"),
        (1, "negative_supply"),
        (2, "accepted"),
        (3, "accepted"),
    ]


def test_write_splits_large_partition_across_tasks_and_limits_file_count(
    spark, tmp_path
):
    id_table = DeduplicatedTable(
        ParquetStore(spark, str(tmp_path)),
        "ids",
        ["id"],
        F.expr("IF(id < 6000, NULL, id % 20)"),
    )
    id_table.add(spark.range(8000), 0)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("ids/*/*.parquet")
    ]
    num_tasks = get_shuffle_partitions(spark)
    assert (
        sum(row_counts) == 8000
        and max(row_counts) <= 1.2 * 8000 / num_tasks
        and len(row_counts) <= 20 + num_tasks
    )


def test_late_prescription_updates_count_for_its_month(spark, deliver):
    send = partial(
        deliver,
        partial(MonthlyPrescriptions, study=Cohorts(small_database(spark))),
        "drug_exposure",
    )
    send(exposure(DRUG_A, 0), exposure(DRUG_A, 731))
    counts_df = send(
        exposure(DRUG_A, 0), exposure(DRUG_A, 9), exposure(DRUG_A, 30, person_id=2)
    )
    assert rows(counts_df) == [(CLASS_A, 0, 3, 2), (CLASS_A, 731, 1, 1)]


def test_late_batch_reads_and_compacts_only_its_month_partition(spark, tmp_path):
    job = ExposureIngest(
        ParquetStore(spark, str(tmp_path)), small_database(spark).person
    )
    job.apply(
        table(
            spark,
            "drug_exposure",
            [exposure(DRUG_A, start) for start in (0, 1, 40, 400)],
        ),
        0,
    )
    assert corrupt_parquet_files(tmp_path, but="part=2015-01-01") == 2
    job.apply(
        table(spark, "drug_exposure", [exposure(DRUG_A, 1), exposure(DRUG_A, 2)]),
        BATCHES_PER_COMPACTION,
    )
    (file,) = tmp_path.glob("*/part=2015-01-01/*/*.parquet")
    assert rows(spark.read.parquet(str(file)), "drug_exposure_start_date") == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "kind, table_name",
    [
        (
            lambda store, study: ExposureIngest(store, study.database.person),
            "drug_exposure",
        ),
        (MonthlyPrescriptions, "drug_exposure"),
        (DrugEras, "drug_exposure"),
        (TargetCohorts, "condition_occurrence"),
        (OutcomeMonitor, "condition_occurrence"),
    ],
)
def test_empty_source_produces_empty_table(spark, tmp_path, kind, table_name):
    (tmp_path / "feed").mkdir()
    job = kind(
        ParquetStore(spark, str(tmp_path / "store")), Cohorts(small_database(spark))
    )
    assert (
        rows(
            job.catch_up(read_parquet_stream(spark, str(tmp_path / "feed"), table_name))
        )
        == []
    )


def test_late_prescription_merges_two_eras(spark, deliver):
    send = partial(
        deliver,
        partial(DrugEras, study=Cohorts(small_database(spark))),
        "drug_exposure",
    )
    initial_eras_df = send(
        exposure(DRUG_A, 0, 10),
        exposure(DRUG_A, 80, 90),
        exposure(DRUG_A, 0, 1, person_id=2),
    )
    assert len(rows(initial_eras_df)) == 3
    assert rows(send(exposure(DRUG_A, 40, 50), exposure(DRUG_A, -9, -8))) == [
        (CLASS_A, 1, -9, 90),
        (CLASS_A, 2, 0, 1),
    ]


def test_earlier_diagnosis_updates_or_deletes_cohort_entry(spark, deliver):
    persons = [person(n) for n in (1, 2, 3)]
    periods = [period(person_id=n) for n in (1, 2, 3)]
    study = Cohorts(small_database(spark, person=persons, observation_period=periods))
    send = partial(deliver, partial(TargetCohorts, study=study), "condition_occurrence")
    assert (
        len(
            rows(send(*(condition(DIAGNOSIS, 0, person_id) for person_id in (1, 2, 3))))
        )
        == 3
    )
    updated_df = send(
        condition(DIAGNOSIS, -1500, 1),
        condition(DIAGNOSIS, -400, 2),
        condition(DIAGNOSIS, 9, 3),
    )
    assert rows(updated_df) == [(TARGET, 2, -400, 3000), (TARGET, 3, 0, 3000)]


def test_micro_batch_updates_state_once_per_person(spark, tmp_path):
    persons = [person(n) for n in (1, 2, 2, 3)]
    periods = [period(person_id=n) for n in (1, 2, 2, 3)]
    study = Cohorts(small_database(spark, person=persons, observation_period=periods))
    null_person = {**condition(DIAGNOSIS, 0), "person_id": None}
    null_start_date = {**condition(DIAGNOSIS, 0, 3), "condition_start_date": None}
    (source_dir := tmp_path / "feed").mkdir()
    for start in (0, -400):
        records = [
            condition(DIAGNOSIS, start, 1),
            *[condition(DIAGNOSIS, 9, 2)] * 2,
            null_person,
            null_start_date,
        ]
        pq.write_table(
            table(spark, "condition_occurrence", records).toArrow(),
            source_dir / f"{start}.parquet",
        )
    job = TargetCohorts(ParquetStore(spark, str(tmp_path / "store")), study)
    query = job.start(
        read_parquet_stream(
            spark, str(source_dir), "condition_occurrence", files_per_batch=1
        )
    )
    query.awaitTermination()
    assert rows(job.read()) == [(TARGET, 1, -400, 3000), (TARGET, 2, 9, 3000)]
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [4, 4]


def test_claims_during_treatment_are_counted_once(spark, deliver):
    study = Cohorts(small_database(spark, drug_exposure=[exposure(DRUG_A, 300, 400)]))
    send = partial(
        deliver, partial(OutcomeMonitor, study=study), "condition_occurrence"
    )
    assert rows(
        send(
            condition(FRACTURE, 300), condition(FRACTURE, 401), condition(FRACTURE, 400)
        )
    ) == [(STARTS_A, BREAK, 1, 400, 100, 1)]
    assert rows(send(condition(FRACTURE, 400), condition(FRACTURE, 301))) == [
        (STARTS_A, BREAK, 1, 301, 1, 2)
    ]
