import math
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from carelines.operators import joins
from carelines.operators.joins import materialise_lookup
from carelines.operators.staging import (
    run_concurrently,
    materialise_with_cleanup,
    create_local_frame,
    materialise,
)
from carelines.sources.database import Database
from carelines.sources.folders import get_checkpoint_root
from carelines.sources.keyed_table import KeyedTable
from carelines.sources.schemas import SchemaError
from carelines.sources.store import (
    CsvStore,
    MissingTableError,
    ParquetStore,
    filter_partitions,
)
from tests.building import (
    override_conf,
    day,
    person,
    rows,
    corrupt_parquet_files,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows, physical_plan


@pytest.fixture(params=[ParquetStore, CsvStore])
def store(request, spark, tmp_path):
    return request.param(spark, str(tmp_path / "Süd = a store"))


def make_key_value_df(spark, *values):
    return create_local_frame(spark, values, "key long, value string")


def snapshot_files(folder) -> dict[Path, bytes]:
    return {
        file: file.read_bytes() for file in Path(folder).rglob("*") if file.is_file()
    }


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = (
        table(spark, "person", [person()])
        .drop("day_of_birth")
        .withColumn("year_of_birth", F.lit("1950"))
    )
    invalid_df.write.parquet(str(tmp_path / "person.parquet"))
    with pytest.raises(
        SchemaError,
        match="person: column year_of_birth is string, .* day_of_birth is missing",
    ):
        Database.checked(spark, str(tmp_path), "person")


def test_store_round_trips_edge_case_values(spark, store):
    texts = [
        None,
        "",
        " ",
        ' a,"b" ',
        "\\",
        '\\"',
        '"',
        '""',
        "Süd µ",
        "a\nb",
        "a\r\nb",
        "#",
        "null",
        "NA",
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, 1e308, math.inf, -math.inf, math.nan]
    values = [(2**62 + i, text, numbers[i % 7], day(i)) for i, text in enumerate(texts)]
    input_df = create_local_frame(
        spark, values, "id long, text string, number double, day date"
    )
    assert_same_rows(store.write("values", input_df), input_df, tolerance=0)


def read_table_directly(spark, store, name):
    """Return the table's rows using a plain Spark reader, bypassing the store."""
    reader = spark.read.schema("key long, value string").option("header", True)
    return rows(
        reader.load(f"{store.root.path}/{name}", store.file_format), "key", "value"
    )


def test_overwriting_table_from_itself_leaves_no_stale_rows(spark, store):
    initial_df = store.write("t", make_key_value_df(spark, (1, "a"), (2, "b")), ["key"])
    initial_fingerprint = store.fingerprint("t")
    assert (
        rows(store.write("t", initial_df.where("key = 2"), ["key"]))
        == read_table_directly(spark, store, "t")
        == [(2, "b")]
    )
    assert store.fingerprint("t") != initial_fingerprint


def test_replace_overwrites_only_given_partitions_even_with_empty_input(spark, store):
    store.write("t", make_key_value_df(spark, (1, "a"), (2, "b"), (-3, "c")), ["key"])
    untouched_files = snapshot_files(f"{store.root.path}/t/key=2")
    assert rows(
        store.replace("t", make_key_value_df(spark, (1, "new")), ["key"], [(1,)])
    ) == [(-3, "c"), (1, "new"), (2, "b")]
    assert rows(store.replace("t", make_key_value_df(spark), ["key"], [(-3,)])) == [
        (1, "new"),
        (2, "b"),
    ]
    assert read_table_directly(spark, store, "t") == [(1, "new"), (2, "b")]
    assert untouched_files == snapshot_files(f"{store.root.path}/t/key=2")
    assert "DataFilters: []" in physical_plan(store.read("t").where("key = 2"))


def test_store_refuses_to_overwrite_unmanaged_folder(spark, store):
    (store.root / "t").write_text("notes.txt", "somebody else's")
    for write_fn in (
        store.write,
        partial(store.replace, keys=["key"], partitions=[(1,)]),
    ):
        with pytest.raises(FileExistsError):
            write_fn("t", make_key_value_df(spark, (1, "a")))
    assert (store.root / "t").names() == ["notes.txt"]


def test_failed_write_preserves_existing_table(spark, store):
    with pytest.raises(MissingTableError):
        store.read("t")
    store.write("t", make_key_value_df(spark, (1, "a")))
    failing_df = spark.range(8).selectExpr(
        "id AS key", "IF(id = 7, raise_error('stopped'), 'half') AS value"
    )
    with pytest.raises(PySparkException):
        store.write("t", failing_df)
    assert rows(store.read("t")) == read_table_directly(spark, store, "t") == [(1, "a")]
    assert rows(store.write("t", make_key_value_df(spark, (2, "b")))) == [(2, "b")]


@pytest.mark.parametrize("stopped_mode", ["dynamic", "static"])
def test_read_fails_after_interrupted_partition_reload_until_retried(
    spark, store, monkeypatch, stopped_mode
):
    def interrupting_save(writer, *args, original_save=DataFrameWriter.save, **options):
        if (
            args[0].startswith(store.root.path)
            and options.get("partitionOverwriteMode") == stopped_mode
        ):
            raise InterruptedError
        original_save(writer, *args, **options)

    def load_partition(key, *parts):
        partition_df = create_local_frame(
            spark,
            [(key, part, "row") for part in parts],
            "key long, part long, value string",
        )
        return store.replace("t", partition_df, ["key"], [(key,)], split_by=["part"])

    load_partition(1, 10, 11, None)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "save", interrupting_save)
        load_partition(1, 11, 12)
    assert (1, 11) in rows(load_partition(2, 10), "key", "part")
    with pytest.raises(MissingTableError, match="key=1"):
        store.read("t")
    load_partition(1, 11, 12)
    assert rows(store.read("t"), "key", "part") == [(1, 11), (1, 12), (2, 10)]


def test_database_fingerprint_uses_files_and_falls_back_to_rows(spark, tmp_path):
    def make_person_df(birth_year):
        return table(spark, "person", [person(1, birth_year), person(2)])

    def open_database():
        return Database.at(spark, str(tmp_path))

    write_tables(spark, tmp_path, {"person": [person(1, 1950)]})
    initial_fingerprint = open_database().fingerprint("person", "concept")
    assert initial_fingerprint == open_database().fingerprint("person", "concept")
    write_tables(spark, tmp_path, {"person": [person(1, 1951)]})
    assert initial_fingerprint != open_database().fingerprint("person", "concept")
    base_df = make_person_df(1950)
    reordered_df = make_person_df(1950).repartition(2)
    changed_df = make_person_df(1951)
    fingerprints = [
        open_database().replacing(person=df).fingerprint("person")
        for df in (base_df, reordered_df, changed_df)
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_materialise_with_cleanup_deletes_only_its_own_intermediates(spark):
    existing_df = materialise(spark.range(2))
    intermediate_dfs = []

    def build():
        intermediate_dfs.extend(
            [
                materialise(existing_df),
                *run_concurrently(spark, lambda: materialise(spark.range(2, 3))),
            ]
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert (
        rows(materialise_with_cleanup(spark, build)) == [(0,), (1,), (2,)]
        and existing_df.count() == 2
    )
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for df in intermediate_dfs
        for file in df.inputFiles()
    )


def test_complete_builds_only_missing_partitions(spark, store):
    source_df = make_key_value_df(spark, (1, "a"), (3, "c"))
    requested_partitions = []

    def build(partitions):
        requested_partitions.extend(partitions)
        if requested_partitions == [(1,), (2,), (3,)]:
            raise InterruptedError
        return filter_partitions(source_df, ["key"], partitions)

    with pytest.raises(InterruptedError):
        store.complete("t", build, ["key"], [(1,), (2,), (3,)], per_job=1)
    for _ in range(2):
        assert rows(store.complete("t", build, ["key"], [(1,), (2,), (3,)])) == rows(
            source_df
        )
    assert requested_partitions == [(1,), (2,), (3,), (3,)]


def test_keyed_table_merge_upserts_and_deletes(spark, tmp_path):
    keyed_table = KeyedTable(ParquetStore(spark, str(tmp_path)), "t", ["key"])
    keyed_table.merge(
        make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"))
    )
    for _ in range(2):
        keyed_table.merge(
            make_key_value_df(spark, (1, "f"), (None, "g"), (4, "h")),
            cleared=make_key_value_df(spark, (1, ""), (2, "")),
        )
        assert rows(keyed_table.read()) == [(None, "g"), (1, "f"), (3, "d"), (4, "h")]
    assert read_table_directly(spark, keyed_table.store, "t") == rows(
        keyed_table.read()
    )


def test_merge_reads_only_affected_buckets_after_shuffle_partitions_change(
    spark, tmp_path
):
    store = ParquetStore(spark, str(tmp_path))
    updates_df = make_key_value_df(spark, (5, "new"))
    KeyedTable(store, "t", ["key"]).merge(
        make_key_value_df(spark, *((key, "old") for key in range(100)))
    )
    (bucket_row,) = rows(store.read("t").where("key = 5"), "bucket_of_8")
    assert (
        corrupt_parquet_files(tmp_path / "t", but=f"bucket_of_8={bucket_row[0]}") == 7
    )
    with override_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        reopened_table = KeyedTable(store, "t", ["key"])
        reopened_table.merge(updates_df)
        assert rows(reopened_table.read(only=updates_df)) == [(5, "new")]


def test_keyed_table_bucket_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("carelines.sources.keyed_table.ROWS_PER_BUCKET", 50)
    KeyedTable(ParquetStore(spark, str(tmp_path)), "t", ["id"]).merge(spark.range(1000))
    assert len(list(tmp_path.glob("t/bucket_of_20=*"))) == 20


def test_materialise_writes_to_checkpoint_dir(spark):
    (file,) = materialise(spark.range(3, numPartitions=1)).inputFiles()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert root.removeprefix("file:") in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_salted_join_preserves_duplicates_and_distributes_skewed_key(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    skewed_df = spark.range(9000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, id, 6) AS key"
    )
    details_df = spark.range(5000).selectExpr("id AS key", "id * 2 AS detail")
    with override_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = joins.salted_join(skewed_df, details_df, "key")
        assert rows(joined_df) == rows(skewed_df.join(details_df, "key"))
        assert max(rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < (
            2000,
        )


@pytest.mark.parametrize(
    "size, broadcast", [(0, True), (10, True), (11, True), (100, True), (101, False)]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch, size, broadcast):
    monkeypatch.setattr(joins, "INLINE_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    facts_df = spark.range(200)
    joined_df = facts_df.join(materialise_lookup(spark.range(size)), "id")
    assert joined_df.count() == size
    assert ("strategy=broadcast" in physical_plan(joined_df, "extended")) == broadcast


def test_lookup_above_inline_limit_is_computed_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "INLINE_ROWS", 10)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    assert (
        materialise_lookup(spark.range(100).mapInArrow(count_rows, "id long")).count()
        == row_counter.value
        == 100
    )
