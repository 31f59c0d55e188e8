"""Lazily loaded input tables of a single database."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelines.operators.staging import repartition_by_record_count
from carelines.sources.fingerprints import list_data_files, fingerprint
from carelines.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, validate_schema

TableSource = Callable[[str], DataFrame]


class Database:
    """Health records, vocabulary, study settings and files from other studies.

    Each table in `SCHEMAS` is exposed as an attribute. `open_table` loads a table by name, so the same jobs
    run on a directory (`Database.at`), a catalog (`Database(spark, spark.table)`) or existing DataFrames.
    `fingerprint_source` returns rows that change whenever a table does; it defaults to the table itself.
    """

    person: DataFrame
    observation_period: DataFrame
    drug_exposure: DataFrame
    condition_occurrence: DataFrame
    procedure_occurrence: DataFrame
    concept: DataFrame
    concept_ancestor: DataFrame
    concept_set: DataFrame
    cohort_definition: DataFrame
    comparison: DataFrame
    comorbidity_item: DataFrame
    scored_population: DataFrame
    site_estimate: DataFrame

    # Whether all record tables are already co-partitioned by person when read.
    lies_by_person = False

    def __init__(
        self,
        spark: SparkSession,
        open_table: TableSource,
        fingerprint_source: TableSource | None = None,
    ):
        self.spark = spark
        self._open_table = open_table
        self._identify = fingerprint_source or open_table
        self._sizes: dict[str, int] = {}

    @classmethod
    def at(cls, spark: SparkSession, base_path: str) -> Database:
        """Read `<base_path>/<table>.parquet` with the declared schemas, without schema inference or validation."""
        return cls(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{base_path}/{name}.parquet"
            ),
            lambda name: list_data_files(spark, f"{base_path}/{name}.parquet"),
        )

    @classmethod
    def checked(cls, spark: SparkSession, base_path: str, *tables: str) -> Database:
        """Like `at`, but first validate the files of `tables` against their declared schemas.

        Spark reads a missing column as nulls, so jobs that ingest new data should use this constructor.
        """
        for name in tables:
            validate_schema(
                name,
                _add_missing_optional_columns(
                    name, spark.read.parquet(f"{base_path}/{name}.parquet")
                ).schema,
                SCHEMAS[name],
            )
        return cls.at(spark, base_path)

    def replacing(self, **tables: DataFrame) -> Database:
        """Return a copy of this database with the given tables overridden, for example by a newer release."""
        for name, df in tables.items():
            validate_schema(
                name, _add_missing_optional_columns(name, df).schema, SCHEMAS[name]
            )
        return Database(
            self.spark,
            lambda name: tables[name] if name in tables else getattr(self, name),
            lambda name: tables[name] if name in tables else self._identify(name),
        )

    def fingerprint(self, *tables: str) -> str:
        """Return a digest of `tables`, from file metadata for directory-backed tables and from the rows otherwise."""
        return fingerprint(
            {name: self._identify(name) for name in tables if self.has(name)}
        )

    def size(self, name: str) -> int:
        """Return a table's row count, cached after the first call. Counting Parquet rows reads no column data."""
        if name not in self._sizes:
            self._sizes[name] = getattr(self, name).count()
        return self._sizes[name]

    def gathered_by_person(
        self, df: DataFrame, tables: Iterable[str] = (), split_by: Iterable[str] = ()
    ) -> DataFrame:
        """Partition `df` by subject_id, deriving the partition count from the total row count of `tables`.

        The `split_by` columns extend the partition key, so a person's rows may then span several partitions.
        """
        return (
            df
            if self.lies_by_person
            else repartition_by_record_count(
                df, sum(map(self.size, tables)), "subject_id", *split_by
            )
        )

    def distinct_by_person(self, df: DataFrame, tables: Collection[str]) -> DataFrame:
        """Deduplicate `df` and partition it by person. Deduplication is partitioned on all columns to avoid skew."""
        repartitioned_df = self.gathered_by_person(
            df, tables, df.drop("subject_id").columns
        )
        return self.gathered_by_person(repartitioned_df.distinct(), tables)

    def has(self, name: str) -> bool:
        """Return whether an optional table exists."""
        try:
            return bool(getattr(self, name).columns)
        except AnalysisException as error:
            if error.getCondition() not in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
            ):
                raise
            return False

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no input table is called {name!r}")
        df = _add_missing_optional_columns(name, self._open_table(name))
        setattr(self, name, df)
        return df


def _add_missing_optional_columns(name: str, df: DataFrame) -> DataFrame:
    """Add any missing optional columns to `df` as typed nulls."""
    for column in OPTIONAL_COLUMNS.get(name, ()):
        if column not in map(str.lower, df.columns):
            df = df.withColumn(
                column,
                F.lit(None).cast(StructType.fromDDL(SCHEMAS[name])[column].dataType),
            )
    return df
