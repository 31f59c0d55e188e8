"""Study tables exposed as lazy attributes, each built from its upstream tables on first access.

`Cohorts` builds from the source records, `BucketedCohorts` from records bucketed by person, and `StoredCohorts` reads
the output of the cohort job; `Treatments` and `Comparisons` accept any of them. Tables used by several downstream
steps are materialised once in the scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelines.operators import (
    cohorts,
    comorbidity,
    comparisons,
    definitions,
    drug_cohorts,
    lines,
    pathways,
    populations,
    prescriptions,
    records,
    timeline,
)
from carelines.operators.cohort_specs import CohortSpec
from carelines.operators.definitions import (
    DRUG_CLASS,
    NEGATIVE_CONTROL,
    NEW_USER,
    OUTCOME,
    TARGET,
    DrugClass,
)
from carelines.operators.joins import materialise_lookup
from carelines.operators.look_back import join_prior_year_events
from carelines.operators.rules import (
    CONDITIONS,
    DRUGS,
    PROCEDURES,
    STUDY_CRITERIA,
    EntryCriteria,
)
from carelines.operators.staging import materialise, union_all
from carelines.operators.vocabulary import filter_by_set_names, resolve_concept_sets
from carelines.protocol import Protocol
from carelines.sources.database import Database
from carelines.sources.person_buckets import PersonBuckets
from carelines.sources.store import ParquetStore

KIDNEY_SET = "kidney"

# Tables whose row counts set the partition count for each cohort kind. An extract may have more persons than records.
_TARGET_SOURCE_TABLES = (CONDITIONS, records.PERSONS)
_OUTCOME_SOURCE_TABLES = (CONDITIONS, records.PERIODS)


class Cohorts:
    """Cohorts defined in the settings, built from the source records; `criteria` controls entry into drug cohorts."""

    def __init__(self, database: Database, criteria: EntryCriteria = STUDY_CRITERIA):
        self.database = database
        self.criteria = criteria

    @staticmethod
    def at(spark: SparkSession, database_dir: str) -> Cohorts:
        return Cohorts(Database.at(spark, database_dir))

    def defined(self, *kinds: str) -> DataFrame:
        """Return the cohort definitions of the given kinds."""
        return definitions.filter_by_kind(self.database.cohort_definition, *kinds)

    @cached_property
    def classes(self) -> list[DrugClass]:
        return definitions.collect_drug_classes(self.database.cohort_definition)

    @cached_property
    def concept_sets(self) -> DataFrame:
        database = self.database
        return materialise_lookup(
            resolve_concept_sets(
                database.concept_set, database.concept, database.concept_ancestor
            )
        )

    @cached_property
    def persons(self) -> DataFrame:
        return records.persons(self.database.person)

    @cached_property
    def periods(self) -> DataFrame:
        return records.periods(self.database.observation_period)

    @cached_property
    def conditions(self) -> DataFrame:
        return records.conditions(self.database.condition_occurrence)

    @cached_property
    def diagnosed(self) -> DataFrame:
        deduplicate = partial(
            self.database.distinct_by_person, tables=_TARGET_SOURCE_TABLES
        )
        return cohorts.get_first_diagnoses(
            self.conditions, self.concept_sets, deduplicate
        )

    @property
    def pathway_records(self) -> int:
        """Number of source records underlying the treatment spans and target cohorts."""
        return self.database.size(DRUGS) + self.database.size(records.PERSONS)

    def drugs(self, *kinds: str) -> DataFrame:
        """Return the drug product lookup table for the drug cohorts of the given kinds."""
        return drug_cohorts.build_concept_role_lookup(
            self.defined(*kinds), self.concept_sets
        )

    def entries(self, criteria: EntryCriteria, *kinds: str) -> DataFrame:
        """Return all entry events for the drug cohorts of the given kinds, with the `criteria` rules each passes."""
        role_lookup = drug_cohorts.build_concept_role_lookup(
            self.defined(*kinds), self.concept_sets, criteria
        )
        return drug_cohorts.entry_events(self.database, role_lookup, criteria)

    @cached_property
    def masks(self) -> DataFrame:
        return self.entries(self.criteria, DRUG_CLASS, NEW_USER)

    def qualified_spans(self, *kinds: str) -> DataFrame:
        """Return the qualifying spans for the drug cohorts of the given kinds, in a single pass over the records."""
        criteria = self.criteria.for_kinds(*kinds)
        role_lookup = drug_cohorts.build_concept_role_lookup(
            self.defined(*kinds), self.concept_sets, criteria
        )
        return drug_cohorts.qualified_spans(
            drug_cohorts.get_pruned_entry_events(self.database, role_lookup, criteria)
        )

    def targets_among(self, first_diagnoses: DataFrame) -> DataFrame:
        partition_by_person = partial(
            self.database.gathered_by_person, tables=_TARGET_SOURCE_TABLES
        )
        periods = records.get_partitioned_periods(self.database, _TARGET_SOURCE_TABLES)
        return cohorts.build_target_cohorts(
            partition_by_person(first_diagnoses),
            partition_by_person(self.persons),
            periods,
            self.defined(TARGET),
        )

    @cached_property
    def targets(self) -> DataFrame:
        return self.targets_among(self.diagnosed)

    @cached_property
    def treatment_spans(self) -> DataFrame:
        return drug_cohorts.build_drug_class_cohorts(self.qualified_spans(DRUG_CLASS))

    @cached_property
    def new_users(self) -> DataFrame:
        return drug_cohorts.build_new_user_cohorts(self.qualified_spans(NEW_USER))

    def outcome_episodes(
        self,
        outcome_definitions: DataFrame,
        episode_days: int = cohorts.OUTCOME_EPISODE_DAYS,
    ) -> DataFrame:
        """Build cohorts for the given outcome definitions, using an episode length of `episode_days`."""
        concepts = cohorts.get_outcome_concepts(outcome_definitions, self.concept_sets)
        periods = records.get_outermost_periods(self.database, _OUTCOME_SOURCE_TABLES)
        deduplicate = partial(
            self.database.distinct_by_person, tables=_OUTCOME_SOURCE_TABLES
        )
        return cohorts.build_outcome_cohorts(
            self.conditions, periods, concepts, episode_days, deduplicate
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.outcome_episodes(self.defined(OUTCOME))

    @cached_property
    def negative_controls(self) -> DataFrame:
        events = self.conditions.unionByName(
            records.get_procedure_events(self.database.procedure_occurrence)
        )
        return cohorts.build_negative_control_cohorts(
            events, self.defined(NEGATIVE_CONTROL), self.database.concept_ancestor
        )

    @cached_property
    def prescriptions(self) -> DataFrame:
        class_definitions = self.defined(DRUG_CLASS)
        return prescriptions.build_prescription_cohorts(
            self.database.drug_exposure, class_definitions, self.concept_sets
        )

    def observed(self, protocol: Protocol) -> DataFrame:
        """Return the persons under observation across the study period."""
        return prescriptions.get_observed_persons(
            self.persons, self.periods, protocol.start, protocol.end
        )

    def from_specs(self, specs: Sequence[CohortSpec]) -> DataFrame:
        """Build cohorts from `specs` rather than from the settings."""
        return timeline.build_cohorts(specs, self.database, self.concept_sets)

    def with_kidney_disease(self, index_rows: DataFrame) -> DataFrame:
        """Return the index rows with a kidney diagnosis in the year up to the index date, flagged as `kidney`."""
        diagnoses = self.conditions.join(
            filter_by_set_names(self.concept_sets, KIDNEY_SET), "concept_id"
        )
        return join_prior_year_events(
            index_rows, diagnoses.selectExpr("subject_id", "day", "true AS kidney")
        )

    def reusable(self, df: DataFrame) -> DataFrame:
        """Return one of this object's tables in a form that can be read repeatedly without recomputation."""
        return materialise(df)


class BucketedCohorts(Cohorts):
    """Cohorts built from `PersonBuckets`, so that windows and joins keyed by person need no shuffle.

    Cohort logic is independent per person, so each cohort is built separately for the bucketed records and for the
    few high-volume persons, then unioned.
    """

    def __init__(
        self,
        database: Database,
        buckets: PersonBuckets,
        criteria: EntryCriteria = STUDY_CRITERIA,
    ):
        super().__init__(buckets.whole(database), criteria)
        self.parts = [Cohorts(part, criteria) for part in buckets.parts(database)]
        for part in self.parts:
            part.concept_sets = self.concept_sets

    def _from_parts(self, build: Callable[[Cohorts], DataFrame]) -> DataFrame:
        return union_all(map(build, self.parts))

    @cached_property
    def diagnosed(self) -> DataFrame:
        return self._from_parts(lambda part: part.diagnosed)

    @cached_property
    def targets(self) -> DataFrame:
        return self._from_parts(lambda part: part.targets)

    @cached_property
    def treatment_spans(self) -> DataFrame:
        return self._from_parts(lambda part: part.treatment_spans)

    def entries(self, criteria: EntryCriteria, *kinds: str) -> DataFrame:
        return self._from_parts(lambda part: part.entries(criteria, *kinds))

    def qualified_spans(self, *kinds: str) -> DataFrame:
        return self._from_parts(lambda part: part.qualified_spans(*kinds))

    def outcome_episodes(
        self,
        outcome_definitions: DataFrame,
        episode_days: int = cohorts.OUTCOME_EPISODE_DAYS,
    ) -> DataFrame:
        return self._from_parts(
            lambda part: part.outcome_episodes(outcome_definitions, episode_days)
        )

    def from_specs(self, specs: Sequence[CohortSpec]) -> DataFrame:
        return self._from_parts(lambda part: part.from_specs(specs))


class StoredCohorts(Cohorts):
    """Cohorts read from the store written by `create_cohorts`. Each kind reads only its own partitions."""

    def __init__(self, database: Database, store: ParquetStore):
        super().__init__(database)
        self.store = store

    def _stored(self, kind: str, *extra_columns: str) -> DataFrame:
        partition_filter = F.col("cohort_id").isin(
            definitions.collect_cohort_ids(self.defined(kind))
        )
        return (
            self.store.read("cohort")
            .where(partition_filter)
            .select(*cohorts.COHORT_COLUMNS, *extra_columns)
        )

    @cached_property
    def targets(self) -> DataFrame:
        return self._stored(TARGET)

    @cached_property
    def treatment_spans(self) -> DataFrame:
        return self._stored(DRUG_CLASS)

    @cached_property
    def new_users(self) -> DataFrame:
        return self._stored(NEW_USER, "period_end")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self._stored(OUTCOME)

    @cached_property
    def negative_controls(self) -> DataFrame:
        return self._stored(NEGATIVE_CONTROL)

    @cached_property
    def prescriptions(self) -> DataFrame:
        return self.store.read("prescription")

    def reusable(self, df: DataFrame) -> DataFrame:
        return df


class Treatments:
    """Treatment pathways for all target cohorts, and lines of therapy for the main target cohort."""

    def __init__(self, source: Cohorts):
        self.cohorts = source
        self.database = source.database

    @classmethod
    def at(cls, spark: SparkSession, database_dir: str) -> Treatments:
        return cls(Cohorts.at(spark, database_dir))

    @cached_property
    def segments(self) -> DataFrame:
        source = self.cohorts
        return pathways.build_pathway_segments(
            source.targets,
            source.treatment_spans,
            source.classes,
            source.pathway_records,
        )

    @cached_property
    def events(self) -> DataFrame:
        return pathways.build_pathway_events(self.segments)

    @cached_property
    def paths(self) -> DataFrame:
        return pathways.count_named_paths(self.events, self.cohorts.classes)

    def _sequences_of(self, spans: DataFrame) -> DataFrame:
        main_target_ids = definitions.collect_cohort_ids(self.cohorts.defined(TARGET))[
            :1
        ]
        members = self.cohorts.targets.where(F.col("cohort_id").isin(main_target_ids))
        segments = pathways.build_pathway_segments(
            members, spans, self.cohorts.classes, self.cohorts.pathway_records
        )
        return pathways.sequences(pathways.build_pathway_events(segments)).drop(
            "target_id"
        )

    @cached_property
    def sequences(self) -> DataFrame:
        """Treatment sequence of each treated person in the main target cohort (the target with the lowest ID)."""
        return self._sequences_of(self.cohorts.treatment_spans)

    @cached_property
    def lines(self) -> DataFrame:
        spans = self.cohorts.reusable(self.cohorts.treatment_spans)
        return lines.build_therapy_lines(
            self._sequences_of(spans), spans, self.cohorts.periods
        )

    @cached_property
    def ends(self) -> DataFrame:
        return lines.compute_treatment_ends(
            self.lines, self.cohorts.prescriptions, self.cohorts.classes
        )

    @cached_property
    def starters(self) -> DataFrame:
        """Materialised index rows for covariate extraction, one per first line of therapy."""
        return materialise(lines.get_first_line_starters(self.ends))

    @cached_property
    def comorbidity(self) -> DataFrame:
        return comorbidity.compute_comorbidity_indices(self.starters, self.database)


class Comparisons:
    """Target-comparator drug pairs defined in the settings, with their outcomes and members."""

    def __init__(self, source: Cohorts):
        self.cohorts = source
        self.database = source.database

    @classmethod
    def at(cls, spark: SparkSession, database_dir: str) -> Comparisons:
        return cls(Cohorts.at(spark, database_dir))

    @cached_property
    def questions(self) -> DataFrame:
        """All target-comparator-outcome combinations to analyse."""
        return materialise_lookup(
            comparisons.get_comparison_outcomes(
                self.database.comparison, self.database.cohort_definition
            )
        )

    @cached_property
    def members(self) -> DataFrame:
        return comparisons.get_pair_members(
            self.cohorts.new_users, self.database.comparison
        )

    @cached_property
    def outcome_rows(self) -> DataFrame:
        """Union of the outcome and negative control cohorts."""
        return self.cohorts.outcomes.unionByName(self.cohorts.negative_controls)

    @property
    def outcome_records(self) -> int:
        """Number of source records underlying `outcome_rows`."""
        return self.database.size(CONDITIONS) + self.database.size(PROCEDURES)

    @cached_property
    def followed_members(self) -> DataFrame:
        """Pair members with their outcome history."""
        return populations.with_outcome_history(
            self.members, self.outcome_rows, self.outcome_records
        )

    @cached_property
    def exits(self) -> DataFrame:
        """Number of persons exiting each population per day of follow-up, with and without the outcome."""
        return populations.count_population_exits(
            materialise(self.followed_members), self.questions
        )
