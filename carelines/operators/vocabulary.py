"""Resolve concept sets against the vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_descendants(items: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """Expand each item to one row per descendant concept, including itself, replacing concept_id with the descendant's."""
    descendants = concept_ancestor.withColumnRenamed(
        "descendant_concept_id", "concept_id"
    )
    return (
        items.withColumnRenamed("concept_id", "ancestor_concept_id")
        .join(descendants, "ancestor_concept_id")
        .select(*items.columns)
    )


def filter_by_set_names(concept_sets: DataFrame, *set_names: str) -> DataFrame:
    """Filter resolved or unresolved concept sets to the given set names."""
    return concept_sets.where(F.col("set_name").isin(*set_names))


def get_included_items(concept_set: DataFrame, *set_names: str) -> DataFrame:
    """Return the inclusion items of the named sets, without expanding descendants or applying exclusions."""
    return filter_by_set_names(concept_set, *set_names).where("NOT is_excluded")


def resolve_concept_sets(
    concept_set: DataFrame, concept: DataFrame, concept_ancestor: DataFrame
) -> DataFrame:
    """Resolve concept sets to one row per set_name and member concept_id.

    An item matches its own concept if it exists in the vocabulary, valid or not, plus its valid descendants if
    include_descendants is set. Concepts matched by an excluded item are removed, however they were included.
    """
    items = concept_set.select(
        "set_name", "concept_id", "is_excluded", "include_descendants"
    )
    direct_items = items.withColumn("listed", F.lit(True))
    descendant_items = expand_descendants(
        items.where("include_descendants"), concept_ancestor
    ).withColumn("listed", F.lit(False))
    return (
        direct_items.unionByName(descendant_items)
        .join(concept, "concept_id")
        .where("listed OR invalid_reason IS NULL")
        .groupBy("set_name", "concept_id")
        .agg(F.expr("bool_or(is_excluded) AS excluded"))
        .where("NOT excluded")
        .drop("excluded")
    )
