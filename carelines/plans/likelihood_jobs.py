"""Federated meta-analysis where sites share only likelihood curves: the site export and the central pooling job."""

from pyspark.sql import DataFrame

from carelines.operators.likelihood import (
    compute_likelihood_curves,
    compute_profile_intervals,
)
from carelines.operators.scores import NUM_STRATA, stratify
from carelines.plans.deliveries import (
    merge_deliveries,
    package_per_database,
    stored_by_delivery,
)
from carelines.plans.diagnostics_jobs import STUDY_KEY
from carelines.plans.network_jobs import META_ANALYSIS
from carelines.plans.outputs import OutputStores, with_database_id
from carelines.sources.folders import HadoopDirectory, new_scratch_path
from carelines.sources.store import CsvStore, ParquetStore

_SITE_STUDY_KEY = ["database_id", *STUDY_KEY]


def export_site_curves(
    population: DataFrame, outbox: HadoopDirectory, num_strata: int = NUM_STRATA
) -> list[str]:
    """Write one delivery per database_id of a scored population under a new directory and return the deliveries.

    Each site is stratified independently and exports one curve per study, with no person-level data or counts.
    """
    tables = {
        "database": population.select("database_id").distinct(),
        "likelihood_curve": compute_likelihood_curves(
            stratify(population, _SITE_STUDY_KEY, num_strata), _SITE_STUDY_KEY
        ),
    }
    return package_per_database(tables, outbox)


def pool_curves(store: ParquetStore, results_store: CsvStore) -> DataFrame:
    """Write and return per-site and pooled (`META_ANALYSIS`) profile likelihood intervals from merged deliveries."""
    curves = stored_by_delivery(store, "likelihood_curve")
    pooled = with_database_id(
        compute_profile_intervals(curves, STUDY_KEY), META_ANALYSIS
    )
    return results_store.write(
        "likelihood_pooling",
        compute_profile_intervals(curves, _SITE_STUDY_KEY).unionByName(pooled),
    )


def run_likelihood_pooling(
    population: DataFrame, outputs: OutputStores, outbox: str | None = None
) -> DataFrame:
    """Export the curves of the sites in `population`, merge them into `work/curves`, and pool all stored curves.

    A new delivery replaces that site's previous curves; curves from other sites are preserved.
    """
    spark = population.sparkSession
    store = ParquetStore(spark, (outputs.work.root / "curves").path)
    merge_deliveries(
        export_site_curves(
            population,
            HadoopDirectory(spark, outbox or new_scratch_path(spark, "outbox")),
        ),
        store,
    )
    return pool_curves(store, outputs.results)
