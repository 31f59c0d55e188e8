"""Weighted source mixing by Pareto order sampling (Rosén, 1997), using only built-in DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.llm.columns import pack_row, unpack_row, text_or_empty, word_count
from carelines.operators.joins import broadcast_if_small
from carelines.operators.staging import materialise

MAX_COPIES = 3

# Number of ranks, starting at the cutoff, considered for filling the remaining gap. The gap is less than one document.
NUM_FILL_CANDIDATES = 256


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with the null source last."""
    cycle_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ) % len(cycle)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit([float(weight) for weight in cycle])[cycle_idx])
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    preference: Column | None = None,
    size_ratio: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    num_fill_candidates: int = NUM_FILL_CANDIDATES,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    A total budget of `size_ratio` times the corpus size is allocated to sources by `weights` (`source`, `weight`).
    Each target is capped at `max_copies` times the source size, and the excess is redistributed to the other sources
    by weight. Every document first gets `floor(target / source_size)` guaranteed copies. To fill the remainder,
    documents are ranked by their random odds divided by their inclusion odds and selected in that order. A document
    that would exceed the target is skipped in favour of any of the next `num_fill_candidates` that fit, so a very long
    document at the cutoff does not skew the result: the error is at most half the shortest unselected candidate.

    `size` defaults to the word count. The inclusion probability of the sampled copy is proportional to `preference`,
    which defaults to the logarithm of the size and so slightly favours full documents over stubs.

    The random draw depends only on `doc_id` and `seed`, so results are deterministic regardless of partitioning, and
    rows with equal rank, such as duplicates, are selected or skipped together. Null is treated as a regular source.
    A source with no positive weight or no words gets no copies. A null size counts as 0, and a null preference as
    the minimum.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    preference = (
        F.log(size + 2)
        if preference is None
        else F.nanvl(preference.cast("double"), F.lit(0.0))
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / float(1 << 52)
    scored_docs = docs.select(
        pack_row(docs),
        _null_safe_source_key(),
        size.alias("size"),
        F.least(F.greatest(preference, F.lit(1e-9)), F.lit(1e9)).alias("preference"),
        (uniform / (1 - uniform)).alias("random_odds"),
    )
    doc_stats = materialise(scored_docs.drop("row"))
    quotas = materialise(_compute_quotas(doc_stats, weights, size_ratio, max_copies))
    cutoffs = materialise(
        quotas.join(
            _compute_cutoffs(_with_pareto_rank(doc_stats, quotas), num_fill_candidates),
            "key",
            "left",
        )
    )
    is_sampled = (
        "remainder > 0 AND (cut IS NULL OR rank < cut OR array_contains(fillers, rank))"
    )
    mixed = _with_pareto_rank(scored_docs, cutoffs).withColumn(
        "copies", F.expr(f"int(certain + IF({is_sampled}, 1, 0))")
    )
    return unpack_row(mixed, "size", "source_size", "target", "copies")


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 0-based `copy` index."""
    return mixed.where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, size_ratio: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, guaranteed copies (`certain`) and the `remainder` left to sample.

    Uses water-filling: sources reach their cap in order of capacity per unit of weight. The final level is the highest
    budget per unit of weight available to any source once all preceding sources are at capacity.
    """
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    fill_order = Window.orderBy(F.try_divide("room", "weight"), "key")
    all_sources = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.coalesce(
        F.sum("room").over(fill_order.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    remaining_weight = (
        F.sum("weight").over(all_sources)
        - F.sum("weight").over(fill_order)
        + F.col("weight")
    )
    return (
        doc_stats.groupBy("key")
        .agg(
            F.expr("sum(size) AS source_size"),
            F.expr(
                "double(sum(CAST(size * preference AS decimal(38, 12)))) AS preferred_size"
            ),
            F.expr("ceil(sqrt(count(*))) AS bands"),
        )
        .join(source_weights, "key", "left")
        .fillna({"weight": 0.0})
        .withColumn(
            "room",
            F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(0),
        )
        .withColumn(
            "level",
            F.try_divide(
                F.sum("source_size").over(all_sources) * size_ratio - allocated,
                remaining_weight,
            ),
        )
        .withColumn(
            "target",
            F.least(
                F.col("room").cast("double"),
                F.max("level").over(all_sources) * F.col("weight"),
            ),
        )
        .withColumn(
            "certain", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", F.expr("target - certain * source_size"))
        .drop("weight", "room", "level")
    )


def _with_pareto_rank(docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add each document's Pareto `rank` and rank `band`. Inclusion probability 1 gives rank 0 (always selected)."""
    return (
        docs.join(broadcast_if_small(quotas), "key")
        .withColumn(
            "chance",
            F.expr("least(try_divide(remainder * preference, preferred_size), 1)"),
        )
        .withColumn("rank", F.expr("random_odds * try_divide(1 - chance, chance)"))
        .withColumn("band", F.expr("floor(bands * (1 - 1 / (1 + rank)))"))
    )


def _compute_cutoffs(ranked: DataFrame, num_fill_candidates: int) -> DataFrame:
    """Find, per source, the first rank that exceeds the quota (`cut`) and the ranks that fill the gap (`fillers`)."""
    by_rank = Window.partitionBy("key").orderBy("rank")
    return (
        ranked.join(
            broadcast_if_small(
                materialise(_find_boundary_bands(ranked, num_fill_candidates))
            ),
            ["key", "band"],
        )
        .groupBy("key", "open", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "gap", F.col("open") - (F.sum("size").over(by_rank) - F.col("size"))
        )
        .where("size > greatest(gap, 0)")
        .withColumn("place", F.row_number().over(by_rank))
        .where(F.col("place") <= num_fill_candidates)
        .groupBy("key")
        .agg(
            F.expr("max(gap) AS gap"),
            F.expr("sort_array(collect_list(struct(rank, size))) AS waiting"),
        )
        .select(
            "key",
            F.expr("waiting[0].rank AS cut"),
            _select_fill_ranks(F.col("waiting"), F.col("gap")).alias("fillers"),
        )
    )


def _find_boundary_bands(ranked: DataFrame, num_fill_candidates: int) -> DataFrame:
    """Find the bands containing each source's cutoff and fill candidates, and the quota left for them (`open`).

    A source with n documents has sqrt(n) bands. Only the boundary bands are sorted, so no single task has to process
    an entire large source.
    """
    by_band = Window.partitionBy("key").orderBy("band")
    return (
        ranked.where("remainder > 0 AND size > 0")
        .groupBy("key", "remainder", "band")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        .withColumn(
            "open", F.col("remainder") - (F.sum("size").over(by_band) - F.col("size"))
        )
        .where("size > open")
        .withColumn(
            "between",
            F.sum("n").over(by_band) - F.col("n") - F.first("n").over(by_band),
        )
        .where(F.col("between") < num_fill_candidates)
        .select("key", "band", F.first("open").over(by_band).alias("open"))
    )


def _select_fill_ranks(candidates: Column, gap: Column) -> Column:
    """Greedily select the ranks of `candidates` that fit `gap`, plus the shortest other unless it adds error."""

    def add_if_fits(acc: Column, doc: Column) -> Column:
        remaining = acc["gap"] - doc["size"]
        selected = F.array_append(acc["taken"], doc["rank"])
        return F.when(
            remaining >= 0, F.struct(remaining.alias("gap"), selected.alias("taken"))
        ).otherwise(acc)

    def add_shortest_if_closer(acc: Column) -> Column:
        unselected = F.filter(
            candidates, lambda doc: ~F.array_contains(acc["taken"], doc["rank"])
        )
        shortest = F.array_min(
            F.transform(
                unselected,
                lambda doc: F.struct(doc["size"].alias("size"), doc.alias("document")),
            )
        )
        with_shortest = F.array_append(acc["taken"], shortest["document"]["rank"])
        return F.when(shortest["size"] <= 2 * acc["gap"], with_shortest).otherwise(
            acc["taken"]
        )

    initial = F.struct(gap.alias("gap"), F.array().cast("array<double>").alias("taken"))
    return F.aggregate(candidates, initial, add_if_fits, add_shortest_if_closer)
