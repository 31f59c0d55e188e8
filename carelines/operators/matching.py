"""Nearest-neighbour matching on the logit of the propensity score, in groups of bounded size.

Each study is sorted and split into blocks by rank. Within a block, each target is matched to its nearest unmatched
comparator, unless the block boundary is closer. That leaves at most three single-arm runs per block: targets,
comparators, targets.

The remaining rows are matched greedily, closest pair first. A running sum of +1 per target and -1 per comparator gives
each row a *level*. The rows between two partners are matched among themselves, so partners share a level and levels
can be matched independently. A run crosses a level once, so a level has at most three rows per block. Levels are
assigned round-robin to as many bands as the row count requires, so ties, separated arms and alternating arms do not
cause skew.

No candidate pairs are generated, and the result is independent of row order and partitioning. Individual rows are
shuffled only for the sort. After that they are shuffled as serialised bundles, through all matching rounds.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelines.functions.statistics import logit
from carelines.layout import ARMS
from carelines.operators.bundles import bundled, flat_map, split, unbundled
from carelines.operators.joins import SORTED_ROWS_PER_RECORD, materialise_lookup
from carelines.operators.scores import filter_valid_scores
from carelines.operators.staging import (
    range_partition_by_record_count,
    repartition_by_record_count,
    materialise,
    union_all,
)

CALIPER = 0.2
MAX_RATIO = 4

# Rows per block. A band can exceed this by at most three rows for each block in its study.
ROWS_PER_GROUP = 50_000

_RUN_SCHEMA = "study long, place long, size long, bundle binary"
_RUN_SLICE_SCHEMA = "study long, block long, start long, caliper double, bundle binary"
_MATCHED_BLOCK_SCHEMA = "study long, block long, caliper double, climb long, size long, waiting binary, pairs binary"
_BAND_SCHEMA = "study long, band long, caliper double, bundle binary"
_ROW_STRUCT_COLUMNS = ("target_row", "comparator_row")


def match_one_to_one(
    population: DataFrame,
    keys: Sequence[str],
    caliper: float = CALIPER,
    group_size: int = ROWS_PER_GROUP,
    with_rows: bool = False,
) -> DataFrame:
    """Return matched target_row_id and comparator_row_id pairs with their distance; row_id must be unique per study.

    `caliper` is the maximum distance, in standard deviations of the study's logits. The matching is maximal, and no
    target has an unmatched comparator closer than its partner. `with_rows` adds the partners' other columns as
    target_row and comparator_row, which lets `get_matched_rows` skip its join.
    """
    matcher = _StudyMatcher(population, keys, caliper, group_size, with_rows)
    pairs = matcher.listed(
        matcher.nearest_pairs(matcher.in_blocks(matcher.sorted_runs()))
    )
    return pairs.select(
        *keys,
        "target_row_id",
        "comparator_row_id",
        "distance",
        *(_ROW_STRUCT_COLUMNS if with_rows else ()),
    )


def match_variable_ratio(
    population: DataFrame,
    keys: Sequence[str],
    max_ratio: int = MAX_RATIO,
    caliper: float = CALIPER,
    with_rows: bool = False,
) -> DataFrame:
    """Return one row per matched comparator. In each match_round, targets matched in the previous round may gain one.

    set_score is the mean score of the matched set, and its odds are the comparator's weight in survival curves.
    See `match_one_to_one` for `with_rows`.
    """
    matcher = _StudyMatcher(population, keys, caliper, ROWS_PER_GROUP, with_rows)
    runs, round_results = matcher.sorted_runs(), []
    for match_round in range(1, max_ratio + 1):
        slices = matcher.in_blocks(runs)
        pairs = materialise(matcher.nearest_pairs(slices))
        round_results.append(
            matcher.listed(pairs).withColumn("match_round", F.lit(match_round))
        )
        if match_round < max_ratio:
            runs = matcher.next_runs(slices, pairs)
    set_window = Window.partitionBy("target_row_id", *keys)
    score_sum = F.expr("1 / (1 + exp(-target_logit))") + F.expr(
        "sum(1 / (1 + exp(-comparator_logit)))"
    ).over(set_window)
    return (
        union_all(round_results)
        .withColumn("set_score", score_sum / (1 + F.count("*").over(set_window)))
        .selectExpr(
            *keys,
            "comparator_row_id",
            "target_row_id",
            "match_round",
            "distance",
            "set_score",
            "try_divide(set_score, 1 - set_score) AS weight",
            *(_ROW_STRUCT_COLUMNS if with_rows else ()),
        )
    )


def get_matched_rows(
    population: DataFrame, pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each row in `pairs` (one-to-one or variable-ratio) once, with its target's row_id as stratum_id."""

    def unpivot_pairs(suffix: str) -> DataFrame:
        is_first_round = "match_round = 1" if "match_round" in pairs.columns else "true"
        stack_expr = f"stack(2, IF({is_first_round}, target_{suffix}, NULL), comparator_{suffix}) AS partner"
        return pairs.selectExpr(*keys, "target_row_id AS stratum_id", stack_expr).where(
            "partner IS NOT NULL"
        )

    if "target_row" in pairs.columns:
        return unpivot_pairs("row").select(*keys, "partner.*", "stratum_id")
    return population.join(
        unpivot_pairs("row_id").withColumnRenamed("partner", "row_id").hint("merge"),
        [*keys, "row_id"],
    )


class _StudyMatcher:
    """Matching stages for the studies in a population, each identified by a numeric surrogate key.

    A *run* is a bundle of consecutive rows in a study, and a *slice* is the part of a run within one block.
    """

    def __init__(
        self,
        population: DataFrame,
        keys: Sequence[str],
        caliper: float,
        group_size: int,
        with_rows: bool,
    ):
        payload_columns = [
            "row_id",
            *(population.drop(*keys, "row_id").columns if with_rows else ()),
        ]
        self.keys = list(keys)
        self.group_size = group_size
        self.rows = filter_valid_scores(population).select(
            *keys,
            F.expr("treatment <=> 1 AS is_target"),
            logit("propensity_score").alias("logit"),
            F.struct(*payload_columns).alias("row"),
        )
        self.numbered = materialise_lookup(
            self.rows.groupBy(*keys)
            .agg(
                (F.stddev_samp("logit") * caliper).alias("caliper"),
                F.expr("count(*) AS size"),
            )
            .where("caliper IS NOT NULL")
            .withColumn("study_no", F.monotonically_increasing_id())
        )
        self.records = (
            self.numbered.selectExpr("zeroifnull(sum(size))").first()[0]
            // SORTED_ROWS_PER_RECORD
        )

    def sorted_runs(self) -> DataFrame:
        """Sort the rows into runs. A hash breaks ties and mixes the arms, so most tied rows match within a block."""
        return materialise(
            self.rows.join(self.numbered, self.keys)
            .selectExpr(
                "study_no AS study",
                "is_target",
                "logit",
                "row",
                "xxhash64(row.row_id) AS tie_break",
            )
            .transform(
                range_partition_by_record_count,
                self.records,
                "study",
                "logit",
                "tie_break",
            )
            .mapInArrow(_sort_into_runs, _RUN_SCHEMA)
        )

    def in_blocks(self, runs: DataFrame) -> DataFrame:
        """Split materialised runs into per-block slices. Each run's ranks continue from the previous run's."""
        cumulative_size = F.sum("size").over(
            Window.partitionBy("study").orderBy("place")
        )
        offsets = runs.select(
            "study", "place", (cumulative_size - F.col("size")).alias("start")
        )
        calipers = self.numbered.selectExpr("study_no AS study", "caliper")
        offset_runs = runs.join(
            materialise_lookup(offsets.join(calipers, "study")), ["study", "place"]
        )
        return flat_map(
            offset_runs.drop("place", "size"),
            partial(_split_run_by_block, self.group_size),
            _RUN_SLICE_SCHEMA,
        )

    def nearest_pairs(self, slices: DataFrame) -> DataFrame:
        """Match within each block, then match the remaining rows within each band, and return bundles of pairs."""

        def match_block(group: pa.Table) -> pa.Table:
            pairs, pending = _settle_block(_unpack_group(group.sort_by("start")))
            level_delta = 2 * int(pending["is_target"].to_numpy().sum()) - len(pending)
            result = {
                "climb": level_delta,
                "size": len(pending),
                "waiting": bundled(pending),
                "pairs": bundled(pairs),
            }
            return pa.Table.from_pylist(
                [_get_group_values(group, "study", "block", "caliper") | result]
            )

        def match_band(group: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                [
                    _get_group_values(group, "study")
                    | {"pairs": bundled(_settle_band(_unpack_group(group)))}
                ]
            )

        block_results = materialise(
            self._grouped(slices, "block").applyInArrow(
                match_block, _MATCHED_BLOCK_SCHEMA
            )
        )
        bands = self._grouped(
            _partition_into_bands(block_results, self.group_size), "band"
        )
        return block_results.select("study", "pairs").unionByName(
            bands.applyInArrow(match_band, "study long, pairs binary")
        )

    def next_runs(self, slices: DataFrame, pairs: DataFrame) -> DataFrame:
        """Build the next round's runs from each block's matched targets and unmatched comparators, preserving order."""
        matched_ranks = flat_map(
            pairs,
            partial(_split_matched_ranks_by_block, self.group_size),
            "study long, block long, bundle binary",
        )
        cogrouped = self._grouped(slices, "block").cogroup(
            self._grouped(matched_ranks, "block")
        )
        return materialise(cogrouped.applyInArrow(_build_unmatched_run, _RUN_SCHEMA))

    def listed(self, pairs: DataFrame) -> DataFrame:
        """Unpack the bundles into one row per pair, with the study's key columns."""
        schema = StructType().add("study_no", "long")
        for arm in ARMS:
            schema.add(f"{arm}_logit", "double").add(
                f"{arm}_row", self.rows.schema["row"].dataType
            )
        return (
            pairs.mapInArrow(partial(_unpack_pairs, schema.names), schema)
            .join(self.numbered.select("study_no", *self.keys), "study_no")
            .withColumns({f"{arm}_row_id": F.col(f"{arm}_row.row_id") for arm in ARMS})
            .withColumn("distance", F.expr("abs(target_logit - comparator_logit)"))
        )

    def _grouped(self, bundles: DataFrame, key: str) -> GroupedData:
        return repartition_by_record_count(bundles, self.records, "study", key).groupBy(
            "study", key
        )


def _sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one range partition, whose size is bounded, and split it into runs ordered after earlier partitions."""
    if not (buffered := list(batches)):
        return
    rows = pa.Table.from_batches(buffered).combine_chunks()
    studies = rows["study"].to_numpy()
    partition_offset = TaskContext.get().partitionId() << 32
    order = np.lexsort(
        [rows["tie_break"].to_numpy(), rows["logit"].to_numpy(), studies]
    )
    starts = np.union1d(
        np.flatnonzero(np.diff(studies[order])) + 1,
        np.arange(0, len(rows), ROWS_PER_GROUP),
    )
    for start, indices in zip(starts.tolist(), np.split(order, starts[1:])):
        yield pa.RecordBatch.from_pylist(
            [
                _make_run(
                    int(studies[indices[0]]),
                    partition_offset + start,
                    rows.take(indices),
                )
            ]
        )


def _make_run(study: int, place: int, rows: pa.Table) -> dict:
    bundle = bundled(rows.select(["is_target", "logit", "row"]))
    return {"study": study, "place": place, "size": len(rows), "bundle": bundle}


def _split_run_by_block(
    block_size: int, study: int, start: int, caliper: float, bundle: bytes
) -> Iterator[dict]:
    rows = unbundled(bundle)
    ranks = start + np.arange(len(rows))
    for block, block_rows in split(
        rows.append_column("rank", [ranks]), ranks // block_size
    ):
        yield {
            "study": study,
            "block": block,
            "start": start,
            "caliper": caliper,
            "bundle": bundled(block_rows),
        }


def _split_matched_ranks_by_block(
    block_size: int, study: int, pairs: bytes
) -> Iterator[dict]:
    pair_rows = unbundled(pairs)
    ranks = np.concatenate([pair_rows[f"{arm}_rank"].to_numpy() for arm in ARMS])
    for block, block_ranks in split(pa.table({"rank": ranks}), ranks // block_size):
        yield {"study": study, "block": block, "bundle": bundled(block_ranks)}


def _build_unmatched_run(slices: pa.Table, matched_ranks: pa.Table) -> pa.Table:
    block = unbundled(*slices.sort_by("start")["bundle"].to_pylist())
    ranks = (
        unbundled(*matched_ranks["bundle"].to_pylist())["rank"].to_numpy()
        if len(matched_ranks)
        else []
    )
    is_eligible = (
        np.isin(block["rank"].to_numpy(), ranks) == block["is_target"].to_numpy()
    )
    return pa.Table.from_pylist(
        [
            _make_run(
                *_get_group_values(slices, "study", "block").values(),
                block.filter(is_eligible),
            )
        ]
    )


def _unpack_pairs(
    columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for study, bundle in zip(batch["study"], batch["pairs"]):
            if len(pairs := unbundled(bundle.as_py())):
                yield from pairs.append_column(
                    "study_no", pa.repeat(study, len(pairs))
                ).select(columns).to_batches()


def _get_group_values(bundles: pa.Table, *columns: str) -> dict:
    return {column: bundles[column][0].as_py() for column in columns}


def _unpack_group(bundles: pa.Table) -> pa.Table:
    """Deserialise the rows of a block or band and append the caliper column."""
    rows = unbundled(*bundles["bundle"].to_pylist())
    return rows.append_column("caliper", pa.repeat(bundles["caliper"][0], len(rows)))


def _partition_into_bands(block_results: DataFrame, band_size: int) -> DataFrame:
    """Offset each block's levels by the running sum of earlier blocks, then assign levels to bands round-robin."""
    study_window = Window.partitionBy("study")
    level_offsets = block_results.select(
        "study",
        "block",
        (F.sum("climb").over(study_window.orderBy("block")) - F.col("climb")).alias(
            "height"
        ),
        F.ceil(F.sum("size").over(study_window) / band_size).alias("bands"),
    )
    pending = block_results.where("size > 0").join(
        materialise_lookup(level_offsets), ["study", "block"]
    )
    return flat_map(
        pending.select("study", "caliper", "height", "bands", "waiting"),
        _split_levels_by_band,
        _BAND_SCHEMA,
    )


def _split_levels_by_band(
    study: int, caliper: float, height: int, bands: int, waiting: bytes
) -> Iterator[dict]:
    rows = unbundled(waiting)
    levels = rows["level"].to_numpy() + height
    for band, band_rows in split(
        rows.drop_columns("level").append_column("level", [levels]), levels % bands
    ):
        yield {
            "study": study,
            "band": band,
            "caliper": caliper,
            "bundle": bundled(band_rows),
        }


def _settle_block(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Match pairs no other block can improve on, drop targets no other block can match, and assign the rest levels."""
    logits = block["logit"].to_numpy()
    is_target = block["is_target"].to_numpy()
    caliper = block["caliper"][0].as_py()
    partner = np.arange(len(block))
    unmatched = np.arange(len(block))
    while len(unmatched):
        targets, comparators = _match_nearest_available(
            logits[unmatched], is_target[unmatched], logits[0], logits[-1], caliper
        )
        if not len(targets):
            break
        partner[unmatched[targets]], partner[unmatched[comparators]] = (
            unmatched[comparators],
            unmatched[targets],
        )
        unmatched = np.delete(unmatched, np.concatenate([targets, comparators]))
    is_unmatched = partner == np.arange(len(block))
    is_pending = is_unmatched & (
        ~is_target | (np.minimum(logits - logits[0], logits[-1] - logits) <= caliper)
    )
    level = np.cumsum(np.where(is_pending, 2 * is_target - 1, 0)) + ~is_target
    return _build_pairs(block, partner), block.drop_columns("caliper").append_column(
        "level", [level]
    ).filter(is_pending)


def _match_nearest_available(
    logits: np.ndarray,
    is_target: np.ndarray,
    min_logit: float,
    max_logit: float,
    caliper: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one matching pass and return the target and comparator indices. The closer of two candidate targets wins."""
    below, distance_below, alt_distance_below = _find_match_candidates(
        logits, is_target, min_logit
    )
    above, distance_above, alt_distance_above = (
        array[::-1]
        for array in _find_match_candidates(-logits[::-1], is_target[::-1], -max_logit)
    )
    distance_below[distance_below > alt_distance_below] = np.inf
    distance_above[distance_above >= alt_distance_above] = np.inf
    comparators = np.flatnonzero(np.minimum(distance_below, distance_above) <= caliper)
    return (
        np.where(distance_below <= distance_above, below, len(logits) - 1 - above)[
            comparators
        ],
        comparators,
    )


def _find_match_candidates(
    logits: np.ndarray, is_target: np.ndarray, min_logit: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the candidate for the k-th comparator of a run: the k-th target below the run, as rows between match first.

    Returns, for each row, the candidate's index, the distance to it (infinite if there is none), and the candidate's
    distance to its alternative on the other side: a comparator, or `min_logit`, below which other blocks may have one.
    """
    indices = np.arange(len(logits))
    run_start = np.maximum.accumulate(
        np.where(np.diff(is_target, prepend=is_target[0]), indices, 0)
    )
    mirrored = 2 * run_start - 1 - indices
    has_candidate = ~is_target & (mirrored >= run_start[np.maximum(run_start - 1, 0)])
    candidate = np.maximum(mirrored, 0)
    alt_logit = np.concatenate([[min_logit], logits])[run_start[candidate]]
    return (
        candidate,
        np.where(has_candidate, logits - logits[candidate], np.inf),
        logits[candidate] - alt_logit,
    )


def _settle_band(band: pa.Table) -> pa.Table:
    """Match mutual nearest neighbours within each level until none remain. Ties go to the lower pair."""
    band = band.take(np.lexsort([band["rank"].to_numpy(), band["level"].to_numpy()]))
    levels = band["level"].to_numpy()
    logits = band["logit"].to_numpy()
    partner = np.arange(len(band))
    unmatched = np.arange(len(band))
    while (is_same_level := np.diff(levels[unmatched]) == 0).any():
        gaps = np.concatenate(
            [
                [np.inf],
                np.where(is_same_level, np.diff(logits[unmatched]), np.inf),
                [np.inf],
            ]
        )
        lower = np.flatnonzero((gaps[1:-1] < gaps[:-2]) & (gaps[1:-1] <= gaps[2:]))
        partner[unmatched[lower]], partner[unmatched[lower + 1]] = (
            unmatched[lower + 1],
            unmatched[lower],
        )
        unmatched = np.delete(unmatched, np.concatenate([lower, lower + 1]))
    return _build_pairs(band, partner)


def _build_pairs(rows: pa.Table, partner: np.ndarray) -> pa.Table:
    """Return one row per target and partner within the caliper. In `partner`, an unmatched row points to itself."""
    logits = rows["logit"].to_numpy()
    within_caliper = np.abs(logits - logits[partner]) <= rows["caliper"].to_numpy()
    targets = np.flatnonzero(
        rows["is_target"].to_numpy()
        & (partner != np.arange(len(rows)))
        & within_caliper
    )
    arm_indices = {"target": targets, "comparator": partner[targets]}.items()
    return pa.table(
        {
            f"{arm}_{name}": rows[name].take(indices)
            for arm, indices in arm_indices
            for name in ("rank", "logit", "row")
        }
    )
