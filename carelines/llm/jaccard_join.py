"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Deduplicate documents with identical shingle sets, and count the shingles that recur across documents.
2. Order shingles globally, rarest first. Similar sets share shingles early in that order, so only their prefixes are
   shuffled (prefix filtering). Documents that share a shingle form a block. A document is pruned if its prefix is
   mostly unique, or if it has too many unique shingles to match even the block's smallest set, as in templated pages.
3. Collect the full sets of each block into a tile, where `prefix_tree` joins them exactly.
4. Split blocks that are too large for one tile into slices. Joining within slices puts most of a block in one group,
   and only documents outside that group are replicated to the other slices, so no cross-group link is lost. Members
   of another large group also skip replication if it shares too few shingles with the other large groups to link.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from carelines.llm.batches import limit_arrow_batch_size
from carelines.llm.columns import pack_row, unpack_row, text_or_empty
from carelines.llm.components import connected_components
from carelines.llm.prefix_tree import find_similar_groups, find_similar_pairs
from carelines.llm.shingles import (
    EXTRA_PREFIX_PERCENT,
    PREFIX_SCHEMA,
    SHINGLE_SET_SCHEMA,
    SUMMARY_SCHEMA,
    CommonShingles,
    Shingler,
)
from carelines.operators.joins import broadcast_if_small, skew_join
from carelines.operators.staging import repartition_for_fan_out, materialise

_TILE_ID_SQL = "xxhash64(block, least(own, met), greatest(own, met)) AS tile"


class _Candidates(NamedTuple):
    """Per-document `summaries`, links from exact `copies` to their representatives, and the representatives' `blocks`.

    Each row of `members` has its block's number of `slices` and the `share` of a slice that the document takes up.
    `sets` holds the members' shingles.
    """

    summaries: DataFrame
    copies: DataFrame
    blocks: DataFrame
    members: DataFrame
    sets: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    The other settings only bound memory and do not affect results. `common_shingles` is the size of the broadcast list
    of frequent shingles that sort last in the global order. A slice contains about `slice_shingles` shingles or
    `slice_documents` documents, and each task holds two slices.
    """

    width: int = 5
    percent: int = 80
    common_shingles: int = 1 << 19
    slice_shingles: int = 400_000
    slice_documents: int = 500

    def __post_init__(self) -> None:
        if self.width < 1 or not EXTRA_PREFIX_PERCENT < self.percent <= 100:
            raise ValueError(
                f"a join needs a width from 1 and a percent above {EXTRA_PREFIX_PERCENT}, up to 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

        A text that is null or has no words has no shingles and forms a singleton component. Rows that share an id are
        treated as one document with the links of all its texts. A row with a null id has no links and a null component.
        Shingles are identified by a 64-bit hash, and shingle sets by a 128-bit hash.
        """
        candidates = self._candidates(docs)
        labels = connected_components(
            self._connecting_links(candidates).unionByName(candidates.copies)
        )
        return candidates.summaries.join(
            labels, F.expr("doc_id = node"), "left"
        ).selectExpr("doc_id", "n_shingles", "coalesce(other, doc_id) AS component_id")

    def links(self, docs: DataFrame) -> DataFrame:
        """Return similar pairs as `doc_id`, a smaller `other_id` and `similarity`, for when components are not enough.

        A document with the same shingle set as documents with smaller ids links only to the smallest of them. All links
        between distinct sets are returned, so a group of n near-duplicates costs O(n^2), which `components` avoids.
        """
        candidates = self._candidates(docs)
        percent = self.percent

        def join_tile(tile: pa.Table) -> pa.Table:
            shingles = tile["shingles"].combine_chunks()
            group_ids = tile["known"].to_pylist()
            pairs = find_similar_pairs(
                shingles.values.to_numpy(),
                shingles.offsets.to_numpy(),
                percent,
                group_ids,
            )
            *pair_indices, overlap = np.fromiter(pairs, (np.int64, 3)).T
            ids, sizes = (
                values.to_numpy()[pair_indices]
                for values in (tile["doc_id"], shingles.value_lengths())
            )
            return pa.table(
                {
                    "node": ids.max(0),
                    "other": ids.min(0),
                    "similarity": overlap / (sizes.sum(0) - overlap),
                }
            )

        tiles = (
            candidates.members.selectExpr("*", "pmod(xxhash64(doc_id), slices) AS own")
            .selectExpr("*", "explode(sequence(0, slices - 1)) AS met")
            .selectExpr("doc_id", "IF(own = met, doc_id, own) AS known", _TILE_ID_SQL)
        )
        pairs = _filled(tiles, candidates.sets).applyInArrow(
            join_tile, "node long, other long, similarity double"
        )
        all_links = pairs.unionByName(
            candidates.copies.withColumn("similarity", F.lit(1.0))
        ).where("node > other")
        return all_links.distinct().toDF("doc_id", "other_id", "similarity")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row for the smallest id in each component, plus all rows with a null id."""
        by_id = self.components(docs).where("doc_id IS NOT NULL").groupBy("doc_id")
        id_stats = by_id.agg(
            F.expr("doc_id = min(component_id) AS leads"), F.expr("count(*) AS n")
        )
        duplicate_ids = materialise(id_stats.where("n > 1 OR NOT leads"))
        rows = docs.select(pack_row(docs), "doc_id")
        repeated = rows.join(
            broadcast_if_small(duplicate_ids.where("leads")), "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduplicated = repeated.agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        )
        return unpack_row(
            rows.join(
                broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
            ).unionByName(deduplicated)
        )

    @property
    def _shingler(self) -> Shingler:
        return Shingler(self.width, self.percent)

    def _candidates(self, docs: DataFrame) -> _Candidates:
        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
        summaries = materialise(
            texts.mapInArrow(self._shingler.summaries, SUMMARY_SCHEMA)
        )
        linkable = summaries.where("n_shingles > 0 AND doc_id IS NOT NULL")
        by_digest = linkable.groupBy("digest")
        representatives = materialise(
            by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
        )
        copies = skew_join(
            linkable.selectExpr("digest", "doc_id AS node"),
            representatives.where("n > 1"),
            "digest",
        )
        slice_fraction = F.greatest(
            F.col("size") / self.slice_shingles, F.lit(1 / self.slice_documents)
        )
        members = _apply_size_filter(
            materialise(
                self._blocks(
                    _filter_by_doc_ids(texts, representatives), self._common(summaries)
                )
            )
        )
        members = materialise(
            members.select("block", "doc_id", slice_fraction.alias("share"))
        )
        num_slices = F.when(F.count("*") > 1, F.ceil(F.sum("share"))).alias("slices")
        blocks = materialise(members.groupBy("block").agg(num_slices).dropna())
        return _Candidates(
            summaries,
            copies.selectExpr("node", "doc_id AS other"),
            blocks,
            members.join(broadcast_if_small(blocks), "block"),
            materialise(
                _filter_by_doc_ids(texts, members).mapInArrow(
                    self._shingler.sets, SHINGLE_SET_SCHEMA
                )
            ),
        )

    def _common(self, summaries: DataFrame) -> CommonShingles:
        """Collect the most frequent shingles. Any order gives the same links; frequency order minimises candidates."""
        top_shingles = (
            summaries.selectExpr("coalesce(doc_id, 0) AS doc_id", "inline(recurring)")
            .groupBy("shingle")
            .agg(F.sum("holders").alias("holders"), F.min("doc_id").alias("anchor"))
            .orderBy(F.desc("holders"), "shingle")
            .limit(self.common_shingles)
            .toArrow()
        )
        return CommonShingles(
            *(column.to_numpy() for column in top_shingles.sort_by("shingle").columns)
        )

    def _blocks(self, texts: DataFrame, common: CommonShingles) -> DataFrame:
        """Assign documents to blocks (`block`, `doc_id`, `size`) so that every linked pair shares at least one block.

        The blocking key is the id of one document containing the shingle, so the many shingles that near-duplicates
        share collapse into few blocks. Common shingles have a precomputed anchor id, so their rows need not be
        co-located; the remaining shingles cannot be hot keys.

        Linked documents share at least `min_overlap` prefix shingles. Each can therefore skip blocks that together
        account for less than half that number, and the two still share a block. This prunes blocks formed by incidental
        common phrases. A document's unique shingles bound its overlap, and hence the maximum size of a match (`reach`).
        """
        shingler = self._shingler
        common_broadcast = texts.sparkSession.sparkContext.broadcast(tuple(common))
        shingle_window = Window.partitionBy("meeting")
        min_doc_id = F.min("doc_id").over(shingle_window)
        doc_window = Window.partitionBy("doc_id")
        min_overlap = F.expr(
            f"min(1 + (bigint(size) * {self.percent} div 100) * {EXTRA_PREFIX_PERCENT} div 100)"
        )
        has_min_overlap = F.sum("count").over(doc_window) >= min_overlap.over(
            doc_window
        )
        is_required_block = 2 * F.sum("count").over(
            doc_window.orderBy("count", F.desc("block"))
        ) >= min_overlap.over(doc_window)
        size = F.col("size").cast("long")
        prefix_len = (
            F.floor(size * (100 - self.percent) / 100)
            + 1
            + F.floor(size * EXTRA_PREFIX_PERCENT / 100)
        )
        max_overlap = size - F.least(prefix_len, size) + F.sum("count").over(doc_window)
        max_match_size = max_overlap * (100 + self.percent) / self.percent - size
        return (
            texts.mapInArrow(
                lambda batches: shingler.prefixes(
                    batches, CommonShingles(*common_broadcast.value)
                ),
                PREFIX_SCHEMA,
            )
            .selectExpr(
                "IF(anchor IS NULL, shingle, xxhash64(shingle, doc_id)) AS meeting",
                "doc_id",
                "size",
                "anchor",
            )
            .withColumn(
                "block",
                F.coalesce(
                    "anchor",
                    F.when(
                        min_doc_id < F.max("doc_id").over(shingle_window), min_doc_id
                    ),
                ),
            )
            .where("block IS NOT NULL")
            .groupBy("block", "doc_id", "size")
            .count()
            .withColumns(
                {"stays": has_min_overlap & is_required_block, "reach": max_match_size}
            )
            .where("stays")
            .select("block", "doc_id", "size", "reach")
        )

    def _connecting_links(self, candidates: _Candidates) -> DataFrame:
        """Return links (`node`, `other`) with the same connected components as all links between representatives.

        Large blocks are hash-partitioned into slices twice, with different salts, so per-slice groups overlap and merge.
        """
        tiles = candidates.members.selectExpr(
            "*", "explode(sequence(0, int(slices > 1))) AS deal"
        ).selectExpr(
            "doc_id",
            "doc_id AS known",
            "xxhash64(block, deal, pmod(xxhash64(doc_id, block, deal), slices)) AS tile",
        )
        intra_slice_links = self._group_tiles(tiles, candidates.sets)
        if candidates.blocks.where("slices > 1").isEmpty():
            return intra_slice_links
        groups = connected_components(intra_slice_links)
        sliced = candidates.members.where("slices > 1").join(
            groups, F.expr("doc_id = node"), "left"
        )
        labelled = materialise(
            sliced.selectExpr(
                "block", "doc_id", "share", "coalesce(other, doc_id) AS known"
            )
        )
        return groups.unionByName(
            self._group_tiles(
                _build_cross_tiles(self._opened(labelled, candidates.sets)),
                candidates.sets,
            )
        )

    def _opened(self, labelled: DataFrame, sets: DataFrame) -> DataFrame:
        """Flag members with `is_open` so that every link between two known groups has at least one open endpoint.

        Members of a block's largest group are never open. All others are, except in groups larger than one slice, where
        only the members that might link to another such group are open.
        """
        groups = materialise(
            labelled.groupBy("block", "known").agg(F.sum("share").alias("weight"))
        )
        blocks = groups.groupBy("block").agg(
            F.expr("max(struct(weight, known)).known AS largest"),
            F.expr("count_if(weight > 1) AS large_groups"),
        )
        blocks = broadcast_if_small(materialise(blocks))
        members = labelled.join(blocks, "block").withColumn(
            "is_open", F.expr("known != largest")
        )
        if blocks.where("large_groups > 1").isEmpty():
            return members
        large_groups = broadcast_if_small(groups.where("weight > 1"))
        large_group_members = materialise(
            members.where("large_groups > 1").join(
                large_groups, ["block", "known"], "left_semi"
            )
        )
        join_keys = ["block", "doc_id"]
        pruned = (
            large_group_members.join(
                self._reaching_across(large_group_members, sets), join_keys, "left_anti"
            )
            .select(*join_keys)
            .distinct()
        )
        flagged = members.join(
            pruned.withColumn("apart", F.lit(True)), join_keys, "left"
        )
        return materialise(
            flagged.withColumn("is_open", F.expr("is_open AND apart IS NULL"))
        )

    def _reaching_across(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the `members` that might link to another group. Only shingles found in several groups can overlap."""
        groups = broadcast_if_small(
            materialise(members.select("doc_id", "known").distinct())
        )
        doc_shingles = (
            sets.join(groups, "doc_id")
            .selectExpr("doc_id", "known", "shingles", "size(shingles) AS size")
            .selectExpr("doc_id", "known", "size", "explode(shingles) AS shingle")
        )
        shared_shingles = (
            doc_shingles.groupBy("shingle")
            .agg(F.expr("min(known) < max(known) AS contested"))
            .where("contested")
        )
        size_bounds = (
            skew_join(doc_shingles, materialise(shared_shingles), "shingle")
            .groupBy("doc_id", "size")
            .agg(
                (
                    F.count("*") * (100 + self.percent) / self.percent - F.col("size")
                ).alias("reach")
            )
        )
        return _apply_size_filter(
            materialise(members.select("block", "doc_id").join(size_bounds, "doc_id"))
        )

    def _group_tiles(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        """Link each document to the smallest id in its group within each tile."""
        percent = self.percent

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            shingles = tile["shingles"].combine_chunks()
            ids = tile["doc_id"].to_numpy()
            group_ids = tile["known"].to_pylist()
            min_ids = ids[
                find_similar_groups(
                    shingles.values.to_numpy(),
                    shingles.offsets.to_numpy(),
                    percent,
                    group_ids,
                )
            ]
            return pa.table(
                {"node": ids[ids != min_ids], "other": min_ids[ids != min_ids]}
            )

        return _filled(tiles, sets).applyInArrow(join_tile, "node long, other long")


def _apply_size_filter(members: DataFrame) -> DataFrame:
    """Keep members whose `reach` covers the smallest set in their block that could be the smaller side of a link."""
    min_sizes = (
        members.where("reach >= size")
        .groupBy("block")
        .agg(F.min("size").alias("smallest"))
    )
    return skew_join(members, materialise(min_sizes), "block").where(
        "reach >= smallest"
    )


def _build_cross_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so that each `is_open` member shares a tile with every other member of its block."""
    slice_counts = members.groupBy("block").agg(
        F.expr("ceil(sum(IF(is_open, share, 0))) AS open"),
        F.expr("ceil(sum(IF(is_open, 0, share))) AS settled"),
    )
    slice_id_sql = "IF(is_open, pmod(xxhash64(doc_id), open), open + pmod(xxhash64(doc_id), settled))"
    return (
        members.join(
            broadcast_if_small(materialise(slice_counts.where("open > 0"))), "block"
        )
        .withColumn("own", F.expr(slice_id_sql))
        .withColumn(
            "met", F.expr("explode(sequence(0, IF(is_open, open + settled, open) - 1))")
        )
        .selectExpr("doc_id", "known", _TILE_ID_SQL)
    )


def _filled(tiles: DataFrame, sets: DataFrame) -> GroupedData:
    return repartition_for_fan_out(
        sets.join(broadcast_if_small(materialise(tiles)), "doc_id"), "tile"
    ).groupBy("tile")


def _filter_by_doc_ids(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(doc_ids.select("doc_id")), "doc_id", "left_semi"
    )
