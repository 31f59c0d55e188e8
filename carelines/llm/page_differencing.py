"""Extract the main text of web pages by removing boilerplate shared with neighbouring pages on the same host.

Pages with similar URL paths tend to use the same template. Each page is paired with its neighbours in path order,
their lines are aligned by longest common subsequence (LCS), and the aligned lines are treated as the template.
The text of menus, adverts and comments varies between pages, so where the markup suggests such a slot, the slot is
aligned instead of its text. Lines that no neighbour shares are classified by their markup alone.
"""

from collections.abc import Hashable, Iterator, Sequence
from math import isqrt
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from carelines.llm.batches import chunk_slices, limit_arrow_batch_size
from carelines.llm.columns import text_or_empty
from carelines.llm.html_lines import Line, Role, extract_lines
from carelines.llm.ordering import with_next_row
from carelines.operators.joins import salted_join
from carelines.operators.staging import materialise

# Broadcast the template table up to this estimated size; above it, the join shuffles the pages.
BROADCAST_BYTES = 64 << 20

_OUTLINE_SCHEMA = pa.schema(
    {"page": pa.binary(), "place": pa.string(), "keys": pa.list_(pa.int64())}
)
_ALIGNMENT_SCHEMA = pa.schema(
    {
        "outline": pa.int64(),
        "nearness": pa.int32(),
        "turn": pa.int32(),
        "shared": pa.list_(pa.int32()),
    }
)
_MAIN_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_lines": pa.int32(),
        "n_shared_lines": pa.int32(),
        "n_marked_lines": pa.int32(),
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each page, with blocks separated by two newlines.

    Out of `n_lines` in total, `n_shared_lines` are removed as template lines and another `n_marked_lines` because
    their markup clearly identifies them as boilerplate. Body text inside the page's article is retained even if
    shared, since two articles may quote the same paragraph.

    Each page is compared with the two distinct pages before it and the two after it. A neighbour whose text is a
    superset or subset of the page's is treated as a duplicate and ignored. A line belongs to the template if both the
    nearest remaining neighbour and the second nearest, if any, share it; this distinguishes a template from the
    content of a near duplicate. Neighbours are ranked by longest common path prefix, then by distance in sort order,
    with ties going to the earlier page.

    A null or empty `html` yields empty text. A page that has no host, is the only page on its host, or has only
    duplicates as neighbours is classified by markup alone. Pages on a host with identical lines, including duplicate
    rows, are compared once at their first path and all get the same text. The comparison shuffles only line hashes,
    range-partitioned by path, so a host of any size is spread across many tasks.
    """
    limit_arrow_batch_size(pages.sparkSession)
    keyed_pages = pages.select(
        "page_id", "url", text_or_empty("html"), *_page_digest_and_location()
    )
    outlines = materialise(
        keyed_pages.where(F.col("place").isNotNull())
        .select("page", "place", "html")
        .mapInArrow(_build_outlines, from_arrow_schema(_OUTLINE_SCHEMA))
        .withColumn("outline", F.xxhash64(F.substring_index("place", "/", 1), "keys"))
    )
    page_templates = salted_join(
        outlines.select("page", "outline"), _detect_templates(outlines), "outline"
    )
    templates = materialise(page_templates.select("page", "shared").distinct())
    if (
        templates.selectExpr("zeroifnull(sum(100 + 4 * size(shared)))").first()[0]
        <= BROADCAST_BYTES
    ):
        templates = F.broadcast(templates)
    main_text_col = F.arrow_udf(_strip_boilerplate, from_arrow_type(_MAIN_TEXT_TYPE))(
        "html", "shared"
    )
    return (
        keyed_pages.join(templates, "page", "left")
        .select("page_id", "url", main_text_col.alias("main"))
        .select("page_id", "url", "main.*")
    )


def _detect_templates(outlines: DataFrame) -> DataFrame:
    """Return, per distinct `outline`, the indices of the items `shared` with its two nearest neighbours."""
    distinct_outlines = materialise(
        outlines.groupBy("outline")
        .agg(F.min("place").alias("place"), F.first("keys").alias("keys"))
        .withColumn("place", F.concat_ws(" ", "place", "outline"))
    )
    paired = with_next_row(
        distinct_outlines, "place", "outline", "keys"
    ).withColumnRenamed("next", "following")
    ranked_alignments_expr = (
        "sort_array(collect_list(struct(-nearness, turn, shared))).shared AS witnesses"
    )
    return (
        with_next_row(paired, "place", "outline", "keys", "following")
        .selectExpr(
            "place", "outline", "keys", "array(following, next.following) AS later"
        )
        .mapInArrow(_align_page_pairs, from_arrow_schema(_ALIGNMENT_SCHEMA))
        .groupBy("outline")
        .agg(F.expr(ranked_alignments_expr))
        .selectExpr(
            "outline",
            "array_intersect(witnesses[0], coalesce(get(witnesses, 1), witnesses[0])) AS shared",
        )
        .where("size(shared) > 0")
    )


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the (`left`, `right`) index pairs of a longest common subsequence.

    Uses bit-parallel LCS (Hyyro, 2004): each row of the dynamic programming table is one integer, with a zero bit
    wherever the length increases. Only every sqrt(n)-th row is checkpointed and the rest are recomputed during
    backtracking, so pages with very many lines fit in memory.
    """
    left_items = set(left)
    positions: dict[Hashable, list[int]] = {}
    for column, item in enumerate(right):
        if item in left_items:
            positions.setdefault(item, []).append(column)
    rows = [row for row, item in enumerate(left) if item in positions]
    stride = isqrt(len(rows)) + 1
    full_mask = (1 << len(right)) - 1
    cached_masks = {
        item: _to_bitmask(columns)
        for item, columns in positions.items()
        if len(columns) > stride
    }

    def compute_states(state: int, block: list[int]) -> list[int]:
        states = [state]
        for row in block:
            matched = state & (
                cached_masks.get(left[row]) or _to_bitmask(positions[left[row]])
            )
            states.append(state := ((state + matched) | (state - matched)) & full_mask)
        return states

    blocks = [rows[start : start + stride] for start in range(0, len(rows), stride)]
    checkpoints = [full_mask]
    for block in blocks[:-1]:
        checkpoints.append(compute_states(checkpoints[-1], block)[-1])
    pairs, remaining_mask = [], full_mask
    for block, checkpoint in reversed(list(zip(blocks, checkpoints))):
        states = compute_states(checkpoint, block)
        for row, before, after in reversed(list(zip(block, states, states[1:]))):
            if (after & remaining_mask).bit_count() < (
                before & remaining_mask
            ).bit_count():
                column = (~after & remaining_mask).bit_length() - 1
                pairs.append((row, column))
                remaining_mask = (1 << column) - 1
    return pairs[::-1]


def _to_bitmask(positions: list[int]) -> int:
    if len(positions) == 1:
        return 1 << positions[0]
    bits = np.zeros(positions[-1] + 1, bool)
    bits[positions] = True
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")


def _page_digest_and_location() -> tuple[Column, Column]:
    """Return `page`, a digest of the host and HTML, and `place`, the host and path (null if there is no host)."""
    url_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)[^/?#]*/*([^?#]*)"
    host = F.lower(F.regexp_extract("url", url_pattern, 1))
    path = F.regexp_extract("url", url_pattern, 2)
    digest = F.unhex(F.md5(F.concat_ws("/", host, text_or_empty("html"))))
    return digest.alias("page"), F.when(host != "", F.concat_ws("/", host, path)).alias(
        "place"
    )


def _items(html: str) -> list[list[Line]]:
    """Group lines into items to align: consecutive lines in the same slot form one item, other lines one each."""
    items: list[list[Line]] = []
    for line in extract_lines(html):
        if line.slot and items and items[-1][0].slot == line.slot:
            items[-1].append(line)
        else:
            items.append([line])
    return items


def _build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each page to a list of item hashes, using negative hashes for slots."""

    def hash_line(line: Line) -> int:
        digest = xxhash.xxh3_64_intdigest(line.slot or line.text) >> 1
        return ~digest if line.slot else digest

    for batch in batches:
        for chunk in chunk_slices(batch["html"]):
            pages = batch[chunk].to_pylist()
            for page in pages:
                page["keys"] = [hash_line(item[0]) for item in _items(page["html"])]
            yield pa.RecordBatch.from_pylist(pages, _OUTLINE_SCHEMA)


def _align_page_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit the shared item indices and neighbour ranking for both pages of each pair, skipping duplicates."""
    for batch in batches:
        alignments = []
        for first in batch.to_pylist():
            for distance, second in enumerate(filter(None, first["later"]), 1):
                pair = first, second
                common_prefix = commonprefix(
                    [page["place"].rpartition(" ")[0] for page in pair]
                )
                if "/" not in common_prefix:
                    continue
                matches = longest_common_subsequence(first["keys"], second["keys"])
                n_shared_texts = sum(first["keys"][index] >= 0 for index, _ in matches)
                if all(
                    sum(key >= 0 for key in page["keys"]) > n_shared_texts
                    for page in pair
                ):
                    for side, page in enumerate(pair):
                        rank = {
                            "nearness": len(common_prefix),
                            "turn": 2 * distance - side,
                        }
                        alignments.append(
                            {
                                "outline": page["outline"],
                                **rank,
                                "shared": [indices[side] for indices in matches],
                            }
                        )
        yield pa.RecordBatch.from_pylist(alignments, _ALIGNMENT_SCHEMA)


def _strip_boilerplate(html: pa.Array, shared: pa.Array) -> pa.Array:
    def strip_page(page_html: str, template_indices: set[int]) -> tuple:
        lines = [
            (line, index in template_indices)
            for index, item in enumerate(_items(page_html))
            for line in item
        ]
        non_template = [
            line
            for line, is_shared in lines
            if not is_shared or line.role is Role.ARTICLE
        ]
        content = [
            line.text for line in non_template if line.role is not Role.FURNITURE
        ]
        return (
            "\n\n".join(content),
            len(lines),
            len(lines) - len(non_template),
            len(non_template) - len(content),
        )

    chunks = (
        zip(html[rows].to_pylist(), shared[rows].to_pylist())
        for rows in chunk_slices(html)
    )
    results = (
        [strip_page(page_html, set(indices or ())) for page_html, indices in chunk]
        for chunk in chunks
    )
    return pa.concat_arrays([pa.array(chunk, _MAIN_TEXT_TYPE) for chunk in results])
