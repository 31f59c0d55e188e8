"""Filter out non-members' records before a shuffle, for cohorts too large to broadcast.

The members' keys are inserted into a split-block Bloom filter (Putze et al., 2007): each key hashes to one block of
eight 64-bit words (lanes) and sets one bit in each. The filter is a table with one row per block, so it is built with
an aggregation and applied with a broadcast join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At 32 keys per block, the false positive rate is about 0.1%. The filter is capped at 128 MB, which it reaches at
# 67 million keys; with three times as many it still drops 90% of non-members.
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 21

_WORDS_PER_BLOCK = 8


def apply_bloom_filter(
    records: DataFrame, members: DataFrame, keys: Sequence[str], member_count: int
) -> DataFrame:
    """Return all records whose `keys` occur in `members`, plus a few false positives, without shuffling the records.

    `member_count` can be an estimate. Follow this with an exact join to remove the false positives.
    """
    num_blocks = min(1 + member_count // KEYS_PER_BLOCK, MAX_BLOCKS)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {records.schema[key].dataType.simpleString()})' for key in keys)})"
    block_index = f"pmod(xxhash64({key_hash}), {num_blocks})"
    masks = {
        f"lane_{lane}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * lane}) & 63))"
        for lane in range(_WORDS_PER_BLOCK)
    }
    lane_aggs = (F.expr(f"bit_or({mask}) AS {lane}") for lane, mask in masks.items())
    bloom_filter = members.groupBy(F.expr(f"{block_index} AS bloom_block")).agg(
        *lane_aggs
    )
    all_bits_set = " AND ".join(f"{lane} & {mask} != 0" for lane, mask in masks.items())
    return records.join(
        F.broadcast(bloom_filter),
        F.expr(f"bloom_block = {block_index} AND {all_bits_set}"),
        "left_semi",
    )


def prefilter_by_cohort(records: DataFrame, cohort: DataFrame) -> DataFrame:
    """Prefilter records by subject_id with `apply_bloom_filter`. `cohort` is counted, so it should be cheap to read."""
    return apply_bloom_filter(records, cohort, ["subject_id"], cohort.count())
