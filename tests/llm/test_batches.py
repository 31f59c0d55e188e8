import numpy as np
import pyarrow as pa

from carelines.llm.batches import CHUNK_BYTES, limit_arrow_batch_size, aggregate_table


def max_batch_size(session) -> int:
    limit_arrow_batch_size(session)
    texts_df = session.range(0, 2000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    sizes_df = texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    return max(size for (size,) in sizes_df.collect())


def test_limits_arrow_batch_size_unless_session_overrides_it(spark):
    assert max_batch_size(spark.newSession()) < 1.1 * CHUNK_BYTES
    custom_session = spark.newSession()
    custom_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "10m")
    assert max_batch_size(custom_session) > 3 * CHUNK_BYTES


def test_aggregate_table_sums_across_tasks(spark):
    def update_counts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(table, batch["id"].to_numpy() ** 2 % len(table), 1)

    expected = np.bincount(np.arange(5000) ** 2 % 1001, minlength=1001)
    np.testing.assert_array_equal(
        aggregate_table(spark.range(5000), 1001, update_counts), expected
    )
