from __future__ import annotations

import pyarrow as pa

from ordermill.llm.tasks import TRANSFER_BYTES, TRANSFER_SETTING, map_batches

ROWS, ROW_BYTES = 200, 100_000


def rows_per_transfer(spark) -> list[int]:
    def count_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)]})

    texts_df = spark.range(ROWS, numPartitions=1).selectExpr(
        f"rpad(id, {ROW_BYTES}, 'x') AS text"
    )
    return [
        row.rows for row in map_batches(texts_df, count_rows, "rows long").collect()
    ]


def test_arrow_batches_are_limited_by_bytes_by_default(spark):
    spark.conf.unset(TRANSFER_SETTING)
    batch_sizes = rows_per_transfer(spark)
    assert sum(batch_sizes) == ROWS
    assert max(batch_sizes) <= TRANSFER_BYTES // ROW_BYTES + 1


def test_respects_batch_size_from_session_config(spark, settings):
    with settings({TRANSFER_SETTING: "32m"}):
        assert rows_per_transfer(spark) == [ROWS]
