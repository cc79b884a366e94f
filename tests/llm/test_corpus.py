"""Test the assignment of rows to partitions of bounded weight."""

from collections import Counter

import pytest

from skyledger.llm.corpus import DocumentBlocks, assign_balanced_partitions
from tests.llm.support import prose, table


@pytest.mark.parametrize("hot_id", [7, None])
def test_blocks_stay_within_size_limit_with_heavily_duplicated_row(spark, hot_id):
    rows = [(doc_id, prose(doc_id, 20)) for doc_id in range(2000)] + [
        (hot_id, prose("hot", 20))
    ] * 1001
    input_df = table(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    actual = DocumentBlocks.of(input_df, block_bytes=20_000).rows.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    block_sizes = Counter()
    for row in actual:
        block_sizes[row.block] += len(row.text.encode())
    assert max(block_sizes.values()) <= 20_000
    assert Counter(
        DocumentBlocks.of(input_df.repartition(5), block_bytes=20_000).rows.collect()
    ) == Counter(actual)


def test_balanced_partitioning_preserves_duplicate_counts(spark):
    input_df = spark.range(1, 40).selectExpr(
        "id", "explode(array_repeat(id % 7, int(id))) AS size"
    )
    partitioned_df, n_partitions = assign_balanced_partitions(
        input_df, "part", weight="size + 1", part_weight=16
    )
    actual = partitioned_df.collect()
    assert Counter(row.id for row in actual) == {
        n_copies: n_copies for n_copies in range(1, 40)
    }
    assert all(0 <= row.part < n_partitions for row in actual)
