from collections import Counter

import pytest

from mostrador.llm.frames import assign_blocks
from tests.llm.corpus import documents, generate_text


@pytest.mark.parametrize("repeated", [(7, "the same row"), (None, None)])
def test_heavily_duplicated_row_is_distributed_evenly_across_blocks(spark, repeated):
    rows = [
        *((doc_id, generate_text(doc_id, 5)) for doc_id in range(600)),
        *[repeated] * 300,
    ]
    assigned_rows = assign_blocks(documents(spark, rows), 10).collect()
    assert Counter(row[:2] for row in assigned_rows) == Counter(rows)
    assert Counter(
        row.block for row in assigned_rows if row[:2] == repeated
    ) == dict.fromkeys(range(10), 30)
    assert Counter(
        assign_blocks(documents(spark, rows[::-1]).repartition(3), 10).collect()
    ) == Counter(assigned_rows)
