"""Test that pagination behaves the same for hot keys and regular keys."""

from castgraph.operators.frames import paginate_items
from tests.samples import make_df


def test_paginates_distinct_sorted_items_per_key(spark):
    sizes = {0: 200, 1: 7, 2: 3, 3: 1}
    rows = [(key, item) for key, size in sizes.items() for item in range(size)] * 2
    pages_df = paginate_items(
        make_df(spark, rows, "key INT, item INT"), "key", "item", 3
    )
    assert sorted(pages_df.collect()) == [
        (key, start // 3 + 1, list(range(start, min(start + 3, size))))
        for key, size in sizes.items()
        for start in range(0, size, 3)
    ]
