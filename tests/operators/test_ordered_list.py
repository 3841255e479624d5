from random import Random

from tallybeam.operators.reshape import build_sorted_chunks, concat_sorted_distinct
from tests.frames import create_df, collect_sorted_tuples


def test_concat_sorted_distinct_merges_chunks_from_all_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(0)
    names = ["".join(rng.choices("aA ,!é￿😀", k=rng.randrange(6))) for _ in range(9000)]
    small_group_rows = [
        ("few", "b"),
        ("few", "a"),
        ("few", None),
        ("none", None),
        (None, ""),
    ]
    df = create_df(
        spark,
        "key string, name string",
        [*(("hot", name) for name in names), *small_group_rows],
    )

    distinct_names = sorted(set(names))
    expected = [
        ("few", 2, "a,b"),
        ("hot", len(distinct_names), ",".join(distinct_names)),
        (None, 1, ""),
    ]
    assert (
        collect_sorted_tuples(concat_sorted_distinct(df, ["key"], "name")) == expected
    )
    chunk_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            build_sorted_chunks(df, ["key"], "name", ",").where("key = 'hot'"), "_size"
        )
    ]
    assert len(chunk_sizes) == 4 and max(chunk_sizes) < 0.4 * len(distinct_names)
