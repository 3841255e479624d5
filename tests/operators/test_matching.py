from datetime import date, timedelta
from random import Random

import pytest

from tallybeam.operators.matching import match_one_to_one
from tests.frames import create_df, collect_sorted_tuples

LINES_SCHEMA = "key string, day date, id long"


def random_lines(seed):
    rng = Random(seed)
    days = [date(2025, 3, 1) + timedelta(offset) for offset in range(60)]
    keys = ["hot"] * 8 + [*"abcdefgh", None]
    return [
        (rng.choice(keys), rng.choice([*days, None]), rng.getrandbits(60))
        for _ in range(300)
    ]


def find_match_candidates(left, right, tolerance):
    """Map each left id to its candidate right ids, with both sides ordered by key, day and id."""
    left, right = (
        sorted(line for line in side if None not in line) for side in (left, right)
    )
    return {
        left_id: [
            right_id
            for right_key, right_day, right_id in right
            if right_key == key and abs((right_day - day).days) <= tolerance
        ]
        for key, day, left_id in left
    }


def max_matching_size(candidates):
    """Return the size of a maximum bipartite matching, computed with augmenting paths."""
    left_by_right = {}

    def try_augment(left_id, visited):
        for right_id in candidates[left_id]:
            if right_id not in visited:
                visited.add(right_id)
                if right_id not in left_by_right or try_augment(
                    left_by_right[right_id], visited
                ):
                    left_by_right[right_id] = left_id
                    return True
        return False

    return sum(try_augment(left_id, set()) for left_id in candidates)


@pytest.mark.parametrize("tolerance", [0, 2, 14])
def test_pairs_equal_greedy_reference_and_form_a_maximum_matching(spark, tolerance):
    left, right = random_lines(1), random_lines(2)
    candidates = find_match_candidates(left, right, tolerance)
    expected = {}
    for left_id, right_ids in candidates.items():
        if unmatched_ids := [
            right_id for right_id in right_ids if right_id not in expected.values()
        ]:
            expected[left_id] = unmatched_ids[0]
    input_dfs = (create_df(spark, LINES_SCHEMA, side) for side in (left, right))
    pairs = collect_sorted_tuples(
        match_one_to_one(*input_dfs, ["key"], "day", "id", tolerance)
    )
    assert pairs == sorted(expected.items())
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({right_id for _, right_id in pairs})
        == max_matching_size(candidates)
    )


def test_large_group_of_tied_lines_is_matched_in_id_order(spark):
    def make_lines_df(count, first_id):
        return spark.range(count).selectExpr(
            "'hot' AS key", "DATE '2025-03-01' AS day", f"id + {first_id} AS id"
        )

    pairs_df = match_one_to_one(
        make_lines_df(300_000, 0), make_lines_df(200_000, 7), ["key"], "day", "id", 14
    )
    assert collect_sorted_tuples(
        pairs_df.selectExpr("count(*)", "bool_and(right_id = left_id + 7)")
    ) == [(200_000, True)]


def test_rejects_negative_tolerance(spark):
    with pytest.raises(ValueError, match="negative"):
        match_one_to_one(
            create_df(spark, LINES_SCHEMA, []),
            create_df(spark, LINES_SCHEMA, []),
            ["key"],
            "day",
            "id",
            -1,
        )
