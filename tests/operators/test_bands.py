from decimal import Decimal
from itertools import groupby
from random import Random

from tallybeam.operators.bands import band_lookup, build_disjoint_ranges
from tests.frames import create_df, nulls_last, collect_sorted_tuples

BANDS_SCHEMA = "key string, lower_limit decimal(18,2), upper_limit decimal(18,2), id int, label string"
AMOUNTS = [Decimal(cents) / 100 for cents in range(-8, 9)]


def find_matching_bands(bands, key, amount):
    """Return the (id, label) of each band for the key that contains the amount, in id order."""
    return [
        (band_id, label)
        for band_key, lower, upper, band_id, label in bands
        if band_key == key
        and (lower is None or lower <= amount)
        and (upper is None or amount <= upper)
    ]


def test_disjoint_ranges_and_band_lookup_match_brute_force(spark):
    rng, limits = Random(0), [*AMOUNTS[2:-2], None]
    bands = [
        (
            rng.choice([*"abcdef", None]),
            *rng.choices(limits, k=2),
            band_id,
            rng.choice(["x", "y", None]),
        )
        for band_id in range(40)
    ]
    expected = []
    for key in "abcdefg":
        for matches, amounts in groupby(
            AMOUNTS, key=lambda amount: find_matching_bands(bands, key, amount)
        ):
            amounts = list(amounts)
            bounds = (
                None if amounts[index] == AMOUNTS[index] else amounts[index]
                for index in (0, -1)
            )
            expected.append(
                (key, *bounds, len(matches), *(matches[0] if matches else (None, None)))
            )
    extra_keys_df = create_df(spark, "key string", zip([*"abcdefg", None]))
    ranges_df = build_disjoint_ranges(
        create_df(spark, BANDS_SCHEMA, bands), ["key"], "id", also_for=extra_keys_df
    )
    assert collect_sorted_tuples(ranges_df) == sorted(expected, key=nulls_last)

    lookups = [(key, amount) for key in "abcdefgh" for amount in (*AMOUNTS, None)]
    matches = band_lookup(
        create_df(spark, "key string, amount decimal(28,2)", lookups),
        ranges_df,
        ["key"],
        "amount",
    )
    assert collect_sorted_tuples(matches, "key", "amount", "id", "label") == [
        (
            key,
            amount,
            *(
                amount is not None
                and find_matching_bands(bands, key, amount)
                or [(None, None)]
            )[0],
        )
        for key, amount in lookups
    ]
