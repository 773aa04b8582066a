from fractions import Fraction

import pytest

from cartloom.functions import sets
from cartloom.functions.labels import day_name, time_slot
from cartloom.functions.ratios import percent, ratio, rounded_percent, rounded_ratio
from cartloom.functions.sets import ArraySets, BitSets, set_encoding
from cartloom.storage.tables import create_local_relation
from tests.support.comparing import assert_same_rows


def test_exact_halves_round_away_from_zero_at_any_magnitude(spark):
    pairs = [(num, denom) for num in range(-210, 211) for denom in (1, 3, 8, 40, 200)]
    pairs += [(1005 * 10**15 + offset, 10**18) for offset in (-1, 0, 1)]

    def round_half_up(value: Fraction) -> float:
        return (1 if value >= 0 else -1) * int(abs(value) * 100 + Fraction(1, 2)) / 100

    df = create_local_relation(spark, pairs, "part bigint, whole bigint")
    rounded_df = df.select(
        "*", rounded_ratio("part", "whole", 2), rounded_percent("part", "whole", 2)
    )
    for num, denom, as_ratio, as_pct in rounded_df.collect():
        assert (as_ratio, as_pct) == (
            round_half_up(Fraction(num, denom)),
            round_half_up(Fraction(100 * num, denom)),
        )


def test_ratios_are_null_for_zero_denominator_or_null_input(spark):
    df = create_local_relation(
        spark, [(1, 0), (1, None), (None, 2)], "a bigint, b bigint"
    )
    assert_same_rows(
        df.select(ratio("a", "b"), percent("a", "b"), rounded_ratio("a", "b", 1)),
        [(None,) * 3] * 3,
    )


def test_day_and_time_slot_labels_at_boundaries(spark):
    cases = [
        (0, 5, "Dimanche", "Nuit"),
        (1, 6, "Lundi", "Matin"),
        (2, 11, "Mardi", "Matin"),
        (3, 12, "Mercredi", "Apres-midi"),
        (4, 17, "Jeudi", "Apres-midi"),
        (5, 18, "Vendredi", "Soir"),
        (6, 21, "Samedi", "Soir"),
        (-1, 22, "Samedi", "Nuit"),
        (None, None, "Samedi", "Nuit"),
    ]
    df = create_local_relation(
        spark, [case[:2] for case in cases], "order_dow int, order_hour_of_day int"
    )
    assert_same_rows(df.select("*", day_name(), time_slot()), cases)


NAMES = [
    None,
    "",
    'a "quoted" \\ name',
    *(f"name {number:03}" for number in range(130)),
    "é",
    "\U0001f955",
]
GROUPS = {1: NAMES, 2: [None], 3: NAMES[63:66], 4: [NAMES[1], NAMES[-1]]}


@pytest.mark.parametrize(("limit", "kind"), [(512, BitSets), (100, ArraySets)])
def test_bitset_and_array_encodings_are_equivalent(spark, monkeypatch, limit, kind):
    monkeypatch.setattr(sets, "MAX_BIT_MEMBERS", limit)
    members = [(group, name) for group, names in GROUPS.items() for name in names]
    df = create_local_relation(spark, members * 2, "group int, name string")
    encoding = set_encoding(df, "name")
    encoded_df = (
        df.select("group", *encoding.encode()).groupBy("group").agg(*encoding.collect())
    )

    assert isinstance(encoding, kind)
    decoded_df = encoded_df.select("group", encoding.size(), encoding.members())
    assert_same_rows(
        decoded_df, [(group, len(names), names) for group, names in GROUPS.items()]
    )
    assert_same_rows(encoding.explode(encoded_df).select("group", "name"), members)
    with_totals_df = encoding.explode(encoded_df, and_null=True).select("group", "name")
    assert_same_rows(with_totals_df, members + [(group, None) for group in GROUPS])
    merged_df = encoding.merge(encoded_df.where("group > 1"), []).select(
        encoding.members()
    )
    assert merged_df.first()[0] == [None, "", *NAMES[63:66], NAMES[-1]]
