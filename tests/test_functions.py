"""Test the SQL expression builders against plain Python equivalents."""

import math
import random
import statistics
from itertools import pairwise

import pytest
from pytest import approx

from comeback.functions import draws, season
from comeback.functions.sql import double, finite_or_null, quoted, text
from comeback.operators import measures
from comeback.operators.frames import create_small_table


def evaluate_expression(spark, expression: str, values: list, data_type: str) -> list:
    df = create_small_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_day_of_season(spark):
    days = {
        501: 1,
        500: 0,
        631: 62,
        701: 62,
        1111: 195,
        1199: 283,
        499: None,
        1200: None,
        None: None,
    }
    assert evaluate_expression(
        spark, season.day_of_season("x"), list(days), "int"
    ) == list(days.values())


@pytest.mark.parametrize("day", [-30, 0, 61, 62, 165, 252, 282, 283])
def test_is_after_day_matches_day_of_season_comparison(spark, day):
    timestamps = list(range(450, 1250))
    expected = evaluate_expression(
        spark,
        f"coalesce({season.day_of_season('x')} > {day}, false)",
        timestamps,
        "int",
    )
    assert (
        evaluate_expression(spark, season.is_after_day("x", day), timestamps, "int")
        == expected
    )


def test_special_literals_and_identifiers_round_trip(spark):
    special_text = "it's a `name`.with \\ in it"
    numbers = [0.1 + 0.2, 5e-324, -math.inf, None]
    df = spark.range(1).selectExpr(
        f"{text(special_text)} AS {quoted(special_text)}", *map(double, numbers)
    )
    assert df.columns[0] == special_text
    assert list(df.first()) == [special_text, *numbers]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.inf, -math.inf, math.nan, None]
    assert evaluate_expression(spark, finite_or_null("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_random_values_are_uniform_and_uncorrelated_across_salts(spark):
    first, second = (
        draws.random_uniform(42, salt, ["id"]) for salt in ("first", "second")
    )
    samples = spark.range(20_000).selectExpr(f"{first} AS a", f"{second} AS b")
    low, high, mean, correlation = samples.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert (mean, correlation) == approx((0.5, 0), abs=0.02)


def test_gap_statistics_match_python_reference(spark):
    rng = random.Random(1)
    word_boundaries = [0, 1, 62, 63, 64, 65, 127, 128, 191, 192, 255, 256, 283]
    groups = [rng.choices(word_boundaries, k=rng.randint(1, 8)) for _ in range(300)]
    groups += [rng.choices(range(284), k=rng.randint(2, 700)) for _ in range(30)]
    rows = [(key, day) for key, days in enumerate(groups) for day in days]
    gap_measures = measures.gaps("event") | {"days": measures.ACTIVE_DAYS}
    result = measures.compute_measures(
        create_small_table(spark, rows, "key int, abs_day int"), ["key"], gap_measures
    )
    for key, *actual in result.collect():
        gaps = [later - earlier for earlier, later in pairwise(sorted(groups[key]))]
        stddev = statistics.stdev(gaps) if len(gaps) > 1 else None
        expected = [None] * 5
        if gaps:
            expected = [
                statistics.mean(gaps),
                statistics.median(gaps),
                stddev,
                min(gaps),
                max(gaps),
            ]
        expected.append(len(set(groups[key])))
        assert actual == [value and approx(value, rel=1e-12) for value in expected]
