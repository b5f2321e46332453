"""Tests for data cleaning, column name sanitization, feature alignment and type downcasting."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from comeback.config import Switches
from comeback.operators import cleaning, columns, narrowing
from comeback.operators.frames import create_small_table
from comeback.schemas import table_ddl
from comeback.sources.tables import conform_to_schema
from tests.support import collect_sorted_rows

LOG_DDL_TEMPLATE = table_ddl("user_log").replace("seller_id", "{}")


@pytest.mark.parametrize("name", ["seller_id", "merchant_id"])
def test_clean_log_accepts_seller_id_or_merchant_id(spark, name):
    log_df = create_small_table(
        spark, [(1, None, 3, 4, None, 631, 9)], LOG_DDL_TEMPLATE.format(name)
    )
    for events_df in (
        cleaning.clean_log(log_df),
        cleaning.clean_log(conform_to_schema(log_df, "user_log")),
    ):
        assert events_df.columns[3] == "merchant_id"
        assert collect_sorted_rows(events_df) == [(1, None, 3, 4, 0, 631, 9, 62, 6)]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="train_pairs lacks the column label"):
        conform_to_schema(
            create_small_table(spark, [], "user_id long, merchant_id long"),
            "train_pairs",
        )


def test_deduplicate_by_key_keeps_entire_first_row(spark):
    rows = [(1, "b", 1, 5), (1, "a", 9, None), (1, "a", 10, 6), (2, "z", 1, 7)]
    df = create_small_table(
        spark, rows, "key int, file string, line int, value int"
    ).repartition(3)
    deduplicated_df = cleaning.deduplicate_by_key(df, ["key"], ["file", "line"])
    assert collect_sorted_rows(deduplicated_df) == [(1, "a", 9, None), (2, "z", 1, 7)]


def test_labels_are_coerced_to_integers(spark):
    labels = {"1": 1, "1.7": 1, "-2.5": -2, "yes": 0, "NaN": 0, "1e99": 0, None: 0}
    df = create_small_table(spark, [(label,) for label in labels], "label string")
    assert [row.label for row in cleaning.coerce_label(df).collect()] == list(
        labels.values()
    )


def test_sanitizes_column_names_and_rejects_collisions(spark):
    df = create_small_table(spark, [], "`a b` int, `x:(y)` int, `a.b` int")
    assert columns.sanitize_names(df.drop("a.b")).columns == ["a_b", "x_y_"]
    with pytest.raises(ValueError, match="a_b"):
        columns.sanitize_names(df)


def test_aligns_features_by_name_then_position_or_raises(spark):
    train_df = create_small_table(spark, [], "user_id long, label int, a int, b int")

    def get_aligned_columns(ddl: str) -> list[list[str]]:
        return [
            df.columns
            for df in columns.align_features(
                train_df, create_small_table(spark, [], ddl)
            )
        ]

    assert get_aligned_columns("c int, b int, user_id long") == [
        ["user_id", "label", "b"],
        ["user_id", "b"],
    ]
    assert get_aligned_columns("user_id long, x int, y int")[1] == ["user_id", "a", "b"]
    with pytest.raises(ValueError, match="Cannot align"):
        get_aligned_columns("user_id long, x int")


def test_downcasting_preserves_values(spark):
    ddl = "a long, b long, c long, d long, e double, f double, g double, h double, i string"
    rows = [
        (0, 0, 0, 0, 1.0, 0.5, None, 1.0, "x"),
        (126, 127, 40_000, 2**63 - 1, math.nan, None, None, math.inf, None),
    ]
    df = create_small_table(spark, rows, ddl)
    downcast_df = narrowing.cast_columns(df, narrowing.fit_downcast_types(df))
    expected = "tinyint smallint int bigint tinyint float double double string"
    assert [dtype for _, dtype in downcast_df.dtypes] == expected.split()
    assert collect_sorted_rows(downcast_df) == [
        rows[0],
        (*rows[1][:4], None, *rows[1][5:]),
    ]


@given(st.integers(-(2**63), 2**63 - 1), st.integers(-(2**63), 2**63 - 1))
def test_narrowest_integer_type_covers_value_range(first, second):
    low, high = sorted([first, second])
    bit_widths = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
    limit = 2 ** (
        bit_widths[narrowing.narrowest_type("bigint", low, high, whole=True)] - 1
    )
    assert -limit <= low and high < limit


def test_switches_build_tag_and_reject_unknown_options():
    assert Switches().tag == "ObsP1_Filt1_Imbsca_Var1_KB1_RFE0_Tune0_PostCV1"
    assert (
        "Imbsmo_Var1_KB1_RFE1"
        in Switches(imbalance_strategy="smote", apply_rfe=True).tag
    )
    with pytest.raises(ValueError, match="imbalance_strategy"):
        Switches(imbalance_strategy="oversample")
    archived = vars(Switches()) | {
        "imbalance_strategy": "?",
        "tuning_method": "?",
        "run_id": 1,
    }
    assert Switches.from_archive(archived) == Switches(
        imbalance_strategy="none", tuning_method="GridSearch"
    )
    assert len({Switches(), Switches.from_archive(vars(Switches()))}) == 1
    assert Switches() != Switches.from_archive(archived)
    assert "_Imb?_" in Switches.from_archive(archived).tag
