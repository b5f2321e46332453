"""Tests for quantiles, imputation, binning, log transforms, feature selection and InputRecipe."""

import math
from fractions import Fraction

import numpy as np
from pytest import approx

from comeback.config import Switches
from comeback.operators import imputation, screening, transforms
from comeback.operators.frames import create_small_table
from comeback.operators.quantiles import exact_quantiles
from comeback.plans.model_inputs import InputRecipe, fit_recipe
from tests.support import collect_sorted_rows


def create_doubles_df(spark, **columns):
    return create_small_table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )


def test_quantiles_match_numpy_across_multiple_partitions(spark, session_settings):
    rng = np.random.default_rng(3)
    columns = {
        "smooth": rng.normal(size=3001),
        "tied": rng.integers(0, 4, 3001).astype(float),
        "crowded": 1 + rng.random(3001) * 1e-12,
        "holes": np.where(rng.random(3001) < 0.5, np.nan, rng.exponential(size=3001)),
        "nothing": [None] * 3001,
    }
    probabilities = [Fraction(i, 7) for i in range(8)]
    with session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = exact_quantiles(
            create_doubles_df(spark, **columns), list(columns), probabilities
        )
    assert set(actual) == set(columns) - {"nothing"}
    for name, quantiles in actual.items():
        expected = np.nanquantile(columns[name], list(map(float, probabilities)))
        assert quantiles == approx(expected, rel=1e-12, abs=0)


def test_fill_median_averages_middle_values_for_even_count(spark):
    df = create_doubles_df(spark, x=[1, 2, 3, 10, None, math.nan], blank=[None] * 6)
    imputed_rows = collect_sorted_rows(imputation.fill_median(df, ["x", "blank"]))
    assert imputed_rows == [(1, 0), (2, 0), (2.5, 0), (2.5, 0), (3, 0), (10, 0)]


def test_replace_non_finite_imputes_median_of_finite_values(spark):
    df = create_doubles_df(spark, x=[1, 3, math.inf, math.inf, -math.inf, None])
    imputed_df = imputation.replace_non_finite(df, ["x"])
    assert [x for (x,) in collect_sorted_rows(imputed_df)] == [1, 2, 2, 2, 2, 3]


def test_binning_deduplicates_edges_and_skips_constant_columns(spark):
    df = create_doubles_df(spark, x=[0, 0, 0, 0, 1, 1, 2, 3, 5, 9], same=[4] * 10)
    edges = transforms.fit_bin_edges(df, ["x", "same", "absent"])
    assert edges == {"x": [0, 0.6, 1.4, 3.4, 9]}
    binned_rows = collect_sorted_rows(transforms.add_bins(df, edges))
    assert [row[2] for row in binned_rows] == [0, 0, 0, 0, 1, 1, 2, 2, 3, 3]
    assert [row[4] for row in collect_sorted_rows(transforms.bin_sizes(df, edges))] == [
        4,
        2,
        2,
        2,
    ]


def test_bin_sizes_assigns_edge_values_to_upper_bin_and_includes_empty_bins(spark):
    sizes = transforms.bin_sizes(
        create_doubles_df(spark, x=[0, 2, 2, 5]), {"x": [0, 1, 2, 5]}
    )
    assert collect_sorted_rows(sizes) == [
        ("x", 0, 0, 1, 1),
        ("x", 1, 1, 2, 0),
        ("x", 2, 2, 5, 3),
    ]


def test_log1p_clips_negatives_and_preserves_nulls(spark):
    log1p_df = transforms.add_log1p_columns(
        create_doubles_df(spark, x=[None, -5, 0, math.e - 1]), ["x"]
    )
    assert [row[1] for row in collect_sorted_rows(log1p_df)] == approx([None, 0, 0, 1])


def test_select_by_variance_uses_population_variance_and_never_drops_all_features(
    spark,
):
    df = create_doubles_df(spark, a=[0, 0.18], b=[None, 1])
    assert collect_sorted_rows(screening.select_by_variance(df, ["a", "b"])) == [
        ("a", approx(0.0081), False),
        ("b", 0.25, True),
    ]
    assert screening.selected_feature_names(
        screening.select_by_variance(df, ["a"])
    ) == {"a"}
    assert collect_sorted_rows(screening.select_by_variance(df.limit(0), ["a"])) == [
        ("a", None, True)
    ]


def test_rank_by_anova_handles_constant_and_perfectly_separating_features(spark):
    labels = [1, 0, 1, 0, 0, 0]
    df = create_doubles_df(
        spark,
        label=labels,
        useful=[0.9, 0.6, 0.5, 0.5, 0.2, 0.1],
        with_infinity=[0.9, 0.6, math.inf, 0.5, 0.2, 0.1],
        constant=[0.1] * 6,
        perfect=[0.1 + label for label in labels],
    )
    assert collect_sorted_rows(screening.rank_by_anova(df, df.columns[1:], k=2)) == [
        ("constant", None, 4, False),
        ("perfect", math.inf, 1, True),
        ("useful", approx(2.613333), 2, True),
        ("with_infinity", approx(2.613333), 3, False),
    ]
    partitioned_df = spark.range(0, 999, 1, 7).selectExpr(
        "id % 2 AS label", "id % 2 + 0.1D AS perfect"
    )
    assert (
        screening.rank_by_anova(partitioned_df, ["perfect"]).first().f_score == math.inf
    )
    single_class_ranking = screening.rank_by_anova(df.filter("label = 0"), ["useful"])
    assert collect_sorted_rows(single_class_ranking) == [("useful", None, 1, True)]


def test_recipe_records_feature_status_and_round_trips_through_save_and_load(
    spark, tmp_path
):
    df = spark.range(40).selectExpr(
        "'train' AS origin",
        "id AS user_id",
        "id AS merchant_id",
        "CAST(id >= 20 AS INT) AS label",
        "id % 2 AS gender",
        "id AS um_log_count",
        "1000 + id AS m_item_nunique",
        "1 AS `flat (always)`",
        "'text' AS note",
    )
    recipe = fit_recipe(df, best_k=3)
    assert recipe.status == {
        "gender": "low_f_score",
        "um_log_count": "replaced",
        "um_log_count_binned": "input",
        "um_log_count_log1p": "input",
        "m_item_nunique": "input",
        "m_item_nunique_log1p": "low_variance",
        "flat_always_": "low_variance",
    }
    recipe.save(spark, str(tmp_path))
    vectors_df = InputRecipe.load(spark, str(tmp_path)).vectors(df)
    assert vectors_df.schema["inputs"].metadata["categorical"] == [
        "um_log_count_binned"
    ]
    assert vectors_df.filter("user_id = 39").first().inputs == approx(
        [1039, 4, math.log(40)]
    )

    passthrough_config = Switches(
        apply_feature_binning=False,
        apply_log_transform=False,
        apply_variance_threshold=False,
        apply_k_best=False,
    )
    passthrough_recipe = fit_recipe(df, passthrough_config, best_k=3)
    assert passthrough_recipe.inputs == [
        "flat_always_",
        "gender",
        "m_item_nunique",
        "um_log_count",
    ]
