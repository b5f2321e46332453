"""Tests for the training set's storage layout."""

from comeback.models.training_set import TrainingSet


def test_training_set_is_partitioned_by_fold(spark):
    vectors_df = spark.range(100).selectExpr(
        "id AS user_id",
        "1L AS merchant_id",
        "int(id % 2) AS label",
        "array(double(id)) AS inputs",
    )
    train_df = TrainingSet.build(vectors_df, ["number"]).rows
    file_fold_pairs = (
        train_df.selectExpr("input_file_name() AS file", "fold").distinct().collect()
    )
    assert len({row.file for row in file_fold_pairs}) == len(file_fold_pairs)
    assert dict(train_df.groupBy("fold").count().collect()) == dict.fromkeys(
        range(1, 6), 20
    )
