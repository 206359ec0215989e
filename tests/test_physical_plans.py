"""Tests for physical plan properties that determine how queries scale to much larger tables."""

import re

import pytest
from pyspark.sql.functions import col, sha1

from tests.helpers import to_csv_text, data_dir, physical_plan, make_transactions
from txnsentry.errors import InputError
from txnsentry.operators.cells import Cells, CellSizes, compare_in_tiles
from txnsentry.operators.cleaning import filter_valid_points
from txnsentry.operators.frames import with_columns_evaluated_once
from txnsentry.plans import anomalies, features, outliers, profiles
from txnsentry.sources.csv_files import to_feed_rows, read_csv, scan_csv
from txnsentry.workspace import (
    get_fallback_dir,
    materialize,
    new_scratch_path,
    get_shared_dir,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
LONGEST_COMPILED_METHOD = 8000


def assert_compiled(df, capsys):
    """Assert that the plan has no lambdas (which Spark interprets) and no methods too large to JIT-compile."""
    assert (
        "lambdafunction"
        not in df._jdf.queryExecution().optimizedPlan().toJSON().lower()
    )
    df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < LONGEST_COMPILED_METHOD
    )


def test_csv_parsing_uses_codegen(spark, configure, capsys, tmp_path):
    configure("spark.sql.adaptive.enabled", "false")
    (tmp_path / "feed.csv").write_text(to_csv_text(make_transactions(1)))
    assert_compiled(scan_csv(spark, str(tmp_path)), capsys)
    assert_compiled(
        filter_valid_points(to_feed_rows(read_csv(spark.read, str(tmp_path)))), capsys
    )


@pytest.mark.parametrize(
    "query",
    [outliers.roc_auc, features.with_synthetic_frauds, anomalies.iforest_per_batch],
)
def test_plan_avoids_single_partition_shuffles_and_cross_joins(spark, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        physical_plan(query(spark, data_dir("sf0.001"))),
    )


def test_single_cell_input_avoids_nested_loop_join(spark):
    points = spark.range(3).selectExpr(
        "id AS point", "true AS is_query", "true AS is_candidate"
    )
    pairs = compare_in_tiles(
        Cells(None).place(points),
        lambda queries, _: queries,
        "point bigint",
        CellSizes(),
    )
    assert "NestedLoop" not in physical_plan(pairs)


def test_filters_and_projections_are_pushed_down(spark):
    plan = physical_plan(profiles.fraud_by_period(spark, data_dir("sf0.001")))
    assert (
        "EqualTo(class_label,1)" in plan
        and "ReadSchema: struct<time_s:double,class_label:int>" in plan
    )


def test_filter_does_not_duplicate_expensive_expression(spark):
    digests = with_columns_evaluated_once(
        spark.range(3), {"id": sha1(col("id").cast("string"))}
    )
    assert physical_plan(digests.filter("id > 'a' AND id < 'c'")).count("sha1") == 1


def test_checkpoints_and_scratch_paths_use_shared_dir(spark):
    materialized_df = materialize(spark.range(5))
    checkpoint_path = (
        materialized_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert checkpoint_path.startswith(get_shared_dir(spark)) and new_scratch_path(
        spark, "a"
    ).startswith(get_shared_dir(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_fallback_dir(master)
