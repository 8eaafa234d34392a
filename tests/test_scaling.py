"""Tests for physical plan properties that affect scalability."""

import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
)

from tagtide import session
from tagtide.operators.cooccurrence import build_tag_suffixes
from tagtide.operators.ranking import top_k
from tagtide.plans.catalog import PLANS
from tagtide.sources.recordings import read_table


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        PLANS[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "book_keywords",
        "decode_tweet_json",
        "hashtag_lifetimes",
        "hashtag_pairs",
        "log_traffic_rollup",
        "related_hashtags",
        "topic_offset_audit",
        "trending_hashtags",
    ],
)
def test_plan_has_no_python_udfs_or_non_equi_joins(plan_of, name):
    plan = plan_of(name)
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoopJoin")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("hashtag_top_words")
    assert "EqualTo(lang,en)" in plan and "StringContains(text,#)" in plan
    assert "ReadSchema: struct<text:string,lang:string>" in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, data_root, capsys):
    tweets_df = read_table(spark, str(data_root / "sf0.001"), "tweets")
    top_k(tweets_df, ["lang"], ["id"], 10).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("row_number(), 10, Partial")


def test_longest_tweets_uses_broadcast_join_instead_of_window(plan_of):
    plan = plan_of("longest_tweets")
    assert "BroadcastHashJoin" in plan and "Window" not in plan


@pytest.mark.parametrize(
    ("name", "parser"),
    [("hashtag_totals", "from_json("), ("log_visitors_approx", "regexp_replace(")],
)
def test_each_line_is_parsed_once(plan_of, name, parser):
    assert plan_of(name).count(parser) == 1


def test_pair_generation_for_large_tweet_is_spread_across_partitions(spark):
    tags = sort_array(sequence(lit(1), lit(5000)).cast("array<string>"))
    suffixes_df = build_tag_suffixes(spark.range(1).select(tags.alias("tags")))
    rows = suffixes_df.select(spark_partition_id(), size("tags")).collect()
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert len(
        {partition_id for partition_id, _ in rows}
    ) == session.get_shuffle_partitions(spark)


def test_iteration_state_retains_only_latest_iteration(spark):
    state = session.IterationState()
    first_df = state.advance(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    second_df = state.advance(first_df.select((col("id") * 2).alias("id")))
    assert sorted(row.id for row in second_df.collect()) == [0, 2, 4]
    assert files and not any(path.exists() for path in files)


def test_temporary_tables_deletes_only_tables_materialized_in_scope(spark):
    outer_df = session.materialize(spark.range(3))
    with session.temporary_tables(spark):
        temp_df = session.materialize(outer_df.filter("id > 0"))
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        result_df = session.IterationState().advance(temp_df)
    assert files and not any(path.exists() for path in files)
    assert (outer_df.count(), result_df.count()) == (3, 2)


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)


def test_local_session_uses_temp_dir_only_if_checkpoint_dir_is_unset(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    for conf in ({"spark.checkpoint.dir": "hdfs:///shared"}, {}):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf=conf))
    assert checkpoint_dirs[0] == "hdfs:///shared" and checkpoint_dirs[1].startswith(
        str(tmp_path)
    )
