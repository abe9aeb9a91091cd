"""Scalability tests: query plan shape, shuffle volume, skew handling and checkpoint location."""

import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import CI_WORKFLOW_PATH, workflow
from tests.support.plans import executed_plan, count_files_read, get_shuffle_row_counts
from workflow_audit import Audit, Mode, session
from workflow_audit.operators import (
    addresses,
    ordered,
    outdated,
    prefilter,
    repos,
    rewrite,
    scan,
)
from workflow_audit.operators.keyed import lookup_join
from workflow_audit.plans import scans
from workflow_audit.session import (
    materialize,
    get_checkpoint_dir,
    repartition_if_small,
    apply_defaults,
)
from workflow_audit.settings import EXAMPLE_SETTINGS

# Disable auto-broadcast and lower the AQE thresholds so small test data is planned like terabytes on a cluster.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}
ROW_COUNT = 80_000
MENTION = {
    "line_number": 4,
    "start_column": 15,
    "detected_version": "v1",
    "latest_version": "v2",
}


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def usages_of_one_action(spark) -> DataFrame:
    row_id = F.col("id")
    name = F.when(row_id % 4 > 0, "hot/action").otherwise(
        F.concat(F.lit("cold/"), row_id % 1000)
    )
    version = F.concat(F.lit("v"), F.abs(F.hash(row_id)))
    ids_df = apply_defaults(spark).range(ROW_COUNT, numPartitions=16)
    return ids_df.withColumns({"action_name": name, "action_version": version})


@pytest.mark.parametrize("broadcast_limit", [scan.BROADCAST_LIMIT_BYTES, 0])
@pytest.mark.parametrize("scanner", [scan.findings, scan.first_line_usages])
def test_contents_are_parsed_once_without_shuffle(
    spark, odd_dir, sql_conf, monkeypatch, scanner, broadcast_limit
):
    audit = Audit(spark, odd_dir, EXAMPLE_SETTINGS)
    monkeypatch.setattr(session, "SPREAD_BYTES", 0)
    sql_conf(NO_BROADCAST_CONF)
    repo_names_df = audit.eligible_repos.select("repo_full_name")
    plan = executed_plan(
        scan.scan_by_keys(
            repo_names_df, scan.filter_yaml_files(audit.files), scanner, broadcast_limit
        )
    )

    assert plan.count("MapInArrow") == 1
    pre_parse_plan = plan.split("MapInArrow")[1].split("FileScan")[0]
    assert "BroadcastHashJoin" in pre_parse_plan and "Exchange" not in pre_parse_plan


def test_small_corpus_query_filters_ineligible_files_before_parsing(
    spark, odd_dir, monkeypatch
):
    original_parse, parsed_dfs = scan.with_outline, []
    monkeypatch.setattr(
        scan, "with_outline", lambda df: parsed_dfs.append(df) or original_parse(df)
    )
    scans.action_usages(spark, odd_dir)

    [files_df], audit = parsed_dfs, Audit(spark, odd_dir, EXAMPLE_SETTINGS)
    assert (
        "LeftSemi" in executed_plan(files_df)
        and files_df.count() < scan.filter_yaml_files(audit.files).count()
    )
    assert files_df.join(audit.eligible_repos, "repo_full_name", "anti").isEmpty()


def test_rewrite_shuffles_few_unedited_files(spark, sql_conf):
    columns = {
        "repo_full_name": F.hex("id"),
        "file_path": F.lit(CI_WORKFLOW_PATH),
        "content": F.lit(workflow("x/y@v1")),
    }
    files_df = materialize(spark.range(ROW_COUNT).withColumns(columns))
    mentions_df = files_df.where("id < 500").withColumns(
        {name: F.lit(value) for name, value in MENTION.items()}
    )
    sql_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    patched_df = rewrite.patched_files(files_df.drop("id"), mentions_df, Mode.UPGRADE)

    assert len(patched_df.collect()) == 500
    assert 500 <= max(get_shuffle_row_counts(patched_df)) < 500 + ROW_COUNT / 100


def test_rewrite_shuffles_no_unedited_files_when_bloom_filter_is_saturated(
    spark, tmp_path, sql_conf, monkeypatch
):
    columns = {
        "repo_full_name": F.hex("id"),
        "file_path": F.lit(CI_WORKFLOW_PATH),
        "content": F.lit(workflow("x/y@v1")),
    }
    files_df = spark.range(ROW_COUNT, numPartitions=6).withColumns(columns)
    audit = Audit(spark, tmp_path, EXAMPLE_SETTINGS)
    refetched_df = files_df.where("id < 300").drop("id").coalesce(1)
    audit.landing.deliveries("repo_files").add(files_df.drop("id"))
    audit.landing.deliveries("repo_files").add(
        refetched_df, replacing=refetched_df.select("repo_full_name")
    )
    mentions_df = files_df.where("id % 127 = 0").withColumns(
        {name: F.lit(value) for name, value in MENTION.items()}
    )

    materialized_dfs = []
    monkeypatch.setattr(prefilter, "MAX_WORDS", 8)
    monkeypatch.setattr(addresses, "PASS_BYTES", 10_000)
    monkeypatch.setattr(
        addresses,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    sql_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    patched_df = rewrite.patched_files(audit.files, mentions_df, Mode.UPGRADE)

    assert (
        len(patched_df.collect())
        == max(get_shuffle_row_counts(patched_df))
        == mentions_df.count()
    )
    lookup_plan, *pass_plans = map(executed_plan, materialized_dfs)
    assert (
        "content:string" not in lookup_plan
        and len(pass_plans) > 1
        and "ShuffleQuery" not in "".join(pass_plans)
    )
    assert sum(count_files_read(df, "content") for df in materialized_dfs) == 7


def test_large_rewrite_uses_sort_merge_join_and_bounds_files_per_task(
    spark, monkeypatch
):
    columns = {
        "repo_full_name": F.hex("id"),
        "file_path": F.lit(CI_WORKFLOW_PATH),
        "content": F.lit(workflow("x/y@v1")),
    }
    files_df = materialize(spark.range(3000).withColumns(columns).drop("id"))
    mentions_df = files_df.withColumns(
        {name: F.lit(value) for name, value in MENTION.items()}
    )
    monkeypatch.setattr(rewrite, "_FILES_PER_TASK", 100, raising=False)
    patched_df = rewrite.patched_files(
        materialize(files_df.union(files_df)), mentions_df, Mode.UPGRADE
    )

    assert (
        collect_sorted_tuples(patched_df, "new_content")
        == [(workflow("x/y@v2"),)] * 3000
    )
    assert (
        "SortMergeJoin" in executed_plan(patched_df)
        and largest_task_share(patched_df) * 3000 < 150
    )


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_bloom_join_matches_regular_join_when_filter_is_saturated(
    spark, monkeypatch, how
):
    large_df = spark.range(3000).selectExpr(
        "nullif(id % 1000, 0) AS key", "id AS payload"
    )
    small_df = spark.range(200).selectExpr(
        "nullif(id % 150 * 7, 0) AS key", "id AS note"
    )
    monkeypatch.setattr(prefilter, "MAX_WORDS", 8)
    assert collect_sorted_tuples(
        prefilter.bloom_join(large_df, small_df, ["key"], how)
    ) == collect_sorted_tuples(large_df.join(small_df, "key", how))


def test_fetch_list_prunes_content_column(spark, odd_dir):
    audit = Audit(spark, odd_dir, EXAMPLE_SETTINGS)
    schemas = re.findall(
        "ReadSchema: .*",
        executed_plan(repos.fetch_list(audit.eligible_repos, audit.files, False)),
    )
    assert schemas and not any("content" in schema for schema in schemas)


def test_only_small_tables_are_repartitioned(spark):
    large_df, small_df = (
        spark.range(row_count, numPartitions=1) for row_count in (10**9, 100)
    )
    assert repartition_if_small(large_df) is large_df
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_skewed_join_key_is_split_when_catalog_is_too_large_to_broadcast(
    usages_of_one_action, sql_conf
):
    releases_df = usages_of_one_action.groupBy("action_name").agg(
        F.max("action_version").alias("latest_version"),
        F.max("action_version").alias("latest_major_version"),
    )
    materialized_df = materialize(releases_df)
    sql_conf(NO_BROADCAST_CONF)

    assert (
        largest_task_share(usages_of_one_action.join(releases_df, "action_name")) > 0.75
    )
    assert (
        largest_task_share(
            lookup_join(usages_of_one_action, releases_df, "action_name")
        )
        < 0.2
    )
    assert (
        largest_task_share(outdated.flags(usages_of_one_action, materialized_df)) < 0.2
    )


def test_rewrite_uses_skew_join_for_heavily_duplicated_file(
    spark, usages_of_one_action, sql_conf
):
    columns = {
        "repo_full_name": F.col("action_name"),
        "file_path": F.lit(CI_WORKFLOW_PATH),
        "content": F.lit(workflow("x/y@v1")),
    }
    files_df = (
        usages_of_one_action.where("action_name = 'hot/action'")
        .withColumns(columns)
        .select(*columns)
    )
    mentions_df = materialize(
        files_df.distinct().withColumns(
            {name: F.lit(value) for name, value in MENTION.items()}
        )
    )
    sql_conf(NO_BROADCAST_CONF)

    assert "skew=true" in executed_plan(
        rewrite.patched_files(materialize(files_df), mentions_df, Mode.UPGRADE)
    )


def test_row_numbering_distributes_skewed_group_across_tasks(
    usages_of_one_action, sql_conf
):
    sql_conf({"spark.sql.shuffle.partitions": "32"})
    assert (
        largest_task_share(
            ordered.with_row_number(
                usages_of_one_action, ["action_name"], ["id"], "number"
            )
        )
        < 0.25
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_overlapping_jobs_restore_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    first_job = ExitStack()
    second_job = ExitStack()
    for job in (first_job, second_job):
        job.enter_context(session.workspace(spark, "job"))
    first_job.close()
    assert spark.conf.get(conf_key) == "true"
    second_job.close()
    assert spark.conf.get(conf_key) == original_value


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
