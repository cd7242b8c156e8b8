"""Tests for the physical plan properties that keep queries scalable."""

import re
from pathlib import Path

import pytest

from claimlake.operators.sizing import materialise
from claimlake.plans.directory import discover_plans
from claimlake.session import BALANCED_SCAN_CONF, run_concurrently, default_settings
from claimlake.sources import scratch
from tests.support import physical_plan

PLANS = discover_plans()


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: physical_plan(PLANS[name](spark, sample_dir))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "validate_claims",
        "read_typed_json_lines",
        "read_json_array_files",
        "json_schema_errors",
        "silver_base",
    ],
)
def test_row_level_transforms_use_no_shuffles_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


def test_json_lines_are_parsed_once(plan_of):
    assert plan_of("json_schema_errors").count("from_json(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("bronze_bad_amount")
    assert (
        "PushedFilters: [Or(IsNull(importe_reclamado),LessThanOrEqual(importe_reclamado,0.0))]"
        in plan
    )
    assert "dni_asegurado" not in plan
    assert "ReadSchema: struct<tipo_seguro:string,importe_reclamado:double>" in plan_of(
        "gold_kpi_by_type"
    )


@pytest.mark.parametrize(
    "name", ["gold_quality_summary", "bronze_error_rate", "daily_cost_trend"]
)
def test_reports_with_totals_scan_claims_once(plan_of, name):
    scans = [line for line in plan_of(name).splitlines() if "FileScan" in line]
    assert len([scan for scan in scans if "claims_" in scan]) == 1


@pytest.mark.parametrize("name", ["amount_outliers", "gold_high_impact_claims"])
def test_outlier_detection_uses_broadcast_join_without_hash_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan
    assert "hashpartitioning" not in plan


def test_data_quality_checks_prune_unused_aggregates(plan_of):
    plan = plan_of("model_tests")
    assert "LocalTableScan" not in plan
    assert not re.search(r"(sum|max|min)\(importe_reclamado", plan)


def test_reject_preview_limits_each_batch_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("reject_preview"))


def test_concurrent_actions_inherit_job_properties_and_finish_before_error_is_raised(
    spark,
):
    sc, job_descriptions = spark.sparkContext, []

    def run_slow_action() -> None:
        spark.range(10).count()
        job_descriptions.append(sc.getLocalProperty("spark.job.description"))

    sc.setJobDescription("nightly run")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    finally:
        sc.setJobDescription(None)
    assert job_descriptions == ["nightly run"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.materialized(spark, spark.range(3)) as df:
        assert df.count() == 3
        assert all(
            spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in file
            for file in df.inputFiles()
        )
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        df.collect()


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_claim_groups",
        "raw_to_gold",
        "gold_incremental_refresh",
        "outliers_iterated",
        "quarantine_claims",
    ],
)
def test_only_scratch_tables_referenced_by_result_are_retained(spark, huge_dir, name):
    def list_scratch_tables() -> set[str]:
        return {
            table_dir.name
            for table_dir in Path(scratch.get_scratch_root(spark)).glob(
                "claimlake-scratch-*"
            )
        }

    tables_before = list_scratch_tables()
    result_df = PLANS[name](spark, huge_dir)
    assert list_scratch_tables() - tables_before <= {
        Path(file).parent.name for file in result_df.inputFiles()
    }
    assert result_df.count() > 0


def test_materialise_computes_large_result_once(spark, as_if_huge):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    assert (
        materialise(spark.range(100).mapInArrow(count_rows, "id bigint")).count()
        == rows_processed.value
        == 100
    )


def test_default_setting_persists_until_last_context_exits(spark):
    first_context, second_context = (
        default_settings(spark, BALANCED_SCAN_CONF) for _ in range(2)
    )
    (key,) = BALANCED_SCAN_CONF
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == BALANCED_SCAN_CONF[key]
    assert spark.conf.get(key, None) is None


@pytest.mark.parametrize(
    ("master", "allowed"),
    [("local[2]", True), ("yarn", False), ("local-cluster[2,1,1024]", False)],
)
def test_checkpoint_dir_is_optional_only_in_local_mode(
    master, allowed, tmp_path, monkeypatch
):
    class FakeSession:
        conf, folder = {}, None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, checkpoint_dir):
            self.folder = checkpoint_dir

    session = FakeSession()
    session.master, session.sparkContext = master, session
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    if allowed:
        assert scratch.get_scratch_root(session).startswith(str(tmp_path))
    else:
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
            scratch.get_scratch_root(session)
