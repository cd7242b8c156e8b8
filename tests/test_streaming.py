"""Test that streaming results match batch results despite out-of-order data, restarts and replayed micro-batches."""

import json
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimlake.plans import streams
from claimlake.plans.directory import get_reference_sql
from claimlake.reports.traces import audit_pipeline_runs
from claimlake.schemas import TABLE_SCHEMAS
from claimlake.sources.trace import RunTrace
from claimlake.sources.versioned import VersionedTable
from claimlake.streaming import monitors
from claimlake.streaming.jobs import (
    DUPLICATE_FILINGS_NAME,
    QUARANTINE_NAME,
    REJECT_RATE_NAME,
    StreamJobs,
)
from claimlake.streaming.runtime import (
    MicroBatch,
    StreamOptions,
    read_file_stream,
    read_landed_lines,
    deduplicate_within_arrow_batches,
)
from tests import odd_tables
from tests.odd_tables import (
    make_arrow_table,
    make_claim,
    make_timestamp,
    make_landed_row,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    query_duckdb,
    read_table_rows,
)

STREAM_SOURCE_TABLES = {
    streams.stream_validate_to_lake: "claims_raw",
    streams.stream_reject_rate: "claims_raw",
    streams.stream_high_amount_alerts: "claims_raw",
    streams.stream_duplicate_claims: "claims_raw",
    streams.stream_monthly_kpis: "claims_accepted",
    streams.stream_apply_corrections: "claim_corrections",
}


class FileStreamSimulator:
    """Simulate a file stream by writing one table file by file and symlinking the others from ``source_dir``."""

    def __init__(self, source_dir: str, table_name: str, data_dir: Path):
        self.data_dir = str(data_dir)
        self.feed = table_name
        self.files = data_dir / f"{table_name}.parquet"
        self.files.mkdir(parents=True)
        for name in odd_tables.COLUMNS.keys() - {table_name}:
            (data_dir / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")

    def deliver(self, rows: list[dict]) -> None:
        staging_path = self.files / ".arriving"
        pq.write_table(make_arrow_table(self.feed, rows), staging_path)
        staging_path.rename(self.files / f"{len(list(self.files.iterdir()))}.parquet")


@pytest.mark.parametrize("plan", STREAM_SOURCE_TABLES, ids=lambda plan: plan.__name__)
def test_stream_handles_out_of_order_input_and_crash_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, plan
):
    source = FileStreamSimulator(odd_dir, STREAM_SOURCE_TABLES[plan], tmp_path / "in")
    output_dir = tmp_path / "out"
    rows = read_table_rows(odd_dir, STREAM_SOURCE_TABLES[plan])
    random.Random(11).shuffle(rows)
    original_commit = VersionedTable._commit

    def commit_then_crash(*args):
        original_commit(*args)
        raise RuntimeError("crash made up by the test")

    source.deliver(rows[0::3])
    plan(spark, source.data_dir, output_dir)
    source.deliver(rows[1::3])
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made up by the test"
    ):
        patcher.setattr(VersionedTable, "_commit", commit_then_crash)
        plan(spark, source.data_dir, output_dir)
    source.deliver(rows[2::3])

    expected = query_duckdb(odd_dir, get_reference_sql(plan))
    assert expected
    assert_same_rows(plan(spark, source.data_dir, output_dir), expected)
    assert_same_rows(plan(spark, source.data_dir, output_dir), expected)
    if plan is streams.stream_validate_to_lake:
        runs = collect_rows(
            audit_pipeline_runs(RunTrace(spark, output_dir / "traza").read())
        )
        assert [run["resultado"] for run in runs] == ["OK"] * 3
        assert sum(run["generados"] for run in runs) == len(expected)


def test_json_stream_writes_each_record_to_lake_or_quarantine_exactly_once(
    spark, validator, tmp_path
):
    input_dir = tmp_path / "inbox"
    jobs = StreamJobs(spark, str(tmp_path / "out"))
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    malformed_lines = ['{"siniestro_id": 1', "not JSON"]
    line_with_id = json.dumps(make_claim(siniestro_id=20000, registro_id=7))
    valid_lines = [json.dumps(make_claim(siniestro_id=10001 + i)) for i in range(5)]
    for file_index, lines in enumerate(
        [
            [*valid_lines[:3], malformed_lines[0], "", line_with_id],
            [*valid_lines[3:], malformed_lines[1], line_with_id],
            [],
        ]
    ):
        (input_dir / f"{file_index}.jsonl").write_text("\n".join(lines))
        jobs.validate(read_landed_lines(spark, input_dir), validator).awaitTermination()

    assert sorted(row["siniestro_id"] for row in collect_rows(jobs.lake.read())) == [
        *range(10001, 10006),
        20000,
    ]
    quarantined_rows = collect_rows(jobs.table(QUARANTINE_NAME).read())
    assert sorted((row["texto"], row["campos"]) for row in quarantined_rows) == [
        (line, ["json"]) for line in sorted(malformed_lines)
    ]

    jobs.reject_rate(read_landed_lines(spark, input_dir), validator).awaitTermination()
    assert [
        (row["registros"], row["invalidos"])
        for row in collect_rows(jobs.table(REJECT_RATE_NAME).read())
    ] == [(8, 2)]
    jobs.double_filings(
        read_landed_lines(spark, input_dir), validator
    ).awaitTermination()
    assert [
        (row["siniestros"], row["registros"])
        for row in collect_rows(jobs.table(DUPLICATE_FILINGS_NAME).read())
    ] == [(6, 6)]


@pytest.mark.parametrize("remember_for", [None, "90 days"])
def test_detects_duplicate_filings_with_null_and_reused_ids(
    spark, odd_dir, validator, tmp_path, remember_for
):
    source = FileStreamSimulator(odd_dir, "claims_raw", tmp_path / "in")
    jobs = StreamJobs(spark, str(tmp_path / "out"), remember_for=remember_for)
    null_office_row = make_landed_row(2, oficina_id=None, emitido_en=None)
    null_id_row = make_landed_row(None, oficina_id=3)
    reused_id_row = make_landed_row(1, siniestro_id=20000, emitido_en=make_timestamp(5))
    other_accident_rows = [
        make_landed_row(1, importe_reclamado=7.0),
        make_landed_row(4, importe_reclamado=7.0, oficina_id=2),
    ]
    resent_rows = [
        make_landed_row(record_id, importe_reclamado=9.0) for record_id in (5, 6)
    ]
    first_batch = [
        make_landed_row(1),
        make_landed_row(1),
        null_office_row,
        null_id_row,
        make_landed_row(7, dni_asegurado=None),
    ]
    second_batch = [
        make_landed_row(1),
        make_landed_row(3, oficina_id=None),
        null_id_row,
        reused_id_row,
        *other_accident_rows,
        *resent_rows,
    ]
    for rows in (first_batch, [], second_batch):
        source.deliver(rows)
        jobs.double_filings(
            read_file_stream(spark, source.files, TABLE_SCHEMAS["claims_raw"]),
            validator,
        ).awaitTermination()

    duplicates = collect_rows(
        jobs.table(DUPLICATE_FILINGS_NAME)
        .read()
        .drop("dni_asegurado", "dia")
        .orderBy("importe_reclamado")
    )
    assert [tuple(row.values()) for row in duplicates] == [
        (7.0, 2, 1, make_timestamp(), make_timestamp()),
        (1200.5, 4, 5, make_timestamp(), make_timestamp(5)),
    ]


def test_shuffle_input_contains_accident_key_once_per_row(
    spark, validator, tmp_path, monkeypatch
):
    shuffle_inputs = []
    original_first_seen = monitors.first_seen
    monkeypatch.setattr(
        monitors,
        "first_seen",
        lambda df, *args: shuffle_inputs.append(df) or original_first_seen(df, *args),
    )
    monkeypatch.setattr(monitors, "start", lambda *_: None)
    StreamJobs(spark, str(tmp_path)).double_filings(
        odd_tables.make_table_df(spark, "claims_raw", [make_landed_row(1)]), validator
    )
    assert [
        str(row).count(make_claim()["dni_asegurado"])
        for row in collect_rows(*shuffle_inputs)
    ] == [1, 1]


def test_malformed_line_fails_stream_without_quarantine(spark, tmp_path):
    (tmp_path / "accepted.jsonl").write_text("not JSON")
    stream_df = read_file_stream(
        spark, tmp_path / "accepted.jsonl", TABLE_SCHEMAS["claims_accepted"], "json"
    )
    with pytest.raises(StreamingQueryException, match="accepted.jsonl"):
        StreamJobs(spark, str(tmp_path / "out")).monthly_kpis(
            stream_df
        ).awaitTermination()


def test_stream_merge_respects_max_pending_changes(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "table")
    options = StreamOptions(str(tmp_path), max_pending_changes=4)
    table.overwrite(spark.range(10))
    batches = (
        MicroBatch(spark.range(batch_id, batch_id + 2), "stream", batch_id, options)
        for batch_id in range(4)
    )
    commits = [batch.merge_into(table, ["id"]) for batch in batches]
    assert [(commit.pending_changes, commit.rows) for commit in commits] == [
        (2, 10),
        (4, 10),
        (0, 10),
        (2, 10),
    ]
    assert "Join" not in physical_plan(table.read(commits[2].version))


def test_running_stream_with_bounded_state_accepts_late_records(
    spark, odd_dir, validator, tmp_path
):
    source = FileStreamSimulator(odd_dir, "claims_raw", tmp_path / "in")
    table = VersionedTable(spark, tmp_path / "rates")
    options = StreamOptions(
        str(tmp_path / "checkpoint"), every="3 seconds", remember_for="90 days"
    )
    recent_row = make_landed_row(1, emitido_en=make_timestamp(300))
    source.deliver([recent_row])
    query = monitors.reject_rate(
        read_file_stream(spark, source.files, TABLE_SCHEMAS["claims_raw"]),
        validator,
        table,
        options,
    )
    try:
        query.processAllAvailable()
        source.deliver(
            [
                recent_row,
                make_landed_row(2, emitido_en=make_timestamp(-2000), siniestro_id=None),
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    daily_metrics = [
        (row["registros"], row["invalidos"], row["alerta"])
        for row in collect_rows(table.read().orderBy("dia"))
    ]
    assert daily_metrics == [(1, 1, True), (1, 0, False)]


def test_micro_batch_append_retries_on_write_conflict_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    table, concurrent_writer = (
        VersionedTable(spark, tmp_path / "table") for _ in range(2)
    )
    original_publish = table.publish

    def publish_with_one_conflict(staged, **kwargs):
        if concurrent_writer.latest() is None:
            concurrent_writer.append(spark.range(1))
        return original_publish(staged, **kwargs)

    monkeypatch.setattr(table, "publish", publish_with_one_conflict)
    for _ in range(2):
        MicroBatch(
            spark.range(5, 7), "stream", 0, StreamOptions(str(tmp_path))
        ).append_to(table)
    assert (
        sorted(row["id"] for row in collect_rows(table.read())),
        table.latest().version,
    ) == ([0, 5, 6], 1)


def test_stream_compacts_table_at_configured_interval(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "table")
    options = StreamOptions(str(tmp_path), compact_every=3)
    for batch_id in range(3):
        MicroBatch(
            spark.range(batch_id, batch_id + 2), "stream", batch_id, options
        ).merge_into(table, ["id"])
    assert (table.latest().operation, table.latest().rows, table.files().count()) == (
        "OPTIMIZE",
        4,
        1,
    )


def test_hot_key_is_deduplicated_within_batches_before_shuffle(spark):
    skewed_df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    key_counts = Counter(
        row["key"]
        for row in collect_rows(deduplicate_within_arrow_batches(skewed_df, ["key"]))
    )
    assert (key_counts.pop(-1), key_counts.total(), len(key_counts)) == (
        3,
        20_000,
        20_000,
    )


def test_reject_rate_of_exactly_ten_percent_does_not_alert(spark, tmp_path):
    rows = [
        make_landed_row(record_id, siniestro_id=None if record_id < 3 else 12345)
        for record_id in range(30)
    ]
    (daily_metrics,) = collect_rows(
        streams.stream_reject_rate(
            spark, odd_tables.write_data_dir(tmp_path, {"claims_raw": rows})
        )
    )
    assert (daily_metrics["tasa_rechazo"], daily_metrics["alerta"]) == (0.1, False)


def test_stream_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, odd_dir, tmp_path
):
    conf_before = dict(spark.conf.getAll)
    streams.stream_monthly_kpis(spark, odd_dir, tmp_path)
    assert list(tmp_path.rglob("*.changelog"))
    assert dict(spark.conf.getAll) == conf_before
