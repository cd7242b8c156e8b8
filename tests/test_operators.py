"""Test the generic operators against brute-force results, on both the fast path and the large-group path."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.operators import expectations
from claimlake.operators.components import connected_components
from claimlake.operators.expectations import AcceptedValues, NotNull, Unique
from claimlake.operators.median import with_exact_median
from claimlake.operators.ordered import (
    OrderedGroups,
    get_last_per_key,
    with_descending_rank,
    with_id_position,
)
from claimlake.operators.outliers import (
    HISTOGRAM_BINS,
    clip_until_stable,
    with_outlier_class,
)
from claimlake.operators.sizing import materialise, repartition_for_parallelism
from claimlake.operators.skew import detect_hot_keys, join_lookup
from claimlake.plans import analysis, gold
from claimlake.plans.validation import VALIDATE_CLAIMS_SQL
from claimlake.sources.scratch import ScratchTables, materialize
from tests import brute_force
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    settings,
    query_duckdb,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def events() -> list[dict]:
    """Return skewed rows with two hot keys, one of which is null."""
    rng = random.Random(5)
    keys = ["hot"] * 400 + [None] * 200 + [f"k{rng.randrange(40)}" for _ in range(200)]
    positions = rng.sample(range(-5000, 5000), len(keys))
    return [
        {"key": key, "place": pos, "value": rng.choice([None, rng.randrange(99)])}
        for key, pos in zip(keys, positions)
    ]


@pytest.fixture
def events_frame(spark, events):
    return spark.createDataFrame(
        events, "key string, place bigint, value bigint"
    ).repartition(8, "place")


def largest_task_share(df) -> float:
    """Return the largest fraction of the hot key's rows in any one partition."""
    rows = collect_rows(df.withColumn("task", F.spark_partition_id()))
    partition_counts = Counter(row["task"] for row in rows if row["key"] == "hot")
    return max(partition_counts.values()) / partition_counts.total()


def test_hot_keys_are_detected_only_above_threshold(events_frame, request):
    assert detect_hot_keys(events_frame, ["key"]) is None
    request.getfixturevalue("as_if_huge")
    assert {
        row["key"]
        for row in collect_rows(
            events_frame.filter(detect_hot_keys(events_frame, ["key"]))
        )
    } == {"hot", None}


@pytest.mark.parametrize(
    ("method", "fold", "sign"),
    [
        ("with_earlier_sum", sum, 1),
        ("with_earlier_max", lambda values: max(values, default=None), 1),
        ("with_later_min", lambda values: min(values, default=None), -1),
    ],
)
def test_running_aggregates_per_group(
    events, events_frame, either_size, method, fold, sign
):
    def get_window_values(row) -> list:
        group = (
            other
            for other in events
            if other["key"] == row["key"] and other["value"] is not None
        )
        return [
            other["value"]
            for other in group
            if sign * other["place"] < sign * row["place"]
        ]

    actual = getattr(OrderedGroups(events_frame, ["key"], ["place"]), method)(
        "result", F.col("value")
    )
    assert_same_rows(
        actual, [row | {"result": fold(get_window_values(row))} for row in events]
    )


def test_running_sum_splits_hot_key_across_partitions(spark, events_frame, as_if_huge):
    with settings(spark, NO_COALESCE_CONF):
        running_sums = OrderedGroups(events_frame, ["key"], ["place"]).with_earlier_sum(
            "result", F.col("value")
        )
        assert largest_task_share(running_sums) < 0.6


def test_id_positions_count_distinct_smaller_ids(spark, either_size):
    ids = [-(2**63), -65, -64, -1, *range(0, 300, 3), 63, 64, 127, 2**63 - 1]
    reference_df = spark.createDataFrame(
        [(key, n) for key in (1, 2) for n in ids[key:] * 2], "key bigint, id bigint"
    )
    actual = with_id_position(
        reference_df.filter("id % 2 != 0"), reference_df, "key", "id", "position"
    )
    expected = [
        {"key": key, "id": n, "position": sorted(set(ids[key:])).index(n)}
        for key in (1, 2)
        for n in ids[key:] * 2
        if n % 2
    ]
    assert_same_rows(actual, expected)


def test_last_per_key(events, events_frame):
    expected = [
        max(rows, key=lambda row: row["place"])
        for rows in group_rows(events, lambda row: row["key"]).values()
    ]
    assert_same_rows(get_last_per_key(events_frame, ["key"], ["place"]), expected)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins(spark, events, events_frame, either_size, how, match_nulls):
    labels = {"hot": "a", None: "b", "k1": "c", "absent": "d"}
    lookup = materialise(
        spark.createDataFrame(list(labels.items()), "key string, label string")
    )
    labelled = [
        row | {"label": labels.get(row["key"]) if match_nulls or row["key"] else None}
        for row in events
    ]
    expected = {
        "left": labelled,
        "inner": [row for row in labelled if row["label"]],
        "left_semi": [
            row for row, joined_row in zip(events, labelled) if joined_row["label"]
        ],
        "left_anti": [
            row for row, joined_row in zip(events, labelled) if not joined_row["label"]
        ],
    }
    assert_same_rows(
        join_lookup(events_frame, lookup, ["key"], how, match_nulls=match_nulls),
        expected[how],
    )


def test_join_broadcasts_small_lookup_and_otherwise_splits_hot_key(
    spark, events_frame, request
):
    lookup = materialise(
        spark.createDataFrame([("hot", "a")], "key string, label string")
    )
    assert "BroadcastHashJoin" in physical_plan(
        join_lookup(events_frame, lookup, ["key"])
    )
    request.getfixturevalue("as_if_huge")
    with settings(spark, NO_COALESCE_CONF):
        joined = join_lookup(events_frame, lookup, ["key"])
        assert "Broadcast" not in physical_plan(joined)
        assert largest_task_share(joined) < 0.6


def test_materialise_preserves_all_rows_at_any_size(spark, either_size):
    assert sorted(
        row["id"] for row in collect_rows(materialise(spark.range(50)))
    ) == list(range(50))


def test_repartitions_only_tables_with_few_row_groups(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(400_000).withColumn("noise", F.xxhash64("id"))
    for num_files, should_repartition in {1: num_cores >= 4, num_cores: False}.items():
        df.repartition(num_files).write.parquet(str(tmp_path / str(num_files)))
        table = spark.read.parquet(str(tmp_path / str(num_files)))
        actual = repartition_for_parallelism(table, "id")
        assert (actual is not table, actual.count()) == (should_repartition, 400_000)


def test_exact_median(spark, either_size):
    rng = random.Random(2)
    groups = {
        "one": [4.5],
        "two far apart": [1.0, 1e300],
        "equal": [0.1] * 100,
        "two heaps": [1.0] * 50 + [3.0] * 50,
        "tight between extremes": [
            -1e12,
            1e15,
            *(1 + n * 2.0**-50 for n in range(101)),
        ],
        "every magnitude": [2.0**n for n in range(-60, 60)],
        None: [round(rng.lognormvariate(7, 1.5), 2) for _ in range(3000)],
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v double",
    )
    summary = df.groupBy("key").agg(
        F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")
    )
    actual = with_exact_median(
        summary, df, ["key"], "v", "median", extent=("n", "low", "high")
    )
    medians = {row["key"]: row["median"] for row in collect_rows(actual)}
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert medians == pytest.approx(expected, rel=3e-16, abs=0)


def test_connected_components_of_path_star_and_cycle_graphs(spark, either_size):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 9000), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((0, leaf) for leaf in range(1, 300)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-2, -1),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(600, 800)) for _ in range(150)]
    graph = spark.createDataFrame([*edges, (-9, -9)], "source bigint, target bigint")
    with ScratchTables() as scratch:
        labels = collect_rows(connected_components(graph, scratch))
    actual = [
        sorted(row["node"] for row in rows)
        for rows in group_rows(labels, lambda row: row["component"]).values()
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(map(sorted, expected))


def test_duplicates_are_grouped_transitively_by_claim_and_accident_keys(
    spark, data_dir
):
    records = {
        row["registro_id"]: row for row in query_duckdb(data_dir, VALIDATE_CLAIMS_SQL)
    }

    def make_key_getter(*columns):
        return lambda record_id: tuple(records[record_id][name] for name in columns)

    get_claim_key = make_key_getter("oficina_id", "siniestro_id")
    get_accident_key = make_key_getter(
        "dni_asegurado", "fecha_accidente", "importe_reclamado"
    )
    links = [
        *group_rows(records, get_claim_key).values(),
        *group_rows(records, get_accident_key).values(),
    ]
    expected = [
        {"registro_id": n, "grupo_id": min(group), "registros": len(group)}
        | {"siniestros": len(set(map(get_claim_key, group)))}
        for group in brute_force.components(records, links)
        for n in group
    ]
    assert_same_rows(analysis.duplicate_claim_groups(spark, data_dir), expected)


def test_outlier_detection_handles_extreme_values_and_constant_groups(spark):
    groups = {
        "equal": [0.1] * 30,
        "square": [*range(1, 40), 1e200],
        "sum": [*range(1, 40), 1e300, 1.7e308, 1.7e308],
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    classified = collect_rows(
        with_outlier_class(
            spark.createDataFrame(rows, "key string, v double"), "key", F.col("v"), 3
        )
    )
    assert sorted(
        row["v"] for row in classified if row["tipo_outlier"] != "NORMAL"
    ) == [1e200, 1.7e308, 1.7e308]
    for row in classified:
        expected = statistics.mean(groups[row["key"]]), statistics.stdev(
            groups[row["key"]]
        )
        assert (row["media"], row["desviacion"]) == pytest.approx(expected)


def test_ties_share_rank_and_nulls_rank_last(spark, either_size):
    rows = [("hot" if i % 5 else None, i % 17 or None) for i in range(90)]
    ranked = with_descending_rank(
        spark.createDataFrame(rows, "key string, v int"), ["key"], "v", "rank"
    )
    expected = [
        {
            "key": key,
            "v": value,
            "rank": 1 + sum(k == key and (v or 0) > (value or 0) for k, v in rows),
        }
        for key, value in rows
    ]
    assert_same_rows(ranked, expected)


def test_join_splits_hot_key_from_single_input_partition(
    spark, events_frame, as_if_huge
):
    lookup = spark.createDataFrame([("hot", "a")], "key string, label string")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            largest_task_share(
                join_lookup(materialize(events_frame.coalesce(1)), lookup, ["key"])
            )
            < 0.6
        )


def brute_force_clipped_rows(rows: list[dict], value_col: str) -> list[dict]:
    removed = []
    while len({row[value_col] for row in rows}) > 1:
        amounts = np.array([row[value_col] for row in rows])
        mean = statistics.mean(amounts.tolist())
        stddev = statistics.stdev(amounts.tolist())
        outlier_mask = np.abs(amounts - mean) > 3 * stddev
        if not outlier_mask.any():
            break
        iteration_stats = {
            "ronda": removed[-1]["ronda"] + 1 if removed else 1,
            "media": mean,
            "desviacion": stddev,
        }
        removed += [
            row | iteration_stats
            for row, is_outlier in zip(rows, outlier_mask)
            if is_outlier
        ]
        rows = [row for row, is_outlier in zip(rows, outlier_mask) if not is_outlier]
    return removed


@pytest.mark.parametrize("cells", [HISTOGRAM_BINS, 16])
def test_sigma_clipping_is_exact_regardless_of_bin_count(spark, cells):
    rng = random.Random(6)
    groups = {
        "long tail": [round(rng.lognormvariate(7, 1), 2) for _ in range(600)],
        "both sides": [rng.gauss(3000, 1) for _ in range(200)]
        + [5.0, 2900.0, 3030.0, 1e12],
        "equal after one": [0.1] * 50 + [9.0],
        "alone": [1.0],
        "vast": [rng.uniform(1, 9) for _ in range(60)] + [500.0, 1e200, 1.7e308],
    }
    rows_by_key = {
        key: [{"key": key, "v": value} for value in values]
        for key, values in groups.items()
    }
    df = spark.createDataFrame(
        [row for group in rows_by_key.values() for row in group], "key string, v double"
    )
    expected = [
        row
        for group in rows_by_key.values()
        for row in brute_force_clipped_rows(group, "v")
    ]
    assert max(row["ronda"] for row in expected) > 5
    assert_same_rows(clip_until_stable(df, "key", "v", 3, cells), expected)


def test_iterated_claim_outliers_match_brute_force(spark, data_dir):
    columns = ("fila_id", "tipo_seguro", "importe_reclamado")
    rows = [
        {name: row[name] for name in columns}
        for row in brute_force.silver_rows(data_dir)
    ]
    rows_by_type = group_rows(
        (row for row in rows if row["tipo_seguro"] is not None),
        lambda row: row["tipo_seguro"],
    )
    expected = [
        row
        for group in rows_by_type.values()
        for row in brute_force_clipped_rows(group, "importe_reclamado")
    ]
    assert_same_rows(gold.outliers_iterated(spark, data_dir), expected)


def test_failed_expectation_does_not_block_other_checks(spark):
    table = spark.createDataFrame(
        [(1, "a"), (1, "x"), (None, "x"), (None, None), (2, "y")], "id int, code string"
    )
    suite = {
        "t": [Unique("id"), NotNull("id"), AcceptedValues("code", ("a",))],
        "clean": [Unique("id"), NotNull("id")],
    }
    tables = {"t": table, "clean": spark.range(3)}

    report = expectations.build_test_report(tables, suite)

    failures = {
        (row["modelo"], row["prueba"]): row["fallos"]
        for row in collect_rows(report)
        if not row["superada"]
    }
    assert failures == {
        ("t", "unique"): 1,
        ("t", "not_null"): 2,
        ("t", "accepted_values"): 2,
    }
    assert not expectations.all_passed(report)
    assert expectations.all_passed(
        expectations.build_test_report(tables, {"clean": suite["clean"]})
    )
