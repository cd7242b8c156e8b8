"""Test the pipeline on synthetic documents with injected spam, repeated lines, near duplicates and benchmark text."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimlake.sources.scratch import materialize, get_scratch_root
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, random_text
from tests.support import collect_rows

NUMBER, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": NUMBER,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": NUMBER,
    }
    | dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "predicted", "contaminated", "is_representative"],
        TEXT,
    ),
    "labels": {"doc_id": NUMBER, "quality": pa.int32()},
    "benchmark": {"item_id": NUMBER, "text": TEXT},
}


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_removes_only_injected_defects(spark, tmp_path):
    rng = random.Random(13)
    repeated_block = "\n".join(random_text(rng, 5) for _ in range(40))
    benchmark_text = random_text(rng, 15)
    texts = {n: random_text(rng, 150) for n in range(300)} | {
        n: f"{random_text(rng, 1)}!!! " * 40 for n in range(300, 350)
    }
    texts |= {
        400: f"{random_text(rng, 90)}\n{repeated_block}",
        401: f"{repeated_block}\n{random_text(rng, 90)}",
    }
    texts |= {
        402: texts[400],
        403: f"{texts[0]} w1",
        404: texts[1],
        405: f"{random_text(rng, 50)} {benchmark_text}.",
        406: benchmark_text,
    }
    texts |= {
        407: None,
        408: "",
        409: random_text(rng, 100_000),
        None: random_text(rng, 50),
    }
    rows = [
        dict.fromkeys(SCHEMAS["documents"], "mine")
        | {
            "doc_id": n,
            "text": text,
            "lang": None,
            "source": f"src{n % 2}" if n else None,
        }
        | {"n_chars": None if text is None else len(text)}
        for n, text in [*texts.items(), (2, texts[2])]
    ]
    labels = [{"doc_id": n, "quality": 1} for n in range(0, 300, 2)]
    data_dir = write_tables(
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_changes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_schema = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        input_rows, rows = rows, collect_rows(docs)
        dropped_ids = {row["doc_id"] for row in input_rows} - {
            row["doc_id"] for row in rows
        }
        stage_changes.append(
            (dropped_ids, {row["doc_id"] for row in rows if row not in input_rows})
        )
        assert docs.dtypes == input_schema and len(rows) == len(input_rows) - len(
            dropped_ids
        )
        assert all(
            row["text"] is None or row["n_chars"] == len(row["text"]) for row in rows
        )
    assert stage_changes == [
        ({*range(300, 350), 407, 408}, set()),
        ({402}, {401}),
        ({403, 404}, set()),
        ({406}, {405}),
    ]

    retained_texts = {row["doc_id"]: row["text"] for row in rows}
    assert (
        retained_texts[405] == texts[405].replace(benchmark_text, "")
        and retained_texts[401].count("\n") < 15
    )
    mixture = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    assert mixture and all(
        retained_texts[row["doc_id"]] == row["text"] for row in mixture
    )


@pytest.mark.parametrize("empty", [False, True])
def test_run_cleans_up_intermediate_tables(spark, sample_dir, tmp_path, empty):
    scratch_root = Path(get_scratch_root(spark))
    existing_paths = set(scratch_root.iterdir())
    mixture = corpus_pipeline.run(
        spark, write_tables(tmp_path) if empty else sample_dir
    )
    assert mixture.isEmpty() == empty
    assert mixture.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1
