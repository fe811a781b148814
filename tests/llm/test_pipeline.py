from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    frame,
    make_edge_case_documents,
    generate_text,
    tokenize_text,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    boilerplate = "All rights to this made-up page are reserved by its owner."
    rows = [
        (i, f"{generate_text(i, 100)}\n{boilerplate}", "en", "abc"[i % 3])
        for i in range(60)
    ]
    rows += [
        (100, generate_text(100, 90).upper().replace(" ", "!!! ")),
        (101, rows[1][1]),
        (102, generate_text(2, 100).replace("\n", " ")),
    ]
    docs_df = frame(spark, rows + make_edge_case_documents(), clashing=False)
    docs_df = docs_df.withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "kept": F.lit(False),
            "key": F.lit(1),
        }
    )
    stage_outputs, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df.collect())
    filtered, line_deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in output) for output in stage_outputs
    )
    assert filtered == Counter(
        [*range(60), 101, 102, 9004, 9006, 9006, 9007, 9007, None]
    )
    assert (filtered - line_deduped, line_deduped - near_deduped) == (
        Counter([101]),
        Counter([102, 9006]),
    )
    assert [row.doc_id for row in stage_outputs[1] if boilerplate in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    assert mixed.keys() <= near_deduped.keys() and mixed.total() > near_deduped.total()
    assert sum(row.length for row in stage_outputs[4]) == sum(
        len(tokenize_text("word_bpe_49k.json", row.text, 0)) for row in stage_outputs[3]
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_run_on_empty_and_small_inputs(spark, tmp_path, n_rows):
    rows = [(i, generate_text(i, 60), "en", "a") for i in range(n_rows)]
    frame(spark, rows, clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == int(1.5 * n_rows)
