import pytest

import corpus_pipeline
from plinth.llm import jobs
from tests.llm.support import to_multiset
from tests.losses import losing_executors


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.near_duplicate_embeddings,
        jobs.store_tokens,
        jobs.archive_pages,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, samples, no_broadcasts, job
):
    data_dir = str(samples / "sf0.001")
    expected = to_multiset(job(spark, data_dir).collect())
    with losing_executors(spark) as affected_job_ids:
        actual = to_multiset(job(spark, data_dir).collect())
    assert affected_job_ids and expected and actual == expected
