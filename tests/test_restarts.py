"""Tests that streams and merges restarted after a failure produce the same result as uninterrupted runs."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from plinth.streaming import deliveries, feeds, map_usage
from tests.support import assert_rows_equal

STREAMS = [
    map_usage.stream_tile_demand,
    map_usage.stream_building_picks,
    deliveries.stream_convert_files,
    deliveries.stream_apply_edits,
]


@pytest.mark.parametrize("job", STREAMS)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    shared_tables, tmp_path, monkeypatch, job
):
    original_start = feeds.start

    def start_with_failure(stream, each_batch, *args):
        def write_then_fail(batch_df, batch_id):
            each_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped for the test")

        return original_start(stream, write_then_fail, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(feeds, "start", start_with_failure)
        shared_tables.run(job, tmp_path)
    assert_rows_equal(shared_tables.run(job, tmp_path), shared_tables.run(job))
