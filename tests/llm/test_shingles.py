from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plinth.llm import shingles
from tests.llm.support import generate_text


@pytest.mark.parametrize("groups_per_hop, n_hops", [(1000, 1), (8, 2), (4, 3)])
def test_document_frequencies_are_exact_for_any_shuffle_stage_count(
    spark, monkeypatch, groups_per_hop, n_hops
):
    texts = [
        " ".join(
            generate_text(seed, 12) for seed in ("everywhere", f"family {n % 7}", n)
        )
        for n in range(120)
    ]
    texts += ["", " ", "word"]
    monkeypatch.setattr(shingles, "_GROUPS_PER_HOP", groups_per_hop)
    monkeypatch.setattr(shingles, "_SHARD_BYTES", 1)
    assert len(shingles._plan_shuffle_stages(37)) == n_hops

    def build_frequency_batch(_texts, shard_shingles, frequencies):
        return pa.record_batch(
            {"hash": shard_shingles.hashes.view(np.int64), "df": frequencies}
        )

    texts_df = spark.createDataFrame(pa.table({"text": texts * 2}))
    actual = shingles.map_shards_with_frequencies(
        texts_df, 37, 5, build_frequency_batch, "hash bigint, df float"
    ).collect()
    hashes_per_text = (
        shingles.extract_shingles(pa.array([text]), 5).hashes.view(np.int64).tolist()
        for text in texts
    )
    assert set(map(tuple, actual)) == set(
        Counter(shingle for hashes in hashes_per_text for shingle in hashes).items()
    )


@pytest.mark.parametrize("n_bytes", [1, 10**9, 10**11, 10**14, 10**16])
def test_shuffle_fan_in_and_fan_out_are_bounded_for_any_corpus_size(n_bytes):
    n_shards = -(-n_bytes // shingles._SHARD_BYTES)
    stages = shingles._plan_shuffle_stages(n_shards)
    assert stages[-1].n_groups == 1
    for (n_groups, n_ranges), stage in zip([(n_shards, 1), *stages], stages):
        assert (
            max(n_groups / stage.n_groups, stage.n_ranges / n_ranges)
            <= shingles._GROUPS_PER_HOP
        )
