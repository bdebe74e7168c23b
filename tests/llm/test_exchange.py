"""Test bucket routing of packed records and shared-key detection under key skew."""

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df
from vitalake.llm import exchange
from vitalake.llm.documents import select_texts
from vitalake.storage.workspace import materialize_as_parquet


@pytest.mark.parametrize("with_first", [True, False])
def test_finds_shared_keys_across_shuffle_rounds(
    spark, configure, monkeypatch, with_first
):
    monkeypatch.setattr(exchange, "FAN_OUT", 2)
    configure({"spark.sql.shuffle.partitions": "5"})

    def extract_keys(batch):
        ids = batch["doc_id"].to_numpy()
        hot_keys = np.full(len(ids), -1)
        pair_keys = ids // 2
        unique_keys = 1000 + ids
        return np.concatenate([hot_keys, pair_keys, unique_keys, unique_keys]), np.tile(
            ids, 4
        )

    texts_df = select_texts(
        make_documents_df(spark, [(doc_id, "") for doc_id in range(100)])
    )
    shared_df = materialize_as_parquet(
        exchange.find_shared_keys(texts_df, extract_keys, 400, with_first), "shared"
    )
    hot_rows = {(-1, doc_id) for doc_id in range(100) if with_first or doc_id}
    pair_rows = {
        (doc_id // 2, doc_id) for doc_id in range(100) if with_first or doc_id % 2
    }
    assert {row[:2] for row in shared_df.collect()} == hot_rows | pair_rows
    if with_first:
        results = exchange.with_leaders(shared_df).collect()
        assert {row[:3] for row in results} == {
            (k, n, max(2 * k, 0)) for k, n in hot_rows | pair_rows
        }
        assert 2 < max(row.holders for row in results) < 30
