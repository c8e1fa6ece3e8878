"""Reading sorted lists until outsiders cannot qualify: exact results, and no further than needed."""

from __future__ import annotations

import numpy as np
import pytest

from sellerlake.llm import topk


def plain_best(ids, vectors, query_ids, queries, k):
    found = []
    for query, weights in zip(query_ids, queries):
        scored = sorted((-int(v @ weights), int(i)) for i, v in zip(ids, vectors) if i != query)
        found += [(int(query), i, -score) for score, i in scored[:k]]
    return found


@pytest.mark.parametrize("spread", [2, 50, 256])
def test_block_results_equal_scoring_every_vector(spread):
    rng = np.random.default_rng(spread)
    ids, vectors = rng.permutation(700), rng.integers(-spread, spread, (700, 6)).astype(float)
    vectors[:300] = vectors[0]  # copies
    asks = ids % 50 == 0
    assert topk.best_in_block(ids, vectors, ids[asks], vectors[asks]) == plain_best(ids, vectors, ids[asks], vectors[asks], topk.K)


def test_reading_goes_on_until_few_vectors_can_qualify(monkeypatch):
    bounds, depths = topk._score_bounds, []

    def watched(vectors, lists, depth, queries):
        depths.append((depth, len(queries)))
        return bounds(vectors, lists, depth, queries)

    monkeypatch.setattr(topk, "_score_bounds", watched)
    ids, ramp = np.arange(1024), np.arange(1024.0)[:, None]
    # one list: after its better half, only the best k can qualify
    topk.best_in_block(ids, ramp, np.array([-1]), np.array([[1.0]]))
    assert depths == [(512, 1)]
    # opposed lists tie all vectors, so reading goes to the end
    depths.clear()
    topk.best_in_block(ids, np.hstack([ramp, -ramp]), np.array([-1]), np.array([[1.0, 1.0]]))
    assert [d for d, _ in depths] == [512, 768, 896, 960, 992, 1008, 1016, 1020, 1022, 1023]
