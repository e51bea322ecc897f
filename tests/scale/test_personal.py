from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa

from halfstar.models import personal


def test_only_the_films_that_reach_a_list_are_sorted():
    random = np.random.default_rng(0)
    tastes = random.normal(size=(300, 8))
    traits = random.normal(size=(4000, 8))
    tastes = tastes[np.argsort(np.linalg.norm(tastes, axis=1))]
    traits /= np.linalg.norm(traits, axis=1, keepdims=True)

    def side(vectors: np.ndarray, **columns) -> pa.Table:
        described = {
            "factors": vectors.tolist(),
            "length": np.linalg.norm(vectors, axis=1),
        }
        return pa.table(described | columns)

    users = side(tastes, floor=np.full(300, -np.inf))
    films = side(traits, effect=np.zeros(4000))
    with mock.patch.object(np, "lexsort", wraps=np.lexsort) as sort:
        ((_, columns, _),) = personal._search_top_k(
            users, films, np.empty((2, 0), np.intp), 10
        )
    np.testing.assert_array_equal(
        columns, np.argsort(-tastes @ traits.T)[:, :10].ravel()
    )
    assert sum(call.args[0][0].size for call in sort.call_args_list) < 0.15 * 300 * 4000
