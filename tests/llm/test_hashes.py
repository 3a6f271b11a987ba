"""Test hash factorization and lookup against a dict, including hashes that share leading bits."""

import numpy as np
import pytest

from trackfeed.llm.hashes import HashIndex, factorize_hashes


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("limit", [2**12, 2**64])
def test_factorization_and_lookup_match_dict(size, limit):
    rng = np.random.default_rng(1)
    pool = np.append(
        rng.integers(limit, size=3000, dtype=np.uint64), np.uint64([0, 2**64 - 1])
    )
    hashes = rng.choice(pool, size)
    first_row_by_hash = {}
    for row, value in enumerate(hashes.tolist()):
        first_row_by_hash.setdefault(value, row)
    code_by_hash = {value: code for code, value in enumerate(first_row_by_hash)}

    codes, first_indices = factorize_hashes(hashes)
    assert codes.tolist() == [code_by_hash[value] for value in hashes.tolist()]
    assert first_indices.tolist() == list(first_row_by_hash.values())
    found_codes = HashIndex(hashes[first_indices]).find(pool)
    assert found_codes.tolist() == [
        code_by_hash.get(value, -1) for value in pool.tolist()
    ]
