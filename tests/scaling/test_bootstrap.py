"""Tests that bootstrap sums for many small groups are never all held in memory at once."""

import pyarrow as pa

from rentledger.models.bootstrap import RESAMPLES, _compute_bootstrap_sums


def test_bootstrap_sums_are_emitted_in_small_batches():
    blocks = pa.array([[float(rent)] * 2 for rent in range(1500)])
    seeds = pa.array(range(-750, 750))
    batches = list(_compute_bootstrap_sums.func(iter([(blocks, seeds)])))
    assert max(batch.nbytes for batch in batches) < 4 << 20
    assert pa.concat_arrays(batches).to_pylist() == [
        [2.0 * rent] * RESAMPLES for rent in range(1500)
    ]
