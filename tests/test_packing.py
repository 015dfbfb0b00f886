"""Test that series kernels use little memory beyond the input Arrow batch."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tests.support import assert_close
from tidemark.operators.packing import _apply_kernel


def test_apply_kernel_does_not_duplicate_batch_in_memory():
    values = np.random.default_rng(0).normal(size=(2000, 640))
    batch = pa.array(list(values))
    result_type = pa.struct([("mean", pa.float64())])
    tracemalloc.start()
    try:
        result = _apply_kernel(
            lambda matrix: {"mean": matrix.mean(1)}, [batch], {}, result_type, 1
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < values.nbytes / 2
    assert_close(result.field("mean"), values.mean(1))
