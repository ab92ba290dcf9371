"""How queries of one crowded cell are dealt to groups."""

from __future__ import annotations

import numpy as np
import pytest

from tidypanel.llm import topk


@pytest.mark.parametrize("groups", [2, 5, 20, 100])
def test_ids_with_a_common_factor_are_dealt_evenly(groups):
    dealt = np.bincount((topk.scattered(np.arange(0, 10_000_000, 100)) % np.uint64(groups)).astype(int), minlength=groups)
    assert dealt.max() < 1.2 * dealt.mean()
