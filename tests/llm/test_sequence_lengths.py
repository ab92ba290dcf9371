"""The choice among permitted sequence lengths."""

from __future__ import annotations

import numpy as np
import pytest

from tidypanel.llm import packing

SIZES = (4, 6, 10)


def least_total(lengths: list[int], costs: dict[int, float]) -> float:
    """Cost of the best packing, by trying every way to put each piece in a sequence."""
    best = [float("inf")]

    def place(i: int, loads: list[int]) -> None:
        if i == len(lengths):
            best[0] = min(best[0], sum(min(c for s, c in costs.items() if s >= load) for load in loads))
            return
        for at in range(len(loads)):
            if loads[at] + lengths[i] <= max(costs):
                place(i + 1, [*loads[:at], loads[at] + lengths[i], *loads[at + 1 :]])
        place(i + 1, [*loads, lengths[i]])

    place(0, [])
    return best[0]


@pytest.mark.parametrize("costs", [(4.0, 6.0, 10.0), (4.0, 7.0, 13.0), (4.0, 5.0, 6.0)])
def test_total_cost_is_near_the_least(costs):
    random = np.random.default_rng(5)
    spent = least = 0.0
    for _ in range(60):
        lengths = np.sort(random.integers(1, 11, random.integers(1, 8)))[::-1]
        sequence, _, sizes = packing.pack(lengths, SIZES, costs)
        assert (np.bincount(sequence, lengths) <= sizes).all()
        prices = dict(zip(SIZES, costs))
        spent += sum(prices[s] for s in sizes.tolist())
        least += least_total(lengths.tolist(), prices)
    assert spent <= 1.05 * least


def test_the_length_to_open_depends_on_what_waits():
    costs = tuple(packing.training_cost(c) for c in packing.CAPACITIES)

    def sizes(*lengths: int) -> list[int]:
        return packing.pack(np.array(lengths), packing.CAPACITIES, costs)[2].tolist()

    assert sizes(300, 212) == [512]  # they fill a short sequence
    assert sizes(300, 300, 300) == [1024]  # three short ones would be two fifths padding
    assert sorted(sizes(5000, 3000, 512, 512)) == [512, 512, 8192]


def test_all_lengths_are_used_for_mixed_documents():
    lengths = np.sort(np.random.default_rng(2).lognormal(6, 1.3, 5000).astype(int).clip(1, 8192))[::-1]
    costs = tuple(packing.training_cost(c) for c in packing.CAPACITIES)
    sequence, _, sizes = packing.pack(lengths, packing.CAPACITIES, costs)
    assert set(sizes.tolist()) == set(packing.CAPACITIES)
    spent = sum(packing.training_cost(s) for s in sizes.tolist())
    single = packing.pack(lengths, packing.CAPACITIES[-1:], costs[-1:])[2]
    assert spent < 0.9 * sum(packing.training_cost(s) for s in single.tolist())
    assert lengths.sum() > 0.97 * sizes.sum()
