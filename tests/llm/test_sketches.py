"""Parity sketches never differ in more bits than their sets differ in shingles."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm.shingles import mixed
from marquee.llm.verification import long_sketch, parity_sketch, sketch_distance


@given(st.integers(1, 3000), st.integers(0, 3000), st.integers(0, 3000))
def test_sketches_bound_the_difference_of_sets(common, own, others):
    numbers = mixed(np.arange(1, common + own + others + 1, dtype=np.uint64))
    one, other = numbers[: common + own], np.concatenate([numbers[:common], numbers[common + own :]])
    assert sketch_distance(long_sketch(one), long_sketch(other)) <= own + others
    assert int(np.bitwise_count((parity_sketch(one) ^ parity_sketch(other)).view(np.uint64)).sum()) <= own + others


def test_sketches_tell_different_sets_apart():
    numbers = mixed(np.arange(1, 5001, dtype=np.uint64))
    assert sketch_distance(long_sketch(numbers[:2500]), long_sketch(numbers[2500:])) > 1500
    assert sketch_distance(long_sketch(numbers), long_sketch(numbers)) == 0
