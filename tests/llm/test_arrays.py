"""Tests comparing the executor-side array routines with plain Python equivalents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import arrays
from ordermill.llm.arrays import Groups, find_true_runs, combine_sliding_windows
from ordermill.llm.sparse_product import overlap_counts

PAIRS = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from([0, 1, 2**63, 2**64 - 1]))
)


def group_pairs(pairs):
    groups = Groups.of(*np.array(pairs, np.uint64).reshape(-1, 2).T)
    return groups, [pairs[row_index] for row_index in groups.first_rows]


@given(PAIRS)
def test_grouping_is_exact_and_independent_of_row_order(pairs):
    groups, distinct_pairs = group_pairs(pairs)
    assert groups.spread(groups.first_rows).tolist() == [
        pairs.index(pair) for pair in pairs
    ]
    assert groups.sizes.tolist() == [pairs.count(pair) for pair in distinct_pairs]
    assert distinct_pairs == group_pairs(pairs[::-1])[1]


def test_hash_collisions_do_not_merge_groups(monkeypatch):
    # Force collisions: this makes the multiplier 1, so the high bits of small values are all zero.
    monkeypatch.setattr(arrays, "scramble", np.zeros_like)
    pairs = [(1, 2), (2, 1), (1, 2), (3, 3), (2, 1)]
    groups, distinct_pairs = group_pairs(pairs)
    assert groups.spread(groups.first_rows).tolist() == [0, 1, 0, 3, 1]
    assert distinct_pairs == group_pairs(pairs[::-1])[1]


@given(st.lists(st.integers(0, 99), min_size=12), st.integers(1, 12))
def test_sliding_window_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        combine_sliding_windows(np.array(values), width, np.minimum).tolist()
        == expected
    )


def test_finds_true_runs_at_array_boundaries():
    starts, stops = find_true_runs(np.array([True, False, False, True, True]))
    assert (starts.tolist(), stops.tolist()) == ([0, 3], [1, 5])


@settings(deadline=None)
@given(
    *[st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=20)] * 2
)
def test_overlap_counts_match_intersection_sizes(left, right):
    actual = overlap_counts(
        *([np.array(list(row)) for row in side] for side in (left, right))
    )
    assert actual.tolist() == [[len(a & b) for b in right] for a in left]


def test_overlap_counts_accumulate_across_blocks():
    sets = [np.arange(5000), np.arange(2500, 9000)]
    assert overlap_counts(sets, sets).tolist() == [[5000, 2500], [2500, 6500]]
