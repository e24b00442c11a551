"""Best-fit decreasing bin packing over a histogram of lengths rather than individual items.

Identically filled sequences are handled as one group, so the running time and the size of the plan
depend on the sequence capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple


class SlotRange(NamedTuple):
    """Slots for items of one length whose rank within that length is in [`first_rank`, `stop_rank`).

    Consecutive sequences each hold `per_sequence` items, laid out contiguously from `offset`.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Assign each item, longest first, to the fullest sequence with enough free space.

    `histogram` maps each length (1 to `capacity`) to its item count. Sequence ids are zero-based.
    """
    plan: list[SlotRange] = []
    # Groups are (free space, first sequence, group size). Start with one empty sequence per item.
    groups = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, first_seq, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            # The selected sequence remains the best fit for as long as another item fits in it.
            per_seq = min(free_space // length, count - n_placed)
            n_seqs = min(group_size, (count - n_placed) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    n_placed,
                    n_placed + n_seqs * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            n_placed += n_seqs * per_seq
            if free_space > per_seq * length:
                insort(groups, (free_space - per_seq * length, first_seq, n_seqs))
            if group_size > n_seqs:
                insort(groups, (free_space, first_seq + n_seqs, group_size - n_seqs))
    return plan
