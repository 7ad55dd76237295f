"""Find all maximal scoring segments of a score sequence in linear time (Ruzzo and Tompa, 1999)."""

import numpy as np

from signalframe.llm.arrays import mask_to_spans


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and total score of every maximal segment, from left to right.

    The highest-scoring segment is maximal, as are, recursively, the best segments to its left and right, as long as
    their totals are positive. A segment never has a zero-sum prefix or suffix.
    """
    starts, ends = mask_to_spans(scores > 0)
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    # Entries are (start, end, start_sum, end_sum, index of the nearest earlier entry with a lower start_sum).
    stack = []
    for start, end, start_sum, end_sum in zip(
        starts.tolist(),
        ends.tolist(),
        prefix_sums[starts].tolist(),
        prefix_sums[ends].tolist(),
    ):
        prev_index = len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= start_sum:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= end_sum:
                break
            prev_segment = stack[prev_index]
            del stack[prev_index:]
            start, _, start_sum, _, prev_index = prev_segment
        stack.append((start, end, start_sum, end_sum, prev_index))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]
