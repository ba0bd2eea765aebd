"""Words and word shingles of a text held as UTF-8 bytes."""

from __future__ import annotations

import numpy as np


def shingle_bounds(words: list[bytes], size: int) -> tuple[bytes, list[int], list[int]]:
    """The words joined by spaces, and where each run of ``size`` words starts and ends there.

    With fewer words than ``size`` there is one run, the whole sequence.
    """
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    return b" ".join(words), starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
