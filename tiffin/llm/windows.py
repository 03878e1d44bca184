"""Compact windows: every long word sequence of a text, grouped by its minimum hash.

For one hash function, all sequences of a text whose smallest hash stands at position
c form one window (l, c, r): they start in l..c and end in c..r.  The windows are the
nodes of the Cartesian tree over the hashes, and only about 2 n / t of the n nodes
span the t positions that a passage must have.
"""

from __future__ import annotations

import numpy as np

from tiffin.llm.words import mix

POSITION_BITS = 28


def _nearest_smaller(keys: np.ndarray) -> np.ndarray:
    """For each place the nearest earlier place with a smaller key; place 0 must be smallest."""
    back = np.arange(len(keys)) - 1
    back[0] = 0
    open_ = np.arange(1, len(keys))
    while len(open_):
        open_ = open_[keys[back[open_]] > keys[open_]]
        back[open_] = back[back[open_]]
    return back


def compact_windows(hashes: np.ndarray, first: np.ndarray, salt: int, span: int):
    """Windows of at least ``span`` positions of each document under one hash function.

    ``first`` marks where each document starts in ``hashes``.  Returns arrays: the
    minimum hash, its place c, and the first and last place l and r in ``hashes``.
    """
    values = mix(hashes ^ mix(np.array([salt], np.uint64)))
    at = np.arange(len(hashes), dtype=np.uint64)
    keys = (values >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | at
    lowest, width = keys, 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        width += step
    inside = np.ones(len(lowest), bool)
    for start in first[1:-1].tolist():
        inside[max(0, start - span + 1):start] = False
    lowest = lowest[inside]
    if not len(lowest):
        none = np.zeros(0, np.int64)
        return values[:0], none, none, none
    places = np.unique((lowest & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64))
    # A wall, smaller than every hash, stands before each document and after the last.
    doc = np.searchsorted(first, places, "right") - 1
    walls = np.append(first[np.unique(doc)], first[-1])
    spots = np.concatenate([2 * places + 1, 2 * walls])
    order = np.argsort(spots)
    tree = np.concatenate([keys[places], np.zeros(len(walls), np.uint64)])[order]
    node = order < len(places)
    spots = spots[order]
    before = spots[_nearest_smaller(tree)][node]
    behind = spots[len(tree) - 1 - _nearest_smaller(tree[::-1])[::-1]][node]
    low = (before + 1) // 2
    high = np.where(behind % 2, behind // 2, first[doc + 1]) - 1
    return values[places], places, low, high
