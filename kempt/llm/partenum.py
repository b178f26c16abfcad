"""Signatures by partition and enumeration for exact set-similarity joins.

The hash space of the features is partitioned twice: into groups, and each group into cells.  Each
way to leave out ``apart`` cells of a group gives a signature of the features in the others.  Two similar sets differ
in at most ``k`` features, which cannot spoil all cells, so they share a signature.

A signature of few features is shared by chance, above all where many documents have a passage in
common, so such weak signatures are left out.  That is safe as long as it would take more than ``k`` differing features to
spoil every other one, which each set checks for itself.  Where it fails, the set also writes the signatures of another cut, and so on.
The last cut leaves out nothing, so no pair is ever missed.  ``layout`` picks the partition with the fewest signatures
that passes this check with sets of a size.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import ceil, comb, sqrt
from typing import NamedTuple

import numpy as np

from kempt.llm.hashing import U64, mix

#: Width of a size band: its largest size over its smallest.
BAND = 1.25
CUTS = 8
#: A signature of fewer features is weak.
MIN_FEATURES = 2
#: Most cells left out, and most ways to do so.
APART = 6
WAYS = 84


class Layout(NamedTuple):
    """``most``: features in which a similar pair can differ; ``kept``: the cells of each signature of a group."""

    most: int
    groups: int
    cells: int
    apart: int
    kept: np.ndarray


def bands(n: int, percent: int) -> range:
    """Bands that the larger set of a similar pair with a set of ``n`` features may be in."""
    at = lambda size: int(np.floor(np.log(size) / np.log(BAND) + 1e-9))
    return range(at(n), at(n * 100 // percent) + 1)


def to_spoil(sizes: np.ndarray, apart: int) -> np.ndarray:
    """How many features have to differ so that no strong signature of a group stays the same.

    ``sizes``: features by group and cell.  It takes one for each cell, the fullest first.
    """
    total = np.zeros((len(sizes), sizes.shape[1] + 1), np.int64)
    np.cumsum(-np.sort(-sizes, 1), 1, out=total[:, 1:])
    kept = sizes.shape[1] - apart
    best = np.stack([total[:, d + kept] - total[:, d] for d in range(apart + 1)], 1)  # the strongest left after d cells
    return (best >= MIN_FEATURES).sum(1)


@cache
def layout(band: int, percent: int) -> Layout | None:
    """The partition for pairs whose larger set is in ``band``; None if only equal sets are similar."""
    most = ceil(BAND ** (band + 1))
    k = (100 - percent) * 2 * most // (100 + percent)
    if not k:
        return None
    plans = []
    for apart in range(1, APART + 1):
        for cells in range(apart + 1, apart + 6):
            if (ways := comb(cells, apart)) > WAYS:
                continue
            groups = k // (apart + 1) + 1
            while groups * ways < 4 * most + 200:
                sample = np.random.default_rng(7).poisson(BAND**band * percent / 100 / (groups * cells), (500, cells))
                spoil = to_spoil(sample, apart)
                if groups * spoil.mean() - sqrt(groups) * spoil.std() > k:
                    plans.append((groups * ways, groups, cells, apart))
                    break
                groups += 1 + groups // 16
    if not plans:  # few features: as many in each signature as can be
        cells = min(k + 2, 8)
        apart = min(k, 3)
        plans.append((0, k // (apart + 1) + 1, cells, apart))
    _, groups, cells, apart = min(plans)
    return Layout(k, groups, cells, apart, np.array(list(combinations(range(cells), cells - apart))))


def signatures(features: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of distinct 64-bit features, for a Jaccard threshold in percent."""
    out = []
    for band in bands(len(features), percent) if len(features) else ():
        if not (plan := layout(band, percent)):
            continue  # only equal sets are similar, and those are one set here
        for cut in range(CUTS):
            key = mix(np.array([band * 64 + cut + 1], np.uint64))[0]
            cell = (mix(features ^ key) % U64(plan.groups * plan.cells)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            total = np.zeros(len(features) + 1, np.uint64)
            np.cumsum(mix(features[order] + key), out=total[1:])
            bound = np.searchsorted(cell[order], np.arange(plan.groups * plan.cells + 1))
            sums = (total[bound[1:]] - total[bound[:-1]]).reshape(plan.groups, plan.cells)
            sizes = np.diff(bound).reshape(plan.groups, plan.cells)
            strong = sizes[:, plan.kept].sum(2) >= (MIN_FEATURES if cut < CUTS - 1 else 0)
            name = np.arange(strong.size, dtype=np.uint64).reshape(strong.shape)
            out.append(mix(sums[:, plan.kept].sum(2, dtype=np.uint64) + mix(name + key))[strong])
            if to_spoil(sizes, plan.apart).sum() > plan.most:
                break
    return np.concatenate(out) if out else np.zeros(0, np.uint64)
