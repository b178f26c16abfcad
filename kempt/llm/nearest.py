"""Approximate nearest neighbours by multiprobe locality-sensitive hashing with a normal distribution.

Each hash cuts a random line into slots; a bucket is one slot on each of a table's lines.  On a random
line a vector at distance r from the query lies normally distributed around it with deviation r.  So
the chance that it is in a given bucket is a product of normal probabilities.  The buckets around the
query are visited from the likeliest down, until their chances add up to the wanted recall.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kempt.llm.blocks import search, usable

TABLES = 3
LINES = 5
#: Slots on either side of the middle of a line.
SLOTS = 15
#: Wanted chance that some table visits the bucket of a neighbour as far off as the k-th found so far.
#: The true neighbours are nearer, so more of them are found.
RECALL = 0.8
_STEPS = np.linspace(-6, 6, 4097)
_NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _STEPS])


def _chances(at: np.ndarray, slots: np.ndarray, width: np.ndarray, reach: float) -> np.ndarray:
    """Chance of each bucket to hold a neighbour at distance ``reach`` of a point ``at`` the lines."""
    edges = np.arange(-SLOTS, SLOTS + 2)[:, None] * width
    below = np.interp((edges - at) / reach, _STEPS, _NORMAL)
    below[0], below[-1] = 0, 1  # the outer slots go on for ever
    return np.diff(below, axis=0)[slots + SLOTS, np.arange(slots.shape[1])].prod(1)


def _nearest(k: int):
    def best(query_ids, queries, ids, vectors):
        rng = np.random.default_rng(7)
        tables = []
        for _ in range(TABLES):
            lines = rng.standard_normal((vectors.shape[1], LINES))
            places = vectors @ lines
            width = np.maximum(places.std(0), 1e-9)
            slots, bucket = np.unique(np.clip(np.floor(places / width), -SLOTS, SLOTS).astype(np.int64), axis=0, return_inverse=True)
            order = np.argsort(bucket, kind="stable")
            tables.append((queries @ lines, width, slots, order, np.searchsorted(bucket[order], np.arange(len(slots) + 1))))
        norms = (vectors**2).sum(1)
        wanted = 1 - (1 - RECALL) ** (1 / TABLES)
        out = [], [], []
        for i, q in enumerate(queries):
            reach = 0.0
            seen = np.zeros(len(ids), bool)
            for places, width, slots, order, bound in tables:
                size = np.diff(bound)
                guess = reach or float(np.sqrt(max(norms.mean(), 1e-18)))
                chance = _chances(places[i], slots, width, guess)
                likely = np.argsort(-chance, kind="stable")
                enough = int(np.searchsorted(np.cumsum(chance[likely]), wanted)) + 1
                enough = max(enough, int(np.searchsorted(np.cumsum(size[likely]), k + 1)) + 1)
                take = np.zeros(len(slots), bool)
                take[likely[:enough]] = True
                seen[order[np.repeat(take, size)]] = True
                if not reach:
                    near = np.flatnonzero(seen)
                    square = norms[near] - 2 * (vectors[near] @ q) + q @ q
                    last = min(k, len(near) - 1)
                    reach = float(np.sqrt(max(np.partition(square, last)[last], 1e-18)))
            near = np.flatnonzero(seen & (ids != query_ids[i]))
            if len(near) > k:  # rounded distances leave out all but the first and their near ties
                square = norms[near] - 2 * (vectors[near] @ q) + q @ q
                last = np.partition(square, k - 1)[k - 1]
                near = near[square <= last + 1e-9 * (abs(last) + norms[near] + q @ q)]
            distance = np.sqrt(((vectors[near] - q) ** 2).sum(1))
            first = np.lexsort((ids[near], distance))[:k]
            out[0].append(np.full(len(first), query_ids[i]))
            out[1].append(ids[near[first]])
            out[2].append(distance[first])
        return tuple(np.concatenate(x) for x in out)

    return best


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query by Euclidean distance.

    ``vectors``: vec_id and embedding.  Returns query_id, rank (from 1), vec_id and score, the distance;
    ties go to the smaller vec_id.  A query finds all others if there are no more than ``k``.  Vectors
    that are null, empty, zero or hold a null or non-finite component take no part.
    """
    vectors = usable(vectors).where(F.exists("embedding", lambda x: x != 0))
    return search(vectors, is_query, _nearest(k), k, "double", descending=False)
