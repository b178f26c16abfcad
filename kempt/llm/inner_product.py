"""Exact top-k search by inner product with two cover trees.

Queries and vectors are indexed by trees of nested balls: a node has a centre and the radius that
covers all points below it.  The centres bound the inner product of any query and vector below a
pair of nodes.  The pair is dropped if that can't reach the worst k-th score among the queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kempt.llm.blocks import search, usable

LEAF = 96
CHILDREN = 16


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Balls around well-separated centres, each the point farthest from those before it, until
    they cover with half the radius or there are enough; every point goes to the nearest."""
    centre = points[rows].mean(0)
    away = np.sqrt(((points[rows] - centre) ** 2).sum(1))
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= LEAF or not node.radius:
        return node
    nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    for child in range(CHILDREN):
        far = int((away if not child else nearest).argmax())
        distance = np.sqrt(((points[rows] - points[rows[far]]) ** 2).sum(1))
        closer = distance < nearest
        nearest[closer], owner[closer] = distance[closer], child
        if nearest.max() <= node.radius / 2:
            break
    node.children = [cover_tree(points, rows[owner == c]) for c in np.unique(owner)]
    return node


def _highest(k: int):
    def best(query_ids, queries, ids, vectors):
        by_id = np.argsort(ids)
        ids, vectors = ids[by_id], vectors[by_id]
        exact = np.abs(queries).max() * np.abs(vectors).max() * vectors.shape[1] < 2**53
        left, right = (queries, vectors) if exact else (queries.astype(np.int64), vectors.astype(np.int64))
        none = np.iinfo(np.int64).min
        scores = np.full((len(queries), k), none)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def bound(q: Node, x: Node) -> float:
            a, b = np.linalg.norm(q.centre), np.linalg.norm(x.centre)
            return float(q.centre @ x.centre + a * x.radius + b * q.radius + q.radius * x.radius) * (1 + 1e-12) + 1e-3 + 1e-12 * a * b

        waiting = [(np.inf, cover_tree(queries, np.arange(len(queries))), cover_tree(vectors, np.arange(len(vectors))))]
        while waiting:
            most, q, x = waiting.pop()
            if most < scores[q.rows, -1].min():
                continue
            if q.children or x.children:
                split = [(c, x) for c in q.children] if q.children and (len(q.rows) * 4 > len(x.rows) or not x.children) else [(q, c) for c in x.children]
                waiting += sorted(((bound(*pair), *pair) for pair in split), key=lambda p: p[0])
                continue
            new = (left[q.rows] @ right[x.rows].T).astype(np.int64)
            new[query_ids[q.rows][:, None] == ids[x.rows]] = none
            better = (new >= scores[q.rows, -1:]).any(1)
            if not better.any():
                continue
            rows = q.rows[better]
            every = np.concatenate([scores[rows], new[better]], 1)
            names = np.concatenate([found[rows], np.broadcast_to(ids[x.rows], new[better].shape)], 1)
            names = np.where(every == none, np.iinfo(np.int64).max, names)
            top = np.lexsort((names, -every.astype(np.float64) if exact else ~every), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(every, top, 1), np.take_along_axis(names, top, 1)
        real = scores != none
        return np.repeat(query_ids, k).reshape(real.shape)[real], found[real], scores[real]

    return best


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    ``vectors``: vec_id and embedding; a component x counts as floor(scale * x).  Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id.  A query gets all others if there are
    no more than ``k``.  Vectors that are null, empty or hold a null or non-finite component take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return search(usable(vectors).withColumn("embedding", whole), is_query, _highest(k), k, "long", descending=True)
