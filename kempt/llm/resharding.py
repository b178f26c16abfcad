"""Resharding that moves as few bytes as possible.

Documents lie in shards.  To even them out, blocks of documents move from shards above their new
capacity to shards below it.  How much goes where is a minimum-cost flow between the shards; staying
costs nothing and moving costs its bytes.  Only shards that gain or lose anything are written again.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from kempt.session import materialize

#: The least number of blocks that a shard's documents are dealt to by hash; they move as a whole.
BLOCKS = 1024
#: Bytes of a block in large shards, which have more blocks.
BLOCK_BYTES = 256 << 20


def transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to move between shards so that each holds its capacity: a minimum-cost flow.

    Augments along cheapest paths.  An old shard's bytes reach its own new place at cost 0 and any other at
    cost 1, so a path through shards that pass bytes on is taken only if it is no dearer.
    The sums of both lists must be equal.
    """
    n = len(sizes)
    flow = {(i, i): min(sizes[i], capacities[i]) for i in range(n)}
    supply = [sizes[i] - flow[i, i] for i in range(n)]
    need = [capacities[i] - flow[i, i] for i in range(n)]
    while any(supply):
        source = next(i for i, s in enumerate(supply) if s)
        # nodes: old shards 0..n-1, new places n..2n-1; a used edge may be taken back
        cost, before, heap = {source: 0}, {}, [(0, source)]
        while heap:
            c, node = heapq.heappop(heap)
            if c > cost[node]:
                continue
            steps = [(n + j, int(node != j)) for j in range(n)] if node < n else [(i, -int(i != node - n)) for i in range(n) if flow.get((i, node - n))]
            for to, price in steps:
                if c + price < cost.get(to, 1 << 60):
                    cost[to], before[to] = c + price, node
                    heapq.heappush(heap, (c + price, to))
        end = min((n + j for j in range(n) if need[j]), key=lambda v: (cost[v], v))
        path = [end]
        while path[-1] != source:
            path.append(before[path[-1]])
        path.reverse()
        edges = list(zip(path, path[1:], strict=False))
        amount = min([supply[source], need[end - n], *(flow[b, a - n] for a, b in edges if a >= n)])
        for a, b in edges:
            key = (a, b - n) if a < n else (b, a - n)
            flow[key] = flow.get(key, 0) + (amount if a < n else -amount)
        supply[source] -= amount
        need[end - n] -= amount
    return {k: v for k, v in flow.items() if k[0] != k[1] and v}


def shares(total: int, weights: Sequence[float]) -> list[int]:
    """``total`` in whole parts in proportion to ``weights``."""
    ends = [round(total * Fraction(w) / sum(map(Fraction, weights))) for w in accumulate(map(Fraction, weights))]
    return [b - a for a, b in zip([0, *ends], ends, strict=False)]


def moves(blocks: list[tuple[int, int, int]], weights: Sequence[float]) -> dict[tuple[int, int], int]:
    """New shard of each block (old shard, block, bytes) that moves; the new shards hold bytes in proportion to ``weights``.

    Blocks fill the flow's transfers from the largest down, each only where it brings both shards
    nearer to their capacity, so that shards end within a fraction of a block of it.  An old shard beyond the new
    ones gives all its blocks away.
    """
    shards = len(weights)
    sizes = [0] * max(shards, 1 + max((s for s, _, _ in blocks), default=0))
    for shard, _, size in blocks:
        sizes[shard] += size
    capacities = [*shares(sum(sizes), weights), *[0] * (len(sizes) - shards)]
    left = transfers(sizes, capacities)
    over = [size - capacity for size, capacity in zip(sizes, capacities, strict=True)]
    where = {(shard, block): shard for shard, block, _ in blocks}

    def move(key: tuple[int, int], size: int, to: int) -> None:
        over[where[key]] -= size
        over[to] += size
        where[key] = to

    own: dict[int, list[tuple[int, int]]] = {}
    for shard, block, size in blocks:
        own.setdefault(shard, []).append((size, block))
    for shard, held in sorted(own.items()):
        for size, block in sorted(held, reverse=True):
            to = max((j for (i, j), v in left.items() if i == shard), key=lambda j: (left[shard, j], -j), default=None)
            if to is not None and size <= left[shard, to]:
                left[shard, to] -= size
                move((shard, block), size, to)
            elif shard >= shards:
                move((shard, block), size, min(range(shards), key=lambda i: over[i]))
    # what is smaller than any whole block that fits: single steps that shrink the largest gap
    members: dict[int, list[tuple[int, tuple[int, int]]]] = {}
    for shard, block, size in blocks:
        members.setdefault(where[shard, block], []).append((size, (shard, block)))
    for _ in range(8 * shards):
        high, low = max(range(shards), key=lambda i: over[i]), min(range(shards), key=lambda i: over[i])
        gap = over[high] - over[low]
        size, key = min(((s, k) for s, k in members.get(high, []) if 0 < s < gap), key=lambda x: (abs(gap - 2 * x[0]), x[1]), default=(0, None))
        if key is None:
            break
        members[high].remove((size, key))
        members.setdefault(low, []).append((size, key))
        move(key, size, low)
    return {key: to for key, to in where.items() if to != key[0]}


def size(text: str) -> Column:
    """Bytes that a document counts: those of its text in UTF-8 and one more."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def checksum(text: str) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")))


def _sized(docs: DataFrame, old_shard: Column, *columns: Column) -> DataFrame:
    """``columns`` of ``docs`` with _id, _old_shard, _size and _crc32."""
    return docs.select(*columns, F.col("doc_id").alias("_id"), old_shard.cast("int").alias("_old_shard"), size("text").alias("_size"), checksum("text").alias("_crc32"))


def _placed(docs: DataFrame, weights: Sequence[float]) -> tuple[DataFrame, set[int]]:
    """Rows in blocks with their new _shard and _begin, their block's first slot there; the shards that gain or lose any."""
    total = docs.agg(F.sum("_size")).first()[0] or 0
    blocks = max(BLOCKS, total // (len(weights) * BLOCK_BYTES))
    docs = docs.withColumn("_block", F.pmod(F.xxhash64(F.coalesce("_id", F.lit(-1)), F.lit(3)), F.lit(blocks)).cast("int"))
    found = [tuple(r) for r in docs.groupBy("_old_shard", "_block").agg(F.sum("_size"), F.count("*")).collect()]  # one for each block
    moved = moves([r[:3] for r in found], weights)
    begins, slots = [0] * len(weights), []
    for shard, block, _, rows in sorted(found):
        to = moved.get((shard, block), shard)
        slots.append((shard, block, to, begins[to]))
        begins[to] += rows
    places = docs.sparkSession.createDataFrame(slots, "_old_shard int, _block int, _shard int, _begin long")
    return docs.join(F.broadcast(places), ["_old_shard", "_block"]), {i for (old, _), to in moved.items() for i in (old, to)}


def _with_slots(placed: DataFrame) -> DataFrame:
    """Placed rows with their _slot, in its order within each shard."""
    keys = ["_shard", "_old_shard", "_block"]
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("_id", "_crc32")) - 1
    return placed.repartitionByRange(*keys).withColumn("_slot", F.col("_begin") + within)


def _weights(shards: int | Sequence[float]) -> Sequence[float]:
    return [1] * shards if isinstance(shards, int) else shards


def reshard(docs: DataFrame, old_shard: Column, shards: int | Sequence[float] = 16) -> DataFrame:
    """Plans which documents move between shards so that all hold nearly equal bytes.

    ``old_shard`` gives each document's present shard, from 0; there may be more of them than ``shards``, the new number.
    A list for ``shards`` gives the capacity of each new one, in any unit: bytes are shared in proportion.
    A document counts its UTF-8 bytes and one
    more; a null text has none.  Returns doc_id, size, text_crc32, old_shard, shard and slot, its
    gapless place there.  Equal sizes, repeated rows and null ids are placed like any others.
    """
    sized = materialize(_sized(docs, old_shard))
    names = {"_id": "doc_id", "_size": "size", "_crc32": "text_crc32", "_old_shard": "old_shard", "_shard": "shard", "_slot": "slot"}
    return _with_slots(_placed(sized, _weights(shards))[0]).select(*[F.col(a).alias(b) for a, b in names.items()])


def rewrite(docs: DataFrame, old_shard: Column, folder: str, shards: int | Sequence[float] = 16) -> DataFrame:
    """Moves documents as ``reshard`` plans: writes each shard that gains or loses any as ``folder``/_shard=N.

    ``folder`` must be new.  ``docs`` is read more than once and must give the same rows each time.  Returns
    all documents as they lie afterwards, with their own columns, _old_shard, _slot and _shard: those of
    written shards as read back, the others from ``docs``.  The three columns replace those of an earlier call;
    other columns may have any names.
    """
    weights = _weights(shards)
    own = [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c not in ("_old_shard", "_slot", "_shard")]
    placed, changed = _placed(_sized(docs, old_shard, F.struct(*own).alias("_row")), weights)
    columns = ["_row.*", "_old_shard", "_slot", "_shard"]
    untouched = _with_slots(placed.where(~F.col("_shard").isin(changed))).select(columns)
    if not changed:
        return untouched
    _with_slots(placed.where(F.col("_shard").isin(changed))).select(columns).write.partitionBy("_shard").parquet(folder)
    written = docs.sparkSession.read.schema(untouched.schema).parquet(folder)  # _shard, the folders' name, is the last column of both
    return written if changed >= set(range(len(weights))) else written.union(untouched)
