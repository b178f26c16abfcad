"""Which rows of a table with long texts can be among a set of ids, found without moving the texts.

A join sends every text across the cluster, even if it concerns few of them.  Here each id sets a bit of a bitmap
that every task gets, and only rows whose bit is set need a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each id, and the most bits of a bitmap (8 MB); with more ids, more rows are left to join.
BITS = 16
MOST_BITS = 1 << 26


def divided_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose doc_id may be in ``ids``, among them all that are, and the other rows.

    ``ids``: a column doc_id, cheap to read more than once.  Rows without doc_id may be in either part.
    """
    bits = min(max(BITS * ids.count(), 1), MOST_BITS)
    place = lambda i: F.pmod(F.xxhash64(i), F.lit(bits)) + 1  # the bitmap functions count from one
    places = ids.select(place("doc_id").alias("place"))
    places = places.select(F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("bit"))
    bitmap = places.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    marked = rows.select(F.struct("*").alias("row"), place("doc_id").alias("place"))
    marked = marked.select("row", F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("bit"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False))
    marked = marked.join(F.broadcast(bitmap), "bucket", "left")
    return marked.where(is_set).select("row.*"), marked.where(~is_set).select("row.*")
