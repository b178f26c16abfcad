"""Checks of delivered exports before the jobs read them: damaged files, and files sent again."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kempt.plans.jobs import REQUIRED_COLUMNS as JOB_COLUMNS
from kempt.plans.products import RAW_COLUMNS as PRODUCT_COLUMNS
from kempt.session import new_run_id, work_path
from kempt.sources.exports import fields
from kempt.sources.tables import read_table

#: The columns that the exports of each feed need.
FEEDS = {"products": PRODUCT_COLUMNS, "jobs": JOB_COLUMNS}


def inspect(body: str) -> tuple[list[str], int] | None:
    """The header and the number of later records of a whole CSV file; None if a quoted field is never closed."""
    header: list[str] = []
    records, held = 0, []
    for line in body.removeprefix("﻿").split("\n"):
        if not held and line in ("", "\r"):
            continue
        if held or line.count('"') % 2:
            held.append(line)
            if len(held) == 1 or not line.count('"') % 2:
                continue
        if records == 0:
            header = fields("\n".join(held) if held else line)
        records += 1
        held = []
    return None if held else (header, max(records - 1, 0))


def check_deliveries(files: DataFrame, feeds: Mapping[str, Sequence[str]] = FEEDS) -> DataFrame:
    """One row for each delivered file of one of ``feeds``: file_id, status, missing, repeat_of and records.

    ``files`` has file_id, feed, received_at and body, the whole text of a file.  A file is ``rejected`` if a quoted field is
    never closed or its header lacks columns of its feed (listed in missing), ``repeated`` if the same text
    arrived earlier in this feed (as repeat_of), else ``accepted``.  Texts are read where they
    lie and compared by hash, so that only a few values of each file are moved.
    """
    files = files.where(F.col("feed").isin(*feeds))

    def inspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for feed, body in zip(batch["feed"].to_pylist(), batch["body"].to_pylist(), strict=True):
                found = inspect(body or "")
                missing = [c for c in feeds[feed] if c not in found[0]] if found else []
                rows.append((", ".join(missing) or None, found[1] if found and not missing else None))
            missing, records = zip(*rows, strict=True) if rows else ((), ())
            columns = [*(batch[c] for c in ("file_id", "feed", "received_at", "content")), pa.array(missing, pa.string()), pa.array(records, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["file_id", "feed", "received_at", "content", "missing", "records"])

    texts = files.select("file_id", "feed", "received_at", F.sha2("body", 256).alias("content"), "body")
    checked = texts.mapInArrow(inspected, "file_id long, feed string, received_at timestamp, content string, missing string, records long")
    first = texts.groupBy("feed", "content").agg(F.min_by("file_id", F.struct("received_at", "file_id")).alias("first"))
    again = F.col("first") != F.col("file_id")
    status = F.when(F.col("records").isNull(), "rejected").when(again, "repeated").otherwise("accepted")
    repeat_of = F.when(status == "repeated", F.col("first"))
    return checked.join(first, ["feed", "content"], "left").select("file_id", status.alias("status"), "missing", repeat_of.alias("repeat_of"), "records")


def sort_deliveries(files: DataFrame, target: str) -> DataFrame:
    """Checks ``files`` and writes them, unchanged, to a folder for each status under ``target``; returns the checks.

    The jobs then read ``<target>/files/status=accepted``; what was rejected stays for whoever sent it.
    """
    spark = files.sparkSession
    check_deliveries(files).write.parquet(f"{target}/checks")
    checks = spark.read.parquet(f"{target}/checks")
    files.join(checks.select("file_id", "status"), "file_id").write.partitionBy("status").parquet(f"{target}/files")
    return checks


def sorted_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files of the table feed_files, checked and sorted by status in the shared work folder."""
    return sort_deliveries(read_table(spark, tables_dir, "feed_files"), work_path(spark, "deliveries", new_run_id()))
