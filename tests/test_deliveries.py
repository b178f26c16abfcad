"""Price history, posting catalogue and checks of deliveries that arrive in any order."""

import csv
import io
import random
from datetime import datetime
from itertools import permutations

from kempt.plans.delivery_checks import inspect, sort_deliveries
from kempt.plans.jobs import CLEAN_COLUMNS, REQUIRED_COLUMNS, clean_jobs
from kempt.plans.price_history import apply_prices, prices_at
from kempt.plans.products import RAW_COLUMNS

DAYS = {1: 9, 2: 5, 3: 5, 4: 7}  # files 2 and 3 arrive at the same time
LISTED = {
    1: [("lamp", "₹20"), ("desk", None)],
    2: [("lamp", "₹20"), ("lamp", "₹21"), ("desk", "₹5"), (None, "₹1")],
    3: [("lamp", "₹20"), (None, "₹1")],
    4: [("lamp", "$20"), (None, "₹2")],
}


def day(n):
    return datetime(2025, 1, n)


def ways(files):
    return [[[f] for f in order] for order in permutations(files)] + [[list(files)], [[1], [1, 2], [3, 4], [2]]]


def applied(spark, folder, apply, deliveries, rows, schema):
    current = None
    for i, files in enumerate(deliveries):
        target = str(folder / str(i))
        found = apply(spark, spark.createDataFrame([r for f in files for r in rows(f)], schema), current, target)
        current = target
    return found


def test_price_history(spark, tmp_path):
    schema = "file_id long, received_at timestamp, record_no long, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    values = lambda name, price: [{"name": name, "actual_price": price}.get(c) for c in RAW_COLUMNS]
    rows = lambda f: [(f, day(DAYS[f]), i + 1, *values(*listing)) for i, listing in enumerate(LISTED[f])]
    expected = {
        (2, 1, "lamp", "₹", 20.0, day(5), day(7)), (4, 1, "lamp", "$", 20.0, day(7), day(9)), (1, 1, "lamp", "₹", 20.0, day(9), None),
        (2, 3, "desk", "₹", 5.0, day(5), None), (2, 4, None, "₹", 1.0, day(5), day(7)), (4, 2, None, "₹", 2.0, day(7), None),
    }
    for i, way in enumerate(ways(DAYS)[::3] + ways(DAYS)[-2:]):
        found = applied(spark, tmp_path / str(i), apply_prices, way, rows, schema)
        got = [(r.file_id, r.record_no, r.name, r.type_currency, r.actual_price, r.valid_from, r.valid_to) for r in found.collect()]
        assert len(got) == len(expected) and set(got) == expected, way
    assert {(r.name, r.actual_price) for r in prices_at(found, "2025-01-08").collect()} == {("lamp", 20.0), ("desk", 5.0), (None, 2.0)}


def test_inspect_counts_as_python_csv():
    rng = random.Random(3)
    for _ in range(200):
        rows = [[rng.choice(["", "a", "b,c", 'q"q', "two\nlines", "\n", '"'])  for _ in range(2)] for _ in range(rng.randint(1, 5))]
        out = io.StringIO()
        csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"])).writerows(rows)
        assert inspect(out.getvalue()) == (rows[0], len(rows) - 1)
        assert inspect("﻿\n" + out.getvalue() + "\n\n") == (rows[0], len(rows) - 1)
    assert inspect("") == ([], 0)
    assert inspect('a,b\n"never closed,1\n2,3\n') is None


def test_deliveries_are_sorted_by_status(spark, tmp_path):
    header = ",".join(reversed(RAW_COLUMNS)) + ",more"
    files = [  # file_id, feed, day, body; the damaged ones are made up for this test
        (1, "products", 3, header + "\r\n1\r\n\r\n2\r\n"), (2, "products", 2, header + "\r\n1\r\n\r\n2\r\n"), (3, "products", 2, header + '\n"x'),
        (4, "products", 1, "name,link\n1\n"), (5, "products", 1, ""), (6, "jobs", 1, header + "\r\n1\r\n\r\n2\r\n"), (7, "other", 1, "x"),
        (8, "products", 4, header), (9, "jobs", 1, '"",' + ",".join(REQUIRED_COLUMNS) + '\n1,"a\nb"\n'), (10, "products", 4, header + '\n"x'),
    ]
    df = spark.createDataFrame([(i, f, day(d), b) for i, f, d, b in files], "file_id long, feed string, received_at timestamp, body string")
    checks = {r.file_id: (r.status, r.missing, r.repeat_of, r.records) for r in sort_deliveries(df, str(tmp_path)).collect()}
    lacking = ", ".join(c for c in RAW_COLUMNS if c not in ("name", "link"))
    assert checks == {
        1: ("repeated", None, 2, 2), 2: ("accepted", None, None, 2), 3: ("rejected", None, None, None), 4: ("rejected", lacking, None, None),
        5: ("rejected", ", ".join(RAW_COLUMNS), None, None), 6: ("rejected", ", ".join(REQUIRED_COLUMNS), None, None),
        8: ("accepted", None, None, 0), 9: ("accepted", None, None, 1), 10: ("rejected", None, None, None),
    }
    kept = {(r.file_id, r.status): r.body for r in spark.read.parquet(f"{tmp_path}/files").collect()}
    assert kept == {(i, checks[i][0]): body for i, _, _, body in files if i in checks}
