"""Relisted products and re-scraped postings on small rows built here, against brute force."""

from collections import defaultdict

from kempt.plans.jobs import posting_dedup
from kempt.plans.products import RAW_COLUMNS, listing_price_changes
from tests.conftest import rows_equal


def _listing(row_id, name, actual, discount="₹100"):
    values = {c: None for c in RAW_COLUMNS}
    values.update(name=name, actual_price=actual, discount_price=discount, ratings="4.1", no_of_ratings="1,200")
    return (row_id, *[values[c] for c in RAW_COLUMNS])


def test_price_changes_brute_force(spark):
    rows = [
        _listing(1, "Kettle", "₹1,000"),
        _listing(7, "Kettle", "₹1,250"),
        _listing(3, "Kettle", "₹900"),
        _listing(2, "Lamp", "₹500"),
        _listing(4, "Lamp", "₹500"),        # relisted at the same price: no change
        _listing(5, None, "₹10"),           # no name
        _listing(6, None, "₹20"),
        _listing(8, "Mug", "₹0", "₹0"),     # first price 0: change undefined
        _listing(9, "Mug", "₹50", "₹40"),
        _listing(10, "Mug", "junk", "junk"),  # no price at all: dropped before grouping
        _listing(11, "Fan", None, "₹300"),  # actual price filled from the discount price
        _listing(12, "Fan", "₹330"),
    ]
    df = spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = listing_price_changes(df).collect()

    def amount(text):
        digits = "".join(ch for ch in (text or "") if ch.isdigit() or ch == ".")
        return float(digits) if digits else None

    by_name = defaultdict(list)
    for r in rows:
        name, actual, discount = r[1], amount(r[9]), amount(r[8])
        price = actual if actual is not None else discount
        if name is not None and price is not None:
            by_name[name].append((r[0], price))
    want = []
    for name, items in by_name.items():
        items.sort()
        prices = {p for _, p in items}
        if len(prices) > 1:
            first, last = items[0][1], items[-1][1]
            change = round((last - first) / first * 100, 2) if first else None
            want.append((name, len(items), len(prices), first, last, change))
    ok, msg = rows_equal(got, want)
    assert ok, msg
    assert {r.name for r in got} == {"Kettle", "Mug", "Fan"}


def test_posting_dedup_brute_force(spark):
    cols = ["company", "job_title", "salary_estimate", "dates"]
    base = [
        ("Acme", "Data Engineer", "$100K /yr", "2024-01-02"),
        ("Acme", "Data Engineer", "$100K /yr", None),
        (None, "Analyst", None, None),
        ("Beta", "Analyst", "$30 /hr", "2024-02-01"),
    ]
    # A hot posting repeated many times, plus exact copies with NULLs in the same places.
    rows = []
    order = [0, 1, 2, 0, 3, 2, 2, 1] + [0] * 50
    for i, k in enumerate(order):
        rows.append((100 - i, str(i), *base[k]))
    df = spark.createDataFrame(rows, "row_id long, _c0 string, " + ", ".join(f"{c} string" for c in cols))
    got = posting_dedup(df).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r[2:]].append(r[0])
    want = [(min(ids), *key, len(ids)) for key, ids in groups.items()]
    ok, msg = rows_equal(got, want)
    assert ok, msg
    assert sum(r.copies for r in got) == len(rows)
    assert posting_dedup(df).columns == ["row_id", *cols, "copies"]
