"""The product catalogue after deliveries in any order."""

from itertools import permutations

from kempt.plans.catalogue import apply_delivery

SCHEMA = (
    "file_id long, received_at timestamp, record_no long, name string, main_category string, sub_category string, image string, link string, "
    "ratings string, no_of_ratings string, discount_price string, actual_price string"
)


def listing(file_id, day, record_no, name, price, ratings="4.0"):
    from datetime import datetime

    return (file_id, datetime(2025, 1, day), record_no, name, "c", "s", None, None, ratings, "10", None, price)


#: File 1 is the newest; files 2 and 3 arrived at the same time.
FILES = {
    1: [listing(1, 9, 1, "lamp", None), listing(1, 9, 2, "desk", "₹300", None), listing(1, 9, 3, "desk", "₹301")],
    2: [listing(2, 5, 1, "lamp", "₹20"), listing(2, 5, 2, "desk", "₹200"), listing(2, 5, 3, None, "₹7")],
    3: [listing(3, 5, 1, "lamp", "₹30"), listing(3, 5, 2, None, "₹8"), listing(3, 5, 3, None, "₹9")],
}
#: name: file_id, record_no, actual_price, ratings.
EXPECTED = {"lamp": (3, 1, 30.0, 4.0), "desk": (1, 2, 300.0, None), None: (3, 2, 8.0, 4.0)}


def catalogue(spark, folder, deliveries):
    current = None
    for i, files in enumerate(deliveries):
        target = str(folder / str(i))
        rows = apply_delivery(spark, spark.createDataFrame([r for f in files for r in FILES[f]], SCHEMA), current, target)
        current = target
    found = rows.collect()
    assert len(found) == len({r["name"] for r in found})
    return {r["name"]: (r["file_id"], r["record_no"], r["actual_price"], r["ratings"]) for r in found}


def test_order_and_repetition_of_deliveries_make_no_difference(spark, tmp_path):
    ways = [[[f] for f in order] for order in permutations(FILES)] + [[[1, 2, 3]], [[2, 1], [3], [2]]]
    for i, way in enumerate(ways):
        assert catalogue(spark, tmp_path / str(i), way) == EXPECTED, way
