"""Stored tables are read by column and gone after their block."""

import os

from kempt.stored import stored, stored_for


def test_stored_tables_go_after_the_block(spark):
    with stored_for():
        rows = stored(spark.range(10).selectExpr("id", "id * 2 AS twice", "'x' AS `a b`"))
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))
        assert rows.where("twice > 4").count() == 7
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
