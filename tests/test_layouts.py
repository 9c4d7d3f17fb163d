import datetime as dt
import os

import pytest

from vaultline.sources.feeds import feed_schema
from vaultline.sources.layouts import load_layouts


def test_files_of_three_layouts_fill_one_table(spark, tmp_dir):
    """Store files made up for the test: a column left out, columns turned round, one column too many."""
    files = {"store_20240301.csv": ["store_id|address_id", "1|5", "1|5"],
             "store_20240401.csv": ["address_id|manager_staff_id|store_id", "6|7|2", "|8|3"],
             "store_20240501.csv": ["store_id|floor area|manager_staff_id|address_id", "4|\"a|b\"|9|7"],
             "store_20240502.csv": ["store_id|manager_staff_id|address_id"]}
    os.makedirs(f"{tmp_dir}/in")
    for name, lines in files.items():
        with open(f"{tmp_dir}/in/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    load_layouts(spark, f"{tmp_dir}/in", "stores_of_layouts", feed_schema("raw_store"), f"{tmp_dir}/tables")
    day = lambda m: (dt.date(2024, m, 1), f"store_20240{m}01.csv")
    want = [(1, None, 5, *day(3)), (1, None, 5, *day(3)), (2, 7, 6, *day(4)), (3, 8, None, *day(4)), (4, 9, 7, *day(5))]
    assert sorted(map(tuple, spark.table("stores_of_layouts").collect()), key=str) == want
    assert [tuple(r) for r in spark.table("stores_of_layouts_unknown_columns").collect()] == [("floor area", "store_20240501.csv")]
    with open(f"{tmp_dir}/in/store_20240503.csv", "w") as f:
        f.write("store_id\nx\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_layouts(spark, f"{tmp_dir}/in", "stores_of_layouts", feed_schema("raw_store"), f"{tmp_dir}/tables")
    assert spark.table("stores_of_layouts").count() == 5
