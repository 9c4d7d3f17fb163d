import datetime as dt
import os

from pyspark.sql import functions as F

from vaultline.sources.csv_scan import scan_feed_csv


def _landing(tmp_dir, feed, day, lines):
    d = os.path.join(tmp_dir, "landing", feed)
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, f"{feed}_{day}.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_csv_scan_quarantines_bad_lines(spark, tmp_dir):
    d = os.path.join(tmp_dir, "feed")
    os.makedirs(d)
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("rental_id|rental_date|inventory_id|customer_id|return_date|staff_id|ingest_date|src_file\n")
        f.write("1|2024-03-01 10:00:00|5|7||2|2024-03-01|rental_20240301.csv\n")
        f.write("x|2024-03-01 11:00:00|5|7||2|2024-03-01|rental_20240301.csv\n")
        f.write("3|2024-03-01 12:00:00|5\n")
        f.write("4|2024-03-01 12:00:00|5|7||2|2024-03-01|rental_20240301.csv|more|fields\n")
    with open(os.path.join(d, "b.csv"), "w") as f:
        f.write("src_file|ingest_date|staff_id|return_date|customer_id|inventory_id|rental_date|rental_id\n")
        f.write("rental_20240302.csv|2024-03-02|3||8||2024-03-02 09:00:00|2\n")
    good, bad = scan_feed_csv(spark, f"{d}/*.csv", "raw_rental")
    rows = sorted(good.collect())
    assert [r.rental_id for r in rows] == [1, 2]
    assert rows[1].inventory_id is None and rows[1].customer_id == 8
    assert sorted(r.line.split("|")[0] for r in bad.collect()) == ["3", "4", "x"]


def test_csv_scan_parses_each_line_once(spark, tmp_dir, capsys):
    with open(os.path.join(tmp_dir, "a.csv"), "w") as f:
        f.write("actor_id|first_name|last_name|ingest_date|src_file\n1|Ann|Lee|2024-03-01|a.csv\n")
    for rows, count in zip(scan_feed_csv(spark, f"{tmp_dir}/*.csv", "raw_actor"), (1, 0)):
        rows.explain()
        assert capsys.readouterr().out.count("from_csv") == 1
        assert rows.count() == count
