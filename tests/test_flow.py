"""Rental flow reports on small feeds made up for the test."""

import datetime as dt

from vaultline.plans.flow import customer_visit_revenue, film_search_index, film_stockouts
from vaultline.sources.feeds import feed_schema

DAY, LATER = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def at(hour, minute=0):
    return dt.datetime(2024, 3, 1, hour, minute)


def write(spark, root, feed, rows, day=DAY):
    spark.createDataFrame([(*r, day, "x.csv") for r in rows], feed_schema(feed)).write.mode("append").parquet(f"{root}/{feed}.parquet")


def test_visits_end_after_thirty_minutes(spark, tmp_dir):
    write(spark, tmp_dir, "raw_rental", [(1, at(9), 1, 5, None, 1), (2, at(9, 29), 1, 5, None, 1), (3, at(9, 59), 1, 5, None, 1),
                                         (4, at(9), 1, 6, None, 1)])
    write(spark, tmp_dir, "raw_rental", [(2, at(15), 1, 5, None, 1)], LATER)  # the first batch counts
    write(spark, tmp_dir, "raw_payment", [(1, 5, 1, 1, 2.5, at(9)), (2, 6, 1, 2, 1.0, at(9)), (3, 5, 1, 2, -0.5, at(9)),
                                          (3, 5, 1, 2, -0.5, at(9)), (4, 5, 1, None, 9.0, at(9)), (5, 5, 1, 77, 9.0, at(9))])
    got = sorted(map(tuple, customer_visit_revenue(spark, tmp_dir).collect()))
    assert got == [(5, at(9), at(9, 29), 2, 3, 3.0), (5, at(9, 59), at(9, 59), 1, 0, 0.0), (6, at(9), at(9), 1, 0, 0.0)]


def test_stockout_needs_every_copy_out(spark, tmp_dir):
    write(spark, tmp_dir, "raw_inventory", [(1, 10, 1), (2, 10, 1), (3, 10, 2), (4, 11, 1), (5, 11, 1)])
    write(spark, tmp_dir, "raw_rental", [
        (1, at(8), 1, 5, at(10), 1), (2, at(10), 1, 5, at(12), 1), (3, at(9), 1, 5, at(9, 30), 1),  # copy 1: 8 to 12
        (4, at(9), 2, 5, at(11), 1), (5, at(11, 30), 2, 5, None, 1),
        (6, at(9), 3, 5, None, 1), (7, at(9), 4, 5, None, 1), (8, at(9), 5, 5, at(8), 1), (9, at(9), None, 5, None, 1)])
    end = dt.datetime(2024, 6, 1)
    assert sorted(map(tuple, film_stockouts(spark, tmp_dir).collect())) == [
        (10, 1, 2, at(9), at(11)), (10, 1, 2, at(11, 30), at(12)), (10, 2, 1, at(9), end)]


def test_words_of_the_latest_search_document(spark, tmp_dir):
    def film(i, text):
        return (i, "T", None, None, 1, 3, 1.0, None, 9.0, None, None, text)

    write(spark, tmp_dir, "raw_film", [film(1, "'old':1"), film(2, None), film(3, "no entry")])
    write(spark, tmp_dir, "raw_film", [film(1, "'robot':17,3 'Été':2  'robot':3,5 'o'neil':4")], LATER)
    got = {(r.word, r.film_id): r.positions for r in film_search_index(spark, tmp_dir).collect()}
    assert got == {("robot", 1): [3, 5, 17], ("Été", 1): [2], ("o'neil", 1): [4]}
