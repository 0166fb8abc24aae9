import pytest
from pyspark.sql import functions as F

from loanbook.plans import tables as plan
from loanbook.sources.tables import write_partition


def test_partition_rerun_replaces_only_its_value(spark, tmp_path):
    path = str(tmp_path / "h")
    for m, n in ((1, 3), (2, 4), (1, 2)):
        write_partition(spark.range(n).withColumn("m", F.lit(m)), path, "m")
    got = {r.m: r["count"] for r in spark.read.parquet(path).groupBy("m").count().collect()}
    assert got == {1: 2, 2: 4}


def newest(stored, new):
    return stored.join(new, "id", "left_anti").unionByName(new)


def files(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_daily_files_in_any_order_end_like_the_whole_feed(spark):
    import datetime as dt
    from functools import reduce
    from itertools import permutations

    from loanbook.plans.tables import apply_status_feed, with_event_columns

    loans = spark.createDataFrame([(1, 5, 7, 100, "Active"), (2, 0, 0, 50, "Active"), (3, 1, 1, 9, "Active")], "loan_id long, current_dpd int, max_dpd_ever int, outstanding_principal long, loan_status string")

    def at(day):
        return dt.datetime(2024, 1, day, 9)

    files = [
        [(1, 1, at(2), dt.date(2024, 1, 3), 60, 90, "Active"), (2, 2, at(2), dt.date(2024, 1, 3), 3, 50, "Active")],
        [(3, 1, at(4), dt.date(2024, 1, 5), 12, 80, "Active")],
        [(4, 1, at(3), dt.date(2024, 1, 6), 40, 85, "Active"), (5, 2, at(5), dt.date(2024, 1, 6), None, 45, "Closed")],
    ]
    schema = "event_id long, loan_id long, event_time timestamp_ntz, batch_date date, dpd int, outstanding long, loan_status string"
    frames = [spark.createDataFrame(rows, schema) for rows in files]
    want = sorted(apply_status_feed(with_event_columns(loans), reduce(lambda a, b: a.union(b), frames)).collect(), key=lambda r: r.loan_id)
    assert [(r.loan_id, r.current_dpd, r.max_dpd_ever, r.loan_status) for r in want] == [(1, 12, 12, "Active"), (2, 0, 0, "Closed"), (3, 1, 1, "Active")]
    for order in permutations(frames):
        assert sorted(reduce(apply_status_feed, [*order, order[0]], with_event_columns(loans)).collect(), key=lambda r: r.loan_id) == want


def test_csv_export_cuts_large_tables_into_files(spark, small_book, tmp_path, monkeypatch):
    monkeypatch.setattr(plan, "CSV_ROWS_PER_FILE", 50)
    counts = plan.export_csv(spark, small_book, str(tmp_path / "csv"), ("loans",)).first()
    files = list((tmp_path / "csv").rglob("part-*.csv"))
    lines = [len(file.read_text().splitlines()) - 1 for file in files]
    assert max(lines) == 50 and sum(lines) == counts.rows == spark.read.parquet(f"{small_book}/loans.parquet").count()


def test_csv_scan_of_packed_files_counts_copies(spark, small_book, tmp_path):
    book, csv = str(tmp_path / "book"), str(tmp_path / "csv")
    agents = spark.read.parquet(f"{small_book}/agents.parquet").distinct().limit(3)
    one = agents.limit(1).localCheckpoint()
    agents.unionByName(one).write.parquet(f"{book}/agents.parquet")
    plan.export_csv(spark, book, csv, ("agents",), compression="gzip")
    assert list((tmp_path / "csv").rglob("part-*.csv.gz"))
    assert plan.scan_csv(spark, book, csv, ("agents",)).first()[1:] == (4, True)
    one.write.mode("append").parquet(f"{book}/agents.parquet")  # the same rows, but one of them once more
    assert plan.scan_csv(spark, book, csv, ("agents",)).first()[1:] == (4, False)
