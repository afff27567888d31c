import pytest

from starwright.plans import feed_jobs, feed_sql
from starwright.sources import feed
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (feed_jobs.parsed_feed_orders, feed_sql.FEED_GOOD_RECORDS_SQL),
    (feed_jobs.feed_rejects, feed_sql.FEED_REJECTS_SQL),
    (feed_jobs.feed_file_audit, feed_sql.FEED_FILE_AUDIT_SQL),
    (feed_jobs.staged_lines_with_feed, feed_sql.STAGED_WITH_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck_rows(odd, sql))


def test_reject_reasons_on_built_lines(spark):
    # Export lines made up for the test, one per rule.
    t = "\t"
    lines = [
        (1, "a", 1, t.join(["7", "1", "2", "2024-01-01 10:00:00", "2024-01-01 10:00:00", " 12.5 "]) + "\r"),
        (2, "a", 2, "order_number\tcustomer_number"),
        (3, "a", 3, ""),
        (4, "a", 4, t.join(["7", "1", "2", "2024-01-01 10:00:00", "2024-01-01 10:00:00"])),
        (5, "a", 5, t.join(["7", "\\N", "2", "2024-01-01 10:00:00", "2024-01-01 10:00:00", "1.00"])),
        (6, "a", 6, t.join(["7x", "1", "2", "2024-01-01 10:00:00", "2024-01-01 10:00:00", "1.00"])),
        (7, "a", 7, t.join(["7", "1", "2", "2024-02-30 10:00:00", "2024-01-01 10:00:00", "1.00"])),
        (8, "a", 8, t.join(["7", "1", "2", "2024/01/01 10:00:00", "2024-01-01 10:00:00", "1.00"])),
        (9, "a", 9, t.join(["7", "1", "2", "2024-01-01 10:00:00", "2024-01-01 10:00:00", "1,50"])),
        (10, "a", 10, t.join(["7", "1", "2", "2024-01-01 10:00:00", "2024-01-01 10:00:00", "1.505"])),
        (11, "a", 11, "\r"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_number int, line string")
    parsed = feed.parse_lines(df)
    kinds = {r.line_id: (r.kind, r.reason) for r in parsed.collect()}
    assert kinds[1] == ("good", None)
    assert kinds[2] == ("header", None)
    assert kinds[3] == ("blank", None)
    assert kinds[11] == ("blank", None)
    assert kinds[4] == ("rejected", "fields")
    assert kinds[5] == ("rejected", "null")
    assert kinds[6] == ("rejected", "number")
    assert kinds[7] == ("rejected", "timestamp")
    assert kinds[8] == ("rejected", "timestamp")
    assert kinds[9] == ("rejected", "amount")
    assert kinds[10] == ("rejected", "amount")
    good = rows_of(feed.good_records(parsed))
    assert len(good) == 1 and str(good[0][5]) == "12.50"


def test_merge_twice_adds_nothing(spark, tiny):
    staged = feed_jobs.staged_lines_with_feed(spark, tiny)
    records = feed.good_records(feed.parse_lines(spark.read.parquet(f"{tiny}/order_feed.parquet")))
    assert feed.new_lines(staged, records).count() == 0


def test_lines_with_stray_carriage_returns_are_rejected(spark):
    from starwright.sources.feed import parse_lines

    # Made-up order lines with deliberately broken ends of fields.
    day = "2024-01-02 10:00:00"
    lines = {
        f"1\t2\t3\t{day}\t{day}\t5.00\r": (None, "good"),
        f"1\t2\t3\t{day}\t{day}\t5.00\r\r": ("amount", "rejected"),
        f"7\r\t2\t3\t{day}\t{day}\t5.00": ("number", "rejected"),
        f"1\t2\t3\t{day}\t{day}\r\t5.00": ("timestamp", "rejected"),
    }
    got = parse_lines(spark.createDataFrame([(x,) for x in lines], "line string")).select("line", "reason", "kind")
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == lines
