"""Lines made to look like two values, and clocks in sessions with summer time."""

from hawkerlens.functions.times import format_in_zone
from hawkerlens.sources import crawl
from tests.conftest import lines_df


def test_line_that_closes_the_check_early_is_rejected(spark):
    crafted = ['1,"\\u0000end-of-line"] x', '1,"x"] ["y"', '1] [2', "1, 2", '{"a": 1} {"b": 2}']
    lines = lines_df(spark, [(f"bad{i}", 1, body) for i, body in enumerate(crafted)] + [("good", 1, ' {"a": "é"} '), ("good", 2, "3")])
    assert {r.file_name for r in crawl.rejected_files(lines).collect()} == {f"bad{i}" for i in range(len(crafted))}
    files = lines.selectExpr("file_name", "landed_at", "body AS value")
    assert crawl.rejected_of_files(files).count() == len(crafted)


def test_clock_does_not_pass_through_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp'2022-11-06T06:30:00.25Z' AS t UNION ALL SELECT timestamp'1969-03-01T00:00:00Z' UNION ALL SELECT NULL")
        found = {r[0] for r in times.select(format_in_zone("t", "Asia/Singapore", "yyyy-MM-dd HH:mm:ss.SS")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {"2022-11-06 14:30:00.25", "1969-03-01 07:30:00.00", None}
