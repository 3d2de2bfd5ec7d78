import datetime

from somnus.operators.inventory import export_coverage


def test_overlap_with_the_previous_export_takes_one_exchange_of_the_records(spark):
    """Made-up exports: the third repeats a measurement of the first only, the second one of the first, twice."""
    at = lambda day: datetime.datetime(2024, 1, day)
    exports = spark.createDataFrame([(9, 1, at(1)), (5, 1, at(2)), (7, 1, at(3)), (8, 2, at(4))], "export_id long, subject_id long, exported_at timestamp")
    rows = [(1, 9, 1, "61"), (2, 9, 1, "62"), (3, 5, 1, "61"), (4, 5, 1, "61"), (5, 7, 1, "62"), (6, 7, 1, None), (7, 8, 2, "61"), (7, 8, 2, "61")]
    records = spark.createDataFrame(
        [(i, e, i, s, "T", "watch", None, None, "2024-01-01 23:30:00 +0100", None, v) for i, e, s, v in rows],
        "record_id long, export_id long, record_seq long, subject_id long, record_type string, source_name string, device string, unit string, "
        "start_date string, end_date string, value string")
    found = export_coverage(records, exports)
    assert {r.export_id: (r.n_records, r.overlap_records) for r in found.collect()} == {9: (2, 0), 5: (2, 1), 7: (2, 0), 8: (1, 0)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("Exchange hashpartitioning" in line and "ts_start" in line for line in plan.splitlines()) == 1
