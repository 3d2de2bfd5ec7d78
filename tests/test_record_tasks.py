"""Records are dealt to tasks of a bounded size, with the same results."""

from somnus.sources import records as rec

SCHEMA = ("record_id long, export_id long, record_seq long, subject_id long, record_type string, source_name string, "
          "device string, unit string, start_date string, end_date string, value string")


def made_up(spark):
    """Invented records: export 2 repeats what export 1 has, and every seventh row comes twice."""
    rows = [(e * 1000 + i, e, i, i % 3, "steps", "watch", None, "count", f"2024-01-01 10:{i % 60:02d}:00 +0100", None, str(i) if i % 5 else None)
            for e in (1, 2) for i in range(100) if e == 1 or i % 2]
    return spark.createDataFrame(rows + rows[::7], SCHEMA)


def test_tasks_grow_with_the_records(spark, monkeypatch):
    monkeypatch.setattr(rec, "TASK_ROWS", 2)
    records = made_up(spark)
    tasks = rec.tasks_for(records)
    assert tasks == -(-records.count() // 2)
    dealt = rec.extract_samples(records, tasks=tasks)
    assert dealt.rdd.getNumPartitions() == tasks
    assert sorted(map(str, dealt.collect())) == sorted(map(str, rec.extract_samples(records).collect()))


def test_deliveries_are_counted_without_copying_rows(spark):
    found = rec.measurement_exports(made_up(spark))
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    exports, ids = {}, {}
    for r in made_up(spark).collect():
        key = (r.subject_id, r.start_date[14:16], r.value)
        exports.setdefault(key, set()).add(r.export_id)
        ids.setdefault(key, set()).add(r.record_id)
    got = {(r.subject_id, f"{int(r.ts_start) // 60 % 60:02d}", r.value_raw): (r.n_exports, r.n_records, r.first_export_id, r.last_export_id) for r in found.collect()}
    assert got == {k: (len(e), len(ids[k]), min(e), max(e)) for k, e in exports.items()}
