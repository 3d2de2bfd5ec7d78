import datetime as dt

from somnus.operators.sleep import nightly_sleep_mixed
from somnus.sources.uploads import csv_dialects, load_csv_uploads, read_delimited

T0 = dt.datetime(2022, 5, 1)
HR = "HKQuantityTypeIdentifierHeartRate"
SLEEP = "HKCategoryTypeIdentifierSleepAnalysis"
# Device texts below are made up for the test.
DEVICE = '"<<Device: x>, name:Wrist Watch, hardware:NW7,3>"'


def tables(spark, files):
    uploads, lines = [], []
    for uid, (rtype, file_lines) in files.items():
        uploads.append((uid, 9, f"{rtype}.csv", rtype, T0))
        for n, line in enumerate(file_lines):
            lines.append((uid * 1000 + n, uid, n, line))
    u = spark.createDataFrame(uploads, "upload_id bigint, subject_id bigint, file_name string, record_type string, "
                                       "uploaded_at timestamp")
    ln = spark.createDataFrame(lines, "line_id bigint, upload_id bigint, line_no int, line string")
    return u, ln


FILES = {
    1: (HR, ["\ufefftimestamp_start,timestamp_end,duration_sec,value,unit,source,device",
             f'1643329079,1643329079,0,"54",count/min,Wrist Watch,{DEVICE}\r',
             f'1643343787,1643343787,0,"52",count/min,Wrist Watch,{DEVICE}\r',
             "", "16433437"]),
    2: (HR, ["startDate;endDate;duration;value;unit;sourceName;sourceVersion;device",
             "1643361617;1643362554;937;61.5;count/min;Band Watch;10.2;<<Device: y>, hardware:NW7,3>"]),
    3: (HR, ["Start (s)\tEnd (s)\tDuration (s)\tValue\tUnit\tSource Name\tDevice",
             "1643797774\t1643798331\t557\t305\tcount\tBand Watch 2\tdev"]),
    4: (SLEEP, ["start,duration,value,source", "1643407636,9591,HKCategoryValueSleepAnalysisAsleep,Watch",
                "abc,1,x,y"]),
    5: (HR, ["just one column", "1"]),
}


def test_dialects_and_mapping(spark):
    u, ln = tables(spark, FILES)
    got = {r.upload_id: r for r in csv_dialects(u, ln).collect()}
    assert got[1].delimiter == "comma" and got[1].ts_start_col == "timestamp_start" and got[1].source_col == "source"
    assert (got[1].n_lines, got[1].n_rows, got[1].n_rejected) == (4, 2, 2)
    assert got[2].delimiter == "semicolon" and got[2].source_col == "sourceName" and got[2].ts_end_col == "endDate"
    assert got[3].delimiter == "tab" and got[3].value_col == "Value" and got[3].duration_col == "Duration (s)"
    assert got[4].ts_end_col is None and got[4].duration_col == "duration" and got[4].n_rows == 1
    assert got[5].delimiter is None and got[5].n_rows == 0


def test_loaded_rows(spark):
    u, ln = tables(spark, FILES)
    rows = {(r.upload_id, r.record_seq): r for r in load_csv_uploads(u, ln).collect()}
    r = rows[(1, 1)]
    assert (r.ts_start, r.value_raw, r.value_num, r.source) == (1643329079.0, "54", 54.0, "Wrist Watch")
    assert rows[(2, 1)].value_num == 61.5 and rows[(2, 1)].source == "Band Watch"
    assert rows[(3, 1)].ts_end == 1643798331.0
    assert rows[(4, 1)].ts_end is None and rows[(4, 1)].duration_sec == 9591.0 and not rows[(4, 1)].has_end
    assert (1, 3) not in rows and (1, 4) not in rows and (4, 2) not in rows


def test_read_delimited_files(spark):
    import os
    import tempfile


    base = tempfile.mkdtemp(prefix="csv-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    folder = os.path.join(base, "uploads", "31")
    os.makedirs(folder)
    for uid, (rtype, file_lines) in FILES.items():
        suffix = " (2)" if uid == 2 else ""
        with open(os.path.join(folder, f"{rtype}{suffix}.csv") if uid in (1, 2, 4) else os.path.join(folder, f"skip{uid}.txt"), "w") as f:
            f.write("\n".join(file_lines) + "\n")
    uploads, lines = read_delimited(spark, os.path.join(base, "uploads", "*", "*.csv"))
    ups = {r.upload_id: r for r in uploads.collect()}
    assert {r.record_type for r in ups.values()} == {HR, SLEEP}
    assert {r.subject_id for r in ups.values()} == {31}
    rows = load_csv_uploads(uploads, lines).collect()
    assert sorted((r.record_type, r.record_seq) for r in rows) == sorted(
        [(HR, 1), (HR, 2), (HR, 1), (SLEEP, 1)])


def test_lines_of_large_files_are_numbered_by_block(spark, tmp_path):
    """Files of several blocks, read together with small ones, keep their line order."""
    folder = tmp_path / "7"
    folder.mkdir()
    for name, n in {"StepCount.csv": 5000, "HeartRate (1).csv": 3, "SleepAnalysis.csv": 1700}.items():
        (folder / name).write_text("".join(f"line {i} of {name}\n" for i in range(n)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        uploads, lines = read_delimited(spark, str(folder))
        rows = lines.join(uploads, "upload_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 6703 and all(r.line == f"line {r.line_no} of {r.file_name}" for r in rows)


def test_night_in_both_kinds_of_file_counts_once(spark):
    """A night from eleven to seven, recorded by a file with ends and one with durations only."""
    schema = "subject_id int, sleep_date string, stage string, ts_start double, ts_end double, duration_sec double, has_end boolean"
    hours = lambda a, b: (a * 3600.0, b * 3600.0)
    rows = [(1, "a", "core", *hours(23, 31), None, True), (1, "a", "core", 23 * 3600.0, None, 8 * 3600.0, False),
            (1, "a", "core", 30.5 * 3600, None, 3600.0, False), (1, "b", "core", *hours(23, 24), None, True),
            (2, "a", "core", 0.0, None, 3600.0, False), (2, "a", "core", 0.0, None, 3600.0, False)]
    got = nightly_sleep_mixed(spark.createDataFrame(rows, schema)).collect()
    assert {(r.subject_id, r.sleep_date): r.sleep_total_min for r in got} == {(1, "a"): 510, (1, "b"): 60, (2, "a"): 120}
