import os
import tempfile

from somnus.sources.records import extract_samples
from somnus.sources.xml_export import read_export

# A made-up export file: DOCTYPE, self-closing and nested records, one record without a value.
EXPORT = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE HealthData [
<!ELEMENT HealthData (ExportDate?,Record*)>
]>
<HealthData locale="en_GB">
 <ExportDate value="2024-01-05 10:00:00 +0100"/>
 <Record type="HKQuantityTypeIdentifierHeartRate" sourceName="Test Watch" unit="count/min"
   creationDate="2024-01-01 23:05:00 +0100" startDate="2024-01-01 23:00:00 +0100" endDate="2024-01-01 23:00:00 +0100" value="61"/>
 <Record type="HKCategoryTypeIdentifierSleepAnalysis" sourceName="Test Watch"
   startDate="2024-01-02 01:00:00 +0100" endDate="2024-01-02 02:00:00 +0100" value="HKCategoryValueSleepAnalysisAsleepCore">
  <MetadataEntry key="k" value="v"/>
 </Record>
 <Correlation type="HKCorrelationTypeIdentifierBloodPressure">
  <Record type="HKQuantityTypeIdentifierBloodPressureSystolic" sourceName="Cuff" unit="mmHg"
    startDate="2024-01-03 08:00:00 +0100" endDate="2024-01-03 08:00:00 +0100" value="120"/>
 </Correlation>
 <Record type="HKQuantityTypeIdentifierStepCount" sourceName="Phone" startDate="2024-01-04 08:00:00 +0100"
   endDate="2024-01-04 08:10:00 +0100"/>
</HealthData>
"""


def test_read_export(spark):
    folder = tempfile.mkdtemp(prefix="xml-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    path = os.path.join(folder, "uploads", "77", "export")
    os.makedirs(path)
    with open(os.path.join(path, "export.xml"), "w") as f:
        f.write(EXPORT)
    recs = read_export(spark, os.path.join(folder, "uploads", "*", "export", "export.xml"))
    rows = recs.orderBy("record_seq").collect()
    assert [r.record_type for r in rows] == [
        "HKQuantityTypeIdentifierHeartRate", "HKCategoryTypeIdentifierSleepAnalysis",
        "HKQuantityTypeIdentifierBloodPressureSystolic", "HKQuantityTypeIdentifierStepCount"]
    assert [r.record_seq for r in rows] == [1, 2, 3, 4]
    assert {r.subject_id for r in rows} == {77}
    assert rows[0].value == "61" and rows[3].value is None
    samples = {r.record_type: r for r in extract_samples(recs).collect()}
    assert samples["HKQuantityTypeIdentifierHeartRate"].ts_start == 1704146400.0
    assert samples["HKCategoryTypeIdentifierSleepAnalysis"].duration_sec == 3600.0


def test_records_are_numbered_without_sorting_them(spark, tmp_path):
    for name, values in {"a": "123", "b": "45"}.items():
        (tmp_path / f"{name}.xml").write_text("<HealthData>" + "".join(f'<Record type="T" value="{v}"/>' for v in values) + "</HealthData>")
    recs = read_export(spark, str(tmp_path))
    assert "row_number" not in recs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.value, r.record_seq) for r in recs.collect()) == [("1", 1), ("2", 2), ("3", 3), ("4", 1), ("5", 2)]
