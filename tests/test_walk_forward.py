import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from test_models import planted
from somnus.models.walk_forward import walk_forward, year_splits

# Made-up requests: two valid ones, a repeated row, and one out of range.
BODY = '{"hr1":50,"hr2":51,"hr3":52,"hr4":53,"hr5":54,"hr6":55,"hr7":%s,"steps":%s,"kcal":50,"dow":2}'


@pytest.fixture(scope="module")
def requests(spark):
    at = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    rows = [(1, 1, at("2020-07-01T21:59:00"), BODY % (56, 45)), (2, 1, at("2020-07-01T22:01:00"), BODY % (49, 52)),
            (2, 1, at("2020-07-01T22:01:00"), BODY % (49, 52)), (3, 1, at("2020-07-01T12:00:00"), BODY % (999, 1))]
    return spark.createDataFrame(rows, "request_id long, subject_id long, received_at timestamp, body string")


def test_each_year_learns_from_the_years_before(spark):
    rows = planted(spark, n=800)  # 2020-01-01 to 2022-03-10
    splits = {(r.year, r.split): r["count"] for r in year_splits(rows, 2021).groupBy(F.year("date").alias("year"), "split").count().collect()}
    assert splits == {(2020, "fit"): 293, (2020, "validation"): 73, (2021, "test"): 365}
    result = {r.year: r for r in walk_forward(rows).collect()}
    assert {y: (r.n_train, r.n_test) for y, r in result.items()} == {2021: (366, 365), 2022: (731, 69)}
    assert all(r.accuracy > r.baseline + 0.1 for r in result.values())
    same = walk_forward(rows.withColumn("good_night", F.lit(1)).where("date < '2022-01-01'")).collect()
    assert [tuple(r) for r in same] == [(2021, 366, 365, None, None, None, 1.0)]
    assert walk_forward(rows.limit(0)).count() == 0
