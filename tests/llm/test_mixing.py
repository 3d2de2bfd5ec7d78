"""The splitting tree that deals a source's draws to shards."""

from math import comb

import numpy as np
from pyspark.sql import functions as F

from somnus.llm.mixing import _hypergeometric, _split


def test_every_shard_gets_its_draws_and_a_fair_share(rows):
    quotas = {"a": 5_000_000_000, "b": 70_000, "c": 900, "d": 1, "e": 0, None: 12_345}
    got = {r._source: np.diff([0, *r.ends]) for r in _split(rows([*quotas.items()], "_source string, n long"), 8, 3).collect()}
    assert {s: int(x.sum()) for s, x in got.items()} == quotas
    assert all((x >= 0).all() and len(x) == 8 for x in got.values())
    total = sum(got.values())
    assert total.max() - total.min() <= 1  # shards are equally large
    for source, n in quotas.items():  # within six standard deviations of an even deal
        assert np.abs(got[source] - n / 8).max() <= 6 * (n / 8) ** 0.5 + 1
    assert len(set(got["b"])) > 1  # drawn at random, not dealt evenly


def test_draws_differ_by_seed_and_agree_for_one(rows):
    quotas = rows([("a", 4000), ("b", 4000)], "_source string, n long")
    deal = lambda seed: sorted(_split(quotas, 4, seed).collect())
    assert deal(1) == deal(1) != deal(2)


def test_numbers_drawn_at_once_follow_the_exact_distribution(spark):
    n, (total, marked, drawn) = 20_000, (50, 3, 10)  # skewed, so no normal distribution fits
    number = _hypergeometric(F.lit(total), F.lit(marked), F.lit(drawn), (F.col("id") + 0.5) / n)
    got = {r.k: r["count"] for r in spark.range(n).select(number.alias("k")).groupBy("k").count().collect()}
    for k in range(marked + 1):
        assert abs(got[k] - n * comb(marked, k) * comb(total - marked, drawn - k) / comb(total, drawn)) <= 1
