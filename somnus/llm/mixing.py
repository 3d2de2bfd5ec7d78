"""Mixing document sources to target weights with exact quotas.

A source's documents fall into blocks by a hash of their id. Targets in words
follow from the weights; they make out how often each source's blocks are drawn.
A splitting tree hands the draws to the output shards: each node halves its
shards and takes the left half's draws at random from the sources' remaining
quotas (a multivariate hypergeometric draw), so every shard gets an exact,
fairly mixed number of blocks. Each source's blocks are then permuted and dealt
to the shards in runs, and a shard's documents are put in random order.

Everything is DataFrame work. Only tables of one row per source or per block
are sorted as a whole. All randomness comes from hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.storage import stored

#: A block holds about so many words, and no more than about BLOCK_DOCS documents.
BLOCK_WORDS = 20_000
BLOCK_DOCS = 1_000
#: Up to so many of a source's draws are split one by one; of more, the number is drawn at once.
SINGLE_DRAWS = 1_000


def word_count(text: str) -> Column:
    """Words of a text column: runs other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(source, source_size, n_docs, target) from rows with ``source`` and ``_size``.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the total size. No target exceeds ``max_repeats`` times the source's
    size; what is over goes to the others by weight, until none is above.
    """
    total = sized.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    cap = F.col("source_size") * F.lit(float(max_repeats))
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    shares = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # sources in order of size per weight: those at the front reach their cap, the rest share at the highest rate
    return (total.withColumn("weight", weight).withColumn("rate", left / shares)
            .withColumn("target", F.least(cap, F.col("weight") * F.max("rate").over(every)))
            .select("source", "source_size", "n_docs", "target"))


def mix_sources(docs: DataFrame, *, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, shards: int = 16, seed: int = 7) -> DataFrame:
    """The mixture: rows of ``docs`` (doc_id, source, text or ``_size``), each as
    often as it is taken, with ``shard`` and ``pass_no`` (which copy it is).

    ``shards`` is a power of two. A source's taken words stay below its target
    by less than the smallest document left out of its last block. Empty texts are taken along with their
    block. Null sources are a source of their own. Repeated rows count each.
    Columns named ``shard`` or ``pass_no`` are replaced.
    """
    docs = docs.drop("shard", "pass_no")
    sized = docs if "_size" in docs.columns else docs.withColumn("_size", word_count("text"))
    sizes = stored(sized.select("doc_id", "source", "_size"))  # so that words are counted once
    targets = stored(source_targets(sizes, weights, max_repeats))
    n_blocks = F.ceil(F.greatest(F.col("source_size") / BLOCK_WORDS, F.col("n_docs") / BLOCK_DOCS)).cast("long")
    plan = targets.select(F.col("source").alias("_source"), "source_size", "target", n_blocks.alias("_n"))
    def placed(rows):
        return (rows.join(plan.select("_source", "_n"), F.col("source").eqNullSafe(F.col("_source")))
                .withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_n"))).drop("_n", "_source"))

    # whole passes over a source, then permuted blocks up to the target; the last of them in part
    blocks = placed(sizes).groupBy(F.col("source").alias("_source"), F.col("_block").alias("_b")).agg(F.sum("_size").alias("words"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    order = Window.partitionBy("_source").orderBy(F.xxhash64("_b", F.lit(seed + 1)), "_b")
    blocks = (blocks.withColumnRenamed("_source", "_s").join(plan.drop("_n"), F.col("_s").eqNullSafe(F.col("_source"))).drop("_s")
              .withColumn("passes", passes.cast("int"))
              .withColumn("room", F.col("target") - F.col("passes") * F.col("source_size") - F.sum("words").over(order) + F.col("words")))
    taken = F.col("passes") + (F.col("room") > 0).cast("int")
    draws = (blocks.where(taken > 0).withColumn("pass_no", F.explode(F.sequence(F.lit(1), taken)))
             .withColumn("_room", F.when((F.col("pass_no") > F.col("passes")) & (F.col("room") < F.col("words")), F.col("room")))
             .withColumn("draw", F.row_number().over(Window.partitionBy("_source").orderBy(F.xxhash64("_b", "pass_no", F.lit(seed + 2)), "_b", "pass_no"))))
    quotas = draws.groupBy("_source").agg(F.count("*").alias("n"))
    ends = _split(quotas, shards, seed).withColumnRenamed("_source", "_s")
    # stored, so that its size is known before the texts move: while it is small, they needn't be shuffled
    draws = stored(draws.join(ends, F.col("_source").eqNullSafe(F.col("_s")))
                   .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("draw"))))
                   .select("_source", "_b", "pass_no", "_room", "shard"))

    rows = placed(sized).join(draws, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_b"))).drop("_source", "_b")
    partly = _filled(rows.where("_room is not null"))
    extra = [] if "_size" in docs.columns else ["_size"]
    return rows.where("_room is null").unionByName(partly).drop("_block", "_room", *extra)


def _filled(rows: DataFrame) -> DataFrame:
    """Of every block's rows, the largest first, those that still fit its ``_room``."""
    columns = rows.columns
    key = lambda r, i: F.struct((-r["_size"]).alias("size"), F.xxhash64(r["doc_id"]).alias("tie"), i.alias("i"))
    fits = lambda state, k: F.when(-k["size"] <= state["room"], F.struct(
        (state["room"] + k["size"]).alias("room"), F.concat(state["taken"], F.array(k["i"])).alias("taken"))).otherwise(state)
    return (rows.groupBy("source", "_block").agg(F.first("_room").alias("room"), F.collect_list(F.struct(*columns)).alias("rows"))
            .withColumn("order", F.sort_array(F.transform("rows", key)))
            .withColumn("taken", F.aggregate("order", F.struct("room", F.array().cast("array<int>").alias("taken")), fits)["taken"])
            .select(F.inline(F.transform("taken", lambda i: F.get("rows", i)))))


def shuffled_shards(mixture: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """The mixture with each shard's rows together and in random order, ready to be written."""
    parts = int(mixture.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = max(1, parts // shards)
    place = F.xxhash64("doc_id", "pass_no", F.lit(seed + 3))
    # a shard is as many files as the shuffle has room for, so a large one doesn't meet in one task
    return mixture.repartition(max(parts, shards), "shard", F.pmod(place, F.lit(slices))).sortWithinPartitions("shard", place)


def taken_words(docs: DataFrame, *, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each row of ``docs``: the
    words of the document and of its source, the source's target, and the words
    that the mixture takes of the document, repeats counted."""
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("_size")))
    targets = source_targets(sized, weights, max_repeats).withColumnRenamed("source", "_source")
    copies = (mix_sources(sized, weights=weights, max_repeats=max_repeats)
              .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_s"), F.col("_size").alias("_z"))
              .agg(F.count_distinct("pass_no").alias("copies")))
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .join(copies, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_s")) & (F.col("_size") == F.col("_z")), "left")
            .select("doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.coalesce("copies", F.lit(0))).alias("taken"), "source"))


def _hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` out of ``total`` are marked, for a uniform ``chance``, by inversion.

    Chances are taken relative to that of the likeliest number, each from its neighbour's.
    Those more than 12 standard deviations away are below what a double can tell from 0.
    """
    total, marked, drawn = (c.cast("double") for c in (total, marked, drawn))
    share = marked / total
    reach = F.ceil(12 * F.sqrt(drawn * share * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1.0)))) + 12
    mode = F.floor((drawn + 1) * (marked + 1) / (total + 2))
    low = F.greatest(mode - reach, drawn + marked - total, F.lit(0.0)).cast("long")
    high = F.least(mode + reach, marked, drawn).cast("long")
    # up from k to k + 1
    ratio = lambda k: (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))

    def side(count, step):
        """The sum of the relative chances on one side of the mode."""
        steps = F.when(count > 0, F.sequence(F.lit(1), count.cast("int"))).otherwise(F.array().cast("array<int>"))
        return lambda start, more: F.aggregate(steps, start, lambda s, i: more(s, step(i)))

    up = side(high - mode, lambda i: (ratio(mode + i - 1), mode + i))
    down = side(mode - low, lambda i: (1 / ratio(mode - i), mode - i))
    weigh = lambda s, x: F.struct((s["p"] * x[0]).alias("p"), (s["sum"] + s["p"] * x[0]).alias("sum"))
    zero = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"))
    aim = chance * (1 + up(zero, weigh)["sum"] + down(zero, weigh)["sum"])
    # walk from the mode upwards and then downwards until the chances passed reach the aim
    walk = lambda s, x: F.struct((s["p"] * x[0]).alias("p"), (s["left"] - s["p"] * x[0]).alias("left"),
                                 F.when((s["left"] > 0), x[1].cast("long")).otherwise(s["at"]).alias("at"))
    begin = F.struct(F.lit(1.0).alias("p"), (aim - 1).alias("left"), mode.cast("long").alias("at"))
    above = up(begin, walk)
    below = lambda s: down(F.struct(F.lit(1.0).alias("p"), s["left"].alias("left"), s["at"].alias("at")), walk)
    return F.transform(F.array(above), lambda s: F.when(s["left"] > 0, below(s)["at"]).otherwise(s["at"]))[0]


def _split(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(_source, ends): for every source, the running total of the draws that
    shards 0, 1, ... get. One row per node and level; a node's quotas are an
    array over the sources."""
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("n", F.col("_source").isNull().alias("none"), "_source"))).alias("own")).select(F.lit(0).alias("node"), "own")
    size = shards
    while size > 1:
        total = F.aggregate("own", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["n"])

        def draw(state, source):
            """Take each of the source's draws with the chance (places left) / (draws
            left). Of many draws, the number taken comes from the hypergeometric
            distribution, which is what those single steps add up to."""
            rest, need, n = state["rest"], state["need"], source["n"]
            chance = lambda *key: (F.pmod(F.xxhash64(F.lit(seed), F.lit(size), F.col("node"), *key), F.lit(1 << 40)) + 0.5) / float(1 << 40)

            def one(s, i):
                return F.struct((s["rest"] - 1).alias("rest"), (s["need"] - (chance(s["rest"]) * s["rest"] < s["need"]).cast("long")).alias("need"))

            steps = F.when(n > 0, F.sequence(F.lit(1), F.least(n, F.lit(SINGLE_DRAWS)).cast("int"))).otherwise(F.array().cast("array<int>"))
            many = _hypergeometric(rest, n, need, chance(rest))
            return F.when(n > SINGLE_DRAWS, F.struct((rest - n).alias("rest"), (need - many).alias("need"))).otherwise(
                F.aggregate(steps, F.struct(rest.alias("rest"), need.alias("need")), one))

        def spread(state, source):
            after = draw(state, source)
            return F.transform(F.array(after), lambda a: F.struct(
                a["rest"].alias("rest"), a["need"].alias("need"), F.concat(state["left"], F.array(state["need"] - a["need"])).alias("left")))[0]

        start = F.struct(total.alias("rest"), F.ceil(total / 2).cast("long").alias("need"), F.array().cast("array<long>").alias("left"))
        nodes = nodes.withColumn("left", F.aggregate("own", start, spread)["left"])
        half = lambda count: F.transform("own", lambda x, i: F.struct(count(x, i).alias("n"), x["none"].alias("none"), x["_source"].alias("_source")))
        taken = lambda i: F.get(F.col("left"), i)
        nodes = nodes.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), half(lambda x, i: taken(i)).alias("own")),
            F.struct((F.col("node") * 2 + 1).alias("node"), half(lambda x, i: x["n"] - taken(i)).alias("own")))).alias("x")).select("x.*")
        size //= 2
    each = nodes.select("node", F.explode("own").alias("x")).select("node", "x._source", "x.n")
    upto = Window.partitionBy("_source").orderBy("node")
    return (each.withColumn("end", F.sum("n").over(upto)).groupBy("_source")
            .agg(F.sort_array(F.collect_list("end")).alias("ends")))
