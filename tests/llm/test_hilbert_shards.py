import itertools
import random

from pyspark.sql import functions as F

from tests.llm.helpers import empty
from tidemark.llm.hilbert_shards import cube_corners, hilbert_index, hilbert_shards
from tidemark.llm.ordering import with_running_totals

ROWS = "id long, lang string, score double, size long"


def test_the_curve_visits_every_cell_in_single_steps(spark):
    for n, levels in ((2, 3), (3, 2), (4, 1)):
        cells = spark.createDataFrame(list(itertools.product(range(1 << levels), repeat=n)), [f"c{i}" for i in range(n)])
        rows = (
            cells.withColumn("k", cube_corners([F.col(f"c{i}").cast("int") for i in range(n)], levels))
            .withColumn("h", hilbert_index("k", n))
            .orderBy("h")
            .collect()
        )
        assert [r.h for r in rows] == list(range(1 << levels * n))
        for a, b in zip(rows, rows[1:], strict=False):
            assert sum(abs(a[i] - b[i]) for i in range(n)) == 1


def made(spark, count=3000):
    rng = random.Random(3)
    langs = ["en"] * 6 + ["de", "fr", None]
    return spark.createDataFrame(
        [(i, rng.choice(langs), rng.choice([rng.random(), float("nan"), None]), rng.randint(16, 900)) for i in range(count)],
        ROWS,
    )


def test_shards_are_even_and_slots_gapless(spark):
    df = made(spark)
    rows = hilbert_shards(df, ["lang", "score"], "size", 7).collect()
    assert sorted(r.id for r in rows) == list(range(3000))
    shards = {k: sorted(g, key=lambda r: r.slot) for k, g in itertools.groupby(sorted(rows, key=lambda r: r.shard), lambda r: r.shard)}
    assert list(shards) == list(range(7))
    mean = sum(r.size for r in rows) / 7
    for own in shards.values():
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - mean) <= 900
        assert [r.curve for r in own] == sorted(r.curve for r in own)


def test_a_filter_on_either_dimension_skips_shards(spark):
    rng = random.Random(4)
    df = spark.createDataFrame([(i, None, rng.random(), 1, rng.random()) for i in range(4000)], ROWS + ", other double")
    out = hilbert_shards(df, ["score", "other"], "size", 64)
    for dimension in ("score", "other"):
        ranges = out.groupBy("shard").agg(F.min(dimension).alias("a"), F.max(dimension).alias("b"))
        assert ranges.where("a <= 0.3 AND b >= 0.3").count() <= 24


def test_equal_rows_spread_and_odd_tables_work(spark):
    same = spark.createDataFrame([(1, "en", 0.5, 10)] * 100, ROWS).withColumn("Shard", F.lit("x"))
    counts = hilbert_shards(same, ["lang", "score"], "size", 4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in counts) == [25] * 4
    assert hilbert_shards(empty(spark, ROWS), ["lang", "score"], "size", 4).count() == 0


def test_running_totals(spark):
    df = made(spark, 500)
    rows = sorted(with_running_totals(df, ["size", "id"], "size").collect(), key=lambda r: (r.size, r.id))
    total = 0
    for i, r in enumerate(rows):
        assert (r.position, r.before) == (i, total)
        total += r.size
