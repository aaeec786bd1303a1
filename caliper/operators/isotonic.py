"""Isotonic regression of 0/1 labels on scores, per group, and its use to recalibrate scores.

Pooling adjacent violators gives the non-decreasing function of the score with the least squared
error: neighbouring scores are pooled as long as the lower ones have the higher label rate. What a
stretch of scores pools by itself stays pooled in the whole, so each task pools its own contiguous
range first. Only while blocks on the two sides of a border between ranges still violate the order,
are the remaining blocks, far fewer than the scores, dealt into fewer ranges and pooled again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caliper.session import checkpoint

FEWER = 8
"""Ranges that become one in each further round."""

STEPS = 1000
"""Equal steps of the score on [0, 1] by which scores find their run."""


def pooled(scores, ends, counts, positives) -> list[tuple]:
    """Pool adjacent violators of parallel lists in ascending order of score: (from, to, n, positives) per block.

    Rates are compared as products of whole numbers, so equal rates are always found equal.
    """
    blocks: list[tuple] = []
    for start, end, n, pos in zip(scores, ends, counts, positives):
        while blocks and blocks[-1][3] * n >= pos * blocks[-1][2]:
            start, _, n_before, pos_before = blocks.pop()
            n, pos = n + n_before, pos + pos_before
        blocks.append((start, end, n, pos))
    return blocks


def _pool_ranges(blocks: DataFrame, keys: list[str], ranges: int) -> DataFrame:
    """One round: every contiguous range of (keys, score) pools its own blocks; ``_range`` numbers them in order."""

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held = TaskContext.get().partitionId(), []  # blocks of the group that may go on in the next batch
        group = None

        def result() -> pd.DataFrame:
            out = pd.DataFrame(held, columns=columns)
            for key, value in zip(keys, group or [None] * len(keys)):
                out[key] = value
            return out.assign(_range=at)[[*keys, *columns, "_range"]]

        for pdf in batches:
            for key, part in pdf.groupby(keys, sort=False, dropna=False):
                if group is not None and key != group:
                    yield result()
                    held = []
                group = key
                earlier = list(zip(*held)) if held else [()] * 4
                held = pooled(*[[*a, *part[c].tolist()] for a, c in zip(earlier, columns)])
        if group is not None:
            yield result()

    columns = ["score_from", "score_to", "n", "positives"]
    ordered = (blocks.select(*keys, *columns).repartitionByRange(ranges, *keys, "score_from")
               .sortWithinPartitions(*keys, "score_from"))
    return checkpoint(ordered.mapInPandas(pool, T.StructType([*ordered.schema.fields, T.StructField("_range", T.IntegerType())])))


def _violated(blocks: DataFrame, keys: list[str]) -> bool:
    """True if somewhere the last block of a range has no lower rate than the group's next one, in a later range."""
    rate = F.col("positives") / F.col("n")
    borders = blocks.groupBy(*keys, "_range").agg(F.min_by(rate, "score_from").alias("first"), F.max_by(rate, "score_from").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("_range"))
    return not borders.withColumn("before", before).where("before >= first").isEmpty()


def isotonic_runs(rows: DataFrame, keys: list[str], score: str = "y_score", label: str = "label",
                  ranges: int | None = None) -> DataFrame:
    """Per group of ``keys``: the runs of scores that share a calibrated value, in the columns
    score_from, score_to, n, positives and calibrated.

    Rows need a score and a label of 0 or 1. Equal scores count as one; calibrated values strictly
    rise with the score.
    """
    ranges = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = rows.groupBy(*keys, F.col(score).alias("score_from")).agg(
        F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("positives")).withColumn("score_to", F.col("score_from"))
    blocks = _pool_ranges(blocks, keys, ranges)
    while ranges > 1 and _violated(blocks, keys):
        ranges = max(1, ranges // FEWER)
        blocks = _pool_ranges(blocks, keys, ranges)
    return blocks.select(*keys, "score_from", "score_to", "n", "positives", (F.col("positives") / F.col("n")).alias("calibrated"))


def recalibrated(rows: DataFrame, runs: DataFrame, keys: list[str], score: str = "y_score") -> DataFrame:
    """``rows`` with the column ``calibrated``: the value of the last run that starts at or below the score.

    Scores below the first run take its value; missing scores and groups without runs give NULL.
    """
    step = lambda value: F.when(value.isNotNull(), F.least(F.greatest(F.floor(value * STEPS), F.lit(0)), F.lit(STEPS - 1)))
    order = Window.partitionBy(*keys).orderBy("score_from")
    reach = runs.select(*keys, "calibrated", F.lead("score_from").over(order).alias("_to"),
                        F.when(F.lag("score_from").over(order).isNotNull(), F.col("score_from")).alias("_from"))
    steps = F.sequence(F.coalesce(step(F.col("_from")), F.lit(0)), F.coalesce(step(F.col("_to")), F.lit(STEPS - 1)))
    table = reach.withColumn("_step", F.explode(steps))
    here = rows.withColumn("_step", step(F.col(score)))
    value = here[score]
    inside = (table["_from"].isNull() | (value >= table["_from"])) & (table["_to"].isNull() | (value < table["_to"]))
    same = [here[k] == table[k] for k in [*keys, "_step"]]
    for condition in same:
        inside = inside & condition
    return here.join(table, inside, "left").select(*[here[c] for c in rows.columns], "calibrated")
