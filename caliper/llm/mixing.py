"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled into one long line of words, cut into equal blocks. Slots
i = 0, 1, 2, ... take the fractional parts of i times the golden ratio, which spread evenly, and
map them through the sources' cumulative shares; a source's r-th slot gets its r-th block, starting
over at the end of the line. Every stretch of the schedule thus holds the target mixture.

Every row is a document of its own, also without an id or with an id or content that another row
has: rows are known by a hash of their content and a number among identical ones. Null sources form a source of their own. Documents without words take no part.
Everything is derived from hashes, so reruns give the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caliper.llm.storage import row_key, stored, words_of

GOLDEN = 0.6180339887498949
BUCKETS = 4096
"""Pieces in which a source's running totals are taken, so that no source is one task's work."""

SLOT_BUCKET = 65536
SHARE_CELLS = 4096


def document_sizes(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Rows (row, copy, doc_id, source_key, size): words per document; the source's key is empty for a null source.

    ``row`` and ``copy`` tell documents apart: a hash of the row, and a number from 1 among identical rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    sized = docs.select(row_key(docs).alias("row"), F.col(doc_id).alias("doc_id"), key.alias("source_key"),
                        F.size(words_of(F.col(text))).cast("long").alias("size"))
    counted = sized.groupBy("row", "doc_id", "source_key", "size").agg(F.count("*").alias("copies"))
    return stored(counted.select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy"), "doc_id", "source_key", "size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Rows (source_key, source_size, target): words wanted from each source.

    The weights are dealt to the sources in order, over and over, null last. Targets share the total size by
    weight but stop at ``max_repeats`` times a source's size; sources in order of that limit per
    weight fill up first, and the level where the rest can share the remainder is the answer.
    The windows here run over one row per source.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source_key") == "", "source_key")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(ordered) - 1) % len(weights))
    limited = (totals.withColumn("weight", weight)
               .withColumn("limit", F.col("source_size").cast("double") * max_repeats)
               .withColumn("limit_level", F.col("limit") / F.col("weight")))
    filling = Window.orderBy("limit_level", "source_key")
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - before) / left
    found = F.first(F.when(F.col("level") <= F.col("limit_level"), F.col("level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return stored(limited.withColumn("level", level).withColumn("level", found)
                  .select("source_key", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _running_total(rows: DataFrame, bucket: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` over the source's earlier rows, ordered by bucket and then ``order``.

    Sums per bucket come first, so a source's rows are spread over its buckets.
    """
    rows = rows.withColumn("bucket", bucket).withColumn("value", value)
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source_key", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source_key", "bucket").agg(F.sum("value").alias("value"))
               .select("source_key", "bucket", F.coalesce(F.sum("value").over(earlier), F.lit(0)).alias("offset")))
    return (rows.withColumn(name, F.coalesce(F.sum("value").over(within), F.lit(0)))
            .join(offsets, ["source_key", "bucket"])
            .withColumn(name, F.col(name) + F.col("offset")).drop("bucket", "value", "offset"))


def _golden_point(i: Column) -> Column:
    """Fractional part of i times the golden ratio, exact to about ten digits for any i below 2^40."""
    high = (GOLDEN * 2 ** 20) % 1
    x = F.pmod(i, F.lit(2 ** 20)) * GOLDEN + F.floor(i / 2 ** 20) * high
    return x - F.floor(x)


def slots(targets: DataFrame, block_words: int) -> DataFrame:
    """The schedule: rows (slot, source_key, block, first_word, end_word) in a source's line of words."""
    size, want = F.col("source_size"), F.round("target").cast("long")
    plan = (targets.where("source_size > 0").withColumn("want", want)
            .withColumn("blocks", F.ceil(size / block_words).cast("long"))
            .withColumn("n_slots", F.expr(f"want div source_size * blocks + (want % source_size + {block_words - 1}) div {block_words}")))
    ordered = Window.orderBy("source_key")
    upto = F.sum("n_slots").over(ordered)
    shares = stored(plan.withColumn("upto", upto).withColumn("total", F.sum("n_slots").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .where("n_slots > 0").withColumn("low", (F.col("upto") - F.col("n_slots")) / F.col("total"))
        .withColumn("high", F.col("upto") / F.col("total")))
    total = shares.agg(F.max("total")).first()[0] or 0
    cell = lambda x: F.floor(x * SHARE_CELLS)
    cells = shares.select("source_key", "low", "high", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))).alias("cell"))
    points = (targets.sparkSession.range(total).withColumnRenamed("id", "slot").withColumn("point", _golden_point(F.col("slot")))
              .withColumn("cell", cell(F.col("point"))))
    drawn = points.join(cells, "cell").where("point >= low and point < high").select("slot", "source_key")
    ranked = _running_total(drawn, F.expr(f"slot div {SLOT_BUCKET}"), [F.col("slot")], F.lit(1), "rank")
    # the points meet a source's share to within a few slots; those missing follow at the end
    counts = drawn.groupBy("source_key").agg(F.count("*").alias("drawn"))
    missing = (shares.join(counts, "source_key", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
               .where("drawn < n_slots").select("source_key", F.explode(F.expr("sequence(drawn, n_slots - 1)")).alias("rank"))
               .select((F.lit(total) + F.col("rank")).alias("slot"), "source_key", "rank"))
    first = F.col("block") * block_words
    end = F.least(first + block_words, size, F.col("want") - F.expr("rank div blocks") * size)
    return (ranked.select("slot", "source_key", "rank").unionByName(missing).join(shares, "source_key")
            .where("rank < n_slots").withColumn("block", F.col("rank") % F.col("blocks"))
            .select("slot", "source_key", "block", first.alias("first_word"), end.alias("end_word")))


def schedule(sizes: DataFrame, targets: DataFrame, block_words: int = 16384) -> DataFrame:
    """The mixture: rows (slot, place, row, copy, doc_id, from_word, to_word, doc_size), pieces of documents in order of slot and place.

    Words are numbered from 0 in each document; ``to_word`` is not included.
    """
    shuffled = F.xxhash64("row", "copy", F.lit("line"))
    line = _running_total(sizes.where("size > 0").withColumn("shuffled", shuffled), F.pmod("shuffled", F.lit(BUCKETS)),
                          [F.col("shuffled"), F.col("row"), F.col("copy")], F.col("size"), "start")
    spread = line.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    begin, end = F.greatest("first_word", "start"), F.least(F.col("end_word"), F.col("start") + F.col("size"))
    return (spread.join(slots(targets, block_words), ["source_key", "block"]).where(begin < end)
            .select("slot", begin.alias("place"), "row", "copy", "doc_id", (begin - F.col("start")).alias("from_word"), (end - F.col("start")).alias("to_word"),
                    F.col("size").alias("doc_size")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                    doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: the columns of ``docs``, and ``slot`` and ``place``, by which it is read in the schedule's order.

    A document that is taken again comes again; one cut by the end of a block comes in pieces. Rows are
    not sorted, for no later shuffle would keep their order. Columns named like the position are replaced.
    """
    sizes = document_sizes(docs, doc_id, source, text)
    pieces = schedule(sizes, source_targets(sizes, weights, max_repeats)).drop("doc_id", "copy").withColumnRenamed("row", "__row")
    cut = F.array_join(F.slice(F.regexp_extract_all(F.col(text), F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0)),
                               (F.col("from_word") + 1).cast("int"), (F.col("to_word") - F.col("from_word")).cast("int")), "")
    whole = F.col("to_word") - F.col("from_word") == F.col("doc_size")
    kept = [c for c in docs.columns if c not in ("slot", "place")]
    return (docs.withColumn("__row", row_key(docs)).select("__row", *kept).dropDuplicates(["__row"]).join(pieces, "__row")
            .withColumn(text, F.when(whole, F.col(text)).otherwise(cut)).select(*kept, "slot", "place"))
