"""Mixing sources to target weights by a low-discrepancy schedule.

Targets: sources share a number of words by weight; none gets more than a
multiple of its own size, and what it can't take is shared again by weight.

Schedule: slot i draws the fractional part of i times the golden ratio.  The
cumulative target shares cut [0, 1) into one interval a source, so every stretch
of the schedule holds each source close to its share.  Slots are numbered within
their source.

Content: each source's documents are laid end to end in a hashed order, again
for another pass, and cut into blocks of equally many words.  The n-th slot of a
source takes its n-th block, and the last one stops at the target.

Running totals are taken in buckets of bounded size whose sums are then shifted,
so no task holds a whole source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.session import materialize, materialize_result

BLOCK_WORDS = 1024
#: Rows that one bucket of a running total holds about.
BUCKET_ROWS = 512
#: Up to so many documents (40 bytes each) of a mix are broadcast to pick their texts; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000
_GOLDEN = 0.6180339887498949
#: The fractional part of 2**20 times the golden ratio: keeps the points exact for very long schedules.
_GOLDEN_STEP = 0.607787409740351
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text):
    """Number of words in a text column (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, weight, target) for rows of (source, size).

    Weights repeat over the sources in code-point order, null last.  Targets sum
    to ``share`` times all sizes, as far as ``most`` times each size allows."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    totals = totals.withColumn("cap", F.col("source_size") * F.lit(float(most))).withColumn("full_at", F.col("cap") / F.col("weight"))
    # From the sources that fill up first: what is left for the others, by weight, decides who is full.
    steps = totals.groupBy("full_at").agg(*(F.sum(c).alias(c) for c in ("cap", "weight", "source_size")))
    order = Window.orderBy("full_at")
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = steps.select("full_at", ((total - before) / left).alias("level")).where("level < full_at") \
        .agg(F.min_by("level", "full_at")).first()[0]
    target = F.col("cap") if level is None else F.least(F.col("cap"), F.lit(level) * F.col("weight"))
    return totals.select("source", "source_size", "weight", target.alias("target"))


def _running(rows: DataFrame, group: list, bucket, order: list, value) -> DataFrame:
    """``before``: the sum of ``value`` over the earlier rows of the group."""
    rows = rows.withColumn("_bucket", bucket).withColumn("_value", value)
    sums = rows.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_sum"))
    ahead = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*group, "_bucket", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0))).join(sums, [*group, "_bucket"]) \
        .withColumn("before", F.col("_ahead") + F.col("_inside")).drop("_bucket", "_value", "_inside", "_ahead")


def schedule(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """(slot, number, n): the n-th slot of a source, for as many slots as its
    target fills.  ``targets`` has (number, words), words whole and positive."""
    spark = targets.sparkSession
    ahead = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.sum("words").over(Window.partitionBy())
    cut = targets.withColumn("need", F.ceil(F.col("words") / block)).withColumn(
        "low", F.coalesce(F.sum("words").over(ahead), F.lit(0)) / whole).withColumn(
        "high", (F.coalesce(F.sum("words").over(ahead), F.lit(0)) + F.col("words")) / whole)
    row = cut.agg(F.sum("need"), F.count("*")).first()
    slots, cells = int(row[0] or 0), 4 * int(row[1]) + 1
    cut = materialize(cut.select("number", "need", "low", "high"), "shares")
    point = (F.floor(F.col("slot") / 2**20) * _GOLDEN_STEP + (F.col("slot") % 2**20) * _GOLDEN) % 1.0
    drawn = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point) \
        .withColumn("cell", F.floor(F.col("point") * cells))
    owners = cut.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    drawn = drawn.join(F.broadcast(owners) if cells < 1_000_000 else owners, "cell").where("point >= low and point < high")
    bucket = F.floor(F.col("slot") / (4 * BUCKET_ROWS))
    numbered = materialize(_running(drawn.select("slot", "number", "need"), ["number"], bucket, ["slot"], F.lit(1))
                           .select("slot", "number", "need", F.col("before").alias("n")), "slots")
    got = numbered.groupBy("number").agg(F.max("n").alias("last"))
    # The few slots by which a source fell short of its share come at the end.
    short = (cut.join(got, "number", "left").withColumn("from", F.coalesce(F.col("last") + 1, F.lit(0)))
             .where(F.col("from") < F.col("need"))
             .select("number", F.explode(F.sequence("from", F.col("need") - 1)).alias("n"))
             .select((F.lit(slots) + F.col("n") * cells + F.col("number")).alias("slot"), "number", "n"))
    return numbered.where("n < need").select("slot", "number", "n").union(short)


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.5, most: int = 2, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", mark_col: str | None = None,
                block: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Two tables.  Documents: row (a new number), id, text_hash,
    size, source_size, target and, where ``mark_col`` names a column, that as mark.  Parts: row, pass, slot, skip and words, the
    words of the row that a slot takes in one pass, after ``skip`` others.

    The words taken from a source sum to its target, rounded.  Rows without words
    are in no part; repeated rows and ids count as rows of their own."""
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_hash"),
        word_count(F.col(text_col)).alias("size"), F.monotonically_increasing_id().alias("row"),
        *([F.col(mark_col).alias("mark")] if mark_col else [])), "sizes")
    targets = source_targets(sized, weights, share, most).withColumn(
        "number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long")).withColumn(
        "words", F.least(F.round("target"), F.col("source_size") * F.lit(most)).cast("long"))
    targets = materialize(targets, "targets")
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "id", "row", "text_hash", "size", "number", "source_size", "target", "words", F.xxhash64("id", "text_hash").alias("order"))
    placed = materialize(placed, "placed")
    bits = max(0, (placed.count() // BUCKET_ROWS).bit_length())
    bucket = F.shiftrightunsigned("order", 64 - bits) if bits else F.lit(0)
    placed = _running(placed, ["number"], bucket, ["order", "id", "row"], F.col("size"))
    laid = placed.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))) \
        .withColumn("at", F.col("before") + F.col("pass") * F.col("source_size")) \
        .withColumn("end", F.least(F.col("at") + F.col("size"), F.col("words"))).where("at < end")
    cut = laid.withColumn("n", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("end") - 1) / block)))) \
        .withColumn("from", F.greatest("at", F.col("n") * block)).withColumn("to", F.least("end", (F.col("n") + 1) * block))
    parts = cut.join(schedule(targets.where("words > 0").select("number", "words"), block), ["number", "n"]).select(
        "row", "pass", "slot", (F.col("from") - F.col("at")).alias("skip"), (F.col("to") - F.col("from")).alias("words"))
    return (sized.join(targets.select(F.col("source").alias("_source"), "source_size", "target"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), parts)


def mixed_documents(docs: DataFrame, weights: list[int], share: float = 1.5, most: int = 2, text_col: str = "text",
                    id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mix itself, in the order of its schedule: each document once for every
    pass that takes it, with all its columns.  Where a source's target ends inside a
    document, the whole document is taken if the target takes at least half of it, and
    left out otherwise.

    Null and empty texts have no words and are left out; a null source is a source of
    its own.  Repeated rows count as rows of their own.  ``docs`` is read more than once
    and never copied: rows are found again by id and a hash of all columns (maps aside)."""
    named = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # no name can clash with those below
    key, text, source = (f"c{docs.columns.index(c)}" for c in (id_col, text_col, source_col))
    named = named.withColumn("mark", F.xxhash64(*(c for c, kind in named.dtypes if "map<" not in kind)))

    def chosen() -> DataFrame:
        sizes, parts = mix_sources(named, weights, share, most, key, text, source, "mark")
        taken = parts.groupBy("row", "pass").agg(F.min("slot").alias("slot"), F.sum("words").alias("taken"))
        rows = sizes.groupBy("id", "mark").agg(F.count("*").alias("rows")).where("rows > 1")
        taken = taken.join(sizes.select("row", "id", "mark", "size"), "row").where("2 * taken >= size")
        same = taken["id"].eqNullSafe(rows["id"]) & (taken["mark"] == rows["mark"])
        return taken.join(rows, same, "left").select(
            taken["id"], taken["mark"].alias("taken_mark"), "slot", F.col("rows").isNotNull().alias("repeated"))

    taken = materialize_result(docs.sparkSession, chosen, "taken")
    few = taken.count() <= BROADCAST_ROWS
    same = F.col(key).eqNullSafe(F.col("id")) & (F.col("mark") == F.col("taken_mark"))

    def pick(rows: DataFrame, wanted: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(F.broadcast(wanted) if few else wanted, same, how)

    # Of equal rows, one is read and written for every slot that any of them has.
    repeated = taken.where("repeated")
    one_each = pick(named, repeated.select("id", "taken_mark").distinct(), "left_semi").dropDuplicates([key, "mark"])
    mixed = pick(named, taken.where("not repeated")).union(pick(one_each, repeated))
    return (mixed.repartitionByRange("slot", key, "mark").sortWithinPartitions("slot", key, "mark")
            .drop("id", "taken_mark", "slot", "repeated", "mark").toDF(*docs.columns))
