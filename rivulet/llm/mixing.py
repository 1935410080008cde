"""Mix sources to target weights by a low-discrepancy schedule.

The multiples of the golden ratio, taken modulo 1, fill the unit interval more evenly than
random points.  Each slot of the mix takes the next of them and goes to the source in whose
share of the interval it falls, so every stretch of the mix is close to the weights.
A source's documents are shuffled, laid end to end and cut into blocks of equal length;
its n-th slot takes its n-th block, and a source that runs out begins anew.

Everything here is DataFrame functions, and texts are only measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.components import saved

#: Words in a text are runs of other characters than these.
WORD = r"[^\x20\x09-\x0D]+"
#: No document is taken more often than this.
REPEATS = 3
#: Slots of the schedule at most, and words that a slot takes at least.
SLOTS = 1 << 18
LEAST_BLOCK = 64
#: Parts into which a source's documents are dealt to lay them end to end.
PARTS = 1 << 12
#: Cells of the unit interval in which points meet the shares of sources.
CELLS = 1 << 10
GOLDEN = 0.6180339887498949
#: Weights of the sources of ``documents`` in the order of their names, over and over.
WEIGHTS = (5, 2, 1)


def with_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``, the words that each source gives to a mix as large as all sources together.

    Words are shared out by ``weight``, but no source gives more than ``repeats`` times its
    ``source_size``; what it cannot give goes to the others by weight.
    """
    most = F.col("source_size") * repeats
    level, known = 0.0, None
    while True:
        full = F.col("weight") * F.lit(level) > most
        row = sources.agg(F.count_if(full).alias("full"), F.sum("source_size").alias("size"),
                          F.sum(F.when(full, most).otherwise(0)).alias("given"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if row.full == known or not row.weight:
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(level)))
        level, known = (row.size - row.given) / row.weight, row.full


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``source_id`` and ``nth``: whose turn each slot is, and that source's turns before it.

    A source whose target is too small for a turn gets one after all others.
    """
    order = Window.orderBy("source_id")
    until = F.sum("target").over(order) / F.sum("target").over(Window.partitionBy())
    shares = sources.filter("target >= 1").select("source_id", until.alias("until")).withColumn(
        "since", F.lag("until", 1, 0.0).over(order))
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("since") * CELLS), F.floor(F.col("until") * CELLS))))
    points = sources.sparkSession.range(slots).select(
        F.col("id").alias("slot"), F.pmod((F.col("id") + 1) * GOLDEN, F.lit(1.0)).alias("point"))
    drawn = saved(points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell").filter(
        "since <= point and point < until").select("slot", "source_id"), "slots")
    missed = shares.join(drawn, "source_id", "left_anti").select(F.col("source_id") + slots, "source_id")
    # One source has SLOTS turns at most.
    nth = F.row_number().over(Window.partitionBy("source_id").orderBy("slot")) - 1
    return drawn.union(missed).withColumn("nth", nth.cast("long"))


def end_to_end(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``start``, the words of its source before each document in shuffled order, and the columns of ``plan``.

    A source may hold most documents, so sums run within parts of it, and over the parts.
    """
    dealt = docs.withColumn("order", F.xxhash64("id", F.lit("mix"))).withColumn("part", F.pmod("order", F.lit(PARTS)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("source_id", "part").agg(F.sum("size").alias("words")).select(
        "source_id", "part", F.sum("words").over(before.partitionBy("source_id").orderBy("part")).alias("earlier")).join(plan, "source_id")
    within = F.sum("size").over(before.partitionBy("source_id", "part").orderBy("order", "id", "row"))
    return dealt.withColumn("within", within).join(parts, ["source_id", "part"]).withColumn(
        "start", F.coalesce("within", F.lit(0)) + F.coalesce("earlier", F.lit(0))).drop("order", "part", "within", "earlier")


def mix_sources(docs: DataFrame, sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """The pieces of documents that make up the mix.

    ``docs`` has ``row`` (unique), ``id``, ``source_id`` and ``size`` in words; ``sources`` has
    ``source_id``, ``source_size`` and ``target``, as ``with_targets`` gives it.  The result has
    ``slot``, the place in the mix, and ``row``, ``first`` and ``length``: the piece's document, the
    words before it there, and its own.  Pieces of a slot follow each other by ``place``.  Each
    source gives its target in whole words, and no document is taken more than ``repeats`` times.
    The order of documents follows from a hash of their ids, so equal input gives an equal mix.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    turns = saved(schedule(sources, max(1, min(SLOTS, total // LEAST_BLOCK))), "schedule")
    plan = sources.join(turns.groupBy("source_id").agg(F.count("*").alias("turns")), "source_id").select(
        "source_id", "source_size", F.floor("target").alias("wanted"), F.ceil(F.col("target") / F.col("turns")).alias("block"))
    placed = end_to_end(docs.filter("size > 0"), plan)
    taken = placed.withColumn("since", F.explode(F.expr(
        f"transform(sequence(0, {repeats - 1}), again -> start + again * source_size)"))).withColumn(
        "until", F.least(F.col("since") + F.col("size"), F.col("wanted"))).filter("since < until")
    pieces = taken.withColumn("nth", F.explode(F.expr("sequence(since div block, (until - 1) div block)")))
    pieces = pieces.withColumn("place", F.greatest("since", F.col("nth") * F.col("block")))
    return pieces.join(turns, ["source_id", "nth"]).select(
        "slot", "place", "row", (F.col("place") - F.col("since")).alias("first"),
        (F.least("until", (F.col("nth") + 1) * F.col("block")) - F.col("place")).alias("length"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by repeating WEIGHTS.

    Null texts have no words, and documents without source form a source of their own, the last.
    """
    sized = saved(spark.read.parquet(f"{data_dir}/documents.parquet").select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod("source_id", F.lit(len(WEIGHTS))) + 1)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_id", number)
    sources = saved(with_targets(saved(sources.withColumn("weight", weight), "sources")), "targets")
    docs = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    taken = mix_sources(docs.select("row", "id", "source_id", "size"), sources).groupBy("row").agg(
        F.sum("length").alias("taken"))
    return docs.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
