"""Mix sources to target weights by Efraimidis-Spirakis sampling, with DataFrame functions only.

Every source gets a share of the corpus by weight, up to ``max_epochs`` times its own size. It is taken in
whole epochs first; the remaining words come from documents drawn without replacement, in the order of
exponential keys ``-ln(u) / quality``, until their running sum reaches the budget. ``u`` is a hash of the
document id, so a rerun draws the same documents.

The order within a source is kept in two levels: keys fall into equal slices, whose sums are added up per
source, and rows are only sorted inside their slice. A source that holds most of the corpus is thus spread
over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise

WORD = r"[^\x20\x09-\x0D]+"


def text_quality(text: Column, words: Column) -> Column:
    """1 for texts whose words have a usual mean length, 0.25 for others, such as codes, tables or noise."""
    return F.when(F.length(text).between(words * 3, words * 15), 1.0).otherwise(0.25)


def _exponential_key(doc_id: Column, quality: Column, seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / quality


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Per source (``source``, ``source_size``): the words to take, ``target``.

    Sources in code point order, null last, take the weights in turn. All targets together make up the
    total size. A source whose share exceeds ``max_epochs`` times its size stops there and the others
    share the excess by weight. In order of size per weight, stopped sources come first, so the common
    share per weight is the largest of (total - stopped sizes) / (weights not stopped).
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    cap = F.col("source_size") * max_epochs
    before = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    following = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight)
        .withColumn("room", cap / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - before) / following)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: int = 3, seed: int = 17,
    slices: int = 1024, quality: Column | None = None,
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts words (null or empty text: 0, never taken) and ``taken`` the words the mix takes, whole
    documents and repeats included. A source is drawn up to the document whose middle passes its budget,
    so it misses its target by half a document at most. Equal keys are ordered by ``doc_id``, then size.
    ``quality`` is a positive column of ``docs``; without it ``text_quality`` judges the text.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    given = F.lit(None).cast("double") if quality is None else quality.cast("double")
    judged = F.coalesce("quality", text_quality(F.col("text"), F.col("size")))
    sized = (
        docs.select("doc_id", "source", "text", words.alias("size"), given.alias("quality"))
        .select("doc_id", "source", "size", _exponential_key(F.col("doc_id"), judged, seed).alias("key"))
        .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices))
    )
    sized = materialise(sized, fresh_folder(docs.sparkSession, "sized"))

    per_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(per_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs))).otherwise(0)
    plan = (
        per_slice.withColumn("before_slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
        .withColumnRenamed("source", "slice_source").withColumnRenamed("slice", "slice_number")
        .join(targets, F.col("slice_source").eqNullSafe(F.col("source"))).drop("source")
        .withColumn("epochs", epochs)
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before_slice") + F.col("before") + F.col("size") / 2
    drawn = (middle <= F.col("budget")) & (F.col("epochs") < max_epochs)
    return (
        sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("slice_source")) & (F.col("slice") == F.col("slice_number")))
        .select("doc_id", "size", "source_size", "target",
                (F.col("size") * (F.col("epochs") + drawn.cast("long"))).cast("long").alias("taken"))
    )
