"""Mix document sources to target weights under a cap on repetition.

The budget of words is shared by weight.  A source whose share is more than
``max_epochs`` times its own size is held at that cap, and what it leaves is
shared among the others by weight, until no source is above its cap.  Each
source's documents are then taken as many whole times as the target holds its
size, plus once more for a seeded selection that makes up the rest.

Everything runs as DataFrame operations.  The selection takes documents in
the order of a seeded hash; a first pass over 1024 equal hash ranges finds the
range in which the target is reached, and only that range is looked at
document by document, so a source of any size is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.llm.text import word_count
from newsrank.operators.ordering import global_position
from newsrank.session import stored

LOT_BITS = 10
DRAW_BITS = 62


def _draw(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 64 - DRAW_BITS)


def water_level(sources: DataFrame, budget: int) -> float:
    """Words per unit of weight at which the capped shares add up to ``budget``.

    ``sources`` has ``weight`` and ``cap``.  The level rises each time sources
    are held at their cap and stands still once none is above it; when every
    source is at its cap, less than the budget is used.
    """
    level = 0.0
    while True:
        above = F.col("weight") * F.lit(level) > F.col("cap")
        held, free = sources.agg(
            F.coalesce(F.sum(F.when(above, F.col("cap"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)),
        ).first()
        risen = (budget - held) / free if free else level
        if risen <= level:
            return level
        level = risen


def source_plan(sized: DataFrame, weights: Sequence[int], share: float, max_epochs: int) -> DataFrame:
    """Per source: ``source_size, target, whole`` repetitions and the ``rest``
    of the target that a partial repetition has to supply."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_position(sizes, [F.col("source").asc_nulls_last()], "place")
    pattern = F.array(*map(F.lit, weights))
    sources = ranked.select(
        "source",
        "source_size",
        F.element_at(pattern, ((F.col("place") - 1) % len(weights) + 1).cast("int")).cast("bigint").alias("weight"),
        (F.col("source_size") * max_epochs).alias("cap"),
    )
    sources = stored(sources, "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, total if share == 1 else int(total * share))
    target = F.least(F.col("weight") * F.lit(level), F.col("cap").cast("double"))
    whole = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    return sources.select(
        "source", "source_size", target.alias("target"), whole.alias("whole"), (target - whole * F.col("source_size")).alias("rest")
    )


def last_draws(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``source, last``: the largest draw that is still part of the partial
    repetition, so that its words come as near to ``rest`` as they can."""
    lot = F.shiftright("draw", DRAW_BITS - LOT_BITS)
    lots = sized.groupBy("source", lot.alias("lot")).agg(F.sum("size").alias("words"))
    same = lots["source"].eqNullSafe(plan["source"])
    order = Window.partitionBy("source").orderBy("lot")
    reached = (
        lots.join(plan, same)
        .select(lots["source"], "lot", "words", "rest")
        .withColumn("before", F.sum("words").over(order) - F.col("words"))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(F.col("source").alias("in_source"), F.col("lot").alias("in_lot"), (F.col("rest") - F.col("before")).alias("left"))
    )
    inside = sized.join(reached, sized["source"].eqNullSafe(reached["in_source"]) & (lot == F.col("in_lot")))
    draws = inside.groupBy("source", "draw", "in_lot", "left").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("draw"))
    fits = upto - F.col("words") / 2 <= F.col("left")
    start = F.shiftleft("in_lot", DRAW_BITS - LOT_BITS) - 1
    taken = draws.withColumn("fits", fits)
    return taken.groupBy("source").agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("draw"))), F.max(start)).alias("last"))


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[int] = (1, 2, 3),
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with ``size, source_size, target, repeats, taken`` added
    (replacing such columns).

    Sources take the weights in code-point order, NULL last, repeating the
    pattern.  ``share`` is the budget as a share of all words.  A document is
    used ``repeats`` times, at most ``max_epochs``, and gives ``taken`` words.
    NULL and empty texts have size 0; rows with equal keys are taken alike;
    an empty table gives an empty mix.
    """
    size, draw = word_count(text), _draw(key, seed)
    sized = stored(docs.select(F.col(source).alias("source"), size.alias("size"), draw.alias("draw")), "sizes")
    plan = stored(source_plan(sized, weights, share, max_epochs), "plan")
    last = last_draws(sized, plan).withColumnRenamed("source", "cut_source")
    cuts = stored(
        plan.join(last, plan["source"].eqNullSafe(last["cut_source"]), "left").select(
            F.struct("source", "source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("last")).alias("mix_plan")
        ),
        "cuts",
    )
    repeats = F.col("mix_plan.whole") + (draw <= F.col("mix_plan.last")).cast("bigint")
    joined = docs.drop("mix_plan").join(cuts, F.col(source).eqNullSafe(F.col("mix_plan.source")), "left")
    return joined.withColumns(
        {
            "size": size,
            "source_size": F.col("mix_plan.source_size"),
            "target": F.col("mix_plan.target"),
            "repeats": repeats,
            "taken": size * repeats,
        }
    ).drop("mix_plan")


def repeated(mixed: DataFrame) -> DataFrame:
    """Each document of a mix as many times as it is used, numbered by ``copy``."""
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("repeats")))
    return mixed.where("repeats > 0").withColumn("copy", copies)
