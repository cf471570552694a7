"""Reply chains: depth of each comment and the comment its chain stops at.

Chains are followed by pointer jumping.  Each comment holds a state
``(ancestor, steps, stop)``: the comment reached after ``steps`` parent hops
and, once known, why the chain stopped there ('top' for a null parent,
'missing' for a parent absent from the table).  Each round replaces an open
state by the state of its ancestor, doubling the covered path, so a chain of
length L closes within ``ceil(log2 L) + 1`` rounds of one shuffle join each.
The open comment nearest to its chain's end always has a closed ancestor, so
after a round that closes nothing, all that is open lies on or leads into a
loop.  The state table is checkpointed every round (reliable checkpoint in
the shared checkpoint folder), which cuts the lineage and lets a lost
executor recompute one round, not all of them.

Each round shuffles two narrow tables (id, ancestor, steps, stop): the open
rows by ancestor and the state by id, and writes only the open rows' new
states.  Both sides of the join are shuffled on purpose:
when one comment is the ancestor of a large share of all rows, adaptive
execution can then split that hot key over several tasks (skew join), which
it cannot do against an unshuffled side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancor.sources.workspace import checkpoint_root


def _initial_state(links: DataFrame) -> DataFrame:
    # Comments without a parent stay out of the join, where their null keys would all meet in one task.
    tops = links.where(F.col("parent_id").isNull()).select(
        "comment_id", F.col("comment_id").alias("anc"), F.lit(0).cast("long").alias("steps"), F.lit("top").alias("stop"))
    known = links.select(F.col("comment_id").alias("parent_id"), F.lit(True).alias("_known"))
    missing = F.col("_known").isNull()
    replies = links.where(F.col("parent_id").isNotNull()).join(known, "parent_id", "left").select(
        "comment_id",
        F.when(missing, F.col("comment_id")).otherwise(F.col("parent_id")).alias("anc"),
        F.when(missing, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("steps"),
        F.when(missing, F.lit("missing")).alias("stop"))
    return tops.unionByName(replies)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reply_depth(latest: DataFrame, partitions: int | None = None) -> DataFrame:
    """``comment_id, depth, root_comment_id, reaches_top`` for every comment.

    ``latest`` must hold one row per ``comment_id`` with its ``parent_id``.
    Looping chains give null depth and root and ``reaches_top`` false.  Rows
    whose chain has stopped never change again, so each round checkpoints
    only the rows that were still open; lookups read the union of the pieces
    written so far.
    """
    spark = latest.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = latest.select("comment_id", "parent_id")
    state = _initial_state(links).repartition(parts, "comment_id").checkpoint(eager=True)
    closed = [state.where(F.col("stop").isNotNull())]
    open_rows = state.where(F.col("stop").isNull())
    while not open_rows.isEmpty():
        lookup = _union([*closed, open_rows]).select(
            F.col("comment_id").alias("anc"), F.col("anc").alias("_anc2"),
            F.col("steps").alias("_steps2"), F.col("stop").alias("_stop2"))
        stepped = open_rows.join(lookup, "anc").select(
            "comment_id", F.col("_anc2").alias("anc"),
            (F.col("steps") + F.col("_steps2")).alias("steps"), F.col("_stop2").alias("stop"))
        stepped = stepped.checkpoint(eager=True)
        closed.append(stepped.where(F.col("stop").isNotNull()))
        open_rows = stepped.where(F.col("stop").isNull())
        if closed[-1].isEmpty():
            break
    done = F.col("stop").isNotNull()
    return _union([*closed, open_rows]).select(
        "comment_id",
        F.when(done, F.col("steps")).cast("int").alias("depth"),
        F.when(done, F.col("anc")).alias("root_comment_id"),
        (done & (F.col("stop") == "top")).alias("reaches_top"),
    )
