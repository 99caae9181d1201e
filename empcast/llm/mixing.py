"""Mix sources to target weights by budgets that flow down a tree.

The tree's levels are columns, for instance domain, language and source. A token budget starts at the
root and is shared among the children of each node in proportion to their weights. A child that
cannot use its share, because its documents run out even when repeated, leaves the rest to its
siblings; only what the siblings cannot use either goes back up. Each leaf then spends its budget:
whole epochs over its documents, and a prefix of one more epoch in an order fixed by the seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empcast.llm.frames import checkpointed, unused
from empcast.session import read_table

#: Rows of a leaf that one task puts in order to find where a prefix ends.
SLICE_ROWS = 50_000
#: Leaves that are sent to every task; with more of them, documents are joined by a shuffle.
BROADCAST_LEAVES = 100_000

Weights = Mapping[str, Mapping[str, float]]


def word_tokens(text: Column) -> Column:
    """The number of words between white space; 0 for a null or blank text."""
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"\S+")).cast("long")


def _weight(level: str, at: Column, weights: Weights) -> Column:
    known = weights.get(level, {})
    if any(w <= 0 for w in known.values()):
        raise ValueError(f"weights of {level} must be above 0")
    weight = F.lit(1.0)
    for value, w in known.items():
        weight = F.when(at == f"={value}", float(w)).otherwise(weight)
    return weight


def _share(nodes: DataFrame, parents: list[str], own: str) -> DataFrame:
    """Add ``budget``, each node's part of the ``parent_budget`` that it has in common with its siblings.

    Siblings come in the order in which they run out as the tokens per weight rise. ``rate`` is what
    is left per weight if all earlier ones ran out. Those that run out keep their capacity; the
    others share the rest at the first rate at which one of them does not.
    """
    siblings = Window.partitionBy(*parents)
    line = siblings.orderBy(F.col("capacity") / F.col("weight"), own)
    used = F.coalesce(F.sum("capacity").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(line.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.col("capacity") <= F.col("rate") * F.col("weight")
    return (nodes.withColumn("rate", (F.col("parent_budget") - used) / left)
            .withColumn("open_rate", F.max(F.when(~full, F.col("rate"))).over(siblings))
            .withColumn("budget", F.when(full, F.col("capacity")).otherwise(F.col("open_rate") * F.col("weight"))))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Weights, share: float, max_epochs: int
                 ) -> DataFrame:
    """Add ``budget`` in whole tokens to ``leaves``, which has one row and ``tokens`` per leaf.

    The root's budget is ``share`` of all tokens. ``weights`` maps a level to the weights of its values;
    a value without one weighs 1.
    """
    leaves = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    total = leaves.agg(F.least(F.sum("tokens") * float(share), F.sum("capacity")).alias("parent_budget"))
    budgets = None
    for depth, level in enumerate(levels):
        parents = list(levels[:depth])
        nodes = leaves.where("capacity > 0").groupBy(*parents, level).agg(F.sum("capacity").alias("capacity"))
        # One row holds the root's budget, so this join adds a column and no rows.
        nodes = nodes.join(budgets, parents) if parents else nodes.join(F.broadcast(total), F.lit(True))
        nodes = nodes.withColumn("weight", _weight(level, F.col(level), weights))
        budgets = _share(nodes, parents, level).select(*parents, level, F.col("budget").alias("parent_budget"))
    budget = F.coalesce(F.round("parent_budget"), F.lit(0.0)).cast("long")
    return leaves.join(budgets, list(levels), "left").withColumn("budget", budget).drop("parent_budget", "capacity")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Weights, share: float = 1.0, max_epochs: int = 4,
        seed: int = 0, epoch: str = "epoch") -> DataFrame:
    """``docs`` in the proportions of ``weights``, one row per use of a document.

    ``levels`` names the tree's levels from the root down, each with the column that gives its values;
    nulls are a value of their own. All columns stay, and ``epoch`` tells a document's uses apart,
    from 0. ``share`` is the size of the mix relative to the tokens of ``docs``. A leaf's prefix ends at the
    document boundary nearest to its budget.
    Null and blank texts have no tokens: they come with whole epochs, and in a prefix by their place.
    Repeated rows share a place. The same seed gives the same mix, whatever the partitions.
    """
    names = {level: unused(docs, f"_{level}") for level in levels}
    key, leaf = unused(docs, "_key"), list(names.values())
    keyed = docs.withColumns({
        **{names[level]: F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))
           for level, value in levels.items()},
        key: F.xxhash64("doc_id", "text")})
    narrow = checkpointed(keyed.select(*leaf, F.col(key).alias("key"), word_tokens(F.col("text")).alias("tokens")))
    leaves = narrow.groupBy(*leaf).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    plan = leaf_budgets(leaves, leaf, {names[k]: v for k, v in weights.items()}, share, max_epochs)
    plan = plan.select(*leaf, "n", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens")))
                       .otherwise(1).alias("whole"), (F.col("budget") % F.greatest("tokens", F.lit(1))).alias("rest"))
    plan = _small(checkpointed(plan))
    ends = _prefix_ends(narrow.join(plan, leaf), leaf, seed)
    plan = _small(checkpointed(plan.select(*leaf, "whole").join(ends, leaf, "left")))
    more = F.coalesce(_place(F.col(key), F.col("whole"), seed) <= F.col("end"), F.lit(False)).cast("int")
    uses = F.sequence(F.lit(1), F.col("whole").cast("int") + more)
    return (keyed.join(plan, leaf).where(F.col("whole") + more > 0)
            .select(*(F.col(f"`{c}`") for c in docs.columns), F.explode(uses).alias(epoch))
            .withColumn(epoch, F.col(epoch) - 1))


def _place(key: Column, epoch: Column, seed: int) -> Column:
    """Where an epoch's order has a document: a number from 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("long"), key), 2)


def _small(leaves: DataFrame) -> DataFrame:
    return F.broadcast(leaves) if leaves.count() <= BROADCAST_LEAVES else leaves


def _prefix_ends(rows: DataFrame, leaf: list[str], seed: int) -> DataFrame:
    """Per leaf, the ``end``: the last place whose document its unfinished epoch still takes.

    Places are cut into slices. Sums over slices find the one in which ``rest`` tokens are reached, and
    only the rows of that slice are put in order, so a leaf's size does not matter.
    """
    slices = F.ceil(F.col("n") / SLICE_ROWS)
    rows = (rows.where("rest > 0").withColumn("place", _place(F.col("key"), F.col("whole"), seed))
            .withColumn("slice", F.floor(F.col("place") / F.lit(2.0 ** 62) * slices)))
    sums = rows.groupBy(*leaf, "slice").agg(F.sum("tokens").alias("inside"))
    before = F.sum("inside").over(Window.partitionBy(*leaf).orderBy("slice")) - F.col("inside")
    sums = sums.select(*leaf, "slice", "inside", before.alias("before"))
    last = rows.join(sums, [*leaf, "slice"]).where("before < rest and before + inside >= rest")
    line = Window.partitionBy(*leaf).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.col("before") + F.coalesce(F.sum("tokens").over(line), F.lit(0)) + F.col("tokens") / 2
    return (last.withColumn("taken", taken).groupBy(*leaf)
            .agg(F.coalesce(F.max(F.when(F.col("taken") < F.col("rest"), F.col("place"))), F.min("place") - 1)
                 .alias("end")))


# Target weights of the corpus mix; languages and sources not named weigh 1.
CORPUS_WEIGHTS: Weights = {"domain": {"crawl": 1.0, "edited": 2.0}, "lang": {"en": 3.0}}


def corpus_levels() -> dict[str, Column]:
    """The tree of the documents: sources with a one-digit number are crawled, the others edited."""
    domain = F.when(F.col("source").rlike("^src[0-9]$"), "crawl").otherwise("edited")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training run of the corpus' own size reads, and how often."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    return mix(docs, corpus_levels(), CORPUS_WEIGHTS).select("doc_id", "lang", "source", "epoch")
