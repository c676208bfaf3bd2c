"""Mixing sources to target weights: how often to read each document for a given token budget.

Weights hold on each level of a tree, such as domain, language and source. The budget flows from the
root to the leaves in proportion to them. A node can take no more than its documents give in the
allowed number of epochs; what it can't take goes to its siblings, and only when these are full as
well to the siblings of its parent. Each leaf reads whole epochs, then a prefix of one more epoch, in
an order drawn from the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

ANY_OTHER = "*"
SLICE = 10_000


def token_count(text: Column) -> Column:
    """Number of words between white space; 0 for null and blank texts."""
    text = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\r\f\x0b"))
    return F.when(text == "", F.lit(0)).otherwise(F.size(F.split(text, r"\s+"))).cast("long")


def _weight(level: str, weights: dict[str, float]) -> Column:
    other = F.lit(float(weights.get(ANY_OTHER, 0.0 if weights else 1.0)))
    named = [F.lit(x) for name, weight in weights.items() if name != ANY_OTHER for x in (name, float(weight))]
    return F.coalesce(F.create_map(*named)[F.col(level)], other) if named else other


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """Share a budget among leaves (the ``levels`` and ``capacity``), down the tree level by level.

    Siblings get amounts in proportion to their weights, but none more than its capacity. Adds ``budget``.
    """
    wanted = F.lit(True)
    for level in levels:
        wanted &= _weight(level, weights.get(level, {})) > 0
    leaves = leaves.withColumn("capacity", F.when(wanted, F.col("capacity")).otherwise(0).cast("double"))
    shares = None
    for depth, level in enumerate(levels):
        above = levels[:depth]
        nodes = leaves.groupBy(*above, level).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights.get(level, {})))
        nodes = nodes.where("capacity > 0")
        nodes = nodes.withColumn("given", F.lit(float(budget))) if shares is None else nodes.join(shares.withColumnRenamed("budget", "given"), above)
        # Siblings in the order in which they fill up: those before are full, the rest share what is left.
        filling = Window.partitionBy(*above).orderBy(F.col("capacity") / F.col("weight"), level)
        before = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", F.greatest(F.col("given") - before, F.lit(0.0)) / weight_left)
        siblings = Window.partitionBy(*above)
        rate = F.max(F.when(F.col("capacity") > F.col("rate") * F.col("weight"), F.col("rate"))).over(siblings)
        share = F.least("capacity", F.coalesce(rate * F.col("weight"), F.col("capacity")))
        shares = nodes.select(*above, level, share.alias("budget"))
    return leaves.join(shares, levels)


class Mix:
    """How often each document is read so that tokens follow the weights.

    ``levels`` names the levels of the tree from the top and computes their values from ``docs`` (``doc_id``,
    ``text``; null counts as the empty string). ``weights`` has the weights of values by level; ``*`` stands for all
    others, which get 0 if it is missing, and a level without weights treats its values alike. The budget is
    ``share`` of all tokens, and no document is read more than ``most_epochs`` times.

    The last document of a leaf is read if at least half of it fits. Rows that repeat id and text are chosen
    together. Documents without words are never chosen.
    """

    def __init__(self, docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = 1.0, most_epochs: int = 4, seed: int = 0):
        self.docs, self.seed = docs, seed
        self.names = names = [f"level {name}" for name in levels]
        self.values = [F.coalesce(value.cast("string"), F.lit("")).alias(name) for value, name in zip(levels.values(), names)]
        self.identity = F.xxhash64("doc_id", "text").alias("row hash")
        tokens = token_count(F.col("text")).alias("tokens")
        self.sizes = stored(docs.select("doc_id", *self.values, self.identity, tokens).where("tokens > 0"))
        leaves = self.sizes.groupBy(*names).agg(F.sum("tokens").alias("total"), F.count("*").alias("n"))
        budget = share * (leaves.agg(F.sum("total")).first()[0] or 0)
        weights = {f"level {name}": table for name, table in weights.items()}
        shares = budgets(leaves.withColumn("capacity", F.col("total") * most_epochs), names, weights, budget)
        epochs = F.floor(F.col("budget") / F.col("total") + 1e-9)
        width = F.floor(F.lit(1 << 62) / F.ceil(F.col("n") / SLICE)).cast("long") + 1
        plan = stored(shares.select(*names, epochs.alias("epochs"), (F.col("budget") - epochs * F.col("total")).alias("rest"), width.alias("width")))
        # Written, the plan has a known size: while it is small, it is sent to the documents instead of shuffling these.
        self.plan = stored(plan.join(self._ends(plan), names, "left").select(*names, "epochs", F.coalesce("end", F.lit(-1)).alias("end")))

    def _order(self) -> Column:
        """Place of a document in the epoch that its leaf reads in part."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), F.col("epochs"), F.col("row hash")), 2)

    def _ends(self, plan: DataFrame) -> DataFrame:
        """Where each leaf's last epoch ends.

        Slices keep the running sum short: only the slice in which the budget ends is looked at row by row.
        """
        names = self.names
        ordered = self.sizes.join(plan.where("rest > 0"), names).withColumn("order", self._order()).withColumn("slice", F.floor(F.col("order") / F.col("width")))
        slices = ordered.groupBy(*names, "slice").agg(F.sum("tokens").alias("tokens"), F.min("order").alias("first"), F.first("rest").alias("rest"))
        slices = slices.withColumn("room", F.col("rest") - F.sum("tokens").over(Window.partitionBy(*names).orderBy("slice")) + F.col("tokens"))
        last = slices.where("room > 0 and room <= tokens").select(*names, "slice", "room", "first")
        running = Window.partitionBy(*names).orderBy("order")
        within = ordered.join(last, [*names, "slice"]).withColumn("fits", F.sum("tokens").over(running) - F.col("tokens") / 2 <= F.col("room"))
        return within.groupBy(*names).agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("order"))), F.min("first") - 1).alias("end"))

    def _chosen(self, rows: DataFrame) -> DataFrame:
        copies = F.col("epochs") + (self._order() <= F.col("end")).cast("long")
        return rows.join(self.plan, self.names).withColumn("copies", copies).where("copies > 0")

    def counts(self) -> DataFrame:
        """``doc_id``, the levels, ``tokens`` and ``copies`` of the chosen documents, without reading texts again."""
        levels = [F.col(name).alias(name.removeprefix("level ")) for name in self.names]
        return self._chosen(self.sizes).select("doc_id", *levels, "tokens", "copies")

    def documents(self) -> DataFrame:
        """The chosen rows with all their columns and ``copies`` (a column of that name is replaced)."""
        own = [F.col(f"`{c}`") for c in self.docs.columns if c != "copies"]
        filled = F.btrim(F.col("text"), F.lit(" \t\n\r\f\x0b")) != ""
        return self._chosen(self.docs.select(*own, *self.values, self.identity).where(filled)).select(*own, "copies")
