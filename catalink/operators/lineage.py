"""Derivative lineage over ``base_model`` links, by pointer doubling.

Every repository has at most one parent (its ``base_model`` when that names a catalog id), so the
links form a functional graph: trees whose roots have no parent, plus components that end in a
cycle. Walking links one step at a time would take as many jobs as the longest chain, so each
round instead doubles every node's jump (``jump(jump(v))``) with one self-join: chains of length
``L`` resolve in ``log2(L)`` rounds. Every round is checkpointed to the shared checkpoint folder,
which cuts lineage and lets a lost executor's work be re-read rather than recomputed.

Cycles are handled in two phases: doubling first finds, for each node that never reaches a root,
the smallest id on its cycle; that node's outgoing link is then cut, which leaves a forest in
which roots, depths and descendant counts follow by the same doubling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.session import ensure_checkpoint_dir


def parent_links(catalog: DataFrame, key: str = "id", parent: str = "base_model") -> DataFrame:
    """``id, parent``: the parent when ``base_model`` names an id of the catalog, else NULL.

    Most repositories name no base model; they stay out of the join, where they would all share
    one key. The links are checkpointed, as every later step reads them.
    """
    ensure_checkpoint_dir(catalog.sparkSession)
    links = catalog.select(F.col(key).alias("id"), F.col(parent).alias("base")).checkpoint()
    ids = links.select(F.col("id").alias("base"), F.col("id").alias("parent")).distinct()
    named = links.where("base IS NOT NULL").join(ids, "base", "left").select("id", "parent")
    return named.unionByName(links.where("base IS NULL").select("id", F.col("base").alias("parent"))).checkpoint()


def _terminal_of(state: DataFrame, parents: DataFrame) -> DataFrame:
    """Mark whether each row's jump target has no parent."""
    roots = parents.where(F.col("parent").isNull()).select(F.col("id").alias("jump"), F.lit(True).alias("_is_t"))
    return state.join(roots, "jump", "left").withColumn("done", F.coalesce("_is_t", F.lit(False))).drop("_is_t")


def _double(state: DataFrame, carry: dict) -> DataFrame:
    """One doubling round for unresolved rows: follow the jump target's own jump."""
    done = state.where(F.col("done"))
    todo = state.where(~F.col("done")).alias("a")
    b = state.alias("b")
    stepped = todo.join(b, F.col("a.jump") == F.col("b.id")).select(
        F.col("a.id").alias("id"),
        F.col("b.jump").alias("jump"),
        *[expr(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c, expr in carry.items()],
        F.col("b.done").alias("done"),
    )
    return done.unionByName(stepped)


def cycle_members(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(on_cycle, cuts)``: ids on a cycle, and the smallest id of each cycle.

    After enough rounds every node that never reaches a root jumps onto its cycle, and as the
    nodes of a cycle jump by the same distance around it, their targets are the whole cycle.
    """
    state = parents.select(
        "id",
        F.coalesce("parent", "id").alias("jump"),
        F.least(F.col("id"), F.coalesce("parent", "id")).alias("low"),
    )
    state = _terminal_of(state, parents).checkpoint()
    rounds = 0
    covered = False
    while True:
        unresolved = state.where(~F.col("done")).count()
        if unresolved == 0 or covered:
            break
        # once 2^rounds reaches the unresolved count, every cycle fits in one jump window
        covered = 2**rounds >= unresolved
        state = _double(state, {"low": F.least}).checkpoint()
        rounds += 1
    on_cycle = state.where(~F.col("done")).select(F.col("jump").alias("id")).distinct().checkpoint()
    lows = state.select("id", "low")
    cuts = on_cycle.join(lows, "id").where(F.col("id") == F.col("low")).select("id")
    return on_cycle, cuts


def cut_cycles(parents: DataFrame, cuts: DataFrame | None = None) -> DataFrame:
    """The parent links with each cycle's link out of its smallest id removed (a forest)."""
    if cuts is None:
        cuts = cycle_members(parents)[1]
    cuts = cuts.withColumn("_cut", F.lit(True))
    return parents.join(cuts, "id", "left").select(
        "id", F.when(F.col("_cut").isNull(), F.col("parent")).alias("parent")
    )


def roots_and_depths(forest: DataFrame) -> DataFrame:
    """``id, root, depth`` in a forest of parent links."""
    state = forest.select(
        "id",
        F.coalesce("parent", "id").alias("jump"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("depth"),
    )
    state = _terminal_of(state, forest).checkpoint()
    while state.where(~F.col("done")).count() > 0:
        state = _double(state, {"depth": lambda a, b: a + b}).checkpoint()
    return state.select("id", F.col("jump").alias("root"), "depth")


def derivative_lineage(catalog: DataFrame) -> DataFrame:
    """``id, root, depth`` for every catalog id; on a cycle the root is its smallest id."""
    return roots_and_depths(cut_cycles(parent_links(catalog)))


def descendant_sums(forest: DataFrame, weights: DataFrame) -> DataFrame:
    """Per node of a forest the sums of ``weights`` (``id`` and numbers) over all its descendants.

    With ``up`` the ancestor 2^k steps above and the sums taken over descendants within 2^k steps, one
    round adds, to each node, the sums of every node exactly 2^k below it, then doubles ``up``.
    """
    names = [c for c in weights.columns if c != "id"]
    total = lambda prefix="": [F.sum(c).alias(f"{prefix}{c}") for c in names]
    children = forest.where(F.col("parent").isNotNull()).join(weights, "id").groupBy(F.col("parent").alias("id")).agg(*total())
    state = forest.join(children, "id", "left").withColumnRenamed("parent", "up").fillna(0, names).checkpoint()
    while state.where(F.col("up").isNotNull()).count() > 0:
        climbing = state.where(F.col("up").isNotNull())
        gained = climbing.groupBy(F.col("up").alias("id")).agg(*total("_"))
        ups = state.select(F.col("id").alias("_u"), F.col("up").alias("_up2"))
        climbed = climbing.join(ups, F.col("up") == F.col("_u"), "left").select("id", F.col("_up2").alias("up"), *names)
        state = (
            climbed.unionByName(state.where(F.col("up").isNull()))
            .join(gained, "id", "left")
            .select("id", "up", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast("long").alias(c) for c in names])
            .checkpoint()
        )
    return state.drop("up")


def descendant_counts(forest: DataFrame) -> DataFrame:
    """``id, n_desc``: the number of descendants of every node of a forest."""
    return descendant_sums(forest, forest.select("id", F.lit(1).cast("long").alias("n_desc")))


def derivative_downloads(repo_ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """``id, n_derivatives, derivative_downloads``: how many catalog ids derive from each of ``repo_ids``
    over any number of steps, and their downloads; an id on a cycle derives from all others on it.

    Ids that the catalog lacks can have derivatives too. ``catalog`` has one row per id."""
    absent = repo_ids.select("id").distinct().join(catalog.select("id"), "id", "left_anti")
    known = catalog.select("id", "base_model", F.coalesce("downloads", F.lit(0)).alias("d")).unionByName(
        absent.select("id", F.lit(None).cast("string").alias("base_model"), F.lit(0).cast("long").alias("d"))
    ).checkpoint()
    parents = parent_links(known)
    on_cycle, cuts = cycle_members(parents)
    forest = cut_cycles(parents, cuts).checkpoint()
    below = descendant_sums(forest, known.select("id", F.lit(1).cast("long").alias("n"), "d")).join(known.select("id", F.col("d").alias("own")), "id")
    # everything that reaches a cycle reaches all of it: the tree of the id where the cycle was cut
    roots = roots_and_depths(forest).join(on_cycle, "id", "left_semi").select("id", "root")
    cycle = below.join(cuts, "id", "left_semi").select(F.col("id").alias("root"), F.col("n").alias("all_n"), (F.col("d") + F.col("own")).alias("all_d"))
    found = repo_ids.select("id").join(below, "id").join(roots.join(cycle, "root").drop("root"), "id", "left")
    return found.select("id", F.coalesce("all_n", "n").alias("n_derivatives"), F.coalesce(F.col("all_d") - F.col("own"), "d").alias("derivative_downloads"))


def derivative_counts(catalog: DataFrame) -> DataFrame:
    """``id, n_direct, n_all``: direct derivatives and all ids from which an id is reachable.

    A node on a cycle is reachable from its whole component, which after the cut is the forest
    tree of the cycle's smallest id; every other node counts its descendants in the forest.
    """
    parents = parent_links(catalog)
    on_cycle, cuts = cycle_members(parents)
    forest = cut_cycles(parents, cuts)
    desc = descendant_counts(forest)
    lineage = roots_and_depths(forest)
    direct = parents.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(
        F.count(F.lit(1)).alias("n_direct")
    )
    component = desc.join(cuts, "id").select(F.col("id").alias("root"), F.col("n_desc").alias("_comp"))
    out = (
        desc.join(direct, "id", "left")
        .join(lineage.select("id", "root"), "id")
        .join(on_cycle.withColumn("_cyc", F.lit(True)), "id", "left")
        .join(component, "root", "left")
    )
    return out.select(
        "id",
        F.coalesce("n_direct", F.lit(0)).cast("long").alias("n_direct"),
        F.when(F.col("_cyc"), F.col("_comp")).otherwise(F.col("n_desc")).cast("long").alias("n_all"),
    )
