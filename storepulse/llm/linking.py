"""Groups of linked items: candidate pairs from shared keys, then connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from storepulse.llm.storage import stored


#: Ids fall into so many classes when rows are sorted out before a shuffle; the classes in use are broadcast.
ID_CLASSES = 1 << 20
#: Edges that one task takes: few edges in many tasks would leave very many small files after each step.
EDGES = 20_000
#: Few edges still go to so many tasks.
LEAST_TASKS = 6
#: Members of a family that are compared with each other inside one row.
BLOCK = 128


def possibly_among(rows: DataFrame, key: str, ids: DataFrame, classes: int = ID_CLASSES, how: str = "left_semi") -> DataFrame:
    """`rows` without most of those whose `key` is not in the one column of `ids`; with "left_anti", the rows left out.

    For large rows of which a join needs few: they are left out before they are shuffled.
    No more than `classes` numbers are broadcast, however many ids there are.
    """
    used = ids.toDF("id").select(F.pmod(F.xxhash64("id"), F.lit(classes)).alias("id_class")).distinct()
    return rows.join(F.broadcast(used), F.pmod(F.xxhash64(key), F.lit(classes)) == F.col("id_class"), how)


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, root) for each end of the edges (a, b); root is the smallest id reachable.

    Alternates large-star and small-star steps until the edges stop changing, when each
    id points straight at its root. Only minima per node are aggregated, so a node with
    very many neighbours is summed inside each task and its join splits.
    """
    edges = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before, tasks = mark, LEAST_TASKS + mark[0] // EDGES
        both = edges.union(edges.select("b", "a")).toDF("node", "other").coalesce(tasks)
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.where("other > node").join(lowest, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        lowest = large.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks)
        small = large.join(lowest, "a")
        edges = stored(
            small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", "low")).coalesce(tasks).distinct().coalesce(tasks)
        )


def _block_pairs(members: DataFrame) -> DataFrame:
    """(xs, ys): every two blocks of each family, a block being an array of BLOCK members or so."""
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    row = F.struct(*[c for c in members.columns if c != "family"])
    blocks = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    blocks = stored(blocks.groupBy("family", "blocks", "block").agg(F.collect_list(row).alias("rows")))
    # Each block goes to every other one, so that a large family is spread over many tasks.
    xs = blocks.select("family", F.col("block").alias("x"), F.explode(F.expr("sequence(block, blocks - 1)")).alias("y"), F.col("rows").alias("xs"))
    ys = blocks.select("family", F.explode(F.expr("sequence(0L, block)")).alias("x"), F.col("block").alias("y"), F.col("rows").alias("ys"))
    # Pairs of blocks are small but slow to compare: a stated number of partitions is not merged into few tasks.
    place = ["family", "x", "y"]
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return xs.repartition(partitions, *place).join(ys.repartition(partitions, *place), place).select("xs", "ys")


def link_groups(
    items: DataFrame,
    keys: str,
    carried: list[str],
    near: Callable[[str, str], str],
    texts: Callable[[DataFrame], DataFrame],
    confirm: Callable[[DataFrame], DataFrame],
    confirm_blocks: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """(id, root) for every item that is linked with another one.

    `items` has a unique `id`, an array column `keys` and the `carried` columns. Items
    that share a key are candidates if the SQL condition `near(a, b)` holds, where a and b
    stand before the names of the carried columns of either side. `texts` adds to rows
    with an `id` the `text` to compare. `confirm` keeps the true links (a, b) of (a, b).

    Within a key, everyone is first held against one hub, the item that shares keys
    with the most others. Keys with the same hub make up a family. Only where members of
    a family are still in different groups are they compared with each other, in blocks:
    `confirm_blocks` gets (xs, ys), arrays of members with root, text and carried columns, and returns pairs
    (a, b) of roots that connect the same roots as the links do. So a large group of copies never becomes
    rows for all its pairs, and no link between two groups is lost.
    """
    keyed = items.select("id", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keyed.join(shared, "key"))
    popular = members.groupBy("id").agg(F.sum("n").alias("n"))
    facts = stored(popular.join(items.select("id", *carried), "id"))

    hubs = (
        members.select("key", "id").join(popular, "id")
        .groupBy("key").agg(F.max(F.struct("n", (-F.col("id")).alias("id")))["id"].alias("hub"))
        .select("key", (-F.col("hub")).alias("family"))
    )
    families = stored(members.join(hubs, "key").select("family", "id").distinct())
    a, b = (facts.select(*[F.col(c).alias(f"{s}_{c}") for c in ("id", *carried)]) for s in "ab")
    tried = families.where("id != family").select(F.col("family").alias("a_id"), F.col("id").alias("b_id"))
    tried = tried.join(a, "a_id").join(b, "b_id").where(near("a_", "b_"))
    tried = tried.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()
    # Pairs are small but slow to confirm: a stated number of partitions is not merged into one task.
    partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stored(confirm(stored(tried.repartition(partitions, "a", "b"))))
    groups = connected_components(links)

    # A hub has met its whole family already.
    placed = families.where("id != family").join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = placed.groupBy("family").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y")
    placed = stored(placed.join(mixed.select("family"), "family").join(facts.drop("n"), "id"))
    close = f"x.root != y.root and {near('x.', 'y.')}"
    met = _block_pairs(placed).select(F.explode(F.expr(
        f"concat(transform(filter(xs, x -> exists(ys, y -> {close})), x -> x.id),"
        f" transform(filter(ys, y -> exists(xs, x -> {close})), y -> y.id))"
    )).alias("id"))
    met = stored(met.distinct())
    if met.isEmpty():
        return groups
    more = stored(confirm_blocks(_block_pairs(placed.join(texts(met), "id"))).distinct())
    return groups if more.isEmpty() else connected_components(links.union(more))
