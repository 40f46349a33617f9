"""A Merkle manifest of a dataset: one root digest, and for every row the proof that leads to it.

Every row's digest is a leaf. The leaves of one source form a tree in which up to ``FANOUT`` neighbours
have one parent; the sources' roots form one more tree above them. A row that changes no longer leads to
the root, which :func:`folded` shows from that row and its proof alone.

Leaves are stored in aligned blocks of ``FANOUT``² neighbours. Each block computes its own root. Then the
blocks exchange roots round by round, as in a butterfly network: in round r, up to ``FANOUT`` blocks that
differ only in digit r of their number meet. Each holds the root of another subtree, notes the others'
roots as its proof, and hashes them all to the root of the next level. After the last round every block
knows its proof up to the top, and nothing has to be sent back down.

Everything is a DataFrame expression. Blocks, exchange groups and proofs have a bounded size, whatever
share of the rows one source holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch

FANOUT = 16
#: Levels of the tree inside one block.
BLOCK_LEVELS = 2
BLOCK = FANOUT**BLOCK_LEVELS
#: One level of a proof: the node's place among its siblings, and the others' digests joined.
STEP = "struct<place:int,others:string>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 (lowercase hex) of the columns, each written as byte count, ``:`` and value; ``-`` if null."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _group(nodes: Column, index: Column) -> Column:
    """The run of siblings with number ``index``."""
    return F.slice(nodes, (index * FANOUT + 1).cast("int"), FANOUT)


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(_group(nodes, i), ""), 256))


def _step(siblings: Column, place: Column) -> Column:
    """One level of the proof of the node at ``place`` among its ``siblings``."""
    others = F.concat(F.slice(siblings, 1, place), F.slice(siblings, place + 2, FANOUT))
    return F.struct(place.alias("place"), F.array_join(others, "").alias("others"))


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf

    def up(node: Column, step: Column) -> Column:
        before = F.substring(step["others"], F.lit(1), step["place"] * 64)
        after = F.substring(step["others"], step["place"] * 64 + 1, F.lit(FANOUT * 64))
        return F.sha2(F.concat(before, node, after), 256)

    return F.aggregate(proof, leaf, up)


def _blocks(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Leaves as aligned blocks: ``tree, block, blocks`` (in that tree) and ``leaves`` in order.

    ``rows`` has ``tree``, ``place`` (a struct that sorts the leaves), ``leaf`` and ``row``. Trees are
    numbered by the position of their first leaf among all, so their numbers sort as ``tree`` does.
    Positions come from range partitions that are stored in order, and from the sizes of the parts of each
    tree, of which there are at most one per partition and tree.
    """
    tied = scratch.save(rows.withColumn("at", F.monotonically_increasing_id()), "leaves")
    order = ["tree", "place", "leaf", "at"]
    ranged = tied.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = scratch.save(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    sizes = ordered.groupBy("tree", part.alias("part")).agg(F.min("at").alias("low"), F.count("*").alias("size"))
    whole = Window.partitionBy("tree")
    before = F.sum("size").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    spans = sizes.select("tree", "part", "low", before.alias("before"), F.sum("size").over(whole).alias("total"), F.min("low").over(whole).alias("number"))
    own = ordered.withColumn("part", part).alias("l")
    placed = own.join(spans.alias("s"), F.col("l.tree").eqNullSafe(F.col("s.tree")) & (F.col("l.part") == F.col("s.part")))
    position = F.col("before") + F.col("at") - F.col("low")
    leaves = placed.select(
        F.col("number").alias("tree"), F.floor(position / BLOCK).alias("block"), F.ceil(F.col("total") / BLOCK).alias("blocks"),
        F.struct(position.alias("position"), "leaf", "row").alias("item"),
    )
    grouped = leaves.groupBy("tree", "block", "blocks").agg(F.sort_array(F.collect_list("item")).alias("leaves"))
    return scratch.save(grouped, "blocks")


def _exchange(blocks: DataFrame) -> DataFrame:
    """``tree, block, node, proof``: each block's tree root and its proof from the block's root upwards."""
    node = F.transform("leaves", lambda i: i["leaf"])
    for _ in range(BLOCK_LEVELS):
        node = F.when((F.size(node) > 1) | (F.col("blocks") > 1), _parents(node)).otherwise(node)
    state = blocks.select("tree", "block", "blocks", node[0].alias("node"), F.array().cast(f"array<{STEP}>").alias("proof"))
    largest = blocks.agg(F.max("blocks")).first()[0] or 0
    stride = 1
    while stride < largest:
        state = _round(state, stride)
        stride *= FANOUT
    return state.select("tree", "block", "node", "proof")


def _round(state: DataFrame, stride: int) -> DataFrame:
    """One round: blocks ``stride`` apart swap the roots of their subtrees of ``stride`` blocks.

    The last subtree of a tree may hold fewer blocks. These stand in for the missing ones, so that every
    block of the other subtrees finds a partner there; the stand-ins leave after the round.
    """
    rest = F.col("block") % stride
    held = F.least(F.lit(stride), F.col("blocks") - F.col("block") + rest)
    seats = F.when(F.col("blocks") > stride, F.sequence(rest, F.lit(stride - 1).cast("long"), held)).otherwise(F.array(rest))
    met = state.withColumn("own", rest).withColumn("seat", F.explode(seats))
    group = Window.partitionBy("tree", F.floor(F.col("block") / (stride * FANOUT)), "seat")
    turn = (F.floor(F.col("block") / stride) % FANOUT).cast("int")
    nodes = F.transform(F.sort_array(F.collect_list(F.struct(turn, "node")).over(group)), lambda n: n["node"])
    met = met.withColumn("nodes", nodes).where("seat = own")
    joined = F.col("blocks") > stride
    return met.select(
        "tree", "block", "blocks",
        F.when(joined, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.col("node")).alias("node"),
        F.when(joined, F.concat("proof", F.array(_step(F.col("nodes"), turn)))).otherwise(F.col("proof")).alias("proof"),
    )


def _with_proofs(blocks: DataFrame, upper: DataFrame) -> DataFrame:
    """One row per leaf: ``leaf, row, node`` (the tree's root) and ``proof`` up to it."""
    levels = [F.transform("leaves", lambda i: i["leaf"])]
    for _ in range(BLOCK_LEVELS - 1):
        levels.append(_parents(levels[-1]))
    names = [f"level{n}" for n in range(BLOCK_LEVELS)]
    joined = blocks.join(upper, ["tree", "block"]).select("*", *[level.alias(n) for level, n in zip(levels, names)])

    def item(leaf: Column, index: Column) -> Column:
        steps = []
        for depth, name in enumerate(names):
            at = F.floor(index / FANOUT**depth).cast("int")
            step = _step(_group(F.col(name), F.floor(at / FANOUT)), at % FANOUT)
            steps.append(F.when((F.size(name) > 1) | (F.col("blocks") > 1), step))
        below = F.filter(F.array(*steps), lambda s: s.isNotNull())
        return F.struct(leaf["leaf"].alias("leaf"), leaf["row"].alias("row"), F.concat(below, F.col("proof")).alias("proof"))

    return joined.select("tree", "node", F.inline(F.transform("leaves", item)))


def manifest(docs: DataFrame, leaf: Column, tree: str = "source", key: str = "doc_id", keep: dict[str, Column] | None = None) -> DataFrame:
    """``key, leaf, subroot, root, proof`` of every row, and the columns ``keep`` computed beside the leaf.

    Leaves of one ``tree`` value (null is a value of its own and comes first) ascend by ``key``; equal keys
    ascend by digest. ``proof`` leads from the leaf over the subroot to the root, see :func:`folded`. An
    empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "merkle")
    row = F.struct(F.col(key).alias("key"), *[c.alias(name) for name, c in (keep or {}).items()])
    leaves = docs.select(F.col(tree).alias("tree"), F.struct(F.col(key)).alias("place"), leaf.alias("leaf"), row.alias("row"))
    blocks = _blocks(leaves, scratch)
    upper = scratch.save(_exchange(blocks), "upper")
    roots = upper.where("block = 0").select(F.lit(0).alias("tree"), F.struct("tree").alias("place"), F.col("node").alias("leaf"), F.struct("tree").alias("row"))
    top_blocks = _blocks(roots, scratch)
    top = _with_proofs(top_blocks, _exchange(top_blocks))
    top = scratch.save(top.select(F.col("row.tree").alias("tree"), F.col("node").alias("root"), F.col("proof").alias("above")), "top")
    reach = upper.join(top, "tree").select("tree", "block", "node", "root", F.concat("proof", "above").alias("proof"))
    found = _with_proofs(blocks, reach.withColumn("node", F.struct(F.col("node").alias("subroot"), "root")).drop("root"))
    return found.select(F.col("row.key").alias(key), "leaf", "node.subroot", "node.root", "proof", *[F.col(f"row.{name}") for name in keep or {}])


def manifest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents`` and a tampering trial: of every fifth document or so (by checksum of
    its id), a copy with its letters A-Z in lower case is held against the manifest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = digest(*fields, "text")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, digest(*fields, lowered))
    found = manifest(docs, leaf, keep={"tampered": tampered})
    others = F.array_join(F.transform("proof", lambda s: s["others"]), "")
    root = folded(F.coalesce("tampered", "leaf"), "proof")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(others, 256).alias("proof_sha256"), root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
