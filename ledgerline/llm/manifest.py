"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Every document is a leaf.  The leaves of a source, in the order of their ids, are joined
in runs of three: a run's digest is that of its members' digests, level by level, until
one node is left, the source's subroot.  The subroots of all sources, in the order of
their names, are joined likewise and give the root.  Who holds the root can check one
document with the digests of its siblings alone.

Builders are aligned: each takes ``RUN ** LEVELS`` consecutive nodes, so no run crosses
two builders.  A builder appends every node to its log when it is complete, which is
postorder.  The size of a subtree follows from its number of leaves, hence so does the
place of every node in the log; a proof reads its siblings there and follows no pointer.

Documents with the same source and id are ordered by digest.  A null source comes first
and is a source of its own, null ids come first in their source, an empty dataset has no
root and gives no rows.  Texts of any length are hashed whole on the JVM side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.text import keep

RUN = 3
LEVELS = 5  # levels that one builder joins: 243 nodes in, one out
WIDTH = 32  # bytes of a digest
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

STEP = "struct<place:int,others:binary>"  # position within the run, digests of the other members
BUILT = "tree string, rank long, n long, log binary, items array<{item}>, digest binary"
HANDED = ("tree string, subroot binary, root binary, steps array<" + STEP + ">, item struct<{item}>, digest binary")
CHECKED = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
           "folded_root string, verified boolean")


def fingerprint(values: list[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes in front, so that no two rows look alike."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def join_digests(digests: list[bytes]) -> bytes:
    """The digest of a run: that of its members' digests as hexadecimal text."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def levels_of(n: int) -> int:
    """How often ``n`` nodes are joined until one is left, or until the builder's last level."""
    levels = 0
    while n > 1 and levels < LEVELS:
        n, levels = -(-n // RUN), levels + 1
    return levels


def postorder_log(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes over ``leaves`` in the order in which they are complete."""
    log, open_runs = [], [[] for _ in range(levels + 1)]
    for done, node in enumerate(leaves, start=1):
        for level in range(levels + 1):
            log.append(node)
            open_runs[level].append(node)
            if level == levels or (done % RUN ** (level + 1) and done < len(leaves)):
                break
            node, open_runs[level] = join_digests(open_runs[level]), []
    return log


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where a node stands in the log of a builder with so many leaves and levels.

    Before it stand, on its own and lower levels, all nodes up to its last leaf, and on
    higher levels those that ended before its first leaf.
    """
    first, last = index * RUN ** level, min((index + 1) * RUN ** level, leaves)
    return (sum(-(-last // RUN ** below) for below in range(level + 1))
            + sum(first // RUN ** above for above in range(level + 1, levels + 1)) - 1)


def proof_steps(log: bytes, leaf: int, leaves: int, levels: int) -> list[tuple[int, bytes]]:
    """For every level, the leaf's place within its run and the digests of the run's others."""
    steps, count, index = [], leaves, leaf
    for level in range(levels):
        start = index - index % RUN
        others = []
        for other in range(start, min(start + RUN, count)):
            if other != index:
                at = WIDTH * position(level, other, leaves, levels)
                others.append(log[at:at + WIDTH])
        steps.append((index % RUN, b"".join(others)))
        count, index = -(-count // RUN), index // RUN
    return steps


def fold(digest: bytes, steps: list[tuple[int, bytes]]) -> bytes:
    """The root that follows from a leaf and the steps of its proof."""
    for place, others in steps:
        cut = WIDTH * place
        digest = join_digests([others[:cut], digest, others[cut:]])
    return digest


def number_nodes(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``rank`` within its ``tree``, by ``order``, and the tree's size ``n``.

    The nodes are sorted over all tasks; only the number of nodes of each tree and task
    is added up, so a tree with any share of all nodes is numbered in parallel.
    """
    placed = keep(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("place", F.monotonically_increasing_id()), "manifest_order")
    task = F.shiftright("place", 33)
    counts = placed.groupBy("tree", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    starts = counts.select(
        "tree", "task", "first", F.sum("size").over(tree).alias("n"),
        (F.sum("size").over(tree.orderBy("task")) - F.col("size")).alias("start"))
    return (placed.withColumn("task", task).join(starts, ["tree", "task"])
            .withColumn("rank", F.col("start") + F.col("place") - F.col("first"))
            .select("tree", "rank", "n", "item", "digest"))


def build_block(key: tuple, rows: pa.Table) -> pa.Table:
    """One builder: its nodes' log, and the node it leaves for the next level."""
    rows = rows.sort_by("rank").combine_chunks()
    n = rows["n"][0].as_py()
    log = postorder_log(rows["digest"].to_pylist(), levels_of(n))
    items = rows["item"].combine_chunks()
    items = items if isinstance(items, pa.Array) else items.chunk(0)
    return pa.table({
        "tree": [key[0].as_py()], "rank": [key[1].as_py()], "n": [-(-n // RUN ** LEVELS)], "log": [b"".join(log)],
        "items": pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items), "digest": [log[-1]]})


def build_trees(nodes: DataFrame) -> list[DataFrame]:
    """Join all trees of numbered ``nodes`` to their roots; one table of logs for each pass of builders."""
    passes = []
    while True:
        item = nodes.schema["item"].dataType.simpleString()
        block = F.floor(F.col("rank") / F.lit(RUN ** LEVELS)).alias("block")
        built = keep(nodes.groupBy("tree", block).applyInArrow(build_block, BUILT.format(item=item)), "manifest_log")
        passes.append(built)
        if (built.agg(F.max("n")).first()[0] or 0) <= 1:
            return passes
        nodes = built.select("tree", "rank", "n", F.struct("rank").alias("item"), "digest")


def block_shape(log: bytes, items: list) -> tuple[int, int]:
    """Leaves and levels of a builder, from the length of its log."""
    leaves, nodes, levels = len(items), len(log) // WIDTH, 0
    total = width = leaves
    while total < nodes:
        width, levels = -(-width // RUN), levels + 1
        total += width
    return leaves, levels


def hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each builder's own proof, the proofs of the nodes it took in."""
    for batch in batches:
        fields = {name: batch.schema.field(name).type for name in ("tree", "subroot", "root", "steps")}
        schema = pa.schema({**fields, "item": batch.schema.field("items").type.value_type, "digest": pa.binary()})
        for row in batch.to_pylist():
            upper = [(step["place"], step["others"]) for step in row["steps"]]
            leaves, levels = block_shape(row["log"], row["items"])
            out = []
            for leaf, item in enumerate(row["items"]):
                at = WIDTH * position(0, leaf, leaves, levels)
                steps = proof_steps(row["log"], leaf, leaves, levels) + upper
                out.append({"tree": row["tree"], "subroot": row["subroot"], "root": row["root"], "item": item,
                            "steps": [{"place": place, "others": others} for place, others in steps],
                            "digest": row["log"][at:at + WIDTH]})
            yield pa.RecordBatch.from_pylist(out, schema=schema)


def check_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold every document's copy with its proof and compare the outcome with the root."""
    schema = pa.schema([("doc_id", pa.int64())] + [(name, pa.string()) for name in (
        "leaf", "subroot", "root", "proof_sha256", "folded_root")] + [("verified", pa.bool_())])
    for batch in batches:
        for row in batch.to_pylist():
            upper = [(step["place"], step["others"]) for step in row["steps"]]
            leaves, levels = block_shape(row["log"], row["items"])
            out = []
            for leaf, item in enumerate(row["items"]):
                at = WIDTH * position(0, leaf, leaves, levels)
                steps = proof_steps(row["log"], leaf, leaves, levels) + upper
                root = fold(item["copy"], steps)
                proof = hashlib.sha256(b"".join(others for _, others in steps).hex().encode()).hexdigest()
                out.append({"doc_id": item["doc_id"], "leaf": row["log"][at:at + WIDTH].hex(),
                            "subroot": row["subroot"].hex(), "root": row["root"].hex(), "proof_sha256": proof,
                            "folded_root": root.hex(), "verified": root == row["root"]})
            yield pa.RecordBatch.from_pylist(out, schema=schema)


def pass_down(passes: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Carry the proofs of the trees' roots down to the builders that took in the leaves."""
    for built in reversed(passes[1:]):
        proofs = with_proofs(built, proofs).mapInArrow(hand_down, HANDED.format(item="rank:long")).select(
            "tree", F.col("item.rank").alias("rank"), "subroot", "root", "steps")
    return with_proofs(passes[0], proofs)


def with_proofs(built: DataFrame, proofs: DataFrame) -> DataFrame:
    return built.select("tree", "rank", "log", "items").join(proofs, ["tree", "rank"]).drop("rank")


def verify_documents(docs: DataFrame, copy: dict[str, Column] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check a copy of every document against its root.

    ``copy`` gives the columns in which the copies at hand differ from the documents; without
    it every document is checked against itself.  Returns ``doc_id``, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256`` (of the siblings' digests, lowest level first), ``folded_root``
    and ``verified``.
    """
    copy = copy or {}
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # null is a source of its own
    leaf = fingerprint([F.col(c) for c in FIELDS])
    at_hand = fingerprint([copy.get(c, F.col(c)) for c in FIELDS])
    leaves = keep(docs.select(source.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                              leaf.alias("digest"), at_hand.alias("copy")), "manifest_leaves")
    nodes = number_nodes(leaves.select("tree", F.struct("doc_id", "copy").alias("item"), "digest"),
                         ["item.doc_id", "digest"])
    sources = build_trees(nodes)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.struct("tree").alias("item"), "digest")
    dataset = build_trees(number_nodes(subroots, ["item.tree"]))

    top = dataset[-1].select("tree", F.lit(0).cast("long").alias("rank"), F.lit(None).cast("binary").alias("subroot"),
                             F.col("digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("steps"))
    proofs = pass_down(dataset, top).mapInArrow(hand_down, HANDED.format(item="tree:string")).select(
        F.col("item.tree").alias("tree"), F.lit(0).cast("long").alias("rank"), F.col("digest").alias("subroot"),
        "root", "steps")
    return pass_down(sources, keep(proofs, "manifest_proofs")).mapInArrow(check_documents, CHECKED)
