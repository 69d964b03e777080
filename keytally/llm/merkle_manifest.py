"""A Merkle manifest of a documents table: one root digest that any document can be checked against.

Every row becomes a leaf digest.  The leaves of a source form a tree in doc_id order whose
nodes have up to three children; the sources' roots form one more tree above them.  The
manifest is content-addressed: it keeps, for every node, its children under the node's own
digest.  Records are stored by block, five levels in a row, so that building and reading
take one step per five levels, and a block is never larger than 243 leaves.

A proof is found by descent: from the root, the digits of the leaf's rank say which child
comes next, and the other children are what the proof needs.  Leaves of a block descend
together, so the path above it is looked up once.

Defined results for odd input: nulls in any column are digested as ``-`` (an empty text as
``0:``); rows without a source form a source of their own, the first; rows that repeat a
doc_id stand next to each other, ordered by digest; an empty table has an empty manifest
and no rows; columns other than the five digested ones are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.common import documents
from keytally.session import work_dir

#: What a leaf digests, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
BLOCK_LEVELS = 5
BLOCK_WIDTH = FANOUT ** BLOCK_LEVELS

BLOCK = ("tree string, size long, block long, height int, digest string, "
         "records map<string, array<string>>")
#: The siblings on one level, joined, on either side of the node that is proved.
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(text: Column | None = None) -> Column:
    """The digest of a row, with ``text`` in place of its own text where given."""
    columns = {name: F.col(name).cast("string") for name in FIELDS}
    if text is not None:
        columns["text"] = text
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-"))
                             for c in columns.values()]), 256)


def _tree() -> Column:
    """The source as a name that is never null; null comes first, the rest in byte order."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")


def ranked(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, in ``order``, and its ``size``.

    The sorted rows are written below ``path`` first, since ranges come from a sample and
    counting them again could cut them elsewhere.  What is joined to them is one row for
    each tree and part, so a tree that holds most rows is spread over many tasks.
    """
    (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id())
     .write.parquet(path))
    nodes = nodes.sparkSession.read.parquet(path)
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = nodes.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(whole).alias("size"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return nodes.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "row", "part", "shift")


def _height(size: int) -> int:
    """Levels of a block above ``size`` nodes of a tree."""
    height = 0
    while height < BLOCK_LEVELS and FANOUT ** height < size:
        height += 1
    return height


def hash_block(level: list[str], height: int) -> tuple[str, dict[str, list[str]]]:
    """The digest above the nodes of ``level``, and the children of every node up to it."""
    records = {}
    for _ in range(height):
        runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        level = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        records.update(zip(level, runs))
    return level[0], records


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.map_(pa.string(), pa.list_(pa.string()))
    for batch in batches:
        heights = [_height(size) for size in batch["size"].to_pylist()]
        tops = [hash_block(below.as_py(), h) for below, h in zip(batch["below"], heights)]
        yield pa.record_batch({
            "tree": batch["tree"], "size": batch["size"], "block": batch["block"],
            "height": pa.array(heights, pa.int32()), "digest": pa.array([digest for digest, _ in tops], pa.string()),
            "records": pa.array([list(records.items()) for _, records in tops], kind)})


def write_trees(nodes: DataFrame, path: str) -> int:
    """Write the blocks above ``nodes`` (tree, place, size, digest), lowest ones first, to
    folders ``path/0``, ``path/1``, ...; returns how many there are."""
    spark, band = nodes.sparkSession, 0
    while band == 0 or not nodes.isEmpty():
        below = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("below")
        (nodes.groupBy("tree", "size", F.expr(f"place div {BLOCK_WIDTH}").alias("block")).agg(below)
         .mapInArrow(_hash_blocks, BLOCK).write.parquet(f"{path}/{band}"))
        nodes = spark.read.parquet(f"{path}/{band}").filter(F.col("size") > BLOCK_WIDTH).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK_WIDTH).alias("size"), "digest")
        band += 1
    return band


def read_tops(spark: SparkSession, path: str, bands: int) -> DataFrame:
    """The root of each tree below ``path``."""
    tops = [spark.read.parquet(f"{path}/{band}").filter(F.col("size") <= BLOCK_WIDTH) for band in range(bands)]
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found.select("tree", "digest")


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            height, top = batch["height"][i].as_py(), batch["digest"][i].as_py()
            records, above = dict(batch["records"][i].as_py()), batch["above"][i].as_py()
            asked, digests, paths = batch["asked"][i].values, [], []
            for place in asked.field("place").to_pylist():
                digest, path = top, []
                for level in reversed(range(height)):
                    digit, children = place // FANOUT ** level % FANOUT, records[digest]
                    path.append({"left": "".join(children[:digit]), "right": "".join(children[digit + 1:])})
                    digest = children[digit]
                digests.append(digest)
                paths.append(path[::-1] + above)
            count, kind = len(digests), pa.struct([("left", pa.string()), ("right", pa.string())])
            yield pa.record_batch({
                "tree": pa.array([batch["tree"][i].as_py()] * count, pa.string()), "asked": asked,
                "digest": pa.array(digests, pa.string()), "subroot": pa.array([batch["subroot"][i].as_py()] * count, pa.string()),
                "path": pa.array(paths, pa.list_(kind))})


def find_paths(leaves: DataFrame, path: str, bands: int, above: DataFrame) -> DataFrame:
    """Per row of ``leaves`` (tree, place and any other columns, each place once), the
    siblings from the leaf up to the root, as ``path``, and its tree's own root, ``subroot``.

    ``above`` has the path above each tree.  Blocks are entered from the top band down; each
    is looked up under the digest that the block above it names.
    """
    spark, asked = leaves.sparkSession, [leaves]
    for _ in range(1, bands):
        asked.append(asked[-1].select("tree", F.expr(f"place div {BLOCK_WIDTH}").alias("place")).distinct())
    found = None
    for band in reversed(range(bands)):
        blocks = spark.read.parquet(f"{path}/{band}")
        entries = blocks.filter(F.col("size") <= BLOCK_WIDTH).join(above, "tree").select(
            "tree", "block", "digest", F.col("digest").alias("subroot"), F.col("path").alias("above"))
        if found is not None:
            entries = entries.unionByName(found.select(
                "tree", F.col("asked.place").alias("block"), "digest", "subroot", F.col("path").alias("above")))
        rows = asked[band]
        groups = rows.groupBy("tree", F.expr(f"place div {BLOCK_WIDTH}").alias("block")).agg(
            F.collect_list(F.struct(*[c for c in rows.columns if c != "tree"])).alias("asked"))
        kind = groups.schema["asked"].dataType.elementType.simpleString()
        found = (groups.join(entries, ["tree", "block"])
                 .join(blocks.select("tree", "block", "digest", "height", "records"), ["tree", "block", "digest"])
                 .mapInArrow(_descend, f"tree string, asked {kind}, digest string, subroot string, path {PATH}"))
    return found.select("asked.*", "subroot", "path")


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and its siblings lead to."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def write_manifest(docs: DataFrame, path: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Write the manifest of ``docs`` below ``path``; returns doc_id, leaf, subroot, root,
    and the path of siblings between leaf and root.

    ``extra`` columns are computed where the rows are read and carried along.
    """
    spark = docs.sparkSession
    leaves = docs.select(_tree(), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("digest"),
                         *[column.alias(name) for name, column in (extra or {}).items()])
    leaves = ranked(leaves, ["doc_id", "digest"], f"{path}/leaves")
    bands = write_trees(leaves, f"{path}/sources")
    subroots = read_tops(spark, f"{path}/sources", bands).select(
        F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    subroots = ranked(subroots, ["source_tree"], f"{path}/subroots")
    top_bands = write_trees(subroots, f"{path}/root")
    root = read_tops(spark, f"{path}/root", top_bands).first()  # one row, or none for an empty table
    ends = spark.range(1).select(F.lit("").alias("tree"), F.from_json(F.lit("[]"), PATH).alias("path"))
    above = find_paths(subroots.select("tree", "place", "source_tree"), f"{path}/root", top_bands, ends).select(
        F.col("source_tree").alias("tree"), "path")
    return (find_paths(leaves.drop("size"), f"{path}/sources", bands, above)
            .withColumn("root", F.lit(root["digest"] if root else None).cast("string"))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *(extra or {})))


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's proof, and whether it still holds for a copy of the table in which
    the line ends of every other document (by checksum of its id) were deleted."""
    deleted = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(deleted, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = write_manifest(documents(spark, base_dir), work_dir(spark, "manifest"), {"copy": leaf_digest(text)})
    siblings = F.concat_ws("", F.transform("path", lambda level: F.concat(level["left"], level["right"])))
    return proofs.withColumn("folded_root", fold_path(F.col("copy"), F.col("path"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
