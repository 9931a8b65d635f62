"""Near-duplicate texts: MinHash with tensored banding, verified on full shingle sets.

Texts whose shingle sets are equal are one node. A node has two small collections of hash
keys, each key made of a few minhashes. Joining every key of the first collection with every
key of the second gives the keys of many hash tables for the minhashes of few: 12 and 12 keys
of 4 minhashes serve 144 tables of 8. Nodes that meet in a table fall into one candidate
cluster, and inside it every link is confirmed by the overlap of the whole sets.

No pairs are listed. A cluster is searched with an index of the rarest shingles, which finds
every pair over the threshold, and pairs already connected are skipped. A cluster too large
for one task is cut into blocks. Each is searched together with the first block, and only
parts that this leaves apart are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .connected import components
from .shared_tables import read_documents, stored
from .text_bytes import LOWER, mix, parts, shingle_hashes, word_hashes, words

WIDTH = 5                # words in a shingle
KEYS, ROWS = 12, 4       # keys per collection, minhashes per key
_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, 2 * KEYS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as lower case."""
    for _, data, offsets in parts(texts):
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        hashes, cuts = shingle_hashes(word_hashes(data, starts, ends), first, WIDTH)
        for a, b in zip(cuts, cuts[1:]):
            yield np.unique(hashes[a:b])


def signatures(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): size and fingerprint of its shingle set, and both key collections."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, left, right, keys = [], [], [], []
            for _, data, offsets in parts(batch["text"]):
                sets = list(shingle_sets(pa.LargeStringArray.from_buffers(
                    len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes()))))
                n = np.array([len(s) for s in sets])
                full = n > 0
                own = np.zeros((len(sets), 2 * KEYS), np.uint64)
                prints = np.zeros((len(sets), 2), np.uint64)
                if full.any():
                    values = np.concatenate(sets)
                    begins = np.concatenate([[0], np.cumsum(n[full])[:-1]])
                    for k in range(2 * KEYS):
                        for m in _MULTIPLIERS[k * ROWS:(k + 1) * ROWS]:
                            own[full, k] = mix(own[full, k] + np.minimum.reduceat(values * m, begins) + np.uint64(k))
                    for k, salt in enumerate((0x243F6A8885A308D3, 0x13198A2E03707344)):
                        prints[full, k] = np.add.reduceat(mix(values ^ np.uint64(salt)), begins)
                sizes.append(n)
                left.append(prints[:, 0])
                right.append(prints[:, 1])
                keys.append(own)
            n = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            own = (np.concatenate(keys) if keys else np.zeros((0, 2 * KEYS), np.uint64)).view(np.int64)
            column = lambda x: pa.array(np.concatenate(x).view(np.int64) if x else np.zeros(0, np.int64))
            lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * KEYS, pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n.astype(np.int64)), column(left), column(right), lists(own[:, :KEYS]), lists(own[:, KEYS:])],
                ["doc_id", "n_shingles", "print1", "print2", "keys1", "keys2"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, print1 long, print2 long, keys1 array<long>, keys2 array<long>")


def candidate_clusters(nodes: DataFrame) -> DataFrame:
    """(node, component): nodes (node, keys1, keys2) that share a table key, directly or through others."""
    keys = nodes.select("node", F.explode(F.expr(
        "concat(transform(keys1, k -> struct(1 as side, k)), transform(keys2, k -> struct(2 as side, k)))")).alias("x")).select("node", "x.*")
    shared = keys.groupBy("side", "k").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = keys.join(shared, ["side", "k"])
    # At most KEYS entries on either side of a node.
    pairs = (met.groupBy("node").agg(F.collect_set(F.expr("if(side = 1, k, null)")).alias("left"),
                                     F.collect_set(F.expr("if(side = 2, k, null)")).alias("right"))
             .select("node", F.explode("left").alias("l"), "right").select("node", "l", F.explode("right").alias("r"))
             .select("node", F.xxhash64("l", "r").alias("table_key")))
    pairs = stored(pairs, "table-keys")
    leads = pairs.groupBy("table_key").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return components(pairs.join(leads, "table_key").select("a", F.col("node").alias("b")).where("a != b").distinct())


def linked_groups(sets: list[np.ndarray], percent: int, label: np.ndarray, block: np.ndarray) -> np.ndarray:
    """A label per set, equal for sets connected by links of at least ``percent`` similarity.

    Two sets over the threshold share one of their rarest elements; those are indexed. Sets
    with equal ``label`` are connected already. Each label is the position of one of its sets.
    Links inside a block are not searched where there are several blocks.
    """
    label = label.copy()
    across = (block != block[0]).any()
    sizes = np.array([len(s) for s in sets])
    values, ids, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    own = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
    heads = []
    for s in own:
        head = s[np.lexsort((s, seen[s]))[:len(s) - -(-len(s) * percent // 100) + 1]]
        heads.append(head[seen[head] > 1])
    at = np.concatenate(heads)
    who = np.repeat(np.arange(len(sets)), [len(h) for h in heads])
    order = np.argsort(at, kind="stable")
    at, who = at[order], who[order]
    mark = np.zeros(len(values), bool)
    for i, head in enumerate(heads):
        if not len(head):
            continue
        begin, end = np.searchsorted(at, head), np.searchsorted(at, head, "right")
        near = np.unique(np.concatenate([who[a:b] for a, b in zip(begin, end)]))
        near = near[(near < i) & (label[near] != label[i])]
        near = near[100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])]
        if across:
            near = near[block[near] != block[i]]
        if not len(near):
            continue
        mark[own[i]] = True
        for j in near:
            if label[j] != label[i]:
                common = int(np.count_nonzero(mark[own[j]]))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    label[label == label[j]] = label[i]
        mark[own[i]] = False
    return label


def confirmed_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what true links connect among the members of each task and cluster.

    ``members`` has node, cluster, task, block and part, the component known so far.
    """
    # Members grow with the corpus: the join is planned as a shuffle at every size.
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(
        members.select("node", "cluster", "task", "block", "part").hint("merge"), "node")

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets = list(shingle_sets(group["text"]))
        cluster, node, part, block = (group[c].to_numpy() for c in ("cluster", "node", "part", "block"))
        order = np.argsort(cluster, kind="stable")
        links = []
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            rows = rows[[len(sets[i]) > 0 for i in rows]]
            if len(rows) > 1:
                _, first, back = np.unique(part[rows], return_index=True, return_inverse=True)
                label = linked_groups([sets[i] for i in rows], percent, first[back], block[rows])
                links.append(np.stack([node[rows[label]], node[rows]], axis=1))
        found = np.concatenate(links) if links else np.zeros((0, 2), np.int64)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return texts.groupBy("task").applyInArrow(search, "a long, b long").where("a != b")


def _spread(rows: Column) -> Column:
    """The number of a node's block, with ``rows`` blocks to choose from."""
    return F.pmod(F.xxhash64("node"), rows)


def connected_nodes(docs: DataFrame, clusters: DataFrame, percent: int, task_rows: int) -> DataFrame:
    """(node, component) for the nodes of ``clusters`` that true links connect.

    Small clusters share tasks. A cluster over ``task_rows`` is cut into blocks, and each is
    searched together with the first one, which connects a group of close copies at a cost in
    proportion to its size. Only parts still apart are then searched against each other.
    """
    clusters = clusters.withColumnRenamed("component", "cluster")
    sized = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / task_rows).alias("blocks"))
    tasks = max(1, clusters.count() // task_rows)
    members = clusters.join(sized, "cluster").withColumn("own", _spread(F.col("blocks")))
    everywhere = (F.col("own") == 0) & (F.col("blocks") > 1)
    first = (members.withColumn("with", F.explode(F.when(everywhere, F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array("own"))))
             .withColumn("task", F.when(F.col("blocks") == 1, F.concat(F.lit("s"), F.pmod(F.xxhash64("cluster"), F.lit(tasks))))
                         .otherwise(F.concat_ws("-", "cluster", "with")))
             .withColumns({"part": F.col("node"), "block": F.lit(0).cast("long")}))
    found = stored(components(confirmed_links(docs, first, percent)), "linked-texts")

    large = members.where("blocks > 1").select("cluster", "node")
    parts = stored(large.join(found, "node", "left").select("cluster", "node", F.coalesce("component", "node").alias("part")), "parts")
    # A part that fills a block has blocks of its own; the others of a cluster share theirs.
    sizes = (parts.groupBy("cluster", "part").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("home", F.when(F.col("n") >= task_rows, F.col("part").cast("string")).otherwise("shared")))
    homes = sizes.groupBy("cluster", "home").agg(F.ceil(F.sum("n") / task_rows).alias("blocks"))
    placed = (parts.join(sizes.drop("n"), ["cluster", "part"]).join(homes, ["cluster", "home"])
              .withColumn("block", F.xxhash64("home", _spread(F.col("blocks")))))
    others = (homes.select("cluster", F.col("home").alias("other_home"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("k"))
              .select("cluster", "other_home", F.xxhash64("other_home", "k").alias("other")))
    apart = (placed.join(others, "cluster").where("home = 'shared' or home != other_home")
             .withColumn("task", F.concat_ws("/", "cluster", F.least("block", "other"), F.greatest("block", "other"))))
    more = stored(confirmed_links(docs, apart, percent), "links-between-parts")
    if more.isEmpty():
        return found
    return components(found.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(more))


def mark_near_duplicates(docs: DataFrame, percent: int = 85, task_rows: int = 2000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of five-word shingles overlap by at least
    ``percent`` of their union; a component is all that links connect, and its least doc_id
    is kept. A text with fewer than five words is one shingle. Null and empty texts have
    none and stay alone, as do rows with a null doc_id, whose component_id is null. Rows that
    repeat a doc_id belong together. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(signatures(docs), "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "print1", "print2"]
    equal = known.groupBy(*same).agg(F.min("doc_id").alias("node"))
    nodes = (known.withColumnRenamed("doc_id", "node").join(equal, [*same, "node"])
             .select("node", "keys1", "keys2"))
    clusters = stored(candidate_clusters(nodes), "clusters")
    found = connected_nodes(docs, clusters, percent, task_rows)
    groups = equal.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return (signed.join(groups, same, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))).alias("kept")))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept.

    Near duplicates share at least ``percent`` of their shingles. Rows that repeat a doc_id
    stay or go together; rows with a null doc_id stay.
    """
    gone = mark_near_duplicates(docs, percent).where(~F.col("kept")).select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone.hint("merge"), F.col("doc_id") == F.col("gone_id"), "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group that stays."""
    return mark_near_duplicates(read_documents(spark, data_dir))
