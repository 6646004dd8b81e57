"""Exact similarity join of documents on the Jaccard index of their word shingles.

A document's set holds its distinct runs of five words (A-Z lower-cased, words
cut at white space); a text with fewer words is one run. Documents link when
their sets share at least 80 % of their union. No link is lost:

1. Documents with equal sets form one class, known by its least id.
2. Shingles are ordered from rare to common by a table of counts over the
   whole corpus (hashed to a fixed number of cells, so only the order, never
   the result, is approximate). Two linked sets must share shingles among the
   first fifth of each (of sets of equal size nearly half of these), so only
   sets that share enough of them are compared.
3. Partition: among the classes that share such a shingle, each is compared
   with the most typical one (whose shingles are the most common). Verified
   links give groups of similar documents.
4. Token-group matrix: for shingles that still lie in several groups, every
   block of a group keeps the union of its members' shingles. A document's
   overlap with that union bounds its overlap with any member; only blocks
   whose bound allows a link are opened, and their members compared exactly.

Pairs within a group are never listed, so thousands of copies cost no more
than their number. Null, empty and wordless texts have an empty set and no
links. Rows that repeat an id are one document with several texts, linked if
any of them is; rows without an id are returned without a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .components import connected_components
from .words import WHITE, Words, find_words, mix, slabs, window_keys

SHINGLE = 5
CELLS = 1 << 20          # of the table of counts
SLICES = 64              # parts in which the table is summed
BLOCK = 64               # members of a group whose shingles are united
BROADCAST_ROWS = 1_000_000


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all shingles, and where those of each text start (with the end appended)."""
    n = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(np.where(n < SHINGLE, n > 0, n - SHINGLE + 1))])
    keys = np.zeros(first[-1], np.uint64)
    keys[np.repeat(n >= SHINGLE, np.diff(first))] = window_keys(words, SHINGLE)[0]
    for size in range(1, SHINGLE):
        texts = np.flatnonzero(n == size)
        key = np.full(len(texts), size, np.uint64)
        for i in range(size):
            key = mix(key * np.uint64(31) + words.key[words.first[texts] + i])
        keys[first[texts]] = key
    return keys, first


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of each text."""
    keys, first = shingles(find_words(texts, WHITE, lower=True))
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.unique(keys[a:b])


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each cell occur, over all documents."""
    wide = CELLS // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in slabs(batch, "text"):
                keys = np.concatenate([*_sets(part["text"]), np.zeros(0, np.uint64)])
                np.add.at(table, (keys % np.uint64(CELLS)).astype(np.int64), 1)
        small = table.astype(np.uint16 if table.max() < 1 << 16 else np.int64)
        for i in range(SLICES):
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()),
                                              "counts": [small[i * wide:(i + 1) * wide].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
                kind = np.uint16 if len(part.as_buffer()) == 2 * wide else np.int64
                total[i] = total.get(i, 0) + np.frombuffer(part.as_buffer(), kind).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(list(total), pa.int32()),
                                          "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    kind = "slice int, counts binary"
    table = np.zeros(CELLS, np.int64)
    for row in docs.select("text").mapInArrow(count, kind).repartition(8, "slice").mapInArrow(add, kind).collect():
        table[row[0] * wide:(row[0] + 1) * wide] = np.frombuffer(row[1], np.int64)
    return table


def _profiles(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per row: doc_id, n, the set's fingerprint (a, b), how typical it is, and its first shingles, rare ones first."""
    level = np.minimum(counts * 1000 // max(1, int(counts.mean())), 65535).astype(np.uint16)
    levels = docs.sparkSession.sparkContext.broadcast(level)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text"):
                n, a, b, typical, first = [], [], [], [], []
                for keys in _sets(part["text"]):
                    common = levels.value[keys % np.uint64(CELLS)]
                    need = -(-4 * len(keys) // 5)
                    n.append(len(keys))
                    a.append(int(keys.sum(dtype=np.uint64)) - 2**63)
                    b.append(int(mix(keys ^ np.uint64(SHINGLE)).sum(dtype=np.uint64)) - 2**63)
                    typical.append(int(common.mean()) if len(keys) else 0)
                    first.append(keys[np.argsort(common, kind="stable")[:len(keys) - need + bool(need)]].view(np.int64))
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in first])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                     pa.array(typical, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*first, np.zeros(0, np.int64)])))],
                    names=["doc_id", "n", "a", "b", "typical", "first"])

    return docs.mapInArrow(profile, "doc_id bigint, n bigint, a bigint, b bigint, typical bigint, first array<bigint>")


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, to, tokens) of the documents named in ``ids`` (id, to): their sets, on their way to another's."""
    few = ids.count() <= BROADCAST_ROWS
    some = docs.join(F.broadcast(ids) if few else ids, F.col("doc_id") == F.col("id")).select("id", "to", "text")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text"):
                sets = [x.view(np.int64) for x in _sets(part["text"])]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["to"],
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)])))],
                    names=["id", "to", "tokens"])

    return some.mapInArrow(tokens, "id bigint, to bigint, tokens array<bigint>")


def _linked(sent: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough: ``sent`` (id, to, tokens) against the sets of ``to``."""
    both = sent.select(F.col("id").alias("a"), F.col("to").alias("b"), F.col("tokens").alias("x")) \
        .join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(9 * shared >= 4 * (F.size("x") + F.size("y"))).select("a", "b")


def _least_shared(n: Column, m: Column) -> Column:
    """45 times the first shingles that linked sets of these sizes have in common, at least.

    Linked sets share 4/9 of n + m. What comes after the first shingles of the
    set whose first ones end earlier is less than 4/5 of that set, so the other
    shared ones are among the first of both. Between two sizes it is never less
    than at both of them.
    """
    return 20 * (n + m) - 36 * F.greatest(n, m)


def link_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least id that links lead to."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = scratch_path(spark, "jaccard-join")
    rows = _profiles(docs, shingle_counts(docs))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    filled = rows.where("n > 0 and doc_id is not null")
    classes = filled.groupBy("a", "b", "n").agg(
        F.min("doc_id").alias("id"), F.any_value("typical").alias("typical"), F.any_value("first").alias("first"))
    # weight: how typical a class is, then its size; one number keeps the many postings small.
    postings = classes.select(F.explode("first").alias("token"), "id", F.expr("shiftleft(typical, 32) | n").alias("weight"))
    typical_first = Window.partitionBy("token").orderBy(F.desc("weight"), "id")
    size = F.col("weight").bitwiseAND((1 << 32) - 1)
    shared = postings.select(
        "token", "id", size.alias("n"), F.first(F.struct("id", size.alias("n"))).over(typical_first).alias("centre"),
        F.row_number().over(typical_first).alias("place"), F.lead("id").over(typical_first).alias("next")) \
        .where("place > 1 or next is not null").drop("place", "next")
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # A centre is counted only where it is the most typical; links missed for that are found between groups.
    pairs = shared.where("id != centre.id and 5 * least(n, centre.n) >= 4 * greatest(n, centre.n)").groupBy(F.col("id").alias("a"), "n", "centre").count() \
        .where(45 * F.col("count") >= _least_shared(F.col("n"), F.col("centre.n"))) \
        .groupBy("a").agg(F.max_by("centre.id", F.struct("count", "centre.id")).alias("b")).checkpoint()
    nowhere = F.lit(None).cast("long").alias("to")
    centres = pairs.select(F.col("b").alias("id"), nowhere).distinct()
    copies = filled.select("doc_id", "a", "b", "n").join(
        filled.groupBy("a", "b", "n").agg(F.min("doc_id").alias("id")), ["a", "b", "n"]) \
        .where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    links = _linked(_sets_of(docs, pairs.select(F.col("a").alias("id"), F.col("b").alias("to"))),
                    _sets_of(docs, centres)).checkpoint()
    groups = links
    for _ in range(2):  # a centre may itself belong to a more typical one
        further = links.select(F.col("a").alias("b"), F.col("b").alias("c"))
        groups = groups.join(further, "b", "left").select("a", F.coalesce("c", "b").alias("b"))
    groups = groups.checkpoint()
    links = links.union(_links_between(docs, shared, groups)).union(copies)
    groups = connected_components(links)
    return rows.select("doc_id", F.col("n").alias("n_shingles")).join(
        groups, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _links_between(docs: DataFrame, shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between different groups (a, centre b), found through their blocks' united shingles."""
    members = shared.select("token", "id", "n").join(groups, F.col("id") == F.col("a"), "left") \
        .select("token", "id", "n", F.coalesce("b", "id").alias("component"))
    of_token = Window.partitionBy("token")
    members = members.withColumn("low", F.min("component").over(of_token)).withColumn("high", F.max("component").over(of_token)) \
        .where("low < high").drop("low", "high").checkpoint()

    sizes = members.select("id", "component", "n").distinct()
    ranked = Window.partitionBy("component", F.floor(F.log2("n") * 4)).orderBy("n", "id")
    blocks = sizes.withColumn("block", F.struct(
        F.col("component"), F.floor(F.log2("n") * 4).alias("size"), F.floor((F.row_number().over(ranked) - 1) / BLOCK).alias("part")))
    members = members.join(blocks.select("id", "n", "block"), ["id", "n"])
    matrix = members.groupBy("token", "block").agg(F.min("n").alias("least_n"), F.max("n").alias("most_n"))
    asks = members.select("token", F.col("id").alias("ask"), F.col("component").alias("of"), F.col("n").alias("ask_n"))
    n = F.col("ask_n")
    bound = asks.join(matrix, "token") \
        .where("of > block.component and 5 * ask_n >= 4 * least_n and 5 * most_n >= 4 * ask_n") \
        .groupBy("ask", "ask_n", "block").agg(F.count("*").alias("k"), F.min("least_n").alias("least_n"), F.max("most_n").alias("most_n")) \
        .where(45 * F.col("k") >= F.least(_least_shared(n, F.col("least_n")), _least_shared(n, F.col("most_n")))) \
        .drop("k", "most_n").checkpoint()

    inside = blocks.join(bound.select("block").distinct(), "block")
    ids = bound.select(F.col("ask").alias("id")).union(inside.select("id")).distinct() \
        .withColumn("to", F.lit(None).cast("long")).checkpoint()
    sets = _sets_of(docs, ids).checkpoint()
    unions = inside.join(sets, "id").groupBy("block").agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("union"))
    opened = bound.join(sets.select(F.col("id").alias("ask"), "tokens"), "ask").join(unions, "block") \
        .where(9 * F.size(F.array_intersect("tokens", "union")) >= 4 * (F.col("ask_n") + F.col("least_n"))) \
        .select("ask", "ask_n", "block")
    pairs = opened.join(inside, "block").where("5 * least(n, ask_n) >= 4 * greatest(n, ask_n)") \
        .select(F.col("ask"), F.col("id").alias("to")).distinct()
    return _linked(pairs.join(sets.select(F.col("id").alias("ask"), "tokens"), "ask").withColumnRenamed("ask", "id"), sets)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the least id, all columns as they were.

    Of rows that repeat that id one stays, with the greatest text. Rows without an id stay.
    """
    ids = link_documents(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("gone"), F.count("*").alias("n")).where("gone or n > 1").checkpoint()
    few = ids.count() <= BROADCAST_ROWS
    some, repeated = (F.broadcast(x) if few else x for x in (ids.select("doc_id"), ids.where("not gone").select("doc_id")))
    once = docs.join(some, "doc_id", "left_anti").select(docs.columns)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    first = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max_by(row, F.struct("text")).alias("row"))
    return once.union(first.select("row.*"))
