"""Near-duplicate documents by set sketches, candidate bands and exact checks.

1. Each document becomes its set of word shingles and a sketch: registers that
   hold exponentially spaced, truncated minima of the set's hashes.  Registers
   of a union are the larger registers of its parts, and two sets share a
   register with a probability close to their Jaccard similarity.
2. Equal sets collapse to one node.  Bands of registers put similar nodes into
   the same bucket; every node meets the leaders of its buckets.
3. The registers and set sizes of a pair give a joint likelihood of its
   similarity.  Pairs that cannot reach the threshold are dropped, the others
   are confirmed on their full sets.
4. Links form components.  Candidates that would join different components are then
   confirmed too, among them all pairs of the members of small buckets.
5. In a large bucket that still holds several components, every member outside the
   largest one is compared with all others on full sets.  This runs in blocks of bounded
   size and returns only the links that join components, so a large group of near
   copies makes neither all pairs nor one large task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.components import connected_components
from creatorlens.llm.words import mix, span_hashes, utf8, word_bounds
from creatorlens.session import materialize, materialize_result, ship_package

#: Bands and registers in each: a pair at similarity 0.8 shares no band once in 16,000 times.
BANDS, BAND_SIZE = 32, 6
REGISTERS = BANDS * BAND_SIZE
#: Sketch parameters: spacing of the register scale, rate of its exponential variable, largest value.
SPACING, RATE, LARGEST = 1.001, 20.0, 2**16 - 1
#: A pair is dropped when its best similarity is this many times more likely than the threshold (twice the log).  That
#: loses about one pair in 25 million at similarity 0.8, far fewer than share no band.
CERTAIN = 28.0
#: Up to so many ids (16 bytes each) are broadcast to pick their documents; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
#: Buckets of so many nodes compare all their members with each other.
SMALL_BUCKET = 8
#: Shingles on either side of a block in which members of a large bucket are compared.
BLOCK_SHINGLES = 2**18
#: Bytes of text whose words are hashed at a time.
TEXT_BYTES = 2**21

_MULTIPLIERS = np.random.default_rng(77).integers(0, 2**64, REGISTERS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles; a text of fewer
    words is one shingle, one without words has none.

    Texts are read in runs of about ``TEXT_BYTES``, so that positions and hashes
    of single words, many times the size of the text, are held for one run only."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1
    return [s for a, b in zip([0, *cuts], [*cuts, len(texts)]) for s in _shingle_sets(texts.slice(a, b - a), words)]


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets)
    hashes = span_hashes(data, starts, ends)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        run = hashes[a:b]
        size = min(words, len(run))
        if size:
            total = np.full(len(run) - size + 1, size, np.uint64)
            for i in range(size):
                total = total * np.uint64(0x9E3779B97F4A7C15) + run[i:len(run) - size + 1 + i]
            run = np.unique(mix(total))
        sets.append(run)
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each set, one row of 16-bit registers each."""
    least = np.full((len(sets), REGISTERS), 2**64 - 1, np.uint64)
    for row, items in zip(least, sets):
        for at in range(0, len(items), 4096):
            part = items[at:at + 4096]
            for j in range(0, REGISTERS, 16):
                low = (part[None, :] * _MULTIPLIERS[j:j + 16, None]).min(axis=1)
                np.minimum(row[j:j + 16], low, out=row[j:j + 16])
    share = (least.astype(np.float64) + 1) / 2.0**64
    with np.errstate(divide="ignore"):
        value = 1 - np.log(-np.log1p(-np.minimum(share, 1 - 2.0**-53)) / RATE) / np.log(SPACING)
    return np.clip(np.floor(value), 0, LARGEST).astype(np.uint16)


def possible(size_a, size_b, regs_a, regs_b, threshold: float) -> np.ndarray:
    """Whether each pair's similarity may reach the threshold, by the joint
    likelihood of its registers given both set sizes."""
    total = size_a + size_b
    u, v = size_a / total, size_b / total
    more, less = (regs_a > regs_b).sum(1), (regs_a < regs_b).sum(1)
    same = REGISTERS - more - less

    def log_likelihood(j):
        up, down = (-np.log1p(-np.clip(x, 1e-9, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)
                    for x in (u - v * j, v - u * j))
        return more * np.log(up) + less * np.log(down) + same * np.log(np.maximum(1 - up - down, 1e-9))

    top = np.minimum(u / v, v / u)
    at = log_likelihood(np.minimum(threshold, top))
    best = np.max([log_likelihood(top * s) for s in np.linspace(0, threshold, 40)], axis=0)
    return (top >= threshold - 1e-12) & (2 * (best - at) <= CERTAIN)


def _sketches(words: int, id_type: pa.DataType):
    def run(batches):
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").cast(id_type), batch.column("text_hash"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([r.tobytes() for r in registers(sets)], pa.binary()),
            ], ["id", "text_hash", "size", "set_key", "registers"])
    return run


def _full_sets(words: int):
    def run(batches):
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words)
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            fits = [i for i, (k, own) in enumerate(zip(keys, batch.column("set_key").to_pylist())) if k == own]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name).take(pa.array(fits, pa.int64())) for name in ("node", "in_a", "in_b")),
                pa.array([sets[i].tobytes() for i in fits], pa.binary()),
            ], ["node", "in_a", "in_b", "items"])
    return run


def _keep_possible(threshold: float):
    def run(frames):
        for frame in frames:
            for at in range(0, len(frame), 20_000):
                part = frame.iloc[at:at + 20_000]
                regs = [np.frombuffer(b"".join(part[c]), np.uint16).reshape(-1, REGISTERS) for c in ("regs_a", "regs_b")]
                fits = possible(part["size_a"].to_numpy(float), part["size_b"].to_numpy(float), *regs, threshold)
                same = (regs[0] == regs[1]).mean(1)
                yield pd.DataFrame({"a": part["a"], "b": part["b"], "copies": part["copies"], "near": same})[fits]
    return run


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _confirm(percent: int):
    def run(frames):
        for frame in frames:
            fits = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                    for x, y in zip(frame["items_a"], frame["items_b"])]
            yield frame.loc[np.array(fits, bool), ["a", "b"]]
    return run


def _bridges(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        """Links that join the components of a block.  Every asking row is compared
        with all rows that are not in its component yet."""
        sizes = block["items"].str.len().to_numpy() // 8
        items = np.unique(np.frombuffer(b"".join(block["items"]), np.uint64), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        nodes, roots = block["node"].to_numpy(), block["root"].to_numpy().copy()
        own, found = np.zeros(items.max() + 1, np.int32), []
        for row in np.flatnonzero(block["asks"]):
            mine = items[starts[row]:starts[row] + sizes[row]]
            own[mine] = 1
            both = np.add.reduceat(own[items], starts)
            own[mine] = 0
            near = (100 * both >= percent * (sizes[row] + sizes - both)) & (roots != roots[row])
            for root, other in zip(*np.unique(roots[near], return_index=True)):
                found.append((nodes[row], nodes[near][other]))
                roots[roots == root] = roots[row]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


class _Nodes:
    """The distinct shingle sets of a table and the tests between them."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, words: int, percent: int):
        self.docs, self.nodes, self.words, self.percent = docs, nodes, words, percent

    def buckets(self) -> DataFrame:
        bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
            i, F.substring("registers", i * (2 * BAND_SIZE) + 1, F.lit(2 * BAND_SIZE))))
        return self.nodes.select("node", "size", "copies", F.explode(bands).alias("bucket"))

    def possible(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that their sketches don't rule out."""
        for side in "ab":
            pairs = pairs.join(self.nodes.select(
                F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                F.col("registers").alias(f"regs_{side}"),
                *([F.col("copies")] if side == "b" else [])), side)
        return pairs.select("a", "b", "copies", "size_a", "size_b", "regs_a", "regs_b").mapInPandas(
            _keep_possible(self.percent / 100), "a long, b long, copies long, near double")

    def sets(self, wanted: DataFrame) -> DataFrame:
        """The full shingle sets (node, in_a, in_b, items) of the wanted (node, in_a, in_b), from their documents."""
        wanted = wanted.groupBy("node").agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
        used = materialize(wanted.join(self.nodes.select("node", "id", "set_key"), "node"), "compared")
        if used.count() <= BROADCAST_IDS:
            used = F.broadcast(used)
        texts = self.docs.join(used, self.docs["id"].eqNullSafe(used["id"])).select("node", "in_a", "in_b", "set_key", "text")
        return materialize(texts.mapInArrow(_full_sets(self.words), "node long, in_a boolean, in_b boolean, items binary")
                           .dropDuplicates(["node"]), "sets")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets reach the threshold."""
        ends = F.array(*(F.struct(F.col(side).alias("node"), F.lit(side == "a").alias("in_a"), F.lit(side == "b").alias("in_b"))
                         for side in "ab"))
        sets = self.sets(pairs.select(F.inline(ends)))
        for side in "ab":
            pairs = pairs.join(sets.where(f"in_{side}").select(F.col("node").alias(side), F.col("items").alias(f"items_{side}")), side)
        return pairs.select("a", "b", "items_a", "items_b").mapInPandas(_confirm(self.percent), "a long, b long")

    def bridges(self, members: DataFrame) -> DataFrame:
        """Links between the components of each bucket, from its members (bucket, node, root, size).

        The largest component of a bucket is its core.  Core and others are dealt into
        parts of bounded size; each part of the others meets every part of both."""
        load = members.groupBy("bucket", "root").agg(F.sum(F.col("size") + 16).alias("load"))
        parts = load.groupBy("bucket").agg(
            F.max(F.struct("load", "root")).alias("core"), F.sum("load").alias("all"), F.count("*").alias("roots"),
        ).where("roots > 1").select(
            "bucket", F.col("core.root").alias("core"),
            F.ceil(F.col("core.load") / BLOCK_SHINGLES).alias("cores"),
            F.ceil((F.col("all") - F.col("core.load")) / BLOCK_SHINGLES).alias("others"))
        dealt = members.join(parts, "bucket").withColumn("in_core", F.col("root") == F.col("core")).withColumn(
            "part", F.pmod(F.xxhash64("node", "bucket"), F.when(F.col("in_core"), F.col("cores")).otherwise(F.col("others"))))

        def place(part, other, asks):
            return F.struct(part.alias("part"), other.alias("other"), asks.alias("asks"))

        core_parts, other_parts = (F.sequence(F.lit(0).cast("long"), F.col(n) - 1) for n in ("cores", "others"))
        mine = F.col("part")
        blocks = F.when(F.col("in_core"), F.transform(other_parts, lambda i: place(i, mine, F.lit(False)))).otherwise(F.concat(
            F.transform(core_parts, lambda i: place(mine, i, F.lit(True))),
            F.transform(F.filter(other_parts, lambda i: i != mine),
                        lambda i: place(F.least(i, mine), F.col("cores") + F.greatest(i, mine), mine < i))))
        dealt = materialize(dealt.select("bucket", "node", "root", F.explode(blocks).alias("at")).select(
            "bucket", "node", "root", "at.*"), "blocks")
        return (dealt.join(self.sets(dealt.select("node", F.lit(True).alias("in_a"), F.lit(True).alias("in_b"))).select("node", "items"), "node").groupBy("bucket", "part", "other")
                .applyInPandas(_bridges(self.percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """One row a document: id, text_hash, size of its shingle set, component
    (the smallest id reachable over links) and copies (rows of the same id and
    text).  Documents are linked when 100 * |common shingles| is at least
    ``percent`` * |all shingles|.

    Texts without words, null texts among them, are linked with nothing.  Rows
    that repeat an id are judged by their own text.  Null ids take part; a
    component of null ids only has a null id.  Other columns are ignored."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = pa.string() if dict(docs.dtypes)["id"] == "string" else pa.int64()
    sketched = materialize(docs.select("id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _sketches(words, id_type),
        f"id {dict(docs.dtypes)['id']}, text_hash long, size long, set_key binary, registers binary"), "sketches")
    nodes = materialize(
        sketched.where("size > 0").groupBy("set_key")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"),
             F.first("registers").alias("registers"))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")
    graph = _Nodes(docs, nodes, words, percent)

    buckets = graph.buckets()
    leaders = buckets.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.max(F.struct("copies", -F.col("node"))).alias("most"),
        F.min(F.struct(F.xxhash64("node", "bucket").alias("order"), "node")).alias("any"),
        F.max(F.struct(F.xxhash64("node", "bucket").alias("order"), "node")).alias("other")).where("members > 1")
    leaders = materialize(leaders.select(
        "bucket", "members", (-F.col("most.col2")).alias("most"), F.col("any.node").alias("any"), F.col("other.node").alias("other")), "leaders")
    first = materialize(graph.possible(
        buckets.join(leaders, "bucket")
        .select(F.col("node").alias("a"), F.explode(F.array("most", "any", "other")).alias("b"))
        .where("a <> b").distinct()), "candidates")
    best = Window.partitionBy("a").orderBy((F.col("near") < percent / 100 + 0.05), F.desc("copies"), "b")
    tried = first.withColumn("n", F.row_number().over(best)).where("n = 1").select("a", "b")
    links = materialize_result(docs.sparkSession, lambda: graph.links(tried), "confirmed")
    roots = connected_components(links, "a", "b")

    rooted = nodes.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    rooted = materialize(rooted, "roots")
    ends = [rooted.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab"]
    rest = (first.select("a", "b").join(tried, ["a", "b"], "left_anti")
            .join(ends[0], "a").join(ends[1], "b").where("root_a <> root_b").select("a", "b"))
    small = materialize(buckets.join(leaders.where(F.col("members").between(3, SMALL_BUCKET)).select("bucket"), "bucket")
                        .join(rooted, "node"), "small_buckets")
    x, y = small.alias("x"), small.alias("y")
    mates = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") < F.col("y.root"))).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    known = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    mates = graph.possible(mates.join(known, ["a", "b"], "left_anti")).select("a", "b")
    large = buckets.join(leaders.where(F.col("members") > SMALL_BUCKET).select("bucket"), "bucket").join(rooted, "node")
    late = materialize_result(docs.sparkSession, lambda: graph.links(materialize(rest.union(mates), "late_candidates")), "late").union(
        materialize_result(docs.sparkSession, lambda: graph.bridges(
            materialize(large.select("bucket", "node", "root", "size"), "large_buckets")), "bridges"))
    if late.take(1):
        joined = late.join(ends[0], "a").join(ends[1], "b").select("root_a", "root_b")
        merged = connected_components(joined, "root_a", "root_b").toDF("root", "top")
        rooted = rooted.join(merged, "root", "left").select("node", F.coalesce("top", "root").alias("root"))

    named = nodes.select("node", "set_key", "id").join(rooted, "node")
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    named = named.join(smallest, "root").select("set_key", "component")
    return (sketched.select("id", "text_hash", "size", "set_key").join(named, "set_key", "left")
            .select(F.col("id").alias(id_col), "text_hash", "size",
                    F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component")).alias("component")))


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the
    smallest id stays (of several rows with that id, the one whose text has the
    smallest hash, once).  Documents without words all stay."""
    named = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # no name can clash with those below
    key, text = (f"c{docs.columns.index(c)}" for c in (id_col, text_col))

    def extra_rows() -> DataFrame:
        found = near_duplicates(named, key, text, words, percent).where("size > 0")
        groups = materialize(
            found.groupBy("component").agg(F.min(F.struct(key, "text_hash")).alias("first"), F.count("*").alias("rows"))
            .where("rows > 1"), "groups")
        members = found.join(groups, found["component"].eqNullSafe(groups["component"])).select(
            F.col(key).alias("id"), "text_hash",
            (F.col(key).eqNullSafe(F.col(f"first.{key}")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("stays"))
        return members.groupBy("id", "text_hash").agg(F.max("stays").alias("stays"), F.count("*").alias("rows"))

    extra = materialize_result(docs.sparkSession, extra_rows, "dropped")
    same = F.col(key).eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_hash"))
    single = named.join(extra.where("not stays or rows > 1"), same, "left_anti")
    repeated = named.join(extra.where("stays and rows > 1"), same, "left_semi").dropDuplicates([key, text])
    return single.union(repeated).toDF(*docs.columns)
