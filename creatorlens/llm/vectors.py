"""Nearest vectors by inner product: exactly, over quantised cells, and
approximately, along shifted Hilbert curves.

Vectors travel as blocks, a few thousand to a row, so that a task compares blocks
with matrix products.  Of equal vectors only the smallest ids can be among the
nearest, so all but a few copies leave before anything is compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.hilbert import hilbert_keys
from creatorlens.session import materialize, ship_package

BLOCK_ROWS = 2048
#: Curves, the projected dimensions that each orders, and bits for each dimension.
CURVES, CURVE_DIMENSIONS, CURVE_BITS = 8, 8, 7
#: Queries compared with all vectors to choose how far along the curves to look, and the share of their
#: nearest vectors that this must reach.
FIT_QUERIES, FIT_RECALL = 256, 0.95


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector as doubles), one row an id.  Rows without id, and null or empty
    vectors or ones with null or non-finite components take no part; of several
    vectors under one id the smallest counts."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite) \
        .groupBy(F.col(id_col).alias("id")).agg(F.min(F.col(vector_col).cast("array<double>")).alias("vector"))


def first_copies(vectors: DataFrame, most: int) -> DataFrame:
    """The ``most`` smallest ids of each group of equal vectors."""
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return vectors.withColumn("_copy", copy).where(F.col("_copy") <= most).drop("_copy")


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def _blocks(rows: int, encode=None):
    """Pack rows, in their order, into blocks of at most ``rows``."""
    def run(frames):
        from pyspark import TaskContext

        task, number = TaskContext.get().partitionId(), 0
        held: dict = {}

        def packed(key, parts):
            nonlocal number
            number += 1
            ids, data = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            return pd.DataFrame({"curve": [key[0]], "width": [key[1]], "place": [(task << 32) + number],
                                 "ids": [ids.astype(np.int64).tobytes()], "data": [data.tobytes()]})

        for frame in frames:
            widths = frame["vector"].map(len)
            curves = frame["curve"] if "curve" in frame else pd.Series(0, index=frame.index)
            for key, group in frame.groupby([curves, widths]):
                data = _matrix(group["vector"])
                data = encode(data) if encode else data
                for at in range(0, len(group), rows):
                    parts = held.setdefault(key, [])
                    parts.append((group["id"].to_numpy()[at:at + rows], data[at:at + rows]))
                    if sum(len(p[0]) for p in parts) >= rows:
                        yield packed(key, held.pop(key))
        for key, parts in held.items():
            yield packed(key, parts)
    return run


_BLOCK = "curve int, width int, place long, ids binary, data binary"


def _read(ids: bytes, data: bytes, width: int, kind=np.float64) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(data, kind).reshape(-1, width)


# Exact search ---------------------------------------------------------------

def _scan_cells(k: int, low: np.ndarray, step: np.ndarray):
    """Candidates of each query: cells whose upper bound reaches the k-th lower bound."""
    def run(frames):
        best: dict[int, tuple] = {}
        for frame in frames:
            for row in frame.itertuples():
                own, query = _read(row.q_ids, row.q_data, row.width)
                ids, cells = _read(row.ids, row.data, row.width, np.uint8)
                corner = low[:row.width] + cells * step[:row.width]
                base = query @ corner.T
                base[own[:, None] == ids[None, :]] = -np.inf
                gap = np.abs(query) @ step[:row.width]
                for i, q in enumerate(own):
                    names, scores = ids, base[i]
                    if len(ids) > k:
                        keep = scores >= np.partition(scores, -k)[-k] - gap[i] * (1 + 1e-9)
                        names, scores = ids[keep], scores[keep]
                    if q in best:
                        names, scores = np.append(best[q][0], names), np.append(best[q][1], scores)
                        if len(names) > k:
                            keep = scores >= np.partition(scores, -k)[-k] - gap[i] * (1 + 1e-9)
                            names, scores = names[keep], scores[keep]
                    keep = scores > -np.inf
                    best[q] = names[keep], scores[keep], np.maximum(query[i], 0) @ step[:row.width]
        if best:
            yield pd.DataFrame({"query_id": np.repeat(list(best), [len(b[0]) for b in best.values()]),
                                "id": np.concatenate([b[0] for b in best.values()]),
                                "base": np.concatenate([b[1] for b in best.values()]),
                                "most": np.concatenate([b[1] + b[2] * (1 + 1e-9) + 1e-6 for b in best.values()])})
    return run


def _exact(frames):
    for frame in frames:
        if len(frame):
            score = [int(np.dot(np.asarray(a, np.float64).astype(np.int64), np.asarray(b, np.float64).astype(np.int64)))
                     for a, b in zip(frame["query"], frame["vector"])]
            yield pd.DataFrame({"query_id": frame["query_id"], "id": frame["id"], "score": score})


def nearest_exact(vectors: DataFrame, every: int, k: int, scale: float = 256.0,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest integer inner products of each query with all other rows:
    query_id, rank, the row's id and score; ties go to smaller ids.

    Components are floor(scale * x).  Every row is scanned as one byte a component;
    exact vectors are read only for rows that the cells' bounds leave open, the k
    most promising first, then those that may still beat them.  Queries are the rows
    whose id is divisible by ``every``.  See ``usable_vectors`` for rows without a part."""
    ship_package(vectors.sparkSession)
    whole = usable_vectors(vectors, id_col, vector_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    whole = materialize(whole, "vectors")
    few = materialize(first_copies(whole, k + 1), "distinct_vectors")
    width = few.agg(F.max(F.size("vector"))).first()[0] or 0
    ends = few.agg(*[f(F.get("vector", F.lit(i))) for f in (F.min, F.max) for i in range(width)]).first() if width else ()
    low, high = np.array(ends[:width], float), np.array(ends[width:], float)
    step = np.maximum((high - low) / 255.0, 1e-9)
    queries = whole.where(F.col("id") % every == 0)
    cells = materialize(few.mapInPandas(
        _blocks(BLOCK_ROWS, lambda v: np.clip(np.floor((v - low[:v.shape[1]]) / step[:v.shape[1]]), 0, 255).astype(np.uint8)),
        _BLOCK), "cells")
    asked = materialize(queries.mapInPandas(_blocks(BLOCK_ROWS), _BLOCK), "queries").select(
        F.col("width").alias("q_width"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    # Blocks of the stated queries meet blocks of all rows.  The range condition keeps a
    # common width from gathering all blocks in one task, as a join key would.
    pairs = cells.join(asked, F.col("width").between(F.col("q_width"), F.col("q_width"))).select("width", "ids", "data", "q_ids", "q_data")
    order = Window.partitionBy("query_id").orderBy(F.desc("base"), "id")
    found = materialize(pairs.mapInPandas(_scan_cells(k, low, step), "query_id long, id long, base double, most double")
                        .withColumn("n", F.row_number().over(order)), "bounded")

    def exact(chosen: DataFrame) -> DataFrame:
        return materialize(
            chosen.select("query_id", "id").join(few, "id")
            .join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id")
            .mapInPandas(_exact, "query_id long, id long, score long"), "scores")

    first = exact(found.where(F.col("n") <= k))
    least = first.groupBy("query_id").agg(F.min("score").alias("least"))
    second = exact(found.where(F.col("n") > k).join(least, "query_id").where("most >= least"))
    return ranked(first.union(second), k, id_col)


def ranked(scores: DataFrame, k: int, id_col: str) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")


# Approximate search --------------------------------------------------------

class _Curves:
    """Projections onto shifted grids, one for each curve, fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray):
        self.centre, self.spread = sample.mean(0), max(float(sample.std()), 1e-12)

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        width = vectors.shape[1]
        rng = np.random.default_rng([curve, width])
        axes = np.linalg.qr(rng.normal(size=(width, width)))[0][:, :CURVE_DIMENSIONS]
        centre = self.centre if len(self.centre) == width else 0.0
        place = (vectors - centre) @ axes / self.spread
        cells = 2**CURVE_BITS
        grid = np.floor((place + 4 + rng.random(axes.shape[1])) / 9 * cells)
        return hilbert_keys(np.clip(grid, 0, cells - 1), CURVE_BITS)


def _order(curves: _Curves):
    def run(frames):
        for frame in frames:
            for _, group in frame.groupby(frame["vector"].map(len)):
                data = _matrix(group["vector"])
                for curve in range(CURVES):
                    yield pd.DataFrame({"curve": curve, "key": curves.keys(data, curve), "id": group["id"], "vector": group["vector"]})
    return run


def _best(names: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and whatever ties with the last."""
    if len(scores) > k:
        keep = scores >= np.partition(scores, -k)[-k] - 1e-9
        names, scores = names[keep], scores[keep]
    return names, scores


def _compare(k: int, own=None):
    """The nearest rows of every query in its part of the pairs; ``own`` holds fixed queries."""
    def run(frames):
        best: dict[int, tuple] = {}
        for frame in frames:
            for row in frame.itertuples():
                asked, query = own or _read(row.q_ids, row.q_data, row.width)
                ids, data = _read(row.ids, row.data, row.width)
                if query.shape[1] != row.width:
                    continue
                near = query @ data.T
                near[asked[:, None] == ids[None, :]] = -np.inf
                for i, q in enumerate(asked):
                    at, scores = _best(np.arange(len(ids)), near[i], k)
                    at = at[scores > -np.inf]
                    # The same pair gets the same score wherever it is compared.
                    names, scores = ids[at], np.einsum("ij,j->i", data[at], query[i])
                    if q in best:
                        names, first = np.unique(np.append(best[q][0], names), return_index=True)
                        scores = np.append(best[q][1], scores)[first]
                    best[q] = _best(names, scores, k)
        if best:
            yield pd.DataFrame({"query_id": np.repeat(list(best), [len(b[0]) for b in best.values()]),
                                "id": np.concatenate([b[0] for b in best.values()]),
                                "score": np.concatenate([b[1] for b in best.values()])})
    return run


_SCORES = "query_id long, id long, score double"


def _places(wanted: np.ndarray):
    """Where the wanted ids lie on each curve."""
    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                ids = np.frombuffer(row.ids, np.int64)
                at = np.flatnonzero(np.isin(ids, wanted))
                yield pd.DataFrame({"curve": row.curve, "id": ids[at], "at": row.start + at})
    return run


def _queries(every: int):
    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                ids, data = _read(row.ids, row.data, row.width)
                asked = ids % every == 0
                if asked.any():
                    yield pd.DataFrame({"curve": [row.curve], "width": [row.width], "q_start": [row.start], "q_stop": [row.stop],
                                        "q_ids": [ids[asked].tobytes()], "q_data": [data[asked].tobytes()]})
    return run


def nearest_along_curves(vectors: DataFrame, every: int, k: int, id_col: str = "vec_id",
                         vector_col: str = "embedding") -> DataFrame:
    """About the k highest inner products of each query with all other rows:
    query_id, rank, the row's id and score; ties go to smaller ids.

    Every row is put on several Hilbert curves over shifted projections.  A query
    is compared with the rows around it on each curve.  How far that reaches is
    measured: a bounded number of queries is compared with all rows, and the
    reach is what finds ``FIT_RECALL`` of their nearest.  Queries are the rows whose
    id is divisible by ``every``.  Zero vectors and those that ``usable_vectors``
    names take no part."""
    spark = vectors.sparkSession
    ship_package(spark)
    whole = usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    whole = materialize(whole, "usable_vectors")
    asked = F.col("id") % every == 0
    few = materialize(first_copies(whole, k + 1), "distinct_vectors")
    rows = few.union(whole.where(asked).join(few.select("id"), "id", "left_anti"))
    sample = rows.orderBy(F.xxhash64("id")).limit(16 * FIT_QUERIES).toPandas()
    if sample.empty:
        return spark.createDataFrame([], _SCORES).transform(ranked, k, id_col)
    common = sample["vector"].map(len).mode()[0]
    curves = _Curves(_matrix(sample["vector"][sample["vector"].map(len) == common]))
    ordered = rows.mapInPandas(_order(curves), "curve int, key long, id long, vector array<double>")         .repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
    blocks = materialize(ordered.mapInPandas(_blocks(BLOCK_ROWS), _BLOCK), "curves")
    size = F.length("ids") / 8
    places = blocks.select("curve", "width", "place", size.cast("long").alias("size")).withColumn(
        "stop", F.sum("size").over(Window.partitionBy("curve", "width").orderBy("place")))
    places = places.withColumn("start", F.col("stop") - F.col("size")).drop("size")
    blocks = blocks.join(F.broadcast(places) if blocks.count() < 100_000 else places, ["curve", "width", "place"])

    test = rows.where(asked & (F.size("vector") == int(common))).orderBy(F.xxhash64("id")).limit(FIT_QUERIES).toPandas()
    reach = BLOCK_ROWS
    if len(test):
        own = test["id"].to_numpy(np.int64), _matrix(test["vector"])
        near = ranked(blocks.where((F.col("curve") == 0) & (F.col("width") == int(common)))
                      .mapInPandas(_compare(k, own), _SCORES), k, "id").toPandas()
        wanted = np.union1d(near["id"], near["query_id"])
        at = blocks.where(F.col("width") == int(common)).mapInPandas(_places(wanted), "curve int, id long, at long")             .toPandas().pivot_table(index="id", columns="curve", values="at")
        if len(near):
            away = np.abs(at.loc[near["id"]].to_numpy() - at.loc[near["query_id"]].to_numpy()).min(1)
            reach = max(reach, int(np.quantile(away, FIT_RECALL)) + 1)

    cell = F.floor(F.col("start") / BLOCK_ROWS)
    queries = blocks.mapInPandas(_queries(every), "curve int, width int, q_start long, q_stop long, q_ids binary, q_data binary")         .withColumn("cell", F.explode(F.sequence(F.floor((F.col("q_start") - reach) / BLOCK_ROWS) - 1,
                                                 F.floor((F.col("q_stop") + reach) / BLOCK_ROWS))))
    pairs = blocks.withColumn("cell", cell).join(queries, ["curve", "width", "cell"]).where(
        (F.col("start") < F.col("q_stop") + reach) & (F.col("stop") > F.col("q_start") - reach))
    # A task reports each query once, so tasks beyond the cluster's cores only add rows to merge.
    found = pairs.select("width", "ids", "data", "q_ids", "q_data") \
        .coalesce(2 * spark.sparkContext.defaultParallelism).mapInPandas(_compare(k), _SCORES)
    return ranked(found.groupBy("query_id", "id").agg(F.max("score").alias("score")), k, id_col)
