"""Approximate nearest neighbours by cosine, over sharded proximity graphs.

Vectors are dealt into shards by hash.  Each shard is a directed graph: a
vector's neighbours are proposed by a greedy beam search for it in the graph
built so far, and pruned so that a candidate stays only if no kept neighbour
is nearer to it by the factor ``RELAX``; long edges survive where they lead
elsewhere.  A query runs a beam search in every shard, and the results are
ranked by their exact cosines.

Equal vectors are one node that carries the smallest ids of its copies, so a
vector shared by a third of all rows costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir

DEGREE = 24
BEAM = 64
EXPAND = 4  # nodes whose neighbours are read at each step of a search
RELAX = 1.2
SHARD_VECTORS = 5_000
QUERY_BLOCK = 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    scale = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares within range
    vectors = vectors / scale
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int = BEAM):
    """Nodes found for each query, nearest first, and their distances.

    All queries take their steps together.  ``edges`` holds -1 where a node
    has fewer neighbours; unfilled places of the result hold -1 and infinity.
    """
    count = len(queries)
    rows = np.arange(count)[:, None]
    nodes = np.full((count, beam), -1)
    far = np.full((count, beam), np.inf, np.float32)
    nodes[:, 0], far[:, 0] = start, 1 - queries @ points[start]
    opened = np.zeros((count, beam), bool)
    seen = np.zeros((count, len(points) + 1), bool)  # the last column takes the -1s
    seen[:, [start, -1]] = True
    while True:
        closed = opened | (nodes < 0)
        pick = np.argsort(np.where(closed, np.inf, far), axis=1, kind="stable")[:, :EXPAND]
        live = ~np.take_along_axis(closed, pick, axis=1)
        if not live.any():
            return nodes, far
        np.put_along_axis(opened, pick, True, axis=1)
        chosen = np.where(live, np.take_along_axis(nodes, pick, axis=1), -1)
        next_nodes = np.where(chosen[:, :, None] < 0, -1, edges[chosen]).reshape(count, -1)
        next_nodes = np.sort(next_nodes, axis=1)
        next_nodes[:, 1:][next_nodes[:, 1:] == next_nodes[:, :-1]] = -1
        next_nodes[seen[rows, next_nodes]] = -1
        seen[rows, next_nodes] = True
        new_far = np.full(next_nodes.shape, np.inf, np.float32)
        at = np.nonzero(next_nodes >= 0)
        new_far[at] = 1 - np.einsum("ij,ij->i", queries[at[0]], points[next_nodes[at]])
        all_far = np.concatenate((far, new_far), axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far = np.take_along_axis(all_far, best, axis=1)
        nodes = np.take_along_axis(np.concatenate((nodes, next_nodes), axis=1), best, axis=1)
        opened = np.take_along_axis(np.concatenate((opened, np.zeros(next_nodes.shape, bool)), axis=1), best, axis=1)


def prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """DEGREE diverse neighbours at most for each owner among its candidates."""
    own = points[owners]
    near = points[candidates]
    far = 1 - np.einsum("ijk,ik->ij", near, own)
    far[(candidates < 0) | (candidates == owners[:, None])] = np.inf
    kept = np.full((len(owners), DEGREE), -1)
    for slot in range(DEGREE):
        best = far.argmin(axis=1)[:, None]
        alive = np.isfinite(np.take_along_axis(far, best, axis=1))[:, 0]
        if not alive.any():
            break
        chosen = np.take_along_axis(candidates, best, axis=1)[:, 0]
        kept[alive, slot] = chosen[alive]
        between = 1 - np.einsum("ijk,ik->ij", near, points[chosen])
        far[RELAX * between <= far] = np.inf
        np.put_along_axis(far, best, np.inf, axis=1)
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbours of every unit vector, and the node where searches start."""
    count = len(points)
    edges = np.full((count, DEGREE), -1)
    start = int((points @ points.mean(axis=0)).argmax())
    order = np.random.default_rng(1).permutation(count)
    order = np.concatenate(([start], order[order != start]))
    done = 1
    while done < count:
        # Batches double, so that each search meets a graph of its batch's size.
        batch = order[done : done + min(done, 1000)]
        found, _ = beam_search(points, edges, start, points[batch])
        edges[batch] = prune(points, batch, np.concatenate((found, edges[batch]), axis=1))
        _link_back(points, edges, batch)
        done += len(batch)
    return edges, start


def _link_back(points: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Offer each new node to the nodes it points at."""
    source = np.repeat(batch, DEGREE)
    target = edges[batch].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    for at in range(0, int(rank.max(initial=-1)) + 1, DEGREE):
        now = (rank >= at) & (rank < at + DEGREE)
        owners, row = np.unique(target[now], return_inverse=True)
        offered = np.full((len(owners), DEGREE), -1)
        offered[row, rank[now] - at] = source[now]
        edges[owners] = prune(points, owners, np.concatenate((edges[owners], offered), axis=1))


def usable(vector: Column) -> Column:
    """Not NULL, empty or all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the cosine).

    A row is never its own neighbour (ids decide); ties go to the smaller id.
    Vectors that are NULL, zero or hold NULL or non-finite components take no
    part, on either side, and vectors meet only those of their own length.
    Rows that repeat an id count once.  Either table may be empty; other
    columns are not read.
    """
    checkpoint_dir(vectors.sparkSession)

    def clean(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.where(usable(F.col("vector")) & F.col("id").isNotNull())

    # Copies beyond the k + 1 smallest ids can never be among k results.
    by_vector = Window.partitionBy("vector").orderBy("id")
    rows = clean(vectors).distinct().withColumn("copy", F.row_number().over(by_vector)).where(F.col("copy") <= k + 1)
    nodes = rows.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    shards = 1 + nodes.count() // SHARD_VECTORS
    nodes = nodes.withColumn("size", F.size("vector"))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))

    def index(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        raw = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        copies, held = np.zeros((len(raw), k + 1), np.int64), np.zeros(len(raw), np.int64)
        for row, ids in enumerate(table["ids"].to_pylist()):
            copies[row, : len(ids)], held[row] = ids, len(ids)
        edges, start = build_graph(unit(raw).astype(np.float32))
        blobs = [raw.tobytes(), copies.tobytes(), held.tobytes(), edges.astype(np.int32).tobytes()]
        return pa.table({
            "size": table["size"][:1], "shard": table["shard"][:1], "start": pa.array([start], pa.int64()),
            **{name: pa.array([blob], pa.binary()) for name, blob in zip(("raw", "copies", "held", "edges"), blobs)},
        })

    graphs = nodes.groupBy("size", "shard").applyInArrow(
        index, "size int, shard long, start long, raw binary, copies binary, held binary, edges binary"
    ).checkpoint()
    asked = clean(queries).dropDuplicates(["id"]).withColumn("size", F.size("vector"))
    parts = 1 + asked.count() // QUERY_BLOCK
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    asked = asked.withColumn("shard", F.explode(_upto(shards)))

    def search(graph: pa.Table, wanted: pa.Table) -> pa.Table:
        out = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if graph.num_rows and wanted.num_rows:
            size = graph["size"][0].as_py()
            raw = np.frombuffer(graph["raw"][0].as_py()).reshape(-1, size)
            copies = np.frombuffer(graph["copies"][0].as_py(), np.int64).reshape(-1, k + 1)
            held = np.frombuffer(graph["held"][0].as_py(), np.int64)
            edges = np.frombuffer(graph["edges"][0].as_py(), np.int32).reshape(-1, DEGREE)
            exact = unit(raw)
            points, start = exact.astype(np.float32), graph["start"][0].as_py()
            ids = wanted["id"].to_numpy()
            queries = unit(wanted["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size))
            for at in range(0, len(ids), 1000):
                own, question = ids[at : at + 1000], queries[at : at + 1000]
                found, _ = beam_search(points, edges, start, question.astype(np.float32))
                out.append(_ranked(own, question, found[:, : 3 * k + 1], exact, copies, held, k))
        return pa.concat_tables(out)

    place = ["size", "shard", "part"]
    pairs = graphs.withColumn("part", F.explode(_upto(parts)))
    hits = pairs.groupBy(place).cogroup(asked.groupBy(place)).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _upto(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def _ranked(ids, questions, found, exact, copies, held, k: int) -> pa.Table:
    """The k best rows of a shard for each query, by exact cosine and id."""
    query, place = np.nonzero(found >= 0)
    node = found[query, place]
    score = np.einsum("ij,ij->i", questions[query], exact[node])
    times = held[node]
    row = np.repeat(np.arange(len(node)), times)
    copy = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    query, vec, score = query[row], copies[node[row], copy], score[row]
    other = vec != ids[query]
    query, vec, score = query[other], vec[other], score[other]
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.table({"query_id": ids[query[best]], "vec_id": vec[best], "score": score[best]})
