"""k-means over integer vectors whose dimensions are dealt out to shards.

A shard is a block of columns. No task holds whole vectors or whole centroids:
it gets a chunk of vectors in the columns of one shard, and the centroids' slice
for these columns. Its partial distances are exact integers. The partial
distances of a chunk are added up over all shards to find the nearest
centroids, and each shard then moves its own slice of the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from grainmart.operators.joins import attach_scalars
from grainmart.sources.store import checkpointed

CHUNK_BYTES = 1 << 20  # of partial distances
BROADCAST_BYTES = 32 << 20


def points(vectors: DataFrame, dimensions: int, scale: int, id: str, vector: str) -> DataFrame:
    """Rows ``id, point``: the complete vectors as integers, floor(scale * x) for each component x.

    A vector is complete if it has all dimensions and no null or non-finite one.
    Vectors so long that a squared distance may not fit 64 bits count as incomplete.
    """
    limit = isqrt((1 << 61) // dimensions) // scale
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(F.abs(x) <= limit, F.lit(False)))
    return vectors.where(usable).select(
        F.col(id).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point"))


def first_centroids(rows: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Rows ``cluster, point``: the points with the smallest SHA-256 of seed and id."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "point").limit(n_clusters)
    all_points = F.sort_array(F.collect_list(F.struct(order.isNull().alias("last"), order.alias("order"), "point")))
    return first.agg(all_points.alias("p")).select(F.posexplode("p.point").alias("cluster", "point"))


def in_shards(df: DataFrame, width: int, dimensions: int) -> DataFrame:
    """A row for each shard, with the point's part in ``slice``."""
    parts = [F.struct(F.lit(i).alias("shard"), F.slice("point", i * width + 1, width).alias("slice")) for i in range(-(-dimensions // width))]
    return df.select("*", F.inline(F.array(*parts))).drop("point")


def in_chunks(rows: DataFrame, width: int, dimensions: int, size: int) -> DataFrame:
    """Rows ``chunk, shard, ids, points``: up to ``size`` points each, packed in the columns of one shard.

    Only the first shard of a chunk has the ids.
    """
    id_type = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                matrix = part["point"].flatten().to_numpy().reshape(len(part), dimensions)
                for shard, at in enumerate(range(0, dimensions, width)):
                    ids = pa.ListArray.from_arrays(pa.array([0, len(part) if shard == 0 else 0], pa.int32()), part["id"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f"{task}-{n}"]), pa.array([shard], pa.int32()), ids,
                         pa.array([np.ascontiguousarray(matrix[:, at:at + width]).tobytes()])], ["chunk", "shard", "ids", "points"])
                n += 1

    return rows.mapInArrow(pack, f"chunk string, shard int, ids array<{id_type}>, points binary")


def matrix(data: bytes, width: int, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(-1, width).astype(np.int64)


@F.arrow_udf(BinaryType())
def partial_distances(points: pa.Array, slices: pa.Array) -> pa.Array:
    """Squared distances of a chunk's points to all centroids, in the columns of one shard."""
    found = []
    for data, centroids in zip(points.to_pylist(), slices.to_pylist(), strict=True):
        c = np.array(centroids, np.int64)
        x = matrix(data, c.shape[1])
        found.append(((x ** 2).sum(1)[:, None] - 2 * (x @ c.T) + (c ** 2).sum(1)).tobytes())
    return pa.array(found, pa.binary())


def nearest(chunks: DataFrame, centroids: DataFrame, n: int) -> DataFrame:
    """Rows ``chunk, clusters, distances``: the nearest centroid of each point; of equally near ones, the smallest number."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, chunk = 0, None
        for batch in batches:
            chunk = batch["chunk"][:1]
            for data in batch["partial"]:
                total = total + matrix(data.as_buffer(), n, np.int64)
        best = total.argmin(1)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(best)], pa.int32()), pa.array(x, kind))
                 for x, kind in ((best, pa.int32()), (total[np.arange(len(best)), best], pa.int64()))]
        yield pa.RecordBatch.from_arrays([chunk, *lists], ["chunk", "clusters", "distances"])

    partial = chunks.join(centroids, "shard").select("chunk", partial_distances("points", "slices").alias("partial"))
    return partial.groupBy("chunk").applyInArrow(add_up, "chunk string, clusters array<int>, distances array<long>")


def moved(chunks: DataFrame, assigned: DataFrame, centroids: DataFrame, n: int) -> DataFrame:
    """Every shard's slice of the centroids at the means of their points, rounded down; a centroid without points stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, width, data, clusters in zip(*(batch[c] for c in ("shard", "width", "points", "clusters")), strict=True):
                x, own = matrix(data.as_buffer(), width.as_py()), clusters.values.to_numpy()
                order = np.argsort(own, kind="stable")
                found, starts = np.unique(own[order], return_index=True)
                total = totals.setdefault(shard.as_py(), np.zeros((n, x.shape[1] + 1), np.int64))
                total[found, 0] += np.bincount(own)[found]
                total[found, 1:] += np.add.reduceat(x[order], starts)
        for shard, total in totals.items():
            cluster, column = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, shard, np.int32)), pa.array(cluster.ravel().astype(np.int32)),
                                              pa.array(column.ravel().astype(np.int32)), pa.array(total.ravel())],
                                             ["shard", "cluster", "column", "total"])

    rows = chunks.join(assigned, "chunk").join(centroids.select("shard", F.size(F.col("slices")[0]).alias("width")), "shard")
    totals = (rows.select("shard", "width", "points", "clusters").mapInArrow(sums, "shard int, cluster int, column int, total long")
              .groupBy("shard", "cluster", "column").agg(F.sum("total").alias("total")))
    # Column 0 of a cluster counts its points, the others add up its components.
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("column", "total"))), lambda x: x["total"])
    by_cluster = totals.groupBy("shard", "cluster").agg(in_order.alias("totals"))
    count = F.col("totals")[0]
    mean = F.transform(F.slice("totals", 2, F.size("totals") - 1), lambda x: F.call_function("div", x - F.pmod(x, count), count).cast("int"))
    new = (by_cluster.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("cluster", F.when(count > 0, mean).alias("mean")))).alias("new"))
           .join(centroids, "shard"))
    return new.select("shard", F.zip_with("new", "slices", lambda x, old: F.coalesce(x["mean"], old)).alias("slices"))


def clusters(vectors: DataFrame, n_clusters: int, rounds: int, dimensions: int, scale: int = 256, seed: int = 0, width: int = 16,
             id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The cluster of every complete vector (see ``points``), by Lloyd's algorithm in exact integer arithmetic.

    Rows ``id, cluster, distance, centroid, cluster_inertia, inertia``. Distances
    are squared; an inertia is the sum of distances over a cluster or over all.
    Repeated rows are points of their own, an id may be null, and there are fewer
    clusters if there are fewer points. Without any complete vector there are no rows.
    """
    rows = points(vectors, dimensions, scale, id, vector)
    chunks = checkpointed(in_chunks(rows, width, dimensions, max(1, CHUNK_BYTES // 8 // n_clusters)))
    by_number = F.transform(F.sort_array(F.collect_list(F.struct("cluster", "slice"))), lambda x: x["slice"])
    centroids = checkpointed(in_shards(first_centroids(rows, n_clusters, seed), width, dimensions).groupBy("shard").agg(by_number.alias("slices")))
    n = centroids.agg(F.max(F.size("slices"))).first()[0] or 0

    def sized(df: DataFrame) -> DataFrame:
        """Broadcast numbers of all centroids only if they are few enough."""
        return F.broadcast(df) if n * dimensions * 4 <= BROADCAST_BYTES else df

    for _ in range(rounds):
        centroids = checkpointed(moved(chunks, nearest(chunks, sized(centroids), n), sized(centroids), n))
    found = (chunks.where("shard = 0").select("chunk", "ids").join(nearest(chunks, sized(centroids), n), "chunk")
             .select(F.inline(F.arrays_zip("ids", "clusters", "distances"))).toDF("id", "cluster", "distance"))
    found = checkpointed(found)
    whole = (centroids.select("shard", F.posexplode("slices").alias("cluster", "slice")).groupBy("cluster")
             .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("shard", "slice"))), lambda x: x["slice"])).alias("centroid")))
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    return found.join(sized(attach_scalars(whole.join(inertia, "cluster"), total)), "cluster").select(
        "id", "cluster", "distance", "centroid", "cluster_inertia", "inertia")
