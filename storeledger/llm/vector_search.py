"""Exact nearest vectors by inner product, as a join of query groups with Voronoi cells.

Vectors become whole numbers, ``floor(scale * x)`` per component, so scores are exact.
Adding one component, ``sqrt(M - |x|^2)`` with M the largest squared length, to each
candidate and a zero to each query turns the largest product into the smallest distance.
In that space:

1. Candidates and queries go to the nearest of a few pivots (their Voronoi cell).
2. Each cell is summed up by its size and its members nearest to the pivot. From these
   summaries and the triangle inequality follows, for every group of queries, a distance
   within which k candidates surely lie.
3. A candidate is sent only to the groups whose distance it may undercut.
4. Each (query group, slice of candidates) pair is solved by one matrix product, and the
   best k of each query are merged.

Neither side is broadcast, and a cell that holds most rows is spread over slices.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

N_PIVOTS = 32
GROUP_QUERIES = 4096
SLICE_ROWS = 16384


def _whole_numbers(scale: int):
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            ids, column = batch.column(0), batch.column(1)
            lengths = np.asarray(column.value_lengths().fill_null(-1))
            flat = column.flatten()
            values = np.asarray(flat.cast(pa.float64()).fill_null(math.nan))
            ends = np.cumsum(np.maximum(lengths, 0))
            with np.errstate(invalid="ignore", over="ignore"):
                values = np.floor(values * scale)
            rows = [None if n < 0 or not np.isfinite(values[end - n:end]).all() else values[end - n:end].tobytes()
                    for n, end in zip(lengths, ends, strict=True)]
            yield pa.record_batch([ids, pa.array(rows, pa.binary())], ["id", "vector"])
    return run


def _matrix(column, width: int) -> np.ndarray:
    """Stored vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, stored in zip(out, column.to_pylist(), strict=True):
        values = np.frombuffer(stored)
        row[:len(values)] = values
    return out


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)[None] - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def _lifted(points: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([points, np.sqrt(np.maximum(longest - (points ** 2).sum(1), 0))])


def _to_cells(pivots: np.ndarray, width: int, longest: float):
    """Add each vector's cell and distance to its pivot, as a candidate and as a query."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            points = _matrix(batch.column("vector"), width)
            columns = [batch.column("id"), batch.column("vector"), batch.column("is_query")]
            for own in (_lifted(points, longest), np.column_stack([points, np.zeros(len(points))])):
                apart = _distances(own, pivots)
                cell = apart.argmin(1) if len(apart) else np.zeros(0, np.int64)
                columns += [pa.array(cell.astype(np.int32)), pa.array(apart[np.arange(len(cell)), cell])]
            yield pa.record_batch(columns, ["id", "vector", "is_query", "cell", "radius", "query_cell",
                                            "query_radius"])
    return run


def _query_groups(counts: np.ndarray, apart: np.ndarray, group_queries: int) -> np.ndarray:
    """Group number per cell: neighbouring cells join until a group has its fill of queries."""
    group, number, held = np.full(len(counts), -1), -1, group_queries
    left = set(np.flatnonzero(counts).tolist())
    last = None
    while left:
        cell = min(left, key=lambda c: (apart[last, c] if last is not None else 0, c))
        if held + counts[cell] > group_queries:
            number, held = number + 1, 0
        group[cell], held, last = number, held + counts[cell], cell
        left.remove(cell)
    return group


def _solve(k: int, width: int, exact: bool):
    def run(queries, candidates):
        import pyarrow as pa
        found = []
        if queries.num_rows and candidates.num_rows:
            kind = np.float64 if exact else np.int64
            ids = np.asarray(candidates.column("id"))
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            right = _matrix(candidates.column("vector").combine_chunks(), width)[order].astype(kind).T
            names = np.asarray(queries.column("id"))
            left = _matrix(queries.column("vector").combine_chunks(), width).astype(kind)
            for at in range(0, len(names), 256):
                scores = (left[at:at + 256] @ right).astype(np.int64)
                for name, row in zip(names[at:at + 256], scores, strict=True):
                    own = np.searchsorted(ids, name)
                    kept = np.delete(np.arange(len(ids)), own) if own < len(ids) and ids[own] == name \
                        else np.arange(len(ids))
                    row = row[kept]
                    if len(row) > k:  # all that reach the k-th score, then ties by id
                        near = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                        kept, row = kept[near], row[near]
                    best = np.argsort(-row, kind="stable")[:k]
                    found.append((np.full(len(best), name), ids[kept[best]], row[best]))
        parts = [np.concatenate(x) if found else np.zeros(0, np.int64) for x in zip(*found)] or \
            [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(x.astype(np.int64)) for x in parts], ["query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, is_query, k: int = 10, id_column: str = "vec_id",
                 vector_column: str = "embedding", scale: int = 1024, n_pivots: int = N_PIVOTS,
                 group_queries: int = GROUP_QUERIES, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` candidates of highest integer product per query.

    ``is_query`` is a condition on ``vectors``. Every other row is a candidate; fewer than
    ``k`` rows are returned when there are fewer candidates, and ties go to the smaller id.
    Rows with a NULL id, a NULL vector, or a NULL or non-finite component take no part. An
    id listed more than once counts once (its largest stored vector). Vectors of unequal
    length are compared as if the shorter went on with zeros. Other columns are ignored.
    Scores must fit 64 bits. The pivots are ``n_pivots`` vectors in the order of a hash; they
    decide what is sent where, never the result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    flagged = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    stored = (flagged.filter("id is not null").mapInArrow(_whole_numbers(scale), "id long, vector binary")
              .filter("vector is not null").groupBy("id").agg(F.max("vector").alias("vector")))
    asked = vectors.filter(is_query).select(F.col(id_column).cast("long").alias("id")).distinct()
    stored = (stored.join(asked.withColumn("is_query", F.lit(True)), "id", "left")
              .withColumn("is_query", F.coalesce("is_query", F.lit(False))).checkpoint())
    schema = "query_id long, rank int, vec_id long, score long"

    def squares(batches):
        import pyarrow as pa
        for batch in batches:
            rows = [np.frombuffer(x) for x in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array([len(x) for x in rows], pa.int64()),
                                   pa.array([float(x @ x) for x in rows], pa.float64())], ["width", "square"])

    width, longest, total = (stored.select("vector").mapInArrow(squares, "width long, square double")
                             .agg(F.max("width"), F.max("square"), F.count(F.lit(1))).first())
    if not total:
        return spark.createDataFrame([], schema)
    picked = stored.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("vector").toArrow().column(0)
    pivots = _lifted(_matrix(picked.combine_chunks(), width), longest)
    placed = stored.mapInArrow(_to_cells(pivots, width, longest), "id long, vector binary, is_query boolean, cell int,"
                               " radius double, query_cell int, query_radius double").checkpoint()

    # Summaries: of each cell its k + 1 members nearest to the pivot (a query may be one of them),
    # and of each query cell its size and radius. Both are bounded by the number of pivots.
    by_radius = Window.partitionBy("cell").orderBy("radius")
    nearest = (placed.select("cell", "radius").withColumn("n", F.row_number().over(by_radius))
               .filter(F.col("n") <= k + 1).toPandas())
    asked = (placed.filter("is_query").groupBy("query_cell")
             .agg(F.count(F.lit(1)).alias("n"), F.max("query_radius").alias("reach")).toPandas())
    counts, reach = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    counts[asked["query_cell"]], reach[asked["query_cell"]] = asked["n"], asked["reach"]
    apart = _distances(pivots, pivots)
    group = _query_groups(counts, apart, group_queries)
    n_groups = int(group.max()) + 1
    bound = np.full(len(pivots), np.inf)
    for cell in np.flatnonzero(counts):
        far = np.sort(reach[cell] + apart[cell, nearest["cell"]] + nearest["radius"].to_numpy())
        bound[cell] = far[k] if len(far) > k else np.inf
    # Room for rounding: distances are taken from squares of this size.
    slack = 1e-5 * math.sqrt(longest) + 1e-3
    blocks = np.array([max(1, math.ceil(counts[group == g].sum() / group_queries)) for g in range(n_groups)], int)
    slices = max(math.ceil(total / slice_rows),
                 math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / max(1, int(blocks.sum()))))

    def wanted(batches):
        """Send each candidate to every block of the query groups that may need it."""
        import pyarrow as pa
        for batch in batches:
            cell, radius = np.asarray(batch.column("cell")), np.asarray(batch.column("radius"))
            ids = np.asarray(batch.column("id"))
            for g in range(n_groups):
                near = np.zeros(len(cell), bool)
                for q in np.flatnonzero((group == g) & (counts > 0)):
                    near |= np.abs(apart[q, cell] - radius) - reach[q] <= bound[q] + slack
                rows = np.flatnonzero(near)
                for block in range(blocks[g]):
                    yield pa.record_batch(
                        [pa.array(np.full(len(rows), g, np.int32)), pa.array(np.full(len(rows), block, np.int32)),
                         pa.array((ids[rows] % slices).astype(np.int32)), batch.column("id").take(pa.array(rows)),
                         batch.column("vector").take(pa.array(rows))], ["grp", "block", "slice", "id", "vector"])

    groups = F.array(*[F.lit(int(g)) for g in group])
    n_blocks = F.array(*[F.lit(int(b)) for b in blocks]) if n_groups else F.array(F.lit(1))
    queries = (placed.filter("is_query")
               .select(F.get(groups, F.col("query_cell")).alias("grp"), "id", "vector")
               .select("grp", F.pmod(F.xxhash64("id"), F.get(n_blocks, F.col("grp"))).cast("int").alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "id", "vector"))
    candidates = placed.select("id", "vector", "cell", "radius").mapInArrow(
        wanted, "grp int, block int, slice int, id long, vector binary")
    keys = ["grp", "block", "slice"]
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        _solve(k, width, longest < 2 ** 53), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
