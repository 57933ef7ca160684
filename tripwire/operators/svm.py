"""Linear SVM by full-batch subgradient descent on the hinge loss.

The classic distributed SVM trainer: with ``y = 2*label - 1`` and ``w = 0``, for
``t = 1, 2, ...``::

    g   = mean over rows of (-y * x  if  y * dot(w, x) < 1  else 0)
    eta = step / sqrt(t)
    w'  = w * (1 - reg * eta) - eta * g
    stop, keeping w', after t = cap, or when t > 1 and
    norm(w' - w) < tol * max(norm(w'), 1)

No intercept and no feature scaling.  Up to a fixed number of training rows, one
task runs all iterations, since a Spark job for each would cost far more than its
sums.  Above that, the rows are spread over all cores in chunks of near neighbours.
An iteration takes the sums of whole chunks where it can, and reads only the rows of
chunks that the margin cuts through.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.vectors import dot_literal
from tripwire.workspace import cut_lineage

TRACE = "iteration int, weights array<double>, step double, hinge_share double"
ROWS_PER_PARTITION = 2_000_000
ROWS_PER_CHUNK, MOST_CHUNKS = 1_000, 50_000
MOST_HELD = 3_000_000  # 40 bytes each with five features
TRACE_TYPES = (pa.int32(), pa.list_(pa.float64()), pa.float64(), pa.float64())


@dataclass
class SvmFit:
    weights: list[float]
    iterations: int
    n_rows: int
    trace: list[tuple[int, list[float], float, float]] = field(default_factory=list)

    def at(self, cap: int) -> SvmFit:
        """The fit that a smaller ``cap`` would have given, read from the trace."""
        trace = self.trace[:cap]
        return SvmFit(trace[-1][1] if trace else self.weights, len(trace), self.n_rows, trace)


@dataclass(frozen=True)
class Descent:
    """Settings of a fit, and its steps given the gradient sums at any weights."""

    cap: int
    step: float
    reg: float
    tol: float
    n_features: int

    def run(self, sums: Callable[[list[float]], list[float]], n: int) -> list[tuple[int, list[float], float, float]]:
        """``(t, w', norm(w' - w), share of rows on the hinge)`` of every iteration over ``n`` rows."""
        w, trace = [0.0] * self.n_features, []
        for t in range(1, self.cap + 1):
            *gradient, hinge = sums(w)
            eta = self.step / math.sqrt(t)
            new = [wj * (1.0 - self.reg * eta) - eta * (gj / n) for wj, gj in zip(w, gradient)]
            diff = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, w)))
            norm = math.sqrt(sum(a * a for a in new))
            trace.append((t, new, diff, hinge / n))
            w = new
            if t > 1 and diff < self.tol * max(norm, 1.0):
                break
        return trace


def fit_svm(
    examples: DataFrame,
    *,
    cap: int = 100,
    step: float = 1.0,
    reg: float = 0.01,
    tol: float = 0.001,
    n_features: int = 5,
    features: str = "features",
    label: str = "label",
    rows_in_one_task: int = 4_000_000,
) -> SvmFit:
    """Fit the SVM on ``features array<double>, label 0/1`` rows.

    ``trace`` records ``(t, w', norm(w' - w), share of rows on the hinge)`` for
    every iteration run.  Training sets of more than ``rows_in_one_task`` rows are
    fitted by all executors.
    """
    y = F.col(label) * 2.0 - 1.0
    rows = cut_lineage(examples.select(*((y * F.get(F.col(features), j)).alias(f"z{j}") for j in range(n_features))))
    n, descent = rows.count(), Descent(cap, step, reg, tol, n_features)
    if n == 0:
        return SvmFit([0.0] * n_features, 0, 0, [])
    trace = _fit_in_one_task(rows, n, descent) if n <= rows_in_one_task else _fit_by_queries(rows, n, descent)
    return SvmFit(trace[-1][1] if trace else [0.0] * n_features, len(trace), n, trace)


# ------------------------------------------------------------------ one task


def _gradient_sums(blocks: list[np.ndarray], w: list[float]) -> np.ndarray:
    """Sums of the hinge subgradient and the number of rows on the hinge.  A block has a line of ``y * x`` for each feature."""
    sums = np.zeros(len(w) + 1)
    for block in blocks:
        margin = block[0] * w[0]
        for line, wj in zip(block[1:], w[1:]):
            margin += line * wj
        hinge = (margin < 1.0).astype(np.float64)
        sums[:-1] -= block @ hinge
        sums[-1] += hinge.sum()
    return sums


def _fit_in_one_task(rows: DataFrame, n: int, descent: Descent) -> list[tuple[int, list[float], float, float]]:
    """Run all iterations in one task, which keeps the rows in a temporary file mapped into memory.

    Rows without a margin (a missing feature) add to ``n`` alone.
    """

    def fit(batches):
        with tempfile.TemporaryFile() as file:
            sizes = []
            for batch in batches:
                block = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype(np.float64)
                block = np.ascontiguousarray(block[:, ~np.isnan(block).any(axis=0)])
                if block.size:
                    file.write(block)
                    sizes.append(block.size)
            file.flush()
            parts = np.split(np.memmap(file, np.float64, mode="r"), np.cumsum(sizes)[:-1]) if sizes else []
            blocks = [part.reshape(descent.n_features, -1) for part in parts]
            trace = descent.run(lambda w: _gradient_sums(blocks, w).tolist(), n)
        if trace:
            columns = [pa.array(list(column), kind) for column, kind in zip(zip(*trace), TRACE_TYPES)]
            yield pa.RecordBatch.from_arrays(columns, ["iteration", "weights", "step", "hinge_share"])

    return [tuple(r) for r in rows.coalesce(1).mapInArrow(fit, TRACE).collect()]


# ------------------------------------------------------------------ all executors


def _chunked(rows: DataFrame, n: int, n_features: int) -> DataFrame:
    """``o, chunk, points, low, high, total``: the rows in chunks of near neighbours.

    ``low``, ``high`` and ``total`` are the bounds and sums of a chunk's ``points``.
    ``o`` is a constant 0 column, see ``_gradient_query``.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_parts = cores * math.ceil(n / cores / ROWS_PER_PARTITION)
    halvings = max(0, math.ceil(math.log2(n / n_parts / max(ROWS_PER_CHUNK, n / MOST_CHUNKS))))
    names = [f"z{j}" for j in range(n_features)]

    def halves(points: np.ndarray, scale: np.ndarray, times: int) -> Iterator[np.ndarray]:
        if not times or points.shape[1] < 2:
            yield points
            return
        widest, middle = (points.std(axis=1) / scale).argmax(), points.shape[1] // 2
        order = points[widest].argpartition(middle)
        yield from halves(points[:, order[:middle]], scale, times - 1)
        yield from halves(points[:, order[middle:]], scale, times - 1)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() * 2**halvings
        blocks = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches if batch.num_rows]
        if not blocks:
            return
        points = np.concatenate(blocks, axis=1)
        blocks.clear()
        for number, chunk in enumerate(halves(points, np.maximum(points.std(axis=1), 1e-300), halvings)):
            listed = pa.ListArray.from_arrays([0, chunk.shape[1]], pa.StructArray.from_arrays(list(map(pa.array, chunk)), names))
            figures = (pa.array([f(axis=1)], pa.list_(pa.float64())) for f in (chunk.min, chunk.max, chunk.sum))
            columns = [pa.array([0], pa.int32()), pa.array([first + number], pa.int32()), listed, *figures]
            yield pa.RecordBatch.from_arrays(columns, ["o", "chunk", "points", "low", "high", "total"])

    point = ", ".join(f"{name}: double" for name in names)
    # In a fixed order, so that a partition computed again gives the same chunks.
    placed = rows.dropna().repartition(n_parts).sortWithinPartitions(*names)
    return placed.mapInArrow(
        chunks,
        f"o int, chunk int, points array<struct<{point}>>, low array<double>, high array<double>, total array<double>",
    )


def _read_points(chunks: DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Each chunk's number and points, as a line of values for each feature."""
    found = chunks.toArrow()
    listed = found["points"].combine_chunks()
    lines = np.stack([line.to_numpy() for line in listed.flatten().flatten()])
    return zip(found["chunk"].to_pylist(), np.split(lines, listed.value_lengths().to_numpy().cumsum()[:-1], axis=1))


def _fit_by_queries(rows: DataFrame, n: int, descent: Descent) -> list[tuple[int, list[float], float, float]]:
    """Run the iterations on rows spread over all executors.

    The bounds of a chunk mostly tell that all or none of its rows are on the hinge,
    and then its sums are known.  Only the rows of the other chunks are read.  They are
    often the same ones, so up to ``MOST_HELD`` of them stay at hand; if there are more,
    one aggregate per iteration adds them up.
    """
    chunks = _chunked(rows, n, descent.n_features).persist(StorageLevel.MEMORY_AND_DISK)
    # A global sum over cached rows has nothing to re-plan at run time; adaptive
    # execution would only add a stage boundary to every one of up to a thousand
    # short jobs.  A session of its own leaves the caller's settings alone.
    session = rows.sparkSession.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    view = f"svm_chunks_{uuid.uuid4().hex}"
    table = f"global_temp.{view}"
    try:
        chunks.createOrReplaceGlobalTempView(view)
        known = chunks.select("chunk", F.size("points").alias("n"), "low", "high", "total").toArrow()
        number, size = (known[name].to_numpy() for name in ("chunk", "n"))
        low, high, total = (
            known[name].combine_chunks().flatten().to_numpy().reshape(-1, descent.n_features) for name in ("low", "high", "total")
        )
        reach = np.maximum(np.abs(low), np.abs(high))
        held, points = np.zeros(len(number), bool), {}

        def sums(w: list[float]) -> list[float]:
            rounding = 1e-12 * (reach @ np.abs(w))
            on_hinge = np.maximum(low * w, high * w).sum(axis=1) + rounding < 1.0
            off_hinge = np.minimum(low * w, high * w).sum(axis=1) - rounding >= 1.0
            mixed = ~(on_hinge | off_hinge)
            if size[held | mixed].sum() > MOST_HELD:
                held[:] = False
                points.clear()
            new = mixed & ~held
            if new.any() and size[new].sum() <= MOST_HELD:
                points.update(_read_points(session.sql(f"SELECT chunk, points FROM {_chunks_of(table, number[new])}")))
                held[new], new[:] = True, False
            found = _gradient_sums([points[chunk] for chunk in number[mixed & held]], w)
            found += np.append(-total[on_hinge].sum(axis=0), size[on_hinge].sum())
            if new.any():
                found += [v or 0.0 for v in session.sql(_gradient_query(table, number[new], w)).first()]
            return found.tolist()

        return descent.run(sums, n)
    finally:
        session.catalog.dropGlobalTempView(view)
        chunks.unpersist()


def _sql_double(v: float) -> str:
    return f"{v!r}D" if math.isfinite(v) else f"CAST('{v}' AS DOUBLE)"


def _chunks_of(table: str, chunks: np.ndarray) -> str:
    """``table`` with only these ``chunks``, named by one binary literal with a byte for each."""
    wanted = np.zeros(chunks.max() + 1, np.uint8)
    wanted[chunks] = 1
    return f"{table} WHERE substring(X'{wanted.tobytes().hex()}', chunk + 1, 1) = X'01'"


def _gradient_query(table: str, chunks: np.ndarray, w: list[float]) -> str:
    """One aggregate over the rows of ``chunks``: hinge subgradient sums ``g0 ..`` and hinge count ``h``.

    The rows hold ``z = y * x``.  Sent as SQL text so an iteration costs one parse on the JVM instead of many
    Python-to-JVM calls assembling column objects; across up to a thousand
    iterations that fixed cost dominates on small inputs.

    The weights are one array literal read at ``o + j``, where ``o`` is the
    rows' constant 0 column, and the chunks one binary literal.
    Spark writes double literals into the generated code but passes arrays and
    binaries to it as objects, and the index is not constant-folded, so every
    iteration runs the same generated code: it is compiled once per fit instead of
    once per iteration (about a quarter of an iteration's fixed cost).
    """
    arr = "array(" + ", ".join(_sql_double(wj) for wj in w) + ")"
    dot = " + ".join(f"z{j} * {arr}[o + {j}]" for j in range(len(w)))
    sums = ", ".join(f"sum(CASE WHEN hinge THEN -z{j} ELSE 0.0D END) AS g{j}" for j in range(len(w)))
    rows = f"SELECT o, inline(points) FROM {_chunks_of(table, chunks)}"
    return f"SELECT {sums}, count_if(hinge) AS h FROM (SELECT *, ({dot}) < 1.0D AS hinge FROM ({rows}))"


def margins(df: DataFrame, weights: list[float], features: str = "features") -> DataFrame:
    """Add ``score = dot(w, x)``, the raw margin, as one codegen expression."""
    return df.withColumn("score", dot_literal(F.col(features), weights))
