"""Training of the feed-forward network: sigmoid layers, softmax output, cross-entropy loss, L-BFGS.

Spark keeps the training rows packed in blocks of matrices and spread evenly. In every pass each task adds up the loss and the gradient of its
blocks with NumPy, and the optimiser sees only these sums, one per task. Start, steps and result are those of MLlib's
``MultilayerPerceptronClassifier``, whose own passes take several times as long.
"""

from __future__ import annotations

from typing import Callable, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

SLICE = 1024                  # rows computed at once, so that the layers' outputs stay in the processor's cache
MEMORY = 10                   # past steps that shape the next direction
SEARCH_STEPS = 10             # tries to bracket a step length, and again to narrow it down
DECREASE, CURVATURE = 1e-4, 0.9   # strong Wolfe conditions


# ---------------------------------------------------------------- NumPy model (runs inside tasks)

def layers_of(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the flat weights, ``(matrix, bias)`` per layer, in the order in which MLlib stores them."""
    layers, at = [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        bias = at + n_in * n_out
        layers.append((weights[at:bias].reshape(n_in, n_out), weights[bias:bias + n_out]))
        at = bias + n_out
    return layers


def loss_and_gradient(layers: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Summed loss of the rows and its gradient, a matrix and a bias per layer."""
    outputs = [x]
    for matrix, bias in layers:
        out = outputs[-1] @ matrix
        out += bias
        if len(outputs) < len(layers):
            np.negative(out, out=out)
            np.exp(out, out=out)
            out += 1
            np.reciprocal(out, out=out)
        outputs.append(out)
    delta, rows = outputs.pop(), np.arange(len(y))
    delta -= delta.max(axis=1, keepdims=True)
    true = delta[rows, y].sum(dtype=np.float64)
    np.exp(delta, out=delta)
    total = delta.sum(axis=1, keepdims=True)
    loss = np.log(total).sum(dtype=np.float64) - true
    delta /= total
    delta[rows, y] -= 1
    gradient = []
    for (matrix, _), given in zip(reversed(layers), reversed(outputs)):
        gradient[:0] = [given.T @ delta, np.ones(len(y), delta.dtype) @ delta]
        if given is not x:
            delta = delta @ matrix.T
            delta *= given
            delta *= 1 - given
    return float(loss), gradient


# ---------------------------------------------------------------- passes over the rows

def packed(rows: DataFrame, partitions: int) -> RDD:
    """The rows' ``features`` (array of float) and ``label_id`` as pairs of packed matrices, spread evenly over ``partitions``.

    An RDD hands the stored bytes to Python as they are; a DataFrame would convert them in every pass.
    """
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = batch.column("features").flatten().to_numpy(), batch.column("label_id").to_numpy()
                if not np.isfinite(x).all():
                    raise ValueError("features must not be NaN or infinite")
                yield pa.RecordBatch.from_pydict({"x": [x.astype(np.float32).tobytes()], "y": [y.astype(np.int32).tobytes()]})

    blocks = rows.select("features", "label_id").repartition(partitions).mapInArrow(pack, "x binary, y binary")
    return blocks.rdd.map(lambda block: (bytes(block["x"]), bytes(block["y"])))


def mean_loss(blocks: RDD, sizes: list[int]) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """The mean loss over all rows of ``blocks`` and its gradient, as a function of the weights; a call is one distributed pass."""
    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        given = weights.astype(np.float32)

        def add_up(some):
            layers, loss, gradient, n = layers_of(given, sizes), 0.0, np.zeros(len(given)), 0
            sums = [part for layer in layers_of(gradient, sizes) for part in layer]
            with np.errstate(over="ignore"):        # a sigmoid far below zero is 0
                for x_block, y_block in some:
                    y = np.frombuffer(y_block, np.int32)
                    x = np.frombuffer(x_block, np.float32).reshape(len(y), sizes[0])
                    for at in range(0, len(y), SLICE):
                        part, parts = loss_and_gradient(layers, x[at:at + SLICE], y[at:at + SLICE])
                        loss += part
                        for total, add in zip(sums, parts):
                            total += add
                    n += len(y)
            yield n, loss, gradient

        parts = blocks.mapPartitions(add_up).collect()
        n = max(1, sum(rows for rows, _, _ in parts))
        return sum(loss for _, loss, _ in parts) / n, sum(gradient for _, _, gradient in parts) / n

    return evaluate


# ---------------------------------------------------------------- L-BFGS

class Point(NamedTuple):
    """A place on the search line: its distance, the loss and its slope there, the weights and the gradient."""

    step: float
    loss: float
    slope: float
    weights: np.ndarray
    gradient: np.ndarray


def _between(a: Point, b: Point) -> float:
    """The minimum of the cubic through both points, kept off the ends."""
    a, b = sorted((a, b), key=lambda p: p.step)
    width = b.step - a.step
    d1 = a.slope + b.slope - 3 * (b.loss - a.loss) / width
    d2 = np.sqrt(max(0.0, d1 * d1 - a.slope * b.slope))
    bottom = b.slope - a.slope + 2 * d2
    share = 1 - (b.slope + d2 - d1) / bottom if bottom else 0.5
    return a.step + width * min(max(share, 0.1), 0.9)


def _search(at: Callable[[float], Point], start: Point, step: float) -> Point | None:
    """A point that meets the strong Wolfe conditions, or None."""
    def too_high(p: Point) -> bool:
        return p.loss > start.loss + DECREASE * p.step * start.slope

    low, high = start, None
    for _ in range(SEARCH_STEPS):
        new = at(step)
        if not np.isfinite(new.loss):
            step /= 2
            continue
        if too_high(new) or (low is not start and new.loss >= low.loss):
            high = new
            break
        if abs(new.slope) <= CURVATURE * abs(start.slope):
            return new
        if new.slope >= 0:
            low, high = new, low
            break
        low, step = new, step * 1.5
    for _ in range(SEARCH_STEPS if high else 0):
        new = at(_between(low, high))
        if too_high(new) or new.loss >= low.loss:
            high = new
        elif abs(new.slope) <= CURVATURE * abs(start.slope):
            return new
        else:
            low, high = new, (low if new.slope * (high.step - low.step) >= 0 else high)
    return None


def _direction(gradient: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Where to go from here, by the curvature seen in the ``past`` steps (newest last)."""
    way, shares = -gradient, []
    for moved, turned in reversed(past):
        shares.append(moved @ way / (moved @ turned))
        way = way - shares[-1] * turned
    if past:
        moved, turned = past[-1]
        way = way * (moved @ turned / (turned @ turned))
    for (moved, turned), share in zip(past, reversed(shares)):
        way = way + (share - turned @ way / (moved @ turned)) * moved
    return way


def minimize(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """The weights after at most ``max_iter`` steps.

    It ends earlier when 20 steps together gained less than ``tol`` of the first loss, or the gradient is that small.
    """
    value, gradient = loss(weights)
    losses, past = [value], []
    while len(losses) <= max_iter and np.linalg.norm(gradient) > max(tol * value, 1e-8):
        way = _direction(gradient, past)

        def at(step: float) -> Point:
            there = weights + step * way
            value, gradient = loss(there)
            return Point(step, value, gradient @ way, there, gradient)

        start = Point(0.0, value, gradient @ way, weights, gradient)
        found = _search(at, start, 1.0 if len(losses) > 1 else 1.0 / np.linalg.norm(way)) if start.slope < 0 else None
        if found is None:
            if not past:
                break
            past = []           # once more, straight down
            continue
        past = [*past, (found.weights - weights, found.gradient - gradient)][-MEMORY:]
        weights, value, gradient = found.weights, found.loss, found.gradient
        losses.append(value)
        if len(losses) > 20 and max(losses[-20:]) - value <= tol * losses[0]:
            break
    return weights
