"""Fit embeddings for unseen people while keeping the trained network frozen."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, col

from morrow.functions.numeric import feature_vector
from morrow.functions.ordinal import SMOOTHING
from morrow.models.arrays import group_by_person, to_matrix, to_vectors
from morrow.models.gated.model import GatedModel
from morrow.models.gated.network import Network, OrdinalLoss, SquaredLoss
from morrow.operators.features import has_class_labels

SHRINKAGE = 1.0

_MOST_STEPS = 50
_MOST_HALVINGS = 20
_SETTLED = 1e-5


def fit_embeddings(
    model: GatedModel,
    train: DataFrame,
    shrinkage: float = SHRINKAGE,
    alpha: float = SMOOTHING,
) -> DataFrame:
    """Fit an embedding ``vector`` to the `train` rows of each ``id``.

    Minimizes the person's total loss plus an L2 penalty of `shrinkage` times the squared norm,
    which keeps people with few days near the zero vector. Optimization starts at zero and accepts
    only improving steps, so the loss never exceeds that of the zero vector. Each person is fitted
    independently. `alpha` is the label smoothing that a classifier was trained with.
    """
    network = Network(model.network.shape, model.network.parameters.astype(np.float64))
    loss = (
        OrdinalLoss(network.shape.outputs, alpha)
        if has_class_labels(train)
        else SquaredLoss()
    )
    embed_start = 1 + model.width
    embed_dim = model.embed_dim

    def fit_person(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        inputs = np.pad(
            np.nan_to_num(to_matrix(table["x"], embed_start)), [(0, 0), (0, embed_dim)]
        )
        labels = table["label"].to_numpy()
        unused_grad = Network(network.shape, 0 * network.parameters)
        targets = loss.targets(labels)

        def objective(vector: np.ndarray) -> tuple[float, np.ndarray]:
            inputs[:, embed_start:] = vector
            acts = network.forward(inputs)
            grad_sums = network.backward(
                inputs, acts, loss.slope(acts.outputs, targets), unused_grad
            )
            grad = (
                grad_sums.sum(axis=1) @ network.gates[:, embed_start:]
                + 2 * shrinkage * vector
            )
            return (
                loss.losses(acts.outputs, labels).sum() + shrinkage * vector @ vector,
                grad,
            )

        vector = _minimize_bfgs(objective, embed_dim).astype(np.float32)
        return pa.table({"id": table["id"][:1], "vector": to_vectors(vector[None])})

    x = array_prepend(feature_vector(model.features), 1.0).alias("x")
    df = train.select("id", "date", col("label").cast("double"), x)
    id_type = df.schema["id"].dataType.simpleString()
    return group_by_person(df).applyInArrow(
        fit_person, f"id {id_type}, vector array<float>"
    )


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], dim: int
) -> np.ndarray:
    """Run BFGS from zero with backtracking line search, rounding every iterate to float32."""
    point, inv_hessian = np.zeros(dim), np.eye(dim)
    value, grad = objective(point)
    for _ in range(_MOST_STEPS):
        direction = inv_hessian @ grad
        direction /= max(1, np.linalg.norm(direction))
        for halvings in range(_MOST_HALVINGS):
            new_point = (
                (point - direction / 2**halvings).astype(np.float32).astype(np.float64)
            )
            new_value, new_grad = objective(new_point)
            if new_value < value:
                break
        else:
            break
        step = new_point - point
        grad_delta = new_grad - grad
        improvement = value - new_value
        point = new_point
        value = new_value
        grad = new_grad
        if improvement < _SETTLED * value:
            break
        if (curvature := step @ grad_delta) > 0:
            projection = np.eye(dim) - np.outer(step, grad_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return point
