"""Test the gated network's numerical correctness and its training on Spark."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from morrow.models import sums
from morrow.models.gated.model import GatedModel
from morrow.models.gated.network import Network, OrdinalLoss, NetworkShape, SquaredLoss
from morrow.operators import metrics
from morrow.sources.tables import read_table

PARAMETRIZE_LOSSES = pytest.mark.parametrize(
    "loss", [SquaredLoss(), OrdinalLoss(5, alpha=0.2)]
)


def compute_gradients(learner, embeddings, batch) -> list[np.ndarray]:
    """Return gradients of the mean batch loss w.r.t. the network weights and all embeddings."""
    x, person_indices, labels = batch
    _, example_grads = learner.differentiate(
        x, embeddings.vectors[person_indices], learner.trial.loss.targets(labels)
    )
    embedding_grads = np.zeros_like(embeddings.vectors)
    np.add.at(embedding_grads, person_indices, example_grads)
    return [learner.gradient.parameters.copy(), embedding_grads]


def mse(model, df) -> float:
    scored_df = model.predict(df).withColumnRenamed("label", "actual")
    return metrics.error_metrics(scored_df).first().mse


def test_single_unit_forward_pass_matches_manual_calculation():
    network = Network(NetworkShape(1, 1, 1), np.zeros(NetworkShape(1, 1, 1).size))
    network.bias[2] = network.state_bias[0] = network.head[0] = 1
    assert network.forward(np.ones((1, 2))).outputs.item() == pytest.approx(
        0.5 * np.tanh(1.5)
    )


def test_from_tables_validates_weight_shapes(spark, awkward_dir):
    weights_df = read_table(spark, awkward_dir, "network_weights").filter(
        "model = 'regressor'"
    )
    embeddings_df = read_table(spark, awkward_dir, "id_embeddings")
    embeddings_df = embeddings_df.withColumnRenamed("regressor_vector", "vector")
    features = [f"feature_{n}" for n in range(25)]
    with pytest.raises(ValueError, match="takes 33 inputs"):
        GatedModel.from_tables(features[1:], weights_df, embeddings_df)
    with pytest.raises(ValueError, match="without holes"):
        GatedModel.from_tables(features, weights_df.filter("unit <> 1"), embeddings_df)
    with pytest.raises(ValueError, match="differ in width"):
        GatedModel.from_tables(features, weights_df.filter("unit <> 3"), embeddings_df)
