"""Save and load a trained network as tables, and score rows with it."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    size,
)

from morrow.functions.numeric import feature_vector
from morrow.functions.ordinal import argmax_class
from morrow.models.arrays import to_matrix, to_vectors
from morrow.models.gated.network import Network, NetworkShape
from morrow.operators.features import has_class_labels
from morrow.sources.small import collect_at_most, from_records, read_json, write_json
from morrow.sources.tables import write_parquet

MAX_UNITS = 10_000
_GATES = ("reset", "update", "candidate")
_WEIGHTS_SCHEMA = (
    "layer string, unit int, weights array<float>, bias float, state_bias float"
)


@dataclass(frozen=True)
class GatedModel:
    """A fixed-size network and a DataFrame with the embedding ``vector`` of each ``id``.

    Attributes:
        features: The feature columns, which hold `width` scalar values in total.
    """

    features: Sequence[str]
    width: int
    network: Network
    embeddings: DataFrame

    @classmethod
    def from_tables(
        cls,
        features: Sequence[str],
        weights: DataFrame,
        embeddings: DataFrame,
        width: int | None = None,
    ) -> Self:
        """Read a network with one row per ``layer`` and ``unit``, and validate its dimensions."""
        network = _network_from_rows(
            collect_at_most(weights, MAX_UNITS, "network units")
        )
        model = cls(
            features, len(features) if width is None else width, network, embeddings
        )
        mismatched = embeddings.filter(size("vector") != model.embed_dim)
        if model.embed_dim < 0 or not mismatched.isEmpty():
            raise ValueError(
                f"the network takes {network.shape.inputs} inputs, which is not the "
                f"{model.width} features plus the length of the embeddings"
            )
        return model

    @property
    def embed_dim(self) -> int:
        return self.network.shape.inputs - self.width

    def save(self, path: str) -> Self:
        """Write ``weights``, ``embeddings`` and the order of the ``features``."""
        spark = self.embeddings.sparkSession
        write_parquet(
            from_records(spark, _network_to_rows(self.network), _WEIGHTS_SCHEMA),
            f"{path}/weights",
        )
        metadata = {"features": list(self.features), "width": self.width}
        write_json(spark, metadata, f"{path}/features")
        return replace(
            self, embeddings=write_parquet(self.embeddings, f"{path}/embeddings")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_tables(
            weights=spark.read.parquet(f"{path}/weights"),
            embeddings=spark.read.parquet(f"{path}/embeddings"),
            **read_json(spark, f"{path}/features"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the network's ``outputs``, in double precision, and the ``predicted`` label.

        Missing features are treated as 0, and people without an embedding get the zero vector.
        """
        network = Network(
            self.network.shape, self.network.parameters.astype(np.float64)
        )

        @arrow_udf("array<double>")
        def compute_outputs(inputs: pa.Array) -> pa.Array:
            matrix = np.nan_to_num(to_matrix(inputs, 1 + network.shape.inputs))
            return to_vectors(network.forward(matrix).outputs.T)

        zeros = array_repeat(lit(0.0), self.embed_dim)
        inputs = concat(
            lit([1.0]), feature_vector(self.features), coalesce("vector", zeros)
        )
        outputs = col("outputs")
        return (
            df.join(self.embeddings, "id", "left")
            .select(*df.columns, compute_outputs(inputs).alias("outputs"))
            .withColumn(
                "predicted",
                argmax_class(outputs) if has_class_labels(df) else outputs[0],
            )
        )


def _network_to_rows(network: Network) -> list[dict]:
    hidden = network.shape.hidden
    keys = [(layer, unit) for layer in _GATES for unit in range(hidden)]
    keys += [("head", unit) for unit in range(network.shape.outputs)]
    weights = [*network.weights, *network.head]
    biases = [*network.bias, *network.head_bias]
    return [
        {
            "layer": layer,
            "unit": unit,
            "weights": row.tolist(),
            "bias": bias.item(),
            "state_bias": (
                network.state_bias.item(unit) if layer == "candidate" else 0.0
            ),
        }
        for (layer, unit), row, bias in zip(keys, weights, biases, strict=True)
    ]


def _network_from_rows(rows: list[Row]) -> Network:
    def get_layer_units(layer: str) -> list[Row]:
        units = {row.unit: row for row in rows if row.layer == layer}
        if not units or sorted(units) != list(range(len(units))):
            raise ValueError(
                f"the units of layer {layer!r} must be numbered from 0 without holes"
            )
        return [units[unit] for unit in sorted(units)]

    reset, update, candidate = map(get_layer_units, _GATES)
    gates = [*reset, *update, *candidate]
    head = get_layer_units("head")
    shape = NetworkShape(len(reset[0].weights), len(reset), len(head))
    hidden_sizes = {len(update), len(candidate), *(len(unit.weights) for unit in head)}
    if hidden_sizes != {shape.hidden} or {len(unit.weights) for unit in gates} != {
        shape.inputs
    }:
        raise ValueError("the layers of the network differ in width")

    network = Network(shape, np.empty(shape.size))
    network.weights[:] = [unit.weights for unit in gates]
    network.bias[:, 0] = [unit.bias for unit in gates]
    # With a zero hidden state, the two biases of a reset or update unit can be summed.
    network.bias[: 2 * shape.hidden, 0] += [
        unit.state_bias for unit in (*reset, *update)
    ]
    network.state_bias[:, 0] = [unit.state_bias for unit in candidate]
    network.head[:] = [unit.weights for unit in head]
    network.head_bias[:, 0] = [unit.bias for unit in head]
    return network
