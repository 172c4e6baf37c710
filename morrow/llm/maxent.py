"""Numerical routines of the hashed maximum-entropy language model, run on token batches in a task.

The model uses a class-based hierarchical softmax (Goodman, 2001): it predicts a class, then a
subclass, and so on down to a leaf *cell*, whose probability is split among its words by count. At
each node, a child's probability is proportional to its prior (its share of training tokens) times
the exponential of the active feature weights. Zero weights therefore give the unigram model, and
the effect of context on a token's log-probability is a separate additive term, the *lift*.

A feature combines some of the preceding tokens with the current node. It is hashed to a *slot*,
which holds one weight per child (Mikolov et al., 2011).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from morrow.functions.hashing import GOLDEN_GAMMA, mix64
from morrow.llm.arrays import offsets_to_segment_ids
from morrow.llm.words import WHITESPACE, TokenizedTexts

# Sentinel hashes for the end-of-text and start-of-text tokens.
END, START = np.uint64(0), np.uint64(1)
MAX_CELLS, MAX_WEIGHTS = 2**20, 2**26

_TOKEN_BATCH_SIZE = 2**16
_MAX_LOGIT = 40


@dataclass(frozen=True)
class MaxentSettings:
    """Model and training hyperparameters.

    Attributes:
        contexts: The lookback offsets of each feature's tokens. Defaults to a bigram, a trigram
            and two skip-gram features.
        width: The branching factor of the class tree.
        levels: The depth of the class tree.
        slot_bits: Each feature has ``2 ** slot_bits`` hash slots. Increase it for larger corpora.
        rounds: The number of updates. Each training document is used in exactly one.
        rate: The learning rate as a multiple of the Newton step, divided among the features.
        prior: The regularization strength that keeps each weight near zero, in pseudo-tokens.
    """

    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    width: int = 16
    levels: int = 3
    slot_bits: int = 15
    rounds: int = 6
    rate: float = 2.0
    prior: float = 8.0

    def __post_init__(self) -> None:
        object.__setattr__(self, "contexts", tuple(map(tuple, self.contexts)))
        if (
            not self.contexts
            or min(min(offsets, default=0) for offsets in self.contexts) < 1
        ):
            raise ValueError(
                "each feature needs tokens, all of them before the predicted one"
            )
        if (
            min(
                self.width,
                self.levels,
                self.slot_bits,
                self.rounds,
                self.rate,
                self.prior,
            )
            <= 0
        ):
            raise ValueError("sizes, rate and prior must be positive")
        if self.cells > MAX_CELLS or math.prod(self.shape) > MAX_WEIGHTS:
            raise ValueError(
                f"at most {MAX_CELLS} cells and {MAX_WEIGHTS} weights are broadcast"
            )

    @property
    def cells(self) -> int:
        return self.width**self.levels

    @property
    def shape(self) -> tuple[int, int, int]:
        return len(self.contexts), self.width, 2**self.slot_bits


class Tokens(NamedTuple):
    """Token `hashes` (each text's words followed by `END`), with the text offsets in `bounds`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = TokenizedTexts(texts, WHITESPACE)
        offsets = words.bounds + np.arange(len(words.bounds))
        return cls(np.insert(words.hashes, words.bounds[1:], END), offsets)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])

    def histories(self, contexts: tuple[tuple[int, ...], ...]) -> np.ndarray:
        """Return a context hash per feature and token, without crossing text boundaries."""
        max_lookback = max(map(max, contexts))
        padded = np.insert(self.hashes, self.bounds[:-1].repeat(max_lookback), START)
        positions = np.arange(len(self.hashes)) + max_lookback * (
            offsets_to_segment_ids(self.bounds) + 1
        )
        histories = np.full((len(contexts), len(positions)), GOLDEN_GAMMA)
        for history, offsets in zip(histories, contexts, strict=True):
            for offset in offsets:
                history[:] = mix64(history ^ padded[positions - offset])
        return histories.view(np.int64)


@dataclass(frozen=True)
class WordClasses:
    """The word-to-cell mapping and the distribution of training tokens over cells.

    The `frequent` words, sorted by hash, map to `own_cells`. All other words, including unseen
    ones, are hashed into the cells starting at `first_shared`.
    """

    frequent: np.ndarray
    own_cells: np.ndarray
    first_shared: int
    masses: np.ndarray

    def cells_of(self, hashes: np.ndarray) -> np.ndarray:
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        words = encoded.dictionary.to_numpy()
        cells = self.first_shared + words % (len(self.masses) - self.first_shared)
        _, word_indices, frequent_indices = np.intersect1d(
            words, self.frequent, True, return_indices=True
        )
        cells[word_indices] = self.own_cells[frequent_indices]
        return cells.take(encoded.indices.to_numpy())


class SoftmaxStep(NamedTuple):
    """One level of the hierarchical softmax for a batch of `tokens`, with one column per token.

    Attributes:
        slots: The active hash slot of each feature.
        chances: The predicted probability of each child class.
        taken: The index of the token's target class in the flattened `chances`.
        shares: The prior probability of the target class, ignoring context.
    """

    tokens: np.ndarray
    slots: np.ndarray
    chances: np.ndarray
    taken: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class SoftmaxModel:
    """The fixed-size part of the model: `weights` indexed by feature, child class and slot."""

    settings: MaxentSettings
    classes: WordClasses
    weights: np.ndarray

    def lifts(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 ratio of each token's conditional and unigram probabilities."""
        ratios = np.ones(len(tokens.hashes))
        for step in self._choices(tokens):
            ratios[step.tokens] *= step.chances.take(step.taken) / step.shares
        return np.log10(ratios)

    def gradient(self, batches: Iterable[Tokens]) -> np.ndarray:
        """Return the log-likelihood gradient, with slot hit counts appended on the child axis."""
        n_features, width, n_slots = self.weights.shape
        gradient = np.zeros((n_features, width + 1, n_slots), np.float32)
        for step in chain.from_iterable(map(self._choices, batches)):
            residuals = np.negative(step.chances, out=step.chances)
            residuals.ravel()[step.taken] += 1
            for (*child_grads, slot_counts), slots in zip(
                gradient, step.slots, strict=True
            ):
                slot_counts += np.bincount(slots, minlength=n_slots)
                for child_grad, residual in zip(child_grads, residuals, strict=True):
                    np.add.at(child_grad, slots, residual)
        return gradient

    def updated(self, gradient: np.ndarray, slot_counts: np.ndarray) -> Self:
        """Return the model after a damped Newton step, given `slot_counts` for all rounds so far.

        Child classes have roughly equal priors, so curvature is estimated from the counts. Adding
        the gradient magnitude keeps the step bounded when one child gets nearly all the hits.
        """
        settings = self.settings
        n_features = len(self.weights)
        curvature = slot_counts / settings.width + np.abs(gradient) + settings.prior
        weights = self.weights + settings.rate / n_features * gradient / curvature
        limit = _MAX_LOGIT / n_features
        return replace(self, weights=weights.clip(-limit, limit).astype(np.float32))

    @cached_property
    def _shares(self) -> list[np.ndarray]:
        """The child class priors for each level, with one column per parent class."""
        width = self.settings.width
        levels = range(self.settings.levels)
        masses = (
            self.classes.masses.reshape(width**n, width, -1).sum(axis=2).T
            for n in levels
        )
        return [
            (mass / mass.sum(axis=0).clip(1e-9)).astype(np.float32, "C")
            for mass in masses
        ]

    def _choices(self, tokens: Tokens) -> Iterator[SoftmaxStep]:
        """Yield the softmax steps along each token's path, skipping nodes with a single child."""
        settings = self.settings
        n_slots = self.weights.shape[2]
        cells = self.classes.cells_of(tokens.hashes)
        histories = tokens.histories(settings.contexts)
        for level, priors in enumerate(self._shares):
            paths = cells // settings.width ** (settings.levels - 1 - level)
            target_priors = priors.T.ravel().take(paths)
            active_tokens = np.flatnonzero(target_priors < 1)
            for start in range(0, len(active_tokens), _TOKEN_BATCH_SIZE):
                batch = active_tokens[start : start + _TOKEN_BATCH_SIZE]
                parents = paths.take(batch) // settings.width
                slots = histories.take(batch, axis=1) + (
                    parents + settings.width**level
                )
                slots &= n_slots - 1
                children = paths.take(batch) - parents * settings.width
                target_indices = children * len(batch) + np.arange(len(batch))
                probs = self._chances(slots, priors, parents)
                yield SoftmaxStep(
                    batch, slots, probs, target_indices, target_priors.take(batch)
                )

    def _chances(
        self, slots: np.ndarray, priors: np.ndarray, parents: np.ndarray
    ) -> np.ndarray:
        # Process one child class at a time to keep its weights in the CPU cache.
        probs = np.zeros((len(priors), len(parents)), np.float32)
        for child, prob in enumerate(probs):
            for weights, active_slots in zip(
                self.weights[:, child], slots, strict=True
            ):
                prob += weights.take(active_slots, mode="wrap")
            np.exp(prob, out=prob)
            prob *= priors[child].take(parents, mode="wrap")
        probs *= 1 / probs.sum(axis=0)
        return probs
