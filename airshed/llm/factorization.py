"""Full-batch training of a factorization machine on sparse examples.

The parameters form a matrix with one column per hashed term. Row 0 holds the linear weights and the
remaining rows hold the latent factors. One extra column stores the bias as its weight. Throughout
this module, ``places`` are flat, row-major indices into this matrix.

L1 regularization keeps nearly all parameters at zero. Each step therefore computes gradients only
for a working set, and every few steps all other parameters are screened for inclusion.
"""

import logging
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple, Protocol

import numpy as np

logger = logging.getLogger(__name__)

NUM_BUCKETS = 1 << 18
BIAS, COLUMNS = NUM_BUCKETS, NUM_BUCKETS + 1

_BLOCK_TERMS, _BLOCK_ROWS = 1 << 21, 1 << 16
# L1 and L2 regularization strength for the factors, relative to the loss summed over examples.
_FACTOR_PENALTY = 2.0
_WORKING_SETS = 120
_STEPS_PER_SET = 10
_SEED_STEPS = 8
_HALVINGS = 20
_MEMORY = 10
# A working set admits at most this many new parameters plus the number already active.
_MAX_NEW_PARAMS = 4096
# Stop once a working set improves the objective by less than this fraction.
_TOLERANCE = 0.01
# Multiples of this step sum exactly in floating point, so sums do not depend on example order.
_ROUNDING_STEP = 2.0**-24


class Block(NamedTuple):
    """Examples in sparse column layout: terms, per-term counts and concatenated row indices."""

    labels: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    def only(self, terms: np.ndarray) -> "Block":
        """Return the same examples restricted to the given terms."""
        if (mask := np.isin(self.terms, terms, kind="table")).all():
            return self
        rows = self.rows[np.repeat(mask, self.sizes)]
        return Block(self.labels, self.terms[mask], self.sizes[mask], rows)

    def widened(self) -> "Block":
        """Cast the indices to ``np.intp`` so NumPy does not convert them on every use."""
        return self._replace(
            terms=self.terms.astype(np.intp), rows=self.rows.astype(np.intp)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each term, sum the per-example values over the examples that contain it."""
        return np.add.reduceat(values.take(self.rows), self.sizes.cumsum() - self.sizes)


class Point(NamedTuple):
    """A sparse parameter vector with sorted indices. Omitted parameters are zero."""

    places: np.ndarray
    values: np.ndarray

    def at(self, places: np.ndarray) -> np.ndarray:
        pos = np.searchsorted(self.places, places)
        return np.append(self.values, 0)[pos] * (
            np.append(self.places, -1)[pos] == places
        )

    def without_zeros(self) -> "Point":
        return Point(self.places[self.values != 0], self.values[self.values != 0])


class Examples(Protocol):
    """Interface to the training examples, independent of where they are stored."""

    def sums(
        self, point: Point, places: np.ndarray, unsigned: bool = False
    ) -> np.ndarray:
        """Sum :func:`compute_partial_gradient_and_loss` over all examples."""

    def maybe_steep(
        self, point: Point, limits: np.ndarray, unsigned: bool = False
    ) -> np.ndarray:
        """Return a sorted superset of indices whose absolute gradient exceeds their row's limit."""

    def narrowed(self, terms: np.ndarray) -> AbstractContextManager["Examples"]:
        """Restrict the examples to the given terms for repeated evaluation."""


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def batch_examples(examples: Iterable[tuple[bool, np.ndarray]]) -> Iterator[Block]:
    """Batch (label, distinct terms) pairs into blocks of bounded size."""

    def build_block() -> Block:
        labels, row_terms = zip(*buffer, strict=True)
        entries = np.concatenate(row_terms, dtype=np.int64)
        entries *= _BLOCK_ROWS
        entries += np.repeat(
            np.arange(len(row_terms), dtype=np.uint16), list(map(len, row_terms))
        )
        entries.sort()
        rows = entries.astype(np.uint16)
        entries //= _BLOCK_ROWS
        terms = np.flatnonzero(sizes := np.bincount(entries)).astype(np.int32)
        return Block(np.array(labels), terms, sizes[terms].astype(np.int32), rows)

    buffer, size = [], 0
    for label, terms in examples:
        buffer.append((label, terms))
        if (size := size + len(terms)) >= _BLOCK_TERMS or len(buffer) == _BLOCK_ROWS:
            yield build_block()
            buffer, size = [], 0
    if buffer:
        yield build_block()


def compute_partial_gradient_and_loss(
    point: Point, places: np.ndarray, blocks: Iterable[Block], unsigned: bool = False
) -> np.ndarray:
    """Return the blocks' logistic loss gradient at ``places``, with the loss appended.

    Args:
        unsigned: Use absolute residuals so that they do not cancel out.
    """
    rows, terms, columns = _unravel_param_indices(places)
    gradient = np.zeros((rows.max(initial=0) + 1, len(terms)))
    loss = 0.0
    for block, losses, contributions in _iter_block_losses(point, blocks, unsigned):
        filtered = block.only(terms).widened()
        loss = loss + losses.sum()
        positions = np.searchsorted(terms, filtered.terms)
        for row, contribution in zip(gradient, contributions):
            if contribution.any():
                row[positions] += filtered.totals(contribution)
        gradient[0, terms == BIAS] += contributions[0].sum()
    return np.append(gradient[rows, columns], loss)


def large_gradient_bitmap(
    point: Point, limits: np.ndarray, blocks: Iterable[Block], unsigned: bool = False
) -> np.ndarray:
    """Return a bitmap of parameters whose absolute gradient over the blocks exceeds their limit."""
    gradient = np.zeros((len(limits), COLUMNS))
    for block, _, contributions in _iter_block_losses(point, blocks, unsigned):
        block = block.widened()
        for row, contribution in zip(gradient, contributions):
            if contribution.any():
                row[block.terms] += block.totals(contribution)
    places, values = (array[point.places >= COLUMNS] for array in point)
    gradient.flat[places] -= gradient[0, places % COLUMNS] * values
    return np.packbits(
        [np.abs(row) > limit for row, limit in zip(gradient, limits, strict=True)]
    )


def loss_and_gradient(examples: Examples, point: Point, places: np.ndarray) -> tuple:
    """Return the total loss and its gradient at ``places``, excluding self-interactions."""
    requested = np.union1d(places, places % COLUMNS)
    sums = examples.sums(point.without_zeros(), requested)
    raw_gradient = Point(requested, sums[:-1])
    self_interactions = (
        raw_gradient.at(places % COLUMNS) * point.at(places) * (places >= COLUMNS)
    )
    return sums[-1], raw_gradient.at(places) - self_interactions


def fit(
    examples: Examples, weight_penalties: np.ndarray, rank: int, bias: float
) -> np.ndarray:
    """Minimize the regularized loss over the linear weights, then over all parameters jointly."""
    penalties = np.append(weight_penalties, 0)
    weights = _minimize(
        examples, Point(np.array([BIAS]), np.array([bias])), penalties, 0
    )
    params = np.zeros((1 + rank, COLUMNS))
    params.put(
        *_minimize(examples, _init_factors(examples, weights, rank), penalties, rank)
    )
    return params


def _unravel_param_indices(
    places: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each index's row, the distinct terms, and each index's position among those terms."""
    rows, terms = np.divmod(places, COLUMNS)
    return rows, *np.unique(terms, return_inverse=True)


def _iter_block_losses(
    point: Point, blocks: Iterable[Block], unsigned: bool
) -> Iterator[tuple]:
    """Yield each block with its per-example losses and gradient contributions by parameter row."""
    rows, terms, columns = _unravel_param_indices(point.places)
    params = np.zeros((rows.max(initial=0) + 1, len(terms)))
    params[rows, columns] = point.values
    params[0] -= sum(map(np.square, params[1:])) / 2
    for block in blocks:
        labels, block_terms, counts, row_ids = block.only(terms).widened()
        linear, *sums = (
            (
                np.bincount(row_ids, np.repeat(row, counts), len(labels))
                if row.any()
                else 0 * labels
            )
            for row in params[:, np.searchsorted(terms, block_terms)]
        )
        logits = point.at(BIAS) + linear + sum(map(np.square, sums)) / 2
        errors = (
            np.abs(sigmoid(logits) - labels) if unsigned else sigmoid(logits) - labels
        )
        losses = np.logaddexp(0, np.where(labels, -logits, logits))
        yield block, _round_to_step(losses), [
            _round_to_step(errors * scale) for scale in (1, *sums)
        ]


def _round_to_step(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _ROUNDING_STEP) * _ROUNDING_STEP


def _normalize(values: np.ndarray, order: int = 2) -> np.ndarray:
    return values / max(np.linalg.norm(values, order), _ROUNDING_STEP)


def _init_factors(examples: Examples, weights: Point, rank: int) -> Point:
    """Initialize the factors by sparse power iteration on the pairs the linear model fits worst.

    Small random factors have near-zero gradients, so regularization would shrink them to zero. A
    pair's gain is bounded by the summed absolute residuals of either term, so only terms for which
    that sum exceeds the factor penalty are initialized. Others can still enter a later working set.
    """
    terms = examples.maybe_steep(weights, np.array([_FACTOR_PENALTY]), unsigned=True)
    terms = terms[examples.sums(weights, terms, unsigned=True)[:-1] > _FACTOR_PENALTY]
    if not rank or not len(terms):
        return weights
    places = (np.arange(1, rank + 1)[:, None] * COLUMNS + terms).ravel()

    def with_factors(rows: np.ndarray) -> Point:
        return Point(*map(np.append, weights, (places, rows)))

    factors = np.array(
        [*map(_normalize, np.random.default_rng(0).normal(size=(rank, len(terms))))]
    )
    with examples.narrowed(np.append(terms, weights.places)) as subset:
        for _ in range(_SEED_STEPS):
            gradient = loss_and_gradient(subset, with_factors(factors / 100), places)[1]
            for i, row in enumerate(factors):
                row -= _normalize(gradient.reshape(factors.shape)[i])
                for prev_row in factors[:i]:
                    row -= (row * prev_row).sum() * prev_row
                row[:] = _normalize(
                    np.sign(row) * np.maximum(np.abs(row) - np.abs(row).max() / 4, 0)
                )
    return with_factors(
        2 * np.array([_normalize(row, 1) for row in factors])
    ).without_zeros()


class _Objective(NamedTuple):
    """The regularized loss as a function of the parameters at ``places``, with all others zero."""

    examples: Examples
    places: np.ndarray
    penalties: np.ndarray

    def __call__(self, values: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the objective value and the gradient of its smooth part (excluding L1)."""
        loss, gradient = loss_and_gradient(
            self.examples, Point(self.places, values), self.places
        )
        is_bias = self.places == BIAS
        factors = values * (self.places >= COLUMNS)
        reg_terms = (
            self.penalties * np.abs(values) + _FACTOR_PENALTY * np.square(factors) / 2
        )
        # A pseudocount of 0.5 per class keeps the bias finite.
        (bias,) = values[is_bias]
        gradient += _FACTOR_PENALTY * factors + is_bias * (sigmoid(bias) - 0.5)
        return (
            loss + np.logaddexp(0, bias) - bias / 2 + reg_terms[values != 0].sum(),
            gradient,
        )


def _minimize(
    examples: Examples, point: Point, weight_penalties: np.ndarray, rank: int
) -> Point:
    """Optimize successive working sets of active parameters and candidates that reduce the loss.

    Initially almost every parameter is a candidate, but few remain once those with the largest
    gradients are updated. These are admitted first, and convergence requires that no candidate was
    left out.
    """
    limits = np.array([weight_penalties.max()] + [_FACTOR_PENALTY] * rank)
    # The few weights with a lower penalty, including the bias, bypass screening.
    unscreened = np.flatnonzero(weight_penalties < limits[0])
    history = deque(maxlen=_MEMORY)
    for _ in range(_WORKING_SETS):
        places = np.union1d(
            np.append(point.places, unscreened), examples.maybe_steep(point, limits)
        )
        penalties = np.where(
            places < COLUMNS, weight_penalties[places % COLUMNS], _FACTOR_PENALTY
        )
        values = point.at(places)
        old_loss, gradient = _Objective(examples, places, penalties)(values)
        active = (values != 0) | (places == BIAS)
        gain = np.abs(gradient) - penalties
        candidates = np.flatnonzero(~active & (gain > 0))
        admitted = candidates[
            np.argsort(-gain[candidates], kind="stable")[
                : _MAX_NEW_PARAMS + active.sum()
            ]
        ]
        active[admitted] = True
        with examples.narrowed(places[active] % COLUMNS) as subset:
            objective = _Objective(subset, places[active], penalties[active])
            values, loss = _run_owlqn(
                objective, values[active], old_loss, gradient[active], history
            )
        point = Point(places[active], values).without_zeros()
        if old_loss - loss < _TOLERANCE * loss and len(admitted) == len(candidates):
            return point
    logger.warning(
        "the fit was ended after %d working sets, still gaining", _WORKING_SETS
    )
    return point


def _run_owlqn(
    objective: _Objective,
    values: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    history: deque,
) -> tuple[np.ndarray, float]:
    """Run a few OWL-QN steps (Andrew and Gao, 2007) and return the new parameters and loss."""
    _, places, penalties = objective
    for _ in range(_STEPS_PER_SET):
        old_values = values
        old_grad = gradient
        old_loss = loss
        signs = np.sign(
            np.where(
                old_values == 0, -old_grad * (np.abs(old_grad) > penalties), old_values
            )
        )
        pseudo_grad = (old_grad + penalties * signs) * np.abs(signs)
        direction = _lbfgs_direction(Point(places, pseudo_grad), history)
        for halvings in range(_HALVINGS if pseudo_grad.any() else 0):
            values = signs * np.maximum(
                signs * (old_values + direction / 2**halvings), 0
            )
            (loss, gradient), param_delta = objective(values), values - old_values
            if loss < old_loss + 1e-4 * min((pseudo_grad * param_delta).sum(), 0):
                break
        else:
            return old_values, old_loss
        grad_delta = (gradient - old_grad) * (param_delta != 0)
        if (curvature := (param_delta * grad_delta).sum()) > 0:
            history.append((places, param_delta, grad_delta, curvature))
    return values, loss


def _lbfgs_direction(gradient: Point, history: deque) -> np.ndarray:
    """Compute the working set's search direction with the L-BFGS two-loop recursion."""
    if not history:
        return -_normalize(gradient.values)
    support = np.unique(
        np.concatenate([gradient.places, *(places for places, *_ in history)])
    )
    updates = [(np.searchsorted(support, places), *rest) for places, *rest in history]
    step, alphas = -gradient.at(support), []
    for places, param_delta, grad_delta, curvature in reversed(updates):
        alphas.append((param_delta * step[places]).sum() / curvature)
        step[places] -= alphas[-1] * grad_delta
    *_, grad_delta, curvature = updates[-1]
    step *= curvature / np.square(grad_delta).sum()
    for places, param_delta, grad_delta, curvature in updates:
        step[places] += (
            alphas.pop() - (grad_delta * step[places]).sum() / curvature
        ) * param_delta
    return step[np.searchsorted(support, gradient.places)]
