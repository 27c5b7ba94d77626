"""NumPy kernels that each task runs for the language model: a causal self-attention block and its gradient.

Tokens are embedded, attend to themselves and to earlier tokens in their window, and pass through a ReLU layer into a
two-level softmax, which predicts a token class and then a member of that class (Goodman, "Classes for Fast Maximum
Entropy Training", 2001). The last softmax entry is the root of a binary tree with one leaf per rare token (Morin and
Bengio, "Hierarchical Probabilistic Neural Network Language Model", 2005). With a single head, the query and key
projections are fused into one matrix, as are the value and output projections.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

PADDING = -1
# Clip attention scores to this magnitude so that their exponentials neither overflow nor underflow.
_SCORE_LIMIT = 30
# exp2 is faster than exp, so weights that feed an exponential are prescaled by log2(e).
_LOG2_E = math.log2(math.e)
_MAX_SAFE_SUM = 2.0**60
# Too small to affect a logit, but large enough that a product of three such values is still a normal float.
_NEGLIGIBLE_THRESHOLD = 2.0**-40
# A moment estimate takes over twice this many steps to decay from negligible to subnormal.
_STEPS_PER_SWEEP = 256


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. A window has ``context`` tokens and predicts the next token at its last ``stride`` positions.

    The defaults are small enough to train on and score a whole corpus on CPUs, at about a microsecond per token.
    ``rare`` is the number of tokens outside the two-level softmax and is determined by the tokenizer.
    """

    context: int = 16
    stride: int = 12
    width: int = 8
    hidden: int = 16
    classes: int = 24
    members: int = 24
    rare: int = 1

    def __post_init__(self):
        if not 0 < self.stride <= self.context or self.common < 2 or self.rare < 1:
            raise ValueError(
                "The stride must be from 1 to the context, with at least 2 common symbols and a rare one."
            )

    @property
    def common(self) -> int:
        """The number of tokens with their own softmax entry. These have the lowest token IDs."""
        return self.classes * self.members - 1

    @property
    def symbols(self) -> int:
        return self.common + self.rare

    @property
    def symbol_type(self) -> np.dtype:
        return np.dtype("<i2" if self.symbols < 2**15 else "<i4")

    @property
    def distances(self) -> np.ndarray:
        """The distance from each query position back to each key position; negative for future positions."""
        return np.arange(self.context - self.stride, self.context)[:, None] - np.arange(
            self.context
        )

    @cached_property
    def causal_mask(self) -> np.ndarray:
        return self.distances >= 0

    @cached_property
    def levels(self) -> np.ndarray:
        """A one-hot matrix that maps each logit to its softmax level: class or member."""
        return np.eye(2, dtype=np.float32).repeat([self.classes, self.members], axis=0)

    @cached_property
    def paths(self) -> np.ndarray:
        """The class and member logit indices of each softmax entry."""
        return np.stack(np.divmod(np.arange(self.common + 1), self.members), axis=1) + [
            0,
            self.classes,
        ]

    @property
    def tensors(self) -> list[tuple[int, ...]]:
        """The shape of each tensor in ``Weights``, in field order."""
        return [
            (self.symbols, self.width),
            (self.width, self.width),
            (self.stride, self.context),
            (self.width, self.hidden),
            (self.width, self.hidden),
            (self.classes, self.hidden),
            (self.classes, self.members, self.hidden),
            (self.rare, self.hidden),
        ]


class Weights(NamedTuple):
    """Views into the flat parameter vector that the optimiser updates and Spark averages.

    The rare-token tree uses heap indexing: the root is node 1, node ``n`` has children ``2n`` and ``2n + 1``, and the
    leaves are numbered after the internal nodes (forks).
    """

    embedding: np.ndarray
    query_key: np.ndarray
    position: np.ndarray
    residual: np.ndarray
    value: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray
    to_fork: np.ndarray


def unpack_weights(vector: np.ndarray, shape: ModelConfig) -> Weights:
    ends = np.cumsum([math.prod(dims) for dims in shape.tensors])
    return Weights(
        *(
            part.reshape(dims)
            for part, dims in zip(np.split(vector, ends[:-1]), shape.tensors)
        )
    )


def init_weight_vector(
    shape: ModelConfig, token_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Initialise weights to predict the unigram distribution, with attention biased towards nearby tokens."""
    n_params = sum(math.prod(dims) for dims in shape.tensors)
    vector = (
        np.random.default_rng(seed)
        .normal(0, shape.width**-0.5, n_params)
        .astype(np.float32)
    )
    weights = unpack_weights(vector, shape)
    weights.query_key[:] *= 0.1
    weights.position[:] = -np.abs(shape.distances - 1) / 2
    common_counts, rare_counts = np.split(token_counts + 0.5, [shape.common])
    counts = np.append(common_counts, rare_counts.sum()).reshape(
        shape.classes, shape.members
    )
    # A rare token may get too few updates to recover from a random initialisation.
    weights.embedding[shape.common :] = 0
    weights.to_class[:], weights.to_member[:], weights.to_fork[:] = 0, 0, 0
    weights.to_class[:, 0] = np.log(counts.sum(axis=1) / counts.sum())
    weights.to_member[:, :, 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
    subtree_counts = np.append(np.zeros(shape.rare), rare_counts)
    for node in range(shape.rare - 1, 0, -1):
        subtree_counts[node] = subtree_counts[2 * node] + subtree_counts[2 * node + 1]
    weights.to_fork[1:, 0] = np.log(subtree_counts[3::2] / subtree_counts[2::2])
    return vector


def build_windows(
    token_ids: np.ndarray, lengths: np.ndarray, shape: ModelConfig, bos_id: int
):
    """Split concatenated documents into overlapping windows in which every token is a target exactly once.

    Returns each window's inputs, targets and document index. Windows never cross document boundaries: inputs before
    the first token are ``bos_id``, and targets after the last token are ``PADDING``.
    """
    n_pad_rows = math.ceil((shape.context + 1) / shape.stride) - 1
    window_counts = -(-lengths // shape.stride)
    first_rows = np.cumsum(window_counts + n_pad_rows) - window_counts
    padded = np.full(
        (window_counts + n_pad_rows).sum() * shape.stride, PADDING, shape.symbol_type
    )
    for offset, doc_tokens in zip(
        first_rows * shape.stride, np.split(token_ids, np.cumsum(lengths)[:-1])
    ):
        padded[offset : offset + len(doc_tokens)] = doc_tokens
    doc_indices = np.repeat(np.arange(len(lengths)), window_counts)
    ends = (
        np.arange(len(doc_indices)) + (doc_indices + 1) * n_pad_rows + 1
    ) * shape.stride
    windows = np.lib.stride_tricks.sliding_window_view(padded, shape.context + 1)[
        ends - shape.context - 1
    ]
    inputs = np.where(
        windows[:, :-1] == PADDING, padded.dtype.type(bos_id), windows[:, :-1]
    )
    return inputs, np.ascontiguousarray(windows[:, -shape.stride :]), doc_indices


class ForwardPass:
    """A forward pass over a batch of windows that caches activations for backpropagation."""

    def __init__(
        self,
        weights: Weights,
        shape: ModelConfig,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        self.weights = weights
        self.shape = shape
        self.inputs = inputs
        self._attend()
        self._predict(targets.ravel())

    def log_probabilities(self) -> np.ndarray:
        """Return each target's natural log probability, indexed by window and position; zero for padding."""
        class_log_probs, member_log_probs = (
            self.target_logits - np.log2(self.totals)
        ).T
        log_probs = np.zeros(len(self.own), self.totals.dtype)
        log_probs[self.order] = (class_log_probs + member_log_probs) / _LOG2_E
        branch_log_probs = np.minimum(self.margins, 0) - np.log1p(
            np.exp(-np.abs(self.margins))
        )
        log_probs[self.rare] += np.einsum(
            "ij,ij->i", branch_log_probs, np.abs(self.turns)
        )
        return log_probs.reshape(-1, self.shape.stride)

    def write_gradient(self, grads: Weights) -> None:
        """Write the gradient of the mean negative log-likelihood to ``grads``.

        This overwrites the cached activations, so it can only be called once per pass. ``grads.embedding`` and
        ``grads.to_fork`` must be zeroed beforehand.
        """
        grad_hidden = self._softmax_gradient(grads)
        grad_hidden[self.rare] += self._tree_gradient(grads)
        grad_hidden *= self.is_active
        self._attention_gradient(grad_hidden, grads)

    def _attend(self) -> None:
        """Compute causal self-attention.

        ``attention`` stays unnormalised, since dividing the smaller output by the row sums in ``mass`` is equivalent.
        """
        weights, shape = self.weights, self.shape
        self.seen = weights.embedding.take(self.inputs, axis=0)
        self.own = self.seen[:, -shape.stride :].reshape(-1, shape.width)
        self.queries = (self.own @ (weights.query_key * _LOG2_E)).reshape(
            -1, shape.stride, shape.width
        )
        self.keys = np.ascontiguousarray(self.seen.transpose(0, 2, 1))
        self.attention = attention = self.queries @ self.keys
        np.exp2(
            attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention), out=attention
        )
        attention *= np.exp(weights.position) * shape.causal_mask
        self.mass = attention.reshape(-1, shape.context) @ np.ones(
            (shape.context, shape.width), attention.dtype
        )
        self.attended = (attention @ self.seen).reshape(-1, shape.width)
        self.attended /= self.mass

    def _predict(self, targets: np.ndarray) -> None:
        """Compute the hidden and output layers.

        Targets are sorted by class so that one matrix product per class yields the logits of both softmax levels.
        """
        weights, shape = self.weights, self.shape
        hidden = self.own @ weights.residual
        hidden += self.attended @ weights.value
        self.is_active = hidden > 0
        hidden *= self.is_active
        # Fix the first hidden unit at 1 so that its output weights act as biases.
        hidden[:, 0], self.is_active[:, 0] = 1, False
        self._descend(hidden, targets)
        targets = np.minimum(targets, shape.common)

        # Padding maps to class -1, which sorts first and is dropped.
        classes = (targets // shape.members).astype(np.min_scalar_type(-shape.classes))
        order = np.argsort(classes, kind="stable")
        starts = classes.take(order).searchsorted(
            np.arange(shape.classes, dtype=classes.dtype)
        )
        self.order, starts = order[starts[0] :], (starts - starts[0]).tolist()
        self.hidden, self.runs = hidden.take(self.order, axis=0), list(
            map(slice, starts, [*starts[1:], None])
        )
        self.picks = shape.paths.take(targets.take(self.order), axis=0)
        self.picks += (np.arange(self.picks.size) >> 1).reshape(-1, 2) * len(
            shape.levels
        )

        class_weights = np.broadcast_to(
            weights.to_class, (shape.classes, *weights.to_class.shape)
        )
        self.outputs = np.concatenate([class_weights, weights.to_member], axis=1)
        with np.errstate(over="ignore", invalid="ignore"):
            self._exponentiate(self._logits())
        if (
            not 1 / _MAX_SAFE_SUM
            < self.totals.min()
            <= self.totals.max()
            < _MAX_SAFE_SUM
        ):
            # Subtracting each level's maximum logit is always numerically stable, but costs two extra passes.
            level_logits = np.hsplit(self._logits(), [shape.classes])
            self._exponentiate(
                np.hstack(
                    [
                        logits - logits.max(axis=1, keepdims=True)
                        for logits in level_logits
                    ]
                )
            )

    def _descend(self, hidden: np.ndarray, targets: np.ndarray) -> None:
        """Compute the margins along each rare target's tree path.

        ``turns`` is -1 (left) or 1 (right) at each ancestor node, and shorter paths are padded with 0.
        """
        shape = self.shape
        self.rare = np.flatnonzero(targets >= shape.common)
        leaves = targets.take(self.rare).astype(np.intp) - shape.common + shape.rare
        nodes = leaves[:, None] >> np.arange((shape.rare - 1).bit_length())
        self.forks = nodes >> 1
        self.turns = ((2 * (nodes & 1) - 1) * (self.forks > 0)).astype(hidden.dtype)
        self.rare_hidden = hidden.take(self.rare, axis=0)
        self.fork_outputs = self.weights.to_fork.take(self.forks, axis=0)
        self.margins = (self.fork_outputs @ self.rare_hidden[:, :, None])[
            :, :, 0
        ] * self.turns

    def _logits(self) -> np.ndarray:
        logits = np.empty((len(self.hidden), self.outputs.shape[1]), self.hidden.dtype)
        for projection, rows in zip(
            np.multiply(self.outputs.transpose(0, 2, 1), _LOG2_E, order="C"), self.runs
        ):
            self.hidden[rows].dot(projection, logits[rows])
        return logits

    def _exponentiate(self, logits: np.ndarray) -> None:
        self.target_logits = logits.take(self.picks)
        self.odds = np.exp2(logits, out=logits)
        self.totals = self.odds @ self.shape.levels

    def _softmax_gradient(self, grads: Weights) -> np.ndarray:
        """Backpropagate through the softmax one class at a time, overwriting activations for CPU cache locality."""
        self.odds.ravel()[self.picks.ravel()] = (
            np.exp2(self.target_logits) - self.totals
        ).ravel()
        inv_totals = np.reciprocal(self.totals)
        level_scale = np.divide(self.shape.levels.T, len(self.odds), order="C")
        grad_outputs = np.empty_like(self.outputs)
        grad_sorted = self.hidden
        for projection, grad_projection, rows in zip(
            self.outputs, grad_outputs, self.runs
        ):
            grad_logits = inv_totals[rows].dot(level_scale)
            hidden = grad_sorted[rows]
            grad_logits *= self.odds[rows]
            grad_logits.T.dot(hidden, grad_projection)
            grad_logits.dot(projection, hidden)
        grad_outputs[:, : self.shape.classes].sum(axis=0, out=grads.to_class)
        grads.to_member[:] = grad_outputs[:, self.shape.classes :]
        # View each row as a single element so that one put() restores the original row order.
        grad_hidden = np.zeros(self.is_active.shape, grad_sorted.dtype)
        row_dtype = f"V{grad_sorted[0].nbytes}"
        grad_hidden.view(row_dtype).put(self.order, grad_sorted.view(row_dtype))
        return grad_hidden

    def _tree_gradient(self, grads: Weights) -> np.ndarray:
        grad_logits = (
            self.turns * (np.tanh(self.margins / 2) - 1) / (2 * len(self.order))
        )
        _scatter_add(
            grads.to_fork,
            self.forks,
            np.einsum("ij,ik->ijk", grad_logits, self.rare_hidden),
        )
        return (grad_logits[:, None] @ self.fork_outputs)[:, 0]

    def _attention_gradient(self, grad_hidden: np.ndarray, grads: Weights) -> None:
        weights, shape = self.weights, self.shape
        np.matmul(self.own.T, grad_hidden, out=grads.residual)
        np.matmul(self.attended.T, grad_hidden, out=grads.value)
        grad_attended = grad_hidden @ weights.value.T.copy()
        grad_attended /= self.mass
        weighted_mean = (grad_attended * self.attended) @ np.ones(
            (shape.width, shape.context), grad_hidden.dtype
        )
        grad_attended = grad_attended.reshape(self.queries.shape)
        grad_scores = grad_attended @ self.keys
        grad_scores -= weighted_mean.reshape(grad_scores.shape)
        grad_scores *= self.attention
        grad_scores.sum(axis=0, out=grads.position)
        grad_queries = (grad_scores @ self.seen).reshape(-1, shape.width)
        np.matmul(self.own.T, grad_queries, out=grads.query_key)

        grad_query_embeddings = grad_hidden @ weights.residual.T.copy()
        grad_query_embeddings += grad_queries @ weights.query_key.T.copy()
        grad_embeddings = grad_scores.transpose(0, 2, 1) @ self.queries
        grad_embeddings *= 1 / _LOG2_E
        grad_embeddings += self.attention.transpose(0, 2, 1) @ grad_attended
        grad_embeddings[:, -shape.stride :] += grad_query_embeddings.reshape(
            self.queries.shape
        )
        _scatter_add(grads.embedding, self.inputs, grad_embeddings)


def _scatter_add(table: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` in place to the rows of ``table`` at ``indices``, which may contain duplicates.

    Adding column by column is several times faster than adding whole rows.
    """
    indices = indices.ravel().astype(np.intp)
    for column, updates in zip(table.T, values.reshape(-1, table.shape[1]).T):
        np.add.at(column, indices, updates)


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates a copy of ``vector`` batch by batch.

    Embeddings and tree nodes get sparse updates: a step only touches the rows its batch uses, so a large vocabulary
    adds little cost.

    Weights and moment estimates with no gradient decay at every step. They are flushed to zero before they become
    subnormal, because even a few subnormal floats make a matrix product many times slower.
    """

    def __init__(self, vector: np.ndarray, shape: ModelConfig):
        self.vector = vector.copy()
        self.shape = shape
        self.steps = 0
        self.gradient, self.mean, self.square = np.zeros((3, len(vector)), vector.dtype)
        state = self.vector, self.gradient, self.mean, self.square
        self.weights, self.gradients, *_ = views = [
            unpack_weights(part, shape) for part in state
        ]
        self.embeddings = [view.embedding for view in views]
        self.forks = [view.to_fork for view in views]
        self.dense = [
            part[self.weights.embedding.size : -self.weights.to_fork.size]
            for part in state
        ]

    def step(
        self, inputs: np.ndarray, targets: np.ndarray, rate: float, decay: float = 0.0
    ) -> None:
        forward = ForwardPass(self.weights, self.shape, inputs, targets)
        forward.write_gradient(self.gradients)
        self.steps += 1
        self._update(self.dense, rate, decay)
        self._update_rows(self.embeddings, inputs, rate, decay)
        self._update_rows(self.forks, forward.forks, rate, decay)
        if self.steps % _STEPS_PER_SWEEP == 1:
            self.vector[np.abs(self.vector) < _NEGLIGIBLE_THRESHOLD] = 0
            self.mean[np.abs(self.mean) < _NEGLIGIBLE_THRESHOLD] = 0
            self.square[self.square < _NEGLIGIBLE_THRESHOLD**2] = 0

    def _update_rows(
        self, tables: list[np.ndarray], indices: np.ndarray, rate: float, decay: float
    ) -> None:
        is_used = np.zeros(len(tables[0]), bool)
        is_used[indices.astype(np.intp)] = True
        unique_indices = np.flatnonzero(is_used)
        row_dtype = f"V{tables[0][0].nbytes}"
        state = [table.take(unique_indices, axis=0) for table in tables]
        self._update(state, rate, decay)
        for table, part in zip(tables, state):
            table.view(row_dtype).put(unique_indices, part.view(row_dtype))

    def _update(self, state: list[np.ndarray], rate: float, decay: float) -> None:
        params, grad, first_moment, second_moment = state
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad * grad - second_moment)
        step_size = rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        params *= 1 - rate * decay
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        grad[:] = 0
