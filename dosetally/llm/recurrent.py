"""A GRU language model (Cho et al., 2014) for next-token prediction over a fixed vocabulary.

The output is a class-factored softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001):
one softmax predicts the class and a second the token within it, so a token costs
``classes + class_size`` terms rather than their product. Token 0 marks the end of a sequence. As an
input, it starts the next sequence and resets the hidden state.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from dosetally.llm.training import Adam, split_weight_views
from dosetally.llm.words import sizes_to_bounds

END = 0

# Tokens per window: large enough to amortize call overhead, small enough to fit in the CPU cache.
_WINDOW_TOKENS = 8192
_SCORING_LANES = 512


@dataclass(frozen=True)
class NetworkShape:
    """Model dimensions: hidden size, number of output classes and tokens per class."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32

    @property
    def units(self) -> int:
        """The vocabulary size."""
        return self.classes * self.class_size

    @property
    def arrays(self) -> list[tuple[int, ...]]:
        """Shapes of the input, recurrent, class and member weights. Output rows end in a bias."""
        return [
            (3, self.units, self.hidden),
            (3, self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]


class GatedNetwork:
    """A GRU backed by a flat weight vector. The gate order is reset, update, candidate."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray) -> None:
        self.shape, self.weights = shape, weights
        self.inputs, self.recurrent, self.classes, self.members = split_weight_views(
            weights, shape.arrays
        )

    @classmethod
    def untrained(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int
    ) -> GatedNetwork:
        """Initialize a network that predicts the unigram distribution regardless of context."""
        network = cls(shape, np.zeros(sum(map(math.prod, shape.arrays)), np.float32))
        rng = np.random.default_rng(seed)
        network.inputs[:] = rng.normal(0, 0.1, network.inputs.shape)
        network.recurrent[:] = rng.normal(0, 0.1, network.recurrent.shape)
        # Bias the update gate toward the previous state so it persists beyond a few tokens.
        network.inputs[1] += 1
        by_class = frequencies.reshape(shape.classes, shape.class_size)
        network.classes[..., -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.members[..., -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each sequence, including its end token.

        Sequences are batched by length, and each carries its hidden state across windows.
        """
        lengths = np.diff(bounds)
        input_ids = np.roll(tokens, 1)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths)
        for batch in np.split(
            longest_first, range(_SCORING_LANES, len(lengths), _SCORING_LANES)
        ):
            state, start = self._blank_state(len(batch)), 0
            while len(batch := batch[lengths[batch] > start]):
                stop = min(start + _WINDOW_TOKENS // len(batch), lengths[batch[0]])
                steps = np.arange(start, stop)[:, None]
                indices = bounds[batch] + np.minimum(steps, lengths[batch] - 1)
                states = self._run(
                    self.inputs.take(input_ids[indices], axis=1), state[: len(batch)]
                )
                log_probs, _ = self._predict(states, tokens[indices])
                totals[batch] += log_probs.sum(
                    axis=0, where=steps < lengths[batch], dtype=np.float64
                )
                state, start = states[-1], stop
        return totals

    def learn(
        self, tokens: np.ndarray, window: int, steps: int, learning_rate: float
    ) -> None:
        """Train one epoch on concatenated sequences, in about ``steps`` truncated BPTT updates.

        The tokens are split into a batch of parallel streams, the last of which wraps around. The
        hidden state carries over between windows, but gradients do not.
        """
        batch_size = math.ceil(len(tokens) / (window * steps))
        steps = math.ceil(len(tokens) / (window * batch_size))
        input_ids, targets = (
            np.resize(stream, (batch_size, steps, window)).transpose(1, 2, 0)
            for stream in (np.roll(tokens, 1), tokens)
        )
        optimizer = Adam(self.weights, learning_rate, steps)
        state = self._blank_state(batch_size)
        for step in range(steps):
            _, gradient, state = self.window_loss(input_ids[step], targets[step], state)
            optimizer.step(gradient / max(float(np.linalg.norm(gradient)), 1.0))

    def window_loss(
        self, input_ids: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (time, batch) window."""
        grads = GatedNetwork(self.shape, np.zeros_like(self.weights))
        sequence_starts = [np.flatnonzero(tokens == END) for tokens in input_ids]
        gate_inputs = self.inputs.take(input_ids, axis=1)
        tape = []
        states = self._run(gate_inputs, state, sequence_starts, tape)
        log_probs, state_grads = self._predict(states, targets, grads)

        # The backward pass reuses ``gate_inputs`` to store the gate pre-activation gradients.
        carry_grad = np.zeros_like(state)
        recurrent_t = self.recurrent.transpose(0, 2, 1).copy()
        for step in reversed(range(len(tape))):
            prev_state, reset, update, gated_hidden, candidate = tape[step]
            total_grad = state_grads[step] + carry_grad
            carry_grad = total_grad * update
            candidate_grad = total_grad - carry_grad
            gate_grads = gate_inputs[:, step]
            np.multiply(candidate_grad, 1 - candidate * candidate, out=gate_grads[2])
            np.multiply(candidate_grad, states[step] - candidate, out=gate_grads[1])
            projection_grad = gate_grads[2] * reset
            np.multiply(
                gate_grads[2] - projection_grad, gated_hidden, out=gate_grads[0]
            )
            for gate, gate_grad in enumerate(
                [gate_grads[0], gate_grads[1], projection_grad]
            ):
                grads.recurrent[gate] += prev_state.T @ gate_grad
                carry_grad += gate_grad @ recurrent_t[gate]
            carry_grad[sequence_starts[step]] = 0

        hidden_size = self.shape.hidden
        indices = (
            input_ids.astype(np.int64)[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        for gate in range(3):
            np.add.at(
                grads.inputs[gate].reshape(-1), indices, gate_inputs[gate].ravel()
            )
        return -float(log_probs.mean()), grads.weights / targets.size, states[-1]

    def _blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((batch_size, self.shape.hidden), self.weights.dtype)

    def _run(
        self,
        gate_inputs: np.ndarray,
        state: np.ndarray,
        sequence_starts: list[np.ndarray] | None = None,
        tape: list | None = None,
    ) -> np.ndarray:
        """Run the forward pass and return the hidden state after each step.

        ``sequence_starts`` holds, for each step, the batch indices that start a new sequence.
        """
        states = np.empty_like(gate_inputs[0])
        for step in range(len(states)):
            if sequence_starts and len(sequence_starts[step]):
                state = state.copy()
                state[sequence_starts[step]] = 0
            projections = state @ self.recurrent
            projections[:2] += gate_inputs[:2, step]
            reset, update = _sigmoid_in_place(projections[:2])
            gated_hidden = reset * projections[2]
            candidate = np.tanh(gate_inputs[2, step] + gated_hidden)
            if tape is not None:
                tape.append((state, reset, update, gated_hidden, candidate))
            state = np.add(candidate, update * (state - candidate), out=states[step])
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: GatedNetwork | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute target log-probabilities and, given ``grads``, gradients of the summed loss."""
        classes, members = np.divmod(targets.ravel(), self.shape.class_size)
        order = np.argsort(classes, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        bounds = pairwise(sizes_to_bounds(np.bincount(classes)).tolist())
        class_spans = [
            (i, slice(start, end))
            for i, (start, end) in enumerate(bounds)
            if start < end
        ]
        hidden = np.ones((len(order), self.shape.hidden + 1), states.dtype)
        hidden[:, :-1] = states.reshape(len(order), -1).take(order, axis=0)

        class_logits = self.classes @ hidden.T
        member_logits = np.empty((self.shape.class_size, len(order)), hidden.dtype)
        for class_id, span in class_spans:
            np.matmul(
                self.members[class_id], hidden[span].T, out=member_logits[:, span]
            )
        log_probs = _log_softmax_in_place(
            class_logits, classes[order], grads is not None
        )
        log_probs += _log_softmax_in_place(
            member_logits, members[order], grads is not None
        )
        log_probs = log_probs[inverse_order].reshape(targets.shape)
        if grads is None:
            return log_probs, None

        np.matmul(class_logits, hidden, out=grads.classes)
        state_grads = np.empty((len(order), self.shape.hidden), hidden.dtype)
        for class_id, span in class_spans:
            logit_grads = member_logits[:, span]
            np.matmul(logit_grads, hidden[span], out=grads.members[class_id])
            np.matmul(
                logit_grads.T, self.members[class_id, :, :-1], out=state_grads[span]
            )
        state_grads += class_logits.T @ self.classes[:, :-1]
        return log_probs, state_grads.take(inverse_order, axis=0).reshape(states.shape)


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def _log_softmax_in_place(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log-probability of the target row in each column.

    Overwrites ``logits``. With ``compute_grad``, it holds the loss gradient on return.
    """
    target_indices = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_indices)
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits /= exp_sums
        logits.reshape(-1)[target_indices] -= 1
    return target_logits - np.log(exp_sums)
