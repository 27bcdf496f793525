"""NumPy implementation of a GRU (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

A symbol's probability is P(class) * P(symbol | class), so the cost per step scales with the square
root of the vocabulary size. Texts are batched as the columns of a single hidden state matrix.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from dealvault.llm.words import counts_to_bounds, bounds_to_group_ids

# Number of hidden states per output layer batch during scoring.
SCORED_TOGETHER = 6000
# Hidden states lie in [-1, 1], and training bounds each output's bias and the L1 norm of its weights by this value.
# exp(logit) therefore always fits in float32, so the softmax can skip the usual max subtraction.
OUTPUT_LIMIT = 40.0
HALF = np.float32(0.5)


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. Symbol s is member ``s % class_size`` of class ``s // class_size``."""

    classes: int = 64
    class_size: int = 64
    hidden: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """The shape of each parameter array. The last column of an output layer is its bias."""
        hidden_size = self.hidden
        gate_size = 3 * self.hidden
        output_shapes = [
            (self.classes, hidden_size + 1),
            (self.classes, self.class_size, hidden_size + 1),
        ]
        return [
            (self.symbols + 1, hidden_size),
            (gate_size, hidden_size),
            (gate_size, 1),
            (gate_size, hidden_size),
            *output_shapes,
        ]


class Network:
    """GRU whose layers are views into a flat ``weights`` vector. The last embedding is the start-of-text symbol."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        ends = np.cumsum([math.prod(dims) for dims in shape.layers])
        self.shape = shape
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        layers = (
            part.reshape(dims)
            for part, dims in zip(np.split(self.weights, ends), shape.layers)
        )
        (
            self.embedding,
            self.from_input,
            self.gate_bias,
            self.from_state,
            self.to_class,
            self.to_member,
        ) = layers

    @classmethod
    def untrained(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int = 0
    ) -> "Network":
        """Initialise a network to predict roughly the given positive unigram frequencies, regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        for layer, std in (
            (network.embedding, 0.1),
            (network.to_class, 0.01),
            (network.to_member, 0.01),
        ):
            layer[:] = rng.normal(0, std, layer.shape)
        for layer in (network.from_input, network.from_state):
            layer[:] = rng.normal(0, shape.hidden**-0.5, layer.shape)
        # Spread the update gate biases so that initial memory timescales range from one step to dozens.
        network.gate_bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
            -1, 3, shape.hidden
        )
        freqs_by_class = frequencies.reshape(shape.classes, shape.class_size)
        network.to_class[:, -1] = np.log(
            freqs_by_class.sum(axis=1) / freqs_by_class.sum()
        )
        network.to_member[:, :, -1] = np.log(
            freqs_by_class / freqs_by_class.sum(axis=1, keepdims=True)
        )
        network.limit_outputs()
        return network

    def limit_outputs(self) -> None:
        limits = np.append(
            np.full(self.shape.hidden, OUTPUT_LIMIT / self.shape.hidden), OUTPUT_LIMIT
        ).astype("f4")
        for layer in (self.to_class[None], self.to_member):
            layer_limits = np.tile(limits, (layer.shape[1], 1))
            np.maximum(
                np.minimum(layer, layer_limits, out=layer), -layer_limits, out=layer
            )

    def inputs_for(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Shift the symbols right by one, beginning each text with the start symbol. Texts must be non-empty."""
        inputs = np.roll(symbols, 1)
        inputs[bounds[:-1]] = self.shape.symbols
        return inputs

    def log_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol given all preceding symbols in its text.

        Columns are sorted by descending text length, so the active texts are always the leading columns.
        The hidden state is carried across windows until the longest text ends.
        """
        lengths = np.diff(bounds)
        text_idx = bounds_to_group_ids(bounds)
        step = np.arange(len(symbols)) - bounds[text_idx]
        step_bounds = counts_to_bounds(np.bincount(step))
        packed_idx = (
            step_bounds[step]
            + np.argsort(np.argsort(-lengths, kind="stable"))[text_idx]
        )
        inputs = np.empty_like(symbols)
        targets = np.empty_like(symbols)
        log_probs = np.empty(len(symbols))
        inputs[packed_idx], targets[packed_idx] = (
            self.inputs_for(symbols, bounds),
            symbols,
        )
        state = np.zeros((self.shape.hidden, len(lengths)), self.weights.dtype)
        window_starts = np.flatnonzero(
            np.diff(step_bounds[:-1] // SCORED_TOGETHER, prepend=-1)
        )
        for start_step, end_step in zip(
            window_starts, [*window_starts[1:], len(step_bounds) - 1]
        ):
            window = slice(step_bounds[start_step], step_bounds[end_step])
            input_proj = self._drives(self._embedded(inputs[window]))
            states = []
            for start, end in pairwise(
                (step_bounds[start_step : end_step + 1] - window.start).tolist()
            ):
                state = self._step(input_proj[:, start:end], state[:, : end - start])[0]
                states.append(state)
            log_probs[window] = _HierarchicalSoftmax(
                self, np.concatenate(states, axis=1), targets[window]
            ).log_likelihoods
        return log_probs[packed_idx]

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run truncated backpropagation through time over one window of shape (steps, columns).

        Returns the gradient of the mean negative log-likelihood and the hidden state for the next window.
        """
        hidden_size = self.shape.hidden
        grads = Network(self.shape, np.zeros_like(self.weights))
        embedded = self._embedded(inputs)
        carry_mask = (inputs != self.shape.symbols).astype(state.dtype)
        states, step_caches = [], []
        for step_inputs, step_mask in zip(embedded, carry_mask):
            prev_state = state * step_mask
            state, *activations = self._step(self._drives(step_inputs), prev_state)
            states.append(state)
            step_caches.append((prev_state, *activations))
        softmax = _HierarchicalSoftmax(
            self, np.concatenate(states, axis=1), targets.ravel()
        )
        d_states = softmax.backward(grads).reshape(hidden_size, *inputs.shape)

        d_preacts = np.empty((3 * hidden_size, inputs.shape[1]), state.dtype)
        d_embedded = np.empty_like(d_states)
        d_state_next = 0
        for step, (
            prev_state,
            gates,
            candidate_proj,
            candidate,
            gated_delta,
        ) in reversed(list(enumerate(step_caches))):
            d_state = d_states[:, step] + d_state_next
            one_minus_gates = 1 - gates
            d_candidate = d_state * one_minus_gates[hidden_size:]
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_candidate_proj = np.multiply(
                d_candidate_preact,
                gates[:hidden_size],
                out=d_preacts[2 * hidden_size :],
            )
            np.multiply(
                d_candidate_proj * candidate_proj,
                one_minus_gates[:hidden_size],
                out=d_preacts[:hidden_size],
            )
            np.multiply(
                d_candidate, gated_delta, out=d_preacts[hidden_size : 2 * hidden_size]
            )
            grads.from_state += d_preacts @ prev_state.T
            d_state_next = (
                d_state - d_candidate + self.from_state.T @ d_preacts
            ) * carry_mask[step]
            # The input's contribution to the candidate bypasses the reset gate.
            d_preacts[2 * hidden_size :] = d_candidate_preact
            grads.from_input += d_preacts @ embedded[step].T
            grads.gate_bias[:, 0] += d_preacts @ np.ones_like(carry_mask[step])
            np.matmul(self.from_input.T, d_preacts, out=d_embedded[:, step])
        input_ids = inputs.ravel().astype(np.int64)
        for unit, d_unit in enumerate(d_embedded):
            grads.embedding[:, unit] = np.bincount(
                input_ids, d_unit.ravel(), len(self.embedding)
            )
        return grads.weights / targets.size, state

    def _embedded(self, inputs: np.ndarray) -> np.ndarray:
        """Return the input embeddings as column vectors."""
        return self.embedding.take(inputs, axis=0).swapaxes(-1, -2).copy()

    def _drives(self, embedded: np.ndarray) -> np.ndarray:
        """Compute the input projections, including bias, for the reset gate, update gate and candidate."""
        input_proj = self.from_input @ embedded
        input_proj += self.gate_bias
        return input_proj

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one GRU step and return the next hidden state and the activations needed for backpropagation."""
        hidden_size = self.shape.hidden
        input_proj = input_proj.copy()
        state_proj = self.from_state.dot(state)
        gates = state_proj[: 2 * hidden_size]
        candidate_proj = state_proj[2 * hidden_size :]
        candidate = input_proj[2 * hidden_size :]
        # Compute the sigmoid in place using tanh.
        gates += input_proj[: 2 * hidden_size]
        gates *= HALF
        np.tanh(gates, out=gates)
        gates *= HALF
        gates += HALF
        candidate += gates[:hidden_size] * candidate_proj
        np.tanh(candidate, out=candidate)
        gated_delta = state - candidate
        gated_delta *= gates[hidden_size:]
        return candidate + gated_delta, gates, candidate_proj, candidate, gated_delta


class _HierarchicalSoftmax:
    """Class and within-class softmaxes for a batch of hidden states and targets, sorted internally by class."""

    def __init__(self, network: Network, states: np.ndarray, targets: np.ndarray):
        order = np.argsort(targets, kind="stable")
        self._places = np.empty(len(targets), np.int64)
        self._network, self._places[order] = network, np.arange(len(targets))
        classes, members = np.divmod(targets[order], network.shape.class_size)
        self._states = np.ones((len(states) + 1, len(targets)), states.dtype)
        states.take(order, axis=1, out=self._states[:-1], mode="wrap")
        spans = enumerate(pairwise(counts_to_bounds(np.bincount(classes)).tolist()))
        self._columns_of = {
            class_id: np.s_[:, start:end]
            for class_id, (start, end) in spans
            if end > start
        }
        base2_states = self._states * math.log2(math.e)
        member_logits = np.empty((network.shape.class_size, len(targets)), states.dtype)
        for class_id, columns in self._columns_of.items():
            np.matmul(
                network.to_member[class_id],
                base2_states[columns],
                out=member_logits[columns],
            )
        self._members = _Softmax(member_logits, members)
        self._classes = _Softmax(network.to_class @ base2_states, classes)

    @property
    def log_likelihoods(self) -> np.ndarray:
        return (self._members.log_likelihoods + self._classes.log_likelihoods)[
            self._places
        ]

    def backward(self, grads: Network) -> np.ndarray:
        """Write the output layer gradients to ``grads`` and return the hidden state gradients."""
        error, scale = self._classes.into_error()
        grads.to_class[:] = error @ (self._states * scale).T
        d_states_class = self._network.to_class[:, :-1].T @ error * scale
        error, scale = self._members.into_error()
        scaled_states = self._states * scale
        d_states_member = np.empty_like(d_states_class)
        for class_id, columns in self._columns_of.items():
            np.matmul(
                error[columns], scaled_states[columns].T, out=grads.to_member[class_id]
            )
            np.matmul(
                self._network.to_member[class_id, :, :-1].T,
                error[columns],
                out=d_states_member[columns],
            )
        return (d_states_class + d_states_member * scale).take(
            self._places, axis=1, mode="wrap"
        )


class _Softmax:
    """Column-wise softmax over base-2 logits, computed in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._chosen = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
        self._odds = np.exp2(logits, out=logits)
        self._totals = np.ones(len(logits), logits.dtype) @ self._odds

    @property
    def log_likelihoods(self) -> np.ndarray:
        return np.log(self._odds.take(self._chosen)) - np.log(self._totals)

    def into_error(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradient w.r.t. the logits, as a matrix and a per-column scale."""
        self._odds.ravel()[self._chosen] -= self._totals
        return self._odds, 1 / self._totals


class Trainer:
    """Trains a network in place using truncated backpropagation through time and Adam (Kingma and Ba, 2015)."""

    DECAYS = (0.9, 0.99)

    def __init__(self, network: Network, learning_rate: float, bptt_steps: int):
        self.network = network
        self._learning_rate = learning_rate
        self._window = bptt_steps
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, symbols: np.ndarray, bounds: np.ndarray, columns: int) -> None:
        """Train for one pass over the concatenated texts, split into columns and wrapping around to fill the last."""
        n_steps = -(-len(symbols) // columns)
        streams = self.network.inputs_for(symbols, bounds), symbols
        inputs, targets = (
            np.ascontiguousarray(np.resize(stream, (columns, n_steps)).T)
            for stream in streams
        )
        state = np.zeros((self.network.shape.hidden, columns), np.float32)
        for start in range(0, n_steps, self._window):
            window = slice(start, start + self._window)
            gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._descend(gradient)

    def _descend(self, gradient: np.ndarray) -> None:
        self._updates += 1
        beta1, beta2 = self.DECAYS
        # The 1e-20 terms keep the moment estimates of unused weights from decaying into slow subnormal floats.
        self._mean += (1 - beta1) * (gradient - self._mean) + 1e-20
        self._square += (1 - beta2) * (gradient**2 - self._square) + 1e-20
        step_size = (
            self._learning_rate
            * math.sqrt(1 - beta2**self._updates)
            / (1 - beta1**self._updates)
        )
        self.network.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
        self.network.limit_outputs()
