"""The gated recurrent network that ``scoring`` trains and applies inside its tasks.

Token 0 ends a document and resets the state. The output is factored: first a class of tokens, then a
token within that class, so a prediction costs about the square root of the vocabulary. Arrays hold
features along the first axis and parallel texts along the last, which keeps numpy's inner loops long.
"""

import numpy as np

from lakewright.llm.arrays import lengths_to_offsets

EOS_ID = 0

_WINDOW_SIZE = 16
_MAX_STREAMS = 512
_MIN_UPDATES = 200
_LEARNING_RATE = 0.02
_SCORING_BATCH_SIZE = 8192


def frequency_class_bounds(frequencies: np.ndarray, singles: int) -> np.ndarray:
    """Class bounds: the first ``singles`` tokens stand alone, and the others share root frequency evenly."""
    mass = lengths_to_offsets(np.ceil(np.sqrt(frequencies[singles:])))
    classes = mass[:-1] * int(np.sqrt(len(mass) / 2) + 1) // max(mass[-1], 1)
    firsts = singles + np.flatnonzero(np.diff(classes, prepend=-1))
    return np.concatenate([np.arange(singles), firsts, [len(frequencies)]])


def _add_bias_feature(features: np.ndarray) -> np.ndarray:
    """The last column of each matrix is its bias, which this extra feature picks up."""
    return np.concatenate([features, np.ones((1, *features.shape[1:]), features.dtype)])


def _softmax(
    weights: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None,
):
    """The targets' log probabilities. With ``gradient`` to fill, also the loss's derivative by ``hidden``."""
    scores = weights @ hidden
    scores -= scores.max(axis=0)
    chosen = targets * len(targets) + np.arange(len(targets))
    log_probs = scores.take(chosen)
    totals = np.exp(scores, out=scores).sum(axis=0)
    log_probs -= np.log(totals)
    if gradient is None:
        return log_probs, None
    scores /= totals
    scores.ravel()[chosen] -= 1
    gradient[:] = scores @ hidden.T
    return log_probs, weights.T @ scores


class Network:
    """Views of one flat vector of weights, so that it can be shipped, averaged and updated as a whole."""

    def __init__(
        self, bounds: np.ndarray, width: int, weights: np.ndarray | None = None
    ):
        self.bounds, self.width = bounds, width
        self.classes = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.uint16), np.diff(bounds)
        )
        rows = [3 * width, 3 * width, len(bounds) - 1, bounds[-1]]
        shapes = [(width, bounds[-1]), *[(count, width + 1) for count in rows]]
        offsets = lengths_to_offsets(np.prod(shapes, axis=1))
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_token,
        ) = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, offsets[1:-1]), shapes)
        )

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, bounds: np.ndarray, width: int
    ) -> "Network":
        """A network that predicts exactly the token frequencies, whatever came before."""
        network = cls(bounds, width)
        random = np.random.default_rng(0)
        for matrix in (network.embedding, network.from_input, network.from_state):
            matrix[:] = random.normal(0, 0.5 / np.sqrt(width), matrix.shape)
        # The update gates start with memories from one token to dozens.
        network.from_input[width : 2 * width, -1] = np.linspace(-1, 4, width)
        network.to_class[:, -1] = np.log(np.add.reduceat(frequencies, bounds[:-1]))
        network.to_token[:, -1] = np.log(frequencies)
        return network

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """The state after each step of ``inputs`` (steps by texts). ``tape`` gets what backpropagation needs."""
        width = self.width
        states = np.empty((len(inputs), *state.shape), state.dtype)
        before = _add_bias_feature(state)
        driven = self.from_input @ _add_bias_feature(
            self.embedding.take(inputs, axis=1)
        ).transpose(1, 0, 2)
        for drive, goes_on, after in zip(
            driven, (inputs != EOS_ID).astype(state.dtype), states
        ):
            np.multiply(state, goes_on, out=before[:width])
            recalled = self.from_state @ before
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (drive[: 2 * width] + recalled[: 2 * width])
            )
            proposal = np.tanh(
                drive[2 * width :] + gates[:width] * recalled[2 * width :]
            )
            state = np.add(
                proposal, gates[width:] * (before[:width] - proposal), out=after
            )
            if tape is not None:
                tape.append(
                    (before.copy(), recalled[2 * width :], gates, proposal, goes_on)
                )
        return states

    def _predict(
        self, hidden: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ):
        """The log probability of each target after its column of ``hidden``, and the derivative as in ``_softmax``."""
        order = np.argsort(self.classes[targets], kind="stable")
        targets = targets[order]
        hidden = _add_bias_feature(hidden.take(order, axis=1))
        classes = self.classes[targets].astype(np.int64)
        log_probs, back = _softmax(
            self.to_class, hidden, classes, gradient and gradient.to_class
        )
        edges = np.searchsorted(classes, np.arange(len(self.bounds)))
        for number in np.flatnonzero((np.diff(edges) > 0) & (np.diff(self.bounds) > 1)):
            own = slice(*edges[number : number + 2])
            members = slice(*self.bounds[number : number + 2])
            to_fill = gradient and gradient.to_token[members]
            within, more = _softmax(
                self.to_token[members],
                hidden[:, own],
                targets[own] - members.start,
                to_fill,
            )
            log_probs[own] += within
            if gradient:
                back[:, own] += more
        restore = np.empty_like(order)
        restore[order] = np.arange(len(order))
        return log_probs[restore], gradient and back[:-1].take(restore, axis=1)

    def backpropagate(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray):
        """One window's summed loss, its gradient and the last state. No gradient flows to earlier windows."""
        width, tape = self.width, []
        gradient = Network(self.bounds, width, np.zeros_like(self.weights))
        states = self._unroll(inputs, state, tape)
        log_probs, from_output = self._predict(
            np.hstack(states), targets.ravel(), gradient
        )
        from_output = from_output.reshape(width, *inputs.shape)
        embedded = _add_bias_feature(self.embedding.take(inputs, axis=1))
        to_embedded = np.empty_like(from_output)
        flow = np.zeros_like(state)
        pushed = np.empty((3 * width, inputs.shape[1]), state.dtype)
        for step in reversed(range(len(inputs))):
            before, recalled, gates, proposal, goes_on = tape[step]
            flow += from_output[:, step]
            carried = flow * gates[width:]
            np.multiply(
                flow - carried, 1 - proposal * proposal, out=pushed[2 * width :]
            )
            np.multiply(pushed[2 * width :], recalled, out=pushed[:width])
            np.multiply(flow, before[:width] - proposal, out=pushed[width : 2 * width])
            pushed[: 2 * width] *= gates - gates * gates
            gradient.from_input += pushed @ embedded[:, step].T
            to_embedded[:, step] = self.from_input[:, :width].T @ pushed
            pushed[2 * width :] *= gates[:width]
            gradient.from_state += pushed @ before.T
            flow = (carried + self.from_state[:, :width].T @ pushed) * goes_on
        for row, values in zip(gradient.embedding, to_embedded):
            row[:] = np.bincount(inputs.ravel(), values.ravel(), len(row))
        return -log_probs.sum(), gradient.weights, states[-1]

    def train(self, tokens: np.ndarray) -> None:
        """One pass of Adam over whole documents in a row, cut into parallel streams that carry their state on."""
        streams = int(
            np.clip(len(tokens) // (_WINDOW_SIZE * _MIN_UPDATES), 8, _MAX_STREAMS)
        )
        steps = -(-len(tokens) // streams)
        inputs, targets = (
            np.resize(row, (streams, steps)).T for row in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.width, streams), np.float32)
        mean = np.zeros_like(self.weights)
        square = np.zeros_like(self.weights)
        for update, start in enumerate(range(0, steps, _WINDOW_SIZE), 1):
            window = (
                np.ascontiguousarray(rows[start : start + _WINDOW_SIZE], np.int64)
                for rows in (inputs, targets)
            )
            _, gradient, state = self.backpropagate(*window, state)
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            rate = _LEARNING_RATE * (1 - start / steps) / (1 - 0.9**update)
            # The floor, in units of one token's gradient, keeps a word seen once from taking a full step.
            self.weights -= rate * mean / (np.sqrt(square / (1 - 0.99**update)) + 0.3)

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log probability of each document ``tokens[offsets[i]:offsets[i + 1]]``, which ends in END."""
        lengths = np.diff(offsets)
        totals = np.zeros(len(offsets) - 1)
        longest_first = np.argsort(-lengths, kind="stable")
        for first in range(0, len(lengths), _MAX_STREAMS):
            docs = longest_first[first : first + _MAX_STREAMS]
            state = np.zeros((self.width, len(docs)), self.weights.dtype)
            done = 0
            while len(docs := docs[lengths[docs] > done]):
                steps = np.arange(
                    done, min(done + _SCORING_BATCH_SIZE // len(docs), lengths[docs[0]])
                )[:, None]
                places = offsets[docs] + np.minimum(steps, lengths[docs] - 1)
                states = self._unroll(tokens[places - 1], state[:, : len(docs)])
                log_probs, _ = self._predict(
                    np.hstack(states), tokens[places].ravel().astype(np.int64)
                )
                totals[docs] += log_probs.reshape(places.shape).sum(
                    axis=0, dtype=float, where=steps < lengths[docs]
                )
                state, done = states[-1], done + len(steps)
        return totals
