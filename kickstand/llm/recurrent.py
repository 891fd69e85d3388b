"""A bidirectional gated recurrent unit (GRU) network with attention pooling, in NumPy.

Arrays are laid out as (step, direction, feature, sequence), so both directions are computed in one
call and every operation is vectorised along the long last axis.
"""

from __future__ import annotations

import numpy as np

from kickstand.llm.learning import Weights, init_weight_matrix, sigmoid, softmax


class AttentiveGru:
    """A forward pass over a batch of sequences. ``logits`` holds one value per sequence.

    ``inputs`` has shape (step, sequence, feature). ``mask`` (step, sequence) is false for padding, which
    neither updates the state nor receives attention. ``gradients`` requires ``learning=True``.
    """

    @staticmethod
    def initial_weights(
        rng: np.random.Generator, n_features: int, hidden: int
    ) -> Weights:
        return {
            "input": init_weight_matrix(rng, 2, 3 * hidden, n_features),
            "recurrent": init_weight_matrix(rng, 2, 3 * hidden, hidden),
            "gate_bias": np.zeros((2, 3 * hidden, 1), np.float32),
            "query": np.zeros(2 * hidden, np.float32),
            "output": np.zeros(2 * hidden, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ) -> None:
        n_steps, batch_size = mask.shape
        hidden = weights["recurrent"].shape[2]
        self._weights, self._gates = weights, []
        self._inputs = _stack_directions(inputs, inputs)
        self._states = np.zeros((n_steps + 1, 2, hidden, batch_size), inputs.dtype)
        update_mask = _stack_directions(mask, mask)[:, :, None].astype(inputs.dtype)
        for step, state in enumerate(self._states[:-1]):
            input_proj = weights["input"] @ self._inputs[step].mT
            input_proj += weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, hidden:] + hidden_proj[:, hidden:])
            reset = gates[:, :hidden]
            update = gates[:, hidden:] * update_mask[step]
            candidate = np.tanh(
                input_proj[:, :hidden] + reset * hidden_proj[:, :hidden]
            )
            np.add(state, update * (candidate - state), out=self._states[step + 1])
            if learning:
                self._gates.append((reset, update, candidate, hidden_proj[:, :hidden]))

        self._outputs = _stack_directions(
            self._states[1:, 0], self._states[1:, 1]
        ).reshape(n_steps, 2 * hidden, batch_size)
        self.attention = softmax(
            np.where(mask, weights["query"] @ self._outputs, -1e9), axis=0
        )
        self._step_logits = weights["output"] @ self._outputs + weights["output_bias"]
        self.logits = (self.attention * self._step_logits).sum(0)

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient from the logits and return the weight and input gradients."""
        weights = self._weights
        grad_step_logits = self.attention * grad_logits
        grad_attention_logits = grad_step_logits * (self._step_logits - self.logits)
        grad_outputs = weights["output"][:, None] * grad_step_logits[:, None]
        grad_outputs += weights["query"][:, None] * grad_attention_logits[:, None]
        grad_input_proj, grad_hidden_proj = self._through_time(
            _stack_directions(*np.split(grad_outputs, 2, axis=1))
        )
        grad_inputs = grad_input_proj.mT @ weights["input"]
        return {
            "input": (grad_input_proj @ self._inputs).sum(0),
            "recurrent": (grad_hidden_proj @ self._states[:-1].mT).sum(0),
            "gate_bias": grad_input_proj.sum((0, 3))[..., None],
            "query": np.einsum("sfn,sn->f", self._outputs, grad_attention_logits),
            "output": np.einsum("sfn,sn->f", self._outputs, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    def _through_time(self, grad_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_input_proj = []
        grad_hidden_proj = []
        grad_state = 0
        for step in reversed(range(len(grad_states))):
            reset, update, candidate, hidden_proj = self._gates[step]
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_update = (
                grad_state * (candidate - self._states[step]) * update * (1 - update)
            )
            grad_input_proj.append(
                np.concatenate([grad_candidate, grad_reset, grad_update], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate(
                    [grad_candidate * reset, grad_reset, grad_update], axis=1
                )
            )
            grad_state = (
                grad_state * (1 - update)
                + self._weights["recurrent"].mT @ grad_hidden_proj[-1]
            )
        return np.stack(grad_input_proj[::-1]), np.stack(grad_hidden_proj[::-1])


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)
