"""A log-bilinear model trained by noise-contrastive estimation (Mnih and Teh, 2012)."""

from __future__ import annotations

import numpy as np

BATCH_SIZE = 2048
N_NOISE_SAMPLES = 64
LEARNING_RATE = 0.1


class LogBilinear:
    """A log-bilinear model that predicts an output from a sequence of context inputs.

    Input embeddings are scaled by a per-position diagonal matrix and summed. An output's score is the dot product
    of that sum with its embedding, plus its bias and its log ``noise`` probability, so an untrained model reproduces
    the noise distribution. All parameters are views of the flat ``parameters`` array.
    """

    def __init__(
        self,
        n_inputs: int,
        noise: np.ndarray,
        n_context: int,
        n_dimensions: int,
        seed: int,
    ):
        self.noise, self.n_context = noise, n_context
        self._shapes = [
            (n_dimensions, size) for size in (n_inputs, n_context, len(noise))
        ] + [(len(noise), 1)]
        self.parameters = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        input_emb, position_weights, _, _ = self._views(self.parameters)
        input_emb[:] = np.random.default_rng(seed).normal(0, 0.1, input_emb.shape)
        position_weights[:] = 1

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, normalized by a softmax over all outputs."""
        input_emb, position_weights, output_emb, biases = self._views(self.parameters)
        biases = biases + np.log(self.noise, dtype=np.float32)[:, None]
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), BATCH_SIZE // 4):
            batch = slice(start, start + BATCH_SIZE // 4)
            scores = output_emb.T @ _predict_vectors(
                input_emb.take(contexts[:, batch], axis=1), position_weights
            )
            scores += biases
            scores -= scores.max(axis=0)
            target_scores = scores[targets[batch], np.arange(scores.shape[1])]
            log_probs[batch] = target_scores - np.log(
                np.exp(scores, out=scores).sum(axis=0)
            )
        return log_probs

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        grad_sq_sum: np.ndarray,
        rng: np.random.Generator,
    ):
        """Run one shuffled epoch of AdaGrad, accumulating squared gradients into ``grad_sq_sum`` in place."""
        order = rng.permutation(len(targets))
        for start in range(0, len(order), BATCH_SIZE):
            batch = order[start : start + BATCH_SIZE]
            gradient = self.gradient(
                contexts.take(batch, axis=1), targets[batch], self._draw_noise(rng)
            )
            grad_sq_sum += gradient * gradient
            self.parameters += LEARNING_RATE * gradient / np.sqrt(grad_sq_sum + 1)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood, with the ``noise`` samples shared across the batch."""
        input_emb, position_weights, output_emb, biases = self._views(self.parameters)
        gradient = np.empty_like(self.parameters)
        input_grad, position_grad, output_grad, bias_grad = self._views(gradient)
        context_vectors = input_emb.take(contexts, axis=1)
        target_vectors = output_emb.take(targets, axis=1)
        predicted = _predict_vectors(context_vectors, position_weights)
        log_n_noise = np.float32(np.log(len(noise)))
        target_error = _sigmoid(
            log_n_noise
            - np.einsum("dn,dn->n", predicted, target_vectors)
            - biases[targets, 0]
        )
        noise_error = _sigmoid(
            output_emb[:, noise].T @ predicted + (biases[noise] - log_n_noise)
        )
        prediction_grad = (
            target_vectors * target_error - output_emb[:, noise] @ noise_error
        )

        def sum_by_output(
            target_terms: np.ndarray, noise_terms: np.ndarray
        ) -> np.ndarray:
            return np.bincount(targets, target_terms, len(biases)) - np.bincount(
                noise, noise_terms, len(biases)
            )

        position_grad[:] = (context_vectors @ prediction_grad[:, :, None])[:, :, 0]
        bias_grad[:, 0] = sum_by_output(target_error, noise_error.sum(axis=1))
        output_grad[:] = list(
            map(sum_by_output, predicted * target_error, predicted @ noise_error.T)
        )
        for dimension, context_grad in enumerate(
            position_weights[:, :, None] * prediction_grad[:, None, :]
        ):
            input_grad[dimension] = np.bincount(
                contexts.ravel(), context_grad.ravel(), input_emb.shape[1]
            )
        return gradient

    def _draw_noise(self, rng: np.random.Generator) -> np.ndarray:
        """Draw a stratified sample from the noise distribution, which has lower variance than independent draws."""
        quantiles = (
            np.arange(N_NOISE_SAMPLES) + rng.random(N_NOISE_SAMPLES)
        ) / N_NOISE_SAMPLES
        return np.searchsorted(np.cumsum(self.noise)[:-1], quantiles, "right")

    def _views(self, flat: np.ndarray) -> list[np.ndarray]:
        split_indices = np.cumsum([rows * columns for rows, columns in self._shapes])[
            :-1
        ]
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, split_indices), self._shapes)
        ]


def _predict_vectors(
    context_vectors: np.ndarray, position_weights: np.ndarray
) -> np.ndarray:
    return (position_weights[:, None, :] @ context_vectors)[:, 0]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
