"""A linear-chain conditional random field in numpy: training on few sequences, decoding in batches."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

# A sequence is a list of tokens; a token is the list of its feature names.
Tokens = Sequence[Sequence[str]]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class ChainModel:
    """Weights of features by tag, and of tag pairs. Features never met in training count nothing."""

    def __init__(self, tags: list[str]):
        self.tags = tags
        self.features: dict[str, int] = {}
        self.weights = np.zeros((0, len(tags)))
        self.moves = np.zeros((len(tags), len(tags)))
        # A span goes on only from its own beginning or inside.
        self.allowed = np.array(
            [[not b.startswith("I-") or a[2:] == b[2:] for b in tags] for a in tags]
        )
        self.first = np.array([not t.startswith("I-") for t in tags])

    def _scores(self, tokens: Tokens) -> np.ndarray:
        known = [[self.features[f] for f in own if f in self.features] for own in tokens]
        return np.array([self.weights[own].sum(axis=0) for own in known])

    def fit(self, sequences: list[Tokens], tags: list[list[str]], rounds: int = 150, rate: float = 0.3, decay: float = 1e-3):
        """Gradient ascent on the sequences' likelihood."""
        for own in sequences:
            for token in own:
                for feature in token:
                    self.features.setdefault(feature, len(self.features))
        self.weights = np.zeros((len(self.features), len(self.tags)))
        ids = [[[self.features[f] for f in token] for token in own] for own in sequences]
        gold = [[self.tags.index(t) for t in own] for own in tags]
        sums = [np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)]
        for _ in range(rounds):
            up, up_moves = -decay * self.weights, -decay * self.moves
            for own, right in zip(ids, gold):
                self._add_gradient(own, right, up, up_moves)
            for weights, change, total in zip((self.weights, self.moves), (up, up_moves), sums):
                total += change**2
                weights += rate * change / np.sqrt(total)
        return self

    def _add_gradient(self, ids: list[list[int]], right: list[int], up: np.ndarray, up_moves: np.ndarray) -> None:
        scores = np.array([self.weights[own].sum(axis=0) for own in ids])
        moves = np.where(self.allowed, self.moves, -1e9)
        n = len(scores)
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = np.where(self.first, scores[0], -1e9)
        for t in range(1, n):
            ahead[t] = scores[t] + log_sum(ahead[t - 1][:, None] + moves, 0)
        for t in range(n - 2, -1, -1):
            back[t] = log_sum(moves + (scores[t + 1] + back[t + 1])[None, :], 1)
        total = log_sum(ahead[-1], 0)
        chance = np.exp(ahead + back - total)
        for t, own in enumerate(ids):
            up[own] -= chance[t]
            up[own, right[t]] += 1
            if t:
                up_moves -= np.exp(ahead[t - 1][:, None] + moves + (scores[t] + back[t])[None, :] - total)
                up_moves[right[t - 1], right[t]] += 1

    def decode(self, sequences: list[Tokens]) -> list[list[str]]:
        """The most likely tags of every sequence, by Viterbi over all sequences of a length at once."""
        found: list[list[str]] = [[] for _ in sequences]
        by_length = defaultdict(list)
        for i, own in enumerate(sequences):
            by_length[len(own)].append(i)
        moves = np.where(self.allowed, self.moves, -1e9)
        for length, members in by_length.items():
            if not length:
                continue
            scores = np.stack([self._scores(sequences[i]) for i in members])
            best, come = np.where(self.first, scores[:, 0], -1e9), []
            for t in range(1, length):
                ways = best[:, :, None] + moves[None]
                come.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + scores[:, t]
            path = [best.argmax(axis=1)]
            for step in reversed(come):
                path.append(step[np.arange(len(members)), path[-1]])
            for i, own in zip(members, np.stack(path[::-1], axis=1).tolist()):
                found[i] = [self.tags[t] for t in own]
        return found
