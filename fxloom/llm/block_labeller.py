"""A bidirectional LSTM that tells a page's article blocks from everything around them.

A block is a vector of its hashed tag path, its hashed words and a few measures
of its text.  One LSTM reads a page's blocks forwards, one backwards, and every
block is judged from both, so the rest of the page is its context.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

from fxloom.llm.html_blocks import Block

PATH_SLOTS, WORD_SLOTS, MEASURES, HIDDEN = 96, 16, 4, 16
INPUTS = PATH_SLOTS + WORD_SLOTS + MEASURES
BLOCKS_PER_STEP = 8_000


def vectors(page: list[Block]) -> np.ndarray:
    """One row per block."""
    rows = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(rows, page):
        for name in block.path:
            row[crc32(name.encode()) % PATH_SLOTS] = 1
        words = block.text.split(" ")
        slots = [crc32(word) % WORD_SLOTS for word in block.text.lower().encode().split(b" ")]
        row[PATH_SLOTS:PATH_SLOTS + WORD_SLOTS] = 0.5 * np.bincount(slots, minlength=WORD_SLOTS) / len(slots)
        row[-MEASURES:] = (np.log1p(len(words)) / 5, block.link_letters / max(len(block.text), 1),
                           block.text[-1] in ".!?", 1)
    return rows


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence (time, batch, ...) turned round within its own length."""
    at = np.arange(len(x))[:, None]
    return x[np.where(at < lengths, lengths - 1 - at, at), np.arange(x.shape[1])]


class BlockLabeller:
    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        size = INPUTS + HIDDEN
        self.weights = {name: (draw.standard_normal((size, 4 * HIDDEN)) / np.sqrt(size)).astype(np.float32) for name in ("ahead", "back")}
        self.weights |= {f"{name}_bias": np.zeros(4 * HIDDEN, np.float32) for name in ("ahead", "back")}
        self.weights |= {"out": (draw.standard_normal(2 * HIDDEN) / 8).astype(np.float32), "out_bias": np.zeros(1, np.float32)}

    def _run(self, name: str, x: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States of one LSTM over (time, batch, inputs); what the gradient needs is added to `steps`."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = []
        for now in x:
            joined = np.concatenate([now, h], 1)
            z = joined @ self.weights[name] + self.weights[f"{name}_bias"]
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, 1)
            before, c = c, f * c + i * new
            h = o * np.tanh(c)
            states.append(h)
            if steps is not None:
                steps.append((joined, i, f, o, new, before, c))
        return np.stack(states)

    def _gradient(self, name: str, steps: list, upstream: np.ndarray) -> dict[str, np.ndarray]:
        weight = self.weights[name]
        total, bias = np.zeros_like(weight), np.zeros(4 * HIDDEN, np.float32)
        dh = dc = np.zeros(upstream.shape[1:], np.float32)
        for (joined, i, f, o, new, before, c), up in zip(reversed(steps), upstream[::-1]):
            dh, t = dh + up, np.tanh(c)
            dc = dc + dh * o * (1 - t * t)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - new * new)], 1)
            total += joined.T @ dz
            bias += dz.sum(0)
            dh, dc = (dz @ weight.T)[:, INPUTS:], dc * f
        return {name: total, f"{name}_bias": bias}

    def _forward(self, x, lengths, first: list | None = None, second: list | None = None):
        back = self._run("back", _reversed(x, lengths), second)
        both = np.concatenate([self._run("ahead", x, first), _reversed(back, lengths)], 2)
        return _sigmoid(both @ self.weights["out"] + self.weights["out_bias"]), both

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((max(lengths.max(), 1), len(pages), pages[0].shape[1]), np.float32)
        for k, page in enumerate(pages):
            x[:len(page), k] = page
        return x, lengths

    def train(self, pages: list[list[Block]], passes: int = 12, batch: int = 32, rate: float = 0.01) -> BlockLabeller:
        """Fit to the blocks' `keep` marks with Adam."""
        data = [(vectors(p), np.array([[b.keep] for b in p], np.float32)) for p in pages if p]
        order, step = np.random.default_rng(11), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(passes):
            shuffled = order.permutation(len(data))
            for at in range(0, len(data), batch):
                chosen = [data[k] for k in shuffled[at:at + batch]]
                x, lengths = self._padded([c[0] for c in chosen])
                wanted, _ = self._padded([c[1] for c in chosen])
                first, second = [], []
                p, both = self._forward(x, lengths, first, second)
                error = (p - wanted[:, :, 0]) * (np.arange(len(x))[:, None] < lengths) / lengths.sum()
                spreadout = error[:, :, None] * self.weights["out"]
                slopes = self._gradient("ahead", first, spreadout[:, :, :HIDDEN])
                slopes |= self._gradient("back", second, _reversed(spreadout[:, :, HIDDEN:], lengths))
                slopes |= {"out": np.tensordot(error, both, 2), "out_bias": error.sum(keepdims=True)[0]}
                step += 1
                for k, g in slopes.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - (rate * mean[k] / (1 - 0.9 ** step)
                                                         / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return self

    def label(self, pages: list[list[Block]], blocks_per_step: int = BLOCKS_PER_STEP) -> list[np.ndarray]:
        """For every page, which blocks belong to the article.

        Pages of similar length are read together, as many as fit into `blocks_per_step`; a longer page is read alone."""
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        steps: list[list[int]] = []
        for k in sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k])):
            if not steps or len(pages[k]) * (len(steps[-1]) + 1) > blocks_per_step:
                steps.append([])
            steps[-1].append(k)
        for chosen in steps:
            x, lengths = self._padded([vectors(pages[k]) for k in chosen])
            scores = self._forward(x, lengths)[0]
            for column, k in enumerate(chosen):
                result[k] = scores[:lengths[column], column] > 0.5
        return result
