"""A hidden Markov model of token sequences, trained by Baum-Welch.

Long texts are cut into blocks that are worked on side by side. A block's
transfer matrix says how it turns the state before it into the state after it;
chaining these matrices gives every block its exact start, so no text is
treated as a set of separate pieces. Values are rescaled on the way, since the
likelihood of a long text is far below the smallest number.

In all arrays the states come first and the blocks or tokens last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK = 256
#: Blocks in one step: few enough for the processor's cache, and for matrix
#: products to stay in the task's own thread.
GROUP = 256
#: Steps between two rescalings.
STRIDE = 8


@dataclass(frozen=True)
class HiddenMarkov:
    """start: probability of each first state; move: from each state to the
    next; emit: (states, classes) of each class of tokens in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def begin(cls, frequency: np.ndarray, states: int) -> HiddenMarkov:
        """A model whose states differ by noise only and rarely change."""
        emit = frequency * np.random.default_rng(0).gamma(2.0, size=(states, len(frequency)))
        move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=1)[:, None])

    @classmethod
    def fitted(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, frequency: np.ndarray, weight: float) -> HiddenMarkov:
        """The model with these expected counts. Every state is also given
        ``weight`` tokens that follow the overall ``frequency`` of classes."""
        start, move, emit = start + 0.1, move + 0.1, emit + weight * frequency
        return cls(start / start.sum(), move / move.sum(axis=1)[:, None], emit / emit.sum(axis=1)[:, None])


@dataclass(frozen=True)
class Blocks:
    """Texts cut into blocks; ``index`` numbers the blocks of a text."""

    text: np.ndarray
    index: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, bounds: np.ndarray) -> Blocks:
        lengths = np.diff(bounds)
        count = -(-lengths // BLOCK)
        text = np.repeat(np.arange(len(lengths)), count)
        index = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        start = bounds[text] + index * BLOCK
        return cls(text, index, start, np.minimum(BLOCK, bounds[text + 1] - start))


def groups(length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of similar length, longest first, and how many of them have a
    token at each step."""
    order = np.argsort(-length, kind="stable")
    for at in range(0, len(order), GROUP):
        group = order[at : at + GROUP]
        yield group, np.searchsorted(-length[group], -np.arange(length[group[0]]), side="left")


def pass_over(
    model: HiddenMarkov, tokens: np.ndarray, start: np.ndarray, active: np.ndarray, state: np.ndarray, seen: list[np.ndarray] | None = None
) -> np.ndarray:
    """Take ``state``, (states, rows, blocks) before each block of a group, to
    what it is after them, and return the logarithm of what it was scaled by.
    ``seen`` receives the state at each step."""
    states, rows, _ = state.shape
    scale = np.zeros(len(start))
    for step, n in enumerate(active):
        places = start[:n] + step
        now = state[:, :, :n] * model.emit.take(tokens[places], axis=1)[:, None]
        if step % STRIDE == 0:
            total = now.reshape(states * rows, n).sum(axis=0)
            now /= total
            scale[:n] += np.log(total)
        if seen is not None:
            seen.append(now)
        state[:, :, :n] = (model.move.T @ now.reshape(states, rows * n)).reshape(states, rows, n)
    total = state.sum(axis=(0, 1))
    state /= total
    return scale + np.log(total)


def passed(model: HiddenMarkov, tokens: np.ndarray, start: np.ndarray, length: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States after all blocks, and the logarithms of their scales."""
    out, scale = np.empty((*state.shape, len(start))), np.empty(len(start))
    for group, active in groups(length):
        part = np.repeat(state[:, :, None], len(group), axis=2)
        scale[group] = pass_over(model, tokens, start[group], active, part)
        out[:, :, group] = part
    return out, scale


def chained(model: HiddenMarkov, tokens: np.ndarray, blocks: Blocks, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log-likelihood of each text, state before each block, and how likely
    what follows each block is from each state after it, up to a factor)."""
    states = len(model.start)
    before, after = np.repeat(model.start[:, None], len(blocks.text), axis=1), np.ones((states, len(blocks.text)))
    first = np.flatnonzero(blocks.index == 0)
    end, scale = passed(model, tokens, blocks.start[first], blocks.length[first], model.start[:, None])
    score, current = np.zeros(texts), np.zeros((states, texts))
    score[blocks.text[first]], current[:, blocks.text[first]] = scale, end[:, 0]
    later = np.flatnonzero(blocks.index)
    transfer, scale = passed(model, tokens, blocks.start[later], blocks.length[later], np.eye(states))
    # First the second blocks of all texts, then the third ones, and so on.
    by_index = np.argsort(blocks.index[later], kind="stable")
    waves = np.split(by_index, np.cumsum(np.bincount(blocks.index[later])[1:-1])) if len(later) else []
    for wave in waves:
        block, text = later[wave], blocks.text[later[wave]]
        before[:, block] = current[:, text]
        reached = (transfer[:, :, wave] * current[:, text]).sum(axis=1)
        total = reached.sum(axis=0)
        current[:, text] = reached / total
        score[text] += np.log(total) + scale[wave]
    for wave in reversed(waves):
        block = later[wave]
        follows = (transfer[:, :, wave] * after[:, None, block]).sum(axis=0)
        after[:, block - 1] = follows / follows.max(axis=0)
    return score, before, after


def log_likelihood(model: HiddenMarkov, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each text."""
    return chained(model, tokens, Blocks.of(bounds), len(bounds) - 1)[0]


def expected_counts(model: HiddenMarkov, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often the texts are expected to start in each state, to go from one
    state to another, and to show each class in each state."""
    blocks = Blocks.of(bounds)
    _, before, after = chained(model, tokens, blocks, len(bounds) - 1)
    starts, moves, shown = np.zeros_like(model.start), np.zeros_like(model.move), np.zeros_like(model.emit)
    closing = blocks.start + blocks.length == bounds[blocks.text + 1]
    for group, active in groups(blocks.length):
        start, seen, shares, classes = blocks.start[group], [], [], []
        pass_over(model, tokens, start, active, before[:, None, group], seen)
        follows = after[:, group]
        for step in reversed(range(len(active))):
            n = active[step]
            now, coming = seen.pop()[:, 0], model.move @ follows[:, :n]
            share = now * coming
            total = share.sum(axis=0)
            share /= total
            shares.append(share)
            classes.append(tokens[start[:n] + step])
            # Nothing follows the last token of a text.
            goes_on = ~closing[group[:n]] | (blocks.length[group[:n]] > step + 1)
            moves += (now * (goes_on / total)) @ follows[:, :n].T
            coming *= model.emit.take(classes[-1], axis=1)
            follows[:, :n] = coming / coming.max(axis=0) if step % STRIDE == 0 else coming
        starts += shares[-1][:, blocks.index[group] == 0].sum(axis=1)
        classes = np.concatenate(classes)
        for state, of_state in enumerate(np.concatenate(shares, axis=1)):
            shown[state] += np.bincount(classes, of_state, shown.shape[1])
    return starts, model.move * moves, shown
