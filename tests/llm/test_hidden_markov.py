"""Blocked passes against one token after another."""

import itertools

import numpy as np

from marquee.llm.hidden_markov import HiddenMarkov, expected_counts, log_likelihood


def one_by_one(model, tokens):
    """(log-likelihood, starts, moves, classes shown) of one text."""
    ahead, scale, state = [], [], model.start
    for token in tokens:
        state = state * model.emit[:, token]
        scale.append(state.sum())
        ahead.append(state / state.sum())
        state = ahead[-1] @ model.move
    shown, moves, after = np.zeros_like(model.emit), np.zeros_like(model.move), np.ones(len(model.start))
    for i in reversed(range(len(tokens))):
        share = ahead[i] * after
        shown[:, tokens[i]] += share
        if i:
            coming = model.emit[:, tokens[i]] * after / scale[i]
            moves += ahead[i - 1][:, None] * model.move * coming
            after = model.move @ coming
    return np.log(scale).sum(), share, moves, shown


def test_equals_one_token_after_another():
    rng = np.random.default_rng(2)
    model = HiddenMarkov.begin(np.full(13, 1 / 13), 3)
    lengths = [1, 2, 7, 255, 256, 257, 512, 513, 3000] + [5] * 300
    bounds = np.append(0, np.cumsum(lengths))
    tokens = rng.integers(0, 13, bounds[-1])
    want = [one_by_one(model, tokens[a:b]) for a, b in itertools.pairwise(bounds)]
    np.testing.assert_allclose(log_likelihood(model, tokens, bounds), [w[0] for w in want])
    for got, parts in zip(expected_counts(model, tokens, bounds), list(zip(*want))[1:]):
        np.testing.assert_allclose(got, sum(parts), atol=1e-9)


def test_all_texts_of_a_length_have_probability_one():
    model = HiddenMarkov.begin(np.array([0.5, 0.3, 0.2]), 2)
    texts = np.array(list(itertools.product(range(3), repeat=4)))
    scores = log_likelihood(model, texts.ravel(), np.arange(0, texts.size + 1, 4))
    assert abs(np.exp(scores).sum() - 1) < 1e-12
