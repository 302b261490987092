import numpy as np
import pyarrow as pa

from marquee.llm.text_hash import (
    bin_sketch,
    chunks,
    distinct,
    greatest_likeness,
    minwise,
    odd_sketch,
    shingle_sets,
    sketch_likeness,
    sorted_set,
    word_hashes,
)


def sets(texts, size=2):
    found = []
    for _, data, offsets in chunks(pa.array(texts, pa.string()), 16):
        found += shingle_sets(*word_hashes(data, offsets), size)
    return [frozenset(s.tolist()) for s in found]


def test_words_end_at_white_space_and_texts():
    a, b, c, d, e, f = sets(["Ab cd ef", "ab\tCD\nef ", None, " \n", "ab", "cdab cd"])
    assert a == b and len(a) == 2
    assert c == d == frozenset()
    assert len(e) == 1 and not e & a
    assert not f & a


def test_sorted_set_holds_each_value_once():
    for values in ([], [7], [5, 2**64 - 1, 5, 0, 5], [3, 3, 3]):
        assert sorted_set(np.array(values, np.uint64)).tolist() == sorted(set(values))


def test_minima_estimate_similarity():
    rng = np.random.default_rng(1)
    common, own, other = (rng.integers(0, 2**63, n, np.uint64) for n in (800, 100, 100))
    values = np.concatenate([common, own, common, other])
    a, b, none = minwise(values, np.array([0, 900, 1800, 1800]), 512)
    assert abs((a == b).mean() - 0.8) < 0.06
    assert (none == 0xFFFFFFFF).all()


def test_sketches_estimate_similarity_closely():
    rng = np.random.default_rng(2)
    for size in (20, 200, 2000):
        common, own, other = (rng.integers(0, 2**63, n, np.uint64) for n in (8 * size // 10, size // 10, size // 10))
        values = np.concatenate([np.sort(np.append(common, own)), np.sort(np.append(common, other))])
        a, b, none = bin_sketch(values, np.array([0, len(values) // 2, len(values), len(values)]), 512)
        assert -0.07 < sketch_likeness(a[None], b[None])[0] - 0.8 < 0.09
        assert sketch_likeness(a[None], a[None])[0] == 1
        assert not none.any() and sketch_likeness(none[None], none[None])[0] == 0


def test_greatest_likeness_is_never_too_low_and_close_for_small_sets():
    rng = np.random.default_rng(3)
    for common, own, other in [(80, 10, 10), (36, 5, 4), (70, 15, 15), (9, 0, 0), (0, 5, 5), (5000, 600, 650), (40, 0, 10)]:
        a, b = (rng.integers(0, 2**63, n, np.uint64) * np.uint64(2) for n in (own, other))
        both = rng.integers(0, 2**63, common, np.uint64) * np.uint64(2)
        values = np.concatenate([both, a, a, both, b])
        bounds = np.array([0, common + 2 * own, len(values)])
        x, y = odd_sketch(*distinct(values, bounds))
        real, found = common / (common + own + other), greatest_likeness(x[None], y[None])[0]
        assert found >= real
        assert common > 100 or found - real < 0.07
