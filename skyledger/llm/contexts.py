"""The chance of each next word, told bit by bit from what followed the same words before.

A word is known by the first bits of its hash, its path. Three predictors give the chance of the
path's next bit: how often all training words went either way from here, those after the same last
word, and those after the same last two words. A logistic unit mixes them, with weights that a gate
picks by how much each context has seen. A last table corrects the mixture where it is too sure or
too careful. Weights and corrections are learned online: one group of contexts after another is
priced first and learned from then.

Nothing is left out of the counts, however many contexts a corpus has. Every word of every text
goes to the part that counts its context. The number of parts grows with the corpus, so each fits a
task. A frequent word would fill more than one part, so its context also holds some bits of the
words before it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from skyledger.llm.columns import ODD, mix

PATH_BITS = 18
SECOND_BITS = 22
CONTEXT_BITS = PATH_BITS + SECOND_BITS
FRACTION = 1024
GATES = 32
STEPS = 24
WORDS_AT_ONCE = 4_096
DOUBT = np.array([0.05, 0.05, 0.02])[:, None, None]
DEEP = (np.arange(PATH_BITS) >= 4)[:, None] * 16


def context_keys(words: np.ndarray, rows: np.ndarray, ways: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that counts each word, and its key there: last word, last two words, own path.

    ``ways`` tells into how many contexts each word is split when it is the last one.
    """
    place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
    shifted = lambda values, k, start: np.where(place >= k, np.concatenate((np.zeros(k, values.dtype), values))[: len(values)], start)
    last = [shifted(words, k, np.uint64(k)) for k in (1, 2, 3)]
    split = mix(last[1] * ODD + last[2]) % shifted(ways.astype(np.uint64), 1, np.uint64(1))
    first = mix((last[0] + split) * ODD)
    second = mix(first * ODD + last[1]) >> np.uint64(64 - SECOND_BITS)
    key = first << np.uint64(CONTEXT_BITS) | second << np.uint64(PATH_BITS) | words >> np.uint64(64 - PATH_BITS)
    return (first >> np.uint64(32)) % np.uint64(parts), key


def counts_under(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each of the ascending keys, how often its context saw the first 0, 1, 2 ... bits of its path."""
    sums = np.concatenate(([0], np.cumsum(times)))
    out = np.empty((PATH_BITS + 1, len(keys)))
    for depth in range(PATH_BITS + 1):
        begun = keys >> np.uint64(PATH_BITS - depth)
        bounds = np.flatnonzero(np.concatenate(([True], begun[1:] != begun[:-1], [True])))
        out[depth] = np.repeat(np.diff(sums[bounds]), np.diff(bounds))
    return out


def first_weights() -> np.ndarray:
    """Weights before learning: the longest context that has seen something is trusted most."""
    weights = np.tile([0.2, 0.2, 0.6], (GATES, 1))
    unseen = np.arange(GATES) % 16 // 4 == 0
    weights[unseen] = [0.4, 0.6, 0]
    weights[unseen & (np.arange(GATES) % 4 == 0)] = [1, 0, 0]
    return weights


@dataclass
class ContextMixture:
    """``nodes`` counts all training words under each start of a path; the start 1 stands for all of them.

    Inputs, odds and corrections are those of the bit that came. The ones of the other bit are
    their opposites, so the chances of both add up to one.
    """

    nodes: np.ndarray
    weights: np.ndarray = field(default_factory=first_weights)
    fixes: np.ndarray = field(default_factory=lambda: np.stack([1 / (1 + np.exp(x * np.arange(STEPS + 1) / 2)) for x in (-1, 1)]) * np.full((GATES, 1, 1), 20.0))

    def mixed(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, gate, log odds and place in the corrections of every bit, from the counts of each predictor."""
        came, every = seen[:, 1:], seen[:, :-1]
        inputs = np.log(((came + DOUBT) / (every - came + DOUBT)).astype(np.float32))
        level = (every[1:] > 0).astype(np.int64) + (every[1:] > 3) + (every[1:] > 15)
        gate = DEEP + 4 * level[1] + level[0]
        odds = np.clip(sum(self.weights[:, k].astype(np.float32)[gate] * inputs[k] for k in range(3)), -12, 12)
        return inputs, gate, odds, np.round(np.abs(odds) * 2).astype(np.int64)

    def bits(self, seen: np.ndarray) -> np.ndarray:
        """The cost of each word's path in bits."""
        _, gate, odds, step = self.mixed(seen)
        likelier = (self.fixes[:, 0] / self.fixes.sum(axis=1))[gate, step]
        fixed = 0.5 + np.sign(odds) * (likelier - 0.5)
        return -np.log2((1 / (1 + np.exp(-odds)) + fixed) / 2).sum(axis=0)

    def learn(self, seen: np.ndarray, times: np.ndarray) -> None:
        """Adapt weights and corrections to words that came ``times`` times; ``seen`` leaves out one of them."""
        inputs, gate, odds, step = self.mixed(seen)
        chance = 1 / (1 + np.exp(-odds))
        at, often = gate.ravel(), np.broadcast_to(times, gate.shape)
        total = lambda values: np.bincount(at, (values * often).ravel(), minlength=GATES)
        for k, x in enumerate(inputs):
            change = total(x * (1 - chance)) / (total(x * x * chance * (1 - chance)) + 1)
            self.weights[:, k] += np.clip(0.3 * change, -0.1, 0.1)
        places = ((gate * 2 + (odds < 0)) * (STEPS + 1) + step).ravel()
        self.fixes += np.bincount(places, often.ravel(), minlength=self.fixes.size).reshape(self.fixes.shape)

    def price(self, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The cost of every distinct key in 1 / ``FRACTION`` bits; ``times``: how often training texts hold it.

        The keys are in ascending order. All words that follow one context are priced with the same weights.
        """
        out = np.zeros(len(keys), np.int64)
        first = keys >> np.uint64(CONTEXT_BITS)
        edges = np.flatnonzero(np.concatenate((first[1:] != first[:-1], [True]))) + 1
        cuts = np.unique(edges[np.searchsorted(edges, np.append(np.arange(WORDS_AT_ONCE, len(keys), WORDS_AT_ONCE), len(keys)))]) if len(keys) else []
        begin = 0
        for end in cuts:
            some, often = keys[begin:end], times[begin:end]
            path = some & np.uint64((1 << PATH_BITS) - 1)
            after_last, of = np.unique(first[begin:end] << np.uint64(PATH_BITS) | path, return_inverse=True)
            starts = (path.astype(np.int64) | 1 << PATH_BITS) >> np.arange(PATH_BITS, -1, -1)[:, None]
            seen = np.stack([self.nodes[starts], counts_under(after_last, np.bincount(of, often))[:, of], counts_under(some, often)])
            out[begin:end] = np.rint(self.bits(seen) * FRACTION)
            again = (often > 0) & (seen[0, -1] > 1)  # the others would be unknown but for themselves
            self.learn(seen[:, :, again] - 1, often[again])
            begin = end
        return out
