"""Word shingles of texts as 64-bit numbers, computed for many texts at once.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A
text's set holds its distinct runs of five words; a text of one to four words has its
whole word sequence as its only element, and a text without words has an empty set.
Shingles are compared by 64-bit hash, so two different ones pass as equal once in about 10^19 pairs.
"""

import numpy as np

SHINGLE_WORDS = 5


def _odd_numbers(count: int, seed: int) -> np.ndarray:
    """Fixed pseudo-random odd 64-bit multipliers; the same in every process."""
    return _mixed(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = _odd_numbers(256, 1)[_LOWER]
_WORD_PLACE = _odd_numbers(SHINGLE_WORDS, 2)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and each text's first word (one more entry than texts)."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    places = np.flatnonzero(inside)
    first = np.searchsorted(places, starts)
    lengths = np.diff(np.r_[first, len(places)])
    within = np.arange(len(places)) - np.repeat(first, lengths)
    values = _BYTE[data[places]] * _odd_numbers(int(lengths.max()), 3)[within]
    hashes = _mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted shingle set of every text, where text i is the bytes ``data[offsets[i]:offsets[i + 1]]``."""
    words, first = _word_hashes(data, offsets)
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for place, multiplier in enumerate(_WORD_PLACE):
        runs += words[place:place + len(runs)] * multiplier
    runs = _mixed(runs)
    sets = []
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= SHINGLE_WORDS:
            sets.append(np.unique(runs[begin:end - SHINGLE_WORDS + 1]))
        elif end > begin:
            short = (words[begin:end] * _WORD_PLACE[:end - begin]).sum(dtype=np.uint64, keepdims=True)
            sets.append(_mixed(short + np.uint64(end - begin)))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets
