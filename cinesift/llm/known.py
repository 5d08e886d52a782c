"""Remember the tokens of common words in bounded memory."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np

MOST_KEYS = 250_000
MOST_HELD = 4_000_000


class Known:
    """Places of the keys that a process has met, numbered from 0.

    Subclasses keep an answer for each place: `learn` adds those of new keys, `keep` drops all but some, and
    `held` is the number of values they hold. Above the limits, the keys used least make way, so common ones
    are worked out once and rare ones do not pile up.
    """

    def __init__(self) -> None:
        self.places: dict[Hashable, int] = {}
        self.uses = np.zeros(0, dtype=np.int64)

    def learn(self, keys: list) -> None:
        raise NotImplementedError

    def keep(self, places: np.ndarray) -> None:
        raise NotImplementedError

    def held(self) -> int:
        return 0

    def find(self, keys: Sequence, times: np.ndarray | None = None) -> np.ndarray:
        """The place of each key; valid until the next call. `times` says how often each key counts as used."""
        new = set(keys).difference(self.places)
        if new and (len(self.places) + len(new) > MOST_KEYS or self.held() > MOST_HELD):
            self._forget()
            new = set(keys).difference(self.places)
        if new:
            fresh = list(new)
            self.learn(fresh)
            self.places.update(zip(fresh, range(len(self.places), len(self.places) + len(fresh)), strict=True))
            self.uses = np.concatenate([self.uses, np.zeros(len(fresh), dtype=np.int64)])
        at = np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys))
        self.uses += np.bincount(at, times, len(self.uses)).astype(np.int64)
        return at

    def _forget(self) -> None:
        """Keep at most half of the keys: those used most. Earlier uses count half from then on."""
        half = len(self.uses) // 2
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:half])
        kept = kept[self.uses[kept] > 1]
        names = list(self.places)
        self.keep(kept)
        self.places = {names[old]: new for new, old in enumerate(kept.tolist())}
        self.uses = self.uses[kept] // 2


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs `flat[start:start + size]`, one after the other."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return flat[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


class Runs:
    """Runs of numbers, one for each place."""

    def __init__(self, dtype: type) -> None:
        self.flat = np.zeros(0, dtype)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, values.astype(self.flat.dtype)])

    def keep(self, places: np.ndarray) -> None:
        self.flat = self.at(places)
        self.sizes = self.sizes[places]
        self.starts = np.cumsum(self.sizes) - self.sizes

    def at(self, places: np.ndarray) -> np.ndarray:
        return gather(self.flat, self.starts[places], self.sizes[places])


def bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable bytes are written as
    themselves, the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in printable]
    return {chr(i): i for i in printable} | {chr(256 + k): i for k, i in enumerate(others)}
