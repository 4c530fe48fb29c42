"""Good-Turing discounting and the smoothed probabilities derived from it."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Counts above this threshold are considered reliable and get no Good-Turing discount.
MAX_DISCOUNTED_COUNT = 5

# Mass reserved even from reliable counts. Otherwise a context with only frequent continuations would assign zero
# probability to every other word.
_RESERVED_MASS = 0.001


def discount_ratios(count_of_counts: Sequence[int]) -> list[float]:
    """Compute the Katz discount ratios for counts from 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    ``count_of_counts`` holds the number of n-grams that occur once, twice and so on. Small or repetitive corpora can
    produce ratios outside (0, 1), in which case the discount cutoff is lowered. If no cutoff works, singleton counts
    are halved.
    """
    ratios = [0.5]
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            all(count_of_counts[:cutoff])
            and (
                correction := (cutoff + 1)
                * count_of_counts[cutoff]
                / count_of_counts[0]
            )
            < 1
        ):
            turing_ratios = (
                (count + 1)
                * count_of_counts[count]
                / (count * count_of_counts[count - 1])
                for count in range(1, cutoff + 1)
            )
            candidates = [
                (ratio - correction) / (1 - correction) for ratio in turing_ratios
            ]
            if all(0 < ratio < 1 for ratio in candidates):
                ratios = candidates
                break
    return [
        0.0,
        *ratios,
        *[1 - _RESERVED_MASS] * (MAX_DISCOUNTED_COUNT + 1 - len(ratios)),
    ]


@dataclass(frozen=True)
class SmoothingStats:
    """Model statistics kept outside the tables: training token count, vocabulary size and count-of-counts per order."""

    tokens: int
    types: int
    spectra: Sequence[Sequence[int]]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of the given order."""
        return counts * np.take(
            discount_ratios(self.spectra[order - 1]), counts, mode="clip"
        )

    @property
    def unseen_types(self) -> int:
        """The Chao estimate of the number of unseen word types, with a minimum of one."""
        singletons, doubletons = self.spectra[0][:2]
        return max(1, singletons * (singletons - 1) // (2 * (doubletons + 1)))

    @property
    def unseen_probability(self) -> float:
        """The unigram probability of an unseen word. The discounted mass is split evenly among unseen words."""
        if not self.tokens:
            return 1.0
        ratios = discount_ratios(self.spectra[0])[1:]
        rare_totals = [
            count * num_words
            for count, num_words in enumerate(
                self.spectra[0][:MAX_DISCOUNTED_COUNT], start=1
            )
        ]
        unseen_mass = sum(
            total * (1 - ratio) for total, ratio in zip(rare_totals, ratios)
        ) + _RESERVED_MASS * (self.tokens - sum(rare_totals))
        return unseen_mass / self.unseen_types / self.tokens

    def add_one_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return baseline unigram probabilities with add-one (Laplace) smoothing, allowing for one unknown word type."""
        return (counts + 1) / (self.tokens + self.types + 1)
