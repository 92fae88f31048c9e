"""Shingling, MinHash signatures and similarity checks for near-duplicate detection."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, lit, xxhash64, zip_with

from gridledger.llm.arrays import split_words

_SHINGLE_BATCH_SIZE = 256
_SAFETY_SIGMAS = 6


@dataclass(frozen=True)
class MinHash:
    """What makes two texts near duplicates, and how they are looked for.

    A pair at exactly the default 80% shares none of the default bands once in eight million times,
    and a pair at 85% once in 15 billion. Lower ``band_rows`` along with ``percent``.

    Attributes:
        shingle_words: Words per shingle. A shorter text is one shingle.
        percent: The least Jaccard similarity of two linked shingle sets.
        bands: Signature parts, of which two texts must share one to be compared.
        band_rows: Hash minima per band.
        seed: Picks the hash functions.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"Sizes must be positive and percent between 1 and 100: {self}"
            )

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of equal signature values, set low so false negatives are negligible."""
        threshold = self.percent / 100
        std_dev = math.sqrt(self.hashes * threshold * (1 - threshold))
        return math.floor(self.hashes * threshold - _SAFETY_SIGMAS * std_dev)

    def alike[Count: (Column, np.ndarray)](
        self, intersection_size: Count, union_size: Count
    ) -> Count:
        """Check whether the given intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * union_size

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingles of each text as sorted 64-bit hashes.

        Words are split on ASCII whitespace, and only A-Z are lowercased.
        """
        words = split_words(texts)
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(vocab_hashes, np.uint64)[words.codes]
        words_remaining = np.repeat(
            words.bounds[1:], np.diff(words.bounds)
        ) - np.arange(len(word_hashes))
        shingle_hashes = np.zeros_like(word_hashes)
        for offset in range(self.shingle_words):
            shingle_hashes = _splitmix64(
                shingle_hashes
                + np.roll(word_hashes, -offset) * (words_remaining > offset)
            )

        for start, stop in pairwise(words.bounds.tolist()):
            shingle_stop = min(stop, max(start + 1, stop - self.shingle_words + 1))
            shingles = np.sort(shingle_hashes[start:shingle_stop].view(np.int64))
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per set: its minimum under each multiply-add-shift hash."""
        rng = np.random.default_rng(self.seed)
        multipliers, addends = rng.integers(
            1 << 64, size=(2, self.hashes), dtype=np.uint64
        )
        min_hashes = np.full((len(shingle_sets), self.hashes), np.iinfo(np.uint64).max)
        for signature, shingles in zip(min_hashes, shingle_sets):
            keys = shingles.view(np.uint64) >> np.uint64(32)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hash_values = (
                    keys[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                hash_values += addends
                np.minimum(signature, hash_values.min(axis=0), out=signature)
        return (min_hashes >> np.uint64(32)).astype(np.int32)

    def buckets(self, signature: Column) -> Column:
        """Hash each band of a signature to an LSH bucket."""
        band_starts = range(1, self.hashes + 1, self.band_rows)
        return array(
            *(
                xxhash64(lit(start), F.slice(signature, start, self.band_rows))
                for start in band_starts
            )
        )

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures match in at least ``least_agreement`` positions."""
        matches = zip_with(left, right, lambda x, y: (x == y).cast("int"))
        return (
            aggregate(matches, lit(0), lambda acc, x: acc + x) >= self.least_agreement
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one round of the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(27)
