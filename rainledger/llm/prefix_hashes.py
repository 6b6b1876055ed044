"""Polynomial prefix hashes over a batch of texts, for constant-time substring hashing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rainledger.llm import batches

# Three primes below 2**31, each with a base above the largest code point.
MODULI_AND_BASES = (
    (2_147_483_647, 742_938_285),
    (2_147_483_629, 1_343_714_438),
    (2_147_483_587, 950_706_376),
)
# Sized so that a block's sum of (code point * power) fits in 64 bits without modular reduction.
BLOCK_BITS = 12
BLOCK_SIZE = 1 << BLOCK_BITS


class PrefixArray:
    """Exclusive prefix sums of ``(code point + 1) * base**position``, modulo a single prime."""

    def __init__(self, blocks: np.ndarray, modulus: int, base: int):
        self.modulus = np.uint64(modulus)
        inverse = pow(base, -1, modulus)
        self._block_power = self._powers(pow(base, BLOCK_SIZE, modulus), len(blocks))
        self._block_inverse = self._powers(
            pow(inverse, BLOCK_SIZE, modulus), len(blocks)
        )
        self._inverse = self._powers(inverse, BLOCK_SIZE)

        self._within = np.zeros(blocks.size + 1, np.uint64)
        running_sums = self._within[1:].reshape(blocks.shape)
        np.multiply(blocks, self._powers(base, BLOCK_SIZE), out=running_sums)
        np.cumsum(running_sums, axis=1, out=running_sums)
        block_totals = self._reduce(
            self._reduce(running_sums[:, -1]) * self._block_power
        )
        self._before = np.cumsum(block_totals) - block_totals
        running_sums[:, -1] = 0

    def span(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the position-independent hash of each span."""
        raw_hash = self._prefix(start + length) + self.modulus - self._prefix(start)
        shift = (
            self._block_inverse[start >> BLOCK_BITS]
            * self._inverse[start & (BLOCK_SIZE - 1)]
        )
        return self._reduce(raw_hash * self._reduce(shift))

    def _prefix(self, end: np.ndarray) -> np.ndarray:
        block = end >> BLOCK_BITS
        partial_sum = self._reduce(self._within[end]) * self._block_power[block]
        return self._reduce(self._before[block] + partial_sum)

    def _powers(self, base: int, count: int) -> np.ndarray:
        powers = np.ones(1, np.uint64)
        while len(powers) < count:
            step = np.uint64(pow(base, len(powers), int(self.modulus)))
            powers = np.concatenate([powers, self._reduce(powers * step)])
        return powers[:count]

    def _reduce(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than modulo.
        return values - values // self.modulus * self.modulus


class PrefixHashes:
    """Prefix hash arrays over concatenated texts, using about 28 bytes per code point.

    Text ``i`` starts at offset ``starts[i]`` and has ``lengths[i]`` code points. For non-adversarial
    input, different spans collide under all three primes with a probability of about ``2**-93``.
    """

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = batches.lengths_to_offsets(self.lengths)[:-1]
        self.codes = batches.code_points("".join(texts))
        blocks = np.zeros((len(self.codes) // BLOCK_SIZE + 1, BLOCK_SIZE), np.uint32)
        np.add(self.codes, 1, out=blocks.reshape(-1)[: len(self.codes)])
        self.arrays = [
            PrefixArray(blocks, *hash_params) for hash_params in MODULI_AND_BASES
        ]

    def digests(self, start: np.ndarray, length: np.ndarray) -> list[str]:
        """Encode each span's length and hashes as 32 hex digits."""
        parts = np.column_stack(
            [length, *(array.span(start, length) for array in self.arrays)]
        )
        return [row.tobytes().hex() for row in parts.astype(">u4")]

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return whether the spans of the given length at ``a`` and ``b`` have equal hashes."""
        starts = np.stack([a, b])
        hashes = np.stack([array.span(starts, length) for array in self.arrays])
        return (hashes[:, 0] == hashes[:, 1]).all(axis=0)

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return the longest common extension at ``a`` and ``b`` in code points, up to ``limit``.

        ``backwards`` compares the text before the two positions. The binary search is vectorised.
        """
        low, high = np.zeros_like(limit), limit.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active] + 1) // 2
            offset = middle if backwards else 0
            is_equal = self.equal(a[active] - offset, b[active] - offset, middle)
            low[active[is_equal]] = middle[is_equal]
            high[active[~is_equal]] = middle[~is_equal] - 1
        return low
