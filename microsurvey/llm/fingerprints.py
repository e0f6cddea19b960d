"""Document fingerprints from modular prefix hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microsurvey.llm.common import mixed

#: The modulus, a Mersenne prime: products of two residues fit in 64 bits.
PRIME = (1 << 31) - 1
BASES = (911382323, 1297632049)
#: Length of the spans that a fingerprint samples, in code points.
SPAN = 32
#: Number of span hashes that a fingerprint keeps.
KEPT = 64
_P, _HALF = np.uint64(PRIME), np.uint64(32)


@lru_cache(16)
def _powers(base: int, size: int) -> np.ndarray:
    """base**0 ... base**(size-1) modulo PRIME, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), PRIME)) % _P))
    return out[:size]


class PrefixHashes:
    """Hashes of all prefixes of a text, from which the hash of any span
    follows at once: equal spans have equal hashes wherever they stand, and
    unequal ones differ but for a chance of about 2**-62."""

    def __init__(self, text: str | None):
        self.codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        size = 1 << max(10, len(self.codes).bit_length())
        self.inverse = [_powers(pow(base, -1, PRIME), size) for base in BASES]
        self.sums = []
        for base in BASES:
            sums = np.zeros(len(self.codes) + 1, np.uint64)
            np.cumsum((self.codes + np.uint64(1)) * _powers(base, size)[: len(self.codes)] % _P, out=sums[1:])
            self.sums.append(sums % _P)

    def __len__(self) -> int:
        return len(self.codes)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans from each start up to each end."""
        a, b = ((sums[ends] + _P - sums[starts]) % _P * inverse[starts] % _P for sums, inverse in zip(self.sums, self.inverse, strict=True))
        return a << _HALF | b

    def common_extension(self, other: PrefixHashes, here: int = 0, there: int = 0) -> int:
        """Length of the longest text that starts at both places, by binary
        search over the lengths."""
        low, high = 0, min(len(self) - here, len(other) - there)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(np.array([here]), np.array([here + middle])) == other.spans(np.array([there]), np.array([there + middle])):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Hash of the whole text, then the smallest hashes of its spans, in
        order. Spans start at words, and at any character of East Asian scripts
        and of runs longer than a span, so that each character is in one; the
        last ones are cut off by the end."""
        n, codes = len(self), self.codes
        runs = np.diff(np.flatnonzero(np.concatenate(([True], codes <= 32, [True]))))  # each with the space after it
        inside = np.repeat(runs > SPAN + 1, runs)[:n]
        starts = np.flatnonzero((np.concatenate(([True], (codes[:-1] <= 32) | (codes[1:] >= 0x2E80)))[:n] | inside) & (codes > 32))
        spans = np.unique(mixed(self.spans(starts, np.minimum(starts + SPAN, n))) >> _HALF)[:KEPT]
        whole = mixed(self.spans(np.array([0]), np.array([n])) ^ np.uint64(n))
        return whole.astype(">u8").tobytes().hex() + spans.astype(">u4").tobytes().hex()


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text column as hexadecimal digits. Null counts as
    empty; equal texts have equal fingerprints."""
    return pa.array([PrefixHashes(text.as_py()).fingerprint() for text in texts], pa.string())


@lru_cache(4)
def _hashed(text: str) -> tuple[PrefixHashes, str]:
    """Prefix hashes and fingerprint of a text; the last few are at hand, as
    neighbouring rows often share texts."""
    hashes = PrefixHashes(text)
    return hashes, hashes.fingerprint()


_COMPARED = {"fingerprint": pa.string(), "other_fingerprint": pa.string(), "next_fingerprint": pa.string(), "shared_prefix": pa.int64()}


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType() if kind == pa.int64() else T.StringType()) for name, kind in _COMPARED.items()]))
def compared(texts: pa.Array, others: pa.Array, nexts: pa.Array) -> pa.Array:
    """Fingerprints of a text, another one and the text of the next row, and
    the number of code points up to the first difference of the first two.
    In rows that stand in order each text is hashed once."""
    rows = []
    for row in zip(texts, others, nexts, strict=True):
        (a, one), (b, other), (_, after) = (_hashed(text.as_py() or "") for text in row)
        rows.append((one, other, after, a.common_extension(b)))
    columns = list(zip(*rows, strict=True)) or [()] * len(_COMPARED)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, _COMPARED.values(), strict=True)], list(_COMPARED))


def likeness_of(one: str, other: str) -> float:
    """Estimated share of the spans of two texts that both have: among the
    smallest hashes of either, those in both. 1 for equal texts."""
    if one[:16] == other[:16]:
        return 1.0
    a, b = ({f[i : i + 8] for i in range(16, len(f), 8)} for f in (one, other))
    lowest = sorted(a | b)[:KEPT]
    return sum(x in a and x in b for x in lowest) / len(lowest) if lowest else 0.0


@F.arrow_udf(T.DoubleType())
def likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    """``likeness_of`` for two columns of fingerprints; null beside null."""
    pairs = zip(ones.to_pylist(), others.to_pylist(), strict=True)
    return pa.array([None if a is None or b is None else likeness_of(a, b) for a, b in pairs], pa.float64())
