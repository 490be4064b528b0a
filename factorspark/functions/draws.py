"""Keyed uniform draws.

``rand(seed)`` depends on partitioning, so a resampled world would change
whenever the plan changes.  Instead every draw is a pure function of
``seed:chain:sweep:variable_id``: the first 13 hex digits (52 bits) of the
key's MD5 give an integer ``h`` and ``u = (h + 0.5) / 2**52`` lies strictly
inside (0, 1).  The same key gives the same draw on any engine.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0


def keyed_uniform(seed, chain, sweep, variable_id) -> Column:
    """Uniform draw in (0, 1) keyed by (seed, chain, sweep, variable id)."""
    key = F.concat_ws(
        ":",
        _as_col(seed).cast("string"),
        _as_col(chain).cast("string"),
        _as_col(sweep).cast("string"),
        _as_col(variable_id).cast("string"),
    )
    h = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_POW_52)


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


# --------------------------------------------------------------------------
# The same draws in NumPy, for loops that run inside tasks
# --------------------------------------------------------------------------

# MD5 (RFC 1321): per-step left rotations and the constants floor(|sin(i + 1)| * 2**32).
_MD5_SHIFTS = [7, 12, 17, 22] * 4 + [5, 9, 14, 20] * 4 + [4, 11, 16, 23] * 4 + [6, 10, 15, 21] * 4
_MD5_K = [int(abs(math.sin(i + 1)) * 2**32) & 0xFFFFFFFF for i in range(64)]


def _md5_short(words):
    """MD5 state words (A, B, C, D) of messages that fit one padded 64-byte block.

    ``words`` is a (16, n) uint32 array: word g of every message is row g.
    """
    a0, b0, c0, d0 = (np.uint32(x) for x in (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476))
    a = np.full(words.shape[1], a0, dtype=np.uint32)
    b, c, d = np.full_like(a, b0), np.full_like(a, c0), np.full_like(a, d0)
    for i in range(64):
        if i < 16:
            f, g = (b & c) | (~b & d), i
        elif i < 32:
            f, g = (d & b) | (~d & c), (5 * i + 1) % 16
        elif i < 48:
            f, g = b ^ c ^ d, (3 * i + 5) % 16
        else:
            f, g = c ^ (b | ~d), (7 * i) % 16
        f = f + a + np.uint32(_MD5_K[i]) + words[g]
        s = _MD5_SHIFTS[i]
        a, d, c = d, c, b
        b = b + ((f << np.uint32(s)) | (f >> np.uint32(32 - s)))
    return a + a0, b + b0, c + c0, d + d0


_POW10 = np.array([10**k for k in range(20)], dtype=np.uint64)


def _write_decimal(block, offset, values):
    """Write each int64 of ``values`` as ASCII decimal at ``offset`` of its row; returns the new offsets."""
    rows = np.arange(len(values))
    neg = values < 0
    mag = values.view(np.uint64).copy()
    mag[neg] = ~mag[neg] + np.uint64(1)
    block[rows[neg], offset[neg]] = ord("-")
    offset = offset + neg
    ndig = 1 + (mag[:, None] >= _POW10[None, 1:]).sum(axis=1)
    for j in range(int(ndig.max())):
        live = j < ndig
        digit = (mag[live] // _POW10[ndig[live] - 1 - j]) % np.uint64(10)
        block[rows[live], offset[live] + j] = digit.astype(np.uint8) + ord("0")
    return offset + ndig


def keyed_uniform_numpy(seed: int, chain, sweep, variable_id) -> np.ndarray:
    """:func:`keyed_uniform` for NumPy integer arrays (broadcast against each other)."""
    chain, sweep, variable_id = np.broadcast_arrays(
        np.asarray(chain, dtype=np.int64), np.asarray(sweep, dtype=np.int64), np.asarray(variable_id, dtype=np.int64)
    )
    shape = chain.shape
    n = chain.size
    if n == 0:
        return np.zeros(shape)
    prefix = f"{int(seed)}:".encode("ascii")
    block = np.zeros((n, 64), dtype=np.uint8)
    block[:, : len(prefix)] = np.frombuffer(prefix, dtype=np.uint8)
    offset = np.full(n, len(prefix), dtype=np.int64)
    rows = np.arange(n)
    for i, part in enumerate((chain, sweep, variable_id)):
        offset = _write_decimal(block, offset, part.ravel())
        if i < 2:
            block[rows, offset] = ord(":")
            offset = offset + 1
    if offset.max() > 55:
        raise ValueError("draw keys longer than 55 bytes")
    block[rows, offset] = 0x80
    block[:, 56:64] = (offset.astype("<u8") * 8).view(np.uint8).reshape(n, 8)
    a, b, _, _ = _md5_short(np.ascontiguousarray(block.view("<u4").T))
    # First 13 hex digits of the digest: its first six bytes and the high half of the seventh.
    digest = np.stack([a, b], axis=1).astype("<u4").view(np.uint8)
    h = np.zeros(n, dtype=np.uint64)
    for j in range(6):
        h = (h << np.uint64(8)) | digest[:, j].astype(np.uint64)
    h = (h << np.uint64(4)) | (digest[:, 6] >> 4).astype(np.uint64)
    return ((h.astype(np.float64) + 0.5) / TWO_POW_52).reshape(shape)


def keyed_coins_numpy(seed: int, chains: int, sweep: int, variable_id: np.ndarray) -> np.ndarray:
    """Whether :func:`keyed_uniform` is at least one half, for each variable (rows) and chain from 0 (columns).

    Only the key's beginning changes from chain to chain, so each id is written once.
    """
    variable_id = np.asarray(variable_id, dtype=np.int64)
    n = len(variable_id)
    text = np.zeros((n, 21), dtype=np.uint8)
    length = _write_decimal(text, np.zeros(n, dtype=np.int64), variable_id) if n else np.zeros(0, dtype=np.int64)
    text[np.arange(n), length] = 0x80
    block = np.zeros((n, 64), dtype=np.uint8)
    coins = np.empty((n, chains), dtype=bool)
    for chain in range(chains):
        prefix = np.frombuffer(f"{int(seed)}:{chain}:{int(sweep)}:".encode("ascii"), dtype=np.uint8)
        if len(prefix) > 35:
            raise ValueError("draw keys longer than 55 bytes")
        block[:, : len(prefix)] = prefix
        block[:, len(prefix) : len(prefix) + 21] = text
        block.view("<u8")[:, 7] = (length + len(prefix)) * 8
        first = _md5_short(np.ascontiguousarray(block.view("<u4").T))[0]
        coins[:, chain] = first & np.uint32(0x80)  # the digest's first bit
    return coins
