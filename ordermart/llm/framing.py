"""Length-delimited records with masked checksums, using the public TFRecord framing.

A record consists of the payload length (8 bytes), a checksum of the length (4), the payload, and
a checksum of the payload (4), all little-endian. Each checksum is a CRC-32C, masked by a rotation
and an offset so that it stays effective on data with embedded CRCs.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from functools import cache

import numpy as np

from ordermart.errors import DataRejected
from ordermart.llm.splitting import bounds_to_row_indices, prefix_sums

FRAME_OVERHEAD_BYTES = 16

# The reflected Castagnoli polynomial, and the offset used to mask checksums.
_POLYNOMIAL = 0x82F63B78
_MASK_OFFSET = 0xA282EAD8
# These bytes advance a zero register to all ones, the CRC-32C initial value.
_PREAMBLE = bytes.fromhex("54641f64")
_BLOCK_LEVEL = 4
_BLOCK_BYTES = 4 << _BLOCK_LEVEL


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    parts = zip(
        lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
    )
    return list(map(b"".join, parts))


def unframe_records(records: Sequence[bytes]) -> list[bytes]:
    """Return the payloads, raising ``DataRejected`` on any length or checksum mismatch."""
    payloads = [record[12:-4] for record in records]
    if n_corrupt := sum(
        actual != expected for actual, expected in zip(records, frame_records(payloads))
    ):
        raise DataRejected(
            f"{n_corrupt} records fail their length or checksum", n_corrupt
        )
    return payloads


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    crc = crc32c(messages)
    return (
        ((crc >> 15 | crc << 17) + np.uint32(_MASK_OFFSET))
        .astype("<u4")
        .view("V4")
        .tolist()
    )


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message; the standard library has no implementation.

    A zero-initialized CRC is linear and unaffected by leading zeros. Messages are therefore
    left-padded to whole blocks and all block CRCs are computed in one vectorized pass. Each is
    then advanced past the remaining blocks of its message, and the results are XORed.
    """
    padded = [
        bytes(-(len(m) + len(_PREAMBLE)) % _BLOCK_BYTES) + _PREAMBLE + m
        for m in messages
    ]
    bounds = prefix_sums(np.fromiter(map(len, padded), np.int64)) // _BLOCK_BYTES
    blocks = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _BLOCK_BYTES // 4)
    registers = np.zeros(len(blocks), np.uint32)
    for column in blocks.T:
        registers = _advance_crc_by_zeros(registers ^ column, 0)
    remaining_blocks = (
        bounds[1:][bounds_to_row_indices(bounds)] - 1 - np.arange(len(blocks))
    )
    for bit in range(int(remaining_blocks.max(initial=0)).bit_length()):
        indices = np.flatnonzero(remaining_blocks >> bit & 1)
        registers[indices] = _advance_crc_by_zeros(
            registers[indices], _BLOCK_LEVEL + bit
        )
    return ~np.bitwise_xor.reduceat(registers, bounds[:-1])


def _advance_crc_by_zeros(registers: np.ndarray, level: int) -> np.ndarray:
    """Return the CRC registers advanced by ``2 ** level`` 32-bit zero words."""
    low, high = _build_zero_advance_tables(level)
    return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)


@cache
def _build_zero_advance_tables(level: int) -> np.ndarray:
    if level:
        return _advance_crc_by_zeros(_build_zero_advance_tables(level - 1), level - 1)
    registers = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers
