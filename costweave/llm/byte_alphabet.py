"""The printable characters that stand for bytes in byte-level vocabularies."""

from __future__ import annotations


def byte_letters() -> dict[int, int]:
    """The code point that stands for each byte: itself if printable, else the next one from 256 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in plain)
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(rest)}


BYTE_LETTERS = byte_letters()
