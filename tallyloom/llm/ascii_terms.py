"""Lower-case terms of UTF-8 bytes: runs of ASCII letters, ASCII digits and all other characters from U+0080."""

from __future__ import annotations

_LETTERS = {**{c: c for c in range(97, 123)}, **{c: c + 32 for c in range(65, 91)}}
_DIGITS = {c: c for c in range(48, 58)}
_KEPT = _LETTERS | _DIGITS | {c: c for c in range(128, 256)}
TERM_BYTES = bytes(_KEPT.get(c, 32) for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms in order; only A-Z are lower-cased. A null text has none."""
    return text.translate(TERM_BYTES).split() if text else []
