"""Terms of whole texts: runs of ASCII letters, all characters beyond ASCII and, where wanted, digits, A-Z lower-cased."""

from __future__ import annotations

#: Every other ASCII character divides terms. Working on bytes leaves characters beyond ASCII as they are.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
_LETTER_BYTES = bytes(32 if chr(b).isdigit() and b < 128 else b for b in _TERM_BYTES)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included, in UTF-8; none for null."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def letter_terms_of(text: str | None) -> list[bytes]:
    """Like ``terms_of``, but ASCII digits divide terms too, so numbers are none."""
    return (text or "").encode().translate(_LETTER_BYTES).split()
