"""Words of a text as bytes: runs of ASCII letters in lower case, digits, and characters outside ASCII."""

from __future__ import annotations

_WORD_BYTES = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in order; a null text has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()
