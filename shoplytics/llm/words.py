"""Words of a text, as the operators on passages and word features see them."""

from __future__ import annotations

# A-Z in lower case; ASCII characters other than letters and digits border words.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text`` without ASCII punctuation; none if it is null."""
    return (text or "").encode().translate(TO_WORDS).split()
