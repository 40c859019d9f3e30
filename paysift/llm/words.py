"""Word splitting shared by the text operators, on UTF-8 bytes.

ASCII bytes never occur inside a multi-byte character, so both splits are
exact on UTF-8 and need no decoding.  A missing text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs between ASCII white space, with A-Z lower-cased."""
    return (text or b"").lower().split()


def letter_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(_LETTERS_AND_DIGITS).split()


def id_remainder(key: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``: a stable split of rows.  A missing id counts as ''."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor
