"""Secrets in texts: fixed patterns, plus strings that pass for random in a battery of tests.

Keys and tokens are drawn at random from an alphabet; words, names and paths
are not.  Every long unbroken string gets an inferred encoding and a battery
of tests against "drawn uniformly from that alphabet": chi-squared tests of how
its symbols spread and of how letters, digits and signs mix, a runs test, and a
serial-correlation test.  Their p-values are combined (Fisher's method).

Strings are dismissed where randomness is rejected.  The rejections of one
length class are controlled together over the whole corpus
(Benjamini-Hochberg), so that among dismissed strings at most the share
``fdr`` is expected to be random after all, whatever the mix of lengths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.session import lineage_cut

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Shortest string that the tests can judge.
MIN_RANDOM = 20
STRING = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM},}}")
#: Alphabets from narrow to wide; a string's encoding is the first that holds all its symbols.
ENCODINGS = (
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
)
#: p-values are compared as tenths of their negative logarithm, up to 10 ** -30.
LEVELS = 300
_HEX_MAP = bytes(1 if chr(b) in ENCODINGS[1] else 0 for b in range(256))
_STRING_MAP = bytes(1 if b < 128 and chr(b) in ENCODINGS[-1] else 0 for b in range(256))
SPAN = pa.struct([(name, pa.int32()) for name in ("start", "stop", "kind", "length", "level")])


def chi_squared_tail(value: float, freedom: int) -> float:
    """P(X >= value) for a chi-squared variable (Wilson-Hilferty approximation)."""
    if value <= 0:
        return 1.0
    spread = 2 / (9 * freedom)
    return 0.5 * math.erfc(((value / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def encoding(string: str) -> str:
    """The narrowest known alphabet that holds all symbols of a string."""
    symbols = set(string)
    return next(alphabet for alphabet in ENCODINGS if symbols <= set(alphabet))


def randomness(string: str) -> float:
    """Combined p-value of the hypothesis that a string is drawn uniformly from its alphabet."""
    alphabet = encoding(string)
    codes = np.array([alphabet.index(c) for c in string])
    n, size = len(codes), len(alphabet)
    seen = np.bincount(codes, minlength=size)
    spread = chi_squared_tail(float(((seen - n / size) ** 2).sum() * size / n), size - 1)

    high = codes >= size / 2
    ups = int(high.sum())
    downs = n - ups
    if ups and downs:
        runs = 1 + int((high[1:] != high[:-1]).sum())
        mean = 1 + 2 * ups * downs / n
        variance = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
        changes = _two_sided((runs - mean) / math.sqrt(variance))
    else:
        changes = 2.0 ** (1 - n)

    centred = codes - (size - 1) / 2
    scale = (size * size - 1) / 12
    serial = _two_sided(float((centred[1:] * centred[:-1]).sum()) / (scale * math.sqrt(n - 1)))

    shares = Counter(map(_sort_of, alphabet))
    drawn = Counter(map(_sort_of, string))
    if len(shares) > 1:
        expected = {sort: n * k / size for sort, k in shares.items()}
        off = sum((drawn[sort] - e) ** 2 / e for sort, e in expected.items())
        mixture = chi_squared_tail(off, len(shares) - 1)
    else:
        mixture = 1.0
    half = -sum(math.log(max(p, 1e-300)) for p in (spread, mixture, changes, serial))
    return math.exp(-half) * (1 + half + half**2 / 2 + half**3 / 6)


def _sort_of(symbol: str) -> str:
    """Digits, capitals, small letters or signs."""
    return "0" if symbol.isdigit() else "A" if symbol.isupper() else "a" if symbol.islower() else "+"


def _holds_run(raw: bytes, symbols: bytes, length: int) -> bool:
    return b"\x01" * length in raw.translate(symbols)


def scan(raw: bytes) -> list[dict]:
    """Matches of the fixed patterns and all further strings to be tested, positions in code points."""
    spans: list[tuple[int, int, int, int, int]] = []
    lower = raw.lower()
    assigned = any(word in lower for word in KEYWORDS)
    strings = _holds_run(raw, _STRING_MAP, MIN_RANDOM)
    if not (assigned or strings or b"AKIA" in raw):
        return []
    text = raw.decode("utf-8", "replace")
    if assigned:
        spans += [(m.start(), m.end(), 0, 0, 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in raw:
        spans += [(m.start(), m.end(), 1, 0, 0) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if _holds_run(raw, _HEX_MAP, 32):
        spans += [(m.start(), m.end(), 2, 0, 0) for m in HEX.finditer(text)]
    if strings:
        fixed = sorted(spans)
        stops = np.maximum.accumulate([s[1] for s in fixed]) if fixed else np.array([], np.int64)
        begins = np.array([s[0] for s in fixed], np.int64)
        for m in STRING.finditer(text):
            before = int(np.searchsorted(begins, m.end()))
            if before and stops[before - 1] > m.start():
                continue
            level = min(LEVELS, int(-10 * math.log10(max(randomness(m[0]), 1e-300))))
            spans.append((m.start(), m.end(), 3, int(math.log2(m.end() - m.start())), level))
    return [dict(zip(("start", "stop", "kind", "length", "level"), s)) for s in sorted(spans, key=lambda s: (s[0], s[2]))]


def dismissal_levels(counts: list[tuple[int, int, int]], fdr: float) -> dict[int, int]:
    """Per length class, the level from which strings are dismissed as not random.

    ``counts`` has (length class, level, strings).  A class without rejections is left out.
    """
    out: dict[int, int] = {}
    for length in {c[0] for c in counts}:
        mine = sorted(((level, n) for c, level, n in counts if c == length), reverse=True)
        total, above = sum(n for _, n in mine), 0
        for level, n in mine:
            above += n
            if 10 ** (-level / 10) * total <= fdr * above:
                out[length] = level
    return out


def find_secrets(docs: DataFrame, fdr: float = 0.01, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, secrets) per row of ``docs``, over each whole text.

    ``secrets`` holds structs (start, stop, kind) ordered by start and kind:
    positions count code points, ``stop`` is exclusive, ``kind`` is an index
    into ``KINDS``.  Matches of the fixed patterns always stay; the tests add
    strings that overlap none of them.  Missing and empty texts give an empty
    array, repeated rows a row each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(raw.as_py() or b"") for raw in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(SPAN))], ["doc_id", "spans"])

    columns = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    fields = "start:int,stop:int,kind:int,length:int,level:int"
    found = lineage_cut(columns.mapInArrow(run, f"doc_id long, spans array<struct<{fields}>>"))
    strings = found.select(F.explode(F.filter("spans", lambda s: s.kind == 3)).alias("s"))
    counts = strings.groupBy("s.length", "s.level").count().collect()
    limits = dismissal_levels([tuple(row) for row in counts], fdr)

    def kept(s: Column) -> Column:
        good = s.kind < 3
        for length in {row[0] for row in counts}:
            good = good | ((s.kind == 3) & (s.length == length) & (s.level < limits.get(length, LEVELS + 1)))
        return good

    secrets = F.transform(F.filter("spans", kept), lambda s: F.struct(s.start, s.stop, s.kind))
    return found.select("doc_id", secrets.alias("secrets"))
