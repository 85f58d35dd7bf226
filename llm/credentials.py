"""Secrets in texts: assignments, access keys, long hexadecimal runs and hard-to-guess values.

Beside fixed formats, a value that follows a credential word (``password``,
``DB_PWD``, ``Authorization: Bearer`` and the like) is a secret when guessing it is
expensive.  Its guess cost is the cheapest way to cut it into dictionary
words, dates, repeats, keyboard walks and brute-force spans, found by dynamic
programming over its characters.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.spans import Span, spans_column

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")
#: log10 of the guesses from which a value counts as a secret rather than a word or a placeholder.
MIN_COST = 8.0
#: The longest span of one kind inside a value; longer values are cut into more spans.
MAX_PIECE = 24
#: Values beyond this cost are all alike unguessable, so their cost is given as this.
MAX_COST = 40.0

# Common passwords and placeholder words, commonest first.
WORDS = (
    "password", "123456", "admin", "qwerty", "letmein", "welcome", "secret", "test", "example", "changeme",
    "default", "user", "root", "login", "master", "dragon", "monkey", "football", "shadow", "sunshine",
    "princess", "iloveyou", "hello", "summer", "winter", "spring", "autumn", "love", "none", "null",
    "true", "false", "your", "my", "the", "key", "token", "here", "value", "string", "placeholder",
)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")

_RANKS = {word: rank for rank, word in enumerate(WORDS, 1)}
_WALKS = KEY_ROWS + tuple(row[::-1] for row in KEY_ROWS)
_DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-./_]?(?:0[1-9]|1[0-2])[-./_]?(?:0[1-9]|[12][0-9]|3[01]))?|(?:0[1-9]|[12][0-9]|3[01])(?:0[1-9]|1[0-2])(?:19|20)[0-9]{2}")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CREDENTIAL = re.compile(
    r"""(?:
        (?:password|passwd|passphrase|passcode|pwd|secret|token|credentials?|authorization
          |(?:api|private|access)[_-]?key|(?<![a-z])(?:pass|o?auth))(?:[_-]?key)?
        ["']?\x20*[:=]\x20*["']?(?:(?:bearer|basic|token)\x20+)?+
      |(?<![a-z])bearer(?:["']?\x20*[:=]\x20*["']?|\x20+(?=[^\s"']*[0-9]))
    )((?<=")[^\s"]{6,}|(?<=')[^\s']{6,}|[^\s"']{6,})""",
    re.I | re.A | re.X,
)
# Every credential word has one of these.
_HINTS = ("pass", "pwd", "secret", "token", "credential", "auth", "key", "bearer")
#: So many of the words that most documents have are ranked as a guesser's dictionary.
MOST_WORDS = 20_000
# A word in lower-case prose, not a value after a colon, an equals sign or "bearer".
_PROSE_WORD = r"""(?<![\p{L}0-9:=_@./+-])(?<![:=] )(?<![:=]["'])(?<![:=] ["'])(?<!bearer )\p{L}{3,24}(?![\p{L}0-9_@/+=-])"""


def _piece_cost(piece: str, ranks: dict[str, int]) -> float:
    """log10 of the guesses for one span: the cheapest of the patterns it fits, or brute force."""
    lower = piece.lower()
    cost = sum(1.0 if c.isdigit() else 1.42 if c.isalpha() else 1.52 for c in piece)
    if lower in ranks:
        cost = min(cost, math.log10(ranks[lower] + 1) + (0.3 if piece != lower else 0.0))
    if len(piece) > 2:
        for size in range(1, len(piece) // 2 + 1):
            if len(piece) % size == 0 and piece == piece[:size] * (len(piece) // size):
                cost = min(cost, size * 1.42 + math.log10(len(piece) // size))
                break
        if any(lower in row for row in _WALKS):
            cost = min(cost, 1.6 + math.log10(len(piece)))
        if _DATE.fullmatch(piece):
            cost = min(cost, 4.6 if len(piece) > 4 else 2.1)
    return cost


def guess_cost(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes, at most ``MAX_COST``."""
    best = [0.0]
    for end in range(1, len(value) + 1):
        first = max(0, end - MAX_PIECE)
        if min(best[first:]) >= MAX_COST:
            return MAX_COST  # every longer segmentation goes on from one of these
        best.append(min(best[start] + _piece_cost(value[start:end], ranks) for start in range(first, end)))
    return min(best[-1], MAX_COST)


def word_ranks(df: DataFrame, text: str = "text") -> dict[str, int]:
    """Ranks of the common passwords, then of the words in the texts by the number of texts that have them."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(_PROSE_WORD), F.lit(0)))
    counts = df.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    ranked = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(MOST_WORDS).collect()
    return {row.word: rank for rank, row in enumerate(ranked, len(WORDS) + 1)} | _RANKS


def find_secrets(text: str, ranks: dict[str, int] = _RANKS) -> list[Span]:
    """Every secret in a text by start, then kind as listed in ``KINDS``; the score is the value's guess cost."""
    lower = text.lower()
    named = text if any(hint in lower for hint in _HINTS) else ""
    found = [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(named) if len(m[1]) >= 6]
    taken = {end for _, _, end, _ in found}
    for m in _CREDENTIAL.finditer(named):
        value = m[1].rstrip(".,;:)]}>")
        end = m.start(1) + len(value)
        # A value that an assignment has up to its last character is listed already.
        if not taken.intersection((end, m.end())) and guess_cost(value, ranks) >= MIN_COST:
            found.append(("credential", m.start(), end, value))
    found += [("access", *m.span(), m.group()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span(), m.group()) for m in _HEX.finditer(text)]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [(kind, start, end, round(guess_cost(value, ranks), 3)) for kind, start, end, value in found]


def with_secrets(df: DataFrame, text: str = "text", output: str = "spans") -> DataFrame:
    """Add the secrets found in each whole text.

    Words that many of the texts have are cheap to guess.  Null and empty texts have none.  Repeated rows each keep theirs.  A column
    already named ``output`` is replaced.
    """
    ranks = word_ranks(df, text)
    return df.withColumn(output, spans_column(lambda x: find_secrets(x, ranks), F.col(text)))
