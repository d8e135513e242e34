"""Search keys for keyword fields: folded and length-capped names.

A keyword field is searched through a normalised key: lower case, then
accented Latin letters folded to ASCII. Values longer than 128 code points
are stored but get no key, so they never match. The stored value itself is
never changed.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword values longer than this many code points are not searchable.
KEYWORD_MAX_LENGTH = 128

# Letters that do not decompose into a base letter plus accents, with the
# ASCII text they fold to.
SPECIAL_FOLDS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ð": "d",
    "þ": "th",
    "ħ": "h",
    "ŧ": "t",
    "ı": "i",
    "ǽ": "ae",
    "ǣ": "ae",
    "ǿ": "o",
}

# Unicode blocks holding accented Latin letters: Latin-1 Supplement,
# Latin Extended-A and -B, and Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


@lru_cache(maxsize=1)
def single_letter_folds() -> tuple[str, str]:
    """(source, target) strings for ``translate``: every lower-case Latin
    letter whose canonical decomposition is one ASCII letter followed by
    combining marks, mapped to that ASCII letter."""
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch != ch.lower() or ch in SPECIAL_FOLDS:
                continue
            decomposed = unicodedata.normalize("NFD", ch)
            base, marks = decomposed[0], decomposed[1:]
            if (
                base.isascii()
                and base.isalpha()
                and marks
                and all(unicodedata.combining(m) for m in marks)
            ):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def fold_keyword(c: Column | str) -> Column:
    """Lower-case the value, then fold accented Latin letters to ASCII.

    White space, digits and punctuation are unchanged and nothing is
    trimmed. Null stays null. Folding twice equals folding once.
    """
    col = F.col(c) if isinstance(c, str) else c
    src, dst = single_letter_folds()
    out = F.translate(F.lower(col), src, dst)
    for letter, ascii_text in SPECIAL_FOLDS.items():
        out = F.replace(out, F.lit(letter), F.lit(ascii_text))
    # Accents that stand alone after a Latin letter; other scripts need theirs.
    return F.regexp_replace(out, r"([a-z])[\x{0300}-\x{036F}]+", "$1")


def keyword_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    col = F.col(c) if isinstance(c, str) else c
    return F.char_length(col)


def cap_keyword(c: Column | str, max_length: int = KEYWORD_MAX_LENGTH) -> Column:
    """The value when it has at most ``max_length`` code points, else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(keyword_length(col) <= max_length, col)


def search_key(c: Column | str, max_length: int = KEYWORD_MAX_LENGTH) -> Column:
    """Folded key of a keyword, null when the value is too long to index."""
    return fold_keyword(cap_keyword(c, max_length))
