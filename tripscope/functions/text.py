"""String column helpers: Unicode trimming, null tokens, title case, codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.rules import NULL_TOKENS

#: Unicode white space: tabs, line ends and the four ASCII information separators, then spaces and separators.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b)))
               + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space (tabs and no-break spaces included) at both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_null_token(c: Column) -> Column:
    """True when the cell text is one of the spreadsheet null spellings."""
    return c.isin(*NULL_TOKENS)


def null_if_token(c: Column) -> Column:
    """Null for a null token, the cell unchanged otherwise."""
    return F.when(~is_null_token(c) | c.isNull(), c)


def title_case(c: Column) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case the others.

    ``initcap`` only starts a word after a space, so a space is inserted after
    every non-letter, ``initcap`` is applied, and the inserted spaces are taken
    out again (each non-letter is followed by exactly one inserted space).
    """
    spaced = F.regexp_replace(F.lower(c), r"([^\p{L}])", "$1 ")
    capped = F.initcap(spaced)
    return F.regexp_replace(capped, r"([^\p{L}]) ", "$1")


def normalize_code(c: Column) -> Column:
    """Trimmed, upper-cased code; null for a null token, a null or a blank."""
    code = F.upper(strip_ws(c))
    return F.when(~is_null_token(c) & (code != F.lit("")), code)


def with_codes(df, columns) -> "DataFrame":
    """:func:`normalize_code` applied to ``columns`` of ``df``, trimming each
    cell once in its own projection."""
    staged = df.withColumns({f"_code_{c}": F.upper(strip_ws(F.col(c))) for c in columns})
    return staged.withColumns({
        c: F.when(~is_null_token(F.col(c)) & (F.col(f"_code_{c}") != F.lit("")), F.col(f"_code_{c}"))
        for c in columns
    }).drop(*[f"_code_{c}" for c in columns])


def is_blank(c: Column) -> Column:
    """True for null, a null token or text that is empty after trimming."""
    return c.isNull() | is_null_token(c) | (strip_ws(c) == F.lit(""))


#: Plain spellings of signs that Latin-1 fonts lack.
PLAIN_SIGNS = {"—": "-", "–": "-", "→": "->", "₹": "Rs.", "⚠": "(!)", "≈": "~", "≥": ">=", "≤": "<="}
#: The emoji variation selector, coloured dots and ticks: decoration that is left out.
_STATUS_MARKS = r"[\x{FE0F}\x{1F534}\x{1F7E2}\x{1F7E1}\x{2714}\x{2713}]"


def latin1_text(c: Column) -> Column:
    """Text that Latin-1 fonts can print: known signs spelled out, status marks
    left out, and each other character outside Latin-1 as ``?``."""
    out = F.regexp_replace(c, _STATUS_MARKS, "")
    for sign, plain in PLAIN_SIGNS.items():
        out = F.replace(out, F.lit(sign), F.lit(plain))
    return F.regexp_replace(out, r"[^\x{00}-\x{FF}]", "?")
