"""Text cleaning for codes and spreadsheet cells."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Letters with no single-letter decomposition and their usual ASCII spellings.
LATIN_LIGATURES = {
    "ß": "ss", "ẞ": "SS", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "Ø": "O", "ø": "o",
    "Đ": "D", "đ": "d", "Ł": "L", "ł": "l", "Þ": "TH", "þ": "th", "Ð": "D", "ð": "d",
    "Ħ": "H", "ħ": "h", "ı": "i", "Ŧ": "T", "ŧ": "t", "Ŀ": "L", "ŀ": "l",
}


def _latin_folds() -> tuple[str, str]:
    """Single-letter ASCII forms of accented Latin letters, derived by rule.

    Every letter in Latin-1 Supplement, Latin Extended-A/B and Latin Extended
    Additional whose decomposition is one ASCII letter or ligature plus
    combining marks maps to that letter or ligature.
    """
    src, dst = [], []
    for cp in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if base != ch and (base in LATIN_LIGATURES or len(base) == 1 and base.isascii() and base.isalpha()):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


# Typographic quotes, the minus sign and every dash or hyphen of Unicode, with their ASCII forms.
PUNCTUATION_FOLDS = {
    "‘": "'", "’": "'", "‚": "'", "‛": "'", "′": "'",
    "“": '"', "”": '"', "„": '"', "‟": '"', "″": '"',
    "«": '"', "»": '"',
    "−": "-", **{chr(c): "-" for c in range(0x80, 0x10000) if unicodedata.category(chr(c)) == "Pd"},
}

# Fixed-width and no-break spaces that become a plain space.
SPECIAL_SPACES = "\u00a0\u2007\u202f"

_LETTERS_FROM, _LETTERS_TO = _latin_folds()
_FOLD_FROM = _LETTERS_FROM + "".join(PUNCTUATION_FOLDS) + SPECIAL_SPACES
_FOLD_TO = _LETTERS_TO + "".join(PUNCTUATION_FOLDS.values()) + " " * len(SPECIAL_SPACES)


def trim_code(s: str | Column) -> Column:
    """Strip leading and trailing spaces (only U+0020, not tabs) from a code."""
    return F.trim(F.col(s) if isinstance(s, str) else s)


def clean_text(s: str | Column) -> Column:
    """Fold accented Latin letters, curly quotes and dashes to ASCII, normalise spaces, trim.

    Combining accents after a Latin letter are dropped, so decomposed and
    precomposed spellings clean alike.  U+00A0, U+2007 and U+202F become spaces; each run of whitespace (tabs and
    Unicode spaces included) becomes one space; case is kept and other scripts
    are left unchanged.  Cleaning twice gives the same text as cleaning once.
    """
    col = F.col(s) if isinstance(s, str) else s
    col = F.translate(col, _FOLD_FROM, _FOLD_TO)
    for src, dst in LATIN_LIGATURES.items():
        col = F.regexp_replace(col, src, dst)
    col = F.regexp_replace(col, r"(?<=[A-Za-z])\p{Mn}+", "")
    col = F.regexp_replace(col, r"(?U)\s+", " ")
    return F.trim(col)


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_text` to every string column."""
    return df.select(*[clean_text(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def snake_case(name: str) -> str:
    """``Baby Count`` -> ``baby_count``; non-alphanumerics become single underscores."""
    name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    name = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    name = re.sub(r"[^0-9A-Za-z]+", "_", name).strip("_").lower()
    return name or "x"


def clean_names(df: DataFrame) -> DataFrame:
    """Rename columns to unique snake_case names; repeats get ``_2``, ``_3`` ..."""
    names: list[str] = []
    for col in df.columns:
        base = name = snake_case(col)
        n = 1
        while name in names:
            n += 1
            name = f"{base}_{n}"
        names.append(name)
    return df.toDF(*names)


def first_int(s: str | Column) -> Column:
    """The first run of digits in a text, as an integer (NULL if none)."""
    col = F.col(s) if isinstance(s, str) else s
    return F.nullif(F.regexp_extract(col, r"(\d+)", 1), F.lit("")).cast("int")


def label(template: str, *cols: str | Column) -> Column:
    """A label built from values with a printf-style template."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])


def format_count(x: str | Column) -> Column:
    """Thousands separators, no decimals: 12345 -> '12,345'."""
    return F.format_number(F.col(x) if isinstance(x, str) else x, 0)


def format_percent(fraction: str | Column) -> Column:
    """A fraction as a percent with one decimal: 0.1234 -> '12.3%'."""
    col = F.col(fraction) if isinstance(fraction, str) else fraction
    return F.concat(F.format_number(col * 100, 1), F.lit("%"))
