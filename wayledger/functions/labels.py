"""Grouping labels for reports: case- and accent-insensitive names, places and months."""

import re
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index

UNKNOWN = "unknown"

# Hangul syllables start at U+AC00 and combine 19 initials, 21 vowels and 28 finals, where final 0
# means no final consonant. These expressions give the jamo code points for syllable index n.
_HANGUL_JAMO_EXPRS = (
    f"{0x1100} + n DIV (21 * 28)",
    f"{0x1161} + n DIV 28 % 21",
    f"{0x11A7} + if(n % 28 > 0, n % 28, NULL)",
)


def _strip_combining_marks(char: str) -> str:
    decomposed = unicodedata.normalize("NFD", char)
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


def _build_translate_args(char_map: dict[str, str]) -> str:
    """Build the from/to arguments of SQL ``translate`` for the single-character replacements."""
    replacements = {
        old: new for old, new in char_map.items() if len(new) == 1 and new != old
    }
    return f"'{''.join(replacements)}', '{''.join(replacements.values())}'"


_DECOMPOSABLE = filter(
    unicodedata.decomposition, map(chr, range(256, sys.maxunicode + 1))
)
_UNACCENTED_LETTERS = {
    c: _strip_combining_marks(c) for c in [*map(chr, range(256)), *_DECOMPOSABLE]
}
_DROP_ACCENTS = _build_translate_args(_UNACCENTED_LETTERS)
_FOLD_LATIN_1 = _build_translate_args(
    {chr(code): _UNACCENTED_LETTERS[chr(code)].lower() for code in range(256)}
)


def _decompose_hangul(text: str) -> str:
    jamo_hex = ", ".join(f"hex({expr})" for expr in _HANGUL_JAMO_EXPRS)
    jamo_bytes = f"transform(array(ascii(c) - {0xAC00}), n -> unhex(concat_ws('', {jamo_hex})))[0]"
    decompose_char = (
        f"c -> if(c BETWEEN '가' AND '힣', decode({jamo_bytes}, 'UTF-16BE'), c)"
    )
    return f"array_join(transform(regexp_extract_all({text}, '(?s).', 0), {decompose_char}), '')"


def fold_sql(text: str) -> str:
    """Return :func:`fold` as a SQL expression for use in views. Latin-1 text takes a fast path."""
    unaccented = f"translate({_decompose_hangul(text)}, {_DROP_ACCENTS})"
    return (
        f"CASE WHEN {text} RLIKE r'[^\\x00-\\xFF]' "
        f"THEN lower(regexp_replace({unaccented}, r'\\p{{M}}', '')) "
        f"ELSE translate({text}, {_FOLD_LATIN_1}) END"
    )


def fold(text: str) -> Column:
    """Lowercase a column or SQL expression and strip accents: 'São' and 'SAO' become 'sao'.

    Each character is canonically decomposed (NFD) and its combining marks are removed. Spaces and
    punctuation are preserved.
    """
    return F.expr(fold_sql(text))


def fold_or_empty(text: str) -> Column:
    """Apply :func:`fold`, treating null as an empty string. Avoids a null check on join keys."""
    return fold(f"nvl({text}, '')")


@cache
def _build_label_regex(label: str) -> str:
    def get_variants(letter: str) -> str:
        return "".join(
            char for char, base in _UNACCENTED_LETTERS.items() if base.lower() == letter
        )

    return r"\p{M}*+".join(
        ["^", *(f"[{re.escape(get_variants(letter))}]" for letter in label), r"\z"]
    )


def is_label_sql(text: str, label: str) -> str:
    """Return :func:`is_label` as a SQL expression."""
    # Checking the first byte rejects nearly all non-matching values before the regex runs.
    prefix_check = f"{text} LIKE '{label[0]}%' OR {text} LIKE '{label[0].upper()}%' OR {text} > '~'"
    return f"(({prefix_check}) AND {text} RLIKE r'{_build_label_regex(label)}')"


def is_label(text: str, label: str) -> Column:
    """Test whether a column normalizes to the ASCII word ``label``. Much cheaper than :func:`fold`."""
    return F.expr(is_label_sql(text, label))


def place_label(city: str, state: str) -> Column:
    """Return ``city/state`` with its original spelling, or null if either column is null."""
    return concat(city, lit("/"), state)


def normalized_place_label(city: str, state: str) -> Column:
    """Return :func:`place_label` in lowercase with accents stripped."""
    return fold(f"concat({city}, '/', {state})")


def month_label(date_col: Column | str) -> Column:
    """Format a date as year and month, such as ``2025-03``, or ``unknown`` if it is null."""
    date_col = col(date_col) if isinstance(date_col, str) else date_col
    return coalesce(substring_index(date_col.cast("string"), "-", 2), lit(UNKNOWN))
