"""The tasting-note tokenizer as native column expressions.

Notes are split at every run of ``,``, ``/``, ``;`` and white space, where white
space is every Unicode White_Space character plus the information separators
U+001C to U+001F. Empty pieces are dropped and every piece is lower-cased with
full Unicode case mapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: tab, LF, VT, FF, CR, space, NEL, no-break
# space, ogham space mark, en quad to hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
# The information separators U+001C to U+001F, which Python also splits on.
INFORMATION_SEPARATORS = [0x1C, 0x1D, 0x1E, 0x1F]
# Punctuation that separates notes.
NOTE_PUNCTUATION = ",/;"

DELIMITER_CODEPOINTS = sorted(
    [ord(c) for c in NOTE_PUNCTUATION] + UNICODE_WHITE_SPACE + INFORMATION_SEPARATORS
)


def delimiter_pattern(escape: str = "java") -> str:
    """Regex matching one run of delimiters, written for Java (Spark) or RE2 (DuckDB)."""
    if escape == "java":
        chars = "".join(f"\\u{cp:04x}" for cp in DELIMITER_CODEPOINTS)
    else:
        chars = "".join(f"\\x{{{cp:x}}}" for cp in DELIMITER_CODEPOINTS)
    return f"[{chars}]+"


TOKEN_DELIMITERS = delimiter_pattern("java")


def tokens(text: Column) -> Column:
    """Array of lower-case tokens of ``text`` in text order, repeats kept.

    NULL, empty or blank text gives an empty array.
    """
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_DELIMITERS)
    return F.filter(pieces, lambda piece: piece != F.lit(""))


def distinct_tokens(text: Column) -> Column:
    """The set of tokens of ``text`` as an array, in order of first occurrence."""
    return F.array_distinct(tokens(text))


def space_pieces(text: Column) -> Column:
    """Pieces of ``text`` split at each single space, untrimmed and case kept."""
    return F.split(text, " ")


def tokens_sql(text_sql: str) -> str:
    """The tokenizer as a DuckDB expression over ``text_sql``, for reference queries."""
    pattern = delimiter_pattern("re2")
    return (
        f"list_filter(regexp_split_to_array(lower(coalesce({text_sql}, '')), '{pattern}'), "
        f"lambda t: t <> '')"
    )
