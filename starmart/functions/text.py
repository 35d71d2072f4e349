"""Text clean-up of business keys and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any Unicode kind (tabs, no-break spaces...); by default Spark only trims the ASCII space.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _is_tidy(text: Column) -> Column:
    """True for text that begins and ends with a visible ASCII character, so that nothing needs to be stripped."""
    return text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, keeping case and accents. Null stays null.

    Looking for every kind of white space is slow, and nearly all codes are tidy.
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(_is_tidy(text), text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalize_key(c: Column | str) -> Column:
    """Business-key normal form: text, stripped, upper-cased; empty becomes null.

    Numbers are written as decimal text first, so an integer code and its text
    spelling compare equal. Null never becomes a key.
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    stripped = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(_is_tidy(text), F.upper(text)).when(stripped != F.lit(""), F.upper(stripped))
