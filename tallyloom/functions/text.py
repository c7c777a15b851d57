"""Column expressions for text: token patterns, trimming, lower-casing, stop lists.

All patterns are Java regular expressions, evaluated inside the JVM by Spark's
``regexp_extract_all``, ``split`` and ``regexp_replace``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns of the tokenizer profiles. A token is a match of the pattern
# ("extract" profiles) or a piece between matches of the delimiter pattern ("split").
#   whitespace    extract  runs of anything but space, tab, LF, CR, form feed
#   punct         extract  runs of anything but space, tab , ; . ? ! : @ [ ] ( ) { } _ * / -
#   punct_digits  extract  runs of anything but space, tab, U+0021..U+003B, ? @ [ ] { } _
#   sentence      split    runs of U+0009..U+000D, U+0020..U+002C, U+002E..U+0040,
#                          U+005B..U+0060, { } ~  (hyphen, bar and non-ASCII are word characters)
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
PUNCT_TOKEN = r"[^ \t,;.?!:@\[\](){}_*/\-]+"
PUNCT_DIGITS_TOKEN = r"[^ \t\x21-\x3b?@\[\]{}_]+"
SENTENCE_DELIMITERS = r"[\x09-\x0d\x20-\x2c\x2e-\x40\x5b-\x60{}~]+"

# The short stop list of the case-keeping word counts.
SHORT_STOP_WORDS = ("a", "am", "an", "and", "are", "at", "in", "is", "not", "of", "the", "to")

# Characters U+0000..U+0020: what a Java-style trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def trim_control(col: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (no-break and ideographic spaces stay)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def lower(col: Column | str) -> Column:
    return F.lower(F.col(col) if isinstance(col, str) else col)


def normalized(col: Column | str) -> Column:
    """Lower-case, then trim characters up to U+0020."""
    return trim_control(lower(col))


def char_class_pattern(chars: Iterable[str], negate: bool = True) -> str:
    """A token pattern that matches runs of characters outside (or inside) ``chars``.

    Every character is written as ``\\x{hex}``, so any code point, including regex
    metacharacters, is taken literally.
    """
    escaped = "".join(f"\\x{{{ord(ch):x}}}" for ch in sorted(set(chars)))
    if not escaped:
        return r"[\s\S]+" if negate else r"(?!)"
    return f"[{'^' if negate else ''}{escaped}]+"


def sentence_tokens(col: Column | str) -> Column:
    """Split by the sentence rule.

    The trailing run of delimiters is removed first (Java's ``split`` drops trailing
    empty pieces), then the rest is cut at every delimiter run. A leading run leaves one
    empty first token; a non-empty line of delimiters only gives no token; an empty line
    gives one empty token.
    """
    line = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(line, SENTENCE_DELIMITERS + r"\z", "")
    return F.when(
        (F.length(line) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, SENTENCE_DELIMITERS, -1))


def space_tokens(col: Column | str) -> Column:
    """Cut at every single space, keeping empty pieces."""
    line = F.col(col) if isinstance(col, str) else col
    return F.split(line, " ", -1)


def strip_final_cr(col: Column | str) -> Column:
    """Remove one trailing CR, as a reader that ends lines at LF or CRLF does."""
    line = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(line, r"\r\z", "")
