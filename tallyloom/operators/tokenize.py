"""``tokenize(df, col, profile)``: one row per token with its 0-based position.

Profiles give different answers on purpose:

- ``whitespace``: runs of anything but space, tab, LF, CR, form feed; no empty tokens.
- ``space``: cut at every single space; empty pieces are tokens.
- ``punct``: runs outside a literal punctuation set (or a custom ``pattern``); no empty tokens.
- ``punct_digits``: like ``punct`` but U+0021..U+003B, so digits and quotes, split too.
- ``sentence``: the stream jobs' rule; keeps a leading empty token.

Valid on batch and streaming DataFrames alike: it is a single generator over a column
expression, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import text

PROFILES = ("whitespace", "space", "punct", "punct_digits", "sentence")

_EXTRACT = {
    "whitespace": text.WHITESPACE_TOKEN,
    "punct": text.PUNCT_TOKEN,
    "punct_digits": text.PUNCT_DIGITS_TOKEN,
}


def token_array(col: Column | str, profile: str, pattern: str | None = None) -> Column:
    """The tokens of ``col`` under ``profile`` as ``array<string>``."""
    line = F.col(col) if isinstance(col, str) else col
    if profile == "space":
        return text.space_tokens(line)
    if profile == "sentence":
        return text.sentence_tokens(line)
    if profile not in _EXTRACT:
        raise ValueError(f"unknown tokenizer profile {profile!r}; expected one of {PROFILES}")
    return F.regexp_extract_all(line, F.lit(pattern or _EXTRACT[profile]), 0)


def tokenize(
    df: DataFrame,
    col: str,
    profile: str,
    keep: list[str] | tuple[str, ...] = (),
    pattern: str | None = None,
    word: str = "word",
    pos: str = "pos",
) -> DataFrame:
    """Explode ``col`` into ``keep..., pos, word`` rows (``pos`` INT, 0-based)."""
    return df.select(*keep, F.posexplode(token_array(col, profile, pattern)).alias(pos, word))
