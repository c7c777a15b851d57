"""Tokenizers against a direct Python statement of each rule, on random lines."""

from __future__ import annotations

import random
import re

from tallyloom.operators.tokenize import tokenize

ALPHABET = list(" \t\r\n\x0b\x0c,;.?!:@[](){}_*/-|'\"#$%&+0123456789aZé語ß~`^\\") + [" ", "　", "\U0001F600"]

SENTENCE_DELIMS = set(chr(c) for c in range(0x09, 0x0E)) | set(chr(c) for c in range(0x20, 0x2D))
SENTENCE_DELIMS |= set(chr(c) for c in range(0x2E, 0x41)) | set(chr(c) for c in range(0x5B, 0x61)) | set("{}~")


def _runs(line, delims):
    return [t for t in re.split("[" + re.escape("".join(sorted(delims))) + "]+", line) if t]


def expected(profile, line):
    if profile == "whitespace":
        return _runs(line, set(" \t\n\r\f"))
    if profile == "space":
        return line.split(" ")
    if profile == "punct":
        return _runs(line, set(" \t,;.?!:@[](){}_*/-"))
    if profile == "punct_digits":
        return _runs(line, set(" \t?@[]{}_") | set(chr(c) for c in range(0x21, 0x3C)))
    # sentence: drop the trailing delimiter run, then cut at every run
    body = line
    while body and body[-1] in SENTENCE_DELIMS:
        body = body[:-1]
    if line and not body:
        return []
    return re.split("[" + re.escape("".join(sorted(SENTENCE_DELIMS))) + "]+", body)


def test_profiles_match_their_rules(spark):
    rng = random.Random(7)
    lines = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    for profile in ("whitespace", "space", "punct", "punct_digits", "sentence"):
        got = {}
        for r in tokenize(df, "line", profile, keep=("line_id",)).collect():
            got.setdefault(r["line_id"], []).append((r["pos"], r["word"]))
        for i, line in enumerate(lines):
            tokens = [w for _, w in sorted(got.get(i, []))]
            assert tokens == expected(profile, line), (profile, repr(line))
