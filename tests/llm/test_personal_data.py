from __future__ import annotations

import hashlib
import re

import pytest

from tallyloom.llm.personal_data import find_personal_data

#: Personal data below is made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) < 256 for part in value.split(".")),
        "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain_spans(text: str) -> str:
    hits = [(m.start(), n, k, m.end()) for n, k in enumerate(PATTERNS) for m in re.finditer(PATTERNS[k], text) if valid(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(hits))


def test_base_spans_equal_those_of_plain_patterns(spark):
    texts = [
        "a@b.com.foo@x.org", "a@b.c_d@e.f x@y", "😀 a@b.de 1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111 4111-1111-1111-1112",
        "+1 (555) 123-4567. +49 30 12", "1" * 50 + " 4.4.4.4", "+1+22 333 4444 555", "a@@b.com c@d..e.com", "004.0255.01.2",
        "x" * 50_000 + "@y", "1." * 20_000, "a@" + "d." * 20_000 + "e",
    ]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for row in rows:
        expected = plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), texts[row.doc_id][:50]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [expected.count(f"{k}:") for k in PATTERNS]


@pytest.fixture(scope="module")
def calls(spark):
    """Numbers after "call", with and without a country code, and order numbers of the same form."""
    rows = [f"please call +1 ({i}) 555-01{i % 90 + 10} today" for i in range(200, 500)]
    rows += [f"please call ({i}) 555-01{i % 90 + 10} today" for i in range(200, 260)]
    rows += [f"see order {i} 555 01{i % 90 + 10} again" for i in range(200, 500)]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")


def test_likely_spans_are_added_and_unlikely_ones_are_not(calls):
    rows = {r.doc_id: r for r in find_personal_data(calls).collect()}
    assert all(rows[i].n_phone == 1 for i in range(300))
    assert all(rows[i].n_phone == 0 and rows[i].spans == "phone:12:26" for i in range(300, 360))
    assert all(rows[i].spans == "" for i in range(360, 660))


def test_odd_rows(odd_docs, no_docs):
    rows = find_personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count() and {r.spans for r in rows} == {""}
    assert find_personal_data(no_docs).count() == 0
