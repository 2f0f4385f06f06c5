"""Personal-data spans against plain regular expressions in Python.

All addresses, numbers and accounts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

from snapline.llm import pii
from tests.llm.rows import documents, odd_texts

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text: str, kind: str) -> list[tuple[int, int]]:
    out = []
    for m in re.finditer(PLAIN[kind], text):
        digits = re.sub("[^0-9]", "", m[0])
        ok = {
            "email": True,
            "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
            "card": 13 <= len(digits) <= 19 and luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }[kind]
        if ok:
            out.append(m.span())
    return out


def texts() -> list:
    rng = random.Random(3)
    parts = ["a.b@c.de", "x@y", "@", ".", "_q%z@mail-1.example.com", "1.2.3.4", "0.00.000.255", "256.1.1.1", "1.2.3.4.5.6.7.8", "é", "😀",
             "4111 1111 1111 1111", "4111111111111112", "4012-8888-8888-1881", "0", "-", " ", "+1 (555) 010-9999", "+12", "+49(30)12345678901234",
             "card", "7" * 25, "a@b.c_d@e.f", "\n", "+", "12 34", "000000000000000000001.1.1.1"]
    return ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 14))) for _ in range(400)]


def test_base_spans_equal_plain_patterns(spark):
    given = texts() + odd_texts()
    for r in pii.find_pii(documents(spark, given)).collect():
        for kind in PLAIN:
            assert [(s.start, s.end) for s in r.pii[kind]] == plain_spans(given[r.doc_id] or "", kind), (kind, given[r.doc_id])


def test_account_numbers_need_their_check_digits(spark):
    given = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB83 WEST 1234 5698 7654 32 now", "DE89370400440532013000"]
    got = [[(s.start, s.end, s.score) for s in r.pii.iban] for r in pii.find_pii(documents(spark, given)).orderBy("doc_id").collect()]
    assert got == [[(4, 31, 0.8)], [], [(0, 22, 0.8)]]


def test_account_numbers_end_where_their_country_says(spark):
    numbers = ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    after = [" Thanks", " BIC COBADEFFXXX", " 250 EUR", " A", ", Konto", " DE89370400440532013000", "\n", ""]
    given = [f"{before}{n}{a}" for n in numbers for a in after for before in ("to ", "SE12 ", "IBAN ")]
    for r in pii.find_pii(documents(spark, given)).collect():
        text = given[r.doc_id]
        want = [n for n in numbers if n in text] + ["DE89370400440532013000"] * text.endswith(" DE89370400440532013000")
        assert [text[s.start:s.end] for s in r.pii.iban] == want, text
    joined = ["GB82WEST12345698765432Thanks", "GB82WEST123456987654321", "xGB82WEST12345698765432", "AGB82WEST12345698765432"]
    assert [len(r.pii.iban) for r in pii.find_pii(documents(spark, joined)).orderBy("doc_id").collect()] == [0, 0, 1, 0]
    assert pii.mask_pii(documents(spark, ["an DE89 3704 0044 0532 0130 00 Danke"])).first().text == "an <IBAN> Danke"


def test_context_words_raise_the_score(spark):
    given = ["my phone is +1 (555) 010-9999", "the code is +1 (555) 010-9999"]
    got = [r.pii.phone[0].score for r in pii.find_pii(documents(spark, given)).orderBy("doc_id").collect()]
    assert got == [0.95, 0.8]


def test_masks_replace_every_span_and_nothing_else(spark):
    given = ["é mail a.b@c.de, ip 1.2.3.4.", "card +4111 1111 1111 1111 end", "clean text 3.14", None, ""]
    docs = documents(spark, given).withColumnRenamed("lang", "PII")
    masked = pii.mask_pii(docs)
    assert masked.columns == docs.columns
    got = [r.text for r in masked.orderBy("doc_id").collect()]
    assert got == ["é mail <EMAIL>, ip <IP>.", "card +<CARD> end", "clean text 3.14", None, ""]


def test_long_runs_take_linear_time(spark):
    given = ["a" * 200_000, "1" * 200_000, "1 " * 100_000, "+1" + "(" * 200_000, "1." * 100_000, "A1" * 100_000]
    assert pii.pii_report(documents(spark, given)).count() == 6
    assert pii.pii_report(documents(spark, [])).count() == 0


def test_context_decides_what_is_masked_and_reported(spark):
    given = ["server 10.2.3.4", "version 10.2.3.4", "at 10.2.3.4", "pay GB82WEST12345698765432", "serial number GB82WEST12345698765432"]
    docs = documents(spark, given)
    assert [r.text for r in pii.mask_pii(docs).orderBy("doc_id").collect()] == ["server <IP>", given[1], "at <IP>", "pay <IBAN>", given[4]]
    got = [(r.n_ip, r.spans, r.scores) for r in pii.pii_report(docs).orderBy("doc_id").collect()]
    assert got == [(1, "ip:7:15", [0.95]), (1, "ip:8:16", [0.4]), (1, "ip:3:11", [0.8]), (0, "iban:4:26", [0.8]), (0, "", [])]


def test_report_equals_plain_patterns(spark):
    given = texts()[:150] + odd_texts()
    for r in pii.pii_report(documents(spark, given)).collect():
        found = {k: plain_spans(given[r.doc_id] or "", k) for k in PLAIN}
        base = ",".join(f"{k}:{a}:{b}" for k in PLAIN for a, b in found[k])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in PLAIN] == [len(found[k]) for k in PLAIN]
        assert r.spans == base  # these texts hold no account numbers


def test_many_spans_take_linear_time(spark):
    def seconds(n):
        text = "é " + " ".join(f"a{i}@b{i}.de {i % 256}.2.3.4" for i in range(n))
        started = time.monotonic()
        row = pii.mask_pii(documents(spark, [text])).first()
        assert row.text == "é " + " ".join(["<EMAIL> <IP>"] * n)
        return time.monotonic() - started

    seconds(100)
    assert seconds(20_000) < 4 * seconds(10_000) + 5
