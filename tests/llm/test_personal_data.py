from __future__ import annotations

import re

from retailhouse.llm import personal_data

# Made-up addresses and numbers.
TEXTS = [
    "mail a.b@c.de, x@y@z.com%q@r.st or a@b..c; 10.0.0.255 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4",
    "cards 4111 1111-1111 1111 and 4111111111111112, +1 (555) 201-3344 x +49 30 1234567 4111111111111111",
    "é 4111111111111111é +1234567890 +12 3", "5 4111111111111111  4111111111111111", "9" * 50_000, "a" * 50_000 + "@b",
    "1 " * 20_000, None, "", "+" * 1000 + "1" * 12, "x@y.z\n4111-1111-1111-1111\n+1 555 201 3344."]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_strict_spans_equal_a_plain_search(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in personal_data.find_personal_data(rows).collect():
        if len(r.text or "") > 40_000 and r.text[0] == "a":  # the plain pattern takes minutes here; there is no match
            assert r.strict == []
            continue
        found = [(m.start(), place, m.end(), kind) for place, (kind, pattern) in enumerate(PATTERNS.items())
                 for m in re.finditer(pattern, r.text or "") if valid(kind, m[0])]
        assert [tuple(s) for s in r.strict] == sorted(found), r.text


def test_further_spans_need_context(spark):
    texts = ["please call 555-301-2244 today", "order 555-301-2244 today", "write to tom [at] example [dot] com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert found == {0: ["phone"], 1: [], 2: ["email"]}


# Made-up sentences that are none of the module's examples, with the further spans in them.
PERSONAL = {
    "You may phone the clinic on 0131 496 0123.": ["0131 496 0123"],
    "Tel.: 089 1234567, 089 1234568": ["089 1234567", "089 1234568"],
    "Ask for Tom (617) 555-0143": ["(617) 555-0143"], "Mi móvil: 655 123 987": ["655 123 987"],
    "her cell, 312-555-0199, is off": ["312-555-0199"], "Kontakt: 0221/4710815": ["0221/4710815"],
    "Appelez-moi au 06 12 34 56 78": ["06 12 34 56 78"], "kim [at] example [dot] net": ["kim [at] example [dot] net"],
    "Mobile 07911 123456 or 07911 123457": ["07911 123456", "07911 123457"],
}
OTHER = ["The archive holds 12 500 000 entries", "call number 2024-118-334", "Population 83 200 000 in 2021",
         "Order 555-201-9944 was late", "built 1998-2004 by hand", "on 2022-03-14 we met", "Flight 4455 6677",
         "sets won 21-19 19-21 21-17", "coordinates 52.5200 13.4050", "the number 1 234 567 890 is big",
         "revenue of 120 500 000 euros", "From 2010/2011 to 2012/2013"]


def test_further_spans_in_sentences_the_trees_have_not_seen(spark):
    expected = PERSONAL | {text: [] for text in OTHER}
    assert not expected.keys() & {text for text, _, _ in personal_data.examples()}
    rows = spark.createDataFrame([(text,) for text in expected], "text string")
    found = {r.text: [r.text[s.start:s.end] for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert found == expected


def test_redaction_replaces_every_span_once(spark):
    rows = spark.createDataFrame([(1, "é a@b.co, 4111111111111111!", 5), (2, None, None), (3, "+4111111111111111 x", 1),
                                  (4, "nothing", 7)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in personal_data.redact_documents(rows).collect()}
    assert found == {1: ("é [EMAIL], [CARD]!", 18), 2: (None, None), 3: ("+[CARD] x", 9), 4: ("nothing", 7)}
