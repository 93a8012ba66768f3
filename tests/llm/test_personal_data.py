import random
import re

import numpy as np
import pytest
from wayline.llm import personal_data as pd_

SCHEMA = "doc_id long, text string, findings string"

# All addresses and numbers here are made up for the tests.
TEXTS = [
    "a@b.c@d.e x.y+z@mail.example.com. @no.one a@b",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4 1.2.3 0000000255.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112 79927398713 4111111111111111 4111111111111111",
    "+1 (555) 123-4567 +12 34 +1 555 123 4567 4111111111111111 +",
    "é😀 call +49 30 1234567.",
]


def plain(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(8)
    texts = TEXTS + ["".join(rng.choices("12.@a-+ ()b", k=rng.randrange(60))) for _ in range(20_000)]
    texts += ["".join(rng.choices("0123456789 -", k=40)) for _ in range(5000)]
    for text in texts:
        assert pd_.base_spans(text) == plain(text), text


@pytest.mark.parametrize("text, numbers", [
    ("Tel 212-555-0100 10.0.0.1", ["212-555-0100"]),
    ("10.0.0.1 212-555-0100 a@b.example 1234567", ["212-555-0100", "1234567"]),
    ("(212) 555-0100 (212) 555-0101", ["212) 555-0100", "212) 555-0101"]),
    ("1 (212) 555-0100 078-05-1120 01 23 45 67 89 7654321", ["1 (212) 555-0100", "078-05-1120", "01 23 45 67 89", "7654321"]),
    ("89 3704 0044 0532 0130 00", ["89 3704 0044 0532 0130 00"]),
    ("555-123-4567-8901", ["555-123-4567-8901"]),
])
def test_numbers_beside_each_other_are_proposed_one_by_one(text, numbers):
    # all numbers here are made up for the test
    assert [text[a:b] for a, kind, b in pd_.proposed_spans(text) if kind == 5] == numbers


def test_long_runs_take_linear_time():
    for text in ["1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" + "(" * 300_000, "1 " * 150_000, "a@" * 150_000, "212-555-0100 " * 25_000, "212-555-0100 10.0.0.1 " * 15_000]:
        pd_.proposed_spans(text)


def test_documents(spark):
    texts = ["phone 555-123-4567 now", "order 1234567 of", "mail jane.doe [at] example [dot] com", "phone 555-765-4321"] * 30
    rows = [(i, t, "clash") for i, t in enumerate(texts + TEXTS + [None, ""])] + [(None, TEXTS[0], ""), (1, "order 1234567 of", "")]
    found = pd_.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    spans = {r["doc_id"]: [tuple(f) for f in r["findings"]] for r in found}
    assert spans[0] == [("number", 6, 18)] and spans[1] == [] and spans[2][0][0] == "spelled_email"
    for i, text in enumerate(TEXTS, start=len(texts)):
        assert [s for s in spans[i] if s[0] in pd_.BASE] == [(pd_.BASE[k], a, b) for a, k, b in plain(text)]
    assert spans[len(texts) + len(TEXTS)] == spans[len(texts) + len(TEXTS) + 1] == []
    assert pd_.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_labeler_that_contradicts_the_others_loses_weight():
    votes = np.array([[1, 1, -1], [-1, -1, 1], [0, 0, 1], [0, 0, -1]])
    belief = pd_.reliabilities(votes, np.array([100.0, 100.0, 5.0, 5.0]))
    assert belief[0] > 0.9 > 0.1 > belief[1] and belief[3] > belief[2]


@pytest.mark.parametrize("text, kind, span", [
    ("pay to GB29NWBK60161331926819 today", "account", "GB29NWBK60161331926819"),
    ("IBAN DE89 3704 0044 0532 0130 00.", "account", "DE89 3704 0044 0532 0130 00"),
    ("from 2001:db8::8a2e:370:7334 at 12:30:45", "ipv6", "2001:db8::8a2e:370:7334"),
    ("write to jane dot doe at example dot com soon", "spelled_email", "jane dot doe at example dot com"),
    ("lives at 12 Old Mill Road, upstairs", "street", "12 Old Mill Road"),
    ("wohnt Lindenstraße 7a im Hof", "street", "Lindenstraße 7a"),
    ("habite 5 rue de la Paix", "street", "5 rue de la Paix"),
    ("vive en Calle del Sol 14", "street", "Calle del Sol 14"),
    ("said Sarah Miller to him", "name", "Sarah Miller"),
    ("Frau Gerda Blum kommt", "name", "Gerda Blum"),
])
def test_further_kinds_are_proposed_whole(text, kind, span):
    # all names, addresses and numbers here are made up for the test or are published examples
    assert [(pd_.KINDS[k], text[a:b]) for a, k, b in pd_.proposed_spans(text)] == [(kind, span)]


def test_what_is_no_personal_data_is_not_proposed():
    text = "The Old Mill opens at 12:30:45, see std::vector and a :: b. Meet at noon dot. Version GB29 is out."
    assert pd_.proposed_spans(text) == []


def test_labelers_judge_the_further_kinds(spark):
    # made up for the test; the second account number has wrong check digits
    texts = [
        "iban GB29NWBK60161331926819 please", "code GB30NWBK60161331926819 page", "contact Sarah Miller now", "address 12 Old Mill Road here",
        "host 2001:db8::8a2e:370:7334 up", "phone 555-123-4567 now", "order 1234567 of", "mail jane dot doe at example dot com now",
    ]
    found = pd_.find_personal_data(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts * 30)], SCHEMA)).collect()
    kinds = {r["doc_id"]: [f["kind"] for f in r["findings"]] for r in found if r["doc_id"] < len(texts)}
    assert [kinds[i] for i in range(len(texts))] == [["account"], [], ["name"], ["street"], ["ipv6"], ["number"], [], ["spelled_email"]]
