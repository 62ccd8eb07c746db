"""Checked formats against plain regular expressions, and identifiers found by context."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dialnet.llm import personal_data as P
from tests.llm.rows import ODD, documents, prose


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        value = int(c) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
    yield from (("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255)
    yield from (("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m)))
    yield from (("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15)


# Made-up fragments that come close to each format.
PIECES = ["a", "b.c", "@", "x@y.zz", ".", "_", "-", " ", "1", "255", "256", "0007", "10.0.0.1", "+1 (555) 010-2030", "+", "(", "4111 1111 1111 1111",
          "4111-1111-1111-1112", "é", "\n", "00"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_formats_match_plain_expressions(text):
    assert [s for s in P.seed_spans(text) if s[0] in P.BASE_KINDS] == list(plain_spans(text))


def test_long_runs_take_linear_time():
    for piece in ("1", "a", "1.", "a@", "+1", "1 ", "-", "f0"):
        P.seed_spans(piece * 200_000)


def test_context_finds_identifiers_without_a_known_format(spark):
    # Made-up keys: twenty in the known form, two in upper case, one elsewhere.
    key = lambda i: f"{i * 7919 + 10**6:040x}".replace("0", "a", 30)
    rows = [(i, f"{prose(i)} token = \"{key(i)}\" {prose(i)}", "a") for i in range(20)]
    rows += [(30, f'{prose(30)} TOKEN = "{key(30).upper()}" end', "a"), (31, f"{prose(31)} built in Q4X2-{key(31).upper()} end", "a")]
    found = {r["doc_id"]: r for r in P.find_personal_data(documents(spark, rows)).collect()}
    assert all([s["kind"] for s in found[i]["spans"]] == ["key"] and found[i]["base"] == [] for i in [*range(20), 30])
    assert found[31]["spans"] == []
    span = found[30]["spans"][0]
    assert rows[20][1][span["start"]:span["end"]] == key(30).upper()


def test_discovered_values_prove_new_contexts_and_are_marked_everywhere(spark):
    # Made-up phone and account numbers.
    rows = [(i, f"{prose(i)} please call me +1 555 010 {2000 + i} {prose(i)}", "a") for i in range(40)]
    rows += [(100 + i, f"{prose(i)} please call me 030-12345{i:02} {prose(i)}", "a") for i in range(8)]
    rows += [(200 + i, f"my desk line 030-12345{i:02}.", "a") for i in range(8)] + [(300, "my desk line AB/12/3456", "a")]
    rows += [(301, "seen again: AB/12/3456!", "a"), (302, "seen again: XY/98/7654", "a")]
    masked = {r["doc_id"]: r["text"] for r in P.mask_personal_data(documents(spark, rows)).collect()}
    assert all("please call me <phone> " in masked[i] for i in (*range(40), *range(100, 108)))
    assert all(masked[200 + i] == "my desk line <phone>." for i in range(8)) and masked[300] == "my desk line <phone>"
    assert masked[301] == "seen again: <phone>!" and masked[302] == "seen again: XY/98/7654"


def test_masking_keeps_rows_and_columns(spark):
    # Made-up contact details.
    docs = documents(spark, ODD + [(9, "write to jo@example.com or +1 (555) 010-2030!", "a"), (10, "nothing here", "a")])
    masked = P.mask_personal_data(docs)
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert masked.columns == docs.columns and masked.count() == len(ODD) + 2
    assert texts[9] == "write to <email> or <phone>!" and texts[10] == "nothing here" and texts[1] is None and texts[3] == prose(3)
    assert P.mask_personal_data(documents(spark, [])).count() == 0
