"""Whole results of the document queries against plain Python versions, on one folder of odd rows."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from dialnet.llm import curriculum, decontaminate, license_scan, personal_data, quality_rules, simhash, warc
from tests.llm.folders import data_folder
from tests.llm.rows import ODD, documents, prose
from tests.llm.test_simhash import components, plain_fingerprint

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
BENCHMARK = [(1, prose(900, 14)), (2, "Two Words"), (10, prose(901, 10)), (3, None), (4, "..."), (None, prose(902, 12)), (10, prose(903, 11))]

# Made up: grant phrases, personal data, passages of the items above, line breaks that are part of words.
TEXTS = ["apache license version 2\u0085", "apache license version 2", "under the  mit license", "Under the MIT License, cc BY-nc  cc by nc",
         "jo@example.com, ip 10.1.2.3 and 1.2.3.999 or 1.2.3.4.5.6.7.8; card 4111 1111 1111 1111, 4111-1111-1111-1112; call +49 (0)30 123-4567 or +1.",
         "ü@x.de a.b@c-d.e.f @x.y x@y 4111111111111111 0000000000000 +4930123456789012345", f"{prose(1)}\n{prose(900, 14)} {prose(2)}",
         " ".join(prose(900, 14).split()[3:13]) + " two words", prose(901, 10) + "-" + prose(902, 12).upper(), " ".join(prose(900, 14).split()[:9]),
         "a b a b a b a b " * 10, "line one\nline one\n\n\nline two #$%\n line one", "x " * 49, "x y z " * 17, prose(7) + " end", prose(7).upper() + " END"]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    mixed = [" ".join(rng.choice(TEXTS + [prose(50 + i, 12)]) for _ in range(3)) for i in range(30)]
    return ODD + [(100 + i, t, "ab"[i % 2]) for i, t in enumerate(TEXTS + mixed)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    return data_folder(spark, tmp_path_factory.mktemp("documents"), documents=documents(spark, rows).repartition(3),
                       labels=spark.createDataFrame([(i, i % 2, 0) for i in range(100, 140)], "doc_id long, quality int, toxic int"),
                       benchmark=spark.createDataFrame([(i, t, 5) for i, t in BENCHMARK], "item_id long, text string, n_words int"))


def collected(df, *columns):
    return sorted((tuple(r) for r in df.select("doc_id", *columns).collect()), key=str)


def expected(rows, figures):
    return sorted(((i, *figures(t)) for i, t, _ in rows), key=str)


def test_grant_phrases(spark, folder, rows):
    def figures(text):
        words = WORD.findall(lower(text))
        found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        starts = [i for i, _ in found]
        return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))
    assert collected(license_scan.document_licenses(spark, folder), "n_words", "n_base", "first_word", "last_word", "base_labels") == expected(rows, figures)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_checked_personal_data(spark, folder, rows):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}

    def figures(text):
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if ok(m[0])] for k, (p, ok) in kinds.items()}
        return *(len(s) for s in spans.values()), hashlib.sha256(",".join(s for k in spans.values() for s in k).encode()).hexdigest()
    found = personal_data.document_personal_data(spark, folder)
    assert collected(found, "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected(rows, figures)


def test_quality_statistics(spark, folder, rows):
    def figures(text):
        words = SPACED.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 10_000 else set()
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    result = quality_rules.document_quality(spark, folder)
    short = [r for r in rows if len(r[1] or "") < 100_000]  # the plain version compares all windows
    assert collected(result.where("doc_id != 5 or doc_id is null"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected(short, figures)
    assert result.where("base_failed and kept").isEmpty()


def test_benchmark_passages(spark, folder, rows):
    items = [(i, WORD.findall(lower(t))) for i, t in BENCHMARK]

    def figures(text):
        words, hit, ids = WORD.findall(lower(text)), set(), set()
        joined = f" {' '.join(words)} "
        for item_id, own in items:
            size = min(10, len(own))
            for w in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ():
                if f" {' '.join(w)} " in joined:
                    hit |= {i + k for i in range(len(words)) if tuple(words[i:i + size]) == w for k in range(size)}
                    ids |= {str(item_id)} - {"None"}
        return len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)
    found = decontaminate.document_contamination(spark, folder)
    assert collected(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected(rows, figures)


def test_fingerprint_groups(spark, folder, rows):
    prints = {(i, t): plain_fingerprint(t) for i, t, _ in rows}
    groups = components({(float("inf") if i is None else i, t or ""): f for (i, t), f in prints.items()})
    own = {(i, t): groups[float("inf") if i is None else i, t or ""][0] for i, t in prints}
    want = sorted(((i, f"{prints[i, t]:016x}", None if own[i, t] == float("inf") else own[i, t]) for i, t, _ in rows), key=str)
    assert collected(simhash.document_groups(spark, folder), "fingerprint", "component_id") == want


def test_source_mix(spark, folder, rows):
    result = [r.asDict() for r in curriculum.document_mix(spark, folder).collect()]
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(SPACED.findall(text or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    targets, left, open_ = {}, 1.5 * sum(sizes.values()), dict(zip(order, (5, 2, 1)))
    while open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] > 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        open_ = {s: w for s, w in open_.items() if s in full} and {s: w for s, w in open_.items() if s not in full}
    assert sorted((r["doc_id"], r["size"]) for r in result if r["doc_id"]) == sorted((i, len(SPACED.findall(t or ""))) for i, t, _ in rows if i)
    for source, group in groupby(sorted(result, key=lambda r: str(r["source"])), key=lambda r: r["source"]):
        group = list(group)
        assert all(r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source]) and r["taken"] <= 2 * r["size"] for r in group)
        assert abs(sum(r["taken"] for r in group) - targets[source]) <= 2


def test_archived_pages(spark, tmp_path):
    html = [(1, "<p>ä</p>"), (2, None), (3, ""), (7, "<p>ä</p>"), (5, "<p>ä</p>"), (6, "x\r\n\r\nWARC/1.0\r\n"), (8, "y" * 300_000)]
    table = spark.createDataFrame([(i, f"http://a.example/{i}", h, "x") for i, h in html], "page_id long, url string, html string, payload_digest string")
    result = warc.archive_pages(spark, data_folder(spark, tmp_path / "pages", pages=table.repartition(3)))
    first, want = {}, []
    for i, h in sorted(html, key=lambda p: p[0]):
        data = (h or "").encode()
        seen = first.setdefault(data, i)
        want.append((i, len(data), hashlib.sha1(data).digest(), "response" if seen == i else "revisit", None if seen == i else seen))
    import base64
    want = [(i, n, base64.b32encode(d).decode(), kind, first_id) for i, n, d, kind, first_id in want]
    assert sorted(tuple(r) for r in result.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()) == want


def test_clashing_columns_come_back(spark, rows):
    docs = documents(spark, rows).selectExpr("*", "'a' as row_key", "'b' as copies", "'c' as draw", "'d' as positions", "'e' as words_taken", "1 as _row_key")
    items = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    added = ("row_key", "copies", "spans", "draw", "positions", "words_taken", "_row_key")
    for result in (decontaminate.without_passages(docs, items), simhash.keep_one_per_group(docs), personal_data.mask_personal_data(docs), curriculum.training_set(docs)):
        assert result.columns[:len(docs.columns)] == docs.columns
        assert {tuple(r) for r in result.select(*added).distinct().collect()} == {("a", "b", "kept", "c", "d", "e", 1)}


def test_copies_from_two_sources_get_their_own_share(spark):
    docs = documents(spark, [(1, prose(1), "a"), (1, prose(1), "b")] + [(i, prose(i), "b") for i in range(2, 30)])
    plan = {(r["doc_id"], r["source"]): r["taken"] for r in curriculum.plan_mix(docs).collect()}
    taken = {(r["doc_id"], r["source"]): r["words_taken"] for r in curriculum.training_set(docs).collect()}
    assert taken == {key: n for key, n in plan.items() if n}
