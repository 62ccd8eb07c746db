"""Licence detections against a plain search, and how overlaps are resolved."""

import re

from dialnet.llm import license_scan as L
from tests.llm.rows import ODD, documents, prose


def found(spark, text):
    rows = L.scan_licenses(documents(spark, [(1, text, "a")]), ["doc_id"]).collect()
    return [(d["label"], d["start"], d["end"]) for d in rows[0]["detections"]]


def test_grant_phrases_are_found_at_every_place(spark):
    text = "Under the MIT License. CC BY-NC cc by nc; Apache License, Version 2.0 " + prose(1) + " under the mit license"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    want = set()
    for label, phrase in (("mit", "under the mit license"), ("cc-by-nc", "cc by nc"), ("apache-2", "apache license version 2")):
        p = phrase.split()
        want |= {(label, i) for i in range(len(words)) if words[i:i + len(p)] == p}
    row = L.scan_licenses(documents(spark, [(1, text, "a")]), ["doc_id"]).first()
    assert {(d["label"], d["start"]) for d in row["detections"] if d["pinned"]} == want
    assert row["n_words"] == len(words)


def test_the_longer_statement_covers_the_name_inside_it(spark):
    assert found(spark, "x y Licensed under the GNU General Public License, version 3. z") == [("gpl-3", 2, 11)]
    assert [d[0] for d in found(spark, "Released under CC BY-SA 4.0")] == ["cc-by-sa"]
    assert found(spark, "the apache tribe under a free sky") == []


def test_joined_spellings_and_licence_texts(spark):
    texts = {"GPLv3": "gpl-3", "released under GPLv2+": "gpl-2", "AGPLv3": "agpl-3", "an LGPLv3 library": "lgpl",
             'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files (the "Software")': "mit",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use": "ofl",
             "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "boost-1",
             "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
             "use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice": "isc",
             "modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3",
             "the evil organization may hereby endorse advertising": None}
    rows = L.scan_licenses(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), ["doc_id"]).collect()
    got = {r["doc_id"]: {d["label"] for d in r["detections"]} for r in rows}
    assert got == {i: {label} - {None} for i, label in enumerate(texts.values())}


def test_odd_rows(spark):
    rows = L.scan_licenses(documents(spark, ODD), ["doc_id"]).collect()
    assert len(rows) == len(ODD) and all(r["detections"] == [] for r in rows)
    assert sorted(r["n_words"] for r in rows)[:2] == [0, 0]
    assert L.scan_licenses(documents(spark, []), ["doc_id"]).count() == 0


def test_there_are_hundreds_of_rules():
    assert sum(map(len, L.signature_rules().values())) > 200
