"""Find licence statements with ordered signature rules.

Each rule is a pair of regular expressions around an anchor word: one for the
words before it, one for the words from it on.  The anchor is the keyword
prefilter.  A text without any anchor word runs no regular expression at all,
and an anchor found in a text runs only its own rules on the few words around
it, so the work per text stays linear in its length.

Overlaps are resolved by interval containment: a detection goes if another
one covers its words with at least the same priority.  Rules marked ``pinned``
are exact grant phrases; they are always kept.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.llm.common import NON_WORD, lower_ascii, split_words
from dialnet.sources.tables import read_table

# Grant phrases that are reported wherever their words stand consecutively:
# label, anchor word, words before the anchor, words from the anchor on.
GRANT_PHRASES = (
    ("mit", "mit", "under the", "mit license"),
    ("apache-2", "apache", "", "apache license version 2"),
    ("cc-by-nc", "cc", "", "cc by nc"),
)

# Licence names: label, anchor word, and the name as a regular expression over
# lower-case words that starts with the anchor.
LICENSE_NAMES = (
    ("afl", "academic", "academic free license"),
    ("agpl-3", "gnu", "gnu affero general public license"),
    ("agpl-3", "agpl", "agpl(?: v?3)?"),
    ("apache-1", "apache", "apache (?:software )?license (?:version |v ?)?1"),
    ("apache-2", "apache", "apache (?:software )?(?:license )?(?:version |v ?)?2"),
    ("artistic-2", "artistic", "artistic license(?: 2)?"),
    ("beerware", "beerware", "beerware"),
    ("boost-1", "boost", "boost software license"),
    ("bsd-2", "bsd", "bsd 2 clause"),
    ("bsd-3", "bsd", "bsd 3 clause"),
    ("bsd", "bsd", "bsd(?: style)? license"),
    ("cc-by", "cc", "cc by(?! (?:nc|sa|nd))"),
    ("cc-by-nc", "cc", "cc by nc(?! (?:sa|nd))"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "creative", "creative commons attribution(?! (?:non|share|no))"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc0", "cc0", "cc0"),
    ("cddl", "cddl", "cddl"),
    ("cddl", "common", "common development and distribution license"),
    ("cpl", "common", "common public license"),
    ("epl", "eclipse", "eclipse public license"),
    ("eupl", "eupl", "eupl"),
    ("eupl", "european", "european union public licen[cs]e"),
    ("gfdl", "gnu", "gnu free documentation license"),
    ("gpl-2", "gnu", "gnu (?:general public license|gpl) (?:version |v ?)?2"),
    ("gpl-3", "gnu", "gnu (?:general public license|gpl) (?:version |v ?)?3"),
    ("gpl", "gnu", "gnu (?:general public license|gpl)"),
    ("gpl-2", "gpl", "gpl (?:version |v ?)?2"),
    ("gpl-3", "gpl", "gpl (?:version |v ?)?3"),
    ("isc", "isc", "isc license"),
    ("json", "json", "json license"),
    ("lgpl", "gnu", "gnu (?:lesser|library) general public license"),
    ("lgpl", "lgpl", "lgpl"),
    ("lppl", "latex", "latex project public license"),
    ("mit", "mit", "mit license"),
    ("mpl-2", "mozilla", "mozilla public license"),
    ("mpl-2", "mpl", "mpl(?: 2)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ncsa", "ncsa", "(?:ncsa )+open source license"),
    ("odbl", "odbl", "odbl"),
    ("ofl", "sil", "sil open font license"),
    ("osl", "osl", "osl(?: 3)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf", "psf", "psf license"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11 license"),
    ("zlib", "zlib", "zlib license"),
    # The notices that name the version after the publisher.
    ("gpl-2", "gnu", "gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-3", "gnu", "gnu general public license as published by the free software foundation (?:either )?version 3"),
    # Name and version in one word.
    *((label, word, word) for label, words in (
        ("agpl-3", "agplv3 agpl3"), ("apache-2", "apachev2"), ("gpl-2", "gplv2 gpl2"), ("gpl-3", "gplv3 gpl3"),
        ("lgpl", "lgplv2 lgpl2 lgplv3 lgpl3"), ("mpl-2", "mplv2 mpl2"), ("osl", "oslv3 osl3")) for word in words.split()),
)

# Wording of the licence texts themselves: label, anchor word, words before the
# anchor, words from the anchor on.
LICENSE_TEXTS = (
    ("0bsd", "hereby", "this software for any purpose with or without fee is", "hereby granted the software is provided"),
    ("apache-2", "irrevocable", "worldwide non exclusive no charge royalty free", "irrevocable (?:copyright license|except as stated)"),
    ("beerware", "beer", "you can buy me a", "beer in return"),
    ("boost-1", "organization", "permission is hereby granted free of charge to any person or", "organization obtaining a copy of the software"),
    ("bsd", "redistribution", "", "redistribution and use in source and binary forms"),
    ("bsd-3", "endorse", "may be used to", "endorse or promote products derived from this software"),
    ("cc0", "waiving", "dedicated the work to the public domain by", "waiving all of"),
    ("epl", "hereby", "each contributor", "hereby grants recipient a non exclusive worldwide royalty free"),
    ("gpl", "licenses", "the", "licenses for most software (?:and other practical works )?are designed to take away"),
    ("isc", "hereby", "this software for any purpose with or without fee is", "hereby granted provided that the above copyright notice"),
    ("json", "evil", "the software shall be used for good not", "evil"),
    ("mit", "hereby", "permission is", "hereby granted free of charge(?! to any person (?:or organization|obtaining a copy of the font))"),
    ("mpl-2", "hereby", "each contributor", "hereby grants you a world wide royalty free non exclusive license"),
    ("ofl", "hereby", "permission is", "hereby granted free of charge to any person obtaining a copy of the font software"),
    ("postgresql", "hereby", "without fee and without a written agreement is", "hereby granted"),
    ("psf", "hereby", "psf", "hereby grants licensee a nonexclusive royalty free"),
    ("unlicense", "unencumbered", "this is free and", "unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the", "fuck you want to"),
    ("x11", "advertising", "shall not be used in", "advertising or otherwise to promote the sale use or other dealings"),
    ("zlib", "misrepresented", "the origin of this software must not be", "misrepresented"),
)

# How a statement introduces or follows the name: words before, words after,
# priority, and how certain it is that the text itself is under the licence.
STATEMENTS = (
    ("", "", 1, 0.5),
    ("(?:license|licence|terms of)(?: is)?(?: the)?", "", 2, 0.7),
    ("(?:subject to|according to|accordance with)(?: the terms of)?(?: the)?", "", 3, 0.8),
    ("(?:licensed|released|distributed|published|available|provided|shared)(?: to you)? under(?: the)?", "", 4, 0.95),
    ("(?:licensed|released|distributed|published|available|provided)(?: to you)? under the terms of(?: the)?", "", 4, 0.95),
    ("spdx license identifier", "", 5, 1.0),
)

# Words around an anchor that the rules may look at.
WORDS_BEFORE, WORDS_AFTER = 12, 16

RULE_TYPE = "struct<label:string,before:string,after:string,priority:int,score:double,pinned:boolean>"


def signature_rules() -> dict[str, list[dict]]:
    """All rules by anchor word: every name in every kind of statement, the licence texts and the grant phrases."""
    rules: dict[str, list[dict]] = {}

    def add(anchor: str, label: str, before: str, after: str, priority: int, score: float, pinned: bool) -> None:
        rules.setdefault(anchor, []).append({
            "label": label, "before": rf"(?:^| ){before}\z" if before else "", "after": rf"^{after}(?: |\z)",
            "priority": priority, "score": score, "pinned": pinned})

    for label, anchor, before, after in GRANT_PHRASES:
        add(anchor, label, before, after, 5, 1.0, True)
    for label, anchor, before, after in LICENSE_TEXTS:
        add(anchor, label, before, after, 4, 0.95, False)
    for label, anchor, name in LICENSE_NAMES:
        for before, after, priority, score in STATEMENTS:
            add(anchor, label, before, name + after, priority, score, False)
    return rules


def _count_words(phrase: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(phrase, F.lit("")), " "), ""))


def _detections_at(words: Column, position: Column, rules: Column) -> Column:
    """Matches of the anchor word's rules at one 0-based word position."""
    before = F.array_join(F.slice(words, F.greatest(position - WORDS_BEFORE, F.lit(0)) + 1,
                                  F.least(position, F.lit(WORDS_BEFORE))), " ")
    after = F.array_join(F.slice(words, position + 1, F.lit(WORDS_AFTER)), " ")
    matching = F.filter(F.element_at(rules, F.get(words, position)),
                        lambda r: F.rlike(after, r["after"]) & F.rlike(before, r["before"]))
    return F.transform(matching, lambda r: F.struct(
        (position - _count_words(F.regexp_substr(before, r["before"]))).alias("start"),
        (position + _count_words(F.regexp_substr(after, r["after"]))).alias("end"),
        r["label"].alias("label"), r["priority"].alias("priority"),
        r["score"].alias("score"), r["pinned"].alias("pinned")))


def _covers(a: Column, b: Column) -> Column:
    """Whether detection ``a`` makes ``b`` redundant."""
    longer = (a["end"] - a["start"]) > (b["end"] - b["start"])
    stronger = (a["priority"] > b["priority"]) | (
        (a["priority"] == b["priority"]) & (longer | (a["label"] < b["label"])))
    return (a["start"] <= b["start"]) & (a["end"] >= b["end"]) & stronger


def _without_covered(found: Column) -> Column:
    """Drop covered detections; ``found`` holds one array per anchor, in text order.

    A rule spans fewer words than the window, so only the anchors next to a
    detection can hold one that covers it.
    """
    reach = WORDS_BEFORE + WORDS_AFTER
    kept = F.transform(found, lambda own, i: F.filter(own, lambda d: d["pinned"] | ~F.exists(
        F.flatten(F.slice(found, F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1))),
        lambda other: _covers(other, d))))
    return F.flatten(kept)


def scan_licenses(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``n_words`` and the licence ``detections``.

    A detection has its first word (from 0), the word after its last one, its
    label, priority and score, and whether its rule is pinned.  Null and empty
    texts have no words and no detections.  Every row is treated on its own,
    so repeated rows and ids give repeated results.
    """
    by_anchor = signature_rules()
    rules = F.from_json(F.lit(json.dumps(by_anchor)), f"map<string,array<{RULE_TYPE}>>")
    anchors = F.array(*[F.lit(a) for a in sorted(by_anchor)])
    words = F.col("_words")
    positions = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains(anchors, F.get(words, i)))
    found = F.when(F.arrays_overlap(words, anchors),
                   F.transform(positions, lambda p: _detections_at(words, p, rules)))
    return (docs.select(*keep, split_words(lower_ascii(F.col(text)), NON_WORD).alias("_words"))
            .select(*keep, F.size(words).alias("n_words"), found.alias("_found"))
            .select(*keep, "n_words", F.when(F.col("_found").isNotNull(), _without_covered(F.col("_found")))
                    .otherwise(F.array()).alias("detections")))


def _labels(detections: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of exact grant phrases.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    grant phrases alone; ``labels`` and ``score`` describe all detections.
    """
    scanned = scan_licenses(read_table(spark, data_dir, "documents"), ["doc_id"])
    grants, starts = F.col("_grants"), F.transform(F.col("_grants"), lambda d: d["start"].cast("long"))
    return (scanned.withColumn("_grants", F.filter("detections", lambda d: d["pinned"]))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                    F.size(grants).cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    _labels(grants).alias("base_labels"), _labels(F.col("detections")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0)).alias("score")))
