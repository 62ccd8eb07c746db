"""Find personal data by format and by the contexts it appears in.

Formats that can be checked (e-mail and IP addresses, card and phone numbers,
long hexadecimal keys) are the seeds.  The words before a seed are a pattern;
whatever identifier follows the same words is its instance, in any shape.  A
pattern whose instances are mostly known personal data makes the others known
too, and these may prove further patterns, until nothing new is found.  A known
value is marked wherever it stands.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.llm.common import broadcast_if_small, free_name, stored, text_key
from dialnet.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "key")

# The part of an e-mail address before and after its @.
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
KEY = re.compile(r"(?<![0-9a-z])(?=[0-9]*+[a-f])[0-9a-f]{32,64}+(?![0-9a-z])")

# What may be an identifier: text between white space, quotes and brackets that has a digit.
TOKEN = re.compile(r"""[^\s"'`<>()\[\]{},;:=|]+""")
DIGIT = re.compile(r"[0-9]")
CONTEXT_PART = re.compile(r"\w+|[^\w\s]")
CONTEXT_CHARS, CONTEXT_PARTS = 48, 3
MIN_TOKEN_CHARS = 6

# A pattern counts once this many different known values support it, and marks its
# other instances from this confidence on.
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.7

SPAN = "struct<kind:string,start:int,end:int>"
MENTION = "struct<start:int,end:int,value:string,pattern:string,kind:string>"


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right; each @ is tried once, so the work is linear."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def seed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything whose format can be checked, by kind, then place.

    Matches of one kind do not overlap; one that fails its check is dropped and
    not tried again in another form.
    """
    spans = [("email", *s) for s in _emails(text)]
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
        spans += [("key", *m.span()) for m in KEY.finditer(text)]
    return spans


def _pattern(text: str, start: int) -> str | None:
    """The last words and marks before a place; None without a word, as marks alone tell nothing."""
    before = CONTEXT_PART.findall(text[max(0, start - CONTEXT_CHARS):start].lower())[-CONTEXT_PARTS:]
    return " ".join(before) if any(part[0].isalpha() for part in before) else None


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[tuple]:
    """(start, end, value, pattern, kind) of seeds and of other tokens with a digit (kind null)."""
    if not spans and not DIGIT.search(text):
        return []
    found = [(s, e, text[s:e], _pattern(text, s), kind) for kind, s, e in spans]
    taken = sorted((s, e) for _, s, e in spans)
    i = 0
    for m in TOKEN.finditer(text):
        value = m[0].rstrip(".!?")  # ends a sentence, not the identifier
        if len(value) < MIN_TOKEN_CHARS or not DIGIT.search(value):
            continue
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            found.append((m.start(), m.start() + len(value), value, _pattern(text, m.start()), None))
    return found


def scan_formats(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, spans, mentions) of every row of ``docs``; null texts count as empty."""

    @F.pandas_udf(f"struct<spans:array<{SPAN}>,mentions:array<{MENTION}>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = seed_spans(text or "")
            rows.append(([dict(zip(("kind", "start", "end"), s)) for s in spans],
                         [dict(zip(("start", "end", "value", "pattern", "kind"), m)) for m in mentions(text or "", spans)]))
        return pd.DataFrame(rows, columns=["spans", "mentions"])

    return (docs.select("doc_id", text_key("doc_id", "text").alias("row_key"), scan("text").alias("_found"))
            .select("doc_id", "row_key", "_found.spans", "_found.mentions"))


def discover_values(found: DataFrame) -> DataFrame:
    """(value, kind) of identifiers that trusted patterns mark; ``value`` is a hash.

    ``found`` has value (hashed), pattern and kind (null unless a seed).  Values are
    counted once per pattern, so copies of a text lend a pattern no weight.
    """
    edges = stored(found.where("pattern is not null").groupBy("pattern", "value").agg(F.max("kind").alias("seed")), "pattern-instances")
    # Patterns with fewer values can never have enough known ones.
    support = stored(edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_SEEDS), "pattern-support")
    edges = stored(edges.join(broadcast_if_small(support), "pattern"), "supported-instances")
    known = edges.where("seed is not null").select("value", F.col("seed").alias("kind")).distinct()
    discovered = stored(known.limit(0), "discovered-values")
    while True:
        kinds = edges.join(broadcast_if_small(discovered), "value", "left").select("pattern", "n", "value", F.coalesce("seed", "kind").alias("kind"))
        trusted = (kinds.where("kind is not null").groupBy("pattern", "n", "kind").agg(F.count("*").alias("known"))
                   .withColumn("confidence", F.col("known") / (F.col("n") + 1))
                   .where((F.col("known") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE))
                   .select("pattern", F.col("kind").alias("found_kind"), "confidence"))
        new = stored(kinds.where("kind is null").join(trusted, "pattern").groupBy("value")
                     .agg(F.max_by("found_kind", F.struct("confidence", "found_kind")).alias("kind")), "new-values")
        if new.isEmpty():
            return discovered
        discovered = stored(discovered.unionByName(new), "discovered-values")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, base, spans) for every row of ``docs`` (doc_id, text).

    ``base`` are the spans whose format was checked, ``spans`` these and the ones
    found by context anywhere, both as (kind, start, end) in code points.  Repeated rows
    get equal spans.
    """
    scanned = stored(scan_formats(docs), "format-scan")
    found = scanned.select("row_key", F.inline("mentions")).withColumn("value", F.xxhash64("value"))
    values = discover_values(found.select("value", "pattern", "kind"))
    discovered = (found.where("kind is null").drop("kind").join(broadcast_if_small(values), "value")
                  .groupBy("row_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("_more")))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return (scanned.select("doc_id", "row_key", "spans").join(broadcast_if_small(stored(discovered, "discovered-spans")), "row_key", "left")
            .select("doc_id", "row_key", base.alias("base"),
                    F.concat("spans", F.coalesce("_more", F.array().cast(f"array<{SPAN}>"))).alias("spans")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind in angle brackets; rows and other columns stay."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["row_key"])
    key, places = free_name("row_key", docs), free_name("spans", docs)
    spans = stored(found.select(F.col("row_key").alias(key), F.col("spans").alias(places)), "personal-spans")
    joined = docs.withColumn(key, text_key("doc_id", "text")).join(broadcast_if_small(spans), key, "left")
    masked = F.when(F.col(places).isNotNull(), mask("text", places)).otherwise(F.col("text"))
    return joined.withColumn("text", masked).select(*docs.columns)


def _masked(text: str | None, spans) -> str | None:
    """Overlapping spans are replaced as one, named after the first."""
    if text is None or spans is None:
        return text
    parts, done = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _digest_form(spans: Column) -> Column:
    """kind:start:end by kind in the order of ``KINDS``, then by place, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        F.array_position(kinds, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(_digest_form(F.col("base")), 256).alias("base_sha256"),
                        _digest_form(F.col("spans")).alias("spans"))
