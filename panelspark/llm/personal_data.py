"""Find personal data by its form, and learn contexts that lead to more of it.

Four kinds have a known form: e-mail addresses, IP addresses, payment card numbers and
phone numbers.  What is found by form serves as seeds.  The words around a seed make
lexical patterns, and patterns and the identifiers seen in them form a graph.  Scores
go round this graph: a pattern is as sure as the identifiers it surrounds, an
identifier as sure as the patterns it appears in.  Patterns that stay sure then find
identifiers whose form is not known, such as phone numbers without a country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.corpus import id_and_text, read_corpus, stored

KINDS = ("email", "ip", "card", "phone")

#: Rounds of scoring, and how sure a pattern must be to find anything.
SCORING_ROUNDS, LEAST_CONFIDENCE = 3, 0.9
#: Different seeds that a pattern must have surrounded.
LEAST_SEEDS = 5

# The possessive parts and the lookbehinds keep the search linear; they don't change what is found.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A group of an identifier of unknown form: a digit, with marks and letters after it.
_GROUP = re.compile(r"(?<![\w(+.@-])\(?[0-9][\w().@-]*+")
_PLAIN_GROUP = re.compile(r"[0-9().-]*[0-9)]")
#: Digits of an identifier of unknown form at least, and at most if it has blanks, as in the longest card numbers.
LEAST_DIGITS, MOST_SPACED_DIGITS = 7, 19

Span = tuple[int, int, int]  # kind, start, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check that the last digit of a card number serves."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def spans_by_form(text: str) -> list[Span]:
    """Personal data of the four known forms, by kind and place."""
    spans = [(0, start, end) for start, end in _emails(text)]
    spans += [
        (1, *m.span()) for m in _IP.finditer(text)
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split("."))
    ]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return spans


def _numbers(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Where identifiers of unknown form may be, outside the sorted places that are `taken`.

    One may start at any group of digits.  A group with too few digits goes on with the
    groups that follow it after single blanks, until one has enough digits of its own.
    """
    groups, passed = [], 0
    for m in _GROUP.finditer(text):
        start, end = m.start(), m.start() + len(m.group().rstrip(".-(@"))
        while passed < len(taken) and taken[passed][1] <= start:
            passed += 1
        if passed == len(taken) or end <= taken[passed][0]:
            groups.append((start, end, len(_digits(m.group())), bool(_PLAIN_GROUP.fullmatch(text, start, end))))
    for i, (start, end, digits, plain) in enumerate(groups):
        last = digits
        while plain and last < LEAST_DIGITS and (i := i + 1) < len(groups):
            after, to, last, plain = groups[i]
            if not plain or after != end + 1 or text[end] != " " or digits + last > MOST_SPACED_DIGITS:
                break
            end, digits = to, digits + last
        if digits >= LEAST_DIGITS:
            yield start, end


def _mentions(text: str, spans: list[Span]) -> list[dict]:
    """Seeds and possible identifiers with the words around them."""
    taken = sorted((start, end) for _, start, end in spans)
    found = spans + [(-1, start, end) for start, end in _numbers(text, taken)]
    mentions = []
    for kind, start, end in found:
        left = text[max(0, start - 80) : start].lower().split()[-2:]
        right = text[end : end + 40].lower().split()[:1]
        patterns = [" ".join(left) + " _"] if len(left) == 2 else []
        patterns += [f"{left[-1]} _ {right[0]}"] if left and right else []
        mentions.append({"kind": kind, "start": start, "end": end, "value": text[start:end], "patterns": patterns})
    return mentions


_SPAN_TYPE = "array<struct<kind:int,start:int,end:int>>"


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns `doc_id`, `by_form` and `spans`: arrays of (kind, start, end), sorted, with
    the place of the kind in KINDS, and places counted in characters, the end not
    included.  `by_form` has what matches a known form, and `spans` also what patterns
    found.  Null and empty texts have no spans.  Ids are expected to be unique; rows
    that repeat an id share what patterns found in them.
    """
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    mention = pa.struct([*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_form, mentions = [], []
            for text in batch["text"]:
                text = text.as_py()
                spans = spans_by_form(text)
                by_form.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                mentions.append(_mentions(text, spans))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(by_form, pa.list_(span)), pa.array(mentions, pa.list_(mention))],
                ["doc_id", "by_form", "mentions"],
            )

    schema = (f"doc_id {id_type}, by_form {_SPAN_TYPE}, mentions "
              "array<struct<kind:int,start:int,end:int,value:string,patterns:array<string>>>")
    searched = stored(rows.mapInArrow(search, schema), "personal_data")
    mentions = searched.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*")
    found = (
        discover(mentions).groupBy("doc_id")
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("found"))  # within one document
    )
    return searched.select("doc_id", "by_form").join(found, "doc_id", "left").select(
        "doc_id", "by_form",
        F.array_sort(F.concat("by_form", F.coalesce("found", F.array().cast(_SPAN_TYPE)))).alias("spans"),
    )


def discover(mentions: DataFrame) -> DataFrame:
    """Identifiers of unknown form (kind -1) that sure patterns surround, with the kind these tell.

    `mentions` has `doc_id`, `kind`, `start`, `end`, `value` and `patterns`.
    """
    edges = stored(
        mentions.select(F.explode("patterns").alias("pattern"), "value", "kind").distinct()
        .groupBy("pattern", "value").agg(F.max("kind").alias("seed")), "personal_data",
    )
    seeds = F.countDistinct(F.when(F.col("seed") >= 0, F.col("value")))
    enough = edges.groupBy("pattern").agg(seeds.alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS).select("pattern")
    edges = stored(edges.join(enough, "pattern"), "personal_data")
    known = edges.where("seed >= 0").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    scores = known
    sizes = edges.groupBy("pattern").agg(F.count("value").alias("size"))
    for _ in range(SCORING_ROUNDS):
        patterns = (
            edges.join(scores, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"))
            .join(sizes, "pattern").select("pattern", "kind", (F.col("sum") / F.col("size")).alias("confidence"))
        )
        patterns = stored(patterns, "personal_data")
        doubt = F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-6))))
        learnt = (
            edges.where("seed < 0").join(patterns, "pattern").groupBy("value", "kind")
            .agg((1 - F.exp(doubt)).alias("score"))
        )
        scores = known.union(learnt)
    sure = patterns.where(F.col("confidence") >= LEAST_CONFIDENCE).select("pattern", F.col("kind").alias("told"), "confidence")
    return (
        mentions.where("kind < 0").select("doc_id", "start", "end", F.explode("patterns").alias("pattern"))
        .join(sure, "pattern").groupBy("doc_id", "start", "end")
        .agg(F.max_by("told", F.struct("confidence", "told")).alias("kind"))
    )


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with each span of personal data replaced by its kind, as in `<EMAIL>`.

    Where spans overlap, the one that begins first is replaced as a whole, and the rest
    of the other with it.  A null text stays null.  Spans follow from the text alone, so ids
    may repeat or be null.
    """
    key = F.sha2(F.coalesce(text_col, F.lit("")), 256)
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    spans = (
        find_personal_data(keyed, "key").where(F.size("spans") > 0)
        .groupBy(F.col("doc_id").alias("text_key")).agg(F.any_value("spans").alias("spans"))
    )

    @F.udf("string", useArrow=True)
    def replaced(text: str, spans: list) -> str:
        if not spans or text is None:
            return text
        parts, done = [], 0
        for kind, start, end in sorted(map(tuple, spans), key=lambda s: s[1:]):
            if start >= done:
                parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    joined = docs.select(F.struct("*").alias("row"), key.alias("key")).join(spans, F.col("key") == F.col("text_key"), "left")
    text = F.col("row")[text_col]
    text = F.when(F.col("spans").isNotNull(), replaced(text, "spans")).otherwise(text)
    return joined.select(*((text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    parts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(parts, ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in all documents; the counts are of known forms."""
    found = find_personal_data(read_corpus(spark, root))
    kinds = F.col("by_form.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("by_form")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
