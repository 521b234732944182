"""Finding personal data with labelers that vote on spans, without labelled text.

Plain patterns find most e-mail addresses, IP addresses, card numbers and phone
numbers, and what they find stays.  They fail where numbers stand side by
side or an address is disguised, and they know no keys or passwords.  There,
further patterns propose spans.  Labelers look at each span's format, at lists
of known prefixes and endings, at the words before it and at the characters
around it; each votes for, against or not at all.  Expectation-maximisation over
the votes of the whole corpus estimates how reliable each labeler is.  The
resulting probabilities train a classifier that sees not the votes but the span
itself, by its shape, characters and neighbouring words.  It so learns signs that
no labeler knows, and decides on the proposed spans.

Texts are read once.  What leaves the executors are counts of vote patterns and
the traits of up to TRAINING_SPANS spans of each kind.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import written_table
from ledgerflow.sources.tables import read_table

#: The last kind, keys and passwords, has no plain pattern.
KINDS = ("email", "ip", "card", "phone", "secret")

# Possessive repeats, and starts only at the first character of a run, keep the
# search linear in texts with very long runs.
_LOCAL, _DOMAIN = "[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
EMAIL_HERE = re.compile(f"{_LOCAL}++@{_DOMAIN}")
EMAIL = re.compile(f"(?<!{_LOCAL}){_LOCAL}++@{_DOMAIN}")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile("[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Narrower patterns for what the plain ones run together or can't read.
PROPOSED = (
    ("email", re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}"
                         r"(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,8}")),
    ("card", re.compile(r"[0-9](?<![0-9][0-9])(?:[0-9]{12,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])")),
    ("phone", re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9]|[.][0-9])")),
    ("phone", re.compile(r"[0-9](?<![0-9+][0-9])[0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")),
    ("secret", re.compile(r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])"
                          r"[A-Za-z0-9_+/=-]{16,128}+(?![A-Za-z0-9_+/=-])")),
    ("secret", re.compile(r"(?i:password|passwd|passphrase|pwd)[\"']?(?: is|[ ]?[:=]) ?[\"']?"
                          r"(?P<span>(?=[^\s\"',;]{0,63}[0-9])[^\s\"',;]{6,64})(?![^\s\"',;])")),
)

#: Common endings of host names.
ENDINGS = frozenset("com org net edu gov int info biz io eu uk de fr es it nl pl pt ch at be se no dk fi cz ru us ca "
                    "mx br ar au nz jp cn in kr za".split())
#: First digits of card numbers in use.
ISSUERS = ("2", "3", "4", "5", "6")
#: How keys of widespread services begin.
KEY_STARTS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "rk_live_", "eyJ")
#: Words that announce each kind, and words that announce other numbers.
CUES = {
    "email": re.compile("mail|contact|write|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|client", re.I),
    "card": re.compile("card|visa|master|amex|karte|carte|tarjeta", re.I),
    "phone": re.compile("phone|call|tel|fax|mobile|whatsapp|telefon", re.I),
    "secret": re.compile("secret|token|passw|passphrase|pwd|credential|api.?key|access.?key|private.?key", re.I),
}
OTHER_NUMBERS = re.compile(r"isbn|issn|version|order|invoice|serial|article|doi|\bno\.|commit|checksum|sha|md5|uuid|https?:", re.I)
CUE_CHARS = 30

#: Different traits that the classifier can tell apart; further ones share a weight.
TRAITS = 1 << 12
#: Spans of each kind that the classifier is trained on, drawn by hash from all of them.
TRAINING_SPANS = 20_000

SPAN = "array<struct<kind:int,start:long,end:long,plain:boolean,votes:array<int>,traits:array<int>>>"


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def is_valid(kind: str, found: str) -> bool:
    """Whether a match of the plain pattern of ``kind`` counts."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    if kind == "card":
        digits = _digits(found)
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(_digits(found)) <= 15


def _emails(text: str) -> Iterator[re.Match]:
    at = 0
    while found := EMAIL_HERE.match(text, at) or EMAIL.search(text, at):
        yield found
        at = found.end()


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Valid matches of the plain patterns, by kind and place."""
    matches = [("email", _emails(text))] if "@" in text else []
    if first := DIGIT.search(text):
        matches += [("ip", IP.finditer(text, first.start())), ("card", CARD.finditer(text, first.start()))]
        matches += [("phone", PHONE.finditer(text))] if "+" in text else []
    return [(kind, m.start(), m.end()) for kind, found in matches for m in found if is_valid(kind, m[0])]


def votes(text: str, kind: str, start: int, end: int) -> list[int]:
    """What each labeler says of a span: 1 for, -1 against, 0 nothing."""
    span, digits = text[start:end], _digits(text[start:end])
    if kind == "email":
        valid, known = True, re.split("[^A-Za-z]+", span)[-1].lower() in ENDINGS
    elif kind == "ip":
        valid, known = is_valid(kind, span), not digits.startswith("0")
    elif kind == "card":
        valid, known = len(digits) in (15, 16), digits.startswith(ISSUERS)
    elif kind == "secret":  # words and numbers joined by hyphens change between letters and digits seldom
        valid = len(re.findall("[0-9]+|[a-z]+|[A-Z]+", span)) >= len(span) / 4
        known = span.startswith(KEY_STARTS)
    else:
        valid, known = is_valid(kind, span), span[0] == "+" or digits[0] not in "01"
    before = text[max(start - CUE_CHARS, 0):start]
    context = 1 if CUES[kind].search(before) else -1 if OTHER_NUMBERS.search(before) else 0
    around = text[max(start - 1, 0):start] + text[end:end + 1]
    return [1 if valid else -1, 1 if known else -1, context, -1 if re.search("[A-Za-z0-9_/=]", around) else 1]


def traits(text: str, start: int, end: int) -> list[int]:
    """What the classifier sees of a span, as numbers below TRAITS; always equally many."""
    span = text[start:end]
    before = re.findall(r"\w+", text[max(start - CUE_CHARS, 0):start].lower())[-2:]
    after = re.findall(r"\w+", text[end:end + CUE_CHARS].lower())[:1]
    shape = re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", span)))
    seen = ("any", "shape " + shape[:40], "outline " + re.sub(r"(.)\1+", r"\1", shape)[:20], f"length {len(span)}",
            "first " + span[:2], "last " + re.split(r"\W", span)[-1][-4:] * (not span[-1].isdigit()),
            "before " + "".join(before[-1:]), "earlier " + "".join(before[:-1]), "after " + "".join(after),
            "left " + text[max(start - 1, 0):start], "right " + text[end:end + 1])
    return [zlib.crc32(trait.encode("utf-8", "replace")) % TRAITS for trait in seen]


def all_spans(text: str) -> list[dict]:
    """Plain and proposed spans with their votes; a proposed one overlaps no earlier span of its kind."""
    found = [(KINDS.index(kind), start, end, True) for kind, start, end in plain_spans(text)]
    if DIGIT.search(text) or "at)" in text or "at]" in text:
        for kind, pattern in PROPOSED:
            number = KINDS.index(kind)
            taken = sorted((start, end) for k, start, end, _ in found if k == number)
            for match in pattern.finditer(text):
                start, end = match.span("span" if "span" in pattern.groupindex else 0)
                while taken and taken[0][1] <= start:
                    taken.pop(0)
                if kind == "card" and not passes_luhn(_digits(match[0])):
                    continue
                if not taken or end <= taken[0][0]:
                    found.append((number, start, end, False))
    return [{"kind": kind, "start": start, "end": end, "plain": plain, "votes": votes(text, KINDS[kind], start, end),
             "traits": traits(text, start, end)}
            for kind, start, end, plain in sorted(found)]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_()),
                      ("votes", pa.list_(pa.int32())), ("traits", pa.list_(pa.int32()))])
    for batch in batches:
        found = [all_spans(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(found, pa.list_(span))], ["doc_id", "found"])


def span_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of each vote pattern to be personal data, by expectation-maximisation.

    Labelers are taken to be right four times in five at first.  Two imagined
    votes of that quality keep rare votes from deciding too much.
    """
    right, share = np.full(patterns.shape[1], 0.8), 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + patterns @ np.log(right / (1 - right))
        likely = 1 / (1 + np.exp(-odds))
        agree = counts @ (likely[:, None] * (patterns > 0) + (1 - likely)[:, None] * (patterns < 0))
        right = np.clip((agree + 1.6) / (counts @ (patterns != 0) + 2), 0.5, 0.99)
        share = (counts @ likely + 1) / (counts.sum() + 2)
    return likely


def train_classifier(seen: np.ndarray, likely: np.ndarray, steps: int = 300) -> np.ndarray:
    """A weight for each trait: logistic regression of the estimated probabilities on the traits ``seen`` in each span."""
    weights = np.zeros(TRAITS)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-weights[seen].sum(axis=1))) - likely
        slope = np.bincount(seen.ravel(), np.repeat(error, seen.shape[1]), TRAITS) / len(seen)
        weights -= 4 / seen.shape[1] * (slope + 1e-4 * weights)
    return weights


def learn_weights(spans: DataFrame) -> np.ndarray:
    """The classifier's weights by kind, from all votes and a bounded number of ``spans`` (kind, votes, traits)."""
    rows = spans.groupBy("kind", "votes").agg(F.count("*").alias("spans")).collect()
    weights = np.zeros((len(KINDS), TRAITS))
    for kind in {row["kind"] for row in rows}:
        own = sorted((tuple(row["votes"]), row["spans"]) for row in rows if row["kind"] == kind)
        patterns, counts = np.array([v for v, _ in own], float), np.array([n for _, n in own], float)
        likely = dict(zip((v for v, _ in own), span_probabilities(patterns, counts)))
        drawn = (spans.where(F.col("kind") == kind).select("votes", "traits").orderBy(F.xxhash64("doc_id", "start"), "traits")
                 .limit(TRAINING_SPANS).collect())
        weights[kind] = train_classifier(np.array([row["traits"] for row in drawn]),
                                         np.array([likely[tuple(row["votes"])] for row in drawn]))
    return weights


def _decide(weights: np.ndarray):
    """Splits the spans of each row into plain and accepted ones."""
    lists = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def named(spans: list[dict]) -> list[dict]:
        return [{"kind": KINDS[span["kind"]], "start": span["start"], "end": span["end"]} for span in spans]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found").to_pylist()
            plain = [named([span for span in spans if span["plain"]]) for spans in found]
            accepted = [named([span for span in spans if span["plain"] or weights[span["kind"], span["traits"]].sum() > 0])
                        for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(plain, lists), pa.array(accepted, lists)],
                                             ["doc_id", "plain", "spans"])
    return decide


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the personal data in each text of ``docs`` (doc_id, text), as two lists of spans.

    ``plain`` has what the plain patterns find, ``spans`` adds what the
    classifier accepts.  A span has ``kind`` (a name of KINDS), ``start`` and
    ``end`` in characters, the end not included; they are sorted by kind, as
    in KINDS, and start.  Null and empty texts have none.  Ids are whole numbers;
    repeated rows and ids are searched one by one, and other columns are ignored.
    """
    found = written_table(docs.select("doc_id", "text").mapInArrow(_find, f"doc_id long, found {SPAN}"), "spans")
    weights = learn_weights(found.select("doc_id", F.explode("found").alias("span")).select("doc_id", "span.*"))
    spans = "array<struct<kind:string,start:long,end:long>>"
    return found.mapInArrow(_decide(weights), f"doc_id long, plain {spans}, spans {spans}")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(plain, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(text("plain"), 256).alias("base_sha256"), text("spans").alias("spans"))
