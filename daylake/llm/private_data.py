"""Personal data found by patterns and by labelers that learn how far to trust each other.

Patterns propose spans: e-mail addresses, IP addresses, card and phone numbers, which
always count, and values of credentials such as ``password=...``, which have to be
confirmed.  Three labelers vote on each span (private, public or no vote): its form, a
gazetteer of well-known names and ranges, and the words before it.  No span has a true
label, so expectation-maximisation estimates the labelers' reliability from how they
agree, after Dawid and Skene (1979).  The resulting probabilities train a logistic
classifier on properties of the spans, which makes the final decision.

Votes and properties take few values.  The corpus is therefore summed up by Spark into
one row per combination, and both models are fitted on all of it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import map_column, read
from daylake.session import saved

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "credential")
PRIVATE = 0.5

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches start where a run of digits starts, which is where the leftmost match is.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CREDENTIAL = re.compile(r"(?i)\b(password|passwd|pwd|token|secret|api[_-]?key)\b\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{6,})")

# Words before a span that speak for private data, and against it.
_CUES = re.compile(r"(?i)\b(mail|e-mail|contact|call|tel|phone|mobile|fax|card|visa|login|user|account|address|host|password|token|secret|key)\b")
_COUNTER_CUES = re.compile(r"(?i)\b(version|release|isbn|order|invoice|example|sample|section|page)\b")
# Mailboxes of roles, not persons; placeholders that are no credentials.
_ROLE_MAILBOXES = frozenset(("info", "admin", "support", "sales", "noreply", "no-reply", "webmaster", "office"))
_PLACEHOLDERS = ("xxx", "***", "<", "{", "$", "your", "changeme", "example")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            found.append(match.span())
        done = match.end() if match else at + 1
        at = text.find("@", done)
    return found


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Proposed spans as kind (place in ``KINDS``), start and end, by kind and start."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    spans = [(0, *s) for s in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_small, m.group().split(".")))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and luhn(d)]
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15] if "+" in text else []
    spans += [(4, *m.span(2)) for m in _CREDENTIAL.finditer(text)] if "=" in text or ":" in text else []
    return spans


def votes(text: str, kind: int, start: int, end: int) -> int:
    """The three labelers' votes as a number in base 3 (0 no vote, 1 public, 2 private)."""
    value = text[start:end]
    low = value.lower()
    digits = sum(c.isdigit() for c in value)
    before = text[max(0, start - 40):start]
    if kind == 0:
        form = 2 if value.rsplit(".", 1)[-1].isalpha() else 1
        known = 1 if low.split("@")[0] in _ROLE_MAILBOXES else 0
    elif kind == 1:
        form = 1 if any(len(p) > 1 and p[0] == "0" for p in value.split(".")) else 2
        known = 1 if value.startswith(("10.", "127.", "192.168.", "0.")) else 0
    elif kind == 2:
        form, known = (2 if digits == 16 else 0), (2 if value[0] in "3456" else 1)
    elif kind == 3:
        form, known = (2 if digits >= 10 else 0), (1 if digits < 9 else 0)
    else:
        form = 2 if digits and digits < len(value) else 1
        known = 1 if any(p in low for p in _PLACEHOLDERS) else 0
    context = 1 if _COUNTER_CUES.search(before) else 2 if _CUES.search(before) else 0
    return 9 * form + 3 * known + context


def properties(text: str, kind: int, start: int, end: int) -> int:
    """Properties of a span as bits: its kind, length, make-up and surroundings."""
    value = text[start:end]
    digits = sum(c.isdigit() for c in value)
    flags = (len(value) >= 12, len(value) >= 24, digits > 0, 2 * digits > len(value), len(set(value.lower())) >= 8,
             start > 0 and text[start - 1] in "=\"':(<", any(c.isupper() for c in value))
    return kind << len(flags) | sum(f << i for i, f in enumerate(flags))


def reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that spans with each vote pattern are private, by expectation-maximisation.

    ``patterns`` has one row per pattern and one column per labeler.
    """
    # Start from the share of private votes; labelers are trusted more often than not.
    private = ((patterns == 2).sum(1) + 1) / ((patterns > 0).sum(1) + 2)
    for _ in range(rounds):
        share = np.clip((private * counts).sum() / counts.sum(), 0.01, 0.99)
        odds = np.full(len(patterns), np.log(share / (1 - share)))
        for votes_of in patterns.T:
            for vote in (0, 1, 2):
                cast = votes_of == vote
                prior = (1, 1 + 3 * (vote == 2), 1 + 3 * (vote == 1))
                given_private = ((private * counts)[cast].sum() + prior[1]) / ((private * counts).sum() + 6)
                given_public = (((1 - private) * counts)[cast].sum() + prior[2]) / (((1 - private) * counts).sum() + 6)
                odds[cast] += np.log(given_private / given_public)
        private = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return private


def fit_classifier(rows: list[tuple[int, int, int]]) -> dict[int, float]:
    """Probability of being private for each value of ``properties``.

    ``rows`` are the votes, properties and number of spans of each combination.
    """
    if not rows:
        return {}
    table = np.array(rows, dtype=np.int64)
    patterns = np.stack([table[:, 0] // 9, table[:, 0] // 3 % 3, table[:, 0] % 3], axis=1)
    target, weight = reliability(patterns, table[:, 2]), table[:, 2] / table[:, 2].sum()
    bits = lambda p: np.concatenate([(p[:, None] >> 7 == np.arange(len(KINDS))), (p[:, None] >> np.arange(7)) & 1], axis=1).astype(float)
    x, w = bits(table[:, 1]), np.zeros(len(KINDS) + 7)
    for _ in range(50):  # Newton steps of the ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - target)) + 1e-4 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w)), slope)
    seen = np.unique(table[:, 1])
    return dict(zip(seen.tolist(), (1 / (1 + np.exp(-np.clip(bits(seen) @ w, -30, 30)))).tolist()))


def find_private_data(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, and the array ``spans`` of ``kind``, ``begin``, ``end`` and ``probability``.

    Offsets count code points, the end is exclusive, and spans are sorted by kind (in
    the order of ``KINDS``) and start.  Spans of ``BASE_KINDS`` are always listed,
    others if the classifier finds them private.  Null and empty texts have none.
    """
    def propose(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            text = text or ""
            found.append([{"kind": k, "begin": s, "end": e, "votes": votes(text, k, s, e), "properties": properties(text, k, s, e)}
                          for k, s, e in find_spans(text)])
        return pa.array(found, pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "begin", "end", "votes", "properties")])))

    proposed = map_column(docs.drop("spans"), "text", "spans",
                          "array<struct<kind: int, begin: int, end: int, votes: int, properties: int>>", propose)
    narrow = saved(proposed.drop("text"), "spans")
    rows = narrow.select(F.explode("spans").alias("s")).groupBy("s.votes", "s.properties").count().collect()
    chances = fit_classifier([tuple(r) for r in rows])
    known = F.create_map(*(F.lit(v) for pair in chances.items() for v in pair)) if chances else F.lit(None).cast("map<int, double>")
    names = F.array(*map(F.lit, KINDS))
    judged = F.transform("spans", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"),
                                                     F.element_at(known, s["properties"]).alias("probability")))
    return narrow.withColumn("spans", F.filter(judged, lambda s: s["kind"].isin(*BASE_KINDS) | (s["probability"] >= PRIVATE)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    found = find_private_data(read(spark, root, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(of, KINDS), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
