"""Personal data in texts: fixed patterns plus a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers
in their usual form.  The random field finds further spans of these kinds that are
written otherwise (a phone number without its plus, a card with other
separators).  It looks at runs of number and word groups around digits and ``@``,
scores whole segments of up to eight groups with features of the whole span, and
chooses boundaries and kinds together by dynamic programming.  Spans of the
patterns always stay; added ones never overlap them.

The weights are fitted on a bounded sample of runs labelled by the patterns, and on
altered copies of them.  Null texts are empty; offsets are code points.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import corpus_table, in_slices, mapped

KINDS = ("email", "ip", "card", "phone")
LONGEST = 8  # groups in a segment
TOGETHER = 400  # groups whose segments are scored at a time
SAMPLE_DOCS = 4000
SAMPLE_RUNS = 600

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERS = re.compile(r"(?<![A-Za-z0-9])\+?\(?[0-9]++(?:[\x20().\-/]{1,3}[0-9]++)*(?![A-Za-z0-9])")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?@\x20?[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,6}")
_GROUP = re.compile("[A-Za-z0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in their usual form, by kind and start."""
    found = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Groups of every run of numbers or address-like text."""
    found = []
    if _DIGIT.search(text):
        found += [m.span() for m in _NUMBERS.finditer(text)]
    at, start = text.find("@"), 0
    while at >= 0:
        m = _ADDRESS.search(text, max(start, at - 66), at + 512)
        if m and m.start() < at:  # otherwise it belongs to a later sign
            found.append(m.span())
        start = at + 1
        at = text.find("@", start)
    return [[g.span() for g in _GROUP.finditer(text, *span)] for span in found]


def features(text: str, start: int, end: int, groups: list[str]) -> list[float]:
    """Features of a whole span."""
    span = text[start:end]
    digits = "".join(groups) if all(g.isdigit() for g in groups) else ""
    n, left, right = len(digits), text[start - 1 : start], text[end : end + 1]
    host = span.partition("@")[2]
    quad = len(groups) == 4 and n > 0 and max(map(len, groups)) <= 3 and max(map(int, groups)) <= 255
    return [
        1.0,
        "@" in span,
        "." in host,
        bool(left) and left in "@._%-" or bool(right) and right == "@",
        n == 0,
        0 < n < 8,
        8 <= n < 10,
        10 <= n <= 12,
        13 <= n <= 15,
        16 <= n <= 19,
        n > 19,
        16 <= n <= 19 and luhn(digits),
        quad,
        quad and span.count(".") == 3,
        len(groups) == 1,
        2 < len(groups) < 6,
        n > 0 and "(" in span,
        span.count(".") == 1 and n > 0,
        left == "+",
        n > 0 and len(set(re.sub("[0-9]", "", span))) <= 1,
    ]


class SpanModel:
    """Weights of a semi-Markov conditional random field; label 0 is a single group outside all spans."""

    def __init__(self):
        self.weights = np.zeros((1 + len(KINDS), 20))

    def segments(self, text: str, groups: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], np.ndarray]:
        spans, rows = [], []
        words = [text[a:b] for a, b in groups]
        for i in range(len(groups)):
            for j in range(i + 1, min(len(groups), i + LONGEST) + 1):
                spans.append((i, j))
                rows.append(features(text, groups[i][0], groups[j - 1][1], words[i:j]))
        return spans, np.array(rows, float)

    def scores(self, spans: list[tuple[int, int]], rows: np.ndarray) -> np.ndarray:
        scores = rows @ self.weights.T
        scores[[j - i > 1 for i, j in spans], 0] = -np.inf
        return scores

    def learn(self, examples: list[tuple], rounds: int = 12, rate: float = 0.5) -> None:
        """Raise the conditional likelihood of ``examples``: text, groups and the label of each true segment."""
        prepared = [(len(groups), *self.segments(text, groups), truth) for text, groups, truth in examples]
        squares = np.full_like(self.weights, 1e-2)
        for _ in range(rounds):
            for count, spans, rows, truth in prepared:
                scores = self.scores(spans, rows)
                whole = np.logaddexp.reduce(scores, axis=1)
                ahead, behind = np.full(count + 1, -np.inf), np.full(count + 1, -np.inf)
                ahead[0] = behind[count] = 0
                for (i, j), score in zip(spans, whole):
                    ahead[j] = np.logaddexp(ahead[j], ahead[i] + score)
                for (i, j), score in zip(reversed(spans), whole[::-1]):
                    behind[i] = np.logaddexp(behind[i], behind[j] + score)
                i, j = np.array(spans).T
                expected = np.exp(scores + (ahead[i] + behind[j] - ahead[count])[:, None])
                actual = np.zeros_like(expected)
                for k, span in enumerate(spans):
                    if span in truth:
                        actual[k, truth[span]] = 1
                slope = (actual - expected).T @ rows - 1e-3 * self.weights
                squares += slope**2
                self.weights += rate * slope / np.sqrt(squares)

    def best(self, text: str, groups: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
        """The likeliest spans of a run.  Segments are bounded, so this is linear in the run's length."""
        best, back = [0.0] + [-np.inf] * len(groups), [None] * (len(groups) + 1)
        for at in range(0, len(groups), TOGETHER):
            # Segments that start among these groups may end behind them.
            spans, rows = self.segments(text, groups[at : at + TOGETHER + LONGEST - 1])
            scores = self.scores(spans, rows)
            for (i, j), score, kind in zip(spans, scores.max(axis=1), scores.argmax(axis=1)):
                if i < TOGETHER and best[at + i] + score > best[at + j]:
                    best[at + j], back[at + j] = best[at + i] + score, (at + i, kind)
        found, j = [], len(groups)
        while j:
            i, kind = back[j]
            if kind:
                found.append((KINDS[kind - 1], groups[i][0], groups[j - 1][1]))
            j = i
        return found


def _example(text: str, groups: list[tuple[int, int]], spans: list[tuple[str, int, int]]) -> tuple:
    """A run with the segments that ``spans`` give it."""
    truth, k = {}, 0
    while k < len(groups):
        own = next((s for s in spans if s[1] <= groups[k][0] < s[2]), None)
        end = k + 1
        while own and end < len(groups) and groups[end][1] <= own[2]:
            end += 1
        if end - k > LONGEST:
            own, end = None, k + 1
        truth[(k, end)] = 1 + KINDS.index(own[0]) if own else 0
        k = end
    return text, groups, truth


def _altered(kind: str, span: str) -> str | None:
    """The same data in a form that the patterns miss."""
    if kind == "phone":
        return span[1:]
    if kind == "card":
        digits = re.sub("[^0-9]", "", span)
        return ".".join(digits[k : k + 4] for k in range(0, len(digits), 4))
    return span.replace("@", " @ ") if kind == "email" else None


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_runs: int = SAMPLE_RUNS) -> SpanModel:
    """Fit on runs of about ``sample_docs`` texts, at most ``sample_runs`` of them, chosen by hashes."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("pii")), F.lit(1 << 20)) < share * (1 << 20)).select(F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches):
        for batch in in_slices(batches, "text"):
            out = []
            for text in batch["text"].to_pylist():
                for groups in runs(text):
                    if len(groups) <= 20:
                        out.append(text[max(0, groups[0][0] - 3) : groups[-1][1] + 3])
            yield pa.table([pa.array(out, pa.string())], ["run"])

    found = mapped(chosen, cut, "run string").distinct().orderBy(F.xxhash64("run"), "run").limit(sample_runs)
    examples = []
    for (text,) in found.collect():
        spans = pattern_spans(text)
        examples += [_example(text, groups, spans) for groups in runs(text)]
        for kind, start, end in spans:
            other = _altered(kind, text[start:end])
            if other:
                changed = f"a {other} a"
                examples += [_example(changed, groups, [(kind, 2, 2 + len(other))]) for groups in runs(changed)]
    # Plain numbers, made up: years, amounts, versions, dates.
    for text in ("in 1998 or", "a 2.0 b", "of 12,500 to", "on 24.12.2003 at", "2024-05-17 is", "1 2 3 4 5", "no 123456789 a", "3.14159 a", "10/11/12 b", "from 100 to 200"):
        examples += [_example(text, groups, []) for groups in runs(text)] * 3
    model = SpanModel()
    model.learn([x for x in examples if x[1]])
    return model


def all_spans(text: str, model: SpanModel) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans of the patterns, and those with the model's, both by kind and start."""
    sure = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in sure)
    added = []
    for groups in runs(text):
        inside = [(a, b) for a, b in taken if a < groups[-1][1] and b > groups[0][0]] if taken else []
        free = [g for g in groups if not any(a < g[1] and b > g[0] for a, b in inside)]
        if free and (len(free) > 1 or free[0][1] - free[0][0] > 7):
            added += [s for s in model.best(text, free) if not any(a < s[2] and b > s[1] for a, b in inside + [x[1:] for x in added])]
    order = lambda span: (KINDS.index(span[0]), span[1])
    return sorted(sure, key=order), sorted(sure + added, key=order)


def find(docs: DataFrame, model: SpanModel) -> DataFrame:
    """doc_id with ``sure`` (spans of the patterns), ``spans`` (all) and the text with every span replaced by its kind."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        for batch in in_slices(batches, "text"):
            both, clean = [], []
            for text in batch["text"].to_pylist():
                found = all_spans(text or "", shared.value)
                both.append(found)
                clean.append(redacted(text, found[1]) if text else text)
            sides = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x[k]] for x in both], pa.list_(span)) for k in (0, 1)]
            yield pa.table([batch["doc_id"], *sides, pa.array(clean, pa.string())], ["doc_id", "sure", "spans", "redacted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:long,end:long>>"
    return mapped(docs.select("doc_id", "text"), run, f"doc_id {kind}, sure {spans}, spans {spans}, redacted string")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, other columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in in_slices(batches, "text"):
            clean = [redacted(text, all_spans(text, shared.value)[1]) if text else text for text in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return mapped(docs, run, docs.schema)


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with ``<kind>`` in place of every span; of overlapping ones the first counts, up to the end of all."""
    out, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return "".join(out) + text[end:]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = corpus_table(spark, folder, "documents")
    found = find(docs, fit(docs))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.col("sure.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("sure"), 256).alias("base_sha256"), listed("spans").alias("spans"))
