"""Finding personal data: strict formats first, then scored candidates.

Email addresses, IP addresses, card numbers and phone numbers in their strict
formats are always reported. Looser patterns propose further, overlapping spans
(a phone number without its plus sign, an address with the @ spelled out).
Boosted trees score each from its format and the words before it, and spans
above a calibrated threshold are added where no strict one lies.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# The strict formats. A local part may start in the middle of a run of its
# characters only where the last address ended, so each run is tried once.
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# The generators: whatever looks remotely like an address or a number.
_OPEN, _CLOSE = r" ?[\[({<] ?", r" ?[\])}>] ?"
_SPELLED_AT = rf"(?: ?@ ?| (?:at|AT) |{_OPEN}(?:@|at|AT){_CLOSE})"
_SPELLED_DOT = rf"(?:\.| \. | (?:dot|DOT) |{_OPEN}(?:\.|dot|DOT){_CLOSE})"
_SPELLED_EMAIL = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+{_SPELLED_AT}[A-Za-z0-9-]{{1,63}}+(?:{_SPELLED_DOT}[A-Za-z0-9-]{{1,63}}+){{1,4}}"
)
_LOOSE_IP = re.compile(rf"(?<![0-9A-Za-z.])[0-9]{{1,3}}(?:(?:\. |{_SPELLED_DOT})[0-9]{{1,3}}){{3}}(?![0-9A-Za-z])")
_GROUP = re.compile(r"[0-9]+")
_GAP = re.compile(r"[\x20().\-/]{0,2}")
_GROUP_BEFORE = re.compile(r"([0-9]{1,20})[\x20().\-/]{1,2}$")
_GROUP_AFTER = re.compile(r"[\x20().\-/]{1,2}([0-9]{1,20})")

# What the words before a span say about it.
_HINTS = {
    "phone": re.compile(r"tel|phone|fon|mobil|call|fax|whatsapp", re.I),
    "card": re.compile(r"card|karte|carte|tarjeta|visa|master", re.I),
    "ip": re.compile(r"\bip\b|host|server|addr", re.I),
    "email": re.compile(r"mail|contact|write|@", re.I),
}
_CONTEXT_CHARS = 40

SPANS = "array<struct<kind:string,start:bigint,end:bigint,strict:boolean>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _EMAIL_LOCAL:
            start -= 1
        found = _EMAIL_DOMAIN.match(text, at) if start < at else None
        if found:
            yield Span("email", start, found.end())
            free = found.end()
        at = text.find("@", max(free, at + 1))


def strict_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind's strict format, by start.

    An IP address has parts of at most 255, a card number 12 to 19 digits with
    a valid check digit, a phone number 9 to 15 digits.
    """
    spans = list(_emails(text))
    for m in _IP.finditer(text) if "." in text else ():
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            spans.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m.group())) <= 15:
            spans.append(Span("phone", *m.span()))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _features(text: str, span: Span) -> list[float]:
    """Format of the span and its surroundings, without what makes a format strict."""
    body = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    digits = _digits(body)
    groups = re.findall("[0-9]+", body)
    separators = [c for c in body if not c.isalnum() and c != "+"]
    return [
        float(KINDS.index(span.kind)),
        float(len(digits)),
        float(len(groups)),
        float(max(map(len, groups), default=0)),
        float(min(map(len, groups), default=0)),
        float(len(groups[-1]) if groups else 0),
        float(len(set(separators))),
        float("(" in body),
        float(body.count(".")),
        float(body.count("-")),
        float(body.count("/")),
        float(passes_luhn(digits)) if digits else 0.0,
        float(sum(c.isalpha() for c in body)) / len(body),
        float(bool(re.search(r"[\[({<] ?[^0-9 ]", body))),
        float(before[-1:].isspace() or not before),
        float(len(groups[0]) if groups else 0),
        *(float(len(m[1]) if m else 0) for m in (_GROUP_BEFORE.search(before), _GROUP_AFTER.match(text, span.end, span.end + 24))),
        float("@" in body),
        float(bool(re.search(r"dot|DOT", body))),
        float(max((int(g) for g in groups), default=0) > 255),
        float(digits.startswith("0")),
        *(float(bool(hint.search(before))) for hint in _HINTS.values()),
    ]


def _numbers(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and number of digits of all stretches of neighbouring digit groups with 9 to 19 digits."""
    open_starts: list[tuple[int, int]] = []  # where a number may have begun, and its digits so far
    last = 0
    for m in _GROUP.finditer(text):
        start, end = m.span()
        if not _GAP.fullmatch(text, last, start):
            open_starts = []
        size = end - start
        open_starts = [(s, n + size) for s, n in open_starts if n + size <= 19]
        begin = start
        while begin > max(last, start - 2) and text[begin - 1] in "(+":
            begin -= 1
        if size <= 19 and not text[max(0, begin - 1) : begin].isalpha():
            open_starts.append((begin, size))
        if not text[end : end + 1].isalpha():
            yield from ((s, end, n) for s, n in open_starts if n >= 9)
        last = end


def loose_spans(text: str) -> Iterator[Span]:
    """Overlapping candidates of every kind, in no particular order."""
    if "@" in text or "at" in text or "AT" in text:
        yield from (Span("email", *m.span()) for m in _SPELLED_EMAIL.finditer(text))
    yield from (Span("ip", *m.span()) for m in _LOOSE_IP.finditer(text))
    for start, end, n in _numbers(text):
        if n <= 15:
            yield Span("phone", start, end)
        if n >= 12 and passes_luhn(_digits(text[start:end])):
            yield Span("card", start, end)


def _rewritten(span: Span, body: str) -> list[str]:
    """A strict phone number or address as people also write it."""
    if span.kind == "phone":
        national = re.sub(r"^\+[0-9]{1,3}(?:[\x20.-]|(?=\())\s*", "", body)
        return [body[1:], "00" + body[1:], body[1:].replace("-", " "), *([national] if national != body else [])]
    if span.kind == "ip":
        return [body.replace(".", dot) for dot in ("[.]", " . ", "(dot)")]
    if span.kind == "email":
        local, domain = body.rsplit("@", 1)
        return [f"{local} [at] {domain}", f"{local} (at) {domain.replace('.', ' (dot) ')}", f"{local} @ {domain}"]
    return []


_LOCAL_PARTS = ("jane", "info", "b.miller", "sales-team", "kai_w", "anna", "office", "j.r.smith", "help", "tom77")
_DOMAINS = ("example.com", "mail.example.org", "post-box.net", "example.co.uk", "firma.de")


def _made_up(seed: str) -> list[tuple[str, str]]:
    """Personal data in usual loose notations, with digits that ``seed`` decides."""
    d = f"{zlib.crc32(seed.encode()):010}{zlib.crc32(seed[::-1].encode()):010}"
    area, line = f"{2 + int(d[0]) % 8}{d[1:3]}", d[3:7]
    card = "45"[int(d[0]) % 2] + d[1:15]
    card += next(c for c in "0123456789" if passes_luhn(card + c))
    fours = [card[i : i + 4] for i in range(0, 16, 4)]
    local, domain = _LOCAL_PARTS[int(d[7])], _DOMAINS[int(d[8]) % len(_DOMAINS)]
    parts = [str(int(d[i : i + 1 + int(d[i + 4]) % 3]) % 256) for i in (0, 3, 6, 9)]
    return [
        ("phone", f"{area}-{d[7:10]}-{line}"),
        ("phone", f"({area}) {d[7:10]}-{line}"),
        ("phone", f"{area}.{d[7:10]}.{line}"),
        ("phone", f"{area}{d[7:10]}{line}"),
        ("phone", f"00{area[:2]} {d[7:9]} {d[10:14]} {line}"),
        ("phone", f"0{d[7:9]} {d[10:14]} {line}"),
        ("phone", f"0{area} {d[10:17]}"),
        ("card", " ".join(fours)),
        ("card", "-".join(fours)),
        ("card", card),
        ("email", f"{local} at {domain.replace('.', ' dot ')}"),
        ("email", f"{local} [at] {domain}"),
        ("email", f"{local}(at){domain.replace('.', '(dot)')}"),
        ("email", f"{local} @ {domain}"),
        ("ip", "[.]".join(parts)),
        ("ip", " . ".join(parts)),
        ("ip", " dot ".join(parts)),
        ("ip", "(dot)".join(parts)),
    ]


def _lookalikes(body: str) -> list[str]:
    """Dates, measures, versions, book and wrong card numbers and prices, with digits that ``body`` decides."""
    d = f"{zlib.crc32(body.encode()):010}{zlib.crc32(body[::-1].encode()):010}"
    wrong = d[:15] + next(c for c in "0123456789" if not passes_luhn(d[:15] + c))
    return [
        f"20{d[:2]}-{d[2:4]}-{d[4:6]} {d[6:8]}:{d[8:10]}",
        f"{d[0]}.{d[1:12]}",
        f"{d[0]}.{d[1:3]}.{d[3:5]}-{d[5:9]}",
        f"{d[:2]}/{d[2:4]}/20{d[4:6]} - {d[6:8]}/{d[8:10]}/20{d[10:12]}",
        wrong,
        f"978-{d[0]}-{d[1:3]}-{d[3:9]}-{d[9]}",
        f"{d[0]} {d[1:4]} {d[4:7]} {d[7:10]}",
        f"{d[:2]} @ {d[2]}.{d[3:5]}",
        f"looked at {_DOMAINS[int(d[0]) % len(_DOMAINS)]}",
        f"stop at the dot {d[:2]}",
        f"{d[0]}. {d[1:3]}. {d[3]}. {d[4:6]}",
        f"{d[0]}{d[:8]}{d[8:12]}",
    ]


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(o.start < span.end and span.start < o.end for o in others)


def _labelled(
    text: str, place: Span, body: str, personal: bool, before: str = "", after: str = " "
) -> Iterator[tuple[float, list[float]]]:
    """Candidates that touch ``body`` when it stands in the text instead of ``place``."""
    near = text[max(0, place.start - _CONTEXT_CHARS) : place.start] + before
    own = Span(place.kind, len(near), len(near) + len(body))
    near += body + after
    for s in loose_spans(near):
        if _overlaps(s, [own]):
            yield float(personal and s == own), _features(near, s)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled candidates: strict spans rewritten where they stand, and made-up ones between words.

    A loose way of writing personal data is personal data; a lookalike is not,
    nor is a candidate of another kind or extent in the same place.
    Other candidates of the texts may be either, so nothing is learned from them.
    """
    for batch in batches:
        examples: list[tuple[float, list[float], bool]] = []
        for text in filter(None, batch.column(0).to_pylist()):
            chance = zlib.crc32(text.encode())
            found: list[tuple[float, list[float]]] = []
            for span in strict_spans(text):
                body = text[span.start : span.end]
                for other in [body, *_rewritten(span, body)]:
                    found += _labelled(text, span, other, True)
            gap = text.find(" ", chance % len(text)) + 1  # 0, the start of the text, where no space follows
            made_up, lookalikes = _made_up(text), _lookalikes(text)
            for i in range(4):
                kind, body = made_up[(chance // 7 + 5 * i) % len(made_up)]
                around = [("", " "), ("", ". "), ("", f" {chance % 900 + 100} "), ("", f" {body} "), (f"{body} ", " ")]
                found += _labelled(text, Span(kind, gap, gap), body, True, *around[(chance // 3 + i) % len(around)])
                body = lookalikes[(chance // 11 + 3 * i) % len(lookalikes)]
                found += _labelled(text, Span("", gap, gap), body, False)
            examples += [(label, features, chance % 5 == 0) for label, features in found]
        labels, features, held = zip(*examples) if examples else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(labels, pa.float64()), pa.array(features, pa.list_(pa.float64())), pa.array(held, pa.bool_())],
            ["label", "features", "held_out"],
        )


class SpanScorer(NamedTuple):
    """Boosted trees and the least score at which a span is reported."""

    model: GBTClassificationModel
    threshold: float


def train_scorer(docs: DataFrame, sample_rows: int = 20_000, precision: float = 0.995, seed: int = 0) -> SpanScorer | None:
    """Fit the trees on about ``sample_rows`` texts and calibrate the threshold.

    The examples of a fifth of the texts are held out. Going down from the highest score, the
    threshold is the last one, at least 0.5, down to which ``precision`` of the
    held-out candidates are personal data.
    None when the sample lacks examples of either kind or no threshold is
    precise enough; then only strict spans can be reported.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scale = 1 << 30
    share = min(scale, int(scale * sample_rows / max(1, docs.count())))
    sampled = docs.select("text").filter(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(scale)) < share)
    examples = (
        sampled.mapInArrow(_examples, "label double, features array<double>, held_out boolean")
        .select("label", array_to_vector("features").alias("features"), "held_out")
        .checkpoint(eager=True)
    )
    if examples.filter("not held_out").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=20, maxDepth=5, seed=seed).fit(examples.filter("not held_out"))
    scores = (
        model.transform(examples.filter("held_out"))
        .groupBy(F.round(vector_to_array("probability")[1], 3).alias("score"))
        .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all"))
        .orderBy(F.col("score").desc())
        .collect()  # at most 1001 rounded scores
    )
    threshold, right, total = None, 0.0, 0
    for row in scores:
        right, total = right + row["right"], total + row["all"]
        if right < precision * total or row["score"] < 0.5:
            break
        threshold = row["score"]
    return None if threshold is None else SpanScorer(model, threshold)


_SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_CANDIDATE_TYPE = pa.struct([("span", _SPAN_TYPE), ("features", pa.list_(pa.float64()))])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        strict, loose = [], []
        for text in batch.column(1).to_pylist():
            strict.append([s._asdict() for s in strict_spans(text or "")])
            loose.append([{"span": s._asdict(), "features": _features(text, s)} for s in loose_spans(text or "")])
        rows = pa.array(range(row, row + len(strict)), pa.int64())
        row += len(strict)
        yield pa.RecordBatch.from_arrays(
            [rows, batch.column(0), pa.array(strict, pa.list_(_SPAN_TYPE)), pa.array(loose, pa.list_(_CANDIDATE_TYPE))],
            ["row", "doc_id", "strict", "loose"],
        )


def _selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strict spans, and scored ones from the highest score down where nothing lies yet."""
    for batch in batches:
        out = []
        for strict, scored in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            spans = [s | {"strict": True} for s in strict]
            ends = sorted((s["start"], s["end"]) for s in strict)
            # Strict spans of two kinds may overlap, so look from the furthest end so far.
            reach = list(accumulate((end for _, end in ends), max))
            for found in sorted(scored, key=lambda c: (-c["score"], c["span"]["start"], -c["span"]["end"])):
                start, end = found["span"]["start"], found["span"]["end"]
                i = bisect_left(ends, (end, 0))
                if i and reach[i - 1] > start:
                    continue
                ends.insert(i, (start, end))
                reach.insert(i, end)
                spans.append(found["span"] | {"strict": False})
            out.append(sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]), s["end"])))
        strict_type = pa.list_(pa.struct([*_SPAN_TYPE, pa.field("strict", pa.bool_())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, strict_type)], ["doc_id", "spans"])


def find_spans(docs: DataFrame, scorer: SpanScorer | None) -> DataFrame:
    """Personal data in every text: doc_id and ``spans``, one row per row of ``docs``.

    A span has its kind, its start and end in code points (end exclusive) and
    whether it has a strict format; spans come by start, then kind. A NULL
    text has none.
    """
    found = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        _candidates,
        "row bigint, doc_id bigint, strict array<struct<kind:string,start:bigint,end:bigint>>, "
        "loose array<struct<span:struct<kind:string,start:bigint,end:bigint>,features:array<double>>>",
    )
    nothing = F.array().cast("array<struct<span:struct<kind:string,start:bigint,end:bigint>,score:double>>")
    if scorer is None:
        scored = found.select("doc_id", "strict", nothing.alias("scored"))
    else:
        # Only texts with candidates are taken apart and put together again.
        found = found.checkpoint(eager=True)
        single = found.filter(F.size("loose") > 0).withColumn("c", F.explode("loose"))
        rated = scorer.model.transform(single.select("row", "c.span", array_to_vector("c.features").alias("features")))
        accepted = (
            rated.select("row", "span", vector_to_array("probability")[1].alias("score"))
            .filter(F.round("score", 3) >= scorer.threshold)
            .groupBy("row")
            .agg(F.collect_list(F.struct("span", "score")).alias("scored"))
        )
        scored = found.join(accepted, "row", "left").select(
            "doc_id", "strict", F.coalesce("scored", nothing).alias("scored")
        )
    return scored.mapInArrow(_selected, f"doc_id bigint, spans {SPANS}")
