"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers with a valid check
digit, and international phone numbers. They miss numbers that run into each
other, mistyped cards, phone numbers without a country code, and the like.

The random field reads the stretches of digits and addresses that the patterns
leave over. It scores whole candidate spans (their digit groups, separators,
check digit and neighbours) instead of single characters. Dynamic programming
over spans of bounded length chooses all boundaries and types together. It is
trained on stretches of the texts themselves: those where a pattern matched,
altered copies of them (mistyped digits, no country code, several in a row),
and, as counterexamples, common forms of other numbers.

Defined results: a null text is empty and has no spans. Repeated rows are read
alike. An empty table gives an empty result, and a corpus without any pattern
match leaves the field untrained, so it adds nothing. Other columns are not read.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonomist.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Digits with at most three other signs between them, or an address sign with what surrounds it.
_STRETCH = re.compile(r"[+(]{0,2}[0-9](?:[ ().+/:-]{0,3}[0-9])*+")
_ADDRESS_END = re.compile(r"@[A-Za-z0-9.-]*[A-Za-z0-9]")
_ATOM = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")

LONGEST_SPAN = 24       # atoms in one span
FEWEST_DIGITS, MOST_DIGITS = 7, 19
LONGEST_ADDRESS_NAME = 64
TRAINING_PIECES = 30
FIT_STEPS, LEARNING_RATE, PENALTY = 60, 0.5, 0.002


def passes_check_digit(digits: str) -> bool:
    """Luhn's sum: every second digit from the right counts double, with its digits added."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _name_start(text: str, at: int, first: int) -> int:
    start = at
    while start > first and _EMAIL_NAME.match(text, start - 1):
        start -= 1
    return start


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and position; per kind, matches never overlap."""
    spans: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        host = _EMAIL_HOST.match(text, at)
        start = _name_start(text, at, end) if host else at
        if start < at:
            end = host.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19 and passes_check_digit(digits):
                spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def stretches(text: str) -> list[tuple[int, int]]:
    """Where digits or addresses stand that may hold personal data."""
    found = []
    at, end = text.find("@"), 0
    while at >= 0:
        host = _ADDRESS_END.match(text, at)
        start = _name_start(text, at, max(end, at - LONGEST_ADDRESS_NAME)) if host else at
        if start < at:
            end = host.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    found += [m.span() for m in _STRETCH.finditer(text) if m.end() - m.start() >= FEWEST_DIGITS]
    return found


def left_over(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """The parts of stretches outside the known spans that are large enough to hold a span."""
    edges = sorted([(start, end, True) for _, start, end in known] + [(start, end, False) for start, end in stretches(text)],
                   key=lambda e: (e[0], not e[2]))
    out: list[tuple[int, int]] = []
    free, taken = 0, 0  # ends of the stretches and of the known spans so far
    for start, end, is_known in [*edges, (len(text), len(text), True)]:
        # What the stretches before hold up to here, behind the last known span.
        if is_known or start >= free:
            if min(free, start) > taken:
                out.append((taken, min(free, start)))
            taken = max(taken, end if is_known else start)
        free = max(free, end if not is_known else 0)
    return [(a, b) for a, b in out if "@" in text[a:b] or len(_digits(text[a:b])) >= FEWEST_DIGITS]


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a whole span looks like, and whether it cuts a word or number."""
    span = text[start:end]
    before, after = text[start - 1:start], text[end:end + 1]
    out = ["any"]
    if before.isalnum() or after.isalnum() or before in ("+", "@"):
        out.append("cut")
    if "@" in span:
        return [*out, "address", "dotted host" if "." in span.split("@")[1] else "plain host"]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    separators = "".join(sorted(set(span) - set("0123456789")))
    out += [f"digits {len(digits)}", f"separators {separators}", f"groups {min(len(groups), 6)}",
            f"sizes {' '.join(str(len(g)) for g in groups[:6])}"]
    if 13 <= len(digits) <= 19:
        out.append("card length")
        if passes_check_digit(digits):
            out.append("check digit")
    if separators == "." and len(groups) == 4:
        out.append("octets" if all(map(_is_octet, groups)) else "four numbers")
    if span[0] in "+(":
        out.append("opened")
    return out


@dataclass
class Lattice:
    """All candidate spans of one stretch: (first atom, end atom, kind, features), grouped by end."""

    positions: list[int]
    ending: list[list[tuple[int, str, list[str]]]]


def lattice(text: str, start: int, end: int) -> Lattice:
    positions = [start + m.start() for m in _ATOM.finditer(text[start:end])] + [end]
    ending: list[list[tuple[int, str, list[str]]]] = [[] for _ in positions]
    for i, a in enumerate(positions[:-1]):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        digits, address = 0, False
        for j in range(i + 1, min(i + LONGEST_SPAN, len(positions) - 1) + 1):
            last = text[positions[j - 1]:positions[j]]
            digits += len(last) if last[0] in "0123456789" else 0
            address = address or last == "@"
            if digits > MOST_DIGITS and not address:
                break
            if last[0].isalnum() and (address or digits >= FEWEST_DIGITS):
                found = span_features(text, a, positions[j])
                ending[j] += [(i, kind, found) for kind in (KINDS[:1] if address else KINDS[1:])]
    return Lattice(positions, ending)


class SpanField:
    """A semi-Markov random field: weights of (kind, feature) and of (kind before, kind)."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def score(self, kind: str, found: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in found)

    def move(self, before: str, kind: str) -> float:
        return self.weights.get((f"after {before}", kind), 0.0)

    def spans(self, text: str, start: int, end: int) -> list[Span]:
        """The best way to divide a stretch into spans of personal data and single other atoms."""
        if not self.weights:
            return []
        table = lattice(text, start, end)
        best: list[dict[str, tuple[float, tuple | None]]] = [{"": (0.0, None)}]
        for j in range(1, len(table.positions)):
            # An atom outside any span scores nothing and ends what came before.
            score, way = max(best[j - 1].values(), key=lambda x: x[0])
            ends = {"": (score, way)}
            for i, kind, found in table.ending[j]:
                score, way = max(((s + self.move(before, kind), w) for before, (s, w) in best[i].items()), key=lambda x: x[0])
                score += self.score(kind, found)
                if kind not in ends or score > ends[kind][0]:
                    ends[kind] = (score, ((kind, table.positions[i], table.positions[j]), way))
            best.append(ends)
        way, out = max(best[-1].values(), key=lambda x: x[0])[1], []
        while way:
            out.append(way[0])
            way = way[1]
        return out[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _add_gradient(field: SpanField, table: Lattice, truth: list[Span], times: int,
                  gradient: dict[tuple[str, str], float]) -> None:
    """Adds observed minus expected feature counts of a stretch seen so many times, by the forward-backward sums over spans."""
    n = len(table.positions) - 1
    edges = [(i, j, kind, found, field.score(kind, found)) for j in range(n + 1) for i, kind, found in table.ending[j]]
    ending: list[list] = [[] for _ in range(n + 1)]
    starting: list[list] = [[] for _ in range(n + 1)]
    for edge in edges:
        ending[edge[1]].append(edge)
        starting[edge[0]].append(edge)
    forward: list[dict[str, float]] = [{"": 0.0}]
    for j in range(1, n + 1):
        sums = {"": [_log_sum(list(forward[j - 1].values()))]}
        for i, _, kind, _, score in ending[j]:
            sums.setdefault(kind, []).append(score + _log_sum([v + field.move(b, kind) for b, v in forward[i].items()]))
        forward.append({kind: _log_sum(v) for kind, v in sums.items()})
    backward: list[dict[str, float]] = [{} for _ in range(n)] + [dict.fromkeys(forward[n], 0.0)]
    for i in range(n - 1, -1, -1):
        for before in forward[i]:
            backward[i][before] = _log_sum([backward[i + 1][""]] + [
                field.move(before, kind) + score + backward[j][kind] for _, j, kind, _, score in starting[i]])
    whole = _log_sum(list(forward[n].values()))
    true_edges = {(start, end, kind) for kind, start, end in truth}
    true_before = {b[1:]: a[0] if a[2] == b[1] else "" for a, b in pairwise([("", -1, -1), *sorted(truth, key=lambda s: s[1])])}
    for i, j, kind, found, score in edges:
        is_true = (table.positions[i], table.positions[j], kind) in true_edges
        chance = 0.0
        for before, value in forward[i].items():
            part = math.exp(value + field.move(before, kind) + score + backward[j][kind] - whole)
            chance += part
            seen = is_true and true_before[table.positions[i], table.positions[j]] == before
            key = (f"after {before}", kind)
            gradient[key] = gradient.get(key, 0.0) + times * (seen - part)
        for f in found:
            gradient[kind, f] = gradient.get((kind, f), 0.0) + times * (is_true - chance)


def fit_field(examples: list[tuple[str, list[Span]]]) -> SpanField:
    """Maximum-likelihood weights from texts whose spans are all known."""
    shapes: dict[str, list] = {}  # numbers of the same form have the same features and count as one
    for text, truth in examples:
        table = lattice(text, 0, len(text))
        shapes.setdefault(repr((table, truth)), [table, truth, 0])[2] += 1
    field, steps = SpanField(), {}
    if not any(truth for _, truth in examples):
        return field
    for _ in range(FIT_STEPS):
        gradient: dict[tuple[str, str], float] = {}
        for table, truth, times in shapes.values():
            _add_gradient(field, table, truth, times, gradient)
        for key, g in gradient.items():
            g = g / len(examples) - PENALTY * field.weights.get(key, 0.0)
            steps[key] = steps.get(key, 0.0) + g * g
            field.weights[key] = field.weights.get(key, 0.0) + LEARNING_RATE * g / (math.sqrt(steps[key]) + 1e-8)
    return field


def other_numbers(rng: random.Random) -> list[str]:
    """Common forms of numbers that are not personal data: dates, times, amounts, measures, versions, book numbers."""
    n = rng.randrange
    year, month, day = n(1900, 2100), n(1, 13), n(1, 29)
    clock = f"{n(24):02}:{n(60):02}:{n(60):02}"
    return [f"{year}-{month:02}-{day:02} {clock}", f"{day:02}.{month:02}.{year}", f"{day:02}/{month:02}/{year} - {n(1, 29):02}/{month:02}/{year}",
            f"{year}{month:02}{day:02}", f"{year}-{year + n(1, 9)} {n(1000, 3000)}", f"{n(1, 999)} {n(1000):03} {n(1000):03}",
            f"{n(1, 999)}.{n(1000):03}.{n(1000):03}", f"{n(10)}.{n(10**6, 10**9)}", f"{n(300, 400)}.{n(300, 900)}.{n(300, 900)}.{n(10)}",
            f"978-{n(10)}-{n(100, 999)}-{n(10000, 99999)}-{n(10)}", f"{n(10**6, 10**8)}", f"{n(10**19, 10**24)}",
            " ".join(str(n(1, 99)) for _ in range(n(5, 12)))]


def training_examples(found: list[tuple[str, str]]) -> list[tuple[str, list[Span]]]:
    """Matched pieces (kind, text) as they are, altered, and several in a row, beside other numbers."""
    rng = random.Random(7)
    redrawn = lambda text: _DIGIT.sub(lambda m: str(rng.randrange(10)), text)
    pieces = list(found)
    for kind, text in found:
        if kind == "card":
            pieces += [(kind, redrawn(text)), (kind, " ".join(re.findall("....?", redrawn(_digits(text)))))]
        elif kind == "phone":
            local = re.sub(r"^\+[0-9]{1,3}[ .-]*", "", text)
            pieces += [(kind, redrawn(text))] + [(kind, local)] * (len(_digits(local)) >= FEWEST_DIGITS and not local.isdigit())
        elif kind == "email":
            pieces.append((kind, re.sub(r"@([^.]+)\..*", r"@\1", text)))
    examples = [(text, [(kind, 0, len(text))]) for kind, text in pieces]
    for (kind, text), (next_kind, next_text) in pairwise(rng.sample(pieces, len(pieces))):
        if "email" not in (kind, next_kind):
            start = len(text) + 1
            examples.append((f"{text} {next_text}", [(kind, 0, len(text)), (next_kind, start, start + len(next_text))]))
    return examples + [(text, []) for _ in range(max(len(found) // 4, 1)) for text in other_numbers(rng)]


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(0):
            text = text.as_py() or ""
            rows += [(kind, text[start:end]) for kind, start, end in pattern_spans(text) if end - start <= 100]
        columns = zip(*rows) if rows else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["kind", "piece"])


def learn_field(docs: DataFrame, text_col: str = "text", pieces_per_kind: int = TRAINING_PIECES) -> SpanField:
    """A field trained on at most ``pieces_per_kind`` different matches of each kind, chosen by a hash of their text."""
    ship_package(docs.sparkSession)
    pieces = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_matched, "kind string, piece string")
    order = Window.partitionBy("kind").orderBy(F.xxhash64("piece"), "piece")
    chosen = pieces.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= pieces_per_kind)
    return fit_field(training_examples([(r["kind"], r["piece"]) for r in chosen.orderBy("kind", "place").collect()]))


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """(pattern spans, all spans), both by kind and position."""
    known = pattern_spans(text)
    added = [span for a, b in left_over(text, known) for span in field.spans(text, a, b)]
    return known, sorted(known + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, field: SpanField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, pattern spans and all spans, as arrays of (kind, start, end)."""
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find_spans(text.as_py() or "", field) for text in batch.column(1)]
            as_rows = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in column] for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, spans_type) for c in as_rows or ([], [])]],
                                             ["id", "matched", "spans"])

    ship_package(docs.sparkSession)
    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(found, f"id bigint, matched {span}, spans {span}")
