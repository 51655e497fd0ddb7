"""Personal data in texts: e-mail and network addresses, payment cards and phone numbers.

Strict patterns with arithmetic checks find the plain cases. They fail where numbers stand
side by side ("+1 (555) 010-0199 4111111111111111" reads as one number), and on addresses
with accents or spelled-out signs. So

1. generators propose every span that might be one, overlapping ones included;
2. boosted trees score each proposal by its format and by what stands around it;
3. thresholds calibrated on documents kept out of training accept proposals, the best of
   overlapping ones first.

The trees learn from the strict matches of a sample of the corpus itself: proposals with
the same borders are right, others wrong. The sample also holds these matches rewritten in
the ways the patterns miss: side by side, without the country code, with spelled-out signs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from edgewise.llm.boosting import Trees, boost, threshold
from edgewise.llm.learning import labelled_sample

KINDS = ["email", "ip", "card", "phone"]
#: Documents with digits or @ that the trees learn from, and the most proposals taken from them.
SAMPLE_DOCUMENTS = 2000
SAMPLE_PROPOSALS = 60_000
#: Calibrated chance from which a proposal is accepted.
PRECISION = 0.95

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@(\[]")
_NUMBERS = re.compile(r"(?<![^\W_])[0-9][0-9 ().+-]*+")
_DIGITS = re.compile(r"[0-9]+")
_AT = re.compile(r"@|[(\[][aA][tT][)\]] ?")
_NAME = re.compile(r"[^\s@()\[\]<>,;:\"]{1,64}(?= ?\Z)")
_WRITTEN_DOMAIN = re.compile(r"(?:[^\W_]|-){1,63}(?:(?:\.| ?[(\[]dot[)\]] ?)(?:[^\W_]|-){1,63}){1,8}", re.I)
_MOST_GROUPS = 8

Span = tuple[int, int, int]  # start, number of the kind, end


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_address(parts: list[str]) -> bool:
    return len(parts) == 4 and all(p.isdigit() and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def strict_spans(text: str) -> list[Span]:
    """Matches of the strict patterns, by start."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(end, at + 1))
    for m in _ADDRESS.finditer(text):
        if _is_address(m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(len(d) for d in _DIGITS.findall(m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposals(text: str) -> Iterator[Span]:
    """Every span that might be personal data, overlapping ones included."""
    for sign in _AT.finditer(text):
        first = max(0, sign.start() - 65)
        name, domain = _NAME.search(text[first : sign.start()]), _WRITTEN_DOMAIN.match(text, sign.end())
        if name and domain and (sign.group() != "@" or text[sign.start() - 1] != " "):
            yield first + name.start(), 0, domain.end()
    for run in _NUMBERS.finditer(text):
        groups = [m.span() for m in _DIGITS.finditer(text, run.start(), run.end())]
        for i, (start, _) in enumerate(groups):
            opened = start - (start > 0 and text[start - 1] in "+(")
            digits = 0
            for j in range(i, min(i + _MOST_GROUPS, len(groups))):
                if j > i and groups[j][0] - groups[j - 1][1] > 2:
                    break
                digits += groups[j][1] - groups[j][0]
                if digits > 19:
                    break
                end = groups[j][1]
                if j == i + 3 and text.count(".", start, end) == 3 == end - start - digits:
                    yield start, 1, end
                if digits >= 13:
                    yield start, 2, end
                if 7 <= digits <= 15:
                    yield opened, 3, end


def _side(text: str, at: int) -> int:
    if not 0 <= at < len(text):
        return 0
    c = text[at]
    return 1 if c.isspace() else 2 if c.isdigit() else 3 if c.isalpha() else 4 if c in "+-.@" else 5


def _features(text: str, span: Span) -> list[float]:
    """Format of a span and its surroundings as numbers, equally many for every kind."""
    start, kind, end = span
    inside = text[start:end]
    groups = [len(d) for d in _DIGITS.findall(inside)]
    before, after = text[max(0, start - 24) : start], text[end : end + 24]
    last, following = before.split()[-1:], after.split()[:1]
    around = [
        _side(text, start - 1), _side(text, end),
        bool(last and last[0][-1].isdigit()), bool(following and following[0][:2].strip("+(").isdigit()), bool(last and last[0].startswith("+")),
        sum(c.isdigit() for c in before) / 24, sum(c.isdigit() for c in after) / 24,
    ]
    if kind == 0:
        sign = _AT.search(inside)
        name, domain = inside[: sign.start()].rstrip(" "), inside[sign.end() :]
        parts = re.split(r"\.| ?[(\[]dot[)\]] ?", domain, flags=re.I)
        form = [len(name), len(sign.group()), len(parts), len(parts[-1]), parts[-1].isalpha(), name[0].isalnum(), name.isascii(), len(domain), domain[-1].isalnum(), 0, 0, 0]
    else:
        digits = "".join(_DIGITS.findall(inside))
        form = [
            len(digits), len(groups), max(groups), min(groups), groups[0], groups[-1], inside[0] == "+", inside.count("("),
            inside.count(" "), inside.count("-"), inside.count("."), passes_luhn(digits) + 2 * _is_address(inside.split(".")),
        ]
    return [float(v) for v in form + around]


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[0] < end and start < span[2] for start, _, end in others)


def _rewritten(text: str, known: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """Matches of a text in forms that the strict patterns miss, with their true borders."""
    before, after = text[max(0, known[0][0] - 30) : known[0][0]], text[known[-1][2] : known[-1][2] + 30]
    several = known[:4]
    for order in (several, several[::-1], several[:1] * 2):
        line, spans = before, []
        for start, kind, end in order:
            line += " " * bool(spans)
            spans.append((len(line), kind, len(line) + end - start))
            line += text[start:end]
        yield line + after, spans
    for start, kind, end in several:
        found = text[start:end]
        other = []
        if kind == 0:
            other = [found.replace("@", " (at) ").replace(".", " (dot) "), found.replace("@", "[at]"), "é" + found]
        elif kind == 3:
            other = [re.sub(r"^\+[0-9]{1,3}[ .-]?(?=.*[0-9(])", "", found)]
        for new in other:
            left = text[max(0, start - 30) : start]
            yield left + new + text[end : end + 30], [(len(left), kind, len(left) + len(new))]


def _lessons(text: str) -> Iterator[tuple[int, int, list[float]]]:
    """Kind, label and features of proposals whose truth follows from the strict matches."""
    known = strict_spans(text)
    for practice, truth in [(text, known), *(_rewritten(text, known) if known else ())]:
        for span in proposals(practice):
            if span in truth:
                yield span[1], 1, _features(practice, span)
            elif _overlaps(span, truth) or not any(kind == span[1] for _, kind, _ in strict_spans(practice[span[0] : span[2]])):
                yield span[1], 0, _features(practice, span)


Model = dict[int, tuple[Trees, float]]


def train(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn from a bounded sample of ``docs``. Kinds without examples, or that never reach ``PRECISION``, add nothing."""
    signs = F.when(F.col(text_col).rlike("@|[0-9][0-9 ().-]{5}"), F.lit(1)).alias("signs")
    sample = labelled_sample(docs.select(id_col, text_col, signs), "signs", id_col, SAMPLE_DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held = zlib.crc32(text.encode()) % 3 == 0
                rows = [(kind, label, held, x) for kind, label, x in _lessons(text)]
                columns = list(zip(*rows)) or [()] * 4
                kinds = (pa.int32(), pa.int32(), pa.bool_(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["kind", "label", "held", "x"])

    lessons = sample.select(text_col).mapInArrow(run, "kind int, label int, held boolean, x array<double>").limit(SAMPLE_PROPOSALS).toArrow()
    kinds, labels, held = (lessons.column(c).to_numpy() for c in ("kind", "label", "held"))
    x = np.array(lessons.column("x").to_pylist(), float)
    model = {}
    for kind in range(len(KINDS)):
        fit, check = (kinds == kind) & ~held, (kinds == kind) & held
        if labels[fit].any() and labels[check].any():
            trees = boost(x[fit], labels[fit].astype(float))
            model[kind] = trees, threshold(trees(x[check]), labels[check], PRECISION)
    return model


def _added(text: str, known: list[Span], model: Model) -> list[Span]:
    spans = [s for s in proposals(text) if s[1] in model and not _overlaps(s, known)]
    if not spans:
        return []
    x = np.array([_features(text, s) for s in spans])
    chosen: list[tuple[float, Span]] = []
    for kind, (trees, least) in model.items():
        rows = [i for i, s in enumerate(spans) if s[1] == kind]
        if rows:
            chosen += [(float(score - least), spans[i]) for i, score in zip(rows, trees(x[rows])) if score >= least]
    taken: list[Span] = []
    for _, span in sorted(chosen, key=lambda c: (-c[0], c[1])):
        if not _overlaps(span, taken):
            taken.append(span)
    return taken


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, strict, spans)`` for every row: the matches of the strict patterns, and those with what the model adds.

    Spans are sorted by start and then kind, count code points, and end exclusively. Null and
    empty texts have none.
    """

    def spans(rows: list[list[Span]]) -> pa.Array:
        offsets = np.append(0, np.cumsum([len(r) for r in rows]))
        flat = [s for r in rows for s in r]
        fields = [pa.array([KINDS[s[1]] for s in flat], pa.string()), *(pa.array([s[i] for s in flat], pa.int32()) for i in (0, 2))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["kind", "start", "end"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, everything = [], []
            for value in batch.column(1):
                text = value.as_py()
                known = strict_spans(text) if text and _SIGNS.search(text) else []
                strict.append(known)
                everything.append(sorted(known + _added(text, known, model)) if text and _SIGNS.search(text) else known)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans(strict), spans(everything)], [id_col, "strict", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, strict {_SPANS}, spans {_SPANS}")


def redacted(text: Column, spans: Column) -> Column:
    """A text with every span replaced by its kind in brackets; of overlapping spans the first one counts."""

    @F.pandas_udf(StringType())
    def cut(texts, found):
        def one(text, spans):
            if text is None or spans is None:
                return text
            out, at = [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                if span["start"] >= at:
                    out += [text[at : span["start"]], f"[{span['kind']}]"]
                at = max(at, span["end"])
            return "".join(out) + text[at:]

        return texts.combine(found, one)

    return cut(text, spans)
