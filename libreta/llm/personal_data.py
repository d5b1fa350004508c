"""Personal data in texts: exact patterns, and a semi-Markov conditional random field.

Two layers find spans of four kinds (email, ip, card, phone):

* Patterns. They are exact and always stay: emails, IPv4 addresses with parts up to 255,
  card numbers of 12 to 19 digits that pass the Luhn test, and international phone numbers
  of 9 to 15 digits.
* A semi-Markov conditional random field adds spans that the patterns miss, such as a
  phone number without its plus sign or an address written with brackets. It scores whole
  segments of a few tokens by features of the entire segment (its shape, digits, length,
  separators and the words around it), and a dynamic program over segments of at most
  ``MOST_TOKENS`` tokens chooses boundaries and kinds together. Only stretches of text that
  hold a digit or an at sign are decoded, so the work follows the candidates, not the text.

The field is trained in numpy on a bounded sample of texts. The patterns label it; half of
the labelled spans are written in another way first (other separators, no plus sign,
spelled-out at signs), so that the model learns shapes beyond the patterns' own.

Positions are code points, the end exclusive. Null and empty texts have no spans. Output
columns replace columns of the same name; other columns and all rows stay.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.llm.batches import bound_arrow_batches

KINDS = ("email", "ip", "card", "phone")

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: The look-behind and the possessive runs change no match; they keep long numbers linear.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Leftmost matches: each begins with the run of name characters before an at sign."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL:
            begin -= 1
        match = EMAIL.match(text, begin) if begin < at else None
        if match:
            found.append(("email", begin, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    return found


def pattern_spans(text: str) -> list[Span]:
    """The spans of the exact patterns, by start and then kind."""
    found = _emails(text)
    for match in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# --- the semi-Markov field -------------------------------------------------------------

MOST_TOKENS = 12
CONTEXT_TOKENS = 3
CONTEXT_CHARS = 60
FEATURE_BITS = 14
LABELS = ("", *KINDS)
_TOKEN = re.compile(r"[A-Za-z\x80-\U0010ffff]+|[0-9]+|[^\sA-Za-z0-9\x80-\U0010ffff]")

def _tokens(text: str) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), m[0]) for m in _TOKEN.finditer(text)]


def _shape(token: str) -> str:
    if token[0].isdigit():
        return f"9{min(len(token), 5)}" if len(token) < 12 else "9+"
    return "a" if token[0].isalpha() or ord(token[0]) > 127 else token


@functools.lru_cache(maxsize=1 << 16)
def _bucket(feature: str) -> int:
    value = 2166136261
    for byte in feature.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % ((1 << FEATURE_BITS) - 1) + 1


def segment_features(tokens: list[tuple[int, int, str]], first: int, last: int,
                     text: str) -> list[int]:
    """Features of the whole segment of tokens ``first`` to ``last`` (exclusive)."""
    inside = tokens[first:last]
    raw = text[inside[0][0]:inside[-1][1]]
    shapes = [_shape(t[2]) for t in inside]
    digits = sum(map(str.isdigit, raw))
    before = tokens[first - 1] if first else None
    after = tokens[last] if last < len(tokens) else None
    names = [
        "shape=" + "".join(shapes), f"digits={min(digits, 20)}",
        f"groups={sum(s[0] == '9' for s in shapes)},{len(shapes)}",
        "marks=" + "".join(sorted({s for s in shapes if s[0] not in "9a"})),
        f"at={shapes.count('@')},{raw.count('.')},{shapes[-1]}",
        f"blank={min(raw.count(' '), 4)}", "ends=" + shapes[0] + shapes[-1],
        "left=" + (_shape(before[2]) + " " * (before[1] < inside[0][0]) if before else "^"),
        "right=" + (" " * (after[0] > inside[-1][1]) + _shape(after[2]) if after else "$"),
    ]
    if 12 <= digits <= 19:
        names.append(f"luhn={_luhn(''.join(c for c in raw if '0' <= c <= '9'))}")
    return [_bucket(name) for name in names]


def candidates(tokens: list[tuple[int, int, str]], text: str) -> dict[tuple[int, int], list[int]]:
    """Features of each segment that may be personal data: it has an at sign or four digits."""
    out = {}
    for first in range(len(tokens)):
        digits, at = 0, False
        for last in range(first + 1, min(first + MOST_TOKENS, len(tokens)) + 1):
            begin, _, token = tokens[last - 1]
            if last - 1 > first and text[begin - 1] == "\n":
                break
            digits += len(token) if "0" <= token[0] <= "9" else 0
            at |= token == "@"
            if at or digits >= 4:
                out[first, last] = segment_features(tokens, first, last, text)
    return out


@dataclass
class SegmentField:
    """A weight for each segment feature and kind, and for each kind after another."""

    weights: np.ndarray
    steps: np.ndarray

    def scores(self, segments: dict[tuple[int, int], list[int]]) -> dict[tuple[int, int], np.ndarray]:
        """Scores of the kinds for each segment that may be one; plain text scores 0."""
        return {place: self.weights[features].sum(0) for place, features in segments.items()}

    def best(self, text: str) -> list[Span]:
        """The segmentation with the largest score, without its plain segments."""
        tokens = _tokens(text)
        if not tokens:
            return []
        scores = self.scores(candidates(tokens, text))
        ending: dict[int, list[tuple[int, np.ndarray]]] = {}
        for (first, last), value in scores.items():
            ending.setdefault(last, []).append((first, value))
        size = len(LABELS)
        total = np.full((len(tokens) + 1, size), -np.inf)
        total[0, 0] = 0.0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for last in range(1, len(tokens) + 1):
            plain = total[last - 1] + self.steps[:, 0]
            back[last, 0] = (last - 1, int(plain.argmax()))
            total[last, 0] = plain.max()
            for first, value in ending.get(last, ()):
                ways = total[first][:, None] + self.steps[:, 1:]
                froms, gains = ways.argmax(0), ways.max(0) + value[1:]
                for k in np.flatnonzero(gains > total[last, 1:]):
                    total[last, k + 1] = gains[k]
                    back[last, int(k) + 1] = (first, int(froms[k]))
        at, label, found = len(tokens), int(total[-1].argmax()), []
        while at:
            first, before = back[at, label]
            if label:
                found.append((LABELS[label], tokens[first][0], tokens[at - 1][1]))
            at, label = first, before
        return found[::-1]

    def slope(self, text: str, truth: list[Span], tokens: list,
              segments: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Gradient of the negative log-likelihood, by the forward-backward recursions.

        Returns the touched features, their slopes, the slopes of the steps, and the loss.
        """
        scores = self.scores(segments)
        n, size = len(tokens), len(LABELS)
        forward, backward = (np.full((n + 1, size), -np.inf) for _ in range(2))
        forward[0, 0] = 0.0
        backward[n] = 0.0
        by_last, by_first = {}, {}
        for (first, last), value in scores.items():
            by_last.setdefault(last, []).append((first, value))
            by_first.setdefault(first, []).append((last, value))
        for last in range(1, n + 1):
            forward[last, 0] = np.logaddexp.reduce(forward[last - 1] + self.steps[:, 0])
            for first, value in by_last.get(last, ()):
                gain = np.logaddexp.reduce(forward[first][:, None] + self.steps[:, 1:], axis=0) + value[1:]
                forward[last, 1:] = np.logaddexp(forward[last, 1:], gain)
        for first in range(n - 1, -1, -1):
            backward[first] = self.steps[:, 0] + backward[first + 1, 0]
            for last, value in by_first.get(first, ()):
                gain = np.logaddexp.reduce(self.steps[:, 1:] + (value[1:] + backward[last, 1:]), axis=1)
                backward[first] = np.logaddexp(backward[first], gain)
        whole = np.logaddexp.reduce(forward[n])
        steps = np.zeros_like(self.steps)
        for at in range(n):
            steps[:, 0] += np.exp(forward[at] + self.steps[:, 0] + backward[at + 1, 0] - whole)
        rows, slopes = [], []
        if scores:
            first, last = np.array(list(scores)).T
            value = np.array(list(scores.values()))[:, 1:] + backward[last, 1:] - whole
            ways = np.exp(forward[first][:, :, None] + self.steps[:, 1:] + value[:, None])
            steps[:, 1:] += ways.sum(0)
            rows = [f for features in segments.values() for f in features]
            expected = np.pad(ways.sum(1), ((0, 0), (1, 0)))
            slopes = list(np.repeat(expected, [len(x) for x in segments.values()], axis=0))
        starts, ends = {t[0]: k for k, t in enumerate(tokens)}, {t[1]: k + 1 for k, t in enumerate(tokens)}
        at, before, score = 0, 0, 0.0
        for kind, begin, end in [*truth, ("", len(text), len(text))]:
            first = starts.get(begin, n)
            while at < first:
                steps[before, 0] -= 1
                score += self.steps[before, 0]
                at, before = at + 1, 0
            if kind and (first, ends.get(end)) in scores:
                k = LABELS.index(kind)
                steps[before, k] -= 1
                score += self.steps[before, k] + scores[first, ends[end]][k]
                rows += segments[first, ends[end]]
                slopes += [-np.eye(size)[k]] * len(segments[first, ends[end]])
                at, before = ends[end], k
        touched, place = np.unique(np.array(rows, np.int64), return_inverse=True)
        weights = np.zeros((len(touched), size))
        np.add.at(weights, place, np.array(slopes).reshape(-1, size))
        return touched, weights, steps, float(whole - score)


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """The parts of a text that may hold personal data, with a few words around each."""
    pieces = list(_digit_pieces(text))
    for k, (start, end) in enumerate(pieces):
        least = max(pieces[k - 1][1] if k else 0, start - CONTEXT_CHARS)
        most = min(pieces[k + 1][0] if k + 1 < len(pieces) else len(text), end + CONTEXT_CHARS)
        left, right = start, end
        for _ in range(CONTEXT_TOKENS):
            left = max(text.rfind(" ", least, max(left - 1, least)) + 1, least)
            step = text.find(" ", right + 1, most)
            right = step if step > 0 else most
        yield left, text[left:right]


_HOT = re.compile("[0-9@]")
_BLANK = re.compile(r"\s")


def _digit_pieces(text: str) -> Iterator[tuple[int, int]]:
    """Maximal runs of neighbouring blank-separated pieces that hold a digit or an at sign."""
    hot, start, end = _HOT.search(text), -1, -1
    while hot:
        at = hot.start()
        left = at
        while left > max(end, 0) and not text[left - 1].isspace():
            left -= 1
        stop = _BLANK.search(text, at)
        right = stop.start() if stop else len(text)
        if start >= 0 and left <= end + 1:
            end = right
        else:
            if start >= 0:
                yield start, end
            start, end = left, right
        hot = _HOT.search(text, right)
    if start >= 0:
        yield start, end


def _rewritten(text: str, spans: list[Span], rng: random.Random) -> tuple[str, list[Span]]:
    """The text with half of its spans written in another way, and the spans there."""
    out, at, moved = [], 0, []
    size = 0
    for kind, begin, end in spans:
        raw = text[begin:end]
        if rng.random() < 0.5:
            if kind == "phone":
                raw = raw.lstrip("+") if rng.random() < 0.5 else re.sub("[ ().-]+", rng.choice(" .-"), raw)
            elif kind == "email":
                raw = raw.replace("@", rng.choice((" @ ", "(@)", "[@]")))
            elif kind == "card":
                digits = re.sub("[^0-9]", "", raw)
                raw = rng.choice(".- ").join(digits[k:k + 4] for k in range(0, len(digits), 4))
            else:
                raw = raw.replace(".", rng.choice((" . ", "[.]")))
        out += [text[at:begin], raw]
        size += begin - at
        moved.append((kind, size, size + len(raw)))
        size, at = size + len(raw), end
    return "".join(out) + text[at:], moved


def train(texts: list[str], epochs: int = 3, rate: float = 0.2, seed: int = 3) -> SegmentField:
    """Fit the field by Adagrad on the stretches of a sample of texts."""
    rng = random.Random(seed)
    field = SegmentField(np.zeros((1 << FEATURE_BITS, len(LABELS))),
                         np.zeros((len(LABELS), len(LABELS))))
    field.steps[:, 1:] = -2.0
    cases = []
    for text in texts:
        for _, part in stretches(text):
            spans = _disjoint(pattern_spans(part))
            part, spans = _rewritten(part, spans, rng)
            tokens = _tokens(part)
            cases.append((part, spans, tokens, candidates(tokens, part)))
    squares, step_squares = np.full_like(field.weights, 1e-2), np.full_like(field.steps, 1e-2)
    for _ in range(epochs):
        rng.shuffle(cases)
        for case in cases:
            touched, slope, steps, _ = field.slope(*case)
            squares[touched] += slope ** 2
            field.weights[touched] -= rate * slope / np.sqrt(squares[touched])
            step_squares += steps ** 2
            field.steps -= rate * steps / np.sqrt(step_squares)
    return field


def _disjoint(spans: list[Span]) -> list[Span]:
    """Of spans that overlap, the longest one."""
    kept: list[Span] = []
    for span in sorted(spans, key=lambda s: (s[1] - s[2], s[1])):
        if all(span[2] <= other[1] or span[1] >= other[2] for other in kept):
            kept.append(span)
    return sorted(kept, key=lambda s: s[1])


def fit(documents: DataFrame, texts: int = 1000, parts: int = 1200, text: str = "text") -> SegmentField:
    """Train on stretches of at most ``texts`` documents, at most ``parts`` stretches.

    Both are chosen by a hash, so the same table gives the same model.
    """
    bound_arrow_batches(documents.sparkSession)

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[part for _, part in stretches(x.as_py() or "")] for x in batch],
                           pa.list_(pa.string()))

    rows = documents.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    keys = (rows.where(F.col("text").rlike("[0-9@]")).select("key")
            .orderBy(F.xxhash64("key"), "key").limit(texts).distinct())
    sample = (rows.join(F.broadcast(keys), "key").select(F.explode(cut("text")).alias("part"))
              .orderBy(F.xxhash64("part"), "part").limit(parts))
    return train([row.part for row in sample.collect()])


def find_spans(text: str, model: SegmentField) -> list[tuple[str, int, int, bool]]:
    """All spans by start and kind; the last value tells the exact patterns' spans."""
    sure = pattern_spans(text)
    found = [(*span, True) for span in sure]
    for begin, part in stretches(text):
        for kind, first, last in model.best(part):
            first, last = first + begin, last + begin
            if all(last <= s[1] or first >= s[2] for s in sure):
                found.append((kind, first, last, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def detect(df: DataFrame, model: SegmentField, text: str = "text", out: str = "spans") -> DataFrame:
    """Add all spans of each whole text: kind, start, end, and whether a pattern found it."""
    bound_arrow_batches(df.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("exact", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,exact:boolean>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "exact"), s))
                             for s in find_spans(x.as_py() or "", model)] for x in batch], kind)

    return df.withColumn(out, spans(F.col(text)))


def redact(df: DataFrame, model: SegmentField, text: str = "text") -> DataFrame:
    """Replace each span by its kind in square brackets; null texts stay null."""
    bound_arrow_batches(df.sparkSession)

    def cleaned(value: str) -> str:
        out, at = [], 0
        for kind, begin, end in _disjoint([s[:3] for s in find_spans(value, model)]):
            out += [value[at:begin], f"[{kind.upper()}]"]
            at = end
        return "".join(out) + value[at:]

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([cleaned(x.as_py()) if x.is_valid else None for x in batch], pa.string())

    return df.withColumn(text, texts(F.col(text)))
