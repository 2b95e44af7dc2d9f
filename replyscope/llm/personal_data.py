"""Personal data in texts: fixed patterns first, then a semi-Markov random field for the rest.

The patterns find well-formed addresses and numbers. What they miss (a phone number run
together with a card number, an address spelled out, credentials) is found by scoring whole
candidate spans: a dynamic program picks the best way to cut the text around a digit or an @
into entities of bounded length and other words, choosing boundaries and kinds together. The
field's weights are learned here, from sentences that this module makes up.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.words import text_slices
from replyscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]

LOCAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A candidate span has at most so many tokens and characters, and a digit, an @ or a spelled-out @ in it.
MOST_TOKENS = 14
MOST_CHARACTERS = 90
# Tokens whose candidate spans are held at once.
LOT_TOKENS = 1024
TRIGGER = re.compile(r"[0-9@]|[\[(]\s?at\s?[\])]", re.IGNORECASE)
TRIGGER_TOKEN = re.compile(r"[0-9@]|\bat\b", re.IGNORECASE)
# What ties a span to the text before it: part of a longer word or address, or a country code.
TIED = re.compile(r"[A-Za-z0-9][._%+-]?\Z|\+[0-9]{1,3}[ .-]?\Z|\+\Z")
TOKEN = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")
CUE = re.compile(r"(?:password|passwd|pwd|secret|token|api[_ -]?key|key|auth)[\"']?\s*[:=]\s*[\"']?\Z", re.IGNORECASE)
SPELLED_ADDRESS = re.compile(
    r"[A-Za-z0-9._-]+\s?[\[(]\s?at\s?[\])]\s?[A-Za-z0-9-]+(?:\s?[\[(]\s?dot\s?[\])]\s?[A-Za-z0-9-]+)+", re.IGNORECASE
)
GROUPED_PHONE = re.compile(r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}")
FEATURES = 13
SENTENCES = 250
PASSES = 8


def luhn(digits: str) -> bool:
    """Whether a number passes the check-digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """Well-formed personal data as ``(start, kind, end)``, leftmost and without overlap within each kind."""
    found = []
    seen, at = 0, text.find("@")
    while at >= 0:
        # Every local part ends at an @, so each @ is looked at once.
        before = text[seen:at]
        start = seen + len(before.rstrip(LOCAL_CHARACTERS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        seen = domain.end() if domain else at + 1
        if domain:
            found.append((start, "email", seen))
        at = text.find("@", seen)
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), "ip", m.end()))
    for m in DIGIT_RUN.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), "card", m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def span_features(text: str, start: int, end: int) -> list[float]:
    """What a whole candidate span looks like; the same list for every kind."""
    span, digits = text[start:end], _digits(text[start:end])
    single = span.isalnum()
    letters = len(span) - len(digits)
    after = text[end : end + 1]
    open_end = after.isalnum() or (after in ("-", ".", "@") and text[end + 1 : end + 2].isalnum())
    open_start = TIED.search(text[max(0, start - 6) : start]) is not None
    cued = single and bool(CUE.search(text, max(0, start - 24), start))
    return [
        1.0,
        float(open_end),
        float(open_start),
        float("@" in span and DOMAIN.fullmatch(span, span.index("@") + 1) is not None and span[0].isalnum()),
        float(SPELLED_ADDRESS.fullmatch(span) is not None),
        float(ADDRESS.fullmatch(span) is not None and all(int(p[:4]) <= 255 for p in span.split("."))),
        float(GROUPED_PHONE.fullmatch(span) is not None),
        float(letters == span.count(" ") + span.count("-") and 14 <= len(digits) <= 19 and luhn(digits)),
        float(single and letters >= 4 and len(digits) >= 4 and len(span) >= 16),
        float(single and span.isupper() and len(span) >= 16),
        float(cued and len(span) >= 6),
        float(single and len(span) < 16),
        len(span) / MOST_CHARACTERS,
    ]


class Candidates:
    """All spans that may be entities and end in a stretch of text, by their last token.

    They may begin in the ``earlier`` tokens, which come right before the stretch.
    """

    def __init__(self, text: str, start: int, end: int, earlier: Sequence[tuple[int, int]] = ()):
        self.earlier = len(earlier)
        self.tokens = [*earlier, *(m.span() for m in TOKEN.finditer(text, start, end))]
        self.spans, features = [], []
        for last in range(self.earlier, len(self.tokens)):
            stop = self.tokens[last][1]
            trigger = False
            for first in range(last, max(-1, last - MOST_TOKENS), -1):
                begin, finish = self.tokens[first]
                if stop - begin > MOST_CHARACTERS:
                    break
                trigger = trigger or TRIGGER_TOKEN.search(text, begin, finish) is not None
                if trigger and text[stop - 1].isalnum():
                    self.spans.append((first, last))
                    features.append(span_features(text, begin, stop))
        self.features = np.array(features) if features else np.zeros((0, FEATURES))


class Cut:
    """The best way to cut tokens into entities and other words, found while they are read.

    Only the end that later tokens can still change is kept, however long the text is.
    """

    def __init__(self) -> None:
        self.tokens: list[tuple[int, int]] = []
        # For the place after each token: the best score up to there, and the length and kind of an entity ending there.
        self.total: list[float] = [0.0]
        self.choice: list[tuple[int, str] | None] = [None]

    def read(self, c: Candidates, scores: np.ndarray) -> None:
        """Go on with the new tokens of ``c``, whose spans have these scores for each kind."""
        kinds = scores.argmax(axis=1) if len(scores) else []
        ending: list[list[tuple[int, float, str]]] = [[] for _ in c.tokens]
        for i, (first, last) in enumerate(c.spans):
            if scores[i, kinds[i]] > 0:
                ending[last].append((last + 1 - first, scores[i, kinds[i]], KINDS[kinds[i]]))
        for last in range(c.earlier, len(c.tokens)):
            self.tokens.append(c.tokens[last])
            self.total.append(self.total[-1])
            self.choice.append(None)
            for length, score, kind in ending[last]:
                value = self.total[-1 - length] + score
                if value > self.total[-1]:
                    self.total[-1], self.choice[-1] = value, (length, kind)

    def _before(self, place: int) -> int:
        return place - (self.choice[place][0] if self.choice[place] else 1)

    def settled(self) -> int:
        """A place that the best cut passes whatever tokens follow, as late as can be told."""
        end = len(self.tokens)
        # What follows goes on from one of these places; their best cuts meet further up.
        places = set(range(max(0, end + 1 - MOST_TOKENS), end + 1))
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(self._before(last))
        return places.pop()

    def take(self, place: int) -> list[tuple[int, str, int]]:
        """Let go of the tokens before ``place`` and return their entities as ``(start, kind, end)``."""
        out, at = [], place
        while at:
            first = self._before(at)
            if self.choice[at]:
                out.append((self.tokens[first][0], self.choice[at][1], self.tokens[at - 1][1]))
            at = first
        del self.tokens[:place], self.total[:place], self.choice[:place]
        return out[::-1]


class SpanField:
    """Weights of span features for each kind; a token outside all entities scores zero."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, len(KINDS)))

    def best(self, c: Candidates) -> list[tuple[int, str, int]]:
        """The highest-scoring set of non-overlapping entities, as ``(start, kind, end)``."""
        cut = Cut()
        cut.read(c, c.features @ self.weights)
        return cut.take(len(cut.tokens))

    def entities(self, text: str, start: int, end: int) -> Iterator[tuple[int, str, int]]:
        """The same for a stretch of text of any length, whose candidates are looked at in lots."""
        cut = Cut()
        for lot in batched(TOKEN.finditer(text, start, end), LOT_TOKENS):
            c = Candidates(text, lot[0].start(), lot[-1].end(), cut.tokens[1 - MOST_TOKENS :])
            cut.read(c, c.features @ self.weights)
            yield from cut.take(cut.settled())
        yield from cut.take(len(cut.tokens))

    def chances(self, c: Candidates) -> np.ndarray:
        """Probability of each candidate span with each kind, over all ways to cut the tokens."""
        scores = c.features @ self.weights
        both = np.logaddexp.reduce(scores, axis=1)
        n = len(c.tokens)
        forward, backward = np.zeros(n + 1), np.zeros(n + 1)
        by_last: list[list[int]] = [[] for _ in range(n)]
        by_first: list[list[int]] = [[] for _ in range(n)]
        for i, (first, last) in enumerate(c.spans):
            by_last[last].append(i)
            by_first[first].append(i)
        for t in range(n):
            forward[t + 1] = np.logaddexp.reduce([forward[t], *(forward[c.spans[i][0]] + both[i] for i in by_last[t])])
        for t in range(n - 1, -1, -1):
            backward[t] = np.logaddexp.reduce([backward[t + 1], *(backward[c.spans[i][1] + 1] + both[i] for i in by_first[t])])
        ends = np.array(c.spans).reshape(-1, 2)
        return np.exp(forward[ends[:, 0], None] + scores + backward[ends[:, 1] + 1, None] - forward[n])


def made_up_sentence(rng: random.Random) -> tuple[str, set[tuple[int, str, int]]]:
    """A sentence of invented words with invented personal data and harmless numbers, and the data's spans."""
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    some = lambda alphabet, low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))

    def card() -> str:
        body = some(digits, 15, 15)
        number = next(body + d for d in digits if luhn(body + d))
        return number if rng.random() < 0.6 else rng.choice(" -").join(number[i : i + 4] for i in range(0, 16, 4))

    makers = {
        "email": [
            lambda: f"{some(letters, 3, 8)}.{some(digits, 1, 2)}@{some(letters, 3, 8)}.example.com",
            lambda: f"{some(letters, 3, 8)} [at] {some(letters, 3, 8)} [dot] com",
        ],
        "ip": [lambda: ".".join(str(rng.randrange(256)) for _ in range(4))],
        "card": [card],
        "phone": [
            lambda: f"+{rng.randint(1, 99)} ({some(digits, 3, 3)}) {some(digits, 3, 3)}-{some(digits, 4, 4)}",
            lambda: f"({some(digits, 3, 3)}) {some(digits, 3, 3)}-{some(digits, 4, 4)}",
        ],
        "secret": [lambda: "AK" + some(letters.upper() + digits, 18, 18), lambda: some("abcdef" + digits, 18, 40)],
    }
    harmless = [
        lambda: some(digits, 1, 8), lambda: f"{rng.randrange(9)}.{rng.randrange(20)}", lambda: f"20{some(digits, 2, 2)}-0{rng.randint(1, 9)}-11",
        lambda: f"{some(digits, 1, 3)},{some(digits, 3, 3)}.00", lambda: some(digits, 9, 13), lambda: f"{some(letters, 2, 5)}{some(digits, 1, 3)}",
        lambda: "@" + some(letters, 3, 8), lambda: f"{some(digits, 1, 2)}:{some(digits, 2, 2)}",
    ]
    text, spans = "", set()
    for _ in range(rng.randint(2, 5)):
        text += " ".join(some(letters, 2, 7) for _ in range(rng.randint(0, 2))) + " "
        if rng.random() < 0.4:
            text += rng.choice(harmless)()
        else:
            kind = rng.choice(KINDS)
            if kind == "secret":
                text += rng.choice(["", "password=", "token = \"", "key: "])
            value = rng.choice(makers[kind])()
            spans.add((len(text), kind, len(text) + len(value)))
            text += value
        text += rng.choice(["", "", ".", ",", "\""]) + " "
    return text, spans


def learn_spans(sentences: int = SENTENCES, passes: int = PASSES, seed: int = 1) -> SpanField:
    """Fit the field by gradient ascent on the likelihood of made-up sentences' true spans."""
    rng, examples = random.Random(seed), []
    for _ in range(sentences):
        text, spans = made_up_sentence(rng)
        c = Candidates(text, 0, len(text))
        truth = np.zeros((len(c.spans), len(KINDS)))
        for i, (first, last) in enumerate(c.spans):
            for k, kind in enumerate(KINDS):
                truth[i, k] = (c.tokens[first][0], kind, c.tokens[last][1]) in spans
        if len(c.spans):
            examples.append((c, truth))
    model = SpanField()
    past = np.full(model.weights.shape, 1e-3)
    for _ in range(passes):
        for c, truth in examples:
            gradient = c.features.T @ (truth - model.chances(c)) - 1e-3 * model.weights
            past += gradient**2
            model.weights += 0.5 * gradient / np.sqrt(past)
    return model


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that hold every possible candidate span."""
    start = end = -1
    for m in TRIGGER.finditer(text):
        if m.start() - MOST_CHARACTERS > end:
            if end >= 0:
                yield start, min(end, len(text))
            start = max(0, m.start() - MOST_CHARACTERS)
        end = m.end() + MOST_CHARACTERS
    if end >= 0:
        yield start, min(end, len(text))


def find_personal_data(text: str | None, model: SpanField) -> tuple[list, list]:
    """Pattern spans, and all spans: these and the field's that overlap none of them."""
    if not text or not TRIGGER.search(text):
        return [], []
    base = pattern_spans(text)
    extra, taken = [], sorted((start, end) for start, _, end in base)
    for start, end in _stretches(text):
        extra.extend(model.entities(text, start, end))
    free, i = [], 0
    for span in extra:
        while i < len(taken) and taken[i][1] <= span[0]:
            i += 1
        if i == len(taken) or taken[i][0] >= span[2]:
            free.append(span)
    return base, sorted(base + free, key=lambda s: (s[0], KINDS.index(s[1])))


def personal_data(docs: DataFrame, model: SpanField) -> DataFrame:
    """Personal data in every row's whole text: ``(doc_id, base, spans)``.

    Both are arrays of ``(start, kind, end)`` in code points, end exclusive, in the order of their
    start; ``spans`` holds ``base`` and what the field adds. Null and empty texts have none.
    Repeated rows and rows without an id are answered each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [find_personal_data(text, shared.value) for text in part.column("text").to_pylist()]
                columns = [
                    pa.array([[{"start": s, "kind": k, "end": e} for s, k, e in f[i]] for f in found], kind) for i in (0, 1)
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "base", "spans"])

    span = "array<struct<start: int, kind: string, end: int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, base {span}, spans {span}")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every stored document: counts by pattern, a digest of those spans, and all spans as text."""
    found = personal_data(read_table(spark, base, "documents"), learn_spans())

    def listed(column: str) -> F.Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed("base"), 256).alias("base_sha256")
    return found.select("doc_id", *map(number, BASE_KINDS), digest, listed("spans").alias("spans"))
