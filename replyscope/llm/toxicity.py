"""Toxicity of texts from a small convolutional network, trained here on all labelled texts.

Words and their first letters are hashed into an embedding table. Filters over one, two and
three neighbouring words slide along the text, each keeps its strongest response, and a
logistic layer reads those. The bar for calling a text toxic is set for each language, and
scores are shifted so that ``THRESHOLD`` is the bar in every language. The language is guessed
from the same hashed words.

Training runs in rounds. In each, every task improves the network on its own documents, lot by lot,
and the tasks' changes are averaged. The bars come from counts over all documents kept for them.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.languages import held_out
from replyscope.llm.words import BYTE_BASE, LOWER_ASCII, byte_class, find_words, span_hashes, text_slices
from replyscope.session import materialize
from replyscope.sources.tables import read_table

THRESHOLD = 0.3
# Labelled documents that a task holds at once.
TASK_DOCUMENTS = 8000
# Lots that are worth a task of their own: a network's changes take as much room as hundreds of texts.
TASK_LOTS = 2
# Most tasks that learn side by side. Each sends a network's changes, so their volume doesn't grow with the documents.
TASKS = 64
# Up to so many labels go to every executor (about 100 MB); the texts then stay where they are read.
SENT_LABELS = 5_000_000
BUCKETS = 1 << 16
PREFIX_BYTES = 4
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
STEPS = 250
BATCH_DOCUMENTS = 100
RATE = 0.02
ROUNDS = 4  # of averaging, if there are several tasks
LOGIT_STEP = 1 / 64  # log odds are counted in steps of this size to find the bars
LOGIT_BINS = int(64 / LOGIT_STEP)

LETTERS_AND_DIGITS = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and of its first letters, and where each text's words begin.

    Each text is followed by blank words in bucket 0, so that every filter fits everywhere.
    """
    words = find_words(texts, LETTERS_AND_DIGITS, LOWER_ASCII)
    heads = np.minimum(words.ends, words.starts + PREFIX_BYTES)
    values = words.data.astype(np.uint64) + np.uint64(1)
    whole = span_hashes(values, words.starts, words.ends, BYTE_BASE) % np.uint64(BUCKETS - 1) + np.uint64(1)
    head = span_hashes(values, words.starts, heads, BYTE_BASE)
    head = head % np.uint64(BUCKETS - 1) + np.uint64(BUCKETS + 1)
    pad = max(WIDTHS) - 1
    first = words.first + pad * np.arange(len(words.first))
    at = np.arange(len(whole)) + pad * np.repeat(np.arange(len(texts)), words.count())
    out = np.zeros((2, len(whole) + pad * len(texts)), np.int32)
    out[0, at], out[1, at] = whole, head
    return out[0], out[1], first


@dataclass
class ToxicityModel:
    """The network's weights and the languages' bars."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: width x dimensions x filters
    filter_bias: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    language_words: np.ndarray = field(default_factory=lambda: np.zeros((2 * BUCKETS, 1), np.float32))
    language_shift: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def responses(self, whole: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors, and all filters' responses at each word."""
        vectors = self.embedding[whole] + self.embedding[head]
        n = len(vectors) - max(WIDTHS) + 1
        out = [sum(vectors[o : o + n] @ w[o] for o in range(len(w))) for w in self.filters]
        return vectors, np.concatenate(out, axis=1) + self.filter_bias

    def logits(self, whole: np.ndarray, head: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of each text being toxic, before the languages' shifts."""
        out = np.full(len(first) - 1, self.bias)
        full = np.flatnonzero(np.diff(first) > max(WIDTHS) - 1)
        if len(full):
            _, responses = self.responses(whole, head)
            peaks = np.maximum.reduceat(responses, _segments(first, full))[::2]
            out[full] += np.maximum(peaks, 0) @ self.output
        return out

    def languages(self, whole: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Most likely language of each text, as a number."""
        votes = np.concatenate([np.zeros((1, self.language_words.shape[1])), np.cumsum(self.language_words[whole], axis=0, dtype=np.float64)])
        return (votes[first[1:]] - votes[first[:-1]]).argmax(axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability that each text is toxic."""
        whole, head, first = _hashed_words(texts)
        shifted = self.logits(whole, head, first) + self.language_shift[self.languages(whole, first)]
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _segments(first: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Bounds for reduceat: the words of each non-empty text, and between them what to skip."""
    ends = first[full + 1] - max(WIDTHS) + 1
    return np.stack([first[full], ends], axis=1).ravel()[:-1]


def _hashed_lots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``_hashed_words``, which needs many bytes for each byte of text and so goes by small lots."""
    lots = [_hashed_words(texts[low : low + BATCH_DOCUMENTS]) for low in range(0, max(1, len(texts)), BATCH_DOCUMENTS)]
    whole, head = (np.concatenate([lot[i] for lot in lots]) for i in (0, 1))
    return whole, head, np.cumsum(np.concatenate([[0], *[np.diff(lot[2]) for lot in lots]])).astype(np.int64)


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in lots of ``TASK_DOCUMENTS``."""
    held, count = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, TASK_DOCUMENTS - count)
            batch = batch.slice(part.num_rows)
            held.append(part)
            count += part.num_rows
            if count == TASK_DOCUMENTS:
                lot = pa.Table.from_batches(held).combine_chunks()
                held, count = [], 0  # first, so that the lot's texts are held only once
                yield lot
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _seen_in(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """In how many clean and how many toxic texts each bucket is."""
    seen = np.zeros((2, 2 * BUCKETS))
    whole, head, first = _hashed_lots(texts)
    for label, low, high in zip(toxic.astype(int), first[:-1], first[1:]):
        for buckets in (whole, head):
            seen[label, np.unique(buckets[low:high])] += 1
    return seen


def _word_evidence(seen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How surely each bucket is more common in toxic texts: log odds over their standard error."""
    rest, bad = seen + 0.5
    odds = np.log(bad / (sizes[1] + 1)) - np.log(rest / (sizes[0] + 1))
    return odds / np.sqrt(1 / bad + 1 / rest)


def _new_weights(seen: np.ndarray, sizes: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """The network before training, and with ``past `` before each name how much that weight has moved."""
    rng = np.random.default_rng(seed)
    count = FILTERS * len(WIDTHS)
    weights = {"embedding": rng.normal(0, 0.1, (2 * BUCKETS, DIMENSIONS))}
    weights |= {f"filter {i}": rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for i, w in enumerate(WIDTHS)}
    weights |= {"filter bias": np.zeros(count), "output": np.abs(rng.normal(0, 0.3, count)), "bias": np.array([-1.0])}
    # The first dimension starts as what word counts say, so that strong words reach the peaks at once.
    weights["embedding"][:, 0] = np.maximum(_word_evidence(seen, sizes), 0) / 4
    weights["embedding"][0] = 0
    for i in range(len(WIDTHS)):
        weights[f"filter {i}"][:, 0] = np.abs(weights[f"filter {i}"][:, 0])
    weights |= {f"past {name}": np.full(w.shape, 1e-4) for name, w in weights.items()}
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _network(weights: dict[str, np.ndarray]) -> ToxicityModel:
    filters = [weights[f"filter {i}"] for i in range(len(WIDTHS))]
    return ToxicityModel(weights["embedding"], filters, weights["filter bias"], weights["output"], float(weights["bias"][0]))


def train_network(
    weights: dict[str, np.ndarray], texts: pa.Array, toxic: np.ndarray, weigh: np.ndarray, passes: int, seed: int
) -> dict[str, np.ndarray]:
    """Improve the weights by gradient descent with per-weight rates; only the strongest responses learn.

    ``weigh`` says how much an error counts for a clean and for a toxic text.
    """
    rng = np.random.default_rng(seed)
    whole, head, first = _hashed_lots(texts)
    weights = {name: w.copy() for name, w in weights.items()}
    model = _network(weights)

    def step(name: str, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        weights[f"past {name}"][rows] += gradient**2
        weights[name][rows] -= RATE * gradient / np.sqrt(weights[f"past {name}"][rows])

    full = np.flatnonzero(np.diff(first) > max(WIDTHS) - 1)
    for _ in range(passes):
        for part in np.array_split(rng.permutation(full), max(1, len(full) // BATCH_DOCUMENTS)):
            if not len(part):
                continue
            sizes = first[part + 1] - first[part]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(first[part] - ends + sizes, sizes)
            inner = np.concatenate([[0], ends])
            vectors, responses = model.responses(whole[at], head[at])
            bounds = _segments(inner, np.arange(len(part)))
            peaks = np.maximum.reduceat(responses, bounds)[::2]
            owner = np.repeat(np.arange(len(part)), sizes)[: len(responses)]
            places = np.where(responses == peaks[owner], np.arange(len(responses))[:, None], 0)
            where = np.maximum.reduceat(places, bounds)[::2]
            active = np.maximum(peaks, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ model.output + weights["bias"], -30, 30))) - toxic[part]
            error = (error * weigh[toxic[part].astype(int)] / len(part)).astype(np.float32)
            down = error[:, None] * model.output * (peaks > 0)
            step("output", active.T @ error)
            step("bias", error.sum(keepdims=True))
            touched, changes = [], []
            for i, w in enumerate(model.filters):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                gradient = np.zeros_like(w)
                for o in range(len(w)):
                    spot = where[:, own] + o
                    gradient[o] = np.einsum("nfd,nf->df", vectors[spot], down[:, own])
                    change = (down[:, own, None] * w[o].T).reshape(-1, DIMENSIONS)
                    for buckets in (whole, head):
                        touched.append(buckets[at[spot.ravel()]])
                        changes.append(change)
                step(f"filter {i}", gradient)
            step("filter bias", down.sum(axis=0))
            rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(total, inverse, np.concatenate(changes))
            total[rows == 0] = 0
            step("embedding", total, rows)
    return weights


def _added(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: a[name] + b[name] for name in a} if a and b else a or b


def _summed(rows: DataFrame, work: Callable[[Iterator[pa.Table]], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """The sums of the arrays that ``work`` gives for each partition's lots, added up on the executors; {} without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(_lots(batches))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)], pa.binary())], ["found"])

    found = rows.mapInArrow(run, "found binary").rdd.map(lambda row: pickle.loads(bytes(row.found)))
    return found.treeAggregate({}, _added, _added)


def _counted(rows: DataFrame, count: Callable[[pa.Table], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """The sums of the arrays that ``count`` gives for each lot."""
    return _summed(rows, lambda lots: reduce(_added, map(count, lots), {}))


def _column(rows: pa.Table, name: str) -> pa.Array:
    column = rows.column(name)
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def logit_counts(model: ToxicityModel, rows: pa.Table) -> np.ndarray:
    """How many clean and toxic texts of each guessed language have log odds in each step.

    The network's responses take hundreds of bytes for each word, so it reads a few texts at a time.
    """
    found = np.zeros((model.language_words.shape[1], 2, LOGIT_BINS))
    for low in range(0, len(rows), BATCH_DOCUMENTS):
        part = rows.slice(low, BATCH_DOCUMENTS)
        whole, head, first = _hashed_words(_column(part, "text"))
        at = np.clip((model.logits(whole, head, first) + 32) / LOGIT_STEP, 0, LOGIT_BINS - 1).astype(int)
        np.add.at(found, (model.languages(whole, first), np.asarray(_column(part, "toxic")), at), 1)
    return found


def calibrate(model: ToxicityModel, kept: DataFrame, toxic_share: float) -> None:
    """Learn to tell the languages apart, and shift each one's scores so that its best bar is THRESHOLD.

    ``kept`` are labelled documents that were not trained on; ``toxic_share`` is the share of toxic texts
    among all, which weighs the two labels' errors. A language with few examples of a label keeps the common bar.
    """
    names = sorted(row.lang for row in kept.filter("lang IS NOT NULL").select("lang").distinct().collect())

    def count_words(rows: pa.Table) -> dict[str, np.ndarray]:
        counts = np.zeros((2 * BUCKETS, max(1, len(names))))
        whole, _, first = _hashed_lots(_column(rows, "text"))
        langs = np.array([names.index(lang) if lang is not None else -1 for lang in rows.column("lang").to_pylist()])
        own = np.repeat(langs, np.diff(first))
        np.add.at(counts, (whole[own >= 0], own[own >= 0]), 1)
        return {"counts": counts}

    counts = _counted(kept, count_words).get("counts", np.zeros((2 * BUCKETS, max(1, len(names))))) + 0.1
    model.language_words = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    model.language_words[0] = 0
    shared = kept.sparkSession.sparkContext.broadcast(model)
    found = _counted(kept, lambda rows: {"found": logit_counts(shared.value, rows)}).get("found", np.zeros((counts.shape[1], 2, LOGIT_BINS)))

    def bar(clean: np.ndarray, bad: np.ndarray) -> float:
        """The middle of the widest range of log odds with the fewest weighted errors."""
        used = np.flatnonzero(clean + bad)
        values = (used + 0.5) * LOGIT_STEP - 32
        missed = np.append(0, np.cumsum(bad[used])) * toxic_share / max(1, bad.sum())
        raised = (clean.sum() - np.append(0, np.cumsum(clean[used]))) * (1 - toxic_share) / max(1, clean.sum())
        edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
        gaps = np.where(missed + raised <= (missed + raised).min() + 1e-12, np.diff(edges), -1)
        best = int(gaps.argmax())
        return float(edges[best] + edges[best + 1]) / 2

    at = np.log(THRESHOLD / (1 - THRESHOLD))
    enough = lambda both: both.sum(axis=1).min() >= 20
    everything = found.sum(axis=0)
    common = at - bar(*everything) if enough(everything) else 0.0
    model.language_shift = np.array([at - bar(*own) if enough(own) else common for own in found])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all labelled documents, a quarter of them for the bars.

    Labels other than 0 and 1 are ignored. Without labelled documents every score is the same.
    """
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    if known.count() <= SENT_LABELS:
        known = F.broadcast(known)
    labelled = docs.select("doc_id", "text", "lang").join(known, "doc_id")
    labelled = labelled.withColumn("kept", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3)
    counts = {(r.kept, r.toxic): r["count"] for r in labelled.groupBy("kept", "toxic").count().collect()}
    sizes = np.array([counts.get((False, label), 0) for label in (0, 1)])
    tasks = min(TASKS, -(-int(sizes.sum()) // (TASK_LOTS * TASK_DOCUMENTS)) or 1)
    # Dealt out once and stored as dealt, since every round reads them. The order makes the same lots in every run.
    dealt = labelled.repartition(4 * tasks, F.xxhash64("doc_id", F.lit(1))).coalesce(tasks)
    labelled = materialize(dealt.sortWithinPartitions(F.xxhash64("doc_id", F.lit(2))))
    trained, kept = labelled.filter("NOT kept"), labelled.filter("kept")

    def examples(rows: pa.Table) -> tuple[pa.Array, np.ndarray]:
        rows = rows.sort_by("doc_id")  # the same network in every run
        return _column(rows, "text"), np.asarray(_column(rows, "toxic")) == 1

    seen = _counted(trained, lambda rows: {"seen": _seen_in(*examples(rows))}).get("seen", np.zeros((2, 2 * BUCKETS)))
    weights = _new_weights(seen, sizes)
    weigh = sizes.sum() / np.maximum(1, 2 * sizes)
    rounds = ROUNDS if tasks > 1 else 1
    passes = -(-STEPS * BATCH_DOCUMENTS // max(1, rounds * int(sizes.sum()) // tasks))
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def improve(lots: Iterator[pa.Table]) -> dict[str, np.ndarray]:
            """How the task's documents change the weights: mostly not at all, which takes little room."""
            found, count = shared.value, 0
            for rows in lots:
                found = train_network(found, *examples(rows), weigh, passes, turn)
                count += len(rows)
            changes = {name: (w - shared.value[name]) * count for name, w in found.items()}
            return changes | {"rows": np.array([count])} if count else {}

        found = _summed(trained, improve)
        shared.destroy()
        weights = {name: (w + found[name] / found["rows"]).astype(np.float32) for name, w in weights.items()} if found else weights
    model = _network(weights)
    toxic = sum(n for (_, label), n in counts.items() if label == 1)
    calibrate(model, kept, min(max(toxic / max(1, sum(counts.values())), 0.01), 0.99))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row, read off the text alone; null and empty texts score as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.score(part.column("text")))], ["doc_id", "score"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every stored document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").filter(~held_out())
    return score_toxicity(docs, learn_toxicity(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
