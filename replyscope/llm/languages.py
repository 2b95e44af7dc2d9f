"""Language of a text from its words, with character n-grams for words never seen.

A known word counts with its log frequency in each language. For an unknown word the longest
character n-grams that are known stand in; if it has none of five characters, those of four
are tried, and so on down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyscope.llm.words import text_slices
from replyscope.sources.tables import read_table

UNKNOWN = "und"
# The most frequent words kept of each language.
WORDS_PER_LANGUAGE = 20_000
LONGEST_GRAM = 5
# Words a task remembers; when full, the memory starts afresh.
REMEMBERED = 250_000
SMOOTHING = 0.5

# Digits of other scripts, fractions and numerals such as ½ or Ⅷ are word characters, but no letters.
NUMERALS = "".join(c for c in map(chr, range(0x80, 0x20000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
NUMERAL = re.compile(f"[{NUMERALS}]")
LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case."""
    text = (text or "").lower()
    words = LETTERS.findall(text)
    return words if not words or "".join(words).isalpha() else LETTERS.findall(NUMERAL.sub(" ", text))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from all learning; documents without an id are not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


class Learned(dict):
    """Row numbers of words; an unknown word gets a row when first asked for."""

    def __init__(self, add: Callable[[str], int]):
        super().__init__()
        self.add = add

    def __missing__(self, word: str) -> int:
        self[word] = row = self.add(word)
        return row


def _grams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


class LogFrequencies:
    """Log frequency per language of words or n-grams, centred so that languages compare at zero."""

    def __init__(self, counts: dict[str, np.ndarray], languages: int):
        self.rows = {entry: row for row, entry in enumerate(counts)}
        table = np.array(list(counts.values())).reshape(len(counts), languages) + SMOOTHING
        logs = np.log(table / table.sum(axis=0))
        self.table = (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32) if len(logs) else logs

    def find(self, entries: list[str]) -> np.ndarray:
        """The rows of those entries that are known."""
        return self.table[[self.rows[e] for e in entries if e in self.rows]]


class GramFrequencies(LogFrequencies):
    """The same for n-grams, of which there are many: only their hashes are kept, in order."""

    def __init__(self, counts: dict[str, np.ndarray], languages: int):
        super().__init__(counts, languages)
        hashes = self._hashes(list(self.rows))
        order = np.argsort(hashes)
        self.rows, self.table = hashes[order], self.table[order]

    @staticmethod
    def _hashes(entries: list[str]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries))

    def find(self, entries: list[str]) -> np.ndarray:
        hashes = self._hashes(entries)
        at = np.searchsorted(self.rows, hashes)
        found = at < len(self.rows)
        found[found] = self.rows[at[found]] == hashes[found]
        return self.table[at[found]]


class LanguageModel:
    """Word and n-gram log frequencies for each language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        place = {lang: i for i, lang in enumerate(self.languages)}
        words: dict[str, np.ndarray] = {}
        grams: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM)]
        zero = np.zeros(len(self.languages))
        for lang, word, n in counts:
            words.setdefault(word, zero.copy())[place[lang]] += n
        for word, n in words.items():
            for size in range(1, LONGEST_GRAM + 1):
                for gram in _grams(word, size):
                    have = grams[size - 1].get(gram)
                    grams[size - 1][gram] = n if have is None else have + n
        grams[0].pop(" ", None)  # every word has its edges
        self.words = LogFrequencies(words, len(self.languages))
        self.seen = np.array(list(words.values())).reshape(len(words), len(self.languages)) > 0
        self.grams = [GramFrequencies(g, len(self.languages)) for g in grams]

    def evidence(self, word: str) -> np.ndarray:
        """A word's log frequencies, or the mean of those of its longest known n-grams."""
        known = self.words.rows.get(word)
        if known is not None:
            return self.words.table[known]
        for size in range(LONGEST_GRAM, 0, -1):
            found = self.grams[size - 1].find(_grams(word, size))
            if len(found):
                return np.add.reduce(found) / len(found)
        return np.zeros(len(self.languages), np.float32)

    def known(self, word: str) -> np.ndarray:
        """For each language, whether the word was learned in it."""
        row = self.words.rows.get(word)
        return np.zeros(len(self.languages), bool) if row is None else self.seen[row]


class LanguageScorer:
    """Scores texts, remembering the rows of the words met so far."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._restart()

    def _restart(self) -> None:
        self.rows = Learned(self._add)
        self.table = np.zeros((1 << 12, len(self.model.languages)), np.float32)
        self.known = np.zeros(self.table.shape, bool)

    def _add(self, word: str) -> int:
        row = len(self.rows)
        if row >= len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.known = np.concatenate([self.known, np.zeros_like(self.known)])
        self.table[row] = self.model.evidence(word)
        self.known[row] = self.model.known(word)
        return row

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[int], list[int]]:
        """Language and probability of each text, its number of words, and how many of them that language has.

        A text without letters is UNKNOWN with 0.
        """
        languages, scores, sizes, known = [], [], [], []
        for text in texts:
            words = letter_words(text)
            sizes.append(len(words))
            if not words or not self.model.languages:
                languages.append(UNKNOWN)
                scores.append(0.0)
                known.append(0)
                continue
            if len(self.rows) > REMEMBERED:
                self._restart()
            rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
            total = self.table[rows].sum(axis=0, dtype=np.float64)
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            languages.append(self.model.languages[best])
            scores.append(float(odds.max() / odds.sum()))
            known.append(int(np.count_nonzero(self.known[rows, best])))
        return languages, scores, sizes, known


def sample_languages(labelled: DataFrame, documents: int) -> DataFrame:
    """``doc_id``, ``lang`` and ``text`` of about ``documents`` rows of each language, or all if it has fewer."""
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    large = rows.groupBy("lang").count().filter(F.col("count") > documents).collect()
    if not large:
        return rows
    # The hash below which about the wanted number of rows lies keeps texts out of a global sort.
    below = F
    for lang, n in large:
        below = below.when(F.col("lang") == lang, int(-(1 << 63) + documents / n * ((1 << 64) - 1)))
    # The id takes part, so that a language of few different texts is sampled evenly, too.
    return rows.filter(F.xxhash64("text", "doc_id") <= below.otherwise((1 << 63) - 1))


def learn_languages(
    labelled: DataFrame, documents: int | None = None, words_per_language: int = WORDS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all rows, or of about ``documents`` rows of each language if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=1 << 20):
                counts: Counter = Counter()
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    counts.update((lang, word) for word in letter_words(text))
                langs, words = [k[0] for k in counts], [k[1] for k in counts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())],
                    ["lang", "word", "n"],
                )

    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL") if documents is None else sample_languages(labelled, documents)
    counts = rows.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    counts = counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= words_per_language)
    return LanguageModel([(r.lang, r.word, r.n) for r in top.select("lang", "word", "n").collect()])


def identify_languages(docs: DataFrame, model: LanguageModel, count_words: bool = False) -> DataFrame:
    """The input's rows and columns plus ``lang_pred`` and ``lang_score``, read off the text alone.

    With ``count_words`` there are also ``lang_words``, the number of words, and ``lang_known``, how
    many of them were learned in the predicted language. The score says which of the languages fits
    best, and nears 1 with length even if none does; the share of known words tells that.

    A null text, or one without a letter, is ``und`` with score 0. Repeated rows and rows without
    an id are answered each.
    """
    added = {"lang_pred": "''", "lang_score": "0D", **({"lang_words": "0L", "lang_known": "0L"} if count_words else {})}
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.selectExpr("*", *[f"{value} AS {name}" for name, value in added.items()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LanguageScorer(shared.value)
        for batch in batches:
            for part in text_slices(batch):
                found = scorer.predict(part.column("text").to_pylist())
                kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64()][: len(added)]
                columns = [pa.array(values, kind) for values, kind in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=schema.names)

    return docs.mapInArrow(run, schema)


def usual_known_shares(labelled: DataFrame, model: LanguageModel) -> dict[str, float]:
    """For each language, the median share of known words in all labelled documents; the model should not have learned from them."""
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    found = identify_languages(rows, model, count_words=True)
    share = F.col("lang_known") / F.col("lang_words")
    right = found.filter("lang = lang_pred AND lang_words > 0")
    return dict(right.groupBy("lang").agg(F.percentile_approx(share, 0.5)).collect())


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every stored document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base, "documents")
    model = learn_languages(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
