"""Language identification that scores known words first and backs off to character n-grams.

Every word of a text votes for languages by its log relative frequency in
each; a word never seen in training is scored by its longest character
n-grams that were seen, from five characters down to one.  The votes of all
words are averaged, so a long text and a short one are judged alike.

The model is fitted on a sample of labelled documents of a stated size, so it
stays small enough to travel with each task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.sampling import first_by_hash
from lakesmith.llm.text import filter_documents, per_document, totals, worker_object

UNDETERMINED = "und"
SAMPLE_ROWS = 4000
LONGEST_GRAM = 5
#: Words remembered by a task between batches.
MEMORY_WORDS = 400_000
#: Documents less certain than this are left out of a corpus sorted by language.
MIN_SCORE = 0.5

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _grams(word: str, size: int) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


class _Table:
    """Keys and their rows of log frequencies, one column for each language."""

    def __init__(self, tables: list[Counter], least: int):
        sums = [max(1, t.total()) for t in tables]
        self.keys = sorted({k for t in tables for k, n in t.items() if n >= least})
        counts = np.array([[max(t[k], 0.5) for t in tables] for k in self.keys]).reshape(len(self.keys), len(tables))
        self.rows = np.log(counts / np.array(sums)).astype(np.float32)


class LanguageModel:
    """Log relative frequencies of words and character n-grams in each language.

    A key that one language lacks counts there as half an occurrence.  Words
    and n-grams seen once are left out: they say little and fill memory.
    """

    def __init__(self, rows: Iterable[tuple[str, str]]):
        """Learn from (text, language) pairs; pairs with a null on either side are skipped."""
        counts: dict[str, Counter] = {}
        for text, language in rows:
            if text is not None and language is not None:
                counts.setdefault(language, Counter()).update(words_of(text))
        self.languages = sorted(counts)
        self._words = _Table([counts[x] for x in self.languages], 2)
        self._grams = []
        for size in range(1, LONGEST_GRAM + 1):
            by_language = []
            for language in self.languages:
                grams: Counter = Counter()
                for word, n in counts[language].items():
                    for gram in _grams(word, size):
                        grams[gram] += n
                by_language.append(grams)
            self._grams.append(_Table(by_language, 2))

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Scores texts, remembering in which row of ``votes`` each word met so far has its scores."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self._words = model._words
        self._grams = [(dict(zip(t.keys, range(len(t.keys)), strict=True)), t.rows) for t in model._grams]
        self._start()

    def _start(self) -> None:
        self._known = dict(zip(self._words.keys, range(len(self._words.keys)), strict=True))
        self._votes = self._words.rows

    def _learn(self, words: list[str]) -> None:
        """Score unseen words, each by its longest n-grams that are known."""
        votes = np.zeros((len(words), len(self.languages)))
        left, padded = np.arange(len(words)), [f" {w} " for w in words]
        for size in range(LONGEST_GRAM, 0, -1):
            rows, scores = self._grams[size - 1]
            starts = np.cumsum([0, *(max(0, len(padded[i]) - size + 1) for i in left)])
            grams = (p[i:i + size] for p in map(padded.__getitem__, left) for i in range(len(p) - size + 1))
            found = np.fromiter((rows.get(g, -1) for g in grams), np.int64, starts[-1])
            seen = found >= 0
            hits = totals(seen, starts)
            sums = np.zeros((seen.sum() + 1, len(self.languages)))
            np.cumsum(scores[found[seen]], axis=0, out=sums[1:], dtype=np.float64)
            ends = np.cumsum([0, *hits])
            scored = hits > 0
            votes[left[scored]] = ((sums[ends[1:]] - sums[ends[:-1]])[scored]) / hits[scored, None]
            left = left[~scored]
        first = len(self._votes)
        self._known.update(zip(words, range(first, first + len(words)), strict=True))
        self._votes = np.concatenate([self._votes, votes.astype(np.float32)])

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        """The likeliest language of each text and how sure that is (0 to 1).

        ``und`` with score 0 is for texts without a letter.  On equal votes the
        language first in alphabetical order wins.
        """
        names, scores = [], []
        if len(self._known) > MEMORY_WORDS:
            self._start()
        split = [words_of(text.as_py()) for text in texts]
        self._learn(list(set().union(*split).difference(self._known)))
        for words in split:
            if not words or not self.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            rows = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
            votes = self._votes[rows].mean(axis=0, dtype=np.float64)
            # A few words are weak evidence, many are strong.
            odds = np.exp((votes - votes.max()) * min(len(words), 20))
            best = int(votes.argmax())
            names.append(self.languages[best])
            scores.append(float(odds[best] / odds.sum()))
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``sample_rows`` documents with a text and a ``lang``, the first by a hash of their id.

    The hash makes the sample the same on every run and independent of how
    rows are stored; the driver holds only these texts.  Without any such document
    the model knows no language.
    """
    usable = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    return LanguageModel((r["text"], r["lang"]) for r in first_by_hash(usable, "doc_id", sample_rows).collect())


class SharedScorer:
    """A language model on its way to the tasks; each Python worker unpacks it once."""

    def __init__(self, spark: SparkSession, model: LanguageModel):
        self._model, self._name = spark.sparkContext.broadcast(model), uuid4().hex

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        return worker_object(self._name, lambda: self._model.value.scorer()).predict(texts)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and ``score`` for every document, from its whole text alone.

    Null and empty texts and texts without letters are ``und``, and so is every
    text if the model was fitted without a labelled document.  Repeated rows
    get equal results; an empty table gives an empty result.
    """
    return per_document(documents, SharedScorer(documents.sparkSession, model), "lang_pred string, score double")


def keep_known_languages(documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is told with at least ``min_score``, with all their columns.

    A model that knows no language has nothing to tell them apart by, and keeps all.
    """
    if not model.languages:
        return documents
    scorer = SharedScorer(documents.sparkSession, model)

    def accept(texts: pa.Array) -> np.ndarray:
        found = scorer(texts)
        return (found["score"].to_numpy() >= min_score) & (found["lang_pred"].to_numpy(False) != UNDETERMINED)

    return filter_documents(documents, accept)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document in ``folder``, with a quarter of the ids held out from training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(documents.filter(~held_out))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
