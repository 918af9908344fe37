"""Toxicity scores from a small convolutional text classifier trained in numpy.

A word's embedding is the sum of hashed embeddings of the word and of its
first letters, so inflected and invented forms of an insult resemble it.
Filters over one, two and three words are max-pooled over the whole text; the
pooled values give one logit.  Each language has its own threshold, chosen on
labelled documents that the training did not see, and scores are centred on
it.  The language is told from function words in the text itself.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.sampling import first_by_hash
from lakesmith.llm.text import SpanHashes, byte_set, per_document, spans, utf8, worker_object

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 10_000
BUCKETS = 1 << 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 4
BATCH = 64
#: Parts that the labelled documents are dealt into to find thresholds; each is judged by a model of the others.
FOLDS = 3
#: What a text of another language counts towards a threshold.
OTHER_LANGUAGES = 0.05
#: A threshold above every logit.
UNREACHED = 100.0

#: Frequent function words by language.
FUNCTION_WORDS = {
    "de": "der die und den von zu das mit ist nicht ein eine",
    "en": "the of and to in that is was for with on are",
    "es": "el los las del que en una por con para no se",
    "fr": "le les des et un une est dans que pour sur au",
}
_BETWEEN_WORDS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
_PREFIX_BYTES = (4, 5)


class Features:
    """Embedding rows of the words of some texts, with zero words after each text that filters may reach into."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(pc.utf8_lower(texts))
        starts, ends, first = spans(~_BETWEEN_WORDS[data], offsets)
        hashes = SpanHashes(data)
        self.n_words = np.diff(first)
        gap = max(WIDTHS) - 1
        self.starts = first[:-1] + gap * np.arange(len(texts))
        place = np.arange(len(starts)) + gap * np.repeat(np.arange(len(texts)), self.n_words)
        whole = hashes.of(starts, ends)
        parts = [whole, *(hashes.of(starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in _PREFIX_BYTES)]
        self.rows = np.full((len(starts) + gap * len(texts), len(parts)), BUCKETS, np.int32)
        for i, part in enumerate(parts):
            self.rows[place, i] = part % np.uint64(BUCKETS)
        self.language = self._languages(whole, first)

    def _languages(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The index of the language with the most function words in each text; one past the last for none."""
        known, owner = _function_word_hashes()
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        hit = np.flatnonzero(known[at] == words)
        doc = np.searchsorted(first, hit, side="right") - 1
        n = len(FUNCTION_WORDS)
        counts = np.bincount(doc * n + owner[at[hit]], minlength=n * (len(first) - 1)).reshape(-1, n)
        return np.where(counts.any(axis=1), counts.argmax(axis=1), n)


def _function_word_hashes() -> tuple[np.ndarray, np.ndarray]:
    words = [(w, i) for i, text in enumerate(FUNCTION_WORDS.values()) for w in text.split()]
    data, offsets = utf8(pa.array([w for w, _ in words]))
    hashes = SpanHashes(data).of(offsets[:-1], offsets[1:])
    order = np.argsort(hashes)
    return hashes[order], np.array([i for _, i in words])[order]


class ToxicityModel:
    """Weights of the classifier and the thresholds by language."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        self.embeddings = np.zeros((BUCKETS + 1, DIMENSIONS), np.float32)
        self.embeddings[:-1, 1:] = random.normal(0, 0.02, (BUCKETS, DIMENSIONS - 1))
        self.filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.biases = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
        self.output = np.full(FILTERS * len(WIDTHS), 0.1, np.float32)
        self.offset = np.float32(0)
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)

    def _responses(self, rows: np.ndarray) -> list[np.ndarray]:
        """Every filter at every word, by width."""
        words = self.embeddings[rows[:, 0]]
        for i in range(1, rows.shape[1]):
            words += self.embeddings[rows[:, i]]
        out = []
        for weights, bias in zip(self.filters, self.biases, strict=True):
            response = words @ weights[0] + bias
            for i in range(1, len(weights)):
                response[:-i] += words[i:] @ weights[i]
            out.append(response)
        return out

    def logits(self, features: Features) -> np.ndarray:
        """The logit of each text; a text without a word has only the offset."""
        out = np.full(len(features.n_words), self.offset, np.float64)
        some = np.flatnonzero(features.n_words)
        if len(some):
            # From a text's first word to its last; a filter that starts behind it would reach into the next text.
            bounds = np.stack([features.starts[some], features.starts[some] + features.n_words[some]], axis=1).ravel()
            pooled = [np.maximum.reduceat(r, bounds, axis=0)[::2] for r in self._responses(features.rows)]
            out[some] += np.maximum(np.concatenate(pooled, axis=1), 0) @ self.output
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Scores from 0 to 1; 0.5 is the threshold of the text's language."""
        features = Features(texts)
        score = 1 / (1 + np.exp(np.clip(self.thresholds[features.language] - self.logits(features), -30, 30)))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    def fit(self, texts: pa.Array, toxic: np.ndarray, seed: int = 1) -> ToxicityModel:
        """Train on all texts and set each language's threshold on logits of models that had not seen the text.

        Texts of other languages count a little towards a threshold, so one with
        few toxic texts is not left to chance.  Without any toxic text, nothing
        is toxic.
        """
        step = 500
        parts = [Features(texts.slice(i, step)) for i in range(0, len(texts), step)]
        docs = [p.rows[s:s + n + max(WIDTHS) - 1] for p in parts for s, n in zip(p.starts, p.n_words, strict=True)]
        language = np.concatenate([np.zeros(0, int), *(p.language for p in parts)])
        fold, unseen = np.arange(len(docs)) % FOLDS, np.zeros(len(docs))
        for k in range(FOLDS if toxic.any() else 0):
            others = ToxicityModel(seed)._train(docs, toxic, fold != k, seed)
            unseen[fold == k] = np.concatenate([others.logits(p) for p in parts])[fold == k]
        self._train(docs, toxic, np.ones(len(docs), bool), seed)
        for i in range(len(self.thresholds)):
            self.thresholds[i] = _best_threshold(unseen, toxic, np.where(language == i, 1.0, OTHER_LANGUAGES))
        return self

    def _train(self, docs: list[np.ndarray], toxic: np.ndarray, chosen: np.ndarray, seed: int) -> ToxicityModel:
        """Learn the weights from the chosen documents."""
        random = np.random.default_rng(seed)
        self._start_from_odds([d for d, x in zip(docs, chosen, strict=True) if x], toxic[chosen])
        usable = np.array([len(d) >= max(WIDTHS) for d in docs], bool) & chosen
        positive, negative = np.flatnonzero(usable & (toxic == 1)), np.flatnonzero(usable & (toxic == 0))
        state: dict[str, np.ndarray] = {}
        for _ in range(EPOCHS if len(positive) and len(negative) else 0):
            epoch = np.concatenate([positive, random.choice(negative, min(len(negative), 3 * len(positive)), replace=False)])
            random.shuffle(epoch)
            for at in range(0, len(epoch), BATCH):
                batch = epoch[at:at + BATCH]
                self._learn([docs[i] for i in batch], toxic[batch], state)
        return self

    def _start_from_odds(self, docs: list[np.ndarray], toxic: np.ndarray) -> None:
        """Let the first dimension start as the shrunk log odds of toxic documents with that word or beginning."""
        seen = np.zeros((2, BUCKETS + 1))
        for rows, label in zip(docs, toxic, strict=True):
            seen[int(label), np.unique(rows)] += 1
        totals = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)[:, None]
        odds = np.log((seen[1] + 0.5) / (totals[1] + 1)) - np.log((seen[0] + 0.5) / (totals[0] + 1))
        self.embeddings[:, 0] = odds * seen.sum(axis=0) / (seen.sum(axis=0) + 5) / 3
        self.embeddings[-1] = 0
        for weights in self.filters:
            weights[:, 0, 0] = 1 / len(weights)
        self.output[::FILTERS] = 1

    def _learn(self, docs: list[np.ndarray], toxic: np.ndarray, state: dict[str, np.ndarray]) -> None:
        """One AdaGrad step; through the maximum, only each filter's strongest place gets a gradient."""
        rows = np.concatenate(docs)
        starts = np.cumsum([0, *map(len, docs)])
        responses = self._responses(rows)
        places = [np.array([r[a:b - max(WIDTHS) + 1].argmax(axis=0) + a for a, b in zip(starts[:-1], starts[1:], strict=True)])
                  for r in responses]
        pooled = np.concatenate([np.maximum(np.take_along_axis(r, p, axis=0), 0) for r, p in zip(responses, places, strict=True)], axis=1)
        logits = pooled @ self.output + self.offset
        error = (1 / (1 + np.exp(-logits)) - toxic).astype(np.float32) / len(docs)
        back = error[:, None] * self.output * (pooled > 0)

        def step(name: str, values: np.ndarray, gradient: np.ndarray, rate: float = 0.05) -> None:
            squares = state.setdefault(name, np.full(values.shape, 1e-6, np.float32))
            squares += gradient * gradient
            values -= rate * gradient / np.sqrt(squares)

        step("output", self.output, error @ pooled)
        self.offset -= np.float32(0.05) * error.sum()
        touched, changes = [], []
        for k, (weights, bias, place) in enumerate(zip(self.filters, self.biases, places, strict=True)):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            gradient = np.zeros_like(weights)
            for i in range(len(weights)):
                at = rows[place + i]
                words = self.embeddings[at].sum(axis=2)
                gradient[i] = np.einsum("bf,bfd->df", own, words)
                change = own[:, :, None] * weights[i].T
                for part in range(rows.shape[1]):
                    touched.append(at[:, :, part].ravel())
                    changes.append(change.reshape(-1, DIMENSIONS))
            step(f"filter {k}", weights, gradient)
            step(f"bias {k}", bias, own.sum(axis=0))
        buckets, inverse = np.unique(np.concatenate(touched), return_inverse=True)
        total = np.zeros((len(buckets), DIMENSIONS), np.float32)
        np.add.at(total, inverse, np.concatenate(changes))
        squares = state.setdefault("embeddings", np.full(self.embeddings.shape, 1e-6, np.float32))
        squares[buckets] += total * total
        self.embeddings[buckets] -= 0.02 * total / np.sqrt(squares[buckets])
        self.embeddings[-1] = 0


def _best_threshold(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The logit that parts toxic from clean texts best: the middle of the range where the weighted F1 is nearly highest."""
    if not toxic.any():
        return UNREACHED
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum((weight * toxic)[order])
    f1 = 2 * hits / (np.cumsum(weight[order]) + hits[-1])
    f1[:-1][logits[order][:-1] == logits[order][1:]] = 0
    good = np.flatnonzero(f1 >= 0.99 * f1.max())
    following = logits[order[good[-1] + 1]] if good[-1] + 1 < len(order) else logits[order[good[-1]]] - 1
    return float(logits[order[good[0]]] + following) / 2


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on about ``sample_rows`` labelled documents, the first by a hash of their id, in their whole length."""
    chosen = first_by_hash(labels.filter("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id", sample_rows)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("_order", F.coalesce("text", F.lit("")).alias("text"), "toxic").toPandas().sort_values(["_order", "text"]))
    return ToxicityModel().fit(pa.array(rows["text"], pa.string()), rows["toxic"].to_numpy(np.int64))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``score`` and ``predicted`` for every document, from its whole text alone.

    Null and empty texts are scored as texts without words.  Repeated rows get
    equal scores; an empty table gives an empty result.
    """
    shared, name = documents.sparkSession.sparkContext.broadcast(model), uuid4().hex
    return per_document(documents, lambda texts: worker_object(name, lambda: shared.value).score(texts),
                        "score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in ``folder``; a fifth of the ids is held out from training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity_model(documents, labels.filter(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
