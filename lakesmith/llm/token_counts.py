"""Token counts under a unigram model, computed on a trie of distinct words.

A word's best segmentation is found by dynamic programming over its prefixes.
Words that begin alike share those prefixes, so the new distinct words of a
slice of documents go into one trie whose nodes are scored once each; the node
where a word ends holds its token count.  Counts of recent words are remembered
between slices.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lakesmith.llm.text import per_document, worker_object

SPACE = "▁"
MEMORY_WORDS = 700_000


class UnigramVocabulary:
    """Pieces with log probabilities that follow Zipf's law over their rank in a SentencePiece file.

    Characters without a piece are spelled in bytes, one token each, at the
    probability of the last rank.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        plain.sort(key=lambda i: (-model.get_score(i), i))
        total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
        self.scores = {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(plain, 1)}
        self.byte_score = -math.log(len(plain) + 1) - total
        #: Ends of pieces that are no pieces themselves: a longer one may still match.
        self.table = {p[i:]: None for p in self.scores for i in range(1, len(p))} | self.scores


class WordTrie:
    """Distinct words by shared prefix; every node has the best score of its prefix and the tokens that gives."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._child: dict[tuple[int, str], int] = {}
        self._score, self._tokens = [0.0], [0]

    def insert(self, word: str) -> int:
        """Add a word and return the token count of its last node."""
        path = [0]
        for end, char in enumerate(word, 1):
            node = self._child.get((path[-1], char))
            if node is None:
                node = self._child[path[-1], char] = len(self._score)
                self._add(word, end, path)
            path.append(node)
        return self._tokens[path[-1]]

    def _add(self, word: str, end: int, path: list[int]) -> None:
        """Score the prefix that ends at ``end``; equal scores go to fewer tokens."""
        table, scores, counts = self._vocabulary.table, self._score, self._tokens
        best, tokens, start = -math.inf, 0, end - 1
        while start >= 0 and (piece := table.get(word[start:end], 0)) != 0:
            if piece is not None:
                node = path[start]
                score = scores[node] + piece
                if score > best or score == best and counts[node] + 1 < tokens:
                    best, tokens = score, counts[node] + 1
            start -= 1
        if word[end - 1] not in self._vocabulary.scores:
            size = len(word[end - 1].encode("utf-8", "replace"))
            score = scores[path[-1]] + size * self._vocabulary.byte_score
            if score > best:
                best, tokens = score, counts[path[-1]] + size
        self._score.append(best)
        self._tokens.append(tokens)


class TokenCounter:
    """Counts tokens of texts, remembering the counts of words."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._counts: dict[str, int] = {}

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        if len(self._counts) > MEMORY_WORDS:
            self._counts.clear()
        counts, split = self._counts, [t.as_py().split() for t in texts]
        trie = WordTrie(self._vocabulary)
        for word in set().union(*split).difference(counts):
            counts[word] = trie.insert(SPACE + word)
        return {"n_tokens": np.array([sum(map(counts.__getitem__, words)) for words in split], np.int64),
                "n_words": np.array([len(words) for words in split], np.int64)}


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """``n_tokens`` and ``n_words`` of every document's whole text, by ``doc_id``.

    White space only separates words.  Null and empty texts have no tokens;
    repeated rows get equal counts; an empty table gives an empty result.
    ``model_file`` is a SentencePiece model that every executor can read.
    """
    def count(texts: pa.Array) -> dict[str, np.ndarray]:
        counter = worker_object(f"unigram {model_file}", lambda: TokenCounter(UnigramVocabulary(model_file)))
        return counter.count(texts)

    return per_document(documents, count, "n_tokens long, n_words long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document in ``folder``."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
