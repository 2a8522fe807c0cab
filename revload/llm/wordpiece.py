"""Token counts by greedy longest match, in time linear in the text.

A trie of the vocabulary gets failure links: where no piece goes on, the link
leads to the state that is left after the longest pieces have been taken off,
and the number of pieces taken off is stored with it. Counting a word is then a
walk over its characters; no piece is ever built.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Marks the beginning of a word in the vocabulary.
WORD_START = "\u2581"
#: Words kept with their counts in a task, to count frequent words once.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 200_000, 50


class PieceCounter:
    """Counts the pieces of words for a vocabulary.

    A character that no piece covers counts as its UTF-8 bytes (byte fallback).
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        pieces = sorted({p for p in pieces if p})
        self.next: list[dict[str, int]] = [{}]
        cost: list[int] = [0]

        def grow(node: int, char: str) -> int:
            if char not in self.next[node]:
                self.next[node][char] = len(self.next)
                self.next.append({})
                cost.append(0)
            return self.next[node][char]

        for char in sorted({c for p in pieces for c in p}):
            cost[grow(0, char)] = len(char.encode())
        for piece in pieces:
            node = 0
            for char in piece:
                node = grow(node, char)
            cost[node] = 1
        self.fail, self.popped = [0] * len(cost), cost
        level = list(self.next[0].values())
        while level:
            deeper = []
            for parent in level:
                for char, node in self.next[parent].items():
                    deeper.append(node)
                    if cost[node]:
                        continue  # a piece ends here: it is taken off whole
                    state, popped = self.fail[parent], self.popped[parent]
                    while char not in self.next[state]:
                        popped += self.popped[state]
                        state = self.fail[state]
                    self.fail[node], self.popped[node] = self.next[state][char], popped
            level = deeper
        self.left = [0] * len(cost)  # pieces in what is left when the word ends
        level = list(self.next[0].values())
        while level:
            for node in level:
                self.left[node] = self.popped[node] + self.left[self.fail[node]]
            level = [child for node in level for child in self.next[node].values()]

    def count(self, word: str) -> int:
        """Number of pieces that greedy longest match cuts ``word`` into."""
        step, fail, popped = self.next, self.fail, self.popped
        node = found = 0
        for char in word:
            while char not in step[node]:
                if not node:
                    found += len(char.encode())
                    break
                found += popped[node]
                node = fail[node]
            else:
                node = step[node][char]
        return found + self.left[node]


def sentencepiece_vocabulary(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]


def count_tokens(docs: DataFrame, pieces: Iterable[str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words`` and ``n_tokens`` of the whole text of every row.

    Words are runs of anything but white space; each is cut into pieces with
    ``WORD_START`` before it. Null and empty texts have no words and no tokens.
    Every row gives one row, repeated ones too; other columns are left out. The
    automaton, bounded by the vocabulary, is sent to each executor once.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, known, words_of = counter.value.count, {}, re.compile(r"\S+").finditer
        for batch in batches:
            n_words, n_tokens = [], []
            for value in batch.column(1):
                words = tokens = 0
                for match in words_of(value.as_py() or ""):
                    word = match[0]
                    found = known.get(word)
                    if found is None:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        found = count(WORD_START + word)
                        if len(word) <= REMEMBERED_LENGTH:
                            known[word] = found
                    words += 1
                    tokens += found
                n_words.append(words)
                n_tokens.append(tokens)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                             [key, "n_words", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(counted, f"`{key}` {kind}, n_words long, n_tokens long")
