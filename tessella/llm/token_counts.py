"""Count the tokens of texts under a unigram vocabulary, with scores shared along a trie.

The best segmentation of a word's first characters does not depend on what follows.
Distinct words are therefore walked as a trie: sorted, each word keeps the scores of the prefix that it
shares with the one before, and only new characters are scored.  The count at a word's last node is kept for all its occurrences.
"""

import math
import os
import sys
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tessella.llm.batches import column_function, utf8
from tessella.session import read_table

_WORD_START = "▁"


def ranked_vocabulary(model_file: str) -> dict[str, float]:
    """Log probabilities of a model's pieces by Zipf's law on their ranks, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(1 / (rank + 1) for rank in range(len(pieces)))
    return {piece: -math.log((rank + 1) * total) for rank, piece in enumerate(pieces)}


def trie_counts(words: Iterable[str], vocabulary: dict[str, float], longest: int, unknown: float) -> dict[str, int]:
    """Tokens in the likeliest segmentation of each word; ties go to fewer tokens.

    A character that no piece covers is one token per UTF-8 byte, each with the score ``unknown``.
    """
    counts: dict[str, int] = {}
    path = [(0.0, 0)]  # for each prefix of the current word: score, and minus its number of tokens
    last = ""
    for word in sorted(words):
        shared = 0
        for a, b in zip(last, word):
            if a != b:
                break
            shared += 1
        del path[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            width = len(word[end - 1].encode("utf-8", "replace"))
            score, tokens = path[end - 1]
            best = (score + width * unknown, tokens - width)
            for start in range(max(0, end - longest), end):
                piece = vocabulary.get(word[start:end])
                if piece is not None:
                    score, tokens = path[start]
                    if (score + piece, tokens - 1) > best:
                        best = (score + piece, tokens - 1)
            path.append(best)
        counts[word] = -path[-1][1]
        last = word
    return counts


def token_count(text: str, vocabulary: dict[str, float], remembered: int = 64 << 20) -> Column:
    """Column with the number of tokens of a text; null and empty texts, and those of white space alone, have 0.

    Words are separated by white space and start with the vocabulary's mark for it.  A task remembers the counts of
    words up to ``remembered`` bytes.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(vocabulary)

    def start():
        pieces = shared.value
        count = partial(trie_counts, vocabulary=pieces, longest=max(map(len, pieces), default=1), unknown=min(pieces.values(), default=0.0) - 10)
        known: dict[str, int] = {}
        held = 0

        def count_batch(texts: pa.Array) -> pa.Array:
            nonlocal held
            totals = []
            for at in range(0, len(texts), 512):
                split = [t.decode("utf-8", "replace").split() for t in texts[at:at + 512].to_pylist()]
                new = set().union(*split).difference(known)
                if held > remembered:  # bounds memory; words are counted again when they return
                    known.clear()
                    held, new = 0, set().union(*split)
                held += sum(map(sys.getsizeof, new)) + 100 * len(new)
                known.update((word[1:], n) for word, n in count(_WORD_START + w for w in new).items())
                totals += [sum(map(known.__getitem__, words)) for words in split]
            return pa.array(totals, pa.int64())

        return count_batch

    return column_function(start, "bigint")(utf8(text))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read_table(spark, data_dir, "documents").select("doc_id", token_count("text", vocabulary).alias("n_tokens"))
