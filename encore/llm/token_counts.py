"""Token counts under a unigram vocabulary, computed along a trie of distinct words.

The best segmentation of a word is found from left to right: the best score up to a letter
depends only on the letters before it. Words with a common beginning therefore share that
part of the work. Visiting the distinct words of a batch in sorted order walks their trie
depth first, so one stack of scores holds the current path.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import text_key

MARK = "▁"


def piece_scores(model_file: str | None = None) -> dict[str, float]:
    """Log-probabilities of the pieces of a SentencePiece model, by Zipf's law over their rank.

    Public BPE vocabularies list pieces from the most to the least useful but carry no
    probabilities; frequency in proportion to 1 / rank is the usual estimate.
    """
    from sentencepiece import SentencePieceProcessor

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    whole = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / rank for rank in range(1, len(whole) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(whole, 1)}


class UnigramCounter:
    """Counts the tokens of words. A letter without a piece becomes one token per UTF-8 byte."""

    def __init__(self, scores: dict[str, float]):
        #: Every ending of a piece, so that the search for the last piece stops early.
        self.endings: dict[str, float | None] = {p[i:]: None for p in scores for i in range(1, len(p))}
        self.endings.update(scores)
        self.unknown = min(scores.values(), default=0.0) - 10.0

    def count(self, words: Iterable[str]) -> dict[str, int]:
        endings, unknown = self.endings, self.unknown
        result: dict[str, int] = {}
        scores, tokens, path = [0.0], [0], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                best, number = scores[end - 1] + unknown * size, tokens[end - 1] + size
                for begin in range(end - 1, -1, -1):
                    score = endings.get(word[begin:end], False)
                    if score is False:
                        break
                    if score is not None:
                        score += scores[begin]
                        if score > best or (score == best and tokens[begin] + 1 < number):
                            best, number = score, tokens[begin] + 1
                scores.append(best)
                tokens.append(number)
            result[word] = tokens[-1]
            path = word
        return result


def count_tokens(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, key (hash of the text), n_words, n_tokens.

    Words are separated by white space and carry a leading mark, as in SentencePiece. NULL,
    empty and blank texts have no tokens. Ids may repeat or be NULL; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)  # bounded by the vocabulary

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = UnigramCounter(shared.value)
        for batch in batches:
            texts = [Counter((t or "").split()) for t in batch.pop("text")]
            tokens = counter.count({MARK + w for t in texts for w in t})
            batch["n_words"] = [t.total() for t in texts]
            batch["n_tokens"] = [sum(n * tokens[MARK + w] for w, n in t.items()) for t in texts]
            yield batch

    base = docs.select(F.col(id_col), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    kind = base.schema[id_col].dataType.simpleString()
    return base.mapInPandas(counted, f"`{id_col}` {kind}, key long, n_words long, n_tokens long")
