"""Language of texts, by piece probabilities summed over all segmentations.

A fixed public vocabulary of word pieces is shared by all languages; each
language has its own probability for every piece, counted in labelled texts. A
word can be cut into pieces in many ways. The forward algorithm sums the
probability of all of them, so the result does not hang on one segmentation.
The words of a text are independent, and their logarithms add up.

Only the piece counts come from a sample of bounded size; all texts are scored whole.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import documents, tokens

VOCABULARY = "piece_bpe_32k.model"
#: Labelled texts of each language used for fitting.
SAMPLE = 1_500
FOLDS = 4
HELD_OUT = 2
UNKNOWN = "und"
#: Letters of words that are scored at once, filled up to the longest, and after how many letters numbers are rescaled.
LETTERS_AT_ONCE = 120_000
RESCALE = 24
#: Texts whose words are scored together, each different word once.
TEXTS_AT_ONCE = 512
#: Probability of a letter that no piece covers.
RARE = 1e-7

_WORDS = regex.compile(r"\p{L}+")


def words(text: str) -> list[str]:
    """The runs of letters of a text in lower case."""
    return _WORDS.findall(text.lower())


def _letters(words: list[str]) -> np.ndarray:
    """One row of character codes for each word, filled up with zeros."""
    table = np.array(words, dtype=np.str_)
    return table.view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _hashes(letters: np.ndarray, size: int) -> np.ndarray:
    """A number for every run of ``size`` letters, by row and start."""
    width = max(letters.shape[1] - size + 1, 0)
    total = np.zeros((len(letters), width), dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + letters[:, i:i + width]
    return total


class Model:
    """For each piece its probability in every language, in the order of ``languages``."""

    def __init__(self, languages: list[str], pieces: dict[str, list[float]], priors: list[float]):
        self.languages, self.priors = languages, np.array(priors)
        #: By length: the pieces' hashes in order, and their probabilities with a last row for no piece.
        self.pieces: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in sorted({len(p) for p in pieces}):
            own = [p for p in pieces if len(p) == size]
            keys = _hashes(_letters(own), size)[:, 0]
            order = np.argsort(keys)
            chances = np.array([pieces[p] for p in own])[order]
            self.pieces[size] = keys[order], np.vstack([chances, np.zeros(len(languages))])

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language.

        The forward algorithm runs over all words at once: the ways to reach a
        letter are those to reach an earlier one, times the piece in between.
        """
        letters = _letters([f"▁{w}" for w in words])
        found = {}
        for size, (keys, _) in self.pieces.items():
            if size > letters.shape[1]:
                break
            hashes = _hashes(letters, size)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            found[size] = np.where(keys[at] == hashes, at, len(keys))
        lengths, longest = np.count_nonzero(letters, axis=1), max(self.pieces)
        ways = np.ones((letters.shape[1] + 1, len(words), len(self.languages)))
        scale, result = np.zeros((len(words), 1)), np.zeros((len(words), len(self.languages)))
        for end in range(1, len(ways)):
            ways[end] = RARE * ways[end - 1]
            for size, (_, chances) in self.pieces.items():
                if size > end:
                    break
                at = found[size][:, end - size]
                hit = np.flatnonzero(at < len(chances) - 1)
                ways[end, hit] += ways[end - size, hit] * chances[at[hit]]
            done = lengths == end
            result[done] = np.log(ways[end, done]) + scale[done]
            if end % RESCALE == 0:
                # Only what later letters look back at has to keep its proportions.
                top = ways[end].max(axis=1, keepdims=True)
                ways[max(0, end - longest):end + 1] /= top
                scale += np.log(top)
        return result

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Most likely language of each text and its probability; ``und`` and 0 for texts without letters. The first of equally likely languages wins."""
        parts = [words(t) for t in texts]
        if not self.languages or not any(parts):
            return [(UNKNOWN, 0.0)] * len(texts)
        different = sorted(set().union(*parts), key=len)
        numbers = {w: i for i, w in enumerate(different)}
        # Words of about the same length together, so that little is filled up.
        sizes, cuts = np.array([len(w) for w in different]), [0]
        while cuts[-1] < len(different):
            filled = (np.arange(len(different) - cuts[-1]) + 1) * sizes[cuts[-1]:]
            cuts.append(cuts[-1] + max(1, int(np.searchsorted(filled, LETTERS_AT_ONCE))))
        scores = np.vstack([self.score(different[a:b]) for a, b in zip(cuts, cuts[1:])])
        found = []
        for ws in parts:
            places = np.fromiter(map(numbers.__getitem__, ws), dtype=np.int64, count=len(ws))
            total = self.priors + scores[places].sum(axis=0)
            best = int(total.argmax())
            found.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())) if ws else (UNKNOWN, 0.0))
        return found


def fit(docs: DataFrame, vocabulary: str, sample: int = SAMPLE) -> Model:
    """Fit on about ``sample`` texts of each language. ``docs`` has doc_id, text and lang; rows without lang are left out."""
    import sentencepiece

    splitter = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    chosen, counts = documents.sampled(docs.select("doc_id", "lang", "text"), "lang", sample)
    sent = docs.sparkSession.sparkContext.broadcast(splitter.serialized_model_proto())

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = sentencepiece.SentencePieceProcessor(model_proto=sent.value)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found: Counter = Counter()
                for word, n in Counter(w for t in texts for w in words(t or "")).items():
                    for piece in own.encode(word, out_type=str):
                        found[piece] += n
                if found:
                    yield pd.DataFrame({"lang": lang, "piece": list(found), "n": list(found.values())})

    pieces: dict[str, Counter] = defaultdict(Counter)
    found = chosen.select("lang", "text").mapInPandas(counted, "lang string, piece string, n long")
    for row in found.groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect():
        pieces[row["lang"]][row["piece"]] = row["n"]
    languages = sorted(counts)
    size, everything = splitter.get_piece_size(), sum(counts.values())
    totals = [sum(pieces[x].values()) + 0.1 * size for x in languages]
    return Model(languages, {p: [(pieces[x][p] + 0.1) / n for x, n in zip(languages, totals)] for p in map(splitter.id_to_piece, range(size))},
                 [math.log(counts[x] / everything) for x in languages])


def language(text: str | Column, model: Model, spark: SparkSession) -> Column:
    """lang_pred and score of a text column; null counts as a text without letters."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        whole, found = [t or "" for t in texts], []
        for at in range(0, len(whole), TEXTS_AT_ONCE):
            found += sent.value.predict(whole[at:at + TEXTS_AT_ONCE])
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen one fold in four."""
    docs = documents.read(spark, tables_dir)
    model = fit(docs.where(documents.fold(FOLDS) != HELD_OUT), tokens.tokenizer_path(VOCABULARY))
    held_out = F.coalesce(documents.fold(FOLDS) == HELD_OUT, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", model, spark).alias("found")).select(
        "doc_id", "held_out", "found.*")
