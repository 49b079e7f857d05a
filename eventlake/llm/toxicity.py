"""Toxicity scores that see through disguised spelling.

Words with digits or symbols for letters, stretched letters or letters set apart are read as the
output of a noisy channel: a lattice of the letters each sign may stand for, decoded by Viterbi
under a character trigram model of the corpus. The restored words are then scored.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.quality import fit_logistic
from eventlake.llm.samples import labelled_sample
from eventlake.sources.tables import read_table

#: Letters that a sign may stand for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
SEPARATORS = " .-_*"
#: Log-probability of writing a letter by another sign, and of a separator within a word.
DISGUISED, SEPARATED = -1.5, -0.5
SIGNS = re.escape("".join(LOOKALIKES))
DISGUISE = re.compile(rf"([^\W\d_])\1|[{SIGNS}0-9 .\-_*]")
#: Single letters or signs for them, set apart, in quotes or before a full stop too.
SPACED = re.compile(rf"(?<![^\s\"'(\[])[\w{SIGNS}](?:[ .\-_*][\w{SIGNS}]){{2,}}(?=[.,;:?!\"')\]]*(?!\S))")
EDGES = ".,;:?!\"'()[]*%&#-_"
#: Punctuation around a word that stands for no letter.
STOPS = ".,;:?\"'()[]"
#: Labelled documents that the scorer is fitted on, at most; two thirds give the word weights.
TRAINING_ROWS = 15_000
LEAST_EVIDENCE = 12.0
LETTERS = 64
LETTERS_AT_ONCE = 1_000_000


def letter_number(char: str) -> int:
    """0 for white space and signs, 1-26 for a-z, 27-62 for accented Latin letters, 63 for others."""
    if "a" <= char <= "z":
        return ord(char) - 96
    if not char.isalpha():
        return 0
    return 27 + ord(char) - 0xDF if 0xDF <= ord(char) <= 0xFF else 63


_NUMBERS = np.array([letter_number(chr(i).lower()) for i in range(256)])


def letter_trigrams(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probabilities of a letter after two others, from all texts."""

    def count(batches):
        total = np.zeros(LETTERS**3, dtype=np.int64)

        def add(texts: list[bytes]) -> None:
            # two blanks part the texts; pieces of bounded size overlap by two letters
            joined = b"".join(b"  " + text for text in texts) + b"  "
            for start in range(0, len(joined) - 2, LETTERS_AT_ONCE):
                code = _NUMBERS[np.frombuffer(joined[start : start + LETTERS_AT_ONCE + 2], dtype=np.uint8)]
                np.add(total, np.bincount((code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:], minlength=LETTERS**3), out=total)

        for batch in batches:
            texts, size = [], 0
            for text in batch.column("text"):
                texts.append((text.as_py() or "").encode("latin-1", "replace"))
                size += len(texts[-1])
                if size > LETTERS_AT_ONCE:
                    add(texts)
                    texts, size = [], 0
            add(texts)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["trigram", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(LETTERS**3, 0.05)
    counts[rows["trigram"].to_numpy(dtype=np.int64)] += rows["n"].to_numpy(dtype=float)
    counts = counts.reshape(LETTERS**2, LETTERS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32).ravel()


def restore(word: str, model: list[float]) -> str:
    """The likeliest letters behind a disguised word."""
    best = {(0, 0): (0.0, "")}
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        sign, length = run[1], len(run[0])
        choices = [(sign, 0.0)] if sign.isalpha() else [(x, DISGUISED) for x in LOOKALIKES.get(sign, "")]
        if length > 1:
            choices += [(x * 2, cost) for x, cost in choices]
        if sign in SEPARATORS:
            choices.append(("", SEPARATED))
        after: dict = {}
        for (a, b), (score, text) in best.items():
            for letters, cost in choices or [("", 0.0)]:
                x, y, total = a, b, score + cost
                for letter in letters:
                    z = letter_number(letter)
                    total, x, y = total + model[(x * LETTERS + y) * LETTERS + z], y, z
                if (x, y) not in after or total > after[x, y][0]:
                    after[x, y] = (total, text + letters)
        best = after
    return max((score + model[(a * LETTERS + b) * LETTERS], text) for (a, b), (score, text) in best.items())[1]


class WordReader:
    """Plain forms of the words of a text, remembering those seen before."""

    def __init__(self, model: np.ndarray):
        self.model, self.known, self.restored = model.tolist(), {}, {}

    def restore(self, word: str) -> str:
        if word not in self.restored:
            if len(self.restored) > 500_000:
                self.restored.clear()
            self.restored[word] = restore(word, self.model)
        return self.restored[word]

    def forms(self, word: str) -> set[str]:
        """The word without punctuation, and what it may disguise; a last ``!`` can be either."""
        whole = word.strip(STOPS)
        return {word.strip(EDGES), *(self.restore(x) for x in {whole, whole.rstrip("!" + STOPS)} if DISGUISE.search(x))}

    def words(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        return {*text.split(), *(m[0] for m in SPACED.finditer(text))}


def features(form: str) -> list[str]:
    """A word and its beginnings, which stand for its inflected and compound forms."""
    return [form, *(form[:n] + "~" for n in range(3, min(len(form), 9)))] if len(form) > 2 else []


class ToxicityScorer:
    """Scores texts from 0 to 1 by the disguise-free words that mark toxic documents."""

    def __init__(self, labelled: DataFrame, model: np.ndarray):
        """Fit on ``labelled`` (text, toxic), which goes to the driver; take a sample of a large table."""
        self.model = model
        rows = labelled.filter("toxic IS NOT NULL").select("text", "toxic").toPandas()
        # which texts give word weights must not depend on the order of partitions
        rows = rows.iloc[np.argsort([crc32((t or "").encode()) for t in rows["text"]], kind="stable")]
        texts, toxic = rows["text"].tolist(), rows["toxic"].to_numpy(dtype=float)
        reader, counts = WordReader(model), (Counter(), Counter())
        for number, (text, label) in enumerate(zip(texts, toxic)):
            if number % 3:
                counts[int(label)].update({x for w in reader.words(text) for form in reader.forms(w) for x in features(form)})
        learned = np.arange(len(toxic)) % 3 > 0
        ones, zeros = toxic[learned].sum() + 1, (1 - toxic[learned]).sum() + 1
        self.weights = {}
        for feature, n in counts[1].items():
            odds = np.log((n + 0.5) / ones) - np.log((counts[0][feature] + 0.5) / zeros)
            if odds > 1 and n * min(odds, np.log((ones + zeros) / ones)) > LEAST_EVIDENCE:
                self.weights[feature] = float(odds)
        self._reader = None
        self.logistic = np.array([1.0, 0.0, -3.0])
        if len(toxic) > 2:
            self.logistic = fit_logistic(np.array([self.measure(t) for t in texts[::3]]), toxic[::3], ridge=0.1)
        self._reader = None

    def measure(self, text: str | None) -> tuple[float, float]:
        """The greatest word weight and the number of weighty words."""
        if self._reader is None:
            self._reader = WordReader(self.model)
        reader, known, found = self._reader, self._reader.known, []
        for word in reader.words(text):
            weight = known.get(word)
            if weight is None:
                if len(known) > 500_000:
                    known.clear()
                weight = known[word] = max((self.weights.get(x, 0.0) for form in reader.forms(word) for x in features(form)), default=0.0)
            if weight:
                found.append(weight)
        return (max(found), np.log1p(len(found))) if found else (0.0, 0.0)

    def score(self, text: str | None) -> float:
        a, b, c = self.logistic
        x, y = self.measure(text)
        return float(1 / (1 + np.exp(-np.clip(a * x + b * y + c, -30, 30))))


def score_toxicity(docs: DataFrame, scorer: ToxicityScorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and toxicity ``score`` of every row; NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches):
        scorer = shared.value
        for batch in batches:
            scores = [scorer.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(score, f"id {chosen.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; one in five is held out from learning labels."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, source_dir, "labels").filter(~held_out)
    scorer = ToxicityScorer(labelled_sample(docs, labels, "toxic", TRAINING_ROWS), letter_trigrams(docs))
    return score_toxicity(docs, scorer).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
