"""How likely texts are under models of the corpus.

The main model predicts a text bit by bit. Several hashed contexts (the last two bytes, the last four,
the word so far) each predict the next bit from counts over the corpus; a logistic mixer combines
them by weights that depend on the bit's position in its byte and that go on learning within each
text. A unigram word model with additive smoothing serves as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.components import stored
from eventlake.llm.samples import hashed_sample, most_frequent
from eventlake.llm.windows import Words, fingerprints, mix
from eventlake.sources.tables import read_table

#: Slots of each context's table, as a power of two.
CONTEXT_BITS = (13, 14, 14)
#: Contexts gathered before they are counted together.
COUNT_AT_ONCE = 4_000_000
#: Words whose counts every worker holds; all others are looked up in a join.
COMMON_WORDS = 500_000
#: Bytes after which the mixer's weights are refined, and by how much.
REFINE_EVERY, RATE = 4, 0.008
#: Newton steps that fit the mixer's first weights: on a few texts, which gives a good start, and then on
#: all training texts, a pass for each.
START_TEXTS, START_STEPS, WEIGHT_STEPS = 300, 8, 2
#: Bytes of text that are scored side by side, about.
BYTES_AT_ONCE = 4_000_000
END = 0
#: Log-odds count as this much at most, since more would overflow.
MOST_ODDS = np.float32(80)


def _slot(values: np.ndarray, bits: int) -> np.ndarray:
    return mix(values) >> np.uint64(64 - bits)


#: The slot of every two bytes.
_TWO_BYTES = _slot(np.arange(1, 1 + (1 << 16), dtype=np.uint64), CONTEXT_BITS[0]).astype(np.int64)


def contexts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text with an end mark, and the slot of each context for every byte."""
    padded = bytes(4) + (text or "").encode() + bytes([END])
    data = np.frombuffer(padded, dtype=np.uint8)[4:]
    # the four bytes before each one, the last of them lowest
    four = np.ndarray(len(data), dtype=">u4", buffer=padded, strides=(1,)).astype(np.uint32)
    place = np.arange(len(data))
    start = np.concatenate([[0], np.maximum.accumulate(np.where(data <= 32, place + 1, 0))[:-1]])
    slots = np.empty((len(CONTEXT_BITS), len(data)), dtype=np.int64)
    slots[0] = _TWO_BYTES[four.astype(np.uint16)]
    slots[1] = _slot(four + np.uint64(1), CONTEXT_BITS[1])
    slots[2] = _slot(fingerprints(data, start, place), CONTEXT_BITS[2])
    return data, slots


def context_counts(docs: DataFrame, text_col: str = "text") -> list[np.ndarray]:
    """For each context, how often each byte followed in each slot, over all texts."""
    offsets = np.cumsum([0, *(256 << bits for bits in CONTEXT_BITS)])

    def count(batches):
        total = np.zeros(offsets[-1], dtype=np.int64)
        waiting, size = [], 0
        for batch in batches:
            for text in batch.column("text"):
                data, slots = contexts(text.as_py())
                waiting.append((slots * 256 + offsets[:-1, None] + data).ravel())
                size += waiting[-1].size
                if size > COUNT_AT_ONCE:
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        seen = np.flatnonzero(total)
        for first in range(0, len(seen), 100_000):
            part = seen[first : first + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["cell", "n"])

    cells = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(offsets[-1])
    total[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return [total[a:b].reshape(-1, 256) for a, b in zip(offsets, offsets[1:])]


def bit_evidence(counts: np.ndarray) -> np.ndarray:
    """For each slot and byte, the log-odds given to each of the byte's bits, in sixteenths.

    The eight small integers of a byte are packed into one 64-bit number.
    """
    out = np.zeros((*counts.shape, 8), dtype=np.int8)
    for bit in range(8):
        halves = counts.reshape(len(counts), 1 << bit, 2, -1).sum(axis=3) + 0.3
        odds = np.log(halves[:, :, 1] / halves[:, :, 0])
        signed = np.stack([-odds, odds], axis=2)
        out[:, :, bit] = np.repeat(np.clip(np.rint(16 * signed), -127, 127).reshape(len(counts), -1), 128 >> bit, axis=1)
    return out.reshape(-1, 8).view(np.int64).ravel()


class ContextMixer:
    """Mixes the predictions of all contexts; weights have a row for each and a column for each bit."""

    def __init__(self, counts: list[np.ndarray]):
        self.evidence = [bit_evidence(c) for c in counts]
        self.cells = [(c.shape, np.flatnonzero(c).astype(np.int32), c[c > 0]) for c in counts]

    def __getstate__(self) -> list[tuple]:
        """Only the counts travel to the workers; what follows from them takes far more space."""
        return self.cells

    def __setstate__(self, cells: list[tuple]) -> None:
        counts = [np.zeros(shape) for shape, _, _ in cells]
        for table, (_, place, n) in zip(counts, cells):
            table.flat[place] = n
        self.__init__(counts)

    def first_weights(self) -> np.ndarray:
        return np.full((len(self.evidence), 8), 1 / len(self.evidence), dtype=np.float32)

    def inputs(self, text: str | None) -> np.ndarray:
        """For each context and byte, the log-odds in sixteenths for the bits that came."""
        data, slots = contexts(text)
        return np.stack([e[s * 256 + data] for e, s in zip(self.evidence, slots)]).view(np.int8).reshape(len(slots), -1, 8)

    def slopes(self, text: str | None, weights: np.ndarray) -> np.ndarray:
        """How a text's log-likelihood changes with the weights: the first derivatives, then the negative second ones."""
        inputs = np.ascontiguousarray(self.inputs(text).transpose(2, 0, 1), dtype=np.float32) / np.float32(16)
        against = _odds_against(weights.T[:, None] @ inputs)
        missed = against / (1 + against)
        across = inputs.transpose(0, 2, 1)
        return np.concatenate([(missed @ across).ravel(), (inputs * (missed * (1 - missed)) @ across).ravel()]).astype(np.float64)

    def bits(self, texts: list[str | None], weights: np.ndarray) -> np.ndarray:
        """Bits needed for each text and its end, with weights that go on learning within the text."""
        found = [self.inputs(t) for t in texts]
        sizes = np.array([x.shape[1] for x in found], dtype=np.int64)
        steps = -(-sizes // REFINE_EVERY)
        order = np.argsort(-steps, kind="stable")
        # texts still going on at each step, longest first, lie next to each other
        alive = len(texts) - np.searchsorted(np.sort(steps), np.arange(steps.max(initial=0)), side="right")
        first = np.cumsum([0, *alive])
        # bytes of a step lie apart and those of all texts together, eight small integers as one number
        laid = np.zeros((len(self.evidence), REFINE_EVERY, first[-1]), dtype=np.int64)
        for rank, number in enumerate(order):
            padded = np.zeros((len(laid), steps[number] * REFINE_EVERY), dtype=np.int64)
            padded[:, : sizes[number]] = found[number].view(np.int64)[:, :, 0]
            laid[:, :, first[: steps[number]] + rank] = padded.reshape(len(laid), -1, REFINE_EVERY).transpose(0, 2, 1)
        laid = laid.view(np.int8)
        # negative and for sixteenths, so that the sums are the log-odds against each bit
        own = np.tile(weights / np.float32(-16), len(texts))
        total = np.zeros(len(texts))
        for start, n in zip((8 * first).tolist(), (8 * alive).tolist()):
            part = laid[:, :, start : start + n].astype(np.float32)
            against = np.einsum("crn,cn->rn", part, own[:, :n])
            np.exp(np.minimum(against, MOST_ODDS, out=against), out=against)
            total[: n // 8] += np.log1p(against).sum(axis=0).reshape(-1, 8).sum(axis=1)
            against /= 1 + against
            own[:, :n] -= np.float32(RATE) / np.float32(256) * np.einsum("crn,rn->cn", part, against)
        bits = np.empty(len(texts))
        bits[order] = total / np.log(2)
        return bits - 8 * (steps * REFINE_EVERY - sizes)  # each bit of padding cost one


def _odds_against(odds: np.ndarray) -> np.ndarray:
    """The odds against each bit that came, given its log-odds."""
    return np.exp(np.minimum(-odds, MOST_ODDS))


def _newton_step(weights: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    count = len(weights)
    first, second = slopes[: 8 * count].reshape(8, count, 1), slopes[8 * count :].reshape(8, count, count)
    step = np.linalg.solve(second + np.eye(count), first)[:, :, 0].T
    # rounded, so that the order in which partitions are added does not show
    return np.round(weights + step, 4).astype(np.float32)


def fit_weights(training: DataFrame, mixer, text_col: str = "text") -> np.ndarray:
    """The weights under which all texts of ``training`` are likeliest; ``mixer()`` gives the mixer."""
    texts = training.select(F.col(text_col).alias("text"))
    weights = mixer().first_weights()
    size = 8 * len(weights) * (len(weights) + 1)
    start = hashed_sample(texts, "text", START_TEXTS)
    for _ in range(START_STEPS):
        weights = _newton_step(weights, sum((mixer().slopes(t, weights) for t in start), np.zeros(size)))
    for _ in range(WEIGHT_STEPS):

        def add_up(batches, weights=weights):
            total = np.zeros(size)
            for batch in batches:
                for text in batch.column("text"):
                    total += mixer().slopes(text.as_py(), weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["cell", "x"])

        rows = texts.mapInArrow(add_up, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
        total = np.zeros(size)
        total[rows["cell"].to_numpy(dtype=np.int64)] = rows["x"].to_numpy(dtype=float)
        weights = _newton_step(weights, total)
    return weights


def _side_by_side(texts: list[str | None]) -> Iterator[list[str | None]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size > BYTES_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _word_keys(text: str | None) -> np.ndarray:
    """Fingerprints of a text's words, A-Z lower-cased, and of its end (0)."""
    return np.append(Words(text, lower=True).windows(1), np.uint64(0)).view(np.int64)


def _tally(keys: list[np.ndarray]) -> pa.RecordBatch:
    word, n = np.unique(np.concatenate([*keys, np.zeros(0, np.int64)]), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n.astype(np.int64))], ["word", "n"])


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word (a 64-bit fingerprint) and the end of a text (0) occur."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _tally([_word_keys(t.as_py()) for t in batch.column("text")])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all rows of ``docs`` with models of ``training``.

    Returns id, ``n_tokens`` (words and the end), ``n_known``, ``train_tokens``, ``base_score``,
    ``score`` (both log10 probabilities) and ``bits_per_byte``. NULL texts count as empty.
    """
    sc = docs.sparkSession.sparkContext
    counts = stored(word_counts(training, text_col), "word-counts")
    tokens, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    top = most_frequent(counts, COMMON_WORDS).toPandas().sort_values("word")
    models = sc.broadcast((top["word"].to_numpy(dtype=np.int64), top["n"].to_numpy(dtype=float), ContextMixer(context_counts(training, text_col))))
    weights = fit_weights(training, lambda: models.value[2], text_col)

    def score(batches):
        words, n, mixer = models.value
        for batch in batches:
            rows, texts = [], batch.column("text").to_pylist()
            needed = np.concatenate([np.zeros(0), *(mixer.bits(group, weights) for group in _side_by_side(texts))]).tolist()
            for text, bits in zip(texts, needed):
                keys = _word_keys(text)
                at = np.minimum(np.searchsorted(words, keys), max(len(words) - 1, 0))
                common = words[at] == keys if len(words) else np.zeros(len(keys), dtype=bool)
                rows.append((len(keys), int(common.sum()), float(np.log10(n[at[common]] + 0.5).sum()), bits, bits / max(1, len((text or "").encode())), keys[~common]))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    names = ["id", "n_tokens", "n_common", "common_score", "bits", "bits_per_byte", "rare"]
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    scored = chosen.mapInArrow(score, f"id {kind}, n_tokens long, n_common long, common_score double, bits double, bits_per_byte double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
        .groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"))
    )
    unit = F.log10(F.lit(tokens + 0.5 * (distinct + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"), "bits_per_byte",
    )


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document; one in five is held out from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(docs, docs.filter(~held_out)).withColumn("held_out", held_out)
