import math
import random
from collections import Counter

import numpy as np
import pytest

from eventlake.llm.language_model import RATE, REFINE_EVERY, ContextMixer, context_counts, fit_weights, score_texts

PLAIN = "the and of thing river stone walk under light morning green table paper window carry silent".split()


def test_scores_match_a_plain_count_and_prefer_likely_texts(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(PLAIN, weights=range(16, 0, -1), k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["The\nTHE  Ünder", None, "", " \t ", "river " * 20_000]
    rows = list(enumerate(texts))
    training = [t for i, t in rows if i % 3]
    schema = "doc_id long, text string, word string"
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], schema)
    got = {r.doc_id: r for r in score_texts(docs, docs.filter("doc_id % 3 <> 0")).collect()}

    def tokens(text):
        return [w.decode() for w in (text or "").encode().lower().split()] + ["<end>"]

    counts = Counter(w for t in training for w in tokens(t))
    total = sum(counts.values())
    for number, text in rows:
        words, row = tokens(text), got[number]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    held = [got[i] for i in range(0, 300, 3)]
    assert sum(r.score for r in held) > 1.05 * sum(r.base_score for r in held)
    odd = spark.createDataFrame([(1, "the river and the stone", ""), (2, "qzx vvkj 0x1 #### jjq pq", "")], schema)
    likely, unlikely = sorted(score_texts(odd, docs).collect(), key=lambda r: r.doc_id)
    assert likely.bits_per_byte < 2 < unlikely.bits_per_byte
    assert score_texts(odd.limit(0), docs).count() == 0
    assert score_texts(odd, docs.limit(0)).count() == 2


def test_weights_learn_within_short_texts_and_from_all_training_texts(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(PLAIN, k=rng.randint(0, 80))) for _ in range(400)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    mixer = ContextMixer(context_counts(docs))
    weights = fit_weights(docs, lambda: mixer)
    left, before = (np.abs(sum(mixer.slopes(t, w) for t in texts)[:24]).max() for w in (weights, mixer.first_weights()))
    assert left < 0.02 * before
    assert (fit_weights(docs.coalesce(1), lambda: mixer) == weights).all()

    def one_by_one(text):
        inputs, own, bits = mixer.inputs(text) / 16, weights.astype(float), 0.0
        for first in range(0, inputs.shape[1], REFINE_EVERY):
            part = inputs[:, first : first + REFINE_EVERY]
            against = np.exp(-(part * own[:, None]).sum(axis=0))
            bits += np.log2(1 + against).sum()
            own = own + RATE * (part * (against / (1 + against))).sum(axis=1)
        return bits

    odd = [None, "", "a", "the river", "qzx vvkj " * 40, *texts[:20], "Ünder " * 300]
    assert mixer.bits(odd, weights) == pytest.approx([one_by_one(t) for t in odd], rel=1e-4)
    fixed = np.log2(1 + np.exp(-(mixer.inputs(odd[4]) / 16 * weights[:, None]).sum(axis=0))).sum()
    assert mixer.bits([odd[4]], weights)[0] < 0.95 * fixed
    assert len(mixer.bits([], weights)) == 0
