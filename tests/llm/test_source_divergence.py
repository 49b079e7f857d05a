"""The divergence of sources against a direct computation term by term."""

import re
from collections import Counter, defaultdict

import numpy as np

from eventlake.llm import source_divergence
from eventlake.llm.source_divergence import document_source_divergence

DOCUMENTS = "doc_id long, text string, lang string, source string, term string, count long"


def _brute_force(documents):
    counts, having, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in documents:
        text, lang, source = text or "", lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        having[lang].update(set(terms))
        sources[lang].add(source)
    rows = set()

    def rank(values, *key):
        ordered = sorted(values, key=lambda v: (-v[1], v[0].encode()))
        return {(*key, item, value, place) for place, (item, value) in enumerate(ordered, 1)}

    for lang, names in sources.items():
        kept = [t for t, n in having[lang].items() if n >= 3]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            rows |= rank([(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in names if o != s], lang, s, "pair")
            typical = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            rows |= {r for r in rank(typical, lang, s, "term") if r[-1] <= 200}
    return rows


def _frame(spark, documents):
    return spark.createDataFrame([(n, *d, "x", 7) for n, d in enumerate(documents)], DOCUMENTS)


def test_odd_documents(spark):
    documents = [
        ("Straße ÉTÉ été naïve", "de", "a"), ("Straße ÉTÉ alpha-beta", "de", "b"), ("straße ÉTÉ 123", "de", None), ("straße ALPHA alpha", "de", "a"),
        (None, None, None), ("", "fr", "only"), ("!!! 42", "de", "silent"), ("one two", "xx", "a"), ("one two", "xx", "b"), ("one two", "xx", "b"),
        ("beta " * 50_000 + "alpha beta", "de", "long"), ("beta", "de", "b"),
    ]
    found = [tuple(r) for r in source_divergence.source_divergence(_frame(spark, documents)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _brute_force(documents)


def test_no_documents_give_no_rows(spark):
    assert source_divergence.source_divergence(_frame(spark, [])).isEmpty()


def test_blocks_of_any_width_agree(monkeypatch):
    counts = np.random.default_rng(5).zipf(1.5, (60, 4)).clip(max=10**12)
    sizes = dict(zip("abcd", counts.sum(axis=0).tolist()))
    found = []
    for columns in (1, 7, 10_000):
        monkeypatch.setattr(source_divergence, "MAX_COLUMNS", columns)
        language = source_divergence._Language(len(counts), sizes)
        language.add(counts)
        found.append(language.values.tolist())
    assert found[0] == found[1] == found[2] and found[0][0][1] > 0


def test_the_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()]
    assert {tuple(r) for r in document_source_divergence(spark, folder).collect()} == _brute_force(documents)
