"""The filter audit against applying the filters one after the other."""

import re
from collections import Counter
from itertools import permutations

from eventlake.llm.filter_interactions import FILTERS, count_failures, document_filter_interactions, filter_interactions

DOCUMENTS = "doc_id long, text string, lang string, failed string, part string"
LABELS = "doc_id long, quality int, toxic int"
LONG = " ".join(f"word{i}" for i in range(120))


def _brute_force(documents, labels):
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, t in labels if t == 1}
    first = {}
    for doc_id, text, *_ in documents:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    judged = []
    for doc_id, text, lang, *_ in documents:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        judged.append((lang or "", {f for f, failed in fails.items() if failed}, doc_id in good, doc_id in toxic))
    rows, shapley = [], Counter()
    for part in {j[0] for j in judged}:
        for order in permutations(FILTERS):
            left = [j for j in judged if j[0] == part]
            for step, f in enumerate(order, 1):
                lost = [j for j in left if f in j[1]]
                left = [j for j in left if f not in j[1]]
                failing = [j for j in judged if j[0] == part and f in j[1]]
                shapley[part, f] += len(lost)
                rows.append((part, "".join(order), step, len(left), len(lost), len(failing) - len(lost),
                             sum(j[1] == {f} for j in failing), sum(j[2] for j in lost), sum(j[3] for j in lost)))
    return {(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows}


def test_every_order_matches_filtering_step_by_step(spark):
    documents = [
        (1, LONG, "en"), (2, LONG, "en"), (3, LONG, "fr"), (3, LONG, "fr"), (None, LONG, "en"), (None, LONG, None), (4, None, None), (5, "", "en"),
        (6, LONG + " # ", "en"), (7, "a b " * 30_000, "en"), (8, "A\x0bB C é", "fr"), (9, LONG.upper(), "en"), (9, "other", "en"), (10, "   ", "fr"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (6, None, 1), (7, 0, 1), (99, 1, 1), (None, 1, 1)]
    # columns that the audit uses itself must not disturb it
    frame = spark.createDataFrame([(*d, "x", "y") for d in documents], DOCUMENTS)
    found = filter_interactions(count_failures(frame, spark.createDataFrame(labels, LABELS)), FILTERS).collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(r) for r in found} == _brute_force(documents, labels)


def test_no_documents_give_no_rows(spark):
    failures = count_failures(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert filter_interactions(failures, FILTERS).isEmpty()


def test_the_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert {tuple(r) for r in document_filter_interactions(spark, folder).collect()} == _brute_force(documents, labels)
