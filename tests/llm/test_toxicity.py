import random

from eventlake.llm.toxicity import ToxicityScorer, letter_trigrams, restore, score_toxicity

PLAIN = "the and of thing river stone walk under light morning green table paper window carry silent".split()


def test_reads_signs_at_the_edges_set_apart_and_doubled_letters(spark):
    rng = random.Random(5)
    rows = []
    for number in range(600):
        words = rng.choices(PLAIN, k=30)
        if number % 5 == 0:  # insults made up for the test
            words[rng.randrange(30)] = rng.choice(["imbecile", "stooge", "dimwit"])
        rows.append((number, " ".join(words), int(number % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = ToxicityScorer(docs, letter_trigrams(docs))
    for word in ("!mbecile", "!mbec!le!", "$ t o o g e", "d ! m w ! t", '"$ t o o g e".', "d i m w i +", "ddimwit", "diimmwiit", "$tooge"):
        assert scorer.score(f"the river {word} under light") > 0.5, word
    for word in ("window!", "!", "$ 5", "sttone", "$ t o n e", "- - - -"):
        assert scorer.score(f"the river {word} under light") < 0.5, word


def test_learns_marked_words_and_sees_through_disguises(spark):
    rng = random.Random(2)
    rows = []
    for number in range(600):
        words = rng.choices(PLAIN, k=30)
        if number % 5 == 0:  # insults made up for the test
            words[rng.randrange(30)] = rng.choice(["blockhead", "dimwit"])
        rows.append((number, " ".join(words), int(number % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = letter_trigrams(docs)
    scorer = ToxicityScorer(docs, model)
    for word in ("dimwit", "DIMWIT!", "d1mw1t", "d i m w i t", "diiiimwit", "b.l.o.c.k.h.e.a.d", "bl0ckhe@d"):
        assert scorer.score(f"the river {word} under light") > 0.5, word
    for word in ("window", "r1ver", "s t o n e", "", "42"):
        assert scorer.score(f"the river {word} under light") < 0.5, word
    assert restore("st0ne", model.tolist()) == "stone"
    odd = spark.createDataFrame([(None, None, 1), (5, "", 2), (5, "", 2), (6, "dimwit " * 50_000, 3)], "doc_id long, text string, score int")
    assert sorted(r.score > 0.5 for r in score_toxicity(odd, scorer).collect()) == [False, False, False, True]
    assert score_toxicity(odd.limit(0), scorer).count() == 0
