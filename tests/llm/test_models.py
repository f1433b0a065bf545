"""Corpus models on small made-up texts, and the whole pipeline from raw documents to sequences."""

import math
import random
from collections import Counter

import numpy as np

import corpus_pipeline
from tallyspark.llm import class_model, language, mixing, quality

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = "ka lo mi ren tas vul wen dor pel sun gar hif".split()


def made_words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.choice([1, 2, 3]))) for _ in range(n)]


def test_class_scores_equal_their_definition(spark):
    draw, words = random.Random(3), made_words(1, 60)
    texts = [" ".join(draw.choices(words, k=30)) for _ in range(40)] + ["", None, "unseen words here", words[0] + "\n" + words[1].upper()]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    model = class_model.train(docs.where("doc_id < 40"), classes=5, frequent_words=12, ending_groups=4, head_words=30)
    counts = Counter(w for t in texts[:40] for w in [*t.encode().split(), b"\n"])
    assert 10 < len(model.head) <= 31 and all(counts[w] == n for w, (n, _) in model.head.items())
    class_of = lambda w: model.head[w][1] if w in model.head else model.endings.get(w[-3:], model.other)
    for r in class_model.score(docs, model).collect():
        total, before = 0.0, 0
        for w in [*(texts[r.doc_id] or "").encode().lower().split(), b"\n"]:
            c = class_of(w)
            seen = counts[w] - model.discount if counts[w] else model.discount
            total += model.transitions[before, c] + math.log10(seen) - model.class_tokens[c]
            before = c
        assert abs(r.score - total) < 1e-6


def test_a_word_beyond_the_first_is_classed_by_its_neighbours(spark):
    # Words of two kinds take turns. The last of each kind are too rare to be clustered on the driver, and
    # all have the same ending.
    draw = random.Random(1)
    kinds = [[f"{side}{i}xyz" for i in range(n + 6)] for side, n in (("p", 9), ("q", 3))]
    often = [[40] * 9 + [10] * 6, [120] * 3 + [10] * 6]
    texts = [" ".join(draw.choices(kinds[i % 2], often[i % 2])[0] for i in range(60)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    model = class_model.train(docs, classes=3, frequent_words=12, ending_groups=1, sweeps=6)
    classes = [{model.head[w.encode()][1] for w in kind} for kind in kinds]
    assert [len(c) for c in classes] == [1, 1] and classes[0] != classes[1]


def test_a_rare_language_keeps_its_model(spark):
    draw, small, large = random.Random(2), made_words(1, 80), [w[::-1] + "e" for w in made_words(2, 900)]
    few = [(i, " ".join(draw.choices(small, k=60)), "small") for i in range(12)]
    many = [(100 + i, " ".join(draw.choices(large, k=600)), "large") for i in range(200)]
    alone, beside = (quality.fit_ngram_model(spark.createDataFrame(rows, SCHEMA), max_ngrams=3_000) for rows in (few, few + many))
    words = [w.encode() for w in small]
    assert np.allclose(alone.words(words, "small")[0], beside.words(words, "small")[0])


def test_a_model_too_large_to_send_gives_the_same_perplexity(spark):
    draw, words = random.Random(4), made_words(3, 300)
    rows = [(i, " ".join(draw.choices(words, k=1 + i)), [None, "a", "b"][i % 3]) for i in range(60)]
    rows += [rows[7], (90, None, "a"), (91, "## $$ never met ##", "b"), (92, "#### &&&&", "c")]  # made up; symbols teach nothing
    docs = spark.createDataFrame(rows, SCHEMA)
    sent, joined = (sorted(quality.measure(docs, quality.fit_ngram_model(docs, **limit)).collect(), key=str) for limit in ({}, {"max_ngrams": 1}))
    assert len(sent) == len(rows) and [r[:-1] for r in sent] == [r[:-1] for r in joined]
    assert np.allclose(*([math.nan if r[-1] is None else r[-1] for r in found] for found in (sent, joined)), equal_nan=True)


def test_repeated_words_of_a_text_with_very_many(monkeypatch):
    numbers = np.array([1, 2, 3, 9, 1, 2, 3, 7, 2**21 + 5, 3, 8, 4])
    assert quality._repeated_words(numbers) == quality._repeated_words(np.where(numbers > 100, 50, numbers)) == 6


def test_other_numerals_are_no_letters(spark):
    known = {"en": (b"the of and with that river stone" * 4, 0.5), "de": (b"der und mit dass nicht fluss stein" * 4, 0.5)}
    rows = [(0, "½ ²", None), (1, "Ⅶ", None), (2, "12 _", None), (3, "the of and with that river stone the of and with that", None), (4, "", None)]
    found = {r.doc_id: r.lang_pred for r in language.identify_language(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "en", 4: "und"}


def test_mixing_without_labels_uses_everything_once(spark):
    docs = spark.createDataFrame([(1, "a b, c", "en"), (2, None, None), (2, None, None)], SCHEMA)
    labels = spark.createDataFrame([(1, None), (None, "good"), (77, "good")], "doc_id long, domain string")
    for table, n in ((docs, 3), (docs.where("false"), 0)):
        rates = mixing.mix(table, labels, {"good": 1.0})
        assert sorted((r.doc_id, r.tokens, r.rate) for r in rates.collect()) == [(1, 4, 1.0), (2, 0, 1.0), (2, 0, 1.0)][:n]
        assert mixing.use_whole_copies(table, rates).count() == n


def test_pipeline_keeps_one_clean_document_of_each_group(spark, scratch):
    draw, words = random.Random(6), made_words(5, 400)
    good = [" ".join(draw.choices(words, k=90)) for _ in range(120)]
    near = good[0].split()
    near[45] = "changed"
    toxic = [" ".join([*draw.choices(words, k=80), *["vile"] * 4]) for _ in range(40)]  # "vile" stands for abuse
    rows = [(i, t) for i, t in enumerate(good)] + [(500, good[3]), (501, good[3]), (502, " ".join(near)), (503, None), (504, ""), (505, "too short"),
                                                   (506, "again and " * 60), (507, " ".join("#%&" + w[::-1] + "$$*" for w in good[7].split()))]
    rows += [(600 + i, t) for i, t in enumerate(toxic)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 60)] + [(600 + i, 1, 1) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert kept == (set(range(120)) - {3}) | {501}  # of equal texts the last stays, of similar ones the first
    assert max(r.offset + r.length for r in packed) <= 4096 and all(len(r.ids) == r.length for r in packed)
