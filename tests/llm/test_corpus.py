"""Corpus operators on small tables made up here, against brute force and round trips."""

import hashlib
import json
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.llm import (
    chat, class_model, common, components, encoding, exact_copies, language, licenses, mixing, packing, quality, records, set_join,
)

WORDS = "river stone quiet market lantern copper willow harbour thunder meadow saffron ladder".split()
SCHEMA = "doc_id long, text string, lang string, kept string, component_id string"


def made_text(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Null and empty texts, a null id, repeated rows, copies, near copies and a long text."""
    base = made_text(1, 120)
    near = " ".join(w if i != 60 else "changed" for i, w in enumerate(base.split()))
    texts = [base, near, base, made_text(2, 90), None, "", "  \n ", "one two", "ONE two", made_text(3, 9000), "né İK\x00 a,b <|x|>", near]
    found = [(i, t, "en" if i % 3 else None, "x", "y") for i, t in enumerate(texts)]
    return found + [found[3], (None, made_text(4, 60), "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_cached_encoder_equals_tokenizer(rows):
    from tokenizers import Tokenizer
    path = encoding.default_tokenizer_path()
    texts = [t or "" for _, t, *_ in rows] + ["<|endoftext|> A<|ENDOFTEXT|>b", "it's क़ 12", "Étoile élan! é. word)., word'' ΑΣ. ǅ a\u0301b ½x² ß?", "a-b a_b x.y@z.org <|endoftext|>."]
    plain, cached = Tokenizer.from_file(path), encoding.WordEncoder(path, max_words=50)
    for text in texts:
        assert cached.encode_text(text.encode()).tolist() == plain.encode(text, add_special_tokens=False).ids


@given(st.sets(st.integers(0, 2**40), max_size=200))
@settings(max_examples=40, deadline=None)
def test_golomb_codes_round_trip(values):
    ordered = np.array(sorted(values), np.int64)
    assert exact_copies.golomb_decode(exact_copies.golomb_encode(ordered)).tolist() == ordered.tolist()


def test_exact_copies(docs, rows, empty):
    found = exact_copies.find_exact_copies(docs).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max(ids, key=lambda i: -1 if i is None else i)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.find_exact_copies(empty).count() == 0


def test_packing_places_every_token_once(docs, rows, empty):
    placed = packing.pack_documents(docs, end_id=1, capacity=256).collect()
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    lengths = np.array([r.length for r in placed])
    assert packing.lower_bound(lengths, 256) <= len(sequences) <= packing.lower_bound(lengths, 256) + 1
    assert sum(r.piece == 0 for r in placed) == len(rows)
    encoder = encoding.WordEncoder(encoding.default_tokenizer_path())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*encoder.encode([(text or "").encode()])[0].tolist(), 1]
        expected.update((doc_id, i, tuple(ids[i:i + 256])) for i in range(0, len(ids), 256))
    assert Counter((r.doc_id, r.start, tuple(r.ids)) for r in placed) == expected
    assert packing.pack_documents(empty, end_id=1).count() == 0


def test_lower_bound_holds_and_can_exceed_the_sum():
    assert packing.lower_bound(np.array([60] * 5), 100) == 5
    draw = np.random.default_rng(1)
    for _ in range(30):
        lengths = draw.integers(1, 101, 40)
        assert packing.lower_bound(lengths, 100) <= len(packing.best_fit_decreasing(lengths, 100)[2])


def test_records_round_trip_and_notice_damage(spark, docs, rows, scratch):
    records.write_records(docs, scratch + "/ids", end_id=2)
    index = records.read_index(spark, scratch + "/ids")
    back = records.read_records(index.repartition(4), scratch + "/ids", lambda ids: zlib.crc32(ids.astype("<u4")), "crc").orderBy("start").collect()
    encoder = encoding.WordEncoder(encoding.default_tokenizer_path())
    start = 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in back] == [r[0] for r in ordered]
    for r, (_, text, *_rest) in zip(back, ordered):
        ids = np.append(encoder.encode([(text or "").encode()])[0], np.uint32(2))
        assert (r.start, r.n_tokens, r.crc) == (start, len(ids), zlib.crc32(ids.astype("<u4")))
        start += len(ids)
    record = bytearray(records.frame(np.array([1, 70000], np.uint32)))
    assert records.unframe(bytes(record)).tolist() == [1, 70000]
    record[15] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(record))


def brute_links(rows, words, percent):
    sets = []
    for doc_id, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets.append((doc_id, {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()))
    least = {i: i for i in range(len(sets))}
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    return sets, least


def test_set_join_equals_brute_force(spark, docs, rows, empty):
    draw, chain = random.Random(5), made_text(9, 80).split()
    made = [r for r in rows if r[0] is not None]
    for i in range(40):  # a chain of small changes: its ends are far apart, and linked
        chain[draw.randrange(len(chain))] = f"new{i}"
        made.append((100 + i, " ".join(chain), "en", "x", "y"))
    sets, least = brute_links(made, 3, 80)
    found = set_join.link_similar(spark.createDataFrame(made, SCHEMA).repartition(4), words=3, percent=80).collect()
    groups = {}
    for i, (doc_id, _) in enumerate(sets):
        groups.setdefault(least[i], []).append(doc_id)
    expected = Counter((doc_id, len(s), min(groups[least[i]])) for i, (doc_id, s) in enumerate(sets))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    links = Counter((doc_id, sum(i != j and bool(a and b) and 100 * len(a & b) >= 80 * len(a | b) for j, (_, b) in enumerate(sets)))
                    for i, (doc_id, a) in enumerate(sets))
    assert Counter((r.doc_id, r.n_links) for r in found) == links and max(n for _, n in links) > 3
    assert set_join.link_similar(empty).count() == 0


def test_shared_shingles_need_little_memory():
    draw, size = np.random.default_rng(4), 100_000
    sent = [np.unique(draw.integers(0, 1 << 21, size)) for _ in range(10)]
    places = [draw.integers(0, 50, len(v)).astype(np.uint32) for v in sent]
    messages = [exact_copies.golomb_encode(v + np.arange(len(v))) for v in sent]
    met = np.bincount(np.concatenate(sent))
    tracemalloc.start()
    counts = set_join.count_shared(messages, [p.tobytes() for p in places])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for v, p, c in zip(sent, places, counts):
        assert np.frombuffer(c, np.uint32).tolist() == np.bincount(p[met[v] > 1], minlength=50).tolist()
    assert peak < 5 * 8 * sum(map(len, sent))


def test_long_texts_go_to_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    found = common.store_in_small_batches(spark.range(0, 2500, 1, 1).mapInArrow(sizes, "n long"), "sizes").collect()
    assert sum(r.n for r in found) == 2500 and max(r.n for r in found) <= common.TEXTS_PER_BATCH
    assert spark.conf.get(setting) == before


def test_components_of_a_long_path(spark):
    order = random.Random(3).sample(range(60), 60)
    path = spark.createDataFrame(list(zip(order[:-1], order[1:])) + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(path).collect()}
    assert found == {i: 0 for i in range(60)} | {100: 100, 101: 100}


def test_language_of_unseen_texts(spark, empty):
    speech = {"xx": "the of and with that this river stone", "yy": "der und mit dass nicht eine fluss stein"}
    draw = random.Random(2)
    made = [(i, " ".join(draw.choices(speech[lang].split(), k=40)), lang, "", "") for i in range(80) for lang in speech]
    known = language.learn_dictionaries(spark.createDataFrame(made[:100], SCHEMA))
    found = language.identify_language(spark.createDataFrame(made[100:] + [(-1, None, "xx", "", ""), (-2, "12 !", "xx", "", "")], SCHEMA), known).collect()
    expected = {(i, lang) for i, _, lang, *_ in made[100:]} | {(-1, "und"), (-2, "und")}
    assert {(r.doc_id, r.lang_pred) for r in found} == expected and all(0 <= r.score <= 1 for r in found)
    assert language.learn_dictionaries(empty) == {}


def test_every_labelled_language_can_be_predicted(spark):
    made = [(i, made_text(i, 40), f"x{i:03}", "", "") for i in range(130)]
    known = language.learn_dictionaries(spark.createDataFrame(made, SCHEMA))
    found = language.identify_language(spark.createDataFrame(made, SCHEMA), known).collect()
    assert len(known) == 130 and {r.lang_pred for r in found} == set(known)


def test_exchange_separates_what_alternates():
    pairs = np.zeros((9, 9))
    for u in range(1, 9):
        pairs[u, [v for v in range(1, 9) if (u + v) % 2]] = 10  # odd units follow even ones
    pairs[0, 1] = pairs[2, 0] = 1
    found = class_model.exchange(pairs, 3)
    assert len(set(found[1::2])) == len(set(found[2::2])) == 1 and found[1] != found[2]


def test_class_model_counts_and_probabilities(docs, rows, empty):
    model = class_model.train(docs, head_words=20, frequent_words=10, ending_groups=5, classes=4)
    counts = Counter(w for _, t, *_ in rows for w in [*(t or "").encode().lower().split(), b"\n"])
    assert (model.tokens, model.types) == (sum(counts.values()), len(counts))
    assert np.allclose((10 ** model.transitions).sum(axis=1), 1)
    found = class_model.score(docs, model).collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        tokens = [*(text or "").encode().lower().split(), b"\n"]
        expected[doc_id, len(tokens), round(sum(np.log10((counts[w] + 1) / (model.tokens + model.types + 1)) for w in tokens), 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 4)) for r in found) == expected
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in found)
    assert class_model.score(empty, class_model.train(empty)).count() == 0


def test_quality_rejects_noise_and_repeats(spark, empty):
    made = [(i, made_text(i, 80), "en", "", "") for i in range(60)]
    odd = [(100, " ".join("#%&" + w[::-1] + "$$*" for w in made_text(7, 80).split()), "en", "", ""), (101, "again and " * 60, "en", "", ""),
           (102, None, None, None, None), (103, "a\na\n\nb", "en", "", "")]
    found = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(made + odd, SCHEMA)).collect()}
    assert {i for i, r in found.items() if r.kept} == set(range(60))
    assert found[101].n_repeat_words == 120 and found[103].n_dup_lines == 1 and found[102].n_words == 0
    assert quality.judge_documents(empty).count() == 0


def test_license_notices(spark, empty):
    texts = ["All rights reserved. ALL RIGHTS, reserved", "Licensed under the well known Apache License, Version 2.0", "cc-by cc", None, "general public licence"]
    found = {r.doc_id: r for r in licenses.find_notices(spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    labels = {i: [(s.label, s.first_word) for s in r.spans] for i, r in found.items()}
    assert labels == {0: [("reserved", 0), ("reserved", 3)], 1: [("apache-2.0", 0)], 2: [("cc-by", 0)], 3: [], 4: []}
    assert licenses.find_notices(empty).count() == 0


def test_mixing_meets_targets(spark, empty):
    made = [(i, made_text(i, 50) + (" vile" * 3 if i % 4 == 0 else ""), "en", "", "") for i in range(200)]
    labels = spark.createDataFrame([(i, "bad" if i % 4 == 0 else "good") for i in range(100)] + [(None, "bad"), (3, None)], "doc_id long, domain string")
    docs = spark.createDataFrame(made, SCHEMA)
    rates = mixing.mix(docs, labels, {"good": 1.0, "bad": 0.0})
    assert {r.doc_id for r in rates.collect() if r.rate < 0.5} == set(range(0, 200, 4))
    assert mixing.use_whole_copies(docs, rates).count() == 150
    weights, scores = mixing.learn_domains(docs, labels)
    assert mixing.fit_rates(mixing.domain_posteriors(empty, weights, scores), {"bad": 0.0, "good": 1.0}).count() == 0


def test_mixing_drops_a_rare_domain(spark):
    made = [(i, 100, [0.9999, 0.0001]) for i in range(1000)] + [(1000, 100, [0.001, 0.999])]
    posteriors = spark.createDataFrame(made, "doc_id long, tokens long, posterior array<double>")
    rates = mixing.fit_rates(posteriors, {"good": 1.0, "bad": 0.0}).collect()
    assert [r.doc_id for r in rates if r.rate < 0.5] == [1000]


def test_chat_layout_looks_at_every_message(spark):
    # Made-up records: a later message names its text differently; a text looks like a list.
    made = [{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "text": "b"}]},
            {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}, {"prompt": '[{"x": 1}]', "response": "r"}]
    found = chat.to_turns(spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(made)], "id long, record string")).collect()
    assert {r.id: r.turns and [t.text for t in r.turns] for r in found} == {0: None, 1: ["a", "b"], 2: ['[{"x": 1}]', "r"]}


def test_chat_layouts_and_round_trip(spark):
    says = "a <|end|> \\<\\| <|turn|>user\n\\"  # made up: looks like control strings
    made = [{"prompt": says, "response": "r"}, {"instruction": "i", "input": "", "output": says}, {"messages": [{"role": "a\nb", "content": says}]},
            {"conversations": [{"from": "human", "value": says}, {"from": "gpt", "value": None}]}, {"unknown": 1}]
    records_ = spark.createDataFrame([(i, json.dumps(r), "t") for i, r in enumerate(made)] + [(9, None, "t"), (10, "{broken", "t")], "id long, record string, formatted string").drop("formatted")
    done = chat.format_turns(chat.to_turns(records_))
    found = {r.id: r for r in done.select("id", chat.read_turns().alias("turns"), chat.read_learned().alias("learned")).collect()}
    turns = {i: r.turns and [tuple(t) for t in r.turns] for i, r in found.items()}
    assert turns == {0: [("user", says), ("assistant", "r")], 1: [("user", "i"), ("assistant", says)], 2: [("a\nb", says)],
                     3: [("user", says), ("assistant", "")], 4: None, 9: None, 10: None}
    assert (found[0].learned, found[1].learned, found[2].learned) == ("r", says, "")
    assert done.where(F.col("formatted").isNotNull()).count() == 4
