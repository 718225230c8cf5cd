"""Corpus operators against plain Python on small made-up rows, odd ones included."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from kennel.llm import (
    cotraining, decontamination, mixing, ngram_join, sharding, suffix_dedup, token_blocks, toxicity, unit_dedup,
    vector_dedup,
)
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, source string, number string, shard string"


def _texts(seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    base = [" ".join(word() for _ in range(rng.randint(30, 90))) for _ in range(8)]
    near = [b + " " + word() for b in base[:4]] + [base[0].upper(), base[1], base[1]]
    long = " ".join(word() for _ in range(20_000))
    return [None, "", " \n\t", "one", "one", "two words", *base, *near, base[5] + "\n" + base[2], long, long[:-40]]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(i, t, [None, "a", "a", "b"][i % 4], "x", None) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ngram_groups_equal_brute_force(docs, rows, empty):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = ngram_join.near_duplicate_groups(docs, 4, 85).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), group[i]) for i in sets} and len(got) == len(rows)
    assert ngram_join.near_duplicate_groups(empty, 4, 85).count() == 0
    kept = ngram_join.one_of_each_group(docs.unionByName(docs), 4, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("trim(text) rlike '[A-Za-z]'").collect()) == sorted(
        i for i in sets if sets[i] and group[i] == i)


def _without_passages(rows: list[tuple]) -> dict[int, tuple[int, bytes]]:
    seen, want = set(), {}
    for i, t, *_ in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for s in range(len(b) - 99):
            if b[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(b[s:s + 100])
        want[i] = (len(b), bytes(x for x, g in zip(b, gone) if not g))
    return want


def test_passage_removal_equals_brute_force(docs, rows, empty):
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in suffix_dedup.without_repeated_passages(docs).collect()}
    assert got == _without_passages(rows)
    assert suffix_dedup.without_repeated_passages(empty).count() == 0


def test_passages_that_repeat_with_a_short_period_are_removed(spark):
    rng = random.Random(8)
    units = ["-", "Orre ", *("".join(rng.choice("abcdef ") for _ in range(n)) for n in (2, 37, 50, 51, 52, 70, 99))]
    alone = [(i, f"start {i} {(u * 400)[:400]} end {i}") for i, u in enumerate(units)]
    # Far apart in the order, the same units come again in shorter and longer runs.
    again = [(100 + 10 * k + i, f"{k} {(u * 900)[3:size]} {i}") for k, size in enumerate((180, 900)) for i, u in enumerate(units)]
    for rows in (alone[:1], alone, alone + again):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in suffix_dedup.without_repeated_passages(docs).collect()}
        assert got == _without_passages(rows)


def test_repeated_lines_keep_their_first_occurrence(spark):
    line = "This made-up line recurs in several places."
    docs = spark.createDataFrame([(1, f"{line}\nAll alone, nobody repeats this one.\n{line.upper()}"), (2, f"short\n{line}"), (3, None), (4, "")],
                                 "doc_id bigint, text string")
    got = {(r.doc_id, r.start, r.first_doc_id, r.first_start) for r in unit_dedup.repeated_units(docs).collect()}
    assert got == {(1, len(line) + 37, 1, 0), (2, 6, 1, 0)}
    texts = {r.doc_id: r.text for r in unit_dedup.without_repeated_units(docs).collect()}
    assert texts == {1: f"{line}\nAll alone, nobody repeats this one.\n", 2: "short\n", 3: None, 4: ""}


def test_repeated_lines_of_any_length_are_found(spark):
    # Made-up lines; the second has no blanks between its words.
    docs = spark.createDataFrame([(1, "Yes.\n今日はとても良い天気です。\n\n \nonce"), (2, "今日はとても良い天気です。\n\n \n yes. ")], "doc_id bigint, text string")
    found = lambda **least: {(r.doc_id, r.start, r.end, r.first_doc_id, r.first_start) for r in unit_dedup.repeated_units(docs, **least).collect()}
    assert found() == {(2, 0, 13, 1, 5), (2, 17, 23, 1, 0)}
    assert found(min_words=2) == set()


def _repeats(rows: list[tuple], least: int) -> set[tuple]:
    first, found = {}, set()
    for doc_id, text in rows:
        runs = [[]]
        for m in re.finditer(r"[^\n.]*(\.(?=\s|$)|(?=\n|$))", text or ""):
            unit, start = m[0], m.start() + len(m[0]) - len(m[0].lstrip())
            if unit.strip():
                key = " ".join(unit.lower().split())
                if key in first:
                    runs[-1].append((doc_id, start, m.end(), *first[key]))
                else:
                    first[key] = doc_id, start
                    runs.append([])
        found |= {u for run in runs if run and run[-1][2] - run[0][1] >= least for u in run}
    return found


@pytest.mark.parametrize("least", [0, 60])
def test_runs_of_repeated_sentences_equal_brute_force(spark, least):
    rng = random.Random(6)
    sentences = [" ".join(rng.choice("abcdef") * rng.randint(1, 6) for _ in range(rng.randint(1, 8))) + "." for _ in range(70)]
    rows = [(i, None if i == 3 else "".join(rng.choice(sentences) + rng.choice([" ", "\n", "\n\n"]) for _ in range(rng.randint(0, 9))).strip())
            for i in range(40)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id bigint, text string").repartition(3)
    got = unit_dedup.repeated_units(docs, sentences=True, min_run=least).collect()
    assert {tuple(r) for r in got} == _repeats(rows, least) and len(got) == len(_repeats(rows, least))
    assert got


def test_texts_under_one_id_keep_their_own_lines(spark):
    rows = [(1, "told once\nonly here", "x", "y"), (2, "nothing of this recurs", "x", "y"), (2, "told once\nelse", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, cut_id string, removed string")
    cut = unit_dedup.without_repeated_units(docs)
    assert cut.columns == ["doc_id", "text", "cut_id", "removed"]
    assert {r.text for r in cut.collect()} == {"told once\nonly here", "nothing of this recurs", "\nelse"}


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    x = np.vstack([base, base[:6] + 0.15 * rng.normal(size=(6, 16)), base[:3], 2 * base[:2]]).astype(np.float32)
    labels = [None if i == 5 else i % 2 for i in range(len(x))]
    rows = [(i, v.tolist(), n) for i, (v, n) in enumerate(zip(x, labels))]
    rows += [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, [None] * 16, 1), (94, [], 1)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    link = (unit @ unit.T >= 0.98) & np.array([[a is not None and a == b for b in labels] for a in labels])
    np.fill_diagonal(link, False)
    group = np.arange(len(x))
    for _ in group:
        for a, b in zip(*np.nonzero(link)):
            group[a] = group[b] = min(group[a], group[b])
    want = {i: (int(link[i].sum()), int(group[i])) for i in range(len(x))} | {i: (0, i) for i in range(90, 95)}
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    # In one block and tile, in several tiles, and in several blocks.
    for sizes in ({}, {"tile": 2}, {"tile": 2, "block_values": 48}):
        got = vector_dedup.near_duplicate_vectors(vectors, **sizes)
        assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want


def test_shards_are_a_gapless_permutation(docs, rows, empty):
    got = sharding.shard_rows(docs, [F.col("doc_id")], 4, seed=9)
    assert set(got.columns) == set(docs.columns) | {"slot"}
    places = sorted((r.shard, r.slot) for r in got.collect())
    n = len(rows)
    assert places == sorted((p % 4, p // 4) for p in range(n))
    assert sorted(got.collect()[0].asDict()) == sorted(sharding.shard_rows(docs, [F.col("doc_id")], 4, 9).columns)
    assert sharding.shard_rows(empty, [F.col("doc_id")], 4).count() == 0


def test_mix_meets_targets_and_repeats(spark, docs, empty):
    many = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', cast(id % 97 as int)) as text", "substr('aaab', cast(id % 4 as int) + 1, 1) as source")
    plan = mixing.plan_mix(many, F.col("source"), mixing.word_count(F.col("text")), [F.col("doc_id")])
    for r in plan.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 100 and r.most <= 3
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(empty).count() == 0


def test_leaks_are_found_and_clean_documents_kept(spark, docs, rows):
    item = " ".join(rows[6][1].split()[:25])
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "words nowhere else to be found at all")], "item_id bigint, text string")
    leaks = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    want = {(i, 1) for i, t, *_ in rows if t and item in t.lower()}
    assert leaks == want and want
    assert decontamination.decontaminate(docs, bench).count() == len(rows) - len(want)
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def _window_similarities(text: str, item: str) -> list[float]:
    words, wanted = text.split(), item.split()
    runs = lambda w: Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
    b, windows = runs(wanted), (runs(words[at:at + len(wanted)]) for at in range(max(1, len(words) - len(wanted) + 1)))
    return [(a & b).total() / ((a | b).total() or 1) for a in windows]


def test_near_copies_and_repetitive_texts_equal_brute_force(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    items = [" ".join(word() for _ in range(n)) for n in (20, 45, 80)] + [" ".join(["ha"] * 30), " ".join(["tick", "tock"] * 12)]
    texts = [" ".join(["ha"] * 400), " ".join(["ha"] * 12), "so " + " ".join(["tick", "tock"] * 90) + " stop"]
    for item in items[:3] * 5:
        copy = item.split()
        for _ in range(rng.randint(0, 2)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join([*(word() for _ in range(rng.randint(0, 30))), *copy, *(word() for _ in range(9))]))
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()
    windows = {(d, i): _window_similarities(text, item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == {k: max(v) for k, v in windows.items() if max(v) >= 0.8}
    # Several windows may be equally similar; the one that is named is among them.
    assert all(windows[r.doc_id, r.item_id][r.first_word] == r.similarity for r in found)
    assert 5 < len(found) < len(texts)


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    token_blocks.write_tokens(docs, path, f"{tmp_path}/tokens")
    start = 0
    for got, (i, text, *_) in zip(token_blocks.read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect(), rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_blocks.END_ID]
        assert (got.doc_id, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert (token_blocks.decode(*token_blocks.encode(values), len(values)) == values).all()


def test_words_whose_lower_case_ends_in_a_mark_are_tokenized_as_by_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["GİBİ.", "İ,", "gibi. GİBİ, Gibi.", "é. É, ß. ŉ. ǰ, ΐ."]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(t, "<u4").tolist() for t in token_blocks.Tokens(path).encode(texts)] == want


def test_words_that_decompose_into_a_mark_are_tokenized_as_by_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up text: letters that end in a mark once normalized, and special tokens spelled out.
    texts = ["\u0958. \ufb2a,", "don't 'S a'.s", "a<|endoftext|>b. <|ENDOFTEXT|>", "H\u0331!! (\u00e9)?", "x1y22\tz"]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(t, "<u4").tolist() for t in token_blocks.Tokens(path).encode(texts)] == want


def test_a_word_is_tokenized_once_whatever_marks_surround_it():
    tokens = token_blocks.Tokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library, given = tokens.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(word for text in texts for word in text.split())
            return library.encode_batch_fast(texts, **options)

        def encode_batch(self, groups, **options):
            given.extend(word for group in groups for word in group)
            return library.encode_batch(groups, **options)

    tokens.tokenizer = Recorder()
    tokens.encode(["House house! (house) house$$$ caf\u00e9 caf\u00e9; HOUSE42", "house? \"caf\u00e9\""])
    assert [word for word in given if "house" in word.lower()] == ["house"]
    assert [word for word in given if "caf" in word] == ["caf\u00e9"]



def test_stages_keep_columns_of_any_name(spark):
    text = "some made up words that stand in both of these texts for once"
    docs = spark.createDataFrame([(1, text, "x", "y"), (2, text, "x", "y"), (3, "yes, another one", "x", "y")],
                                 "doc_id bigint, text string, leak_id string, other_id string")
    bench = spark.createDataFrame([(1, "yes"), (2, text)], "item_id bigint, text string")
    clean, single = decontamination.decontaminate(docs, bench), ngram_join.one_of_each_group(docs, 4, 85)
    assert clean.columns == single.columns == docs.columns
    # A single word is found as an item, but removes nothing.
    assert [r.doc_id for r in clean.collect()] == [3] and sorted(r.doc_id for r in single.collect()) == [1, 3]
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(1, 2), (2, 2), (3, 1)}


def test_models_rank_held_out_documents(spark, sf001):
    from kennel.llm import jobs

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    for job, label, least in ((jobs.toxic_documents, "toxic", 0.9), (jobs.document_quality, "quality", 0.9)):
        held = job(spark, sf001).filter("held_out").join(labels, "doc_id")
        assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_toxicity_is_learnt_from_long_texts(spark):
    # Made-up words; "zorgle" stands for a toxic one.
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(150)]
    rows = [(i, " ".join("zorgle" if i % 2 and k % 60 == 30 else rng.choice(vocabulary) for k in range(4000)), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    kept = toxicity.without_toxic(docs, toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic")))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 60, 2))


def test_toxicity_sample_is_drawn_whatever_the_length(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_CHARS", 20_000)
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: list(zip(texts, toxic)))
    docs = spark.createDataFrame([(i, f"{i} " + "w" * (20 * i), i % 2) for i in range(100)], "doc_id int, text string, toxic int")
    drawn = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    for toxic in (0, 1):
        lowest = [r.text for r in docs.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("text")).collect()]
        taken = [text for text, label in drawn if label == toxic]
        assert taken == lowest[:len(taken)] and 7000 < sum(map(len, taken)) <= 13_000


def test_copies_do_not_fill_the_training_samples(spark, monkeypatch):
    for module in (toxicity, cotraining):
        monkeypatch.setattr(module, "SAMPLE_DOCS", 6)
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: texts)
    monkeypatch.setattr(cotraining, "co_train", lambda x, y, surest: (x, surest([np.r_[np.zeros(256), 1, 0, 0], np.zeros(69)], 6, 0)[0][0]))
    docs = spark.createDataFrame([(i, "w" * (1 + i % 24), "en", "a", i % 2) for i in range(480)],
                                 "doc_id int, text string, lang string, source string, label int")
    texts = toxicity.train(docs, docs.selectExpr("doc_id", "label as toxic"))
    assert len(texts) == len(set(texts)) == 12
    for view in cotraining.train(docs, docs.filter("label = 1").selectExpr("doc_id", "label as quality")):
        assert len(view) == len(np.unique(view, axis=0)) == 6


def test_surest_documents_are_found_among_all(spark):
    rng = np.random.default_rng(3)
    docs = [(i, " ".join(rng.choice(["one", "Two", "3", "four!"], rng.integers(1, 40))), "en", "a") for i in range(300)]
    views = cotraining.stored_views(spark.createDataFrame(docs + docs[:50], "doc_id int, text string, lang string, source string").repartition(5))
    x = {r.text_key: np.frombuffer(r.views, np.float16).astype(float) for r in views.collect()}
    models = [rng.normal(size=259), rng.normal(size=69)]
    models[1] -= models[1].mean()
    pool, told = cotraining.Unlabelled(views), set()
    for _ in range(2):
        found = pool.surest(models, 7, 12)
        took = set()
        for k, (view, model) in enumerate(zip(cotraining._VIEWS, models)):
            guess = {key: v[view] @ model for key, v in x.items() if key not in told}
            good = sorted((key for key in guess if guess[key] > 0), key=lambda key: (-guess[key], key))[:7]
            bad = sorted((key for key in guess if guess[key] < 0), key=lambda key: (guess[key], key))[:12]
            assert np.array_equal(found[k][0], np.array([x[key] for key in good + bad]).reshape(-1, 328))
            assert found[k][1].tolist() == [1] * len(good) + [0] * len(bad)
            took |= {*good, *bad}
        told |= took
    assert told


def test_quality_without_examples_of_both_labels(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "a"), (2, None, None, None), (3, "", "en", None)], "doc_id int, text string, lang string, source string")
    label = lambda *rows: spark.createDataFrame(rows, "doc_id int, quality int")
    for labels, want in ((label(), 1), (label((1, 1)), 1), (label((1, 0), (2, 0)), 0), (label((9, 0), (1, 5)), 1)):
        assert {(r.doc_id, r.predicted) for r in cotraining.score(docs, cotraining.train(docs, labels)).collect()} == {(i, want) for i in (1, 2, 3)}
    none = docs.limit(0)
    assert cotraining.score(none, cotraining.train(none, label())).count() == 0


def test_nothing_is_toxic_without_toxic_examples(docs, rows):
    ids = docs.select("doc_id")
    for labels in (ids.limit(0).withColumn("toxic", F.lit(1)), ids.selectExpr("doc_id + 1000 as doc_id", "1 as toxic"),
                   ids.withColumn("toxic", F.lit(0)), ids.withColumn("toxic", F.lit(1))):
        model = toxicity.train(docs, labels)
        assert toxicity.without_toxic(docs, model).count() == len(rows)
        assert toxicity.score(docs, model).filter("predicted = 1 or size(spans) > 0").count() == 0


def test_marginals_equal_full_enumeration():
    rng = np.random.default_rng(1)
    emission, chain = rng.normal(size=7), rng.normal(size=(2, 2))
    starts = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    want = []
    for a, b in ((0, 4), (4, 7)):
        states = np.array([[s >> k & 1 for k in range(b - a)] for s in range(1 << (b - a))])
        weight = np.exp(states @ emission[a:b] + sum(chain[states[:, k], states[:, k + 1]] for k in range(b - a - 1)))
        want.extend(weight @ states / weight.sum())
    assert np.allclose(toxicity.marginals(emission, starts, chain), want)
