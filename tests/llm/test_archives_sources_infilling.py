"""Web archives, source comparison and fill-in-the-middle texts against plain Python on small made-up rows."""

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kennel.llm import infilling, source_audit, web_archives
from kennel.llm.storage import stored
from pyspark.sql import functions as F


def _texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß今😀Z") for _ in range(rng.randint(1, 12))) for _ in range(60)]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n\t ", ", ", "-", "\x00"]) for _ in range(rng.randint(1, 80))) for _ in range(n)]
    return [None, "", " ", "one", " lead", "trail \n", "with <S> inside", *texts, texts[0], texts[0], "x y " * 30_000, "今日" * 5000]


@pytest.mark.parametrize("positions", [
    [], [0], [5, 70_000, 70_001, 10**12], range(70_000), range(3, 200_000, 2), range(0, 10**6, 977),
    [*range(100, 4000), *range(65_500, 65_600), 200_000]])
def test_any_rank_of_a_boundary_set_is_selected(positions):
    positions = np.array(positions, np.int64)
    bounds = infilling.BoundarySet(positions)
    ranks = range(len(positions)) if len(positions) < 100 else random.Random(1).sample(range(len(positions)), 300)
    assert [bounds.select(k) for k in ranks] == [positions[k] for k in ranks]


def _infilled(doc_id, text: str, unit: str) -> tuple:
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text) if unit == "word" else list(text)
    digest, n = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest(), len(tokens)
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return text, n, "plain", None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", n, "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", n, "psm", len(prefix), len(middle)


@pytest.mark.parametrize("unit", ["word", "character"])
def test_texts_are_rearranged_and_restored(spark, unit):
    rows = [(i, t, "kept", 7) for i, t in enumerate(_texts(1, 60))] + [(None, "no name at all", "kept", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string, form int").repartition(3)
    made = infilling.fill_in_middle(docs, unit=unit)
    assert made.columns == ["doc_id", "text", "row", "n", "form", "prefix_chars", "middle_chars"]
    got = {r.doc_id: tuple(r)[1:] for r in made.select("doc_id", "text", "n", "form", "prefix_chars", "middle_chars").collect()}
    assert got == {i: _infilled(i, t or "", unit) for i, t, *_ in rows}
    assert {form for _, _, form, *_ in got.values()} == {"plain", "psm", "spm"}
    back = made.select("doc_id", infilling.restored(F.col("text"), F.col("form")).alias("text"))
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t, *_ in rows}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def _differences(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    terms = [Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for t, _, _ in rows]
    groups, n_docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for own, (_, lang, source) in zip(terms, rows):
        groups[lang or "", source or ""] += own
        n_docs[lang or ""].update(own.keys())
    first = lambda found: sorted(found, key=lambda x: (-x[1], x[0].encode()))
    for lang in n_docs:
        kept = [t for t, n in n_docs[lang].items() if n >= min_docs]
        own = {s: {t: c[t] for t in kept} for (l, s), c in groups.items() if l == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in own.items()}, share({t: sum(c[t] for c in own.values()) for t in kept})
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = first([(o, sum(gap(p[s][t], p[o][t]) for t in kept)) for o in own if o != s])
            above = first([(t, gap(p[s][t], q[t])) for t in kept if own[s][t] and p[s][t] > q[t]])[:top]
            out |= {(lang, s, part, item, v, k) for part, found in (("pair", pairs), ("term", above)) for k, (item, v) in enumerate(found, 1)}
    return out


def test_terms_are_counted_in_groups_of_documents(spark):
    # Made up for the test: forty equal texts from two sources.
    docs = spark.createDataFrame([("One two, TWO é", "en", f"s{k % 2}") for k in range(40)], "text string, lang string, source string")
    want = {("en", f"s{k}", t.encode(), n * 20, 20) for k in (0, 1) for t, n in (("one", 1), ("two", 2), ("é", 1))}
    assert {tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r))
            for r in source_audit.term_counts(docs.coalesce(1)).collect()} == want
    small = source_audit.term_counts(docs.coalesce(1), group_bytes=30)
    assert small.count() > len(want) and small.agg(F.sum("n"), F.sum("n_docs")).first() == (160, 120)


@pytest.mark.parametrize("cells", [source_audit.BLOCK_CELLS, 40])
def test_source_differences_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", cells)
    rng = random.Random(2)
    long = ["abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "abcd", "abcde", "ab" * 40]
    rows = [(None if t is None else t + " " + " ".join(rng.sample(long, 3)), rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "é", "", None]))
            for t in _texts(3, 120)]
    rows += [("rare words only", "fr", "a"), (None, "fr", "b"), ("", "en", "no words")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, item string").repartition(3)
    found = source_audit.source_divergence(docs, min_docs=10).collect()
    got = {tuple(r) for r in found}
    assert len(found) == len(got) and got == _differences(rows, 10, 10)
    assert any(r.item == "abcdefghijklmnopq" for r in found if r.part == "term")
    assert source_audit.source_divergence(docs.limit(0)).count() == 0


def test_frequencies_are_exact_beyond_64_bits(spark):
    count, total, terms = 7 * 10**12 + 1, 9 * 10**12, 12_345
    got = spark.range(1).select(source_audit._share(F.lit(count), F.lit(total), F.lit(terms))).first()[0]
    assert got == 1 + 10**9 * (count + 2) // (total + 2 * terms)


def _digest(payload: str | None) -> str:
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 100])
def test_archives_round_trip(spark, tmp_path, monkeypatch, least):
    monkeypatch.setattr(web_archives, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 5000)
    payloads = [*_texts(5, 20), "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 100, "é" * 1500, "x" * 1000]
    payloads += payloads[:12]
    rows = [(i, None if i % 9 == 4 else f"http://example.org/{i}?q=%20é", t, "x") for i, t in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "record_id bigint, target_uri string, payload string, chunk string").repartition(3)
    web_archives.write_archives(pages, f"{tmp_path}/{least}", least)
    newest = {t or "": i for i, t in enumerate(payloads)}
    want = {}
    for i, uri, t, _ in rows:
        again = newest[t or ""] != i and len((t or "").encode()) >= least
        want[str(i)] = (uri, "revisit" if again else "response", str(newest[t or ""]) if again else None,
                        len((t or "").encode()), _digest(t), "" if again else t or "")
    chunks = web_archives.read_archives(spark, f"{tmp_path}/{least}").collect()
    text = defaultdict(bytes)
    for r in sorted(chunks, key=lambda r: r.chunk):
        assert len(r.data or b"") <= 1000
        text[r.record_id] += r.data or b""
    last = {r.record_id: r for r in chunks if r["last"]}
    assert {i: (r.target_uri, r.record_type, r.refers_to, r.n_bytes, r.sha1, text[i].decode()) for i, r in last.items()} == want
    short = web_archives.read_archives(spark, f"{tmp_path}/{least}", keep_data=False).collect()
    assert sorted((r.record_id, r.n_bytes, r.sha1) for r in short) == sorted((i, r.n_bytes, r.sha1) for i, r in last.items())
    files = os.listdir(f"{tmp_path}/{least}/archives")
    heads = [gzip.open(f"{tmp_path}/{least}/archives/{f}").readline() for f in files]
    assert len(files) > 3 and set(heads) == {b"WARC/1.1\r\n"}


def test_archives_of_odd_rows(spark, tmp_path):
    schema = "record_id bigint, target_uri string, payload string"
    # Made-up rows that repeat an id with the same and with another payload.
    rows = [(None, None, "a"), (1, "u", "a"), (1, "u", "a"), (1, "u", "b"), (2, "u", "b"), (3, "line\r\nbreak", None)]
    web_archives.write_archives(spark.createDataFrame(rows, schema), f"{tmp_path}/odd")
    got = sorted(((r.record_id or "", r.record_type, r.refers_to, r.n_bytes) for r in web_archives.read_archives(spark, f"{tmp_path}/odd").collect()), key=str)
    assert got == [("", "revisit", "1", 1), ("1", "response", None, 1), ("1", "response", None, 1), ("1", "revisit", "2", 1),
                   ("2", "response", None, 1), ("3", "response", None, 0)]
    web_archives.write_archives(spark.createDataFrame([], schema), f"{tmp_path}/none")
    assert web_archives.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_chunks_out_of_order_and_damaged_archives_are_errors(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "payload")], "record_id bigint, target_uri string, payload string")
    chunks = stored(web_archives.payload_chunks(pages.selectExpr(
        "'1' as record_id", "target_uri", "cast(null as string) as refers_to", "7L as total", "'WRONG' as digest", "payload")), "made-up-chunks")
    with pytest.raises(Exception, match="came where 0 was due"):
        web_archives.write_chunks(chunks.withColumn("chunk", F.lit(2)), f"{tmp_path}/late")
    web_archives.write_chunks(chunks, f"{tmp_path}/wrong")
    with pytest.raises(Exception, match="stated digest"):
        web_archives.read_archives(spark, f"{tmp_path}/wrong").count()
