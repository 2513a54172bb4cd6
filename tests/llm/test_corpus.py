"""Corpus operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkbars.llm import decontamination, licenses, simhash
from sparkbars.llm.html_text import extract_main_text, main_text
from sparkbars.llm.jobs import document_fingerprints, tokenizer_file
from sparkbars.llm.language import drop_unidentified, identify_languages, learn_languages
from sparkbars.llm.licenses import NOTICES, NoticeMatcher, find_licenses
from sparkbars.llm.mixing import mix_sources
from sparkbars.llm.neighbours import with_next
from sparkbars.llm.ngram_join import keep_one_of_each, near_duplicates
from sparkbars.llm.repeats import remove_repeats
from sparkbars.llm.secret_scan import find_secrets, trigram_query
from sparkbars.llm.token_shards import SHARD, PieceEncoder, read_documents, read_shard, write_shards
from sparkbars.llm.wavelet import WaveletMatrix

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, secrets int"


def sentence(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(n))


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Odd texts, passages shared between texts, exact copies and near copies."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    passages = [" ".join(draw.choices(vocabulary, k=40)) for _ in range(6)]
    found = [None, "", "...", "One", "á 中文。x", "word " * 3000, "word " * 3000]
    for _ in range(40):
        parts = [" ".join(draw.choices(vocabulary, k=draw.randint(3, 60))), draw.choice(passages), draw.choice(vocabulary)]
        found.append("\n".join(draw.sample(parts, draw.randint(1, 3))))
    long = draw.choices(vocabulary, k=200)
    for i in range(12):
        found.append(" ".join([*long[: 15 * i], "changed", *long[15 * i :]]))
    return dict(enumerate([*found, found[20], found[50]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", f"s{i % 3}" if i % 5 else None, 1) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, text in texts.items() if (w := words(text))}
    group, links = {i: i for i in sets}, {i: set() for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
                if texts[a] != texts[b]:
                    links[a].add(texts[b])
                    links[b].add(texts[a])
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert found == {i: (group[i], len(links[i])) if i in sets else (i, 0) for i in texts}
    kept = {r.doc_id for r in keep_one_of_each(docs).collect()}
    assert kept == set(group.values()) | (texts.keys() - sets.keys())


def test_documents_without_words_have_a_class(spark):
    rows = [(1, None), (2, None), (3, ""), (4, "..."), (5, "- -"), (6, "..."), (7, ""), (8, "one")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {1: (1, 1), 2: (2, 1), 3: (3, 2), 4: (4, 2), 5: (5, 1), 6: (4, 2), 7: (3, 2), 8: (8, 1)}
    assert {r.doc_id: (r.class_id, r.n_copies) for r in found} == classes and not any(r.n_links for r in found)


def test_repeats_equal_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            gone[start : start + 100] |= data[start : start + 100] in seen
            seen.add(data[start : start + 100])
        expected[i] = len(data), np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in remove_repeats(docs).collect()} == expected


@pytest.mark.parametrize("block_chars", [20_000_000, 400])
def test_benchmark_overlap_equals_brute_force(spark, docs, texts, block_chars):
    items = {"1": texts[20], "2": texts[30], "3": "One", "4": None, "5": " ".join(words(texts[25])[:4])}
    windows = {}
    for name, text in items.items():
        item = words(text)
        size = min(13, len(item))
        for k in range(len(item) - size + 1 if size else 0):
            windows.setdefault(tuple(item[k : k + size]), set()).add(name)
    expected = {}
    for i, text in texts.items():
        own, hit, names = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= found
        expected[i] = len(own), len(hit), sorted(names)
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    overlap = decontamination.find_overlap(docs, table, block_chars=block_chars).withColumn("n_hit", decontamination.n_hit())
    assert {r.doc_id: (r.overlap.n_words, r.n_hit, r.overlap.item_ids) for r in overlap.collect()} == expected


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    write_shards(docs, str(tmp_path / "tokens"), tokenizer_file(), shard_tokens=500)
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_file(tokenizer_file()), 0, {}
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    found = read_documents(spark, str(tmp_path / "tokens")).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected
    shards = spark.read.schema(SHARD).parquet(str(tmp_path / "tokens")).collect()
    assert sum(read_shard(row).count(2) for row in shards) >= len(texts)


def test_words_made_to_collide_keep_their_own_tokens():
    """The Thue-Morse word and its complement agree in every polynomial hash modulo 2**64."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = word.translate(str.maketrans("ab", "ba"))
    encoder = PieceEncoder(tokenizer_file())
    ids, lengths = encoder.encode(pa.array([word, other, word.upper()]), 2)
    own = [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in (word, other, word)]
    assert ids.tolist() == sum(own, []) and lengths.tolist() == list(map(len, own)) and own[0] != own[1]


def test_pieces_that_hold_a_zero_keep_their_own_tokens():
    texts = ["1980's music", "20°C outside", "10€ each", "2010–2020 report", "20\u00a0% less", "0 <0> |0| x0x", None, "plain words after"]
    encoder = PieceEncoder(tokenizer_file())
    ids, lengths = encoder.encode(pa.array(texts), 2)
    expected = [[*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == expected


@pytest.mark.parametrize("size", [0, 1, 513, 5000])
def test_wavelet_matrix(size):
    tokens = np.random.default_rng(size).integers(0, 40, size).astype(np.uint16)
    matrix = WaveletMatrix.build(tokens, 6)
    assert (matrix.tokens() == tokens).all()
    for token in range(0, 41, 8):
        places = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(places)
        assert [matrix.locate(token, k) for k in range(0, len(places), 50)] == places[::50].tolist()
    assert [matrix.access(k) for k in range(0, size, 97)] == tokens[::97].tolist()


def test_secrets_and_trigrams(spark):
    # made-up credentials
    rows = ["é PassWord = 'abcdef1' token=ab token:x_secret:abcdefg", "AKIA" + "A1" * 8, "AKIAAA" + "b" * 30, "f" * 24, None, ""]
    docs = spark.createDataFrame(list(enumerate([*rows, rows[0]])), "doc_id long, text string")
    found = {r.doc_id: [(x.kind, x.start, x.end) for x in r.secrets] for r in find_secrets(docs).collect()}
    first = [("assign", 2, 21), ("assign", 32, 46)]
    assert found == {0: first, 1: [("access", 0, 20)], 2: [("hex", 6, 36)], 3: [("hex", 0, 24)], 4: [], 5: [], 6: first}
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("(?i)(token|keys?)=x+") == [[{"tok", "oke", "ken", "en="}, {"key", "ey="}, {"key", "eys", "ys="}]]


def test_secrets_of_rows_without_an_id(spark):
    # made-up credentials
    docs = spark.createDataFrame([(None, "password=abcdef1"), (None, "AKIA" + "A1" * 8), (None, None)], "doc_id long, text string")
    found = [[(x.kind, x.start, x.end) for x in r.secrets] for r in find_secrets(docs).collect()]
    assert sorted(found) == [[], [("access", 0, 20)], [("assign", 0, 16)]]


def test_languages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 1
    model = learn_languages(docs.filter(~held_out))
    right = identify_languages(docs.filter(held_out), model).select((F.col("language.lang") == F.col("lang")).cast("int").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "the of and"), (4, "")], "language long, text string")
    assert [r.text for r in drop_unidentified(odd.withColumnRenamed("language", "doc_id"), model).collect()] == ["the of and"]


def test_mixture_reads_every_source(docs, texts):
    mixed = mix_sources(docs, most_passes=2.0).collect()
    times = Counter(r.doc_id for r in mixed)
    assert times.keys() == texts.keys() and set(times.values()) <= {1, 2}
    assert all(0 <= r.slot <= 1 for r in mixed)
    assert len(mix_sources(docs, most_passes=None).collect()) == len(texts)
    assert mix_sources(docs.limit(0)).collect() == []


def test_next_documents_and_fingerprints(spark, docs, texts):
    ids = sorted(texts, reverse=True)
    expected = {i: (ids[(k + 1) % len(ids)], texts[ids[(k + 1) % len(ids)]]) for k, i in enumerate(ids)}
    assert {r.doc_id: (r.next_id, r.next_value) for r in with_next(docs, "text").collect()} == expected
    prints = simhash.fingerprints(docs, ["doc_id"])
    rows = {r.doc_id: (r.high, r.low) for r in prints.collect()}
    assert rows[5] == rows[6] and rows[0] == rows[1] == rows[2] == (0, 0)
    bits = {i: (high % 2**64) << 64 | low % 2**64 for i, (high, low) in rows.items()}
    near = {rows[i]: sum((bits[i] ^ other).bit_count() <= 15 for other in bits.values()) for i in rows}
    assert {(r.high, r.low): r.n_within for r in simhash.count_within(prints, prints, 15).collect()} == near


def test_fingerprints_find_near_copies(spark):
    rows = []
    for i in range(30):
        own = sentence(i, 450).split()
        rows += [(i, " ".join(own)), (100 + i, " ".join("changed" if k % 45 == 22 else word for k, word in enumerate(own)))]
    prints = simhash.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).cache()
    asked = prints.filter("doc_id < 100")
    ids = {(r.high, r.low): r.doc_id for r in asked.collect()}
    found = {(ids[r.high, r.low], r.doc_id) for r in simhash.find_within(prints, asked).collect()}
    assert found <= {(i, j) for i in range(30) for j in (i, 100 + i)} and len(found) >= 58


def test_document_fingerprints_against_plain_python(spark, tmp_path):
    rows = [(7, sentence(1, 40)), (7, "other words"), (7, "other words"), (5, None), (3, "é中 " * 9), (None, "no id here"), (100, sentence(1, 40)), (50, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = [r.asDict() for r in document_fingerprints(spark, str(tmp_path)).collect()]
    assert sorted((r["doc_id"] or -1, r["n_chars"]) for r in found) == sorted({(i or -1, len(text or "")) for i, text in rows})
    by_id = {r["doc_id"]: r for r in found if r["doc_id"] != 7}
    for i, following in ((5, "é中 " * 9), (3, "no id here"), (None, sentence(1, 40))):
        text = dict(rows)[i] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert by_id[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[100]["fingerprint"] in {r["fingerprint"] for r in found if r["doc_id"] == 7}
    assert by_id[100]["n_within"] == 2 and by_id[50]["n_within"] == 2 and by_id[5]["n_within"] is None
    for r in found:
        bits = (int(r["fingerprint"], 16) ^ int(r["edited_fingerprint"], 16)).bit_count()
        assert r["near_edited"] == 1 - bits / 128
    for i, following in ((100, 50), (5, 3), (3, None), (None, 100)):
        bits = (int(by_id[i]["fingerprint"], 16) ^ int(by_id[following]["fingerprint"], 16)).bit_count()
        assert by_id[i]["near_next"] == 1 - bits / 128


def test_simhash_votes_equal_brute_force(spark):
    text = "One two, two THREE one two 2"
    terms = [x.lower() for x in re.findall(r"\w+", text)]
    pairs = list(zip(terms, [*terms[1:], None]))
    hashes = spark.createDataFrame(pairs, "a string, b string").select(
        F.length("a") + F.coalesce(F.length("b"), F.lit(0)), F.xxhash64("a", "b"), F.xxhash64("b", "a", F.lit(1))
    )
    votes = [[0] * 64, [0] * 64]
    for weight, *words in hashes.collect():
        for place in range(64):
            for word, of in zip(words, votes):
                of[place] += weight if word >> place & 1 else -weight
    expected = [sum(1 << place for place in range(64) if of[place] > 0) for of in votes]
    row = simhash.fingerprints(spark.createDataFrame([(1, text)], "doc_id long, text string"), ["doc_id"]).first()
    assert [row.high % 2**64, row.low % 2**64] == expected


@pytest.mark.parametrize("radius", [3, simhash.NEAR])
def test_every_fingerprint_within_the_radius_is_found(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "GROUP", 8)  # so that a key has several arrays
    draw = random.Random(radius)
    known = []
    for _ in range(12):
        base = draw.getrandbits(128)
        known += [base, base]
        for n in (1, radius - 1, radius, radius + 1):
            spread = [16 * (k % 8) + k // 8 for k in range(n)]  # the hardest case: all blocks differ alike
            for places in (spread, draw.sample(range(128), n), range(n)):
                known.append(base ^ sum(1 << place for place in places))
    signed = [tuple(word - (word >> 63 << 64) for word in (x >> 64, x % 2**64)) for x in known]
    prints = spark.createDataFrame([(i, *words) for i, words in enumerate(signed)], "doc_id long, high long, low long")
    asked = prints.filter("doc_id % 5 = 0")
    near = {signed[i]: {j for j, x in enumerate(known) if (x ^ known[i]).bit_count() <= radius} for i in range(0, len(known), 5)}
    found = {}
    for row in simhash.find_within(prints, asked, radius).collect():
        found.setdefault((row.high, row.low), []).append(row.doc_id)
    assert {words: sorted(ids) for words, ids in found.items()} == {words: sorted(ids) for words, ids in near.items()}
    counted = simhash.count_within(prints, asked, radius).collect()
    assert {(r.high, r.low): r.n_within for r in counted} == {words: len(ids) for words, ids in near.items()}


def test_main_text(spark):
    html = (
        "<title>No</title><nav><a href=/>Menu</a></nav><div class='cookie-notice'>We use cookies on this site.</div>"
        "<div><h2>A &amp; B</h2><p>First  paragraph,\nlong enough.<p>Second <b>one</b><br>here, with more words.</div>"
        "<div id=comments><p>A reader's remark that is longer than all the rest of this page.</div><footer>End</footer>"
    )
    assert main_text(html) == "A & B\n\nFirst paragraph, long enough.\n\nSecond one here, with more words."
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, html, "x")], "page_id long, html string, text string")
    assert [bool(r.text) for r in extract_main_text(pages).orderBy("page_id").collect()] == [False, False, True]


def test_license_notices(spark):
    rows = [(1, "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore."), (2, None), (3, "All rights reserved."),
            (4, "Licensed under the Apache License, Version 1.1."), (5, "Released under the MIT License.")]
    found = {r.doc_id: (r.license, r.start) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("Apache-2.0", 12), 3: (None, 0), 4: (None, 0), 5: ("MIT", 0)}


def test_every_license_of_a_block_is_found():
    matcher = NoticeMatcher(NOTICES)
    both = ["Licensed under the MIT License.", "Licensed under CC BY 4.0."]
    prose = sentence(1, 1500)
    for block in ("\n".join(both), " ".join(both), f"{prose} {both[0]} {prose} {both[1]} {prose}"):
        assert sorted(row[0] for row in matcher.match(block)) == ["CC-BY-4.0", "MIT"]
    assert [row[0] for row in matcher.match(" ".join(NOTICES["Apache-2.0"][1:]))] == ["Apache-2.0"]


@pytest.mark.parametrize("page", ["{}", "<main>{}</main>", "<div>{}</div>"])
@pytest.mark.parametrize("part", ["article", "section"])
def test_main_text_of_a_story_in_several_parts(page, part):
    parts = [sentence(seed, n) for seed, n in ((1, 140), (2, 60), (3, 40))]
    story = f"<article><p>{parts[0]}</article>" + "".join(f"<{part}><p>{x}</{part}>" for x in parts[1:])
    teaser = "<article><h3><a href=/other>Another story to read</a></h3><p>In short.</article>"
    assert main_text("<nav><a href=/>Menu</a></nav>" + page.format(story + teaser)) == "\n\n".join(parts)


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<article data-title='The hidden cost of things'><p>{}</article>", "{}"),
        ("<article><p>{}<section class=social-history><p>A chapter.</section><div class=social-share>Share it</div></article>", "{}\n\nA chapter."),
        ("<article><p class=byline>By A. Writer<p>{}</article>", "By A. Writer\n\n{}"),
        ("<div id=x>{}</div><div id=y>Second part, short.</div>", "{}\n\nSecond part, short."),
        ("<article><p>{}<div hidden>No</div><div style='display: none'>No</div></article>", "{}"),
        ("<article><p title='never closed>{}</article>", "{}"),
    ],
)
def test_main_text_keeps_whole_stories(page, expected):
    story = sentence(1, 140)
    assert main_text(page.format(story)) == expected.format(story)


@pytest.mark.parametrize("tag", ["<div>", "<b>", "<p><b>", "<ul><li>", "<a <", "<a title=\"", "</b><i>", "<div></i>"])
def test_very_long_pages_take_linear_time(tag):
    start = time.process_time()
    main_text(tag * (1_000_000 // len(tag)) + "The end.")
    assert time.process_time() - start < 60


@pytest.mark.parametrize("mark", ["{}. ", "({}) ", "* "])
def test_bsd_licenses_are_told_apart(spark, mark):
    def text(*clauses):
        listed = [mark.format(i) + clause for i, clause in enumerate(clauses, 1)]
        return "\n\n".join(["Copyright (c) 2001 A. Writer", licenses._BSD_OPENING, *listed, licenses._BSD_DISCLAIMER])

    first = licenses._BSD_SOURCE, licenses._BSD_BINARY
    rows = [(2, text(*first)), (3, text(*first, licenses._BSD_NAMES)), (4, text(*first, licenses._BSD_ADVERTISING, licenses._BSD_NAMES))]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).filter("license is not null").collect()
    assert sorted((r.doc_id, r.license, r.missing) for r in found) == [(i, f"BSD-{i}-Clause", []) for i in (2, 3, 4)]


def test_tables_without_rows(docs):
    none = docs.limit(0)
    for found in (near_duplicates(none), remove_repeats(none), find_secrets(none), find_licenses(none), with_next(none, "text")):
        assert found.collect() == []
