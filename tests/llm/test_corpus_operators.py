"""Corpus operators against brute force, the original libraries and held-out texts.

All texts, insults and credentials here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import line_quality, phrase_index, piece_tokens, quality_rules, repeated_passages, secrets, separator_scan, simhash, token_files, toxicity
from salesmart.llm.components import connected_components
from salesmart.llm.scratch import Scratch
from tests.conftest import data_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
BYTES = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, score string, component string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(3000)]
ODD = [None, "", " ", "\n\n", "a", "a b", "a b c d", "a b c a b c a b c", "x\ny\nx\n\nx", "É é # $ 漢字\x00", "  two  blanks ", "▁ <s> </s> <|endoftext|>", "w " * 30_000]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)


OPERATORS = {
    "quality_rules": lambda d: quality_rules.apply_rules(quality_rules.measures(d)),
    "piece_tokens": lambda d: piece_tokens.digests(d, PIECES),
    "simhash": simhash.near_duplicates,
    "passages": repeated_passages.repeated_passages,
    "phrases": lambda d: phrase_index.contamination(d, d.where("text is null or length(text) < 100").select(F.col("doc_id").alias("item_id"), "text")),
    "toxicity": lambda d: toxicity.score(d, toxicity.train([], np.array([]))),
    "line_quality": lambda d: line_quality.score(d, line_quality.train([], np.array([]))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_missing_texts(spark, name):
    found = OPERATORS[name](frame(spark, ODD + ODD)).collect()
    if name != "passages":
        assert sorted(r.doc_id for r in found) == list(range(2 * len(ODD)))
    assert OPERATORS[name](frame(spark, ODD).limit(0)).collect() == []


def test_quality_counts(spark):
    texts = ODD + [prose(40) + "\n" + prose(3) * 2, "### " * 5]
    for row in quality_rules.measures(frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, repeated = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if seen[tuple(words[i : i + 3])] > 1:
                repeated |= {i, i + 1, i + 2}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def snippets(n):
    parts = [*"ab  \n\t.,é\x00　漢😀\x1c\x85'▁", "<|endoftext|>", "'s", "the", " the", "\n\n", "12", "</s>"]
    return ["".join(RANDOM.choices(parts, k=RANDOM.randint(0, 14))) for _ in range(n)]


@pytest.mark.parametrize("ordinary", [False, True])
def test_word_tables_give_the_libraries_ids(ordinary):
    texts = snippets(5000)
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    ours = [np.frombuffer(x, "<u4").tolist() for x in piece_tokens.PieceEncoder(PIECES).encode(texts)]
    assert ours == pieces.encode(texts, add_bos=True, add_eos=True)
    plain = Tokenizer.from_file(BYTES)
    plain.encode_special_tokens = ordinary
    ids, counts = token_files.WordEncoder(BYTES, ordinary).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_ids_of_mixed_punctuation_equal_the_library():
    """Made-up texts in which words, marks, line ends and special names touch in every way."""
    rng = random.Random(3)
    parts = ["a", "b", "'", "s", "ll", "Z", "9", ",", ".", "\n", "\t", "é", "\u2003", "<|endoftext|>", "\x1c", "-", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(5000)]
    ids, counts = token_files.WordEncoder(BYTES).encode(pa.array(texts))
    expected = [e.ids for e in Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_token_files_round_trip(spark):
    texts, plain = ODD + snippets(200), Tokenizer.from_file(BYTES)
    path = Scratch(spark, "test").path("files")
    token_files.write_token_files(frame(spark, texts).repartition(5), path, BYTES, end_id=2)
    found = token_files.read_token_files(spark, path).withColumn("crc", F.crc32("ids")).drop("ids")
    start = 0
    for row in token_files.with_starts(found).orderBy("doc_id").collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.crc) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("block", [6, 64, 1 << 20])
def test_documents_across_blocks(spark, scratch, block):
    files = [[5, 5, 9, 9, 5, 9], [1] * 40 + [9, 7], [9], []]
    for i, tokens in enumerate(files):
        np.array(tokens, "<u2").tofile(os.path.join(scratch, f"{i}.bin"))
    rows = separator_scan.token_counts(spark, f"file://{scratch}", 9, block_bytes=block).orderBy("document").collect()
    assert [(r.document, r.start, r.n_tokens) for r in rows] == [(0, 0, 2), (1, 3, 0), (2, 4, 1), (3, 0, 40), (4, 41, 1), (5, 0, 0)]


def roots(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200) if i % 50] + [(7, 7), (3, 2), (3, 2)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "x long, y long"), Scratch(spark, "test")).collect()
    assert {r.node: r.component for r in found} == {n: r for n, r in roots(links, nodes).items()}


def test_close_fingerprints_meet(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_POINTS", 200)
    monkeypatch.setattr(simhash, "BLOCK", 50)
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**63, 900).astype(np.uint64)
    moved = [points[:300] ^ (np.uint64(1) << rng.integers(0, 63, 300).astype(np.uint64)) for _ in range(2)]
    points = np.unique(np.concatenate((points, *moved)))
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 3)
    want = roots(zip(points[a].tolist(), points[b].tolist()), points.tolist())
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in points], "fingerprint long"), 3).collect()
    assert roots([(r.a, r.b) for r in links], points.tolist()) == want


def test_passages_in_other_surroundings_are_found(spark):
    clean = [prose(200) for _ in range(100)]
    shared = []
    for _ in range(60):
        passage = prose(80)
        shared += [f"{prose(RANDOM.randint(0, 90))} {passage} {prose(20)}", f"{prose(RANDOM.randint(0, 90))} {passage}"]
    found = {r.doc_id for r in repeated_passages.repeated_passages(frame(spark, clean + shared)).collect()}
    assert not found & set(range(100)) and len(found) >= 0.98 * len(shared)


def test_phrases_against_brute_force(spark):
    items = [prose(40), prose(13), "one two", "One TWO", None, ""]
    texts = [prose(50), f"{prose(9)} {items[0][:120]} {prose(5)}", items[1], "x one two x", f"{items[0]} {items[0]}", None]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in phrase_index.contamination(frame(spark, texts), benchmark).collect():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for number, item in enumerate(map(split, items)):
            size = min(13, len(item))
            for i in range(len(item) - size + 1) if item else ():
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == item[i : i + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(number))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))


def test_misspelt_insults_are_toxic():
    """Training sees an insult with some endings; held-out texts have it with others."""
    text = lambda toxic, endings: " ".join([prose(30), *[RANDOM.choice(("blorgface", "snirkling")) + RANDOM.choice(endings)] * toxic, prose(30)])
    labels = np.arange(600) % 2
    model = toxicity.train([text(t, ["", "ab", "ce", "dih", "gga", "jeb"]) for t in labels], labels)
    scores = model.scores(pa.array([text(t, ["s", "!", "xx", "mo", "ty"]) for t in labels]))
    outranks = scores[labels == 1][:, None] > scores[labels == 0]
    assert outranks.mean() >= 0.85
    assert model.scores(pa.array(["", None])).max() < 0.7


@pytest.mark.parametrize("report, label, found", [(toxicity.toxicity_report, "toxic", 0.7), (line_quality.line_quality_report, "quality", 0.9)])
def test_held_out_documents(spark, report, label, found):
    """These tables have some 300 toxic training texts, half of what the model would use."""
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", label)
    rows = report(spark, tables).where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted")).collect()
    share = dict(map(tuple, rows))
    assert share[1] >= found and share[0] <= 0.05


def test_line_chain_marks_junk():
    good = lambda: "\n".join(prose(12).capitalize() + "." for _ in range(6))
    junk = lambda: "\n".join("$$$ ".join(prose(12).split()) + "$$$" for _ in range(6))
    model = line_quality.train([f() for _ in range(60) for f in (good, junk)], np.array([1, 0] * 60))
    scores = model.scores(pa.array([good(), junk(), f"{good()}\n{junk()}"]))
    assert scores[0] > 0.9 and scores[1] < 0.1 < scores[2] < 0.9


def test_only_credentials_are_masked(spark):
    key, checksum = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "2c26b46b68ffc68ff99b453c1d30413413422d70"
    texts = [f'the token = "{key}" here', f"commit {checksum} fixed it", "mail 26@mail6.example.com", None]
    masked = secrets.mask_secrets(frame(spark, texts), secrets.train(secrets.invented_findings(spark)))
    assert masked.columns == ["doc_id", "text", "lang", "score", "component"]
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ['the token = "[secret]" here', *texts[1:]]


def test_every_secret_of_a_word_is_masked(spark):
    """The credentials are made up for this test."""
    first, second = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    texts = [
        f'{{"session":"a1b2c3d4e5f6a7b8c9","api_key":"{first}","client_secret":"{second}"}}',
        f"https://api.example.com/v1?token={first}&page=2",
        f"user=anna;password={first};token={second}",
        f"a \ufdd0 b\ufdd01 token={first}",
    ]
    masked = secrets.mask_secrets(frame(spark, texts), secrets.train(secrets.invented_findings(spark)))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [t.replace(first, "[secret]").replace(second, "[secret]") for t in texts]


def test_short_passwords_are_masked(spark):
    """The passwords are made up for this test."""
    hidden = [
        ('password = "', "Tr0ub4dor&3", '" in the settings'),
        ("my pwd: ", "hunter2", ", hunter21 is another word"),
        ('{"user":"anna","password":"', "s3cr!t", '","page":"home"}'),
        ("production.database.password=", "Winter2024!", ""),
        ("https://api.example.com/login?user=anna&password=", "Blue42$x", "&page=2"),
    ]
    plain = ["The key findings and the token of thanks", "a password is required", "password = ${PASSWORD}", "Key: revenue grew"]
    masked = secrets.mask_secrets(frame(spark, ["".join(t) for t in hidden] + plain), secrets.train(secrets.invented_findings(spark)))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [f"{a}[secret]{b}" for a, _, b in hidden] + plain


def test_near_phrases_against_brute_force(spark):
    """Items whose rare words are changed, missing or moved in the documents."""
    items = [prose(n).split() for n in (1, 2, 5, 10, 20, 40)]
    texts = []
    for words in items * 6:
        copy = [RANDOM.choice(WORDS) if RANDOM.random() < 0.15 else w for w in words]
        copy.insert(RANDOM.randint(0, len(copy)), "inserted")
        texts.append(" ".join([*prose(RANDOM.randint(1, 9)).split(), *copy, *prose(5).split()]))
    items[3][0] = items[4][7] = "nowhere"
    slop, share, expected = 2, 0.8, {}
    for doc, words in enumerate(t.split() for t in texts):
        for number, item in enumerate(items):
            near = lambda s: sum(w in words[max(0, s + i - slop) : max(0, s + i + slop + 1)] for i, w in enumerate(item))
            best = max(map(near, range(-len(item) - slop, len(words) + slop))) / len(item)
            if best >= share:
                expected[doc, number] = best
    docs = frame(spark, texts)
    benchmark = phrase_index.test_items(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    found = phrase_index.proximity_matches(docs, phrase_index.postings(docs, benchmark), benchmark, slop, share)
    assert {(r.doc_id, r.item_id): r.share for r in found.collect()} == expected


def test_short_and_repetitive_passages_are_found(spark):
    draw = random.Random(11)
    words = lambda n: " ".join(draw.choices(WORDS, k=n))
    passages = [words(51) for _ in range(400)] + [" ".join([words(4)] * 10) for _ in range(20)]
    texts = [f"{words(30)} {p} {words(30)}" for p in passages for _ in range(2)]
    rows = repeated_passages.repeated_passages(frame(spark, texts)).collect()
    found = {r.doc_id // 2 for r in rows}
    assert len(found & set(range(400))) >= 398 and found >= set(range(400, 420))
    assert all(r.removed == (r["size"] if r.doc_id % 2 else 0) for r in rows)
    # Paragraphs that are 80 % alike may hold a few words of what surrounds the passage.
    assert max(r["size"] for r in rows) <= 51 / repeated_passages.SIMILARITY


@pytest.mark.parametrize("block", [2, 8, 1000])
def test_close_paragraphs_match_brute_force(spark, monkeypatch, block):
    """Any way of splitting large bands links the same pairs that share a band and enough shingles."""
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    rng, sets = np.random.default_rng(2), []
    for _ in range(12):
        base = rng.integers(10, 10_000, rng.integers(2, 25)).tolist()
        for _ in range(12):
            kept = [x for x in base if rng.random() > 0.06] or base
            sets.append([1, *kept, *rng.integers(10, 10_000, rng.integers(0, 2)).tolist()])
    sets += [[1, *rng.integers(10, 10_000, 6).tolist()] for _ in range(60)]  # a common shingle and nothing else
    table = spark.createDataFrame(list(enumerate(sets)), "content long, shingles array<int>")
    bands = [set(r[0]) for r in table.select(repeated_passages._bands("shingles")).collect()]
    held = [set(x) for x in sets]
    close = [(i, j) for i in range(len(sets)) for j in range(i) if bands[i] & bands[j] and len(held[i] & held[j]) >= 0.8 * len(held[i] | held[j])]

    def components(links):
        head = list(range(len(sets)))
        for _ in sets:
            for a, b in links:
                head[a] = head[b] = min(head[a], head[b])
        return head

    found = [tuple(r) for r in repeated_passages.near_links(table, Scratch(spark, "test")).collect()]
    assert len(close) > 100 and components(found) == components(close)


def test_pipeline_keeps_what_every_stage_kept(spark, scratch):
    """Made-up documents: clean ones stay, and each kind of unwanted one goes at its own stage."""
    clean, item = [prose(80) for _ in range(30)], prose(40)
    texts = [*clean, clean[3], f"{item} {prose(10)}", None, ""]
    kinds = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], kinds).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, Scratch(spark, "test").save(stage(spark, docs, scratch), "docs")
        kept.append({r[0] for r in docs.select("doc_id").collect()})
        assert name == "token_ids" or docs.columns == before
    everything = set(range(34))
    assert kept == [everything, everything - {30, 33}, everything - {30, 31, 33}, *[everything - {30, 31, 33}] * 2]
    assert {r[0] for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()} == kept[-1]
