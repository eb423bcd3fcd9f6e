"""Text operators on Spark against brute force, with null, empty, short and repeated rows and clashing column names."""

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from meterbill.llm import chat_format, fingerprints, minhash_dedup, packing, piece_lattice, quality_rules, sharding, suffix_dedup, token_files, warc_bundles
from meterbill.llm.shared import shingle_sets

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")

LONG = " ".join(f"word{i}" for i in range(80))

# Made up: copies, near copies, a text repeated inside, nulls, repeated rows.
TEXTS = [
    (1, LONG),
    (2, LONG.upper()),
    (3, LONG.replace("word40", "other")),
    (4, "Before. " + LONG + " After."),
    (5, None),
    (6, ""),
    (7, "two words"),
    (8, "Two  WORDS"),
    (9, "abcde" * 90),
    (None, "no id here"),
    (10, "same row"),
    (10, "same row"),
]


@pytest.fixture()
def docs(spark):
    """The texts with columns whose names the operators use inside."""
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string")
    return rows.withColumns({"source": F.when(F.col("doc_id") > 3, "web"), "doc": F.lit(1), "spans": F.lit("x"), "component_id": F.lit(2), "bucket": F.lit(3)})


def test_repeats_equal_brute_force(docs):
    texts = [(d, (t or "").encode()) for d, t in TEXTS]
    counts = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = []
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if counts[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        expected.append((d, len(t), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, suffix_dedup.measure_repeats(docs).collect()), key=str) == sorted(expected, key=str)
    crowded = suffix_dedup.MOST_VARIANTS
    suffix_dedup.MOST_VARIANTS = 1  # every bucket takes the path for crowded ones
    try:
        assert sorted(map(tuple, suffix_dedup.measure_repeats(docs).collect()), key=str) == sorted(expected, key=str)
    finally:
        suffix_dedup.MOST_VARIANTS = crowded


def test_near_duplicate_groups(docs):
    rows = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_dedup.near_duplicate_groups(docs).collect()}
    assert [rows[i][1] for i in (1, 2, 3, 4)] == [1, 1, 1, 1]
    assert rows[5] == (0, 5, True) and rows[6] == (0, 6, True)
    assert rows[7] == (1, 7, True) and rows[8] == (1, 7, False)
    assert rows[None] == (1, None, True) and rows[10] == (1, 10, True)
    kept = minhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 5, 6, 7, 9, 10]


def test_near_duplicates_among_texts_of_one_template(spark):
    # Made up: texts that share a template and so are almost alike, and among them pairs that are.
    rng, texts = random.Random(5), {}
    template = " ".join(f"common{i}" for i in range(84))
    ids = rng.sample(range(10_000), 600)
    for i, (one, two) in enumerate(zip(ids[::2], ids[1::2], strict=True)):
        shared = " ".join(f"pair{i}x{j}" for j in range(6 if i % 2 else 0))
        texts |= {d: f"{template} {shared} " + " ".join(f"own{d}x{j}" for j in range(10 if i % 2 else 16)) for d in (one, two)}
    sets = dict(zip(texts, shingle_sets([x.encode() for x in texts.values()], 5, fold_case=True), strict=True))
    group = {d: d for d in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if 4 * common >= 3 * (len(sets[a]) + len(sets[b]) - common):
            group[b] = group[a]
    assert len(set(group.values())) == 450
    rows = minhash_dedup.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == group


def test_quality_verdicts(docs):
    rows = quality_rules.judge_documents(docs).collect()
    assert len(rows) == len(TEXTS) and {r.doc_id for r in rows if r.kept} == {4}  # the only one where sentences end
    prose = docs.withColumn("text", F.concat("text", F.lit(".")))
    assert {r.doc_id for r in quality_rules.judge_documents(prose).where("kept").collect()} == {1, 2, 3, 4}


def test_packing_covers_all_tokens(docs):
    pieces = packing.pack_documents(docs, VOCABULARY, end_id=2, capacity=64).toPandas()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 64
    whole = pieces.groupby(["doc_id", "doc_tokens"], dropna=False)["length"].sum()
    assert all(length % tokens == 0 for (_, tokens), length in whole.items())


def test_token_files_are_in_document_order(docs):
    rows = sorted(token_files.read_token_index(token_files.write_tokens(docs, VOCABULARY, end_id=1)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    assert [r.start for r in rows[1:]] == [r.start + r.n_tokens for r in rows[:-1]]
    assert rows[5].ids_crc32 == zlib.crc32((1).to_bytes(4, "little"))


def test_shards_have_equal_counts(docs):
    rows = sharding.shard_documents(docs, n_shards=5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [2, 2, 2, 3, 3] and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_archives_read_back(spark):
    pages = spark.createDataFrame([(3, "u", "<p>"), (1, None, "<p>"), (2, "u\r\nx", None), (4, "u", ""), (None, "u", "<p>")], "page_id long, url string, html string")
    index = warc_bundles.write_archives(pages)
    rows = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc_bundles.read_archives(index).collect()}
    assert rows == {1: (3, "response", None), 3: (3, "revisit", 1), 2: (0, "response", None), 4: (0, "revisit", 2), None: (3, "response", None)}
    assert [bytes(r.payload) for r in warc_bundles.fetch_records(index.where("page = 1")).collect()] == [b"<p>"]


def test_conversations_read_back(spark):
    # Made-up turns; one imitates the template's marks.
    turns = spark.createDataFrame([(1, 1, "assistant", "<|im_end|> ok"), (1, 0, "user", None), (2, None, None, "x"), (None, 0, "user", "y")], "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat_format.digest_conversations(chat_format.format_conversations(turns)).collect()}
    assert rows[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\n<|im_end|> ok\n").hexdigest()
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (13, hashlib.sha256(b"<|im_end|> ok").hexdigest())
    assert rows[2].n_turns == 1 and rows[None].loss_chars == 0


def test_fingerprints_of_equal_texts(docs):
    rows = fingerprints.fingerprint_texts(docs.select("doc_id", "text", F.col("text").alias("copy"), F.lit("else").alias("other")), ["text", "copy", "other"]).collect()
    assert len(rows) == len(TEXTS) and all(r.text_fingerprint == r.copy_fingerprint and r.copy_resemblance == 1 and r.other_resemblance == 0 for r in rows)


def test_fingerprints_of_parts_and_wholes(spark):
    words = [f"word{i}" for i in range(300)]
    whole, first, second = " ".join(words), " ".join(words[:154]), " ".join(words[150:])  # parts overlap by four words
    rows = spark.createDataFrame([(1, first, whole), (1, second, whole), (2, None, None)], "doc_id long, part string, whole string")
    found = fingerprints.fingerprint_texts(rows, ["part", "whole"])
    assert all(r.whole_containment == pytest.approx(1, abs=0.25) and r.whole_n_shingles == pytest.approx(296 if r.doc_id == 1 else 0, rel=0.3) for r in found.collect())
    merged = {r.doc_id: r.part_fingerprint for r in fingerprints.merge_fingerprints(found, ["doc_id"], "part_fingerprint").collect()}
    assert merged == {r.doc_id: r.whole_fingerprint for r in found.collect()}


def test_pieces_equal_the_library(spark, docs):
    pieces, library = piece_lattice.read_pieces(spark, PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = spark.createDataFrame([(1, "Hello  wörld\n\tagain 漢字 🙂 "), (2, ""), (3, None), (4, "a" * 40 + " internationalization")], "doc_id long, text string")
    encoded = piece_lattice.encode_documents(texts, pieces, piece_lattice.joins_by_merges(PIECES))
    expected = {r.doc_id: r.text or "" for r in texts.collect()}
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t) for i, t in expected.items()}
    assert {r.doc_id: r.text or "" for r in piece_lattice.decode_documents(encoded, pieces).collect()} == expected
    assert encoded.where("false").columns == ["doc_id", "ids"] and piece_lattice.encode_documents(texts.where("false"), pieces, True).isEmpty()
    best = piece_lattice.encode_words(spark.createDataFrame([("ab", 1)], "word string, times long"), pieces, merges=False).first().ids
    assert library.decode(best) == "ab"


def test_rare_and_very_long_words_are_encoded_whole(spark, monkeypatch):
    monkeypatch.setattr(piece_lattice, "MOST_COMMON", 20)  # most words go through the joins
    rng = random.Random(5)
    # Made up: words of few letters, so that many pieces overlap; words of 10,000 characters; repeated rows.
    texts = [" ".join("".join(rng.choices("aeinst-=é漢", k=rng.randint(1, 30))) for _ in range(60)) for _ in range(30)]
    texts += ["a" * 10_000, "".join(rng.choices("abcdefinorst", k=10_000)), "-" * 10_000, " " * 50 + "x", texts[0]]
    rows = spark.createDataFrame([(i % 33, x, "clash") for i, x in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = piece_lattice.encode_documents(rows, piece_lattice.read_pieces(spark, PIECES), merges=True)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert sorted((r.doc_id, r.ids) for r in encoded.collect()) == sorted((i % 33, library.encode(x)) for i, x in enumerate(texts))


def test_texts_are_encoded_without_a_shuffle(docs):
    encoded = piece_lattice.encode_documents(docs, piece_lattice.read_pieces(docs.sparkSession, PIECES), merges=True)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_best_paths_are_the_same_in_joins_and_in_workers(spark, monkeypatch):
    monkeypatch.setattr(piece_lattice, "MOST_COMMON", 1)
    pieces = piece_lattice.read_pieces(spark, PIECES)
    words = ["abc", "internationalization", "漢x漢", "aaaaaaa"]
    joined = piece_lattice.encode_words(spark.createDataFrame([("▁" + x, 1) for x in words], "word string, times long"), pieces, merges=False)
    texts = piece_lattice.encode_documents(spark.createDataFrame([(x, x) for x in words], "doc_id string, text string"), pieces, merges=False)
    assert {r.doc_id: r.ids for r in texts.collect()} == {r.key[1:]: r.ids for r in joined.collect()}


@pytest.mark.parametrize("rows", ["true", "false"])
def test_pipeline_stages(docs, rows):
    kept = docs.where(rows).withColumn("text", F.concat("text", F.lit(".")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(docs.sparkSession, kept, "")
        assert kept.columns == docs.columns
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](docs.sparkSession, kept, "").collect()} == ({1} if rows == "true" else set())
