"""Text jobs over whole sample tables with nulls and repeated rows, against plain Python; long texts and empty tables."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest import data_dir
from meterbill.llm import chat_format, fingerprints, jobs, packing, quality_rules, sharding, token_files, warc_bundles
from meterbill.llm.shared import shingle_sets

WORD = re.compile("[^\x20\x09-\x0d]+")
LONG = "A line that goes on. " * 50_000


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(jobs.word_vocabulary())
    return {d: tokenizer.encode(t, add_special_tokens=False).ids for d, t in texts.items()}


def _crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_quality_measures(spark, texts):
    found = {r.doc_id: r for r in jobs.document_quality(spark, data_dir("odd")).collect()}
    assert set(found) == set(texts)
    for d, text in texts.items():
        words = WORD.findall(text)
        times = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {j for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        row = found[d]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (row.kept and row.base_failed)


def test_prose_in_any_script_passes_and_padded_menus_fail():
    for line in ("昨天物价上涨了5%,很多人都感到非常担心。", "The judge read the terms of use aloud in court.", "Prices rose by 5% last year, many people say."):
        assert quality_rules.failed_rule(line, set()) is None
    assert quality_rules.failed_rule("Home   |   News   |   About   us", set()) == "navigation"
    assert quality_rules.failed_rule("All rights reserved. Privacy policy.", set()) == "boilerplate"


def test_shards_share_the_mixture_of_sources(spark, texts):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    rows = jobs.document_shards(spark, data_dir("odd")).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {d: (len(t.encode()) + 8, zlib.crc32(t.encode())) for d, t in texts.items()}
    slots, mixture = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.shard, source[r.doc_id]] += 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for name, n in Counter(source.values()).items():
        assert all(abs(mixture[shard, name] - n / 24) < 2 for shard in range(24))


def test_conversations_are_read_back(spark):
    turns = spark.read.parquet(f"{data_dir('odd')}/conversations.parquet").select("conv_id", "turn", "role", "text")
    of = defaultdict(list)
    for r in turns.collect():
        of[r.conv_id].append((r.turn, r.role, r.text or ""))
    found = {r.conv_id: r for r in chat_format.digest_conversations(chat_format.format_conversations(turns)).collect()}
    assert set(found) == set(of)
    for conversation, rows in of.items():
        if None in [x[0] for x in rows] or len({x[0] for x in rows}) < len(rows):
            continue  # no certain order
        rows.sort()
        loss = "".join(text for _, role, text in rows if role == "assistant")
        row = found[conversation]
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role or ''}\n{text}\n" for _, role, text in rows).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(rows), len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_archived_pages(spark):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{data_dir('odd')}/pages.parquet").collect()}
    first = {}
    for page, payload in sorted(pages.items()):
        first.setdefault(payload, page)
    expected = {p: (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "response" if first[b] == p else "revisit", None if first[b] == p else first[b]) for p, b in pages.items()}
    assert {r[0]: tuple(r[1:5]) for r in jobs.page_archives(spark, data_dir("odd")).collect()} == expected


def test_packed_tokens(spark, ids):
    rows = jobs.document_packing(spark, data_dir("odd")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for d, tokens in ids.items():
        at, tokens = 0, [*tokens, 2]
        for r in sorted(pieces[d], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(tokens), _crc(tokens[at : at + r.length]))
            at += r.length
        assert at == len(tokens)
    for placed in sequences.values():
        placed.sort()
        assert [a for a, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))] and sum(n for _, n in placed) <= 4096
    assert len(sequences) <= 1 + 1.01 * math.ceil(sum(len(x) + 1 for x in ids.values()) / 4096)


def test_token_files(spark, ids):
    at, expected = 0, {}
    for d in sorted(ids):
        tokens = [*ids[d], 1]
        expected[d] = (at, len(tokens), _crc(tokens))
        at += len(tokens)
    assert {r.doc_id: tuple(r[1:4]) for r in jobs.document_token_files(spark, data_dir("odd")).collect()} == expected


def test_files_are_read_in_many_tasks(spark):
    files = pages = None
    for i in range(6):  # one file each
        docs = spark.createDataFrame([(i, f"text {i}")], "doc_id long, text string")
        written = token_files.write_tokens(docs, jobs.word_vocabulary(), end_id=1)
        index = warc_bundles.write_archives(docs.toDF("page_id", "html").withColumn("url", F.lit("u")))
        files, pages = (written, index) if files is None else (files.union(written), pages.union(index))
    for read in (token_files.read_token_index(files), warc_bundles.read_archives(pages)):
        assert read.select(F.spark_partition_id()).distinct().count() > 2


def test_likeness_of_fingerprints(spark, texts):
    order = sorted(texts)
    pairs = [(d, texts[d], texts[d][: len(texts[d]) // 2] + texts[e][:50]) for d, e in zip(order, order[1:], strict=False)][:300]
    found = {r.doc_id: r for r in fingerprints.fingerprint_texts(spark.createDataFrame(pairs, "doc_id long, text string, other string"), ["text", "other"]).collect()}
    errors = []
    for d, one, two in pairs:
        a, b = shingle_sets([one.encode(), two.encode()], 5, fold_case=False)
        errors.append(abs(found[d].other_resemblance - (len(np.intersect1d(a, b)) / len(np.union1d(a, b)) if len(a) + len(b) else 1)))
    assert max(errors) < 0.25 and np.mean(errors) < 0.03


@pytest.mark.parametrize("rows", [[], [(1, LONG), (2, LONG), (3, None)]], ids=["empty", "long"])
def test_empty_tables_and_long_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = {
        "quality": quality_rules.judge_documents(docs),
        "shards": sharding.shard_documents(docs.withColumn("source", F.lit("web")), n_shards=4),
        "tokens": token_files.read_token_index(token_files.write_tokens(docs, vocabulary, end_id=1)),
        "archives": warc_bundles.read_archives(warc_bundles.write_archives(docs.toDF("page_id", "html").withColumn("url", F.lit("u")))),
        "fingerprints": fingerprints.fingerprint_texts(docs, ["text"]),
        "packing": packing.pack_documents(docs, vocabulary, end_id=2, capacity=4096).select("doc_id").distinct(),
    }
    assert {name: df.count() for name, df in results.items()} == dict.fromkeys(results, len(rows))
