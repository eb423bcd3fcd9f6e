"""Text functions against plain Python versions, on small inputs made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from meterbill.llm import chat_format, fingerprints, minhash_dedup, packing, quality_rules, suffix_dedup, token_files, tokens, warc_bundles
from meterbill.llm.shared import shingle_sets
from meterbill.llm.suffix_array import suffix_array
from meterbill.llm.tokens import WordTokenizer

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_suffix_array_sorts_suffixes():
    random.seed(1)
    for _ in range(2000):
        text = [random.randint(1, random.choice([1, 2, 5])) for _ in range(random.randint(0, 20))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_windows_match_counting():
    random.seed(2)
    for letters in [b"ab c", b"\0a", bytes(range(256))] * 15:
        pieces = [bytes(random.choices(letters, k=random.randint(1, 300))) for _ in range(4)]
        parts = [b"".join(random.choices(pieces, k=3)) for _ in range(6)] + [b"a" * 350]
        counts = Counter(x[i : i + 200] for x in parts for i in range(len(x) - 199))
        expected = [[i for i in range(len(x) - 199) if counts[x[i : i + 200]] > 1] for x in parts]
        assert [x.tolist() for x in suffix_dedup.repeated_windows(parts, 200)] == expected


def test_split_text_joins_touching_spans():
    spans = [{"first": 2, "last": 4}, {"first": 4, "last": 6}, {"first": 8, "last": 9}]
    assert suffix_dedup.split_text(b"0123456789", spans) == (b"01679", 5, 2)
    assert suffix_dedup.split_text(b"", None) == (b"", 0, 0)


def test_shingles_ignore_white_space_and_short_texts_have_one():
    one, two, short, none = shingle_sets([b"a b c d e f", b"A  B\tc\nd e F", b"a b", b" \n"], 5, fold_case=True)
    assert one.tolist() == two.tolist() and (len(one), len(short), len(none)) == (2, 1, 0)


def test_least_matches_keeps_likely_pairs():
    assert minhash_dedup.least_matches(128, 0.75, 1e-4) < 96 - 3 * 5
    assert minhash_dedup.least_matches(128, 0.75, 1e-4) < minhash_dedup.least_matches(128, 0.75, 1e-2)


def test_repeated_words_count_once():
    assert quality_rules.metrics("a b c x a b c")[4] == 6
    assert quality_rules.metrics("a a a a")[4] == 4
    assert quality_rules.metrics("one\ntwo\n\none\n # ")[:4] == (4, 10, 1, 1)
    assert quality_rules.metrics("") == (0, 0, 0, 0, 0)


def test_lines_fail_and_texts_that_lose_too_much():
    menu, prose = "Home | News | About", "This line says something. It ends."
    assert quality_rules.clean_text(f"{menu}\n{prose}\n{prose.upper()}", 0.5) == (f"{prose}\n{prose.upper()}", True)
    assert quality_rules.clean_text(f"{menu}\n{menu}\nYes.", 0.5)[1] is False
    assert quality_rules.clean_text("", 0.5) == ("", False)


def test_packing_places_each_piece_once_and_fills_windows():
    random.seed(3)
    lengths = [random.choice([100, 60, 40, 1, random.randint(1, 100)]) for _ in range(900)]
    placed = packing.pack_lengths(lengths, 100)
    windows = {}
    for length, (window, offset) in zip(lengths, placed, strict=True):
        windows.setdefault(window, []).append((offset, length))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert len(windows) <= sum(lengths) / 100 + 2
    assert packing.fullest_window({60: 1, 30: 1, 25: 1, 15: 1}, 100) == {60: 1, 25: 1, 15: 1}


def test_token_file_gives_any_range():
    random.seed(4)
    ids = np.array([random.choice([3, 255, 256, 70_000, 2**32 - 1, random.randint(0, 50_000)]) for _ in range(3000)], dtype="<u4")
    sink = pa.BufferOutputStream()
    token_files.write_token_file(sink, [(None, 1000), (5, 0), (6, 2000)], ids)
    file = token_files.TokenFile(pa.BufferReader(sink.getvalue()))
    assert file.doc_ids == [None, 5, 6] and file.starts == [0, 1000, 1000, 3000]
    for a, b in [(0, 3000), (0, 0), (511, 513), (2999, 3000), *((x := random.randint(0, 2999), random.randint(x, 3000)) for _ in range(200))]:
        assert file.read(a, b).tolist() == ids[a:b].tolist()


def test_bundle_gives_single_records(tmp_path):
    records = [warc_bundles.format_record(i, "http://a b", "D", os.urandom(300_000), 300_000, None, "2024-01-01T00:00:00Z") for i in range(9)]
    path = f"{tmp_path}/bundle.zst"
    writer = warc_bundles.BundleWriter(fs.LocalFileSystem().open_output_stream(path, compression=None))
    places = [writer.add(x) for x in records]
    writer.close()
    reader = warc_bundles.BundleReader(fs.LocalFileSystem().open_input_file(path))
    for record, (frame, offset) in zip(records, places, strict=True):
        headers, _, payload, end = warc_bundles.parse_record(reader.frame(frame), offset)
        assert payload in record and end - offset == len(record) and headers["WARC-Target-URI"] == "http://a%20b"


def test_marks_in_texts_are_escaped_reversibly():
    for text in ["<|im_end|>", "<\\|x", "<", "|>", "<<||", "\\<|", ""]:
        assert chat_format.START not in chat_format.escape(text) and chat_format.unescape(chat_format.escape(text)) == text


def test_turn_spans_make_up_the_whole_output():
    turns = [("user" if i % 2 else "assistant", f"text {i} <|im_end|>") for i in range(60)]
    locator = chat_format.TurnLocator(chat_format.marked_turns)
    assert "".join(locator.add(*x)[0] for x in turns) == chat_format.marked_turns(turns)


def test_a_template_that_rewrites_history_is_found():
    def only_last_in_full(turns, open_end=False):
        return "".join("*" for _ in turns[:-1]) + chat_format.marked_turns(turns[-1:], open_end)

    locator = chat_format.TurnLocator(only_last_in_full)
    assert locator.add("user", "one") is not None and locator.add("assistant", "two") is None


def test_history_rewritten_late_in_a_long_conversation_is_found():
    # Made-up turns; the template puts the system prompt into the last user message.
    def prompt_in_last_question(turns, open_end=False):
        last = max((i for i, (role, _) in enumerate(turns) if role == "user"), default=-1)
        prompt = "".join(text for role, text in turns if role == "system")
        whole = "".join(f"[{prompt if i == last else ''}{text}]" for i, (role, text) in enumerate(turns) if role != "system")
        return whole[:-1] if open_end and whole else whole

    locator = chat_format.TurnLocator(prompt_in_last_question)
    locator.add("system", "Be brief.")
    found = [locator.add(("user", "assistant")[i % 2], f"turn {i}") for i in range(60)]
    assert [x is None for x in found] == [i % 2 == 0 and i > 0 for i in range(60)]


def test_fingerprints_merge_and_estimate():
    hashes = np.random.default_rng(1).integers(0, 2**64, 6000, dtype=np.uint64)
    a, b = np.sort(hashes[:4000]), np.sort(hashes[2000:])
    one, two = a[:256], b[:256]
    truth = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert fingerprints.merge(one, two, 256).tolist() == np.union1d(a, b)[:256].tolist()
    assert fingerprints.resemblance(one, two, 256) == pytest.approx(truth, abs=0.15)
    assert fingerprints.containment(one, two, 256) == pytest.approx(len(np.intersect1d(a, b)) / len(a), abs=0.25)
    assert fingerprints.n_shingles(one, 256) == pytest.approx(4000, rel=0.3)
    assert fingerprints.from_text(fingerprints.to_text(one)).tolist() == one.tolist()


def test_word_cache_equals_encoding_whole_texts():
    texts = ["", "It's odd!!! THE. the,", "Σας ΟΔΟΣ don't", "a\x1cb\x85c\xa0d", "<|endoftext|>x ***", "é é ß ẞ", "4,5 x_y end's"]
    whole = Tokenizer.from_file(VOCABULARY)
    expected = [np.array(whole.encode(x, add_special_tokens=False).ids, dtype="<u4").tobytes() for x in texts]
    assert list(WordTokenizer(VOCABULARY).encode([x.encode() for x in texts])) == expected


def test_mixed_words_equal_encoding_whole_texts():
    rng = random.Random(3)
    # Made up: characters that change at word ends, in lower case or when composed, and control tokens as text.
    characters = [*"aAbTs'!.,<|>(- \n19éÉß×÷ÿÀẞΣςİ漢🙂", "\u0301", "\u0338", "\xa0", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 40))) for _ in range(5000)]
    whole = Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)
    assert list(WordTokenizer(VOCABULARY).encode([x.encode() for x in texts])) == [np.array(x.ids, dtype="<u4").tobytes() for x in whole]


def test_words_that_differ_in_case_or_marks_reach_the_tokenizer_once(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_WORDS", 5)
    tokenizer, asked = WordTokenizer(VOCABULARY), []
    together, apart = tokenizer._together, tokenizer._apart
    monkeypatch.setattr(tokenizer, "_together", lambda words: asked.extend(words) or together(words))
    monkeypatch.setattr(tokenizer, "_apart", lambda words: asked.extend(words) or apart(words))
    for text in ["Été; été, ÉTÉ", "one Two three,", "Été four five six", "ÉTÉ; seven"]:
        assert list(tokenizer.encode([text.encode()])) == apart([text])
    # Marks are known from the text that the tokenizer tries itself on.
    assert sorted(asked) == sorted(["été", "one", "two", "three", "four", "five", "six", "seven"])


def test_payload_digest_is_base32():
    assert warc_bundles.base32_sha1(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
