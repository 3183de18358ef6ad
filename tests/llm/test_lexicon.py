"""The lexicon tokenizer against the library it has to agree with."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from incidentflow.llm import automaton, jobs, lexicon

#: Pieces that are split in special ways, among them added tokens, joined marks and letters of newer Unicode versions.
PIECES = [
    "'", "'s", "'re", "'ll", "'l", "'v", " ", "  ", "\n", "\r\n", " ", "\x1c", "\u0085", "᠎", "​", "　", "a", "the", " the",
    "é", "é", "1", "23", "²", "!", "你好", "。", "E", "<|endoftext|>", "<|endoftext", "\0", "𝒳", "�", "ﷺ", "🏳️‍🌈", "٣", "_", "\U000323af", "xyzzyx" * 20,
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def small_lexicon(tokenizer_file, tmp_path_factory) -> lexicon.Lexicon:
    """A lexicon of few words, so that most are merged."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = lexicon.compile_lexicon([b"the", b" the", b"a", "你好".encode(), b"'s", b"theater"], lexicon.Vocabulary(file.read()))
    path = tmp_path_factory.mktemp("lexicon") / "words.bin"
    path.write_bytes(content)
    return lexicon.Lexicon(str(path))


@pytest.mark.parametrize("chars", [3, 40, lexicon.CHARS])
def test_ids_and_texts_equal_the_library(small_lexicon, library, monkeypatch, chars):
    monkeypatch.setattr(lexicon, "CHARS", chars)  # texts are cut into parts of this size
    draw = random.Random(chars)
    for _ in range(30):
        texts = ["".join(draw.choices(PIECES, k=draw.randrange(40))) for _ in range(50)]
        found, expected = list(small_lexicon.encode(texts)), library.encode_batch(texts, add_special_tokens=False)
        assert [ids.tolist() for ids in found] == [one.ids for one in expected]
        assert [small_lexicon.decode(ids) for ids in found] == [library.decode(one.ids, skip_special_tokens=False) for one in expected]


def test_part_of_a_character_decodes_as_in_the_library(small_lexicon, library):
    ids = library.encode("🏳好").ids
    for end in range(len(ids)):
        assert small_lexicon.decode(np.array(ids[:end])) == library.decode(ids[:end], skip_special_tokens=False)


def test_the_automaton_numbers_its_strings():
    draw = random.Random(4)
    strings = sorted({bytes(draw.choices(b"abc", k=draw.randrange(1, 9))) for _ in range(2000)})
    others = [bytes(draw.choices(b"abcd", k=draw.randrange(12))) for _ in range(2000)]
    table = automaton.compile_arrays(strings)
    asked = [*strings, *others]
    length = np.array([len(string) for string in asked])
    found = automaton.look_up(table, np.frombuffer(b"".join(asked), np.uint8), np.cumsum(length) - length, length)
    place = {string: number for number, string in enumerate(strings)}
    assert found.tolist() == [place.get(string, -1) for string in asked]


def test_the_automaton_shares_endings():
    assert len(automaton.minimal_states([b"talked", b"talking", b"walked", b"walking"])) == 9
    assert len(automaton.minimal_states([])) == 1


def test_odd_texts_and_empty_tables(odd, odd_rows, nothing, tokenizer_file, library):
    found = {row.doc_id: row for row in lexicon.encode_texts(odd, tokenizer_file).collect()}
    assert {doc_id: row.decoded for doc_id, row in found.items()} == {row[0]: row[1] or "" for row in odd_rows}
    expected = {row[0]: library.encode(row[1] or "", add_special_tokens=False).ids for row in odd_rows}
    assert {doc_id: np.frombuffer(row.ids, "<u4").tolist() for doc_id, row in found.items()} == expected
    assert lexicon.encode_texts(nothing, tokenizer_file).count() == 0


def test_registered_job(spark, small, library):
    expected = set()
    for row in spark.read.parquet(f"{small}/documents.parquet").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        digests = (np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False).encode())
        expected.add((row.doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in digests)))
    assert set(map(tuple, jobs.encode_documents_by_lexicon(spark, small).collect())) == expected
