"""Byte-level BPE by a lexicon of frequent words, with exact merging of all others.

Texts are split into words as the tokenizer's pattern says. Spark counts all words of the corpus; each that
makes up more than a fixed share of it is merged once, and goes with its token ids into a minimal acyclic
transducer. The transducer is written to the shared folder, fetched once by each executor and mapped into
memory by its Python processes. All words of a batch are then looked up together, and only those that are not
in the lexicon are merged one by one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from incidentflow.llm.automaton import compile_arrays, look_up
from incidentflow.llm.words import spans_code
from incidentflow.session import new_workspace

#: A word is in the lexicon if it makes up this share of all words; so there are at most 2**19 of them.
FREQUENT = 2.0**-19

#: Characters that are split at once, about; a longer text is cut after letters.
CHARS = 1 << 20

#: Words of up to so many bytes are merged together; longer ones are rare and merged one by one.
SHORT = 64

LETTER, DIGIT, SPACE, OTHER, END = range(5)
_SAMPLE = {LETTER: "a", DIGIT: "1", SPACE: "\n", OTHER: "!"}
_LETTER_END = regex.compile(r"(?<=[A-Za-z])(?=[ \n.,])")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """Letter, digit, space or other for every code point, as this tokenizer's splitting sees it.

    Unicode versions differ, so runs of code points that `regex` puts into one class are confirmed: after a
    sample of the class, the tokenizer must not split them. Where it does, halves of the run are tried.
    """
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    guess = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, text):
            guess[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    edges = np.flatnonzero(np.diff(guess)) + 1
    runs = [(a, b) for a, b in zip([0, *edges], [*edges, 0x110000])]
    runs = [(a, b) for run in runs for a, b in ((run[0], min(run[1], 0xD800)), (max(run[0], 0xE000), run[1])) if a < b]
    whole = lambda kind, a, b: len(tokenizer.pre_tokenizer.pre_tokenize_str(_SAMPLE[kind] + "".join(map(chr, range(a, b))))) == 1
    while runs:
        a, b = runs.pop()
        kind = next((kind for kind in (int(guess[a]), OTHER, LETTER, DIGIT, SPACE) if whole(kind, a, b)), None)
        if kind is None:
            runs += [(a, (a + b) // 2), ((a + b) // 2, b)]
        else:
            guess[a:b] = kind
    return guess


class Words:
    """The words of several texts: where each starts and ends among all bytes, and which text it belongs to."""

    def __init__(self, texts: list[str], classes: np.ndarray):
        joined = "\0".join([*texts, ""])
        self.data = np.frombuffer(joined.encode(), np.uint8)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text) + 1 for text in texts], dtype=int) - 1
        kind = classes[points]
        kind[ends] = END
        before, after = np.concatenate([[END], kind[:-1]]), np.concatenate([kind[1:], [END]])
        # One plain space goes with the word after it; of more white space, the last character is apart.
        spaced = (before == SPACE) & np.concatenate([[False], points[:-1] == ord(" ")])
        start = np.where(kind == SPACE, (before != SPACE) | ((after != SPACE) & (after != END)), (kind != before) & ~spaced)
        self._contractions(points, start, np.flatnonzero(start & (points == ord("'"))))
        at = np.flatnonzero(start | (kind == END))
        offset = np.concatenate([[0], np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))])[at]
        real = kind[at] != END
        self.start, self.length = offset[real], np.diff(offset, append=len(self.data))[real]
        self.text = np.searchsorted(ends, at[real])

    @staticmethod
    def _contractions(points: np.ndarray, start: np.ndarray, quotes: np.ndarray) -> None:
        """After a quote that starts a word, 's, 't, 'm, 'd, 're, 've and 'll are words of their own."""
        one, two = (points[np.minimum(quotes + step, len(points) - 1)] for step in (1, 2))
        short = np.isin(one, [ord(letter) for letter in "stmd"])
        long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
        start[quotes[short | long] + 1] = False
        start[quotes[short] + 2] |= points[quotes[short] + 2] != 0
        start[quotes[long] + 3] |= points[quotes[long] + 3] != 0


class Vocabulary:
    """A byte-level BPE vocabulary: the bytes of each token, merges in order, added tokens and character classes."""

    def __init__(self, tokenizer_json: str):
        read, letters = json.loads(tokenizer_json), byte_letters()
        model, ids = read["model"], read["model"]["vocab"]
        if any(token[flag] for token in read["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens that match in special ways are not supported")
        self.added = {token["content"]: token["id"] for token in read["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.added.values()]) + 1)
        for token, number in ids.items():
            self.tokens[number] = bytes(map(letters.__getitem__, token))
        for token, number in self.added.items():
            self.tokens[number] = token.encode()
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], dtype=np.int32)
        self.bytes = np.array([ids[letter] for letter, _ in sorted(letters.items(), key=lambda item: item[1])], dtype=np.int32)
        self.classes = character_classes(Tokenizer.from_str(tokenizer_json))


class Merger:
    """Merges the bytes of words pair by pair, in each word the earliest merge first and of equal ones the leftmost."""

    def __init__(self, single: np.ndarray, merges: np.ndarray):
        self.single, self.merges = single, merges
        keys = _pair(merges[:, 0], merges[:, 1])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    @cached_property
    def rank(self) -> dict[tuple[int, int], int]:
        return {(a, b): rank for rank, (a, b, _) in enumerate(self.merges.tolist())}

    def merge(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, given as spans of data, in one array, and how many each word has."""
        short = length <= SHORT
        ids, word = self._merge_short(data, start[short], length[short])
        word = np.flatnonzero(short)[word]
        for one in np.flatnonzero(~short).tolist():
            own = np.array(self.merge_long(data[start[one] : start[one] + length[one]]), dtype="<i4")
            ids, word = np.concatenate([ids, own]), np.concatenate([word, np.full(len(own), one)])
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(start))

    def _merge_short(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and the word of each: every word that still has a pair to merge merges one in each step."""
        word = np.repeat(np.arange(len(start)), length)
        ids = self.single[data[np.arange(len(word)) + np.repeat(start - np.cumsum(length) + length, length)]]
        rank = self._ranks(ids, word, np.arange(len(ids)))
        done = [(ids[:0], word[:0])]
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(ids)))
            ended = least == len(self.keys)
            done.append((ids[ended], word[ended]))
            at = np.flatnonzero((rank == least) & ~ended)
            at = at[np.diff(word[at], prepend=-1) != 0]
            ids[at] = self.merges[rank[at], 2]
            keep = ~ended
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            ids, word, rank = ids[keep], word[keep], rank[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self._ranks(ids, word, changed)
        return tuple(np.concatenate(parts) for parts in zip(*done))

    def _ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the merge of each id with the next one of its word; the number of merges if there is none."""
        after = np.minimum(at + 1, len(ids) - 1)
        key = _pair(ids[at], ids[after])
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[place] == key) & (word[at] == word[after]) & (after > at), self.order[place], len(self.keys))

    def merge_long(self, data: np.ndarray) -> list[int]:
        """The ids of one word, however long: merges wait in a heap."""
        ids, size, rank, merged = self.single[data].tolist(), len(data), self.rank, self.merges[:, 2]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        found = (rank.get(pair) for pair in zip(ids, ids[1:]))
        heap = [(at, i) for i, at in enumerate(found) if at is not None]
        heapify(heap)
        while heap:
            at, i = heappop(heap)
            j = after[i]
            if ids[i] < 0 or j == size or rank.get((ids[i], ids[j])) != at:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = int(merged[at]), -1, after[j]
            if after[i] < size:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (near := rank.get((ids[a], ids[b]))) is not None:
                    heappush(heap, (near, a))
        return [number for number in ids if number >= 0]


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _flat(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all parts in one array, and where each begins; one more entry than parts."""
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def compile_lexicon(words: list[bytes], vocabulary: Vocabulary) -> bytes:
    """The content of a lexicon file: the transducer for the words, their token ids, and the vocabulary."""
    words = sorted(words)
    data, start = _flat(words)
    ids, sizes = Merger(vocabulary.bytes, vocabulary.merges).merge(data, start[:-1], np.diff(start))
    id_start = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    tokens, token_start = _flat(vocabulary.tokens)
    arrays = compile_arrays(words) | {
        "ids": ids.astype("<i4"), "id_start": id_start, "tokens": tokens, "token_start": token_start,
        "classes": vocabulary.classes, "merges": vocabulary.merges, "single": vocabulary.bytes,
    }
    places, size = {}, 0
    for name, array in arrays.items():
        places[name] = (size, array.dtype.str, array.shape)
        size += -(-array.nbytes // 8) * 8
    head = json.dumps({"places": places, "added": vocabulary.added}).encode()
    head += b" " * (-len(head) % 8)
    return b"".join([len(head).to_bytes(8, "little"), head, *(array.tobytes() + bytes(-array.nbytes % 8) for array in arrays.values())])


class Lexicon:
    """Encoder and decoder over a lexicon file that is mapped into memory."""

    def __init__(self, path: str):
        file = np.memmap(path, np.uint8, "r")
        size = 8 + int(file[:8].view("<i8")[0])
        head = json.loads(bytes(file[8:size]))
        self.table = {
            name: np.ndarray(tuple(shape), kind, file, size + place) for name, (place, kind, shape) in head["places"].items()
        }
        self.added = head["added"]
        self.specials = regex.compile("|".join(regex.escape(token) for token in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        starts, tokens = self.table["token_start"].tolist(), self.table["tokens"].tobytes()
        self.tokens = [tokens[a:b] for a, b in zip(starts, starts[1:])]
        self.merger = Merger(self.table["single"], self.table["merges"])

    def pieces(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Parts of a text that can be split apart from each other, and the ids of added tokens among them."""
        done = 0
        for found in self.specials.finditer(text):
            yield from ((part, None) for part in _short_parts(text[done : found.start()]))
            yield found[0], self.added[found[0]]
            done = found.end()
        yield from ((part, None) for part in _short_parts(text[done:]))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        group: list[tuple[str, int | None]] = []
        owner: list[int] = []
        waiting: list[np.ndarray] = []  # ids of the earlier pieces of a text that goes on
        size, first = 0, 0
        for number, text in enumerate(texts):
            for piece in self.pieces(text):
                group.append(piece)
                owner.append(number - first)
                size += len(piece[0])
                if size >= CHARS:
                    *whole, last = self._encode(group, np.array(owner), number - first + 1)
                    for ids in whole:
                        yield np.concatenate([*waiting, ids])
                        waiting = []
                    waiting.append(last)
                    group, owner, size, first = [], [], 0, number
            if number == len(texts) - 1:
                for ids in self._encode(group, np.array(owner, dtype=int), number - first + 1):
                    yield np.concatenate([*waiting, ids])
                    waiting = []

    def _encode(self, pieces: list[tuple[str, int | None]], owner: np.ndarray, count: int) -> list[np.ndarray]:
        """The ids of `count` texts, of which each piece belongs to the one that `owner` says."""
        words = Words([piece for piece, _ in pieces], self.table["classes"])
        place = look_up(self.table, words.data, words.start, words.length)
        known, begin = place >= 0, self.table["id_start"]
        at, size = begin[place], begin[place + known] - begin[place]
        merged, sizes = self.merger.merge(words.data, words.start[~known], words.length[~known])
        at[~known], size[~known] = len(self.table["ids"]) + np.cumsum(sizes) - sizes, sizes
        special = {piece: number for piece, (_, number) in enumerate(pieces) if number is not None}
        for place, piece in enumerate(special):  # its words give way to one id
            own = np.flatnonzero(words.text == piece)
            size[own] = 0
            at[own[0]], size[own[0]] = len(self.table["ids"]) + len(merged) + place, 1
        every = np.concatenate([self.table["ids"], merged, np.array([*special.values()], dtype="<i4")])
        ends = np.cumsum(size)
        ids = every[np.arange(size.sum()) + np.repeat(at - ends + size, size)].astype("<u4")
        of_text = np.bincount(owner[words.text], weights=size, minlength=count).astype(np.int64) if len(size) else np.zeros(count, np.int64)
        return np.split(ids, np.cumsum(of_text)[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids stand for; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _short_parts(text: str) -> Iterator[str]:
    """A text in parts of about CHARS, cut between a letter and the space or mark after it, where words always part."""
    done = 0
    while len(text) - done > CHARS and (cut := _LETTER_END.search(text, done + CHARS)):
        yield text[done : cut.start()]
        done = cut.start()
    if text[done:]:
        yield text[done:]


def word_counts(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """How often each word occurs in all texts: word (its bytes) and n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _text_groups(batches):
            words = Words([part for text in texts for part in _short_parts(text)], classes)
            data = np.concatenate([words.data, np.zeros(8, np.uint8)])
            _, one, n = np.unique(spans_code(data, words.start, words.start + words.length), return_index=True, return_counts=True)
            spelled = [words.data[a : a + size].tobytes() for a, size in zip(words.start[one].tolist(), words.length[one].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(spelled, pa.binary()), pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    """The texts of all batches that are not null or empty, in lists of about CHARS characters."""
    group, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            if text := text.as_py():
                group.append(text)
                size += len(text)
                if size >= CHARS:
                    yield group
                    group, size = [], 0
    if group:
        yield group


def share_file(spark: SparkSession, content: bytes, name: str) -> str:
    """Write a file to the shared folder and let every executor fetch it; returns its name for SparkFiles."""
    folder = new_workspace(spark, name)
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{folder}.bin")
    stream = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(content))
    stream.close()
    context.addFile(path.toString())
    return path.getName()


@lru_cache(maxsize=2)
def open_lexicon(name: str) -> Lexicon:
    """The lexicon in a file that the session shares, mapped once in each process."""
    return Lexicon(SparkFiles.get(name))


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every text's token ids and the text they decode to, with the text's doc_id.

    tokenizer_file is a byte-level BPE tokenizer in JSON form. Returns doc_id, ids (little-endian unsigned
    32-bit integers) and decoded, one row for each input row; a null text counts as empty and gives no ids.
    The strings of added tokens in a text become these tokens. Rows with equal or null doc_id are encoded one
    by one. Further input columns are ignored.
    """
    vocabulary = Vocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))
    spark = docs.sparkSession
    folder = new_workspace(spark, "word-counts")
    word_counts(docs, vocabulary.classes).write.parquet(folder)
    counts = spark.read.parquet(folder)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = [bytes(row.word) for row in counts.where(F.col("n") > total * FREQUENT).select("word").toLocalIterator()]
    name = share_file(spark, compile_lexicon(frequent, vocabulary), "lexicon")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = open_lexicon(name)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                ids = list(lexicon.encode([text or "" for text in part["text"].to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([own.tobytes() for own in ids], pa.binary()), pa.array(map(lexicon.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
