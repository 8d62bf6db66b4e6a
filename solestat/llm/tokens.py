"""Token ids of many texts with a public tokenizer file, each distinct word encoded once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from solestat.llm.text_hash import pieces

SPACES = [chr(i) for i in range(0x3001) if chr(i).isspace()]
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: How a byte-level vocabulary spells the bytes that don't print: as the characters from U+0100 on, in order.
BYTE_NAMES = dict(zip([*range(33), *range(127, 161), 173], map(chr, range(256, 324))))

#: Words whose ids a Python process keeps at most; they take about 200 bytes each.
KEPT_WORDS = 600_000

#: Texts of a column are split into words in runs of about so many bytes; the words take some ten times as much.
RUN_BYTES = 1 << 20


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def worker_encoder(file: str, kept_words: int = KEPT_WORDS) -> Encoder:
    """The encoder of this Python process, so that a task goes on with the words of the tasks before it."""
    return Encoder(file, kept_words)


class Encoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers in one ``bytes`` a text.

    A byte-level BPE never joins a space or line break with the character
    before it, unless that is white space too. Texts without runs of white
    space are therefore cut before each, and the ids of the pieces, mostly
    words, are kept for the next text that has them. Beyond ``kept_words``,
    only short ones stay, and of these the half that came first, as frequent
    words do. Other texts, and all texts for tokenizers of other kinds, are
    encoded whole.
    """

    def __init__(self, file: str, kept_words: int = KEPT_WORDS):
        with open(file, encoding="utf-8") as source:
            about = json.load(source)
        splitter = about.get("pre_tokenizer") or {}
        self.by_word = (
            about.get("normalizer") is None
            and about.get("post_processor") is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
        )
        self.added = [token["content"] for token in about.get("added_tokens", [])]
        self.tokenizer, self.kept_words = Tokenizer.from_file(file), kept_words
        self.words: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.names = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.line_break = self.whole(["\n"])[0]

    def whole(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(found.ids, "<u4").tobytes()
            for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def learn(self, words: set[str]) -> None:
        """Keep the ids of ``words``, as they are after a space, or after the line break that they begin with."""
        tokenize, names, rest = self.tokenizer.model.tokenize, self.names, []

        def ids_of(part: str, before: str = "") -> bytes:
            if not part.isascii():
                part = part.encode().decode("latin-1").translate(BYTE_NAMES)
            return b"".join([names[token.id] for token in tokenize(before + part)])

        for word in words:
            letters = word.rstrip(MARKS)
            if letters.isalpha():  # letters and then marks: two parts for the tokenizer
                ids = ids_of(letters, BYTE_NAMES[32])
            elif letters[:1] == "\n" and letters[1:].isalpha():
                ids = self.line_break + ids_of(letters[1:])
            else:
                rest.append(word)
                continue
            marks = word[len(letters) :]
            if marks and marks not in self.marks:
                self.marks[marks] = ids_of(marks)
            self.words[word] = ids + self.marks[marks] if marks else ids
        self.words.update(zip(rest, self.whole([word if word[:1] == "\n" else " " + word for word in rest])))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self.whole(texts)
        cut: list[list[str]] = []
        for text in texts:
            if any(token in text for token in self.added):
                cut.append([text])
            elif any(space + " " in text or space + "\n" in text for space in SPACES) or "\n " in text:
                cut.append([text])
            else:
                cut.append(text.replace("\n", " \n").split(" "))
        firsts = self.whole([parts.pop(0) for parts in cut])
        self.learn(set().union(*cut).difference(self.words))
        ids = self.words.__getitem__
        found = [first + b"".join(map(ids, parts)) for first, parts in zip(firsts, cut)]
        if len(self.words) > self.kept_words:
            short = (item for item in self.words.items() if len(item[0]) < 8)
            self.words, self.marks = dict(islice(short, self.kept_words // 2)), {}
        return found

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, null ones being empty."""
        for at, _, bounds in pieces(texts, RUN_BYTES):
            yield from self.encode(texts.slice(at, len(bounds) - 1).fill_null("").to_pylist())
