"""Byte-pair encoding by a depth-first walk over the prefixes of distinct words.

The encoding of a prefix is the encoding of a shorter prefix plus one last token, so one last token per
prefix describes everything.  Distinct words are visited in sorted order, which is the
depth-first order of their trie: states of a shared prefix are computed once.  The
vocabulary is a ``tokenizers`` JSON file of a BPE with word ends.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcilia.shipping import ship_by_value

ship_by_value(__name__)

#: Memory bound of a task: it forgets encoded words beyond this number.
REMEMBERED = 1_000_000


class Vocabulary:
    """Tokens, merges and word pattern of a tokenizer file; small enough to travel with each task."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Encodes words; built once per task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.end, self.ids, self.special = vocabulary.end, vocabulary.ids, vocabulary.special
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.symbols = byte_symbols()
        self.find = regex.compile(vocabulary.pattern).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # of a merged token: when, left part, right part
        for n, (a, b) in enumerate(vocabulary.merges):
            left, right, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.rank[left, right] = n
            self.made.setdefault(whole, (n, left, right))
        self.digits = {i: str(i) for i in self.names}
        self.apart: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}
        whole = {t: i for t, i in self.ids.items() if self.is_whole(i)}
        self.final = {t.removesuffix(self.end): i for t, i in whole.items() if t.endswith(self.end)}
        self.plain = {t: i for t, i in whole.items() if not t.endswith(self.end)}
        self.longest = max(map(len, [*self.plain, *self.final]))
        self.words = {t: (1, str(i), t) for t, i in self.special.items()}
        self.chunks: dict[str, tuple[int, str, str]] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what the merges give for their joined text.

        Undoes the merges on both sides of the border, the latest first, and looks for a
        merge across the border that would have come before.
        """
        known = self.apart.get((left, right))
        if known is None:
            a, b, limit, known = left, right, len(self.rank), True
            while True:
                if self.rank.get((a, b), limit) < limit:
                    known = False
                    break
                made_a, made_b = self.made.get(a), self.made.get(b)
                if made_a is None and made_b is None:
                    break
                if made_b is None or (made_a is not None and made_a[0] > made_b[0]):
                    limit, a = made_a[0], made_a[2]
                else:  # of equal merges the one further left comes first
                    limit, b = made_b[0] + 1, made_b[1]
            self.apart[left, right] = known
        return known

    def is_whole(self, token: int) -> bool:
        """Whether the merges turn the text of a token into that token."""
        known = self.whole.get(token)
        if known is None:
            made = self.made.get(token)
            known = made is None
            if made is not None and self.is_whole(made[1]) and self.is_whole(made[2]):
                a, b, limit, known = made[1], made[2], made[0], True
                while known:  # as above, but their own merge may happen at its time
                    made_a, made_b = self.made.get(a), self.made.get(b)
                    if made_a is None and made_b is None:
                        break
                    if made_b is None or (made_a is not None and made_a[0] > made_b[0]):
                        limit, a = made_a[0], made_a[2]
                    else:
                        limit, b = made_b[0] + 1, made_b[1]
                    known = self.rank.get((a, b), limit) >= limit
            self.whole[token] = known
        return known

    def encode_words(self, words: set[str]) -> None:
        """Encode distinct words, given in byte symbols, and remember number, ids and names of their tokens."""
        plain, final, apart = self.plain.get, self.final.get, self.apart.get
        longest = max(map(len, words), default=0)
        last, start, before, known = [0] * (longest + 1), [0] * (longest + 1), "", 0
        for word in sorted(words):
            n = len(word)
            at, shared = 0, min(known, n - 1)
            if word[:shared] == before[:shared]:
                at = shared
            else:
                while word[at] == before[at]:
                    at += 1
            while at < n:
                at += 1
                # Exactly one token can end here: one that its left neighbour, if any, leaves alone.
                # The last symbol of a word carries the word end.
                find = final if at == n else plain
                for begin in range(at - self.longest if at > self.longest else 0, at):
                    token = find(word[begin:at])
                    if token is not None:
                        if not begin:
                            break
                        stays = apart((last[begin], token))
                        if stays or (stays is None and self.stays_apart(last[begin], token)):
                            break
                else:
                    raise ValueError(f"the vocabulary cannot encode {word!r}")
                last[at], start[at] = token, begin
            before, known, tokens = word, n - 1, []
            while at:
                tokens.append(last[at])
                at = start[at]
            tokens.reverse()
            self.words[word] = len(tokens), " ".join([self.digits[t] for t in tokens]), " ".join([self.names[t] for t in tokens])

    def _pieces(self, chunk: str) -> list[str]:
        """Words in byte symbols, and special tokens, of a text without white space."""
        out: list[str] = []
        for part in self.cut(chunk) if self.cut and "<" in chunk else [chunk]:
            if part in self.special:
                out.append(part)
            elif part:
                # Character by character, a capital sigma never becomes a final one.
                low = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found = [low] if low.isalpha() else self.find(low)
                out += [p if p.isascii() and p.isprintable() else "".join(map(self.symbols.get, p.encode())) for p in found]
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode new stretches of text between white space and remember them."""
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
            self.words = {t: (1, str(i), t) for t, i in self.special.items()}
        new = [(c, self._pieces(c)) for c in chunks if c not in self.chunks]
        known = self.words
        self.encode_words({p for _, pieces in new for p in pieces if p not in known})
        for chunk, pieces in new:
            if len(pieces) == 1:
                self.chunks[chunk] = known[pieces[0]]
            else:
                parts = [known[p] for p in pieces]
                self.chunks[chunk] = sum([p[0] for p in parts]), " ".join([p[1] for p in parts]), " ".join([p[2] for p in parts])


def split_white(text: str) -> list[str]:
    """Stretches between Unicode white space; the separators U+001C to U+001F are not white space."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [c for c in regex.split(r"[\t-\r \x85\xa0  -     　]+", text) if c]
    return text.split()


def encode(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids, decoded): ids as decimal numbers joined by spaces, and the decoded text.

    Whole texts are encoded, one task per input split, without a shuffle.  Null texts are
    empty and have no tokens.  Strings of special tokens become those tokens.
    """
    vocabulary = Vocabulary(vocabulary_path)
    schema = docs.select(F.col(key).alias(key)).schema.add("n_tokens", "long").add("ids", "string").add("decoded", "string")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [split_white(t or "") for t in batch.column(1).to_pylist()]
                encoder.learn(set().union(*texts))
                known = encoder.chunks
                coded = [[known[c] for c in chunks] for chunks in texts]
                columns = [[sum(c[0] for c in x) for x in coded], [" ".join([c[1] for c in x]) for x in coded], [" ".join([c[2] for c in x]) for x in coded]]
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string())))], [key, "n_tokens", "ids", "decoded"])

    return docs.select(F.col(key).alias(key), F.col(text).alias("text")).mapInArrow(work, schema)


def default_vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

