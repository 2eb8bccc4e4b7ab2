"""BPE encoding by dynamic programming over a word's prefixes.

Every prefix of a word has one encoding, so one last token. It is the token that
ends the prefix and may follow the last token of what stands before it. Storing
these tokens encodes a word of any length in linear time, and following them
back from the end gives its ids.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pagepulse.llm.encoding import character_bytes, slices

#: Words remembered per worker, and their longest length; others are encoded each time.
CACHE_WORDS = 700_000
CACHE_CHARS = 64
#: Pairs of tokens whose compatibility is remembered.
PAIRS = 1 << 17
#: Stands for the end of a word; the vocabulary's texts hold only characters for bytes.
END = "￿"
NEVER = float("inf")
#: Below this, characters are the same in every version of Unicode and need no normalization.
FIRST_RARE = "\u0250"
#: White space as the vocabulary's patterns mean it, which leaves out the separators U+001C to U+001F.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACES = regex.compile(r"\p{White_Space}+")


class PrefixEncoder:
    """Encode words with a BPE vocabulary file whose tokens mark the ends of words."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        suffix = model["end_of_word_suffix"]
        self.tokens = {i: token for token, i in model["vocab"].items()}
        added = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self.tokens |= {i: token for token, i in added.items()}
        self._added = added
        self._added_pattern = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        rules = Tokenizer.from_file(vocabulary)
        self._characters = {byte: character for character, byte in character_bytes().items()}
        self._plain_words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._normalize, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str

        # When each token is made, from which two, and when each pair merges; single characters are there from the start.
        ids = model["vocab"]
        self._made: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for time, (left, right) in enumerate(model["merges"]):
            pair, token = (ids[left], ids[right]), ids[left + right]
            self._merges[pair], self._made[token], self._halves[token] = time, time, pair
        self._automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            text = token.removesuffix(suffix) + END if token.endswith(suffix) else token
            self._automaton.add_word(text, (len(text), i))
        self._automaton.make_automaton()
        self._known: dict[str, tuple[str, str]] = {}
        self.compatible = lru_cache(PAIRS)(self._compatible)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart when their texts are encoded together.

        Undo the merges that made them from the latest back. At each moment the
        two tokens next to the border must not merge before one of them is taken
        up by its own side. Of equal merges the left one comes first.
        """
        left_until = right_until = NEVER
        while True:
            merge = self._merges.get((left, right), NEVER)
            if merge < left_until and merge <= right_until:
                return False
            left_made, right_made = self._made.get(left, -1), self._made.get(right, -1)
            if left_made > right_made:
                left_until, left = left_made, self._halves[left][1]
            elif right_made >= 0:
                right_until, right = right_made, self._halves[right][0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, given in the characters that stand for its bytes."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 2)
        compatible = self.compatible
        for end, (length, token) in self._automaton.iter(word + END):
            start = end + 1 - length
            if last[end + 1] is None and (not start or (last[start] and compatible(last[start][0], token))):
                last[end + 1] = token, start
        ids, at = [], len(word) + 1
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]

    def _split_words(self, text: str) -> list[str]:
        """The words of a text without white space, in the characters that stand for their bytes."""
        if text.isprintable() and max(text, default="") < FIRST_RARE:
            words = self._plain_words.findall(text.lower())
            return words if text.isascii() else [w.encode().decode("latin-1").translate(self._characters) for w in words]
        return [word for word, _ in self._split(self._normalize(text))]

    def _encode_piece(self, piece: str) -> list[int]:
        """The ids of a text without white space."""
        ids, start = [], 0
        for special in chain(self._added_pattern.finditer(piece), [None]):
            text = piece[start : special.start() if special else None]
            for word in self._split_words(text):
                ids += self.encode_word(word)
            if special:
                ids.append(self._added[special[0]])
                start = special.end()
        return ids

    def encode(self, text: str) -> tuple[str, str]:
        """A text's ids in decimal and its decoded text, each joined by spaces.

        The vocabulary drops white space and has no decoder of its own, so the
        decoded text is that of the tokens.
        """
        pieces = SPACES.split(text) if SEPARATORS.search(text) else text.split()
        coded = list(map(self._known.get, pieces))
        if None in coded:
            for i, piece in enumerate(pieces):
                if coded[i] is None:
                    if not (found := self._known.get(piece)):
                        ids = self._encode_piece(piece)
                        found = " ".join(map(str, ids)), " ".join([self.tokens[x] for x in ids])
                        if len(piece) <= CACHE_CHARS and len(self._known) < CACHE_WORDS:
                            self._known[piece] = found
                    coded[i] = found
        coded = [x for x in coded if x[0]]
        return " ".join([x[0] for x in coded]), " ".join([x[1] for x in coded])


@lru_cache(maxsize=1)
def prefix_encoder(vocabulary: str) -> PrefixEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return PrefixEncoder(vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each whole text (``doc_id``, ``text``) and decode the ids again.

    Returns doc_id, n_tokens, ids (decimal, joined by spaces) and decoded, one
    row per row of ``docs``. A null text is empty and has no tokens.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = prefix_encoder(vocabulary)
        for batch in slices(batches):
            coded = [encoder.encode(text or "") for text in batch["text"]]
            ids = [x[0] for x in coded]
            n_tokens = [x.count(" ") + 1 if x else 0 for x in ids]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids, "decoded": [x[1] for x in coded]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, n_tokens long, ids string, decoded string")
