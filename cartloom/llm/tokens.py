"""Token ids of texts, exactly as a ``tokenizers`` file defines them.

A byte-level BPE never merges across the space before a word. For such a tokenizer, each distinct word of a batch
is encoded once, and ordinary words go through ``tiktoken`` with the file's own vocabulary, which is several times
faster. Every other tokenizer encodes whole texts.
"""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartloom.llm import arrays

BATCH_BYTES = 4 << 20
# A longer word is left to ``tokenizers``, because ``tiktoken`` can run out of stack on it.
MAX_ORDINARY_BYTES = 256
# How a byte-level BPE splits text before merging, and the bytes that its vocabulary spells as themselves.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SPACE = 0x20


class Encoder:
    """A tokenizer that travels with the tasks, so only the submitting machine needs its file.

    No special token is added, and nothing is truncated or padded. ``dtype`` is the narrowest little-endian
    type that holds every id.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        highest = max(Tokenizer.from_str(self._definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if highest < 1 << 16 else "<u4")
        self._ranks = _merge_ranks(spec)
        # Bytes that may start a special token, a non-ASCII space, or a character too new for both libraries.
        self._delicate = np.arange(256) >= 0xE0
        self._delicate[
            [0xC2, *(token["content"].encode()[0] for token in spec["added_tokens"])]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the bounds of each text's ids. Null has none."""
        if not self._ranks:
            return arrays.unpack_binary(
                self._encode_each(texts.fill_null("")), self.dtype
            )
        data, bounds = arrays.unpack_binary(texts)
        cuts = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == SPACE)
        following = data[spaces + 1]
        cuts[spaces] = (following > SPACE) & ~self._delicate[following]
        cuts[bounds] = True
        cuts = np.flatnonzero(cuts)
        words = pc.dictionary_encode(arrays.pack_binary(data, cuts))
        ids, word_bounds = arrays.unpack_binary(
            self._encode_words(words.dictionary).take(words.indices), self.dtype
        )
        return ids, word_bounds[np.searchsorted(cuts, bounds)]

    def count(self, text: Column) -> Column:
        """The number of ids of each text, as a column."""

        @F.arrow_udf("bigint")
        def token_count(texts: pa.Array) -> pa.Array:
            counts = [
                np.diff(self.encode(texts[part])[1])
                for part in arrays.chunk_texts(texts, BATCH_BYTES)
            ]
            return pa.array(np.concatenate(counts))

        return token_count(F.make_valid_utf8(text))

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        data, bounds = arrays.unpack_binary(words)
        padded = np.append(data, np.uint8(0))
        starts = bounds[:-1]
        ordinary = (padded[starts] == SPACE) & (padded[starts + 1] > SPACE)
        ordinary &= (np.diff(bounds) > 1) & (np.diff(bounds) <= MAX_ORDINARY_BYTES)
        ordinary[
            np.searchsorted(bounds, np.flatnonzero(self._delicate[data]), "right") - 1
        ] = False
        encoded = [
            self._encode_joined(words.filter(ordinary)),
            self._encode_each(words.filter(~ordinary)),
        ]
        places = (
            np.where(
                ordinary, np.cumsum(ordinary), ordinary.sum() + np.cumsum(~ordinary)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(places)

    def _encode_joined(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words that start with a space in one call, and tell them apart by the lengths of the tokens."""
        data, bounds = arrays.unpack_binary(words)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return arrays.pack_binary(
            ids.astype(self.dtype),
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), bounds),
        )

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        encode = self._tokenizer.encode
        ids = (
            encode(text, add_special_tokens=False).ids
            for text in texts.cast(pa.string()).to_pylist()
        )
        return pa.array(
            (np.array(own, self.dtype).tobytes() for own in ids), pa.binary()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(max(self._ranks.values()) + 1, np.int32)
        lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return lengths


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """The id of each token's bytes, if this is a plain byte-level BPE whose ids follow the order of its merges."""
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if model.get("type") != "BPE" or spec["normalizer"] or any(map(model.get, options)):
        return None
    if (
        splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
    ):
        return None
    if any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in spec["added_tokens"]
    ):
        return None
    hidden = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_of = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(hidden)
    }
    vocabulary = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (
        byte_of.keys() - vocabulary.keys()
        or (np.diff([vocabulary[token] for token in merged]) <= 0).any()
    ):
        return None
    return {
        bytes(map(byte_of.get, token)): vocabulary[token]
        for token in chain(byte_of, merged)
    }
