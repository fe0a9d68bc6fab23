"""Full-text tokenization with a word cache, so the tokenizers library encodes each distinct word only once."""

import json
import os
import re
from codecs import charmap_decode
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstar.llm.ragged import Ragged

_SPECIAL_TOKEN_OPENERS = "<["

# Bytes that cannot start a special token or whitespace. The last four exclusions are UTF-8 lead bytes of Unicode spaces.
_BEGINS_WORD = np.arange(256) > 0x20
_BEGINS_WORD[[*_SPECIAL_TOKEN_OPENERS.encode(), 0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

# Trailing punctuation that is split off, so a word has the same cache key with or without it.
_PUNCTUATION = ',.;:!?")&%$#*@'
_IS_PUNCTUATION = bytes(chr(code) in _PUNCTUATION for code in range(256))

# The split pattern used by word-level BPE tokenizers that drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin-1 letters with an optional leading space: one pre-token under either split pattern, and already in NFC form.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if code == 0x20 or not chr(code).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(code) if code in _NON_PRINTABLE_BYTES else code
    )
    for code in range(256)
)

# Size limit of each Python worker's word cache. Words that do not fit are tokenized again in each shard.
_MAX_CACHE_BYTES = 24 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, file: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Relative paths resolve against ``folder`` (default ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
        return cls(
            spark.sparkContext.broadcast(path.read_text(encoding="utf-8")), end_id
        )

    @property
    def digest(self) -> str:
        return sha256(self.definition.value.encode()).hexdigest()

    @property
    def largest_id(self) -> int:
        return max(
            self.end_id,
            *_get_encoder(self.definition.value).tokenizer.get_vocab().values()
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as uint32 ids followed by the end id, without adding the tokenizer's special tokens."""
        ids = _get_encoder(self.definition.value).encode(texts)
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
        )


@dataclass(frozen=True)
class _WordRules:
    """The preprocessing that a tokenizer applies to a plain word before BPE merges."""

    lower_cases: bool
    drops_spaces: bool


class _CachingEncoder:
    """Splits texts at boundaries the tokenizer would also use and caches the token ids of each word."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._word_rules, self._merge = (
            _word_rules(json.loads(definition)),
            self.tokenizer.model.tokenize,
        )
        self._known = pa.array([], pa.binary()), pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: Ragged) -> Ragged:
        boundaries = (
            _find_word_boundaries(texts)
            if self._word_rules
            else np.unique(texts.offsets)
        )
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids = Ragged.of_lists(self._ids_of(words.dictionary).take(words.indices))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing only cache misses. ``words`` must be distinct."""
        cached_words, cached_ids = self._known
        positions = pc.index_in(cached_words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_words = words.take(miss_indices)
        new_ids = pa.array(
            map(self._tokenize, new_words.to_numpy(zero_copy_only=False)),
            cached_ids.type,
        )
        ids = pa.concat_arrays([cached_ids.filter(positions.is_valid()), new_ids])
        if (
            sum(
                array.nbytes for array in (cached_words, cached_ids, new_words, new_ids)
            )
            < _MAX_CACHE_BYTES
        ):
            self._known = pa.concat_arrays([cached_words, new_words]), pa.concat_arrays(
                [cached_ids, new_ids]
            )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, word: bytes) -> list[int]:
        """Tokenize a word. Plain words skip normalization and splitting, which cost three times as much as merging."""
        text = word.decode(errors="replace")
        if not (self._word_rules and _PLAIN_WORD.fullmatch(text)):
            return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        text = text.lower() if self._word_rules.lower_cases else text
        text = text.lstrip() if self._word_rules.drops_spaces else text
        return [
            token.id
            for token in self._merge(
                charmap_decode(text.encode(), "strict", _BYTE_TO_UNICODE)[0]
            )
        ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    # Spark already runs one task on each core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return split offsets: between texts, at a space or around a newline before a word, and at trailing punctuation."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[_BEGINS_WORD[data[separators + 1]]]
    is_boundary[separators] = is_boundary[
        separators[data[separators] == ord("\n")] + 1
    ] = True
    before_punctuation = np.flatnonzero(
        np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
    )
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    # Do not treat a text's trailing whitespace as preceding the next text's first word.
    is_boundary[texts.offsets[1:] - 1] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _word_rules(definition: dict) -> _WordRules | None:
    """Return the tokenizer's preprocessing rules for plain words.

    Return None if a token or normalization could span a boundary from ``_find_word_boundaries``,
    in which case texts are not split.
    """

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    def is_word_local(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return step["type"] in ("NFC", "Lowercase") or (
            drops_spaces and collapses_whitespace
        )

    def is_split_safe(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        content = token["content"]
        return (
            content[0] in _SPECIAL_TOKEN_OPENERS
            and set(content).isdisjoint(" \n" + _PUNCTUATION)
            and not depends_on_context
        )

    *splits, byte_level = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    drops_spaces = splits == [word_split]
    normalizers = get_steps("normalizer", "normalizers")
    splits_words = (
        byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and (drops_spaces or (not splits and byte_level.get("use_regex", True)))
        and all(map(is_word_local, normalizers))
        and all(map(is_split_safe, definition["added_tokens"]))
    )
    return (
        _WordRules({"type": "Lowercase"} in normalizers, drops_spaces)
        if splits_words
        else None
    )
