"""Split a shard of UTF-8 texts into words without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstar.llm.ragged import Ragged

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Each text's words as ``codes`` indexing into ``vocabulary``, with start and end byte offsets in the shard."""

    codes: Ragged
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def tokenize(texts: Ragged, separators: bytes) -> TokenizedTexts:
    """Split texts into non-empty words on any byte in ``separators``, lowercasing ASCII letters."""
    content = texts.values.tobytes()
    is_word_byte = np.frombuffer(
        content.translate(bytes(code not in separators for code in range(256))), bool
    )
    # continues_word[i] is true when bytes i - 1 and i belong to the same word.
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(content.translate(_LOWER_CASE, separators), np.uint8)
    encoded = (
        Ragged.of_lengths(word_bytes, ends - starts).to_binary().dictionary_encode()
    )
    codes = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets))
    return TokenizedTexts(codes, encoded.dictionary, starts, ends)
