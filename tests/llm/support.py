"""Small test corpora and brute-force reference implementations of the operators. All texts are synthetic."""

import os
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "7",
    "x",
    "Ünïcödé ☃ 語 𝄞",
    "one two",
    "\x00\x01 nul",
    "a" * 300,
    "ab " * 200,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "start",
    "end",
    "digest",
    "anchor",
    "bucket",
    "carried",
    "kept",
    "doc",
    "spans",
    "score",
    "length",
    "offset",
    "key",
    "load",
    "range",
    "rank",
    "block",
    "n",
    "count",
    "once",
    "part",
    "payload",
    "odd.name",
)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"mine {name}") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    df: DataFrame, but: Sequence[str] = ()
) -> None:
    row = df.first().asDict()
    assert all(
        row[name] == f"mine {name}" for name in CONFLICTING_COLUMNS if name not in but
    )


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéü"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def reference_token_ids(
    tokenizer_file: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def reference_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def reference_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def reference_similar_pairs(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> set[tuple[int, int]]:
    shingles = {
        doc_id: reference_shingles(text, width) for doc_id, text in texts.items()
    }
    pairs = set()
    for left, right in combinations(sorted(shingles), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            pairs.add((left, right))
    return pairs


def reference_repeat_spans(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            window = content[start : start + min_bytes]
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
    return spans


def reference_benchmark_overlap(
    texts: Iterable[str | None], items: Iterable[tuple], window: int
) -> list[tuple[int, int, list]]:
    """Return the word count, matched word count and matching benchmark item ids for each text."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(max(len(item_words) - window + 1, 1) if item_words else 0):
            ngram_index[tuple(item_words[start : start + window])].add(item_id)
    widths, results = set(map(len, ngram_index)), []
    for doc_words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for width in widths:
            for start in range(len(doc_words) - width + 1):
                if item_ids := ngram_index.get(tuple(doc_words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        results.append(
            (len(doc_words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results
