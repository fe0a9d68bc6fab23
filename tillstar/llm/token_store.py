"""Token id storage with one Zstandard frame per document and a shared, trained dictionary.

Short documents have too little redundancy to compress well on their own. A dictionary trained on the corpus
keeps them small while still allowing random access to each document. A store is a folder containing:

``manifest.json``   the token id dtype, the end id, and the SHA-256 of the tokenizer and of the dictionary
``dictionary.bin``  the Zstandard dictionary
``part-*.ids``      ``MAGIC``, the dictionary's SHA-256, then the frames of a doc_id range in ascending order
``index``           Parquet: each document's file, byte offset, frame size and token count
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    substring,
    xxhash64,
    zeroifnull,
)

from tillstar.llm.columns import utf8_bytes
from tillstar.llm.ragged import Ragged, run_start_mask
from tillstar.llm.tasks import Batches, Columns, map_batches, runs, shards
from tillstar.llm.tokenizing import Vocabulary
from tillstar.session import get_shuffle_partitions
from tillstar.sources.blobs import create_blob, open_blob
from tillstar.sources.files import (
    qualify_path,
    exists,
    make_folder,
    read_text_file,
    write_text_file,
)

MAGIC = b"TOKZSTD1"

_INDEX_SCHEMA = "doc_id long, part int, file string, byte_offset long, n_bytes long, start long, n_tokens long"
_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard settings. Training uses the first ``sample_chars`` characters of up to ``sample_documents`` texts."""

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_documents: int = 1500
    sample_chars: int = 2048


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Tokenize each ``text`` without truncation and write a new store in ascending ``doc_id`` order.

    Null or empty text is encoded as just the end id. Null doc_ids sort first, and duplicate doc_ids are all
    stored, ordered by text. Other columns are ignored. A sample too small to train on produces an empty
    dictionary, and empty input produces an empty store. Each task attempt writes its own file, the index
    references only files from attempts that Spark committed, and the manifest is written last.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds a token store")
    make_folder(spark, folder)
    folder = qualify_path(spark, folder)
    id_type = "<u2" if vocabulary.largest_id < 1 << 16 else "<u4"
    dictionary = _train_dictionary(docs, vocabulary, id_type, compression)
    with create_blob(f"{folder}/dictionary.bin") as blob:
        blob.write(dictionary)

    sorted_docs = (
        docs.select(col("doc_id").cast("long"), utf8_bytes().alias("text"))
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_part = partial(
        _write_part, folder, vocabulary, id_type, dictionary, compression.level
    )
    map_batches(sorted_docs, write_part, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    manifest = {
        "id_type": id_type,
        "end_id": vocabulary.end_id,
        "tokenizer_sha256": vocabulary.digest,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
    }
    write_text_file(spark, f"{folder}/manifest.json", json.dumps(manifest, indent=2))


def read_tokens(
    spark: SparkSession, folder: str, where: Column | str | None = None
) -> DataFrame:
    """Read a store as doc_id, start, n_tokens and ``ids`` (little-endian unsigned 32-bit integers).

    ``start`` is the total token count of all preceding documents. ``where`` filters the index on the first
    three columns, so only the frames of matching documents are fetched.
    """
    manifest_json = read_text_file(spark, f"{folder}/manifest.json")
    if manifest_json is None:
        raise FileNotFoundError(f"{folder} holds no complete token store")
    folder = qualify_path(spark, folder)
    manifest = json.loads(manifest_json)
    with open_blob(f"{folder}/dictionary.bin") as blob:
        dictionary = blob.read()
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that the store was written with"
        )

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    # This unpartitioned window sees only one row per written partition, regardless of corpus size.
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_offsets = part_totals.select(
        "part", zeroifnull(F.sum("n_tokens").over(preceding_parts)).alias("base")
    )
    entries = index.join(broadcast(part_offsets), "part").withColumn(
        "start", col("base") + col("start")
    )
    return map_batches(
        entries if where is None else entries.where(where),
        partial(_read_frames, folder, manifest["id_type"], dictionary),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _train_dictionary(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_type: str,
    compression: CompressionConfig,
) -> bytes:
    n_buckets = max(1, docs.count() // compression.sample_documents)
    sampled_docs = docs.where(pmod(xxhash64("doc_id"), lit(n_buckets)) == 0)
    prefixes = sampled_docs.select(
        substring("text", 1, compression.sample_chars).alias("text")
    )
    rows = (
        prefixes.select(utf8_bytes().alias("text"))
        .orderBy(xxhash64("text"))
        .take(compression.sample_documents)
    )
    encoded = vocabulary.encode(
        Ragged.of_binary(pa.array([row.text for row in rows], pa.binary()))
    )
    samples = [ids.astype(id_type).tobytes() for ids in encoded]
    try:
        return zstandard.train_dictionary(
            compression.dictionary_bytes, samples, level=compression.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + sha256(dictionary).digest()


def _write_part(
    folder: str,
    vocabulary: Vocabulary,
    id_type: str,
    dictionary: bytes,
    level: int,
    batches: Batches,
) -> Iterator[Columns]:
    shard_iter = shards(batches)
    first_shard = next(shard_iter, None)
    if first_shard is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid4().hex[:12]}.ids"
    compressor = zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True, write_dict_id=False
    )
    n_tokens = 0
    with create_blob(f"{folder}/{file_name}") as blob:
        n_bytes = blob.write(_build_header(dictionary))
        for rows, texts in chain([first_shard], shard_iter):
            ids = vocabulary.encode(texts)
            frames = [
                compressor.compress(document)
                for document in Ragged(ids.values.astype(id_type), ids.offsets)
            ]
            frame_sizes = np.fromiter(map(len, frames), np.int64)
            yield {
                "doc_id": rows["doc_id"],
                "part": [partition_id] * len(ids),
                "file": [file_name] * len(ids),
                "byte_offset": n_bytes + np.cumsum(frame_sizes) - frame_sizes,
                "n_bytes": frame_sizes,
                "start": n_tokens + ids.offsets[:-1],
                "n_tokens": ids.lengths,
            }
            n_bytes += blob.write(b"".join(frames))
            n_tokens += len(ids.values)


def _read_frames(
    folder: str, id_type: str, dictionary: bytes, batches: Batches
) -> Iterator[Columns]:
    """Fetch and decompress frames, using one range read per run of contiguous frames."""
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    header = _build_header(dictionary)
    for batch in batches:
        offsets, sizes, n_tokens = (
            batch[name].to_numpy() for name in ("byte_offset", "n_bytes", "n_tokens")
        )
        skipped_bytes = offsets + sizes - np.cumsum(sizes)
        for entries in runs(
            batch,
            run_start_mask(
                batch["part"].to_numpy(),
                skipped_bytes,
                np.cumsum(n_tokens) // _TOKENS_PER_READ,
            ),
        ):
            path = f"{folder}/{entries['file'][0].as_py()}"
            lengths = entries["n_bytes"].to_numpy()
            with open_blob(path) as blob:
                if blob.read(len(header)) != header:
                    raise ValueError(
                        f"{path} was not written with the dictionary of its store"
                    )
                content = blob.read_at(
                    int(lengths.sum()), entries["byte_offset"][0].as_py()
                )
            frames = Ragged.of_lengths(np.frombuffer(content, np.uint8), lengths)
            ids = np.frombuffer(
                b"".join(map(decompressor.decompress, frames)), id_type
            ).astype("<u4")
            documents = Ragged.of_lengths(ids, entries["n_tokens"].to_numpy())
            if documents.offsets[-1] != len(ids):
                raise ValueError(
                    f"{path} does not hold the ids that the index promises"
                )
            yield {
                **{name: entries[name] for name in ("doc_id", "start", "n_tokens")},
                "ids": documents.to_binary(),
            }
