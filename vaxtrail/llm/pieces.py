"""SentencePiece encoding and decoding through a table of distinct chunks.

A model whose pieces never have a white-space marker after another character
cannot join text across the start of a marked word.  Such a text can be cut
before each run of markers and every distinct chunk segmented once; the ids
of a text are then the ids of its chunks, joined by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.llm.text import read_table

MARKER = "▁"
CHUNK = re.compile(" *[^ ]+| +")
MODEL_FILE = "piece_bpe_32k.model"
# Distinct chunks a task remembers before it starts a new table.
TABLE_SIZE = 200_000


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def chunks_are_separable(model: bytes) -> bool:
    """Whether no piece has a marker after another character."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    return not any(crossing.search(processor.id_to_piece(i)) for i in range(processor.vocab_size()))


def encode_texts(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids and decoded text of every row: ``key, token_ids, decoded``.

    ``token_ids`` holds the ids with begin and end ids as little-endian
    unsigned 32-bit integers, the format of packed training files.  A null
    text counts as empty and gives the begin and end id only.  Repeated rows
    and null keys are kept as they are; other columns are not read.  The model
    file is read where the job is started and shipped with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    if not chunks_are_separable(model):
        raise ValueError(f"pieces of {model_path} cross white space; chunks cannot be encoded apart")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        start = np.array([processor.bos_id()], "<u4").tobytes()
        end = np.array([processor.eos_id()], "<u4").tobytes()
        table: dict[str, bytes] = {}
        for batch in batches:
            # Small slices bound what a task holds besides the Arrow batch.
            for offset in range(0, batch.num_rows, 500):
                part = batch.slice(offset, 500)
                # The marker stands for a space; a text gets one in front.
                cut = [CHUNK.findall(" " + x.replace(MARKER, " ")) if x else [] for x in part.column(1).to_pylist()]
                if len(table) > TABLE_SIZE:
                    table = {}
                new = list({c for chunks in cut for c in chunks if c not in table})
                # The encoder adds the first marker of a chunk itself.
                for chunk, ids in zip(new, processor.encode([c[1:] for c in new]), strict=True):
                    table[chunk] = np.array(ids, "<u4").tobytes()
                # A chunk of one marker alone is empty to the encoder.
                if " " in table and not table[" "]:
                    table[" "] = np.array([processor.piece_to_id(MARKER)], "<u4").tobytes()
                packed = [start + b"".join(map(table.__getitem__, chunks)) + end for chunks in cut]
                decoded = [processor.decode(np.frombuffer(x, "<u4").tolist()) for x in packed]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(packed, pa.binary()), pa.array(decoded, pa.string())],
                    ["key", "token_ids", "decoded"],
                )

    key_type = docs.schema[key].dataType.simpleString()
    out = docs.select(F.col(key), F.col(text)).mapInArrow(encode, f"key {key_type}, token_ids binary, decoded string")
    return out.withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return token_digests(encode_texts(read_table(spark, sf_dir, "documents"), default_model()))


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


