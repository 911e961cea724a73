"""SentencePiece encoding and decoding of whole corpora. Both are map-only and need no shuffle.

The model file is read once, validated and broadcast, so executors need no access to it. Each Python worker builds
the ``piece_model`` automaton once and caches it until the worker moves on to other work.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.piece_model import PieceModel
from trackpulse.llm.workers import add_package_to_worker_path, map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"
# Limits the broadcast size. A vocabulary of 250,000 pieces takes about 5 MB.
MAX_MODEL_BYTES = 64 << 20


def default_model_path() -> str:
    """Return the path of ``DEFAULT_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a SentencePiece model, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode(
    docs: DataFrame, model_path: str | None = None, *, verify: bool = False
) -> DataFrame:
    """Encode each input row as ``doc_id``, ``n_tokens`` and ``token_ids``, without BOS or EOS tokens.

    With ``verify``, the ids are decoded again and ``round_trips`` says whether the result matches the input. It is
    false where normalisation loses a character; for example, every model treats U+2581 as a space.

    Null or empty text produces no tokens. Duplicate rows and rows with null ids are encoded like any other row.
    """
    model = _broadcast_model(docs.sparkSession, model_path)

    def encode_text(text: str) -> tuple:
        ids = model.value.encode(text)
        return (
            (len(ids), ids, model.value.decode(ids) == text)
            if verify
            else (len(ids), ids)
        )

    return map_texts(
        docs,
        encode_text,
        "n_tokens long, token_ids array<int>"
        + (", round_trips boolean" if verify else ""),
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each input row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null array decodes to null. Null and out-of-vocabulary ids decode to the unknown piece.
    """
    add_package_to_worker_path(encoded.sparkSession)
    model = _broadcast_model(encoded.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        texts = [
            (
                model.value.decode(ids.values.fill_null(-1).to_numpy())
                if ids.is_valid
                else None
            )
            for ids in batch
        ]
        return pa.array(texts, pa.string())

    return encoded.select("doc_id", decode_batch("token_ids").alias("text"))


def _broadcast_model(
    spark: SparkSession, model_path: str | None
) -> Broadcast[PieceModel]:
    path = Path(model_path or default_model_path())
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes")
    return spark.sparkContext.broadcast(PieceModel(path.read_bytes()))
