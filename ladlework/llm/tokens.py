"""Encoding and decoding between text and SentencePiece token ids."""

import functools
import math
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ladlework.llm.blocks import TextBlock
from ladlework.llm.columns import with_struct_fields
from ladlework.llm.unigram import SPACE_MARKER, Piece, PieceType, UnigramModel
from ladlework.llm.workers import make_text_udf, prepare_workers, to_struct_array

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Larger than other blocks, because bigger blocks benefit more from deduplicating words.
_BLOCK_CHARS = 2**21


def load_model(path: str | None = None) -> UnigramModel:
    """Load a SentencePiece model file, defaulting to `DEFAULT_MODEL_FILE` in `$TOKENIZER_DIR`.

    Only its pieces, their scores and its leading-space (dummy prefix) setting are used. Text
    normalization is not applied.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=path)
    return UnigramModel(
        read_pieces(processor), processor.normalize("a").startswith(SPACE_MARKER)
    )


def read_pieces(processor: SentencePieceProcessor) -> list[Piece]:
    """Return the vocabulary with log scores.

    A unigram model already stores log scores. A BPE model stores integer merge ranks, which are
    converted to log probabilities using Zipf's law. Its token ids keep their meaning, but the
    segmentation may differ from the one the BPE merges would produce.
    """

    def get_piece_type(i: int) -> PieceType:
        if processor.is_byte(i):
            return PieceType.BYTE
        if processor.is_unknown(i):
            return PieceType.UNKNOWN
        return (
            PieceType.CONTROL
            if processor.is_control(i) or processor.is_unused(i)
            else PieceType.TEXT
        )

    ids = range(processor.get_piece_size())
    pieces = [
        Piece(processor.id_to_piece(i), processor.get_score(i), get_piece_type(i))
        for i in ids
    ]
    if all(piece.log_score.is_integer() for piece in pieces):
        text_piece_ids = [i for i in ids if pieces[i].role is PieceType.TEXT]
        harmonic_sum = math.fsum(1 / rank for rank in range(1, len(text_piece_ids) + 1))
        for rank, i in enumerate(
            sorted(text_piece_ids, key=lambda i: -pieces[i].log_score), 1
        ):
            pieces[i] = pieces[i]._replace(log_score=-math.log(rank * harmonic_sum))
    return pieces


def encode(
    documents: DataFrame, model: UnigramModel, verify: bool = False
) -> DataFrame:
    """Add `token_ids`, the most likely segmentation of the full text, and its length, `n_tokens`.

    Out-of-vocabulary characters and literal space markers fall back to UTF-8 byte pieces, so
    encoding is lossless if the model has byte pieces. With `verify`, the ids are also decoded and
    `round_trip` reports whether the result matches the input. Null text gives null ids and 0
    tokens, and empty text gives an empty array. Ties go to the segmentation with the longer last
    piece, so duplicates get the same ids. No shuffle is needed. Empty input returns no rows, and
    input columns with the same names as the outputs are replaced.
    """
    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    encode_fn = functools.partial(_encode_block, model, verify)
    encode_udf = make_text_udf(documents.sparkSession, encode_fn, schema, _BLOCK_CHARS)
    return with_struct_fields(documents, encode_udf("text"))


def decode(df: DataFrame, model: UnigramModel, into: str = "text") -> DataFrame:
    """Decode `token_ids` to the text column named by `into`, replacing space markers with spaces.

    A null array decodes to null, and control pieces are skipped. Null elements, unknown ids and
    invalid UTF-8 bytes each decode to U+FFFD.
    """
    prepare_workers(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.decode(ids), pa.string())

    return with_struct_fields(df, F.struct(decode_udf("token_ids").alias(into)))


def _encode_block(model: UnigramModel, verify: bool, block: TextBlock) -> pa.Array:
    ids = model.encode(block.texts)
    fields = {
        "token_ids": ids,
        "n_tokens": ids.value_lengths().fill_null(0).cast(pa.int64()),
    }
    if verify:
        matches = [
            original == decoded
            for original, decoded in zip(block.texts, model.decode(ids))
        ]
        fields["round_trip"] = pa.array(matches, pa.bool_())
    return to_struct_array(**fields)
