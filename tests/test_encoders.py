"""Encoders return L2-normalized embeddings of the full text, without truncation."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from newsframe import schemas
from newsframe.vectors.encoders import ModelEncoder, TokenEncoder
from newsframe.vectors.neural import onnx_encoder
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_rows

WEIGHTS = {
    "naik": [1.0, 0.5],
    "turun": [-1.0, -0.5],
    "emas": [0.0, 2.0],
    "股市": [3.0, 0.0],
}
TEXTS = [
    "emas",
    "emas, emas naik",
    "naik turun",
    "tak dikenal",
    "",
    None,
    "naik " * 3000 + "股市 " * 1000 + "emas " * 2000,
]


def assert_sums_token_vectors(spark, encoder):
    rows = [{"question_id": i, "question": text} for i, text in enumerate(TEXTS)]
    questions_df = make_df(spark, rows, schemas.QUESTIONS)
    encoded_df = encoder.encode(questions_df, F.col("question"), "question_id")
    weights = {token: np.array(vector) for token, vector in WEIGHTS.items()}
    vectors = [brute_force.encode(text or "", weights) for text in TEXTS]
    expected = [
        {"question_id": i, "embedding": None if vector is None else list(vector)}
        for i, vector in enumerate(vectors)
    ]
    assert_same_rows(
        collect_rows(encoded_df.select("question_id", "embedding")), expected
    )


def test_token_encoder(spark, configure):
    rows = [{"token": token, "embedding": vector} for token, vector in WEIGHTS.items()]
    encoder = TokenEncoder(make_df(spark, rows, schemas.TOKEN_VECTORS))
    assert_sums_token_vectors(spark, encoder)
    configure({"spark.newsframe.broadcastBytes": 1})
    assert_sums_token_vectors(spark, encoder)


def test_model_encoder_respects_batch_size_and_row_alignment(spark):
    def load_model():
        return lambda texts: np.array([[1, len(text), len(texts)] for text in texts])

    lengths_df = spark.range(70, numPartitions=1).withColumn(
        "length", F.expr("int(id * 11 % 70)")
    )
    encoded_df = ModelEncoder(load_model, width=3).encode(
        lengths_df, F.repeat(F.lit("x"), "length"), "id"
    )
    rows = collect_rows(encoded_df)
    vectors = np.array([row["embedding"] for row in rows])
    _, lengths, batch_sizes = np.rint(vectors / vectors[:, :1]).T
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    assert list(lengths) == [row["length"] for row in rows]
    assert sorted(batch_sizes) == [6] * 6 + [32] * 64


def message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""

    def encode_varint(value):
        high, low = divmod(value, 128)
        return bytes([low | 128]) + encode_varint(high) if high else bytes([low])

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(field_number << 3 | 2) + encode_varint(len(data)) + data

    return b"".join(encode_field(*field) for field in fields)


def make_onnx_lookup_model(weights: np.ndarray) -> bytes:
    """Build a stub ONNX model that returns each token's row of `weights` as its hidden state."""
    float_type, int64_type = 1, 7

    def make_value_info(name, element_type):
        return message((1, name), (2, message((1, message((1, element_type))))))

    dims = [(1, size) for size in weights.shape]
    graph = message(
        (1, message((1, "weights"), (1, "input_ids"), (2, "states"), (4, "Gather"))),
        (2, "lookup"),
        (
            5,
            message(
                *dims,
                (2, float_type),
                (8, "weights"),
                (9, weights.astype("<f4").tobytes())
            ),
        ),
        (11, make_value_info("input_ids", int64_type)),
        (11, make_value_info("attention_mask", int64_type)),
        (12, make_value_info("states", float_type)),
    )
    return message((1, 8), (7, graph), (8, message((2, 13))))


@pytest.mark.parametrize("window", [7, 512])
def test_onnx_encoder_pools_all_windows_and_ignores_padding(spark, tmp_path, window):
    vocabulary = {"[PAD]": [9.0, 9.0], "[UNK]": [0.0, 0.0], **WEIGHTS}
    token_ids = {token: i for i, token in enumerate(vocabulary)}
    tokenizer = Tokenizer(models.WordLevel(token_ids, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        make_onnx_lookup_model(np.array(list(vocabulary.values())))
    )

    encoder = onnx_encoder(str(tmp_path), window)
    assert encoder.width == 2
    assert_sums_token_vectors(spark, encoder)
