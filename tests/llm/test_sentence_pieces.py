"""Tests that the backtracking encoder and the decoder match the sentencepiece library exactly."""

import random

import pyarrow as pa
import pytest

from rollbook.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    load_model,
)
from rollbook.llm.token_ids import pack_ids, with_id_list
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    long_text,
    vocabulary_file,
    with_conflicting_columns,
)
from tests.support.results import get_physical_plan


@pytest.fixture(scope="module")
def path():
    return vocabulary_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return load_model(path)


def test_encoder_matches_sentencepiece_on_randomly_concatenated_pieces(model):
    rng = random.Random(0)
    pieces = [
        model.id_to_piece(piece_id) for piece_id in range(259, model.get_piece_size())
    ]
    texts = [
        "".join(rng.choices(pieces, k=6)).replace("▁", rng.choice(["", " "]))
        for _ in range(4000)
    ]
    texts += ["".join(rng.choices("ab =-*\n", k=40)) for _ in range(1000)]
    texts += [char * size + "x" for char in " =-.a" for size in range(70)]
    expected = list(map(pack_ids, model.encode(texts)))
    assert PieceEncoder(model).encode(pa.array(texts)).to_pylist() == expected


def test_decoder_matches_sentencepiece_on_random_ids(model):
    rng = random.Random(1)
    euro_byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in "€".encode()]
    candidate_ids = [0, 1, 2, 35, 259, 264, 28705, 28708, 258, *euro_byte_ids * 3]
    rows = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(5000)]
    decoded = PieceDecoder(model).decode(pa.array(map(pack_ids, rows), pa.binary()))
    assert decoded.to_pylist() == [model.decode(ids) if ids else "" for ids in rows]


def test_round_trip_handles_edge_case_long_and_duplicate_texts(spark, path, model):
    texts = [*EDGE_CASE_TEXTS, long_text(), "twice", "twice"]
    docs = documents(spark, texts, doc_id=[*range(len(texts) - 2), None, None])
    encoded_df = encode_pieces(
        with_conflicting_columns(docs, "ids", "decoded", "_computed"), path
    )
    rows = collect_sorted(with_id_list(decode_pieces(encoded_df, path)))
    expected = [model.encode(text or "", add_bos=True, add_eos=True) for text in texts]
    assert [row["id_list"] for row in rows] == expected
    assert [row["decoded"] for row in rows] == model.decode(expected)
    assert {row[name] for row in rows for name in ("extra.column", "_computed")} == {
        "mine"
    }


def test_round_trip_uses_one_python_eval_and_no_shuffle(spark, path):
    encoded_df = encode_pieces(
        documents(spark, ["a b"]), path, begin_and_end=False, round_trip=True
    )
    plan = get_physical_plan(encoded_df.filter("decoded = text"))
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert len(encoded_df.first().ids) == 8


def test_handles_null_ids_and_empty_input(spark, path):
    null_ids_df = spark.sql("SELECT CAST(NULL AS BINARY) AS ids")
    assert decode_pieces(null_ids_df, path).first().decoded == ""
    assert encode_pieces(documents(spark, []), path).isEmpty()
