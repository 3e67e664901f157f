import hashlib
import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df, stored
from wardlight.llm.prefix_table import PrefixTableEncoder
from wardlight.llm.queries import token_report
from wardlight.llm.tokenization import Codec, decode_ids, encode_texts, load_piece_model


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 4)),
    st.text("ab", max_size=30),
)
def test_prefix_table_matches_bpe_merges_for_any_vocabulary_and_tied_scores(
    scores, text
):
    symbols = list(text)
    while merges := [
        (-scores[piece], pos)
        for pos, piece in enumerate(map("".join, pairwise(symbols)))
        if piece in scores
    ]:
        pos = min(merges)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert PrefixTableEncoder(scores | {"a": 0, "b": 0}).encode(text) == symbols


def test_encoding_random_pieces_matches_sentencepiece(library, model):
    rng = random.Random(0)
    edge_cases = [" ", "  ", " " * 17, " " * 40, "\n", "\r\n", "\t", "\x00"]
    edge_cases += ["▁", "<s>", "<0x41>", "🦊", "\U0010ffff", "�", "===="]
    pieces = [piece.replace("▁", " ") for piece in model.ids] + edge_cases * 400
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(5000)]
    assert Codec(model).encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_random_ids_matches_sentencepiece(library, model):
    rng = random.Random(0)
    ids = [0, 1, 2, 35, 259, 28705] * 30 + [
        *range(300),
        *rng.sample(range(32_000), 100),
    ]
    sequences = [rng.choices(ids, k=rng.randint(0, 8)) for _ in range(20_000)]
    decoded = Codec(model).decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(sequence) for sequence in sequences]


def test_edge_case_texts_round_trip_through_spark(spark, library, model):
    for row in decode_ids(
        encode_texts(create_documents_df(spark, EDGE_CASE_TEXTS), model), model
    ).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_null_ids_decode_to_empty_string(spark, model):
    ids_df = spark.createDataFrame(pa.table({"ids": [None, [], [None, 272]]}))
    assert [row.decoded for row in decode_ids(ids_df, model).collect()] == [
        "",
        "",
        "the",
    ]


def test_rejects_unsupported_model_types(tmp_path):
    (tmp_path / "blank.model").write_bytes(b"")
    with pytest.raises(ValueError, match="plain BPE"):
        load_piece_model(str(tmp_path / "blank.model"))


def test_report_matches_sentencepiece(spark, library, medium_dir):
    report = collect_by_id(token_report(spark, medium_dir))
    for doc in stored(medium_dir):
        ids = library.encode(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        assert report[doc["doc_id"]][1:] == (len(ids), *digests)
