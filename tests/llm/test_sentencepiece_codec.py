from __future__ import annotations

import pytest
import sentencepiece

from tallyloom.llm.sentencepiece_codec import Codec, PieceModel, decode_ids, encode_texts, read_model

TEXTS = [
    "", " ", "  ", "a  b", "a\n\nb \n c", " lead", "trail ", "▁x", "a▁b", "日本語 テスト 😀😀", "aaaaaaa bbbbbb", "<s> </s> <unk> <0x41>",
    "\t\tx", "1234567 89", "x" * 3000, "     five", "\x00a", "The quick brown fox's tail.",
]


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_model()


def test_both_backends_give_the_same_ids(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    whole = PieceModel(model).tokenizer()
    codec = Codec(model)
    for text in TEXTS:
        expected = library.encode(text)
        ids, sizes, agree = codec.encode([text])
        assert ids.tolist() == expected == whole.encode(text, add_special_tokens=False).ids
        assert agree.all() and codec.decode(ids, sizes) == [library.decode(expected)]


def test_round_trip_over_tables(spark, model, odd_docs, no_docs):
    encoded = encode_texts(odd_docs, model)
    assert encoded.where("same_as_library AND round_trip").count() == odd_docs.count()
    before = sorted((r.doc_id or 0, r.text or "") for r in odd_docs.collect())
    assert sorted((r.doc_id or 0, r.text) for r in decode_ids(encoded, model).collect()) == before
    assert encode_texts(no_docs, model).count() == 0
    assert decode_ids(spark.createDataFrame([(1, None)], "doc_id bigint, ids array<int>"), model).first().text == ""
