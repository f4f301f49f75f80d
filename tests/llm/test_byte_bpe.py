import os
import random

import pytest

from berthwatch.llm.byte_bpe import Transducer, decode_stream, decode_tokens, encode_texts, text_encoder
from berthwatch.llm.vocabulary import byte_encoding, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def data():
    with open(PATH, "rb") as file:
        return file.read()


def test_random_pieces_match_plain_merging():
    rng = random.Random(4)
    for _ in range(30):
        ranks = {bytes([b]): b for b in range(256)}
        tokens = [b"a", b"b", b"c"]
        while len(ranks) < 256 + 40:
            token = rng.choice(tokens) + rng.choice(tokens)
            if token not in ranks and len(token) < 9:
                ranks[token] = len(ranks)
                tokens.append(token)
        machine = Transducer(ranks)
        for _ in range(60):
            piece = "".join(rng.choices("abc", k=rng.randint(1, 40))).encode()
            want = [ranks[piece]] if piece in ranks else [ranks[t] for t in machine.merged(piece)]
            assert machine.encode(piece) == want


def test_texts_match_the_library(data):
    rng = random.Random(9)
    library, encode = byte_encoding(data), text_encoder(data)
    alphabet = "abcdefgh theing  \n\t'sd1239.,;é ñßçÅ한국語😀\x1c\x85　½"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 200))) for _ in range(1_500)]
    texts += ["a" * 5_000, " " * 300 + "x", "x'll we'd ' s", "\r\n \r\n x ", "<|endoftext|>"]
    for text in texts:
        assert memoryview(encode(text)).cast("i").tolist() == library.encode_ordinary(text), repr(text)


def test_round_trip_of_a_table(documents, data):
    rows = [(1, "Eaux \n  l'été 😀"), (2, None), (3, ""), (4, "the " * 40_000), (4, " ")]
    encoded = encode_texts(documents(rows), PATH)
    assert sorted((r.doc_id, r.text) for r in decode_tokens(encoded, PATH).collect()) == sorted((i, t or "") for i, t in rows)
    assert decode_tokens(encoded.selectExpr("doc_id", "cast(null as array<int>) tokens"), PATH).first().text is None


def test_decoding_waits_for_whole_characters():
    data = "é😀x".encode()
    assert list(decode_stream(data[i:i + 1] for i in range(len(data)))) == ["é", "😀", "x"]
    assert "".join(decode_stream([b"a\xff", b"\xe2\x82"])) == "a��"
