import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from berthwatch.llm import queries, word_trie

LETTERS = "aabbcethinos'!!.,12é ßΣσİ中文́\u0085 \x1c<|endoftext|>ÅAΔ"


@pytest.fixture(scope="module")
def path():
    return queries.vocabulary("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_any_text_is_encoded_as_the_library_does(path, library):
    rng = random.Random(3)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(0, 60))) for _ in range(3_000)]
    texts += ["", " \n", "a" * 500, "ha" * 300, "th<|endoftext|>e <|startoftext|>", "<|END", "The the THE"]
    with open(path, "rb") as file:
        encode = word_trie.build_text_encoder(file.read())
    ours = encode(pa.array(texts)).to_pylist()
    assert ours == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [encode(pa.array([t])).to_pylist()[0] for t in texts[:50]] == ours[:50]


def test_words_are_encoded_again_once_forgotten(path, library, monkeypatch):
    monkeypatch.setattr(word_trie, "REMEMBERED_PIECES", 5)
    monkeypatch.setattr(word_trie, "TRIE_WORDS", 2)
    monkeypatch.setattr(word_trie, "REMEMBERED_NEIGHBOURS", 3)
    with open(path, "rb") as file:
        encode = word_trie.build_text_encoder(file.read())
    for text in ("one two three", "three four five six seven", "one two nine", "six seven one"):
        assert encode(pa.array([text])).to_pylist()[0] == library.encode(text, add_special_tokens=False).ids


def test_job_matches_the_library_for_every_row(spark, documents, library, tmp_path):
    rows = [(1, "Hello, hello world's"), (2, None), (3, ""), (4, "Hello, hello world's"), (4, "12 <|endoftext|> ÅB"),
            (5, "thinking " * 30_000)]
    documents(rows).withColumn("tokens", F.lit("own")).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.word_tokens(spark, str(tmp_path))
    expected = []
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = [spark.range(1).select(F.sha2(F.lit(t), 256)).first()[0]
                  for t in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        expected.append((doc, len(ids), *digest))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_an_empty_table_gives_no_rows(documents, path):
    encoded = word_trie.encode_texts(documents([]), path)
    assert word_trie.decode_tokens(encoded, path).count() == 0
