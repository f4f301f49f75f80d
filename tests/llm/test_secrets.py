import base64
import os
import random
import re
import string

import pytest

from berthwatch.llm.secrets import KINDS, find_secrets, find_spans, redact
from berthwatch.llm.vocabulary import byte_encoding

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# All secrets here are made up for the tests.
RANDOM = base64.b64encode(random.Random(1).randbytes(24)).decode()


@pytest.fixture(scope="module")
def encoding():
    with open(RANKS, "rb") as file:
        return byte_encoding(file.read())


def found(text, encoding, **options):
    return [(KINDS[k], text[a:b]) for a, k, b in find_spans(text, encoding, **options)]


def test_kinds(encoding):
    digest = "0123456789abcdef" * 2
    assert found("é Password: 'hunter2hunter' x", encoding) == [("assign", "Password: 'hunter2hunter")]
    assert found("password=short api-key=longenough1 API_KEY = longenough1", encoding) == [("assign", "API_KEY = longenough1")]
    assert found("AKIA123456789012 AKIA12345678901", encoding) == [("access", "AKIA123456789012")]
    assert found(f"token={digest}", encoding) == [("assign", f"token={digest}"), ("hex", digest)]
    assert found(digest[:-1] + "g", encoding) == []
    assert found("toKen=longenough1 paſsword=longenough1", encoding) == []


def test_random_strings_but_no_words_or_identifiers(encoding):
    assert found(f"see {RANDOM} there", encoding) == [("random", RANDOM)]
    assert found(f"see {RANDOM}", encoding, known=frozenset({RANDOM})) == []
    assert found("123e4567-e89b-12d3-a456-426614174000 4556737586899855", encoding) == []
    assert found("internationalization2024 documentation/chapter-12/introduction", encoding) == []
    assert found("sha1: 0A1B2C3D4E5F60718293A4B5C6D7E8F901234567", encoding) == []


def test_random_letters_but_no_long_words(encoding):
    rng = random.Random(2)
    for letters, least in ((string.ascii_letters, 390), (string.ascii_uppercase, 380), (string.ascii_letters + "-_", 390)):
        keys = ["".join(rng.choices(letters, k=20)) for _ in range(400)]
        assert sum(found(f"see {key} there", encoding) == [("random", key)] for key in keys) >= least
    words = """Donaudampfschifffahrtsgesellschaft Bundesausbildungsförderungsgesetz Geschwindigkeitsbegrenzung
        anticonstitutionnellement internacionalización electroencephalogram UNCHARACTERISTICALLY epäjärjestelmällisyys
        lentokonesuihkuturbiinimoottori ABCDEFGHIJKLMNOPQRSTUVWXYZ HAVE_SYS_IOCTL_H hahahahahahahahaha ACGTTGCAACGGTACCTA
        documentation/introduction state-of-the-art-methods getElementsByClassName ----------------x"""
    assert found(words, encoding) == []


def test_table_with_nulls_and_redaction(documents):
    rows = [(1, "a password=hunter2hunter b"), (2, None), (3, ""), (4, "x " * 50_000 + RANDOM), (4, "plain")]
    got = find_secrets(documents(rows), RANKS, mark="[gone]", carry=("lang",)).collect()
    assert [r.redacted for r in got if r.doc_id != 4] == ["a [gone] b", None, ""]
    long, plain = sorted((r for r in got if r.doc_id == 4), key=lambda r: -len(r.redacted))
    assert long.spans[0].start == 100_000 and long.redacted.endswith("x [gone]") and plain.redacted == "plain"
    assert redact("abcdefgh", [(1, 0, 4), (2, 2, 6)], "-") == "a-gh"
    assert not re.search("AKIA", redact("AKIA123456789012", [(0, 1, 16)], ""))
