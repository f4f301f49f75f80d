"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept.  All but the last return the columns of `documents`.  `run` applies them
in order and writes each result to the cluster's shared folder, from which the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from berthwatch.llm.language_id import UNKNOWN, identify, learn
from berthwatch.llm.packing import pack, token_pieces
from berthwatch.llm.queries import END_OF_TEXT, SEQUENCE_TOKENS, held_out, vocabulary
from berthwatch.llm.secrets import find_secrets
from berthwatch.llm.simhash import near_duplicates
from berthwatch.llm.storage import stored
from berthwatch.llm.substring_dedup import remove_repeats

SECRET_MARK = "[secret]"


def _others(docs: DataFrame) -> tuple[str, ...]:
    """Columns that a stage passes on untouched."""
    return tuple(c for c in docs.columns if c not in ("doc_id", "text"))


def _with_text(found: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of `docs`, with a new text and its length."""
    size = {"n_chars": F.char_length(text).cast("long")}
    return found.select(*[
        F.col("doc_id") if c == "doc_id" else F.col(text).alias("text") if c == "text"
        else size[c].alias(c) if c in size else F.col(f"carried.`{c}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language at all: null texts and texts without letters.

    Documents without a given language get the one that their text is in.  Equal rows
    are judged alike and all stay.
    """
    prototypes = learn(docs.where(~F.coalesce(held_out(), F.lit(False))))
    if not prototypes:  # without labelled documents no text can be given a language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select(F.col("doc_id"), F.col("text"), F.struct(*docs.columns).alias("whole"))
    found = identify(whole, prototypes, carry=("whole",))
    kept = found.where(F.col("lang_pred") != UNKNOWN)
    return kept.select(*[F.coalesce("carried.whole.lang", "lang_pred").alias("lang") if c == "lang"
                         else F.col(f"carried.whole.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Rows are told apart by id and text, so a text of its own stays even if it shares
    its id with a copy.  Of rows equal in both, one stays.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text"))
    found = stored(near_duplicates(docs.select(key.alias("key"), "text"), shingle_words=4, max_bits=4, id_col="key"), "groups")
    extra = found.where(F.col("key") != F.col("component_id")).select("key").distinct()
    repeated = found.groupBy("key").count().where("count > 1").select("key")
    columns = [F.col(f"whole.`{c}`") for c in docs.columns]
    whole = docs.select(key.alias("key"), F.struct(*docs.columns).alias("whole")).join(extra, "key", "left_anti")
    if repeated.isEmpty():
        return whole.select(*columns)
    once = whole.join(repeated, "key", "left_semi").groupBy("key").agg(F.min("whole").alias("whole"))
    return whole.join(repeated, "key", "left_anti").select(*columns).unionByName(once.select(*columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of 20 words or more that earlier documents hold out of the texts.

    Documents of which nothing is left go.
    """
    found = remove_repeats(docs, min_words=20, carry=_others(docs), tidy=False)
    return _with_text(found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))), docs, "kept")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of each secret."""
    found = find_secrets(docs, vocabulary("byte_bpe_50k.tiktoken"), mark=SECRET_MARK, carry=_others(docs))
    return _with_text(found, docs, "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences; one row per piece."""
    pieces = token_pieces(docs, vocabulary("word_bpe_49k.json"), END_OF_TEXT, SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
