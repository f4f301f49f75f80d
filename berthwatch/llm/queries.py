"""Ready-made jobs over a folder of corpus tables; each takes (spark, folder).

Vocabulary files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .byte_bpe import decode_tokens, encode_texts
from .language_id import identify, learn
from .licenses import find_licenses
from .nearest import nearest
from .packing import pack, token_pieces
from .periodic_runs import find_runs
from .secrets import find_secrets
from .sharding import shard_rows
from .simhash import near_duplicates
from .storage import stored
from .substring_dedup import remove_repeats
from .topk import highest_products
from .turn_repair import Repair, text_digests
from . import word_trie

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
SHARDS = 16


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that language prototypes never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many a passage of 20 repeats from earlier text, and a digest of the rest."""
    found = remove_repeats(table(spark, folder, "documents"), min_words=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    prototypes = learn(docs.where(~F.coalesce(held_out(), F.lit(False))))
    found = identify(docs, prototypes)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of byte-level tokens of each document, with digests of the ids and of the text they decode to."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    # Stored first, so that encoders and decoders never share an executor's memory.
    encoded = stored(encode_texts(table(spark, folder, "documents"), path), "tokens")
    digest = F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256)
    decoded = decode_tokens(encoded, path, carry=(F.size("tokens").cast("long").alias("n_tokens"), digest.alias("ids_sha256")))
    return decoded.select("doc_id", "carried.n_tokens", "carried.ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word-level tokens of each document, with digests of the ids and of their spellings."""
    path = vocabulary("word_bpe_49k.json")
    encoded = word_trie.encode_texts(table(spark, folder, "documents"), path)
    return word_trie.decode_tokens(encoded, path).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest(table(spark, folder, "embeddings"), F.col("id") % 100 == 0, k=10)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with their exact differences from the usual wording."""
    return find_licenses(table(spark, folder, "documents"))


def highest_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return highest_products(table(spark, folder, "embeddings"), F.col("id") % 100 == 0, k=10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts that keep documents with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    found = shard_rows(table(spark, folder, "documents"), F.sha2("text", 256), SHARDS, measures={
        "size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text)})
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys, digests and random strings of each document, with a digest of where they are."""
    found = find_secrets(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenised documents, cut and packed into sequences of 4096 tokens."""
    pieces = token_pieces(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"),
                          END_OF_TEXT, SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near duplicates."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: its runs of 12 periodic words or more, the longest of them, and digests of all runs and of the collapsed text."""
    found = find_runs(docs, min_words=12)
    # The longest run; of equal ones the first, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string"))), "\n")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div (-longest.period)").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for every id in `conversations`."""
    repair = Repair(turns)
    parts = [repair.counts, repair.edits, text_digests(repair.turns), conversations.select(F.col("conv_id").cast("long"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    number = lambda c: F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
    return rows.groupBy("conv_id").agg(
        *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
