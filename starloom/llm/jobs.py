"""Ready-made jobs over a folder of corpus tables: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label).

Each job takes ``(spark, folder)``, works on whole tables and whole texts, and returns one row per
document, piece or vector. Tokenizer files are found in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    bpe,
    context_mixing,
    language,
    mixture,
    packing,
    quality_rules,
    secrets,
    simhash,
    token_files,
    toxicity,
    vectors,
    whitening,
)
from starloom.session import scratch_path
from starloom.sources.tables import read_table

SEQUENCE_TOKENS = 2048
MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS = (5.0, 2.0, 1.0), 1.5, 2.0
SHINGLE_WORDS, SIMHASH_BITS = 3, 2
CATEGORIES = ("low_quality", "toxic")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int) -> Column:
    """Splits documents by the CRC-32 of their id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens; one row per piece."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  SEQUENCE_TOKENS)


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out of learning."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _remainder(3) == 1)
    model = language.learn_languages(docs.where(~F.col("held_out")))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "lang_spans")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The chain over the two marks that ``labels`` holds: low quality first, then toxic."""
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.learn_toxicity(docs, marks, CATEGORIES)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every document for toxicity and say which ones to reject."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(docs, read_table(spark, folder, "labels")), "toxic")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model that learns from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    return context_mixing.score_texts(docs.select("doc_id", (_remainder(10) == 0).alias("held_out"), "text"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of one label whose cosine is at least 0.98."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"), threshold=0.98)


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources, weighted 5 : 2 : 1 in turn, takes of each document."""
    return mixture.mix_sources(read_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def write_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files and index them from these files."""
    path = scratch_path(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_index(spark, path)


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document once and apply the newest quality policy."""
    rated = quality_rules.apply_policy(quality_rules.rule_ledger(read_table(spark, folder, "documents")))
    base = F.lit(quality_rules.policy_mask(quality_rules.POLICIES[1])).cast("long")
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        (F.col("failed").bitwiseAND(base) != 0).alias("base_failed"), "kept", "failed")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by two differing bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_BITS)
    return found.select("doc_id", simhash.hex_fingerprint("bits").alias("fingerprint"), "component_id")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project all embeddings on their first 16 principal directions, scaled to variance 1."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=16)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
