"""The operators applied to the tables of a data folder, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrial.llm import (
    decontaminate,
    id_files,
    languages,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_substrings,
    resampling,
    secrets,
    similar_lines,
)
from logtrial.llm.tokens import tokenizer_file
from logtrial.sources.tables import read_table


def _count_kind(spans: str, kind: int) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _span_digest(found: DataFrame, counted: tuple[str, ...], kinds: tuple[str, ...]) -> DataFrame:
    """Counts and a checksum of the known spans, and all spans as text."""
    return found.select(
        "doc_id",
        *(_count_kind("known", i).alias(f"n_{kind}") for i, kind in enumerate(counted)),
        F.sha2(secrets.write_spans(F.col("known"), kinds), 256).alias("base_sha256"),
        secrets.write_spans(F.concat("known", "learnt"), kinds).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    rated = quality.rate_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontaminate.find_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), carry=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs are at least 85% alike."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur twice or more."""
    cut = repeated_substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of all documents in training sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the files written."""
    read = id_files.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return read.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, exactly or nearly."""
    return similar_lines.count_repeated_lines(read_table(spark, data_dir, "documents"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other random strings in each document."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return _span_digest(found, tuple(secrets.KNOWN), secrets.KINDS)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return _span_digest(found, personal_data.KINDS, personal_data.KINDS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    drawn = resampling.draw(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.learn(docs.where(~held_out))
    return languages.predict(docs, model, carry=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
