"""Published queries over the text tables, each a function of ``(spark, source_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_pairs import encode_texts
from starmart.llm.exact_duplicates import exact_duplicates
from starmart.llm.mixing import mix_sources
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.piece_counts import count_pieces
from starmart.llm.pieces import encode_pieces
from starmart.llm.quality import AdditiveModel, learn_quality, quality_score
from starmart.llm.quality_rules import judge_texts
from starmart.llm.surrogates import replace_personal_data
from starmart.llm.url_filters import UrlRule, judge_urls
from starmart.llm.vector_codes import encode_vectors, learn_codebooks, usable_vectors
from starmart.llm.web_archives import read_archives, write_archives
from starmart.session import new_run_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents whose sets of two-word shingles are at least 80% alike."""
    return near_duplicates(_table(spark, source_dir, "documents"), width=2, percent=80)


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document kept of every group of equal texts, and a digest of every text."""
    found = exact_duplicates(_table(spark, source_dir, "documents"), hash_all=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken of every document by a mix in which sources weigh 5, 2 and 1 in turn."""
    return mix_sources(_table(spark, source_dir, "documents"))


def default_rank_file() -> str:
    """The multilingual byte-level vocabulary of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of the BPE ids of every text, and a digest of what they decode to."""
    ranks = rank_file or default_rank_file()
    decoded = encode_texts(_table(spark, source_dir, "documents"), ranks, decode=True)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def held_out(id_col: str) -> Column:
    """Whether a document is held out from learning."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5)) == 0


def learned_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> AdditiveModel:
    """The quality model learned from the labelled ones of ``docs`` that are not held out."""
    return learn_quality(docs, _table(spark, source_dir, "labels").filter(~held_out("doc_id")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a model learned from the labels that are not held out."""
    docs = _table(spark, source_dir, "documents")
    model = learned_quality(spark, docs, source_dir)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_piece_counts(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """Words and greedy longest-match word pieces of every document."""
    return count_pieces(_table(spark, source_dir, "documents"), rank_file or default_rank_file())


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every web page to compressed archives and list the records read back from them."""
    folder = new_run_dir(spark, "archives")
    write_archives(_table(spark, source_dir, "pages"), folder)

    def number(column: str) -> Column:
        # Pages without an id are written under a generated name, which is no number.
        return F.substring_index(column, ":", -1).try_cast("long")

    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts of every document and whether it reads enough like the documents labelled good."""
    trusted = _table(spark, source_dir, "labels").filter("quality = 1")
    return judge_texts(_table(spark, source_dir, "documents"), trusted)


#: Listed verdicts for web addresses.
URL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the address of every web page, by the listed rules or those mined from them."""
    return judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def pseudonymous_documents(spark: SparkSession, source_dir: str, key: str = "starmart") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return replace_personal_data(_table(spark, source_dir, "documents"), key)


def default_piece_model() -> str:
    """The merge-type piece vocabulary of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoded_documents(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of the piece ids of every text, and a digest of what they decode to."""
    encoded = encode_pieces(_table(spark, source_dir, "documents"), model_file or default_piece_model())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every vector, its squared error, the error of all vectors of its label, and a digest of the codebooks."""
    usable = usable_vectors(_table(spark, source_dir, "embeddings"))
    codebooks = learn_codebooks(usable)
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    folder = new_run_dir(spark, "vector-codes")
    encode_vectors(usable, codebooks).write.parquet(folder)
    coded = spark.read.parquet(folder)
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"),
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
