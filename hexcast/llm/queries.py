"""The corpus operations applied to whole tables of a folder, with production parameters.

Each function takes (spark, tables_dir) and returns one row per document, page, vector or piece.
Vocabulary files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_workspace
from .decontamination import find_benchmark_items
from .encoding import tokenizer_path
from .jaccard_join import near_copies
from .language_model import score_texts
from .merkle_manifest import prove_documents
from .packing import pack_sequences
from .page_text import extract_text
from .phrases import mine_phrases
from .repeats import remove_repeats
from .token_counts import count_tokens
from .token_files import read_token_files, write_token_files
from .toxicity import learn_grammar, score_toxicity
from .url_filter import judge_urls
from .vector_links import link_vectors

#: Verdicts for hosts with their subdomains, below a path; the URL model judges all others.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int):
    """Whether a row belongs to a fold of a fixed split by the checksum of its id's text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents to binary files and reads their digests back."""
    folder = new_workspace(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, folder)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the token ids of all documents into training sequences of 4096 tokens."""
    return pack_sequences(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts bytes and tokens of all documents and marks those above 2048 tokens."""
    return count_tokens(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents whose sets of 4-word shingles are at least 85 % alike."""
    return (near_copies(table(spark, tables_dir, "documents"), length=4, percent=85)
            .select("doc_id", "n_shingles", "component_id"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes all passages of 35 or more words that occur more than once in the documents."""
    return (remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), window=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds the benchmark items that occur in documents."""
    return find_benchmark_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the toxicity of all documents; one fifth of the labels is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~in_fold("doc_id", 5, 0))
    return (score_toxicity(docs, learn_grammar(docs, labels))
            .select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents by a language model; one seventh of them is held out from learning."""
    return score_texts(table(spark, tables_dir, "documents"), in_fold("doc_id", 7, 2))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracts the main text of all pages."""
    return extract_text(table(spark, tables_dir, "pages"))


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds embeddings with a cosine of 0.95 or more to others, whatever their labels."""
    return link_vectors(table(spark, tables_dir, "embeddings"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges the URLs of all pages."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proves that each document belongs to the corpus, and that one with changed letters doesn't.

    The texts of a third of the documents are taken as found with their capital letters A-Z in lower case.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.when(in_fold("doc_id", 3, 0), F.translate("text", capitals, capitals.lower()))
    return prove_documents(table(spark, tables_dir, "documents"), found)


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds the 2000 phrases of each language whose words keep closest together."""
    return mine_phrases(table(spark, tables_dir, "documents"))
