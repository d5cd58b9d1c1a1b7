"""From raw documents to training sequences, in stages that are stored one after another.

Each stage takes (spark, docs, tables_dir) and all rows that the stage before it kept.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexcast.llm.decontamination import drop_contaminated
from hexcast.llm.encoding import tokenizer_path
from hexcast.llm.jaccard_join import near_copies
from hexcast.llm.packing import pack_sequences
from hexcast.llm.queries import in_fold, table
from hexcast.llm.repeats import remove_repeats
from hexcast.llm.toxicity import learn_grammar, score_toxicity
from hexcast.session import new_workspace


def narrow(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the other columns in one, so that no name clashes with what an operation adds."""
    return docs.select("doc_id", "text", F.struct(*[name for name in docs.columns if name not in ("doc_id", "text")]).alias("_rest"))


def widen(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    own = {name: F.col(name if name in ("doc_id", "text") else f"_rest.`{name}`") for name in docs.columns}
    return rows.select(*[column.alias(name) for name, column in (own | changed).items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents that are more likely harmless than toxic."""
    labels = table(spark, tables_dir, "labels").where(~in_fold("doc_id", 5, 0))
    return widen(score_toxicity(narrow(docs), learn_grammar(docs, labels)).where("score < 0.5"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose 5-word shingles are at least 80 % alike."""
    kept = near_copies(docs, length=5, percent=80).where("kept").select(F.col("row").alias("_row"))
    rows = narrow(docs).withColumn("_row", F.xxhash64("doc_id", "text"))
    return widen(rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]), docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages of 35 or more words that occur more than once; other texts stay as they are."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return widen(remove_repeats(narrow(docs), window=35), docs, text=text, n_chars=F.char_length(text).cast("long"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents in which no benchmark item is found."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deals the token ids of all documents to sequences of 4096 tokens."""
    return pack_sequences(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeats", drop_repeats),
    ("benchmark", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is stored and read again."""
    folder = new_workspace(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
