"""Five-stage pipeline that converts raw documents into training tokens.

Each stage consumes the full output of the previous one and is materialized to Parquet, so losing an
executor recomputes at most part of one stage. All stages but the last preserve the input columns.
Null text is treated as empty, and empty input produces empty output. See each stage's operator for
how null or duplicate ids are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from gridledger.llm.byte_bpe import encode_documents
from gridledger.llm.decontamination import drop_contaminated
from gridledger.llm.near_duplicates import drop_near_duplicates
from gridledger.llm.quality import drop_low_quality
from gridledger.llm.queries import default_tokenizer, read_trusted_documents
from gridledger.llm.repeated_lines import drop_repeated_lines
from gridledger.llm.tables import read_corpus
from gridledger.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Keep all if there are no trusted documents."""
    return drop_low_quality(docs, read_trusted_documents(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each frequently repeated line in only one document. Emptied documents are retained."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and decoded ``text``."""
    return encode_documents(docs, default_tokenizer(), round_trip=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents in the folder ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as .parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
