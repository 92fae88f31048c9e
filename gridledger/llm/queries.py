"""Queries that run each operator on a full table in a folder, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    left,
    length,
    lit,
    lower,
    shiftright,
    size,
    transform,
)

from gridledger.llm.byte_bpe import ByteBpe, encode_documents
from gridledger.llm.chat_trees import build_trees, read_conversations
from gridledger.llm.credentials import DETECTORS, scan_credentials
from gridledger.llm.decontamination import contamination
from gridledger.llm.expressions import sha256
from gridledger.llm.fingerprints import track_edits
from gridledger.llm.minhash import MinHash
from gridledger.llm.near_duplicates import near_duplicate_groups
from gridledger.llm.neighbours import with_next_text
from gridledger.llm.quality import QUALITY_THRESHOLD, quality_scores
from gridledger.llm.repeated_lines import build_keep_bitmaps, apply_keep_bitmaps
from gridledger.llm.tables import read_corpus
from gridledger.llm.token_counts import count_tokens
from gridledger.llm.url_filter import ALLOW, BLOCK, classify_urls
from gridledger.llm.vocabularies import (
    read_ranks,
    read_word_pieces,
    resolve_vocabulary_path,
)
from gridledger.scratch import materialize

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES = "piece_bpe_32k.model"

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def default_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual byte-level tokenizer from ``tokenizer_dir`` or ``TOKENIZER_DIR``."""
    return ByteBpe(read_ranks(resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir)))


def held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return crc32(col(id_column).cast("string")) % 4 == 2


def read_trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``doc_id`` of documents labelled high quality, excluding the holdout set."""
    labels = read_corpus(spark, folder, "labels")
    return labels.filter((col("quality") == 1) & ~held_out()).select("doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items.

    ``n_near`` counts the words in proximity matches, which allow up to two intervening words.
    """
    docs, items = (
        read_corpus(spark, folder, name) for name in ("documents", "benchmark")
    )
    return contamination(docs, items, slop=2).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def word_piece_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy WordPiece tokenization."""
    pieces = read_word_pieces(resolve_vocabulary_path(WORD_PIECES, tokenizer_dir))
    return count_tokens(read_corpus(spark, folder, "documents"), pieces)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates by four-word shingles, and whether it stays."""
    docs = read_corpus(spark, folder, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=4)).drop("text_key")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside the holdout set."""
    docs = read_corpus(spark, folder, "documents")
    scores = quality_scores(docs, read_trusted_documents(spark, folder))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across documents; return line counts and a digest of the remaining text."""
    docs = read_corpus(spark, folder, "documents")
    deduped = apply_keep_bitmaps(docs, build_keep_bitmaps(docs))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256")
    )


def spliced_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each text before and after replacing its second half with the next text's prefix.

    This shows, on real data, the similarity gap between an edited text and an unrelated one.
    """
    half_length = shiftright(length("text"), 1)
    edited = concat(
        left("text", length("text") - half_length), left("next_text", half_length)
    )
    edits = with_next_text(read_corpus(spark, folder, "documents")).select(
        "doc_id", "text", edited.alias("edited"), col("next_text").alias("donor")
    )
    return track_edits(edits).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha256("edited").alias("edited_sha256"),
        *(
            lower(F.hex(name)).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        "near_edited",
        col("near_donor").alias("near_next"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to similarity to them."""
    return classify_urls(read_corpus(spark, folder, "pages"), URL_RULES)


def chat_round_trip(turns: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Store conversations as prefix trees, read them back and summarize each one."""
    conversations = read_conversations(
        materialize(build_trees(turns, tokenizer)), tokenizer
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha256(array_join(lines, "")).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha256("loss_text").alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus(spark, folder, "documents")
    tokenizer = default_tokenizer(tokenizer_dir)
    return encode_documents(docs, tokenizer, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256("decoded").alias("decoded_sha256"),
    )


def credential_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's credential spans as ``kind:start:end`` and count the strong matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return scan_credentials(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        *(
            count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
            if detector.strong
        ),
        sha256(format_spans(F.filter("spans", lambda span: span.strong))).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )
