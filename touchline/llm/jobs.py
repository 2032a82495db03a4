"""Jobs that run each operator on full tables in a corpus directory, where each table is stored as NAME.parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    replace,
    substring_index,
    xxhash64,
)

from touchline.llm.decontamination import find_contamination
from touchline.llm.language_id import fit_language_model
from touchline.llm.lattice_scoring import score_documents
from touchline.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from touchline.llm.prefix_trie import build_trie, build_turn_sequences
from touchline.llm.secret_scan import (
    SecretScanner,
    build_corpus_dictionary,
    fit_scanner,
    generate_synthetic_findings,
)
from touchline.llm.source_mixing import (
    SourceMix,
    assign_cyclic_weights,
    compute_document_sizes,
)
from touchline.llm.token_counts import count_tokens
from touchline.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from touchline.llm.vector_search import top_inner_products
from touchline.llm.whitening import whitening_report
from touchline.operators.joins import skewed_lookup_join

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# First lines with fewer characters than this are too common to identify a document's source page.
MIN_DISTINCTIVE_LINE_LENGTH = 20
HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "'", "&amp;": "&"}

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to `fold`, based on the CRC-32 of its id modulo `num_folds`."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def build_bootstrap_scanner(documents: DataFrame) -> SecretScanner:
    """Train a secret scanner on synthetic findings, for a corpus that has no reviewed findings yet."""
    dictionary = build_corpus_dictionary(documents)
    return fit_scanner(
        generate_synthetic_findings(documents.sparkSession, dictionary), dictionary
    )


def build_weighted_mix(documents: DataFrame) -> SourceMix:
    """Build a mix the same size as the corpus, assigning SOURCE_WEIGHTS to the sources round-robin."""
    sizes = compute_document_sizes(documents)
    return SourceMix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate document labels to pages, setting `is_bad` for each `url` whose text is toxic or low quality.

    The tables have no common id, so the join key is a hash of the first line of the document and of the page's first
    paragraph. The label is a majority vote of the matching documents.
    """
    first_line = regexp_extract("html", r"<p(?: [^>]*)?>(?:<[^>]*>)*+([^<\n]*)", 1)
    for entity, character in HTML_ENTITIES.items():
        first_line = replace(first_line, lit(entity), lit(character))
    lines = documents.select("doc_id", substring_index("text", "\n", 1).alias("line"))
    lines = lines.filter(length("line") >= MIN_DISTINCTIVE_LINE_LENGTH).select(
        "doc_id", xxhash64("line").alias("opening")
    )
    labeled_lines = lines.join(
        labels.selectExpr("doc_id", "int(toxic = 1 OR quality = 0) AS bad"), "doc_id"
    )
    majority_labels = labeled_lines.groupBy("opening").agg(
        (avg("bad") > 0.5).alias("is_bad")
    )
    return skewed_lookup_join(
        pages.select("url", xxhash64(first_line).alias("opening")),
        majority_labels,
        ["opening"],
        "inner",
    )


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_path: str = WORD_TOKENIZER
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(read_table(spark, corpus_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Locate and classify candidate secrets, omitting the matched strings from the output."""
    documents = read_table(spark, corpus_dir, "documents")
    findings = build_bootstrap_scanner(documents).scan(documents, path="source")
    return findings.select(
        "doc_id", "start", "stop", "kind", "probability", "is_secret"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is a multiple of 100."""
    return top_inner_products(
        read_table(spark, corpus_dir, "embeddings"), col("vec_id") % 100 == 0
    )


def likelihood_scores(
    spark: SparkSession, corpus_dir: str, vocabulary_path: str = PIECE_TOKENIZER
) -> DataFrame:
    """Score every document with a subword model, holding out one seventh of the documents from training."""
    return score_documents(
        read_table(spark, corpus_dir, "documents"), vocabulary_path, in_fold(2, 7)
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the weighted mix."""
    return build_weighted_mix(read_table(spark, corpus_dir, "documents")).allocation()


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every document's language, holding out one third of the documents from training."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(1, 3)
    prediction = fit_language_model(documents.filter(~held_out)).predict()
    predicted = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their two-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report the best-matching item."""
    return find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page URL using URL_RULES, falling back to the labels of pages on the same host."""
    pages, documents, labels = (
        read_table(spark, corpus_dir, name) for name in ("pages", "documents", "labels")
    )
    return classify_urls(
        pages, build_rule_table(spark, URL_RULES), label_pages(pages, documents, labels)
    )


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 16 whitened components of each embedding, with validation metrics."""
    return whitening_report(read_table(spark, corpus_dir, "embeddings"))


def conversation_trie(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return a trie node for each distinct conversation prefix, with the number of words prefix sharing would save."""
    return build_trie(
        build_turn_sequences(read_table(spark, corpus_dir, "conversations"))
    ).nodes
