"""Corpus queries over a dataset's ``documents``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    when,
    xxhash64,
)

from orderlake.llm import extraction, language, neighbours, segmentation, urls
from orderlake.llm.jaccard import jaccard_classes
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.linking import SimilarityConfig
from orderlake.llm.packing import pack_sequences
from orderlake.llm.repeats import bytes_outside_spans, mark_repeats
from orderlake.llm.tokens import tokenize_documents
from orderlake.llm.vocabulary import resolve_tokenizer_file
from orderlake.sources.datasets import read_table
from orderlake.sources.scratch import save

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

URL_RULES = [
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their match positions."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "matches")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, one block per line."""
    pages = read_table(spark, data_dir, "pages")
    weights = extraction.train_extractor(extraction.synthesize_labelled_pages(pages))
    extracted = extraction.extract_main_text(pages, weights)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = save(neighbours.encode_vectors(vectors, neighbours.fit_rotation(vectors)))
    return neighbours.nearest_neighbours(index.filter("vec_id % 50 = 0"), index, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% out of training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "match_length"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 2048-token training sequences."""
    return tokenize_and_pack(read_table(spark, data_dir, "documents"))


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents, replace each chunk's token ids with a checksum, and pack the chunks."""
    vocab_path = resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    chunks = tokenize_documents(docs, vocab_path, CONTEXT_TOKENS, END_OF_DOCUMENT_ID)
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    components = jaccard_classes(docs, SimilarityConfig(words=3, threshold=0.9))
    return components.select(
        "doc_id", "n_shingles", col("class_id").alias("component_id")
    )


def document_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's top three segmentations, with a round-trip check on the best one."""
    model = segmentation.PieceModel(
        resolve_tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("text_hash", xxhash64(coalesce("text", lit(""))))
    segmentations = segmentation.encode_nbest(
        docs, model, n=3, keep=["doc_id", "text_hash"]
    )
    round_trips = xxhash64(segmentation.decode(col("ids"), model)) == col("text_hash")
    new_columns = {
        "n_pieces": size("ids"),
        "round_trip": when(col("rank") == 1, round_trips),
    }
    return segmentations.withColumns(new_columns).drop("text_hash")


def url_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, learning the hostname lexicon from titles."""
    pages = read_table(spark, data_dir, "pages")
    titles = pages.select(
        regexp_extract("html", "(?i)<title[^<>]*>([^<]*)", 1).alias("text")
    )
    lexicon = urls.learn_lexicon(titles)
    model = urls.train_url_model(urls.label_by_terms(pages, lexicon), lexicon)
    classified = urls.classify_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return mark_repeats(docs, min_bytes=400).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(col("text"), col("spans")), 256).alias("kept_sha256"),
    )
