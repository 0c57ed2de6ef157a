"""Predefined queries over a data directory's corpus tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sort_array,
)

from tallyfit.llm import decontamination, language, licenses, packing, quality, simhash
from tallyfit.llm.batches import use_small_batches
from tallyfit.llm.tables import read_table
from tallyfit.llm.token_counts import token_count
from tallyfit.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from tallyfit.llm.vocabulary import tokenizer_path
from tallyfit.operators.skew import ensure_parallelism

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SITE_RULES = [
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
]


def is_language_holdout() -> Column:
    """Return whether a document is in the one-third holdout set for language identification."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def is_quality_holdout() -> Column:
    """Return whether a document is in the one-fifth holdout set for the quality model."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum."""
    docs = _read_documents(spark, data_dir)
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    pieces = packing.pack_documents(docs, tokenizer_file, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on four fifths of the labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(~is_quality_holdout())
    score = quality.quality_score("text", quality.fit_quality_model(docs, labels))
    scored = docs.select(
        "doc_id", is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.PASS_SCORE).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report the closest matching item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    doc_leaks = decontamination.find_leaks(_read_documents(spark, data_dir), benchmark)
    closest = array_min(arrays_zip("leaks.distance", "leaks.item_id"))
    return doc_leaks.select(
        "doc_id",
        (array_size("leaks") > 0).alias("contaminated"),
        array_size("leaks").cast("long").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        closest["distance"].alias("distance"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it declares."""

    def format_labels(column: str) -> Column:
        return array_join(sort_array(array_distinct(column)), ",")

    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        array_size("base_places").cast("long").alias("n_base"),
        array_min("base_places.start").alias("first_word"),
        array_max("base_places.start").alias("last_word"),
        format_labels("base_places.label").alias("base_labels"),
        format_labels("labels").alias("labels"),
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those over the context length limit."""
    doc_counts = _read_documents(spark, data_dir).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, "text", tokenizer_path(COUNTING_TOKENIZER)).alias(
            "n_tokens"
        ),
    )
    return doc_counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the site rules, falling back to the words in its URL."""
    return classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the documents."""
    training_docs = read_table(spark, data_dir, "documents").where(
        ~is_language_holdout()
    )
    prediction = language.identify_language(
        "text", language.fit_language_model(training_docs)
    )
    held_out = is_language_holdout().alias("held_out")
    classified = _read_documents(spark, data_dir).select(
        "doc_id", held_out, prediction.alias("found")
    )
    predicted_lang = col("found.lang").alias("lang_pred")
    return classified.select("doc_id", "held_out", predicted_lang, "found.score")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return ensure_parallelism(read_table(spark, data_dir, "documents"))
