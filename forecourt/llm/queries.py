"""Queries that run each operator on its full table in a data directory, with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    sort_array,
    transform,
    trim,
    when,
)

from forecourt.llm.decontamination import find_contained_items
from forecourt.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from forecourt.llm.filter_audit import audit_filters, compute_document_metrics
from forecourt.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from forecourt.llm.impact_search import build_index, quantize_vector, search_top_k
from forecourt.llm.license_scan import scan_licenses
from forecourt.llm.license_templates import TEMPLATES, Template
from forecourt.llm.mixing import MixtureLevel, MixtureConfig, sample_mixture, word_count
from forecourt.llm.page_layouts import PAGE_TEMPLATES
from forecourt.llm.secret_scan import SUSPECT_KINDS, scan_secrets
from forecourt.llm.simhash import near_duplicate_groups
from forecourt.llm.substring_dedup import remove_repeated_windows
from forecourt.llm.tables import read_corpus
from forecourt.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from forecourt.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, with_toxicity
from forecourt.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from forecourt.sources.workspace import new_scratch_folder, stage

VECTOR_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Phrases that are reported wherever they occur, even outside a known notice.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# The sources of each curated domain. All other sources are web text.
DOMAIN_SOURCES = {
    "books": ("src1", "src2"),
    "news": ("src3", "src4", "src5", "src6"),
    "science": ("src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 45, "news": 20, "science": 20, "books": 15}
LANGUAGE_WEIGHTS = {"en": 50, "de": 18, "fr": 17, "es": 15}
OTHER_LANGUAGE_WEIGHT = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5

INFILLING = InfillingConfig(seed=42, unit="words", percent=50, suffix_first_percent=80)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vector = quantize_vector("embedding", VECTOR_SCALE).alias("vector")
    vectors = stage(embeddings.select("vec_id", vector))
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return search_top_k(build_index(vectors), queries, NUM_NEIGHBOURS)


def training_mixture() -> MixtureConfig:
    """Configure a mix of 70% of the corpus's words, upweighting curated domains and rarer languages."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    levels = [
        MixtureLevel(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return MixtureConfig(levels, corpus_share=0.7, max_epochs=2, seed=42)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per selected document and epoch."""
    config = training_mixture()
    domain = config.leaf()[0].alias("domain")
    token_count = word_count().alias("n_tokens")
    documents = read_corpus(spark, data_dir, "documents")
    doc_sizes = documents.select("doc_id", domain, "lang", "source", token_count)
    return sample_mixture(stage(doc_sizes), config, col("n_tokens"))


def is_held_out() -> Column:
    """Flag the third of document ids whose labels are held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_corpus(spark, data_dir, "labels").where(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir))
    return with_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        "rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by its similarity to URLs that match a rule."""
    classified_urls = judge_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return classified_urls.select("page_id", "host", "path", "rule", "verdict", "score")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's licence phrases and notices. The score grows with the longest match."""
    documents = read_corpus(spark, data_dir, "documents")
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    max_match_words = coalesce(array_max("matches.n_words"), lit(0))
    return scan_licenses(documents, BASE_PHRASES + TEMPLATES).select(
        "doc_id",
        "n_words",
        array_size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        (max_match_words / (max_match_words + 2)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents; hash the rest."""
    normalized_text = trim(regexp_replace("kept_text", r"\s\s+|[\x09-\x0D]", " "))
    return remove_repeated_windows(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each benchmark item with documents containing at least 80% of its five-word shingles."""
    documents, items = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contained_items(documents, items)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on pages whose markup identifies it."""
    pages = read_corpus(spark, data_dir, "pages")
    model = fit_content_model(label_by_markup(pages), frames=PAGE_TEMPLATES)
    return extract_main_text(pages, model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def write_and_digest_tokens(
    documents: DataFrame, output_dir: str, order: Sequence[Column] = ()
) -> DataFrame:
    """Write token files, then read them back to get each document's offset, length and checksum."""
    write_token_files(
        documents,
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
        order=order,
    )
    return read_token_files(documents.sparkSession, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in the corpus's token files."""
    return write_and_digest_tokens(
        read_corpus(spark, data_dir, "documents"), new_scratch_folder(spark)
    )


def quality_filters() -> dict[str, Column]:
    """Return predicates that flag short, repetitive, uppercase-heavy, marked-up or duplicate text."""
    n_words = col("n_words")
    return {
        "A": n_words < MIN_WORDS,
        "B": 100 * col("n_distinct_words") < MIN_DISTINCT_PERCENT * n_words,
        "C": 100 * col("n_capitals") > MAX_CAPITALS_PERCENT * col("n_code_points"),
        "D": col("n_symbols") > 0,
        "E": col("is_copy"),
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source what each of the five quality filters removes in all 120 orderings."""
    metrics = compute_document_metrics(read_corpus(spark, data_dir, "documents"))
    return audit_filters(
        metrics, quality_filters(), read_corpus(spark, data_dir, "labels")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's suspected secrets (counts by kind and a digest) and all secret spans."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return array_size(F.filter("secrets", lambda secret: secret.kind == kind)).cast(
            "long"
        )

    suspected_secrets = F.filter("secrets", lambda secret: ~secret.confirmed)
    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_secrets(kind).alias(f"n_{kind}") for kind in SUSPECT_KINDS],
        sha2(format_spans(suspected_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (array_size("secrets") - array_size(suspected_secrets))
        .cast("long")
        .alias("n_confirmed"),
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling format, split points, and output and restored-text digests."""
    return fill_in_middle(read_corpus(spark, data_dir, "documents"), INFILLING).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(INFILLING), 256).alias("restored_sha256"),
    )
