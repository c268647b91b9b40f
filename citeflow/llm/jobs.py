"""Jobs that run each operator over a full table in a warehouse directory, returning one compact row per input row.

Long outputs are reported as SHA-256 digests, so that two runs can be compared without storing the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from citeflow.llm import (
    bpe,
    decontamination,
    html_text,
    language,
    licenses,
    sanitisation,
    simhash,
    toxicity,
    urls,
)
from citeflow.llm.identifiers import IDENTIFIER_KINDS
from citeflow.sources.tables import create_inline_table, read_table

# Static URL filter rules for the crawl: (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, and the spans of identifiers and terms that disclose them."""
    sanitised = sanitisation.sanitise(_read_documents(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return sanitised.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        _sha256(format_spans(filter_spans(*IDENTIFIER_KINDS))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("term")).cast("long").alias("n_terms"),
        _sha256(coalesce("sanitised", lit(""))).alias("sanitised_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    pages = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely licence family, all confirmed families, and the matching paragraphs."""
    documents = _read_documents(spark, data_dir)
    scanned = licenses.scan_licenses(documents, licenses.fit_licenses(documents))
    return scanned.select(
        "doc_id",
        "license",
        array_join("licenses", ",").alias("licenses"),
        to_json("findings").alias("findings"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the documents are ``held_out`` for evaluation."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which benchmark items they match."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        _sha256(array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    predictions = language.identify_languages(
        documents, language.fit_languages(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.WordTokenizer(tokenizer_file)
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the static rules, falling back to rules mined from the crawl's seed labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    static_rules = create_inline_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return urls.filter_urls(
        pages, static_rules, urls.mine_rules(urls.seed_labels(pages, static_rules))
    ).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(count: int) -> Column:
    return crc32(col("doc_id").cast("string")) % count


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
