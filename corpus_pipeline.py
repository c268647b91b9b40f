"""Corpus preprocessing: language filtering, near-deduplication, decontamination, PII redaction and tokenisation.

Each stage consumes the previous stage's output. Results are materialised to shared storage, so losing an executor
only requires rerunning its active tasks. Empty input produces empty output, and extra columns pass through every
stage except the last, regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from citeflow.functions.arrays import evaluate_once
from citeflow.llm import bpe, decontamination, language, sanitisation, simhash
from citeflow.scratch import materialize
from citeflow.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no corpus language, and fill in missing ``lang``.

    The model is trained on the documents' own labels. Without labels, only texts with no letters are dropped. A text
    in a known script is rejected if clearly too few of its words are in the vocabulary; very short texts provide too
    little evidence for this check.
    """
    model = language.fit_languages(docs, reject_unfamiliar=True)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = language.identify_languages(_wrap_documents(docs), model)
    return _filter_and_unwrap_documents(
        predictions,
        col("score") >= MIN_LANGUAGE_SCORE,
        lang=coalesce("document.lang", "lang_pred"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the benchmark. Null and empty texts are kept."""
    flagged_docs = decontamination.find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _filter_and_unwrap_documents(flagged_docs, ~col("contaminated"))


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that disclose them, and recompute ``n_chars``. Null text stays null."""
    sanitised = sanitisation.sanitise(_wrap_documents(docs))
    return _filter_and_unwrap_documents(
        sanitised, text=col("sanitised"), n_chars=length("sanitised").cast("long")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``n_tokens``, ``token_ids`` and round-trip ``decoded`` text. Null text has no tokens."""
    tokenizer = bpe.WordTokenizer()
    tokens = bpe.decode(bpe.encode(docs.select("doc_id", "text"), tokenizer), tokenizer)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return tokens.select("doc_id", n_tokens, col("ids").alias("token_ids"), "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", sanitise_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the warehouse's ``documents`` table and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``document`` struct so operator output cannot overwrite them."""
    return docs.select("text", struct("*").alias("document"))


def _filter_and_unwrap_documents(
    df: DataFrame, condition: Column | bool = True, **column_updates: Column
) -> DataFrame:
    """Unwrap the documents that match ``condition``, applying ``column_updates``.

    A plain filter would make Spark evaluate the upstream operator twice.
    """
    document = col("document")
    for name, value in column_updates.items():
        document = document.withField(name, value)
    masked_docs = df.select(when(lit(condition), document).alias("document"))
    return (
        masked_docs.select(evaluate_once(col("document")).alias("document"))
        .dropna()
        .select("document.*")
    )
