"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Masking an identifier does not protect it if it can be inferred from the surrounding words. An entity ``c`` has
information content ``-log p(c)``, of which a term ``t`` discloses the pointwise mutual information (PMI)
``log p(c, t) / (p(c) p(t))``, where ``p`` is the fraction of distinct texts that contain them. A term that discloses
too much about an entity is replaced, in the documents that mention that entity, by its most specific safe
generalisation, or redacted if there is none.
"""

import bisect
import itertools
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    first,
    inline,
    lit,
    log,
    size,
    struct,
    xxhash64,
)

from citeflow.llm.batches import sliced_udf, iter_slices
from citeflow.llm.columns import (
    join_lookup,
    content_hash,
    to_valid_utf8,
    with_struct_fields,
)
from citeflow.llm.identifiers import PREFILTER_PATTERN, Identifier, find_identifiers
from citeflow.llm.words import TokenizedTexts
from citeflow.operators.joins import lookup_join, salted_join
from citeflow.scratch import materialize, materialize_with_metric

REDACTION_PLACEHOLDER = "[REMOVED]"

# A term is common if it accounts for more than 1/N of all occurrences, so a corpus has at most N common terms.
_MAX_COMMON_TERMS = 500_000
_SANITISED_SCHEMA = "spans array<struct<kind:string,start:long,end:long,replacement:string>>, sanitised string"
_Span = tuple[str, int, int, str]


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected entities and disclosure thresholds. Terms are lower-cased runs of letters and digits.

    * ``protected_terms`` are entities to protect in addition to identifiers, which are always protected.
    * ``broader`` maps a term to its next more general term. Numbers need no entry: each step masks half of the
      remaining digits.
    * ``max_disclosure`` is the fraction of an entity's information content at which a term becomes disclosive.
    * ``min_texts`` is the minimum number of distinct texts in which a term must co-occur with an entity. At 1, a word
      that only occurs with an identifier, such as a rare name or a customer number, discloses it. Higher values
      preserve more text but give less protection.
    * ``max_chance`` is the maximum probability that those co-occurrences are due to chance. For example, a rare word
      reveals little about an address that appears in a third of the distinct texts.
    """

    protected_terms: Collection[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    max_disclosure: float = 0.95
    min_texts: int = 1
    max_chance: float = 0.01

    def generalisations(self, term: str) -> list[str]:
        """Return a term's generalisations, from most to least specific."""
        if term.isdigit() and term not in self.broader:
            prefix_lengths = (
                len(term) >> step for step in range(1, len(term).bit_length())
            )
            return [term[:length].ljust(len(term), "#") for length in prefix_lengths]
        chain = [term]
        while (parent := self.broader.get(chain[-1])) and parent not in chain:
            chain.append(parent)
        return chain[1:]

    def implied_terms(self, words: Iterable[str]) -> set[str]:
        """Return the terms to count for a text: its words and all their generalisations."""
        terms = set(words)
        generalisable = {*filter(str.isdigit, terms), *(self.broader.keys() & terms)}
        return terms.union(*map(self.generalisations, generalisable))


def sanitise(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text_col: str = "text",
) -> DataFrame:
    """Add the ``spans`` of personal data in each full text, and the ``sanitised`` text with those spans replaced.

    A span has a ``kind`` (email, ip, card, phone, then ``protected`` or ``term``), a ``start`` and exclusive ``end`` in
    code points, and a ``replacement``. Spans are ordered by start, then by kind. Only identifiers of different kinds
    can overlap, in which case they get a single replacement. Texts with no entities are unchanged, and nulls stay null.
    Duplicate texts are counted once and get the same result, so duplicating a document does not affect any span.
    """
    text = to_valid_utf8(text_col)
    entity_texts, disclosive_pairs = _find_disclosive_terms(documents, text, policy)
    matches = lookup_join(
        _explode_group_term_pairs(entity_texts),
        materialize(disclosive_pairs.select("group", "term")),
        ["group", "term"],
        "left_semi",
    )
    terms_by_text = materialize(
        matches.groupBy("key").agg(collect_set("term").alias("terms"))
    )
    enriched, lookup_col = join_lookup(documents, content_hash(text), terms_by_text)

    def sanitise_batch(
        texts: pa.Array, terms: pa.Array
    ) -> list[tuple[list[_Span], str | None]]:
        records = zip(
            texts.to_pylist(), _find_identifiers_in_batch(texts), terms.to_pylist()
        )
        return [
            _sanitise_text(text, identifiers, set(disclosive or ()), policy)
            for text, identifiers, disclosive in records
        ]

    result = sliced_udf(sanitise_batch, _SANITISED_SCHEMA)(
        text, col(lookup_col)["terms"]
    )
    result = result.withField(
        "sanitised", coalesce(result["sanitised"], col(text_col).cast("string"))
    )
    return with_struct_fields(enriched, result, "spans", "sanitised").drop(lookup_col)


def _find_identifiers_in_batch(texts: pa.Array) -> list[list[Identifier]]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_identifiers(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _find_disclosive_terms(
    documents: DataFrame, text: Column, policy: SanitisationPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts that mention entities, and the disclosive terms for each entity ``group``.

    Entities that occur in exactly the same texts have identical statistics and are grouped, so a widely duplicated
    list of addresses costs no more than a single address.
    """
    mentions = materialize(_texts_with_entities(documents, text, policy))
    exploded = mentions.select("key", explode("entities").alias("entity"))
    entities = exploded.groupBy("entity").agg(
        count("*").alias("n_entity"), bit_xor(xxhash64("key")).alias("group")
    )
    supported = materialize(entities.filter(col("n_entity") >= policy.min_texts))
    groups = (
        lookup_join(exploded, supported, ["entity"])
        .groupBy("key")
        .agg(collect_set(struct("group", "n_entity")))
    )
    entity_texts = materialize(
        lookup_join(
            mentions.drop("entities"),
            materialize(groups.toDF("key", "groups")),
            ["key"],
        )
    )

    texts, num_distinct_texts = _with_duplicate_counts(documents, text)
    frequencies, total_occurrences = materialize_with_metric(
        _compute_document_frequencies(texts, policy), F.sum("n_term")
    )
    # Prune early: in most pairs the term is too common to be disclosive, even if all of the group's texts contain it.
    common_terms = frequencies.filter(
        col("n_term") > total_occurrences // _MAX_COMMON_TERMS
    )
    is_candidate = col("n_term").isNull() | _is_disclosive(
        col("n_entity"), num_distinct_texts, policy
    )
    cooccurrences = (
        lookup_join(
            _explode_group_term_pairs(entity_texts), common_terms, ["term"], "left"
        )
        .filter(is_candidate)
        .groupBy("group", "n_entity", "term")
        .agg(count("*").alias("n_both"))
        .filter(col("n_both") >= policy.min_texts)
    )
    pair_stats = salted_join(
        materialize(cooccurrences), frequencies, ["term"], "left"
    ).fillna({"n_term": policy.min_texts})
    return entity_texts, pair_stats.filter(
        _is_disclosive(col("n_both"), num_distinct_texts, policy)
    )


def _is_disclosive(n_both: Column, texts: int, policy: SanitisationPolicy) -> Column:
    """Return whether a term in ``n_term`` texts discloses an entity in ``n_entity`` texts.

    ``n_both`` is their co-occurrence count, and ``texts`` is the total number of distinct texts.
    """
    total = lit(float(texts))
    information_content = log(total / col("n_entity"))
    pmi = log(total / col("n_entity") * (n_both / col("n_term")))
    is_significant = (pmi > 0) & (exp(-pmi * n_both) <= policy.max_chance)
    return is_significant & (pmi >= policy.max_disclosure * information_content)


def _explode_group_term_pairs(entity_texts: DataFrame) -> DataFrame:
    by_group = entity_texts.select("key", "terms", inline("groups"))
    return by_group.withColumn("term", explode("terms")).drop("terms")


def _texts_with_entities(
    documents: DataFrame, text: Column, policy: SanitisationPolicy
) -> DataFrame:
    protected = set(policy.protected_terms)

    def extract_entities_and_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        string_list_type = pa.list_(pa.string())
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            words_by_text = TokenizedTexts(chunk["text"].to_pylist()).by_text()
            entities = [
                [
                    *{identifier.entity for identifier in identifiers},
                    *protected.intersection(words),
                ]
                for identifiers, words in zip(
                    _find_identifiers_in_batch(chunk["text"]), words_by_text
                )
            ]
            terms = [
                sorted(policy.implied_terms(words)) if mentions else []
                for mentions, words in zip(entities, words_by_text)
            ]
            columns = [
                chunk["key"],
                pa.array(entities, string_list_type),
                pa.array(terms, string_list_type),
            ]
            yield pa.record_batch(columns, ["key", "entities", "terms"])

    texts = documents.select(text.alias("text"))
    candidates = (
        texts if protected else texts.filter(col("text").rlike(PREFILTER_PATTERN))
    )
    annotated = candidates.withColumn("key", content_hash(col("text"))).mapInArrow(
        extract_entities_and_terms,
        "key binary, entities array<string>, terms array<string>",
    )
    aggregations = (first(name).alias(name) for name in ("entities", "terms"))
    return annotated.filter(size("entities") > 0).groupBy("key").agg(*aggregations)


def _with_duplicate_counts(documents: DataFrame, text: Column) -> tuple[DataFrame, int]:
    """Return each row's ``text`` with its number of ``copies`` (including itself), and the count of distinct texts."""
    texts = documents.select(text.alias("text"))
    key = content_hash(col("text"))
    counts = materialize(
        texts.groupBy(key.alias("key")).agg(count("*").alias("copies"))
    )
    enriched, lookup_col = join_lookup(texts, key, counts.filter(col("copies") > 1))
    return (
        enriched.select(
            "text", coalesce(col(lookup_col)["copies"], lit(1)).alias("copies")
        ),
        counts.count(),
    )


def _compute_document_frequencies(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Count the distinct texts containing each term. Weighting each of n copies by 1/n avoids deduplicating the texts.

    Most terms occur in at most ``min_texts`` texts and are omitted. If an omitted term co-occurs with an entity that
    many times, its document frequency must be exactly ``min_texts``.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for chunk in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
                for words, copies in zip(
                    TokenizedTexts(chunk["text"].to_pylist()).by_text(),
                    chunk["copies"].to_pylist(),
                ):
                    terms = policy.implied_terms(words)
                    counts.update(
                        terms if copies == 1 else dict.fromkeys(terms, 1 / copies)
                    )
            columns = [
                pa.array(counts, pa.string()),
                np.fromiter(counts.values(), np.float64),
            ]
            yield pa.record_batch(columns, ["term", "texts"])

    partial_counts = texts.mapInArrow(count_terms, "term string, texts double")
    n_term = F.round(F.sum("texts")).cast("long").alias("n_term")
    return (
        partial_counts.groupBy("term")
        .agg(n_term)
        .filter(col("n_term") > policy.min_texts)
    )


def _sanitise_text(
    text: str,
    identifiers: list[Identifier],
    disclosive_terms: set[str],
    policy: SanitisationPolicy,
) -> tuple[list[_Span], str | None]:
    """Return the spans to replace and the sanitised text, which is None if there is nothing to replace."""
    spans = [
        (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in identifiers
    ]
    if disclosive_terms or policy.protected_terms:
        spans = sorted(
            [*spans, *_find_term_spans(text, identifiers, disclosive_terms, policy)],
            key=lambda span: span[1],
        )
    parts, offset = [], 0
    for _, start, end, replacement in spans:
        if start >= offset:
            parts += [text[offset:start], replacement]
        offset = max(offset, end)
    return spans, "".join([*parts, text[offset:]]) if spans else None


def _find_term_spans(
    text: str,
    identifiers: list[Identifier],
    disclosive_terms: set[str],
    policy: SanitisationPolicy,
) -> Iterator[_Span]:
    tokenized = TokenizedTexts([text])
    protected = set(policy.protected_terms)
    unsafe_terms = disclosive_terms | protected
    identifier_starts = [identifier.start for identifier in identifiers]
    running_max_ends = [
        0,
        *itertools.accumulate((identifier.end for identifier in identifiers), max),
    ]
    for term, start in zip(
        tokenized.by_text()[0], (tokenized.starts - tokenized.text_starts[0]).tolist()
    ):
        end = start + len(term)
        if (
            term in unsafe_terms
            and running_max_ends[bisect.bisect_left(identifier_starts, end)] <= start
        ):
            safe_terms = (
                candidate
                for candidate in policy.generalisations(term)
                if candidate not in unsafe_terms
            )
            yield "protected" if term in protected else "term", start, end, next(
                safe_terms, REDACTION_PLACEHOLDER
            )
