"""URL filtering with an allow/block list, falling back to association rules mined from labelled URLs.

FP-growth finds frequent itemsets of URL tokens for each verdict. Itemsets with enough support and confidence become
rules, and rules that do not improve on a subset of their tokens are pruned (Liu, Hsu and Ma, 1998). Rules are matched
through an inverted index keyed on each rule's rarest token.
"""

import itertools
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from citeflow.llm.columns import ascii_lower, join_lookup, to_valid_utf8
from citeflow.operators.joins import lookup_join, union_all
from citeflow.scratch import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.005
MIN_URLS = 5
MIN_HOST_URLS = 1
MIN_CONFIDENCE = 0.95
MAX_RULE_TOKENS = 3

# Hostname keywords that indicate gambling, drug sales, pornography, advertising networks and piracy.
ABUSE_WORDS = tuple(
    "ads adult bets betting casino escort pills poker porn slots spam viagra warez xxx".split()
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TOKENS_PER_CHUNK = 4


def extract_host(url: Column) -> Column:
    """Return the ASCII-lower-cased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Return the URL path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct tokens of a URL's top-level domain, host, path and query, such as ``host:casino``."""

    def extract_tokens(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}[\p{L}\p{N}]*"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    host = extract_host(url)
    query = regexp_extract(url, _URL_PARTS_PATTERN, 3)
    tld_tokens = extract_tokens("tld", regexp_extract(host, r"\.([^.]*+)\z", 1))
    host_tokens = extract_tokens("host", regexp_replace(host, r"\.[^.]*+\z", ""))
    return array_distinct(
        concat(
            tld_tokens,
            host_tokens,
            extract_tokens("path", extract_path(url)),
            extract_tokens("query", query),
        )
    )


def match_listed_rules(
    pages: DataFrame, listed_rules: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Return each distinct ``url`` matching a listed rule, with the longest matching ``rule`` and its ``verdict``.

    A rule matches its ``host`` and any subdomain when the URL path starts with the rule's ``path``; a null ``path``
    matches all paths. Ties are broken by the longer host, then in favour of ``block``. Rules with a null host or
    verdict are ignored.
    """
    rules = listed_rules.dropna(subset=["host", "verdict"]).select(
        ascii_lower(col("host")).alias("suffix"),
        to_valid_utf8("path").alias("prefix"),
        "verdict",
    )
    rules, max_host_labels = materialize_with_metric(
        rules, F.max(F.size(split("suffix", r"\.")))
    )
    url = to_valid_utf8(url_col)
    parsed_urls = pages.select(
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    suffixes = array_distinct(
        array(
            *(
                substring_index("host", ".", -count)
                for count in range(1, max_host_labels + 2)
            )
        )
    )
    candidates = lookup_join(
        parsed_urls.withColumn("suffix", explode(suffixes)), rules, ["suffix"]
    )
    rule = concat("suffix", "prefix")
    precedence = struct(
        length(rule),
        length("suffix"),
        col("verdict") == BLOCK,
        rule.alias("rule"),
        "verdict",
    )
    matches = candidates.filter(col("path").startswith(col("prefix")))
    return (
        matches.groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def seed_labels(
    pages: DataFrame,
    listed_rules: DataFrame,
    abuse_words: Sequence[str] = ABUSE_WORDS,
    url_col: str = "url",
) -> DataFrame:
    """Generate weak labels (``url``, ``verdict``) for an unlabelled crawl.

    A URL is labelled ``block`` if a listed rule blocks it or its host contains one of ``abuse_words``, and ``allow``
    otherwise. A mined rule therefore blocks additional URLs only when nearly all similar URLs are known to be bad.
    """
    url = to_valid_utf8(url_col)
    joined, match_col = join_lookup(
        pages, url, materialize(match_listed_rules(pages, listed_rules, url_col))
    )
    is_abusive = exists(
        tokenize_url(url),
        lambda token: token.isin([f"host:{word}" for word in abuse_words]),
    )
    verdict = when(is_abusive | (col(match_col)["verdict"] == BLOCK), BLOCK).otherwise(
        ALLOW
    )
    return joined.select(url.alias("url"), verdict.alias("verdict"))


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_urls: int = MIN_URLS,
    min_host_urls: int = MIN_HOST_URLS,
) -> DataFrame:
    """Mine association rules of up to ``MAX_RULE_TOKENS`` tokens from all (``url``, ``verdict``) rows.

    Each rule has sorted ``tokens``, an ``anchor`` (its rarest token), a ``verdict``, ``support`` (the number of URLs
    with those tokens and that verdict) and ``confidence`` (support divided by the number of URLs with those tokens).
    Input rows are deduplicated, and rows with nulls are dropped.

    Block rules need a support of ``min_urls`` regardless of crawl size. Those with just one host token need only
    ``min_host_urls``, so that small sites are caught too. Since URLs are allowed by default, allow rules must reach
    both ``min_urls`` and the fraction ``min_support`` of all URLs.
    """
    distinct_urls = labelled_urls.select("url", "verdict").dropna().distinct()
    urls, total = materialize_with_metric(
        distinct_urls.withColumn("held", tokenize_url(col("url"))), F.count("*")
    )
    is_blocked = col("verdict") == BLOCK
    min_allow_urls = max(min_urls, min_support * total)
    by_token = urls.select("verdict", explode("held").alias("token")).groupBy("token")
    counts = materialize(
        by_token.agg(
            count_if(is_blocked).alias("blocked"),
            count_if(~is_blocked).alias("allowed"),
        )
    )
    host_tokens = counts.filter(
        col("token").startswith("host:") & (col("blocked") >= min_host_urls)
    )
    itemsets = [
        host_tokens.select(array("token").alias("tokens")),
        _mine_frequent_itemsets(
            urls.filter(is_blocked), counts.filter(col("blocked") >= min_urls), min_urls
        ),
        _mine_frequent_itemsets(
            urls.filter(~is_blocked),
            counts.filter(col("allowed") >= min_allow_urls),
            min_allow_urls,
        ),
    ]
    candidates = materialize(_with_anchors(materialize(union_all(itemsets)), counts))

    matches = _match_mined_rules(urls.drop("url"), candidates)
    support_counts = matches.groupBy("tokens", "anchor", "verdict").agg(
        F.count("*").alias("support")
    )
    top_verdicts = support_counts.groupBy("tokens", "anchor").agg(
        F.max(struct("support", "verdict")).alias("top"),
        (F.max("support") / F.sum("support")).alias("confidence"),
    )
    rules = top_verdicts.select(
        "tokens", "anchor", "top.verdict", "top.support", "confidence"
    )
    is_host_token = (F.size("tokens") == 1) & col("anchor").startswith("host:")
    min_count = (
        when(is_blocked & is_host_token, min_host_urls)
        .when(is_blocked, min_urls)
        .otherwise(min_allow_urls)
    )
    strong_rules = materialize(
        rules.filter(
            (col("support") >= min_count) & (col("confidence") >= min_confidence)
        )
    )
    return materialize(_prune_redundant_rules(strong_rules))


def filter_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path`` and ``verdict``, along with the rule that determined the verdict.

    A matching listed ``rule`` takes precedence (see ``match_listed_rules``). Otherwise the ``mined_rule`` with the
    highest ``confidence`` applies, with ties broken by higher support, then ``block``, then tokens. Unmatched URLs are
    allowed. Null URLs and those without ``://`` are also allowed, and get an empty host and path.
    """
    url = to_valid_utf8(url_col)
    listed_verdicts = materialize(match_listed_rules(pages, listed_rules, url_col))
    unmatched_urls = (
        pages.select(url.alias("url"))
        .distinct()
        .join(listed_verdicts, "url", "left_anti")
    )
    matches = _match_mined_rules(
        unmatched_urls.withColumn("held", tokenize_url(col("url"))), mined_rules
    )
    best_matches = matches.groupBy("url").agg(
        F.max(struct("confidence", "support", "verdict", "tokens")).alias("best")
    )
    mined_verdicts = best_matches.select(
        "url",
        "best.verdict",
        array_join("best.tokens", " ").alias("mined_rule"),
        "best.confidence",
    )
    joined, match_col = join_lookup(
        pages,
        url,
        materialize(
            listed_verdicts.unionByName(mined_verdicts, allowMissingColumns=True)
        ),
    )
    output_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": col(match_col)["rule"],
        "verdict": coalesce(col(match_col)["verdict"], lit(ALLOW)),
        "mined_rule": col(match_col)["mined_rule"],
        "confidence": col(match_col)["confidence"],
    }
    return joined.withColumns(output_columns).drop(match_col)


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URL tokens (``held``) to rule anchors, keeping matches where the URL contains all of the rule's tokens."""
    candidates = lookup_join(
        urls.withColumn("anchor", explode("held")), rules, ["anchor"]
    )
    return candidates.filter(F.size(array_except("tokens", "held")) == 0)


def _mine_frequent_itemsets(
    urls: DataFrame, frequent_tokens: DataFrame, min_count: float
) -> DataFrame:
    """Return the itemsets of ``frequent_tokens`` that may occur in at least ``min_count`` URLs, as sorted ``tokens``.

    FP-growth enumerates every subset of a frequent itemset, which is intractable for long, similar URLs. To bound
    basket size, each URL's tokens are split into chunks, with one basket per combination of ``MAX_RULE_TOKENS`` chunks.
    Every candidate itemset still appears in a basket. Support may be overcounted, so the caller recomputes it exactly.
    """
    tokens = urls.select("url", "verdict", explode("held").alias("token"))
    by_url = lookup_join(
        tokens, frequent_tokens.select("token"), ["token"], "left_semi"
    ).groupBy("url", "verdict")
    url_tokens = by_url.agg(sort_array(collect_list("token")).alias("held"))
    chunk_count = greatest(
        ceil(F.size("held") / _TOKENS_PER_CHUNK).cast("int"), lit(MAX_RULE_TOKENS)
    )
    baskets = url_tokens.withColumns(
        {"chunk": lit(-1), "items": array().cast("array<string>")}
    )
    for remaining_chunks in range(MAX_RULE_TOKENS, 0, -1):
        baskets = baskets.withColumn(
            "chunk", explode(sequence(col("chunk") + 1, chunk_count - remaining_chunks))
        )
        chunk = F.slice("held", col("chunk") * _TOKENS_PER_CHUNK + 1, _TOKENS_PER_CHUNK)
        baskets = baskets.withColumn("items", concat("items", chunk))
    baskets, basket_count = materialize_with_metric(
        baskets.select("items"), F.count("*")
    )

    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(F.size("items") <= MAX_RULE_TOKENS).select(
        sort_array("items").alias("tokens")
    )


def _with_anchors(itemsets: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Deduplicate itemsets on ``tokens`` and add the token that occurs in the fewest URLs as ``anchor``."""
    with_counts = lookup_join(
        itemsets.withColumn("token", explode("tokens")), token_counts, ["token"]
    )
    frequency_key = struct(col("blocked") + col("allowed"), "token")
    return with_counts.groupBy("tokens").agg(
        min_by("token", frequency_key).alias("anchor")
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if another has a proper subset of its tokens, the same verdict and equal or higher confidence."""
    subset_indices = (
        indices
        for size in range(1, MAX_RULE_TOKENS)
        for indices in itertools.combinations(range(MAX_RULE_TOKENS), size)
    )
    subsets = array(
        *(
            array_compact(array(*(get("tokens", i) for i in indices)))
            for indices in subset_indices
        )
    )
    rule_subsets = rules.withColumn("part", explode(subsets)).filter(
        F.size("part") < F.size("tokens")
    )
    general_rules = rules.select(
        col("tokens").alias("part"),
        "verdict",
        col("confidence").alias("part_confidence"),
    )
    redundant = lookup_join(rule_subsets, general_rules, ["part", "verdict"]).filter(
        col("part_confidence") >= col("confidence")
    )
    return rules.join(redundant.select("tokens"), "tokens", "left_anti")
