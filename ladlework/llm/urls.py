"""URL filtering with an explicit allow/block list and association rules mined from labels."""

import functools
import itertools
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlework.llm.columns import pack_columns, unpack_columns, with_struct_fields
from ladlework.operators.joins import (
    skew_safe_join,
    expanding_join,
    lookup_join,
    spread,
)
from ladlework.session import get_shuffle_partition_count
from ladlework.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates every subset of a frequent basket, so wider baskets are mined level-wise.
_MAX_BASKET_TOKENS = 10
_PROBES_PER_TASK = 2000
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListedRule(NamedTuple):
    """An allow/block rule matching a host, its subdomains, and the path prefix `path`."""

    verdict: str
    host: str
    path: str


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Add each `url`'s `host` and `path`, and the longest matching `rule` with its `verdict`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased. The path
    continues to `?` or `#`. Both are empty if the URL is null or has no `://`. If no rule matches,
    `rule` and `verdict` are null. Ties in length go to the first rule in the list.
    """
    parsed = with_struct_fields(
        pages,
        F.struct(_extract_host().alias("host"), _extract_url_part(2).alias("path")),
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            listed_rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(parsed, F.coalesce(*rule_matches, no_match))


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_urls: int = 3,
    max_tokens: int | None = None,
) -> DataFrame:
    """Mine association rules (`tokens`, `verdict`, `support`, `confidence`, `key`) from URLs.

    Input rows have a `url` and a `verdict`. Frequent itemsets for each verdict are mined from whole
    URLs, using FP-growth, or a level-wise search for URLs with many frequent tokens. Itemset size
    is unbounded unless `max_tokens` is set. Each candidate is then scored against all rows. A rule
    is kept if at least `min_urls` rows support it, it meets `min_support` and `min_confidence`, and
    no proper subset of its tokens has equal or higher confidence. `key` is the rule's least
    frequent token, used to index it.

    Duplicate rows are all counted. Rows with no tokens, or with a verdict other than allow or
    block, are ignored.
    """
    examples = materialize(
        labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
            F.monotonically_increasing_id().alias("example"),
            url_tokens().alias("held"),
            F.col("verdict").alias("label"),
        )
    ).filter(F.size("held") > 0)
    total = examples.count()
    min_count = max(min_urls, min_support * total)
    profiles = materialize(examples.groupBy("held", "label").count())
    support_count = F.sum(F.when(F.col("label") == F.col("verdict"), F.col("count")))
    confident_rules = materialize(
        _match_rules(profiles, _candidate_itemsets(examples, min_count, max_tokens))
        .groupBy("tokens", "verdict", "key")
        .agg(
            (support_count / total).alias("support"),
            (support_count / F.sum("count")).alias("confidence"),
        )
        .filter(F.col("confidence") >= min_confidence)
    )
    supersets = confident_rules.select("tokens", "verdict", "confidence").toDF(
        "held", "label", "own"
    )
    redundant_rules = _match_rules(supersets, confident_rules).filter(
        (F.col("label") == F.col("verdict"))
        & (F.size("tokens") < F.size("known"))
        & (F.col("confidence") >= F.col("own"))
    )
    redundant_rules = redundant_rules.select("known", "label").toDF("tokens", "verdict")
    return materialize(
        confident_rules.join(redundant_rules, ["tokens", "verdict"], "left_anti")
    )


def apply_mined_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `mined_rule`, `mined_verdict` and `confidence` from the best rule matching each `url`.

    Rules are ranked by confidence, then support, then block before allow, then tokens. All three
    columns are null if no rule matches, as for a null URL. Each distinct token list is evaluated
    once.
    """
    packed = pack_columns(pages, held=url_tokens())
    ranking = F.struct("confidence", "support", "verdict", "tokens")
    best_rules = (
        _match_rules(materialize(packed.select("held").distinct()), rules)
        .groupBy("profile")
        .agg(F.max(ranking).alias("best"))
    )
    return unpack_columns(
        skew_safe_join(
            packed.select("row", _token_list_key()),
            materialize(best_rules),
            ["profile"],
            "left",
        ),
        mined_rule=F.array_join("best.tokens", " "),
        mined_verdict=F.col("best.verdict"),
        confidence=F.col("best.confidence"),
    )


def filter_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Set `verdict` from the listed rules, falling back to the mined rules and then to allow.

    Null and empty URLs are therefore allowed. Long URLs are not truncated, and duplicate rows are
    kept and get the same verdict. Empty input returns no rows. Input columns that share a name with
    an output column are overwritten.
    """
    classified = apply_listed_rules(apply_mined_rules(pages, mined_rules), listed_rules)
    return classified.withColumn(
        "verdict", F.coalesce("verdict", "mined_verdict", F.lit(ALLOW))
    )


def url_tokens() -> Column:
    """Return the distinct tokens of `url`, like `host:news` or `path:en`, masking numbers as 0."""

    def tokenize(prefix: str, text: Column) -> Column:
        masked = F.regexp_replace(F.lower(text), r"\p{N}+", "0")
        words = F.regexp_extract_all(masked, F.lit(r"[\p{L}0]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    parts = [
        tokenize(name, _extract_url_part(group))
        for group, name in enumerate(("host", "path", "query"), 1)
    ]
    return F.array_distinct(F.concat(*parts))


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_host() -> Column:
    return F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _candidate_itemsets(
    examples: DataFrame, min_count: float, max_tokens: int | None
) -> DataFrame:
    """Return candidates (`tokens`, `verdict`, `key`) supported by at least `min_count` examples.

    A URL's basket contains all its frequent tokens. A frequent itemset either occurs in a wide
    basket or is frequent among the narrow baskets alone, so the two searches cover every rule.
    """
    occurrences = examples.select("example", "label", F.explode("held").alias("key"))
    frequent_tokens = materialize(
        occurrences.groupBy("key")
        .agg(F.count("*").alias("freq"))
        .filter(F.col("freq") >= min_count)
    )
    baskets = materialize(
        skew_safe_join(occurrences, frequent_tokens, ["key"], "left_semi")
        .groupBy("example", "label")
        .agg(F.sort_array(F.collect_list("key")).alias("items"))
        .select("items", "label", (F.size("items") > _MAX_BASKET_TOKENS).alias("wide"))
    )
    itemsets = functools.reduce(
        DataFrame.unionByName,
        itertools.islice(_mine_itemsets_levelwise(baskets, min_count), max_tokens),
        _mine_itemsets_fp_growth(baskets.filter(~F.col("wide")), min_count),
    )
    if max_tokens is not None:
        itemsets = itemsets.filter(F.size("tokens") <= max_tokens)
    exploded = materialize(itemsets).withColumn("key", F.explode("tokens"))
    return materialize(
        skew_safe_join(exploded, frequent_tokens, ["key"])
        .groupBy("tokens", "verdict")
        .agg(F.min(F.struct("freq", "key"))["key"].alias("key"))
    )


def _mine_itemsets_fp_growth(baskets: DataFrame, min_count: float) -> DataFrame:
    """Return all (`tokens`, `verdict`) itemsets that occur in at least `min_count` baskets."""
    basket_count = baskets.count()
    transactions = baskets.select(
        F.array_append("items", F.col("label")).alias("items")
    )
    if basket_count < min_count:
        frequent_itemsets = transactions.limit(0)
    else:
        num_partitions = get_shuffle_partition_count(baskets.sparkSession)
        fp_growth = FPGrowth(
            minSupport=min_count * (1 - 1e-12) / basket_count,
            numPartitions=num_partitions,
        )
        frequent_itemsets = fp_growth.fit(transactions).freqItemsets
    verdicts = F.array(F.lit(ALLOW), F.lit(BLOCK))
    return frequent_itemsets.select(
        F.sort_array(F.array_except("items", verdicts)).alias("tokens"),
        F.get(F.array_intersect("items", verdicts), 0).alias("verdict"),
    ).filter((F.size("tokens") > 0) & F.col("verdict").isNotNull())


def _mine_itemsets_levelwise(
    baskets: DataFrame, min_count: float
) -> Iterator[DataFrame]:
    """Yield the frequent (`tokens`, `verdict`) itemsets of wide baskets, one size at a time.

    Support is counted over all baskets and must reach `min_count`. An itemset is not extended if
    its URLs all share one verdict, and is pruned if it matches the same URLs as a subset. In both
    cases any superset has an equally confident subset, so it would be a redundant rule.
    """
    if baskets.filter("wide").isEmpty():
        return
    aggregates = [
        *[F.sum(name).alias(name) for name in (ALLOW, BLOCK)],
        F.max("wide").alias("wide"),
    ]
    match_count = F.col(ALLOW) + F.col(BLOCK)
    verdicts = F.array(
        *[F.when(F.col(name) >= min_count, name) for name in (ALLOW, BLOCK)]
    )
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    projected = baskets.select(
        F.array().cast("array<string>").alias("tokens"),
        "items",
        "wide",
        *[(F.col("label") == name).cast("int").alias(name) for name in (ALLOW, BLOCK)],
    )
    mixed_itemsets = None
    for size in itertools.count(1):
        # Merge baskets with the same prefix and remaining items so they are extended only once.
        merged = materialize(projected.groupBy("tokens", "items").agg(*aggregates))
        extended = (
            spread(merged, "tokens", "items")
            .select("*", F.posexplode("items").alias("at", "token"))
            .withColumn("tokens", F.array_append("tokens", F.col("token")))
        )
        counts = extended.groupBy("tokens").agg(*aggregates)
        itemsets = materialize(
            counts.filter(F.col("wide") & (F.greatest(ALLOW, BLOCK) >= min_count))
        )
        if mixed_itemsets is not None:
            subset_counts = mixed_itemsets.select(
                F.col("tokens").alias("subset"), match_count.alias("subset_fits")
            )
            itemsets = materialize(
                skew_safe_join(
                    itemsets.withColumn("subset", F.explode(subsets)),
                    subset_counts,
                    ["subset"],
                )
                .filter(match_count < F.col("subset_fits"))
                .groupBy("tokens", ALLOW, BLOCK)
                .count()
                .filter(F.col("count") == size)
            )
        yield itemsets.select(
            "tokens", F.explode(F.array_compact(verdicts)).alias("verdict")
        )
        mixed_itemsets = itemsets.filter(F.least(ALLOW, BLOCK) > 0)
        if mixed_itemsets.isEmpty():
            return
        projected = skew_safe_join(
            extended, mixed_itemsets.select("tokens"), ["tokens"], "left_semi"
        )
        projected = projected.withColumn(
            "items", F.slice("items", F.col("at") + 2, F.size("items"))
        )


def _token_list_key() -> Column:
    """Hash the token list `held` into a compact join key, `profile`."""
    return F.unhex(F.md5(F.array_join("held", " "))).alias("profile")


def _match_rules(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each token list, `held`, to its matching rules using the rules' index key.

    Each list is reduced to its `profile` hash and the tokens used by some rule, `known`, to avoid
    copying an arbitrarily long URL once per token.
    """
    other_columns = [name for name in profiles.columns if name != "held"]
    vocabulary = rules.select(F.explode("tokens").alias("token")).distinct()
    keyed = profiles.select(*other_columns, _token_list_key(), "held")
    probes = materialize(
        keyed.select(*other_columns, "profile", F.explode("held").alias("token"))
        .transform(lookup_join, vocabulary, ["token"], "left_semi")
        .groupBy(*other_columns, "profile")
        .agg(F.sort_array(F.collect_list("token")).alias("known"))
    ).withColumn("key", F.explode("known"))
    return expanding_join(probes, rules, ["key"], _PROBES_PER_TASK).filter(
        F.forall("tokens", lambda token: F.array_contains("known", token))
    )
