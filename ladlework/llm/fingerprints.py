"""I-Match fingerprints, in built-in functions only.

A text is reduced to its sorted distinct terms of middling rarity, which are hashed. Edits to other
terms, their order or their number leave the hash as it is. Hashing random subsets of the lexicon as
well lets some hashes survive edits to lexicon terms too (Kolcz, Chowdhury and Alspector, "Improved
robustness of signature-based near-replica detection via lexicon randomization", 2004).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName
from ladlework.operators.columns import with_computed_once
from ladlework.operators.joins import skew_safe_join, lookup_join
from ladlework.sources.scratch import materialize

# Chains of random subsets, each within the one before, by their shares of the lexicon. The thinner
# a subset, the more edits it survives, and a long text needs thinner ones than a short text.
SUBSET_CHAINS = tuple(
    tuple(first / 4**step for step in range(8)) for first in (1 / 2, 1 / 4) * 6
)

_SEPARATOR = "-"
_HASH_DIGITS = 16
# In a fingerprint, a subset's hash is only ever compared with the one in the same place of another.
_SUBSET_HASH_DIGITS = 6
_NUM_MIN_HASHES = 7
_SHINGLE_WIDTH = 3
# Whole-numbered weights add up alike in any order, and small groups divide this one evenly.
_FULL_WEIGHT = math.lcm(*range(1, 19))


def build_lexicon(
    documents: DataFrame, min_idf: float = 2.0, max_idf: float = 8.0
) -> DataFrame:
    """Each `term` that is not too rare, its `idf`, and whether it is `common`: below the band.

    The idf is ln(documents / documents that hold the term), where a group of exact or near copies
    counts as about one document, so that no group can make its own terms common. Nor does that make
    them too rare: a term is left out only if it is also above the band when every row counts.

    Terms are runs of letters and digits in lower case. A null text is empty, and holds none.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.xxhash64(text).alias("text_hash"), text.alias("text"))
    groups = _estimate_duplicate_counts(texts)
    weight = F.ceil(_FULL_WEIGHT / F.coalesce("copies", F.lit(1)))
    all_rows, all_weight = groups.agg(
        F.sum("rows"), F.sum(F.col("rows") * weight)
    ).first()
    copied = groups.filter(F.col("copies") > 1).select("text_hash", "copies")
    return materialize(
        skew_safe_join(texts, materialize(copied), ["text_hash"], "left")
        .select(weight.alias("weight"), "text")
        .select("weight", F.explode(_distinct_terms("text")).alias("term"))
        .filter(F.col("term") != "")
        .groupBy("term")
        .agg(
            F.log(F.lit(all_weight) / F.sum("weight")).alias("idf"),
            F.log(F.lit(all_rows) / F.count("*")).alias("row_idf"),
        )
        .filter(F.least("idf", "row_idf") <= max_idf)
        .select("term", "idf", (F.col("idf") < min_idf).alias("common"))
    )


def fingerprint(
    documents: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    subset_chains: Sequence[Sequence[float]] = SUBSET_CHAINS,
    min_terms: int = 5,
) -> DataFrame:
    """The `keys`, `fingerprint` and `signatures` of each distinct combination of keys and text.

    `fingerprint` strings together a hash for the lexicon's whole band and a short one for each
    subset, empty if the text has no term of it. `signatures` lists the full hashes that rest on at
    least `min_terms` terms: documents that share one are near copies.

    For a text with fewer terms than that in the band, the band is widened: to the common terms if
    that gives enough and at least half of the text's terms, and otherwise to all terms. Only a text
    of under `min_terms` terms in all has the hash of its characters first, so that it matches just
    its exact copies.

    Null is the empty text, null keys are kept, and repeated rows give one. Other columns are
    dropped. Long texts are read whole, and an empty table gives no rows. Terms cross the shuffle as
    32-bit codes, and are sorted as such.
    """
    text = F.coalesce("text", F.lit(""))
    key_columns = [f"key_{number}" for number in range(len(keys))]
    terms = (
        documents.select(*keys, "text")
        .toDF(*key_columns, "text")
        .select(
            *key_columns,
            F.xxhash64(text).alias("text_hash"),
            _distinct_terms(text).alias("terms"),
        )
        .select(*key_columns, "text_hash", F.explode_outer("terms").alias("term"))
    )
    code = F.when(F.col("term") != "", F.hash("term"))
    kinds = {
        "band": ~F.col("common"),
        "below": F.col("common"),
        "above": F.isnull("common"),
    }
    wider = F.concat("band", "below")
    chosen = (
        F.when(F.size("band") >= min_terms, F.col("band"))
        .when(F.size(wider) >= F.greatest(F.lit(min_terms), F.size("above")), wider)
        .otherwise(F.concat(wider, "above"))
    )
    kept = (
        skew_safe_join(terms, lexicon.select("term", "common"), ["term"], "left")
        .select("text_hash", *key_columns, "common", code.alias("code"))
        .groupBy("text_hash", *key_columns)
        .agg(
            *[
                F.collect_list(F.when(x, F.col("code"))).alias(name)
                for name, x in kinds.items()
            ]
        )
        .select(
            "text_hash",
            *key_columns,
            F.sort_array(F.array_distinct(chosen)).alias("codes"),
        )
    )

    def signed(codes: Column, number: Column) -> Column:
        whole = number == 0
        too_few = F.size(codes) < min_terms
        value = F.when(whole & too_few, F.col("text_hash"))
        value = value.when(F.size(codes) > 0, F.xxhash64(number, codes))
        digits = F.coalesce(F.lower(F.lpad(F.hex(value), _HASH_DIGITS, "0")), F.lit(""))
        return F.struct(digits.alias("digits"), (whole | ~too_few).alias("telling"))

    def shortened(digits: Column, number: Column) -> Column:
        return F.when(number == 0, digits).otherwise(
            F.substring(digits, 1, _SUBSET_HASH_DIGITS)
        )

    chains = [
        _nested_subsets(F.col("codes"), *pair) for pair in enumerate(subset_chains)
    ]
    subsets = F.concat(F.array("codes"), *chains)
    return with_computed_once(kept, "hashes", F.transform(subsets, signed)).select(
        *[F.col(column).alias(key) for column, key in zip(key_columns, keys)],
        F.array_join(F.transform("hashes.digits", shortened), _SEPARATOR).alias(
            "fingerprint"
        ),
        F.filter("hashes", lambda entry: entry.telling)["digits"].alias("signatures"),
    )


def fingerprint_similarity(one: ColumnOrName, other: ColumnOrName) -> Column:
    """The share, from 0 to 1, of equal hashes among those that either fingerprint has."""
    agreements = F.zip_with(
        F.split(one, _SEPARATOR),
        F.split(other, _SEPARATOR),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    return F.size(F.filter(agreements, lambda same: same)) / F.size(
        F.array_compact(agreements)
    )


def _nested_subsets(codes: Column, seed: int, shares: Sequence[float]) -> Column:
    """The codes in each subset of a chain. Each is sifted from the last, so thin ones are cheap."""

    def sift(subsets: Column, highest: Column) -> Column:
        kept = F.filter(
            F.element_at(subsets, -1), lambda x: F.hash(x, F.lit(seed)) <= highest
        )
        return F.array_append(subsets, kept)

    bounds = F.lit([int((share - 0.5) * (2**32 - 1)) for share in shares])
    return F.slice(F.aggregate(bounds, F.array(codes), sift), 2, len(shares))


def _estimate_duplicate_counts(texts: DataFrame) -> DataFrame:
    """For each `text_hash`, its number of `rows` and of `copies`, exact or near (null if alone).

    The latter is the median, over a few min-hashes of runs of words, of the rows that share one.
    """
    shifted = [
        F.slice("words", step + 1, F.size("words")) for step in range(_SHINGLE_WIDTH)
    ]
    least = F.array(
        *[F.min(F.xxhash64("run", F.lit(seed))) for seed in range(_NUM_MIN_HASHES)]
    )
    marked = materialize(
        texts.select("text_hash", _split_words("text").alias("words"))
        .select(
            "text_hash", F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "run")
        )
        .select("text_hash", "at", F.xxhash64("run").alias("run"))
        .groupBy("text_hash")
        .agg(F.count_if(F.col("at") == 0).alias("rows"), least.alias("marks"))
    )
    marks = marked.select("text_hash", "rows", F.explode("marks").alias("mark"))
    shared = (
        marks.groupBy("mark")
        .agg(F.sum("rows").alias("sharing"))
        .filter(F.col("sharing") > 1)
    )
    median = F.get(
        F.sort_array(F.collect_list("sharing"), asc=False), _NUM_MIN_HASHES // 2
    )
    return materialize(
        lookup_join(marks, shared, ["mark"], "left")
        .groupBy("text_hash", "rows")
        .agg(median.alias("copies"))
    )


def _split_words(text: ColumnOrName) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def _distinct_terms(text: ColumnOrName) -> Column:
    return F.array_distinct(_split_words(text))
