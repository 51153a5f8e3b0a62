"""Reports and cleaning steps that apply the operators to a directory of corpus tables.

A report takes a session and the directory. A cleaning step also takes the documents to process, and
reads any training or reference data from the directory. Filtering steps preserve all columns of the
retained rows, regardless of column names, and never truncate text. Duplicate rows are kept or
dropped together, except during deduplication. Empty input gives empty output, and a step with no
labels or no benchmark items drops nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.llm import tokens, urls
from ladlework.llm.boosting import GradientBoostedTrees
from ladlework.llm.columns import pack_columns, unpack_columns
from ladlework.llm.corpus import held_out, read_table, training_labels
from ladlework.llm.decontamination import find_benchmark_items
from ladlework.llm.jaccard.join import JaccardJoin
from ladlework.llm.language import fit_language_model, identify_languages
from ladlework.llm.quality import fit_quality_model, score_quality
from ladlework.llm.sharding import HashRing, assign_shards
from ladlework.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

NUM_SHARDS = 16

# Explicit crawl policy. Each rule has a verdict, a host (including subdomains) and a path prefix.
URL_POLICY = (
    urls.ListedRule(urls.ALLOW, "com", "/"),
    urls.ListedRule(urls.BLOCK, "example.com", "/en/"),
    urls.ListedRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.ListedRule(urls.BLOCK, "net", "/es/"),
    urls.ListedRule(urls.BLOCK, "net", "/fr/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and its number of direct links."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 16 shards whose document counts differ by at most one.

    `size` is the text's byte length plus its terminator. `law` records that shards are balanced by
    row count. A document's shard therefore depends on the other documents, so `grown_shard`, its
    shard on an expanded hash ring, is left null.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = assign_shards(manifest, "doc_id", HashRing(NUM_SHARDS))
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL policy, falling back to rules mined from its verdicts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = urls.mine_rules(urls.apply_listed_rules(pages, URL_POLICY))
    return urls.filter_urls(pages, URL_POLICY, rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "mined_rule",
        "mined_verdict",
        "confidence",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, _train_quality_model(spark, data_dir))
    return scored.select("doc_id", held_out(), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, fitting on the training split."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, _train_toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out(), "score", "predicted", "passages")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination for each document, with the matched items and positions."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = find_benchmark_items(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return annotated.select("doc_id", "contaminated", "matches")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document and check that its token ids decode back to its text."""
    return tokenize(spark, read_table(spark, data_dir, "documents"), data_dir)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the rows that `score_quality` accepts, unchanged. Null text is scored as empty."""
    scored = score_quality(
        pack_columns(docs, text=F.col("text")), _train_quality_model(spark, data_dir)
    )
    return unpack_columns(scored.filter(F.col("predicted") == 1))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the rows not flagged by `score_toxicity`, unchanged. Null and empty texts are kept."""
    scored = score_toxicity(
        pack_columns(docs, text=F.col("text")), _train_toxicity_model(spark, data_dir)
    )
    return unpack_columns(scored.filter(F.col("predicted") == 0))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one unchanged row per near-duplicate group. All null and empty texts are kept."""
    return JaccardJoin(docs).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. Null and empty texts are kept."""
    benchmark = read_table(spark, data_dir, "benchmark")
    annotated = find_benchmark_items(pack_columns(docs, text=F.col("text")), benchmark)
    return unpack_columns(annotated.filter(~F.col("contaminated")))


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return `doc_id`, `token_ids` (null for null text), `n_tokens` and `round_trip` per row."""
    model = tokens.load_model(model_path)
    return tokens.encode(docs.select("doc_id", "text"), model, verify=True).drop("text")


def _train_quality_model(spark: SparkSession, data_dir: str) -> GradientBoostedTrees:
    labels = training_labels(read_table(spark, data_dir, "labels"), "quality")
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def _train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)
