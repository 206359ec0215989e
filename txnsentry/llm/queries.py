"""Queries that run each corpus operator on a full table with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from txnsentry.llm import quality
from txnsentry.llm.line_chunks import remove_repeated_chunks
from txnsentry.llm.mixing import plan_mix, summarise_mix
from txnsentry.llm.packing import pack_pieces
from txnsentry.llm.pivot_index import group_near_vectors
from txnsentry.llm.prefix_doubling import remove_repeats
from txnsentry.llm.rows import checkpoint_and_release, text_bytes
from txnsentry.llm.simhash import group_near_duplicates
from txnsentry.llm.style_tree import extract_main_text
from txnsentry.llm.tokens import tokenize_and_chunk
from txnsentry.llm.url_rules import apply_url_rules

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_RULES_TABLE_SQL = f"SELECT * FROM (VALUES {', '.join(map(repr, URL_RULES))}) AS listed(verdict, host, path)"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the Parquet tables ``pages``, ``documents``, ``embeddings`` or ``labels``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout split, whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL. URLs that match no rule are allowed."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages_df, spark.sql(_RULES_TABLE_SQL)).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules AS ({_RULES_TABLE_SQL}),
urls AS (
    SELECT row_number() OVER () AS number, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(r.host || r.path) DESC) = 1
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label, its group, and whether it is kept."""
    return group_near_vectors(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks_df = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        chunks_df.select(
            "doc_id",
            "start",
            "length",
            crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on the training split and return each document's probability of being good."""
    features_df = checkpoint_and_release(
        quality.compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    model = quality.QualityModel.fit(features_df, training_labels(spark, data_dir))
    scored_df = features_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(col("statistics")).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def line_chunk_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus and return each text with its original and removed byte counts."""
    docs_df = read_table(spark, data_dir, "documents")
    cleaned_df = remove_repeated_chunks(
        docs_df.select("doc_id", "text", _n_bytes().alias("n_bytes"))
    )
    return cleaned_df.withColumn("n_removed", col("n_bytes") - _n_bytes())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 1, 2, 3."""
    return summarise_mix(plan_mix(read_table(spark, data_dir, "documents")))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal counts and a hash of the remainder."""
    docs_df = read_table(spark, data_dir, "documents")
    return remove_repeats(
        docs_df.select("doc_id", "text", _n_bytes().alias("n_bytes"))
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _n_bytes() -> Column:
    return length(text_bytes()).cast("bigint")
