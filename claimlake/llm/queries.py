"""Queries that run each corpus operator with its production parameters on the tables in a data directory.

Queries that can be expressed in SQL are followed by a brute-force DuckDB reference query used by the tests.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.decontamination import decontaminate
from claimlake.llm.jaccard_join import near_duplicate_groups
from claimlake.llm.line_dedup import remove_repeated_line_chunks
from claimlake.llm.mixing import mix_sources
from claimlake.llm.quality import fit_quality, score_quality
from claimlake.llm.substring_dedup import remove_repeated_substrings
from claimlake.llm.token_counts import count_tokens, read_sentencepiece
from claimlake.llm.toxicity import fit_toxicity, score_toxicity
from claimlake.llm.training import is_held_out, training_labels
from claimlake.llm.url_filter import ALLOW, BLOCK, filter_urls
from claimlake.llm.vector_search import quantise, top_k_inner_products
from claimlake.operators.sizing import repartition_for_parallelism
from claimlake.sources.tables import table_path

# Sampling weight per source in the training mixture. Unlisted sources default to 1.
SOURCE_WEIGHTS = {"src0": 2.0, "src1": 3.0, "src2": 2.0, "src3": 0.5}

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

TOKENIZER_FILE = "piece_bpe_32k.model"

# SQL templates for ASCII lowercasing and for generating all n-grams of the ``words`` column.
_LOWER_SQL = (
    f"translate(coalesce({{}}, ''), '{ascii_uppercase}', '{ascii_lowercase}')".format
)
_NGRAMS_SQL = "list_transform(range(1, len(words) - {0} + 2), lambda i: array_to_string(words[i : i + {0} - 1], ' '))".format


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages or embeddings."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few row groups to use all cores."""
    return repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document byte and span counts and a hash of the remaining text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_substrings(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_SUBSTRINGS_SQL = """
WITH texts AS (SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents),
places AS (
    SELECT doc_id, len(bytes) AS n_bytes, generate_subscripts(bytes, 1) AS place, unnest(bytes) AS byte FROM texts
),
windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 99 FOLLOWING) w
    FROM places
),
repeats AS (
    SELECT *, place + 99 <= n_bytes AND row_number() OVER (PARTITION BY w ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
),
covered AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) gone FROM repeats),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, count of words in benchmark 10-grams, and a hash of the matched item ids."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return decontaminate(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} FROM documents),
items AS (SELECT item_id, {_WORDS_SQL}, least(len(words), 10) AS size FROM benchmark),
phrases AS (SELECT item_id::VARCHAR AS item, size, unnest({_NGRAMS_SQL("size")}) AS run FROM items WHERE size > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place, unnest({_NGRAMS_SQL("size")}) AS run
    FROM docs, (SELECT DISTINCT size FROM phrases)
),
hits AS (SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM runs JOIN phrases USING (run)),
found AS (SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item)) AS ids FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the training mixture weights and return them in shuffled order."""
    return mix_sources(
        read_documents(spark, data_dir), SOURCE_WEIGHTS, default_weight=1.0
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus from each document and report what was removed."""
    return remove_repeated_line_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes, pre-tokens and tokens per document. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var."""
    pieces = read_sentencepiece(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    docs = read_documents(spark, data_dir).select("doc_id", "source", "lang", "text")
    return count_tokens(docs, pieces).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at an 80% Jaccard threshold."""
    return near_duplicate_groups(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
docs AS (SELECT doc_id, regexp_extract_all({_LOWER_SQL("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, unnest({_NGRAMS_SQL("least(len(words), 5)")}) AS shingle FROM docs WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM docs UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, component_id = doc_id AS is_representative
FROM reached GROUP BY doc_id"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, most specific matching crawl policy rule, and allow/block verdict."""
    rule_structs = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules (domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract({_LOWER_SQL("url")}, '://([^/?#]*)', 1) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, '{ALLOW}') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th embedding, after quantising to steps of 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return top_k_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity(
        docs, training_labels(read_corpus_table(spark, data_dir, "labels"), "toxic")
    )
    return _with_held_out_flag(score_toxicity(docs, model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the trusted documents and the unlabelled corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return _with_held_out_flag(
        score_quality(docs, fit_quality(docs, read_trusted_doc_ids(spark, data_dir)))
    )


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doc_ids that are labelled high quality and are not held out."""
    return (
        training_labels(read_corpus_table(spark, data_dir, "labels"), "quality")
        .filter("label = 1")
        .select("doc_id")
    )


def _with_held_out_flag(scored_docs: DataFrame) -> DataFrame:
    return scored_docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )
