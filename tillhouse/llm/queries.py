"""Queries that run the operators on a corpus folder with production settings.

The folder contains the `documents`, `labels`, `benchmark` and `embeddings` Parquet tables.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tillhouse.llm.context_mixing import score_texts, train_mixing_model
from tillhouse.llm.decontamination import flag_contaminated
from tillhouse.llm.jaccard_join import near_duplicate_groups
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.mixing import ANY, MixtureRecipe, mix_sources
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.quality import grade_documents, train_quality_model
from tillhouse.llm.secret_scan import BASE_RULES, find_secrets
from tillhouse.llm.token_counts import Vocabulary, count_tokens
from tillhouse.llm.word_baseline import count_words, score_documents
from tillhouse.session import apply_default_settings

# Cap the Arrow batch size: each text batch is copied several times off-heap when sent to Python.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000000"}

# Ordinal grades for labelled documents, from harmful to suitable for training.
TOXIC, JUNK, CLEAN = 0, 1, 2

# Sources for each curated domain. All other sources map to `CRAWLED_DOMAIN`.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "wikis": ("src4", "src5"),
    "forums": ("src6", "src7", "src8", "src9"),
}
CRAWLED_DOMAIN = "web"
TRAINING_RECIPE = MixtureRecipe(
    weights={
        ("web",): 50,
        ("books",): 20,
        ("wikis",): 15,
        ("forums",): 15,
        (ANY, "en"): 3,
    },
    max_epochs=2,
)

VOCABULARY_FILE = "piece_bpe_32k.model"

# DuckDB reference query for `document_near_duplicates`; compares all overlapping pairs.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words
), held AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM numbered
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN held USING (doc_id) GROUP BY 1
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY 1, 2
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, applying any `TEXT_SETTINGS` not already set on the session."""
    apply_default_settings(spark, TEXT_SETTINGS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def grade_from_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the `quality` and `toxic` labels, grade the documents and flag clean ones to keep.

    Labels that do not identify a document as toxic, junk or clean are ignored.
    """
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when(col("quality") == 0, JUNK)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    model = train_quality_model(docs, labels.select("doc_id", grade.alias("grade")))
    return grade_documents(docs, model, min_grade=CLEAN)


def with_domain(
    docs: DataFrame, sources: Mapping[str, tuple] = DOMAIN_SOURCES
) -> DataFrame:
    """Add a `domain` column based on each document's source."""
    cases = [
        when(col("source").isin(*names), domain) for domain, names in sources.items()
    ]
    return docs.withColumn("domain", coalesce(*cases, lit(CRAWLED_DOMAIN)))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap with the benchmark and count the matching items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under the context-mixing and word baseline models.

    10% of the documents are held out from training.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (_assign_fold(10) == 0).alias("held_out"), "text"
    )
    train_df = docs.filter("NOT held_out")
    scored = score_documents(
        score_texts(docs, train_mixing_model(train_df)), count_words(train_df)
    )
    baseline_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored.select(
        "doc_id", "held_out", *baseline_columns, "score", "bits_per_byte"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents selected by the training recipe, one row per document and epoch."""
    mixed = mix_sources(
        with_domain(read_table(spark, folder, "documents")), TRAINING_RECIPE
    )
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens using the vocabulary file in `$TOKENIZER_DIR`."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = Vocabulary.from_sentencepiece(path)
    token_counts = count_tokens(read_table(spark, folder, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each `vec_id` divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and `keep` flag."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    graded = grade_from_labels(docs, labels)
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
