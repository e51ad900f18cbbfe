"""Predefined queries that run the corpus operators on the tables in a data folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic), each as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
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
    transform,
)

from ordermart.llm import (
    decontamination,
    host_quality,
    main_text,
    packing,
    personal_data,
    sharding,
    simhash,
    token_counts,
    token_records,
    toxicity,
)
from ordermart.llm.encoding import resolve_tokenizer_path
from ordermart.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
RECORD_END_ID = 0
SEQUENCE_END_ID = 2
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's match count per base PII kind, a hash of those spans, and all spans."""
    pii_df = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    kinds = personal_data.BASE_KINDS
    return pii_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_record_audit(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read them back and checksum their token ids."""
    target = target or new_scratch_path(spark)
    docs = read_table(spark, folder, "documents")
    token_records.write_records(
        docs, target, resolve_tokenizer_path(TOKENIZER_FILE, tokenizers), RECORD_END_ID
    )
    return _with_checksum(token_records.read_records(spark, target))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored_df = toxicity.score_toxicity(
        docs, toxicity.train_model(docs, labels.filter(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packing_plan(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed sequences of 1,024 tokens."""
    return plan_sequences(read_table(spark, folder, "documents"), tokenizers)


def plan_sequences(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    config = packing.PackingConfig()
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizers)
    pieces_df = packing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_END_ID, config.tokens
    )
    return packing.pack_pieces(_with_checksum(pieces_df), config)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals, its host's filter result, and whether it is kept."""
    quality_df = host_quality.evaluate_documents(read_table(spark, folder, "documents"))
    base_failed = arrays_overlap("failed_rules", lit(list(host_quality.BASE_RULES)))
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap the benchmark and report where the overlap is greatest."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, removing menus, ads, comments and other boilerplate."""
    extracted_df = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's tokens using unigram tokenization with a 32,000-piece vocabulary."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizers)
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(model_path)
    counts_df = token_counts.count_tokens(
        read_table(spark, folder, "documents"), vocabulary
    )
    return counts_df.select("doc_id", "n_tokens")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and size."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    # The tiebreakers keep identical texts adjacent within a cell of the space-filling curve.
    cluster_cols = ["lang", "source", "size"]
    tiebreakers = ["size", "text_crc32", "doc_id"]
    sharded_df = sharding.assign_shards(
        materialize(metadata_df), cluster_cols, NUM_SHARDS, tiebreakers
    )
    return sharded_df.selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "curve_index"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
