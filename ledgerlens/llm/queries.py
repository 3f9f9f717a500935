"""Queries that run the training-data operators on a data directory with production settings.

Each query takes ``(spark, data_dir)``. Where its result, or the deterministic part of it, can be
expressed in SQL, the reference SQL is defined next to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, pii, sharding
from ledgerlens.llm.exact_search import top_inner_products
from ledgerlens.llm.examples import is_held_out
from ledgerlens.llm.graph_search import nearest_neighbours
from ledgerlens.llm.near_duplicates import NearDuplicateConfig, near_duplicate_groups
from ledgerlens.llm.neighbour_graph import build_neighbour_graph
from ledgerlens.llm.packing import pack_pieces
from ledgerlens.llm.quality import fit_quality_model
from ledgerlens.llm.tokens import tokenize_in_pieces, tokenizer_file
from ledgerlens.llm.toxicity import fit_toxicity_model
from ledgerlens.llm.vectors import is_finite
from ledgerlens.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
MAX_TOXICITY = 0.5
NUM_SHARDS = 8
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample per document, cycling source weights through 5, 2 and 1."""
    docs = read(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cycle_weights(docs, SOURCE_WEIGHTS))


DOCUMENT_AND_SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (
    SELECT *, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
)
"""


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality_model(docs, read(spark, data_dir, "labels"))
    return _predictions(docs, model.score("text"), MIN_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a 0.5 threshold."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read(spark, data_dir, "labels"))
    return _predictions(docs, model.score("text"), MAX_TOXICITY)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the core PII kinds."""
    docs_with_spans = pii.find_personal_data(read(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return docs_with_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.CORE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum for eight shards of equal row count.

    ``grown_shard`` is null because adding a shard to a row-balanced layout requires resharding.
    """
    docs = read(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = docs.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "source",
    )
    sharded = sharding.assign_shards(doc_metadata, NUM_SHARDS).drop("source")
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit a training sequence, with a token ID checksum each."""
    pieces = tokenize_in_pieces(
        docs, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed 2048-token sequences."""
    pieces = document_pieces(read(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def quantised_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantised to steps of 1/64."""
    quantised = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    finite_embeddings = read(spark, data_dir, "embeddings").where(
        is_finite("embedding")
    )
    vectors = finite_embeddings.select("vec_id", quantised.alias("embedding"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


QUANTISED_TOP_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate cosine nearest neighbours of every 50th embedding by graph search."""
    embeddings = read(spark, data_dir, "embeddings")
    graph = build_neighbour_graph(embeddings)
    return nearest_neighbours(graph, embeddings.where("vec_id % 50 = 0"), k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag, using four-word shingles."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), NearDuplicateConfig(width=4)
    )
