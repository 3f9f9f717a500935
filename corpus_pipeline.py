"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All
stages but the last preserve the document schema. Each result is written to Parquet and read back
to truncate lineage, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, queries
from ledgerlens.llm.near_duplicates import drop_near_duplicates
from ledgerlens.llm.packing import pack_pieces
from ledgerlens.llm.pii import mask_personal_data
from ledgerlens.llm.quality import fit_quality_model
from ledgerlens.storage import new_work_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Each batch is copied several times off-heap, and workers retain that memory between stages.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier fitted on the labeled ``docs``.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If no
    document has a label, all rows are kept.
    """
    _configure_arrow_batch_size(spark)
    model = fit_quality_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(model.score("text") >= queries.MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates using five-word shingles, keeping the lowest ID in each group.

    Rows with no words or no ID are kept. Rows that share an ID are kept or dropped together.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` where the text changed.

    No rows are dropped, and null text stays null.
    """
    _configure_arrow_batch_size(spark)
    masked_df = mask_personal_data(docs.select("text", F.struct("*").alias("row")))
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("text") != F.col("row.text"), updated_row).otherwise(
        F.col("row")
    )
    return masked_df.select(F.inline(F.array(row)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights, which cycle through 5, 2, 1.

    Each document appears 0 to 3 times with its original ID. The null source sorts last, null text
    counts as zero words, and rows that share an ID within a source are sampled together.
    """
    plan = mixing.plan_mix(docs, mixing.cycle_weights(docs, queries.SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document copy, with its token IDs, sequence and offset.

    Null or empty text yields a single end token. ``packing.assemble_sequences`` concatenates the
    pieces.
    """
    _configure_arrow_batch_size(spark)
    return pack_pieces(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_private_details),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage writes to a new subdirectory of ``output_dir``, which defaults to a work directory
    in shared storage.
    """
    base_dir = output_dir or new_work_dir(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
