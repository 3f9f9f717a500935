"""Similarity search for bank rows resembling unmatched ledger rows, across all dates.

High-scoring texts have a small edit distance. If a ledger text is split into more segments than
there are edits, each match contains at least one segment unchanged, so an equi-join on segments
finds them all. Most candidate pairs would come from boilerplate such as "invo", so segments that
are far more frequent in the bank than the text's median segment are deferred. They are probed
last, and only if the rare segments produced no match.

The same algorithm is used at every data size, with no cap on the bank texts per segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, is_ledger, when_side
from ledgerlens.functions.similarity import (
    character_profile,
    may_score_above,
    profile_columns,
    similarity,
)
from ledgerlens.functions.text import has_words, normalize_text
from ledgerlens.operators.id_matching import unmatched_rows
from ledgerlens.operators.skew import lookup, tiled_join
from ledgerlens.storage import checkpoint

# A segment is boilerplate if its frequency exceeds this factor * (the text's median frequency + 1).
BOILERPLATE_FACTOR = 16


def _max_edit_distance(length: Column, min_score: int) -> Column:
    """Return the maximum number of insertions and deletions between a text and a match."""
    return F.floor(length * (2 * (199 - 2 * min_score)) / (2 * min_score + 1)).cast(
        "int"
    )


def _segment_length(length: Column, min_score: int) -> Column:
    """Return a segment length that yields more segments than the maximum edit distance."""
    return F.greatest(
        F.floor(length / (_max_edit_distance(length, min_score) + 1)), F.lit(1)
    ).cast("int")


def _explode_segment_hashes(texts: DataFrame, step: Column) -> DataFrame:
    """Replace each text with a row per distinct ``size``-character n-gram hash, stride ``step``."""
    size = F.col("size")
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("text") - size + 1, F.lit(1)), step
    )
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.substring("text", start, size))
    )
    return texts.withColumn("segment", F.explode(F.array_distinct(hashes))).drop(
        "text", "size"
    )


def build_segment_index(targets: DataFrame, min_score: int) -> DataFrame:
    """Build an inverted index of all substrings that could be a segment of a matching text."""
    length = F.length("text")
    ratio = min_score / (200 - min_score)
    match_lengths = F.sequence(F.ceil(length * ratio), F.floor(length / ratio))
    sizes = F.array_distinct(
        F.transform(match_lengths, lambda n: _segment_length(n, min_score))
    )
    return _explode_segment_hashes(
        targets.withColumn("size", F.explode(sizes)), F.lit(1)
    )


def _rank_segments_by_frequency(
    queries: DataFrame, index: DataFrame, min_score: int
) -> DataFrame:
    """Return each text's ``segments``, rarest first, and its ``common`` frequency threshold."""
    length = F.length("text")
    sized = queries.withColumns(
        {
            "size": _segment_length(length, min_score),
            "edits": _max_edit_distance(length, min_score),
        }
    )
    segments = _explode_segment_hashes(sized, F.col("size"))
    counts = lookup(
        segments, index.groupBy("segment").count(), ["segment"], "left", ["text_id"]
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "segment"))).alias(
        "segments"
    )
    threshold = BOILERPLATE_FACTOR * (
        F.expr("segments[size(segments) DIV 2].count") + 1
    )
    return (
        counts.fillna({"count": 0})
        .groupBy("text_id", "profile", "edits")
        .agg(rarest_first)
        .withColumn("common", threshold)
    )


def select_rare_segments(
    queries: DataFrame, index: DataFrame, min_score: int
) -> DataFrame:
    """Select each text's rare segments present in ``index``, with their probe order as ``turn``."""
    rare = F.filter(
        "segments", lambda segment: segment["count"].between(1, F.col("common"))
    )
    return _rank_segments_by_frequency(queries, index, min_score).select(
        "text_id", "profile", F.posexplode(rare["segment"]).alias("turn", "segment")
    )


def select_common_segments(
    queries: DataFrame, index: DataFrame, min_score: int
) -> DataFrame:
    """Select the common segments needed to complete the search after ``select_rare_segments``.

    An edit changes at most one segment, so probing the ``edits + 1`` rarest is sufficient.
    """
    required = F.slice("segments", 1, F.col("edits") + 1)
    common = F.filter(required, lambda segment: segment["count"] > F.col("common"))
    return _rank_segments_by_frequency(queries, index, min_score).select(
        "text_id", "profile", F.explode(common["segment"]).alias("segment")
    )


def _find_best_matches(
    probes: DataFrame, index: DataFrame, texts: DataFrame, min_score: int
) -> DataFrame:
    """Return the best match per ``text_id`` among bank texts sharing a segment in ``probes``."""
    ledger = probes.selectExpr("segment", "text_id", *profile_columns(LEDGER))
    bank = index.selectExpr("segment", "text_id AS bank_id", *profile_columns(BANK))
    pairs = checkpoint(
        tiled_join(ledger, bank, ["segment"], ["text_id"], ["bank_id"])
        .where(may_score_above(LEDGER, BANK, min_score))
        .select("text_id", "bank_id")
        .distinct()
    )
    bank_texts = texts.selectExpr("text_id AS bank_id", "text AS bank_text", "first")
    with_bank_text = lookup(pairs, bank_texts, ["bank_id"], spread=["text_id"])
    return (
        lookup(
            with_bank_text,
            texts.select("text_id", "text"),
            ["text_id"],
            "inner",
            ["bank_id"],
            pairs,
        )
        .withColumn("score", similarity("text", "bank_text"))
        .where(F.col("score") > min_score)
        .groupBy("text_id", "text")
        .agg(F.max(F.struct("score", "first")).alias("best"))
        .select("text_id", "text", "best.*")
    )


def approx_late_matches(books: DataFrame, min_score: int = 90) -> DataFrame:
    """Pair unmatched ledger rows with unmatched bank rows of any date scoring above ``min_score``.

    Every returned pair exceeds the threshold, and every ledger row with a qualifying match gets
    one. An exact text match is preferred; otherwise the match may not be the highest-scoring one.
    """
    if not 0 < min_score < 100:
        raise ValueError("min_score must lie between 0 and 100")
    normalized = checkpoint(
        unmatched_rows(
            books.select("side", "row_id", "txn_id", "txn_ts", "description")
        )
        .where(has_words())
        .select(
            "side",
            "row_id",
            F.expr("date(txn_ts) AS day"),
            normalize_text().alias("text"),
        )
    )
    texts = checkpoint(
        normalized.groupBy("text")
        .agg(F.min(when_side(BANK, F.struct("row_id", "day"))).alias("first"))
        .withColumn("profile", character_profile("text"))
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    queries = texts.where("first IS NULL")
    targets = texts.where("first IS NOT NULL")
    index = checkpoint(build_segment_index(targets.drop("first"), min_score))
    rare_probes = checkpoint(
        select_rare_segments(queries.drop("first"), index, min_score)
    )

    # One match is enough, so texts matched on their rarest segment skip the remaining passes.
    first_matches = checkpoint(
        _find_best_matches(rare_probes.where("turn = 0"), index, texts, min_score)
    )
    remaining = rare_probes.where("turn > 0").join(first_matches, "text_id", "anti")
    rare_matches = checkpoint(
        first_matches.union(_find_best_matches(remaining, index, texts, min_score))
    )
    unmatched = queries.drop("first").join(rare_matches, "text_id", "anti")
    common_probes = checkpoint(select_common_segments(unmatched, index, min_score))
    exact_matches = targets.select("text_id", "text", F.lit(100), "first")
    matches = rare_matches.union(
        _find_best_matches(common_probes, index, texts, min_score)
    ).union(exact_matches)
    return lookup(normalized.where(is_ledger()), matches, ["text"]).select(
        F.col("row_id").alias("ledger_row_id"),
        F.col("first.row_id").alias("bank_row_id"),
        "score",
        F.datediff("first.day", "day").alias("days_apart"),
    )
