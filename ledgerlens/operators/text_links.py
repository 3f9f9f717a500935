"""Comparing the distinct texts of the two books, block by block.

At a threshold as low as 80, short texts can differ in every third character, so no index on their
parts both finds every match and excludes much. What does exclude nearly everything, without loss,
is a bound from character counts. It is tested as cheaply as the block allows: in the condition of
a join, or, where a block is crowded, by matrix products on tiles of bounded size. Either way only
plausible pairs are ever produced, and only those are scored.

A block of several tiles is first sorted into bands, and two bands meet only if their lengths and
reaches allow a match and one of them still needs a partner.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, is_side, on_side, one_side
from ledgerlens.functions.similarity import may_score_above, profile_columns, similarity
from ledgerlens.functions.tiles import similar_in_tile, unbeaten
from ledgerlens.operators.groups import Groups, Running
from ledgerlens.operators.lanes import within_reach
from ledgerlens.operators.skew import for_python, lookup, piece_rows, tiled_join
from ledgerlens.storage import checkpoint

# What a link says of each of its two ends.
END_COLUMNS = ("wording", "delegate", "reach")
ENDS = tuple(f"{side}_{column}" for side in (LEDGER, BANK) for column in END_COLUMNS)

# A block is crowded when each book has more texts in it than this share of a piece.
CROWDED_SHARE = 0.02

# A tile holds about this many pieces of each book.
PIECES_PER_TILE = 2

# The links that a caller needs; it may be given more. Where thousands of texts are all alike, the
# last two are far fewer than the first.
#   every: all of them.
#   unbeaten: those of a ledger text which no bank text that reaches as far outscores.
#   connecting: enough to connect the same texts, with each text's furthest-reaching partner.
Needed = Literal["every", "unbeaten", "connecting"]


def _link_by_join(
    texts: DataFrame, block: Sequence[str], min_score: int, skewed: bool
) -> DataFrame:
    def half(side: str) -> DataFrame:
        renamed = (f"{column} AS {side}_{column}" for column in (*END_COLUMNS, "text"))
        return texts.where(is_side(side)).selectExpr(
            *block, *renamed, *profile_columns(side)
        )

    return (
        tiled_join(
            half(LEDGER),
            half(BANK),
            block,
            ["ledger_wording"],
            ["bank_wording"],
            skewed,
        )
        .where(within_reach() & may_score_above(LEDGER, BANK, min_score))
        .select(*block, *ENDS, similarity("ledger_text", "bank_text").alias("score"))
        .where(F.col("score") > min_score)
    )


def obvious_links(texts: DataFrame, block: Sequence[str], min_score: int) -> DataFrame:
    """Some true links, found in linear time among texts that are equal, or equal but for numbers.

    Each text is tried with the furthest-reaching such text of the other book.
    """
    keys = F.array(
        F.xxhash64("text"), F.xxhash64(F.regexp_replace("text", r"\p{N}+ ?", ""))
    )
    keyed = texts.withColumn("key", F.explode(F.array_distinct(keys)))
    end = F.struct("reach", "wording", "delegate", "text")
    furthest = {side: F.max(on_side(side, end)) for side in (LEDGER, BANK)}
    ends = [
        F.when(is_side(side), end).otherwise(F.col(side)).alias(side)
        for side in furthest
    ]
    return (
        Groups.of(keyed, [*block, "key"])
        .with_totals(**furthest)
        .rows()
        .select(*block, *ends)
        .where("ledger.reach + bank.reach >= 0")
        .withColumn("score", similarity("ledger.text", "bank.text"))
        .where(F.col("score") > min_score)
        .selectExpr(
            *block, *(f"{end.replace('_', '.')} AS {end}" for end in ENDS), "score"
        )
    )


def _tile_rows(texts: DataFrame) -> int:
    return PIECES_PER_TILE * piece_rows(texts.sparkSession)


def in_bands(texts: DataFrame, block: Sequence[str]) -> DataFrame:
    """Sort each book's texts by ``open``, by stripes of reach and by length, and cut ``band``s."""
    reach = F.abs("reach")
    stripes = F.floor(F.sqrt(F.ceil(F.col("count") / _tile_rows(texts))))
    order = [
        "open",
        F.floor(reach / F.col("span") * stripes),
        F.length("text"),
        "wording",
    ]
    return (
        Groups.of(texts, [*block, "side"])
        .with_totals(count=F.count("*"), span=F.max(reach + 1))
        .with_running(order, place=Running.sum(F.lit(1)))
        .rows()
        .selectExpr(*texts.columns, f"(place - 1) DIV {_tile_rows(texts)} AS band")
    )


def plan_tiles(banded: DataFrame, block: Sequence[str], min_score: int) -> DataFrame:
    """The pairs of a ``ledger_band`` and a ``bank_band`` that have to meet, with their sizes."""
    length = F.length("text").cast("long")
    figures = {
        "rows": F.count("*"),
        "open": F.max("open"),
        "reach": F.max("reach"),
        "shortest": F.min(length),
        "longest": F.max(length),
    }
    named = (figure.alias(name) for name, figure in figures.items())
    bands = checkpoint(banded.groupBy(*block, "side", "band").agg(*named))
    ledger, bank = (
        one_side(bands, side, block, "band", *figures) for side in (LEDGER, BANK)
    )
    # Even a text that lies wholly in the other scores too low if it is much shorter.
    needed = 2 * min_score + 1
    allowed = 399 - 2 * min_score
    return (
        tiled_join(ledger, bank, block, ["ledger_band"], ["bank_band"])
        .where(within_reach() & F.expr("ledger_open OR bank_open"))
        .where(f"{allowed} * ledger_longest >= {needed} * bank_shortest")
        .where(f"{allowed} * bank_longest >= {needed} * ledger_shortest")
        .select(*block, "ledger_band", "bank_band", "ledger_rows", "bank_rows")
    )


def _in_tiles(texts: DataFrame, block: Sequence[str], min_score: int) -> DataFrame:
    banded = checkpoint(in_bands(checkpoint(texts), block))
    ends = F.stack(F.lit(2), F.lit(LEDGER), "ledger_band", F.lit(BANK), "bank_band")
    tiles = plan_tiles(banded, block, min_score).select(
        *block,
        F.struct("ledger_band", "bank_band").alias("tile"),
        ends.alias("side", "band"),
    )
    return banded.join(tiles, [*block, "side", "band"])


def _link_in_tiles(
    tiles: DataFrame, block: Sequence[str], min_score: int, needed: Needed
) -> DataFrame:
    def compare(ledger: pa.Table, bank: pa.Table) -> Iterator[pa.RecordBatch]:
        if not (len(ledger) and len(bank)):
            return
        reachable = np.searchsorted(
            -bank["reach"].to_numpy(), ledger["reach"].to_numpy(), "right"
        )
        left = ledger["text"].combine_chunks()
        right = bank["text"].combine_chunks()
        ledger = ledger.select([*block, *END_COLUMNS])
        bank = bank.select(END_COLUMNS)
        pairs = similar_in_tile(
            left, right, reachable, min_score, needed != "connecting"
        )
        for ones, others, scores in (
            unbeaten(pairs, len(left)) if needed == "unbeaten" else pairs
        ):
            columns = [*ledger.take(ones).columns, *bank.take(others).columns, scores]
            yield from pa.table(columns, [*block, *ENDS, "score"]).to_batches()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by([("reach", "descending")])
        ledger, bank = (
            tile.filter(pc.equal(tile["side"], side)) for side in (LEDGER, BANK)
        )
        yield from compare(ledger.filter(ledger["open"]), bank)
        yield from compare(
            ledger.filter(pc.invert(ledger["open"])), bank.filter(bank["open"])
        )

    keys = tiles.select(*block).schema.toNullable().toDDL()
    layout = ", ".join([keys, *(f"{end} long" for end in ENDS), "score int"])
    return for_python(tiles, [*block, "tile"]).applyInArrow(link, layout)


def _block_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that each block has of the book with ``smaller`` and with ``larger`` count."""
    sizes = [F.count_if(is_side(side)) for side in (LEDGER, BANK)]
    return rows.groupBy(*keys).agg(
        F.least(*sizes).alias("smaller"), F.greatest(*sizes).alias("larger")
    )


@dataclass(frozen=True)
class Blocks:
    """The groups of texts that agree in ``keys``. Their sizes choose the plan, never the result.

    Attributes:
        skewed: Whether a block has enough rows for it, or any key within it, to be hot.
        busy: Whether a block has enough rows to be crowded, should their texts differ.
        crowded: The keys of the crowded blocks, if there are any.
        banded: Whether one of them needs more than one tile.
    """

    keys: tuple[str, ...]
    skewed: bool
    busy: bool
    crowded: DataFrame | None = None
    banded: bool = False

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Blocks":
        """Count the rows of each block, once for all the steps that work within blocks."""
        limit = piece_rows(rows.sparkSession)
        largest = F.max("smaller"), F.max(F.col("smaller") + F.col("larger"))
        smaller, both = (
            _block_sizes(rows, keys).agg(*map(F.zeroifnull, largest)).first()
        )
        return cls(
            tuple(keys), skewed=both > limit, busy=smaller > CROWDED_SHARE * limit
        )

    def holding(self, texts: DataFrame) -> "Blocks":
        """These blocks, with those marked that their distinct ``texts`` make crowded."""
        if not self.busy:
            return self
        least = CROWDED_SHARE * piece_rows(texts.sparkSession)
        crowded = _block_sizes(texts, self.keys).where(F.col("smaller") > least)
        (largest,) = crowded.agg(F.max("larger")).first()
        if largest is None:
            return self
        crowded = checkpoint(crowded.select(*self.keys))
        return replace(self, crowded=crowded, banded=largest > _tile_rows(texts))

    def link(self, texts: DataFrame, min_score: int, needed: Needed) -> DataFrame:
        """The ledger and bank texts of one block that reach each other and read alike.

        ``texts`` has ``side``, ``text``, its ``character_profile`` as ``profile``, and the
        ``END_COLUMNS``, which the result gives for both ends together with the ``score``. Links
        between two texts that are not ``open`` are not needed.
        """
        if self.crowded is None:
            return _link_by_join(texts, self.keys, min_score, self.skewed)
        sparse, dense = (
            lookup(texts, self.crowded, self.keys, how, ["wording"])
            for how in ("anti", "semi")
        )
        dense = dense.select(*self.keys, "side", *END_COLUMNS, "text", "open")
        if self.banded:
            tiles = _in_tiles(dense, self.keys, min_score)
        else:
            tiles = dense.withColumn("tile", F.lit(0))
        by_join = _link_by_join(checkpoint(sparse), self.keys, min_score, self.skewed)
        return by_join.unionByName(_link_in_tiles(tiles, self.keys, min_score, needed))
