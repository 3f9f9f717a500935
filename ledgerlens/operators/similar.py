"""Exact similarity join of ledger and bank rows on description, within a time window."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, select_side
from ledgerlens.config import MatchSettings
from ledgerlens.functions.similarity import character_profile
from ledgerlens.functions.text import normalize_text
from ledgerlens.functions.times import TimeWindow
from ledgerlens.operators.groups import Groups, Running
from ledgerlens.operators.lanes import assign_time_buckets, is_within_window
from ledgerlens.operators.ordered import aggregate_as_of
from ledgerlens.operators.skew import lookup, tiled_join
from ledgerlens.operators.text_links import Blocks, LinkMode, find_fast_path_links
from ledgerlens.storage import checkpoint


def _deduplicate_texts(
    bucketed: DataFrame, block_keys: Sequence[str], skewed: bool
) -> DataFrame:
    """Assign text group IDs and keep the text only on each group's row with the largest reach."""
    groups = Groups.of(
        bucketed, ["side", *block_keys, "text"], skewed=skewed
    ).with_totals(
        wording=F.min("row_id"),
        delegate=F.max_by("row_id", F.struct("reach", "row_id")),
    )
    return (
        groups.rows()
        .withColumn("text", F.when(F.col("row_id") == F.col("delegate"), F.col("text")))
        .withColumn("profile", character_profile("text"))
    )


@dataclass(frozen=True)
class SimilarityLinks:
    """Links between ledger and bank rows that are close in time and have similar descriptions.

    Rows on one side that share a time bucket (see ``lanes``) and normalised text form a text group
    (``wording``). Only its representative (``delegate``), the row with the largest ``reach``, is
    compared with the other side: if any pair of rows from two groups is within the time window, so
    are their representatives. Even a very frequent description is therefore compared only once per
    time bucket. The comparison is implemented in ``text_links``.

    Attributes:
        block: Blocking key columns that matching rows must share, ending with ``lane``.
        carry: Input columns passed through to the results.
        source: The input, checkpointed to avoid recomputation.
        rows: Each comparable row, once per time bucket, with its ``wording`` and ``reach``.
        skewed: Whether any block is large enough to contain a hot key.
        links: Pairs of similar text groups, with their representatives and ``score``.
    """

    block: tuple[str, ...]
    carry: tuple[str, ...]
    source: DataFrame
    rows: DataFrame
    skewed: bool
    links: DataFrame | None = None
    needed: ClassVar[LinkMode] = "connecting"

    @classmethod
    def find(
        cls,
        books: DataFrame,
        settings: MatchSettings,
        by: Sequence[str] = (),
        carry: Sequence[str] = (),
        window: TimeWindow | None = None,
    ) -> Self:
        """Link similar rows within each ``by`` group. ``window`` overrides ``settings.window``."""
        block_keys = tuple(dict.fromkeys([*by, *settings.within, "lane"]))
        source = checkpoint(books.withColumn("text", normalize_text()))
        bucketed = assign_time_buckets(
            source.where("text != ''"), window or settings.window
        )
        columns = dict.fromkeys(
            ["side", "row_id", *block_keys, *carry, "reach", "text"]
        )
        blocks = Blocks.of(bucketed, block_keys)
        rows = checkpoint(
            _deduplicate_texts(bucketed.select(*columns), block_keys, blocks.skewed)
        )
        representatives = rows.where("row_id = delegate").withColumn(
            "open", F.lit(True)
        )
        members = rows.drop("delegate", "text", "profile")
        unlinked = cls(
            block_keys, tuple(carry), source.drop("text"), members, blocks.skewed
        )
        links = unlinked._link(
            representatives, blocks.holding(representatives), settings.min_score
        )
        return replace(unlinked, links=checkpoint(links))

    def _link(
        self, representatives: DataFrame, blocks: Blocks, min_score: int
    ) -> DataFrame:
        return blocks.link(representatives, min_score, self.needed)

    def matched(self) -> DataFrame:
        """Return ``side``, ``row_id`` and one ``partner_id`` per time bucket a row matches in."""
        endpoints = [
            F.struct(
                F.lit(side).alias("side"),
                F.col(f"{side}_wording").alias("wording"),
                F.col(f"{other_side}_delegate").alias("partner_id"),
                F.col(f"{other_side}_reach").alias("partner_reach"),
            )
            for side, other_side in ((LEDGER, BANK), (BANK, LEDGER))
        ]
        keys = [*self.block, "side", "wording"]
        max_reach_matches = (
            self.links.select(*self.block, F.inline(F.array(*endpoints)))
            .groupBy(*keys)
            .agg(
                F.max_by("partner_id", "partner_reach").alias("partner_id"),
                F.max("partner_reach").alias("partner_reach"),
            )
        )
        return (
            lookup(self.rows, max_reach_matches, keys, skewed=self.skewed)
            .where(F.col("reach") + F.col("partner_reach") >= 0)
            .select(*self.block, "side", "row_id", "partner_id")
        )

    def unmatched(self) -> DataFrame:
        """Return the input rows that have no match."""
        return self.source.join(
            self.matched(), [*self.block[:-1], "side", "row_id"], "anti"
        )

    def edges(self) -> DataFrame:
        """Return sparse ``(first, second)`` edges that preserve the connected components."""
        group_edges = self.links.select("ledger_delegate", "bank_delegate")
        row_edges = self.matched().select("row_id", "partner_id")
        return group_edges.union(row_edges).toDF("first", "second")


class AnyMatchLinks(SimilarityLinks):
    """``SimilarityLinks`` for ``matched`` and ``unmatched`` only, where one match is enough.

    In large blocks, a fast path resolves the easy matches first. The exact search then runs only
    for text groups that still have an unmatched row.
    """

    def _link(
        self, representatives: DataFrame, blocks: Blocks, min_score: int
    ) -> DataFrame:
        if not blocks.banded:
            return super()._link(representatives, blocks, min_score)
        fast_path_links = checkpoint(
            find_fast_path_links(representatives, self.block, min_score)
        )
        fast_path_matches = replace(self, links=fast_path_links).matched()
        group_keys = [*self.block, "side", "wording"]
        unresolved_groups = (
            self.rows.join(
                fast_path_matches, [*self.block[:-1], "side", "row_id"], "anti"
            )
            .select(*group_keys, F.lit(True).alias("open"))
            .distinct()
        )
        marked = (
            representatives.drop("open")
            .join(unresolved_groups, group_keys, "left")
            .fillna({"open": False})
        )
        return fast_path_links.unionByName(
            super()._link(checkpoint(marked), blocks, min_score)
        )


class AllPairsLinks(SimilarityLinks):
    """``SimilarityLinks`` that keeps every link, so all pairs and their scores can be derived."""

    needed = "every"

    def members(self, side: str) -> DataFrame:
        """Return ``rows`` for one side, with columns named ``<side>_<column>``."""
        return select_side(
            self.rows, side, self.block, "wording", "row_id", "reach", *self.carry
        )

    def links_by_row(self, side: str) -> DataFrame:
        """Join each row of ``side`` to every text group on the other side that holds a match."""
        other_side = BANK if side == LEDGER else LEDGER
        return tiled_join(
            self.members(side),
            self.links.drop(f"{side}_reach", "ledger_delegate", "bank_delegate"),
            [*self.block, f"{side}_wording"],
            [f"{side}_row_id"],
            [f"{other_side}_wording"],
            self.skewed,
        ).where(is_within_window())

    def _carried(self, side: str) -> list[str]:
        return [f"{side}_{column}" for column in self.carry]

    def pairs(self) -> DataFrame:
        """Return all pairs with both row IDs, ``score``, and the ``by`` and ``carry`` columns."""
        return (
            tiled_join(
                self.links_by_row(LEDGER).drop("bank_reach"),
                self.members(BANK),
                [*self.block, "bank_wording"],
                ["ledger_row_id"],
                ["bank_row_id"],
                self.skewed,
            )
            .where(is_within_window())
            .select(
                "ledger_row_id",
                "bank_row_id",
                *self.block[:-1],
                "score",
                *self._carried(LEDGER),
                *self._carried(BANK),
            )
        )


class BestMatchLinks(AllPairsLinks):
    """``AllPairsLinks`` pruned of links that cannot be the best match for any ledger row."""

    needed = "unbeaten"

    def best(self) -> DataFrame:
        """Return each matched ledger row's top-scoring bank row, breaking ties by lowest row ID."""
        keys = [*self.block, "ledger_wording"]
        candidate = F.struct(
            (-F.col("score")).alias("rank"), "bank_row_id", *self._carried(BANK)
        )
        candidates = self.links_by_row(BANK).select(
            *keys,
            (-F.col("bank_reach")).alias("position"),
            F.col("bank_row_id").alias("row_id"),
            candidate.alias("offer"),
        )
        ledger_rows = self.members(LEDGER).withColumnsRenamed(
            {"ledger_reach": "position", "ledger_row_id": "row_id"}
        )
        return (
            aggregate_as_of(
                ledger_rows,
                candidates,
                keys,
                self.skewed,
                best=Running.min(F.col("offer")),
            )
            .where(F.col("best").isNotNull())
            .groupBy(F.col("row_id").alias("ledger_row_id"), *self._carried(LEDGER))
            .agg(F.min("best").alias("best"))
            .select(
                "ledger_row_id",
                "best.bank_row_id",
                (-F.col("best.rank")).alias("score"),
                *self._carried(LEDGER),
                *(f"best.{column}" for column in self._carried(BANK)),
            )
        )
