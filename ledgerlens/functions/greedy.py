"""The sequential step of greedy one-to-one matching, run on a bounded batch of rows."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc

MATCHES_SCHEMA = pa.schema(
    [("ledger_row_id", pa.int64()), ("bank_row_id", pa.int64()), ("score", pa.int32())]
)


class _TournamentTree:
    """A tournament tree for range-minimum queries over unmatched row IDs."""

    def __init__(self, row_ids: list[int]):
        self.size = len(row_ids)
        self.tree = [math.inf] * self.size + row_ids
        for node in range(self.size - 1, 0, -1):
            self.tree[node] = min(self.tree[2 * node], self.tree[2 * node + 1])
        self.leaves = defaultdict(list)
        for leaf, row_id in enumerate(row_ids, start=self.size):
            self.leaves[row_id].append(leaf)

    def lowest(self, start: int, stop: int) -> float:
        min_row_id = math.inf
        start = start + self.size
        stop = stop + self.size
        while start < stop:
            min_row_id = min(min_row_id, self.tree[start], self.tree[stop - 1])
            start, stop = (start + 1) // 2, stop // 2
        return min_row_id

    def take(self, row_id: int) -> None:
        for node in self.leaves[row_id]:
            self.tree[node] = math.inf
            while (node := node // 2) and self.tree[node] == row_id:
                self.tree[node] = min(self.tree[2 * node], self.tree[2 * node + 1])


def _to_tuples(table: pa.Table, *columns: str) -> list[tuple]:
    return list(zip(*(table[column].to_pylist() for column in columns)))


def award_seats(batch: pa.Table) -> pa.Table:
    """Greedily match each ledger row to its unmatched candidate bank row with the lowest ID.

    Bids (ledger side) are processed by descending score, then ascending row ID. See
    ``operators.assignment`` for how bids and seats (bank side) encode the candidate pairs.
    """
    bids = batch.filter(batch["is_bid"]).sort_by(
        [("score", "descending"), ("row_id", "ascending")]
    )
    bank_rows = batch.filter(pc.invert(batch["is_bid"])).sort_by(
        [("lane", "ascending"), ("wording", "ascending"), ("reach", "descending")]
    )
    sort_keys = [
        (*block, -reach)
        for *block, reach in _to_tuples(bank_rows, "lane", "wording", "reach")
    ]
    min_scores = dict(_to_tuples(bank_rows, "row_id", "score"))
    unmatched = _TournamentTree(bank_rows["row_id"].to_pylist())

    def find_min_unmatched_id(lane: int, text_id: int, upper_bound: int) -> float:
        start = bisect_left(sort_keys, (lane, text_id))
        return unmatched.lowest(
            start, bisect_right(sort_keys, (lane, text_id, upper_bound), start)
        )

    matches = {}
    sorted_bids = _to_tuples(bids, "score", "row_id", "lane", "wording", "reach")
    for (score, ledger_row_id), group in groupby(sorted_bids, lambda bid: bid[:2]):
        if ledger_row_id in matches:
            continue
        bank_row_id = min(find_min_unmatched_id(*bid[2:]) for bid in group)
        if score >= min_scores.get(bank_row_id, math.inf):
            unmatched.take(bank_row_id)
            matches[ledger_row_id] = dict(
                zip(MATCHES_SCHEMA.names, (ledger_row_id, bank_row_id, score))
            )
    return pa.Table.from_pylist(list(matches.values()), MATCHES_SCHEMA)
