"""Test matching by ID, date and description against hand-computed cases."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerlens import LENIENT, MatchSettings
from ledgerlens.functions import subsets
from ledgerlens.operators.assignment import fuzzy_one_to_one_assignment
from ledgerlens.operators.fuzzy import best_fuzzy_match, fuzzy_description_join
from ledgerlens.operators.id_matching import matched_count, reconcile_by_id
from ledgerlens.operators.lanes import find_date_window_pairs
from ledgerlens.operators.mistyped_ids import find_mistyped_id_pairs
from ledgerlens.operators.reconcile import reconcile_accounts
from ledgerlens.operators.similar import SimilarityLinks, AnyMatchLinks, AllPairsLinks
from ledgerlens.operators.skew import PIECE_ROWS
from ledgerlens.operators.split_payments import (
    match_batch_payments,
    match_split_payments,
)
from ledgerlens.operators.text_links import assign_bands, plan_tiles
from tests import brute_force
from tests.rows import (
    timestamp_at,
    make_books,
    entry,
    read_stored_rows,
    make_txn_id,
    values,
)


def test_shared_id_matches_many_to_many_regardless_of_other_columns(spark):
    ledger = [entry(row_id, make_txn_id(1), 10) for row_id in range(2)]
    bank = [
        entry(row_id, make_txn_id(1), -99, "Other", timestamp_at(900))
        for row_id in range(3)
    ]
    books = make_books(spark, ledger, bank)
    assert values(reconcile_by_id(books), "match_status") == [("both",)] * 6
    assert values(matched_count(books)) == [(1, 2, 3, 6, 6)]
    assert reconcile_accounts(books).isEmpty()


def test_null_ids_match_only_when_enabled(spark, tiny_pieces):
    ledger = [entry(row_id) for row_id in range(20)] + [entry(99, make_txn_id(1))]
    books = make_books(
        spark, ledger, [entry(row_id, description="Deposit") for row_id in range(3)]
    )

    def count_by_status(null_ids_match: bool) -> list[tuple]:
        return values(
            reconcile_by_id(books, null_ids_match).groupBy("match_status").count()
        )

    assert count_by_status(null_ids_match=False) == [
        ("left_only", 21),
        ("right_only", 3),
    ]
    assert count_by_status(null_ids_match=True) == [("both", 60), ("left_only", 1)]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (
            MatchSettings(),
            [(1, "Ledger Unmatched"), (2, "Ledger Only"), (3, "Ledger Only")],
        ),
        (
            LENIENT.matching,
            [(1, "Ledger Only"), (2, "Ledger Only"), (3, "Ledger Only")],
        ),
        (
            MatchSettings(fuzzy_scope="unmatched_id"),
            [
                (1, "Ledger Only"),
                (2, "Ledger Only"),
                (3, "Ledger Only"),
                (3, "Ledger Unmatched"),
            ],
        ),
    ],
)
def test_fuzzy_scope_determines_finding_type_of_unmatched_rows(
    spark, settings, expected
):
    ledger = [
        entry(1),
        entry(2, make_txn_id(2)),
        entry(3, make_txn_id(3), description="Refund"),
    ]
    findings = reconcile_accounts(
        make_books(spark, ledger, [entry(9, make_txn_id(9))]), settings
    )
    assert values(findings, "row_id", "finding_type") == [*expected, (9, "Bank Only")]


def test_blocking_columns_restrict_fuzzy_matching_but_not_id_matching(spark):
    ledger = [
        entry(1),
        entry(2, account_id=2),
        entry(3, make_txn_id(3), account_id=2),
        entry(4, amount=5),
    ]
    books = make_books(spark, ledger, [entry(8), entry(9, make_txn_id(3))])
    settings = MatchSettings(within=("account_id", "amount"))
    assert values(reconcile_accounts(books, settings), "row_id") == [(2,), (4,)]
    assert values(best_fuzzy_match(books, settings)) == [(1, 8, 100, 0)]


def test_rejects_invalid_match_settings():
    with pytest.raises(ValueError, match="not both"):
        MatchSettings(null_ids_match=True)
    with pytest.raises(ValueError, match="fuzzy_scope"):
        MatchSettings(fuzzy_scope="everything")


def test_date_window_is_asymmetric(spark):
    timestamps = [
        timestamp_at(48),
        timestamp_at(48, 1),
        timestamp_at(49),
        timestamp_at(-71),
        timestamp_at(-72, 1),
        timestamp_at(-72),
        None,
    ]
    bank = [entry(row_id, txn_ts=ts) for row_id, ts in enumerate(timestamps)]
    pairs = find_date_window_pairs(
        make_books(spark, [entry(0)], bank), MatchSettings().window, by=[]
    )
    assert values(pairs, "bank_row_id") == [(0,), (3,), (4,)]


@pytest.mark.parametrize("days", [0, 2, 5])
def test_each_pair_within_date_window_is_emitted_exactly_once(spark, days):
    timestamps = [
        timestamp_at(hours, micros)
        for hours in range(0, 600, 12)
        for micros in (-1, 0, 1)
    ]
    rows = [entry(row_id, txn_ts=ts) for row_id, ts in enumerate(timestamps)]
    pairs = find_date_window_pairs(
        make_books(spark, rows, rows), MatchSettings(window_days=days).window, []
    )
    assert values(pairs) == [
        (ledger_row["row_id"], bank_row["row_id"])
        for ledger_row in rows
        for bank_row in rows
        if brute_force.is_within_window(ledger_row, bank_row, days)
    ]


def test_best_match_ranks_by_score_then_row_id_and_allows_many_to_one(spark):
    ledger = [entry(1), entry(2, amount=70)]
    bank = [entry(3, description="sales"), entry(4, txn_ts=timestamp_at(47)), entry(5)]
    best_matches = best_fuzzy_match(make_books(spark, ledger, bank))
    assert values(best_matches) == [(1, 4, 100, 0), (2, 4, 100, -30)]


@pytest.mark.parametrize(
    "piece_rows", [10_000, 100, 3], ids=["by join", "both ways", "in tiles"]
)
def test_similarity_join_matches_brute_force(spark, awkward_dir, piece_rows):
    session = spark.newSession()
    session.conf.set(PIECE_ROWS, piece_rows)
    ledger, bank = (
        read_stored_rows(awkward_dir, f"{side}_entries") for side in ("ledger", "bank")
    )
    expected = sorted(
        (
            ledger_row["row_id"],
            bank_row["row_id"],
            brute_force.score(ledger_row, bank_row),
        )
        for ledger_row in ledger
        for bank_row in bank
        if brute_force.is_within_window(ledger_row, bank_row)
        and brute_force.score(ledger_row, bank_row) > 80
    )
    books = make_books(session, ledger, bank)
    assert values(fuzzy_description_join(books)) == expected
    for links_cls in SimilarityLinks, AnyMatchLinks:
        matched = values(
            links_cls.find(books, MatchSettings()).matched(), "side", "row_id"
        )
        assert set(matched) == {
            row_key for pair in expected for row_key in zip(("ledger", "bank"), pair)
        }


@pytest.mark.parametrize(("open_share", "compared_share"), [(1, 0.4), (0.1, 0.12)])
def test_tile_planning_prunes_most_band_pairs_in_large_block(
    spark, tiny_pieces, open_share, compared_share
):
    texts = spark.range(4000).selectExpr(
        "0 AS lane",
        "if(id % 2 = 0, 'ledger', 'bank') AS side",
        "id AS wording",
        "pmod(hash(id), 1000) * if(id % 2 = 0, -1, 1) AS reach",
        "repeat('x', 10 + pmod(hash(id, 1), 50)) AS text",
        f"pmod(hash(id, 2), 100) < {100 * open_share} AS open",
    )
    tiles = plan_tiles(assign_bands(texts, ["lane"]), ["lane"], 80).collect()
    assert (
        0
        < sum(tile.ledger_rows * tile.bank_rows for tile in tiles)
        < compared_share * 2000**2
    )


def test_duplicate_rows_are_compared_once(spark):
    duplicates = [entry(row_id) for row_id in range(300)]
    assert (
        AllPairsLinks.find(
            make_books(spark, duplicates, duplicates), MatchSettings()
        ).links.count()
        == 1
    )


@pytest.mark.parametrize(("copies", "skewed"), [(3, False), (4, True)])
def test_hot_key_detection_is_enabled_when_block_is_large_enough(
    spark, tiny_pieces, copies, skewed
):
    rows = [entry(row_id) for row_id in range(copies)]
    links = AllPairsLinks.find(make_books(spark, rows, rows), MatchSettings())
    assert links.skewed == skewed
    assert links.pairs().count() == copies**2


def greedy_matching(ledger: list[dict], bank: list[dict]) -> list[tuple]:
    candidates = sorted(
        (-brute_force.score(left, right), left["row_id"], right["row_id"])
        for left in ledger
        for right in bank
        if brute_force.is_within_window(left, right)
        and brute_force.score(left, right) > 80
    )
    matches, matched_bank_ids = {}, set()
    for neg_score, ledger_row_id, bank_row_id in candidates:
        if ledger_row_id not in matches and bank_row_id not in matched_bank_ids:
            matches[ledger_row_id] = (ledger_row_id, bank_row_id, -neg_score)
            matched_bank_ids.add(bank_row_id)
    return sorted(matches.values())


def test_assignment_resolves_long_chain_of_conflicts(spark):
    ledger = [entry(day, txn_ts=timestamp_at(24 * day)) for day in range(500)]
    bank = [entry(day, txn_ts=timestamp_at(24 * day + 30)) for day in range(500)]
    matches = fuzzy_one_to_one_assignment(make_books(spark, ledger, bank))
    assert values(matches) == [(day, day, 100) for day in range(500)]


@pytest.mark.parametrize(("ledger_rows", "bank_rows"), [(150, 110), (45, 450)])
def test_assignment_stays_greedy_when_component_is_too_large_for_one_task(
    spark, tiny_pieces, ledger_rows, bank_rows
):
    rng = random.Random(ledger_rows)
    descriptions = ["till takings", "till taking", "trf till takings"]
    ledger, bank = (
        [
            entry(
                row_id,
                None,
                1,
                rng.choice(descriptions),
                timestamp_at(rng.randrange(400)),
            )
            for row_id in range(size)
        ]
        for size in (ledger_rows, bank_rows)
    )
    matches = fuzzy_one_to_one_assignment(make_books(spark, ledger, bank))
    assert values(matches) == greedy_matching(ledger, bank)


def test_split_payments_prefer_fewest_then_earliest_parts(spark):
    amounts_by_account = {
        1: [10, 20, 70, 60, 40, 40],
        2: [25, 25, 25, 25, 25, 25],
        3: [20, 20, 20, 20, 20],
        4: [50, 50, 100],
        5: [110, -10, 0, None],
        6: [45, 30, 30, 40, 25],
        7: [4, 17, 31, 48, 16, 5, 47, 32],
    }
    ledger = [entry(account, account_id=account) for account in amounts_by_account]
    bank = [
        entry(
            10 * account + i, amount=amount, txn_ts=timestamp_at(i), account_id=account
        )
        for account, amounts in amounts_by_account.items()
        for i, amount in enumerate(amounts)
    ]
    splits = match_split_payments(make_books(spark, [*ledger, entry(8)], bank))
    expected = {
        1: [13, 14],
        2: [20, 21, 22, 23],
        6: [60, 61, 64],
        7: [73, 75, 76],
        8: [13, 14],
    }
    assert values(splits, "ledger_row_id", "bank_row_id", "pieces") == [
        (payment, part, len(parts))
        for payment, parts in expected.items()
        for part in parts
    ]


@pytest.mark.parametrize("searched", ["in tasks", "by joins"])
def test_split_payments_match_brute_force(spark, request, searched):
    if searched == "by joins":
        request.getfixturevalue("tiny_pieces")
    rng = random.Random(3)
    bank = [
        entry(hour, amount=rng.randrange(20, 36), txn_ts=timestamp_at(hour))
        for hour in range(36)
    ]
    ledger = [entry(amount, amount=amount) for amount in range(15, 145)]
    best_by_sum = {}
    for size in 1, 2, 3, 4:
        for parts in combinations(bank, size):
            best_by_sum.setdefault(sum(part["amount"] for part in parts), parts)
    splits = match_split_payments(make_books(spark, ledger, bank))
    assert values(splits, "ledger_row_id", "bank_row_id") == sorted(
        (amount, part["row_id"])
        for amount, parts in best_by_sum.items()
        for part in parts
        if len(parts) > 1
    )


def test_subset_search_is_independent_of_chunk_size(monkeypatch):
    monkeypatch.setattr(subsets, "COUPLES_AT_ONCE", 30)
    amounts = random.Random(0).choices(range(1, 60), k=14) + [7] * 6
    best_by_sum = {}
    for size in 2, 3, 4:
        for indices in combinations(range(len(amounts)), size):
            best_by_sum.setdefault(sum(amounts[i] for i in indices), list(indices))
    for target in range(240):
        assert subsets.find_earliest_subset(
            np.array(amounts), target
        ) == best_by_sum.get(target, [])


@pytest.mark.parametrize("quick_tries", [0, 6])
@pytest.mark.parametrize("unit", [1, 10**15])
def test_pruning_by_amount_bounds_keeps_valid_subsets(monkeypatch, quick_tries, unit):
    monkeypatch.setattr(subsets, "QUICK_TRIES", quick_tries)
    rng = random.Random(1)
    for count in range(16):
        amounts = [round(2 ** rng.uniform(0, 7)) for _ in range(count)]
        best_by_sum = {}
        for size in 2, 3, 4:
            for indices in combinations(range(count), size):
                best_by_sum.setdefault(sum(amounts[i] for i in indices), list(indices))
        scaled = np.array(amounts, np.int64) * unit
        for target in range(300):
            assert subsets.find_earliest_subset(
                scaled, target * unit
            ) == best_by_sum.get(target, [])


@pytest.mark.parametrize("piece_rows", [10_000, 1], ids=["in tasks", "by joins"])
def test_batch_payment_matches_small_subset_or_consecutive_rows(spark, piece_rows):
    session = spark.newSession()
    session.conf.set(PIECE_ROWS, piece_rows)
    invoices_by_account = {
        1: [10, 10, 20, 20, 20, 20, 20],
        2: [20, 20, 500, 20, 20, 20],
        3: [20, 20, 20, 20, 20, 80],
        4: [50, 50, 100, 1],
        5: [20] * 7,
    }
    ledger = [
        entry(
            10 * account - i,
            make_txn_id(account),
            amount,
            txn_ts=timestamp_at(i),
            account_id=account,
        )
        for account, amounts in invoices_by_account.items()
        for i, amount in enumerate(amounts)
    ]
    bank = [entry(account, account_id=account) for account in invoices_by_account]
    matched_row = entry(99, make_txn_id(99), 90)
    matches = match_batch_payments(
        make_books(session, [*ledger, matched_row], [*bank, matched_row])
    )
    expected = {1: [4, 5, 6, 7, 8], 3: [25, 26], 5: [44, 45, 46, 47, 48]}
    assert values(matches, "bank_row_id", "ledger_row_id", "pieces") == [
        (payment, part, len(parts))
        for payment, parts in expected.items()
        for part in parts
    ]


def test_mistyped_ids_are_classified_by_typo_type(spark):
    # Synthetic IDs with deliberate typos.
    typo_types = {
        "tx 123-456": "format",
        "TX123956": "changed",
        "TX124356": "swapped",
        "TX123465": "swapped",
        "TX23456": "dropped",
        "TX1234567": "dropped",
        "TX143256": None,
        "TX234561": None,
        "TX": None,
    }
    bank = [entry(row_id, txn_id) for row_id, txn_id in enumerate(typo_types)]
    pairs = find_mistyped_id_pairs(make_books(spark, [entry(0, "TX123456")], bank))
    assert dict(values(pairs, "bank_txn_id", "slip")) == {
        k: v for k, v in typo_types.items() if v
    }
