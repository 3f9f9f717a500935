"""Validate approximate and ML results against exact answers or pairs matched by ID."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import islice, product
from string import ascii_lowercase

import pytest

from ledgerlens.operators import lookalikes, payees
from ledgerlens.operators.profiles import approx_amount_quantiles
from ledgerlens.queries import CATALOG, get_reference_sql
from tests import brute_force
from tests.compare import run_sql
from tests.rows import (
    timestamp_at,
    make_books,
    entry,
    read_stored_rows,
    values,
    write_tables,
)


def read_both_books(data_dir: str) -> tuple[list[dict], list[dict]]:
    return read_stored_rows(data_dir, "ledger_entries"), read_stored_rows(
        data_dir, "bank_entries"
    )


def group_by_account(rows: list[dict], column: str) -> dict[int | None, list]:
    """Group a column's non-null values by account. The None key holds all accounts' values."""
    grouped = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            grouped[row["account_id"]].append(row[column])
            grouped[None].append(row[column])
    return grouped


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_id_overlap_is_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ledger, bank = read_both_books(data_dir)
    ledger_ids = group_by_account(ledger, "txn_id")
    bank_ids = group_by_account(bank, "txn_id")
    estimates = values(CATALOG["approx_id_overlap"](spark, data_dir))
    accounts = sorted({row["account_id"] for row in ledger + bank})
    assert [account for account, *_ in estimates] == [None, *accounts]
    for account, *counts, overlap in estimates:
        ledger_set = set(ledger_ids[account])
        bank_set = set(bank_ids[account])
        union_size = len(ledger_set | bank_set)
        assert counts == pytest.approx(
            [len(ledger_set), len(bank_set), union_size], rel=0.02
        )
        assert abs(overlap - len(ledger_set & bank_set)) <= 0.03 * union_size


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_quantiles_are_input_amounts_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = {
        (side, account): sorted(amounts)
        for side, rows in zip(("ledger", "bank"), read_both_books(data_dir))
        for account, amounts in group_by_account(rows, "amount").items()
    }
    profiles = values(CATALOG["approx_amount_quantiles"](spark, data_dir))
    assert len(profiles) == len(groups)
    for side, account, n, min_amount, *quantiles, max_amount in profiles:
        amounts = groups[side, account]
        assert (n, min_amount, max_amount) == (len(amounts), amounts[0], amounts[-1])
        for probability, amount in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.001 * n - 1 <= probability * n <= max_rank + 0.001 * n + 1
            )


def test_quantiles_meet_rank_tolerance_when_group_exceeds_sketch_size(spark):
    size = 300_007
    amount_expr = f"cast(id * 7919 % {size} AS decimal(18,4)) AS amount"
    df = spark.range(0, size, 1, 5).selectExpr(
        "'ledger' AS side", "1L AS account_id", amount_expr
    )
    (profile,) = approx_amount_quantiles(df).where("account_id = 1").collect()
    for quantile, probability in (profile.p50, 0.5), (profile.p99, 0.99):
        assert abs(int(quantile) - probability * size) <= 0.001 * size


def test_quantiles_preserve_decimal_precision_of_large_amounts(spark):
    ledger = [entry(digit, amount=f"99999999999999.999{digit}") for digit in (7, 8, 9)]
    profile = approx_amount_quantiles(make_books(spark, ledger, []))
    assert (
        values(profile, "p50", "p99")
        == [(ledger[1]["amount"], ledger[2]["amount"])] * 2
    )


def assert_finds_fuzzy_matches(
    matches: list[tuple], ledger: list[dict], bank: list[dict]
) -> None:
    open_ledger = {
        row["row_id"]: row for row in brute_force.get_open_rows(ledger, bank)
    }
    open_bank = {row["row_id"]: row for row in brute_force.get_open_rows(bank, ledger)}
    for ledger_row_id, bank_row_id, score, days_apart in matches:
        ledger_row = open_ledger[ledger_row_id]
        bank_row = open_bank[bank_row_id]
        assert score == brute_force.score(ledger_row, bank_row) > 90
        has_dates = ledger_row["txn_ts"] and bank_row["txn_ts"]
        assert days_apart == (
            has_dates and (bank_row["txn_ts"].date() - ledger_row["txn_ts"].date()).days
        )

    scores = {ledger_row_id: score for ledger_row_id, _, score, _ in matches}
    assert len(scores) == len(matches)
    bank_texts = {
        brute_force.normal_form(row["description"]) for row in open_bank.values()
    } - {""}
    fuzzy_hits = []
    for row_id, row in open_ledger.items():
        if brute_force.normal_form(row["description"]) in bank_texts:
            assert scores[row_id] == 100
        elif any(
            brute_force.score(row, candidate) > 90 for candidate in open_bank.values()
        ):
            fuzzy_hits.append(row_id in scores)
    assert sum(fuzzy_hits) >= int(0.9 * len(fuzzy_hits))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_late_matches_have_no_false_positives_and_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matches = values(CATALOG["approx_late_matches"](spark, data_dir))
    assert_finds_fuzzy_matches(matches, *read_both_books(data_dir))


def test_late_matches_maintain_recall_with_evenly_spread_edits(spark):
    # Synthetic codes. The bank side drops every sixth letter, which leaves few segments intact.
    rng = random.Random(0)
    codes = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=36)) for _ in range(90)
    ]
    edited_codes = [
        "".join(c for i, c in enumerate(code) if i % 6 != 2) for code in codes
    ]
    ledger, bank = (
        [entry(row_id, description=text) for row_id, text in enumerate(texts)]
        for texts in (
            codes * 3 + ["Till takings"] * 900,
            [*edited_codes, "till taking"],
        )
    )
    matches = values(lookalikes.approx_late_matches(make_books(spark, ledger, bank)))
    assert_finds_fuzzy_matches(matches, ledger, bank)


def test_late_matches_search_large_bucket_exhaustively(spark):
    rng = random.Random(0)
    codes = ["".join(rng.choices("klmnopqrstuvwxyz", k=12)) for _ in range(700)]
    bank = [
        entry(row_id, description=f"acme {code}") for row_id, code in enumerate(codes)
    ]
    ledger = [{**row, "description": row["description"][:-1]} for row in bank]
    matches = lookalikes.approx_late_matches(make_books(spark, ledger, bank))
    assert values(matches, "ledger_row_id", "bank_row_id") == [
        (n, n) for n in range(700)
    ]


def test_late_matches_find_pair_sharing_only_a_frequent_payee(spark):
    # Synthetic codes. The last has an insertion in each segment, which leaves only "acme" intact.
    rng = random.Random(0)
    codes = ["".join(rng.choices("stuvwxyz", k=14)) for _ in range(40)] + [
        "bxdfghxijklxmnopq"
    ]
    bank = [
        entry(row_id, description=f"acme {code}") for row_id, code in enumerate(codes)
    ]
    ledger = [entry(0, description="acme bdfghijklmnopq")]
    matches = lookalikes.approx_late_matches(make_books(spark, ledger, bank))
    assert values(matches, "ledger_row_id", "bank_row_id", "score") == [(0, 40, 93)]


def test_late_matches_generate_few_candidates_for_unrelated_texts(spark):
    rng, size = random.Random(0), 3000

    def random_word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 9)))

    def make_texts():
        rows = [
            (n, f"{rng.randrange(10**5)} {random_word()} invoice {random_word()}", 0)
            for n in range(size)
        ]
        return spark.createDataFrame(rows, ["text_id", "text", "profile"])

    index = lookalikes.build_segment_index(make_texts(), 90)
    candidates = lookalikes.select_rare_segments(make_texts(), index, 90).join(
        index, "segment"
    )
    assert candidates.count() < 0.002 * size**2


def test_learned_ranking_rejects_unrelated_candidate_on_tiny_input(spark, tmp_path):
    ledger = [entry(1, None, 100, "Rent"), entry(2, None, 55, "Tax", account_id=2)]
    bank = [
        entry(8, None, 100, "RENT", timestamp_at(5)),
        entry(9, None, 3, "Fee", timestamp_at(40), account_id=2),
    ]
    data_dir = write_tables(tmp_path, ledger_entries=ledger, bank_entries=bank)
    proposals = CATALOG["learned_match_ranking"](spark, data_dir)
    assert values(proposals, "ledger_row_id", "bank_row_id") == [(1, 8), (2, None)]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_learned_proposals_are_valid_and_at_least_as_accurate_as_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    ledger, bank = read_both_books(data_dir)
    bank_by_account = defaultdict(list)
    for row in bank:
        bank_by_account[row["account_id"]].append(row)
    candidates = {
        row["row_id"]: [
            b
            for b in bank_by_account[row["account_id"]]
            if brute_force.is_within_window(row, b)
        ]
        for row in ledger
        if row["txn_ts"] and row["txn_ts"].year >= 2024
    }

    proposals = values(CATALOG["learned_match_ranking"](spark, data_dir))
    assert [row_id for row_id, *_ in proposals] == sorted(candidates)
    for row_id, bank_row_id, probability in proposals:
        assert (bank_row_id is None) == (probability is None)
        if bank_row_id is not None:
            assert (
                bank_row_id in [row["row_id"] for row in candidates[row_id]]
                and 0 <= probability <= 1
            )

    def predict_baseline(ledger_row: dict) -> dict:
        def sort_key(row: dict) -> tuple:
            amount_differs = (
                row["amount"] is None or row["amount"] != ledger_row["amount"]
            )
            return (
                amount_differs,
                abs(row["txn_ts"] - ledger_row["txn_ts"]),
                row["row_id"],
            )

        return min(candidates[ledger_row["row_id"]], key=sort_key)

    predictions = {row_id: bank_row_id for row_id, bank_row_id, _ in proposals}
    held_out = [
        (ledger_row, bank_row)
        for ledger_row, bank_row in brute_force.get_known_pairs(ledger, bank)
        if bank_row in candidates.get(ledger_row["row_id"], ())
    ]
    model_hits = sum(
        predictions[ledger_row["row_id"]] == bank_row["row_id"]
        for ledger_row, bank_row in held_out
    )
    assert model_hits >= sum(
        predict_baseline(ledger_row) is bank_row for ledger_row, bank_row in held_out
    )


def test_payee_groups_merge_description_variants_and_separate_distinct_payees(spark):
    names = [
        *(
            "Harlow Quinby",
            "Ostrand Velle",
            "Weißmann Kroll",
            "Pinefold Darrow",
            "Корвет Лазурь",
        ),
        *(
            "Ashgrove Tull",
            "Marlin Okoro",
            "Juniper Vance",
            "Harlow Desmet",
            "Tamsin Rudge",
        ),
    ]
    expected_payees = {}
    for i, name in enumerate(names):
        first, second = name.split()
        for text in (
            *(
                f"{name} {kind} {i}{n}"
                for kind in ("invoice", "Ltd rent")
                for n in range(4)
            ),
            f"TRF {name.upper()}, INVOICE #7",
            f"rent 12 {second}/{first}",
            f"{name[:2]}{name[3:]} invoice 9",
            f"invoice 5 {name[:-2]}",
            f"{name}: deposit for the autumn fair",
        ):
            expected_payees[text] = name.casefold()
    rows = [
        entry(row_id, description=text)
        for row_id, text in enumerate([*expected_payees, "***", None])
    ]
    groups = payees.payee_name_groups(make_books(spark, rows[::2], rows[1::2]))
    assert dict(values(groups, "description", "payee")) == expected_payees


@pytest.mark.parametrize("right_spellings", [1, 20])
def test_payee_groups_tolerate_typos_at_any_length_and_separate_similar_names(
    spark, right_spellings
):
    long_name = " ".join(f"{letter}ollowind" for letter in "bcdfghjklmnpqrs")
    expected = [
        [
            "Harlow Quinby",
            "Harlow Quimby",
            "Harlow Qiunby",
            "Harlow Quinnby",
            "HarlowQuinby",
        ],
        [
            "North Atlantic Marine Supply Company",
            "North Atlantic Marine Suply Company",
            "Marine Supply Company, North Atlantic",
            "Paid North Atlantic Marine Supply Company late",
        ],
        [long_name, long_name.replace("kollo", "kolo")],
        ["Tesko", "Tesko groceries", "Tsko"],
        *(["Martin"], ["Martinez Plumbing"], ["Studio 54", "STUDIO 54"], ["Studio 21"]),
        *(["Cat"], ["Car"]),
    ]
    texts = [
        text
        for canonical, *variants in expected
        for text in [canonical] * right_spellings + variants
    ]
    rows = [entry(row_id, description=text) for row_id, text in enumerate(texts)]
    groups = defaultdict(list)
    for row in payees.payee_name_groups(make_books(spark, rows, [])).collect():
        groups[row.payee].append(row.description)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_more_frequent_names_sharing_blocking_keys_do_not_mask_payee(spark):
    # Synthetic payees. "Akme" shares one blocking key with "Acme", and "Amex" has the same key.
    counts = {
        "Pacific Timber Supply": 20,
        "Pacific Timber Supply Seattle": 1,
        "Pacific Timber Holdings": 50,
        "Northern Timber Supply": 50,
        "Acme Alloys": 20,
        "Akme Alloys": 1,
        "Amex Alloys": 50,
    }
    texts = [text for text, count in counts.items() for _ in range(count)]
    rows = [entry(row_id, description=text) for row_id, text in enumerate(texts)]
    no_boilerplate = payees.PayeeSettings(boilerplate_share=1)
    groups = payees.payee_name_groups(make_books(spark, rows, []), no_boilerplate)
    assert dict(values(groups, "description", "payee")) == {
        **{text: text.lower() for text in counts},
        "Pacific Timber Supply Seattle": "pacific timber supply",
        "Akme Alloys": "acme alloys",
    }


@pytest.fixture
def looked_up(monkeypatch) -> list[int]:
    """Record the input row count of each lookup made during payee grouping."""
    counts, original_lookup = [], payees.lookup

    def lookup_spy(df, *args, **kwargs):
        counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(payees, "lookup", lookup_spy)
    return counts


def generate_long_descriptions() -> dict[str, str]:
    """Map descriptions to synthetic payees of 2 to 119 words; every tenth has a longer variant."""
    words = list(map("".join, product(ascii_lowercase, repeat=3)))
    unused_words = iter(random.Random(0).sample(words, len(words)))
    names = [" ".join(islice(unused_words, size)) for size in range(2, 120)]
    variants = {
        f"{next(unused_words)} {name} {next(unused_words)}": name
        for name in names[::10]
    }
    return {name: name for name in names} | variants


def test_payee_lookup_size_is_linear_in_description_length(spark, looked_up):
    expected_payees = generate_long_descriptions()
    texts = [*expected_payees, *expected_payees.values()]
    rows = [entry(row_id, description=text) for row_id, text in enumerate(texts)]
    groups = payees.payee_name_groups(make_books(spark, rows, []))
    assert dict(values(groups, "description", "payee")) == expected_payees
    assert max(looked_up) <= 2 * sum(map(len, expected_payees))


def test_finds_all_contained_names_when_prefixes_are_shared(spark):
    rng = random.Random(0)
    words = rng.choices(["ab", "é", "ю"], k=140)
    sizes = 1, 2, 3, 7, 8, 9, 31, 32, 33, 127, 128, 129
    ngrams = (words[start : start + size] for start in range(8) for size in sizes)
    counts = {" ".join(ngram): rng.randint(1, 3) for ngram in ngrams}
    names = spark.createDataFrame(list(counts.items()), "name string, rows long")
    names = names.selectExpr("*", "xxhash64(name) AS name_id").localCheckpoint()
    ids = dict(values(names, "name", "name_id"))
    expected = [
        (ids[name], ids[source])
        for name, source in product(counts, repeat=2)
        if source != name and " " in source and counts[source] >= counts[name]
        if f" {source} " in f" {name} "
    ]
    actual = values(payees._find_contained_sources(names), "name_id", "source_id")
    assert sorted(actual) == sorted(expected)


def test_rows_matched_by_id_mostly_share_a_payee(spark, medium_dir):
    payee_by_text = dict(
        values(CATALOG["payee_name_groups"](spark, medium_dir), "description", "payee")
    )
    pairs = [
        (
            payee_by_text[ledger_row["description"]],
            payee_by_text[bank_row["description"]],
        )
        for ledger_row, bank_row in brute_force.get_known_pairs(
            *read_both_books(medium_dir)
        )
        if ledger_row["description"] in payee_by_text
        and bank_row["description"] in payee_by_text
    ]
    unrelated_pairs = [
        (left, right) for (left, _), (_, right) in zip(pairs, pairs[100:])
    ]
    assert sum(left == right for left, right in pairs) > 0.9 * len(pairs)
    assert sum(left == right for left, right in unrelated_pairs) < 0.03 * len(
        unrelated_pairs
    )


def test_findings_by_payee_preserves_total_count_and_amount(spark, awkward_dir):
    checks = (
        "reconcile_accounts",
        "duplicate_findings",
        "zero_bank_amounts",
        "benford_findings",
    )
    findings = [
        row
        for check in checks
        for row in run_sql(get_reference_sql(check), awkward_dir).to_pylist()
    ]
    totals = CATALOG["findings_by_payee"](spark, awkward_dir).groupBy().sum()
    assert values(totals) == [
        (len(findings), sum(abs(row["amount"] or 0) for row in findings))
    ]
