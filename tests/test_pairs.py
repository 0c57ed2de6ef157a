"""Test pair counting, including tiling and pruning, against brute-force enumeration."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyfit.operators import associations, pair_search, pairs, transactions
from tests import awkward
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    measure_shuffle_rows,
)


def count_pairs_brute_force(baskets):
    return Counter(pair for items in baskets for pair in combinations(sorted(items), 2))


def expected_top_pairs(baskets, k):
    counts = count_pairs_brute_force(baskets)
    ranked = sorted(((n, a, b) for (a, b), n in counts.items()), reverse=True)
    return [(rank, a, b, n) for rank, (n, a, b) in enumerate(ranked[:k], start=1)]


def generate_random_baskets(n_items, skew, seed=0):
    rng = random.Random(seed)
    items = [str(n) for n in range(n_items)]
    weights = [(n + 1) ** -skew for n in range(n_items)]
    sizes = [*(rng.randrange(7) for _ in range(400)), 8, 9, 16, 17, 48, 49, 150]
    return [rng.choices(items, weights, k=size) for size in sizes]


def create_baskets_df(spark, baskets):
    return create_df(
        spark, [(items,) for items in [*baskets, None]], "items array<string>"
    )


def create_shop_baskets_df(spark, groups):
    rows = [
        (shop, items) for shop, baskets in groups.items() for items in [*baskets, None]
    ]
    return create_df(spark, rows, "shop string, items array<string>")


def expected_top_pairs_by_shop(groups, k):
    return [
        (shop, *row, row[-1] / count_pairs_brute_force(baskets).total())
        for shop, baskets in groups.items()
        for row in expected_top_pairs(baskets, k)
    ]


def test_transaction_counts_match_known_values(spark):
    lines = create_df(
        spark, enumerate(awkward.TRANSACTIONS), "line_id bigint, line string"
    )
    expected_audit = [("ok", 9, 0), ("blank", 2, 0), ("malformed", 2, 0)]
    assert_same_rows(transactions.audit_lines(lines), expected_audit)
    baskets = transactions.parse_transactions(lines)
    counts = {(a, b): n for a, b, n in pairs.count_pairs(baskets).collect()}
    assert (len(counts), sum(counts.values())) == (10, 13)
    assert counts["x", "x"] == counts["", "p"] == counts["10", "9"] == 1
    assert_same_rows(pair_search.top_pairs(baskets), [(1, "x", "y", 2)])


@pytest.mark.parametrize("tile_width", [1, 8, 1_000])
def test_tiles_cover_every_pair_once(spark, tile_width):
    baskets = generate_random_baskets(60, skew=1)
    df = create_df(spark, enumerate(baskets), "basket int, items array<string>")
    expected = [
        (basket_id, *pair, n)
        for basket_id, items in enumerate(baskets)
        for pair, n in count_pairs_brute_force([items]).items()
    ]
    assert_same_rows(pairs.pairs_per_basket(df, ["basket"], tile_width), expected)
    occurrences = pairs.pair_occurrences(df, ["basket"], tile_width)
    assert_same_rows(
        occurrences.groupBy("basket", "item_a", "item_b").sum("n"), expected
    )


def test_duplicate_items_are_counted_without_enumerating_pairs(spark):
    baskets = spark.range(2).selectExpr(
        "array_append(array_repeat('x', 200000), 'y') AS items"
    )
    assert_same_rows(
        pairs.count_pairs(baskets), [("x", "x", 39_999_800_000), ("x", "y", 400_000)]
    )


@pytest.mark.parametrize(
    ("n_items", "skew", "k"), [(3, 0, 20), (900, 1, 5), (900, 0, 20), (300, 1, 900)]
)
def test_pruning_preserves_top_pairs(spark, n_items, skew, k):
    baskets = generate_random_baskets(n_items, skew)
    assert_same_rows(
        pair_search.top_pairs(create_baskets_df(spark, baskets), k),
        expected_top_pairs(baskets, k),
    )


def test_finds_top_pair_of_infrequent_items(spark):
    popular = [
        [f"p{n}", f"p{(n + step) % 6_000}"] for n in range(6_000) for step in (1, 2)
    ]
    baskets = [*popular, ["a", "b"], ["a", "b"]]
    assert_same_rows(
        pair_search.top_pairs(create_baskets_df(spark, baskets)), [(1, "a", "b", 2)]
    )


def test_top_pairs_by_group_includes_globally_infrequent_items(spark, as_if_large):
    groups = {
        "usual": generate_random_baskets(900, skew=1) * 3,
        None: [["0", "1"], ["0", "2"], ["y", "z"]],
        "one pair": [["0", "1"]],
        "no pairs": [["solo"]],
    }
    rows = [(shop, items) for shop, baskets in groups.items() for items in baskets]
    df = create_df(spark, rows, "shop string, items array<string>")
    expected = [
        (shop, *row, row[-1] / count_pairs_brute_force(baskets).total())
        for shop, baskets in groups.items()
        for row in expected_top_pairs(baskets, 2)
    ]
    assert_same_rows(pair_search.top_pairs_by_group(df, ["shop"], 2), expected)


def test_top_pairs_by_group_prunes_pairs_before_shuffle(spark):
    rng = random.Random(2)
    items = [str(n) for n in range(500)]
    random_baskets = [rng.sample(items, size) for size in [*[30] * 200, 300]]
    groups = {
        "large": [*random_baskets, *[["a", "b", "c"]] * 60],
        None: [*random_baskets, *[["x", "y", "z"]] * 60],
        "small": [items[n : n + 2] for n in range(0, 500, 2)],
    }
    df = create_shop_baskets_df(spark, groups)
    result, n_shuffled = measure_shuffle_rows(
        spark, lambda: pair_search.top_pairs_by_group(df, ["shop"], 3).collect()
    )
    assert_same_rows(result, expected_top_pairs_by_shop(groups, 3))
    assert n_shuffled < len(count_pairs_brute_force(random_baskets)) / 4


@pytest.mark.parametrize("k", [1, 3])
def test_top_pairs_by_group_handles_edge_cases(spark, k):
    popular = [[f"p{a}", f"p{b}"] for a, b in combinations(range(30), 2)]
    groups = {
        None: [*popular, ["a", "b"], ["a", "b"]],
        "": [["", ""], ["", "a", ""], [], ["solo"]],
        "all tied": [*popular, ["y", "z"]],
        "repeated item": [*popular, ["rare", *["bulk"] * 60], ["x"] * 3],
        "leaders never meet": [[f"p{n % 30}", f"q{n}"] for n in range(90)],
        "one pair": [["a", "b"]],
        "no pairs": [["solo"], []],
    }
    result = pair_search.top_pairs_by_group(
        create_shop_baskets_df(spark, groups), ["shop"], k
    )
    assert_same_rows(result, expected_top_pairs_by_shop(groups, k))


@pytest.mark.parametrize("max_keys", [5, 50], ids=["leaders", "contenders"])
def test_skips_broadcast_when_item_keys_exceed_limit(spark, monkeypatch, max_keys):
    monkeypatch.setattr(pair_search, "_MAX_ITEM_KEYS", max_keys)
    groups = {"even": [[f"a{n}", f"b{n}"] for n in range(100)]}
    result = pair_search.top_pairs_by_group(
        create_shop_baskets_df(spark, groups), ["shop"], 3
    )
    assert "LeftSemi" not in get_physical_plan(result)
    assert_same_rows(result, expected_top_pairs_by_shop(groups, 3))


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(4)
    baskets = [rng.sample("abcdefghi", rng.randrange(8)) for _ in range(97)] + [
        list("abcdef")
    ] * 3
    subsets = (
        s
        for items in baskets
        for k in range(1, 8)
        for s in combinations(sorted(items), k)
    )
    expected = [
        (list(items), n, n / 100) for items, n in Counter(subsets).items() if n >= 7
    ]
    assert max(len(items) for items, *_ in expected) >= 5
    df = create_df(spark, zip(baskets), "items array<string>")
    assert_same_rows(associations.frequent_itemsets(df, min_support=0.07), expected)


def test_baskets_without_pairs_have_no_top_pair(spark):
    assert (
        pair_search.top_pairs(create_baskets_df(spark, [["solo"], [""], []])).collect()
        == []
    )


@pytest.mark.parametrize(("n_items", "skew"), [(40, 1), (900, 0)])
def test_large_baskets_in_long_format_are_tiled(spark, as_if_large, n_items, skew):
    baskets = generate_random_baskets(n_items, skew)
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in [*items, None]
    ]
    df = create_df(spark, rows, "order int, part string")
    result = pair_search.top_pairs_of_rows(df, "order", "part", k=30, tile_width=8)
    assert_same_rows(result, expected_top_pairs(baskets, 30))


def test_frequent_pairs_include_rare_item_paired_with_repeated_item(spark):
    baskets = [*generate_random_baskets(500, skew=1), ["rare"] + ["bulk"] * 90]
    counts = count_pairs_brute_force(baskets)
    total = sum(counts.values())
    expected = [(*pair, n, total) for pair, n in counts.items() if n * 250 >= total]
    assert ("bulk", "rare", 90, total) in expected
    assert_same_rows(
        pair_search.frequent_pairs(create_baskets_df(spark, baskets), 0.004), expected
    )
