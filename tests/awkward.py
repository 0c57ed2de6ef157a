"""Small input tables with edge cases and skewed keys.

All rows, including the malformed ones, are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from itertools import product
from math import inf, nan

LARGE_ID_OFFSET = 10_000_000_000

TEXT = [
    "John's café, über-fast h2o;",
    "garçons SUM_a 42",
    "",
    None,
    "Many many Users",
    "Many many Users",
    " \t\u2003\x1c\x85\xa0",
    "\u200b",
    "mar\u212aet \u0130sland \u017fun",
    "ends with a return\r",
    "a return\rinside",
    "cafe\u0301s 漢字 😀 go",
    "s" * 700,
]

TRANSACTIONS = [
    "t1\ta b c",
    "t2\tb a",
    "t3\tc b",
    "t4\tx x y",
    "t5\tp  q",
    "t6\tsolo",
    "t7\t",
    "",
    "  \t ",
    "no tab",
    "t8\ta\tb",
    "\t9 10",
    "t9\t m n ",
]

EDGE_CASE_TRANSACTIONS = [
    None,
    "\t\t\u3000",
    "t1\ta b\t",
    " t10 \t\u2003007 7 A a\x1f\r",
    't11\t"q" back\\slash [x] \uff5e 😀 é e\u0301',
    "t12\ta\xa0b a\u2028b \x01",
    "t13\tz   z z z",
]

COUNTS = [
    '"a"\t1',
    '"a"\t1',
    '"\\u0061"\t007',
    '"A"\t999999999999999',
    '""\t2',
    '" a "\t0',
    '"tab\\there"\t3',
    '"say \\"hi\\""\t4',
    '"slash\\/and\\\\"\t5',
    '"\\ud83e\\udded"\t6',
    '"🧭"\t7',
    '"' + "long\\n" * 5_000 + '"\t8',
]

MALFORMED_COUNTS = [
    '"a"\t1234567890123456',
    '"a"\t-1',
    '"a"\t1.5',
    '"a"\t٣',
    '"a"\t1\n',
    '"a"\t1\t1',
    '"a"\t',
    '"a" 1',
    ' "a"\t1',
    "a\t1",
    "'a'\t1",
    '["a"]\t1',
    '"a","b"\t1',
    '"a\\"\t1',
    '"\\qa"\t1',
    '"\\u12"\t1',
    '"\\ud83e"\t1',
    '"raw\x01"\t1',
    '"cut',
    " ",
]


def make_tables():
    """Return the rows of each input table as tuples in schema column order."""
    rng = random.Random(7)
    return {
        "text_lines": _make_text_lines(rng),
        "basket_lines": _make_basket_lines(rng),
        "count_lines": _make_count_lines(rng),
        "line_runs": _make_line_runs(),
        "line_examples": _make_line_examples(rng),
        "stored_models": _make_stored_models(),
        "ring_examples": _make_ring_examples(rng),
        "wide_examples": _make_wide_examples(rng),
        "tosses": _make_tosses(rng),
        "bag_draws": _make_bag_draws(rng),
        "target_vectors": list(enumerate(_make_label_lists(rng, 60), start=-3)),
        "hypotheses": _make_hypotheses(rng),
        "documents": [
            (n, text, rng.choice(["en", "EN", None])) for n, text in enumerate(TEXT * 2)
        ],
        "embeddings": _make_embeddings(rng),
        "lineitem": _make_order_lines(rng),
    }


def _random_timestamp(rng):
    offset = timedelta(
        hours=rng.randrange(60), microseconds=rng.choice([0, -1, 12_345])
    )
    return None if rng.random() < 0.1 else datetime(2025, 3, 8, 12) + offset


def _random_coordinate(rng):
    return rng.randrange(-1024, 1025) / 1024


def _assign_random_ids(rng, rows):
    """Prepend sparse random IDs, some negative, that are independent of row order."""
    return [
        (n * 7_919, *row)
        for n, row in zip(rng.sample(range(-900, 9_000), len(rows)), rows)
    ]


def _make_text_lines(rng):
    vocabulary = [
        "".join(letters) for letters in product("acbSmU", "aeiouxyz", "dlmnrstk")
    ]
    random_lines = [
        " ".join(rng.choices(vocabulary[:40], k=rng.randrange(9))) for _ in range(80)
    ]
    filenames = ["big.txt"] * 6 + [
        "Notés 1.txt",
        "a+b%20c%25.txt",
        "_hidden",
        "dir/x=1",
        "",
        "007",
    ]
    lines = [*TEXT, *random_lines, " ".join(vocabulary * 2)]
    rows = [
        (LARGE_ID_OFFSET + n, rng.choice(filenames), _random_timestamp(rng), line)
        for n, line in enumerate(lines)
    ]
    bom_rows = [(3, "lone mark", None, "\ufeff"), (4, "marked", None, "\ufeffabc")]
    return [
        *rows,
        *bom_rows,
        (1, "only null", None, None),
        (2, "only blank", None, " "),
    ]


def _make_basket_lines(rng):
    baskets = [
        " ".join(rng.choices("a a a b b c d e 10 9".split(), k=5)) for _ in range(90)
    ]
    large_basket = " ".join(str(i % 300) for i in range(330))
    lines = [
        *TRANSACTIONS,
        *EDGE_CASE_TRANSACTIONS,
        *(f"t\t{items}" for items in [*baskets, large_basket]),
    ]
    shops = ["big", "big", "big", "Big", "", None]
    rows = [
        (LARGE_ID_OFFSET + n, rng.choice(shops), _random_timestamp(rng), line)
        for n, line in enumerate(lines)
    ]
    rows += [
        (1, "no pairs", _random_timestamp(rng), "t\tsolo"),
        (2, "no baskets", None, "broken"),
    ]
    rows += rng.sample(rows, 25) + [rows[3]] * 70
    return rng.sample(rows, len(rows))


def _make_count_lines(rng):
    lines = [*COUNTS * 6, *MALFORMED_COUNTS, None, ""]
    folders = ["2025-03-03_1"] * 4 + [
        "2025-03-04_2",
        "2025-03-04_é",
        "Z",
        "😀",
        "\uff5e",
        "",
    ]
    rows = [(rng.choice(folders), f"part-{rng.randrange(2)}", line) for line in lines]
    return _assign_random_ids(rng, [*rows, ("all damaged", "part-0", "oops")])


def _make_line_runs():
    return [
        (1, None, -0.5, -0.25, 0.5, 0.75),
        (2, 10, 0.0, 0.0, 1.0, 1.0),
        (3, 10, 0.5, 0.5, 0.5, 0.5),
        (4, 100, nan, 0.0, 1.0, 1.0),
        (5, 100, None, 0.0, 1.0, 1.0),
        (6, 10, 0.0, 0.0, 1.0, 1.0),
        (7, 10, 0.0, inf, 1.0, 1.0),
        (8, 1, 0.5, -1.0, 0.25, 1.0),
        (99, 10, 0.0, 0.0, 1.0, 0.5),
    ]


def _make_dirty_points(run_id):
    return [
        (run_id, None, 0.5, 0.25, 1.0),
        (run_id, "TRAIN", 0.5, 0.25, -1.0),
        (run_id, "train", None, 0.25, 1.0),
        (run_id, "train", nan, 0.25, 1.0),
        (run_id, "test", 0.5, -inf, -1.0),
        (run_id, "train", 0.5, 0.25, None),
        (run_id, "test", 0.5, 0.25, nan),
        (run_id, "train", 0.5, 0.25, 0.0),
    ]


def _make_line_examples(rng):
    def generate_points(run_id, n_train, n_test, noise=0.0, x2_fn=None):
        for phase in ["train"] * n_train + ["test"] * n_test:
            x1 = _random_coordinate(rng)
            x2 = x2_fn(x1) if x2_fn else _random_coordinate(rng)
            y = 1.0 if (0.25 + x1 - x2 > 0) != (rng.random() < noise) else -1.0
            yield run_id, phase, x1, x2, y

    rows = [
        *generate_points(1, 150, 120),
        *generate_points(2, 30, 20, noise=0.2),
        *generate_points(3, 1, 5),
        *generate_points(4, 2, 0),
        *generate_points(5, 0, 12),
        *generate_points(6, 12, 9, noise=0.4, x2_fn=lambda x1: x1),
        *generate_points(7, 12, 9, x2_fn=lambda x1: 0.3),
        *generate_points(-9, 25, 10),
        (8, "train", 0.5, 0.5, 1.0),
        (8, "train", 0.5, 0.5, -1.0),
        (1, "train", 3.5, -2.75, 1.0),
        *_make_dirty_points(1),
        *_make_dirty_points(10),
    ]
    return _assign_random_ids(rng, [(*row, _random_timestamp(rng)) for row in rows])


def _make_stored_models():
    invalid_weights = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [None, 1.0, 1.0],
        [1.0, nan, 1.0],
        [1.0, 1.0, inf],
    ]
    models = [
        (1, [0.25, 1.0, -1.0]),
        (1, [0.25, 1.0, -1.0]),
        (1, [0.0, 0.0, 0.0]),
        (1, [0.5, 0.75, -1.25]),
        (2, [0.0, -1.0, 1.0]),
        (2, [0.0, 1.0, -1.0]),
        (3, [0.0, 0.0, 0.0]),
        (4, [1.0, 0.5, 0.5]),
        (5, [1.0, 0.0, 0.0]),
        (6, [0.0, 1.0, -1.0]),
        (8, [-0.5, 2.0, 1.0]),
        (-9, [-8.0, -30.0, 40.0]),
        (77, [1.0, 1.0, 1.0]),
        (77, [2.0, 1.0, 1.0]),
        *((run_id, weights) for run_id in (1, 7) for weights in invalid_weights),
    ]
    return [(LARGE_ID_OFFSET + n, *model) for n, model in enumerate(models)]


def _make_ring_examples(rng):
    rows = _make_dirty_points(1)
    sizes = [(520, 80), (60, 30), (20, 0), (0, 9), (1, 4), (4, 4), (10, 11), (19, 7)]
    for run_id, (n_train, n_test) in enumerate(sizes, start=1):
        for phase in ["train"] * n_train + ["test"] * n_test:
            x1 = _random_coordinate(rng)
            x2 = _random_coordinate(rng)
            is_positive = (x1 * x1 + x2 * x2 > 0.6) != (rng.random() < 0.1)
            rows.append((run_id, phase, x1, x2, 1.0 if is_positive else -1.0))
    return _assign_random_ids(rng, rows + rows[-12:])


def _make_wide_examples(rng):
    true_weights = [_random_coordinate(rng) for _ in range(16)]
    rows = []
    for _ in range(400):
        base_features = [_random_coordinate(rng) for _ in range(12)]
        flag = float(rng.random() < 0.3)
        features = [
            *base_features,
            base_features[2],
            base_features[0] + base_features[1],
            flag,
            1 - flag,
        ]
        y = 1.0 if sum(w * x for w, x in zip(true_weights, features)) > 0.1 else -1.0
        rows.append((rng.choice(["train", "train", "test", None]), features, y))
    valid_vector = rows[0][1]
    invalid_vectors = [
        None,
        [],
        valid_vector[1:],
        valid_vector * 3,
        *([value, *valid_vector[1:]] for value in (None, nan, -inf)),
    ]
    rows += [("train", features, 1.0) for features in invalid_vectors]
    return _assign_random_ids(
        rng, [*rows, ("train", valid_vector, None), ("train", valid_vector, 0.0)]
    )


def _make_tosses(rng):
    outcomes = [(1, coin, rng.random() < 0.5) for coin in range(40) for _ in range(10)]
    heads_and_tosses = {
        (2, 5): (1, 2),
        (2, 3): (5, 10),
        (2, 9): (11, 20),
        (3, 1): (0, 30),
        (3, -1): (30, 30),
        (4, 7): (3, 11),
        (5, 2): (1, 4),
        (5, 1): (6, 16),
    }
    for (series, coin), (n_heads, n_tosses) in heads_and_tosses.items():
        outcomes += [(series, coin, toss < n_heads) for toss in range(n_tosses)]
    outcomes += [(2, 0, None), (2, 3, None), (6, 1, None)]
    rows = _assign_random_ids(
        rng, [(*outcome, _random_timestamp(rng)) for outcome in outcomes]
    )
    rows += rng.sample(rows, 40) + [rows[0]] * 280
    return rng.sample(rows, len(rows))


def _make_bag_draws(rng):
    outcomes = [True, True, False, None]
    rows = [
        (rng.choice([1, 1, 2, None]), *rng.choices(outcomes, k=2)) for _ in range(90)
    ]
    rows += [(3, False, True), (4, True, True), (5, None, True), (6, True, None)]
    return _assign_random_ids(
        rng, [*rows, *((7, draw > 0, False) for draw in range(200))]
    )


def _make_label_lists(rng, n_regular):
    def random_labels(length, values=(0, 1)):
        return rng.choices(values, k=length)

    dirty_labels = [
        random_labels(length, (0, 1, None, -1, 2, 2**31 - 1))
        for length in (4, 4, 4, 32, 70, 70)
    ]
    return [
        None,
        [],
        [None] * 4,
        [1] * 32,
        random_labels(70),
        *dirty_labels,
        *(random_labels(4) for _ in range(n_regular)),
    ]


def _make_hypotheses(rng):
    hypotheses = [
        (f"h{n}", labels) for n, labels in enumerate(_make_label_lists(rng, 2))
    ]
    return [*hypotheses, ("same", [1, 0, 1, 1]), ("Same", [1, 0, 1, 1]), ("", [1] * 7)]


def _make_embeddings(rng):
    rows = [
        ([_random_coordinate(rng) for _ in range(64)], rng.choice([0, 0, 1, -5]))
        for _ in range(40)
    ]
    valid_vector = rows[0][0]
    invalid_vectors = [
        None,
        valid_vector[1:],
        [None, *valid_vector[1:]],
        [nan, *valid_vector[1:]],
    ]
    return _assign_random_ids(
        rng,
        [
            *rows,
            *rows[:3],
            (valid_vector, None),
            *((vector, 9) for vector in invalid_vectors),
        ],
    )


def _make_order_lines(rng):
    regular_rows = [
        (rng.randrange(150), rng.choice([*range(5, 15), None])) for _ in range(700)
    ]
    return regular_rows + [(-1, rng.randrange(320)) for _ in range(700)]
