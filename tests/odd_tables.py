"""Small input tables that cover edge cases. All data is synthetic."""

import math
import random

HOT_USER_ID = 2**63 - 1
HOT_MERCHANT_ID = -7

_USER_IDS = [-(2**63), -1, 0, *range(1, 38), HOT_USER_ID]
_MERCHANT_IDS = [HOT_MERCHANT_ID, *range(6)]
_EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    499,
    500,
    599,
    631,
    700,
    701,
    899,
    1042,
    1200,
    20311111,
]


def _generate_actions(
    rng: random.Random, count: int, timestamps: list[int | None]
) -> list[tuple]:
    """Generate actions with many duplicates; the hot user and merchant each get about a third."""
    rows = []
    while len(rows) < count:
        row = (
            HOT_USER_ID if rng.random() < 1 / 3 else rng.choice(_USER_IDS),
            rng.choice([None, 0, 2**40, *range(1, 30)]),
            rng.choice([None, 0, *range(1, 6)]),
            HOT_MERCHANT_ID if rng.random() < 1 / 3 else rng.choice(_MERCHANT_IDS),
            rng.choice([None, 0, -3, 1, 2, 3]),
            rng.choice(timestamps),
            rng.choice([0, 0, 0, 0, 1, 2, 2, 3, -1, 9]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rows


def _generate_logs(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    timestamps = _EDGE_CASE_TIMESTAMPS + [
        month * 100 + day for month in range(5, 11) for day in (1, 12, 13, 27, 28)
    ]
    timestamps += [1104, 1105, 1110, 1111, 1111]
    user_log = _generate_actions(rng, 900, timestamps) + [
        (100, None, None, 1, None, 1111, 0),
        (101, 1, 1, 1, 1, None, 2),
        (102, 1, 1, 2, 1, 530, 2),
        (103, 1, 1, 2, 1, 531, 2),
        (103, 2, 1, 2, 1, 531, 2),
        (104, 1, 1, 9, 0, 1013, 3),
    ]
    late_log = [
        (*row, rng.choice([-1, 0, 3]))
        for row in _generate_actions(rng, 60, [*timestamps, 1114])
    ]
    late_log += [
        (200, 5, 5, 50, 5, 1114, 2, 3),
        (102, 1, 1, 2, 1, 530, 2, 0),
        (1, 1, 1, 1, 1, 0, 0, 9),
    ]
    return user_log, late_log


def _generate_pairs(rng: random.Random, count: int, target_values: list) -> list[tuple]:
    user_ids = [*_USER_IDS, 100, 101, 102, 103, 104, 999]
    merchant_ids = [*_MERCHANT_IDS, 9, 77]
    rows = [
        (rng.choice(user_ids), rng.choice(merchant_ids), rng.choice(target_values))
        for _ in range(count)
    ]
    return rows + rows[:8]


# Synthetic, deliberately malformed CSV lines, keyed by feed and file name.
_RAW_CSV_FILES = {
    ("user_log", "log_a.csv"): [
        "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type",
        "1,2,3,4,5,0508,0",
        "1,2,3,4,5,0508,0",
        " 1 ,2.00, ,-4,,,2\r",
        "999999999999999999,2,3,4,5,999999999,0",
        "9999999999999999999,2,3,4,5,508,0",
        "1,2,3,4,5,1234567890,0",
        "1,2.5,3,4,5,508,0",
        "1,2.,3,4,5,508,0",
        "+1,2,3,4,5,508,0",
        "1,\t2,3,4,5,508,0",
        "１,2,3,4,5,508,0",
        "1,2,3,4,5,508,0 ",
        ",2,3,4,5,508,0",
        ",x,3,4,5,508,0",
        "1,2,3,4,5,508,",
        "1,2,3,4,5,508,0,",
        "1,2,3",
        "",
        " \r",
        "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type",
        "1,2,3,4,5,508,0" * 800,
    ],
    ("user_log", "log_b.csv"): [
        "merchant_id, note ,action_type,time_stamp,brand_id,seller_id,cat_id,item_id,"
        "user_id,user_id\r",
        "junk,grüße,1,1111,5,44,3,2,1,junk\r",
    ],
    ("user_log", "log_c.csv"): [
        "user_id,item_id,cat_id,merchant_id,brand_id,time_stamp,action_type"
    ],
    ("user_log", "log_d.csv"): [
        "User_Id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type",
        "",
    ],
    ("user_info", "info_b.csv"): [
        "user_id,age_range,gender",
        "1,3,0",
        "4,8.0,1",
        "5,x,1",
        "5,-2,7",
    ],
    ("user_info", "info_B.csv"): [
        "gender,user_id,age_range",
        ",1,",
        "1,1,4",
        "0,2,7",
        "1,,3",
    ],
    ("train", "train_a.csv"): [
        "label,user_id,merchant_id",
        *(
            f"{label},1,2"
            for label in ("1", "1.7", "-0.5", "+3", "-2.9", "yes", "NaN", "", "1e3")
        ),
        *(f"{label},1,2" for label in (".5", "1.", "1234567890")),
        "1,,2",
    ],
    ("train", "train_b.csv"): ["user_id,seller_id,label", "1,2,1"],
    ("test", "test_a.csv"): [
        "user_id,merchant_id,prob,label",
        "1,2,junk,1",
        "1,2,,",
        "1,2",
    ],
    ("coupons", "other.csv"): ["user_id,merchant_id", "1,2"],
}


def _build_csv_lines() -> list[tuple]:
    lines = [
        (file_name, line_no, feed, text)
        for (feed, file_name), raw_lines in _RAW_CSV_FILES.items()
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    return [*lines, ("headless.csv", 2, "test", "1,2")]


def _generate_past_scores(rng: random.Random) -> list[tuple]:
    def generate_run(run_id: int, count: int, labels: list, score_fn) -> list[tuple]:
        return [
            (
                run_id,
                rng.randrange(30),
                rng.randrange(4),
                rng.randint(1, 5),
                rng.choice(labels),
                score_fn(),
            )
            for _ in range(count)
        ]

    mixed_labels = [0, 0, 0, 1, 1, None, 2]
    return [
        *generate_run(1, 300, mixed_labels, rng.random),
        *generate_run(
            2,
            200,
            mixed_labels,
            lambda: rng.choice([0.0, -0.0, 0.15, 0.35, 0.5, 0.55, 1.0, None, math.nan]),
        ),
        *generate_run(3, 20, [0], lambda: rng.random() / 2),
        *generate_run(4, 20, [1], lambda: 0.9),
        *generate_run(5, 5, mixed_labels, lambda: math.nan),
        *generate_run(77, 300, mixed_labels, lambda: 0.25 + rng.random() * 1e-12),
    ]


def _generate_past_importances(rng: random.Random) -> list[tuple]:
    feature_names = [
        "a",
        "A",
        "a ",
        "é",
        "\U0001f600",
        "～",
        *(f"f{i}" for i in range(35)),
    ]
    rows = [
        (1, name, fold, rng.randrange(4))
        for name in feature_names
        for fold in (1, 2, 3)
        if rng.random() < 0.9
    ]
    for run_id, split_counts in {
        2: (60, 30, 8, 2, 0),
        3: (995, 5, 0),
        4: (0, 0),
        5: (33, 66, 1),
    }.items():
        rows += [(run_id, f"f{i}", 1, count) for i, count in enumerate(split_counts)]
    return rows


def build() -> dict[str, list[tuple]]:
    """Return the rows of every input table in random order, keyed by table name."""
    rng = random.Random(7)
    user_log, late_log = _generate_logs(rng)
    ages = [None, -1, 0, 1, 3, 6, 7, 8, 500]
    genders = [None, 0, 1, 2, 9]
    strategies = ["smote", "none", "scale_pos_weight", "random_undersample"]
    tables = {
        "user_log": user_log,
        "late_log": late_log,
        "user_info": [
            (3 * line, rng.choice(_USER_IDS), rng.choice(ages), rng.choice(genders))
            for line in range(70)
        ],
        "train_pairs": _generate_pairs(rng, 200, [0, 0, 0, 0, 1, 1, None, 2])
        + [(102, 2, 1), (103, 2, 1)],
        "test_pairs": _generate_pairs(rng, 60, [None, 0.0, 0.5, math.nan])
        + [(103, 2, None)],
        "csv_lines": _build_csv_lines(),
        "past_runs": [
            (
                run_id,
                *(rng.random() < 0.5 for _ in range(13)),
                strategies[run_id % 4],
                "GridSearch",
            )
            for run_id in range(1, 7)
        ],
        "past_scores": _generate_past_scores(rng),
        "past_importances": _generate_past_importances(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
