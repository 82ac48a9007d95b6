"""Small synthetic test tables in which nearly every row is an edge case."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from cratebook.schema import METRICS, NUMERIC_FIELDS, SOUND_FEATURES, TABLES

TITLES = [
    *("Rain", "RAIN", "Ráin", "Rain ", "Дождь", "дождь", "アメ", "🌙" * 255, "t" * 256),
    *('Say "hi"', "Two\nlines", "One, two", "back\\slash", " ", "none", "NA", "", None),
    *(f"Song {number}" for number in range(14)),
]
NAMES = [
    *(
        "Zoé",
        "zoe",
        "ZOE",
        "Zoe\u0301",
        "Zoey",
        "Ann",
        "\u00a0Ann\t",
        "Anna",
        "Anb",
        "nAn",
    ),
    *("Bob,Cy", "", "Жук", "ЖУК", "Жуи", "None", "n" * 255, "n" * 256),
    *(f"Band {number}" for number in range(8)),
]
DIRTY_NUMBERS = [
    *(
        "1,234",
        " 42 ",
        "\u00a07\t",
        "+8",
        "-3.9",
        "12.",
        ".5",
        "007",
        "1.2E+06",
        "1_000",
        "inf",
    ),
    *(
        "",
        "NaN",
        None,
        "5\n",
        "2147483648",
        "9007199254740993",
        "9223372036854775808",
        "9" * 20,
    ),
]
DATES = [
    *[
        ("2021", "3", "5"),
        ("2021.0", "03", " 5 "),
        ("2020", "2", "29"),
        ("21", "1", "1"),
    ]
    * 4,
    *[("2023", "2", "30"), ("soon", "1", "1"), ("soon", "0", "1"), ("2,021", "1", "1")],
    *[("10000", "1", "1"), (None, "1", "1"), ("1582", "10", "10"), ("-5", "1", "1")],
]
KEYS = ["C#", "C#", "c#", "G", "G", "", None, "N/A", "k" * 50, "k" * 51]
MODES = ["Major", "Major", "Minor", "MINOR", " major", "", None]
ARTIST_IDS = [-4, 0, 1, 2, 3, 5, 8, 13, 21, 34, 55, 2**40]
TRACK_IDS = [-1, *range(1, 60, 2), 2**41]


def _generate_raw_fields(rng):
    fields = {
        name: (
            rng.choice(DIRTY_NUMBERS) if rng.random() < 0.15 else str(rng.randrange(9))
        )
        for name in NUMERIC_FIELDS
    }
    year, month, day = rng.choice(DATES)
    return fields | {
        "track_name": rng.choice(TITLES),
        "artist_names": ", ".join(rng.choices(NAMES, k=rng.choice([1, 1, 1, 2, 4])))
        or None,
        "released_year": year,
        "released_month": month,
        "released_day": day,
        "musical_key": rng.choice(KEYS),
        "musical_mode": rng.choice(MODES),
    }


def _generate_track_rows(rng):
    timestamps = [
        None,
        *(datetime(2024, 12, 22, 23, 59) + timedelta(hours=61 * n) for n in range(12)),
    ]
    rows = [
        _generate_raw_fields(rng) | {"snapshot_at": rng.choice(timestamps)}
        for _ in range(150)
    ]
    rows += [
        rows[0] | {"track_name": "Rain", "artist_names": " , ", "released_day": "0"}
    ] * 2
    rows += rng.choices(rows, k=15)
    positions = rng.sample(range(-(10**12), 10**12), len(rows))
    return [
        row | {"src_row": position, "delivery_no": rng.choice([2, 7, 9])}
        for row, position in zip(rows, positions)
    ]


def _format_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
    return buffer.getvalue().removesuffix("\n")


def _generate_measures(rng):
    candidate_values = [None, 0, 0, -5, 3, 3, 40, 140]
    measures = {name: rng.choice(candidate_values) for name in METRICS + SOUND_FEATURES}
    return measures | {
        "streams": rng.choice([None, 0, -5, 7, 7, 2**33, 2**33]),
        "in_deezer_charts": 0,
        "musical_key": rng.choice(KEYS),
        "musical_mode": rng.choice(MODES),
    }


def _generate_staged_rows(rng):
    return [
        _generate_measures(rng)
        | {
            "stage_id": stage_id,
            "target_table": rng.choice([*TABLES] * 4 + ["Artist", "album"]),
            "artist_id": rng.choice([None, 1, 2, *range(100, 112)]),
            "track_id": rng.choice([None, 1, 3, 4, *range(100, 112)]),
            "artist_name": rng.choice([None, *NAMES]),
            "track_name": rng.choice(TITLES),
            "artist_count": rng.choice([None, 1, 2, -(2**31), 2**31]),
            "release_date": rng.choice(
                ["2020-02-29", "0001-01-01", None] * 4
                + [
                    "",
                    "0000-01-01",
                    "2021-02-29",
                    "2021-1-01",
                    "2021-01-01\n",
                    "12021-01-01",
                ]
            ),
        }
        for stage_id in rng.sample(range(10**6), 160)
    ]
