"""Small edge-case tables for the tests. All rows, questions and replies are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

NAN = float("nan")
LARGE_ID = 2**53 + 1
BASE_RECORD = {
    "student_country": "DE",
    "days_on_platform": 30,
    "minutes_watched": 250.5,
    "courses_started": 2,
    "practice_exams_started": 4,
    "practice_exams_passed": 3,
    "minutes_spent_on_exams": 12.0,
}
COUNTRIES = [
    "NA",
    "",
    " us",
    "US ",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "Ａ",
    "😀",
    "null",
    None,
]


def body(**overrides):
    return json.dumps(BASE_RECORD | overrides)


REQUEST_BODIES = [
    body(),
    body(
        student_country="😀😀",
        days_on_platform="3",
        courses_started=3.0,
        minutes_watched="1e2",
        note={"a": [1]},
    ),
    json.dumps(
        {
            "records": [
                BASE_RECORD,
                BASE_RECORD | {"student_country": "US "},
                BASE_RECORD,
            ],
            "minutes_watched": "x",
        },
        indent=2,
    ),
    json.dumps({"records": [BASE_RECORD, BASE_RECORD | {"courses_started": 2.5}]}),
    body(student_country=42, minutes_watched=True, days_on_platform=-1),
    body(
        student_country="😀", minutes_watched="NaN", minutes_spent_on_exams="Infinity"
    ),
    body(practice_exams_passed=5),
    body(practice_exams_passed=5, practice_exams_started=None),
    body(records=None),
    '{"records": []}',
    '{"records": {"a": 1}}',
    json.dumps({"records": [BASE_RECORD, 1]}),
    json.dumps({"records": [None]}),
    json.dumps([BASE_RECORD]),
    body() + " trailing",
    body() + "," + body(),
    body()[:-1],
    "{}",
    "null",
    "7",
    "",
    None,
]

PAGES = [
    (
        1,
        1,
        "Before any header\r\n# Section: One \r\n  text , with\xa0gaps ;tableaux tableau",
    ),
    (
        1,
        3,
        "### Skipped a level\n#no header\n#### nor this\n#\ttab\n##\nunder an empty header",
    ),
    (1, 2, None),
    (
        1,
        3,
        "### Skipped a level\n#no header\n#### nor this\n#\ttab\n##\nunder an empty header",
    ),
    (2, 1, None),
    (3, 1, " \n\t\x85"),
    (4, 1, "# A\n```\n# code\n~~~"),
    (4, 70, "## still code"),
    (4, 140, "``` closes\n## B\n~~~\n# code to the end"),
    (4, 2_000_000_000, ", glued\f" + "📈 word " * 400),
    (LARGE_ID, -1, "# Long\n" + " ".join(f"w{n}" for n in range(649))),
]

REPLIES = [
    "Long enough to count. [Section: A, Lecture: B] twice [Section: A, Lecture: B] and [Section: X, Lecture: B]",
    "[Section:\xa0A ,\nLecture:B ] [section: A, Lecture: B] [Section: A\n, Lecture: B] [Section: A, Lecture: B",
    "[Section: Unknown Section, Lecture: a, [b]] [Section:, Lecture:] [Section: A\rB, Lecture: C\x85D]",
    "  exactly twenty chars\xa0 ",
    "",
    None,
]
SOURCES = [
    [{"section": " A\xa0", "lecture": "B"}] * 5,
    [{"section": None, "lecture": "a, [b"}, None, {"section": "", "lecture": " "}],
    [],
    None,
    [{"section": "A", "lecture": "B"}],
]


def _generate_learners(rng):
    for i in range(60):
        minutes = (
            rng.choice([None, NAN, 0.0, 1e5])
            if i % 7 == 3
            else round(rng.expovariate(0.005), 2)
        )
        counts = (
            rng.choice([None, -1, 0, 5, 40, 90, 400]),
            3,
            rng.choice([None, 0, 1, 2, 6]),
            rng.randrange(4),
        )
        country = COUNTRIES[i % len(COUNTRIES)]
        label = int((minutes or 0) > 250)
        yield (i - 5) * LARGE_ID, country, counts[0], minutes, *counts[1:], rng.choice(
            [0.0] * 5 + [9.5]
        ), label


def _generate_requests():
    # The first requests fall in the daylight saving time gap of the test session's time zone.
    start = datetime(2024, 3, 10, 1, 59, 59, 999_999)
    for i, request_body in enumerate(REQUEST_BODIES):
        received_at = start + timedelta(hours=i * i)
        finished_at = (
            None if i % 5 == 4 else received_at + timedelta(microseconds=1234 * (7 - i))
        )
        yield from [(i - 1, received_at, finished_at, request_body)] * (1 + i % 2)


def _generate_scores():
    scores_by_group = {
        ("ties", "native_fp32"): [
            (0.5, 1),
            (0.5, 0),
            (0.0, 0),
            (-0.0, 1),
            (1.0, 1),
            (None, 1),
            (NAN, 0),
        ],
        ("ties", "onnx_int8"): [(0.52, 1), (NAN, 0), (0.0, 0)],
        ("no buyers", "native_fp32"): [(0.9, 0), (0.1, 0)],
        ("all buyers", "native_fp32"): [(0.2, 1)],
        ("inverted", "onnx_fp32"): [(0.9, 0), (0.8, 1), (0.7, 0), (0.6, 1)],
        ("unscored", "onnx_fp32"): [(None, 1)],
    }
    rows = [
        (LARGE_ID + n, *key, *pair)
        for key, pairs in scores_by_group.items()
        for n, pair in enumerate(pairs)
    ]
    return rows + rows[:7]


def _vector(*leading_values):
    return [*map(float, leading_values)] + [0.0] * (32 - len(leading_values))


def _generate_questions():
    for i in range(30):
        fields = [
            ["L", " ", "Body"],
            ["L", "", "B"],
            ["L", "T", "B\n%s"],
            [None, "T", "B"],
            ["L", "T", "B"],
        ]
        embedding = None if i == 12 else _vector(i % 3, 1)
        collection = [LARGE_ID, 2, 3, None, LARGE_ID, 99, LARGE_ID][i % 7]
        latency = [12.5, None, NAN, 3.0][i % 4]
        row = (
            i,
            datetime(2024, 12, 1),
            collection,
            *fields[i // 6],
            embedding,
            SOURCES[i % 5],
        )
        yield from [(*row, REPLIES[i % 6], latency)] * (1 + (i % 4 == 0))


_rng = random.Random(7)

EDGE_CASE_TABLES = {
    "student_info": [
        (1, date(2020, 12, 31)),
        (LARGE_ID, date(2020, 12, 1)),
        (-3, date(2021, 2, 28)),
        (4, None),
        (0, date(2021, 2, 1)),
    ],
    "student_video_watched": [
        *[(1, LARGE_ID, date(2020, 12, 5), 2**31 - 1)] * 3,
        (1, 7, date(2021, 1, 3), None),
        (LARGE_ID, None, date(2021, 3, 1), 5),
        (-3, 7, date(2021, 1, 31), 0),
        (4, 7, date(2021, 1, 2), 60),
        (4, 8, None, 60),
        (None, 9, date(2020, 2, 29), 1),
        (99, 10, date(2021, 1, 2), 1),
    ],
    "student_purchases": [
        (1, 1, 1, date(2020, 12, 30), None),
        (2, 1, None, date(2021, 1, 7), date(2021, 1, 7)),
        (LARGE_ID, LARGE_ID, LARGE_ID, date(2020, 12, 9), date(2020, 12, 1)),
        (4, -3, 1, None, date(2021, 4, 1)),
        (5, 4, 1, None, None),
        (6, None, 2, date(2021, 1, 1), None),
        (7, 99, 3, date(2021, 1, 1), None),
        (8, 0, 1, date(2021, 1, 20), None),
    ],
    "student_certificates": [
        (1, 1, date(2021, 3, 5)),
        (2, 1, None),
        (LARGE_ID, 4, None),
        (4, None, None),
        (5, 99, None),
    ],
    "purchase_training": list(_generate_learners(_rng)),
    "scoring_requests": list(_generate_requests()),
    "holdout_scores": _generate_scores(),
    "inference_runs": [
        *[
            (run, "onnx_fp32", 1.0 + run, 100.0, 0.5, -1.0, 50.0, 4000.0)
            for run in (0, 1, 2, 2)
        ],
        *[
            (run, 'odd, "name"', 2.0 + 2 * run, 101.0, 0.5, NAN, None, None)
            for run in (0, 1, 2, 3)
        ],
        (1, "single", 9.0, 90.0, 0.25, 2.0, NAN, 0.0),
        (LARGE_ID, "unpaired", 2.0, 50.0, 0.5, None, 10.0, -5.0),
    ],
    "onboarding_survey": [
        (
            LARGE_ID - i,
            [1, LARGE_ID, None, 4, 99][i % 5],
            _rng.choice([0, 0, 1, None]),
            _rng.choice(COUNTRIES[:1] * 3 + COUNTRIES[2:5] + [None]),
            (
                _rng.choice(["Be a DATA SCIENTIST", "Look around", "Look around", None])
                if i
                else "Alone"
            ),
            _rng.choice(["Business Analysis", "SQL", "sql", None]),
        )
        for i in range(45)
    ],
    "transcript_pages": PAGES,
    "course_passages": [
        *[
            (
                LARGE_ID - n,
                LARGE_ID,
                " A ",
                None,
                None,
                f"\xa0copy {n} [Section: X, Lecture: Y]\n",
                _vector(1),
            )
            for n in range(6)
        ],
        (1, LARGE_ID, None, "a, [b]", "T", "", _vector(0, 1)),
        (2, LARGE_ID, "S", "L", None, "no vector", None),
        (
            -3,
            2,
            "Section: S",
            "L",
            None,
            "the only passage, 100% of it",
            _vector(0.1, 0.2),
        ),
        (4, 3, "S", "L", None, "no vector", None),
    ],
    "course_questions": list(_generate_questions()),
    "course_transcripts": [
        (doc_id, course) for doc_id, *_ in PAGES[::2] for course in (LARGE_ID, None)
    ]
    + [(404, 2)],
}
