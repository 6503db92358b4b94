"""Small edge-case tables. All people, comments and malformed lines are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone

SKEWED_STUDENT_ID = "S1"
FIRST_NAME = "Zyxandra"
LAST_NAME = 'O"Quoted, Jr.'

PROGRAMS = [
    ("BIO", "Biology", "Science"),
    ("BIX", "Biology", "Science"),
    ("ART", 'Art, "Fine"', "École des Arts"),
    ("LAW", "Law", "Law and Order"),
    ("NIL", "Nobody's Choice", "Empty Hall"),
]

LEXICON = [
    ("good", "term", 2.0),
    ("bad", "term", -2.0),
    ("awful", "term", -3.1),
    ("kind", "term", 1.7),
    ("joy", "term", 2.6),
    ("génial", "term", 1.5),
    ("👍", "term", 1.4),
    ("very", "booster", 0.293),
    ("so", "booster", 0.293),
    ("slightly", "booster", -0.293),
    ("not", "negator", 0.0),
    ("never", "negator", 0.0),
    ("without", "negator", 0.0),
    ("isn't", "negator", 0.0),
]

# A deep tree that splits twice on the same feature, a decision stump, and a single-leaf tree.
MODEL_NODES = [
    (1, 0, 1, "mean_term_gpa", 2.5001, True, 0.0, 100),
    (2, 0, 2, "unmet_need", 10000.0, False, 0.0, 40),
    (3, 0, 3, "leaf", 0.0, False, 1.2, 60),
    (4, 0, 4, "mean_term_gpa", 1.5001, False, 0.0, 25),
    (5, 0, 5, "leaf", 0.0, False, -1.1, 15),
    (6, 0, 8, "leaf", 0.0, False, -2.0, 5),
    (7, 0, 9, "program_code_BIO", 0.5, True, 0.0, 20),
    (8, 0, 18, "leaf", 0.0, False, 0.3, 13),
    (9, 0, 19, "leaf", 0.0, False, -0.6, 7),
    (10, 1, 1, "sat_total", 1200.0, False, 0.0, 90),
    (11, 1, 2, "leaf", 0.0, False, -0.4, 30),
    (12, 1, 3, "leaf", 0.0, False, 0.2, 60),
    (13, 2, 1, "leaf", 0.0, False, 0.05, 80),
]

COMMENTS = [
    " ",
    "null",
    "\\N",
    "!!!",
    '""',
    "#1 good, bad",
    "NOT GOOD",
    "not very GOOD!!!!!!",
    "Good, BUT slightly awful... but kind",
    "never not so bad",
    "isn't -- (good)",
    "isn’t good",
    "GÉNIAL CAFÉ 👍",
    "good bad butter",
    '  a "quoted", back\\slash\tand\r\nthree\nline\rends  ',
    "RENT, tuition and fees are different",
    "the current textbooks",
    "课程 good",
    "quiz " * 3000 + "awful",
]

RAW_LINES = [
    None,
    "",
    " ",
    "student_id,term_year",
    "S1,2020,Fall,1,3.5,15,15,4,1,0",
    "S1,2020,Fall,1,3.5,15,15,4,1,0",
    '"S""2,x",2020," Fall",01,"-0.25",15.00,-3,,"",2147483647',
    '"""",2020,Fall,1,4,-2147483648,0,0,0,-0',
    "S3,2020,Fall,1,3.5,15,15,4,1",
    "S3,2020,Fall,1,3.5,15,15,4,1,0,",
    'S"4,2020,Fall,1,3.5,15,15,4,1,0',
    '"S4"x,2020,Fall,1,3.5,15,15,4,1,0',
    '"S4,2020,Fall,1,3.5,15,15,4,1,0',
    '"' + 'long ""note"", ' * 5000 + '",2020,Fall,1,,,,,,',
    *[
        f"S5,2020,Fall,1,{gpa},15,15,4,1,0"
        for gpa in ("1e3", "NaN", ".5", "3.", " 3.5", "+3", "٣", "3.5d")
    ],
    *[
        f"S6,2020,Fall,1,3.5,15,15,4,1,{last_field}"
        for last_field in ("0.5", "2147483648", "one", "1\n", "1 ")
    ],
    ",twenty,Fall,1,3.5,15,15,4,1,0",
    ",2020,Fall,1,3.5,15,15,4,1,0",
    'S7,2020,"",1,3.5,15,15,4,1,0',
    ",,,,,,,,,",
]

_MONDAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def tables() -> dict[str, list]:
    """Build tables with nulls, duplicates, orphan keys and boundary values.

    To simulate key skew, one student accounts for a third of each fact table.
    """
    choice = random.Random(7).choice
    ids = [f"S{number}" for number in range(1, 241)]
    skewed_ids = [*ids[:150], "S999", "s1", *[SKEWED_STUDENT_ID] * 76]

    def make_student(student_id: str | None) -> dict:
        return {
            "student_id": student_id,
            "first_name": FIRST_NAME,
            "last_name": LAST_NAME,
            "cohort_year": choice([2022, 2023]),
            "gender": choice(["F", "F", "M", "M", "X", None]),
            "race_ethnicity": choice(["A", " B\n", None]),
            "first_generation": choice(["Yes", "Yes", "No", "No", "No ", "yes", None]),
            "pell_eligible": choice(["Yes", "Yes", "No", "No", "Y", None]),
            "hs_gpa": choice([2.0, 3.19, 3.2, 4.5, 88.0, None]),
            "sat_total": choice([800, 1199, 1200, 1600, 31, None]),
            "program_code": choice(
                ["BIO", "BIO", "BIX", "ART", "ART", "LAW", "bio", "ART ", None]
            ),
            "institutional_aid": choice(
                [0.0, 12000.0, 20750.0, 20650.0, 70000.0, -500.0, None]
            ),
            "federal_aid": choice([0.0, 0.0, 5500.0, None]),
            "unmet_need": choice(
                [-100.0, 4999.0, 5000.0, 10000.0, 15000.0, 20000.0, 25000.0, None]
            ),
            "distance_from_home_mi": choice([1, 40, 3000, None]),
        }

    def make_enrollment(student_id: str) -> tuple:
        term = choice(
            [
                (2022, "Fall", 1),
                (2023, "Fall", 1),
                (2023, "Spring", 2),
                (2023, "FALL", 1),
            ]
        )
        gpa = choice([0.0, 1.37, 2.41, 2.93, 3.59, 4.0, 9.9, None])
        credits = choice([12, 18, 21, None]), choice([0, 12, 19, None])
        return (
            student_id,
            *term,
            gpa,
            *credits,
            choice([0, 5, 5, 9, None]),
            choice([0, 3, None]),
            choice([0, 1, None]),
        )

    def make_outcome(student_id: str) -> tuple:
        score = choice(
            [0.0, 0.00005, 0.1, 0.4, 0.5, 0.5, 0.6, 0.79996, 0.8, 0.91235, 1.0, None]
        )
        return student_id, choice([2021, 2022, 2023]), score, choice([0, 1, 1])

    def make_evaluation(evaluation_id: int) -> tuple:
        offset = choice(
            [
                timedelta(0),
                timedelta(microseconds=-1),
                timedelta(days=6, hours=23),
                None,
            ]
        )
        submitted_at = None if offset is None else _MONDAY + offset
        course = choice(["C1", "c1", "C,2"])
        rating = choice([1, 3, 5, 9, -1])
        return (
            evaluation_id,
            choice(skewed_ids),
            choice([2022, 2023]),
            "Fall",
            course,
            rating,
            choice(COMMENTS),
            submitted_at,
        )

    def make_update(update_id: int) -> dict:
        changed_at = choice(
            [_MONDAY, _MONDAY, _MONDAY + timedelta(microseconds=1), None]
        )
        record = make_student(choice([*skewed_ids, None, None, "S1000"])) | {
            "cohort_year": choice([2022, 2024, 2024, None])
        }
        return record | {"update_id": update_id, "changed_at": changed_at}

    enrollments = [
        make_enrollment(student_id)
        for student_id in [*ids[:220], *skewed_ids, *[SKEWED_STUDENT_ID] * 110]
    ]
    evaluations = [make_evaluation(number) for number in range(300)]
    updates = [make_update(number) for number in range(120)]
    return {
        "students": [
            make_student(SKEWED_STUDENT_ID) | {"program_code": "BIO"},
            *map(make_student, ids[1:]),
        ],
        "programs": PROGRAMS,
        "term_enrollment": enrollments + enrollments[:20],
        "retention_outcomes": [
            make_outcome(student_id) for student_id in [*ids[:100], *ids[120:], "S999"]
        ],
        "course_evaluations": evaluations + evaluations[:20] + evaluations[:1] * 40,
        "student_updates": updates + updates[:10],
        "enrollment_lines": [
            (number, "terms.csv", line) for number, line in enumerate(RAW_LINES)
        ],
        "sentiment_lexicon": LEXICON,
        "model_nodes": MODEL_NODES,
    }
