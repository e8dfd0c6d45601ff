"""Small input tables of edge-case rows. All users, payments and malformed CSV lines are synthetic test data."""

import random
from datetime import date, timedelta

from lapsewise.functions.dates import to_date_int
from lapsewise.sources.schemas import CSV_TABLE_SCHEMAS

HOT_ACCOUNT = "shared"
USERS = [
    *(f"user{number}" for number in range(24)),
    "USER1",
    " user1",
    "user1_0",
    "",
    "üser",
    "ｚ",
    "🎵",
    "x" * 300,
]
INVALID_DATES = [None, 0, -1, 201603, 20150229, 20160431, 20161301, 99999999, 2**62]
GENDERS = [
    None,
    None,
    "female",
    "male",
    "Male",
    " male",
    'says "other", sometimes',
    "🎵",
    "ｚ",
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value, null_rate=0.1):
        return None if self.random.random() < null_rate else value

    def user(self):
        """Return a random user ID or None, skewed so that one hot key gets about a third of all rows."""
        return (
            HOT_ACCOUNT
            if self.random.random() < 1 / 3
            else self.maybe(self.pick(USERS), 0.05)
        )

    def day(self):
        if self.random.random() < 0.2:
            return self.pick(
                [
                    date(2016, 2, 29),
                    date(2016, 6, 1),
                    date(2017, 2, 1),
                    date(2017, 3, 1),
                ]
            )
        return date(2014, 12, 1) + timedelta(self.random.randrange(850))

    def number_of(self, day):
        return (
            self.pick(INVALID_DATES)
            if self.random.random() < 0.05
            else to_date_int(day)
        )

    def with_repeats(self, make_row, n_rows):
        rows = [make_row() for _ in range(n_rows)]
        return rows + self.random.sample(rows, n_rows // 10)

    def transaction(self):
        transaction_date = self.day()
        expiry_date = transaction_date + timedelta(
            self.pick([-3, 0, 0, 7, 30, 30, 30, 31, 90, 400, 30_000])
        )
        choices = [(1, 2, 41), (0, 30, 90), (0, 99, 149), (-99, 0, 149, 2**40), (0, 1)]
        attributes = (self.maybe(self.pick(values)) for values in choices)
        return (
            self.user(),
            *attributes,
            self.number_of(transaction_date),
            self.number_of(expiry_date),
            self.maybe(self.pick((0, 1))),
        )

    def log(self):
        user = "only listens" if self.random.random() < 0.02 else self.user()
        counts = [
            self.maybe(
                2**33 if self.random.random() < 0.01 else self.random.randrange(6)
            )
            for _ in range(6)
        ]
        if user == "user2":
            counts[-2:] = None, None
        return user, self.number_of(self.day()), *counts

    def member(self, user):
        choices = [(1, 5, 13), (0, 0, 31, -7, 900), GENDERS, (3, 7, 9)]
        attributes = (self.maybe(self.pick(values)) for values in choices)
        return user, *attributes, self.number_of(self.day() - timedelta(900))

    def late(self, make_row):
        return lambda: (*make_row(), self.pick([2, 9, 10]))

    def request(self, request_id):
        user = self.maybe(self.pick([*USERS, HOT_ACCOUNT, "stranger"]))
        return (
            request_id,
            user,
            self.maybe(self.day()),
            self.maybe(f"offer {self.random.randrange(60)}"),
        )

    def score(self, score_id):
        model = self.pick(
            ["fine", "Fine", "tied", "constant", "no positives", "unusable"]
        )
        score_overrides = {
            "tied": self.pick([0.0, -0.0, 0.25, 1.0]),
            "constant": 0.1,
            "unusable": 2.0,
        }
        p = score_overrides.get(model, self.random.random())
        label = int(model != "no positives" and self.random.random() < 0.1 + p / 2)
        if self.random.random() < 0.1:
            p, label = self.pick(
                [(None, 1), (float("nan"), 0), (-0.1, 1), (0.5, None), (0.5, 2)]
            )
        months = [date(2016, 10, 1), date(2016, 11, 1), date(2016, 12, 1)]
        return score_id, model, self.pick(months), self.pick(months), p, label

    def spell(self, spell_id):
        channel = self.maybe(self.pick([3, 7, 7, 7, 9, 13]))
        event = {9: 0, 13: None}.get(
            channel, self.maybe(self.pick([0, 0, 1, 1, 2, 7, -1]))
        )
        duration = self.pick(
            [
                0.0,
                30.0,
                30.0,
                365.0,
                self.random.uniform(0, 500),
                float(self.random.randrange(500)),
            ]
        )
        if self.random.random() < 0.1:
            duration = self.pick([None, -4.0, float("nan"), float("inf")])
        attributes = (
            self.maybe(self.pick(values))
            for values in [(0, 30, 90), (0, 1, 2), (0, 31, 900), GENDERS]
        )
        return spell_id, channel, *attributes, event, duration

    def csv_line(self, row):
        def format_field(value):
            text = "" if value is None else str(value)
            needs_quotes = '"' in text or "," in text or self.random.random() < 0.05
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        fields = list(map(format_field, row))
        if self.random.random() < 0.15:
            corruptions = [
                [],
                ["1", "2"],
                ["1.5"],
                ["1e3"],
                ["n/a"],
                [" 1"],
                ["+01"],
                ["٣"],
                [str(2**63)],
                ['"1,2"'],
            ]
            fields[-1:] = self.pick(corruptions)
        return ",".join(fields)

    def csv_lines(self, tables):
        files = [
            (name, ",".join(schema.names), tables[name][:250])
            for name, schema in CSV_TABLE_SCHEMAS.items()
        ]
        files += [
            ("Members", "a,b", [(1, 2.5)]),
            ("members", "", []),
            ("user_logs", files[1][1], []),
        ]
        lines = [
            (table, f"{table}_{file_no}.csv", line_no, text)
            for file_no, (table, header, rows) in enumerate(files)
            for line_no, text in enumerate(
                [header, *map(self.csv_line, rows), "", header], 1
            )
        ]
        return [(line_id, *line) for line_id, line in enumerate(lines)]


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "user_transactions": generator.with_repeats(generator.transaction, 400),
        "user_logs": [
            *generator.with_repeats(generator.log, 1200),
            ("listens once", 20160101, 1, 1, 1, 1, 1, 1),
        ],
        "members": [
            generator.member(user)
            for user in [*USERS[3:], HOT_ACCOUNT, "only registered"]
        ],
        "churn_labels": generator.with_repeats(
            lambda: (generator.user(), generator.pick([0, 0, 1, 2, None])), 80
        ),
        "late_transactions": [
            *generator.with_repeats(generator.late(generator.transaction), 40),
            ("only listens", 1, 30, 99, 99, 1, 20160301, 20160331, 0, 9),
        ],
        "late_logs": generator.with_repeats(generator.late(generator.log), 100),
        "feature_requests": list(map(generator.request, range(150))),
        "holdout_scores": list(map(generator.score, range(900))),
        "survival_spells": list(map(generator.spell, range(500))),
    }
    return {**tables, "csv_lines": generator.csv_lines(tables)}
