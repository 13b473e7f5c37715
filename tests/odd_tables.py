"""Generate small random tables of worst-case input: nulls, duplicates, cycles, ties and extreme values.

Keys have low cardinality so that every key is hot and all kinds of key collision occur.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tallyard.model import tables
from tallyard.model.spec import TableSpec

# Synthetic strings that exercise quoting, escaping, encoding and length limits.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "  padded  ",
        "NULL",
        "null",
        "\\N",
        "\\\\N",
        "\\",
        "\\n",
        "\\_",
        "ends\\",
        "#comment",
    ),
    *(
        '"',
        '""',
        'say "hi"',
        '\\"',
        "a,b",
        "'",
        "tab\tstop",
        "two\nlines",
        "cr\rlf\r\n",
        "\n",
        "nul\0",
    ),
    *(
        "\ufeffmark",
        "sep\u2028\u0085",
        "😀" * 20,
        "😀" * 21,
        "字" * 20,
        "字" * 20 + "  ",
        "字" * 31,
        "x" * 5000,
    ),
]
RAW_AGE_STRINGS = [
    "19",
    " 20",
    "21 ",
    "021",
    "-0",
    "-1",
    "+1",
    "19.5",
    "2e1",
    "n/a",
    "",
    "1 9",
    "19\n",
    "\t19",
    "１９",
]
RAW_AGE_STRINGS += [
    "4294967295",
    "4294967296",
    "9" * 22,
    "-" + "9" * 22,
    "0" * 30 + "7",
]


class _RandomDataGenerator(random.Random):
    def pick(self, values, edge_cases=(), odd_share=0.12):
        """Sample from ``values``, skewed towards the first; with probability ``odd_share``, return null or an edge case."""
        if self.random() < odd_share:
            return (
                self.choice(edge_cases) if edge_cases and self.random() < 0.7 else None
            )
        return values[min(self.randrange(len(values)), self.randrange(len(values)))]

    def key(self, prefix, cardinality):
        accented_prefix = {"S": "Ś", "P": "Ṕ", "J": "Ĵ"}[prefix]
        spelling_variants = [
            f"{prefix.lower()}1",
            f"{prefix}1 ",
            f" {prefix}1",
            f"{accented_prefix}2",
        ]
        unknown_keys = [f"{prefix}99", f"{prefix}3-OUTDATED", ""]
        return self.pick(
            [f"{prefix}{number}" for number in range(1, cardinality + 1)],
            spelling_variants + unknown_keys,
        )

    def text(self, *values):
        return self.pick(values, EDGE_CASE_STRINGS)

    def unsigned(self, values):
        return self.pick(values, [-1, 0, 4294967295, 4294967296])

    def shipment_values(self):
        sno = self.key("S", 9)
        pno = self.pick(["P1", "P2", "P3"]) if sno == "S1" else self.key("P", 12)
        return sno, pno, self.key("J", 40), self.unsigned([5, 10])

    def instant(self):
        """Return a timestamp on or near an hour or month boundary, or occasionally null."""
        month_start = datetime(2025, self.choice([3, 4, 4, 7]), 1, tzinfo=timezone.utc)
        offset = timedelta(
            hours=self.choice([-1, 0, 0, 0.5, 1]),
            microseconds=self.choice([-1, 0, 0, 1]),
        )
        return self.pick([month_start + offset], odd_share=0.06)

    def entries(self, make_entry):
        return self.pick(
            [[make_entry() for _ in range(self.randint(1, 3))]], [[]], odd_share=0.05
        )

    def redelivered(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_tables(seed: int) -> dict[TableSpec, list[tuple]]:
    rng = _RandomDataGenerator(seed)

    def make_rows_with_ids(count, make_row):
        return [
            (row_id, *make_row()) for row_id in rng.sample(range(-3, 2 * count), count)
        ]

    users = [f"user{n}" for n in range(12)]
    roles = [f"role{n}" for n in range(7)]
    objects = [
        "employees",
        "shipments",
        "students",
        "view0",
        "classes",
        "employee_own",
        "department_salary",
        "view3",
    ]
    privileges = ["select", "all", "update", "insert", "delete"]

    def random_city():
        return rng.text("北京", "天津", "上海")

    def random_feed_row():
        op = rng.pick(["insert", "update", "delete"], ["check", "INSERT"])
        shipment_id = (
            None
            if op == "insert" and rng.random() < 0.6
            else rng.pick(range(25), [900, 901, 5_000_000_000])
        )
        audit_fields = (
            rng.randrange(150),
            rng.instant(),
            rng.pick(users, [*roles, "PUBLIC", "nobody"]),
        )
        return *audit_fields, op, shipment_id, *rng.shipment_values()

    def random_privilege():
        column = rng.pick(["*", "*", "salary", "name"], ["gone"], 0.05)
        entry = {
            "privilege": rng.pick(privileges, ["index", "ALL"]),
            "column_name": column,
        }
        return rng.pick([entry], odd_share=0.03)

    def random_membership():
        return (
            rng.pick(roles),
            rng.pick([rng.choice(users + roles)], ["PUBLIC", "guest"]),
            rng.pick([False, True]),
        )

    def random_grant_statement():
        return (
            rng.instant(),
            rng.pick(["grant", "revoke", "revoke"], ["deny"], 0.05),
            rng.pick([*users[:3], "dba", *users[3:]]),
            rng.pick(
                [*users[:3], "PUBLIC", *roles[:4], *users[3:]],
                ["User0", "dba", "role6"],
            ),
            rng.entries(lambda: rng.pick(objects, ["student_address", "unlisted"])),
            rng.entries(random_privilege),
            rng.pick([True, False, False]),
        )

    def random_view_column():
        sources = ["employees", *(f"view{n}" for n in range(9))]
        columns = ["salary", "name", "*"]
        return (
            f"view{rng.randrange(9)}",
            rng.choice(columns),
            rng.pick(sources, ["dropped"]),
            rng.pick(columns),
        )

    return {
        tables.SUPPLIERS: make_rows_with_ids(
            40,
            lambda: (
                rng.key("S", 11),
                rng.text("甲", "乙"),
                rng.pick([10, 20], [2**31 - 1]),
                random_city(),
            ),
        )
        + [(700, "S700", "idle", 10, "天津")],
        tables.PARTS: make_rows_with_ids(
            60,
            lambda: (
                rng.key("P", 14),
                rng.text(*"ABCDEF"),
                rng.text("红", "蓝", "绿"),
                rng.pick([3, 40], [0, -2]),
            ),
        ),
        tables.PROJECTS: make_rows_with_ids(
            120, lambda: (rng.key("J", 45), rng.text("一汽", "三建"), random_city())
        ),
        tables.SHIPMENTS: make_rows_with_ids(300, rng.shipment_values)
        + [(700, "S4", "P6", "J4", 1)],
        tables.SHIPMENT_FEED: rng.redelivered(make_rows_with_ids(300, random_feed_row)),
        tables.CLASSES: make_rows_with_ids(
            25,
            lambda: (
                rng.unsigned(range(1, 12)),
                rng.text("一班  "),
                rng.text("teacher"),
                rng.text("monitor"),
            ),
        ),
        tables.STUDENTS: make_rows_with_ids(
            200,
            lambda: (
                rng.unsigned(range(1, 300)),
                rng.text("student  "),
                rng.pick(["18"], RAW_AGE_STRINGS, 0.5),
                rng.pick([0, 1], [2, -1]),
                rng.text("天津路 1", " 天津路 2", "北京路 3 ", "\t天津 "),
                rng.unsigned(range(1, 14)),
            ),
        ),
        tables.DEPARTMENTS: make_rows_with_ids(
            8,
            lambda: (
                rng.text("sales", "works"),
                rng.text("user1"),
                random_city(),
                "100",
            ),
        ),
        tables.EMPLOYEES: make_rows_with_ids(
            40,
            lambda: (
                rng.pick(users[:8], ["USER9", "role1", "PUBLIC"]),
                rng.pick([30], [2**31 - 1]),
                rng.pick(["clerk", "fitter"]),
                rng.pick(
                    [Decimal("0.01"), Decimal("1234.56"), Decimal(0)],
                    [Decimal("9999999999.99")],
                ),
                rng.pick(range(12)),
            ),
        ),
        tables.GRANT_LOG: rng.redelivered(
            make_rows_with_ids(300, random_grant_statement)
        ),
        tables.ROLE_MEMBERS: rng.redelivered([random_membership() for _ in range(30)]),
        tables.OBJECT_COLUMNS: rng.redelivered(
            [
                (table, column, None, None)
                for table in objects[:3]
                for column in ("salary", "name")
            ]
            + [random_view_column() for _ in range(45)]
        ),
    }
