"""Small edge-case input tables with nulls, duplicates, conflicts and boundary values for every rule.

All data is synthetic, including the deliberately malformed CSV lines. Values are
sampled from short lists so that IDs, dates and timestamps collide often.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from revspine.sources.schemas import RAW_SCHEMAS

NAMES = [
    "Plain Ltd",
    "Comma, Inc",
    'The "Quoted" Co',
    '"',
    " padded ",
    " ",
    "two\nlines",
    "carriage\r\nreturn",
    "lone\rreturn",
    "ends in a break\n",
    "back\\slash\\",
    '\\"',
    "#hash",
    "tab\tbed",
    "null",
    "\\N",
    "Größe 株式会社 😀",
    "long " * 2000,
    "",
]
ACCOUNTS = (
    ["HOT"] * 14
    + [f"A{i}" for i in range(30)]
    + ["a1", " A1", "", "#1", "Ä", "😀", "￮"]
)
PRICES = [
    "100",
    "100",
    "100",
    "120",
    "250",
    "1200",
    "1000",
    "0.000001",
    "0",
    "-100",
    "-1200",
    "999999.999999",
]
DAYS = (
    "2023-01-31 2023-06-15 2023-08-31 2024-01-01 2024-01-31 2024-02-29 2024-03-01 2024-05-31 2024-06-01 2024-06-16"
    " 2024-09-13 2024-09-14 2024-11-30 2024-12-31 2025-01-01 2025-02-28 2025-03-14 2025-03-15 2025-03-17 2025-04-16"
    " 2025-05-16 2025-05-31 2025-06-01 2025-06-15 2025-06-16 2025-06-30 2025-07-01 2025-08-20 2025-09-30 2025-10-01"
).split()

# Hour offsets from FEED_START, including pairs that are exactly 1, 3, 14 and 30 days apart.
HOURS = [
    0,
    0.5,
    1,
    24,
    72,
    144,
    217,
    336,
    408,
    720,
    721,
    1056,
    1536,
    1872,
    1873,
    1992,
    2207,
]
FEED_START = datetime(2025, 6, 16)

BAD_FIELDS = [
    *(
        "2025-02-30",
        "2025-2-3",
        "31/12/2024",
        " 2025-01-01",
        "0000-01-01",
        "2025-01-01T10:00:00",
    ),
    *(
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:60",
        "2025-01-01 10:00:00.5",
        "2023-02-29 00:00:00",
    ),
    *(
        "$5",
        "1e3",
        "+5",
        ".5",
        "5.",
        "1000000",
        "999999.9999995",
        "-999999.9999994",
        "0.0000005",
        "007",
        "NaN",
        "٣",
    ),
    *('"1,000"', '""', '"12"', '"open', 'in"side', '"closed"early', '"a""b"'),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _DataGenerator(seed)
    return {
        "raw_accounts": generator.rows(generator.account, 50),
        "raw_subscriptions": generator.rows(generator.subscription, 220),
        "raw_invoices": generator.rows(generator.invoice, 700),
        "raw_exchange_rates": generator.rows(generator.rate, 90),
        "account_changes": generator.feed(generator.account, "account_id", 150),
        "subscription_changes": generator.feed(
            generator.subscription, "subscription_id", 150
        ),
        "invoice_changes": generator.feed(
            lambda: generator.invoice(id_count=60), "invoice_id", 500
        ),
        "csv_lines": generator.csv_lines(),
    }


class _DataGenerator(random.Random):
    def one_of(self, values):
        return None if self.random() < 0.06 else self.choice(values)

    def identifier(self, prefix, id_count):
        return self.one_of(
            [
                f"{prefix}-HOT",
                *(f"{prefix}{self.randrange(id_count)}" for _ in range(5)),
            ]
        )

    def moment(self):
        return FEED_START + timedelta(
            hours=self.choice(HOURS), microseconds=self.choice([0, 0, 0, 1])
        )

    def account(self):
        return {
            "account_id": self.one_of(ACCOUNTS),
            "account_name": self.one_of(NAMES),
            "country": self.one_of(["us", "US", "de", "Fr", " us", "", "öö"]),
            "created_at": self.one_of([f"{day} 23:59:59" for day in DAYS]),
            "status": self.one_of(
                ["active", "ACTIVE", "Trial", "cancelled", "active ", "closed", ""]
            ),
        }

    def subscription(self):
        start, end = sorted(self.choices(DAYS, k=2), reverse=self.random() < 0.1)
        return {
            "subscription_id": self.identifier("S", 300),
            "account_id": self.one_of(ACCOUNTS),
            "plan_name": self.one_of(
                ["starter", "Starter", "pro", "PRO", "enterprise", "pro ", "TOTAL", ""]
            ),
            "plan_interval": self.one_of(
                ["monthly"] * 4 + ["Monthly", "annual", "ANNUAL", "weekly", " annual"]
            ),
            "plan_price": self.one_of(PRICES),
            "start_date": self.one_of([start]),
            "end_date": self.choice([end, end, end, end, None, None, "2099-12-31"]),
            "cancelled_at": self.choice(
                [None, None, None, f"{self.choice(DAYS)} 00:00:00", self.moment()]
            ),
        }

    def invoice(self, id_count=2000):
        invoice_date = date.fromisoformat(self.choice(DAYS))
        return {
            "invoice_id": self.identifier("I", id_count),
            "account_id": self.one_of([*ACCOUNTS, "unknown"]),
            "subscription_id": self.identifier("S", 40),
            "amount": self.one_of(PRICES),
            "currency": self.one_of(
                ["USD", "USD", "usd", "EUR", "eur", "GBP", "CAD", "USD ", ""]
            ),
            "status": self.one_of(
                ["paid", "paid", "PAID", "failed", "Failed", "pending", "void", "paid "]
            ),
            "invoice_date": self.one_of([invoice_date]),
            "paid_at": self.one_of(
                [
                    f"{invoice_date + timedelta(days)} 00:00:00"
                    for days in (-3, 0, 1, 2, 17, 45, 400)
                ]
            ),
        }

    def rate(self):
        return {
            "rate_date": self.one_of(DAYS),
            "currency": self.one_of(
                ["EUR", "EUR", "eur", "GBP", "gbp", "USD", "AUD", ""]
            ),
            "rate_to_usd": self.one_of(["1.1", "1.123457", "0.9", "1.3", "0", "-1"]),
        }

    def rows(self, make_record, num_rows):
        return self.with_copies([make_record() for _ in range(num_rows)])

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def feed(self, make_record, key_column, num_changes):
        changes = []
        for change_id in self.sample(range(-10, 10 * num_changes), num_changes):
            record = make_record()
            changed_at = self.moment()
            is_deleted = self.random() < 0.15
            delay = timedelta(hours=self.choice([0, 0, 1, 24, 25, 260, 2000]))
            metadata = {
                "change_id": change_id,
                "changed_at": changed_at,
                "loaded_at": changed_at + delay,
            }
            payload = {} if is_deleted else record
            changes.append(
                {
                    **metadata,
                    "is_deleted": is_deleted,
                    **payload,
                    key_column: record[key_column] or "",
                }
            )
        return self.with_copies(changes)

    def csv_lines(self):
        files = [
            ("raw_accounts", self.account),
            ("raw_subscriptions", self.subscription),
        ]
        files += [
            ("raw_invoices", self.invoice),
            ("raw_invoices", self.invoice),
            ("raw_exchange_rates", self.rate),
        ]
        lines = []
        for file_index, (table_name, make_record) in enumerate(files):
            header = ",".join(RAW_SCHEMAS[table_name].names)
            file_lines = [
                header,
                *(self.csv_line(make_record()) for _ in range(120)),
                "",
                " ",
                header,
            ]
            file_metadata = {"table_name": table_name, "file_name": f"{file_index}.csv"}
            lines += [
                {**file_metadata, "line_no": line_no, "line": text}
                for line_no, text in enumerate(file_lines, 1)
            ]
        return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]

    def csv_line(self, record):
        fields = [self.csv_field(value) for value in record.values()]
        if self.random() < 0.5:
            fields[self.randrange(len(fields))] = self.choice(BAD_FIELDS)
        return ",".join(self.choice([fields] * 12 + [fields[:-1], [*fields, ""]]))

    def csv_field(self, value):
        if value is None:
            return ""
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL] * 9 + [csv.QUOTE_ALL])
        ).writerow([value])
        return buffer.getvalue().removesuffix("\r\n")
