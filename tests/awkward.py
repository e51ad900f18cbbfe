"""Synthetic tables covering edge cases: skewed keys, ties, missing values and malformed text."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta

from ordermart.schema import EXPORT_COLUMNS

MISSING_VALUES = [None, "", "NA", "#N/A N/A", "null"]
EDGE_CASE_TEXT = [
    " ",
    " NA",
    "na",
    "Unknown",
    'say "hi", twice',
    "a\\",
    '\\"',
    "#x",
    "é",
    "e\u0301",
    "😀",
]
LINE_BREAKS = ["two\nlines", "cr\rlf\r\n"]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "5.",
    ".5",
    " +2.75 ",
    "-1.5",
    "1.2E+01",
    "1e9",
    "1e400",
    "12,50",
    "NAN",
]
EDGE_CASE_NUMBERS += ["inf", "5d", "0x10", "5\t", "٣", "-", "."]
EDGE_CASE_DATES = [
    "2024-02-29",
    "2023-02-29",
    "1677-12-31",
    "2262-01-01",
    "9999-12-31",
    "2023-1-5",
]
EDGE_CASE_DATES += [
    "2023-03-12 02:30:00",
    "2023-03-11 23:59:59",
    "2023-01-05 24:00:00",
    "2023-01-05 ",
]
EDGE_CASE_DATES += [
    "2023-01-05T10:00:00",
    "2023-01-05 10:00",
    "2023-01-05 23:59:60",
    "31.01.2024",
]
STATUSES = ["Delivered", "Pending", "In Transit", "Cancelled", "Returned"] * 2
STATUSES += ["delivered", "PENDING", "in transit", "DELIVERED", "Pending "]
PRICES = ["2.5", "10", "10.0", "40", "-1.015"]
NAMES = [
    "Acme Ltd",
    "ACME, Ltd.",
    "Acne Ltd",
    "Acmee Ltd",
    "Amce Ltd",
    "Åkme Ltd",
    "A",
    "B",
    "AB",
]
NAMES += ["😀 Co", "😁 Co", " . ", "un known"]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    return {
        "stg_erp_raw": generator.export(),
        "stg_erp_delta": generator.feed(),
        "erp_export_lines": generator.lines(),
        "dw_fact_sales": generator.fact(),
        "dw_dim_customer": generator.dimension("customer_key", "customer_id", "C", 25),
        "dw_dim_product": generator.dimension("product_key", "material_code", "M", 40),
        "dw_dim_vendor": generator.dimension("vendor_key", "vendor_id", "V", 30),
        "dw_dim_plant": generator.dimension("plant_key", "plant_code", "0", 3),
        **generator.supply(),
    }


class _TableGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def hot(self, size: int) -> int:
        """Draw a skewed key: 1 a third of the time, otherwise uniform from 1 to ``size``."""
        return 1 if self.random() < 1 / 3 else self.randint(1, size)

    def text(self, *choices: str) -> str | None:
        return self.mostly(
            self.choice(choices), MISSING_VALUES * 2 + EDGE_CASE_TEXT + LINE_BREAKS
        )

    def order(self, num_orders: int) -> dict:
        order_date = date(
            self.choice([2021, 2023, 2023, 2024]),
            self.randint(1, 6),
            self.randint(9, 13),
        )
        ship_date = f"{order_date + timedelta(self.randint(-2, 5))}{self.choice(['', ' 01:00:00'])}"
        numeric_edge_cases = EDGE_CASE_NUMBERS + MISSING_VALUES * 3
        return {
            "order_id": self.text(f"O{self.hot(num_orders)}"),
            "document_date": self.mostly(
                str(order_date), EDGE_CASE_DATES + MISSING_VALUES, 0.08
            ),
            "ship_date": self.mostly(ship_date, EDGE_CASE_DATES + MISSING_VALUES, 0.08),
            "customer_id": self.text(f"C{self.hot(40)}"),
            "customer_name": self.text(*NAMES, *[f"Firm {self.randint(1, 300)}"] * 20),
            "region": self.text("EMEA", "EMEA", "APAC"),
            "country": self.text("DE", "DE", "FR"),
            "sales_segment": self.text("Retail"),
            "material_code": self.text(f"M{self.hot(50)}"),
            "material_desc": self.text(
                'Bolt 1/8"', "Nut, boxed", 'long "text", ' * 3000
            ),
            "category": self.text("Parts", "Tools, Cutting"),
            "vendor_id": self.text(f"V{self.hot(40)}"),
            "plant_code": self.text("01", "02", "2"),
            "profit_center": self.text("PC1", "PC2"),
            "fulfillment_status": self.text(*STATUSES),
            "currency": self.text("USD"),
            "quantity": self.mostly(str(self.randint(-1, 9)), numeric_edge_cases),
            "unit_price_usd": self.mostly(self.choice(PRICES), numeric_edge_cases),
            "discount_pct": self.mostly(
                self.choice(["0", "0.125", "1", "1.5"]), numeric_edge_cases
            ),
            "sap_batch_id": self.text(f"B{self.hot(150)}"),
        }

    def export(self) -> list[dict]:
        rows = [self.order(900) for _ in range(500)]
        rows += self.choices(rows, k=30)
        row_numbers = self.sample(range(-50, 5000), len(rows))
        return [{**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers)]

    def feed(self) -> list[dict]:
        rows = []
        for change_no in self.sample(range(1000), 400):
            changed_at = datetime(2023, 3, self.randint(1, 22), self.choice([0, 2, 23]))
            exported_at = changed_at.replace(hour=6) + timedelta(
                self.mostly(1, [3, 12])
            )
            metadata = {
                "change_no": change_no,
                "changed_at": changed_at,
                "exported_at": exported_at,
            }
            rows.append({**self.order(90), **metadata})
        return rows + [rows[0]] * 40 + self.choices(rows, k=20)

    def lines(self) -> list[dict]:
        columns = list(EXPORT_COLUMNS)
        headers = {
            "plain.csv": columns,
            "with space+sign%41.csv": self.sample(columns, len(columns)),
            "extra.csv": ["note", *columns, "order_id"],
            "fewer.csv": [name for name in columns if name != "region"],
            "lacking.csv": columns[2:],
            "upper.csv": [name.upper() for name in columns],
        }
        files = {name: self.file(header) for name, header in headers.items()}
        files["marked.csv"] = [
            "\ufeff" + files["plain.csv"][0],
            *files["plain.csv"][1:],
        ]
        files["late header.csv"] = ["", "", *files["marked.csv"]]
        files["header only.csv"] = [",".join(columns), ""]
        for name in ("_b.csv", ".c.csv", "escaped-d.txt", "a/b:[c].gz"):
            files[name] = files["plain.csv"][:4]
        files["blank.csv"] = [""]
        files["broken header.csv"] = ['"' + ",".join(columns), "O1"]
        return [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
        ]

    def file(self, header: list[str]) -> list[str]:
        def format_csv_line(fields: list) -> str:
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(fields)
            return buffer.getvalue().replace("\r", "").replace("\n", "")

        lines = [format_csv_line(header)]
        for _ in range(30):
            order = self.order(20)
            valid_line = format_csv_line([order.pop(name, "other") for name in header])
            malformed_lines = [
                valid_line[: self.randint(1, 90)],
                valid_line + ",",
                '"O"1,x',
                'O"1,x"',
                "",
                " ",
                '""',
            ]
            lines.append(self.mostly(valid_line, malformed_lines, 0.4))
        return lines

    def fact(self) -> list[dict]:
        rows = []
        for order_no in range(30, 430):
            year = self.choice([2019, 2020, 2021, 2023])
            order_date = date(year, self.randint(2, 9), self.randint(1, 3))
            price = self.mostly(self.choice([2.5, 10.0]), [None, 0.0, -0.0, -4.0])
            days_to_ship = self.mostly(self.randint(0, 4), [400])
            product_key = self.hot(45)
            rows.append(
                {
                    "order_id": f"O{order_no}",
                    "order_date_key": int(f"{order_date:%Y%m%d}"),
                    "ship_date_key": int(
                        f"{order_date + timedelta(days_to_ship):%Y%m%d}"
                    ),
                    "customer_key": self.mostly(self.hot(30), [None, -7, 2**40]),
                    "product_key": self.mostly(product_key, [None]),
                    "vendor_key": self.mostly(
                        product_key * 2 // 3 + self.mostly(0, [1]), [None]
                    ),
                    "plant_key": self.mostly(self.hot(3), [None, 9]),
                    "profit_center": self.text("PC1", "PC2"),
                    "fulfillment_status": self.text(*STATUSES),
                    "currency": self.text("USD"),
                    "quantity": self.randint(-2, 4),
                    "unit_price_usd": price,
                    "discount_pct": self.mostly(
                        self.choice([0.0, 0.25]), [None, 1.0, 1.5]
                    ),
                    "days_to_ship": days_to_ship,
                    "sap_batch_id": self.text("B1"),
                }
            )
        return rows

    def supply(self) -> dict[str, list[dict]]:
        def random_date() -> date | None:
            return self.mostly(
                date(2022, 12, 26) + timedelta(self.randint(0, 7)), [None]
            )

        def random_keys() -> dict:
            keys = {"product_key": self.hot(30), "plant_key": self.hot(3)}
            return {name: self.mostly(key, [None]) for name, key in keys.items()}

        def random_quantity() -> int | None:
            return self.mostly(self.randint(-1, 4), [None])

        def make_purchase() -> dict:
            dates = {"ordered_date": random_date(), "due_date": random_date()}
            dates["received_date"] = self.choice([random_date(), None])
            cost = self.choice([1.25, 1.25, 7.1, 0.0, None])
            return {
                **random_keys(),
                **dates,
                "quantity": random_quantity(),
                "unit_cost_usd": cost,
            }

        def make_delivery() -> dict:
            order_id = self.mostly(f"O{30 + self.hot(400)}", [None, "o31"])
            return {
                "order_id": order_id,
                "delivered_date": random_date(),
                "quantity": random_quantity(),
            }

        deliveries = [{"delivery_no": n, **make_delivery()} for n in range(900)]
        promises = [
            {"order_id": f"O{n}", "promised_date": random_date()} for n in range(400)
        ]
        return {
            "scm_order_promises": promises,
            "scm_deliveries": deliveries + deliveries[::5],
            "scm_purchase_orders": [
                {"purchase_no": n, **make_purchase()} for n in range(500)
            ],
            "scm_stock": [
                {"bin_no": n, **random_keys(), "on_hand": random_quantity()}
                for n in range(40)
            ],
        }

    def dimension(
        self, surrogate_key: str, natural_key: str, prefix: str, size: int
    ) -> list[dict]:
        ids = [f"{prefix}{n}" for n in range(1, size)] + [None, None, f"{prefix}1"]
        name_columns = ("product_line", "vendor_name", "plant_name")
        return [
            self.order(1)
            | {column: self.text("Name") for column in name_columns}
            | {surrogate_key: n, natural_key: id_}
            for n, id_ in enumerate(self.sample(ids, len(ids)), start=1)
        ]
