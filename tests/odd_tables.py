"""Generate a small retail dataset that satisfies key constraints but is otherwise full of edge-case values.

All data, including the malformed CSV lines, is synthetic.
"""

from __future__ import annotations

import random

from stockloom.sources import schemas
from tests.support import day

MAX_INT32 = 2**31 - 1
LAST_DAY = 420

# The last two store, product and promotion IDs sort differently by code point than by UTF-16 code unit.
STORES = ["S1", "S2", "s2", "", 'S,"3"', "S\uff21", "S\U0001f600"]
PRODUCTS = [
    "P1",
    "P2",
    "P3",
    "P4",
    "P5",
    "P1 ",
    " P\r\n6",
    "P\\",
    "P-far-too-long",
    "P\uff21",
    "P\U0001f600",
]
SUPPLIERS = ["V1", "V2", "V3", "V4", "V5", ""]
PROMOTIONS = [f"M{i}" for i in range(40)] + ["M\uff21", "M\U0001f600"]

_MALFORMED_FIELDS = [
    '"1,250"',
    "1e3",
    "+1",
    " 1",
    "1.",
    ".5",
    "-",
    "\u0661",
    "2147483648",
    "9" * 45,
    "10.00",
]
_MALFORMED_FIELDS += [
    "yes",
    "1\n",
    '"open',
    'in"side',
    '"a"b',
    "2024-02-30",
    "2024-1-5",
    "0000-01-01",
    "9.99995",
    "a,b",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Return records for every input table, keyed by table name."""
    generator = _RetailDataGenerator(random.Random(seed))
    return {
        "dim_supplier": generator.suppliers(),
        "dim_store": generator.stores(),
        "dim_product": generator.products(),
        "fact_promotions": generator.promotions(),
        "fact_sales_raw": generator.sales(),
        "fact_inventory": generator.inventory(),
        "fact_orders": generator.orders(),
        "fact_supplier_deliveries": generator.deliveries(),
        "stock_movements": generator.movements(),
        "reorder_policies": generator.policies(),
        "whatif_scenarios": generator.scenarios(),
        "landing_lines": generator.landing_lines(),
    }


class _RetailDataGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pairs = [
            (store, product)
            for store in STORES
            for product in PRODUCTS
            if rng.random() < 0.4
        ]

    def one_of(self, *values: object) -> object:
        return self.chance.choice(values)

    def mostly(
        self, default: object, *edge_cases: object, odds: float = 0.06
    ) -> object:
        """Return null or one of ``edge_cases`` with probability ``odds``, otherwise ``default``."""
        return (
            self.one_of(None, *edge_cases) if self.chance.random() < odds else default
        )

    def some_day(self) -> int:
        return self.chance.randint(1, LAST_DAY)

    def some_pair(self) -> tuple:
        store, product = self.chance.choice(self.pairs)
        return self.mostly(store, "S?"), self.mostly(product, "P?")

    def suppliers(self) -> list:
        names = [
            "Plain",
            'Commas, "quotes"',
            "\U0001f600" * 100,
            "x" * 101,
            "Accént",
            "",
        ]
        return list(
            zip(
                SUPPLIERS,
                names,
                ["Food", None, "FOOD", "Food ", "", "Toys"],
                [4, 9, 0, None, -3, 2],
            )
        )

    def stores(self) -> list:
        regions = ["North", None, "North", "", "r" * 21, "North "]
        return [
            (store, "City", region, "Corner", 100)
            for store, region in zip(STORES, regions)
        ]

    def products(self) -> list:
        prices = [
            (4, 6),
            (8, 12),
            (0.01, 0.05),
            (30, 20),
            (0, 5),
            (None, 5),
            (2, 2.67),
            (-1, None),
        ]
        prices += [(7, "9999999999.99"), (1, 2)]
        suppliers = ["V1", "V2", "V1", "V3", "V1", "V2", "", "V4", "V1", "V5"]
        return [
            (
                product,
                "Name\nbelow",
                self.one_of("Food", "Food ", "", None),
                None,
                None,
                cost,
                price,
                1,
                supplier,
            )
            for product, (cost, price), supplier in zip(PRODUCTS, prices, suppliers)
        ] + [("unsold", "n" * 151, "Toys", None, None, 1, 2, None, "V?")]

    def promotions(self) -> list:
        records = []
        for promotion in PROMOTIONS:
            start = self.one_of(100, 100, 107, self.some_day(), self.some_day())
            end = start + self.one_of(-1, 0, 6, 7, 20, 500)
            discount = self.mostly(self.one_of(0.1, 0.25, 0.5), -0.2, 9.9999)
            cost = self.mostly(25, 0, -5, odds=0.3)
            product = self.mostly(self.one_of(*PRODUCTS[:7]))
            channel = self.one_of("Web", "", None)
            records.append(
                (
                    promotion,
                    product,
                    self.mostly(start),
                    self.mostly(end),
                    discount,
                    "Deal",
                    cost,
                    channel,
                )
            )
        return records

    def sales(self) -> list:
        records = [self._sale(i) for i in range(2200)]
        duplicates = [
            (*sale[:4], *self.one_of(sale, self._sale(0))[4:])
            for sale in self.chance.sample(records, 250)
        ]
        records += duplicates + [records[0]] * 1000 + [(None,) * 11] * 3
        ingest_orders = self.chance.sample(range(-50, 9000), len(records) - 1) + [
            2**63 - 1
        ]
        # Load dates are independent of ingest order.
        return [
            (order, *record, self.chance.randint(60, 200))
            for order, record in zip(ingest_orders, records)
        ]

    def _sale(self, txn_id: int) -> tuple:
        quantity = self.mostly(self.chance.randint(1, 9), 0, -2, 100)
        amounts = (self.mostly(self.one_of(10, 20, 20.05), 0, -30.5) for _ in range(3))
        price = self.mostly(9.99, 0, -1)
        discount = self.mostly(self.one_of(0, 0, 0.1, 0.25), -0.5)
        promotion = self.mostly(None, "", "not-on-file-at-all", *PROMOTIONS, odds=0.3)
        date = self.mostly(self.some_day(), 0, LAST_DAY + 3)
        return (
            self.mostly(txn_id, 7),
            date,
            *self.some_pair(),
            quantity,
            price,
            discount,
            *amounts,
            promotion,
        )

    def inventory(self) -> list:
        records = []
        for store, product in self.pairs:
            end_day = self.one_of(LAST_DAY, LAST_DAY, self.some_day())
            for date in range(max(1, end_day - self.one_of(0, 40, 200)), end_day + 1):
                if self.chance.random() < 0.9:
                    opening = self.one_of(0, 10, 90)
                    received = self.one_of(0, 0, 80)
                    sold = self.one_of(0, 1, 10)
                    counts = (opening, received, sold, opening - sold + received)
                    corrupted = (
                        self.mostly(count, -4, -4, -4, MAX_INT32, -MAX_INT32, odds=0.02)
                        for count in counts
                    )
                    records.append(
                        (
                            date,
                            store,
                            product,
                            *corrupted,
                            self.mostly(sold > opening or date % 9 < 2),
                        )
                    )
        records += [(LAST_DAY, "S?", "unsold"), (1, "S1", "P?", 5, 0, 2, 3, True)]
        return self.chance.sample(records, len(records))

    def orders(self) -> list:
        return [
            (
                f"O{i}" + "0" * self.one_of(0, 0, 0, 15),
                self.mostly(self.one_of(*SUPPLIERS), "V?"),
                *self.some_pair(),
                self.mostly(300 + i // 2),
                self.mostly(40, 0, -5, MAX_INT32, odds=0.15),
                self.mostly(305 + i // 2),
            )
            for i in range(260)
        ]

    def deliveries(self) -> list:
        return [
            (
                f"O{i}",
                self.mostly(self.one_of(*SUPPLIERS), "V?"),
                self.mostly(305 + i // 2),
                self.mostly(305 + i // 2 + self.one_of(-9, -1, 0, 0, 1, 4, 60)),
                *(self.mostly(quantity, 0, -1, MAX_INT32) for quantity in (40, 38, 1)),
            )
            for i in range(20, 280)
        ]

    def movements(self) -> list:
        records = [
            (
                i,
                self.mostly(self.chance.randint(90, 140)),
                *self.some_pair(),
                self.mostly(self.chance.randint(0, 9), -3, MAX_INT32),
                self.mostly(self.one_of(0, 0, 0, 20), -3, MAX_INT32),
            )
            for i in range(900)
        ] + [(900, 100, "S1", "unsold", 2, 2)]
        return records + self.chance.sample(records, 60) + [records[1]] * 400

    def policies(self) -> list:
        settings = ((12, 0, -1), (9.5, 0, -1), (25, 0, MAX_INT32), (3, 0, 1, MAX_INT32))
        pairs = [*self.pairs[2:], ("S1", "unsold"), ("S2", "unsold")]
        return [
            (*pair, *(self.mostly(*setting, odds=0.12) for setting in settings))
            for pair in pairs
        ]

    def scenarios(self) -> list:
        return [
            ("usual", 0.1, 0.15, 5, 0.95),
            ("lowest", -0.2, 0.0, 1, 0.8),
            ("highest", 0.5, 0.4, 15, 0.99),
            ("certain", 0.1, 0.15, 5, 1.0),
            ("unknown", None, 0.15, 5, 0.95),
            ("not a number", 0.1, float("nan"), 5, 0.95),
        ]

    def landing_lines(self) -> list:
        lines = []
        for file_no in range(70):
            feed, schema = self.one_of(
                ("sales", schemas.SALES), ("inventory", schemas.INVENTORY)
            )
            header = self.mostly(
                ",".join(schema.names), 'broken"header', 'a,"b,""c""",', odds=0.1
            )
            file_lines = [
                header,
                *(self._line(feed) for _ in range(self.one_of(0, 1, 3, 8))),
            ]
            numbered = enumerate(file_lines, start=1)
            lines += [
                (feed, f"upload-{file_no}.csv", line_no, text)
                for line_no, text in numbered
                if text is not None
            ]
        return [
            (line_id, *line)
            for line_id, line in zip(self.chance.sample(range(9000), len(lines)), lines)
        ]

    def _line(self, feed: str) -> str:
        date, (store, product) = str(
            day(LAST_DAY - self.chance.randint(-2, 5))
        ), self.chance.choice(self.pairs[:8])
        if feed == "sales":
            profit = self.one_of("4", "-0.005", "1.005", "0." + "4" * 50, "007.10")
            values = [
                "9223372036854775807",
                date,
                store,
                product,
                "2",
                "9.99",
                "0.12345",
                "20",
                "16",
                profit,
                "",
            ]
        else:
            values = [
                date,
                store,
                product,
                "10",
                "-0",
                "1",
                self.one_of("9", "009"),
                self.one_of("TRUE", "false"),
            ]
        fields = [self._quoted(self.mostly(value) or "") for value in values]
        if self.chance.random() < 0.25:
            fields[self.chance.randrange(len(fields))] = self.chance.choice(
                _MALFORMED_FIELDS
            )
        return (
            self.mostly(
                ",".join(fields), "too,few", '"' + 'ab""' * 5000 + '"', odds=0.04
            )
            or ""
        )

    def _quoted(self, value: str) -> str:
        needs_quotes = '"' in value or "," in value or self.chance.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value
