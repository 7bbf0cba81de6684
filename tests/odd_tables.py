"""Generate small e-commerce tables with many ties, boundary values and malformed records.

All data is synthetic, including the corrupted lines. Timestamps fall on a ten-minute grid with
±1 ms of jitter, so that gaps of exactly 30 minutes, 120 minutes or a day are common.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clicktide.functions.clock import (
    DAY_MS,
    HOUR_MS,
    LONG_MAX,
    LONG_MIN,
    MINUTE_MS,
    utc_ms,
)
from clicktide.functions.lines import LINE_FIELDS

STEP_MS = 10 * MINUTE_MS
TIME = pa.timestamp("ms", tz="UTC")
TEXT, NUMBER = pa.string(), pa.int64()

# First retained offset per (topic, partition). '007' must not be read back as a number.
PARTITIONS = {("site", 0): 95, ("site", 1): 2**33, ("007", 0): 0, ("a b/ü=%", 2): 7}
LISTED_PRODUCTS = [
    "Acme,Tea",
    'Acme,"Soap, 12"" Tin"',
    "Café,Crème",
    "Zed,\U0001f600",
    "Zed,～",
    "B,1",
]
PRODUCTS = (
    LISTED_PRODUCTS
    + ["Acme,Tea"] * 4
    + ["acme,tea", " Acme,Tea", "Café,Crème", "New,1"]
)
ACTIONS = ["page_view"] * 8 + ["add_to_cart"] * 4 + ["purchase"] * 3
ACTIONS += ["remove_from_cart", "Purchase", ""]
VISITORS = ["Visitor-0"] * 6 + [f"Visitor-{number}" for number in range(1, 12)] + [""]
PAGES = [f"Page-{number}" for number in range(6)] + [""]
SOURCES = ["Search", "Mail", "Prixomètre", "Silent"]
REFERRERS = ["Internal"] * 6 + SOURCES[:3] + ["search ", "internal", ""]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    -HOUR_MS,
    -HOUR_MS - 1,
    1742300000,
    utc_ms("2026-03-18"),
    LONG_MAX,
    LONG_MIN,
]

LINE_MUTATIONS = [
    lambda line: line + "\t\t\n",
    lambda line: line + "\r\n",
    lambda line: line + "\n\n",
    lambda line: line,
    lambda line: "+" + line + "\n",
    lambda line: " " + line + "\n",
    lambda line: "9" * 9 + line + "\n",
    lambda line: line.replace("\t", ".0\t", 1) + "\n",
    lambda line: line.replace("\t", "\n\t", 1) + "\n",
    lambda line: line.replace("1", "١", 1) + "\n",
    lambda line: line.rpartition("\t")[0] + "\t\n",
    lambda line: line + "\textra\n",
    lambda line: "\t\t\n",
    lambda line: "",
]


class EdgeCaseTableGenerator:
    """Generates reproducible random tables from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, output_dir: Path, empty: bool = False) -> None:
        """Write one Parquet file per table. If `empty` is true, write only the schemas."""
        text_columns = dict.fromkeys(LINE_FIELDS[1:], TEXT)
        partition_columns = {"topic": TEXT, "kafka_partition": NUMBER}
        schemas = {
            "weblog_messages": partition_columns
            | {
                "msg_offset": NUMBER,
                "broker_ts": TIME,
                "msg_key": TEXT,
                "msg_value": TEXT,
            },
            "offset_ranges": {"batch_ts": TIME, **partition_columns}
            | {"from_offset": NUMBER, "until_offset": NUMBER},
            "master_activity": {
                "timestamp_hour": NUMBER,
                **text_columns,
                **partition_columns,
            }
            | {"from_offset": TEXT, "until_offset": TEXT},
            "weblog_records": {"record_id": NUMBER, "event_ms": NUMBER, **text_columns},
            "weblog_files": {"file_name": TEXT, "modified_ts": TIME, "body": TEXT},
            "product_list": {"product": TEXT, "brand": TEXT},
            "referrer_list": {"referrer": TEXT},
        }
        for name, columns in schemas.items():
            rows = [
                dict(zip(columns, row, strict=True)) for row in getattr(self, name)()
            ]
            self.random.shuffle(rows)
            table = pa.Table.from_pylist([] if empty else rows, pa.schema(columns))
            pq.write_table(
                table, output_dir / f"{name}.parquet", coerce_timestamps="us"
            )

    def weblog_messages(self) -> list[tuple]:
        rows, values = [], [None]
        for (topic, partition), offset in PARTITIONS.items():
            starts = (
                ["2025-03-16 20:00"] + ["2025-03-18 16:00"] * 3 + ["2025-03-19 16:00"]
            )
            for arrival_ms in sorted(
                self._time(self.random.choice(starts), 8) for _ in range(150)
            ):
                delay_ms = self.random.choice([0] * 8 + [STEP_MS, 3 * HOUR_MS, DAY_MS])
                delay_ms += self.random.choice([0] * 6 + [2 * HOUR_MS, -2 * HOUR_MS])
                values.append(self._line(arrival_ms - delay_ms))
                value = (
                    self.random.choice(values[-30:] + [None])
                    if self._rare()
                    else values[-1]
                )
                rows.append((topic, partition, offset, arrival_ms, None, value))
                offset += 3 if self._rare() else 1
        return self._with_copies(rows)

    def offset_ranges(self) -> list[tuple]:
        rows = []
        for (topic, partition), start in PARTITIONS.items():
            for batch in range(30):
                start += self.random.choice([0] * 6 + [1, -4, -20])
                end = start + self.random.choice([0, 3, 5, 10, 20])
                batch_ms = utc_ms("2025-03-16 22:00") + batch * 2 * STEP_MS
                rows.append((batch_ms, topic, partition, start, end))
                start = end
        rows.append((utc_ms("2025-03-19"), "site", 1, 0, 2**40))
        rows.append((utc_ms("2025-03-19"), "site", 0, 120, 110))
        return self._with_copies(rows)

    def master_activity(self) -> list[tuple]:
        partition_offsets = list(PARTITIONS.items())[:3] + [(("retired", 5), 0)]
        starts = [
            "2025-03-09 22:00",
            "2025-03-13 22:00",
            "2025-03-16 16:00",
            "2025-03-16 21:00",
        ]
        rows = []
        for i in range(500):
            (topic, partition), first_offset = self.random.choice(partition_offsets)
            until_offset = str(
                first_offset + self.random.choice([0, 3, 5, 10, 25]) - (i % 2) * 50
            )
            if self._rare():
                until_offset = self.random.choice(
                    ["x", "", "9999.0", " 9999", f"+{until_offset}"]
                )
            ms = self._maybe_wild(self._time(self.random.choice(starts), 4))
            fields = self._nullable(self._fields())
            if self.random.random() < 0.5:
                fields[3] = f"Visitor-{self.random.randrange(12, 60)}"
            rows.append(
                (truncate_to_hour(ms), *fields, topic, partition, None, until_offset)
            )
        for visitor, hours in {
            "Visitor-crawler": 24,
            "Visitor-almost": 23,
            "": 24,
        }.items():
            for hour in range(hours):
                navigation_fields = (
                    f"Page-{hour + 5}",
                    visitor,
                    f"Page-{hour + 6 + hour // 4 * 100}",
                )
                ms = utc_ms("2025-03-16") + hour * HOUR_MS
                rows.append(
                    (
                        ms,
                        "Internal",
                        "page_view",
                        *navigation_fields,
                        "B,1",
                        "site",
                        0,
                        None,
                        "9",
                    )
                )
        return self._with_copies(rows)

    def weblog_records(self) -> list[tuple]:
        starts = [
            "2025-02-20 22:00",
            "2025-02-21 22:00",
            "2025-02-27 22:00",
            "1969-12-31 22:00",
        ]
        timestamps = (
            self._maybe_wild(self._time(self.random.choice(starts), 4))
            for _ in range(700)
        )
        hits = [(ms, *self._nullable(self._fields())) for ms in timestamps]
        for visitor, interval_ms in {
            "Visitor-fast": 3000,
            "Visitor-slow": 3158,
        }.items():
            for i in range(30):
                ms = utc_ms("2025-02-20") + i * interval_ms - 45_000
                hits.append((ms, "", "page_view", "", visitor, "Page-1", "B,1"))
        hits = self._with_copies(hits)
        ids = self.random.sample(range(10**10, 10**10 + 10**4), len(hits))
        return [(record_id, *hit) for record_id, hit in zip(ids, hits)]

    def weblog_files(self) -> list[tuple]:
        rows = []
        for name in [
            "a.tsv",
            "001",
            "_hidden",
            "dir/b c+%41.tsv",
            "ü[1].tsv",
            "",
            "long" * 80,
        ]:
            for upload_hour in self.random.sample(range(48), self.random.randint(1, 3)):
                body = "".join(
                    self._line(self._time("2025-03-01", 3)) for _ in range(12)
                )
                bom = "\N{BYTE ORDER MARK}"
                header = "ms\ta\tb\tc\td\te\tf\n"
                variants = [
                    bom + body,
                    bom * 2 + body,
                    header + body * 2,
                    body[:-3],
                    "",
                    None,
                ]
                variants += [
                    body.replace("\n", ending) for ending in ("\n", "\r\n", "\r")
                ]
                modified_ms = utc_ms("2025-03-01") + upload_hour * HOUR_MS
                rows.append((name, modified_ms, self.random.choice(variants)))
        return self._with_copies(rows)

    def product_list(self) -> list[tuple]:
        branded_products = LISTED_PRODUCTS[:-1] + ["ACME,Tea", "Un,seen"]
        rows = [(product, product.split(",")[0]) for product in branded_products]
        return rows + rows[:2] + [(LISTED_PRODUCTS[-1], None)]

    def referrer_list(self) -> list[tuple]:
        return [(referrer,) for referrer in ["Internal", *SOURCES, SOURCES[0]]]

    def _rare(self) -> bool:
        return self.random.random() < 0.1

    def _time(self, start: str, hours: int) -> int:
        steps = self.random.randrange(hours * HOUR_MS // STEP_MS)
        return (
            utc_ms(start)
            + steps * STEP_MS
            + self.random.choice([0] * 5 + [1, -1, -24_000])
        )

    def _maybe_wild(self, ms: int) -> int:
        return (
            self.random.choice(EDGE_CASE_TIMESTAMPS)
            if self.random.random() < 0.03
            else ms
        )

    def _fields(self) -> list[str]:
        pools = (REFERRERS, ACTIONS, PAGES, VISITORS, PAGES, PRODUCTS)
        return [self.random.choice(pool) for pool in pools]

    def _nullable(self, fields: list[str]) -> list[str | None]:
        return [
            (
                self.random.choice([None, None, "", field + "\n", "\t" + field])
                if self.random.random() < 0.05
                else field
            )
            for field in fields
        ]

    def _line(self, ms: int) -> str:
        fields = self._fields()
        if self._rare():
            fields[3] = f"Visitor-new-{self.random.randrange(8)}"
        line = "\t".join([str(self._maybe_wild(ms)), *fields])
        return self.random.choice(LINE_MUTATIONS)(line) if self._rare() else line + "\n"

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + [row for row in rows if self._rare()]


def truncate_to_hour(ms: int) -> int:
    """Truncate epoch milliseconds to the hour, rounding toward zero."""
    return abs(ms) // HOUR_MS * HOUR_MS * (1 if ms >= 0 else -1)
