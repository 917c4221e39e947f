"""Small edge-case tables with nulls, NaN, ties and duplicates, skewed so one key has a third of the rows.

All data, including the e-mail addresses and the malformed text, is synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tablewright.plans.credit.records import BEHAVIOURS, LOOKBACK_PERIODS
from tablewright.sources.tables import SCHEMAS
from tests.awkward_files import FILES, PAGES
from tests.support import INF, NAN, make_arrow_table

HISTORY_COLUMNS = [
    f"{behaviour}_{period}" for behaviour in BEHAVIOURS for period in LOOKBACK_PERIODS
]
CREDIT_SCHEMA = (
    "custid bigint, saved_index bigint, status int, overdue_count bigint, form_version bigint,"
    " bureau_score double, behavior_score double, monthly_income double, debt_ratio double,"
    " credit_limit double, utilization double, rent_share double, legacy_score double,"
    " application_no string, bank_name string, city_tier string, job_type string,"
    " sales_channel string, last_query_day string, remark string, "
) + ", ".join(f"{name} double" for name in HISTORY_COLUMNS)
LOG_LINES = [
    None,
    "",
    " \t\r",
    "id date qty amt",
    "7 20220101 1",
    "7 20220101 1 2.5 7 20220101 1 2.5",
    "0007\t20220131\x0b-2   -3.50 \r",
    "7 20220101 1 2.5",
    "７ 20220101 1 2.5",
    "1234567890123456789 20220101 1 2.5",
    "999999999999999999 20240229 999999999 999999999999999.25",
    "8 20230229 1 2.5",
    "8 00000101 1 2.5",
    "8 2022011 1 2.5",
    "8 20220101 1.0 2.5",
    "8 20220101 NA 2,5",
    "8 20220101 1 2,5",
    "8 20220101 1 2.",
    "9 20220601 0 1\n",
]
CONTACTS = [
    None,
    "",
    " , ",
    "a@b.example",
    "Ann.Lee+x@Mail.Example.ORG,\tbo@example.org\n",
    "\U0001f600\U0001f600 é ann@example.com ann@example.com",
    "a@b.commx@c.de a@b@example.net kK@example.ſe",
    "$1 \\1 nobody at example dot org",
    "x" * 5_000 + " last@example.org",
]
BOOKINGS = [
    None,
    "",
    "unknown",
    " 2023-01-31 ",
    "\t2023-01-31",
    "2023-01-31\n",
    "2023-1-31",
    "2023-02-29",
    "0000-01-01",
    "2023-03-12 02:30:00",
    "2024-01-01 00:00:01",
    "2023-12-31 24:00:00",
    "20240229",
    "3/5/2023",
    "13/05/2023",
    "13/13/2023",
    "Mar 5, 2023 9:05 PM",
    "Dec 31, 2023 12:00 AM",
    "Mar 5, 2023 13:05 PM",
]
PERIODS = [
    None,
    "",
    " 2023 ",
    "1000",
    "0999",
    "3000",
    "2999-12",
    "2023-7",
    "2023-07",
    "2023-13",
]
PERIODS += [
    "2023-00",
    "2021q4",
    "2023-Q3",
    "2023Q5",
    "2023Q0",
    "\t2023",
    "2023\n",
    "２０２３",
    "2023-",
]
NAMES = [None, "", "o'neil-SMITH, élan", "Straße", "aßßb", "\U0001f600ab3cd", "李 LI"]
ZONES = [
    None,
    "UTC",
    "utc",
    "EST",
    "+02:00",
    "Local/Unset",
    "Europe/berlin",
    " Europe/Berlin",
    *["Europe/Berlin", "America/New_York", "Australia/Lord_Howe", "Australia/Sydney"]
    * 3,
]
# Local times shortly before DST transitions in the time zones above.
DST_TRANSITIONS = [
    datetime(2023, 3, 12, 1, 45),
    datetime(2023, 4, 2, 1, 15),
    datetime(2023, 10, 1, 1, 45),
    datetime(2023, 10, 29, 1, 45),
    datetime(2023, 11, 5, 0, 45),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)

    def one_of(*values: object) -> object:
        return rng.choice(values)

    def skewed_key(num_keys: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(num_keys)

    def random_double(low: int = -8, high: int = 160) -> float | None:
        value = rng.randint(low, high) / 4
        return one_of(None, NAN, INF, -INF, 0.0) if rng.random() < 0.15 else value

    def write_table(
        name: str,
        num_rows: int,
        make_row: Callable[[int], Sequence],
        duplicates: int = 0,
        schema: str = "",
    ) -> None:
        rows = [make_row(index) for index in range(num_rows)]
        rows += rng.choices(rows[: num_rows // 2], k=duplicates)
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(schema or SCHEMAS[name], rows),
            output_dir / f"{name}.parquet",
        )

    def make_purchase(_: int) -> tuple:
        valid_ymd = one_of(20220101, 20220131, 20220201, 20220228, 20240229, 20231231)
        ymd = one_of(
            None, 0, -20220101, 220415, 20220230, 20221301, 2**31 - 1, *[valid_ymd] * 20
        )
        qty = -1 if ymd == 20231231 else one_of(None, 0, -1, 1, 2, 3)
        return (
            skewed_key(60),
            ymd,
            qty,
            random_double(),
            date(2022, 1, 1) + timedelta(rng.randrange(90)),
        )

    def make_log_line(index: int) -> tuple:
        valid_line = f"{skewed_key(20)} 20220{rng.randint(1, 3)}1{rng.randint(0, 3)} {rng.randint(-1, 3)} 1.5"
        return (
            index % 3,
            index,
            LOG_LINES[index] if index < len(LOG_LINES) else valid_line,
        )

    def make_credit_record(index: int) -> tuple:
        score = random_double(2000, 2800)
        income = random_double(0, 4000)
        status = one_of(None, 2, 0, 1, *[int(bool(score and score < 580))] * 6)
        numeric_values = (
            score,
            random_double(),
            income,
            random_double(0, 4),
            income and income * 3,
            random_double(0, 1),
        )
        string_values = [
            one_of(None, "", "null", "甲", "a", "A", " a", 'x,"y"') for _ in range(7)
        ]
        constant_values = (one_of(None, 0.1, 0.1), one_of(None, NAN))
        counts = (one_of(None, 0, 0, 1, 5), 3)
        history = [random_double() for _ in HISTORY_COLUMNS]
        return (
            index,
            index % 7,
            status,
            *counts,
            *numeric_values,
            *constant_values,
            *string_values,
            *history,
        )

    def make_bill(index: int) -> tuple:
        if index % 9 == 0:
            return index, 2, None, one_of(None, NAN), 0.1, "No", None, "Lunch", 2
        if index % 50 == 1:
            return index, 2**62 + index // 150, 3, 0.3, 0.125, "No", "Mon", "Lunch", 3
        smoker = one_of(None, "", "no", "Yes ", *["No", "Yes"] * 4)
        day = one_of(None, "All", "SAT", *["Sat", "Sun", "Mon"] * 3)
        party_size = one_of(None, -1, 0, 1, 2, 2, 3, 4, 5, 6, 40)
        amounts = random_double(), random_double(-1, 24)
        meal = one_of(None, "lunch", *["Lunch", "Dinner"] * 3)
        return (
            index,
            skewed_key(25),
            one_of(None, skewed_key(80)),
            *amounts,
            smoker,
            day,
            meal,
            party_size,
        )

    def make_stock_close(index: int) -> tuple:
        ticker_index = skewed_key(7)
        day = date(2021, 11, 1) + timedelta(
            rng.randrange(450 if ticker_index == 1 else 80)
        )
        price = {2: 7.1, 3: one_of(None, NAN)}.get(ticker_index, random_double(0))
        ticker = (
            f"one{index}"
            if index < 3
            else ["a", "A", "É", "b ", "b", "", "Z"][ticker_index]
        )
        return index, ticker, day, price, one_of(None, 1, 1, 1, 1, 2)

    def make_reading(index: int) -> tuple:
        sensor_index = skewed_key(len(DST_TRANSITIONS))
        offset = timedelta(minutes=rng.randrange(80), microseconds=one_of(0, 0, 1, -1))
        timestamp = one_of(None, *[DST_TRANSITIONS[sensor_index] + offset] * 15)
        sensor = one_of(
            None, *[["pump", "Pump", "", "fan", "kühler"][sensor_index]] * 15
        )
        if index < 3:
            sensor = "old"
            timestamp = datetime(1969, 12, 31, 23, 32) + index * timedelta(minutes=23)
        deviations = [
            one_of(-999.0, -1000.0, *[random_double(-16, 16)] * 8) for _ in range(3)
        ]
        return (
            index,
            sensor,
            timestamp,
            one_of(*ZONES),
            random_double(),
            *deviations,
            one_of(None, -2, 5, 300),
        )

    quarter_keys = [
        (area, year, quarter, vintage)
        for area in range(8)
        for year in (999, *range(2019, 2024))[: 6 if area == 1 else 1 + area % 3]
        for quarter in range(1, 6)
        for vintage in range(1, 4)
        if rng.random() < 0.6
    ]

    def make_macro_quarter(index: int) -> tuple:
        area, *_, vintage = quarter_keys[index]
        inflation = random_double()
        rate = {2: 0.1, 5: inflation and 2 * inflation}.get(area, random_double())
        output = one_of(random_double(), 100.0, 100 + vintage * 1e-4)
        return (
            *quarter_keys[index],
            output,
            inflation,
            random_double(),
            random_double(),
            random_double(),
            rate,
        )

    def make_passenger(index: int) -> tuple:
        route = [one_of(None, 0, 1, 2, 3, 4) for _ in range(rng.randrange(5))]
        return (
            *(index, one_of(None, 0, 1), one_of(None, 0, 1, 2, 3, 3)),
            one_of(
                18.0,
                25.0,
                100.0,
                100.5,
                30.0,
                30.0,
                random_double(0, 400),
                random_double(0, 400),
            ),
            *(
                one_of(None, 0, 1),
                random_double(),
                one_of(None, "", "male", "FEMALE", " male", "1"),
            ),
            *(one_of(None, "", "W", "w", "N ", "E", "N", "É"), one_of(*NAMES)),
            *(CONTACTS[index % len(CONTACTS)], BOOKINGS[index % len(BOOKINGS)]),
            one_of(None, route, route, route),
        )

    def make_matrix_cell(_: int) -> tuple:
        matrix_id = skewed_key(5)
        side = "a" if matrix_id == 4 else one_of("a", "b", "b", "a", "c")
        return (
            matrix_id,
            side,
            rng.randint(-1, 11),
            skewed_key(12) - 1,
            random_double(-4, 4),
        )

    def make_track_point(index: int) -> tuple:
        track_id = 100 + index if index < 3 else skewed_key(8)
        coordinates = (
            (1.5, -2.0)
            if track_id == 2
            else (random_double(-4, 4), random_double(-4, 4))
        )
        return index, track_id, rng.randrange(25), *coordinates

    def make_embedding(index: int) -> tuple:
        vector = [rng.uniform(-1, 1) for _ in range(64)]
        edge_cases = [
            None,
            [],
            [2.5],
            vector[:63],
            [*vector[:63], None],
            [*vector[:63], NAN],
            [INF] * 64,
        ]
        return (
            index,
            edge_cases[index] if index < len(edge_cases) else vector,
            one_of(None, 0, 1, 1),
        )

    write_table("purchases", 400, make_purchase, duplicates=60)
    write_table("purchase_log", 150, make_log_line, duplicates=40)
    write_table("credit_records", 200, make_credit_record, schema=CREDIT_SCHEMA)
    write_table("bills", 400, make_bill)
    write_table("stock_closes", 600, make_stock_close)
    write_table(
        "index_closes",
        300,
        lambda n: (date(2021, 11, 1) + timedelta(n * 3 // 2), random_double(0)),
    )
    write_table("readings", 400, make_reading, duplicates=60)
    write_table("macro_quarters", len(quarter_keys), make_macro_quarter)
    write_table("passengers", 200, make_passenger)
    write_table("booking_notes", len(PERIODS), lambda n: (n, BOOKINGS[n], PERIODS[n]))
    write_table("matrix_cells", 400, make_matrix_cell, duplicates=30)
    write_table("track_points", 150, make_track_point)
    write_table(
        "embeddings",
        40,
        make_embedding,
        schema="vec_id bigint, embedding array<float>, label int",
    )
    write_table(
        "landed_files",
        len(FILES),
        lambda n: (n, FILES[n][0], str(n), *_to_content_columns(FILES[n][1])),
    )
    write_table(
        "pages",
        len(PAGES),
        lambda n: (n, PAGES[n]),
        schema="page_id bigint, html string",
    )


def _to_content_columns(content: str | bytes | None) -> tuple[str | None, bytes | None]:
    return (None, content) if isinstance(content, bytes) else (content, None)
