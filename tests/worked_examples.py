"""Small synthetic input tables and hand-calculated expected results for many of the queries."""

from datetime import date, timedelta

from forecourt.sources.tables import TEXT_FIELDS
from tests.support import FEED_START, change, listing

HEADER = "make_name,model_name,price,year,horsepower,engine_displacement"
FOCUS = ("Ford", "Focus")
ONE_MICROSECOND = timedelta(microseconds=1)

EXAMPLES: dict[str, tuple[dict, list[tuple]]] = {}


def example(query_name: str, expected: list[tuple], **tables: list) -> None:
    EXAMPLES[query_name] = tables, expected


def make_feed_timestamp(hours: float):
    return FEED_START + timedelta(hours=hours)


def make_listings_with_prices(*prices, **fields) -> list[dict]:
    return [listing(price=str(price), **fields) for price in prices]


def make_csv_line_rows(folder: str, *lines: str, file_id: int = 1) -> list[tuple]:
    return [
        (folder, file_id, line_no, line) for line_no, line in enumerate(lines, start=1)
    ]


def make_wide_line(
    make: str, model: str, price: str, year: str, start: str = ",,,"
) -> str:
    """Build a 66-field CSV line with make, model, price and year at indexes 42, 45, 48 and 65."""
    return f"{start}{',' * 39}{make},,,{model},,,{price}{',' * 17}{year}"


# Prices

example(
    "market_rollup",
    listings=[
        *make_listings_with_prices(10, 20),
        *make_listings_with_prices(90, year="2021", city="reno"),
        *make_listings_with_prices(40, make_name="Kia", city=""),
    ],
    expected=[
        (3, *FOCUS, 2020, 2, 10, 20, 15, 15, 1),
        (3, *FOCUS, 2021, 1, 90, 90, 90, 90, 1),
        (3, "Kia", "Focus", 2020, 1, 40, 40, 40, 40, 0),
        (2, *FOCUS, None, 3, 10, 90, 40, 20, 2),
        (2, "Kia", "Focus", None, 1, 40, 40, 40, 40, 0),
        (1, "Ford", None, None, 3, 10, 90, 40, 20, 2),
        (1, "Kia", None, None, 1, 40, 40, 40, 40, 0),
        (0, None, None, None, 4, 10, 90, 40, 30, 2),
    ],
)
# With nine prices, Q1 and Q3 are the third and seventh values, so the IQR fences are 70 and 150.
example(
    "price_outliers",
    listings=[
        *make_listings_with_prices(69, 70, 100, 105, 110, 115, 120, 150, 151),
        *make_listings_with_prices(1, 2, 999, year="2019"),
    ],
    expected=[
        (1, *FOCUS, 2020, 69, 100, 120, "low"),
        (1, *FOCUS, 2020, 151, 100, 120, "high"),
    ],
)
example(
    "price_by_model_year",
    listings=[
        *make_listings_with_prices(10, 30, year="2010"),
        *make_listings_with_prices(40, year="2015"),
        *make_listings_with_prices(100),
    ],
    expected=[
        (*FOCUS, 2010, 2, 20, 2015, 0.5, 0.2),
        (*FOCUS, 2015, 1, 40, 2020, 0.4, 0.4),
        (*FOCUS, 2020, 1, 100, None, None, 1),
    ],
)
example(
    "city_price_index",
    listings=[
        *make_listings_with_prices(60),
        *make_listings_with_prices(20, city="Elko"),
        *make_listings_with_prices(40, city=None),
        *make_listings_with_prices(40, year="1999"),
    ],
    expected=[("Reno", 2, 50, 40, 1.25), ("Elko", 1, 20, 40, 0.5)],
)
example(
    "daily_inventory",
    listings=[
        listing(listed_date="2025-01-01", daysonmarket="1"),
        listing(listed_date="2025-01-02", daysonmarket="0"),
        listing(listed_date="2025-01-04", daysonmarket="99", price="50000"),
        listing(listed_date="2025-01-05", daysonmarket="5"),
        listing(listed_date="2025-01-09", daysonmarket="-1"),
    ],
    expected=[
        ("Ford", "low", date(2025, 1, 1), 1, 1),
        ("Ford", "low", date(2025, 1, 2), 2, 1),
        ("Ford", "low", date(2025, 1, 5), 1, 1),
        ("Ford", "medium", date(2025, 1, 4), 1, 1),
        ("Ford", "medium", date(2025, 1, 5), 1, 0),
    ],
)
example(
    "most_powerful_listing",
    listings=[
        *[
            listing(listing_id=listing_id, horsepower="300")
            for listing_id in (None, 8, 7)
        ],
        listing(horsepower="300", price="10001"),
        listing(horsepower="300", price="5", model_name="Ka"),
        listing(horsepower="299", model_name="Capri"),
    ],
    expected=[("Ford", 2020, "Focus", 300, 2000, 10000, 7)],
)

# Word frequencies

example(
    "distinctive_band_words",
    listings=[
        *make_listings_with_prices(*[100] * 15, description="Cheap cheap"),
        *make_listings_with_prices(*[60000] * 5, description="cheap"),
        *make_listings_with_prices(*[60000] * 19, description="nineteen"),
        *make_listings_with_prices(60000, description=None),
    ],
    expected=[("low", 1, "cheap", 15, 20, 2.0), ("high", 1, "cheap", 5, 20, 0.4)],
)
example(
    "top_words_by_model",
    listings=[
        listing(
            description="The the THE zebra, (Zebra) low-mileage 4wd ok écran red blue"
        ),
        listing(model_name="Ka", description="and a"),
    ],
    expected=[(*FOCUS, 1, "zebra", 2), (*FOCUS, 2, "blue", 1), (*FOCUS, 3, "red", 1)],
)

# Raw CSV

example(
    "dataset_drift",
    datasets=[("100%", "full"), ("10%", "part"), ("gone", "gone")],
    export_lines=[
        *make_csv_line_rows(
            "full", HEADER, *["Ford,Ka,100,2020,1,1"] * 3, "Kia,Rio,50,2020,1,1"
        ),
        *make_csv_line_rows(
            "part", HEADER, "Ford,Ka,150,2020,1,1", "Seat,Leon,9,2020,1,1"
        ),
    ],
    expected=[
        ("10%", "Ford", 1, 3, 0.5, 0.75, 1.5),
        ("10%", "Kia", 0, 1, 0, 0.25, None),
        ("10%", "Seat", 1, 0, 0.5, 0, None),
    ],
)
# The header names the first four fields, but the fixed column positions take precedence.
example(
    "model_stats_uncapped",
    datasets=[("all", "a")],
    export_lines=make_csv_line_rows(
        "a",
        "make_name,model_name,price,year",
        make_wide_line(
            " Ford ", "NULL", '"$2,000,000.01"', "2025", start="Kia,Rio,1,2020"
        ),
        make_wide_line("Ford", "NULL", "1", "1900"),
        make_wide_line("Ford", "NULL", "1", "2019.0"),
    ),
    expected=[("all", "Ford", "NULL", 2, 1, 2000000.01, 1000000.51, [1900, 2025])],
)
example(
    "csv_schema_inference",
    export_lines=make_csv_line_rows(
        "a",
        "i, l ,d,b,s,none",
        "2147483647,2147483648,1,TRUE,1,",
        " -1,1,2.5e1,false,NULL,",
        "x,x",
    ),
    expected=[
        ("a", "i", "int", 2),
        ("a", "l", "bigint", 2),
        ("a", "d", "double", 2),
        ("a", "b", "boolean", 2),
        ("a", "s", "string", 2),
        ("a", "none", "string", 0),
    ],
)
example(
    "dataset_text_reports",
    datasets=[("10%", "a"), ("gone", "gone")],
    export_lines=make_csv_line_rows(
        "a",
        f"{HEADER},city,daysonmarket,description",
        "Kia,Cee'd,10.005,2020,100,1000,Reno,3,Nice nice car",
        "Ford,Ka,20,2020,110,1100,Elko,4,4x4",
        "Ford,Ka,20,2020,110,1100,Elko,4,one field,too many",
    ),
    expected=[
        ("10%", report, line_no, line)
        for report, lines in {
            "model_stats_null_tokens": [
                "Ford Ka | count=1 | min=20.0 | max=20.0 | avg=20.0 | years=[2020]",
                "Kia Cee'd | count=1 | min=10.01 | max=10.01 | avg=10.01 | years=[2020]",
            ],
            "price_band_alpha_words": [
                "Elko | 2020 | low | num=1 | avg_days=4.0 | top3=[]",
                "Reno | 2020 | low | num=1 | avg_days=3.0 | top3=['nice', 'car']",
            ],
            "similar_components": [
                "Cee'd | members=[\"Cee'd\", 'Ka'] | avg_price=15.01 | top_power_model=Ka"
            ],
        }.items()
        for line_no, line in enumerate(lines, start=1)
    ],
)
BAND_HEADER = f"{HEADER},daysonmarket,city,description"
KA = "Ford,Ka,20,2020,1,1,3"
example(
    "report_skipped_lines",
    export_lines=make_csv_line_rows(
        "", BAND_HEADER, f"{KA},Reno,ok", "", f'{KA},Reno,"cut', f"{KA},Reno,a,b"
    ),
    dealer_uploads=[
        (
            1,
            make_feed_timestamp(0),
            f'{BAND_HEADER}\r\n{KA},Reno,"two\nlines"\r\n\r\n{KA},R2,"a\r\nb"\r\n',
        ),
        (2, make_feed_timestamp(0), f'{BAND_HEADER}\n{KA},Reno,ok\n"'),
        (3, make_feed_timestamp(0), ""),
    ],
    expected=[
        ("", 1, 4, f'{KA},Reno,"cut', "ill_formed"),
        ("", 1, 5, f"{KA},Reno,a,b", "surplus_fields"),
        (None, 1, 5, f'{KA},R2,"a\r\nb"', "bad_city"),
        (None, 2, 1, f'{BAND_HEADER}\n{KA},Reno,ok\n"', "ill_formed"),
    ],
)

# Data quality audits

example(
    "missing_value_profile",
    listings=[
        {"city": city}
        for city in (None, "", "\t\xa0", " null", "NULL", "Reno ", "Reno")
    ],
    expected=[
        ("city", 7, 1, 1, 1, 2, 2),
        *[(column, 7, 7, 0, 0, 0, 0) for column in TEXT_FIELDS if column != "city"],
    ],
)
example(
    "cleaning_rule_audit",
    listings=[
        listing(year="1900"),
        listing(make_name=None, price="1000000"),
        listing(price="0"),
        listing(year="2026", city="St. Louis"),
        listing(make_name="35.1 in"),
    ],
    expected=[
        (1, "names", 1, 0, 4),
        (2, "engine", 0, 0, 4),
        (3, "price", 2, 1, 3),
        (4, "year", 1, 0, 2),
        (5, "make", 1, 1, 1),
        (6, "city", 1, 0, 1),
    ],
)
example(
    "city_rule_audit",
    listings=[
        {"city": city}
        for city in (None, " ", "Reno", " Reno", "Reno", "St. Jo", "x" * 51)
    ],
    expected=[
        ("", 1, 1, False, False),
        ("Reno", 3, 2, True, True),
        ("St. Jo", 1, 1, False, True),
        ("x" * 51, 1, 1, False, True),
    ],
)
example(
    "same_vehicle_groups",
    listings=[
        {"listing_id": 5, "vin": "V" * 17},
        {"listing_id": 4, "vin": "V" * 17, "photo_key": "p"},
        {"listing_id": 3, "vin": "UNKNOWN", "photo_key": "p"},
        {"listing_id": 2, "vin": "UNKNOWN", "photo_key": "V" * 17},
        {"listing_id": None, "vin": "V" * 17, "photo_key": "V" * 17},
    ],
    expected=[(2, 2, 1), (3, 3, 3), (4, 3, 3), (5, 3, 3)],
)

# Shortlists. A has the higher maximum horsepower and B the higher mean. Similarity is
# asymmetric: A is within tolerance of B, but B is not within tolerance of A.

SHOPPING_TABLES = {
    "listings": [
        listing(model_name="A", horsepower="50", price="10"),
        listing(model_name=" A", horsepower="190", price="20.01"),
        listing(model_name="B", horsepower="133", price="60"),
        listing(model_name="C", horsepower="150", price="5"),
    ],
    "shortlists": [
        (1, ["B", " A", "A", None]),
        (2, ["A", "", "B"]),
        (3, ["a", "C"]),
        (4, None),
    ],
}
example(
    "shortlist_member_profiles",
    **SHOPPING_TABLES,
    expected=[
        *[(shortlist_id, "A", True, 2, 120, 2000, 15.01) for shortlist_id in (1, 2)],
        *[(shortlist_id, "B", True, 1, 133, 2000, 60) for shortlist_id in (1, 2)],
        (3, "C", True, 1, 150, 2000, 5),
        (3, "a", False, 0, 0, 0, 0),
    ],
)
example(
    "shortlist_summary",
    **SHOPPING_TABLES,
    expected=[
        *[
            (shortlist_id, ["A", "B"], 3, 37.5025, 90.01 / 3, "B", "A")
            for shortlist_id in (1, 2)
        ],
        (3, ["C"], 1, 5, 5, "C", "C"),
    ],
)
example(
    "shortlist_distinct_sets",
    [(["A", "B"], "A", 2, 1), (["C", "a"], "C", 1, 3)],
    **SHOPPING_TABLES,
)
example(
    "shortlist_pairs", [("A", "B", 2, True), ("C", "a", 1, None)], **SHOPPING_TABLES
)

# Change feed

example(
    "price_history",
    listing_changes=[
        change(9, 1, "add", 0, price="$9,500"),
        change(2, 1, "update", 1, price="9500.0"),
        *[change(3, 1, "update", 2, price="9000")] * 2,
        change(4, 1, "remove", 2),
        change(5, 1, "add", 3, price="9000"),
    ],
    expected=[
        (1, 1, 9500, make_feed_timestamp(0), make_feed_timestamp(2), 2),
        (1, 2, 9000, make_feed_timestamp(2), make_feed_timestamp(2), 1),
        (1, 3, 9000, make_feed_timestamp(3), None, 1),
    ],
)
example(
    "sell_through_curve",
    listing_changes=[
        *[
            change(10 + listing_id, listing_id, "add", 0)
            for listing_id in (1, 2, 3, 3, 4)
        ],
        change(21, 1, "remove", 23.9),
        change(22, 2, "remove", 24),
        change(3, 3, "remove", 0),
        change(25, 5, "add", 30),
        change(26, 6, "add", 0, price="free"),
        change(27, 6, "add", 72),
    ],
    expected=[
        ("low", 0, 5, 1, 0, 0.8),
        ("low", 1, 4, 1, 1, 0.6),
        ("low", 3, 2, 0, 2, 0.6),
    ],
)

# Streaming queries

example(
    "stream_current_listings",
    listing_changes=[
        change(1, 1, "remove", 5),
        change(2, 1, "update", 4),
        change(3, 2, "remove", 5),
        change(4, 2, "update", 5, price="call us"),
    ],
    expected=[(2, 4, make_feed_timestamp(5), *FOCUS, "Reno", None)],
)
example(
    "stream_daily_activity",
    listing_changes=[
        *[change(1, 1, "add", 0, delay=timedelta(hours=24))] * 2,
        change(2, 2, "add", 23.9, delay=timedelta(hours=24) + ONE_MICROSECOND),
        change(3, 3, "add", 24, delay=-ONE_MICROSECOND),
    ],
    expected=[(date(2025, 10, 1), "add", 1, 1), (date(2025, 10, 2), "add", 1, 0)],
)
example(
    "stream_price_drops",
    listing_changes=[
        change(1, 1, "add", 0, price="300"),
        change(2, 1, "update", 3, price="100"),
        change(3, 1, "update", 1, price="300"),
        change(4, 1, "update", 2, price="1000000"),
    ],
    expected=[(2, 1, make_feed_timestamp(3), 300, 100)],
)
example(
    "stream_time_to_removal",
    listing_changes=[
        *[change(10 + listing_id, listing_id, "add", 0) for listing_id in (1, 2, 3)],
        change(1, 1, "remove", 0),
        change(2, 2, "remove", 14 * 24),
        change(3, 3, "remove", 0)
        | {"changed_at": make_feed_timestamp(14 * 24) + ONE_MICROSECOND},
    ],
    expected=[
        (11, 1, 1, make_feed_timestamp(0), make_feed_timestamp(0), 0),
        (12, 2, 2, make_feed_timestamp(0), make_feed_timestamp(336), 336),
    ],
)
example(
    "stream_deal_alerts",
    listings=make_listings_with_prices(500, 1500),
    listing_changes=[
        change(1, 1, "add", 0, price="900"),
        *[change(2, 2, "update", 0, price="899")] * 2,
        change(3, 3, "add", 0, price="1", year="2021"),
    ],
    expected=[(2, 2, *FOCUS, 2020, 899, 1000)],
)
example(
    "stream_model_stats",
    listings=[
        *make_listings_with_prices("1.00", "1.01", 1000000),
        *make_listings_with_prices(7, make_name="ford", year="2018.9"),
    ],
    expected=[
        (*FOCUS, 2, 1, 1.01, 1.01, [2020]),
        ("ford", "Focus", 1, 7, 7, 7, [2018]),
    ],
)
example(
    "stream_price_band_words",
    listing_changes=[
        *[change(1, 1, "add", 0, description="zz yy xx ZZ aa café")] * 2,
        change(2, 2, "add", 0, description=None, daysonmarket="new"),
        change(3, 3, "add", 0, description="4wd", price="20000"),
        change(4, 1, "update", 1),
    ],
    expected=[
        ("Reno", 2020, "low", 2, 5, ["zz", "aa", "xx"]),
        ("Reno", 2020, "medium", 1, 10, []),
    ],
)
example(
    "stream_similar_components",
    listings=SHOPPING_TABLES["listings"],
    expected=[("A", 2, "A", 2), ("B", 1, "A", 2), ("C", 1, "C", 1)],
)
example(
    "stream_upload_ingest",
    dealer_uploads=[
        (
            1,
            make_feed_timestamp(0),
            f'{HEADER}\nFord,"K\na",1,2020,1,1\nFord,Ka,1,2020,1,1,long\nFord',
        ),
        (2, make_feed_timestamp(0), f'{HEADER}\nFord,"Ka'),
        (3, make_feed_timestamp(0), "make_name\nmake_name\n"),
        (4, make_feed_timestamp(0), f"{HEADER.upper()}\nFord,Ka,1,2020,1,1"),
    ],
    expected=[
        (1, "loaded", 1, 2),
        (2, "ill_formed", 0, 0),
        (3, "empty", 0, 0),
        (4, "missing_columns", 0, 0),
    ],
)

# Model similarity and report variants

# A is within tolerance of base model B, but not vice versa. B and C differ by 5% relative to C.
ENGINE_LISTINGS = [
    listing(model_name=model_name, horsepower=str(horsepower), price=str(price))
    for model_name, horsepower, price in [
        ("A", 120, 10),
        ("B", 133, 30),
        ("C", 140, 20),
        ("D", 300, 5),
    ]
]
ENGINE_LINES = [
    ",".join(row[column] for column in HEADER.split(",")) for row in ENGINE_LISTINGS
]

example(
    "similar_model_pairs",
    listings=ENGINE_LISTINGS,
    expected=[
        ("A", "B", False, True, False),
        ("B", "A", True, False, False),
        ("B", "C", True, True, True),
        ("C", "B", True, True, True),
    ],
)
example(
    "cheaper_alternatives",
    listings=ENGINE_LISTINGS,
    expected=[("B", 1, "A", 30, 10), ("B", 2, "C", 30, 20)],
)
example(
    "similarity_tolerance_sweep",
    listings=ENGINE_LISTINGS,
    expected=[(2, 0, 0, 0, 0), (5, 1, 2, 1, 2), (10, 2, 3, 1, 3)]
    + [(tolerance_pct, 3, 3, 1, 3) for tolerance_pct in (15, 20)],
)
example(
    "similar_components_by_city",
    listings=[
        *ENGINE_LISTINGS,
        *[
            {**row, "city": "Elko"}
            for row in ENGINE_LISTINGS
            if row["model_name"] != "B"
        ],
    ],
    expected=[("Reno", "A", ["A", "B", "C"], 20, "C")],
)
# The last day's listing raises B's mean horsepower to 300, which disconnects A from C and
# connects B to D.
example(
    "engine_group_changes",
    listings=[
        *ENGINE_LISTINGS,
        listing(model_name="B", horsepower="467", listed_date="2025-02-01"),
        listing(model_name="E", horsepower="141", listed_date="2025-02-01"),
    ],
    expected=[
        ("A", "A", 1, "A", 3),
        ("B", "B", 2, "A", 3),
        ("C", "C", 2, "A", 3),
        ("D", "B", 2, "D", 1),
        ("E", "C", 2, None, None),
    ],
)
example(
    "similar_components_by_dataset",
    datasets=[("all", "a"), ("few", "b")],
    export_lines=make_csv_line_rows("a", HEADER, *ENGINE_LINES)
    + make_csv_line_rows("b", HEADER, *ENGINE_LINES[1:]),
    expected=[
        ("all", "A", ["A", "B", "C"], 20, "C"),
        ("few", "B", ["B", "C"], 25, "C"),
    ],
)
example(
    "price_bands_by_dataset",
    datasets=[("may", "a"), ("june", "gone")],
    export_lines=make_csv_line_rows(
        "a",
        f"{HEADER},city,daysonmarket,description",
        'Ford,Ka,20000,2020,90,1200,Reno,4,"red, red zoom"',
        "Ford,Ka,50000,2020,90,1200,Reno,new,zoom bold cheap",
        "Ford,Ka,50001,2020,90,1200,Reno,4,?!",
    ),
    expected=[("may", "Reno", 2020, "medium", 2, 1.5, ["bold", "red", "zoom"])],
)
example(
    "sorted_band_stats",
    listings=[
        listing(),
        listing(daysonmarket=None),
        listing(city="Elko", daysonmarket="new"),
    ],
    expected=[
        (1, "Elko", 2020, "low", 1, -1, 0, None),
        (2, "Reno", 2020, "low", 2, 4.5, 5, 10),
    ],
)
example(
    "cars_sql_view",
    listings=[
        *make_listings_with_prices(19_999, 20_000, 50_000),
        *make_listings_with_prices(50_001, model_name="focus"),
        *make_listings_with_prices(0),
    ],
    expected=[(2020, 4, 1, 2, 1, 2, 35_000)],
)
example(
    "tokenizer_vocabulary",
    listings=[
        listing(description="The café V6, clean! CLEAN"),
        listing(description=None),
    ],
    expected=[
        ("the", 1, 1, 0),
        ("caf", 1, 0, 0),
        ("café", 0, 0, 1),
        ("v6", 1, 0, 0),
        ("clean", 2, 2, 2),
    ],
)
example(
    "top_words_by_make",
    listings=[listing(), listing(model_name="Ka", description="the clean van")],
    expected=[("Ford", 1, "clean", 2), ("Ford", 2, "car", 1), ("Ford", 3, "van", 1)],
)
example(
    "csv_malformed_lines",
    export_lines=make_csv_line_rows(
        "a", HEADER, ENGINE_LINES[0], "Kia,Rio", ",,,,,,", 'Kia,"Rio', ""
    ),
    expected=[
        ("a", 1, 3, "short", 2, True, False),
        ("a", 1, 4, "long", 7, False, True),
        ("a", 1, 5, "ill_formed", None, False, False),
    ],
)
example(
    "export_outcomes",
    export_lines=make_csv_line_rows(
        "a",
        f"{HEADER},city,description",
        *[
            f"{ENGINE_LINES[0]},{suffix}"
            for suffix in ("Reno,ok", "Reno,ok", "Reno", 'Reno,"cut')
        ],
        "",
    ),
    expected=[
        ("kept", 2, 0.5),
        ("missing_description", 1, 0.25),
        ("ill_formed", 1, 0.25),
    ],
)
example(
    "csv_scan_inferred",
    datasets=[("may", "a"), ("june", "gone")],
    export_lines=make_csv_line_rows("a", "z,a,ok,x", "1,2,TRUE,.5", "one,3")
    + make_csv_line_rows("a", "x,note", "4, NULL", file_id=2),
    expected=[
        ("may", 1, 2, [2, 1], [], [0.5], [True], [None], []),
        ("may", 1, 3, [3, None], [], [None], [None], [None], ["z"]),
        ("may", 2, 2, [None, None], [], [4.0], [None], [" NULL"], []),
    ],
)
