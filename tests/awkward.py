"""Edge-case test data. All rows are synthetic, including the malformed CSV."""

import math
from datetime import timedelta
from itertools import count
from pathlib import Path

from tests.support import DEFAULT_LISTING, change, listing, read_records

MISSING_VALUES = [None, "", " ", "\t\xa0", "NULL", " null\N{EM SPACE}", "Null"]
NUMERIC_EDGE_CASES = [
    *[
        "0",
        "-0",
        "-5",
        "+7",
        "2.",
        ".5",
        ".",
        "1.2.3",
        "2.5e4",
        "2.5E+3",
        "1e",
        "1e999",
        "0x1p3",
    ],
    *[
        "NaN",
        "inf",
        "Infinity",
        "12d",
        "12f",
        "1_000",
        "١٢",
        "12\n",
        "\xa012\u3000",
        "\x0012",
    ],
]
LONG_NAMES = ["x" * length for length in (50, 51, 100, 101)]
EDGE_CASES_BY_COLUMN = {
    "listing_id": [None, -1, 2**63 - 1],
    "make_name": [
        *MISSING_VALUES,
        "35.1 in",
        "35 in",
        "35. in",
        " 35 in",
        "35 in\n",
        "\tFord",
        "FORD",
    ],
    "model_name": [
        *MISSING_VALUES,
        " Focus ",
        'The "X", Y',
        "O'Neil",
        "a\r\nb",
        "Ünï",
        "🚗",
        "￮",
        "%s",
    ],
    "price": [
        *MISSING_VALUES,
        *NUMERIC_EDGE_CASES,
        *[
            "$23,995",
            "23 995.00",
            "$ 9",
            "900 USD",
            "19999.99",
            "20000",
            "50000",
            "50000.01",
        ],
        *["999999.99", "1000000", "1e12", "1.005", "0.004"],
    ],
    "year": [
        *MISSING_VALUES,
        *NUMERIC_EDGE_CASES,
        "1899.9",
        "1900",
        "2025.9",
        "2026",
        "+2019",
        "02019",
        "2.019e3",
    ],
    "horsepower": [*MISSING_VALUES, *NUMERIC_EDGE_CASES, "200 hp", "1,200"],
    "engine_displacement": [*MISSING_VALUES, *NUMERIC_EDGE_CASES, "2,000 cc"],
    "city": [
        *MISSING_VALUES,
        "St. Louis",
        " Reno",
        "Reno\n",
        "Łódź",
        "A×B",
        *LONG_NAMES,
    ],
    "daysonmarket": [
        *MISSING_VALUES,
        *NUMERIC_EDGE_CASES,
        "2147483647",
        "2147483648",
        "-2147483648.5",
        "-0.5",
    ],
    "description": [
        *MISSING_VALUES,
        "!!!",
        "The café's V6, 4WD: low-mileage a_b and CLEAN! ok",
        "“Quoted”\xa0word… ½ton ton½ 車両良好 СОСТОЯНИЕ 🚗car \U0001d400bc éclair (your) yours",
        "long " * 20_000 + "ending",
    ],
    "listed_date": [
        *MISSING_VALUES,
        "2025-02-30",
        "2025-1-5",
        " 2025-01-05",
        "2025-07-01",
        "2025-09-30",
    ],
    "vin": [
        *MISSING_VALUES,
        "V" * 17,
        "V" * 17,
        "é" * 17,
        "é" * 17,
        "V" * 16,
        "V" * 16,
    ],
    "photo_key": [*MISSING_VALUES, " ", "V" * 17],
    "dealer_zip": [*MISSING_VALUES, "03641", "03641-0042"],
}

HEADER = ",".join(DEFAULT_LISTING)
RECORD = ",".join(DEFAULT_LISTING.values())
EDGE_CASE_LINES = [
    *[
        RECORD,
        RECORD,
        "",
        " ",
        HEADER,
        f"{RECORD},",
        f"{RECORD},x,y",
        "Kia,Rio,9,2020,90,1200",
    ],
    *[
        "Kia,Rio",
        ",,,,,,,,",
        '"Kia","Ri""o, S","$9,000",2020,90,1200,"",,"a \\"',
        f"{RECORD}\r",
    ],
    *[
        'Kia,Ri"o,9,2020,90,1200,,,',
        'Kia,"Rio" ,9,2020,90,1200,,,',
        'Kia,"Rio',
        '"""',
        '""',
    ],
    'Kia,Ceed,9,2020,121,2010,Reno,-3,"' + 'say ""hi"" ' * 5_000 + '"',
    "Kia,Soul\u2028\rX,9,2020,122,2020,Reno,true,\x85",
]
EDGE_CASE_HEADERS = [
    *[
        HEADER,
        HEADER.replace(",", " ,\xa0"),
        f'"make_name"{HEADER[9:]}',
        f"price,{HEADER}",
    ],
    *[HEADER.upper(), HEADER.replace("year", ""), "", '"broken'],
]


def listings() -> list[dict]:
    ids = count(100)
    column_edge_cases = [
        listing(**{"listing_id": next(ids), column: value})
        for column, values in EDGE_CASES_BY_COLUMN.items()
        for value in values
    ]
    horsepower_by_model = {
        "A": 100,
        "B": 110,
        "C": 120,
        "D": 133,
        "E": 133,
        "Tiny": 0.001,
        "Tinier": 0.001,
    }
    engine_edge_cases = [
        listing(
            model_name=name, horsepower=str(horsepower), engine_displacement="90000"
        )
        for name, horsepower in horsepower_by_model.items()
    ]
    price_rounding_ties = [
        listing(model_name="Tie", price=price) for price in ("100.01", "100.02") * 3
    ]
    days_rounding_ties = [
        listing(city="Tie", daysonmarket=days) for days in ["-1", *["0"] * 7]
    ]
    return [
        *column_edge_cases,
        *engine_edge_cases,
        *price_rounding_ties,
        *days_rounding_ties,
        {},
        {},
    ]


def listing_changes() -> list[dict]:
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    changes = [
        change(1, 1, "update", 5, price="$9,500"),
        change(2, 1, "update", 5, price="9500.0", delay=day),
        change(3, 1, "add", 0, delay=day + microsecond),
        change(4, 1, "update", 6, price="call us", city=None),
        change(5, 1, "update", 7, price="9000", delay=-day),
        change(6, 2, "remove", 0),
        change(7, 2, "add", 0),
        change(8, 2, "remove", 0, **DEFAULT_LISTING),
        change(9, 3, "add", 0, description=None),
        change(10, 3, "add", -1e-9, description="!!", city="Nowhere"),
        change(11, 3, "remove", 14 * 24),
        change(12, 3, "REMOVE", 15 * 24, price="1"),
        change(13, 100, "remove", 20 * 24),
        change(14, 100, "update", 1, delay=25 * day),
        change(15, 4, "", -60 * 365 * 24 - 1, price="2000000"),
    ]
    return changes + changes[:4]


def export_lines() -> list[dict]:
    files = [[header, *EDGE_CASE_LINES] for header in EDGE_CASE_HEADERS]
    files.append(
        ["a,b,c,d,a", "1,2147483648,1e3,TRUE,x", " -2 ,3,99999999999999999999,false ,y"]
    )
    folders = [*["odd/é=1"] * 4, "no names", "no names", "", "", "types"]
    return [
        {"folder": folder, "file_id": file_id, "line_no": 7 * index - 3, "line": line}
        for file_id, (folder, lines) in enumerate(zip(folders, files), -1)
        for index, line in enumerate(lines)
    ][::-1]


def datasets() -> list[dict]:
    folders = {
        "a/b=c*": "odd/é=1",
        "": "odd/é=1",
        "007": "no names",
        "blank": "",
        "t": "types",
    }
    return [{"dataset": label, "folder": folder} for label, folder in folders.items()]


def dealer_uploads() -> list[dict]:
    contents = [
        *["", "\n", HEADER, f"\n{HEADER}\n{RECORD}", f"{HEADER}\r\n\r\n{HEADER}\n"],
        f'{HEADER}\r\nKia,Rio,9,2020,90,1200,Reno,1,"two\r\nlines\n""q"""\r\n{RECORD}',
        *[f"{HEADER}\n{line}\n{RECORD}\n" for line in EDGE_CASE_LINES],
        *[f"{header}\r\n{RECORD}\r\n" for header in EDGE_CASE_HEADERS],
    ]
    return [
        {"upload_id": upload_id, "content": text}
        for upload_id, text in enumerate(contents)
    ]


def shortlists() -> list[dict]:
    member_lists = [
        *[
            None,
            [],
            [None, "", " "],
            ["B", "A", " A\xa0"],
            ["A", "B"],
            ["A,B"],
            ["a", "Tiny", "A"],
        ],
        *[
            ["D", "E", "C"],
            ["Tiny", "Tinier"],
            ["🚗", "￮"],
            [f"M{n}" for n in range(150)],
        ],
    ]
    return [
        {"shortlist_id": shortlist_id, "members": names}
        for shortlist_id, names in enumerate(member_lists)
    ]


def engine_searches() -> list[dict]:
    defaults = {
        "city": "Reno",
        "horsepower": 120.0,
        "engine_displacement": 2000.0,
        "max_price": None,
    }
    edge_values = [None, 0.0, -120.0, math.nan, math.inf]
    variants = [
        *[{"horsepower": value} for value in (*edge_values, 133.0, 109.0)],
        *[{"max_price": value} for value in (*edge_values, 0.5)],
        *[{"city": value} for value in (None, "", "reno")],
        {"horsepower": 100.0, "engine_displacement": 100_000.0},
    ]
    return [
        {"search_id": search_id, **defaults, **variant}
        for search_id, variant in enumerate(variants)
    ]


def load_tables_with_edge_cases(folder: Path) -> dict[str, list[dict]]:
    """Load the tables in a data folder and append the edge-case rows."""
    edge_cases_by_table = {
        "listings": listings(),
        "listing_changes": listing_changes(),
        "export_lines": export_lines(),
        "datasets": datasets(),
        "dealer_uploads": dealer_uploads(),
        "shortlists": shortlists(),
        "engine_searches": engine_searches(),
    }
    return {
        name: read_records(folder, name) + rows
        for name, rows in edge_cases_by_table.items()
    }
